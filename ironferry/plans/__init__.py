"""End-to-end jobs.

A job takes ``(spark, data_dir)``, reads its input tables from that folder and returns its result
as a DataFrame. Jobs that produce files also take ``out_dir``.
"""
