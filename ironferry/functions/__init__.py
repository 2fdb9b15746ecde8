"""Builders for Spark SQL expression strings, for use in ``selectExpr``, ``where`` and ``spark.sql``."""
