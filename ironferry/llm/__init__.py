"""Operators that prepare a text corpus for training language models.

Each operator takes and returns DataFrames; ``jobs`` applies them to the tables in a data directory.
"""
