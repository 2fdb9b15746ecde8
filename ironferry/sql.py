"""Helpers for running Spark SQL over DataFrames and building safely escaped literals."""

import json
import re
from collections.abc import Iterable, Mapping
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

STRING_OR_TABLE = re.compile(
    r"\br'[^']*'|'(?:[^'\\]++|\\.)*+'|\b(FROM|JOIN)\s+(\w+)", re.DOTALL
)


def sql(query: str, **frames: DataFrame) -> DataFrame:
    """Run ``query``, which can reference each keyword argument as a table after ``FROM`` or ``JOIN``.

    Works like ``spark.sql(query, **frames)`` but without brace placeholders, which conflict with braces in JSON and
    regular expressions.
    """
    spark = next(iter(frames.values())).sparkSession
    views = {name: f"{name}_{uuid4().hex}" for name in frames}
    for name, df in frames.items():
        df.createTempView(views[name])
    try:
        return spark.sql(
            STRING_OR_TABLE.sub(
                lambda m: f"{m[1]} {views[m[2]]}" if m[2] in views else m[0], query
            )
        )
    finally:
        for view in views.values():
            spark.catalog.dropTempView(view)


def quote(text: str) -> str:
    """Quote ``text`` as a string literal, guarding against escape sequences and variable substitution."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\u007B")
    return f"'{escaped}'"


def quote_all(values: Iterable[str]) -> str:
    """Return a comma-separated list of string literals."""
    return ", ".join(map(quote, values))


def identifier(name: str) -> str:
    """Return ``name`` as a backtick-quoted identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> str:
    """Return a comma-separated list of quoted identifiers."""
    return ", ".join(map(identifier, names))


def collection_literal(value: object, data_type: str) -> str:
    """Convert a list or dictionary to an expression of ``data_type`` that Spark constant-folds into one literal."""
    return f"from_json({quote(json.dumps(value, default=str))}, {quote(data_type)})"


def constant_table(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], columns: str
) -> DataFrame:
    """Build a small DataFrame without the Python workers that ``createDataFrame`` would start."""
    return spark.sql(
        f"SELECT inline({collection_literal(list(rows), f'array<struct<{columns}>>')})"
    )


def broadcast_table(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], columns: str
) -> DataFrame:
    """Build a lookup table with a broadcast hint from configuration data, which is bounded and already in memory."""
    return constant_table(spark, rows, columns).hint("broadcast")


def evaluate_once(expression: str, name: str) -> str:
    """Return a ``LATERAL VIEW`` clause that evaluates an expensive expression once per row.

    Spark inlines a plain alias into every filter that references it, but cannot inline a generator.
    """
    return f"LATERAL VIEW explode(array({expression})) AS {name}"
