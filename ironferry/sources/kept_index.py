"""Persistent indexes that cache file and folder metadata between runs, to avoid rereading unchanged inputs.

Indexes are stored under ``spark.ironferry.index.dir``, which defaults to ``indexes`` under ``spark.checkpoint.dir``.
They are only an optimization: missing or incomplete entries are recomputed.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ironferry.sinks.stored import UpsertTable
from ironferry.sql import quote_identifiers, sql
from ironferry.workspace import (
    materialize,
    materialize_measuring,
    shared_folder,
    prevent_broadcast,
)

INDEX_DIR_SETTING = "spark.ironferry.index.dir"
PART_COLUMNS = "part bigint, parts bigint"


def index_folder(spark: SparkSession, name: str) -> str:
    """Return an index's folder. The shared folder is application-specific, so the default is under its parent."""
    return f"{spark.conf.get(INDEX_DIR_SETTING, shared_folder(spark).rpartition('/')[0] + '/indexes')}/{name}"


def _filter_latest_versions(rows: DataFrame) -> DataFrame:
    return sql(
        """SELECT * FROM rows SEMI JOIN (SELECT path, max(modified_at) AS modified_at FROM rows GROUP BY path)
           USING (path, modified_at)""",
        rows=rows,
    )


def get_or_compute(
    name: str,
    keys_df: DataFrame,
    value_schema: str,
    compute: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the rows of the index ``name`` for ``keys_df``, computing and upserting any that are missing.

    All columns of ``keys_df`` form the lookup key. They must be non-null and include ``path`` and ``modified_at``.
    ``compute`` receives distinct keys and returns ``parts`` rows per key, numbered by ``part``, with the
    columns declared in ``value_schema``. Older versions of a path are dropped at the next compaction.
    """
    spark = keys_df.sparkSession
    key_columns = keys_df.columns
    key_schema = ", ".join(
        f"{column} {data_type}" for column, data_type in keys_df.dtypes
    )
    keys_sql = quote_identifiers(key_columns)
    schema = f"{key_schema}, {PART_COLUMNS}, {value_schema}"
    index = UpsertTable(
        spark, index_folder(spark, name), schema, f"{keys_sql}, part", "parts"
    )
    requested_keys = prevent_broadcast(keys_df.distinct())
    cached_df = index.read(
        narrow=lambda rows: rows.join(requested_keys, key_columns, "semi")
    )
    complete_keys = sql(
        f"SELECT {keys_sql} FROM stored GROUP BY {keys_sql} HAVING count(*) = max(parts)",
        stored=cached_df,
    )
    missing_keys, missing_count = materialize_measuring(
        requested_keys.join(prevent_broadcast(complete_keys), key_columns, "anti"),
        "count(*)",
    )
    if not missing_count:
        return cached_df
    computed_df = materialize(compute(missing_keys).select(*cached_df.columns))
    index.upsert(
        computed_df,
        max(index.versions(), default=0) + 1,
        narrow=_filter_latest_versions,
    )
    return computed_df.unionByName(
        cached_df.join(prevent_broadcast(missing_keys), key_columns, "anti")
    )
