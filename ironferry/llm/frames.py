"""DataFrame helpers for intermediate tables, size-based broadcast hints and deterministic sampling."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from ironferry.sinks.tables import read_parquet
from ironferry.sql import collection_literal
from ironferry.workspace import new_folder, prevent_broadcast

BROADCAST_ROWS = 1_000_000


def stored(frame: DataFrame) -> DataFrame:
    """Materialise ``frame`` as a Parquet table in shared storage, where it survives executor loss.

    Unlike a checkpoint, the table supports column pruning and gives the planner accurate size statistics.
    """
    path = new_folder(frame.sparkSession, "table")
    frame.write.parquet(path, compression="zstd")
    return read_parquet(frame.sparkSession, path, frame.schema)


def materialise_with_metric(
    frame: DataFrame, agg_expr: str = "count(*)"
) -> tuple[DataFrame, int]:
    """Materialise ``frame`` with ``stored`` and compute ``agg_expr`` in the same pass (0 for empty input)."""
    observation = Observation()
    table = stored(frame.observe(observation, expr(f"{agg_expr} AS value")))
    return table, observation.get.get("value") or 0


def narrow_side(frame: DataFrame) -> DataFrame:
    """Materialise a join input with only a few fixed-width columns, and broadcast it if its row count is small enough.

    Otherwise both sides are shuffled, and adaptive query execution handles skewed keys.
    """
    table, row_count = materialise_with_metric(frame)
    return (
        table.hint("broadcast")
        if row_count <= BROADCAST_ROWS
        else prevent_broadcast(table)
    )


def create_arrow_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType
) -> DataFrame:
    """Create a DataFrame from collected rows via Arrow.

    Passing a list would make Spark start a second Python worker pool on every executor, which outlives the job.
    """
    records = pa.array([schema.toInternal(row) for row in rows], to_arrow_type(schema))
    return spark.createDataFrame(pa.Table.from_struct_array(records), schema)


def deterministic_uniform(*keys: str) -> str:
    """Return an expression that hashes ``keys`` to a uniform value in [0, 1), stable across task retries."""
    return f"(shiftrightunsigned(xxhash64({', '.join(keys)}), 11) / {2**53})"


def bounded_sample(
    rows: DataFrame, key: str, most: int, stratum: str = "0"
) -> DataFrame:
    """Sample up to ``most`` keys by hash for each value of the low-cardinality ``stratum``, with one row per key.

    Only slightly more than ``most`` hashes per stratum are collected, to find the sampling threshold. Rows are then
    filtered within their partitions, so no task has to sort a whole stratum.
    """
    stratum_expr = f"coalesce(string({stratum}), '')"
    hash_expr = deterministic_uniform("'sample'", key)
    sizes = dict(rows.groupBy(expr(stratum_expr)).count().collect())

    def filter_by_hash(thresholds: dict[str, float]) -> DataFrame:
        return rows.where(
            f"{hash_expr} <= {collection_literal(thresholds, 'map<string, double>')}[{stratum_expr}]"
        )

    thresholds = {
        name: (1.1 * most + 100) / size for name, size in sizes.items() if size > most
    }
    if thresholds:
        hashes = (
            filter_by_hash(thresholds)
            .selectExpr(f"{stratum_expr} AS name", f"{hash_expr} AS draw")
            .distinct()
            .toArrow()
            .to_pandas()
        )
        thresholds = {
            name: float(group.nsmallest(most).max())
            for name, group in hashes.groupby("name")["draw"]
        }
    keep_all_thresholds = {name: 1.0 for name, size in sizes.items() if size <= most}
    sample = filter_by_hash(thresholds | keep_all_thresholds).withColumn(
        "sample_stratum", expr(stratum_expr)
    )
    return sample.dropDuplicates([key, "sample_stratum"]).drop("sample_stratum")
