"""Report and Parquet table sinks that use Spark's built-in writers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ironferry.sinks.publish import replacing, replacing_parts
from ironferry.sql import identifier
from ironferry.storage import Storage, escape_glob


def write_report(
    df: DataFrame, folder: str, header: bool = True, null: str = ""
) -> None:
    """Write a TSV report, quoting only values that contain a tab, a line break or a leading quote."""
    with replacing(df.sparkSession, folder) as staging_dir:
        df.write.csv(
            staging_dir,
            sep="\t",
            header=header,
            nullValue=null,
            emptyValue="",
            escapeQuotes=False,
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )


def read_parquet(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read a Parquet table with an explicit schema, which also works when the table is empty."""
    return spark.read.schema(schema).parquet(escape_glob(folder))


def read_stored_schema(spark: SparkSession, folder: str) -> StructType | None:
    """Return the schema of one of the table's Parquet files, or None if it has no files."""
    path = Storage(spark, folder).any_file(folder)
    return path and spark.read.parquet(escape_glob(path)).schema


def read_back(df: DataFrame, folder: str) -> DataFrame:
    """Read the table in ``folder`` with the schema and column order of ``df``, the DataFrame written to it."""
    return read_parquet(df.sparkSession, folder, df.schema).selectExpr(
        *map(identifier, df.columns)
    )


def write_table(
    df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite an entire Snappy Parquet table and read it back."""
    with replacing(df.sparkSession, folder) as staging_dir:
        df.write.parquet(
            staging_dir, partitionBy=list(partition_by), compression="snappy"
        )
    return read_back(df, folder)


def write_partitions(
    df: DataFrame, folder: str, partition_by: Sequence[str], depth: int | None = None
) -> DataFrame:
    """Overwrite only the partitions of a Snappy Parquet table that appear in ``df``, and return the full table.

    ``depth`` sets the partition level to overwrite at. For a table partitioned by month and cycle,
    writing one cycle with depth 1 also removes that month's other cycles.
    """
    partition_glob = "/".join(f"{column}=*" for column in partition_by[:depth])
    with replacing_parts(
        df.sparkSession, folder, partitions=partition_glob
    ) as staging_dir:
        df.write.parquet(
            staging_dir, partitionBy=list(partition_by), compression="snappy"
        )
    return read_back(df, folder)
