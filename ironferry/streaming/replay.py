"""Replay a table as a stream by delivering its rows to a source folder in timestamp order."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from ironferry.sinks.tables import read_parquet, write_table
from ironferry.storage import Storage, escape_glob
from ironferry.workspace import new_folder

DEFAULT_ARRIVALS = 3


def with_arrival(df: DataFrame, time_column: str, num_arrivals: int) -> DataFrame:
    """Add an ``arrival`` number to each row by bucketing ``time_column`` into equal-width intervals."""
    seconds = f"unix_seconds({time_column})"
    min_ts, max_ts = df.selectExpr(
        f"coalesce(min({seconds}), 0)", f"coalesce(max({seconds}), 0)"
    ).first()
    return df.selectExpr(
        "*",
        f"int(({seconds} - {min_ts}) * {num_arrivals} div {max_ts - min_ts + 1}) AS arrival",
    )


def replay(
    spark: SparkSession,
    folder: str,
    stage_arrivals: Callable[[str, str], None],
    catch_up: Callable[[str], None],
) -> None:
    """Deliver staged arrivals one at a time, running the stream after each until it has caught up.

    ``stage_arrivals`` receives a staging folder to overwrite and the source folder, and writes undelivered data to one
    subfolder per arrival. ``catch_up`` receives the source folder. Each arrival is therefore processed by a query that
    resumes from its checkpoint, and a rerun picks up any remaining or newly added data.
    """
    storage = Storage(spark, folder)
    staging_dir = f"{folder}/waiting"
    source_dir = f"{folder}/arrived"
    storage.make_folder(source_dir)
    stage_arrivals(staging_dir, source_dir)
    arrival_dirs = sorted(
        storage.find(staging_dir, "arrival=*"),
        key=lambda name: int(name.partition("=")[2]),
    )
    for arrival_no, name in enumerate(
        arrival_dirs, len(storage.find(source_dir, "arrival-*"))
    ):
        storage.move(f"{staging_dir}/{name}", f"{source_dir}/arrival-{arrival_no}")
        catch_up(source_dir)
    if not arrival_dirs:
        catch_up(source_dir)


def replay_table(
    df: DataFrame,
    time_column: str,
    num_arrivals: int,
    folder: str,
    process_stream: Callable[[DataFrame], None],
) -> None:
    """Run ``replay`` on a table's rows; ``process_stream`` receives the stream and must process all available data."""
    spark = df.sparkSession

    def stage_arrivals(staging_dir: str, source_dir: str) -> None:
        delivered = spark.read.schema(df.schema).parquet(
            escape_glob(source_dir), recursiveFileLookup=True
        )
        pending = df.exceptAll(delivered) if delivered.inputFiles() else df
        write_table(
            with_arrival(pending, time_column, num_arrivals), staging_dir, ["arrival"]
        )

    def catch_up(source_dir: str) -> None:
        process_stream(
            spark.readStream.schema(df.schema).parquet(
                source_dir, recursiveFileLookup=True
            )
        )

    replay(spark, folder, stage_arrivals, catch_up)


def materialize_batch(batch_df: DataFrame, spark: SparkSession) -> DataFrame:
    """Write a micro-batch and read it back in ``spark``, since a stream's own session lacks adaptive skew handling."""
    folder = new_folder(spark, "batch")
    batch_df.write.parquet(folder)
    return read_parquet(spark, folder, batch_df.schema)


def run_until_caught_up(writer: DataStreamWriter, checkpoint_dir: str) -> None:
    """Process all data that has arrived since the last checkpoint, then stop."""
    writer.option("checkpointLocation", checkpoint_dir).trigger(
        availableNow=True
    ).start().awaitTermination()
