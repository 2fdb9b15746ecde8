"""Streaming jobs over the landing store's file listing.

No watermark is set because files must be counted however late they arrive, so the state retains every path seen.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ironferry.operators import loads
from ironferry.operators.loads import SERIES
from ironferry.sinks.stored import UpsertTable
from ironferry.sources.inputs import read_input
from ironferry.sql import sql
from ironferry.streaming.replay import (
    DEFAULT_ARRIVALS,
    materialize_batch,
    replay_table,
    run_until_caught_up,
)
from ironferry.workspace import lookup_side, output_folder

VERDICT_SCHEMA = """folder string, company string, feed string, trailer_id string, run_date date, load_name string, files int,
              total_size bigint, baseline_size bigint, partial_load boolean, duplicate_flag boolean, batch bigint"""
WINDOW_SCHEMA = "company string, window_start timestamp, files bigint, total_bytes bigint, late_files bigint, batch bigint"


def verdict_table(spark: SparkSession, folder: str) -> UpsertTable:
    """Return the table that stores the audit verdict for each load."""
    return UpsertTable(
        spark, f"{folder}/verdicts", VERDICT_SCHEMA, "load_name, folder", "batch DESC"
    )


def window_table(spark: SparkSession, folder: str) -> UpsertTable:
    """Return the table that stores counts per company and hourly window."""
    return UpsertTable(
        spark, f"{folder}/windows", WINDOW_SCHEMA, "company, window_start", "batch DESC"
    )


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.column_names, use_threads=False
        ).aggregate([]).to_batches()


def deduplicate_load_files(listing: DataFrame) -> DataFrame:
    """Return the distinct load files in a streaming listing.

    Streaming deduplication shuffles every duplicate to the task that holds the path's state, so
    duplicates are first dropped within each Arrow batch.
    """
    return loads.load_files(
        listing.mapInArrow(_deduplicate_within_batches, listing.schema)
    )


def _recompute_verdicts(
    table: UpsertTable, new_totals: DataFrame, batch_id: int
) -> DataFrame:
    """Add new load totals to the stored totals and recompute verdicts for the affected series only.

    A verdict never depends on later loads, so verdicts before the earliest new run date are left unchanged.
    """
    series_keys = SERIES.split(", ")
    affected_series = lookup_side(new_totals.selectExpr(*series_keys).distinct())
    stored_verdicts = table.read(
        before=batch_id, narrow=lambda df: df.join(affected_series, series_keys, "semi")
    )
    totals = sql(
        f"""SELECT {SERIES}, run_date, load_name, int(sum(files)) AS files, sum(total_size) AS total_size
            FROM parts GROUP BY ALL""",
        parts=stored_verdicts.unionByName(new_totals, allowMissingColumns=True),
    )
    return sql(
        f"SELECT *, {batch_id}L AS batch FROM verdicts WHERE run_date >= (SELECT min(run_date) FROM arrived)",
        verdicts=loads.judge_loads(totals),
        arrived=new_totals,
    )


def keep_load_audit(listing: DataFrame, folder: str) -> None:
    """Incrementally update the ``verdict_table`` in ``folder`` from a streaming listing."""
    table = verdict_table(listing.sparkSession, folder)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_totals = materialize_batch(loads.total_loads(batch_df), table.spark)
        table.upsert(_recompute_verdicts(table, new_totals, batch_id), batch_id)

    run_until_caught_up(
        deduplicate_load_files(listing).writeStream.foreachBatch(upsert_batch),
        f"{folder}/progress",
    )


def keep_landing_windows(listing: DataFrame, folder: str) -> None:
    """Incrementally update the ``window_table`` in ``folder`` from a streaming listing."""
    hourly_counts = sql(
        """
        SELECT company, window.start AS window_start, count(*) AS files, sum(size_bytes) AS total_bytes,
               count_if(floor(unix_seconds(landed_at) / 86400) > unix_date(run_date)) AS late_files
        FROM landed GROUP BY company, window(landed_at, '1 hour')""",
        landed=deduplicate_load_files(listing),
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        window_table(batch_df.sparkSession, folder).upsert(
            batch_df.selectExpr("*", f"{batch_id}L AS batch"), batch_id
        )

    run_until_caught_up(
        hourly_counts.writeStream.outputMode("update").foreachBatch(upsert_batch),
        f"{folder}/progress",
    )


def _replay_listing(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    arrivals: int,
    process_stream: Callable[[DataFrame, str], None],
) -> None:
    listing = read_input(spark, data_dir, "landed_files")
    replay_table(
        listing,
        "landed_at",
        arrivals,
        folder,
        lambda stream: process_stream(stream, folder),
    )


def stream_load_audit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    arrivals: int = DEFAULT_ARRIVALS,
) -> DataFrame:
    """Update the load audit as files land, recomputing verdicts when late chunks or loads arrive."""
    folder = output_folder(spark, out_dir, "stream_load_audit")
    _replay_listing(spark, data_dir, folder, arrivals, keep_load_audit)
    verdicts = verdict_table(spark, folder).read()
    return verdicts.selectExpr(
        "folder", "load_name", "files", "total_size", "partial_load", "duplicate_flag"
    )


def stream_landing_windows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    arrivals: int = DEFAULT_ARRIVALS,
) -> DataFrame:
    """Monitor the landing store, counting files, bytes and late files per company and UTC hour."""
    folder = output_folder(spark, out_dir, "stream_landing_windows")
    _replay_listing(spark, data_dir, folder, arrivals, keep_landing_windows)
    return window_table(spark, folder).read().drop("batch")
