"""Streaming upsert of snapshot rows that keeps the latest row per key."""

from pyspark.sql import DataFrame, SparkSession

from ironferry.operators.policies import POLICY_COLUMNS
from ironferry.operators.snapshots import SnapshotColumns
from ironferry.sinks.stored import UpsertTable
from ironferry.sinks.tables import write_table
from ironferry.sources.inputs import read_input
from ironferry.sql import identifier
from ironferry.streaming.replay import (
    DEFAULT_ARRIVALS,
    replay_table,
    run_until_caught_up,
)
from ironferry.workspace import run_concurrently, output_folder


def _select_stored_columns(df: DataFrame, columns: SnapshotColumns) -> DataFrame:
    return df.selectExpr(
        *map(identifier, (*columns.keys, "cycle_date", "rec_num", *columns.business))
    )


def _latest_table(df: DataFrame, folder: str, columns: SnapshotColumns) -> UpsertTable:
    schema = _select_stored_columns(df, columns).schema
    return UpsertTable(
        df.sparkSession,
        f"{folder}/latest",
        schema,
        columns.key_list,
        "cycle_date DESC, rec_num DESC",
    )


def upsert_latest_rows(
    stream: DataFrame, folder: str, columns: SnapshotColumns
) -> None:
    """Upsert a stream into the table ``latest`` in ``folder``; rows without a complete key go to ``quarantine``.

    The row with the latest cycle date is kept, with ties broken by the highest ``rec_num``, so
    out-of-order and duplicate rows do not affect the result.
    """
    table = _latest_table(stream, folder, columns)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            batch_df.sparkSession,
            lambda: table.upsert(
                _select_stored_columns(batch_df.where(columns.has_key), columns),
                batch_id,
            ),
            lambda: write_table(
                batch_df.where(f"NOT {columns.has_key}"),
                f"{folder}/quarantine/batch={batch_id}",
            ),
        )

    run_until_caught_up(
        stream.writeStream.foreachBatch(upsert_batch), f"{folder}/progress"
    )


def stream_current_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    arrivals: int = DEFAULT_ARRIVALS,
) -> DataFrame:
    """Maintain a table of the latest row per key from an out-of-order stream of snapshot rows."""
    folder = output_folder(spark, out_dir, "stream_current_upsert")
    policies = read_input(spark, data_dir, "policy_snapshots")
    replay_table(
        policies,
        "loaded_at",
        arrivals,
        folder,
        lambda df: upsert_latest_rows(df, folder, POLICY_COLUMNS),
    )
    return _latest_table(policies, folder, POLICY_COLUMNS).read()
