"""Restartable jobs that incrementally update stored tables one cycle at a time."""

import json
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from ironferry.operators import snapshots
from ironferry.operators.policies import POLICY_COLUMNS
from ironferry.operators.snapshots import MAX_CYCLES, SnapshotColumns
from ironferry.sinks.bucketed import BucketedTable
from ironferry.sinks.publish import run_folder, swap_folder
from ironferry.sinks.tables import read_parquet, write_table
from ironferry.sources.inputs import read_input
from ironferry.sql import identifier, quote, sql
from ironferry.storage import Storage, escape_glob
from ironferry.workspace import (
    collect_bounded,
    run_concurrently,
    output_folder,
    run_timestamp,
)

RUN_LOG_SCHEMA = """cycle_date date, rows_read bigint, keyless bigint, superseded bigint, current_rows bigint,
             inserted bigint, updated bigint, deleted bigint, unchanged bigint"""

OPERATIONS = {
    "inserted": "'I'",
    "updated": "'U'",
    "deleted": "'D'",
    "unchanged": "NULL",
}


class SnapshotRotation:
    """Manage the ``current``, ``previous``, ``delta``, ``eod`` and ``run_log`` folders of one table.

    A cycle is committed by its run log entry, which is written after the delta and history are published
    and before ``current`` is renamed to ``previous``. A run interrupted before the commit reruns the cycle
    against the unchanged previous snapshot; one interrupted after the commit only completes the rename.
    """

    def __init__(self, spark: SparkSession, folder: str, columns: SnapshotColumns):
        self._spark = spark
        self._folder = folder
        self._columns = columns
        self._storage = Storage(spark, folder)

    def finished_cycles(self) -> list[date]:
        log_files = self._storage.find(f"{self._folder}/run_log", "*.json")
        return [date.fromisoformat(name.removesuffix(".json")) for name in log_files]

    def log(self) -> DataFrame:
        return self._spark.read.json(
            escape_glob(f"{self._folder}/run_log"), schema=RUN_LOG_SCHEMA
        )

    def run(self, snapshots_df: DataFrame, cycles: Sequence[date]) -> None:
        """Process the uncommitted ``cycles`` in date order, staging ``snapshots_df`` once for all of them."""
        committed_cycles = self.finished_cycles()
        if committed_cycles and self._storage.exists(
            f"{self._folder}/current/cycle_date={committed_cycles[-1]}"
        ):
            self._make_current_previous()
        for name in ("current", "previous", "run_log"):
            self._storage.make_folder(f"{self._folder}/{name}")
        pending_cycles = sorted(set(cycles) - set(committed_cycles))
        if not pending_cycles:
            return
        if committed_cycles and pending_cycles[0] < committed_cycles[-1]:
            raise ValueError(
                f"cycle {pending_cycles[0]} precedes the finished cycle {committed_cycles[-1]}"
            )
        staging_dir = run_folder(f"{self._folder}/cycles")
        counts_by_cycle = self._stage(
            snapshots_df.where(snapshots.in_cycles(pending_cycles)), staging_dir
        )
        for cycle in pending_cycles:
            self._run_cycle(
                cycle, snapshots_df, staging_dir, *counts_by_cycle.get(cycle, (0, 0))
            )

    def _stage(
        self, snapshots_df: DataFrame, staging_dir: str
    ) -> dict[date, tuple[int, int]]:
        """Stage each cycle's current snapshot and history copy, and return its total and missing-key row counts."""

        def write_staged_snapshots() -> None:
            resolved_df = snapshots.resolve_corrections(snapshots_df, self._columns)
            resolved_df.write.parquet(
                f"{staging_dir}/current", partitionBy="cycle_date"
            )
            staged_df = read_parquet(
                self._spark, f"{staging_dir}/current", snapshots_df.schema
            )
            staged_df.write.parquet(
                f"{staging_dir}/eod", partitionBy="cycle_date", compression="snappy"
            )

        counts_df = sql(
            f"SELECT cycle_date, count(*), count_if(NOT {self._columns.has_key}) FROM received GROUP BY cycle_date",
            received=snapshots_df,
        )
        _, counts = run_concurrently(
            self._spark,
            write_staged_snapshots,
            lambda: collect_bounded(counts_df, MAX_CYCLES, "cycles"),
        )
        return {
            cycle: (rows_read, missing_key_count)
            for cycle, rows_read, missing_key_count in counts
        }

    def _run_cycle(
        self,
        cycle: date,
        snapshots_df: DataFrame,
        staging_dir: str,
        rows_read: int,
        missing_key_count: int,
    ) -> None:
        partition = f"cycle_date={cycle}"
        backup_dir = f"{staging_dir}/replaced/{cycle}"
        self._storage.move(f"{self._folder}/current", f"{backup_dir}/unfinished")
        swap_folder(
            self._storage,
            f"{staging_dir}/current/{partition}",
            f"{self._folder}/current/{partition}",
            f"{backup_dir}/current",
        )
        operation_counts = self._write_delta(
            snapshots_df, f"{staging_dir}/delta/{partition}"
        )
        for name in ("delta", "eod"):
            swap_folder(
                self._storage,
                f"{staging_dir}/{name}/{partition}",
                f"{self._folder}/{name}/{partition}",
                f"{backup_dir}/{name}",
            )
        current_row_count = (
            operation_counts["inserted"]
            + operation_counts["updated"]
            + operation_counts["unchanged"]
        )
        log_entry = {
            "cycle_date": str(cycle),
            "rows_read": rows_read,
            "keyless": missing_key_count,
            "superseded": rows_read - missing_key_count - current_row_count,
            "current_rows": current_row_count,
            **operation_counts,
        }
        self._storage.create(f"{staging_dir}/{cycle}.json", json.dumps(log_entry))
        self._storage.move(
            f"{staging_dir}/{cycle}.json", f"{self._folder}/run_log/{cycle}.json"
        )
        self._make_current_previous()

    def _write_delta(self, snapshots_df: DataFrame, delta_path: str) -> dict[str, int]:
        current_df, previous_df = (
            read_parquet(self._spark, f"{self._folder}/{name}", snapshots_df.schema)
            for name in ("current", "previous")
        )
        observation = Observation()
        metrics = [
            expr(f"count_if(datalake_operation <=> {code}) AS {name}")
            for name, code in OPERATIONS.items()
        ]
        diff_df = snapshots.compare_snapshots(
            current_df, previous_df, self._columns
        ).observe(observation, *metrics)
        changes_df = diff_df.where("datalake_operation IS NOT NULL")
        changes_df.selectExpr(
            "*", f"{quote(run_timestamp())} AS datalake_timestamp"
        ).write.parquet(delta_path)
        return observation.get

    def _make_current_previous(self) -> None:
        previous_dir = f"{self._folder}/previous"
        swap_folder(
            self._storage,
            f"{self._folder}/current",
            previous_dir,
            f"{run_folder(previous_dir)}/replaced",
        )
        self._storage.make_folder(f"{self._folder}/current")


def snapshot_rotation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cycle: date | None = None,
) -> DataFrame:
    """Load each cycle's snapshot, write its delta and history, then rotate it to ``previous``.

    Processes the given ``cycle``, or all uncommitted cycles, and returns the run log.
    """
    policies_df = read_input(spark, data_dir, "policy_snapshots")
    rotation = SnapshotRotation(
        spark, output_folder(spark, out_dir, "snapshot_rotation"), POLICY_COLUMNS
    )
    rotation.run(policies_df, [cycle] if cycle else snapshots.cycles_of(policies_df))
    return rotation.log()


def merge_deltas(
    deltas_df: DataFrame, cycles: Sequence[date], folder: str, columns: SnapshotColumns
) -> DataFrame:
    """Merge each cycle's delta exactly once into the table in ``folder``, and return that table.

    Each merge commits a version derived from its cycle date, and cycles up to the latest version are skipped.
    A merge reads and writes only the buckets that contain the delta's keys.
    """
    schema_df = deltas_df.selectExpr(
        *map(identifier, (*columns.keys, *columns.business)),
        "cycle_date AS inserted_cycle",
        "cycle_date AS changed_cycle",
        "0 AS updates",
    )
    table = BucketedTable(
        deltas_df.sparkSession, folder, schema_df.schema, columns.keys
    )
    committed_version = table.manifest().version
    for cycle in sorted(cycles):
        version = int(f"{cycle:%Y%m%d}")
        if version > committed_version:
            cycle_delta_df = deltas_df.where(snapshots.in_cycles([cycle]))
            table.merge(
                cycle_delta_df,
                partial(snapshots.apply_delta, delta=cycle_delta_df, columns=columns),
                version,
            )
    return table.read()


def cdc_merge_restart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge each cycle's delta into a stored table exactly once, across a simulated restart.

    The merge into ``merged`` stops after the middle cycle. It then resumes from the stored state with
    that cycle resubmitted, as it might be on a scheduler retry.
    """
    output_path = output_folder(spark, out_dir, "cdc_merge_restart")
    policies_df = read_input(spark, data_dir, "policy_snapshots")
    cycles = snapshots.cycles_of(policies_df)
    deltas_df = write_table(
        snapshots.cycle_changes(policies_df, POLICY_COLUMNS, cycles),
        f"{output_path}/delta",
        ["cycle_date"],
    )
    restart_index = len(cycles) // 2
    merge_deltas(
        deltas_df, cycles[: restart_index + 1], f"{output_path}/merged", POLICY_COLUMNS
    )
    return merge_deltas(
        deltas_df, cycles[restart_index:], f"{output_path}/merged", POLICY_COLUMNS
    )
