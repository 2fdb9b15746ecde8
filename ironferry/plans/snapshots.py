"""Jobs that derive changes and history from the full snapshots of all cycles."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ironferry.operators import snapshots
from ironferry.operators.policies import POLICY_COLUMNS
from ironferry.sinks.tables import write_partitions, write_table
from ironferry.sources.inputs import read_input
from ironferry.sql import quote
from ironferry.storage import Storage
from ironferry.workspace import run_concurrently, output_folder, run_timestamp


def _read_policy_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "policy_snapshots")


def _list_stored_cycles(spark: SparkSession, folder: str, pattern: str) -> set[date]:
    return {
        date.fromisoformat(name.rpartition("=")[2])
        for name in Storage(spark, folder).find(folder, pattern)
    }


def cdc_cycle_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill the delta table with all inserts, updates and deletes between consecutive snapshots.

    Writes changes to ``delta``, partitioned by cycle date, and rows with an incomplete key to ``quarantine``.
    """
    output_path = output_folder(spark, out_dir, "cdc_cycle_changes")
    policies_df = _read_policy_snapshots(spark, data_dir)

    def write_delta() -> DataFrame:
        changes_df = snapshots.cycle_changes(
            policies_df, POLICY_COLUMNS, snapshots.cycles_of(policies_df)
        )
        timestamped_df = changes_df.selectExpr(
            "*", f"{quote(run_timestamp())} AS datalake_timestamp"
        )
        return write_table(
            timestamped_df.hint("rebalance", "cycle_date"),
            f"{output_path}/delta",
            ["cycle_date"],
        )

    missing_key_df = policies_df.where(f"NOT {POLICY_COLUMNS.has_key}")
    return run_concurrently(
        spark,
        write_delta,
        lambda: write_table(missing_key_df, f"{output_path}/quarantine"),
    )[0]


def version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build SCD Type 2 history from the snapshots: one row per record version, with the cycles it was valid for."""
    policies_df = _read_policy_snapshots(spark, data_dir)
    changes_df = snapshots.cycle_changes(
        policies_df, POLICY_COLUMNS, snapshots.cycles_of(policies_df)
    )
    return snapshots.versions(changes_df, POLICY_COLUMNS)


def month_end_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the latest full snapshot of each month.

    ``month_end`` is partitioned by month and cycle date. A later cycle replaces an earlier one in the
    same month, but never the reverse. The result is read back from that table.
    """
    folder = f"{output_folder(spark, out_dir, 'month_end_history')}/month_end"
    policies_df = _read_policy_snapshots(spark, data_dir)
    cycles = [
        *snapshots.cycles_of(policies_df),
        *_list_stored_cycles(spark, folder, "month_end=*/cycle_date=*"),
    ]
    month_end_df = snapshots.month_end_snapshots(policies_df, POLICY_COLUMNS, cycles)
    return write_partitions(month_end_df, folder, ["month_end", "cycle_date"], depth=1)


def column_change_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile which columns cause each cycle's updates, to help tune the compare and exclude lists."""
    policies_df = _read_policy_snapshots(spark, data_dir)
    return snapshots.change_profile(
        policies_df, POLICY_COLUMNS, snapshots.cycles_of(policies_df)
    )


def approx_snapshot_overlap(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    refresh_from: date | None = None,
) -> DataFrame:
    """Estimate how much any two cycles differ, using one compact sketch per cycle.

    Scans only cycles missing from ``summaries`` and those on or after ``refresh_from``, which may
    have late-arriving rows.
    """
    folder = f"{output_folder(spark, out_dir, 'approx_snapshot_overlap')}/summaries"
    policies_df = _read_policy_snapshots(spark, data_dir)
    skipped_cycles = [
        cycle
        for cycle in _list_stored_cycles(spark, folder, "cycle_date=*")
        if cycle < (refresh_from or date.max)
    ]
    new_sketches_df = snapshots.cycle_sketches(
        policies_df.where(f"NOT {snapshots.in_cycles(skipped_cycles)}"), POLICY_COLUMNS
    )
    sketches_df = write_partitions(new_sketches_df, folder, ["cycle_date"])
    return snapshots.sketch_overlaps(
        sketches_df, sorted(_list_stored_cycles(spark, folder, "cycle_date=*"))
    )
