"""Jobs that compare, validate and export the lake's tab-delimited files."""

from pyspark.sql import DataFrame, SparkSession

from ironferry.layouts import collect_tables
from ironferry.operators import lake_checks, lake_diff, lake_rows
from ironferry.sinks.files import write_parts
from ironferry.sinks.tables import write_report, write_table
from ironferry.sources.config import read_feeds, read_pairs, read_settings
from ironferry.sources.inputs import read_input
from ironferry.workspace import (
    run_concurrently,
    materialize,
    output_folder,
    run_timestamp,
)


def _read_lake_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "lake_lines")


def _read_diff_pairs(spark: SparkSession, data_dir: str) -> dict[str, str]:
    return read_settings(spark, data_dir).values("diff_pair")


def snapshot_diff(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pair_file: str | None = None,
) -> DataFrame:
    """Compare each current table with its previous snapshot in both directions and report the result.

    Table pairs come from the settings, or from a ``pair_file`` as written by ``table_pair_list``. A pair that cannot
    be compared is reported as failed without blocking the others. Writes the results to ``diff_report``.
    """
    output_path = output_folder(spark, out_dir, "snapshot_diff")
    table_pairs = (
        dict(read_pairs(spark, pair_file))
        if pair_file
        else _read_diff_pairs(spark, data_dir)
    )
    results_df = materialize(
        lake_diff.diff_verdicts(_read_lake_lines(spark, data_dir), table_pairs)
    )
    write_report(
        results_df.sortWithinPartitions("curr_table"),
        f"{output_path}/diff_report",
        null="NA",
    )
    return results_df


def snapshot_diff_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row-level diff: lines found only in the current table or only in the previous one."""
    return lake_diff.one_sided_lines(
        _read_lake_lines(spark, data_dir), _read_diff_pairs(spark, data_dir)
    )


def cdc_delta_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Capture the inserts, updates and deletes between each table's previous and current snapshots.

    Writes a delta table per pair to ``delta`` and rows with an incomplete key to ``quarantine``.
    """
    output_path = output_folder(spark, out_dir, "cdc_delta_tables")
    changes_df = materialize(
        lake_diff.capture_changes(
            _read_lake_lines(spark, data_dir),
            _read_diff_pairs(spark, data_dir),
            run_timestamp(),
        )
    )
    missing_key_df = changes_df.where("row_key IS NULL").selectExpr(
        "table_name", "keyless_at.*", "row_text"
    )
    run_concurrently(
        spark,
        lambda: write_parts(
            lake_diff.delta_lines(changes_df), f"{output_path}/delta", ".tab"
        ),
        lambda: write_table(missing_key_df, f"{output_path}/quarantine"),
    )
    return changes_df.where("row_key IS NOT NULL").drop(
        "row_text", "names", "keyless_at"
    )


def lake_key_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate tables for CDC: keys must be complete and unique, with no orphaned child rows."""
    return lake_checks.check_keys(_read_lake_lines(spark, data_dir))


def lake_type_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that would fail their column's cast or exceed its varchar length."""
    return lake_checks.check_types(
        _read_lake_lines(spark, data_dir),
        collect_tables(read_feeds(spark, data_dir, "binary")),
    )


def lake_header_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files whose header has missing, extra or reordered columns compared with the table layout."""
    return lake_checks.check_headers(
        _read_lake_lines(spark, data_dir),
        collect_tables(read_feeds(spark, data_dir, "binary")),
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality, to identify candidate keys and constant columns."""
    return lake_checks.estimate_column_cardinality(_read_lake_lines(spark, data_dir))


def pipe_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export every table as pipe-delimited text.

    Writes one folder per table to ``export``; each file starts with the header matching its rows.
    """
    output_path = output_folder(spark, out_dir, "pipe_export")
    delimited_df = lake_rows.to_pipe_delimited(_read_lake_lines(spark, data_dir))
    write_parts(
        lake_rows.pipe_outputs(delimited_df),
        f"{output_path}/export",
        ".txt",
        gather=False,
    )
    return delimited_df
