"""Jobs driven by generated change data capture (CDC) configs and a table pair file, as a data team would supply."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from ironferry.operators import capture, catalog, nesting
from ironferry.operators.capture import CdcTableConfig
from ironferry.operators.lake_diff import DELTA_COLUMNS
from ironferry.operators.lake_rows import LAKE_VARIANTS
from ironferry.sinks.bucketed import BucketedTable
from ironferry.sinks.catalog import write_scripts
from ironferry.sinks.files import (
    indent_documents,
    safe_path,
    write_generated,
    write_ordered,
)
from ironferry.sinks.table_sets import staged_by, write_parquet_tables
from ironferry.sinks.tables import write_report, write_table
from ironferry.sources.config import (
    read_live_tables,
    read_control_files,
    read_feeds,
    read_pairs,
    read_settings,
)
from ironferry.sources.inputs import read_lake_folder_lines
from ironferry.workspace import (
    collect_bounded,
    run_concurrently,
    materialize,
    output_folder,
    run_timestamp,
)


def load_cdc_configs(
    spark: SparkSession, data_dir: str, out: str, config: str | None = None
) -> list[CdcTableConfig]:
    """Load table configs from a file or folder. If ``config`` is omitted, generate them in ``configs`` first."""
    if config is None:
        entries = catalog.cdc_entries(
            read_live_tables(spark, data_dir), read_settings(spark, data_dir)
        )
        write_generated(
            indent_documents(catalog.cdc_documents(entries)), config := f"{out}/configs"
        )
    if not (tables := capture.parse_configs(read_control_files(spark, config))):
        raise ValueError(f"{config} names no table")
    return tables


def read_rows(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[CdcTableConfig],
    variants: Sequence[str] = LAKE_VARIANTS,
) -> tuple[DataFrame, DataFrame]:
    """Return the file listing and typed rows for the given tables and variants."""
    lines = read_lake_folder_lines(
        spark,
        data_dir,
        (table.folder(variant) for table in tables for variant in variants),
    )
    files = capture.list_table_files(lines, tables, variants)
    return files, capture.parse_typed_rows(lines, files, tables)


def _write_deltas(
    latest_rows: DataFrame, tables: Sequence[CdcTableConfig], out: str
) -> list[DataFrame]:
    """Write each table's typed changes to its delta folder, write the DDL, and return the deltas read from storage."""
    spark = latest_rows.sparkSession

    def write_changes() -> list[DataFrame]:
        staged = staged_by(
            capture.detect_changes(latest_rows, tables, run_timestamp()).drop("key"),
            "table_no",
        )
        deltas_by_folder = {
            table.folder("delta"): table.typed(
                staged.where(f"table_no = {table_no}"), *DELTA_COLUMNS
            )
            for table_no, table in enumerate(tables)
        }
        return list(write_parquet_tables(spark, deltas_by_folder, out).values())

    keyless = capture.described(capture.keyless_rows(latest_rows), tables)
    definitions = [
        table.delta_definition(f"{out}/{safe_path(table.folder('delta'))}")
        for table in tables
    ]
    return run_concurrently(
        spark,
        write_changes,
        lambda: write_table(keyless, f"{out}/keyless"),
        lambda: write_scripts(spark, definitions, f"{out}/definitions/delta"),
    )[0]


def cdc_from_config(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: str | None = None,
) -> DataFrame:
    """Capture changes using the configured folders, delimiter, keys, excluded columns and casts.

    ``config`` is a config file or folder, possibly edited by hand; if omitted, one config per feed is generated in
    ``configs``. Writes a typed Parquet table to each table's delta folder under ``out_dir`` and its DDL script to
    ``definitions``. The result is read from those tables. Rows with an incomplete key are quarantined in ``keyless``.
    """
    out = output_folder(spark, out_dir, "cdc_from_config")
    tables = load_cdc_configs(spark, data_dir, out, config)
    _, rows = read_rows(spark, data_dir, tables)
    delta = capture.union_as_cells(
        _write_deltas(materialize(capture.latest_rows_by_key(rows)), tables, out),
        tables,
        *DELTA_COLUMNS,
    )
    return capture.described(delta, tables).selectExpr(
        "table_name",
        "array_join(key, '|') AS row_key",
        "datalake_operation",
        "row_text",
        "datalake_timestamp",
    )


def _load_table_pairs(
    spark: SparkSession, data_dir: str, out: str, pair_file: str | None
) -> list[tuple[str, str]]:
    """Load table pairs from ``pair_file``. If it is None, generate ``pairs/pairs.txt`` first."""
    if pair_file is None:
        pairs = catalog.table_pairs(
            read_live_tables(spark, data_dir), read_settings(spark, data_dir)
        )
        lines = pairs.selectExpr(
            "'pairs.txt' AS path", r"concat(curr_table, '\t', prev_table) AS line"
        )
        write_ordered(lines, pair_file := f"{out}/pairs", order=["line"])
    return read_pairs(spark, pair_file)


def _apply_deltas(
    latest_rows: DataFrame, tables: Sequence[CdcTableConfig], out: str
) -> DataFrame:
    """Write the deltas, apply them to the target tables, and return the updated tables read from storage.

    Each version is labelled with a content digest. If a target matches the snapshot in its previous folder, the delta
    is merged into the affected buckets only. An up-to-date target is skipped. Any other target is rebuilt from the
    previous snapshot and the delta.
    """
    spark = latest_rows.sparkSession
    deltas, digest_rows = run_concurrently(
        spark,
        lambda: _write_deltas(latest_rows, tables, out),
        lambda: collect_bounded(
            capture.compute_state_digests(latest_rows, tables),
            len(tables),
            "captured tables",
        ),
    )
    states = {table_no: state for table_no, *state in digest_rows}
    targets, merges, rebuilds = [], [], {}
    for table_no, (table, delta) in enumerate(zip(tables, deltas)):
        schema, (row_count, *digests) = delta.drop(*DELTA_COLUMNS).schema, states.get(
            table_no, (0, "", "")
        )
        old_label, new_label = (
            f"{digest} {','.join(table.stored_keys)} {schema.simpleString()}"
            for digest in digests
        )
        target = BucketedTable(
            spark,
            f"{out}/rolled/{safe_path(table.folder('previous'))}",
            schema,
            table.stored_keys,
        )
        targets.append(target)
        if (stored_label := target.manifest().label) == old_label != new_label:
            merges.append(
                partial(
                    target.merge,
                    delta,
                    partial(capture.with_delta, table, delta),
                    label=new_label,
                )
            )
        elif stored_label != new_label:
            rebuilds[table_no] = partial(
                target.replace, expected_rows=row_count, label=new_label
            )

    def rebuild_table(table_no: int) -> None:
        previous = tables[table_no].typed(staged.where(f"table_no = {table_no}"))
        rebuilds[table_no](
            capture.with_delta(tables[table_no], deltas[table_no], previous)
        )

    if rebuilds:
        previous_rows = latest_rows.where(
            latest_rows.table_no.isin(list(rebuilds))
        ).where("keyless_at IS NULL AND old IS NOT NULL")
        staged = staged_by(
            previous_rows.selectExpr("table_no", "old AS cells"), "table_no"
        )
    run_concurrently(
        spark, *merges, *(partial(rebuild_table, table_no) for table_no in rebuilds)
    )
    return capture.union_as_cells(
        run_concurrently(spark, *(target.read for target in targets)), tables
    )


def lake_roll_forward(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pair_file: str | None = None,
    config: str | None = None,
) -> DataFrame:
    """Update every previous table by applying its delta, and verify the result with a diff before and after.

    Writes the same outputs as ``cdc_from_config``, plus comparison results and failure reasons to ``diff_before`` and
    ``diff_after``. The updated tables are bucketed by key under ``rolled``, so the next run rewrites only the buckets
    affected by its delta. Table pairs come from ``pair_file``, such as the output of ``table_pair_list``; if omitted,
    a pair file is generated in ``pairs``.
    """
    out = output_folder(spark, out_dir, "lake_roll_forward")
    tables, pairs = run_concurrently(
        spark,
        lambda: load_cdc_configs(spark, data_dir, out, config),
        lambda: _load_table_pairs(spark, data_dir, out, pair_file),
    )
    files, rows = read_rows(spark, data_dir, tables)
    input_snapshots = set(
        map(tuple, files.select("table_no", "is_current").distinct().collect())
    )

    def compare(
        stage: str, snapshot_rows: DataFrame, available_snapshots: set[tuple[int, bool]]
    ) -> DataFrame:
        diff = materialize(
            capture.compare_table_pairs(
                snapshot_rows, tables, pairs, available_snapshots
            ).coalesce(1)
        )
        write_report(diff, f"{out}/diff_{stage}", null="NA")
        return diff.selectExpr(
            "curr_table", f"'{stage}' AS stage", "* EXCEPT (curr_table, reason)"
        )

    def apply_deltas_and_compare() -> DataFrame:
        updated_rows = _apply_deltas(
            materialize(capture.latest_rows_by_key(rows)), tables, out
        ).selectExpr("*", "false AS is_current")
        snapshot_rows = (
            rows.where("is_current").drop("origin").unionByName(updated_rows)
        )
        return compare(
            "after",
            snapshot_rows,
            input_snapshots | {(table_no, False) for table_no in range(len(tables))},
        )

    return DataFrame.union(
        *run_concurrently(
            spark,
            lambda: compare("before", rows, input_snapshots),
            apply_deltas_and_compare,
        )
    )


def nested_record_rebuild(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild nested records from the current parent and child tables, and report records with incomplete groups.

    Writes a typed table with nested arrays per record type to ``records/<feed>/<table id>``. Child rows with no
    matching record are quarantined in ``orphans``, and rows with an incomplete key in ``keyless``.
    """
    out = output_folder(spark, out_dir, "nested_record_rebuild")
    tables = load_cdc_configs(spark, data_dir, out)
    configured_folders = {table.trigger_folder for table in tables}
    layouts = (
        layout
        for feed in read_feeds(spark, data_dir, "binary")
        for layout in feed.record_types
    )
    roots = [
        nesting.Level.of(layout, tables)
        for layout in layouts
        if layout.folder("current") in configured_folders
    ]
    latest_rows = materialize(
        capture.latest_rows_by_key(read_rows(spark, data_dir, tables, ["current"])[1])
    )
    rows = latest_rows.where("keyless_at IS NULL").selectExpr(
        "table_no", "key", "new AS cells"
    )
    orphans = nesting.find_orphan_keys(rows, roots)
    grouped_rows = staged_by(
        nesting.group_record_rows(rows.join(orphans, orphans.columns, "anti"), roots),
        "root_no",
    )
    nested = [nesting.build_nested_records(grouped_rows, root) for root in roots]
    outputs = {
        f"{root.layout.feed}/{root.layout.table_id}": df.select("record.*")
        for root, df in zip(roots, nested)
    }
    run_concurrently(
        spark,
        lambda: write_parquet_tables(spark, outputs, f"{out}/records"),
        lambda: write_table(
            capture.described(rows.join(orphans, orphans.columns, "semi"), tables),
            f"{out}/orphans",
        ),
        lambda: write_table(
            capture.described(capture.keyless_rows(latest_rows), tables),
            f"{out}/keyless",
        ),
    )
    return reduce(DataFrame.union, map(nesting.summarise_records, nested, roots))
