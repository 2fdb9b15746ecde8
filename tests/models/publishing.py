from collections import Counter

from tests.models.capture import delta, build_typed_tables
from tests.models.common import try_cast, group_by, model, basename, real_date
from tests.models.documents import catalog_name, typed
from tests.models.lake import eod_routed_build, live_folders
from tests.models.landing import NAME
from tests.models.records import RecordDecoder, load_layouts, total
from tests.models.text_feeds import delimited_load


def column_stats(rows, column):
    values = [row[column] for row in rows if row[column] is not None]
    return (
        len(rows),
        len(values),
        total(len(value) if isinstance(value, str) else value for value in values),
    )


def history_stats(table_name, variant, casts, by_cycle):
    for cycle, raw_rows in by_cycle.items():
        for column, cast in casts.items():
            raw_values = (cells.get(column, "") for cells in raw_rows)
            rows = [
                {column: try_cast(value, cast) if cast else value or None}
                for value in raw_values
            ]
            if column not in ("CycleDate", "RunDate"):
                yield table_name.lower(), cycle, column, variant, *column_stats(
                    rows, column
                )


def cycle_of(cells):
    return cells["CycleDate"] if real_date(cells.get("CycleDate", "")) else ""


@model
def publish_history_tables(tables):
    eod_loads = {load[:4] for load in eod_routed_build(tables) if load[5] == "EOD"}
    for series, folders in group_by(
        live_folders(tables), lambda x: (x[0]["FileName"], x[1].table_id)
    ).items():
        raw_rows = [
            cells
            for _, _, variant, folder_files in folders
            for f in folder_files
            if f.header
            and (match := NAME.fullmatch(basename(f.path)))
            and (*series, variant, match[1]) in eod_loads
            for _, _, cells in f.rows
        ]
        table, by_cycle = folders[0][1], group_by(raw_rows, cycle_of)
        casts = {column: cast for column, _, cast, _ in typed(tables, table)}
        month_end_cycles = {
            cycle[:6]: cycle for cycle in sorted(by_cycle) if cycle
        }.values()
        month_end_rows = {cycle: by_cycle[cycle] for cycle in month_end_cycles}
        yield from history_stats(
            catalog_name(tables, table, "eod"), "eod", casts, by_cycle
        )
        yield from history_stats(
            catalog_name(tables, table, "peom"),
            "history/eom-parquet",
            casts,
            month_end_rows,
        )
    for feed, document in tables.feeds("delimited").items():
        loaded_lines = (
            line
            for line in delimited_load(tables)
            if (line[2], line[4]) == (feed, "loaded")
        )
        columns = document["Elements"]
        raw_rows = [
            dict(zip(columns, [f"{line[3]:%Y%m%d}", "", *line[5], line[6] or ""]))
            for line in loaded_lines
        ]
        casts = {column: document["TypeCast"].get(column) for column in columns}
        table_name = f"dl_{document['Company']}_desk.hist_{feed}"
        yield from history_stats(
            table_name, "history", casts, group_by(raw_rows, cycle_of)
        )


@model
def publish_delta_tables(tables):
    for typed_table in build_typed_tables(tables).values():
        for operation, changes in group_by(
            delta(typed_table), lambda change: change[1]
        ).items():
            for column in typed_table.table.names:
                stats = column_stats([row for _, _, row in changes], column)
                yield catalog_name(
                    tables, typed_table.table, "delta"
                ).lower(), operation, column, *stats, len(changes)


def decoded_totals(records, layouts):
    """Return ``(feed, cycle, table id, row count, total, record type)`` tuples for a full load using ``layouts``."""
    row_counts, numbers = Counter(), []
    for record in records:
        partition, elements = (record.feed, record.cycle_date), layouts.get(
            (record.feed, record.rec_type)
        )
        decoder = (
            elements
            and record.body is not None
            and RecordDecoder(elements, record.body)
        )
        if not decoder or any(field.error for field in decoder.values):
            row_counts[*partition, "quarantine", None] += 1
            continue
        rec_type = record.rec_type.strip()
        row_counts.update(
            {
                (*partition, rec_type + suffix, record.rec_type): n
                for suffix, n in decoder.rows.items()
            }
        )
        numbers += [
            ((*partition, rec_type + field.suffix), field.number or 0)
            for field in decoder.values
        ]
    by_table = group_by(numbers, lambda x: x[0])
    return [
        (*key[:3], count, total(n for _, n in by_table[key[:3]]), key[3])
        for key, count in row_counts.items()
    ]


def rollout_totals(records, old_layouts, new_layouts):
    for *totals, _ in decoded_totals(records, old_layouts):
        yield "before", *totals, False
    for feed, *totals, rec_type in decoded_totals(records, new_layouts):
        yield "after", feed, *totals, old_layouts.get(
            (feed, rec_type)
        ) != new_layouts.get((feed, rec_type))


@model
def reprocess_record_types(tables):
    return rollout_totals(
        tables.split_records, load_layouts(tables), load_layouts(tables)
    )
