import re
from collections import Counter
from types import SimpleNamespace

from tests.models.common import try_cast, dirname, group_by, model, basename, real_date
from tests.models.documents import (
    catalog_name,
    sql_type,
    flatten_layouts,
    variant_folder,
)
from tests.models.landing import NAME

EXCLUDED_COLUMNS = {"CycleDate", "RecType", "MRRecNum", "RecNum", "StartBytePos"}


def parse_row(header, line):
    return dict(reversed(list(zip(header, line.split("\t")))))


def files(tables):
    for path, lines in sorted(
        group_by(tables.lake_lines, lambda row: row.file_path).items()
    ):
        header = next((row.line.split("\t") for row in lines if row.line_no == 1), None)
        data = sorted((row.line_no, row.line) for row in lines if row.line_no > 1)
        rows = [
            (line_no, line, parse_row(header or [], line))
            for line_no, line in data
            if line
        ]
        yield SimpleNamespace(
            path=path, table=lines[0].table_name, header=header, data=data, rows=rows
        )


def pairs(tables):
    return [
        (row.applies_to, row.setting_value)
        for row in tables.lake_settings
        if row.setting == "diff_pair"
    ]


def live_folders(tables):
    """Yield ``(document, table, variant, files)`` for the current and previous folders of each live table."""
    by_folder = group_by(files(tables), lambda file: dirname(file.path))
    for document in tables.feeds("binary").values():
        for table in flatten_layouts(document):
            for variant in ("current", "previous"):
                yield document, table, variant, by_folder[
                    variant_folder(table, variant)
                ]


def key_names(columns):
    indexes = sorted(
        (name for name in columns if name.startswith("subIndex_")),
        key=lambda name: int(name[9:]),
    )
    return (
        sorted(name for name in columns if "MRID" in name)
        + [name for name in columns if name == "SeqNum"]
        + indexes
    )


@model
def snapshot_diff_rows(tables):
    by_table = group_by(files(tables), lambda file: file.table)
    for current, previous in pairs(tables):
        new, old = (
            Counter(line for file in by_table[name] for _, line in file.data)
            for name in (current, previous)
        )
        yield from (
            (current, "current", line, new[line]) for line in new.keys() - old.keys()
        )
        yield from (
            (current, "previous", line, old[line]) for line in old.keys() - new.keys()
        )


@model
def snapshot_diff(tables):
    by_table = group_by(
        (file for file in files(tables) if file.header), lambda file: file.table
    )
    counts = Counter(row[:2] for row in snapshot_diff_rows(tables))
    for current, previous in pairs(tables):
        column_counts = [
            max((len(file.header) for file in by_table[name]), default=0)
            for name in (current, previous)
        ]
        added = counts[current, "current"]
        removed = counts[current, "previous"]
        if 0 in column_counts or column_counts[0] != column_counts[1]:
            yield current, previous, None, None, "Failed"
        else:
            yield current, previous, added, removed, (
                "Not-Matching" if added or removed else "Matching"
            )


@model
def cdc_delta_tables(tables):
    valid_files = (
        file for file in files(tables) if file.header and file.path.endswith(".tab")
    )
    by_table = group_by(valid_files, lambda file: file.table)
    for current, previous in pairs(tables):
        columns = {
            name
            for file in by_table[current] + by_table[previous]
            for name in file.header
        }
        new, old = {}, {}
        for snapshot, table in ((new, current), (old, previous)):
            for _, _, cells in (row for file in by_table[table] for row in file.rows):
                key = [cells.get(name) for name in key_names(columns)]
                if all(key):
                    snapshot["|".join(key)] = cells
        yield from ((current, key, "I", None) for key in new.keys() - old.keys())
        yield from ((current, key, "D", None) for key in old.keys() - new.keys())
        for key in new.keys() & old.keys():
            changed = sorted(
                c
                for c in columns - EXCLUDED_COLUMNS
                if new[key].get(c, "") != old[key].get(c, "")
            )
            if changed:
                yield current, key, "U", ",".join(changed)


@model
def lake_key_checks(tables):
    keyed_tables = {}
    for table, table_files in group_by(
        (f for f in files(tables) if f.header), lambda f: f.table
    ).items():
        key_columns = key_names({name for file in table_files for name in file.header})
        rows = [
            (tuple(map(cells.get, key_columns)), line)
            for file in table_files
            for _, line, cells in file.rows
        ]
        keyed_tables[table] = (
            key_columns,
            len(rows),
            group_by((row for row in rows if all(row[0])), lambda row: row[0]),
        )
    for table, (key_columns, row_count, by_key) in keyed_tables.items():
        orphans = None
        if any(name.startswith("subIndex_") for name in key_columns):
            parents = keyed_tables.get(table.rpartition("_")[0], (None, None, {}))[2]
            orphans = sum(
                len(rows) for key, rows in by_key.items() if key[:-1] not in parents
            )
        duplicates = [rows for rows in by_key.values() if len(rows) > 1]
        conflicts = sum(len(set(rows)) > 1 for rows in duplicates)
        yield table, row_count, row_count - sum(map(len, by_key.values())), len(
            duplicates
        ), conflicts, orphans


def is_castable(value, type_name):
    if type_name.startswith("varchar"):
        return len(value) <= int(type_name[8:-1])
    return type_name == "string" or try_cast(value, type_name) is not None


@model
def lake_type_checks(tables):
    for _, table, _, folder_files in live_folders(tables):
        for name, table_files in group_by(
            (f for f in folder_files if f.header and f.rows), lambda f: f.table
        ).items():
            for column in table.columns:
                cells = [
                    row[2].get(column["Element"], "")
                    for file in table_files
                    for row in file.rows
                ]
                invalid = sum(
                    not is_castable(cell, sql_type(column)) for cell in cells if cell
                )
                yield name, column["Element"], sql_type(column), len(
                    cells
                ), cells.count(""), invalid, max(map(len, cells))


@model
def lake_header_checks(tables):
    for _, table, _, folder_files in live_folders(tables):
        for file in folder_files:
            if file.header and file.header != table.names:
                missing = [name for name in table.names if name not in file.header]
                unexpected = [name for name in file.header if name not in table.names]
                positions = [
                    table.names.index(name)
                    for name in file.header
                    if name in table.names
                ]
                yield file.path, file.table, missing, unexpected, positions != sorted(
                    positions
                )


@model
def pipe_export(tables):
    for row in tables.lake_lines:
        cells = [
            '"' + c.replace('"', '""') + '"' if "|" in c or '"' in c else c
            for c in row.line.split("\t")
        ]
        if row.line:
            yield row.file_path, row.line_no, row.table_name, "|".join(cells)


@model
def eod_assemble(tables):
    seen = set()
    for document, table, _, folder_files in live_folders(tables):
        for file in folder_files:
            key = document["FileName"], table.table_id, basename(file.path)
            if file.header and file.path.endswith(".tab") and key not in seen:
                seen.add(key)
                for line_no, _, cells in file.rows:
                    line = "\t".join(cells.get(name, "") for name in table.names)
                    yield *key, line_no, real_date(cells.get("CycleDate", "")), line


def delivered_files(tables):
    """Yield load metadata for each live table file that follows the load file naming convention."""
    sizes = Counter()
    for row in tables.lake_lines:
        sizes[row.file_path] += len(row.line.encode()) + 1
    for document, table, variant, folder_files in live_folders(tables):
        for file in folder_files:
            if (match := NAME.fullmatch(basename(file.path))) and real_date(match[5]):
                non_empty_counts = [
                    sum(bool(cells.get(name)) for name in table.names)
                    for _, _, cells in file.rows
                ]
                metadata = {
                    "series": (document["FileName"], table.table_id),
                    "origin": variant,
                    "load": match[1],
                }
                yield SimpleNamespace(
                    **metadata,
                    size=sizes[file.path],
                    filled=non_empty_counts if file.header else [],
                )


def route_loads(input_files, origins):
    for series, series_files in group_by(input_files, lambda file: file.series).items():
        baseline_bytes, baseline_day = 0, None
        loads = group_by(
            series_files,
            lambda file: (file.load[-15:], origins.index(file.origin), file.load),
        )
        for (timestamp, origin_index, name), load_files in sorted(loads.items()):
            total_bytes = sum(f.size for f in load_files)
            non_empty_counts = [n for f in load_files for n in f.filled]
            is_partial = 100 * baseline_bytes > 110 * total_bytes
            route = (
                "Duplicate"
                if timestamp[:8] == baseline_day
                else "Partial" if is_partial else "EOD"
            )
            eod_counts = non_empty_counts if route == "EOD" else []
            yield *series, origins[origin_index], name, total_bytes, route, len(
                eod_counts
            ), sum(eod_counts)
            if not is_partial:
                baseline_bytes = total_bytes
                baseline_day = timestamp[:8]


@model
def eod_routed_build(tables):
    return route_loads(delivered_files(tables), ["previous", "current"])


@model
def manifest_read(tables):
    for document, table, variant, folder_files in live_folders(tables):
        prefix = f"{variant_folder(table, variant)}/{document['Company']}_{document['FileName']}_{table.table_id}_"
        matched = [
            file
            for file in folder_files
            if re.fullmatch(re.escape(prefix) + r"[^/]*\.tab", file.path)
        ]
        counts = (
            len(matched),
            sum(len(file.data) for file in matched),
            len(folder_files) - len(matched),
        )
        yield document[
            "FileName"
        ], table.table_id, variant, prefix + "*.tab", *counts, (
            "ok" if matched else "failed"
        )


@model
def register_lake_tables(tables):
    for _, table, variant, folder_files in live_folders(tables):
        rows = [
            line.split("\t")
            for f in folder_files
            if f.path.endswith(".tab")
            for _, line in f.data
            if line
        ]
        cells = (dict(zip(table.names, row)).get("RecNum", "") for row in rows)
        rec_nums = [
            int(cell)
            for cell in cells
            if re.fullmatch("[0-9]+", cell) and int(cell) < 2**63
        ]
        yield catalog_name(tables, table, variant[:4]).lower(), len(table.names), len(
            rows
        ), max(rec_nums, default=None)


def column_values(tables):
    """Return the non-empty values grouped by ``(table, column)``."""
    cells = (
        (f.table, *cell)
        for f in files(tables)
        for row in f.rows
        for cell in row[2].items()
        if cell[1]
    )
    return {
        key: [cell[2] for cell in group]
        for key, group in group_by(cells, lambda cell: cell[:2]).items()
    }
