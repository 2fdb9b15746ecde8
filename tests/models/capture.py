import re
from decimal import Decimal
from types import SimpleNamespace

from tests.models.common import try_cast, model
from tests.models.documents import catalog_name, typed
from tests.models.lake import EXCLUDED_COLUMNS, live_folders


def text_of(value):
    if isinstance(value, Decimal):
        return f"{value if value else value.copy_abs():f}"
    return "" if value is None else str(value)


def build_typed_tables(tables):
    """Return each live table with, per variant, its typed ``rows`` (None if absent) and the ``last`` row per key."""
    result = {}
    for document, table, variant, folder_files in live_folders(tables):
        casts = {name: cast for name, _, cast, _ in typed(tables, table) if cast}
        files = [
            file for file in folder_files if file.header and file.path.endswith(".tab")
        ]
        rows = [
            {name: cells.get(name) or None for name in table.names}
            for file in files
            for _, _, cells in file.rows
        ]
        rows = [
            row
            | {name: try_cast(row[name] or "", cast) for name, cast in casts.items()}
            for row in rows
        ]
        rows_by_key = {tuple(row[name] for name in table.keys): row for row in rows}
        data = result.setdefault(
            (document["FileName"], table.table_id),
            SimpleNamespace(table=table, rows={}, last={}),
        )
        data.rows[variant] = rows if files else None
        data.last[variant] = {
            key: row for key, row in rows_by_key.items() if None not in key
        }
    return result


def compared(row):
    return tuple(value for name, value in row.items() if name not in EXCLUDED_COLUMNS)


def delta(table_data):
    new = table_data.last["current"]
    old = table_data.last["previous"]
    yield from ((key, "D", old[key]) for key in old.keys() - new.keys())
    yield from ((key, "I", new[key]) for key in new.keys() - old.keys())
    yield from (
        (key, "U", new[key])
        for key in new.keys() & old.keys()
        if compared(new[key]) != compared(old[key])
    )


@model
def cdc_from_config(tables):
    for data in build_typed_tables(tables).values():
        name = catalog_name(tables, data.table, "curr")
        for key, operation, row in delta(data):
            yield name, "|".join(map(text_of, key)), operation, "\t".join(
                text_of(row[n]) for n in data.table.names
            )


@model
def lake_roll_forward(tables):
    for (feed, _), data in build_typed_tables(tables).items():
        if tables.entries("skip_diff", feed):
            continue
        merged = data.last["previous"] | {
            key: operation != "D" and row for key, operation, row in delta(data)
        }
        for stage, previous in (
            ("before", data.rows["previous"]),
            ("after", [row for row in merged.values() if row]),
        ):
            outcome = None, None, "Failed"
            if None not in (data.rows["current"], previous):
                new = set(map(compared, data.rows["current"]))
                old = set(map(compared, previous))
                outcome = (
                    len(new - old),
                    len(old - new),
                    "Matching" if new == old else "Not-Matching",
                )
            names = [
                catalog_name(tables, data.table, prefix) for prefix in ("curr", "prev")
            ]
            yield names[0], stage, names[1], len(previous or ()), *outcome


def visit(data_by_id, record, table_id, members, key, parent_values, indexes):
    row = data_by_id[record.feed, table_id].last["current"][key]
    values, group_no = parent_values | row, 0
    for member in members:
        if isinstance(member, dict):
            if row[member["Element"]] is not None:
                record.entries.append(
                    f"{member['Element']}{indexes}={text_of(row[member['Element']])}"
                )
            continue
        group_no += 1
        child_id, occurs = f"{table_id}_{group_no}", member[-1]
        child_indexes = sorted(
            k[-1]
            for k in data_by_id[record.feed, child_id].last["current"]
            if k[:-1] == key
        )
        count = text_of(
            values[occurs["dependingOn"]]
            if "dependingOn" in occurs
            else occurs["times"]
        )
        is_valid_count = re.fullmatch("[0-9]+", count) and int(count) <= occurs["times"]
        record.complete &= bool(is_valid_count) and child_indexes == list(
            range(1, int(count) + 1)
        )
        record.occurrences += len(child_indexes)
        for index in child_indexes:
            visit(
                data_by_id,
                record,
                child_id,
                member[:-1],
                (*key, index),
                values,
                f"{indexes}[{index}]",
            )


@model
def nested_record_rebuild(tables):
    data_by_id = build_typed_tables(tables)
    for feed, document in tables.feeds("binary").items():
        for name, layout in document["RecordTypes"].items():
            for key in data_by_id[feed, name.strip()].last["current"]:
                record = SimpleNamespace(
                    feed=feed, occurrences=0, entries=[], complete=True
                )
                visit(data_by_id, record, name.strip(), layout["Elements"], key, {}, "")
                row_key = "|".join(map(text_of, key))
                yield feed, name.strip(), row_key, record.occurrences, record.entries, record.complete
