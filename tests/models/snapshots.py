import calendar
from collections import Counter
from itertools import pairwise

from tests.models.common import group_by, model

KEY = ("mrid_company", "mrid_policy", "seq_num")
BUSINESS_COLUMNS = (
    "status",
    "plan_code",
    "agency_code",
    "insured_name",
    "face_amount",
    "premium",
    "paid_to",
    "remark",
)


def select_values(row, columns):
    return tuple(getattr(row, column) for column in columns)


def deduplicate_by_cycle(tables):
    """Return the row with the highest rec_num per key for each cycle, in date order, skipping keys with nulls."""
    cycles = {
        cycle: {}
        for cycle in sorted({row.cycle_date for row in tables.policy_snapshots})
    }
    for row in sorted(tables.policy_snapshots, key=lambda row: row.rec_num):
        if None not in select_values(row, KEY):
            cycles[row.cycle_date][select_values(row, KEY)] = row
    return cycles


@model
def cdc_cycle_changes(tables):
    old = {}
    for cycle, rows in deduplicate_by_cycle(tables).items():
        new = {key: select_values(row, BUSINESS_COLUMNS) for key, row in rows.items()}
        for key in new.keys() | old.keys():
            if new.get(key) != old.get(key):
                yield cycle, *key, *new.get(key, old.get(key)), (
                    "I" if key not in old else "U" if key in new else "D"
                )
        old = new


@model
def cdc_merge_restart(tables):
    target = {}
    for cycle, *change, operation in cdc_cycle_changes(tables):
        key, values = tuple(change[:3]), change[3:]
        if operation == "I":
            target[key] = (*values, cycle, cycle, 0)
        elif operation == "U":
            target[key] = (*values, target[key][-3], cycle, target[key][-1] + 1)
        else:
            del target[key]
    return [key + row for key, row in target.items()]


@model
def snapshot_rotation(tables):
    change_counts = Counter((row[0], row[-1]) for row in cdc_cycle_changes(tables))
    input_rows = group_by(tables.policy_snapshots, lambda row: row.cycle_date)
    for cycle, rows in deduplicate_by_cycle(tables).items():
        total = len(input_rows[cycle])
        null_keys = sum(None in select_values(row, KEY) for row in input_rows[cycle])
        inserted, updated, deleted = (
            change_counts[cycle, operation] for operation in "IUD"
        )
        unchanged = len(rows) - inserted - updated
        yield cycle, total, null_keys, total - null_keys - len(rows), len(
            rows
        ), inserted, updated, deleted, unchanged


@model
def version_history(tables):
    cycles = deduplicate_by_cycle(tables)
    for key in {key for rows in cycles.values() for key in rows}:
        previous, valid_from, version = None, None, 0
        for cycle, rows in cycles.items():
            current = (
                select_values(rows[key], BUSINESS_COLUMNS) if key in rows else None
            )
            if current != previous:
                if previous:
                    yield *key, valid_from, cycle, version, (
                        "U" if current else "D"
                    ), *previous
                previous = current
                valid_from = cycle
                version = version + bool(current)
        if previous:
            yield *key, valid_from, None, version, None, *previous


@model
def month_end_history(tables):
    cycles = deduplicate_by_cycle(tables)
    for month, month_cycles in group_by(
        cycles, lambda cycle: (cycle.year, cycle.month)
    ).items():
        for key, row in cycles[max(month_cycles)].items():
            yield row.cycle_date.replace(
                day=calendar.monthrange(*month)[1]
            ), *key, row.cycle_date, *select_values(row, BUSINESS_COLUMNS)


@model
def column_change_profile(tables):
    for (_, old), (cycle, new) in pairwise(deduplicate_by_cycle(tables).items()):
        matched = [(vars(old[key]), vars(new[key])) for key in old.keys() & new.keys()]
        for column in (*BUSINESS_COLUMNS, "mr_rec_num", "rec_num", "start_byte_pos"):
            changed = [(a, b) for a, b in matched if a[column] != b[column]]
            single_column_changes = sum(
                [c for c in BUSINESS_COLUMNS if a[c] != b[c]] == [column]
                for a, b in changed
            )
            to_null = sum(b[column] is None for _, b in changed)
            from_null = sum(a[column] is None for a, _ in changed)
            yield cycle, column, len(matched), len(
                changed
            ), to_null, from_null, single_column_changes


@model
def stream_current_upsert(tables):
    latest = {
        key: row
        for rows in deduplicate_by_cycle(tables).values()
        for key, row in rows.items()
    }
    return [
        select_values(row, (*KEY, "cycle_date", "rec_num", *BUSINESS_COLUMNS))
        for row in latest.values()
    ]
