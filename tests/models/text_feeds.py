import csv
import re
from decimal import Decimal

from tests.models.common import try_cast, group_by, model, real_date


def latest_lines(tables, feed_type):
    feeds = tables.feeds(feed_type)
    for (feed, _), lines in group_by(
        tables.text_lines, lambda row: (row.feed, row.file_name)
    ).items():
        latest_file_id = max((row.arrived_at, row.file_id) for row in lines)[1]
        yield from (
            (row, feeds[feed])
            for row in lines
            if feed in feeds and row.file_id == latest_file_id
        )


@model
def fixed_text_load(tables):
    for row, config in latest_lines(tables, "fixed"):
        text = row.line[config["RemoveLeadingCharacters"] :]
        if not (
            prefixes := [
                prefix
                for prefix in config["DataExtractionInfo"]
                if text.startswith(prefix)
            ]
        ):
            continue
        record_type = config["DataExtractionInfo"][max(prefixes, key=len)]["TrailerID"]
        text = " " * config["AddLeadingSpaces"] + text
        for element in config["RecordTypes"][record_type]["Elements"]:
            field, text = text[: element["ByteLength"]], text[element["ByteLength"] :]
            if element["DataType"] == "text":
                parsed = field.rstrip(" "), None, False
            elif len(field) == element["ByteLength"] and re.fullmatch(
                " *[0-9]+", field
            ):
                parsed = None, Decimal(field).scaleb(-(element["Scale"] or 0)), False
            else:
                parsed = None, None, bool(field.strip(" "))
            yield row.file_id, row.line_no, element["Element"], record_type, *parsed


@model
def delimited_load(tables):
    for row, config in latest_lines(tables, "delimited"):
        if not row.line:
            continue
        name_match = re.fullmatch(config["CycleDateInfo"]["Pattern"], row.file_name)
        cycle = name_match and real_date(
            name_match[config["CycleDateInfo"]["MatchIdx"]]
        )
        try:
            values = next(csv.reader([row.line], strict=True))
        except csv.Error:
            values = None
        num_cols = len(config["Elements"]) - 3
        if not cycle or values is None:
            yield row.file_id, row.line_no, row.feed, cycle, (
                "bad_quotes" if cycle else "no_cycle_date"
            ), None, None
        else:
            overflow = ",".join(values[num_cols:]) if len(values) > num_cols else None
            yield row.file_id, row.line_no, row.feed, cycle, "loaded", (
                values + [""] * num_cols
            )[:num_cols], overflow


def loaded_payments(tables):
    columns = tables.feeds("delimited")["PAYDESK"]["Elements"][2:-1]
    for file_id, line_no, feed, cycle, status, fields, _ in delimited_load(tables):
        if (feed, status) == ("PAYDESK", "loaded"):
            yield (file_id, line_no, cycle), dict(zip(columns, fields))


@model
def history_load(tables):
    casts = tables.feeds("delimited")["PAYDESK"]["TypeCast"]
    for lineage, fields in loaded_payments(tables):
        values = [
            try_cast(text, casts[name]) if name in casts else text or None
            for name, text in fields.items()
        ]
        yield *lineage, *values, sum(
            value is None and text != "" for value, text in zip(values, fields.values())
        )


@model
def payments_as_of_snapshot(tables):
    by_policy_cycle = group_by(
        tables.policy_snapshots, lambda row: (row.mrid_policy, row.cycle_date)
    )
    seq_counts = {
        key: len({row.seq_num for row in rows} - {None})
        for key, rows in by_policy_cycle.items()
    }
    cycles = sorted({cycle for _, cycle in seq_counts})
    for lineage, fields in loaded_payments(tables):
        policy, cycles_to_date = fields["POLICY_NO"] or None, [
            cycle for cycle in cycles if cycle <= lineage[2]
        ]
        last_seen = max(
            (
                cycle
                for cycle in cycles_to_date
                if policy and (policy, cycle) in seq_counts
            ),
            default=None,
        )
        status = (
            "unknown"
            if not last_seen
            else "on_file" if last_seen == cycles_to_date[-1] else "dropped"
        )
        yield *lineage, policy, last_seen, seq_counts.get((policy, last_seen), 0), (
            status if policy else "no_policy_no"
        )
