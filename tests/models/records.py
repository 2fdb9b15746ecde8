import re
from collections import Counter
from decimal import Decimal
from functools import reduce
from types import SimpleNamespace

from tests.models.common import EXACT_DECIMAL_CONTEXT, group_by, model


def parse_records(content):
    """Yield ``(rec_num, start_byte, rec_length, record_type, truncated, body)`` for each record in a file."""
    content, offset, rec_num = content or b"", 0, 0
    while (
        len(content) - offset >= 4
        and (length := int.from_bytes(content[offset : offset + 2], signed=True)) >= 4
    ):
        rec_num += 1
        body = content[offset + 4 : offset + length]
        yield rec_num, offset, length, body[9:13].decode(
            "cp500"
        ), offset + length > len(content), body
        offset += length


def with_lineage(tables, file):
    master_type = next(
        (row.master_type for row in tables.live_feeds if row.feed == file.feed), None
    )
    master_key = None
    master_rec_num = None
    counts = Counter()
    for record in parse_records(file.content):
        if record[3] == master_type:
            master_key = record[5][:9].decode("cp500")
            master_rec_num = record[0]
        counts[master_rec_num, record[3]] += 1
        yield record, master_key, master_rec_num, counts[master_rec_num, record[3]]


def distinct_files(tables):
    return {
        (file.feed, file.cycle_date, file.content): file
        for file in tables.extract_files
    }.values()


@model
def rdw_records(tables):
    return [
        (file.file_id, *record)
        for file in tables.extract_files
        for record in parse_records(file.content)
    ]


@model
def rdw_type_scan(tables):
    for file in tables.extract_files:
        records = list(parse_records(file.content))
        for rec_type, group in group_by(records, lambda record: record[3]).items():
            yield file.file_id, rec_type, group[0][1], len(group), len(records)


@model
def rdw_file_integrity(tables):
    first_seen = {}
    for file in sorted(
        tables.extract_files, key=lambda file: (file.arrived_at, file.file_id)
    ):
        content, records = file.content or b"", list(parse_records(file.content))
        tail = content[sum(record[2] for record in records) :]
        statuses = {
            "empty": not content,
            "truncated": records and records[-1][4],
            "clean": not tail,
            "padding": not any(tail),
            "stray_bytes": len(tail) < 4,
            "bad_length": True,
        }
        original_id = first_seen.setdefault(
            (file.feed, file.cycle_date, content), file.file_id
        )
        duplicate_of = original_id if content and original_id != file.file_id else None
        yield file.file_id, len(content), len(records), len(tail), next(
            filter(statuses.get, statuses)
        ), duplicate_of


@model
def byte_dump(tables):
    for file in tables.extract_files:
        for position, byte in enumerate((file.content or b"")[:100_000], 1):
            yield file.file_id, position, f"{byte:02x}", bytes([byte]).decode("cp500")


@model
def split_extracts(tables):
    for file in tables.extract_files:
        for record, *lineage in with_lineage(tables, file):
            yield file.file_id, record[0], file.cycle_date, record[3], *lineage, record[
                1
            ]


@model
def trailer_key_checks(tables):
    records = [
        (file, record[3], master_key, record[5][:9].decode("cp500"))
        for file in tables.extract_files
        for record, master_key, _, _ in with_lineage(tables, file)
    ]
    for key, group in group_by(
        records, lambda x: (x[0].feed, x[0].cycle_date, x[1])
    ).items():
        unmatched = [
            (file.file_id, master_key)
            for file, _, master_key, rec_key in group
            if master_key != rec_key
        ]
        orphans = sum(master_key is None for _, master_key in unmatched)
        yield *key, len(group), orphans, len(unmatched) - orphans, min(
            (x[0] for x in unmatched), default=None
        )


@model
def stream_extract_ingest(tables):
    records = [
        (file, record)
        for file in distinct_files(tables)
        for record in parse_records(file.content)
    ]
    for key, group in group_by(
        records, lambda x: (x[0].feed, x[0].cycle_date, x[1][3])
    ).items():
        yield *key, len({file.file_id for file, _ in group}), len(group), sum(
            len(record[5]) for _, record in group
        )


def integer(raw, data_type):
    if data_type.endswith("binary"):
        return int.from_bytes(raw, signed=data_type == "sbinary")
    nibbles = raw.hex().upper()
    if data_type.endswith("comp3"):
        digits = nibbles[:-1]
        sign = nibbles[-1]
        zones = []
        valid_signs = "CFDB"
    else:
        digits = nibbles[1::2]
        zones = list(nibbles[::2])
        valid_signs = "F" if data_type == "numeric" else "CFD"
        sign = zones.pop(0 if data_type == "slnumeric" else -1)
    if not digits.isdigit() or sign not in valid_signs or set(zones) - {"F"}:
        return None
    return -int(digits) if sign in "DB" else int(digits)


class RecordDecoder:
    """Decode a record body element by element into ``values``, stopping early on a ``short`` or ``count`` error."""

    def __init__(self, elements, body):
        self.body = body
        self.at = 0
        self.values = []
        self.tail = None
        self.ended = False
        self.rows, self.counts, self.limits = (
            Counter(),
            {},
            dict(self.find_limits(elements)),
        )
        self.read(elements, "", ())

    def find_limits(self, elements):
        for group in (element for element in elements if isinstance(element, list)):
            yield group[-1].get("dependingOn"), group[-1]["times"]
            yield from self.find_limits(group)

    def read(self, elements, suffix, indexes):
        self.rows[suffix] += 1
        group_no = 0
        for element in elements:
            if self.ended:
                return
            if isinstance(element, dict):
                self.read_element(element, suffix, indexes)
                continue
            group_no += 1
            for index in range(
                self.counts.get(element[-1].get("dependingOn"), element[-1]["times"])
            ):
                self.read(element[:-1], f"{suffix}_{group_no}", (*indexes, index + 1))

    def read_element(self, element, suffix, indexes):
        name = element["Element"]
        dtype = element["DataType"]
        length = element["ByteLength"]
        raw = self.body[self.at : self.at + length]
        text = None
        number = None
        error = None
        if name == "UnKnown":
            self.tail = self.body[self.at :]
        self.at += length
        if len(raw) < length and name != "UnKnown":
            error = "short"
        elif dtype in ("text", "hex"):
            text = (
                raw.decode("cp500").rstrip(" ")
                if dtype == "text"
                else raw.hex().upper()
            )
        elif integer(raw, dtype) is None:
            error = "invalid"
        else:
            number = Decimal(integer(raw, dtype)).scaleb(
                -(element["Scale"] or 0), EXACT_DECIMAL_CONTEXT
            )
        if name in self.limits and error != "short":
            count = (
                int(text)
                if text and re.fullmatch(f"[0-9]{{{length}}}", text)
                else number
            )
            if count is None or not 0 <= count <= self.limits[name]:
                text, number, error = None, None, "count"
            else:
                self.counts[name] = int(count)
        self.ended = error in ("short", "count")
        self.values.append(
            SimpleNamespace(
                name=name,
                kind=dtype,
                suffix=suffix,
                indexes=indexes,
                text=text,
                number=number,
                error=error,
            )
        )

    def value(self, name, *indexes):
        field = next(
            (f for f in self.values if (f.name, f.indexes) == (name, indexes)), None
        )
        return field and (field.text if field.number is None else field.number)


def load_layouts(tables):
    feeds = tables.feeds("binary")
    return {
        (feed, name): layout["Elements"]
        for feed in feeds
        for name, layout in feeds[feed]["RecordTypes"].items()
    }


def iter_decoded_records(tables, *key_filter):
    layouts = load_layouts(tables)
    for record in tables.split_records:
        key = record.feed, record.rec_type
        if key in layouts and record.body is not None and key_filter in ((), key):
            yield record, RecordDecoder(layouts[key], record.body)


def total(numbers):
    return reduce(EXACT_DECIMAL_CONTEXT.add, numbers, Decimal(0))


@model
def decode_records(tables):
    for record, decoder in iter_decoded_records(tables):
        for field in decoder.values:
            yield record.record_id, field.name, ".".join(
                map(str, field.indexes)
            ), field.text, field.number, field.error


@model
def decode_master_table(tables):
    elements = load_layouts(tables)["LIFEBOOK", "PM01"]
    for record in tables.split_records:
        if (record.feed, record.rec_type) == ("LIFEBOOK", "PM01"):
            decoder = RecordDecoder(elements, record.body or b"")
            values = [
                decoder.value(element["Element"])
                for element in elements
                if element["Element"] != "REC_CODE"
            ]
            yield record.record_id, record.cycle_date, record.mrid, *values


@model
def occurs_child_table(tables):
    for record, decoder in iter_decoded_records(tables, "LIFEBOOK", "CV02"):
        for field in decoder.values:
            if field.name == "RIDER_AMOUNT" and field.error != "short":
                rider = (
                    decoder.value("RIDER_CODE", *field.indexes),
                    field.number,
                    decoder.value("REVIEW_CODE"),
                )
                yield record.record_id, *field.indexes, record.cycle_date, record.mrid, record.seq_num, *rider


@model
def nested_occurs_table(tables):
    for record, decoder in iter_decoded_records(tables, "LIFEBOOK", "FV03"):
        for field in decoder.values:
            if field.name == "QUARTER_UNITS" and field.error != "short":
                fund = decoder.value("FUND_CODE", field.indexes[0])
                yield record.record_id, *field.indexes, record.cycle_date, record.mrid, record.seq_num, fund, field.number


@model
def decode_error_report(tables):
    errors = [
        (r, f.name, f.error)
        for r, decoder in iter_decoded_records(tables)
        for f in decoder.values
        if f.error
    ]
    layouts = load_layouts(tables)
    for record in tables.split_records:
        if (record.feed, record.rec_type) not in layouts:
            errors.append((record, "", "unknown_type"))
        elif record.body is None:
            errors.append((record, "", "no_body"))
    for key, group in group_by(
        errors, lambda error: (error[0].feed, error[0].rec_type, *error[1:])
    ).items():
        record_ids = {error[0].record_id for error in group}
        yield *key, len(group), len(record_ids), min(record_ids)


@model
def unmapped_bytes_report(tables):
    record_tails = (
        (record, decoder.tail)
        for record, decoder in iter_decoded_records(tables)
        if not decoder.ended
    )
    for key, group in group_by(
        record_tails, lambda x: (x[0].feed, x[0].rec_type, x[0].cycle_date)
    ).items():
        sizes = [len(tail) for _, tail in group]
        non_blank = sum(bool(tail.strip(b"\x00\x40")) for _, tail in group)
        yield *key, len(sizes), sum(map(bool, sizes)), non_blank, sum(
            s > 1000 for s in sizes
        ), sum(sizes), max(sizes)


@model
def control_totals(tables):
    fields = (
        (r, f)
        for r, decoder in iter_decoded_records(tables)
        for f in decoder.values
        if f.kind not in ("text", "hex")
    )
    for key, group in group_by(
        fields, lambda x: (x[0].feed, x[0].cycle_date, x[0].rec_type, x[1].name)
    ).items():
        numbers = [field.number for _, field in group if not field.error]
        summary = (
            (total(numbers), min(numbers), max(numbers))
            if numbers
            else (None, None, None)
        )
        yield *key, len(numbers), len(group) - len(numbers), *summary


@model
def extract_to_lake(tables):
    layouts = load_layouts(tables)
    row_counts = Counter()
    numbers = []
    for file in distinct_files(tables):
        for (*_, rec_type, truncated, body), _, master_rec_num, _ in with_lineage(
            tables, file
        ):
            decoder = (
                RecordDecoder(layouts[file.feed, rec_type], body)
                if (file.feed, rec_type) in layouts
                else None
            )
            if (
                truncated
                or not master_rec_num
                or not decoder
                or any(field.error for field in decoder.values)
            ):
                row_counts[file.feed, file.cycle_date, "quarantine"] += 1
                continue
            row_counts.update(
                {
                    (file.feed, file.cycle_date, rec_type.strip() + suffix): n
                    for suffix, n in decoder.rows.items()
                }
            )
            numbers += [
                (
                    (file.feed, file.cycle_date, rec_type.strip() + v.suffix),
                    v.number or 0,
                )
                for v in decoder.values
            ]
    by_table = group_by(numbers, lambda x: x[0])
    return [
        (*key, count, total(number for _, number in by_table[key]))
        for key, count in row_counts.items()
    ]
