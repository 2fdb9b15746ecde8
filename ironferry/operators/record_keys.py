"""Extract the keys declared in splitting documents from the bytes of a record or its master record.

A key field has the same offset as the layout element of the same name. Common template fields are read from the master
record's body, and fields of a type-specific template are read from the record's own body.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, Row

from ironferry.functions import ebcdic
from ironferry.layouts import Feed, Table
from ironferry.operators.masters import with_lineage
from ironferry.operators.splitting import read_splitting
from ironferry.sources.config import MAX_FEEDS
from ironferry.sources.rdw import RecordFiles
from ironferry.sql import quote, sql
from ironferry.workspace import collect_bounded, lookup_side, materialize

HEX_CONVERSIONS = ("hex", *ebcdic.PACKED_TYPES)
RECORDS_PER_WINDOW = 1_000_000


@dataclass(frozen=True)
class KeyedFeed:
    """A feed with the prefaces from its splitting document and the ``key_values`` SQL expressions per record type.

    The expressions require the first ``head_bytes`` bytes of the master record's body.
    """

    feed: Feed
    key_values: Mapping[str, Sequence[str]]
    head_bytes: int

    @property
    def numbers_equal_keys(self) -> bool:
        return any(
            column.name == "MRUniqueSequence"
            for table in self.feed.record_types
            for column in table.preface
        )


def _table_byte_size(table: Table) -> int:
    if table.depending_on:
        raise ValueError(
            f"a key field of {table.feed} lies behind the variable group {table.table_id}"
        )
    return table.times * sum(
        _table_byte_size(m) if isinstance(m, Table) else m.length for m in table.members
    )


def _field_offset(layout: Table, field: str) -> int:
    offset = 0
    for member in layout.members:
        if not isinstance(member, Table) and member.name == field.replace("-", "_"):
            return offset
        offset += (
            _table_byte_size(member) if isinstance(member, Table) else member.length
        )
    raise ValueError(f"the key field {field} is no element of {layout.file_stem}")


def _is_stored(field: Mapping[str, Any]) -> bool:
    return field["Conversion"] in ("text", *HEX_CONVERSIONS)


def _key_field_expr(field: Mapping[str, Any], layout: Table, body_col: str) -> str:
    """Build the SQL expression for a key field: decoded text, a hex string for packed and hex fields, or a constant.

    A field that extends past the end of the body evaluates to an empty string.
    """
    if not _is_stored(field):
        return quote(str(field["Value"]))
    start = _field_offset(layout, field["Field"])
    length = field["Length"]
    raw = f"substr({body_col}, {start + 1}, {length})"
    decoded = ebcdic.text(raw) if field["Conversion"] == "text" else f"hex({raw})"
    return f"IF(length({body_col}) >= {start + length}, {decoded}, '')"


def _key_values(
    preface: Row, fields: Sequence[Mapping[str, Any]], layout: Table, body_col: str
) -> list[str]:
    exprs = [_key_field_expr(field, layout, body_col) for field in fields]
    last_key_col = [column for column in preface.columns if "MRID" in column.element][
        -1
    ]
    if preface.template == "HeaderRecord":
        return [f"rpad(concat({', '.join(exprs)}), {last_key_col.byte_length})"]
    return (
        [*exprs, f"space({last_key_col.byte_length})"]
        if last_key_col.element == "MRID_FILLER"
        else exprs
    )


def _build_keyed_feed(
    feed: Feed, prefaces: Sequence[Row], templates: Mapping[str, Any]
) -> KeyedFeed:
    prefaces_by_type = {
        preface.record_type and preface.record_type.strip(): preface
        for preface in prefaces
    }
    layouts = {layout.record_type: layout for layout in feed.record_types}
    if None not in prefaces_by_type or feed.master_type not in layouts:
        raise ValueError(
            f"{feed.name} needs a master record type and a keyed MasterRecord or DefaultRecord"
        )
    common = prefaces_by_type[None]
    master = layouts[feed.master_type]
    overrides = {
        name: prefaces_by_type[name.strip()]
        for name in layouts
        if name.strip() in prefaces_by_type
    }

    def get_key_fields(preface: Row) -> Sequence[Mapping[str, Any]]:
        return templates[preface.template]["MRID"]

    def build_elements(preface: Row) -> list[dict[str, Any]]:
        return [
            dict(zip(("Element", "DataType", "ByteLength"), column))
            for column in preface.columns
        ]

    params = {
        **feed.params,
        "RecordPreface": build_elements(common),
        "SpecialTrailerIds": list(overrides),
        "SpecialTrailerPreface": {
            name: build_elements(preface) for name, preface in overrides.items()
        },
    }
    key_exprs = dict.fromkeys(
        layouts, _key_values(common, get_key_fields(common), master, "master_head")
    )
    key_exprs |= {
        name: _key_values(p, get_key_fields(p), layouts[name], "body")
        for name, p in overrides.items()
    }
    end_offsets = (
        _field_offset(master, f["Field"]) + f["Length"]
        for f in get_key_fields(common)
        if _is_stored(f)
    )
    return KeyedFeed(
        replace(feed, params=params), key_exprs, max(end_offsets, default=0)
    )


def build_keyed_feeds(feeds: Sequence[Feed], documents: DataFrame) -> list[KeyedFeed]:
    """Build a ``KeyedFeed`` per feed from ``(file_path, body)`` rows.

    Each feed must have exactly one valid splitting document.
    """
    parsed = read_splitting(documents).join(documents, "file_path")
    valid_docs = parsed.where("problem IS NULL").where(
        parsed["feed"].isin([feed.name for feed in feeds])
    )
    doc_rows = collect_bounded(
        valid_docs.select("feed", "prefaces", "body"), MAX_FEEDS, "live feeds"
    )
    keyed_feeds = []
    for feed in feeds:
        matches = [row for row in doc_rows if row.feed == feed.name]
        if len(matches) != 1:
            raise ValueError(
                f"{feed.name} has {len(matches)} usable splitting documents instead of one"
            )
        keyed_feeds.append(
            _build_keyed_feed(
                feed,
                matches[0].prefaces,
                json.loads(matches[0].body)["RecordTemplates"],
            )
        )
    return keyed_feeds


def _with_keys(files: RecordFiles, keyed_feeds: Sequence[KeyedFeed]) -> DataFrame:
    records = with_lineage(
        files,
        [kf.feed for kf in keyed_feeds],
        max((kf.head_bytes for kf in keyed_feeds), default=0),
    )
    branches = [
        f"""WHEN feed = {quote(layout.feed)} AND record_type = {quote(layout.record_type)} THEN named_struct(
                'key_columns', array({", ".join(quote(c.name) for c in layout.preface if "MRID" in c.name)}),
                'key_values', array({", ".join(kf.key_values[layout.record_type])}))"""
        for kf in keyed_feeds
        for layout in kf.feed.record_types
    ]
    null_keys = (
        "CAST(NULL AS struct<key_columns array<string>, key_values array<string>>)"
    )
    return records.selectExpr(
        "*", f"inline(array(CASE WHEN false THEN {null_keys} {' '.join(branches)} END))"
    )


def _number_duplicate_masters(masters: DataFrame) -> DataFrame:
    """Compute the ``unique_seq`` value for master records whose key appeared earlier in the same file.

    Each ``row_number`` window partition covers a bounded range of the file's records.
    """
    return sql(
        """
        WITH offsets AS (
            SELECT file_id, key_values, stretch,
                   sum(count(*)) OVER (PARTITION BY file_id, key_values ORDER BY stretch) - count(*) AS earlier
            FROM masters GROUP BY file_id, key_values, stretch)
        SELECT * FROM (
            SELECT file_id, mr_rec_num,
                   earlier + row_number() OVER (PARTITION BY file_id, key_values, stretch ORDER BY mr_rec_num) AS repeat
            FROM masters JOIN offsets USING (file_id, key_values, stretch))
        WHERE repeat > 1""",
        masters=materialize(
            masters.selectExpr(
                "file_id",
                "mr_rec_num",
                "key_values",
                f"rec_num div {RECORDS_PER_WINDOW} AS stretch",
            )
        ),
    )


def keyed_records(files: RecordFiles, keyed_feeds: Sequence[KeyedFeed]) -> DataFrame:
    """Return the ``with_lineage`` records with ``key_columns`` and ``key_values`` added.

    For feeds that number duplicate keys, ``unique_seq`` is the sequence number of the record's master among the
    master records with the same key in that file.
    """
    is_numbered = files.listing["feed"].isin(
        [kf.feed.name for kf in keyed_feeds if kf.numbers_equal_keys]
    )
    masters = _with_keys(files.where(is_numbered), keyed_feeds).where(
        "rec_num = mr_rec_num"
    )
    records = _with_keys(
        replace(files, listing=files.listing.withColumn("is_numbered", is_numbered)),
        keyed_feeds,
    )
    return records.join(
        lookup_side(_number_duplicate_masters(masters)),
        ["file_id", "mr_rec_num"],
        "left",
    ).selectExpr(
        "* EXCEPT (repeat, is_numbered)",
        "IF(is_numbered, coalesce(repeat, 1), NULL) AS unique_seq",
    )
