"""Parse fixed-width text feeds: the line prefix identifies the record type, and the layout defines field offsets."""

from collections.abc import Iterator, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame

from ironferry.functions import ebcdic
from ironferry.functions.text import cell_text, matches, to_tsv_line
from ironferry.layouts import Element, Feed, Table, collect_tables
from ironferry.operators.decoding import NUMBER_TYPE
from ironferry.operators.deliveries import by_feed
from ironferry.sinks.table_sets import TabTable
from ironferry.sql import broadcast_table, quote, sql

FIELD_SCHEMA = "feed string, record_type string, element string, start int, width int, scale int, is_number boolean"


def classify_lines(lines: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Add each line's ``record_type`` (null if unrecognized) and the ``record`` text aligned to its layout."""
    type_exprs, record_exprs = [], []
    for feed in feeds:
        text = f"substring(line, {int(feed.params['RemoveLeadingCharacters']) + 1})"
        prefixes = sorted(
            feed.params["DataExtractionInfo"].items(), key=lambda entry: -len(entry[0])
        )
        cases = [
            f"IF(startswith({text}, {quote(prefix)}), {quote(info['TrailerID'])}, NULL)"
            for prefix, info in prefixes
        ]
        type_exprs.append(f"coalesce({', '.join([*cases, 'NULL'])})")
        record_exprs.append(
            f"concat(space({int(feed.params['AddLeadingSpaces'])}), {text})"
        )
    return lines.selectExpr(
        "*",
        f"{by_feed(feeds, type_exprs, 'string')} AS record_type",
        f"{by_feed(feeds, record_exprs, 'string')} AS record",
    )


def _starts(table: Table) -> Iterator[tuple[Element, int]]:
    return zip(
        table.elements,
        accumulate((element.length for element in table.elements), initial=1),
    )


def _is_valid_number(field: str, width: str) -> str:
    return f"(length({field}) = {width} AND {matches(field, ' *+[0-9]++')})"


def values(classified: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Return one row per line and element, parsed as text or a number; a blank number is null but not ``invalid``."""
    field_specs = [
        {
            "feed": table.feed,
            "record_type": table.record_type,
            "element": element.name,
            "start": start,
            "width": element.length,
            "scale": element.scale,
            "is_number": element.is_number,
        }
        for table in collect_tables(feeds)
        for element, start in _starts(table)
    ]
    return sql(
        f"""
        SELECT file_id, line_no, element, record_type, IF(is_number, NULL, rtrim(piece)) AS text_value,
               IF(readable, {ebcdic.apply_implied_scale("ltrim(piece)", "scale", NUMBER_TYPE)}, NULL) AS number_value,
               is_number AND NOT readable AND trim(piece) != '' AS invalid
        FROM (SELECT *, substr(record, start, width) AS piece,
                     is_number AND {_is_valid_number("piece", "width")} AS readable
              FROM classified JOIN pieces USING (feed, record_type))""",
        classified=classified,
        pieces=broadcast_table(classified.sparkSession, field_specs, FIELD_SCHEMA),
    )


def tab_tables(feeds: Sequence[Feed]) -> list[TabTable]:
    """Return an output table for each record type's current folder, followed by one for unrecognized lines."""
    targets = [
        TabTable(
            table.folder("current"),
            table.file_stem,
            [element.name for element in table.elements],
        )
        for table in collect_tables(feeds)
    ]
    return [
        *targets,
        TabTable("unknown_lines", "unknown", ["FileId", "LineNo", "Line"]),
    ]


def tab_lines(classified: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Build ``(table_no, line)`` rows for ``tab_tables``; unparseable numbers become empty cells."""
    branches = []
    for table_no, table in enumerate(collect_tables(feeds)):
        cells = []
        for element, start in _starts(table):
            field = f"substr(record, {start}, {element.length})"
            value = ebcdic.apply_implied_scale(
                f"ltrim({field})", str(element.scale), f"decimal(38,{element.scale})"
            )
            is_valid = _is_valid_number(field, str(element.length))
            cells.append(
                f"IF({is_valid}, {value}, NULL)"
                if element.is_number
                else cell_text(f"rtrim({field})")
            )
        matches_type = (
            f"feed = {quote(table.feed)} AND record_type = {quote(table.record_type)}"
        )
        branches.append(
            f"WHEN {matches_type} THEN struct({table_no} AS table_no, {to_tsv_line(cells)} AS line)"
        )
    unknown = f"struct({len(branches)} AS table_no, {to_tsv_line(['file_id', 'line_no', cell_text('line')])} AS line)"
    return classified.selectExpr(
        f"inline(array(CASE {' '.join(branches)} WHEN true THEN {unknown} END))"
    )
