"""Convert records with lineage into lines for the lake's tab files, and compute control totals for those files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ironferry.functions.casts import parse_yyyymmdd
from ironferry.functions.text import cell_text, cells, to_tsv_line
from ironferry.layouts import Table
from ironferry.operators.decoding import NUMBER_TYPE, RecordDecoder
from ironferry.sinks.table_sets import TabTable
from ironferry.sql import broadcast_table, sql

QUARANTINE = "quarantine"
STEM_SCHEMA = "stem string, table_feed string, table_id string, places array<int>"

CYCLE = "replace(string(cycle_date), '-')"

# The preface's lineage columns and the quarantine columns, mapped to the SQL expressions that populate them.
LINEAGE = {
    "CycleDate": CYCLE,
    "RecType": "rtrim(rec_type)",
    "MRRecNum": "mr_rec_num",
    "RecNum": "rec_num",
    "SeqNum": "seq_num",
    "StartBytePos": "start_byte",
}
QUARANTINE_COLUMNS = {
    "CycleDate": CYCLE,
    "Feed": "feed",
    "FileId": "file_id",
    "RecNum": "rec_num",
    "StartBytePos": "start_byte",
    "Reason": "reason",
    "Body": "hex(body)",
}


def _preface_line(table: Table, is_keyed: bool) -> str:
    """Build the table's preface expression. Without declared keys, the master key is split across MRID columns."""
    lineage = LINEAGE | ({"MRUniqueSequence": "unique_seq"} if is_keyed else {})
    values, key_lengths = [], []
    for element in table.preface:
        values += ["NULL"] * len(element.sources)
        if "MRID" in element.name:
            key_segment = (
                f"rtrim(substr(mrid, {sum(key_lengths) + 1}, {element.length}))"
            )
            values.append(
                cell_text(
                    f"key_values[{len(key_lengths)}]" if is_keyed else key_segment
                )
            )
            key_lengths.append(element.length)
        else:
            values.append(lineage.get(element.name, "NULL"))
    return to_tsv_line(values)


def tab_tables(tables: Sequence[Table]) -> list[TabTable]:
    """Return an output table for each table's current folder, followed by the quarantine table."""
    targets = [
        TabTable(table.folder("current"), table.file_stem, table.column_names)
        for table in tables
    ]
    if invalid_stems := [
        target.stem for target in targets if target.header[:1] != ["CycleDate"]
    ]:
        raise ValueError(
            f"the preface must start with CycleDate, but does not in {', '.join(invalid_stems)}"
        )
    return [*targets, TabTable(QUARANTINE, QUARANTINE, list(QUARANTINE_COLUMNS))]


def validate_records(records: DataFrame, decoder: RecordDecoder) -> DataFrame:
    """Add a quarantine ``reason``, if any, to records with lineage and rename ``record_type`` to ``rec_type``."""
    return decoder.with_faults(
        records.withColumnRenamed("record_type", "rec_type")
    ).selectExpr(
        "*",
        "CASE WHEN truncated THEN 'truncated' WHEN mr_rec_num IS NULL THEN 'no_master' ELSE fault END AS reason",
    )


def lake_lines(validated: DataFrame, decoder: RecordDecoder) -> DataFrame:
    """Build ``(table_no, line)`` rows for ``tab_tables``: all rows of a valid record, otherwise one quarantine line."""
    preface = decoder.by_record_type(
        lambda root: _preface_line(root.table, "key_values" in validated.columns)
    )
    prefixed = validated.selectExpr(
        "*",
        f"IF(reason IS NULL, {preface}, {to_tsv_line(QUARANTINE_COLUMNS.values())}) AS lead_in",
    )
    return decoder.table_rows(prefixed, only_if="reason IS NULL").selectExpr(
        f"coalesce(table_no, {len(decoder.tables)}) AS table_no",
        rf"concat_ws('\t', lead_in, {decoder.cells(escape=cell_text)}) AS line",
    )


def compute_load_totals(lines: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Count rows and sum their numeric elements per table and cycle, from ``(file_name, line)`` of written files."""
    stems = [{"stem": QUARANTINE, "table_id": QUARANTINE, "places": []}]
    for table in tables:
        numeric_ids = {id(element) for element in table.elements if element.is_number}
        indexes = [
            index
            for index, column in enumerate(table.columns)
            if id(column) in numeric_ids
        ]
        stems.append(
            {
                "stem": table.file_stem,
                "table_feed": table.feed,
                "table_id": table.table_id,
                "places": indexes,
            }
        )
    stem = "substr(file_name, 1, length(file_name) - length(substring_index(file_name, '_', -1)) - 1)"
    return sql(
        f"""
        SELECT feed, {parse_yyyymmdd("cycle")} AS cycle_date, table_id, row_count, number_total
        FROM (SELECT feed, cycle, table_id, count_if(coalesce(nth, 0) = 0) AS row_count,
                     coalesce(try_sum(try_cast(found[place] AS {NUMBER_TYPE})), 0) AS number_total
              FROM (SELECT table_id, places, {cells("line")} AS found, found[0] AS cycle,
                           coalesce(table_feed, found[1]) AS feed
                    FROM lines JOIN stems ON stem = {stem}
                    WHERE NOT startswith(line, 'CycleDate'))
              LATERAL VIEW OUTER posexplode(places) AS nth, place
              GROUP BY ALL)""",
        lines=lines,
        stems=broadcast_table(lines.sparkSession, stems, STEM_SCHEMA),
    )
