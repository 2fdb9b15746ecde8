"""Operators on split, undecoded records: key validation, record type scans, integrity checks and byte dumps."""

from pyspark.sql import DataFrame

from ironferry.functions import ebcdic
from ironferry.operators.masters import master_key_expr
from ironferry.sources.rdw import RecordFiles
from ironferry.sources.record_chains import DESCRIPTOR_BYTES
from ironferry.sql import collection_literal, sql
from ironferry.workspace import lookup_side, materialize

MAX_DUMP_BYTES = 100_000

RECORD_KEY = master_key_expr("body")


def count_misattached_trailers(records: DataFrame) -> DataFrame:
    """Count records whose lineage has no master or a mismatched master key, per feed, cycle and record type."""
    return sql(
        f"""
        SELECT feed, cycle_date, record_type, count(*) AS records, count_if(mrid IS NULL) AS without_master,
               count_if(mrid != {RECORD_KEY}) AS other_key, min(IF(mrid <=> {RECORD_KEY}, NULL, file_id)) AS first_file_id
        FROM attached GROUP BY ALL""",
        attached=records,
    )


def type_offsets(records: DataFrame) -> DataFrame:
    """Return the first byte offset and record count per file and record type, with the file's total record count."""
    type_stats = materialize(
        sql(
            "SELECT file_id, record_type, min(start_byte) AS first_offset, count(*) AS records FROM cut GROUP BY ALL",
            cut=records,
        )
    )
    return sql(
        """SELECT * FROM types JOIN (SELECT file_id, sum(records) AS file_records FROM types GROUP BY ALL)
           USING (file_id)""",
        types=type_stats,
    )


def check_file_integrity(deliveries: DataFrame, files: RecordFiles) -> DataFrame:
    """Classify how each delivery's record chain ends and identify duplicates; ``files`` are read in blocks."""
    checked = sql(
        f"""
        WITH measured AS (
            SELECT file_id, feed, cycle_date, arrived_at, digest, filled, coalesce(length, 0) AS file_bytes,
                   coalesce(records, 0) AS records, coalesce(stop, 0) AS stop
            FROM deliveries LEFT JOIN digests USING (file_id, feed, cycle_date)
            LEFT JOIN ends USING (file_id, feed, cycle_date))
        SELECT *, greatest(file_bytes - stop, 0) AS bytes_left,
               CASE WHEN file_bytes = 0 THEN 'empty' WHEN stop > file_bytes THEN 'truncated'
                    WHEN bytes_left = 0 THEN 'clean' WHEN filled <= stop THEN 'padding'
                    WHEN bytes_left < {DESCRIPTOR_BYTES} THEN 'stray_bytes' ELSE 'bad_length' END AS ending
        FROM measured""",
        deliveries=deliveries,
        digests=files.with_digests(),
        ends=files.chain_ends(),
    ).transform(materialize)
    duplicates = sql(
        """SELECT digest, feed, cycle_date, min(struct(arrived_at, file_id)) AS first
           FROM checked WHERE file_bytes > 0 GROUP BY ALL HAVING count(*) > 1""",
        checked=checked,
    )
    return sql(
        """
        SELECT file_id, file_bytes, records, bytes_left, ending, nullif(first.file_id, file_id) AS resent_of
        FROM checked LEFT JOIN repeated USING (digest, feed, cycle_date)""",
        checked=checked,
        repeated=lookup_side(duplicates),
    )


def _leading_bytes(limit: int) -> str:
    return ebcdic.decode_latin_1(f"substring(content, 1, {limit})")


def dump_bytes(files: DataFrame, limit: int = MAX_DUMP_BYTES) -> DataFrame:
    """Return one row per byte, as hex and as an EBCDIC character, for the first ``limit`` bytes of each file."""
    return sql(
        f"""
        SELECT file_id, index + 1 AS position,
               {collection_literal([f"{byte:02x}" for byte in range(256)], "array<string>")}[ascii(byte)] AS hex,
               {collection_literal(list(ebcdic.CODE_PAGE_500), "array<string>")}[ascii(byte)] AS ebcdic_char
        FROM files LATERAL VIEW posexplode({_leading_bytes(limit)}) AS index, byte
        WHERE length(content) > 0""",
        files=files,
    )


def dump_documents(files: DataFrame, limit: int = MAX_DUMP_BYTES) -> DataFrame:
    """Render each file's byte dump as ``position~hex~character`` lines, escaping unprintable characters."""
    line_suffixes = [
        f"~{byte:02x}~{char if char.isprintable() else char.encode('unicode_escape').decode()}\n"
        for byte, char in enumerate(ebcdic.CODE_PAGE_500)
    ]
    line = f"concat(index + 1, {collection_literal(line_suffixes, 'array<string>')}[ascii(byte)])"
    return files.where("length(content) > 0").selectExpr(
        "concat(file_id, '.txt') AS path",
        f"array_join(transform({_leading_bytes(limit)}, (byte, index) -> {line}), '') AS content",
    )
