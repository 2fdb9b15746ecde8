"""Reader and writer for the audit inventory, the TSV files that pass load audit results to end-of-day routing."""

from pyspark.sql import DataFrame, SparkSession

from ironferry.functions.paths import file_name, parent_folder
from ironferry.functions.text import cells, to_tsv_line
from ironferry.operators.lake_rows import select_named_cells
from ironferry.sinks.files import write_parts
from ironferry.sql import quote, quote_all
from ironferry.storage import escape_glob

# Percent-encode characters that would break a TSV row, so that every path round-trips.
ESCAPES = {"%": "%25", "\t": "%09", "\n": "%0A", "\r": "%0D"}


def _escape(expr: str) -> str:
    for character, escape in ESCAPES.items():
        expr = f"replace({expr}, {quote(character)}, '{escape}')"
    return expr


def _unescape(expr: str) -> str:
    for character, escape in reversed(ESCAPES.items()):
        expr = f"replace({expr}, '{escape}', {quote(character)})"
    return expr


def _format_flag(column: str) -> str:
    return f"CASE {column} WHEN true THEN 'True' WHEN false THEN 'False' END"


# Maps each inventory header name to a SQL expression over the audit columns.
COLUMNS = {
    "Company": _escape("company"),
    "FileName": _escape("feed"),
    "TabFile": _escape(file_name("file_path")),
    "Trailer_ID": _escape("trailer_id"),
    "ChunkFlag": "IF(chunked, 'Y', 'N')",
    "ChunkIndex": "chunk_index",
    "FileSize": "file_size",
    "TotalSize": "total_size",
    "SizeDiff(%)": "size_diff_pct",
    "PartialLoad": _format_flag("partial_load"),
    "IncludeFlag": _format_flag("include_flag"),
    "DuplicateFlag": _format_flag("duplicate_flag"),
    "Folder": _escape(parent_folder("file_path")),
}

IS_HEADER = "contains(value, 'TabFile') AND NOT contains(value, '.tab')"


def write_inventory(audit_df: DataFrame, folder: str) -> None:
    """Write one inventory per company and feed, with its lines sorted."""
    header = quote("\t".join(COLUMNS))
    lines = audit_df.selectExpr(
        "concat(company, '_', feed) AS path",
        f"{header} AS header",
        f"{to_tsv_line(COLUMNS.values())} AS line",
    )
    write_parts(lines, folder, ".txt", order=["line"])


def read_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Read per-file audit results from ``folder``, using each inventory's own header. Flags are case-insensitive."""
    selected_columns = (
        "Folder",
        "TabFile",
        "Company",
        "FileName",
        "Trailer_ID",
        "PartialLoad",
        "DuplicateFlag",
    )
    lines = spark.read.text(escape_glob(folder)).selectExpr(
        "_metadata.file_path", f"IF({IS_HEADER}, 1, 2) AS line_no", "value AS line"
    )
    headers = lines.where("line_no = 1").selectExpr(
        "file_path", f"{cells('line')} AS header"
    )
    return select_named_cells(
        lines, headers, f"array({quote_all(selected_columns)})"
    ).selectExpr(
        _unescape("concat_ws('/', nullif(cells[0], ''), cells[1])") + " AS file_path",
        f"{_unescape('cells[2]')} AS company",
        f"{_unescape('cells[3]')} AS feed",
        f"{_unescape('cells[4]')} AS trailer_id",
        "upper(cells[5]) = 'TRUE' AS partial_load",
        "upper(cells[6]) = 'TRUE' AS duplicate_flag",
    )
