"""Convert workbook sheets from one row per cell to lines of pipe-delimited text."""

from pyspark.sql import DataFrame

from ironferry.sql import quote_all, sql
from ironferry.workspace import lookup_side

RELEASES = ("old", "new")
SHEET_KEY = "workbook_id, release, sheet"
ROWS_PER_TASK = 100_000


def sheet_cells(cells: DataFrame) -> DataFrame:
    """Return the cells of both releases that have valid coordinates, converting an empty ``cell_value`` to null."""
    valid_cells = cells.where(
        f"release IN ({quote_all(RELEASES)}) AND row_no > 0 AND col_no > 0"
    )
    return valid_cells.selectExpr(
        "* EXCEPT (cell_value)", "nullif(cell_value, '') AS cell_value"
    )


def describe_sheets(cells: DataFrame) -> DataFrame:
    """Return each sheet's last non-empty row and column.

    ``in_both`` flags sheets present in both releases, and ``release_sheets`` is the workbook's sheet count per release.
    """
    return sql(
        f"""
        SELECT *, count(*) OVER (PARTITION BY workbook_id, sheet) > 1 AS in_both,
               int(count(*) OVER (PARTITION BY workbook_id, release)) AS release_sheets
        FROM (SELECT {SHEET_KEY}, max(IF(cell_value IS NULL, 0, row_no)) AS last_row,
                     max(IF(cell_value IS NULL, 0, col_no)) AS last_column
              FROM cells GROUP BY ALL)""",
        cells=cells,
    )


def compare_releases(sheets: DataFrame) -> DataFrame:
    """Return each workbook's sheet count per release, with a row for each sheet that is ``only_in`` one release."""
    counts = ", ".join(
        f"count_if(release = '{release}') AS {release}_sheets" for release in RELEASES
    )
    return sql(
        f"""SELECT * FROM (SELECT workbook_id, {counts} FROM sheets GROUP BY ALL)
            LEFT JOIN (SELECT workbook_id, release AS only_in, sheet FROM sheets WHERE NOT in_both)
            USING (workbook_id)""",
        sheets=sheets,
    )


def _header_cells(cells: DataFrame, sheets: DataFrame) -> DataFrame:
    """Build a header for every column, naming blank headers by position and adding a numeric suffix to duplicates."""
    return sql(
        f"""
        SELECT {SHEET_KEY}, 1L AS row_no, col_no,
               concat_ws('.', name, nullif(row_number() OVER (PARTITION BY {SHEET_KEY}, name ORDER BY col_no) - 1, 0))
                   AS cell_value
        FROM (SELECT *, coalesce(cell_value, concat('Unnamed: ', col_no - 1)) AS name
              FROM (SELECT {SHEET_KEY}, explode(sequence(1, last_column)) AS col_no FROM sheets WHERE last_column > 0)
              LEFT JOIN (SELECT DISTINCT * FROM cells WHERE row_no = 1) USING ({SHEET_KEY}, col_no))""",
        cells=cells,
        sheets=sheets,
    )


def _row_numbers(sheets: DataFrame) -> DataFrame:
    """Generate row numbers up to each sheet's last non-empty row, or only row 0 for an empty sheet.

    Long sheets are split into chunks to distribute them across tasks.
    """
    chunks = sheets.selectExpr(
        "*",
        f"explode(sequence(least(last_row, 1), last_row, {ROWS_PER_TASK})) AS first",
    )
    return chunks.repartition("workbook_id", "sheet", "first").selectExpr(
        *SHEET_KEY.split(", "),
        f"explode(sequence(first, least(first + {ROWS_PER_TASK - 1}, last_row))) AS row_no",
    )


def sheet_lines(cells: DataFrame, sheets: DataFrame) -> DataFrame:
    """Build the ``pipe_line`` for every row, including blank rows.

    Only non-empty cells are aggregated; gaps are padded with delimiters.
    """
    non_empty = cells.where("row_no > 1 AND cell_value IS NOT NULL").unionByName(
        _header_cells(cells, sheets)
    )
    quoted = r"""IF(rlike(cell_value, r'[|"\r\n]'), concat('"', replace(cell_value, '"', '""'), '"'), cell_value)"""
    delimited_cell = "concat(repeat('|', int(cell.col_no - coalesce(get(filled, place - 1).col_no, 1))), cell.text)"
    return sql(
        f"""
        SELECT {SHEET_KEY}, row_no,
               CASE WHEN row_no = 0 THEN NULL WHEN last_column = 1 AND size(filled) = 0 THEN '""'
                    ELSE concat(array_join(transform(filled, (cell, place) -> {delimited_cell}), ''),
                                repeat('|', int(last_column - coalesce(array_max(filled.col_no), 1)))) END AS pipe_line,
               in_both, release_sheets
        FROM (SELECT {SHEET_KEY}, row_no,
                     sort_array(collect_set(IF(col_no IS NULL, NULL, struct(col_no, {quoted} AS text)))) AS filled
              FROM parts GROUP BY ALL)
        JOIN sheets USING ({SHEET_KEY})""",
        parts=non_empty.unionByName(_row_numbers(sheets), allowMissingColumns=True),
        sheets=lookup_side(sheets),
    )
