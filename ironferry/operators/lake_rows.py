"""Parse rows of the lake's tab files, given as ``(file_path, line_no, table_name, line)``.

Every file has its own header, so cells are resolved by column name. Headers are parsed once per file and
joined to the lines; all tables are processed together, regardless of schema.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ironferry.functions import naming
from ironferry.functions.casts import parse_yyyymmdd
from ironferry.functions.paths import file_name, parent_folder
from ironferry.functions.sqltypes import sql_type
from ironferry.functions.text import cells, pipe_line
from ironferry.layouts import Table
from ironferry.settings import Settings
from ironferry.sql import broadcast_table, evaluate_once, sql
from ironferry.workspace import lookup_side

LAKE_VARIANTS = ("current", "previous")
TAB = r"'\t'"


def filter_tab_files(lake: DataFrame) -> DataFrame:
    """Keep lines from completed tab files, excluding other files such as ``.tab.tmp``."""
    return lake.where("endswith(file_path, '.tab')")


def extract_headers(lake: DataFrame) -> DataFrame:
    """Return one row per file that has a ``header``, parsed into an array of column names."""
    return lake.where("line_no = 1").selectExpr(
        "file_path",
        "table_name",
        f"{parent_folder('file_path')} AS folder",
        f"{cells('line')} AS header",
    )


def select_named_cells(
    lake: DataFrame,
    files: DataFrame,
    names_expr: str,
    *extra_exprs: str,
    separator: str = TAB,
) -> DataFrame:
    """Return the non-empty data lines of ``files``, with the ``cells`` of the requested columns.

    ``files`` holds header rows, and ``names_expr`` is an expression over them for the requested column names.
    A cell missing from its line or header is empty; for duplicate column names, the first is used.
    ``extra_exprs`` (pass-through columns) and the ``separator`` pattern are also expressions over ``files``.
    """
    indexes_expr = f"transform({names_expr}, name -> int(array_position(header, name)) - 1) AS places"
    aligned_cells = """IF(as_wanted AND size(found) = size(places), found,
                    transform(places, place -> coalesce(get(found, place), '')))"""
    file_metadata = files.selectExpr(
        "file_path",
        f"header = {names_expr} AS as_wanted",
        indexes_expr,
        f"{separator} AS pattern",
        *extra_exprs,
    )
    return sql(
        f"""
        SELECT * EXCEPT (found, places, as_wanted, pattern), {aligned_cells} AS cells
        FROM (SELECT file_path, line_no, line FROM lake WHERE line_no > 1 AND line != '') JOIN files USING (file_path)
        {evaluate_once("split(line, pattern)", "found")}""",
        lake=lake,
        files=lookup_side(file_metadata),
    )


def table_folders(
    spark: SparkSession, tables: Sequence[Table], settings: Settings = Settings()
) -> DataFrame:
    """Return the current and previous ``folder`` of every table, with its ``columns`` and their SQL types."""
    rows = [
        {
            "table_no": table_no,
            "record_type": table.record_type,
            "variant": variant,
            "folder": table.folder(variant),
            "elements": [
                {
                    "name": column.name,
                    "data_type": column.data_type,
                    "length": column.length,
                    "scale": column.scale,
                }
                for column in table.columns
            ],
        }
        for table_no, table in enumerate(tables)
        for variant in LAKE_VARIANTS
    ]
    schema = """table_no int, record_type string, variant string, folder string,
                 elements array<struct<name string, data_type string, length int, scale int>>"""
    width = settings.lookup("field_width", naming.scope("folder"), "e.name")
    typed_column = f"named_struct('name', e.name, 'sql_type', {sql_type('e.data_type', 'e.length', 'e.scale', width)})"
    return broadcast_table(spark, rows, schema).selectExpr(
        "* EXCEPT (elements)", f"transform(elements, e -> {typed_column}) AS columns"
    )


def named_folders(
    spark: SparkSession, tables: Sequence[Table], settings: Settings
) -> DataFrame:
    """Return ``table_folders`` with the ``table_name`` of each folder."""
    base_name = naming.table_base_name("folder", "record_type", settings)
    table_name = naming.table_name(
        naming.database("folder", settings), base_name, "variant"
    )
    return table_folders(spark, tables, settings).selectExpr(
        "*", f"{table_name} AS table_name"
    )


def rows_with_cycle_date(lake: DataFrame, files: DataFrame, source: str) -> DataFrame:
    """Run ``select_named_cells`` on files with ``table_no`` and ``names``; add source and ``CycleDate`` if valid."""
    date_index_expr = "int(array_position(transform(names, name -> upper(name)), 'CYCLEDATE')) - 1 AS date_place"
    return select_named_cells(
        lake, files, "names", "table_no", f"{source} AS source_file", date_index_expr
    ).selectExpr(
        "table_no",
        "cells",
        "source_file",
        "line_no AS source_line",
        f"IF({parse_yyyymmdd('get(cells, date_place)')} IS NULL, NULL, cells[date_place]) AS CycleDate",
    )


def end_of_day_rows(lake: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Return ``rows_with_cycle_date`` for each table's current and previous files, with ``cells`` in layout order.

    If the same file name exists in both folders, the current folder takes precedence.
    """
    files = sql(
        f"""
        SELECT * FROM (
            SELECT file_path, header, table_no, columns.name AS names, {file_name("file_path")} AS file_name,
                   row_number() OVER (PARTITION BY table_no, {file_name("file_path")}
                                      ORDER BY variant != 'current') AS preference
            FROM files JOIN folders USING (folder))
        WHERE preference = 1""",
        files=extract_headers(filter_tab_files(lake)),
        folders=table_folders(lake.sparkSession, tables),
    )
    return rows_with_cycle_date(lake, files, source="file_name")


def to_pipe_delimited(lake: DataFrame) -> DataFrame:
    """Convert every non-empty line to pipe-delimited format."""
    return lake.where("line != ''").selectExpr(
        "file_path", "line_no", "table_name", f"{pipe_line('line')} AS pipe_line"
    )


def pipe_outputs(pipe_lines: DataFrame) -> DataFrame:
    """Build ``(path, header, line)`` export rows, with one folder per table and one file name per distinct header."""
    return sql(
        """
        SELECT concat(table_name, '/', coalesce(header_id, 'headerless')) AS path, header,
               IF(line_no = 1, NULL, pipe_line) AS line
        FROM piped LEFT JOIN first_lines USING (file_path)""",
        piped=pipe_lines,
        first_lines=lookup_side(
            pipe_lines.where("line_no = 1").selectExpr(
                "file_path", "pipe_line AS header", "md5(pipe_line) AS header_id"
            )
        ),
    )
