"""Jobs that process the spreadsheet workbooks describing source system files and fields."""

from pyspark.sql import DataFrame, SparkSession

from ironferry.operators import workbooks
from ironferry.sinks.files import write_ordered
from ironferry.sinks.tables import write_report
from ironferry.sources.inputs import read_input
from ironferry.workspace import run_concurrently, materialize, output_folder


def workbook_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare the sheet names of two releases of each workbook, and export every sheet as pipe-delimited text.

    Writes ``sheets/<workbook>/<release>/<sheet>.txt``. Counts and names unique to one release go to ``comparison``.
    """
    output_path = output_folder(spark, out_dir, "workbook_export")
    cells_df = workbooks.sheet_cells(read_input(spark, data_dir, "workbook_cells"))
    sheets_df = materialize(workbooks.describe_sheets(cells_df))
    lines_df = materialize(workbooks.sheet_lines(cells_df, sheets_df))
    path_expr = "concat_ws('/', workbook_id, release, sheet || '.txt') AS path"
    run_concurrently(
        spark,
        lambda: write_ordered(
            lines_df.selectExpr(path_expr, "pipe_line AS line", "row_no"),
            f"{output_path}/sheets",
            ["row_no"],
        ),
        lambda: write_report(
            workbooks.compare_releases(sheets_df), f"{output_path}/comparison"
        ),
    )
    return lines_df
