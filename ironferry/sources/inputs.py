"""Readers for job inputs, each of which can be a table or a folder of raw files.

If the data folder has a subfolder with the same name as a table, its files are read instead of that table.
"""

from collections.abc import Callable, Iterable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ironferry.functions.documents import parse_json_strict
from ironferry.functions.paths import (
    file_name,
    parent_folder,
    name_matches,
    path_segment,
)
from ironferry.layouts import Feed, Table, collect_tables
from ironferry.operators.deliveries import latest_deliveries
from ironferry.operators.lake_rows import LAKE_VARIANTS, named_folders
from ironferry.sinks.files import is_shortened, safe_path, write_documents
from ironferry.sinks.table_sets import staged_by
from ironferry.sources.config import read_feeds, read_settings
from ironferry.sources.extracts import EXTRACT_PATH, describe_extracts, open_extracts
from ironferry.sources.folders import (
    file_content,
    list_files,
    read_documents,
    relative_path,
    scan_documents,
    list_files_recursive,
)
from ironferry.sources.lines import read_lines, scan_lines
from ironferry.sources.rdw import RecordFiles
from ironferry.sources.tables import read_table
from ironferry.sql import sql
from ironferry.storage import Storage
from ironferry.workspace import (
    run_concurrently,
    new_folder,
    repartition_across_cores,
    repartition_documents,
)

# Sidecar file that maps each program name in its folder to the list of output files to trace.
PROGRAM_OUTPUTS_FILE = "outputs.json"


def find_input_folder(spark: SparkSession, data_dir: str, name: str) -> str | None:
    """Return the qualified folder of raw files to read instead of the table ``name``, or None if there is none."""
    storage = Storage(spark, data_dir)
    folder = f"{data_dir}/{name}"
    return (
        storage.qualify(folder)
        if name in FOLDER_READERS and storage.exists(folder)
        else None
    )


def extract_contents(
    spark: SparkSession, data_dir: str, most_bytes: int | None = None
) -> DataFrame:
    """Read the ``extract_files`` input. If given, ``most_bytes`` limits the bytes read from each raw file."""
    if not (folder := find_input_folder(spark, data_dir, "extract_files")):
        return read_table(spark, data_dir, "extract_files")
    files = repartition_across_cores(
        describe_extracts(list_files_recursive(spark, folder)), "path"
    ).withColumnRenamed("modified_at", "arrived_at")
    return files.select(
        "file_id",
        "feed",
        "cycle_date",
        "arrived_at",
        file_content(most_bytes).alias("content"),
    )


def read_lake_folder_lines(
    spark: SparkSession, data_dir: str, folders: Iterable[str]
) -> DataFrame:
    """Read ``(file_path, line_no, line)`` from the lake. Raw files are limited to ``folders``; a table is not."""
    if root := find_input_folder(spark, data_dir, "lake_lines"):
        return read_lines(spark, root, only=list(map(safe_path, folders))).drop(
            "modified_at"
        )
    return read_table(spark, data_dir, "lake_lines").drop("table_name")


def list_lake_files(
    spark: SparkSession, root: str, tables: Sequence[Table]
) -> DataFrame:
    """List the files in the current and previous folders of ``tables``, adding ``file_path`` and ``folder``."""
    folders = [
        safe_path(table.folder(variant))
        for table in tables
        for variant in LAKE_VARIANTS
    ]
    return list_files_recursive(spark, root, folders).selectExpr(
        "*",
        f"{relative_path(spark, 'path', root)} AS file_path",
        f"{parent_folder('file_path')} AS folder",
    )


def _read_lake_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read lines from the files in the current and previous folders of the binary feeds' tables."""
    tables = collect_tables(read_feeds(spark, data_dir, "binary"))
    table_names = named_folders(spark, tables, read_settings(spark, data_dir)).select(
        "folder", "table_name"
    )
    files = list_lake_files(spark, f"{data_dir}/lake_lines", tables).join(
        table_names, "folder"
    )
    return scan_lines(files).select("file_path", "line_no", "table_name", "line")


def _list_text_files(
    spark: SparkSession, data_dir: str, subfolders: Sequence[str] | None = None
) -> DataFrame:
    """Recursively list the non-empty deliveries under ``<feed>/``, using modification time as arrival time."""
    file_path = relative_path(spark, "path", folder := f"{data_dir}/text_lines")
    metadata_exprs = (
        f"{path_segment(file_path, 1)} AS feed",
        f"{file_name(file_path)} AS file_name",
        "modified_at AS arrived_at",
    )
    files = list_files_recursive(spark, folder, subfolders).where("length > 0")
    return files.selectExpr("*", f"xxhash64({file_path}) AS file_id", *metadata_exprs)


def _read_text_lines(files: DataFrame) -> DataFrame:
    return scan_lines(files).select(
        "file_id", "line_no", "feed", "file_name", "arrived_at", "line"
    )


def read_deliveries(
    spark: SparkSession, data_dir: str, feeds: Sequence[Feed]
) -> DataFrame:
    """Read the ``latest_deliveries`` of text feeds, without opening superseded raw files or those of other feeds."""
    if find_input_folder(spark, data_dir, "text_lines"):
        files = _list_text_files(
            spark, data_dir, [safe_path(feed.name) for feed in feeds]
        )
        return _read_text_lines(latest_deliveries(files, feeds))
    return latest_deliveries(read_table(spark, data_dir, "text_lines"), feeds)


def read_deliveries_by_feed(
    spark: SparkSession, data_dir: str, feeds: Sequence[Feed]
) -> Sequence[DataFrame]:
    """Return one ``read_deliveries`` result per feed. Raw files are read in place; a table is staged by feed first."""
    if find_input_folder(spark, data_dir, "text_lines"):
        return run_concurrently(
            spark,
            *(partial(read_deliveries, spark, data_dir, [feed]) for feed in feeds),
        )
    lines = staged_by(read_deliveries(spark, data_dir, feeds), "feed")
    return [lines.where(lines.feed == feed.name) for feed in feeds]


def _read_source_programs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every file as a program, except each folder's ``PROGRAM_OUTPUTS_FILE``, which supplies ``output_files``."""
    return sql(
        f"""
        WITH named AS (
            SELECT *, {parent_folder("file_path")} AS folder, {file_name("file_path")} AS program_name FROM files),
        requests AS (
            SELECT folder, program_name, flatten(collect_list(outputs)) AS output_files
            FROM (SELECT folder, body FROM named WHERE program_name = '{PROGRAM_OUTPUTS_FILE}')
            LATERAL VIEW explode({parse_json_strict("body", "map<string, array<string>>")}) AS program_name, outputs
            GROUP BY ALL)
        SELECT shiftrightunsigned(xxhash64(file_path), 1) AS program_id, program_name, output_files, body
        FROM named LEFT JOIN requests USING (folder, program_name) WHERE program_name != '{PROGRAM_OUTPUTS_FILE}'""",
        files=read_documents(spark, f"{data_dir}/source_programs"),
    )


FOLDER_READERS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "config_files": lambda spark, data_dir: read_documents(
        spark, f"{data_dir}/config_files"
    ),
    "copybooks": lambda spark, data_dir: read_documents(spark, f"{data_dir}/copybooks"),
    "extract_files": extract_contents,
    "lake_lines": _read_lake_lines,
    "landed_files": lambda spark, data_dir: list_files(
        spark, f"{data_dir}/landed_files"
    ),
    "source_programs": _read_source_programs,
    "text_lines": lambda spark, data_dir: _read_text_lines(
        _list_text_files(spark, data_dir)
    ),
}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input ``name`` from raw files if present, otherwise from its table. Both give the table's columns."""
    if find_input_folder(spark, data_dir, name):
        return FOLDER_READERS[name](spark, data_dir)
    return read_table(spark, data_dir, name)


def unpack_to_folder(df: DataFrame, path_expr: str, content_expr: str) -> str:
    """Write the rows of a table as files in a new shared folder and return the folder's path."""
    folder = new_folder(df.sparkSession, "unpacked")
    write_documents(
        df.selectExpr(f"{path_expr} AS path", f"{content_expr} AS content"), folder
    )
    return folder


def resolve_extract_folder(
    spark: SparkSession,
    data_dir: str,
    feed: str | None = None,
    cycle: date | None = None,
) -> str:
    """Return the binary extract folder. A table input is filtered by ``feed`` and ``cycle``, then unpacked."""
    if folder := find_input_folder(spark, data_dir, "extract_files"):
        return folder
    files = read_table(spark, data_dir, "extract_files")
    for column, filter_value in (("feed", feed), ("cycle_date", cycle)):
        files = files.where(files[column] == filter_value) if filter_value else files
    return unpack_to_folder(files, EXTRACT_PATH, "content")


def read_extracts(
    spark: SparkSession,
    data_dir: str,
    feed: str | None = None,
    cycle: date | None = None,
) -> RecordFiles:
    """Open the binary extracts in a data folder, optionally filtered by ``feed`` and ``cycle``."""
    return open_extracts(
        spark,
        resolve_extract_folder(spark, data_dir, feed, cycle),
        feed=feed,
        cycle=cycle,
    )


def read_document_files(
    spark: SparkSession, data_dir: str, name: str, patterns: Sequence[str] = ("*",)
) -> DataFrame:
    """Read the documents whose file name matches one of the wildcard ``patterns``. A table input is unpacked first.

    Table rows with a null or empty body, or an invalid file name, are passed through without being unpacked.
    """
    if folder := find_input_folder(spark, data_dir, name):
        return read_documents(spark, folder, patterns)
    documents = read_table(spark, data_dir, name).where(
        name_matches("file_path", *patterns)
    )
    is_passthrough = f"body IS NULL OR body = '' OR {is_shortened('file_path')}"
    files = scan_documents(
        spark,
        unpack_to_folder(
            documents.where(f"NOT ({is_passthrough})"), "file_path", "body"
        ),
    )
    return repartition_documents(
        files.union(documents.where(is_passthrough)), "file_path"
    )
