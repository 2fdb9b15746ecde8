"""Recursive file listing and whole-file reads. A ``file_path`` is relative to the root folder.

Spark's built-in scans list files in one process and skip empty files and names that start with ``_`` or ``.``.
Where that would affect the result, folders are traversed on the executors instead.
"""

import re
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import batched
from pathlib import PurePosixPath

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from ironferry.functions.paths import name_matches
from ironferry.sql import constant_table
from ironferry.storage import arrow_filesystem, escape_glob, qualify, read_range
from ironferry.workspace import (
    materialize_measuring,
    repartition_across_cores,
    scan_size_bytes,
    task_count,
)

FILE_STATUS_SCHEMA = "length bigint, modified_at timestamp, is_folder boolean"
ENTRIES_PER_BATCH = 10_000
# Maximum number of discovered subfolders that a task lists itself. The rest are returned for redistribution.
SUBFOLDERS_PER_TASK = 64

# Metadata and temporary files that Hadoop and this library write alongside the data.
METADATA_FILE_PATTERN = re.compile(
    r"_runs|_SUCCESS|_temporary|\..*\.crc|\.[0-9a-f]{32}\.tmp"
)


def unescape_path(path_expr: str) -> str:
    """Return a SQL expression that decodes a path's %XX escapes, whether from a URI or from the file sink."""
    return f"replace(coalesce(try_url_decode(replace({path_expr}, '+', '%2B')), {path_expr}), char(0))"


def relative_path(spark: SparkSession, path_expr: str, folder: str) -> str:
    """Return a SQL expression that converts a qualified path to a ``file_path`` relative to ``folder``."""
    return unescape_path(f"substr({path_expr}, {len(qualify(spark, folder)) + 2})")


def list_entries(folder: str, must_exist: bool = False) -> list[fs.FileInfo]:
    """List the direct children of a qualified folder, excluding metadata files. For use on executors."""
    filesystem, fs_path = arrow_filesystem(folder)
    entries = filesystem.get_file_info(
        fs.FileSelector(fs_path, allow_not_found=not must_exist)
    )
    return [
        entry
        for entry in entries
        if not METADATA_FILE_PATTERN.fullmatch(entry.base_name)
    ]


def _status_arrays(entries: Sequence[fs.FileInfo]) -> dict[str, pa.Array]:
    return {
        "length": pa.array([entry.size for entry in entries], pa.int64()),
        "modified_at": pa.array(
            [entry.mtime for entry in entries], pa.timestamp("us", "UTC")
        ),
        "is_folder": pa.array(
            [entry.type == fs.FileType.Directory for entry in entries], pa.bool_()
        ),
    }


def _walk_folders(
    folders: Iterable[str], root: str, enter: Callable[[str], bool]
) -> Iterator[tuple[str, fs.FileInfo]]:
    queue, subfolder_count = deque(folders), 0
    while queue:
        folder = queue.popleft()
        for entry in sorted(
            list_entries(folder, must_exist=folder == root),
            key=lambda entry: entry.base_name,
        ):
            path = f"{folder}/{entry.base_name}"
            if entry.is_file:
                yield path, entry
            elif entry.type == fs.FileType.Directory and enter(path):
                if (subfolder_count := subfolder_count + 1) <= SUBFOLDERS_PER_TASK:
                    queue.append(path)
                else:
                    yield path, entry


def _list_folders(
    root: str, enter: Callable[[str], bool], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    folders = (folder for batch in batches for folder in batch["path"].to_pylist())
    for entry_batch in batched(_walk_folders(folders, root, enter), ENTRIES_PER_BATCH):
        paths, entries = zip(*entry_batch)
        yield pa.record_batch({"path": paths} | _status_arrays(entries))


def list_files_recursive(
    spark: SparkSession,
    folder: str,
    subfolders: Sequence[str] | None = None,
    enter: Callable[[str], bool] = bool,
) -> DataFrame:
    """List all files under ``folder`` on the executors, as ``(path, length, modified_at)`` with qualified paths.

    If given, ``subfolders`` restricts the listing to those subfolders, which need not exist. The ``enter`` predicate
    receives the qualified path of each discovered subfolder and decides whether to traverse it.
    """
    root = qualify(spark, folder)
    subpaths = set(map(PurePosixPath, subfolders or ()))
    start_paths = (
        [root]
        if subfolders is None
        else sorted(
            f"{root}/{path}" for path in subpaths if subpaths.isdisjoint(path.parents)
        )
    )
    folders = constant_table(
        spark, ({"path": path} for path in start_paths), "path string"
    )
    pending_count, files = len(start_paths), None
    while pending_count or files is None:
        partitioned_folders = (
            repartition_across_cores(folders, "path")
            if pending_count > SUBFOLDERS_PER_TASK or files is not None
            else folders
        )
        listing = partitioned_folders.mapInArrow(
            partial(_list_folders, root, enter), f"path string, {FILE_STATUS_SCHEMA}"
        )
        entries, pending_count = materialize_measuring(listing, "count_if(is_folder)")
        folders = entries.where("is_folder").select("path")
        files = entries if files is None else files.union(entries)
    return files.where("NOT is_folder").drop("is_folder")


def _add_status(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        resolved_paths = map(arrow_filesystem, batch["path"].to_pylist())
        entries = [
            filesystem.get_file_info(fs_path) for filesystem, fs_path in resolved_paths
        ]
        yield pa.record_batch(
            dict(zip(batch.column_names, batch.columns)) | _status_arrays(entries)
        )


def with_file_status(paths: DataFrame) -> DataFrame:
    """Add ``FILE_STATUS_SCHEMA`` columns for each qualified ``path`` on the executors; non-files get a null length."""
    return paths.mapInArrow(
        _add_status, f"{paths.schema.toNullable().toDDL()}, {FILE_STATUS_SCHEMA}"
    )


def list_existing_files(paths: DataFrame) -> DataFrame:
    """Build a file listing from rows with a qualified ``path``. The job fails if a path is not an existing file."""
    length_expr = "coalesce(length, raise_error(concat(path, ' is listed but does not exist'))) AS length"
    return with_file_status(repartition_across_cores(paths, "path")).selectExpr(
        "* EXCEPT (length, is_folder)", length_expr
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(file_path, size_bytes, landed_at)`` for every file without opening it."""
    return list_files_recursive(spark, folder).selectExpr(
        f"{relative_path(spark, 'path', folder)} AS file_path",
        "length AS size_bytes",
        "modified_at AS landed_at",
    )


def file_content(max_bytes: int | None = None) -> Column:
    """Return a binary column with the contents of the file at ``path``, limited to ``max_bytes`` if given."""

    @arrow_udf("binary")
    def read_content(paths: pa.Array) -> pa.Array:
        return pa.array(
            [read_range(path, 0, max_bytes) for path in paths.to_pylist()], pa.binary()
        )

    return read_content("path")


def read_documents(
    spark: SparkSession, folder: str, patterns: Sequence[str] = ("*",)
) -> DataFrame:
    """Read all UTF-8 files whose name matches one of the wildcard ``patterns`` as ``(file_path, body)``."""
    files = list_files_recursive(spark, folder).selectExpr(
        "path", f"{relative_path(spark, 'path', folder)} AS file_path"
    )
    matching_files = repartition_across_cores(
        files.where(name_matches("file_path", *patterns)), "file_path"
    )
    return matching_files.select(
        "file_path", file_content().cast("string").alias("body")
    )


def scan_folder(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Read the files whose name matches the glob ``pattern`` with Spark's ``binaryFile`` source."""
    return spark.read.load(
        escape_glob(folder),
        "binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter=pattern,
    )


def scan_documents(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Read the non-empty files in a folder written by the file sink. Faster than ``read_documents``."""
    files = scan_folder(spark, folder, pattern)
    documents = files.selectExpr(
        f"{relative_path(spark, 'path', folder)} AS file_path",
        "string(content) AS body",
    )
    return documents.coalesce(task_count(spark, scan_size_bytes(files)))
