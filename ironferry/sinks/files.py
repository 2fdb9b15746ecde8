"""Write files whose names come from the data, which Spark's built-in writers cannot do.

Tasks stream their rows directly to storage. Each file is written under a hidden temporary name and
renamed when complete, so a failed or retried task never exposes a partial file.
"""

import hashlib
import re
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import Any
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64

from ironferry.functions.documents import pretty_print_json
from ironferry.sinks.publish import replacing
from ironferry.sql import quote
from ironferry.storage import arrow_filesystem
from ironferry.workspace import repartition_across_cores

# Characters that are invalid in Hadoop paths, and leading characters that would hide a file from Spark
# or allow path traversal. They are percent-encoded as %XX, and an empty segment becomes %00.
UNSAFE_PATH_CHARS = re.compile(r"[\x00-\x1f%:\\*?\[\]{}]|^[._]")
# Stay within file system name limits. Longer names become a prefix, a digest of the full name, and a suffix.
MAX_SEGMENT_BYTES = 240
KEPT_START_BYTES, KEPT_END_BYTES = 150, 50

LINE = r"line || '\n'"

Batches = Iterator[pa.RecordBatch]
FileWriter = Callable[[pa.NativeFile, Any, Batches], None]


def safe_path(path: str) -> str:
    """Sanitize a relative path so that it stays inside its folder and is valid on any file system."""
    segments = []
    for name in path.split("/"):
        escaped = UNSAFE_PATH_CHARS.sub(
            lambda match: f"%{ord(match[0]):02X}", name or "\x00"
        )
        if len(encoded := escaped.encode()) > MAX_SEGMENT_BYTES:
            digest = hashlib.blake2b(encoded, digest_size=16).hexdigest().encode()
            escaped = b"~".join(
                [encoded[:KEPT_START_BYTES], digest, encoded[-KEPT_END_BYTES:]]
            ).decode(errors="ignore")
        segments.append(escaped)
    return "/".join(segments)


def is_shortened(path: str) -> str:
    """Build a SQL predicate for whether ``safe_path`` truncates a segment, making the original path unrecoverable."""
    escaped_bytes = f"octet_length(name) + 2 * regexp_count(name, {quote(UNSAFE_PATH_CHARS.pattern)})"
    return f"exists(split({path}, '/'), name -> {escaped_bytes} > {MAX_SEGMENT_BYTES})"


def _split_by_file_key(batches: Batches) -> Iterator[tuple[Any, pa.RecordBatch]]:
    for batch in batches:
        runs = pc.run_end_encode(batch["file_key"])
        for key, (start, stop) in zip(
            runs.values.to_pylist(), pairwise([0, *runs.run_ends.to_pylist()])
        ):
            yield key, batch.slice(start, stop - start)


def _write_task(
    folder: str, path_of: Callable[[Any], str], write: FileWriter, batches: Batches
) -> Batches:
    filesystem, root = arrow_filesystem(folder)
    temp_name = f".{uuid4().hex}.tmp"
    last_created_dir = None
    for key, runs in groupby(_split_by_file_key(batches), key=itemgetter(0)):
        parent, _, name = f"{root}/{safe_path(path_of(key))}".rpartition("/")
        if parent != last_created_dir:
            filesystem.create_dir(last_created_dir := parent)
        with filesystem.open_output_stream(
            f"{parent}/{temp_name}", compression=None
        ) as stream:
            write(stream, key, map(itemgetter(1), runs))
        filesystem.move(f"{parent}/{temp_name}", f"{parent}/{name}")
    yield from ()


def foreach_partition(df: DataFrame, func: Callable[[Batches], Batches]) -> None:
    """Run ``func`` on the Arrow batches of each partition of ``df``, for its side effects on storage."""
    df.mapInArrow(func, df.schema).write.format("noop").mode("append").save()


def write_by_file_key(
    df: DataFrame, folder: str, path_of: Callable[[Any], str], write: FileWriter
) -> None:
    """In each task, pass consecutive rows with the same ``file_key`` to ``write``, along with that key's output stream."""
    foreach_partition(df, partial(_write_task, folder, path_of, write))


def concat_bytes(values: pa.Array) -> pa.Buffer:
    """Concatenate all values of a string or binary array into one buffer."""
    if len(values) > 1:
        values = pc.binary_join(
            pa.ListArray.from_arrays([0, len(values)], values),
            pa.scalar(b"", values.type),
        )
    return values[0].as_buffer()


def _write_text(stream: pa.NativeFile, _path: str, runs: Batches) -> None:
    for index, batch in enumerate(runs):
        if index == 0:
            stream.write(batch["header"][0].as_buffer())
        stream.write(concat_bytes(batch["content"]))


def _write(df: DataFrame, folder: str, path: str, content: str) -> None:
    header = r"header || '\n'" if "header" in df.columns else "NULL"
    files_df = df.selectExpr(
        f"{path} AS file_key",
        f"coalesce({header}, '') AS header",
        f"coalesce(binary({content}), X'') AS content",
    )
    with replacing(df.sparkSession, folder) as staging_dir:
        write_by_file_key(files_df, staging_dir, str, _write_text)


def write_documents(df: DataFrame, folder: str) -> None:
    """Write one file per row of ``(path, content)``. The paths must be distinct."""
    _write(df, folder, "path", "content")


def indent_documents(df: DataFrame) -> DataFrame:
    """Pretty-print the JSON in the ``content`` column."""
    return df.withColumn("content", expr(pretty_print_json("content")))


def write_generated(df: DataFrame, folder: str) -> None:
    """Write files generated from the sources in ``file_path``, keeping every file when ``path`` values collide.

    Colliding files are ordered by source, and those after the first get the suffix ``~2``, ``~3`` and so on.
    """
    row_number = "row_number() OVER (PARTITION BY path ORDER BY file_path, content)"
    _write(
        repartition_across_cores(df, "path"),
        folder,
        f"concat_ws('~', path, nullif({row_number}, 1))",
        "content",
    )


def write_ordered(df: DataFrame, folder: str, order: Sequence[str]) -> None:
    """Write one file per ``path`` from rows of ``(path, line)``, with an optional ``header``.

    Each file is streamed by a single task. For outputs that grow with the data, use ``write_parts``.
    """
    _write(
        df.repartition("path").sortWithinPartitions(xxhash64("path"), "path", *order),
        folder,
        "path",
        LINE,
    )


def write_parts(
    df: DataFrame,
    folder: str,
    suffix: str,
    order: Sequence[str] = (),
    gather: bool = True,
) -> None:
    """Write rows of ``(path, line)``, with an optional ``header``, to ``<path>-<task><suffix>``.

    ``gather`` rebalances by path, producing one file per path unless it is too large for one
    task. Disable it for bulk data, where every task has enough to write and the shuffle is unnecessary.
    """
    df = df.hint("rebalance", "path") if gather else df
    write_chunks(df, folder, suffix, order, content=LINE)


def write_chunks(
    df: DataFrame,
    folder: str,
    suffix: str,
    order: Sequence[str] = (),
    content: str = "content",
) -> None:
    """Concatenate each task's rows of ``(path, content)`` into ``<path>-<task><suffix>``."""
    path_expr = f"concat(path, '-', spark_partition_id() + 1, '{suffix}')"
    _write(
        df.sortWithinPartitions(xxhash64("path"), "path", *order),
        folder,
        path_expr,
        content,
    )
