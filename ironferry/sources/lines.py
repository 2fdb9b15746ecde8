"""Read UTF-8 files of any size in place, with line numbers.

Each line is assigned to the fixed-size byte range in which it starts. Only files that span multiple ranges need
per-range line counts up front, and those counts are cached in an index. Lines are never materialized or shuffled.
"""

from codecs import BOM_UTF8
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ironferry.sources.file_sets import (
    FILE_STATE,
    MEGABYTE,
    Block,
    FileSet,
    pieces,
    flat_map_blocks,
)
from ironferry.sources.folders import relative_path, list_files_recursive
from ironferry.sources.kept_index import get_or_compute
from ironferry.sql import sql
from ironferry.storage import arrow_filesystem, read_range
from ironferry.workspace import materialize, materialize_measuring

RANGE_BYTES = 4 * MEGABYTE
# Initial number of bytes to read past a range to find the end of its last line.
READ_AHEAD_BYTES = 8 * 1024
IS_COMPRESSED = r"rlike(path, r'\.(bz2|gz|zst)\z')"
LINE_COLUMNS = "line_no bigint, line binary"
COUNT_COLUMNS = "line_count bigint"
LF, CR = b"\n\r"
IS_BLANK = r"rlike(line, r'\A[\x00-\x20]+\z')"


def _find_line_breaks(data: bytes, only_lf: bool) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the line breaks in ``data``."""
    byte_values = np.frombuffer(data, np.uint8)
    is_lf = byte_values == LF
    if only_lf or CR not in data:
        return (break_starts := np.flatnonzero(is_lf)), break_starts + 1
    is_cr = byte_values == CR
    is_crlf_start = is_cr & np.append(is_lf[1:], False)
    break_starts = np.flatnonzero(is_cr | (is_lf & ~np.roll(is_crlf_start, 1)))
    return break_starts, break_starts + 1 + is_crlf_start[break_starts]


def _build_line_batch(
    data: bytes, starts: np.ndarray, ends: np.ndarray, lines_before: int, only_lf: bool
) -> pa.RecordBatch:
    if lines_before == 0 and not only_lf and data.startswith(BOM_UTF8):
        starts = starts.clip(min=len(BOM_UTF8))
    line_numbers = lines_before + np.arange(1, len(starts) + 1)
    return pa.record_batch(
        {"line_no": line_numbers, "line": pieces(data, starts, ends)}
    )


def _count_lines(only_lf: bool, block: Block) -> pa.RecordBatch:
    """Count the lines whose preceding line break ends within the range."""
    data = read_range(block["path"], block["start"], block["size"] + 1)
    return pa.record_batch(
        {
            "line_count": [
                np.searchsorted(_find_line_breaks(data, only_lf)[1], len(data))
            ]
        }
    )


def _read_lines(only_lf: bool, block: Block) -> pa.RecordBatch:
    """Read the lines counted by ``_count_lines``, or the first line of the file if the range is empty."""
    size = block["size"]
    read_size = block["size"] + READ_AHEAD_BYTES
    while True:
        data = read_range(block["path"], block["start"], read_size)
        break_starts, break_ends = _find_line_breaks(data, only_lf)
        line_count = np.searchsorted(break_ends, min(size + 1, len(data)))
        if (
            len(break_starts) > line_count
            or len(data) < read_size
            or (size and not line_count)
        ):
            break
        read_size *= 2
    line_slice = slice(1, line_count + 1) if size else slice(0, min(len(data), 1))
    starts = np.append(0, break_ends)[line_slice]
    stops = np.append(break_starts, len(data))[line_slice]
    return _build_line_batch(data, starts, stops, block["lines_before"], only_lf)


def _decompress_lines(path: str, only_lf: bool) -> Iterator[pa.RecordBatch]:
    filesystem, fs_path = arrow_filesystem(path)
    remainder, lines_before, at_eof = b"", 0, False
    with filesystem.open_input_stream(fs_path) as stream:
        while not at_eof:
            data = remainder + stream.read(RANGE_BYTES)
            at_eof, (break_starts, break_ends) = len(data) == len(
                remainder
            ), _find_line_breaks(data, only_lf)
            starts, stops = np.append(0, break_ends), np.append(break_starts, len(data))
            # Buffer a line until more data follows its line break, since a trailing CR may be part of a CRLF.
            line_count = int(
                np.searchsorted(starts if at_eof else break_ends, len(data))
            )
            yield _build_line_batch(
                data, starts[:line_count], stops[:line_count], lines_before, only_lf
            )
            remainder, lines_before = (
                data[starts[min(line_count, len(break_ends))] :],
                lines_before + line_count,
            )


def _read_compressed(
    only_lf: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for files in batches:
        for row_index, path in enumerate(files["path"].to_pylist()):
            for lines in _decompress_lines(path, only_lf):
                meta = files.take(np.full(len(lines), row_index))
                yield pa.record_batch(
                    [*meta.columns, *lines.columns],
                    [*meta.column_names, *lines.column_names],
                )


def _split_into_ranges(files: FileSet, range_bytes: int, only_lf: bool) -> DataFrame:
    """Expand the listing to one row per file ``part``, with the number of preceding lines in ``lines_before``."""
    listing = files.listing.selectExpr("*", f"{range_bytes}L AS block_bytes")
    small_files = listing.where("length <= block_bytes").selectExpr(
        "*", "0L AS part", "1L AS lines_before"
    )
    if files.longest <= range_bytes:
        return small_files

    def count_lines_per_range(unindexed_files: DataFrame) -> DataFrame:
        inputs = "path", "part * block_bytes AS start", "block_bytes AS size"
        return flat_map_blocks(
            files.divided(unindexed_files),
            partial(_count_lines, only_lf),
            COUNT_COLUMNS,
            *inputs,
        )

    large_files = listing.where("length > block_bytes")
    counts = get_or_compute(
        "line_feeds" if only_lf else "line_breaks",
        large_files.select(*FILE_STATE),
        COUNT_COLUMNS,
        count_lines_per_range,
    )
    line_offsets = sql(
        f"""SELECT * EXCEPT (parts, line_count),
                   sum(line_count) OVER (PARTITION BY {", ".join(FILE_STATE)} ORDER BY part) - line_count + 1
                       AS lines_before
            FROM counts WHERE line_count > 0""",
        counts=counts,
    )
    return materialize(
        small_files.unionByName(large_files.join(line_offsets, list(FILE_STATE)))
    )


def scan_lines(listing: DataFrame, only_lf: bool = False) -> DataFrame:
    """Expand ``listing`` to one row per line of each file, adding a 1-based ``line_no`` and the ``line`` text.

    Expects a ``FileSet`` listing. Lines end with LF, CRLF or CR, and a byte order mark is stripped; with ``only_lf``,
    every byte except LF is preserved. Ranges are capped at ``spark.sql.files.maxPartitionBytes``. Filtering on
    ``line_no = 1`` reads only the start of each file. Compressed files are not splittable, so one task reads each.
    """
    spark = listing.sparkSession
    stats_expr = f"array(sum(length), max(IF({IS_COMPRESSED}, 0, length)), count_if({IS_COMPRESSED}))"
    nonempty_files, stats = materialize_measuring(
        listing.where("length > 0"), stats_expr
    )
    total_bytes, max_length, compressed_count = (
        value or 0 for value in stats or [0] * 3
    )
    files = FileSet(
        nonempty_files.where(f"NOT {IS_COMPRESSED}"), total_bytes, max_length
    )
    range_bytes = min(RANGE_BYTES, max_split_bytes(spark))

    def scan_ranges(ranges: DataFrame, size: int) -> DataFrame:
        inputs = "path", f"part * {size} AS start", f"{size} AS size", "lines_before"
        range_lines = flat_map_blocks(
            files.dealt(ranges), partial(_read_lines, only_lf), LINE_COLUMNS, *inputs
        )
        return range_lines.select(*nonempty_files.columns, "line_no", "line")

    first_lines = scan_ranges(
        files.listing.selectExpr("*", "0L AS part", "0L AS lines_before"), 0
    )
    remaining_lines = scan_ranges(
        _split_into_ranges(files, range_bytes, only_lf), range_bytes
    )
    # Explicit line_no constraints let Spark prune one side of the union when a query only needs the other.
    lines = first_lines.withColumn("line_no", expr("1L")).union(
        remaining_lines.where("least(line_no, 2) = 2")
    )
    if compressed_count:
        compressed_files = files.dealt(
            nonempty_files.where(IS_COMPRESSED).selectExpr("*", "0L AS part")
        ).drop("part")
        lines = lines.union(
            compressed_files.mapInArrow(
                partial(_read_compressed, only_lf), remaining_lines.schema
            )
        )
    return lines.withColumn("line", expr("string(line)"))


def filter_files_with_blank_lines(listing: DataFrame) -> DataFrame:
    """Filter ``listing`` to files that contain a line of only spaces, tabs or other control characters.

    Spark's CSV reader drops such lines whenever it splits files. Results are cached in an index,
    so an unchanged file is read only once.
    """
    keys = ["path", "length", "modified_at"]

    def detect_blank_lines(unindexed_files: DataFrame) -> DataFrame:
        flags = (
            scan_lines(unindexed_files, only_lf=True)
            .groupBy(keys)
            .agg(expr(f"any({IS_BLANK}) AS has_blank"))
        )
        return flags.selectExpr("*", "0L AS part", "1L AS parts")

    index = get_or_compute(
        "blank_lines",
        listing.where("length > 0").select(keys),
        "has_blank boolean",
        detect_blank_lines,
    )
    return listing.join(index.where("has_blank"), keys, "semi")


def max_split_bytes(spark: SparkSession) -> int:
    """Return the maximum number of bytes that one task reads from a splittable file."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def read_lines(
    spark: SparkSession, folder: str, only: Sequence[str] | None = None
) -> DataFrame:
    """Read all files under ``folder``, or ``only`` these subfolders, as ``(file_path, modified_at, line_no, line)``."""
    files = list_files_recursive(spark, folder, only).selectExpr(
        "*", f"{relative_path(spark, 'path', folder)} AS file_path"
    )
    return scan_lines(files).select("file_path", "modified_at", "line_no", "line")
