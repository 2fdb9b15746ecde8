"""Binary archive of raw records, with one folder per feed and record type so that a type can be decoded again.

Each file is a sequence of length-prefixed frames: a four-byte payload length, a header line with the record's columns,
and the unmodified body. Each task writes its own files, which avoids a shuffle and limits a file to one task's data.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from ironferry.sinks.files import Batches, write_chunks
from ironferry.sql import evaluate_once, sql
from ironferry.storage import arrow_filesystem
from ironferry.workspace import repartition_across_cores

LENGTH_BYTES = 4
BATCH_BYTES = 4 * 1024 * 1024

# Frame header columns and their types. Strings are hex-encoded so that they can contain any character.
PREFACE = {
    "record_id": "bigint",
    "feed": "string",
    "cycle_date": "date",
    "rec_type": "string",
    "mrid": "string",
    "seq_num": "bigint",
    "has_body": "boolean",
}
NULL = "-"


def write_archive(records: DataFrame, folder: str, subfolder_expr: str) -> None:
    """Overwrite the archive in ``folder``, writing each record to the subfolder given by ``subfolder_expr``."""
    encoded_fields = (
        f"hex({name})" if data_type == "string" else f"string({name})"
        for name, data_type in PREFACE.items()
    )
    header = rf"""concat_ws('\t', {", ".join(f"coalesce({field}, '{NULL}')" for field in encoded_fields)}) || '\n'"""
    frames = records.selectExpr("*", "body IS NOT NULL AS has_body").selectExpr(
        f"{subfolder_expr} || '/records' AS path",
        f"concat(binary({header}), coalesce(body, X'')) AS rest",
    )
    length_prefix = f"unhex(lpad(hex(length(rest)), {2 * LENGTH_BYTES}, '0'))"
    write_chunks(
        frames.selectExpr("path", f"concat({length_prefix}, rest) AS content"),
        folder,
        ".bin",
    )


def _iter_frame_batches(path: str) -> Iterator[list[bytes]]:
    """Yield a file's frames, without their length prefixes, in batches of about ``BATCH_BYTES``."""
    (filesystem, fs_path), frames, batch_bytes = arrow_filesystem(path), [], 0
    with filesystem.open_input_stream(fs_path, buffer_size=BATCH_BYTES) as stream:
        while length_prefix := stream.read(LENGTH_BYTES):
            frames.append(stream.read(length := int.from_bytes(length_prefix)))
            if len(length_prefix) + len(frames[-1]) != LENGTH_BYTES + length:
                raise ValueError(f"{path} ends within a record")
            if (batch_bytes := batch_bytes + length) >= BATCH_BYTES:
                yield frames
                frames, batch_bytes = [], 0
    if frames:
        yield frames


def _read_frames(batches: Batches) -> Batches:
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        for frames in _iter_frame_batches(path):
            yield pa.record_batch(
                {"frame": frames, "shelf": pa.repeat(path.split("/")[-2], len(frames))}
            )


def read_archive(files: DataFrame) -> DataFrame:
    """Read the original records from the archive file at each qualified ``path``, adding its subfolder as ``shelf``."""
    fields = {
        name: f"nullif(cells[{index}], '{NULL}')" for index, name in enumerate(PREFACE)
    }
    decoded_fields = (
        f"CAST({f'unhex({fields[name]})' if data_type == 'string' else fields[name]} AS {data_type}) AS {name}"
        for name, data_type in PREFACE.items()
    )
    return sql(
        rf"""SELECT * EXCEPT (has_body, body), IF(has_body, body, NULL) AS body
             FROM (SELECT shelf, {", ".join(decoded_fields)}, substr(frame, length(preface) + 2) AS body
                   FROM (SELECT *, substring_index(string(frame), '\n', 1) AS preface FROM frames)
                   {evaluate_once(r"split(preface, '\t')", "cells")})""",
        frames=repartition_across_cores(files.select("path"), "path").mapInArrow(
            _read_frames, "frame binary, shelf string"
        ),
    )
