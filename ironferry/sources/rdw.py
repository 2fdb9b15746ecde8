"""Read variable-length record files of any size in parallel, with exact record boundaries.

A large file is scanned once to build an index. Each block is summarised for every offset at which the record chain
could enter it, and linking those small summaries resolves each block's actual entry offset, first record number and
current master record. The index is persisted between runs and lets each block be split into records independently.
"""

import hashlib
import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from ironferry.functions import ebcdic
from ironferry.sources.file_sets import (
    FILE_STATE,
    MEGABYTE,
    Block,
    FileSet,
    pieces,
    flat_map_blocks,
)
from ironferry.sources.kept_index import get_or_compute
from ironferry.sources.record_chains import (
    DESCRIPTOR_BYTES,
    MAX_RECORD_BYTES,
    TYPE_BYTES,
    TYPE_END,
    TYPE_START,
    Stretch,
    find_record_boundaries,
    passages,
)
from ironferry.sql import identifier, quote_identifiers, sql
from ironferry.storage import read_range
from ironferry.workspace import lookup_side, materialize

MAX_BLOCK_BYTES = 8 * MEGABYTE
# A file larger than 1 / FILES_PER_CORE of a core's workload is split into about BLOCKS_PER_FILE whole-megabyte blocks.
FILES_PER_CORE = 4
BLOCKS_PER_FILE = 32

RECORD_COLUMNS = "rec_num bigint, start_byte bigint, rec_length int, body binary"
# Per-block index columns: content statistics, and the chain state at the block's entry offset, if it has one.
CONTENT_COLUMNS = "digest_high bigint, digest_low bigint, filled bigint"
CHAIN_COLUMNS = """entry bigint, records_before bigint, is_last boolean, master_at bigint, master_no bigint,
                   so_far map<string, bigint>"""
CHAIN_SCHEMA = pa.schema(
    {"entry": pa.int64(), "records_before": pa.int64(), "is_last": pa.bool_()}
    | {
        "master_at": pa.int64(),
        "master_no": pa.int64(),
        "so_far": pa.map_(pa.string(), pa.int64()),
    }
)
BLOCK_RANGE_EXPRS = (
    "path",
    "part * block_bytes AS start",
    "least((part + 1) * block_bytes, length) AS stop",
)
# Sentinel for files without a master type; it is too long to match any real record type.
NO_MASTER = "(none)"

Batches = Iterator[pa.RecordBatch]
BlockTransform = Callable[[Block, pa.RecordBatch], pa.RecordBatch]


def _compute_content_stats(data: bytes, start: int) -> dict[str, list[int]]:
    """Compute ``CONTENT_COLUMNS``, hashing each megabyte separately so a file's digest is independent of block size."""
    digest = np.zeros(2, np.int64)
    for pos in range(0, len(data), MEGABYTE):
        digest ^= np.frombuffer(
            hashlib.sha256(
                b"%d:" % (start + pos) + data[pos : pos + MEGABYTE]
            ).digest(),
            ">i8",
            2,
        )
    unpadded_length = len(data.rstrip(b"\0"))
    return {
        "digest_high": [digest[0]],
        "digest_low": [digest[1]],
        "filled": [unpadded_length and start + unpadded_length],
    }


def _hash_block(block: Block) -> pa.RecordBatch:
    start = block["start"]
    return pa.record_batch(
        _compute_content_stats(
            read_range(block["path"], start, block["stop"] - start), start
        )
    )


def _summarise_block(block: Block) -> pa.RecordBatch:
    start = block["start"]
    size = block["stop"] - block["start"]
    data = read_range(block["path"], start, size + TYPE_END)
    segments = {
        entry: tuple(segment)
        for entry, segment in passages(data, start, size, block["master_type"]).items()
    }
    return pa.record_batch(
        _compute_content_stats(data[:size], start)
        | {"passages": [pickle.dumps(segments)]}
    )


def _link_blocks(batches: Batches) -> Batches:
    """Resolve each block's chain state from the block summaries, which must be sorted by file and part."""
    cumulative = None
    for batch in batches:
        states = []
        for block in batch.select(
            ["part", "block_bytes", "length", "passages"]
        ).to_pylist():
            previous = Stretch(0) if block["part"] == 0 else cumulative
            if previous is None or previous.end >= min(
                (block["part"] + 1) * block["block_bytes"], block["length"]
            ):
                states.append({})
                continue
            segment = pickle.loads(block["passages"]).get(previous.end)
            cumulative = segment and previous.then(Stretch(*segment))
            is_last = not cumulative or cumulative.end >= block["length"]
            state = (
                previous.end,
                previous.records,
                is_last,
                previous.master_at,
                previous.master_no,
                previous.counts,
            )
            states.append(dict(zip(CHAIN_SCHEMA.names, state)))
        blocks = batch.drop_columns(["passages"])
        linked = pa.RecordBatch.from_pylist(states, CHAIN_SCHEMA)
        yield pa.record_batch(
            [*blocks.columns, *linked.columns],
            [*blocks.column_names, *CHAIN_SCHEMA.names],
        )


def _read_block_boundaries(block: Block) -> tuple[bytes, np.ndarray]:
    size = block["stop"] - block["entry"]
    data = read_range(block["path"], block["entry"], size + MAX_RECORD_BYTES)
    return data, np.array(find_record_boundaries(data, size), np.int64)


def _split_block(step: BlockTransform | None, block: Block) -> pa.RecordBatch:
    data, offsets = _read_block_boundaries(block)
    records = pa.record_batch(
        {
            "rec_num": block["records_before"] + np.arange(1, len(offsets)),
            "start_byte": block["entry"] + offsets[:-1],
            "rec_length": np.diff(offsets).astype(np.int32),
            "body": pieces(data, offsets[:-1] + DESCRIPTOR_BYTES, offsets[1:]),
        }
    )
    return step(block, records) if step else records


def _find_chain_end(block: Block) -> pa.RecordBatch:
    _, offsets = _read_block_boundaries(block)
    record_count = block["records_before"] + len(offsets) - 1
    return pa.record_batch(
        {"records": [record_count], "stop": [block["entry"] + offsets[-1]]}
    )


@dataclass(frozen=True)
class RecordFiles(FileSet):
    """A set of RDW files. Extra columns in the listing are passed through to the records.

    ``block_bytes`` overrides the block size, and ``master_type`` is a SQL expression over the listing that gives the
    record type that starts a group of records.
    """

    block_bytes: int | None = None
    master_type: str = "NULL"

    @property
    def _whole_bytes(self) -> int:
        """The maximum size of a file that is read as a single block, without an index."""
        target_bytes = self.total_bytes // (
            FILES_PER_CORE * self.listing.sparkSession.sparkContext.defaultParallelism
        )
        return self.block_bytes or min(max(target_bytes, MEGABYTE), MAX_BLOCK_BYTES)

    @property
    def _passed_on(self) -> list[str]:
        return [
            identifier(name) for name in self.listing.columns if name not in FILE_STATE
        ]

    def _whole_files(self) -> DataFrame:
        single_block = (
            "length AS block_bytes",
            "0L AS part",
            "0L AS entry",
            "0L AS records_before",
            "true AS is_last",
        )
        no_master = (
            "bigint(NULL) AS master_at",
            "bigint(NULL) AS master_no",
            "NULL::map<string, bigint> AS so_far",
        )
        return self.listing.where(f"length <= {self._whole_bytes}").selectExpr(
            "*", *single_block, *no_master
        )

    def _index(self, files: DataFrame) -> DataFrame:
        summary_schema = f"{CONTENT_COLUMNS}, passages binary"
        summaries = flat_map_blocks(
            self.divided(files),
            _summarise_block,
            summary_schema,
            *BLOCK_RANGE_EXPRS,
            "master_type",
        )
        sorted_summaries = summaries.repartition("path").sortWithinPartitions(
            *files.columns, "part"
        )
        block_schema = ", ".join(map(" ".join, summaries.drop("passages").dtypes))
        return sorted_summaries.mapInArrow(
            _link_blocks, f"{block_schema}, {CHAIN_COLUMNS}"
        )

    @cached_property
    def _indexed_blocks(self) -> DataFrame | None:
        """The blocks of large files. Block size depends only on file size, so later runs can reuse the index."""
        if self.longest <= self._whole_bytes:
            return None
        size_expr = f"least(greatest(length div {BLOCKS_PER_FILE * MEGABYTE}, 1) * {MEGABYTE}, {MAX_BLOCK_BYTES})"
        large_files = self.listing.where(f"length > {self._whole_bytes}").selectExpr(
            "*",
            f"bigint({self.block_bytes or size_expr}) AS block_bytes",
            f"coalesce({self.master_type}, '{NO_MASTER}') AS master_type",
        )
        join_keys = [*FILE_STATE, "master_type"]
        index = get_or_compute(
            "record_blocks",
            large_files.select(join_keys),
            f"{CONTENT_COLUMNS}, {CHAIN_COLUMNS}",
            self._index,
        )
        return materialize(large_files.join(index, join_keys))

    def blocks(self) -> DataFrame:
        """Expand the listing to one row per ``part`` that the record chain enters, with its ``CHAIN_COLUMNS``."""
        unsplit = self._whole_files()
        indexed = self._indexed_blocks
        return (
            unsplit
            if indexed is None
            else unsplit.union(
                indexed.where("entry IS NOT NULL").select(unsplit.columns)
            )
        )

    def records(
        self, step: BlockTransform | None = None, extra_columns: str = ""
    ) -> DataFrame:
        """Return one row per record, flagging an incomplete final record as ``truncated``.

        Filtering on listing columns prunes files before they are split into records. ``step`` receives each block's
        ``CHAIN_COLUMNS``, ``path`` and ``master_type`` along with its records in order, and returns the records with
        ``extra_columns`` appended.
        """
        columns = ", ".join(filter(None, (RECORD_COLUMNS, extra_columns)))
        inputs = (
            *BLOCK_RANGE_EXPRS,
            *CHAIN_SCHEMA.names,
            f"string({self.master_type}) AS master_type",
        )
        blocks = self.blocks()
        return flat_map_blocks(
            self.dealt(blocks), partial(_split_block, step), columns, *inputs
        ).selectExpr(
            *self._passed_on,
            f"* EXCEPT (body, {quote_identifiers(blocks.columns)})",
            f"{ebcdic.text(f'substring(body, {TYPE_START}, {TYPE_BYTES})')} AS record_type",
            f"length(body) + {DESCRIPTOR_BYTES} < rec_length AS truncated",
            "body",
        )

    def chain_ends(self) -> DataFrame:
        """Return each file's record count (``records``) and end offset (``stop``), reading only one block per file."""
        last_blocks = self.dealt(self.blocks().where("is_last"))
        ends = flat_map_blocks(
            last_blocks,
            _find_chain_end,
            "records bigint, stop bigint",
            *BLOCK_RANGE_EXPRS,
            "entry",
            "records_before",
        )
        return ends.select(*self._passed_on, "records", "stop")

    def with_digests(self) -> DataFrame:
        """Return the listing with a 128-bit ``digest`` and the length excluding trailing zero bytes (``filled``)."""
        blocks = flat_map_blocks(
            self.dealt(self._whole_files()),
            _hash_block,
            CONTENT_COLUMNS,
            *BLOCK_RANGE_EXPRS,
        )
        if self._indexed_blocks is not None:
            blocks = blocks.union(self._indexed_blocks.select(blocks.columns))
        columns = quote_identifiers(self.listing.columns)
        return sql(
            f"""SELECT {columns}, max(filled) AS filled,
                       concat_ws('-', length, hex(bit_xor(digest_high)), hex(bit_xor(digest_low))) AS digest
                FROM blocks GROUP BY {columns}""",
            blocks=blocks,
        )

    def where(self, condition: str | Column) -> "RecordFiles":
        """Filter the files by a condition on the listing. Excluded files are never opened, even for indexing."""
        return replace(self, listing=self.listing.where(condition))

    def without_copies(
        self, *key_columns: str, first_by: str = "path"
    ) -> "RecordFiles":
        """Deduplicate files by content and ``key_columns``, keeping the first in ``first_by`` order.

        Only files with the same length as another file are compared, and large files are compared by index alone.
        """
        keys = [*key_columns, "length"]
        duplicate_keys = lookup_side(
            self.listing.groupBy(*keys).count().where("count > 1")
        )
        deduplicated = sql(
            f"""SELECT first.* FROM (SELECT min_by(struct({quote_identifiers(self.listing.columns)}), {first_by}) AS first
                                     FROM digests GROUP BY digest, {quote_identifiers(keys)})""",
            digests=replace(
                self, listing=self.listing.join(duplicate_keys, keys, "semi")
            ).with_digests(),
        )
        return replace(
            self,
            listing=materialize(
                deduplicated.unionByName(
                    self.listing.join(duplicate_keys, keys, "anti")
                )
            ),
        )
