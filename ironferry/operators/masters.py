"""Link each record of an extract to its master record while the file is split into records.

Within a block, record order determines the master. State carried over from earlier blocks comes from the
block index, so record bodies are neither shuffled nor persisted.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ironferry.functions import ebcdic
from ironferry.layouts import Feed
from ironferry.sources.file_sets import Block
from ironferry.sources.rdw import RecordFiles
from ironferry.sources.record_chains import (
    DESCRIPTOR_BYTES,
    KEY_BYTES,
    KEY_START,
    TYPE_BYTES,
    TYPE_START,
)
from ironferry.sql import collection_literal
from ironferry.storage import read_range

LINEAGE_SCHEMA = "mr_rec_num bigint, master_head binary, seq_num bigint"
KEY_END = KEY_START - 1 + KEY_BYTES


def master_key_expr(body: str) -> str:
    """Build a SQL expression that decodes the master key from a record body."""
    return ebcdic.text(f"substr({body}, {KEY_START}, {KEY_BYTES})")


def _running_counts(group_ids: np.ndarray) -> np.ndarray:
    """Return each entry's 1-based row number within its group, in input order."""
    order = np.argsort(group_ids, kind="stable")
    counts = np.empty(len(group_ids), np.int64)
    counts[order] = np.arange(1, len(group_ids) + 1) - np.searchsorted(
        group_ids[order], group_ids[order]
    )
    return counts


def _types(records: pa.RecordBatch) -> tuple[list[str], np.ndarray]:
    """Dictionary-encode the record types, returning the distinct types and each record's index into them."""
    encoded = pc.dictionary_encode(
        pc.binary_slice(records["body"], TYPE_START - 1, TYPE_START - 1 + TYPE_BYTES)
    )
    return [
        code.decode("cp500") for code in encoded.dictionary.to_pylist()
    ], encoded.indices.to_numpy()


def _open_master_head(block: Block, head_bytes: int) -> bytes | None:
    """Read the body prefix of the master record carried over into this block, if any."""
    if block["master_at"] is None:
        return None
    record = read_range(
        block["path"], block["master_at"], DESCRIPTOR_BYTES + head_bytes
    )
    return record[DESCRIPTOR_BYTES : int.from_bytes(record[:2])]


def _lineage_in_block(
    head_bytes: int, block: Block, records: pa.RecordBatch
) -> pa.RecordBatch:
    """Append the ``LINEAGE_SCHEMA`` columns to a block's records. Master index 0 is the carried-over master."""
    types, type_indices = _types(records)
    is_master = np.array([name == block["master_type"] for name in types], bool)[
        type_indices
    ]
    master_indices = np.cumsum(is_master)
    prior_counts = dict(block["so_far"] or ())
    master_rec_nums = [
        pa.array([block["master_no"]], pa.int64()),
        records["rec_num"].filter(is_master),
    ]
    master_heads = [
        pa.array([_open_master_head(block, head_bytes)], pa.binary()),
        pc.binary_slice(records["body"].filter(is_master), 0, head_bytes),
    ]
    seq_offsets = np.array([prior_counts.get(name, 0) for name in types], np.int64)[
        type_indices
    ] * (master_indices == 0)
    return (
        records.append_column(
            "mr_rec_num", pa.concat_arrays(master_rec_nums).take(master_indices)
        )
        .append_column(
            "master_head", pa.concat_arrays(master_heads).take(master_indices)
        )
        .append_column(
            "seq_num",
            pa.array(
                seq_offsets
                + _running_counts(master_indices * len(types) + type_indices)
            ),
        )
    )


def with_master_types(files: RecordFiles, feeds: Sequence[Feed]) -> RecordFiles:
    """Set each file's master record type from its ``feed``, so that the block index tracks master records."""
    master_type_by_feed = collection_literal(
        {feed.name: feed.master_type for feed in feeds}, "map<string, string>"
    )
    return replace(files, master_type=f"{master_type_by_feed}[feed]")


def with_lineage(
    files: RecordFiles, feeds: Sequence[Feed], head_bytes: int = KEY_END
) -> DataFrame:
    """Read the records of ``files`` with their ``seq_num``, master key ``mrid`` and master number ``mr_rec_num``.

    ``master_head`` holds the first ``head_bytes`` of the master's body, extended if needed to include its key.
    """
    add_lineage = partial(_lineage_in_block, max(head_bytes, KEY_END))
    records = with_master_types(files, feeds).records(add_lineage, LINEAGE_SCHEMA)
    return records.selectExpr("*", f"{master_key_expr('master_head')} AS mrid")
