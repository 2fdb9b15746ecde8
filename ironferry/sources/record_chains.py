"""Trace chains of record descriptor words (RDW) within a file block, and link them across blocks.

A descriptor's first two bytes are the record's signed big-endian length, including the descriptor. The chain ends when
fewer than four bytes remain or a length is below four.

Records have no start marker. However, a record is shorter than 32 KiB, so the chain enters a block at one of its
first 32,767 offsets, and a block can be summarised for each candidate offset independently of the preceding blocks.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

DESCRIPTOR_BYTES = 4
MAX_RECORD_BYTES = 0x7FFF

# 1-based positions and lengths of the master key and the record type within a record body.
KEY_START, KEY_BYTES = 1, 9
TYPE_START, TYPE_BYTES = 10, 4
TYPE_END = DESCRIPTOR_BYTES + TYPE_START - 1 + TYPE_BYTES


class Stretch(NamedTuple):
    """A segment of consecutive records: its end offset, last master offset, and counts by type from that master on.

    If there is no master record, ``counts`` covers the whole segment.
    """

    end: int
    records: int = 0
    master_at: int | None = None
    counts: Mapping[str, int] = {}

    def then(self, other: "Stretch") -> "Stretch":
        """Merge this segment with the one that immediately follows it."""
        if other.master_at is not None:
            return other._replace(records=self.records + other.records)
        counts = Counter(self.counts) + Counter(other.counts)
        return Stretch(
            other.end, self.records + other.records, self.master_at, dict(counts)
        )

    @property
    def master_no(self) -> int | None:
        """The 1-based record number of the last master record in the segment."""
        return (
            None
            if self.master_at is None
            else self.records - sum(self.counts.values()) + 1
        )


def find_record_boundaries(data: bytes, stop: int) -> list[int]:
    """Return the offsets of the records that start before ``stop``, followed by the end offset of the last one."""
    offsets = [pos := 0]
    stop = min(stop, len(data) - DESCRIPTOR_BYTES + 1)
    while (
        pos < stop
        and DESCRIPTOR_BYTES
        <= (length := data[pos] << 8 | data[pos + 1])
        <= MAX_RECORD_BYTES
    ):
        offsets.append(pos := pos + length)
    return offsets


def _trace_candidate_chains(
    data: bytes, size: int, entry_count: int
) -> list[list[int]]:
    """Trace record boundaries from each entry offset until the chain ends, exits the block, or joins an earlier one."""
    stop = min(size, len(data) - DESCRIPTOR_BYTES + 1)
    visited, chains = bytearray(size), []
    for pos in range(entry_count):
        chain = [pos]
        while pos < stop and not visited[pos]:
            if (
                not DESCRIPTOR_BYTES
                <= (length := data[pos] << 8 | data[pos + 1])
                <= MAX_RECORD_BYTES
            ):
                break
            visited[pos] = True
            chain.append(pos := pos + length)
        if len(chain) > 1:
            chains.append(chain)
    return chains


def passages(
    data: bytes, start: int, size: int, master_type: str | None
) -> dict[int, Stretch]:
    """Map each file offset at which a chain can enter a block and reach its end to the segment that it covers.

    ``data`` must hold ``size`` bytes from offset ``start``, plus ``TYPE_END`` more unless the file ends first.
    """

    def prepend_segment(offsets: Sequence[int], suffix: Stretch) -> Stretch:
        master_offset, counts = None, Counter()
        for end, pos in pairwise(reversed(offsets) if suffix.master_at is None else ()):
            record_type = data[
                pos + TYPE_END - TYPE_BYTES : min(pos + TYPE_END, end)
            ].decode("cp500")
            counts[record_type] += 1
            if record_type == master_type:
                master_offset = start + pos
                break
        return Stretch(
            start + offsets[-1], len(offsets) - 1, master_offset, counts
        ).then(suffix)

    entry_count = min(size, MAX_RECORD_BYTES) if start else 1
    chains = _trace_candidate_chains(data, size, entry_count)
    suffix_by_offset = {}
    merge_points = {chain[-1] for chain in chains}
    for chain in chains:
        if suffix := (
            Stretch(start + chain[-1])
            if chain[-1] >= size
            else suffix_by_offset.get(chain[-1])
        ):
            split_indices = [
                i
                for i, pos in enumerate(chain)
                if pos < entry_count or pos in merge_points
            ]
            for last, first in pairwise(reversed(split_indices)):
                suffix = suffix_by_offset[chain[first]] = prepend_segment(
                    chain[first : last + 1], suffix
                )
    return {
        start + entry: segment
        for entry, segment in suffix_by_offset.items()
        if entry < entry_count
    }
