"""Match passages, or their substrings at any offset, within an edit budget using q-gram counting and banded alignment.

A match of an m-character substring with at most k edits preserves m + 1 - (k + 1) q of its q-grams (Jokinen and
Ukkonen, 1991), on at most k + 1 adjacent diagonals. It is therefore enough to count shared q-grams in a sliding window
along bands of diagonals that overlap by that much, and to extend alignments from the few seed q-grams where the count
reaches this threshold. There are no false negatives.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ironferry.llm.batches import code_points, concat_ranges

# Not a valid code point, so no alignment within the edit budget can cross a run of separators.
SEPARATOR = 0x110000
# Delimits passages and never matches anything in a text.
BOUNDARY_SENTINEL = SEPARATOR + 1
HIT_BATCH_SIZE = 1 << 21
SEED_BATCH_SIZE = 2_048
CODE_BATCH_SIZE = 8


@dataclass(frozen=True)
class Folded:
    """Concatenated texts, lowercased and with whitespace collapsed, plus the original offset of each character."""

    codes: np.ndarray
    origins: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, gap: int) -> "Folded":
        lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
        starts = np.cumsum(lengths + gap) - lengths
        codes = code_points(
            (" " * gap).join(["", *pc.utf8_lower(texts).to_pylist(), ""])
        ).copy()
        codes[(codes >= 0x09) & (codes <= 0x0D)] = ord(" ")
        codes[
            concat_ranges(np.append(0, starts + lengths), np.full(len(texts) + 1, gap))
        ] = SEPARATOR
        is_space = codes == ord(" ")
        original_offsets = np.flatnonzero(~(is_space & np.roll(is_space, 1)))
        return cls(codes[original_offsets], original_offsets, starts)

    def locate(self, start: int, end: int) -> tuple[int, int, int]:
        """Map a range of ``codes`` to its row index and its start and end offsets in the original text."""
        offsets = self.origins[max(start, 0) : end][
            self.codes[max(start, 0) : end] != SEPARATOR
        ]
        row = int(np.searchsorted(self.starts, offsets[0], side="right")) - 1
        return (
            row,
            int(offsets[0] - self.starts[row]),
            int(offsets[-1] - self.starts[row]) + 1,
        )


def _match_lengths(
    left: np.ndarray,
    left_pos: np.ndarray,
    right: np.ndarray,
    right_pos: np.ndarray,
    step: int,
) -> np.ndarray:
    """Return the exact match length from each pair of positions in ``left`` and ``right``, in direction ``step``."""
    lengths = np.zeros(len(left_pos), int)
    active = np.flatnonzero(left[left_pos] == right[right_pos])
    while len(active):
        offsets = step * (lengths[active] + np.arange(CODE_BATCH_SIZE)[:, None])
        equal = left.take(left_pos[active] + offsets, mode="clip") == right.take(
            right_pos[active] + offsets, mode="clip"
        )
        prefix_matches = np.logical_and.accumulate(equal)
        lengths[active] += prefix_matches.sum(axis=0)
        active = active[prefix_matches[-1]]
    return lengths


class PassageIndex:
    """A q-gram index over passages, which must have collapsed whitespace and at least ``q`` characters.

    Searches for every substring from ``min_chars`` characters up to twice that length. Shorter passages, or all by
    default, are matched in full. A substring's edit budget is ``edit_rate`` times its length, capped so that at least
    one q-gram is preserved. An exact match also qualifies if it contains a q-gram and spans ``min_words`` words.
    """

    def __init__(
        self,
        passages: Sequence[str],
        q: int,
        edit_rate: float,
        min_chars: int | None = None,
        min_words: int | None = None,
    ):
        lowercased = pc.utf8_lower(pa.array(passages, pa.string())).to_pylist()
        self._q, self._edit_rate = q, edit_rate
        self._lengths = np.array([len(passage) for passage in lowercased])
        self._starts = np.cumsum(self._lengths + 1) - self._lengths
        self._codes = code_points(" ".join(["", *lowercased, ""])).copy()
        self._codes[np.append(0, self._starts + self._lengths)] = BOUNDARY_SENTINEL
        self._spaces = np.cumsum(self._codes == ord(" "), dtype=np.int32)

        max_length = int(self._lengths.max())
        self._least_chars = np.minimum(self._lengths, max(min_chars or max_length, q))
        self._least_words = min_words or max_length + 1
        self._longest = min(2 * int(self._least_chars.max()) - 1, max_length)
        self._stride = int(self._budget(self._longest)) + 1
        lengths = np.arange(self._longest + 1)
        min_shared_qgrams = lengths + 1 - (self._budget(lengths) + 1) * q
        thresholds = np.minimum.accumulate(min_shared_qgrams[::-1])[::-1][
            self._least_chars
        ]
        self._bounds = np.minimum(thresholds, max(2 * self._least_words - q, 1))
        self._owners = np.append(
            np.int32(0),
            np.arange(len(lowercased), dtype=np.int32).repeat(self._lengths + 1),
        )

        # Hash collisions only add false-positive hits, which never become alignment seeds.
        positions = concat_ranges(self._starts, self._lengths - q + 1)
        self._slot_bits = min(len(positions).bit_length() + 4, 23)
        slots = self._slots(self._codes)[positions]
        self._places = positions[np.argsort(slots)].astype(np.int32)
        self._sizes = np.bincount(slots, minlength=1 << self._slot_bits).astype(
            np.int32
        )
        self._firsts = np.cumsum(self._sizes, dtype=np.int32) - self._sizes

    def _budget(self, lengths: np.ndarray | int) -> np.ndarray:
        return np.minimum(
            np.int64(lengths * self._edit_rate + 1e-9), lengths // self._q - 1
        )

    def _slots(self, codes: np.ndarray) -> np.ndarray:
        hashes = np.zeros(max(len(codes) - self._q + 1, 0), np.uint32)
        for offset in range(self._q):
            hashes += codes[offset : offset + len(hashes)]
            hashes *= 0x9E3779B1
        return hashes >> (32 - self._slot_bits)

    def _dense_hits(
        self, passage_pos: np.ndarray, diagonals: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted diagonals and passage positions of hits that start a band window meeting the threshold."""
        width = 2 * self._stride
        size = len(self._codes) + self._longest
        hit_keys = []
        for shift in (0, self._stride):
            bands = (diagonals + shift) // width
            keys = np.sort(
                (bands * (size - 1) + passage_pos) * width + diagonals + shift
            )
            band_pos = keys // width
            bands = band_pos // size
            sorted_pos = band_pos - bands * size
            last_hits = (
                np.arange(len(keys)) + self._bounds[self._owners[sorted_pos]] - 1
            )
            dense = np.flatnonzero(
                (last_hits < len(keys))
                & (band_pos.take(last_hits, mode="clip") - band_pos < self._longest)
            )
            hit_keys.append(
                (bands[dense] * width + keys[dense] % width - shift) * size
                + sorted_pos[dense]
            )
        return np.divmod(np.union1d(*hit_keys), size)

    def _seeds(
        self, codes: np.ndarray, slots: np.ndarray, offset: int = 0
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield passage and text positions for each run of dense hits, bisecting the input if it has too many hits."""
        hit_counts = self._sizes.take(slots)
        overlap = self._longest + self._stride
        if hit_counts.sum() > HIT_BATCH_SIZE and len(slots) > 4 * overlap:
            middle = len(slots) // 2
            yield from self._seeds(codes, slots[: middle + overlap], offset)
            yield from self._seeds(codes, slots[middle:], offset + middle)
            return
        text_pos = np.flatnonzero(hit_counts)
        passage_pos = self._places[
            concat_ranges(self._firsts[slots[text_pos]], hit_counts[text_pos])
        ]
        diagonals, passage_pos = self._dense_hits(
            passage_pos, (offset + text_pos).repeat(hit_counts[text_pos]) - passage_pos
        )
        text_pos = passage_pos + diagonals
        is_consecutive = (np.roll(diagonals, 1) == diagonals) & (
            np.roll(passage_pos, 1) == passage_pos - 1
        )
        seeds = np.flatnonzero(
            ~(is_consecutive & (self._codes[passage_pos - 1] == codes[text_pos - 1]))
        )
        seeds = seeds[
            _match_lengths(self._codes, passage_pos[seeds], codes, text_pos[seeds], 1)
            >= self._q
        ]
        for start in range(0, len(seeds), SEED_BATCH_SIZE):
            batch = seeds[start : start + SEED_BATCH_SIZE]
            yield passage_pos[batch], text_pos[batch]

    def _extend(
        self,
        codes: np.ndarray,
        passage_pos: np.ndarray,
        text_pos: np.ndarray,
        limits: np.ndarray,
        step: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the longest aligned passage length in one direction and its text length, per seed and edit count.
        Only the furthest-reaching point on each diagonal of the band is kept (Ukkonen, 1985).
        """
        frontier = np.zeros((len(passage_pos), 1), int)
        passage_lengths = []
        text_lengths = []
        for edits in range(self._stride):
            passage_idx = passage_pos[:, None] + step * frontier
            text_idx = (
                text_pos[:, None] + step * (frontier + np.arange(-edits, edits + 1))
            ).clip(0, len(codes) - 1)
            frontier += _match_lengths(
                self._codes, passage_idx.ravel(), codes, text_idx.ravel(), step
            ).reshape(frontier.shape)
            passage_lengths.append(frontier.max(axis=1))
            text_lengths.append(passage_lengths[-1] + frontier.argmax(axis=1) - edits)
            padded = np.pad(frontier, ((0, 0), (2, 2)), constant_values=-1)
            frontier = np.minimum(
                np.maximum(
                    padded[:, :-2], np.maximum(padded[:, 1:-1], padded[:, 2:]) + 1
                ),
                limits[:, None],
            )
        return np.column_stack(passage_lengths), np.column_stack(text_lengths)

    def _align(
        self, codes: np.ndarray, passage_pos: np.ndarray, text_pos: np.ndarray
    ) -> Iterator[tuple[int, ...]]:
        """Return the passage id, start and end of each seed's best valid match, and the fewest edits of any of them."""
        passage_ids = self._owners[passage_pos]
        offsets = passage_pos - self._starts[passage_ids]
        left, text_left = self._extend(
            codes, passage_pos - 1, text_pos - 1, offsets, -1
        )
        right, text_right = self._extend(
            codes, passage_pos, text_pos, self._lengths[passage_ids] - offsets, 1
        )
        edits, left_edits = np.tril_indices(self._stride)
        lengths = left[:, left_edits] + right[:, edits - left_edits]
        is_valid = (lengths >= self._least_chars[passage_ids, None]) & (
            edits <= self._budget(lengths)
        )
        inner_spaces = (
            self._spaces[passage_pos + right[:, 0] - 2]
            - self._spaces[passage_pos - left[:, 0]]
        )
        is_valid[:, 0] |= (lengths[:, 0] >= self._q) & (
            inner_spaces + 1 >= self._least_words
        )
        seeds = np.flatnonzero(is_valid.any(axis=1))
        # Each optional edit must gain a full q-gram, or leftover budget would extend the match into unrelated text.
        best = np.where(
            is_valid[seeds], lengths[seeds] - self._q * edits, -np.inf
        ).argmax(axis=1)
        # For partial matches of a longer passage, trim edits that only pad the match to the minimum length.
        is_full_match = (self._lengths == self._least_chars)[passage_ids[seeds]]
        final_left_edits, final_right_edits = (
            num_edits
            * (
                is_full_match
                | (extents[seeds, num_edits] - extents[seeds, 0] - num_edits >= self._q)
            )
            for extents, num_edits in (
                (left, left_edits[best]),
                (right, (edits - left_edits)[best]),
            )
        )
        starts = text_pos[seeds] - text_left[seeds, final_left_edits]
        ends = text_pos[seeds] + text_right[seeds, final_right_edits]
        matches = np.column_stack(
            [passage_ids[seeds], starts, ends, edits[is_valid[seeds].argmax(axis=1)]]
        )
        return map(tuple, matches.tolist())

    def search(self, texts: pa.Array) -> Iterator[tuple[int, int, int, int, int]]:
        """Yield ``(passage_id, row, start, end, edits)`` matches. Matches from several seeds may repeat or overlap."""
        normalized = Folded.of(texts, gap=self._stride)
        for passage_pos, text_pos in self._seeds(
            normalized.codes, self._slots(normalized.codes)
        ):
            for passage_id, start, end, edits in self._align(
                normalized.codes, passage_pos, text_pos
            ):
                yield passage_id, *normalized.locate(start, end), edits
