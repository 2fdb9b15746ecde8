"""Exact multi-phrase matching for short phrases using the Aho-Corasick algorithm (1975)."""

from collections import defaultdict
from collections.abc import Iterator, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ironferry.llm.qgrams import SEPARATOR, Folded

# Start of the Unicode blocks for East Asian scripts, which have no word delimiters.
CJK_RANGE_START = "\u2e80"


def _is_within_word(adjacent_chars: str) -> bool:
    return adjacent_chars.isalnum() and max(adjacent_chars) < CJK_RANGE_START


class PhraseIndex:
    """Index of non-empty, single-spaced phrases. Matching ignores case and collapses whitespace in the text."""

    def __init__(self, phrases: Sequence[str]):
        ids_by_phrase = defaultdict(list)
        self._automaton = ahocorasick.Automaton()
        for phrase_id, phrase in enumerate(
            pc.utf8_lower(pa.array(phrases, pa.string())).to_pylist()
        ):
            ids_by_phrase[phrase].append(phrase_id)
        for phrase, phrase_ids in ids_by_phrase.items():
            self._automaton.add_word(phrase, (len(phrase), phrase_ids))
        self._automaton.make_automaton()

    def search(self, texts: pa.Array) -> Iterator[tuple[int, int, int, int, int]]:
        """Yield ``(phrase_id, row, start, end, edit_distance)`` for each phrase's first whole-word match per text.

        Matches are exact, so the edit distance is always 0.
        """
        folded, skip_until = Folded.of(texts, gap=1), {}
        lines = (
            np.where(folded.codes == SEPARATOR, ord("\n"), folded.codes)
            .astype("<u4")
            .tobytes()
            .decode("utf-32-le")
        )
        for last_pos, (length, phrase_ids) in self._automaton.iter(lines):
            start = last_pos + 1 - length
            if start < skip_until.get(phrase_ids[0], 0):
                continue
            if not (
                _is_within_word(lines[start - 1 : start + 1])
                or _is_within_word(lines[last_pos : last_pos + 2])
            ):
                skip_until[phrase_ids[0]] = lines.index("\n", last_pos)
                yield from (
                    (phrase_id, *folded.locate(start, last_pos + 1), 0)
                    for phrase_id in phrase_ids
                )
