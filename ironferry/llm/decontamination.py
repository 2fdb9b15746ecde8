"""Benchmark decontamination: find documents that contain exact or fuzzy matches of benchmark items."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, col, expr, inline

from ironferry.llm.batches import apply_text_udf
from ironferry.llm.frames import narrow_side, stored, materialise_with_metric
from ironferry.llm.qgrams import PassageIndex
from ironferry.llm.verbatim import PhraseIndex
from ironferry.sql import sql

LEAKS_SCHEMA = (
    "array<struct<item_id bigint, start int, end int, edits int, conclusive boolean>>"
)
LEAK_FIELDS = {
    "item_id": pa.int64(),
    "start": pa.int32(),
    "end": pa.int32(),
    "edits": pa.int32(),
}
LEAK_FIELDS["conclusive"] = pa.bool_()
TEXT_DIGEST = "md5(text)"
# Items longer than this many passages are split into chunks, so no single item exceeds the index size limit.
PASSAGES_PER_CHUNK = 12


@dataclass(frozen=True)
class Matching:
    """Match thresholds and index size limits. Matching ignores case and the type and amount of ASCII whitespace.

    Any passage of an item with at least ``passage_chars`` characters can match, at any offset. Its edit distance may
    be up to ``edit_rate`` times its length, but must be less than its length divided by ``q``. A shorter passage
    matches if it is verbatim and spans ``passage_words`` words, of which the first and last may be partial. A shorter
    item is treated as one passage, and an item under ``least_chars`` must match verbatim on word boundaries. Items
    under ``proof_bytes`` in UTF-8, such as "Yes", occur by chance, so their matches are not conclusive.

    Each index holds the equivalent of ``passages_per_index`` concatenated passages, and each task holds
    ``indexes_per_pass`` indexes, about 120 MB each at the default size. Larger benchmarks require multiple passes over
    the corpus.
    """

    edit_rate: float = 0.1
    q: int = 8
    passage_chars: int = 80
    least_chars: int = 24
    passages_per_index: int = 40_000
    passage_words: int = 13
    proof_bytes: int = 16
    indexes_per_pass: int = 4


@dataclass(frozen=True)
class _LeakMatcher:
    """Matcher that is serialised as raw benchmark chunks and builds its indexes lazily on the executors."""

    items: list[int | None]
    pieces: list[str]
    matching: Matching

    @cached_property
    def _indexes(self) -> list[tuple[Sequence[int], PassageIndex | PhraseIndex]]:
        """Build the indexes, each paired with the positions of its chunks in ``pieces``."""
        config = self.matching
        min_chars = max(self.matching.least_chars, self.matching.q)
        short_ids = [i for i, chunk in enumerate(self.pieces) if len(chunk) < min_chars]
        long_ids = [i for i, chunk in enumerate(self.pieces) if len(chunk) >= min_chars]
        num_shards = -(
            -sum(len(self.pieces[i]) for i in long_ids)
            // (config.passages_per_index * config.passage_chars)
        )
        indexes = (
            [(short_ids, PhraseIndex([self.pieces[i] for i in short_ids]))]
            if short_ids
            else []
        )
        for chunk_ids in filter(
            None, (long_ids[shard::num_shards] for shard in range(num_shards))
        ):
            min_lengths = config.passage_chars, config.passage_words
            indexes.append(
                (
                    chunk_ids,
                    PassageIndex(
                        [self.pieces[i] for i in chunk_ids],
                        config.q,
                        config.edit_rate,
                        *min_lengths,
                    ),
                )
            )
        return indexes

    def _occurrences(self, texts: pa.Array) -> Iterator[tuple[int, ...]]:
        return (
            (chunk_ids[i], *rest)
            for chunk_ids, index in self._indexes
            for i, *rest in index.search(texts)
        )

    def leaks(self, texts: pa.Array) -> pa.Array:
        """Return the matched spans of each text, merging overlapping matches of the same item."""
        leaks = [[] for _ in range(len(texts))]
        latest = {}
        for chunk_id, row, start, end, edits in sorted(
            self._occurrences(texts), key=lambda match: match[2:]
        ):
            item = self.items[chunk_id]
            conclusive = (
                len(self.pieces[chunk_id].encode()) >= self.matching.proof_bytes
            )
            if (leak := latest.get((row, item, conclusive))) and start <= leak["end"]:
                leak.update(end=max(end, leak["end"]), edits=min(edits, leak["edits"]))
            else:
                latest[row, item, conclusive] = leak = dict(
                    zip(LEAK_FIELDS, (item, start, end, edits, conclusive))
                )
                leaks[row].append(leak)
        return pa.array(leaks, pa.list_(pa.struct(LEAK_FIELDS)))


def chunk_benchmark(benchmark: DataFrame, config: Matching = Matching()) -> DataFrame:
    """Split benchmark items into distinct ``(item_id, piece)`` chunks for indexing.

    Chunks overlap by two passages. No match is missed, because one half of any longer match is itself a match.
    """
    chunk_size = PASSAGES_PER_CHUNK * config.passage_chars
    stride = chunk_size - 2 * config.passage_chars
    return sql(
        rf"""
        WITH items AS (
            SELECT item_id, trim(regexp_replace(make_valid_utf8(text), r'\s+', ' ')) AS words,
                   greatest(length(words) - {chunk_size}, 0) AS slack, ceil(slack / {stride}) AS steps
            FROM benchmark)
        SELECT DISTINCT item_id, substring(words, 1 + int(step * slack / greatest(steps, 1)), {chunk_size}) AS piece
        FROM items LATERAL VIEW explode(sequence(0, steps)) AS step
        WHERE words != ''""",
        benchmark=benchmark.select("item_id", "text"),
    )


def _plan_passes(benchmark: DataFrame, config: Matching) -> list[Callable[[], Column]]:
    """Return one callable per corpus pass that builds a ``LEAKS_SCHEMA`` column from ``text``.

    Each callable collects its shard of the benchmark only when called.
    """
    chunks, total_chars = materialise_with_metric(
        chunk_benchmark(benchmark, config), "sum(length(piece))"
    )
    num_passes = max(
        -(
            -total_chars
            // (
                config.indexes_per_pass
                * config.passages_per_index
                * config.passage_chars
            )
        ),
        1,
    )

    def build_leaks_column(pass_index: int) -> Column:
        shard = (
            chunks.where(f"pmod(xxhash64(item_id, piece), {num_passes}) = {pass_index}")
            .toArrow()
            .sort_by("piece")
        )
        return apply_text_udf(
            _LeakMatcher(
                shard["item_id"].to_pylist(), shard["piece"].to_pylist(), config
            ).leaks,
            LEAKS_SCHEMA,
        )

    return [partial(build_leaks_column, pass_index) for pass_index in range(num_passes)]


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, config: Matching = Matching()
) -> DataFrame:
    """Return every document span that matches an item of ``benchmark`` ``(item_id, text)``.

    The output columns are ``doc_id``, ``item_id``, ``start`` and ``end`` (zero-based code point offsets, end
    exclusive), the minimum ``edits`` of any passage in the span, and whether the item is long enough to be
    ``conclusive``. For items under ``least_chars``, only the first occurrence per text is reported. Null or empty
    texts and items produce no matches, nor does empty input. Duplicate rows are each reported, null ids are preserved,
    and other columns are ignored. Document text is never shuffled.
    """
    *earlier_passes, last_pass = _plan_passes(benchmark, config)
    leak_dfs = [
        stored(documents.select("doc_id", inline(search_pass())))
        for search_pass in earlier_passes
    ]
    return reduce(
        DataFrame.union, leak_dfs, documents.select("doc_id", inline(last_pass()))
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: Matching = Matching()
) -> DataFrame:
    """Drop the rows in which ``find_leaks`` finds a conclusive match, preserving all columns.

    Only the digests of contaminated texts are materialised between passes, never the corpus.
    """

    def is_contaminated(search_pass: Callable[[], Column]) -> Column:
        return array_contains(search_pass()["conclusive"], True)

    *earlier_passes, last_pass = _plan_passes(benchmark, config)
    flagged_dfs = [
        stored(
            documents.where(is_contaminated(search_pass)).selectExpr(
                f"{TEXT_DIGEST} AS digest"
            )
        )
        for search_pass in earlier_passes
    ]
    filtered_df = documents.where(~is_contaminated(last_pass))
    if not flagged_dfs:
        return filtered_df
    digests = narrow_side(reduce(DataFrame.union, flagged_dfs).distinct()).alias(
        "flagged"
    )
    return filtered_df.join(digests, expr(TEXT_DIGEST) == col("flagged.digest"), "anti")
