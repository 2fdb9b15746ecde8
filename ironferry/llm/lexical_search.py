"""BM25 search over a full corpus, using integer scores so that results are reproducible across machines.

The corpus is read once and reduced to term vectors over the query vocabulary. Each task then builds FP-trees from
its own vectors and runs every query against them. Only each task's top documents are shuffled, never texts or
vectors, so a term that appears in nearly every document costs no more than any other.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ironferry.llm.batches import (
    count_pairs,
    to_list_array,
    apply_text_udf,
    record,
    split_words,
)
from ironferry.llm.expressions import ascii_lower
from ironferry.llm.fp_tree import QueryBatch, Node, TopKRanking, build_trie
from ironferry.llm.frames import stored, materialise_with_metric
from ironferry.sql import constant_table, quote, sql

# Matches runs of ASCII letters, digits and any non-ASCII characters.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
TERM_TRANSLATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()

WEIGHT_SCALE = 1_000
# Number of document-term entries to buffer per tree, which bounds a task's memory usage.
TREE_ENTRIES = 400_000
TERM_VECTOR_SCHEMA = "struct<n bigint, terms array<int>, tf array<int>>"
RESULT_SCHEMA = "item_id bigint, doc_id bigint, score bigint"


@dataclass(frozen=True)
class BM25Params:
    """BM25 parameters: ``saturation`` is k1 in tenths, and ``length_share`` is b in hundredths.

    Given N documents with at least one term and L terms in total, a document with n terms has length norm
    m = 100 - b + (b n N) div L. A term with document frequency df has weight
    w = floor(1000 ln((2 N + 2) / (2 df + 1))). Each distinct query term adds
    w ((10 ** 9 tf) div (1000 tf + k1 m)) to the score of a document that contains it tf times.
    """

    saturation: int = 8
    length_share: int = 90


def _term_vectors(vocabulary: pa.Array, texts: pa.Array) -> pa.Array:
    """Return each text's total term count, plus the ids and frequencies of its terms that are in ``vocabulary``."""
    normalised = [
        text.translate(TERM_TRANSLATION_TABLE)
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    words = split_words(pa.array(normalised, pa.binary()).view(pa.string()))
    term_ids = (
        pc.index_in(words.vocabulary, vocabulary).fill_null(-1).to_numpy()[words.ids]
    )
    rows, terms, counts = count_pairs(
        words.rows[term_ids >= 0], term_ids[term_ids >= 0]
    )
    terms, counts = (
        to_list_array(rows, pa.array(values, pa.int32()), len(texts))
        for values in (terms, counts)
    )
    return record(n=words.per_text(), terms=terms, tf=counts)


def _iter_leaves(batch: pa.RecordBatch, ranks: np.ndarray) -> Iterator[Node]:
    """Yield a leaf node for each vector in the batch, encoding terms by their document frequency rank."""
    rows = pc.list_parent_indices(batch["terms"]).to_numpy()
    terms = ranks[batch["terms"].flatten().to_numpy()]
    counts = batch["tf"].flatten().to_numpy().astype(np.int64)
    order = np.argsort(rows << 32 | terms)
    terms = terms[order]
    counts = counts[order]
    offsets = np.searchsorted(rows, np.arange(len(batch) + 1)).tolist()
    for (start, end), length_norm, doc_id in zip(
        pairwise(offsets), batch["m"].to_pylist(), batch["doc_id"].to_pylist()
    ):
        yield Node(terms[start:end], counts[start:end], length_norm, doc_id)


def _build_tries(
    batches: Iterator[pa.RecordBatch], ranks: np.ndarray, tree_entries: int
) -> Iterator[Node]:
    buffer, n_entries = [], 0
    for document in (
        document for batch in batches for document in _iter_leaves(batch, ranks)
    ):
        buffer.append(document)
        n_entries += len(document.terms)
        if n_entries >= tree_entries:
            yield build_trie(buffer)
            buffer, n_entries = [], 0
    if buffer:
        yield build_trie(buffer)


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    return sql(
        f"""SELECT item_id, rank, doc_id, score
            FROM (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS rank FROM found)
            WHERE rank <= {k}""",
        found=candidates,
    )


def _search_block(
    documents: DataFrame, block: pa.Table, k: int, params: BM25Params, tree_entries: int
) -> DataFrame:
    """Return the top ``k`` documents for each query ``(item_id, terms)`` in ``block``."""
    item_ids, term_lists = (
        block[name].combine_chunks() for name in ("item_id", "terms")
    )
    encoded = pc.dictionary_encode(term_lists.flatten())
    vector_col = apply_text_udf(
        partial(_term_vectors, encoded.dictionary), TERM_VECTOR_SCHEMA
    ).alias("vector")
    vectors = stored(
        documents.select("doc_id", vector_col).selectExpr(
            "bigint(doc_id) AS doc_id", "vector.*"
        )
    )
    n_docs, total_terms = vectors.selectExpr(
        "count_if(n > 0)", "greatest(sum(n), 1)"
    ).first()
    term_counts = (
        vectors.selectExpr("explode(terms) AS term").groupBy("term").count().toArrow()
    )
    doc_freqs = np.zeros(len(encoded.dictionary), np.int64)
    doc_freqs[term_counts["term"].to_numpy()] = term_counts["count"].to_numpy()
    by_frequency = np.argsort(-doc_freqs, kind="stable")
    ranks = np.argsort(by_frequency)
    idf = np.floor(
        WEIGHT_SCALE * np.log((2 * n_docs + 2) / (2 * doc_freqs[by_frequency] + 1))
    ).astype(np.int64)
    queries = QueryBatch(
        ranks[encoded.indices.to_numpy()],
        term_lists.value_lengths().to_numpy(),
        idf,
        params.saturation,
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranking = TopKRanking(queries, k)
        for tree in _build_tries(batches, ranks, tree_entries):
            ranking.search(tree)
        hits = np.nonzero(ranking.scores)
        yield pa.record_batch(
            {
                "item_id": item_ids.take(hits[0]),
                "doc_id": ranking.doc_ids[hits],
                "score": ranking.scores[hits],
            }
        )

    b = params.length_share
    length_norm_expr = f"{100 - b} + (CAST({b} * n AS decimal(19, 0)) * {n_docs}) div {total_terms} AS m"
    candidates = vectors.where("doc_id IS NOT NULL AND size(terms) > 0").selectExpr(
        "doc_id", length_norm_expr, "terms", "tf"
    )
    return _rank_top_k(candidates.mapInArrow(search_partition, RESULT_SCHEMA), k)


def ranked_search(
    documents: DataFrame,
    items: DataFrame,
    k: int = 10,
    params: BM25Params = BM25Params(),
    terms_per_pass: int = 1_000_000,
    tree_entries: int = TREE_ENTRIES,
) -> DataFrame:
    """Return the top ``k`` ``documents`` ``(doc_id, text)`` for each query in ``items`` ``(item_id, text)``.

    The output columns are ``item_id``, ``rank`` (1-based), ``doc_id`` and ``score``. Only positive scores are
    returned, and ties are broken by ascending ``doc_id``. Terms are the matches of ``TERM_PATTERN`` in the full text,
    with A-Z lowercased. Null or empty texts have no terms and never match. Duplicate document rows are counted and
    ranked separately; documents with a null id contribute to corpus statistics but are not returned. Item rows with
    the same id (including null) are merged into one query with the union of their terms. Other columns are ignored,
    and the result is empty if either input is empty.

    Queries are processed in blocks of about ``terms_per_pass`` terms, with one corpus scan per block. Only one block
    is held in memory at a time. Neither ``terms_per_pass`` nor ``tree_entries`` affects the result.
    """
    terms_expr = f"regexp_extract_all({ascii_lower('make_valid_utf8(text)')}, {quote(TERM_PATTERN)}, 0)"
    query_terms = sql(
        f"""SELECT bigint(item_id) AS item_id, collect_set(term) AS terms
            FROM items LATERAL VIEW explode({terms_expr}) AS term GROUP BY 1""",
        items=items.select("item_id", "text"),
    )
    query_terms, n_entries = materialise_with_metric(query_terms, "sum(size(terms))")
    n_passes = -(-n_entries // terms_per_pass)
    rankings = []
    for pass_index in range(n_passes):
        if block := query_terms.where(
            f"pmod(xxhash64(item_id), {n_passes}) = {pass_index}"
        ).toArrow():
            ranking = _search_block(documents, block, k, params, tree_entries)
            rankings.append(stored(ranking) if n_passes > 1 else ranking)
    return reduce(
        DataFrame.union,
        rankings
        or [_rank_top_k(constant_table(items.sparkSession, [], RESULT_SCHEMA), k)],
    )
