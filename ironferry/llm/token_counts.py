"""Exact token counts without encoding full documents.

Tokens never cross pre-token boundaries, so a text's token count is the sum over its pre-tokens. Each distinct
pre-token is encoded once, and its token count (``pieces``) is joined to the per-document pre-token frequencies.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, desc, expr, inline

from ironferry.llm.batches import TokenizedBatch, to_list_array, apply_text_udf, record
from ironferry.llm.frames import stored, deterministic_uniform
from ironferry.llm.pre_tokens import TwoStepTokenizer, load_tokenizer
from ironferry.sql import sql

FREQUENCIES_SCHEMA = "array<struct<pre_token string, frequency int>>"
MAX_COMMON_PRE_TOKEN_BYTES = 32
SAMPLED_DOCUMENTS = 50_000
SLICE_BYTES = 4 << 20


def _pieces(tokenizer: TwoStepTokenizer) -> Column:
    @arrow_udf("bigint")
    def count_pieces(pre_tokens: pa.Array) -> pa.Array:
        return pa.array(tokenizer.count_pieces(pre_tokens))

    return count_pieces("pre_token").alias("pieces")


def _count_common_tokens(
    pre_tokens: Callable[[pa.Array], TokenizedBatch], common: pa.Table, texts: pa.Array
) -> pa.StructArray:
    """Return each text's token count for pre-tokens in the ``common`` lookup table, and the frequencies of the rest."""
    words = pre_tokens(texts)
    piece_counts = (
        common["pieces"]
        .take(pc.index_in(words.vocabulary, common["pre_token"]))
        .fill_null(-1)
        .to_numpy()
    )
    rows, ids, frequencies = words.frequencies()
    is_rare = piece_counts[ids] < 0
    rare_frequencies = record(
        pre_token=words.vocabulary.take(ids[is_rare]),
        frequency=frequencies[is_rare].astype(np.int32),
    )
    common_counts = np.bincount(
        rows[~is_rare], (piece_counts[ids] * frequencies)[~is_rare], len(texts)
    )
    return record(
        common_tokens=common_counts.astype(np.int64),
        rare=to_list_array(rows[is_rare], rare_frequencies, len(texts)),
    )


def _partial_counts_column(tokenizer: TwoStepTokenizer, common: pa.Table) -> Column:
    count_fn = partial(_count_common_tokens, tokenizer.pre_tokens, common)
    return apply_text_udf(
        count_fn,
        f"struct<common_tokens bigint, rare {FREQUENCIES_SCHEMA}>",
        SLICE_BYTES,
    )


def _common_pre_tokens(
    texts: DataFrame, tokenizer: TwoStepTokenizer, max_pre_tokens: int
) -> pa.Table:
    """Return the short pre-tokens with the highest document frequency in a sample, with their ``pieces`` counts."""
    sample_df = texts.where(
        f"{deterministic_uniform('doc_id')} < {SAMPLED_DOCUMENTS / max(texts.count(), 1)}"
    )
    empty_lookup = pa.schema(
        {"pre_token": pa.string(), "pieces": pa.int64()}
    ).empty_table()
    pre_tokens_df = sample_df.select(
        inline(_partial_counts_column(tokenizer, empty_lookup)["rare"])
    )
    doc_counts_df = (
        pre_tokens_df.where(f"octet_length(pre_token) <= {MAX_COMMON_PRE_TOKEN_BYTES}")
        .groupBy("pre_token")
        .count()
    )
    common_df = (
        doc_counts_df.where("count > 1")
        .orderBy(desc("count"), "pre_token")
        .limit(max_pre_tokens)
    )
    return (
        stored(common_df)
        .select("pre_token", _pieces(tokenizer))
        .toArrow()
        .cast(empty_lookup.schema)
        .combine_chunks()
    )


def token_counts(
    documents: DataFrame, model_path: str, common_pre_tokens: int = 400_000
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row's full text, excluding special tokens.

    Frequent pre-tokens would be hot keys in the join, so up to ``common_pre_tokens`` of them are broadcast for a
    map-side join and only the rest are shuffled. This split never affects the counts.

    Null text is treated as empty. Duplicate rows and rows with a null ``doc_id`` each get their own result, and other
    columns are ignored. Empty input returns no rows. ``model_path`` is passed to ``load_tokenizer`` and only needs to
    be readable on the driver.
    """
    tokenizer = load_tokenizer(model_path)
    texts = documents.select("doc_id", "text")
    nested_counts_df = texts.select(
        "doc_id",
        expr("bigint(coalesce(octet_length(text), 0)) AS n_bytes"),
        _partial_counts_column(
            tokenizer, _common_pre_tokens(texts, tokenizer, common_pre_tokens)
        ).alias("tally"),
    )
    partial_counts_df = stored(
        nested_counts_df.selectExpr(
            "monotonically_increasing_id() AS row_id", "doc_id", "n_bytes", "tally.*"
        )
    )
    frequencies = partial_counts_df.selectExpr("row_id", "inline(rare)")
    vocabulary = frequencies.select("pre_token").distinct()
    return sql(
        """
        WITH sums AS (
            SELECT /*+ MERGE(v) */ row_id, sum(frequency * pieces) AS rare_tokens
            FROM frequencies JOIN vocabulary v USING (pre_token) GROUP BY row_id)
        SELECT doc_id, n_bytes, common_tokens + coalesce(rare_tokens, 0) AS n_tokens
        FROM tallies LEFT JOIN sums USING (row_id)""",
        frequencies=frequencies,
        vocabulary=stored(vocabulary.select("pre_token", _pieces(tokenizer))),
        tallies=partial_counts_df,
    )
