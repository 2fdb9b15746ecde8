"""Detect and redact PII with weak supervision, using only native Spark expressions.

Patterns generate candidate spans, and regex, gazetteer and context labellers vote on them. A label model estimates
each labeller's accuracy from the votes on all spans in the corpus, and its posteriors train a span classifier,
which also uses a span's kind, shape and preceding word. Texts are processed row by row and never shuffled.
"""

from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ironferry.functions.arrays import let, scan
from ironferry.llm.expressions import hash_features, logistic, weight_sum
from ironferry.llm.frames import bounded_sample, stored
from ironferry.llm.label_model import LabelModel, fit_label_model
from ironferry.llm.linear import SparseRows, fit_logistic
from ironferry.llm.pii_kinds import KINDS, LABELLERS, PiiKind, votes
from ironferry.sql import collection_literal, constant_table, quote

FEATURE_BUCKETS = 1 << 13
CONTEXT_CHARS = 24
L2_PENALTY = 0.1
SPANS_PER_BLOCK = 128


def _candidates_for_kind(kind: PiiKind) -> str:
    """Build SQL for the valid matches and their votes. Offsets are cumulative sums of match and gap lengths."""
    pattern = quote(kind.pattern)
    span_struct = f"""named_struct(
        'kind', '{kind.name}', 'start', ends[i + 1] - length(value), 'end', ends[i + 1], 'base', {kind.base},
        'votes', {votes(kind)}, 'value', value, 'before', before)"""
    left_context = f"lower(right(gaps[i], {CONTEXT_CHARS}))"
    span_with_context = let(
        "before", left_context, let("after", "left(gaps[i + 1], 1)", span_struct)
    )
    valid_spans = f"array_compact(transform(found, (value, i) -> IF({kind.valid}, {span_with_context}, NULL)))"
    end_offsets = scan(
        "transform(found, (value, i) -> length(gaps[i]) + length(value))",
        "0",
        "state + item",
    )
    spans = let(
        "gaps", f"split(text, {pattern})", let("ends", end_offsets, valid_spans)
    )
    candidates = let(
        "found",
        f"regexp_extract_all(text, {pattern}, 0)",
        f"IF(size(found) > 0, {spans}, array())",
    )
    return f"IF(text IS NOT NULL AND ({kind.hint}), {candidates}, array())"


def _candidate_spans() -> str:
    """Build SQL for the candidate spans in ``text``, ordered by kind and then by start offset."""
    has_digit = " OR ".join(f"contains(text, '{digit}')" for digit in range(10))
    return let(
        "has_digit", has_digit, f"concat({', '.join(map(_candidates_for_kind, KINDS))})"
    )


def _vote_features(span: str) -> str:
    vote_tokens = f"array_compact(transform({span}.votes, (vote, i) -> IF(vote = 0, NULL, concat(i, '=', vote))))"
    return hash_features(f"array_append({vote_tokens}, {span}.kind)", FEATURE_BUCKETS)


def _span_features(span: str) -> str:
    shape = f"{span}.value"
    for pattern, symbol in ((r"\p{Lu}+", "A"), (r"\p{Ll}+", "a"), ("[0-9]+", "9")):
        shape = f"regexp_replace({shape}, {quote(pattern)}, '{symbol}')"
    previous_word = rf"regexp_extract({span}.before, r'(\p{{L}}+)\P{{L}}*\z', 1)"
    lexical_features = f"array(concat({span}.kind, ' as ', {shape}), concat({span}.kind, ' after ', {previous_word}))"
    return f"concat({_vote_features(span)}, {hash_features(lexical_features, FEATURE_BUCKETS)})"


def _enumerate_vote_patterns(spark: SparkSession) -> DataFrame:
    """Return ``(votes, features)`` for every combination of kind and vote pattern, without lexical features."""
    patterns = collection_literal(
        list(product((-1, 0, 1), repeat=len(LABELLERS))), "array<array<int>>"
    )
    kinds = constant_table(
        spark, ({"kind": kind.name} for kind in KINDS), "kind string"
    )
    spans = kinds.selectExpr("kind", f"explode({patterns}) AS votes").selectExpr(
        "votes", "struct(*) AS span"
    )
    return spans.selectExpr("votes", f"{_vote_features('span')} AS features")


@dataclass(frozen=True)
class SpanModel:
    labellers: LabelModel
    weights: np.ndarray
    bias: float

    def spans(self, threshold: float) -> str:
        """Build SQL for the spans in ``text`` that have a base kind or a probability above ``threshold``."""
        probability = logistic(
            f"{self.bias}D + {weight_sum(_span_features('span'), self.weights)}"
        )
        scored_spans = f"""transform({_candidate_spans()}, span -> named_struct(
            'kind', span.kind, 'start', span.start, 'end', span.end, 'base', span.base,
            'probability', {probability}))"""
        return f"filter({scored_spans}, span -> span.base OR span.probability > {threshold})"


def fit_span_model(documents: DataFrame, examples_per_pattern: int = 200) -> SpanModel:
    """Estimate labeller accuracies from all candidate spans in the documents, and train the span classifier.

    Training uses at most ``examples_per_pattern`` distinct spans for each of the 243 possible vote patterns. Synthetic
    examples of every pattern are added so that the classifier falls back to the label model on unseen spans.
    """
    to_example = f"span -> named_struct('votes', span.votes, 'features', {_span_features('span')})"
    candidates = stored(
        documents.select("text").selectExpr(
            f"inline(transform({_candidate_spans()}, {to_example}))"
        )
    )
    label_model = fit_label_model(candidates, LABELLERS)
    sample = bounded_sample(
        stored(candidates.distinct()), "features", examples_per_pattern, "votes"
    )
    examples = sorted(
        sample.unionByName(_enumerate_vote_patterns(documents.sparkSession)).collect()
    )
    features = SparseRows.of([row.features for row in examples])
    vote_matrix = [row.votes for row in examples]
    return SpanModel(
        label_model,
        *fit_logistic(
            features, label_model.posterior(vote_matrix), FEATURE_BUCKETS, L2_PENALTY
        ),
    )


def detect_pii_spans(
    documents: DataFrame, model: SpanModel | None = None, threshold: float = 0.5
) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans``, an array of ``(kind, start, end, base, probability)`` structs.

    Offsets are 0-based, in code points and end-exclusive. Spans are ordered by kind as in ``KINDS``, then by start;
    spans of different kinds may overlap. If no ``model`` is given, one is fitted to the documents. Null or empty text
    has no spans. Duplicate rows are preserved, other columns are ignored, and an empty input returns no rows.
    """
    spans = (model or fit_span_model(documents)).spans(threshold)
    return documents.select("doc_id", "text").selectExpr("doc_id", f"{spans} AS spans")


def _redact_spans(spans: str) -> str:
    """Build SQL to redact ``spans``. ``text`` is first split into blocks, as seeking to an offset takes linear time."""
    first = f"block * {SPANS_PER_BLOCK}"
    last = f"least((block + 1) * {SPANS_PER_BLOCK}, size(ordered))"
    gap = f"substring(stretch, covered[{first} + i] - covered[{first}] + 1, span.start - covered[{first} + i])"
    segment = f"IF(span.start >= covered[{first} + i], concat({gap}, '[', upper(span.kind), ']'), '')"
    segments = f"transform(slice(ordered, {first} + 1, {SPANS_PER_BLOCK}), (span, i) -> {segment})"
    block_text = (
        f"substring(text, covered[{first}] + 1, covered[{last}] - covered[{first}])"
    )
    block_ids = f"sequence(0, int(size(ordered) / {SPANS_PER_BLOCK}))"
    blocks = f"transform({block_ids}, block -> {let('stretch', block_text, segments)})"
    joined = f"concat(array_join(flatten({blocks}), ''), substring(text, element_at(covered, -1) + 1))"
    redacted = let("covered", scan("ordered.end", "0", "greatest(state, item)"), joined)
    sort_key = "span -> named_struct('start', span.start, 'longest', -span.end, 'end', span.end, 'kind', span.kind)"
    return let(
        "ordered",
        f"sort_array(transform({spans}, {sort_key}))",
        f"IF(size(ordered) = 0, text, {redacted})",
    )


def redact(
    documents: DataFrame, model: SpanModel | None = None, threshold: float = 0.5
) -> DataFrame:
    """Replace each span that ``detect_pii_spans`` finds in ``text`` with a placeholder for its kind, e.g. ``[EMAIL]``.

    All rows and columns are preserved. Overlapping spans are merged and use the first span's placeholder. Texts
    without spans, including nulls, are unchanged.
    """
    return documents.withColumn(
        "text",
        expr(_redact_spans((model or fit_span_model(documents)).spans(threshold))),
    )
