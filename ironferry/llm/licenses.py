"""Licence detection using only Spark expressions: a paragraph classifier predicts a family and a template confirms it.

The classifier is a logistic regression on binary word unigram and bigram features. Paragraphs that match no known
notice form the class ``unknown``, whose probability is calibrated on held-out examples. Candidate paragraphs are also
classified per sentence and per clause, so one licence does not mask another.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession

from ironferry.functions.arrays import let
from ironferry.llm import license_texts
from ironferry.llm.frames import bounded_sample, deterministic_uniform
from ironferry.llm.license_texts import (
    FAMILIES_BY_STRICTNESS,
    NEGATIONS,
    RESTRICTIONS,
    UNKNOWN,
)
from ironferry.llm.linear import SparseRows, fit_multinomial, log_probabilities
from ironferry.sql import collection_literal, constant_table, quote, quote_all, sql
from ironferry.workspace import collect_bounded

# A line break ends a paragraph, unless the sentence continues in lower case on the next line after any comment markers.
PARAGRAPH_BREAK = r"\n(?:(?<=[.!?\n]\n|[.!?\n]\r\n)|(?![ \t#*/]*+\p{Ll}))"
SENTENCE_BREAK = r"(?<=[.!?])\s++(?=\p{Lu})|;\s"
CLAUSE_BREAK = r"\s(?:or|OR|AND|(?:and|but|while)(?=.{0,60}\sunder\s))\s"
# Matches a paragraph consisting only of licence identifiers joined by OR and AND.
SPDX_EXPRESSION_PATTERN = (
    r"\A[\s(]*+[\w.+-]++(?:\)*+ (?:OR|AND) \(*+[\w.+-]++)++[\s)]*+\z"
)
# A negation cancels a licence grant that starts within this many words.
NEGATION_WINDOW = 4
MAX_TEMPLATES = 20_000
# Excluded from unigram features, but still included in bigrams.
STOP_WORDS = "a an and any are as at be by for from in is it los mit not of on or that the this to was with".split()
FEATURE_BUCKETS = 1 << 12
L2_PENALTY = 0.02
HOLDOUT_FRACTION = 0.2
VARIANTS = 8
# Minimum length, in bigrams, for a fragment of a template to count as a full match.
MIN_FRAGMENT_LENGTH = 8


def _tokenize(text: str) -> str:
    """Return SQL that splits text into words. Numbers are dropped so a version cannot outweigh a marker like "NC"."""
    return rf"regexp_extract_all(replace(lower({text}), 'licence', 'license'), r'cc0|\p{{L}}+', 0)"


def _bigrams(words: str) -> str:
    return f"transform(slice({words}, 2, size({words})), (word, i) -> concat({words}[i], ' ', word))"


def _hash_bucket(ngram: str) -> str:
    return f"int(xxhash64({ngram}) & {FEATURE_BUCKETS - 1})"


def _labelled_texts(spark: SparkSession, texts: Sequence[tuple[str, str]]) -> DataFrame:
    rows = ({"family": family, "text": text} for family, text in texts)
    return constant_table(spark, rows, "family string, text string")


def default_templates(spark: SparkSession) -> DataFrame:
    """Return the built-in templates as ``(family, text)`` rows."""
    return _labelled_texts(spark, license_texts.templates())


def default_examples(spark: SparkSession) -> DataFrame:
    """Return the built-in texts as ``(family, text)``, augmented with filler sentences and excerpts of long texts.

    Their individual bigrams are added as ``unknown`` examples, since a mention alone is not a licence notice.
    """
    fillers = collection_literal(license_texts.NON_LICENSE_SENTENCES, "array<string>")
    excerpt = f"slice(words, 1 + int({deterministic_uniform('text', 'variant')} * size(words) / 2), int(size(words) / 2) + 1)"
    return sql(
        f"""
        SELECT family, CASE WHEN variant < 2 THEN text
                            WHEN variant % 2 = 0 AND size(words) > 20 THEN array_join({excerpt}, ' ')
                            WHEN variant % 2 = 0 THEN concat_ws(' ', filler, text)
                            ELSE concat_ws(' ', text, filler) END AS text
        FROM (SELECT *, split(text, ' ') AS words,
                     {fillers}[int(pmod(xxhash64(text, variant), {len(license_texts.NON_LICENSE_SENTENCES)}))] AS filler
              FROM texts LATERAL VIEW explode(sequence(0, {VARIANTS - 1})) AS variant)
        UNION ALL
        (SELECT '{UNKNOWN}', explode({let("words", _tokenize("text"), _bigrams("words"))}) FROM texts
         EXCEPT SELECT '{UNKNOWN}', array_join({_tokenize("text")}, ' ') FROM texts)""",
        texts=_labelled_texts(
            spark, license_texts.templates() + license_texts.negative_examples()
        ),
    )


@dataclass(frozen=True)
class LicenseModel:
    """Classifier for ``families``, with ``unknown`` as the reference class. N-gram ``weights`` are bucketed by hash."""

    families: Sequence[str]
    weights: Sequence[Mapping[str, Sequence[float]] | None]
    biases: Sequence[float]
    templates: Mapping[str, Sequence[Mapping[str, object]]]

    def prediction(self, ngrams: str) -> str:
        """Return SQL for the most likely ``family`` and its ``probability``, or null if it is ``unknown``."""
        buckets = collection_literal(self.weights, "array<map<string, array<double>>>")
        weights = f"try_element_at({buckets}[{_hash_bucket('gram')}], gram)"
        hit = let(
            "row",
            weights,
            "IF(row IS NULL, NULL, named_struct('gram', gram, 'row', row))",
        )
        hits = f"array_distinct(array_compact(transform({ngrams}, gram -> {hit})))"
        logits = f"""aggregate(hits, {collection_literal(self.biases, "array<double>")},
                               (sums, hit) -> zip_with(sums, hit.row, (total, weight) -> total + weight))"""
        prediction_struct = f"""named_struct(
            'family', {collection_literal(self.families, "array<string>")}[int(array_position(logits, best)) - 1],
            'probability', 1 / aggregate(logits, exp(-best), (total, logit) -> total + exp(logit - best)))"""
        top_class = let(
            "logits",
            logits,
            let(
                "best", "array_max(logits)", f"IF(best > 0, {prediction_struct}, NULL)"
            ),
        )
        return let("hits", hits, f"IF(size(hits) > 0, {top_class}, NULL)")

    def could_be_notice(self, ngrams: str) -> str:
        """Return a SQL prefilter that uses an upper bound on the logits to test if any segment could match a family."""
        max_weights = [
            bucket
            and {ngram: max(row) for ngram, row in bucket.items() if max(row) > 0}
            for bucket in self.weights
        ]
        max_weight = f"try_element_at({collection_literal(max_weights, 'array<map<string, double>>')}[{_hash_bucket('gram')}], gram)"
        return f"aggregate({ngrams}, {max(self.biases)}D, (total, gram) -> total + coalesce({max_weight}, 0)) > 0"

    def is_narrowed(self, family: str, words: str) -> str:
        """Return SQL testing ``words`` for restrictions not in the family's templates. Skips the strictest family."""
        extra_restrictions = {
            name: sorted(
                set(RESTRICTIONS)
                - {
                    word
                    for template in templates
                    for bigram in template["bigrams"]
                    for word in bigram.split()
                }
            )
            for name, templates in self.templates.items()
            if name != FAMILIES_BY_STRICTNESS[0]
        }
        return f"arrays_overlap(try_element_at({collection_literal(extra_restrictions, 'map<string, array<string>>')}, {family}), {words})"

    def closest_template(self, family: str, bigrams: str) -> str:
        """Return SQL for the family's closest ``template`` and its ``similarity`` (bigram overlap coefficient)."""
        templates = collection_literal(
            self.templates,
            "map<string, array<struct<text string, bigrams array<string>>>>",
        )
        min_size = f"least(size(known.bigrams), greatest(size({bigrams}), {MIN_FRAGMENT_LENGTH}))"
        return f"""array_max(transform(try_element_at({templates}, {family}), known -> named_struct(
            'similarity', size(array_intersect(known.bigrams, {bigrams})) / {min_size},
            'size', size(known.bigrams), 'template', known.text, 'bigrams', known.bigrams)))"""


def _fit_calibration(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Grid-search the logit scale and the shift towards ``unknown`` that minimise log loss on held-out rows.

    Targets are smoothed as in Platt scaling, so a perfectly classified holdout set does not cause overconfidence.
    """
    smoothing = 1 / (len(labels) + 2)
    targets = np.eye(logits.shape[1] + 1)[labels] * (1 - smoothing) + smoothing / (
        logits.shape[1] + 1
    )
    param_grid = [
        (1.0, 0.0),
        *product(np.geomspace(0.25, 4, 17).tolist(), np.linspace(-3, 3, 13).tolist()),
    ]
    return min(
        param_grid,
        key=lambda params: -np.sum(
            targets * log_probabilities(params[0] * logits - params[1])
        ),
    )


def _fit_classifier(
    rows: Sequence[Row], families: Sequence[str]
) -> tuple[list[dict | None], list[float]]:
    vocabulary = {
        ngram: index
        for index, ngram in enumerate(
            sorted({ngram for row in rows for ngram in row.grams})
        )
    }
    label_index = {family: index for index, family in enumerate([UNKNOWN, *families])}

    def encode(subset: Sequence[Row]) -> tuple[SparseRows, np.ndarray]:
        features = SparseRows.of(
            [[vocabulary[ngram] for ngram in row.grams] for row in subset]
        )
        return features, np.array([label_index[row.family] for row in subset], int)

    features, labels = encode([row for row in rows if not row.held_out])
    holdout_features, holdout_labels = encode([row for row in rows if row.held_out])
    weights, biases = fit_multinomial(
        features, np.eye(len(label_index))[labels], len(vocabulary), L2_PENALTY
    )
    scale, shift = _fit_calibration(
        holdout_features.times(weights) + biases, holdout_labels
    )
    buckets = defaultdict(dict)
    for (bucket, ngram), row in zip(vocabulary, (scale * weights).round(3).tolist()):
        buckets[bucket][ngram] = row
    return [buckets.get(bucket) for bucket in range(FEATURE_BUCKETS)], (
        scale * biases - shift
    ).tolist()


def fit_license_model(
    examples: DataFrame, templates: DataFrame, max_examples: int = 2_000
) -> LicenseModel:
    """Train on at most ``max_examples`` labelled paragraphs per family, holding out 20% for calibration.

    Both inputs have ``(family, text)`` columns, and the examples should include the family ``unknown``. Templates are
    not sampled, and an example identical to a template is never held out. Rows with nulls and templates shorter than
    two words are ignored.
    """
    sample = bounded_sample(
        examples.select("family", "text").dropna(), "text", max_examples, "family"
    )
    examples, templates = (
        df.selectExpr(
            "*",
            f"{_tokenize('text')} AS words",
            f"array_distinct({_bigrams('words')}) AS bigrams",
        )
        for df in (sample, templates.select("family", "text").dropna())
    )
    templates = sorted(
        collect_bounded(
            templates.where("size(bigrams) > 0"), MAX_TEMPLATES, "licence templates"
        )
    )
    is_template = f"array_contains({collection_literal([row.text for row in templates], 'array<string>')}, text)"
    ngrams = f"concat(array_except(words, array({quote_all(STOP_WORDS)})), bigrams)"
    rows = examples.selectExpr(
        "family",
        f"transform({ngrams}, gram -> struct({_hash_bucket('gram')}, gram)) AS grams",
        f"{deterministic_uniform('text')} < {HOLDOUT_FRACTION} AND NOT {is_template} AS held_out",
    ).collect()
    families = sorted({row.family for row in rows} - {UNKNOWN})
    if not families:
        raise ValueError("the examples name no licence family")
    templates_by_family = defaultdict(list)
    for family, text, _, bigrams in templates:
        templates_by_family[family].append({"text": text, "bigrams": bigrams})
    return LicenseModel(
        families, *_fit_classifier(sorted(rows), families), templates_by_family
    )


def _classify_segment(model: LicenseModel, min_similarity: float) -> str:
    """Return SQL that classifies ``part.text`` and checks it against the templates; null if it is ``unknown``."""
    match_mask = "transform(bigrams, pair -> array_contains(closest.bigrams, pair))"
    start = f"greatest(int(array_position({match_mask}, true)) - {NEGATION_WINDOW}, 1)"
    end = f"size(words) + 1 - int(array_position(reverse({match_mask}), true))"
    negations = f"array_intersect(slice(words, {start}, {end} + 1 - {start}), array({quote_all(NEGATIONS)}))"
    is_negated = f"size(array_except({negations}, {_tokenize('closest.template')})) > 0"
    is_rejected = (
        f"({is_negated} OR {model.is_narrowed('guess.family', 'words')}) IS TRUE"
    )
    finding = f"""named_struct(
        'confirmed', (closest.similarity >= {min_similarity} AND NOT {is_rejected}) IS TRUE,
        'similarity', closest.similarity, 'probability', guess.probability, 'family', guess.family,
        'template', closest.template, 'implied', part.implied)"""
    template_match = let(
        "closest",
        model.closest_template("guess.family", "array_distinct(bigrams)"),
        finding,
    )
    result = let(
        "guess",
        model.prediction("concat(words, bigrams)"),
        f"IF(guess IS NULL, NULL, {template_match})",
    )
    return let(
        "words", _tokenize("part.text"), let("bigrams", _bigrams("words"), result)
    )


def _paragraph_segments() -> str:
    """Return SQL listing ``paragraph``, its sentences and clauses, and the grant implied by each alternative."""
    explicit = "transform(array_distinct(concat(array(paragraph), sentences, flatten(clauses))), text -> (text, false))"
    alternatives = (
        "filter(own, (text, i) -> i > 0 OR (size(own) > 1 AND NOT contains(text, ' ')))"
    )
    implied = (
        f"transform({alternatives}, text -> (concat('licensed under ', text), true))"
    )
    cast_segments = "CAST({} AS array<struct<text string, implied boolean>>)".format
    segments = f"concat({cast_segments(explicit)}, {cast_segments(f'flatten(transform(clauses, own -> {implied}))')})"
    clauses = (
        f"transform(sentences, sentence -> split(sentence, {quote(CLAUSE_BREAK)}))"
    )
    return let(
        "sentences",
        f"split(paragraph, {quote(SENTENCE_BREAK)})",
        let("clauses", clauses, segments),
    )


def _paragraph_findings(model: LicenseModel, min_similarity: float) -> str:
    """Return SQL for the best finding per confirmed family in ``paragraph``, falling back to predicted families."""
    is_spdx_expression = f"rlike(paragraph, {quote(SPDX_EXPRESSION_PATTERN)})"
    has_grant = f"exists(found, one -> one.confirmed AND (NOT one.implied OR {is_spdx_expression}))"
    filtered = let(
        "grants",
        has_grant,
        "filter(found, one -> IF(grants, one.confirmed, NOT one.implied))",
    )
    output_struct = """named_struct('paragraph', number, 'family', family, 'probability', best.probability,
                            'template', best.template, 'similarity', best.similarity, 'confirmed', best.confirmed)"""
    best_finding = let(
        "best", "array_max(filter(kept, one -> one.family = family))", output_struct
    )
    by_family = let(
        "kept",
        filtered,
        f"transform(array_distinct(kept.family), family -> {best_finding})",
    )
    findings = f"array_compact(transform({_paragraph_segments()}, part -> {_classify_segment(model, min_similarity)}))"
    is_candidate = let(
        "words",
        _tokenize("paragraph"),
        model.could_be_notice(f"concat(words, {_bigrams('words')})"),
    )
    return f"IF({is_candidate} OR {is_spdx_expression}, {let('found', findings, by_family)}, NULL)"


def license_findings(
    documents: DataFrame, model: LicenseModel | None = None, min_similarity: float = 0.8
) -> DataFrame:
    """Return ``doc_id`` and ``findings``, the licence families detected across all paragraphs, for each row.

    A finding has the zero-based ``paragraph`` index, the ``family`` and its ``probability``, and the closest
    ``template`` with its ``similarity``. It is ``confirmed`` if the similarity is at least ``min_similarity``, unless
    the text negates the grant or adds a restriction. Ties between families are broken alphabetically. If ``model`` is
    omitted, one is fitted to the built-in texts. Null or empty text has no findings. Duplicate rows are each reported,
    other columns are ignored, and empty input returns no rows. Document text is never shuffled.
    """
    spark = documents.sparkSession
    model = model or fit_license_model(
        default_examples(spark), default_templates(spark)
    )
    paragraphs = f"split(coalesce(text, ''), {quote(PARAGRAPH_BREAK)})"
    findings = f"transform({paragraphs}, (paragraph, number) -> {_paragraph_findings(model, min_similarity)})"
    return documents.select("doc_id", "text").selectExpr(
        "doc_id", f"flatten(array_compact({findings})) AS findings"
    )
