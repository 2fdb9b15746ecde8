import os
from collections import Counter
from random import Random

import pytest

from ironferry.llm import jobs
from ironferry.llm.mixing import (
    Mixture,
    cell_probabilities,
    sample_mixture,
    filter_sampled,
    mixture_report,
)
from ironferry.llm.tables import SCHEMAS
from ironferry.llm.topics import assign_topics
from tests.llm import brute_force
from tests.llm.support import corpus, table, words
from tests.support import assert_same_rows, collect_rows

SCHEMA = "doc_id bigint, source string, lang string, topic int, n_tokens bigint"


def totals(rows, dimension: str, weight_fn) -> Counter:
    sums = Counter()
    for row in rows:
        sums[row[dimension]] += weight_fn(row)
    return sums


def test_raking_and_sampling_match_all_target_marginals(spark):
    rng, rows = Random(1), []
    for doc_id in range(8000):
        source = rng.choice(["web", "web", "web", "books", None])
        lang = rng.choice(["en", "en", "de"] if source == "web" else ["en", "de", "de"])
        rows.append((doc_id, source, lang, rng.randrange(3), rng.randint(1, 200)))
    targets = {
        "source": {"web": 4, "books": 3, None: 3},
        "lang": {"en": 5, "de": 5},
        "topic": {0: 6, 1: 4},
    }
    documents_df = table(spark, rows, SCHEMA)
    mixture = Mixture(targets=targets, token_share=0.25)
    mixture_rows = sample_mixture(documents_df, mixture).collect()
    budget = sum(row[4] for row in rows) / 4
    for dimension, weights in targets.items():
        expected = {value: budget * weight / 10 for value, weight in weights.items()}
        assert +totals(
            mixture_rows, dimension, lambda row: row.n_tokens * row.probability
        ) == pytest.approx(expected)
        assert +totals(
            mixture_rows, dimension, lambda row: row.n_tokens * row.sampled
        ) == pytest.approx(expected, rel=0.1)
    assert_same_rows(
        sample_mixture(documents_df.repartition(5), mixture).collect(), mixture_rows
    )


def test_smooths_token_shares_on_sample_data(spark, sample_dir):
    mixture_rows = jobs.mix_sources(spark, sample_dir).collect()
    for dimension in ("source", "lang", "topic"):
        input_totals = totals(mixture_rows, dimension, lambda row: row.n_words)
        scale = (
            input_totals.total()
            / 2
            / sum(tokens**0.5 for tokens in input_totals.values())
        )
        expected = {
            value: scale * tokens**0.5 for value, tokens in input_totals.items()
        }
        assert totals(
            mixture_rows, dimension, lambda row: row.n_words * row.probability
        ) == pytest.approx(expected, rel=1e-3)


def test_fully_samples_undersized_source_and_handles_edge_cases(spark):
    rows = [
        (1, "rare", None, None, 5),
        (1, "rare", None, None, 5),
        (None, "rare", None, None, 10),
    ]
    rows += [
        (2, "rare", None, None, None),
        (3, "rare", None, None, 0),
        (4, "web", None, None, 980),
    ]
    documents_df = table(spark, rows, SCHEMA).selectExpr(
        "*", "7 AS probability", "7 AS sampled", "7 AS cell_tokens"
    )
    mixture_df = sample_mixture(
        documents_df,
        Mixture(["source"], {"source": {"rare": 1, "web": 1, "absent": 1}}),
    )
    expected = [(1, 1.0), (1, 1.0), (None, 1.0), (2, 0.0), (3, 0.0), (4, 250 / 980)]
    assert_same_rows(collect_rows(mixture_df.select("doc_id", "probability")), expected)
    sampled_df = filter_sampled(documents_df, mixture_df).where("source = 'rare'")
    assert_same_rows(collect_rows(sampled_df), [(*row, 7, 7, 7) for row in rows[:3]])


def test_report_shows_infeasible_target(spark):
    rows = [
        (1, None, "en", 0, 20),
        (2, "void", "en", 0, None),
        *((n, "web", "en", 0, 10) for n in range(3, 101)),
    ]
    mixture = Mixture(["source"], {"source": {None: 1, "web": 1}})
    mixture_df = sample_mixture(table(spark, rows, SCHEMA), mixture)
    report = {
        row.value: row[2:] for row in mixture_report(mixture_df, mixture).collect()
    }
    sampled_web_tokens = 10 * mixture_df.where("sampled AND source = 'web'").count()
    assert report == {
        None: (20, 250, 20, 20),
        "web": pytest.approx((980, 250, 250, sampled_web_tokens)),
    }
    assert mixture_report(mixture_df.where("false"), mixture).count() == 0


def test_topics_cluster_by_vocabulary_not_language(spark):
    rng = Random(2)
    topic_words = [words(15, 1), words(15, 2)]
    language_words = {"en": words(30, 3), None: words(30, 4)}
    rows = [
        (
            n,
            " ".join(
                rng.choices(topic_words[n % 2], k=30)
                + rng.choices(language_words[lang], k=90)
            ),
            lang,
            "web",
            0,
        )
        for n, lang in enumerate(["en", "en", None, None] * 25)
    ]
    topics_df = assign_topics(
        table(spark, [*rows, (100, None, None, None, None)], SCHEMAS["documents"]),
        topics=2,
    )
    topics = dict(collect_rows(topics_df.select("doc_id", "topic")))
    assert topics.pop(100) is None
    assert (
        len({(doc_id % 2, topic) for doc_id, topic in topics.items()})
        == len(set(topics.values()))
        == 2
    )


def test_empty_corpus_returns_empty_mixture(spark):
    assert (
        sample_mixture(assign_topics(corpus(spark, {})), tokens="n_words").count() == 0
    )


def test_probabilities_match_per_document_raking(spark):
    rng = Random(3)
    rows = [
        (n, *map(rng.choice, ("aab", "xy", range(3), range(1, 100))))
        for n in range(300)
    ]
    targets = {
        "source": {"a": 1, "b": 1},
        "lang": {"x": 3, "y": 2},
        "topic": {0: 1, 1: 1, 2: 2},
    }
    documents_df = table(spark, rows, SCHEMA)
    mixture_rows = sorted(
        collect_rows(
            sample_mixture(documents_df, Mixture(targets=targets, token_share=0.2))
        )
    )
    records = [dict(zip(documents_df.columns, row)) for row in rows]
    budget = sum(row[4] for row in rows) / 5
    assert [row[-2] for row in mixture_rows] == pytest.approx(
        brute_force.rake_probabilities(records, targets, budget)
    )


def test_budget_uses_token_counts_when_tokenizer_is_provided(spark, tiny_dir):
    model_path = os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE)
    mixture_rows = jobs.mix_sources(
        spark, tiny_dir, token_share=0.1, model_path=model_path
    ).collect()
    counts = dict(
        collect_rows(jobs.count_tokens(spark, tiny_dir).select("doc_id", "n_tokens"))
    )
    assert {row.doc_id: row.n_tokens for row in mixture_rows} == counts
    assert sum(row.n_tokens * row.probability for row in mixture_rows) == pytest.approx(
        sum(counts.values()) / 10, rel=0.01
    )


def test_cell_probabilities_join_on_any_key_type_without_python_workers(spark):
    dimensions = {
        "name": "nullif(string(id % 3), '0')",
        "day": "date_from_unix_date(int(id % 3))",
        "moment": "timestamp_micros(id % 3)",
        "amount": "id % 3 * 0.25",
        "ratio": "IF(id % 3 = 0, float('nan'), float(id % 3 / 10))",
        "pair": "IF(id % 3 = 0, NULL, named_struct('number', id % 3, 'moment', timestamp_micros(id % 3)))",
    }
    dimension_exprs = [
        f"{expression} AS {name}" for name, expression in dimensions.items()
    ]
    df = spark.range(30).selectExpr("id AS doc_id", "10 AS n_tokens", *dimension_exprs)
    mixture = Mixture(tuple(dimensions))
    lineage = (
        cell_probabilities(df, mixture)._jdf.queryExecution().toRdd().toDebugString()
    )
    assert "PythonRDD" not in lineage
    assert [
        row.probability for row in sample_mixture(df, mixture).collect()
    ] == pytest.approx([0.5] * 30)
