import os
import re
from random import Random

import pytest

from ironferry.llm import jobs, url_examples, urls
from ironferry.llm.tables import SCHEMAS
from ironferry.llm.urls import fit_url_model, classify_urls
from tests.llm import brute_force
from tests.llm.support import get_physical_plan, read_sample_rows, table, words
from tests.support import assert_same_rows, collect_rows

RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("Example.org", "/es/ok", "allow"),
    ("tie.test", None, "allow"),
    ("tie.test", "", "block"),
    (None, "/", "block"),
    ("net", "/", "perhaps"),
]


def generate_labelled_urls(count: int, seed: int) -> list[tuple[str, bool]]:
    """Generate synthetic ``(url, blocked)`` pairs. Every third URL has a gambling keyword in its host or path."""
    rng, labelled = Random(seed), []
    for index, (site, page) in enumerate(
        zip(words(count, seed), words(count, -seed - 1000))
    ):
        if index % 6 == 0:
            site = f"{rng.choice(['casino', 'poker'])}-{site}"
        elif index % 3 == 0:
            page = f"{page}/jackpot"
        labelled.append((f"https://{site}.example.com/{page}", index % 3 == 0))
    return labelled


@pytest.fixture(scope="module")
def model(spark):
    return fit_url_model(
        table(
            spark,
            [*generate_labelled_urls(300, 1), (None, True), ("x", None)],
            SCHEMAS["url_labels"],
        )
    )


def run_url_filter(spark, model, pages, rules=RULES):
    pages = table(spark, pages, "page_id bigint, url string").selectExpr(
        "*", "1 AS host", "1 AS rule", "1 AS score"
    )
    return classify_urls(pages, table(spark, rules, SCHEMAS["url_rules"]), model)


def test_parses_urls_and_applies_longest_matching_rule(spark, model):
    long_path = "/" + "ab/" * 60_000
    cases = {
        "https://WWW.Example.ORG/es/1?x=/y#z": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "https://example.org/es/okay": (
            "example.org",
            "/es/okay",
            "example.org/es/ok",
            "allow",
        ),
        "https://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "https://casino-example.org/es/": (
            "casino-example.org",
            "/es/",
            "org/",
            "allow",
        ),
        "https://example.org?to=/es/": ("example.org", "", None, "allow"),
        "x://Éa.org:80/p://q\n#r": ("Éa.org:80", "/p://q\n", None, "allow"),
        "ftp://a.tie.test": ("a.tie.test", "", "tie.test", "block"),
        "http://a.net/": ("a.net", "/", None, "allow"),
        f"http://org{long_path}": ("org", long_path, "org/", "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = [*enumerate(cases), (None, ""), (None, "")]
    result_df = run_url_filter(spark, model, pages)
    assert_same_rows(
        collect_rows(result_df.drop("score")),
        [(page_id, *cases[url]) for page_id, url in pages],
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))


def test_classifies_held_out_urls_correctly(spark, model):
    held_out = generate_labelled_urls(150, 2)
    verdicts = run_url_filter(
        spark, model, enumerate(url for url, _ in held_out), rules=[]
    ).select("page_id", "verdict")
    assert_same_rows(
        collect_rows(verdicts),
        enumerate("block" if blocked else "allow" for _, blocked in held_out),
    )


def test_job_reads_input_tables_and_blocks_nothing_without_rules_or_labels(
    spark, model, tmp_path
):
    for name, rows in (
        ("pages", [(1, "http://casino.test/")]),
        ("url_rules", []),
        ("url_labels", []),
    ):
        table(spark, rows, SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    assert collect_rows(jobs.filter_page_urls(spark, str(tmp_path))) == [
        (1, "casino.test", "/", None, "allow", 0.5)
    ]
    assert run_url_filter(spark, model, []).count() == 0


def test_applies_built_in_rules_and_falls_back_to_classifier(spark):
    sample_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    urls_by_id = {
        page["page_id"]: page["url"] for page in read_sample_rows(sample_dir, "pages")
    }
    correct = []
    for page_id, host, path, rule, verdict, _ in collect_rows(
        jobs.filter_page_urls(spark, sample_dir)
    ):
        match = re.search("://([^/?#]*)([^?#]*)", urls_by_id.pop(page_id))
        assert (host, path) == (match[1].lower(), match[2])
        matching_rules = [
            r
            for r in url_examples.RULES
            if f".{host}".endswith(f".{r[0]}") and path.startswith(r[1])
        ]
        if longest_rule := max(
            matching_rules, key=lambda r: len(r[0] + r[1]), default=None
        ):
            assert (rule, verdict) == (
                longest_rule[0] + longest_rule[1],
                longest_rule[2],
            )
        else:
            assert rule is None
            # In the sample data, a site should be blocked if and only if its host contains a hyphen.
            correct.append((verdict == "block") == ("-" in host))
    assert not urls_by_id and sum(correct) / len(correct) > 0.98


def test_looks_up_rules_by_path_for_host_with_many_rules(spark, model):
    rules = spark.range(60_000).selectExpr(
        "'big.test' AS host", "concat('/', id) AS path", "'block' AS verdict"
    )
    pages = spark.range(55_000, 65_000).selectExpr(
        "id AS page_id", "concat('http://a.big.test/', id, '/x') AS url"
    )
    expected = [
        (n, f"big.test/{n if n < 60_000 else n // 10}") for n in range(55_000, 65_000)
    ]
    assert_same_rows(
        collect_rows(classify_urls(pages, rules, model).select("page_id", "rule")),
        expected,
    )


def test_scores_match_reference_implementation_without_feature_hashing(spark):
    def extract_ngrams(url: str) -> dict:
        parts = enumerate(
            f"^{part}$" for part in re.search("://([^/]*)(.*)", url).groups()
        )
        return {
            (n, gram): 1
            for n, part in parts
            for size in "345"
            for gram in re.findall(f"(?=(.{{{size}}}))", part)
        }

    train_urls, labels = zip(*generate_labelled_urls(9, 3))
    features = list(map(extract_ngrams, train_urls))
    fitted_model = fit_url_model(
        table(spark, zip(train_urls, labels), SCHEMAS["url_labels"])
    )
    scores = sorted(
        collect_rows(
            run_url_filter(spark, fitted_model, enumerate(train_urls)).select(
                "page_id", "score"
            )
        )
    )
    expected = list(
        map(
            brute_force.logistic_regression(features, labels, urls.L2_PENALTY), features
        )
    )
    assert [score for _, score in scores] == pytest.approx(expected, abs=0.01)
