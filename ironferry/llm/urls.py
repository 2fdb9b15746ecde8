"""URL filtering with native Spark expressions: allow and block rules first, then a classifier for unmatched URLs."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from ironferry.functions.arrays import let
from ironferry.llm.expressions import ascii_lower, hash_features, logistic, weight_sum
from ironferry.llm.frames import bounded_sample, stored
from ironferry.llm.linear import SparseRows, fit_logistic
from ironferry.sql import sql
from ironferry.workspace import lookup_side, prevent_broadcast

NGRAM_LENGTHS = (3, 4, 5)
BUCKETS = 1 << 16
L2_PENALTY = 1.0

HOST = ascii_lower("coalesce(regexp_extract(url, '://([^/?#]*)', 1), '')")
PATH = "coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '')"


def _char_ngrams(text_expr: str) -> str:
    """Return a SQL expression for character n-grams with boundary markers. A lookahead extracts them in linear time."""
    ngram_exprs = (
        f"regexp_extract_all(marked, '(?s)(?=(.{{{length}}}))', 1)"
        for length in NGRAM_LENGTHS
    )
    return let(
        "marked", f"concat('^', {text_expr}, '$')", f"concat({', '.join(ngram_exprs)})"
    )


FEATURES = f"""array_distinct(concat({hash_features(_char_ngrams("host"), BUCKETS, "host")},
                                     {hash_features(_char_ngrams("lower(path)"), BUCKETS, "path")}))"""


@dataclass(frozen=True)
class UrlModel:
    weights: np.ndarray
    bias: float

    def score(self) -> str:
        """Return a SQL expression over ``host`` and ``path`` for the probability that the URL should be blocked."""
        return logistic(f"{self.bias}D + {weight_sum(FEATURES, self.weights)}")


def fit_url_model(labelled_df: DataFrame, max_examples: int = 20_000) -> UrlModel:
    """Fit a logistic regression on hashed character n-grams of host and path, from ``(url, blocked)`` rows.

    At most ``max_examples`` distinct rows are used, half per label. Rows containing nulls are ignored.
    """
    valid_labels_df = (
        labelled_df.selectExpr("url", "boolean(blocked) AS blocked").dropna().distinct()
    )
    sample = bounded_sample(valid_labels_df, "url", max_examples // 2, "blocked")
    parsed_df = sample.selectExpr("blocked", f"{HOST} AS host", f"{PATH} AS path")
    examples = sorted(parsed_df.selectExpr(FEATURES, "double(blocked)").collect())
    features = [buckets for buckets, _ in examples]
    targets = np.array([target for _, target in examples])
    return UrlModel(
        *fit_logistic(SparseRows.of(features), targets, BUCKETS, L2_PENALTY)
    )


def _rule_prefix_lengths(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """For each host, return the matching rule domains and their distinct path prefix lengths."""
    max_depth = rules.selectExpr(
        r"coalesce(max(size(split(domain, r'\.'))), 1)"
    ).first()[0]
    return sql(
        f"""
        SELECT host, collect_list(struct(domain, chars)) AS lengths
        FROM (SELECT host, explode(array_distinct(transform(sequence(1, {max_depth}), n -> substring_index(host, '.', -n))))
                           AS domain
              FROM (SELECT DISTINCT host FROM hosts))
        JOIN (SELECT DISTINCT domain, length(prefix) AS chars FROM rules) USING (domain) GROUP BY host""",
        hosts=hosts,
        rules=rules,
    )


def _match_rules(parsed_df: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching rule as the ``fitting`` column for each host and path that has a match.

    Each path is looked up once per prefix length in its host's rules, regardless of the number of rules.
    """
    rules = sql(
        f"""SELECT {ascii_lower("host")} AS domain, coalesce(path, '') AS prefix, max(verdict) AS verdict
            FROM rules WHERE host != '' AND verdict IN ('allow', 'block') GROUP BY 1, 2""",
        rules=rules,
    ).transform(lookup_side)
    return sql(
        """
        SELECT host, path, max(struct(length(domain || prefix), verdict, domain, prefix)) AS fitting
        FROM (SELECT host, path, domain, left(path, chars) AS prefix
              FROM parsed JOIN by_host USING (host) LATERAL VIEW inline(lengths) AS domain, chars)
        JOIN rules USING (domain, prefix) GROUP BY host, path""",
        parsed=parsed_df,
        by_host=lookup_side(_rule_prefix_lengths(parsed_df, rules)),
        rules=rules,
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` (allow or block) and ``score`` for each page.

    A rule ``(host, path, verdict)`` matches its host and all subdomains if its path is a prefix of the URL's path. The
    longest match wins, with ties going to block. Unmatched URLs are blocked if ``score`` exceeds ``threshold``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased. The path runs from
    there to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. Duplicate rows are each classified.
    Other columns are ignored, as are rules with no host or an unknown verdict. Empty input returns no rows.
    """
    parsed_df = stored(
        pages.selectExpr("page_id", f"{HOST} AS host", f"{PATH} AS path")
    )
    return sql(
        f"""
        SELECT page_id, host, path, fitting.domain || fitting.prefix AS rule,
               coalesce(fitting.verdict, IF(score > {threshold}, 'block', 'allow')) AS verdict, score
        FROM (SELECT *, {model.score()} AS score FROM parsed) LEFT JOIN winners USING (host, path)""",
        parsed=parsed_df,
        winners=prevent_broadcast(stored(_match_rules(parsed_df, rules))),
    )
