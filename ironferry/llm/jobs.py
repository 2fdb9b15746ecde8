"""Jobs that run the corpus operators with production settings on the full tables in a data directory."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ironferry.llm.clustering import cluster_vectors
from ironferry.llm.decontamination import Matching, find_leaks
from ironferry.llm.frames import stored
from ironferry.llm.html_content import extract_main_text
from ironferry.llm.lexical_search import ranked_search
from ironferry.llm.license_texts import FAMILIES_BY_STRICTNESS, UNKNOWN
from ironferry.llm.licenses import license_findings
from ironferry.llm.mixing import Mixture, sample_mixture
from ironferry.llm.near_duplicates import near_duplicate_groups
from ironferry.llm.neighbours import nearest_neighbours
from ironferry.llm.pii import detect_pii_spans
from ironferry.llm.pii_kinds import BASE_KINDS
from ironferry.llm.quality import quality_scores
from ironferry.llm.tables import repartition_small_corpus, read_documents, read_table
from ironferry.llm.token_counts import token_counts
from ironferry.llm.topics import assign_topics
from ironferry.llm.toxicity import fit_toxicity_model, toxicity_scores
from ironferry.llm.url_examples import default_rules, labelled_urls
from ironferry.llm.urls import fit_url_model, classify_urls
from ironferry.sql import collection_literal, sql
from ironferry.storage import Storage

HOLDOUT_PREDICATE = "crc32(string(doc_id)) % 4 = 2"
TOKENIZER_FILE = "piece_bpe_32k.model"


def mix_sources(
    spark: SparkSession,
    data_dir: str,
    token_share: float = 0.5,
    smoothing: float = 0.5,
    model_path: str | None = None,
) -> DataFrame:
    """Sample documents so that each source, language and topic gets its smoothed share of tokens.

    Tokens are counted with the tokenizer at ``model_path``, falling back to word counts if none is given. Every
    document is returned, with its sampling probability and whether it was sampled.
    """
    documents = read_documents(spark, data_dir)
    mixture = Mixture(token_share=token_share, smoothing=smoothing)
    with_topics = assign_topics(documents)
    if not model_path:
        return sample_mixture(stored(with_topics), mixture, tokens="n_words")
    counts = (
        token_counts(documents, model_path)
        .groupBy("doc_id")
        .agg(expr("bigint(avg(n_tokens)) AS n_tokens"))
    )
    join_query = (
        "SELECT d.*, n_tokens FROM described d JOIN counts c ON d.doc_id <=> c.doc_id"
    )
    return sample_mixture(
        stored(sql(join_query, described=with_topics, counts=counts)), mixture
    )


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the strictest licence family among its confirmed notices, or unknown."""
    strictness = f"-array_position({collection_literal(FAMILIES_BY_STRICTNESS, 'array<string>')}, f.family)"
    return sql(
        f"""SELECT doc_id, coalesce(best.family, '{UNKNOWN}') AS license, best.probability, best.similarity,
                   sort_array(array_distinct(confirmed.family)) AS families, findings
            FROM (SELECT *, filter(findings, finding -> finding.confirmed) AS confirmed,
                         array_max(transform(confirmed, f -> named_struct(
                             'strictness', {strictness}, 'probability', f.probability, 'similarity', f.similarity,
                             'family', f.family))) AS best
                  FROM scanned)""",
        scanned=license_findings(read_documents(spark, data_dir)),
    )


def score_quality(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Score each document's quality with a classifier trained on the unlabelled corpus itself."""
    return quality_scores(read_documents(spark, data_dir), threshold=threshold)


def group_near_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.75
) -> DataFrame:
    """Group documents whose five-word shingle similarity meets ``threshold``, keeping the first of each group."""
    return near_duplicate_groups(read_documents(spark, data_dir), threshold).drop(
        "n_rows"
    )


def count_tokens(
    spark: SparkSession, data_dir: str, model_path: str | None = None, limit: int = 4096
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents over the context limit.

    The tokenizer is a ``.json`` file or a SentencePiece model. It defaults to ``piece_bpe_32k.model`` in the
    directory given by the ``TOKENIZER_DIR`` environment variable.
    """
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    counts = token_counts(read_documents(spark, data_dir), model_path)
    return counts.withColumn("over_limit", expr(f"n_tokens > {limit}"))


def score_toxicity(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Score each document for toxicity. A quarter of the ids are held out from training for evaluation."""
    documents = read_documents(spark, data_dir)
    model = fit_toxicity_model(
        documents,
        read_table(spark, data_dir, "labels").where(f"NOT {HOLDOUT_PREDICATE}"),
    )
    scores = toxicity_scores(documents, model, threshold)
    return scores.selectExpr(
        "doc_id", f"{HOLDOUT_PREDICATE} AS held_out", "score", "predicted"
    )


def filter_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``url_rules``, falling back to a classifier trained on ``url_labels``.

    If either table is missing from the data directory, its built-in default is used.
    """
    storage = Storage(spark, data_dir)
    defaults = {"url_rules": default_rules, "url_labels": labelled_urls}
    rules, labels = (
        (
            read_table(spark, data_dir, name)
            if storage.exists(f"{data_dir}/{name}.parquet")
            else load_default(spark)
        )
        for name, load_default in defaults.items()
    )
    return classify_urls(
        read_table(spark, data_dir, "pages"), rules, fit_url_model(labels)
    )


def _format_spans(spans_expr: str) -> str:
    return f"array_join(transform({spans_expr}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans as kind:start:end, with counts and a SHA-256 digest for the base kinds."""
    return detect_pii_spans(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in BASE_KINDS
        ),
        f"sha2({_format_spans('filter(spans, span -> span.base)')}, 256) AS base_sha256",
        f"{_format_spans('spans')} AS spans",
    )


def find_benchmark_leaks(
    spark: SparkSession, data_dir: str, proof_bytes: int = Matching.proof_bytes
) -> DataFrame:
    """Report benchmark contamination for each document, with counts of leaked items and characters.

    Items shorter than ``proof_bytes`` do not mark a document as contaminated and are counted separately. The result
    has one row per id, so rows with duplicate or null ids are aggregated.
    """
    documents = read_documents(spark, data_dir)
    return sql(
        """SELECT doc_id, count_if(conclusive) > 0 AS contaminated, count_if(conclusive) AS n_items,
                  sum(IF(conclusive, chars, 0)) AS leaked_chars, count_if(NOT conclusive) AS n_short_items
           FROM (SELECT doc_id, conclusive, sum(end - start) AS chars
                 FROM (SELECT DISTINCT * FROM leaks) GROUP BY doc_id, item_id, conclusive
                 UNION ALL SELECT doc_id, NULL, NULL FROM documents)
           GROUP BY doc_id""",
        documents=documents,
        leaks=find_leaks(
            documents,
            read_table(spark, data_dir, "benchmark"),
            Matching(proof_bytes=proof_bytes),
        ),
    )


def search_neighbours(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the ``k`` nearest neighbours by cosine similarity for embeddings whose id is divisible by ``query_every``."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where(f"vec_id % {query_every} = 0"), k)


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's article as plain text, removing menus, adverts, comments and other boilerplate."""
    return extract_main_text(
        repartition_small_corpus(read_table(spark, data_dir, "pages"), "page_id")
    )


def search_documents(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` documents by BM25 score for each benchmark item."""
    return ranked_search(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark"), k
    )


def cluster_embeddings(
    spark: SparkSession, data_dir: str, k: int = 8, rounds: int = 10
) -> DataFrame:
    """Run k-means and return each embedding's cluster and squared distance, along with the clustering inertia."""
    return cluster_vectors(
        read_table(spark, data_dir, "embeddings"), k, rounds
    ).described()
