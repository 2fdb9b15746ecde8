"""Build a training data mixture: quality filtering, near-deduplication, decontamination, PII redaction and mixing.

Each stage takes the output of the previous stage and returns a DataFrame with the same columns. See each operator's
docstring for how it handles null, empty and very long texts, duplicate rows and extra columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ironferry.llm.batches import limit_arrow_batches
from ironferry.llm.decontamination import drop_contaminated
from ironferry.llm.frames import stored
from ironferry.llm.mixing import sample_mixture, filter_sampled
from ironferry.llm.near_duplicates import drop_near_duplicates
from ironferry.llm.pii import redact
from ironferry.llm.quality import drop_low_quality
from ironferry.llm.tables import repartition_small_corpus, read_table
from ironferry.llm.topics import assign_topics
from ironferry.sinks.tables import write_table
from ironferry.workspace import discarding_intermediates, output_folder


def _configure_session(docs: DataFrame) -> DataFrame:
    """Cap the Arrow batch size and repartition a small corpus. Every stage calls this, as any may run first."""
    limit_arrow_batches(docs.sparkSession)
    return repartition_small_corpus(docs)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with null or empty text."""
    return drop_low_quality(_configure_session(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster: the document with the smallest ID."""
    return drop_near_duplicates(_configure_session(docs))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text overlaps with an item in the ``benchmark`` table."""
    return drop_contaminated(
        _configure_session(docs), read_table(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]`` and recompute ``n_chars``. No rows are dropped."""
    return redact(_configure_session(docs)).withColumn(
        "n_chars", expr("coalesce(bigint(length(text)), n_chars)")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half the corpus by word count, using smoothed weights for rare sources, languages and topics."""
    return filter_sampled(
        docs,
        sample_mixture(
            stored(assign_topics(_configure_session(docs))), tokens="n_words"
        ),
    )


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", redact_personal_data),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table. Each writes Parquet under ``out_dir`` as input for the next."""
    output_path = output_folder(spark, out_dir, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with discarding_intermediates(spark):
            docs = write_table(stage(spark, docs, sf_dir), f"{output_path}/{name}")
    return docs
