"""Schemas and readers for the corpus tables, stored as ``<name>.parquet`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ironferry.llm.batches import limit_arrow_batches
from ironferry.workspace import repartition_if_small

SCHEMAS = {
    "benchmark": "item_id bigint, text string",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "url_labels": "url string, blocked boolean",
    "url_rules": "host string, path string, verdict string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Limit the Arrow batch size and read a table as stored. ``SCHEMAS`` lists the columns used; wider types also work."""
    limit_arrow_batches(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repartition_small_corpus(documents: DataFrame, key: str = "doc_id") -> DataFrame:
    """Repartition a small corpus that has fewer files than cores; otherwise return it without a shuffle."""
    has_few_files = (
        len(documents.inputFiles())
        < documents.sparkSession.sparkContext.defaultParallelism
    )
    return repartition_if_small(documents, key) if has_few_files else documents


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_corpus(read_table(spark, data_dir, "documents"))
