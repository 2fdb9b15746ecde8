"""Readers for configuration tables and files, which are small enough to collect when building a job."""

import json
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession

from ironferry.definitions import TableDefinition, parse_scripts
from ironferry.layouts import Feed
from ironferry.operators import layout_documents
from ironferry.settings import Settings
from ironferry.sources.tables import read_table
from ironferry.storage import Storage, escape_glob
from ironferry.workspace import collect_bounded

MAX_FEEDS = 5_000
MAX_SETTINGS = 100_000
MAX_CONTROL_FILES = 10_000


def read_feeds(spark: SparkSession, data_dir: str, *kinds: str) -> list[Feed]:
    """Load the feeds of the given kinds from ``live_feeds``, sorted by name."""
    rows = collect_bounded(
        read_table(spark, data_dir, "live_feeds"), MAX_FEEDS, "live feeds"
    )
    feeds = [
        Feed(row.feed, row.kind, row.master_type, json.loads(row.params))
        for row in rows
        if row.kind in kinds
    ]
    return sorted(feeds, key=lambda feed: feed.name)


def read_live_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the binary feeds' tables and child tables, in the format of ``layout_documents.tables``."""
    feeds = read_table(spark, data_dir, "live_feeds").where("kind = 'binary'")
    return layout_documents.tables(
        layout_documents.parse_layouts(
            feeds.selectExpr("feed AS file_path", "params AS body")
        )
    )


def read_settings(spark: SparkSession, data_dir: str) -> Settings:
    """Load ``lake_settings``, falling back to the defaults if the table does not exist."""
    if not Storage(spark, data_dir).exists(f"{data_dir}/lake_settings.parquet"):
        return Settings()
    return Settings(
        collect_bounded(
            read_table(spark, data_dir, "lake_settings"), MAX_SETTINGS, "settings"
        )
    )


def read_control_files(spark: SparkSession, path: str) -> list[str]:
    """Read the text of a single file, or of every file under a folder."""
    documents = spark.read.text(
        escape_glob(path), wholetext=True, recursiveFileLookup=True
    )
    return sorted(
        row.value
        for row in collect_bounded(documents, MAX_CONTROL_FILES, "control files")
    )


def read_definitions(spark: SparkSession, path: str) -> list[TableDefinition]:
    """Parse table definitions from a generated script, or from every script under a folder."""
    return parse_scripts(read_control_files(spark, path))


def read_pairs(spark: SparkSession, path: str) -> list[tuple[str, str]]:
    """Read distinct (current, previous) table name pairs from TSV files, stopping at each file's first blank line."""
    lines = (
        line
        for text in read_control_files(spark, path)
        for line in takewhile(str.strip, text.splitlines())
    )
    return list(dict.fromkeys(line.partition("\t")[::2] for line in lines))
