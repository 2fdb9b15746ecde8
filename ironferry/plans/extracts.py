"""Jobs that process raw binary mainframe extracts."""

import json
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from ironferry.layouts import Feed
from ironferry.operators import extracts, lake_load
from ironferry.operators.decoding import RecordDecoder
from ironferry.operators.masters import with_lineage, with_master_types
from ironferry.operators.record_keys import build_keyed_feeds, keyed_records
from ironferry.operators.splitting import SPLITTING_NAMES
from ironferry.sinks.files import indent_documents, safe_path, write_documents
from ironferry.sinks.table_sets import write_tab_tables
from ironferry.sinks.tables import write_table
from ironferry.sources.config import read_feeds
from ironferry.sources.folders import read_documents
from ironferry.sources.inputs import extract_contents, read_extracts, read_input
from ironferry.sources.rdw import RecordFiles
from ironferry.sql import constant_table
from ironferry.storage import escape_glob
from ironferry.workspace import run_concurrently, output_folder, repartition_if_small


def _read_extracts_and_feeds(
    spark: SparkSession,
    data_dir: str,
    feed: str | None = None,
    cycle: date | None = None,
) -> tuple[RecordFiles, list[Feed]]:
    files, feeds = run_concurrently(
        spark,
        lambda: read_extracts(spark, data_dir, feed, cycle),
        lambda: read_feeds(spark, data_dir, "binary"),
    )
    if feed and not (
        feeds := [candidate for candidate in feeds if candidate.name == feed]
    ):
        raise ValueError(f"there is no binary feed {feed}")
    return files, feeds


def rdw_records(
    spark: SparkSession,
    data_dir: str,
    feed: str | None = None,
    cycle: date | None = None,
) -> DataFrame:
    """Split files into variable-length records using their record descriptor words (RDWs).

    If ``feed`` or ``cycle`` is given, non-matching files are neither listed nor opened.
    """
    return (
        read_extracts(spark, data_dir, feed, cycle).records().drop("feed", "cycle_date")
    )


def rdw_type_scan(
    spark: SparkSession,
    data_dir: str,
    feed: str | None = None,
    cycle: date | None = None,
) -> DataFrame:
    """Report the first offset and record count of each record type in each extract."""
    return extracts.type_offsets(read_extracts(spark, data_dir, feed, cycle).records())


def rdw_file_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each extract's RDW chain, report potential data loss and flag duplicate deliveries."""
    deliveries_df = read_input(spark, data_dir, "extract_files").drop("content")
    return extracts.check_file_integrity(deliveries_df, read_extracts(spark, data_dir))


def byte_dump(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Dump the first 100,000 bytes of each extract as hex and characters, to check layouts against the data.

    Writes one text file per extract to ``dumps``.
    """
    files_df = repartition_if_small(
        extract_contents(spark, data_dir, extracts.MAX_DUMP_BYTES), "file_id"
    )
    write_documents(
        extracts.dump_documents(files_df),
        f"{output_folder(spark, out_dir, 'byte_dump')}/dumps",
    )
    return extracts.dump_bytes(files_df)


def split_extracts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split extracts by record type and add the master key and lineage columns to each record.

    Writes the records with their bodies unchanged to ``records``, partitioned by feed and record
    type. Types that the feed does not define go to the ``_unknown`` partition.
    """
    output_path = output_folder(spark, out_dir, "split_extracts")
    files, feeds = _read_extracts_and_feeds(spark, data_dir)
    records_df = with_lineage(files, feeds).selectExpr(
        "* EXCEPT (record_type, master_head)",
        "record_type AS rec_type",
        f"IF({RecordDecoder(feeds).is_known}, trim(rec_type), '_unknown') AS output",
    )
    return write_table(
        records_df, f"{output_path}/records", ["feed", "output"]
    ).selectExpr(
        "file_id",
        "rec_num",
        "cycle_date",
        "rec_type AS record_type",
        "mrid",
        "mr_rec_num",
        "seq_num",
        "start_byte",
    )


def trailer_key_checks(
    spark: SparkSession,
    data_dir: str,
    feed: str | None = None,
    cycle: date | None = None,
) -> DataFrame:
    """Find trailers whose key differs from their master's, which happens when a master record is missing."""
    return extracts.count_misattached_trailers(
        with_lineage(*_read_extracts_and_feeds(spark, data_dir, feed, cycle))
    )


class LoadResult(NamedTuple):
    """A load's accepted ``records`` and the control ``totals`` read back from its output files."""

    records: DataFrame
    totals: DataFrame


def _deduplicate_deliveries(files: RecordFiles, feeds: Sequence[Feed]) -> RecordFiles:
    """Drop duplicate files. Master types are set first so that deduplication and splitting share one index."""
    return with_master_types(files, feeds).without_copies(
        "feed", "cycle_date", first_by="file_id"
    )


def _load_records(
    records_df: DataFrame, feeds: Sequence[Feed], lake_folder: str
) -> LoadResult:
    decoder = RecordDecoder(feeds)
    validated_df = lake_load.validate_records(records_df, decoder)
    target_tables = lake_load.tab_tables(decoder.tables)
    write_tab_tables(
        lake_load.lake_lines(validated_df, decoder), lake_folder, target_tables
    )
    table_paths = [
        escape_glob(f"{lake_folder}/{safe_path(table.folder)}")
        for table in target_tables
    ]
    written_df = records_df.sparkSession.read.text(
        table_paths, lineSep="\n"
    ).selectExpr("_metadata.file_name", "value AS line")
    accepted_df = validated_df.where("reason IS NULL").withColumnRenamed(
        "rec_type", "record_type"
    )
    return LoadResult(
        accepted_df, lake_load.compute_load_totals(written_df, decoder.tables)
    )


def load_extracts(
    files: RecordFiles, feeds: Sequence[Feed], lake_folder: str
) -> LoadResult:
    """Overwrite the feeds' current tables under ``lake_folder`` with ``files``, keyed by master record prefix."""
    return _load_records(
        with_lineage(_deduplicate_deliveries(files, feeds), feeds), feeds, lake_folder
    )


def load_keyed_extracts(
    files: RecordFiles, feeds: Sequence[Feed], splitting_df: DataFrame, lake_folder: str
) -> LoadResult:
    """Load like ``load_extracts``, using keys and prefaces from the ``(file_path, body)`` splitting configs.

    Writes the feeds' processing configs, including those prefaces, to ``layouts`` for use by the catalog.
    """
    keyed_feeds = build_keyed_feeds(feeds, splitting_df)
    feeds = [keyed_feed.feed for keyed_feed in keyed_feeds]
    layout_rows = (
        {
            "path": f"processing_params_{feed.name}.json",
            "content": json.dumps(feed.params),
        }
        for feed in feeds
    )
    layouts_df = constant_table(
        splitting_df.sparkSession, layout_rows, "path string, content string"
    )
    write_documents(indent_documents(layouts_df), f"{lake_folder}/layouts")
    records_df, totals_df = _load_records(
        keyed_records(_deduplicate_deliveries(files, feeds), keyed_feeds),
        feeds,
        lake_folder,
    )
    output_columns = (
        "file_id",
        "rec_num",
        "feed",
        "record_type",
        "key_columns",
        "key_values",
        "unique_seq",
        "seq_num",
    )
    return LoadResult(records_df.select(*output_columns), totals_df)


def extract_to_lake(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    splitting_dir: str | None = None,
    feed: str | None = None,
    cycle: date | None = None,
) -> DataFrame:
    """Load extracts end to end: deduplicate files, split, add lineage, decode, and write parent and child tables.

    Overwrites each table's current folder under ``out_dir`` with tab-delimited files. Any error sends the entire
    record to ``quarantine``. Keys and prefaces come from the splitting configs in ``splitting_dir``, if given.
    If ``feed`` or ``cycle`` is given, only matching extracts are loaded and other feeds' tables are left unchanged.
    Returns row counts and numeric totals read back from the output files.
    """
    output_path = output_folder(spark, out_dir, "extract_to_lake")
    files, feeds = _read_extracts_and_feeds(spark, data_dir, feed, cycle)
    if splitting_dir:
        return load_keyed_extracts(
            files,
            feeds,
            read_documents(spark, splitting_dir, [SPLITTING_NAMES]),
            output_path,
        ).totals
    return load_extracts(files, feeds, output_path).totals
