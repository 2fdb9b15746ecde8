"""Jobs that load fixed-width and delimited text feeds."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ironferry.layouts import Feed
from ironferry.operators import delimited_text, fixed_text
from ironferry.operators.policies import match_payments_to_snapshots
from ironferry.operators.snapshots import cycles_of
from ironferry.sinks.files import safe_path
from ironferry.sinks.table_sets import write_tab_tables
from ironferry.sinks.tables import write_partitions
from ironferry.sources.config import read_feeds
from ironferry.sources.inputs import (
    read_deliveries_by_feed,
    read_deliveries,
    read_input,
)
from ironferry.workspace import run_concurrently, output_folder, run_timestamp

PAYMENTS_FEED = "PAYDESK"


def _parse_deliveries(
    spark: SparkSession, data_dir: str, feeds: list[Feed]
) -> DataFrame:
    return delimited_text.parse(read_deliveries(spark, data_dir, feeds), feeds)


def _get_feed_by_name(feeds: list[Feed], name: str) -> Feed:
    for feed in feeds:
        if feed.name == name:
            return feed
    raise ValueError(f"there is no delimited feed {name}")


def fixed_text_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load fixed-width feeds: classify each line by record type, then extract and cast its fields using the layout.

    Each record type's tab-delimited files replace its current folder under ``out_dir``; lines of an unknown type
    go to ``unknown_lines``.
    """
    feeds = read_feeds(spark, data_dir, "fixed")
    classified_df = fixed_text.classify_lines(
        read_deliveries(spark, data_dir, feeds), feeds
    )
    output_path = output_folder(spark, out_dir, "fixed_text_load")
    write_tab_tables(
        fixed_text.tab_lines(classified_df, feeds),
        output_path,
        fixed_text.tab_tables(feeds),
    )
    return fixed_text.values(classified_df, feeds)


def delimited_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load headerless delimited feeds using their layouts, taking the cycle date from the file name.

    Each feed's tab-delimited files replace its current folder under ``out_dir``; rejected lines
    go to ``quarantine_lines`` with the reason.
    """
    feeds = read_feeds(spark, data_dir, "delimited")
    parsed_df = _parse_deliveries(spark, data_dir, feeds)
    output_path = output_folder(spark, out_dir, "delimited_load")
    write_tab_tables(
        delimited_text.tab_lines(parsed_df, feeds, run_timestamp()),
        output_path,
        delimited_text.tab_tables(feeds),
    )
    return parsed_df.drop("line")


def history_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed: str = PAYMENTS_FEED,
) -> DataFrame:
    """Cast every delimited feed using its type map and write it as Parquet history partitioned by cycle date.

    Each feed goes to its history folder under ``out_dir``, where reloading a cycle overwrites only that
    partition. Returns the history of ``feed``, read back from storage.
    """
    output_path = output_folder(spark, out_dir, "history_load")
    feeds = read_feeds(spark, data_dir, "delimited")
    result_index = feeds.index(_get_feed_by_name(feeds, feed))

    def load_feed(config: Feed, lines_df: DataFrame) -> DataFrame:
        history_df = delimited_text.typed_history(
            delimited_text.parse(lines_df, [config]), config
        )
        folder = safe_path(config.params["HistoryFolder"].strip("/"))
        return write_partitions(history_df, f"{output_path}/{folder}", ["cycle_date"])

    loads = (
        partial(load_feed, config, df)
        for config, df in zip(feeds, read_deliveries_by_feed(spark, data_dir, feeds))
    )
    return run_concurrently(spark, *loads)[result_index]


def payments_as_of_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each payment's policy existed in the snapshots as of the payment's cycle."""
    snapshots_df = read_input(spark, data_dir, "policy_snapshots")
    feeds, cycles = run_concurrently(
        spark,
        lambda: read_feeds(spark, data_dir, "delimited"),
        lambda: cycles_of(snapshots_df),
    )
    feed = _get_feed_by_name(feeds, PAYMENTS_FEED)
    policy_no_index = delimited_text.field_names(feed).index("POLICY_NO")
    payments_df = _parse_deliveries(spark, data_dir, [feed]).where("status = 'loaded'")
    payments_df = payments_df.selectExpr(
        "file_id",
        "line_no",
        "cycle_date",
        f"nullif(fields[{policy_no_index}], '') AS policy_no",
    )
    return match_payments_to_snapshots(payments_df, snapshots_df, cycles)
