"""Jobs that decode and report on records that have already been split."""

from pyspark.sql import DataFrame, SparkSession

from ironferry.definitions import deduplicate_column_names
from ironferry.operators import byte_models, decode_reports
from ironferry.operators.decoding import RecordDecoder
from ironferry.sinks.table_sets import staged_by, write_parquet_tables
from ironferry.sinks.tables import write_table
from ironferry.sources.config import read_feeds
from ironferry.sources.inputs import read_input
from ironferry.workspace import run_concurrently, output_folder, repartition_if_small

# Record metadata columns that come first in every typed table.
RECORD_COLUMNS = ("record_id", "cycle_date", "mrid", "seq_num")


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        read_input(spark, data_dir, "split_records"), "record_id"
    )


def _build_decoder(spark: SparkSession, data_dir: str) -> RecordDecoder:
    return RecordDecoder(read_feeds(spark, data_dir, "binary"))


def write_typed_tables(
    records_df: DataFrame, decoder: RecordDecoder, folder: str
) -> None:
    """Write ``<feed>/<table id>`` as Parquet for every record type and repeating group.

    Records are first staged by type, so that each table scans only its own record type.
    """
    staged_df = staged_by(
        records_df.where("body IS NOT NULL").selectExpr(
            "*", f"{decoder.root_no} AS root_no"
        ),
        "root_no",
    )
    tables = {}
    for table_index, table in enumerate(decoder.tables):
        if not table.suffix:
            root_records_df = staged_df.where(f"root_no = {table_index}").select(
                "feed", "rec_type", *RECORD_COLUMNS, "body"
            )
        typed_df = decoder.typed_table(
            root_records_df, table.feed, table.table_id, inherit=False
        )
        tables[f"{table.feed}/{table.table_id}"] = typed_df.toDF(
            *deduplicate_column_names(typed_df.columns)
        ).drop("feed", "rec_type")
    write_parquet_tables(records_df.sparkSession, tables, folder)


def decode_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Decode all records using their layouts, returning one row per element and active occurrence.

    Writes a typed table per record type and repeating group to ``tables``, and all decode errors to ``errors``.
    """
    output_path = output_folder(spark, out_dir, "decode_records")
    records_df = _read_records(spark, data_dir)
    decoder = _build_decoder(spark, data_dir)
    run_concurrently(
        spark,
        lambda: write_typed_tables(records_df, decoder, f"{output_path}/tables"),
        lambda: write_table(
            decode_reports.find_decode_errors(records_df, decoder),
            f"{output_path}/errors",
        ),
    )
    values_df = decoder.values(records_df)
    return values_df.selectExpr(
        "record_id", "element", "sub_index", "text_value", "number_value", "error"
    )


def _decode_typed_table(
    spark: SparkSession, data_dir: str, feed: str, table_id: str
) -> DataFrame:
    return _build_decoder(spark, data_dir).typed_table(
        read_input(spark, data_dir, "split_records"), feed, table_id
    )


def decode_master_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the policy master records into a wide typed table; fields that fail to decode are null."""
    masters_df = _decode_typed_table(spark, data_dir, "LIFEBOOK", "PM01").drop(
        "feed", "rec_type", "seq_num", "REC_CODE"
    )
    return masters_df.toDF(
        *("tail" if name == "UnKnown" else name.lower() for name in masters_df.columns)
    )


def occurs_child_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the riders of each coverage record with the review code, whose offset depends on the rider count."""
    return _decode_typed_table(spark, data_dir, "LIFEBOOK", "CV02_1").selectExpr(
        "record_id",
        "subIndex_1 AS sub_index_1",
        "cycle_date",
        "mrid",
        "seq_num",
        "rider_code",
        "rider_amount",
        "review_code",
    )


def nested_occurs_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each fund's quarterly units from a nested OCCURS group, with one index per nesting level."""
    return _decode_typed_table(spark, data_dir, "LIFEBOOK", "FV03_1_1").selectExpr(
        "record_id",
        "subIndex_1 AS sub_index_1",
        "subIndex_2 AS sub_index_2",
        "cycle_date",
        "mrid",
        "seq_num",
        "fund_code",
        "quarter_units",
    )


def decode_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count decode errors by record type and field."""
    errors_df = decode_reports.find_decode_errors(
        _read_records(spark, data_dir), _build_decoder(spark, data_dir)
    )
    return decode_reports.count_errors(errors_df)


def unmapped_bytes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outdated layouts by measuring the unmapped bytes after the last declared field."""
    return decode_reports.tail_statistics(
        read_input(spark, data_dir, "split_records"), _build_decoder(spark, data_dir)
    )


def control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact per-cycle totals of every numeric field, to reconcile the lake with the mainframe."""
    return decode_reports.numeric_totals(
        _read_records(spark, data_dir), _build_decoder(spark, data_dir)
    )


def record_type_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the type of records with a corrupt type code, evaluating the predictions on the latest cycle."""
    return byte_models.predict_record_types(
        _read_records(spark, data_dir), _build_decoder(spark, data_dir).is_known
    )


def layout_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer field boundaries and encodings from raw bytes, for record types and trailing bytes without a copybook."""
    return byte_models.infer_layouts(_read_records(spark, data_dir))
