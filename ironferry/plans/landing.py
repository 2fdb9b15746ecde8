"""Jobs that analyse the landing zone's file listing. They use only names and sizes and never open a landed file."""

from pyspark.sql import DataFrame, SparkSession

from ironferry.functions.paths import file_name
from ironferry.operators import load_sizes, loads, routing
from ironferry.operators.numbering import with_row_numbers
from ironferry.settings import Settings
from ironferry.sinks.files import write_ordered, write_parts
from ironferry.sinks.tables import write_report
from ironferry.sources.config import read_settings
from ironferry.sources.inputs import read_input
from ironferry.sources.inventory import read_inventory, write_inventory
from ironferry.workspace import materialize, output_folder


def _read_load_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return loads.load_files(
        read_input(spark, data_dir, "landed_files").drop("landed_at")
    )


def _evaluate_loads(files_df: DataFrame) -> DataFrame:
    return loads.judge_loads(loads.total_loads(files_df))


def _write_audit(
    spark: SparkSession, data_dir: str, settings: Settings, output_path: str
) -> DataFrame:
    audit_df = materialize(
        loads.audit_files(materialize(_read_load_files(spark, data_dir)), settings)
    )
    write_inventory(audit_df, f"{output_path}/inventory")
    return audit_df


def load_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flag files from partial loads, same-day duplicate loads and loads before the cutoff.

    Writes one tab-separated inventory per company and feed to ``inventory``.
    """
    return _write_audit(
        spark,
        data_dir,
        read_settings(spark, data_dir),
        output_folder(spark, out_dir, "load_audit"),
    )


def eod_routing(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Route each audited file to the end-of-day build, the partial list or the duplicates.

    Routing reads back the written ``inventory`` and writes the lists of partial files and files to
    reprocess to ``lists``.
    """
    output_path = output_folder(spark, out_dir, "eod_routing")
    settings = read_settings(spark, data_dir)
    _write_audit(spark, data_dir, settings, output_path)
    return route_inventory(spark, f"{output_path}/inventory", settings, output_path)


def route_inventory(
    spark: SparkSession, inventory_folder: str, settings: Settings, out_dir: str
) -> DataFrame:
    """Route the files in an existing inventory, for example after its flags have been corrected manually."""
    routed_df = materialize(
        routing.route_files(read_inventory(spark, inventory_folder), settings)
    )
    write_parts(
        routing.routing_lists(routed_df), f"{out_dir}/lists", ".txt", order=["line"]
    )
    return routed_df


def eod_file_sets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List each record type's usable loads in order, with chunks grouped by load.

    Writes one JSON input list per company, feed and trailer to ``file_sets``.
    """
    output_path = output_folder(spark, out_dir, "eod_file_sets")
    files_df = materialize(_read_load_files(spark, data_dir))
    file_sets_df = materialize(routing.file_sets(files_df, _evaluate_loads(files_df)))
    write_ordered(
        routing.file_set_documents(file_sets_df),
        f"{output_path}/file_sets",
        order=["place"],
    )
    return file_sets_df


def eod_count_reconciliation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count files per route to verify that every audited file was routed exactly once.

    Writes the counts, sorted by key, to ``route_counts``.
    """
    output_path = output_folder(spark, out_dir, "eod_count_reconciliation")
    files_df = materialize(_read_load_files(spark, data_dir))
    counts_df = materialize(
        routing.reconcile_counts(files_df, _evaluate_loads(files_df))
    )
    write_report(
        counts_df.orderBy("route", "company", "feed", "trailer_id"),
        f"{output_path}/route_counts",
    )
    return counts_df


def missing_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find chunked loads with gaps in their chunk sequence."""
    return loads.chunk_holes(_read_load_files(spark, data_dir))


def load_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List ranges of consecutive weekdays on which a record type has no usable load."""
    return loads.uncovered_weekdays(_evaluate_loads(_read_load_files(spark, data_dir)))


def approx_file_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate file size quantiles per company, for chunking and capacity planning."""
    return load_sizes.size_quantiles(_read_load_files(spark, data_dir))


def load_size_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the latest week's load sizes from each record type's historical trend."""
    return load_sizes.forecast_sizes(
        materialize(_evaluate_loads(_read_load_files(spark, data_dir)))
    )


def numbered_file_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each landed file a row number in path order and add the total file count."""
    paths_df = (
        read_input(spark, data_dir, "landed_files").select("file_path").distinct()
    )
    return with_row_numbers(
        paths_df, order="file_path", number="file_no", total="total_files"
    ).selectExpr(
        "file_path", "file_no", f"{file_name('file_path')} AS file_name", "total_files"
    )
