"""Jobs that generate table definitions, configs and manifests from the parameter documents.

An invalid document never fails a job; it is listed in ``rejected`` with the reason.
"""

import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from ironferry.operators import catalog, layout_documents
from ironferry.operators.layout_documents import (
    LAYOUT_FILE_PATTERNS,
    read_layouts,
    tables,
)
from ironferry.settings import Settings
from ironferry.sinks.files import indent_documents, write_generated
from ironferry.sinks.tables import write_report
from ironferry.sources.config import read_settings
from ironferry.sources.inputs import read_document_files, read_input
from ironferry.sql import quote, sql
from ironferry.workspace import (
    run_concurrently,
    materialize,
    repartition_across_cores,
    output_folder,
    repartition_if_small,
)

log = logging.getLogger(__name__)

TABLE_KEY = ("file_path", "record_type", "suffix")

PRODUCTION = "prod"
# Placeholders, until each environment is released with its real bucket.
BUCKETS = {
    environment: f"lake-{environment}.invalid"
    for environment in ("dev", "test", PRODUCTION)
}


def _read_config_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        read_input(spark, data_dir, "config_files"), "file_path"
    )


def _materialize_layouts(
    files: DataFrame, patterns: tuple[str, ...] = LAYOUT_FILE_PATTERNS
) -> DataFrame:
    return materialize(read_layouts(files, patterns).drop("body"))


def _read_layouts_and_settings(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Settings]:
    return run_concurrently(
        spark,
        lambda: _materialize_layouts(_read_config_files(spark, data_dir)),
        lambda: read_settings(spark, data_dir),
    )


def _rejection_report_writer(
    layouts: DataFrame, out: str, for_bad_names: bool
) -> Callable[[], None]:
    return lambda: write_report(
        layout_documents.rejected_documents(layouts, for_bad_names), f"{out}/rejected"
    )


def lake_columns(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten the parameter documents into the ordered columns of every table and child table."""
    layouts = _materialize_layouts(_read_config_files(spark, data_dir))
    _rejection_report_writer(
        layouts, output_folder(spark, out_dir, "lake_columns"), for_bad_names=False
    )()
    return layout_documents.columns(tables(layouts)).selectExpr(
        "*", f"{layout_documents.is_invalid_column_name('column_name')} AS bad_name"
    )


def column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every column's mainframe type to its SQL type and cast, with warnings for risky conversions."""
    table_metadata = tables(read_layouts(_read_config_files(spark, data_dir)))
    return layout_documents.columns(
        catalog.with_types(table_metadata, read_settings(spark, data_dir))
    )


def _write_ddl(
    spark: SparkSession,
    data_dir: str,
    out: str,
    environment: str,
    variants: tuple[str, ...],
) -> DataFrame:
    layouts, settings = run_concurrently(
        spark,
        lambda: _materialize_layouts(
            read_document_files(spark, data_dir, "config_files", LAYOUT_FILE_PATTERNS)
        ),
        lambda: read_settings(spark, data_dir),
    )
    definitions = catalog.table_definitions(tables(layouts), settings, variants)
    typed_columns = layout_documents.columns(
        catalog.with_types(tables(layouts), settings)
    )
    run_concurrently(
        spark,
        lambda: write_generated(
            catalog.ddl_scripts(definitions, settings, environment), f"{out}/ddl"
        ),
        lambda: write_report(
            typed_columns.where("warning IS NOT NULL"), f"{out}/type_warnings"
        ),
        _rejection_report_writer(layouts, out, for_bad_names=True),
    )
    return definitions.selectExpr(
        *TABLE_KEY,
        "variant",
        "table_name",
        "location",
        "storage",
        "column_defs",
        "partition_def",
    )


def table_ddl_scripts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    environment: str = "PROD",
) -> DataFrame:
    """Generate the external table definitions of every table, for the current, previous, delta and eod variants.

    Writes one script per document and variant to ``ddl``, and risky column types to ``type_warnings``.
    """
    out = output_folder(spark, out_dir, "table_ddl_scripts")
    return _write_ddl(spark, data_dir, out, environment, catalog.DDL_VARIANTS)


def history_ddl_scripts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    environment: str = "PROD",
) -> DataFrame:
    """Generate the DDL for every table's end-of-day and end-of-month history, in tab-delimited and Parquet formats.

    Writes the same outputs as ``table_ddl_scripts``, under ``history``.
    """
    out = f"{output_folder(spark, out_dir, 'history_ddl_scripts')}/history"
    return _write_ddl(spark, data_dir, out, environment, catalog.HISTORY_VARIANTS)


def cdc_configs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Generate every table's CDC configuration: keys, excluded columns, casts and target table.

    Writes one JSON config per document to ``cdc``.
    """
    out = output_folder(spark, out_dir, "cdc_configs")
    layouts, settings = _read_layouts_and_settings(spark, data_dir)
    entries = materialize(catalog.cdc_entries(tables(layouts), settings))
    run_concurrently(
        spark,
        lambda: write_generated(
            indent_documents(catalog.cdc_documents(entries)), f"{out}/cdc"
        ),
        _rejection_report_writer(layouts, out, for_bad_names=True),
    )
    return entries.drop("feed", "keys", "casts", "names")


def eod_schema_lists(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    variant: str = "current",
) -> DataFrame:
    """Generate every table's column list and folder for the end-of-day job, which reads only the current variant.

    Writes one JSON document per source document to ``schemas``.
    """
    out = output_folder(spark, out_dir, "eod_schema_lists")
    layouts = _materialize_layouts(_read_config_files(spark, data_dir))
    schemas = catalog.schema_lists(tables(layouts), variant)
    run_concurrently(
        spark,
        lambda: write_generated(
            indent_documents(catalog.schema_documents(schemas)), f"{out}/schemas"
        ),
        _rejection_report_writer(layouts, out, for_bad_names=True),
    )
    return schemas.drop("company", "feed")


def manifest_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Generate a manifest of file patterns for every table, for the current, previous and delta variants.

    Writes them to ``manifests``.
    """
    out = output_folder(spark, out_dir, "manifest_files")
    layouts, settings = _read_layouts_and_settings(spark, data_dir)
    manifests = catalog.build_manifests(tables(layouts), settings)
    run_concurrently(
        spark,
        lambda: write_generated(
            catalog.manifest_documents(manifests), f"{out}/manifests"
        ),
        _rejection_report_writer(layouts, out, for_bad_names=False),
    )
    return manifests.selectExpr(
        *TABLE_KEY, "variant", "target_folder", "manifest_name", "wildcard"
    )


def masked_manifests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Generate the manifests that point test environments at the masked copies of sensitive feeds.

    Writes them to ``masked_manifests``.
    """
    table_metadata = tables(read_layouts(_read_config_files(spark, data_dir)))
    manifests = materialize(
        catalog.masked_manifests(table_metadata, read_settings(spark, data_dir))
    )
    folder = f"{output_folder(spark, out_dir, 'masked_manifests')}/masked_manifests"
    write_generated(catalog.manifest_documents(manifests), folder)
    return manifests.selectExpr(*TABLE_KEY, "manifest_name", "wildcard")


def _has_masked_tables(environment: str) -> bool:
    return environment.lower() != PRODUCTION


def _write_release(
    described: DataFrame, settings: Settings, environment: str, bucket: str, folder: str
) -> None:
    env_tables = described.withColumn("bucket", lit(bucket))
    include_masked = _has_masked_tables(environment)
    definitions = catalog.release_definitions(
        env_tables, settings, environment, include_masked
    )
    manifests = catalog.release_manifests(env_tables, settings, include_masked)
    # Repartition by script name, as the writer requires, so assembling and writing the scripts takes a single shuffle.
    write_generated(
        catalog.script_documents(repartition_across_cores(definitions, "script_name")),
        f"{folder}/ddl",
    )
    write_generated(catalog.manifest_documents(manifests), f"{folder}/manifests")


def _released_tables(
    described: DataFrame, settings: Settings, buckets: Mapping[str, str]
) -> DataFrame:
    """Return every environment's tables, joining them to manifests once before expanding by environment and bucket."""
    include_masked = any(map(_has_masked_tables, buckets))
    definitions = catalog.release_definitions(described, settings, "", include_masked)
    manifests = catalog.release_manifests(described, settings, include_masked)
    join_keys = [*TABLE_KEY, "variant", "masked"]
    environments = ", ".join(
        f"struct({quote(env)}, {quote(bucket)}, {_has_masked_tables(env)})"
        for env, bucket in buckets.items()
    )
    return sql(
        f"""
        SELECT environment, {", ".join(join_keys)}, upper(environment) || script_name AS script_name, table_name,
               concat({catalog.BUCKET_URI}, location, '/') AS location,
               concat({catalog.BUCKET_URI}, wildcard) AS manifest_uri
        FROM paired LATERAL VIEW inline(array({environments})) AS environment, bucket, with_masked
        WHERE with_masked OR NOT masked""",
        paired=definitions.drop("environment", "bucket").join(
            manifests.select(*join_keys, "wildcard").hint("merge"), join_keys, "left"
        ),
    )


def environment_release(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    environment: str | None = None,
    bucket: str | None = None,
) -> DataFrame:
    """Generate the table definitions and manifests for each environment's bucket, with masked tables outside prod.

    Uses the given ``environment`` and ``bucket``, or defaults to dev, test and prod with placeholder buckets. Writes
    ``ddl`` and ``manifests`` to a folder named after each environment.
    """
    if (environment is None) != (bucket is None):
        raise ValueError("give an environment together with its bucket, or neither")
    out = output_folder(spark, out_dir, "environment_release")
    layouts, settings = _read_layouts_and_settings(spark, data_dir)
    table_metadata = materialize(tables(layouts).where("well_named"))
    buckets = BUCKETS if environment is None else {environment: bucket}
    release_tasks = (
        partial(
            _write_release, table_metadata, settings, env, env_bucket, f"{out}/{env}"
        )
        for env, env_bucket in buckets.items()
    )
    run_concurrently(
        spark,
        _rejection_report_writer(layouts, out, for_bad_names=True),
        *release_tasks,
    )
    return _released_tables(table_metadata, settings, buckets)


def table_pair_list(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the current and previous table names for every record type and child table, as input for the diff check.

    Writes the pairs as tab-separated lines to ``pairs`` and logs how many files were seen and processed.
    """
    folder = f"{output_folder(spark, out_dir, 'table_pair_list')}/pairs"
    table_metadata = tables(read_layouts(_read_config_files(spark, data_dir)))
    pairs = materialize(
        catalog.table_pairs(table_metadata, read_settings(spark, data_dir))
    )
    _, seen_count, processed_count = run_concurrently(
        spark,
        lambda: write_report(
            pairs.selectExpr("curr_table", "prev_table"), folder, header=False
        ),
        read_input(spark, data_dir, "config_files").count,
        pairs.selectExpr("file_path").distinct().count,
    )
    log.info("%d files seen, %d processed", seen_count, processed_count)
    return pairs


def table_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find different tables that would get the same catalog name and overwrite each other."""
    table_metadata = tables(read_layouts(_read_config_files(spark, data_dir)))
    return catalog.name_collisions(
        materialize(
            catalog.catalog_names(table_metadata, read_settings(spark, data_dir))
        )
    )


def field_count_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count fields per record type, with per-document and overall totals, to estimate the size of the migration.

    Writes ``field_counts`` with each total after the rows it covers.
    """
    counts = layout_documents.field_counts(
        _materialize_layouts(
            _read_config_files(spark, data_dir), ("*processing_params*",)
        )
    )
    ordered = materialize(
        counts.orderBy(
            expr("level = 'all'"), "file_path", expr("level = 'file'"), "trailer_id"
        )
    )
    write_report(
        ordered, f"{output_folder(spark, out_dir, 'field_count_report')}/field_counts"
    )
    return ordered
