"""Jobs that parse, validate and compare copybooks."""

import logging

from pyspark.sql import DataFrame, SparkSession

from ironferry.operators import copybook_tree, copybooks
from ironferry.sinks.files import write_documents
from ironferry.sinks.tables import write_report
from ironferry.sources.inputs import read_document_files, read_input
from ironferry.workspace import materialize, output_folder, repartition_documents

log = logging.getLogger(__name__)


def _read_copybooks(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_documents(read_input(spark, data_dir, "copybooks"), "file_path")


def copybook_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the 80-column text of copybook files into numbered statements."""
    return copybooks.statements(read_document_files(spark, data_dir, "copybooks"))


def layout_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every violation of the structural rules for copybooks, not just the first."""
    return copybooks.violations(_read_copybooks(spark, data_dir))


def copybook_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each statement's level, name, picture, usage, OCCURS and REDEFINES into a field descriptor."""
    return copybooks.items(_read_copybooks(spark, data_dir))


def item_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's parent, length and byte position, accounting for OCCURS and REDEFINES."""
    return copybook_tree.positions(_read_copybooks(spark, data_dir)).selectExpr(
        "file_path",
        "stmt_no",
        "name",
        "parent_stmt",
        "in_redefines",
        "start_pos",
        "unit_len",
        "total_len",
        "base_len",
    )


def redefine_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each REDEFINES to the item it overlays, and flag overlays that are longer than their target."""
    overlays = copybook_tree.positions(_read_copybooks(spark, data_dir)).where(
        "redefines IS NOT NULL"
    )
    return overlays.selectExpr(
        "file_path",
        "stmt_no",
        "name",
        "target_stmt",
        "target_len",
        "own_len",
        "own_len > target_len AS overflows",
    )


def duplicate_item_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate names within a record or repeating group, which would cause column name collisions."""
    return copybook_tree.duplicate_names(
        copybook_tree.outline(_read_copybooks(spark, data_dir))
    )


def copybook_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields that were added, removed, retyped or moved between a copybook's old and new release."""
    return copybook_tree.drift(
        copybook_tree.positions(_read_copybooks(spark, data_dir))
    )


def trailer_list(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the record types that each copybook declares, without parsing it.

    Writes copybook name and trailer id as tab-separated lines to ``trailers``.
    """
    trailers = materialize(
        copybooks.declared_trailers(read_input(spark, data_dir, "copybooks"))
    )
    folder = f"{output_folder(spark, out_dir, 'trailer_list')}/trailers"
    write_report(
        trailers.selectExpr("copybook_name", "trailer_id"), folder, header=False
    )
    return trailers


def missing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find file names that appear in only the old or only the new release, and log their count."""
    unmatched_names = materialize(
        copybooks.one_sided_names(read_input(spark, data_dir, "copybooks"))
    )
    log.info("%d file names are in only one release", unmatched_names.count())
    return unmatched_names


def uppercase_copybooks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Make upper-case copies of all copybooks, as only upper-case keywords are recognised.

    Writes each copy to ``upper``, preserving its relative path.
    """
    copies = read_input(spark, data_dir, "copybooks").selectExpr(
        "file_path", "upper(body) AS upper_body", "NOT upper_body <=> body AS changed"
    )
    folder = f"{output_folder(spark, out_dir, 'uppercase_copybooks')}/upper"
    write_documents(
        copies.selectExpr("file_path AS path", "upper_body AS content"), folder
    )
    return copies
