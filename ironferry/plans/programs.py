"""Jobs that reverse-engineer the logic of legacy report-writer programs.

Malformed programs are parsed on a best-effort basis and never affect other programs.
"""

from pyspark.sql import DataFrame, SparkSession

from ironferry.operators import lineage, programs
from ironferry.sinks.files import write_ordered
from ironferry.sources.folders import scan_documents
from ironferry.sources.inputs import find_input_folder, read_input, unpack_to_folder
from ironferry.workspace import (
    run_concurrently,
    materialize,
    output_folder,
    repartition_documents,
)


def _read_programs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "source_programs")


def _read_program_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source files of programs with outputs to trace, unpacking table input to files first."""
    programs_df = _read_programs(spark, data_dir).where("array_size(output_files) > 0")
    if find_input_folder(spark, data_dir, "source_programs"):
        return programs_df
    files_df = scan_documents(
        spark, unpack_to_folder(programs_df, "concat(program_id, '.txt')", "body")
    )
    return files_df.selectExpr(
        "bigint(substring_index(file_path, '.', 1)) AS program_id", "body"
    )


def _parse_statements(programs_df: DataFrame) -> DataFrame:
    return programs.statements(repartition_documents(programs_df, "program_id"))


def _build_outline(programs_df: DataFrame) -> DataFrame:
    return materialize(programs.with_procedures(_parse_statements(programs_df)))


def _read_trace_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_programs(spark, data_dir).selectExpr(
        "program_id", "explode(array_distinct(output_files)) AS owner"
    )


def _requested_output_fields(
    spark: SparkSession, data_dir: str, outline_df: DataFrame
) -> DataFrame:
    return materialize(
        lineage.requested_fields(
            programs.fields(outline_df), _read_trace_requests(spark, data_dir)
        )
    )


def program_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse source text into numbered, tokenised statements, preserving quoted literals."""
    return programs.describe_statements(
        _parse_statements(_read_programs(spark, data_dir))
    )


def program_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields of each program's files, working storage and printed reports."""
    return programs.fields(_parse_statements(_read_programs(spark, data_dir)))


def program_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match nested IF and DO blocks to their branches and end statements, and compute block metrics."""
    return programs.blocks(_parse_statements(_read_programs(spark, data_dir)))


def field_setters(spark: SparkSession, data_dir: str) -> DataFrame:
    """List assignment statements with their target and source fields."""
    assignments_df = programs.setters(
        _parse_statements(_read_programs(spark, data_dir))
    )
    return assignments_df.selectExpr("program_id", "stmt_no", "field", "source_field")


def procedure_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every procedure call with its caller and callee."""
    return programs.calls(_build_outline(_read_programs(spark, data_dir)))


def field_dependency_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each field's direct and transitive dependencies through assignments."""
    return lineage.transitive_dependencies(
        _parse_statements(_read_programs(spark, data_dir))
    )


def procedure_call_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each procedure's transitive callers, whether it is recursive and whether it is reachable from the job."""
    outline_df = _build_outline(_read_programs(spark, data_dir))
    return lineage.procedure_reachability(
        outline_df, materialize(programs.calls(outline_df))
    )


def input_field_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each input field to the requested outputs that depend on it, to identify unused fields."""
    statements_df = materialize(_parse_statements(_read_programs(spark, data_dir)))
    fields_df = materialize(programs.fields(statements_df))
    requests_df = _read_trace_requests(spark, data_dir)
    dependencies_df = lineage.transitive_dependencies(
        statements_df, lineage.requested_fields(fields_df, requests_df)
    )
    return lineage.input_impact(fields_df, requests_df, dependencies_df)


def source_lineage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract the statements that determine the value of each field in a program's requested outputs.

    Writes one text report per program and output file, with a section per field, to ``lineage``.
    """
    outline_df = _build_outline(_read_program_files(spark, data_dir))

    def trace_dependencies() -> tuple[DataFrame, DataFrame]:
        fields_df = _requested_output_fields(spark, data_dir, outline_df)
        return fields_df, lineage.transitive_dependencies(outline_df, fields_df)

    (output_fields_df, dependencies_df), procedure_context, block_context_df = (
        run_concurrently(
            spark,
            trace_dependencies,
            lambda: lineage.procedure_context(
                outline_df, materialize(programs.calls(outline_df))
            ),
            lambda: materialize(lineage.block_context(outline_df)),
        )
    )
    slices_df = lineage.widen(
        lineage.setter_seeds(outline_df, output_fields_df, dependencies_df),
        outline_df,
        procedure_context,
        block_context_df,
    )
    field_lineage_df = materialize(
        lineage.field_explanations(output_fields_df, slices_df)
    )
    report_lines_df = lineage.report_lines(
        field_lineage_df, _read_programs(spark, data_dir)
    )
    write_ordered(
        report_lines_df,
        f"{output_folder(spark, out_dir, 'source_lineage')}/lineage",
        order=["position", "stmt_no"],
    )
    return field_lineage_df.drop("position")


def record_selection_logic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the statements that control which records a program skips and when it prints each report."""
    outline_df = _build_outline(_read_programs(spark, data_dir))
    output_fields_df, calls_df, block_context_df = run_concurrently(
        spark,
        lambda: _requested_output_fields(spark, data_dir, outline_df),
        lambda: materialize(programs.calls(outline_df)),
        lambda: materialize(lineage.block_context(outline_df)),
    )
    seeds_df = lineage.selection_seeds(outline_df, output_fields_df, calls_df)
    slices_df = lineage.widen(
        seeds_df,
        outline_df,
        lineage.procedure_context(outline_df, calls_df),
        block_context_df,
    )
    return slices_df.toDF(
        "program_id", "output_file", "section", "stmt_no", "statement"
    )
