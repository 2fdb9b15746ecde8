"""Derive table definitions and load parameters for comma-separated feeds from their copybook outlines."""

from pyspark.sql import DataFrame

from ironferry.functions import naming
from ironferry.layouts import CATCH_ALL
from ironferry.operators import catalog
from ironferry.operators.onboarding import data_type
from ironferry.sql import collection_literal, evaluate_once, quote, sql

COLUMNS = "array<struct<name string, data_type string, byte_length int, scale int>>"
LEADING_COLUMNS = [
    {"name": "CycleDate", "data_type": "text", "byte_length": 8},
    {"name": "RunDate", "data_type": "text", "byte_length": 20},
]
TRAILING_COLUMNS = [{"name": CATCH_ALL, "data_type": "text", "byte_length": 2000}]

# Matches incoming file names. %s is a placeholder for the feed name, and the group captures the cycle date.
CYCLE_DATE_PATTERN = r"Export_%s_([0-9]{8})\..*"


def delimited_tables(
    validated_df: DataFrame, outline_df: DataFrame, bucket: str
) -> DataFrame:
    """Build the current, previous and history table definitions for each valid delimited copybook."""
    leading = collection_literal(LEADING_COLUMNS, COLUMNS)
    trailing = collection_literal(TRAILING_COLUMNS, COLUMNS)
    field = f"struct(name, {data_type('numeric')} AS data_type, storage_len AS byte_length, scale)"
    data_columns = "slice(columns, IF(variant = 'history', 2, 1), size(columns))"
    return sql(
        f"""
        WITH fields AS (
            SELECT file_path, sort_array(collect_list(struct(stmt_no, {field} AS field))).field AS fields
            FROM outline WHERE item_class != 'G' AND NOT in_redefines GROUP BY file_path),
        feeds AS (
            SELECT file_path, upper(company) AS company, upper(substring_index(copybook_name, '_', 1)) AS feed,
                   db_name AS database, coalesce(table_name, lower(feed)) AS stem, file_folder,
                   concat('raw/', base_folder, '/', file_folder) AS folder, columns
            FROM judged LEFT JOIN fields USING (file_path)
            {evaluate_once(catalog.typed_columns(f"concat({leading}, coalesce(fields, array()), {trailing})"), "columns")}
            WHERE kind = 'delimited' AND problem IS NULL)
        SELECT *, {quote(bucket)} AS bucket, {naming.table_name("database", "stem", "variant")} AS table_name,
               concat(folder, '/', variant) AS location, {catalog.column_definitions(data_columns)} AS column_defs,
               IF(variant = 'history', {catalog.column_definitions("slice(columns, 1, 1)")}, NULL) AS partition_def,
               IF(variant = 'history', {catalog.cast_list("columns")}, NULL) AS type_casts,
               IF(variant = 'current', concat(location, '/', company, '_', feed, '_*.tab'), NULL) AS wildcard
        FROM feeds LATERAL VIEW explode(array('current', 'previous', 'history')) AS variant""",
        judged=validated_df,
        outline=outline_df,
    )


def parameter_documents(tables: DataFrame) -> DataFrame:
    """Render each feed's load parameters and history parameters as JSON documents."""
    common_params = """'Company', company, 'FileName', feed, 'HistoryFolder', location,
                'TypeCast', map_from_arrays(casts.name, casts.cast_target)"""
    load_params = f"""named_struct(
        {common_params}, 'Delimiter', ',', 'QuoteCharacter', '"', 'Header', false, 'Elements', columns.name,
        'CycleDateInfo', named_struct('Pattern', format_string({quote(CYCLE_DATE_PATTERN)}, feed), 'MatchIdx', 1,
                                      'Format', '%Y%m%d'),
        'PreviousFolder', folder || '/previous/')"""
    history_params = rf"named_struct({common_params}, 'Delimiter', '\t', 'Header', true, 'Table', table_name)"
    return sql(
        f"""
        SELECT file_path, concat_ws('_', lower(company), purpose, 'params', feed) || '.json' AS path, content
        FROM tables {evaluate_once(catalog.distinct_casts("columns"), "casts")}
        LATERAL VIEW stack(2, 'processing', to_json({load_params}, map('pretty', 'true')),
                              'history', to_json({history_params}, map('pretty', 'true'))) AS purpose, content
        WHERE variant = 'history'""",
        tables=tables,
    )


def current_manifests(tables: DataFrame) -> DataFrame:
    """Build the manifest row for each feed's current table."""
    return tables.where("variant = 'current'").selectExpr(
        "*",
        "file_folder AS target_folder",
        "concat_ws('_', company, feed, 'GLBL.manifest') AS manifest_name",
    )
