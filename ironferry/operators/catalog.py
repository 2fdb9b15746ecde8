"""What is generated for every lake table: its name, types, definition, change-capture config and manifests.

The input is one row per table, as ``layout_documents.tables`` gives it. Generated files come as
``(file_path, path, content)``: their source document, their own name and their text.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ironferry.definitions import (
    PARQUET_STORAGE_CLAUSE,
    PARTITION_CLAUSE,
    TSV_STORAGE_CLAUSE,
)
from ironferry.functions import naming, sqltypes
from ironferry.functions.arrays import let
from ironferry.functions.documents import as_json, manifest_json
from ironferry.functions.paths import path_segment
from ironferry.operators.lake_diff import DELTA_COLUMNS, NOT_COMPARED
from ironferry.settings import Settings
from ironferry.sql import evaluate_once, quote, quote_all, sql
from ironferry.workspace import lookup_side

DDL_VARIANTS = ("current", "previous", "delta", "eod")
HISTORY_VARIANTS = (
    "history/eod",
    "history/eod-parquet",
    "history/eom",
    "history/eom-parquet",
)
PARQUET_VARIANTS = ("eod", "history", "history/eod-parquet", "history/eom-parquet")
MANIFEST_VARIANTS = ("current", "previous", "delta")
MASKED_ENVIRONMENTS = ("DEV", "TEST")

BUCKET_URI = "concat('s3://', coalesce(bucket, ''), '/')"
CURRENT_NAME = naming.table_name("database", "stem", "'current'")
CURRENT_FOLDER = naming.variant_folder("previous_folder", "'current'")
TABLE_ID = naming.table_id("record_type", "suffix")


def typed_columns(columns: str, width: str = "NULL") -> str:
    """An array of columns with their ``sql_type``, ``cast_target`` and ``warning``; ``width`` may use ``column``."""
    sql_type = sqltypes.sql_type(
        "column.data_type", "column.byte_length", "column.scale", width
    )
    typed = f"""named_struct(
        'name', column.name, 'sql_type', sql_type, 'cast_target', {sqltypes.cast_target("sql_type")},
        'warning', {sqltypes.type_warning("column.data_type", "column.byte_length", width)})"""
    return f"transform({columns}, column -> {let('sql_type', sql_type, typed)})"


def column_definitions(columns: str) -> str:
    """Typed columns as ``name type, name type``."""
    return f"array_join(transform({columns}, column -> concat(column.name, ' ', column.sql_type)), ', ')"


def cast_list(columns: str) -> str:
    """The typed columns that have a cast as ``name:cast;name:cast``."""
    return f"array_join(transform({columns}, column -> concat(column.name, ':', column.cast_target)), ';')"


def distinct_casts(columns: str) -> str:
    """The columns that have a cast; a repeated name stands at its first place with its last cast."""
    last = "element_at(cast_columns, -int(array_position(reverse(cast_columns.name), name)))"
    return let(
        "cast_columns",
        f"filter({columns}, column -> column.cast_target IS NOT NULL)",
        f"""IF(size(array_distinct(cast_columns.name)) = size(cast_columns), cast_columns,
               transform(array_distinct(cast_columns.name), name -> {last}))""",
    )


def with_names(tables: DataFrame, settings: Settings) -> DataFrame:
    """Add each table's ``database`` and the ``stem`` that its variants' names share."""
    return tables.selectExpr(
        "*",
        f"{naming.database('previous_folder', settings)} AS database",
        f"{naming.table_base_name('previous_folder', 'record_type', settings)} AS stem",
    )


def with_types(tables: DataFrame, settings: Settings) -> DataFrame:
    """Turn each table's ``columns`` into typed columns, honouring the ``field_width`` settings."""
    typed = typed_columns(
        "columns", settings.lookup("field_width", "scope", "column.name")
    )
    return sql(
        f"""SELECT * EXCEPT (columns, typed), typed AS columns
            FROM tables {evaluate_once(let("scope", naming.scope("previous_folder"), typed), "typed")}""",
        tables=tables,
    )


def table_pairs(tables: DataFrame, settings: Settings) -> DataFrame:
    """The current and previous name of every table that the diff check is to compare."""
    compared = tables.where(f"NOT is_text AND NOT {settings.has('skip_diff', 'feed')}")
    previous_name = naming.table_name("database", "stem", "'previous'")
    return with_names(compared, settings).selectExpr(
        "file_path",
        "record_type",
        "suffix",
        f"{CURRENT_NAME} AS curr_table",
        f"{previous_name} AS prev_table",
    )


def catalog_names(tables: DataFrame, settings: Settings) -> DataFrame:
    """Every table's current name as the catalog sees it, which ignores case."""
    return with_names(tables, settings).selectExpr(
        "file_path", "record_type", "suffix", f"lower({CURRENT_NAME}) AS table_name"
    )


def name_collisions(names: DataFrame) -> DataFrame:
    """The ``catalog_names`` that more than one table claims."""
    contested = sql(
        "SELECT table_name, int(count(*)) AS claimants FROM names GROUP BY ALL HAVING count(*) > 1",
        names=names,
    )
    return names.join(lookup_side(contested), "table_name").selectExpr(
        *names.columns, "claimants"
    )


def table_definitions(
    tables: DataFrame, settings: Settings, variants: tuple[str, ...] = DDL_VARIANTS
) -> DataFrame:
    """One row per table and variant with its name, location, storage and column definitions."""
    is_parquet = f"variant IN ({quote_all(PARQUET_VARIANTS)})"
    is_cycle_date = "upper(column.name) = 'CYCLEDATE'"
    listed = column_definitions(
        f"filter(columns, column -> NOT ({is_parquet} AND {is_cycle_date}))"
    )
    delta_definitions = quote(", ".join(f"{name} string" for name in DELTA_COLUMNS))
    return sql(
        f"""
        SELECT *, {naming.table_name("database", "stem", "variant")} AS table_name,
               {naming.variant_folder("previous_folder", "variant")} AS location,
               IF({is_parquet}, 'parquet', 'tab') AS storage,
               concat_ws(', ', nullif({listed}, ''), IF(variant = 'delta', {delta_definitions}, NULL)) AS column_defs,
               IF({is_parquet}, {column_definitions("slice(cycle_columns, -1, 1)")}, NULL) AS partition_def
        FROM described {evaluate_once(f"filter(columns, column -> {is_cycle_date})", "cycle_columns")}
        LATERAL VIEW explode(array({quote_all(variants)})) AS variant
        WHERE NOT {is_parquet} OR size(cycle_columns) > 0""",
        described=with_types(
            with_names(tables.where("well_named"), settings), settings
        ),
    )


def _expand_environments(
    definitions: DataFrame, settings: Settings, targets: Sequence[tuple[str, bool]]
) -> DataFrame:
    """The definitions for each ``(environment, masked)``, with their ``script_name``; masked ones lie over the copy."""
    masked_folder = settings.lookup("masked_folder", "feed")
    listed = ", ".join(
        f"struct({quote(environment)}, {masked})" for environment, masked in targets
    )
    return sql(
        f"""
        SELECT * EXCEPT (location), IF(masked, {naming.masked_path("location", masked_folder)}, location) AS location,
               concat_ws('_', upper(environment), company, feed, IF(masked, 'MASKED', NULL),
                         upper(replace(variant, '/', '_')) || '.txt') AS script_name
        FROM definitions LATERAL VIEW inline(array({listed})) AS environment, masked
        WHERE NOT masked OR {masked_folder} IS NOT NULL""",
        definitions=definitions,
    )


def script_documents(definitions: DataFrame, root: str = BUCKET_URI) -> DataFrame:
    """The text of each document's scripts, from definitions with a ``script_name``; ``root`` leads the locations."""
    clauses = (
        one.format(partition="%1$s", location="%2$s")
        for one in (TSV_STORAGE_CLAUSE, PARTITION_CLAUSE + PARQUET_STORAGE_CLAUSE)
    )
    storage = f"IF(partition_def IS NULL, {quote_all(clauses)})"
    return sql(
        rf"""
        SELECT file_path, script_name AS path,
               concat_ws('\n', sort_array(collect_set(concat('CREATE DATABASE IF NOT EXISTS ', database, ';\n'))),
                         sort_array(collect_list(concat(
                             'CREATE EXTERNAL TABLE ', table_name, ' (\n  ', replace(column_defs, ', ', ',\n  '),
                             '\n)\n', format_string({storage}, partition_def, {root} || location))))) AS content
        FROM definitions GROUP BY ALL""",
        definitions=definitions,
    )


def ddl_scripts(
    definitions: DataFrame, settings: Settings, environment: str = "PROD"
) -> DataFrame:
    """One script per document and variant; a masked feed also gets development and test scripts over its copy."""
    targets = [(environment, False), *((name, True) for name in MASKED_ENVIRONMENTS)]
    return script_documents(_expand_environments(definitions, settings, targets))


def local_scripts(
    definitions: DataFrame, folder: str, environment: str = "PROD"
) -> DataFrame:
    """One script per document and variant, for tables that lie below ``folder`` instead of in their bucket."""
    return script_documents(
        _expand_environments(definitions, Settings(), [(environment, False)]),
        quote(f"{folder}/"),
    )


def release_definitions(
    tables: DataFrame, settings: Settings, environment: str, with_masked: bool
) -> DataFrame:
    """One environment's definitions. A masked table gets a database of its own, unless its scope has one set."""
    targets = [(environment, False), *([(environment, True)] if with_masked else [])]
    database = f"IF(masked, {naming.database('location', settings, set_for='previous_folder')}, database)"
    return _expand_environments(
        table_definitions(tables, settings), settings, targets
    ).selectExpr(
        "* EXCEPT (database, table_name)",
        f"{database} AS database",
        f"{naming.table_name(database, 'stem', 'variant')} AS table_name",
    )


def release_manifests(
    tables: DataFrame, settings: Settings, with_masked: bool
) -> DataFrame:
    """One environment's manifests, each marked as ``masked`` or not."""
    plain = (
        build_manifests(tables, settings)
        .drop("feed", "table_id")
        .selectExpr("*", "false AS masked")
    )
    if not with_masked:
        return plain
    masked = masked_manifests(tables, settings).selectExpr(
        "*", "'current' AS variant", "true AS masked"
    )
    return plain.unionByName(masked)


def cdc_entries(tables: DataFrame, settings: Settings) -> DataFrame:
    """The change-capture settings of every table of a processing document."""
    return sql(
        f"""
        SELECT file_path, feed, keys, casts, columns.name AS names, record_type, suffix,
               {CURRENT_FOLDER} AS trigger_folder, {CURRENT_NAME} AS table_name,
               array_join(keys, ',') AS key_columns, {quote(",".join(NOT_COMPARED))} AS exclude_columns,
               {cast_list("casts")} AS type_casts, size(casts) AS cast_count,
               sum(size(casts)) OVER (PARTITION BY file_path) AS document_casts
        FROM described {evaluate_once(distinct_casts("columns"), "casts")}""",
        described=with_types(
            with_names(tables.where("well_named AND NOT is_text"), settings), settings
        ),
    )


def _json_members(entries: str) -> str:
    """The members of a JSON object from the rows of a group, in table order."""
    return f"array_join(sort_array(collect_list(struct(record_type, suffix, {entries} AS text))).text, ',')"


def cdc_documents(entries: DataFrame) -> DataFrame:
    """One JSON config per document, keyed by trigger folder."""
    entry = rf"""concat({as_json("trigger_folder")}, ':', to_json(named_struct(
        'RecordType', record_type, 'FieldDelimiter', '\t', 'CompoundKeyList', keys,
        'ExcludeColList', array({quote_all(NOT_COMPARED)}), 'TypeCast', map_from_arrays(casts.name, casts.cast_target),
        'Columns', names, 'Table', table_name)))"""
    return sql(
        f"""
        SELECT file_path,
               concat('ChangeDataCapture-', min({path_segment("trigger_folder", 2)}), '-', lower(feed), '.conf') AS path,
               concat('{{"TriggerFolder":{{', {_json_members(entry)}, '}}}}') AS content
        FROM entries GROUP BY file_path, feed""",
        entries=entries,
    )


def schema_lists(tables: DataFrame, variant: str = "current") -> DataFrame:
    """Every table's column names and the folder from which the end-of-day job reads it."""
    if variant != "current":
        raise ValueError(
            f"end-of-day tables are built from the current variant, not from {variant}"
        )
    return tables.where("well_named").selectExpr(
        "file_path",
        "company",
        "feed",
        "record_type",
        "suffix",
        f"{TABLE_ID} AS table_id",
        "columns.name AS column_names",
        f"{CURRENT_FOLDER} AS current_folder",
        "eod_folder",
    )


def schema_documents(lists: DataFrame) -> DataFrame:
    """One JSON schema document per source document."""
    entry = f"""concat({as_json("table_id")}, ':', to_json(column_names), ',',
                       {as_json("table_id || '_CurrentFolder'")}, ':', {as_json("current_folder")})"""
    return sql(
        f"""
        SELECT file_path, concat_ws('_', company, feed, 'SchemaDetails.json') AS path,
               concat('{{"EODFolder":', {as_json("eod_folder")}, ',', members, '}}') AS content
        FROM (SELECT file_path, company, feed, eod_folder, {_json_members(entry)} AS members FROM lists GROUP BY ALL)""",
        lists=lists,
    )


def build_manifests(
    tables: DataFrame, settings: Settings, variants: tuple[str, ...] = MANIFEST_VARIANTS
) -> DataFrame:
    """One row per table and variant with its manifest's folder, name and wildcard."""
    folder = naming.variant_folder("previous_folder", "variant")
    return sql(
        f"""
        SELECT file_path, feed, bucket, record_type, suffix, variant, {TABLE_ID} AS table_id,
               concat_ws('-', {path_segment("previous_folder", 3)}, nullif(variant, 'current')) AS target_folder,
               concat_ws('_', company, coalesce({settings.lookup("file_alias", "feed")}, feed), table_id,
                         IF(variant = 'delta', 'CDC', NULL), 'GLBL.manifest') AS manifest_name,
               {naming.wildcard(folder, "company", "feed", "table_id")} AS wildcard
        FROM tables LATERAL VIEW explode(array({quote_all(variants)})) AS variant""",
        tables=tables,
    )


def masked_manifests(tables: DataFrame, settings: Settings) -> DataFrame:
    """The current manifests of masked feeds, pointed at the masked copy; only listed tables if any are listed."""
    masked_folder = settings.lookup("masked_folder", "feed")
    return sql(
        f"""
        SELECT file_path, bucket, record_type, suffix, {masked_folder} AS target_folder, manifest_name,
               {naming.masked_path("pattern", masked_folder)} AS wildcard
        FROM (SELECT *, IF({settings.has("masked_short_pattern", "feed")},
                           left(wildcard, length(wildcard) - length('_*.tab')) || '*.tab', wildcard) AS pattern
              FROM manifests)
        WHERE NOT {settings.has("masked_trailer", "feed")}
              OR {settings.has("masked_trailer", "feed", "table_id")}
              OR {settings.has("masked_trailer", "feed", "replace(table_id, '_', '-')")}""",
        manifests=build_manifests(
            tables.where(settings.has("masked_folder", "feed")), settings, ("current",)
        ),
    )


def manifest_documents(rows: DataFrame, root: str = BUCKET_URI) -> DataFrame:
    """The JSON text of each manifest, with the expression ``root`` as its prefix."""
    return rows.selectExpr(
        "file_path",
        "concat_ws('/', target_folder, manifest_name) AS path",
        f"{manifest_json('wildcard', root)} AS content",
    )
