"""Data quality checks and profiling across all lake tables at once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ironferry.functions.casts import fits_decimal, number
from ironferry.functions.text import cells
from ironferry.layouts import Table
from ironferry.operators.lake_diff import key_columns
from ironferry.operators.lake_rows import (
    extract_headers,
    select_named_cells,
    table_folders,
)
from ironferry.sql import sql
from ironferry.workspace import lookup_side, materialize

CARDINALITY_ERROR = 0.02


def check_keys(lake: DataFrame) -> DataFrame:
    """Count rows with incomplete keys, duplicate keys, conflicting keys and orphaned child rows per table.

    Only keys and a 64-bit hash of each line are shuffled. Child rows are pre-aggregated by parent
    key before the join, so a master with millions of children contributes a single row to it.
    """
    files = extract_headers(lake)
    tables = materialize(
        sql(
            f"""SELECT table_name, {key_columns("names")} AS keys,
                       exists(names, name -> startswith(name, 'subIndex_')) AS is_child
                FROM (SELECT table_name, collect_set(name) AS names
                      FROM files LATERAL VIEW explode(header) AS name GROUP BY ALL)""",
            files=files,
        )
    )
    key_stats = materialize(
        sql(
            r"""SELECT table_name, is_child, IF(array_contains(cells, ''), NULL, concat_ws('\t', '', cells)) AS row_key,
                       count(*) AS uses, min(xxhash64(line)) != max(xxhash64(line)) AS conflicting
                FROM keyed GROUP BY ALL""",
            keyed=select_named_cells(
                lake, files.join(tables, "table_name"), "keys", "table_name", "is_child"
            ),
        )
    )
    return sql(
        r"""
        WITH counts AS (
            SELECT table_name, sum(uses) AS row_count, sum(IF(row_key IS NULL, uses, 0)) AS keyless_rows,
                   count_if(row_key IS NOT NULL AND uses > 1) AS repeated_keys,
                   count_if(row_key IS NOT NULL AND conflicting) AS conflicting_keys
            FROM keys GROUP BY ALL),
        wanted AS (
            SELECT table_name AS child, regexp_replace(table_name, r'_[0-9]+\z', '') AS table_name,
                   regexp_replace(row_key, r'\t[^\t]*+\z', '') AS row_key, sum(uses) AS uses
            FROM keys WHERE is_child AND row_key IS NOT NULL GROUP BY ALL),
        orphans AS (
            SELECT child AS table_name, sum(uses) AS orphan_rows
            FROM wanted ANTI JOIN keys USING (row_key, table_name) GROUP BY child)
        SELECT table_name, coalesce(row_count, 0) AS row_count, coalesce(keyless_rows, 0) AS keyless_rows,
               coalesce(repeated_keys, 0) AS repeated_keys, coalesce(conflicting_keys, 0) AS conflicting_keys,
               IF(is_child, coalesce(orphan_rows, 0), NULL) AS orphan_rows
        FROM tables LEFT JOIN counts USING (table_name) LEFT JOIN orphans USING (table_name)""",
        tables=tables,
        keys=key_stats,
    )


def check_types(lake: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Count, per column, the empty cells and the cells that would fail its cast or exceed its varchar width."""
    folders = table_folders(lake.sparkSession, tables)
    fits_type = f"""CASE family WHEN 'varchar' THEN length(cell) <= size
                           WHEN 'bigint' THEN {number("cell", "long")} IS NOT NULL
                           WHEN 'decimal' THEN {fits_decimal("cell", "size", "scale")}
                           ELSE true END"""
    return sql(
        f"""
        WITH columns AS (
            SELECT table_no, place, one.name AS column_name, one.sql_type,
                   substring_index(one.sql_type, '(', 1) AS family,
                   try_cast(regexp_extract(one.sql_type, '([0-9]+)') AS int) AS size,
                   coalesce(try_cast(regexp_extract(one.sql_type, ',([0-9]+)') AS int), 0) AS scale
            FROM folders LATERAL VIEW posexplode(columns) AS place, one WHERE variant = 'current')
        SELECT table_name, column_name, sql_type, count(*) AS row_count, count_if(cell = '') AS empty_cells,
               count_if(cell != '' AND NOT {fits_type}) AS bad_cells, max(length(cell)) AS max_length
        FROM (SELECT table_name, table_no, posexplode_outer(cells) AS (place, cell) FROM aligned)
        JOIN columns USING (table_no, place)
        GROUP BY ALL""",
        folders=folders,
        aligned=select_named_cells(
            lake,
            extract_headers(lake).join(folders, "folder"),
            "columns.name",
            "table_name",
            "table_no",
        ),
    )


def check_headers(lake: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Find files whose header differs from the table schema, which a positional read would misinterpret."""
    return sql(
        """
        SELECT file_path, table_name, array_except(columns.name, header) AS missing_columns,
               array_except(header, columns.name) AS unknown_columns,
               array_intersect(header, columns.name) != array_intersect(columns.name, header) AS reordered
        FROM files JOIN folders USING (folder) WHERE header != columns.name""",
        files=extract_headers(lake),
        folders=table_folders(lake.sparkSession, tables),
    )


def estimate_column_cardinality(lake: DataFrame) -> DataFrame:
    """Return each column's exact non-empty cell count and a HyperLogLog estimate of its distinct count."""
    return sql(
        f"""
        SELECT table_name, column_name, count(*) AS filled_cells,
               least(approx_count_distinct(cell, {CARDINALITY_ERROR}), count(*)) AS approx_distinct
        FROM (SELECT file_path, line FROM lake WHERE line_no > 1) JOIN files USING (file_path)
        LATERAL VIEW inline(arrays_zip(header, {cells("line")})) AS column_name, cell
        WHERE column_name IS NOT NULL AND cell != ''
        GROUP BY ALL""",
        lake=lake,
        files=lookup_side(extract_headers(lake).drop("folder")),
    )
