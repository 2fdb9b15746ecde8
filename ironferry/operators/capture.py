"""Config-driven change data capture (CDC): parse typed rows from tab files, compute deltas and apply them.

All tables are processed together. Each row has a ``table_no`` and a ``cells`` array, in which values with a cast are
normalized to their type's canonical string form. Cells are therefore equal if and only if the typed values are.
"""

import json
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame

from ironferry.definitions import TableDefinition, TypedColumn, deduplicate_column_names
from ironferry.functions.casts import number
from ironferry.functions.paths import parent_folder
from ironferry.operators.lake_diff import DELTA_COLUMNS, VERDICT
from ironferry.operators.lake_rows import select_named_cells, filter_tab_files
from ironferry.sql import (
    broadcast_table,
    collection_literal,
    constant_table,
    identifier,
    quote,
    sql,
)
from ironferry.workspace import materialize

FOLDER_COLUMNS = "folder string, table_no int, is_current boolean, names array<string>, separator string"
HAS_KEY = "forall(key, part -> part IS NOT NULL)"


@dataclass(frozen=True)
class CdcTableConfig:
    """CDC configuration for a single table."""

    name: str
    trigger_folder: str
    delimiter: str
    columns: Sequence[str]
    keys: Sequence[str]
    excluded: Sequence[str]
    casts: dict[str, str]

    def folder(self, variant: str) -> str:
        return f"/{variant}/".join(self.trigger_folder.rsplit("/current/", 1))

    @property
    def previous_name(self) -> str:
        return self.name.replace(".curr_", ".prev_", 1)

    @property
    def key_places(self) -> list[int]:
        """Indices of the key columns. A missing column maps to -1, which makes every row's key incomplete."""
        return [
            self.columns.index(name) if name in self.columns else -1
            for name in self.keys
        ]

    @property
    def compared_places(self) -> list[int]:
        return [
            index
            for index, name in enumerate(self.columns)
            if name not in self.excluded
        ]

    @property
    def stored_names(self) -> list[str]:
        return deduplicate_column_names([*DELTA_COLUMNS, *self.columns])[
            len(DELTA_COLUMNS) :
        ]

    @property
    def stored_keys(self) -> list[str]:
        return [self.stored_names[index] for index in self.key_places if index >= 0]

    def delta_definition(self, location: str) -> TableDefinition:
        """Build the Parquet table definition for this table's ``typed`` changes."""
        types = [
            self.casts.get(name, "string").replace("long", "bigint")
            for name in self.columns
        ]
        columns = list(
            map(
                TypedColumn,
                [*self.stored_names, *DELTA_COLUMNS],
                [*types, "string", "string"],
            )
        )
        return TableDefinition(
            self.name.replace(".curr_", ".delta_", 1).lower(),
            columns,
            location,
            "parquet",
        )

    def value(self, cells: str, index: int) -> str:
        """Build a SQL expression that casts ``cells[index]`` to its configured type."""
        return (
            f"CAST({cells}[{index}] AS {self.casts.get(self.columns[index], 'string')})"
        )

    def typed(self, rows: DataFrame, *extra_columns: str) -> DataFrame:
        """Expand ``cells`` into this table's typed columns."""
        values = (
            f"{self.value('cells', index)} AS {identifier(name)}"
            for index, name in enumerate(self.stored_names)
        )
        return rows.selectExpr(*values, *extra_columns)


def parse_configs(documents: Iterable[str]) -> list[CdcTableConfig]:
    """Parse table configs from the JSON documents generated by ``catalog.cdc_documents``."""

    def parse_entry(folder: str, entry: dict[str, Any]) -> CdcTableConfig:
        if "/current/" not in folder:
            raise ValueError(
                f"the trigger folder {folder} has no segment 'current', so it has no previous folder"
            )
        column_lists = (
            entry["Columns"],
            entry["CompoundKeyList"],
            entry.get("ExcludeColList", []),
        )
        return CdcTableConfig(
            entry["Table"],
            folder,
            entry["FieldDelimiter"],
            *column_lists,
            entry.get("TypeCast", {}),
        )

    return [
        parse_entry(*entry)
        for document in documents
        for entry in json.loads(document)["TriggerFolder"].items()
    ]


def _select_cells(
    tables: Sequence[CdcTableConfig], get_indices: Callable[[CdcTableConfig], list[int]]
) -> str:
    return f"transform({collection_literal(list(map(get_indices, tables)), 'array<array<int>>')}[table_no], at -> get(cells, at))"


def _key_expr(tables: Sequence[CdcTableConfig]) -> str:
    return _select_cells(tables, lambda table: table.key_places)


def list_table_files(
    lake: DataFrame, tables: Sequence[CdcTableConfig], variants: Sequence[str]
) -> DataFrame:
    """List the tab files with a ``header`` directly under each table's folders for the given ``variants``."""
    folders = [
        {
            "folder": table.folder(variant),
            "table_no": table_no,
            "is_current": variant == "current",
            "names": table.columns,
            "separator": "".join(
                char if char.isalnum() else f"\\{char}" for char in table.delimiter
            ),
        }
        for table_no, table in enumerate(tables)
        for variant in variants
    ]
    return sql(
        f"""SELECT file_path, table_no, is_current, names, separator, split(line, separator) AS header
            FROM lines JOIN folders ON folder = {parent_folder("file_path")} WHERE line_no = 1""",
        lines=filter_tab_files(lake),
        folders=broadcast_table(lake.sparkSession, folders, FOLDER_COLUMNS),
    ).transform(materialize)


def parse_typed_rows(
    lake: DataFrame, files: DataFrame, tables: Sequence[CdcTableConfig]
) -> DataFrame:
    """Parse the data lines of ``files`` into ``origin``, ``cells`` and ``key``. Empty or invalid cells become null."""
    targets = collection_literal(
        [list(map(table.casts.get, table.columns)) for table in tables],
        "array<array<string>>",
    )
    when_clauses = " ".join(
        f"WHEN target = {quote(target)} THEN try_cast({number('cell', target)} AS string)"
        for target in sorted(
            {target for table in tables for target in table.casts.values()}
        )
    )
    cast_expr = f"(cell, target) -> CASE WHEN target IS NULL THEN nullif(cell, '') {when_clauses} END"
    rows = select_named_cells(
        lake, files, "names", "table_no", "is_current", separator="separator"
    ).selectExpr(
        "table_no",
        "is_current",
        "struct(file_path, line_no) AS origin",
        f"explode(array(zip_with(cells, {targets}[table_no], {cast_expr}))) AS cells",
    )
    return rows.selectExpr("*", f"{_key_expr(tables)} AS key")


def latest_rows_by_key(rows: DataFrame) -> DataFrame:
    """Return the cells of the last current and previous row for each table and key, as ``new`` and ``old``.

    Rows with an incomplete key are not deduplicated; ``keyless_at`` holds their file and line. A single aggregation
    over both snapshots avoids a join and combines duplicate keys before the shuffle.
    """
    return sql(
        f"""SELECT * EXCEPT (key_hash)
            FROM (SELECT xxhash64(key) AS key_hash, table_no, key, IF({HAS_KEY}, NULL, origin) AS keyless_at,
                         max(IF(is_current, struct(origin, cells), NULL)).cells AS new,
                         max(IF(is_current, NULL, struct(origin, cells))).cells AS old
                  FROM rows GROUP BY 1, 2, 3, 4)""",
        rows=rows,
    )


def keyless_rows(latest_df: DataFrame) -> DataFrame:
    return latest_df.where("keyless_at IS NOT NULL").selectExpr(
        "table_no", "keyless_at.*", "coalesce(new, old) AS cells"
    )


def detect_changes(
    latest_df: DataFrame, tables: Sequence[CdcTableConfig], run_timestamp: str
) -> DataFrame:
    """Return inserts, updates and deletes from ``latest_rows_by_key`` as full rows. Deletes carry the previous row."""
    compared_indices = collection_literal(
        [table.compared_places for table in tables], "array<array<int>>"
    )
    return sql(
        f"""SELECT table_no, key, coalesce(new, old) AS cells,
                   CASE WHEN old IS NULL THEN 'I' WHEN new IS NULL THEN 'D' ELSE 'U' END AS datalake_operation,
                   {quote(run_timestamp)} AS datalake_timestamp
            FROM paired WHERE keyless_at IS NULL
             AND (old IS NULL OR new IS NULL OR exists({compared_indices}[table_no], at -> NOT new[at] <=> old[at]))""",
        paired=latest_df,
    )


def delta_lines(changes_df: DataFrame) -> DataFrame:
    """Format ``detect_changes`` output as ``(table_no, line)`` for unquoted tab files, with nulls as empty cells."""
    line = rf"concat_ws('\t', replace(array_join(cells, '\t', ''), '\n', '␊'), {', '.join(DELTA_COLUMNS)})"
    return changes_df.selectExpr("table_no", f"{line} AS line")


def compute_state_digests(
    latest_df: DataFrame, tables: Sequence[CdcTableConfig]
) -> DataFrame:
    """Compute each table's post-delta row count and ``before`` and ``after`` digests from ``latest_rows_by_key``.

    Digests cover only the keys and compared columns, since a delta does not keep the others up to date.
    """
    compared_indices = collection_literal(
        [table.compared_places for table in tables], "array<array<int>>"
    )

    def digest_expr(side: str) -> str:
        row_json = f"to_json(array(key, transform({compared_indices}[table_no], at -> {side}[at])))"
        return f"concat_ws(':', nullif(count({side}), 0), bit_xor(IF({side} IS NULL, NULL, xxhash64({row_json}))))"

    return sql(
        f"""SELECT table_no, count(new) AS rows, {digest_expr("old")} AS before, {digest_expr("new")} AS after
            FROM paired WHERE keyless_at IS NULL GROUP BY table_no""",
        paired=latest_df,
    )


def described(rows: DataFrame, tables: Sequence[CdcTableConfig]) -> DataFrame:
    """Format rows for display with a ``table_name`` and a tab-separated ``row_text``."""
    return rows.selectExpr(
        f"{collection_literal([table.name for table in tables], 'array<string>')}[table_no] AS table_name",
        "* EXCEPT (table_no, cells)",
        r"array_join(cells, '\t', '') AS row_text",
    )


def union_as_cells(
    stored: Sequence[DataFrame], tables: Sequence[CdcTableConfig], *extra_columns: str
) -> DataFrame:
    """Union ``typed`` tables into a single DataFrame with ``table_no``, ``cells`` and ``key``."""
    table_dfs = []
    for table_no, (rows, table) in enumerate(zip(stored, tables)):
        cells = ", ".join(
            f"try_cast({identifier(name)} AS string)" for name in table.stored_names
        )
        table_dfs.append(
            rows.selectExpr(
                f"{table_no} AS table_no", f"array({cells}) AS cells", *extra_columns
            )
        )
    return reduce(DataFrame.union, table_dfs).selectExpr(
        "*", f"explode(array({_key_expr(tables)})) AS key"
    )


def apply_delta(rows: DataFrame, delta: DataFrame) -> DataFrame:
    """Apply a delta's upserts and deletes to rows that are unique by ``key``. The operation is idempotent."""
    return sql(
        """SELECT /*+ MERGE(d) */ table_no, key, cells FROM rows ANTI JOIN delta d USING (table_no, key)
           UNION ALL SELECT table_no, key, cells FROM delta WHERE datalake_operation != 'D'""",
        rows=rows,
        delta=delta,
    )


def with_delta(table: CdcTableConfig, delta: DataFrame, stored: DataFrame) -> DataFrame:
    """Run ``apply_delta`` on the ``typed`` rows of a single table."""
    return table.typed(
        apply_delta(
            union_as_cells([stored], [table]),
            union_as_cells([delta], [table], *DELTA_COLUMNS),
        )
    )


def compare_table_pairs(
    rows: DataFrame,
    tables: Sequence[CdcTableConfig],
    pairs: Sequence[tuple[str, str]],
    existing_snapshots: set[tuple[int, bool]],
) -> DataFrame:
    """Diff the distinct ``rows`` of each table pair, returning a verdict and a ``reason`` if they cannot be compared.

    ``existing_snapshots`` holds each ``(table_no, is_current)`` that has a file, even one with no data rows.
    """
    snapshots_by_name = {
        name: (table_no, is_current)
        for table_no, table in enumerate(tables)
        for name, is_current in ((table.name, True), (table.previous_name, False))
    }

    def get_failure_reason(pair: tuple[str, str]) -> str | None:
        for name in pair:
            if snapshots_by_name.get(name) not in existing_snapshots:
                return (
                    f"{name} has no tab file with a header"
                    if name in snapshots_by_name
                    else f"{name} is not in any config"
                )
        column_counts = {
            len(tables[snapshots_by_name[name][0]].compared_places) for name in pair
        }
        return (
            "the tables differ in their number of columns"
            if len(column_counts) > 1
            else None
        )

    spark = rows.sparkSession
    pair_rows = [
        {
            "pair_no": n,
            "curr": pair[0],
            "prev": pair[1],
            "reason": get_failure_reason(pair),
        }
        for n, pair in enumerate(pairs)
    ]
    side_rows = [
        {
            "pair_no": pair_no,
            "is_left": index == 0,
            "table_no": snapshots_by_name[name][0],
            "is_current": snapshots_by_name[name][1],
        }
        for pair_no, pair in enumerate(pairs)
        for index, name in enumerate(pair)
        if name in snapshots_by_name
    ]
    return sql(
        f"""
        WITH counts AS (
            SELECT pair_no, sum(on_right) AS prev_rows, count_if(on_right = 0) AS added, count_if(on_left = 0) AS lost
            FROM (SELECT pair_no, count_if(is_left) AS on_left, count_if(NOT is_left) AS on_right
                  FROM rows JOIN sides USING (table_no, is_current)
                  GROUP BY pair_no, {_select_cells(tables, lambda table: table.compared_places)})
            GROUP BY pair_no)
        SELECT curr AS curr_table, prev AS prev_table, coalesce(prev_rows, 0) AS prev_rows,
               IF(reason IS NULL, coalesce(added, 0), NULL) AS curr_vs_prev,
               IF(reason IS NULL, coalesce(lost, 0), NULL) AS prev_vs_curr, {VERDICT} AS verdict, reason
        FROM listed LEFT JOIN counts USING (pair_no)""",
        rows=rows,
        sides=broadcast_table(
            spark,
            side_rows,
            "pair_no int, is_left boolean, table_no int, is_current boolean",
        ),
        listed=constant_table(
            spark, pair_rows, "pair_no int, curr string, prev string, reason string"
        ),
    )
