"""Reassemble nested records from the rows of parent and child tables.

Rows have ``table_no``, ``key`` and ``cells`` as in ``capture``. A child's key is its parent's key plus one subIndex.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ironferry.definitions import deduplicate_column_names
from ironferry.functions.arrays import let
from ironferry.functions.text import is_digits
from ironferry.layouts import Element, Table
from ironferry.operators.capture import CdcTableConfig
from ironferry.sql import collection_literal, identifier, quote, sql
from ironferry.workspace import lookup_side


@dataclass(frozen=True)
class Level:
    """A table within a nested record. ``groups`` maps each repeating group's array field name to its level."""

    table_no: int
    layout: Table
    table: CdcTableConfig
    groups: Mapping[str, "Level"]

    @classmethod
    def of(cls, layout: Table, tables: Sequence[CdcTableConfig]) -> "Level":
        table_no = [table.trigger_folder for table in tables].index(
            layout.folder("current")
        )
        groups = [
            cls.of(member, tables)
            for member in layout.members
            if isinstance(member, Table)
        ]
        columns = tables[table_no].stored_names
        names = deduplicate_column_names(
            [*columns, *(f"group_{i + 1}" for i in range(len(groups)))]
        )[len(columns) :]
        return cls(table_no, layout, tables[table_no], dict(zip(names, groups)))

    def lineages(
        self, ancestors: tuple[int, ...] = ()
    ) -> Iterator[tuple[int, tuple[int, ...]]]:
        """Yield ``(table_no, ancestors)`` for this table and each descendant, nearest ancestor first."""
        yield self.table_no, ancestors
        for group in self.groups.values():
            yield from group.lineages((self.table_no, *ancestors))

    def nested(self, row: str) -> str:
        """Build SQL for ``row`` as a typed struct, with one array per group from the record's sorted ``members``."""
        names = self.table.stored_names
        fields = [
            f"{quote(name)}, {self.table.value(f'{row}.cells', i)}"
            for i, name in enumerate(names)
        ]
        for name, group in self.groups.items():
            child = f"row_{group.table_no}"
            is_child = f"one.table_no = {group.table_no} AND slice(one.key, 1, size(one.key) - 1) = {row}.key"
            children = f"filter(members, one -> {is_child})"
            fields.append(
                f"{quote(name)}, transform({children}, {child} -> {group.nested(child)})"
            )
        return f"named_struct({', '.join(fields)})"

    def _text(self, record: str, column: str) -> str:
        return f"try_cast({record}.{identifier(self.table.stored_names[self.table.columns.index(column)])} AS string)"

    def _lists(self, record: str) -> Iterator[tuple["Level", str, str, str]]:
        """Yield each group with its array in ``record``, a lambda variable for an item, and that item's subIndex."""
        for name, group in self.groups.items():
            item = f"item_{group.table_no}"
            yield group, f"{record}.{identifier(name)}", item, group._text(
                item, group.layout.index_names[-1]
            )

    def occurrences(self, record: str) -> str:
        """Build SQL that counts the descendant rows of a nested ``record`` at all depths."""
        counts = (
            f"aggregate({items}, 0L, (total, {item}) -> total + 1 + {group.occurrences(item)})"
            for group, items, item, _ in self._lists(record)
        )
        return " + ".join(counts) or "0L"

    def entries(self, record: str, indexes: str = "''") -> str:
        """Build SQL that flattens ``record`` in layout order. Each entry is null or like ``UNITS[2][4]=1.250``."""
        group_arrays = self._lists(record)
        parts = ["array(string(NULL))"]
        for member in self.layout.members:
            if isinstance(member, Element):
                parts.append(
                    f"array(concat({quote(member.name)}, {indexes}, '=', {self._text(record, member.name)}))"
                )
            else:
                group, items, item, index = next(group_arrays)
                child_entries = group.entries(
                    item, f"concat({indexes}, '[', {index}, ']')"
                )
                parts.append(f"flatten(transform({items}, {item} -> {child_entries}))")
        return f"concat({', '.join(parts)})"

    def is_complete(
        self, record: str, outer_values: Mapping[str, str] | None = None
    ) -> str:
        """Build a predicate that every group in ``record`` has a valid count and exactly the subIndexes 1..count."""
        values = {
            **(outer_values or {}),
            **{
                elem.name: self._text(record, elem.name)
                for elem in self.layout.elements
            },
        }
        predicates = []
        for group, items, item, index in self._lists(record):
            max_occurs = group.layout.times
            count_field = group.layout.depending_on
            count = (
                values.get(count_field, "string(NULL)")
                if count_field
                else f"'{max_occurs}'"
            )
            is_valid_item = (
                f"{index} = string(place + 1) AND {group.is_complete(item, values)}"
            )
            predicates.append(
                f"""({is_digits(count)} AND try_cast({count} AS int) <=> size({items}) AND size({items}) <= {max_occurs}
                     AND NOT array_contains(transform({items}, ({item}, place) -> {is_valid_item}), false))"""
            )
        return " AND ".join(predicates) or "true"


def _ancestors_expr(roots: Sequence[Level]) -> str:
    lineages = dict(lineage for root in roots for lineage in root.lineages())
    ancestors_by_table = [
        lineages.get(table_no) for table_no in range(max(lineages, default=-1) + 1)
    ]
    return f"{collection_literal(ancestors_by_table, 'array<array<int>>')}[table_no]"


def find_orphan_keys(rows: DataFrame, roots: Sequence[Level]) -> DataFrame:
    """Return ``(table_no, key)`` for child rows with a missing ancestor, as a join input of known size."""
    return sql(
        f"""SELECT DISTINCT table_no, key
            FROM (SELECT table_no, key, posexplode({_ancestors_expr(roots)}) AS (up, ancestor) FROM rows) child
            ANTI JOIN rows parent
            ON parent.table_no = ancestor AND parent.key = slice(child.key, 1, size(child.key) - up - 1)""",
        rows=rows,
    ).transform(lookup_side)


def group_record_rows(rows: DataFrame, roots: Sequence[Level]) -> DataFrame:
    """Group orphan-free rows by root record into ``root_no``, ``key`` and ``members``, with the root row first.

    A single shuffle covers all record types and depths, and each group holds only one record's rows.
    """
    return sql(
        f"""SELECT coalesce(try_element_at(ancestors, -1), table_no) AS root_no,
                   slice(own_key, 1, size(own_key) - size(ancestors)) AS key,
                   sort_array(collect_list(struct(size(ancestors), try_cast(try_element_at(own_key, -1) AS bigint),
                                                  table_no, own_key AS key, cells))) AS members
            FROM (SELECT table_no, key AS own_key, cells, {_ancestors_expr(roots)} AS ancestors FROM rows) GROUP BY 1, 2""",
        rows=rows,
    )


def build_nested_records(grouped_rows: DataFrame, root: Level) -> DataFrame:
    """Return the ``key`` and typed, nested ``record`` for each grouped record of type ``root``."""
    record = let("top", "members[0]", root.nested("top"))
    return grouped_rows.where(f"root_no = {root.table_no}").selectExpr(
        "key", f"explode(array({record})) AS record"
    )


def summarise_records(nested: DataFrame, root: Level) -> DataFrame:
    """Summarise the contents and group completeness of each record from ``build_nested_records``."""
    return nested.selectExpr(
        f"{quote(root.layout.feed)} AS feed",
        f"{quote(root.layout.table_id)} AS table_id",
        "array_join(key, '|') AS row_key",
        f"{root.occurrences('record')} AS occurrences",
        f"array_compact({root.entries('record')}) AS entries",
        f"{root.is_complete('record')} AS complete",
    )
