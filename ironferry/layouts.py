"""Record layouts of production feeds, parsed from their parameter documents."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Any

from ironferry.functions.ebcdic import BINARY_TYPES, NUMBER_TYPES, PACKED_TYPES
from ironferry.functions.sqltypes import MAX_PRECISION

CATCH_ALL = "UnKnown"
BIGINT_DIGITS = 18
BIGINT_BYTES = 8


@dataclass(frozen=True)
class Element:
    """A record field. ``sources`` are the fields it is derived from, which precede it in the table schema."""

    name: str
    data_type: str
    length: int
    scale: int = 0
    sources: tuple[Element, ...] = ()

    @classmethod
    def parse(cls, element: Mapping[str, Any]) -> Element:
        sources = tuple(map(cls.parse, element.get("SourceFields") or ()))
        scale = int(element.get("Scale") or 0)
        return cls(
            element["Element"],
            element["DataType"],
            int(element["ByteLength"]),
            scale,
            sources,
        )

    @property
    def is_number(self) -> bool:
        return self.data_type in NUMBER_TYPES

    @property
    def is_wide_binary(self) -> bool:
        return self.data_type in BINARY_TYPES and self.length > BIGINT_BYTES

    @property
    def is_hex(self) -> bool:
        """Whether the field is rendered as hex, which also makes the digits of packed dates readable."""
        return self.data_type == "hex" or "Comp3_" in self.data_type

    @property
    def value_type(self) -> str:
        """The Spark type that can represent every value of this element losslessly."""
        if not self.is_number:
            return "string"
        if self.data_type in BINARY_TYPES:
            precision = len(str(256**self.length))
        else:
            precision = (
                2 * self.length if self.data_type in PACKED_TYPES else self.length
            )
        if self.scale == 0 and precision <= BIGINT_DIGITS:
            return "bigint"
        return f"decimal({min(max(precision, self.scale), MAX_PRECISION)},{self.scale})"


@dataclass(frozen=True)
class Table:
    """The table for a record type, or the child table for one of its repeating groups."""

    feed: str
    company: str
    record_type: str
    previous_folder: str
    preface: tuple[Element, ...]
    suffix: str = ""
    members: tuple[Element | Table, ...] = ()
    times: int = 1
    depending_on: str | None = None

    @property
    def table_id(self) -> str:
        return self.record_type.strip(" ") + self.suffix.replace("-", "_")

    @property
    def file_stem(self) -> str:
        return f"{self.company}_{self.feed}_{self.table_id}"

    @property
    def elements(self) -> list[Element]:
        return [member for member in self.members if isinstance(member, Element)]

    @property
    def index_names(self) -> list[str]:
        return [f"subIndex_{level}" for level in range(1, self.suffix.count("-") + 1)]

    @property
    def columns(self) -> list[Element]:
        """The data lake columns in schema order: preface, occurrence indexes, then the table's own elements."""
        indexes = [Element(name, "ubinary", 4) for name in self.index_names]
        return [
            column
            for field in (*self.preface, *indexes, *self.elements)
            for column in (*field.sources, field)
        ]

    @property
    def column_names(self) -> list[str]:
        return [column.name for column in self.columns]

    def folder(self, variant: str) -> str:
        return (
            f"/{variant}/".join(self.previous_folder.rsplit("/previous/", 1))
            + self.suffix
        )

    def family(self) -> Iterator[Table]:
        """Yield this table and all its descendants in pre-order."""
        yield self
        for member in self.members:
            if isinstance(member, Table):
                yield from member.family()

    def with_members(self, items: Sequence[Any]) -> Table:
        """Return a copy with members parsed from an ``Elements`` list, where nested lists are repeating groups."""
        members: list[Element | Table] = []
        group_count = 0
        for item in items:
            if isinstance(item, list):
                group_count += 1
                *group_items, occurs_spec = item
                group = replace(
                    self,
                    suffix=f"{self.suffix}-{group_count}",
                    times=int(occurs_spec["times"]),
                    depending_on=occurs_spec.get("dependingOn"),
                )
                members.append(group.with_members(group_items))
            else:
                members.append(Element.parse(item))
        return replace(self, members=tuple(members))


@dataclass(frozen=True)
class Feed:
    """A production feed. ``kind`` is ``binary``, ``fixed`` (fixed-width text) or ``delimited``."""

    name: str
    kind: str
    master_type: str | None
    params: Mapping[str, Any]

    @cached_property
    def record_types(self) -> list[Table]:
        return [
            Table(
                self.name,
                self.params["Company"],
                name,
                layout["PreviousFolder"],
                self._preface(name),
            ).with_members(layout["Elements"])
            for name, layout in self.params.get("RecordTypes", {}).items()
        ]

    @property
    def tables(self) -> list[Table]:
        return [
            table for record_type in self.record_types for table in record_type.family()
        ]

    def _preface(self, record_type: str) -> tuple[Element, ...]:
        """Return the lineage columns, skipping the first preface element (the remaining record length)."""
        if record_type in (self.params.get("SpecialTrailerIds") or ()):
            elements = self.params["SpecialTrailerPreface"][record_type]
        else:
            elements = self.params.get("RecordPreface", ())
        return tuple(map(Element.parse, elements[1:]))


def collect_tables(feeds: Sequence[Feed]) -> list[Table]:
    """Return all tables in ``feeds``, including child tables."""
    return [table for feed in feeds for table in feed.tables]
