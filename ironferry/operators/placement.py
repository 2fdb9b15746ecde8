"""Compute the byte offsets of a record type's elements in ``body``, as SQL expressions over its occurrence counts.

A count outside any repeating group is read once, into the column ``count_<k>``. Group occurrences are
identified by the 0-based ``index_<depth>``. Every offset after an invalid count is null.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

from ironferry.functions import ebcdic
from ironferry.functions.arrays import let
from ironferry.functions.text import matches
from ironferry.layouts import CATCH_ALL, Element, Table


@dataclass(frozen=True)
class Field:
    """An element ``distance`` bytes after the offset expression ``anchor``. ``most`` is a count field's maximum."""

    element: Element
    anchor: str
    distance: int
    most: int | None
    catch_all: bool

    @property
    def digits_type(self) -> str | None:
        """The element's numeric encoding, if any. A count declared as text is read as display digits."""
        if self.element.is_number:
            return self.element.data_type
        return None if self.most is None else "numeric"

    @property
    def raw(self) -> str:
        return (
            f"substr(body, {self.anchor} + {self.distance + 1}, {self.element.length})"
        )

    @property
    def stop(self) -> str:
        """SQL for the minimum body length needed to hold the element. The catch-all may be empty."""
        return f"{self.anchor} + {self.distance + (0 if self.catch_all else self.element.length)}"

    @property
    def value(self) -> str:
        """SQL for the typed value; null if it has an invalid digit or sign or extends past the end of the body."""
        element = self.element
        if element.is_number:
            unscaled = ebcdic.decode_integer(
                f"hex({self.raw})", element.data_type, element.is_wide_binary
            )
            value = f"try_cast({unscaled} AS {element.value_type})"
            if element.scale:
                value = ebcdic.apply_implied_scale(
                    unscaled, str(element.scale), element.value_type
                )
        else:
            value = (
                f"hex({self.raw})"
                if element.is_hex
                else ebcdic.decode_trimmed_text(self.raw)
            )
        return f"IF({self.stop} <= length(body), {value}, NULL)"

    @property
    def usable_count(self) -> str:
        """SQL for the element as an occurrence count; null unless it is between 0 and ``most``."""
        decoded = f"try_cast({ebcdic.decode_integer('nibbles', self.digits_type, self.element.is_wide_binary)} AS int)"
        validated = let(
            "nibbles", f"hex({self.raw})", f"get(sequence(0, {self.most}), {decoded})"
        )
        return f"IF({self.stop} <= length(body), {validated}, NULL)"


@dataclass
class Placement:
    """The byte layout of one occurrence of a table.

    ``repeats`` holds the occurrence counts of its enclosing groups and of the table itself, outermost first.
    """

    table: Table
    repeats: tuple[str, ...]
    stop: str
    fields: list[Field] = field(default_factory=list)
    groups: list["Placement"] = field(default_factory=list)

    @property
    def anchors(self) -> list[str]:
        return list(dict.fromkeys(fld.anchor for fld in self.fields))

    @property
    def counts(self) -> list[Field]:
        return [fld for fld in self.fields if fld.most is not None]

    @property
    def has_valid_numbers(self) -> str:
        """SQL predicate: all numbers in this occurrence and its groups have valid digits and signs and fit a type."""
        predicates = [
            matches(f"hex({fld.raw})", ebcdic.NIBBLE_PATTERNS[fld.element.data_type])
            for fld in self.fields
            if fld.element.data_type in ebcdic.NIBBLE_PATTERNS
        ]
        predicates += [
            f"{fld.value} IS NOT NULL"
            for fld in self.fields
            if fld.element.is_wide_binary
        ]
        for group in self.groups:
            indexes = f"slice(sequence(0, {group.repeats[-1]}), 1, {group.repeats[-1]})"
            predicates.append(
                f"forall({indexes}, index_{len(group.repeats)} -> {group.has_valid_numbers})"
            )
        return " AND ".join(predicates) or "true"

    def family(self) -> Iterator["Placement"]:
        """Yield this placement and its descendants, in the same order as ``Table.family``."""
        yield self
        for group in self.groups:
            yield from group.family()


def place(record_type: Table) -> Placement:
    """Compute the byte layout of a record type, starting at offset 0 of the body."""
    groups = sorted(
        (table for table in record_type.family() if table.depending_on),
        key=lambda table: -table.times,
    )
    return _compute_placement(
        record_type, "0", (), {}, {group.depending_on: group.times for group in groups}
    )


def _compute_placement(
    table: Table,
    start: str,
    repeats: tuple[str, ...],
    counts: Mapping[str, str],
    limits: Mapping[str, int],
) -> Placement:
    placement = Placement(table, repeats, start)
    anchor = start
    offset = 0
    for member in table.members:
        if isinstance(member, Table):
            if member.depending_on and member.depending_on not in counts:
                raise ValueError(
                    f"{member.file_stem} depends on {member.depending_on}, which does not precede it"
                )
            child_repeats = (
                *repeats,
                counts.get(member.depending_on, str(member.times)),
            )
            child_start = _offset_after_occurrences(
                member,
                placement.stop,
                f"index_{len(child_repeats)}",
                child_repeats,
                counts,
                limits,
            )
            placement.groups.append(
                _compute_placement(member, child_start, child_repeats, counts, limits)
            )
            placement.stop = anchor = _offset_after_occurrences(
                member, placement.stop, child_repeats[-1], child_repeats, counts, limits
            )
            offset = 0
            continue
        is_catch_all = (
            member.name == CATCH_ALL and member is table.members[-1] and not repeats
        )
        fld = Field(member, anchor, offset, limits.get(member.name), is_catch_all)
        placement.fields.append(fld)
        placement.stop, offset = fld.stop, offset + member.length
        if fld.most is not None:
            counts = {
                **counts,
                member.name: (
                    fld.usable_count if repeats else f"count_{len(placement.counts)}"
                ),
            }
            placement.stop = anchor = (
                f"IF({counts[member.name]} IS NULL, NULL, {fld.stop})"
            )
            offset = 0
    return placement


def _offset_after_occurrences(
    group: Table,
    start: str,
    n: str,
    repeats: tuple[str, ...],
    counts: Mapping[str, str],
    limits: Mapping[str, int],
) -> str:
    """Build SQL for the offset after ``n`` occurrences of ``group``.

    Iteration is needed only if the occurrences contain count fields and so vary in length.
    """
    if any(
        element.name in limits for table in group.family() for element in table.elements
    ):
        offset_var = f"at_{len(repeats)}"
        next_offset = _compute_placement(
            group, offset_var, repeats, counts, limits
        ).stop
        return f"aggregate(array_repeat(0, {n}), {start}, ({offset_var}, passed) -> {next_offset})"
    return f"{start} + {n} * ({_compute_placement(group, '0', repeats, counts, limits).stop})"
