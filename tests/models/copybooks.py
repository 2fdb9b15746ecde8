import re
from collections import Counter
from functools import cached_property

from tests.models.common import group_by, split_lines, model, basename

SYNONYMS = {
    "PICTURE": "PIC",
    **{f"COMPUTATIONAL{suffix}": f"COMP{suffix}" for suffix in ("", "-1", "-2", "-3")},
}


def statements(body):
    pending, statement_no = [], 0
    for line_no, line in enumerate(split_lines(body), 1):
        code = line[6:72].strip()
        if code and not code.startswith("*"):
            pending.append((line_no, code))
            if code.endswith("."):
                statement_no += 1
                yield statement_no, pending[0][0], line_no, " ".join(
                    code for _, code in pending
                )[:-1]
                pending = []


def tokenize_statements(body):
    for statement_no, _, _, text in statements(body):
        all_tokens = [SYNONYMS.get(token, token) for token in text.split()]
        tokens = all_tokens[: [*all_tokens, "VALUE"].index("VALUE")]
        yield statement_no, all_tokens, tokens, (
            int(tokens[0]) if tokens and re.fullmatch("[0-9]+", tokens[0]) else None
        )


def violations(body):
    prev_level, prev_has_pic = None, False
    for statement_no, all_tokens, tokens, level in tokenize_statements(body):
        if level is None:
            yield statement_no, 0
            continue
        has_pic, has_occurs, has_redefines = (
            keyword in tokens for keyword in ("PIC", "OCCURS", "REDEFINES")
        )
        violated = {1: all_tokens.count("PIC") > 1, 2: level == 88 and has_pic}
        if level != 88:
            violated |= {
                3: has_pic and prev_has_pic and level > prev_level,
                4: len(tokens) > 2 and re.fullmatch("[0-9]+", tokens[2]),
                5: has_occurs and ("TIMES" not in tokens or "DEPENDINGON" in tokens),
                6: "DEPENDING" in tokens and not (has_occurs and "ON" in tokens),
                7: level == 2 and not "".join(tokens[1:2]).startswith("TRLR"),
                8: not has_pic
                and len(tokens) > 2
                and not has_occurs
                and not has_redefines,
                9: not has_pic
                and has_occurs
                and not has_redefines
                and tokens.index("OCCURS") > 2,
                10: not has_pic
                and has_occurs
                and has_redefines
                and tokens.index("OCCURS") > 4,
                11: not has_pic
                and has_redefines
                and not has_occurs
                and len(tokens) > 4,
                12: prev_level == 1 and level != 2,
            }
            prev_level, prev_has_pic = level, has_pic
        yield from ((statement_no, rule) for rule in violated if violated[rule])


def side_size(side):
    repeat_match = re.search(r"\(([0-9]+)\)", side)
    return int(repeat_match[1]) if repeat_match else sum(map(side.count, "XA9"))


class Item:
    """A copybook data item whose lengths and offset are computed recursively."""

    def __init__(self, number, tokens, level, preceding_items):
        after = dict(reversed(list(zip(tokens, tokens[1:]))))
        before = dict(reversed(list(zip(tokens[1:], tokens))))
        picture = after.get("PIC", "")
        self.number = number
        self.words = tokens
        self.level = level
        self.name = tokens[1].replace("-", "_")
        kind_checks = {
            "B1": "COMP-1" in tokens,
            "B2": "COMP-2" in tokens,
            "G": not picture,
            "X": "X" in picture,
        }
        kind_checks |= {
            "A": "A" in picture,
            "B": "COMP" in tokens,
            "P": "COMP-3" in tokens,
            "N": True,
        }
        self.kind = next(filter(kind_checks.get, kind_checks))
        integer_digits, self.scale = map(side_size, [*picture.split("V"), ""][:2])
        digits = integer_digits + self.scale
        lengths = {
            "G": None,
            "B1": 4,
            "B2": 8,
            "P": digits // 2 + 1,
            "B": 2 if digits < 5 else 4 if digits < 10 else 8,
        }
        self.storage = lengths.get(self.kind, digits)
        self.sign = (
            ("leading" if "LEADING" in tokens else "trailing")
            if picture.startswith("S")
            else None
        )
        self.occurs = (
            int(before["TIMES"]) if before.get("TIMES", "").isdigit() else None
        )
        depending_match = re.search(r" DEPENDING ON (\S+)", " ".join(tokens))
        self.depending_on = depending_match and depending_match[1].replace("-", "_")
        self.redefines = (
            after["REDEFINES"].replace("-", "_") if "REDEFINES" in after else None
        )
        self.parent = next(
            (other for other in reversed(preceding_items) if other.level < level), None
        )
        self.ancestors = [*self.parent.ancestors, self.parent] if self.parent else []
        self.record = next(
            (ancestor for ancestor in self.ancestors if ancestor.level == 2), None
        )
        self.hidden = any(item.redefines for item in (*self.ancestors, self))
        self.target = (
            next(filter(self.overlays, reversed(preceding_items)), None)
            if self.redefines
            else None
        )
        self.children, self.elder = [], (
            self.parent.children[-1] if self.parent and self.parent.children else None
        )
        if self.parent and not self.redefines:
            self.parent.children.append(self)

    def overlays(self, other):
        if self.kind == "G":
            return other.level == self.level and other.name.startswith(self.redefines)
        return other.name == self.redefines

    def repeated(self, length):
        return None if length is None else length * max(self.occurs or 1, 1)

    def length(self, target_attr, child_attr):
        if self.kind == "G" and self.redefines:
            return self.target and getattr(self.target, target_attr)
        return self.declared(child_attr)

    def declared(self, child_attr):
        return (
            sum(getattr(child, child_attr) for child in self.children)
            if self.kind == "G"
            else self.storage
        )

    @cached_property
    def unit(self):
        return self.length("unit", "total")

    @cached_property
    def base(self):
        return self.length("base", "base")

    @cached_property
    def total(self):
        return self.repeated(self.unit)

    @cached_property
    def start(self):
        if self.redefines:
            return self.target and self.target.start
        if self.elder:
            return (
                None
                if self.elder.start is None
                else self.elder.start + self.elder.total
            )
        return self.parent.start if self.parent else 0


def items(body):
    parsed_items = []
    for statement_no, _, tokens, level in tokenize_statements(body):
        if level not in (None, 88) and len(tokens) > 1:
            parsed_items.append(Item(statement_no, tokens, level, parsed_items))
    return parsed_items


def parse_valid_copybooks(tables):
    return {
        row.file_path: items(row.body)
        for row in tables.copybooks
        if not any(violations(row.body))
    }


def find_duplicates(layout):
    def get_scope(item):
        repeating = [
            ancestor for ancestor in item.ancestors if ancestor.occurs is not None
        ]
        return (repeating[-1] if repeating else [*item.ancestors, item][0]).number

    groups = group_by(
        (item for item in layout if not item.hidden),
        lambda item: (get_scope(item), item.name),
    )
    return [
        (*key, len(group), group[0].number, group[-1].number)
        for key, group in groups.items()
        if len(group) > 1
    ]


@model
def copybook_statements(tables):
    return [
        (row.file_path, *statement)
        for row in tables.copybooks
        for statement in statements(row.body)
    ]


@model
def layout_violations(tables):
    return [
        (row.file_path, *violation)
        for row in tables.copybooks
        for violation in violations(row.body)
    ]


@model
def copybook_items(tables):
    for row in tables.copybooks:
        for item in items(row.body):
            clauses = item.occurs, item.depending_on, item.redefines
            yield row.file_path, item.number, item.level, item.name, item.kind, item.sign, item.storage, item.scale, *clauses


@model
def item_positions(tables):
    for path, layout in parse_valid_copybooks(tables).items():
        for item in layout:
            parent_no = item.parent and item.parent.number
            yield path, item.number, item.name, parent_no, item.hidden, item.start, item.unit, item.total, item.base


@model
def redefine_targets(tables):
    for path, layout in parse_valid_copybooks(tables).items():
        for item in (candidate for candidate in layout if candidate.redefines):
            length = item.repeated(item.declared("total"))
            target_length = item.target and item.target.total
            overflows = None if target_length is None else length > target_length
            yield path, item.number, item.name, item.target and item.target.number, target_length, length, overflows


@model
def duplicate_item_names(tables):
    return [
        (path, *row)
        for path, layout in parse_valid_copybooks(tables).items()
        for row in find_duplicates(layout)
    ]


@model
def copybook_drift(tables):
    def index_fields(layout):
        item_offsets = [(item, item.start) for item in layout]
        visible_fields = (
            item
            for item, _ in reversed(item_offsets)
            if item.kind != "G" and not item.hidden
        )
        return {
            (item.record.name if item.record else "", item.name): item
            for item in visible_fields
        }

    def get_signature(item):
        return item.kind, item.storage, item.scale, item.sign, item.occurs

    layouts = parse_valid_copybooks(tables)
    for path in layouts:
        if path.startswith("new/") and layouts[path] and layouts.get("old/" + path[4:]):
            old_fields = index_fields(layouts["old/" + path[4:]])
            new_fields = index_fields(layouts[path])
            for key in old_fields.keys() | new_fields.keys():
                old = old_fields.get(key)
                new = new_fields.get(key)
                if not old or not new:
                    change = "added" if new else "removed"
                else:
                    change = (
                        "retyped"
                        if get_signature(old) != get_signature(new)
                        else "moved" if old.start != new.start else None
                    )
                if change:
                    lengths = old and old.storage, new and new.storage
                    yield path, *key, change, old and old.start, new and new.start, *lengths


@model
def trailer_list(tables):
    for row in tables.copybooks:
        for line_no, line in enumerate(
            split_lines(row.body) if row.file_path.endswith((".txt", ".TXT")) else (), 1
        ):
            level, name, *_ = *line[6:72].split(), "", ""
            if (
                " PIC " not in line[6:72].strip()
                and level in ("01", "02")
                and name.startswith("TRLR")
            ):
                trailer = name[4:].split("-")[0] if "-" in name else None
                yield row.file_path, line_no, basename(row.file_path)[:-4], trailer


@model
def missing_files(tables):
    name_counts = {
        side: Counter(
            basename(row.file_path)
            for row in tables.copybooks
            if row.file_path.startswith(f"{side}/")
        )
        for side in ("old", "new")
    }
    for side, other_side in (("old", "new"), ("new", "old")):
        for name in name_counts[side].keys() - name_counts[other_side].keys():
            yield name, side, name_counts[side][name], name_counts[side].total(), len(
                name_counts[side]
            )


@model
def uppercase_copybooks(tables):
    for row in tables.copybooks:
        upper_body = row.body and row.body.upper()
        yield row.file_path, upper_body, upper_body != row.body
