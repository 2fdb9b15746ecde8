"""String expressions for lines, words and delimited fields."""

from collections.abc import Iterable

from ironferry.sql import quote

WHITESPACE = " \t\r\n\x0b\x0c"

# Tab, line feed and carriage return, and the Unicode control pictures that replace them inside a field.
TSV_DELIMITERS = "\t\n\r"
CONTROL_PICTURES = "␉␊␍"


def lines(text: str) -> str:
    """Split ``text`` into lines on LF or CRLF."""
    return rf"split({text}, '\r?\n')"


def strip(text: str) -> str:
    """Trim leading and trailing whitespace from ``text``."""
    return f"btrim(trim({text}), {quote(WHITESPACE)})"


def words(text: str) -> str:
    """Split ``text`` into words on whitespace."""
    return rf"regexp_extract_all({text}, r'\S+', 0)"


def word_at_offset(word_list: str, keyword: str, offset: int = 1) -> str:
    """Return the word ``offset`` positions after the first ``keyword`` (before it if negative), or null."""
    return f"get({word_list}, int(nullif(array_position({word_list}, {quote(keyword)}), 0)) + {offset - 1})"


def matches(text: str, pattern: str) -> str:
    """Check whether ``text`` fully matches the regular expression."""
    anchored_pattern = rf"\A(?:{pattern})\z"
    return f"rlike({text}, {quote(anchored_pattern)})"


def is_digits(text: str) -> str:
    """Check whether ``text`` consists of one or more ASCII digits. Null gives false."""
    return f"({matches(text, '[0-9]+')} IS TRUE)"


def replace_first(text: str, old: str, new: str) -> str:
    """Replace the first occurrence of ``old`` in ``text`` with ``new``. All arguments are SQL expressions."""
    return f"IF(contains({text}, {old}), overlay({text}, {new}, instr({text}, {old}), length({old})), {text})"


def cells(line: str) -> str:
    """Split an unquoted TSV line into fields, keeping empty ones."""
    return rf"split({line}, '\t')"


def cell_text(text: str) -> str:
    """Sanitize ``text`` for an unquoted TSV field without changing its length."""
    for delimiter, replacement in zip(TSV_DELIMITERS, CONTROL_PICTURES):
        text = f"replace({text}, {quote(delimiter)}, {quote(replacement)})"
    return text


def to_tsv_line(values: Iterable[str]) -> str:
    """Join ``values`` into a TSV line, writing nulls as empty fields."""
    fields = ", ".join(f"coalesce(string({value}), '')" for value in values)
    return rf"concat_ws('\t', {fields})"


def pipe_line(line: str) -> str:
    """Convert a TSV line to pipe-delimited format, quoting only fields that contain a pipe or double quote."""
    quoted = (
        rf"""IF(rlike(cell, '[|"]'), '"' || replace(cell, '"', '""') || '"', cell)"""
    )
    return rf"""IF(contains({line}, '|') OR contains({line}, '"'),
                   array_join(transform({cells(line)}, cell -> {quoted}), '|'),
                   replace({line}, '\t', '|'))"""
