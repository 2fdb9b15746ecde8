"""Expressions for parsing, serializing and formatting JSON."""

import json

from ironferry.functions.arrays import let, scan
from ironferry.sql import collection_literal, quote

STRICT_OPTIONS = """map('columnNameOfCorruptRecord', 'corrupt',
                        'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"""

# Matches a string, an empty object or array, a structural character, or a number or keyword.
JSON_TOKEN_PATTERN = (
    r'"(?:[^"\\]++|\\.)*+"|\{\s*+\}|\[\s*+\]|[{}\[\],:]|[^\s"{}\[\],:]++'
)
# Within a string, matches an escape sequence, a run of printable ASCII, or any other character.
STRING_SEGMENT_PATTERN = r"(?s)\\u.{4}|\\.|[ -\[\]-~]++|."


def _if_valid_json(json_str: str, data_type: str, result: str) -> str:
    """Evaluate ``result`` if ``json_str`` is exactly one JSON value of ``data_type``; otherwise return null.

    ``result`` is an expression over the parsed ``envelope``. On its own, ``from_json`` returns partial results for
    malformed input and ignores trailing text. Wrapping the input in an envelope makes both cases fail to parse.
    """
    envelope = (
        f"""concat('{{"values":[', {json_str}, '],"size":', length({json_str}), '}}')"""
    )
    parsed = f"from_json({envelope}, 'values array<{data_type}>, size int, corrupt string', {STRICT_OPTIONS})"
    is_valid = f"envelope.corrupt IS NULL AND size(envelope.values) = 1 AND envelope.size = length({json_str})"
    return let("envelope", parsed, f"IF({is_valid}, {result}, NULL)")


def parse_json_strict(json_str: str, data_type: str) -> str:
    """Parse ``json_str`` as ``data_type``, returning null unless it is exactly one JSON value of that type."""
    return _if_valid_json(json_str, data_type, "envelope.values[0]")


def is_json(json_str: str) -> str:
    """Check whether ``json_str`` is exactly one valid JSON value."""
    return f"({_if_valid_json(json_str, 'string', 'true')} IS TRUE)"


def as_json(value: str) -> str:
    """Serialize a value of any type to JSON, including null fields."""
    wrapped = f"to_json(array({value}), map('ignoreNullFields', 'false'))"
    return let("wrapped", wrapped, "substring(wrapped, 2, length(wrapped) - 2)")


def json_object(**members: str) -> str:
    """Build a JSON object from already serialized JSON expressions, omitting those that are SQL NULL."""
    pairs = ", ".join(
        f"""concat('"{name}":', {value})""" for name, value in members.items()
    )
    return f"concat('{{', concat_ws(',', {pairs}), '}}')"


def manifest_json(wildcard: str, prefix: str) -> str:
    """Build a JSON manifest with one wildcard URI and one URI prefix."""
    return f"""to_json(named_struct(
        'fileLocations', array(map('WildcardURIs', array({wildcard})), map('URIPrefixes', array({prefix}))),
        'settings', map('stopOnFail', 'true')), map('pretty', 'true'))"""


def _escape_non_ascii(token: str) -> str:
    """Canonicalize a JSON string token, escaping everything except printable ASCII."""
    escape_table = collection_literal(
        [json.dumps(chr(code))[1:-1] for code in range(128)], "array<string>"
    )
    escaped = rf"""CASE
        WHEN startswith(piece, r'\u') THEN coalesce(get({escape_table}, int(conv(substr(piece, 3), 16, 10))), lower(piece))
        WHEN piece = r'\/' THEN '/'
        WHEN ascii(piece) > 126 THEN regexp_replace(lower(hex(encode(piece, 'UTF-16BE'))), '....', r'\\u$0')
        ELSE piece END"""
    segments = f"transform(regexp_extract_all({token}, {quote(STRING_SEGMENT_PATTERN)}, 0), piece -> {escaped})"
    return rf"IF(rlike({token}, r'[^ -\[\]-~]'), array_join({segments}, ''), {token})"


def pretty_print_json(json_str: str) -> str:
    """Format valid JSON with one member per line. Works on tokens, so keys and number formatting are preserved."""
    line_break = r"concat('\n', repeat('  ', depths[place + 1]))"
    formatted_token = f"""CASE
        WHEN startswith(token, '"') THEN {_escape_non_ascii("token")}
        WHEN token = ':' THEN ': '
        WHEN token IN ('{{', '[', ',') THEN concat(token, {line_break})
        WHEN token IN ('}}', ']') THEN concat({line_break}, token)
        WHEN left(token, 1) IN ('{{', '[') THEN concat(left(token, 1), right(token, 1))
        ELSE token END"""
    depth_deltas = "transform(tokens, token -> int(token IN ('{', '[')) - int(token IN ('}', ']')))"
    joined = f"array_join(transform(tokens, (token, place) -> {formatted_token}), '')"
    tokens = f"regexp_extract_all({json_str}, {quote(JSON_TOKEN_PATTERN)}, 0)"
    return let(
        "tokens", tokens, let("depths", scan(depth_deltas, "0", "state + item"), joined)
    )
