"""Decoders for EBCDIC (code page 500) text and for zoned decimal, packed decimal and binary numbers."""

from ironferry.functions.text import matches
from ironferry.sql import quote

# All 256 byte values decoded as Latin-1 and as code page 500. Byte 0 is identical in both and is excluded
# from the mapping, because Spark's translate() treats U+0000 as "delete this character".
LATIN_1 = bytes(range(256)).decode("latin-1")
CODE_PAGE_500 = bytes(range(256)).decode("cp500")

ZONED_TYPES = ("numeric", "stnumeric", "slnumeric")
PACKED_TYPES = ("scomp3", "ucomp3")
BINARY_TYPES = ("sbinary", "ubinary")
NUMBER_TYPES = ZONED_TYPES + PACKED_TYPES + BINARY_TYPES

# Valid digit and sign nibbles of zoned and packed decimals, in hex. Any byte sequence is a valid binary number.
NIBBLE_PATTERNS = {
    "numeric": "(?:F[0-9])++",
    "stnumeric": "(?:F[0-9])*[CDF][0-9]",
    "slnumeric": "[CDF][0-9](?:F[0-9])*+",
    "scomp3": "[0-9]++[BCDF]",
    "ucomp3": "[0-9]++[BCDF]",
}


def decode_latin_1(raw: str) -> str:
    """Decode bytes into an array of characters whose code points equal the byte values."""
    return f"split(decode({raw}, 'ISO-8859-1'), '')"


def _translate_cp500(latin1_text: str) -> str:
    return f"translate({latin1_text}, {quote(LATIN_1[1:])}, {quote(CODE_PAGE_500[1:])})"


def text(raw: str) -> str:
    """Decode bytes as code page 500, preserving control characters."""
    return _translate_cp500(f"decode({raw}, 'ISO-8859-1')")


def decode_trimmed_text(raw: str) -> str:
    """Decode like ``text``, but trim trailing spaces (0x40, or ``@`` in Latin-1) before translating."""
    return _translate_cp500(f"trim(TRAILING '@' FROM decode({raw}, 'ISO-8859-1'))")


def decode_integer(nibbles: str, data_type: str, is_wide: bool = False) -> str:
    """Decode a hex-encoded field to a base-10 integer string, or null if a digit or sign is invalid.

    Set ``is_wide`` if a binary field may exceed 64 bits. This uses decimal arithmetic and gives null beyond 38 digits.
    """
    if is_wide and data_type in BINARY_TYPES:
        initial = f"IF({nibbles} >= '8', -1, 0)" if data_type == "sbinary" else "0"
        step = "try_add(try_multiply(number, 16), int(conv(nibble, 16, 10)))"
        return f"string(aggregate(split({nibbles}, ''), CAST({initial} AS decimal(38)), (number, nibble) -> {step}))"
    if data_type in ZONED_TYPES:
        signed = f"concat(IF(contains({nibbles}, 'D'), '-', ''), replace(replace(replace({nibbles}, 'F'), 'C'), 'D'))"
        return f"IF({matches(nibbles, NIBBLE_PATTERNS[data_type])}, {signed}, NULL)"
    if data_type in PACKED_TYPES:
        sign = f"IF(substr({nibbles}, -1) IN ('B', 'D'), '-', '')"
        signed = f"concat({sign}, substr({nibbles}, 1, octet_length({nibbles}) - 1))"
        return f"IF({matches(nibbles, NIBBLE_PATTERNS[data_type])}, {signed}, NULL)"
    if data_type == "sbinary":
        return f"conv(lpad({nibbles}, 16, IF({nibbles} >= '8', 'F', '0')), 16, -10)"
    if data_type == "ubinary":
        return f"conv({nibbles}, 16, 10)"
    raise ValueError(f"{data_type} is not a number type")


def decode_integer_by_type(
    nibbles: str, type_column: str, is_wide: bool = False
) -> str:
    """Apply ``decode_integer`` with the per-row data type in ``type_column``. Non-numeric types give null."""
    branches = " ".join(
        f"WHEN {quote(name)} THEN {decode_integer(nibbles, name, is_wide)}"
        for name in NUMBER_TYPES
    )
    return f"CASE {type_column} {branches} END"


def apply_implied_scale(digits: str, scale: str, target_type: str) -> str:
    """Cast signed digits with ``scale`` implied decimal places to an exact decimal of ``target_type``."""
    return f"try_cast(concat({digits}, 'E-', {scale}) AS {target_type})"
