"""Map record layout data types to the SQL types of data lake tables."""

from ironferry.functions.ebcdic import BINARY_TYPES, PACKED_TYPES, ZONED_TYPES
from ironferry.sql import quote_all

MAX_PRECISION = 38

TEXT_TYPES = ("text", "null", "specialtext")
OTHER_KNOWN_TYPES = ("hex", "quotedtext")

# Byte lengths at or above which a number may overflow 64 bits.
WIDE_ZONED_THRESHOLD = 18
WIDE_PACKED_THRESHOLD = 9


def sql_type(data_type: str, length: str, scale: str, width: str = "NULL") -> str:
    """Return a column's SQL type name. A ``width`` override forces varchar regardless of the data type."""

    def build_numeric_type(precision: str) -> str:
        decimal_type = f"concat('decimal(', least({precision}, {MAX_PRECISION}), ',', {scale}, ')')"
        return f"IF(coalesce({scale}, 0) = 0, 'bigint', {decimal_type})"

    binary_precision = f"least(int(8L * {length} * log10(2)) + 1, {MAX_PRECISION})"
    return f"""CASE
        WHEN {width} IS NOT NULL THEN concat('varchar(', {width}, ')')
        WHEN {data_type} IN ({quote_all(TEXT_TYPES)}) THEN concat('varchar(', {length}, ')')
        WHEN {data_type} IN ({quote_all(ZONED_TYPES)}) THEN {build_numeric_type(length)}
        WHEN {data_type} IN ({quote_all(PACKED_TYPES)}) THEN {build_numeric_type(f"2L * {length}")}
        WHEN {data_type} IN ({quote_all(BINARY_TYPES)})
            THEN IF({length} < 8, 'bigint', concat('decimal(', {binary_precision}, ')'))
        WHEN {data_type} = 'hex' THEN concat('varchar(', 2L * {length}, ')')
        WHEN {data_type} = 'quotedtext' THEN concat('varchar(', {length} + 2L, ')')
        ELSE 'string' END"""


def cast_target(type_name: str) -> str:
    """Return the type to cast strings to for a column of this SQL type, or null if no cast is needed."""
    return f"CASE WHEN {type_name} = 'bigint' THEN 'long' WHEN startswith({type_name}, 'decimal') THEN {type_name} END"


def type_warning(data_type: str, length: str, width: str = "NULL") -> str:
    """Return ``wide`` for numbers that may overflow, ``unknown_type`` for unmapped non-date types, or null."""
    known_types = (
        TEXT_TYPES + ZONED_TYPES + PACKED_TYPES + BINARY_TYPES + OTHER_KNOWN_TYPES
    )
    return f"""CASE
        WHEN {width} IS NOT NULL THEN NULL
        WHEN {data_type} IN ({quote_all(ZONED_TYPES)}) AND {length} >= {WIDE_ZONED_THRESHOLD} THEN 'wide'
        WHEN {data_type} IN ({quote_all(PACKED_TYPES)}) AND {length} >= {WIDE_PACKED_THRESHOLD} THEN 'wide'
        WHEN {data_type} IN ({quote_all(known_types)}) THEN NULL
        WHEN startswith({data_type}, 'date') OR startswith({data_type}, 'Comp3_') THEN NULL
        ELSE 'unknown_type' END"""
