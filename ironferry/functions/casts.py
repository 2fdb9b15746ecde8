"""Strict casts from strings. Invalid values become null instead of failing the job."""

from ironferry.functions.text import matches
from ironferry.sql import quote

INTEGER_PATTERN = " *+[+-]?[0-9]++ *+"
DECIMAL_PATTERN = r" *+[+-]?[0-9]++(?:\.[0-9]++)? *+"
YYYYMMDD_OR_ANY_PATTERN = r"(?s)\A(?:(?!0000)([0-9]{4})([0-9]{2})([0-9]{2})\z|.*)"


def parse_yyyymmdd(text: str) -> str:
    """Parse a yyyymmdd string, returning null unless it is a valid calendar date."""
    return f"try_cast(regexp_replace({text}, {quote(YYYYMMDD_OR_ANY_PATTERN)}, '$1-$2-$3') AS date)"


def parse_month_day_year(text: str) -> str:
    """Parse a month/day/year string with optional leading zeros, returning null for invalid dates."""
    return f"try_to_date({text}, 'M/d/yyyy')"


def number(text: str, target_type: str) -> str:
    """Cast ``text`` to ``long`` or a decimal type, rounding half away from zero."""
    pattern = DECIMAL_PATTERN if target_type.startswith("decimal") else INTEGER_PATTERN
    return (
        f"IF({matches(text, pattern)}, try_cast(trim({text}) AS {target_type}), NULL)"
    )


def fits_decimal(text: str, precision: str, scale: str) -> str:
    """Check whether ``text`` can be cast to a decimal with per-row precision and scale.

    The digits are compared lexicographically with the smallest value that overflows after rounding,
    such as 999.995 for decimal(5,2), so the check is exact for numbers of any length.
    """
    integer_part = rf"regexp_extract({text}, r'0*+([0-9]*+)(?:\.[0-9]++)? *+\z')"
    fractional_part = rf"regexp_extract({text}, r'\.([0-9]++)')"
    max_int_digits = f"({precision} - {scale})"
    return f"""({matches(text, DECIMAL_PATTERN)} AND length({integer_part}) <= {max_int_digits}
                AND lpad({integer_part}, {max_int_digits}, '0') || {fractional_part} < repeat('9', {precision}) || '5')"""
