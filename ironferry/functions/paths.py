"""Expressions for manipulating slash-separated paths."""

from ironferry.functions.text import replace_first
from ironferry.sql import quote, quote_all


def file_name(path: str) -> str:
    """Return the last path segment."""
    return f"substring_index({path}, '/', -1)"


def parent_folder(path: str) -> str:
    """Return everything before the last slash, or an empty string if there is no slash."""
    return f"left({path}, length({path}) - length({file_name(path)}) - 1)"


def path_segment(path: str, position: int) -> str:
    """Return the segment at the 1-based ``position``, or null if it is out of range."""
    return f"get(split({path}, '/'), {position - 1})"


def strip_extension(name: str) -> str:
    """Remove the last four characters of ``name``, assumed to be an extension such as ``.txt``."""
    return f"left({name}, length({name}) - 4)"


def name_matches(path: str, *patterns: str) -> str:
    """Check whether the file name matches any of the patterns. ``*`` is the only wildcard."""
    like_patterns = (
        pattern.replace("%", r"\%").replace("_", r"\_").replace("*", "%")
        for pattern in patterns
    )
    return f"({file_name(path)} LIKE ANY ({quote_all(like_patterns)}))"


def replace_in_file_name(path: str, old: str, new: str) -> str:
    """Replace the first ``old`` in the file name with ``new``, leaving the rest of ``path`` unchanged."""
    name = file_name(path)
    return f"concat(left({path}, length({path}) - length({name})), {replace_first(name, quote(old), quote(new))})"
