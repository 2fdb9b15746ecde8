"""Naming conventions for data lake tables, folders and files.

A table's folder has the form ``zone/base/folder/variant/folder-type``. Its ``base/folder`` is the
*scope* used to look up settings.
"""

from ironferry.functions.paths import file_name, path_segment
from ironferry.settings import Settings
from ironferry.sql import collection_literal

# Table name prefix for each table variant.
VARIANT_PREFIXES = {
    "current": "curr",
    "previous": "prev",
    "delta": "delta",
    "eod": "eod",
    "history": "hist",
    "history/eod": "eod",
    "history/eod-parquet": "peod",
    "history/eom": "eom",
    "history/eom-parquet": "peom",
}


def scope(folder: str) -> str:
    """Extract the ``base/folder`` part of a table's folder."""
    return f"concat({path_segment(folder, 2)}, '/', {path_segment(folder, 3)})"


def variant_folder(previous_folder: str, variant: str) -> str:
    """Derive the folder for ``variant`` from the table's ``previous`` folder."""
    return f"regexp_replace({previous_folder}, '^(.*)/previous/', concat('$1/', {variant}, '/'))"


def variant_prefix(variant: str) -> str:
    """Look up the table name prefix for ``variant``."""
    return f"{collection_literal(VARIANT_PREFIXES, 'map<string, string>')}[{variant}]"


def masked_path(path: str, masked_folder: str) -> str:
    """Replace the feed folder (the third segment of ``path``) with ``masked_folder``."""
    suffix = f"substring({path}, length(substring_index({path}, '/', 3)) + 1)"
    return f"concat(substring_index({path}, '/', 2), '/', {masked_folder}, {suffix})"


def table_id(record_type: str, suffix: str) -> str:
    """Build a table's ID within its feed, such as ``FV03_1_1``."""
    return f"concat(trim({record_type}), replace({suffix}, '-', '_'))"


def database(folder: str, settings: Settings, set_for: str | None = None) -> str:
    """Return the database configured for the scope of ``set_for or folder``, or derive its name from ``folder``."""
    configured_db = settings.lookup("database", scope(set_for or folder))
    return f"coalesce({configured_db}, 'dl_' || translate({scope(folder)}, '/-', '__'))"


def table_base_name(folder: str, record_type: str, settings: Settings) -> str:
    """Build the table name without its database or variant prefix, spelling out symbols such as ``$``."""
    symbol_scope = f"IF({settings.has('trailer_symbol', scope(folder))}, {scope(folder)}, 'default')"
    trimmed = f"trim({record_type})"
    replacement = f"coalesce({settings.lookup('trailer_symbol', symbol_scope, trimmed)}, {trimmed})"
    zone_prefix = f"IF(startswith({folder}, 'refined/'), 'refined_', '')"
    return f"concat({zone_prefix}, replace(replace({file_name(folder)}, {trimmed}, {replacement}), '-', '_'))"


def table_name(database_name: str, base_name: str, variant: str) -> str:
    """Build the database-qualified name of a table variant."""
    return f"concat({database_name}, '.', {variant_prefix(variant)}, '_', {base_name})"


def wildcard(folder: str, company: str, feed: str, table: str) -> str:
    """Build the glob pattern for a table's ``.tab`` files in ``folder``."""
    return f"concat({folder}, '/', {company}, '_', {feed}, '_', {table}, '_*.tab')"
