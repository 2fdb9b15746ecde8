"""Overrides and lists that configure the jobs."""

from collections import defaultdict
from collections.abc import Iterable

from ironferry.sql import collection_literal


class Settings:
    """Exposes rows of ``(setting, applies_to, entry, value)`` to queries as map literal lookups."""

    def __init__(self, rows: Iterable[tuple[str, str, str, str]] = ()):
        self._values: dict[str, dict[str, dict[str, str]]] = defaultdict(dict)
        for setting, applies_to, entry, value in sorted(map(tuple, rows)):
            self._values[setting].setdefault(applies_to, {})[entry] = value

    def values(self, setting: str) -> dict[str, str]:
        """Return the values of a setting that takes no entries, keyed by ``applies_to``."""
        return {
            applies_to: next(iter(entries.values()))
            for applies_to, entries in self._values[setting].items()
        }

    def lookup(self, setting: str, applies_to: str, entry: str | None = None) -> str:
        """Build a SQL expression for the setting's value. ``applies_to`` and ``entry`` are SQL expressions."""
        if entry is None:
            return f"{collection_literal(self.values(setting), 'map<string, string>')}[{applies_to}]"
        return f"{collection_literal(self._values[setting], 'map<string, map<string, string>>')}[{applies_to}][{entry}]"

    def has(self, setting: str, applies_to: str, entry: str | None = None) -> str:
        """Build a SQL predicate for whether the setting is defined for ``applies_to`` and, if given, ``entry``."""
        return f"({self.lookup(setting, applies_to, entry)} IS NOT NULL)"
