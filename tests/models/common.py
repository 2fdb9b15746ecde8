import json
import re
from collections import defaultdict
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal
from types import SimpleNamespace

import pyarrow.parquet as pq

MODELS = {}
EXACT_DECIMAL_CONTEXT = Context(prec=5000, rounding=ROUND_HALF_UP)


def model(function):
    """Register a row generator as the reference implementation of the job with the same name."""
    MODELS[function.__name__] = function
    return function


class Tables:
    """Lazily load and cache the Parquet input tables in a data directory as lists of rows."""

    def __init__(self, data_dir):
        self.data_dir = data_dir

    def __getattr__(self, name):
        rows = [
            SimpleNamespace(**row)
            for row in pq.read_table(f"{self.data_dir}/{name}.parquet").to_pylist()
        ]
        setattr(self, name, rows)
        return rows

    def entries(self, setting, scope):
        return {
            r.entry: r.setting_value
            for r in self.lake_settings
            if (r.setting, r.applies_to) == (setting, scope)
        }

    def setting(self, setting, scope):
        return self.entries(setting, scope).get("")

    def feeds(self, kind):
        return {
            row.feed: json.loads(row.params)
            for row in self.live_feeds
            if row.kind == kind
        }


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def basename(path):
    return path.rpartition("/")[2]


def dirname(path):
    return path.rpartition("/")[0]


def split_lines(body):
    return re.split(r"\r?\n", body or "")


def real_date(text):
    try:
        return (
            date(int(text[:4]), int(text[4:6]), int(text[6:]))
            if re.fullmatch("[0-9]{8}", text)
            else None
        )
    except ValueError:
        return None


def try_cast(text, sql_type):
    """Cast a string to bigint or decimal, returning None if it is malformed or out of range."""
    text = text.strip(" ")
    if sql_type in ("bigint", "long"):
        return (
            int(text)
            if re.fullmatch("[+-]?[0-9]+", text) and -(2**63) <= int(text) < 2**63
            else None
        )
    precision, scale = (*map(int, re.findall("[0-9]+", sql_type)), 0)[:2]
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text):
        return None
    value = Decimal(text).quantize(
        Decimal(1).scaleb(-scale), context=EXACT_DECIMAL_CONTEXT
    )
    return value if value.copy_abs() < 10 ** (precision - scale) else None
