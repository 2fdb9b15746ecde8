"""Sequential, pure-Python reference implementations of the jobs. Slow but simple; they share no library code."""

from tests.models import (
    capture,
    copybooks,
    documents,
    lake,
    landing,
    onboarding,
    programs,
    publishing,
    records,
    snapshots,
    text_feeds,
    workbooks,
)
from tests.models.common import MODELS, Tables

__all__ = [
    "MODELS",
    "Tables",
    "capture",
    "copybooks",
    "documents",
    "lake",
    "landing",
    "onboarding",
    "programs",
    "publishing",
    "records",
    "snapshots",
    "text_feeds",
    "workbooks",
]
