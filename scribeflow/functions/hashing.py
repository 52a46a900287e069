"""Fingerprints of text for cheap duplicate detection."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fingerprint(col: Column) -> Column:
    """A 64-bit fingerprint of the exact text; null for null text."""
    return F.when(col.isNotNull(), F.xxhash64(col))


def digest(col: Column) -> Column:
    """A 256-bit digest of text, used to compare long values without shuffling them."""
    return F.when(col.isNotNull(), F.unhex(F.sha2(col, 256)))
