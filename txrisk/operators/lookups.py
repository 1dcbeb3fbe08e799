"""Joins against small reference tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup (in rows) that is shipped to every task as a broadcast.
BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_small(lookup: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``lookup`` for broadcast only after counting it; a larger table is
    returned unchanged and joins by shuffle (adaptive execution may still
    choose a broadcast from runtime sizes)."""
    rows = lookup.limit(max_rows + 1).count()
    return F.broadcast(lookup) if rows <= max_rows else lookup
