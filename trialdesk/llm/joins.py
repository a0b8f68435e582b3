"""Joins with a side that is usually small but has no fixed bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(side: DataFrame, max_rows: int = 200_000) -> DataFrame:
    """Mark a written table of narrow rows for broadcasting if it has at most
    ``max_rows``; a longer one is joined by a shuffle, with the same result."""
    return F.broadcast(side) if side.limit(max_rows + 1).count() <= max_rows else side
