"""Lookup joins with a checked broadcast.

A lookup side is broadcast only after its size has been measured and found under the limit;
beyond it the join is left to the planner (a shuffle join, re-planned by AQE at run time).
The check counts rows of the lookup side, which is cheap for a reference table and bounded
by the limit's scan for anything else.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows above which a lookup side is not broadcast.
MAX_BROADCAST_ROWS = 1_000_000


def fits_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (scans at most max_rows + 1 rows)."""
    return df.limit(max_rows + 1).count() <= max_rows


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str] | Column,
    how: str = "left",
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join ``df`` to a lookup table, broadcasting the lookup only when its size is checked."""
    side = F.broadcast(lookup) if fits_broadcast(lookup, max_rows) else lookup
    return df.join(side, on, how)
