"""Reusable measures, evaluated at any grouping from base rows.

A measure is a named aggregate expression. ``evaluate`` groups the base rows by the
requested dimensions and computes every measure from those rows, never from other
aggregates, so a ratio or a distinct count is right at every grouping level.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Measure:
    name: str
    build: Callable[[], Column]
    description: str = ""

    def column(self) -> Column:
        return self.build().alias(self.name)


def evaluate(df: DataFrame, dims: Sequence[str | Column], measures: Sequence[Measure]) -> DataFrame:
    """Measures grouped by ``dims``; with no dims, one row over all base rows."""
    cols = [m.column() for m in measures]
    if not dims:
        return df.agg(*cols)
    return df.groupBy(*dims).agg(*cols)
