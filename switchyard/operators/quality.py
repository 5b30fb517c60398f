"""Row expectations, quarantines and layer reconciliation.

A rule is a boolean ``Column``. Rows for which it is true are kept; rows for which it is
false *or NULL* go to quarantine with a reject reason. The two outputs partition the input,
so nothing is lost silently. Both are plain filters: no shuffle, batch or stream alike.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REJECT_REASON = "reject_reason"


def expect_or_drop(df: DataFrame, rule: Column) -> DataFrame:
    """Rows for which ``rule`` is true."""
    return df.where(rule)


def quarantine(df: DataFrame, rule: Column, reason: str | Column) -> DataFrame:
    """Rows for which ``rule`` is false or NULL, with a reject reason."""
    reason_col = reason if isinstance(reason, Column) else F.lit(reason)
    return df.where(~F.coalesce(rule, F.lit(False))).withColumn(REJECT_REASON, reason_col)


def first_failed_check(checks: Mapping[str, Column]) -> Column:
    """Name of the first check that is not true (false or NULL); NULL when all hold.
    Useful as a per-row reject reason when a rule is a conjunction of named checks."""
    expr = F.lit(None).cast("string")
    for name, check in reversed(list(checks.items())):
        expr = F.when(~F.coalesce(check, F.lit(False)), F.lit(name)).otherwise(expr)
    return expr


def all_of(checks: Mapping[str, Column]) -> Column:
    """Conjunction of named checks, with SQL three-valued logic."""
    cols = list(checks.values())
    out = cols[0]
    for c in cols[1:]:
        out = out & c
    return out


def row_counts(
    datasets: Mapping[str, DataFrame], event_counts: Mapping[str, str] | None = None
) -> DataFrame:
    """One row per dataset: ``dataset, rows, events``. ``events`` sums the named count
    column for datasets listed in ``event_counts`` and is NULL otherwise. Each input is
    reduced to one row by a global aggregate before the union, so only a handful of rows
    ever reach a single task."""
    event_counts = event_counts or {}
    parts = []
    for name, df in datasets.items():
        events = (
            F.sum(F.col(event_counts[name])).cast("bigint")
            if name in event_counts
            else F.lit(None).cast("bigint")
        )
        parts.append(
            df.agg(F.count(F.lit(1)).alias("rows"), events.alias("events")).select(
                F.lit(name).alias("dataset"), "rows", "events"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def assert_counts(counts: DataFrame, expected: Mapping[str, int]) -> None:
    """Fail when a reconciled row count differs from the expected value given."""
    got = {r["dataset"]: r["rows"] for r in counts.collect()}
    wrong = {k: (got.get(k), v) for k, v in expected.items() if got.get(k) != v}
    if wrong:
        raise AssertionError(f"row counts differ from expected (got, expected): {wrong}")
