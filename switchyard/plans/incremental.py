"""Incremental maintenance of current state and history from daily arrivals.

The valid change log is staged once, laid out by arrival day, so each batch reads only its
own days. Batches are applied in day order; mid-way the job is restarted (a new instance
resumes from what is stored) and one batch is replayed, which must change nothing. The final
tables equal the batch SCD1 and SCD2 results.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.plans.changes import (
    CUSTOMER_COLUMNS,
    HISTORY_COLUMNS,
    SUBSCRIPTION_COLUMNS,
    customer_changes_valid,
    is_delete,
    subscription_changes_valid,
)
from switchyard.plans.landing import LandingZone
from switchyard.session import new_workspace
from switchyard.streaming.cdc_incremental import IncrementalCurrentState, IncrementalHistory

ARRIVAL_DAY = "arrival_day"


def staged_changes(valid: DataFrame, workspace: str) -> tuple[DataFrame, list]:
    """Valid changes written once by arrival day; returns the staged table and the arrival days
    in order (one row per day reaches the driver)."""
    path = f"{workspace}/staged_changes"
    days = valid.drop("_trigger").withColumn(ARRIVAL_DAY, F.to_date("_landed_at"))
    days.repartition(ARRIVAL_DAY).write.mode("errorifexists").partitionBy(ARRIVAL_DAY).parquet(path)
    staged = valid.sparkSession.read.parquet(path)
    return staged, [r[0] for r in staged.select(ARRIVAL_DAY).distinct().orderBy(ARRIVAL_DAY).collect()]


def _run(batches: list, make: Callable, staged: DataFrame):
    job = make()
    restart_at = len(batches) // 2
    for number, group in enumerate(batches):
        changes = staged.where(F.col(ARRIVAL_DAY).isin(group))
        job.apply(changes, number)
        if number == restart_at:
            # Replay the batch just applied, then resume in a new instance from storage.
            job.apply(changes, number)
            job = make()
    return job


def _current(spark: SparkSession, name: str, valid: DataFrame, key: str, columns: list[str]) -> DataFrame:
    workspace = new_workspace(spark, name)
    staged, days = staged_changes(valid, workspace)

    def make() -> IncrementalCurrentState:
        return IncrementalCurrentState(spark, f"{workspace}/current", [key], [*columns, "op"], is_delete)

    return _run([[day] for day in days], make, staged).current().select(*columns)


def customer_current_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Customer current state, folded from one batch per arrival day."""
    valid = customer_changes_valid(LandingZone(spark, root))
    return _current(spark, "customer-current-incremental", valid, "customer_id", CUSTOMER_COLUMNS)


def subscription_current_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Subscription current state, folded from one batch per arrival day."""
    valid = subscription_changes_valid(LandingZone(spark, root))
    return _current(spark, "subscription-current-incremental", valid, "subscription_id", SUBSCRIPTION_COLUMNS)


def customer_history_incremental(spark: SparkSession, root: str, days_per_batch: int = 7) -> DataFrame:
    """Customer history recomputed for touched keys batch by batch from daily arrivals."""
    workspace = new_workspace(spark, "customer-history-incremental")
    staged, days = staged_changes(customer_changes_valid(LandingZone(spark, root)), workspace)

    def make() -> IncrementalHistory:
        return IncrementalHistory(
            spark, f"{workspace}/history", ["customer_id"], CUSTOMER_COLUMNS, is_delete,
            tracked=["region", "segment"], identity=["_source_file", "_line_number"],
        )

    batches = [days[i : i + days_per_batch] for i in range(0, len(days), days_per_batch)]
    return _run(batches, make, staged).history().select(*HISTORY_COLUMNS)
