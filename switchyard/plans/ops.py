"""Operational jobs: layer reconciliation and the date layout of silver usage."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.operators import replay
from switchyard.operators.layout import write_by_date
from switchyard.operators.quality import assert_counts, quarantine, row_counts
from switchyard.plans import schemas as s
from switchyard.plans.landing import LandingZone
from switchyard.plans.usage import (
    realtime_rule,
    silver_realtime,
    silver_usage,
    topic_typed,
    usage_rule,
    usage_typed,
    window_totals,
)
from switchyard.session import new_workspace


def layer_counts(landing: LandingZone) -> DataFrame:
    """Row counts of every layer of both usage paths (and events in the window tables)."""
    # Shared subplans appear once per consumer in one query; Spark reuses their exchanges.
    typed = usage_typed(landing)
    topic = topic_typed(landing)
    silver = silver_usage(landing)
    realtime = silver_realtime(landing)
    datasets = {
        "ingest_usage_files": typed,
        "usage_events_silver": silver,
        "usage_quarantine": quarantine(typed, usage_rule(), s.USAGE_REJECT),
        "usage_late_rows": replay.late_rows(typed, "event_time", s.WATERMARK_DELAY),
        "usage_5m": window_totals(silver),
        "ingest_usage_topic": topic,
        "usage_realtime_silver": realtime,
        "usage_realtime_quarantine": quarantine(topic, realtime_rule(), s.REALTIME_REJECT),
        "usage_realtime_5m": window_totals(realtime),
    }
    return row_counts(datasets, {"usage_5m": "event_count", "usage_realtime_5m": "event_count"})


def layer_reconciliation(
    spark: SparkSession, root: str, expected: Mapping[str, int] | None = None
) -> DataFrame:
    """Row counts across bronze, silver, quarantine, late and gold layers of both usage
    paths; fails when ``expected`` counts are given and differ."""
    counts = layer_counts(LandingZone(spark, root))
    if expected:
        counts = counts.persist()
        assert_counts(counts, expected)
    return counts


def usage_layout_by_date(spark: SparkSession, root: str) -> DataFrame:
    """Store silver usage laid out by usage date, then report the stored rows per date."""
    silver = silver_usage(LandingZone(spark, root)).withColumn("usage_date", F.to_date("event_time"))
    path = f"{new_workspace(spark, 'usage-by-date')}/usage_events_silver"
    write_by_date(silver.drop(replay.TRIGGER), path, "usage_date")
    stored = spark.read.parquet(path)
    return stored.groupBy(F.col("usage_date").cast("date").alias("usage_date")).agg(
        F.count(F.lit(1)).alias("rows")
    )
