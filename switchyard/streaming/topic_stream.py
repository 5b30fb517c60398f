"""The topic usage path as Structured Streaming queries, with Spark's built-in stateful
operators.

1. **bronze**: topic records (a Kafka subscription, or any stream with Kafka's record
   columns) to payload text and coordinates;
2. **silver**: payload decoded and typed, missing counters zero-filled, 10-minute
   watermark, deduplication by ``event_id`` within the watermark, then the realtime rule;
   rejected records go to the quarantine stream (no dedup, no lateness check);
3. **usage_realtime_5m**: silver with its own watermark, 5-minute windows per event type
   in append mode, written once when the watermark passes the window end.

Each query has its own checkpoint; one ``refresh`` runs them in order with
``availableNow``. Run one refresh per arrival to get the watermark of the previous arrival
in every micro-batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from switchyard.operators.quality import quarantine
from switchyard.plans import schemas as s
from switchyard.plans.usage import (
    TOPIC_COLUMNS,
    USAGE_COLUMNS,
    decode_topic_usage,
    realtime_rule,
)
from switchyard.sources.topic import land_topic
from switchyard.streaming.runner import run_available
from switchyard.streaming.usage_stream import usage_5m_stream



@dataclass
class TopicStreamPaths:
    workspace: str

    def table(self, name: str) -> str:
        return f"{self.workspace}/tables/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.workspace}/checkpoints/{name}"


def decoded_stream(bronze: DataFrame) -> DataFrame:
    """Typed topic usage with zero-filled counters."""
    return decode_topic_usage(bronze)


def realtime_silver_stream(bronze: DataFrame) -> DataFrame:
    deduped = (
        decoded_stream(bronze)
        .withWatermark("event_time", s.WATERMARK_DELAY)
        .dropDuplicatesWithinWatermark(["event_id"])
    )
    return deduped.where(realtime_rule()).select(*USAGE_COLUMNS, *TOPIC_COLUMNS)


def realtime_quarantine_stream(bronze: DataFrame) -> DataFrame:
    return quarantine(decoded_stream(bronze), realtime_rule(), s.REALTIME_REJECT).select(
        *USAGE_COLUMNS, *TOPIC_COLUMNS, "reject_reason"
    )


class TopicStreamingPath:
    """Bronze, silver, quarantine and 5-minute windows of topic usage."""

    def __init__(self, spark: SparkSession, records: DataFrame, paths: TopicStreamPaths):
        self.spark = spark
        self.records = records
        self.paths = paths
        bronze = land_topic(records)
        self._bronze_schema = bronze.schema
        self._silver_schema = realtime_silver_stream(bronze).schema

    def _bronze(self) -> DataFrame:
        return self.spark.readStream.schema(self._bronze_schema).parquet(self.paths.table("bronze"))

    def refresh(self) -> None:
        run_available(land_topic(self.records), self.paths.table("bronze"), self.paths.checkpoint("bronze"))
        run_available(
            realtime_quarantine_stream(self._bronze()), self.paths.table("quarantine"),
            self.paths.checkpoint("quarantine"),
        )
        run_available(
            realtime_silver_stream(self._bronze()), self.paths.table("silver"), self.paths.checkpoint("silver")
        )
        silver = self.spark.readStream.schema(self._silver_schema).parquet(self.paths.table("silver"))
        run_available(usage_5m_stream(silver), self.paths.table("usage_realtime_5m"), self.paths.checkpoint("5m"))

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.paths.table(name))
