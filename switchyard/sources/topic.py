"""Message-topic records into a bronze table.

``read_topic_stream`` subscribes to a Kafka topic from the earliest offsets, tolerating
offsets lost to retention. ``land_topic`` is the projection to the bronze shape; it accepts
any DataFrame with Kafka's record columns (``value``, ``timestamp``, ``partition``,
``offset``), so the same code lands a live subscription or a stored copy of the topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.sources.landing import INGESTED_AT, spread


def read_topic_stream(
    spark: SparkSession, bootstrap_servers: str, topic: str, options: dict[str, str] | None = None
) -> DataFrame:
    """Subscribe to ``topic`` from the earliest offsets. Security and timeout settings are
    passed through ``options`` (for example ``kafka.security.protocol``)."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("failOnDataLoss", "false")
        .option("kafka.request.timeout.ms", "60000")
        .option("kafka.session.timeout.ms", "30000")
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def topic_records(spark: SparkSession, path: str, topic: str | None = None) -> DataFrame:
    """A stored copy of topic records (Kafka's columns), optionally one topic only."""
    df = spark.read.parquet(path)
    df = df.where(F.col("topic") == topic) if topic else df
    return spread(df)


def land_topic(records: DataFrame) -> DataFrame:
    """Bronze topic rows: the payload as UTF-8 text plus the record's coordinates.
    Payloads are not parsed here; truncated or repeated payloads are kept."""
    return records.select(
        F.col("value").cast("string").alias("json_payload"),
        F.col("timestamp").alias("kafka_timestamp"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.current_timestamp().alias(INGESTED_AT),
    )
