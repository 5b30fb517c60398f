"""Network usage from landing files and from the message topic.

Silver usage follows the stream's order of steps: 10-minute event-time watermark, late rows
dropped, deduplication by ``event_id`` within the watermark, *then* the usage rule. In that
order an invalid row can suppress a later valid row with the same id, and an invalid
future-dated row raises the watermark; ``usage_late_rows`` reports what is lost that way.
Arrivals are replayed one trigger per UTC day of arrival (see
``switchyard.operators.replay``); ``switchyard.streaming`` runs the same steps as real
Structured Streaming queries.

Gold usage products aggregate silver rows. Joins to customers and towers happen *after* a
partial aggregation by customer or tower, so a customer with a large share of all usage is
reduced to a few rows per day before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.functions import normalize, utc_date, utc_month, utc_timestamp
from switchyard.functions.json_rescue import JSON_OPTIONS, only_object
from switchyard.operators import replay
from switchyard.operators.joins import lookup_join
from switchyard.operators.quality import all_of, first_failed_check, quarantine
from switchyard.plans import schemas as s
from switchyard.plans.changes import current_customers, customer_changes_valid
from switchyard.plans.landing import TRIGGER, LandingZone
from switchyard.sources.landing import ORDER_COLUMNS

COUNTERS = ["bytes_up", "bytes_down", "duration_seconds"]
USAGE_COLUMNS = [
    "event_id", "event_time", "customer_id", "tower_id", "event_type", *COUNTERS,
]
PROVENANCE = ["_rescued_data", "_source_file", "_ingested_at"]
TOPIC_COLUMNS = ["kafka_timestamp", "kafka_partition", "kafka_offset", "_ingested_at"]
TOPIC_ORDER = ["kafka_timestamp", "kafka_partition", "kafka_offset"]


def typed_usage(bronze: DataFrame) -> DataFrame:
    """``event_time`` to timestamp, ``event_type`` normalized; NULL counters stay NULL."""
    return bronze.withColumns(
        {"event_time": utc_timestamp("event_time"), "event_type": normalize("event_type")}
    )


def _envelope() -> Column:
    c = F.col
    return (
        c("event_id").isNotNull()
        & c("event_time").isNotNull()
        & c("customer_id").isNotNull()
        & c("tower_id").isNotNull()
        & c("event_type").isin(*s.USAGE_TYPES)
    )


def usage_checks() -> dict[str, Column]:
    """The usage rule as named checks, in the order they are reported."""
    checks = {
        "nothing_rescued": F.col("_rescued_data").isNull(),
        "event_id_present": F.col("event_id").isNotNull(),
        "event_time_valid": F.col("event_time").isNotNull(),
        "customer_id_present": F.col("customer_id").isNotNull(),
        "tower_id_present": F.col("tower_id").isNotNull(),
        "event_type_known": F.col("event_type").isin(*s.USAGE_TYPES),
    }
    for name in COUNTERS:
        checks[f"{name}_not_negative"] = F.col(name).isNull() | (F.col(name) >= 0)
    return checks


def usage_rule() -> Column:
    """Nothing rescued; id, time, customer and tower present; known type; each counter NULL
    or not negative."""
    return all_of(usage_checks())


def realtime_rule() -> Column:
    """The usage rule without the rescue check, on zero-filled counters."""
    counters = F.lit(True)
    for name in COUNTERS:
        counters = counters & (F.col(name) >= 0)
    return _envelope() & counters


def usage_typed(landing: LandingZone) -> DataFrame:
    return typed_usage(landing.usage())


def silver_usage(landing: LandingZone) -> DataFrame:
    """Silver file usage with its trigger column, in the stream's order of steps."""
    return silver_usage_of(usage_typed(landing))


def silver_usage_of(typed: DataFrame) -> DataFrame:
    """Silver file usage from typed usage that carries its trigger and order of arrival."""
    kept = replay.on_time_deduplicated(
        typed, "event_id", "event_time", s.WATERMARK_DELAY, ORDER_COLUMNS, TRIGGER
    )
    return kept.where(usage_rule())


def usage_events_silver(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated, validated file usage, late rows dropped by the event-time watermark."""
    return silver_usage(LandingZone(spark, root)).select(*USAGE_COLUMNS, *PROVENANCE)


def usage_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Landed usage rows that fail the usage rule (no dedup, no lateness check)."""
    rejected = quarantine(usage_typed(LandingZone(spark, root)), usage_rule(), s.USAGE_REJECT)
    return rejected.select(*USAGE_COLUMNS, *PROVENANCE, "reject_reason")


def usage_quarantine_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Usage rejects per first failed check of the usage rule, for triage of the
    quarantine: ``failed_check, rows, files``."""
    typed = usage_typed(LandingZone(spark, root))
    rejected = typed.where(~F.coalesce(usage_rule(), F.lit(False)))
    return rejected.groupBy(first_failed_check(usage_checks()).alias("failed_check")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("_source_file").alias("files"),
    )


def usage_late_rows(spark: SparkSession, root: str) -> DataFrame:
    """Usage rows the silver stream drops as late, with the watermark that dropped them."""
    late = replay.late_rows(usage_typed(LandingZone(spark, root)), "event_time", s.WATERMARK_DELAY, TRIGGER)
    return late.select("event_id", "event_time", "_source_file", replay.WATERMARK)


def window_totals(silver: DataFrame, by: str = "event_type") -> DataFrame:
    """Closed 5-minute windows per ``by`` over silver rows that carry their trigger."""
    return replay.closed_tumbling_windows(
        silver,
        "event_time",
        s.WATERMARK_DELAY,
        s.WINDOW_DURATION,
        [by],
        [
            F.count(F.lit(1)).alias("event_count"),
            *[F.sum(c).alias(c) for c in COUNTERS],
        ],
        TRIGGER,
    )


def usage_5m(spark: SparkSession, root: str) -> DataFrame:
    """Five-minute totals per event type over file usage; closed windows only."""
    return window_totals(silver_usage(LandingZone(spark, root)))


# ------------------------------------------------------------------ topic path


def decode_topic_usage(bronze: DataFrame) -> DataFrame:
    """Parse the payload (no rescue), type it, and zero-fill missing counters."""
    payload = F.from_json(only_object(F.col("json_payload")), s.USAGE, JSON_OPTIONS)
    fields = {f.name: payload.getField(f.name) for f in s.USAGE.fields}
    passthrough = [c for c in (TRIGGER,) if c in bronze.columns]
    decoded = bronze.select(
        *[v.alias(k) for k, v in fields.items()],
        *TOPIC_COLUMNS,
        *passthrough,
    )
    return decoded.withColumns(
        {
            "event_time": utc_timestamp("event_time"),
            "event_type": normalize("event_type"),
            **{c: F.coalesce(F.col(c), F.lit(0).cast("bigint")) for c in COUNTERS},
        }
    )


def topic_typed(landing: LandingZone) -> DataFrame:
    return decode_topic_usage(landing.usage_topic())


def silver_realtime(landing: LandingZone) -> DataFrame:
    kept = replay.on_time_deduplicated(
        topic_typed(landing), "event_id", "event_time", s.WATERMARK_DELAY, TOPIC_ORDER, TRIGGER
    )
    return kept.where(realtime_rule())


def usage_realtime_silver(spark: SparkSession, root: str) -> DataFrame:
    """Decoded, deduplicated, validated topic usage; late records dropped."""
    return silver_realtime(LandingZone(spark, root)).select(*USAGE_COLUMNS, *TOPIC_COLUMNS)


def usage_realtime_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Decoded topic records that fail the realtime rule."""
    rejected = quarantine(topic_typed(LandingZone(spark, root)), realtime_rule(), s.REALTIME_REJECT)
    return rejected.select(*USAGE_COLUMNS, *TOPIC_COLUMNS, "reject_reason")


def usage_realtime_5m(spark: SparkSession, root: str) -> DataFrame:
    """Five-minute totals per event type over topic usage; closed windows only."""
    return window_totals(silver_realtime(LandingZone(spark, root)))


def tower_load_5m(spark: SparkSession, root: str) -> DataFrame:
    """Five-minute totals per cell tower over topic usage, for capacity planning; closed windows
    only. Towers missing from the reference are kept."""
    return window_totals(silver_realtime(LandingZone(spark, root)), "tower_id")


def ingest_usage_topic(spark: SparkSession, root: str) -> DataFrame:
    """Bronze topic records: payload text and topic coordinates."""
    return LandingZone(spark, root).usage_topic().drop(TRIGGER).select(
        "json_payload", *TOPIC_COLUMNS
    )


def kafka_partition_progress(spark: SparkSession, root: str) -> DataFrame:
    """Offset coverage per topic partition of the landed records."""
    bronze = LandingZone(spark, root).usage_topic()
    per_offset = bronze.groupBy("kafka_partition", "kafka_offset").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_offset.groupBy("kafka_partition").agg(
        F.min("kafka_offset").alias("first_offset"),
        F.max("kafka_offset").alias("last_offset"),
        F.sum("n").cast("bigint").alias("records"),
        F.count_if(F.col("n") > 1).cast("bigint").alias("repeated_offsets"),
    )


# ------------------------------------------------------------------ gold usage


def _day_sums(df: DataFrame, keys: list[Column | str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("event_count"), *[F.sum(c).alias(c) for c in COUNTERS]
    )


def _resum(df: DataFrame, keys: list[Column | str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum("event_count").cast("bigint").alias("event_count"),
        *[F.sum(c).cast("bigint").alias(c) for c in COUNTERS],
    )


def usage_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Daily usage per current customer region and event type."""
    landing = LandingZone(spark, root)
    return usage_by_region_of(silver_usage(landing), current_customers(customer_changes_valid(landing)))


def usage_by_region_of(silver: DataFrame, customers: DataFrame) -> DataFrame:
    """Usage by day, current region and type from silver usage and current customers.
    Usage is first summed per customer and day (map-side), then joined to the regions."""
    per_customer = _day_sums(
        silver, ["customer_id", utc_date("event_time").alias("usage_date"), "event_type"]
    )
    regions = customers.select("customer_id", "region")
    joined = per_customer.join(regions, "customer_id", "left")
    return _resum(joined, ["usage_date", "region", "event_type"]).select(
        "usage_date", "region", "event_type", "event_count", *COUNTERS
    )


def usage_by_tower_day(spark: SparkSession, root: str) -> DataFrame:
    """Daily usage per tower region and radio technology."""
    landing = LandingZone(spark, root)
    per_tower = _day_sums(
        silver_usage(landing), ["tower_id", utc_date("event_time").alias("usage_date")]
    )
    towers = landing.cell_towers().select("tower_id", "region_id", "technology")
    joined = lookup_join(per_tower, towers, "tower_id", "left")
    out = _resum(joined, ["usage_date", "region_id", "technology"])
    return out.select("usage_date", "region_id", "technology", "event_count", "bytes_down")


def customer_usage_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly usage per customer and event type."""
    silver = silver_usage(LandingZone(spark, root))
    out = _day_sums(silver, ["customer_id", utc_month("event_time").alias("usage_month"), "event_type"])
    return out.select(
        "customer_id", "usage_month", "event_type",
        F.col("event_count").cast("bigint").alias("event_count"),
        *[F.col(c).cast("bigint").alias(c) for c in COUNTERS],
    )


def top_data_customers(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """The heaviest data customers each month by downloaded bytes (top ``top``)."""
    from pyspark.sql import Window

    data = silver_usage(LandingZone(spark, root)).where(F.col("event_type") == "DATA")
    totals = data.groupBy(utc_month("event_time").alias("usage_month"), "customer_id").agg(
        F.sum("bytes_down").alias("bytes_down")
    ).where(F.col("bytes_down").isNotNull())
    w = Window.partitionBy("usage_month").orderBy(F.col("bytes_down").desc(), F.col("customer_id"))
    ranked = totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select(
        "usage_month", F.col("rank").cast("int").alias("rank"), "customer_id",
        F.col("bytes_down").cast("bigint").alias("bytes_down"),
    )


def daily_active_customers_approx(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers with usage per day (HyperLogLog++, relative standard
    deviation ``rsd``)."""
    silver = silver_usage(LandingZone(spark, root)).where(F.col("customer_id").isNotNull())
    return silver.groupBy(utc_date("event_time").alias("usage_date")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers")
    )


def usage_percentiles_approx(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of downloaded bytes per data event, per day."""
    data = silver_usage(LandingZone(spark, root)).where(
        (F.col("event_type") == "DATA") & F.col("bytes_down").isNotNull()
    )
    q = F.percentile_approx("bytes_down", [0.5, 0.95], accuracy)
    return data.groupBy(utc_date("event_time").alias("usage_date")).agg(q.alias("_q")).select(
        "usage_date",
        F.col("_q")[0].cast("bigint").alias("p50_bytes_down"),
        F.col("_q")[1].cast("bigint").alias("p95_bytes_down"),
    )


def usage_all_sources_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily usage per event type over file and topic usage together."""
    landing = LandingZone(spark, root)
    cols = ["event_id", "event_time", "event_type", "bytes_down"]
    both = silver_usage(landing).select(*cols).unionByName(silver_realtime(landing).select(*cols))
    return both.groupBy(utc_date("event_time").alias("usage_date"), "event_type").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.count_distinct("event_id").alias("distinct_events"),
        F.sum("bytes_down").alias("bytes_down"),
    )
