"""Access to the landing zone: one table of landed lines per feed under a root path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.plans import schemas as s
from switchyard.session import use_utc
from switchyard.sources.landing import land_json, land_semistructured, landing_lines, load_reference
from switchyard.sources.topic import land_topic, topic_records

# Arrivals are replayed one trigger per UTC day of arrival.
TRIGGER = "_trigger"


class LandingZone:
    """The landed feeds under ``root`` (``<root>/<feed>.parquet``)."""

    def __init__(self, spark: SparkSession, root: str):
        use_utc(spark)
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}.parquet"

    def lines(self, table: str) -> DataFrame:
        return landing_lines(self.spark, self.path(table))

    # Bronze tables (declared schema with rescue, or whole semi-structured records).
    def bronze(self, table: str, schema) -> DataFrame:
        df = land_json(self.lines(table), schema)
        return df.withColumn(TRIGGER, F.to_date("_landed_at"))

    def customer_changes(self) -> DataFrame:
        return self.bronze(s.CUSTOMER_CHANGE_FILES, s.CUSTOMER_CHANGES)

    def subscription_changes(self) -> DataFrame:
        return self.bronze(s.SUBSCRIPTION_CHANGE_FILES, s.SUBSCRIPTION_CHANGES)

    def invoices(self) -> DataFrame:
        return self.bronze(s.INVOICE_FILES, s.INVOICES)

    def payments(self) -> DataFrame:
        return self.bronze(s.PAYMENT_FILES, s.PAYMENTS)

    def usage(self) -> DataFrame:
        return self.bronze(s.USAGE_FILES, s.USAGE)

    def digital_events(self) -> DataFrame:
        df = land_semistructured(self.lines(s.DIGITAL_EVENT_FILES))
        return df.withColumn(TRIGGER, F.to_date("_landed_at"))

    def usage_topic(self) -> DataFrame:
        records = topic_records(self.spark, self.path(s.USAGE_TOPIC), s.USAGE_TOPIC_NAME)
        return land_topic(records).withColumn(TRIGGER, F.to_date("kafka_timestamp"))

    # Reference tables.
    def plans(self) -> DataFrame:
        return load_reference(self.lines(s.PLAN_FILES), s.PLANS)

    def regions(self) -> DataFrame:
        return load_reference(self.lines(s.REGION_FILES), s.REGIONS)

    def cell_towers(self) -> DataFrame:
        return load_reference(self.lines(s.TOWER_FILES), s.CELL_TOWERS)
