"""Refreshing the lakehouse: every layer as stored tables that outlive a refresh.

Each refresh takes what has landed since the last one through all layers, in dependency order,
then stops. Bronze, silver, quarantine and 5-minute tables only gain rows. Reference, current,
history and gold tables are written anew when something they are made from has changed. The
queries of one step do not depend on each other and run side by side.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.operators import governance as gov
from switchyard.operators.quality import expect_or_drop, quarantine
from switchyard.operators.replay import is_late, trigger_watermarks
from switchyard.plans import schemas as s
from switchyard.plans.billing import (
    billing_summary_of, invoice_rule, payment_rule, typed_invoices, typed_payments,
)
from switchyard.plans.changes import (
    current_customers, current_subscriptions, customer_history_of, customer_rule,
    subscription_rule, typed_customers, typed_subscriptions,
)
from switchyard.plans.digital import digital_rule, shred
from switchyard.plans.landing import TRIGGER
from switchyard.plans.profile import EXPORT_COLUMNS, PII_COLUMNS, PII_TAGS, profile_of
from switchyard.plans.usage import typed_usage, usage_by_region_of, usage_rule
from switchyard.session import use_utc
from switchyard.sources.landing import (
    LANDED_AT, ORDER_COLUMNS, land_json, land_semistructured, landing_lines, landing_table_stream,
    load_reference,
)
from switchyard.streaming.first_seen import first_seen
from switchyard.streaming.tables import StreamedTables
from switchyard.streaming.usage_stream import usage_5m_stream

TYPED_FEEDS = {
    "ingest_customer_changes": (s.CUSTOMER_CHANGE_FILES, s.CUSTOMER_CHANGES),
    "ingest_subscription_changes": (s.SUBSCRIPTION_CHANGE_FILES, s.SUBSCRIPTION_CHANGES),
    "ingest_invoices": (s.INVOICE_FILES, s.INVOICES),
    "ingest_payments": (s.PAYMENT_FILES, s.PAYMENTS),
    "ingest_usage_files": (s.USAGE_FILES, s.USAGE),
}
REFERENCES = {
    "load_plans": (s.PLAN_FILES, s.PLANS),
    "load_regions": (s.REGION_FILES, s.REGIONS),
    "load_cell_towers": (s.TOWER_FILES, s.CELL_TOWERS),
}
# What the usage path and the whole refresh publish; the other tables record progress.
USAGE_TABLES = ["ingest_usage_files", "usage_events_silver", "usage_quarantine", "usage_5m"]
DATASETS = [
    *TYPED_FEEDS, "ingest_digital_events", *REFERENCES,
    "validate_customer_changes", "quarantine_customer_changes", "validate_subscription_changes",
    "quarantine_subscription_changes", "customer_current", "customer_history", "subscription_current",
    "usage_events_silver", "usage_quarantine", "usage_5m", "digital_events_silver", "digital_quarantine",
    "invoices_silver", "payments_silver", "customer_profile", "billing_summary", "usage_by_region",
    "sanitized_export",
]


def _typed_events(bronze: DataFrame) -> DataFrame:
    """Typed digital events, semi-structured values as JSON text, as the state of a stream and
    Python code can hold them."""
    return shred(bronze).withColumns({c: F.to_json(c) for c in ("payload", "raw_event")})


class Refresh:
    """The lakehouse of the landing zone ``landing`` (a growing table of landed lines per feed,
    ``<landing>/<feed>``), stored below ``root``. A new instance continues where the last one
    stopped."""

    def __init__(self, spark: SparkSession, landing: str, root: str):
        use_utc(spark)
        self.spark = spark
        self.landing = landing.rstrip("/")
        self.tables = StreamedTables(spark, root)

    def _lines(self, feed: str) -> DataFrame:
        return landing_table_stream(self.spark, f"{self.landing}/{feed}")

    # ------------------------------------------------------------------ steps
    def land(self, names: Sequence[str]) -> None:
        """Bronze tables, laid out by day of arrival."""
        for name in names:
            if name == "ingest_digital_events":
                rows = land_semistructured(self._lines(s.DIGITAL_EVENT_FILES))
            else:
                feed, schema = TYPED_FEEDS[name]
                rows = land_json(self._lines(feed), schema)
            # Days are brought together, or every task would write a file for each of them.
            days = rows.withColumn(TRIGGER, F.to_date(LANDED_AT)).hint("rebalance", TRIGGER)
            self.tables.append(name, days, [TRIGGER])

    def load_references(self) -> None:
        for name, (feed, schema) in REFERENCES.items():
            path = f"{self.landing}/{feed}"
            self.tables.snapshot(
                name, [self._lines(feed)],
                lambda path=path, schema=schema: load_reference(landing_lines(self.spark, path), schema),
            )

    def record_days(self, name: str, events: DataFrame) -> None:
        """Greatest event time of each arrival day, which gives later days their watermark."""
        self.tables.each_batch(
            f"{name}_days", events,
            lambda rows: rows.groupBy(TRIGGER).agg(F.max("event_time").alias("event_time")),
        )

    def on_time(self, name: str, events: DataFrame) -> DataFrame:
        """Rows of a stream that are not late, with the watermark of their arrival day."""
        marks = trigger_watermarks(self.tables.table(f"{name}_days"), "event_time", s.WATERMARK_DELAY)
        days = F.broadcast(marks.drop("max_event_time"))  # a row per arrival day
        return events.join(days, TRIGGER, "left").where(~is_late("event_time"))

    def deduplicate(self, name: str, source: str, typed: Callable[[DataFrame], DataFrame]) -> DataFrame:
        events = self.on_time(source, typed(self.tables.stream(source)))
        return first_seen(events, "event_id", "event_time", s.WATERMARK_DELAY, ORDER_COLUMNS, TRIGGER)

    def run_usage(self, through_windows: bool = True) -> None:
        """The usage path alone: bronze, silver and quarantine, 5-minute windows."""
        self.land(["ingest_usage_files"])
        self.tables.finish()
        self._usage_days()
        self.tables.finish()
        self._usage_silver()
        self.tables.finish()
        if through_windows:
            self._silver_days()
            self.tables.finish()
            self._windows()
            self.tables.finish()

    def _usage_days(self) -> None:
        bronze = self.tables.stream("ingest_usage_files")
        self.record_days("ingest_usage_files", typed_usage(bronze))
        self.tables.append("usage_quarantine", quarantine(typed_usage(bronze), usage_rule(), s.USAGE_REJECT))

    def _usage_silver(self) -> None:
        kept = self.deduplicate("usage_events_silver", "ingest_usage_files", typed_usage)
        self.tables.append("usage_events_silver", expect_or_drop(kept, usage_rule()))

    def _silver_days(self) -> None:
        self.record_days("usage_events_silver", self.tables.stream("usage_events_silver"))

    def _windows(self) -> None:
        silver = self.tables.stream("usage_events_silver")
        self.tables.append("usage_5m", usage_5m_stream(self.on_time("usage_events_silver", silver)))

    def run(self) -> dict[str, int]:
        """One refresh; returns the number of rows of every dataset."""
        t = self.tables
        self.land([*TYPED_FEEDS, "ingest_digital_events"])
        self.load_references()
        t.finish()

        for feed, typed, rule, reject in (
            ("customer_changes", typed_customers, customer_rule(), s.CUSTOMER_REJECT),
            ("subscription_changes", typed_subscriptions, subscription_rule(), s.SUBSCRIPTION_REJECT),
        ):
            rows = typed(t.stream(f"ingest_{feed}"))
            t.append(f"validate_{feed}", expect_or_drop(rows, rule))
            t.append(f"quarantine_{feed}", quarantine(rows, rule, reject))
        t.append("invoices_silver", expect_or_drop(typed_invoices(t.stream("ingest_invoices")), invoice_rule()))
        t.append("payments_silver", expect_or_drop(typed_payments(t.stream("ingest_payments")), payment_rule()))
        digital = _typed_events(t.stream("ingest_digital_events"))
        self.record_days("ingest_digital_events", digital)
        t.append("digital_quarantine", quarantine(digital, digital_rule(), s.DIGITAL_REJECT))
        self._usage_days()
        t.finish()

        self._usage_silver()
        # The payload is part of the record: it is taken from it again instead of being carried along.
        events = self.deduplicate(
            "digital_events_silver", "ingest_digital_events", lambda bronze: _typed_events(bronze).drop("payload")
        )
        parsed = expect_or_drop(events, digital_rule()).withColumn("raw_event", F.try_parse_json("raw_event"))
        payload = F.try_variant_get("raw_event", "$.payload", "variant")
        t.append("digital_events_silver", parsed.withColumn("payload", payload))
        customers, subscriptions = (t.stream(f"validate_{x}_changes") for x in ("customer", "subscription"))
        valid = lambda feed: t.table(f"validate_{feed}_changes")
        t.snapshot("customer_current", [customers], lambda: current_customers(valid("customer")))
        t.snapshot("customer_history", [customers], lambda: customer_history_of(valid("customer")))
        t.snapshot("subscription_current", [subscriptions], lambda: current_subscriptions(valid("subscription")))
        invoices, payments = t.stream("invoices_silver"), t.stream("payments_silver")
        t.snapshot(
            "billing_summary", [invoices, payments],
            lambda: billing_summary_of(t.table("invoices_silver"), t.table("payments_silver")),
        )
        t.finish()

        self._silver_days()
        made_from = [customers, subscriptions, self._lines(s.PLAN_FILES)]
        profile = lambda: profile_of(t.table("customer_current"), t.table("subscription_current"), t.table("load_plans"))
        t.snapshot("customer_profile", made_from, profile)
        t.snapshot(
            "sanitized_export", made_from,
            lambda: gov.sanitize(gov.tag_columns(profile(), PII_TAGS), EXPORT_COLUMNS, PII_COLUMNS),
        )
        t.snapshot(
            "usage_by_region", [t.stream("usage_events_silver"), customers],
            lambda: usage_by_region_of(t.table("usage_events_silver"), t.table("customer_current")),
        )
        t.finish()
        self._windows()
        t.finish()
        return {name: t.table(name).count() for name in DATASETS}
