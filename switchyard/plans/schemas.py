"""Declared schemas of the telecom feeds, reject reasons and fixed settings."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, I = T.StringType(), T.LongType(), T.DoubleType(), T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CUSTOMER_CHANGES = _schema(
    ("event_id", S), ("customer_id", S), ("sequence", L), ("effective_at", S),
    ("customer_name", S), ("email", S), ("region", S), ("segment", S), ("op", S),
)
SUBSCRIPTION_CHANGES = _schema(
    ("event_id", S), ("subscription_id", S), ("customer_id", S), ("sequence", L),
    ("effective_at", S), ("plan_id", S), ("status", S), ("op", S),
)
INVOICES = _schema(
    ("invoice_id", S), ("customer_id", S), ("invoice_date", S), ("amount", D), ("status", S),
)
PAYMENTS = _schema(
    ("payment_id", S), ("invoice_id", S), ("customer_id", S), ("payment_time", S),
    ("amount", D), ("status", S),
)
USAGE = _schema(
    ("event_id", S), ("event_time", S), ("customer_id", S), ("tower_id", S),
    ("event_type", S), ("bytes_up", L), ("bytes_down", L), ("duration_seconds", L),
)
PLANS = _schema(("plan_id", S), ("plan_name", S), ("monthly_fee", D), ("data_gb", I))
REGIONS = _schema(("region_id", S), ("region_name", S))
CELL_TOWERS = _schema(("tower_id", S), ("region_id", S), ("city", S), ("technology", S))

# Landing tables, one per feed, each holding file_path, line_number, landed_at, line.
CUSTOMER_CHANGE_FILES = "customer_change_files"
SUBSCRIPTION_CHANGE_FILES = "subscription_change_files"
INVOICE_FILES = "invoice_files"
PAYMENT_FILES = "payment_files"
USAGE_FILES = "usage_files"
DIGITAL_EVENT_FILES = "digital_event_files"
PLAN_FILES = "plan_files"
REGION_FILES = "region_files"
TOWER_FILES = "tower_files"
# Stored copy of the usage message topic (Kafka record columns).
USAGE_TOPIC = "usage_topic"
USAGE_TOPIC_NAME = "telecom-usage"

# Fixed reject reasons of the quarantine tables.
CUSTOMER_REJECT = "Invalid customer CDC envelope or payload"
SUBSCRIPTION_REJECT = "Invalid subscription CDC envelope or payload"
USAGE_REJECT = "Invalid telecom usage event"
DIGITAL_REJECT = "Invalid digital event"
REALTIME_REJECT = "Invalid realtime telecom usage event"
INVOICE_REJECT = "Invalid invoice"
PAYMENT_REJECT = "Invalid payment"

# Shape of a well-formed email address (Java regex; `$` also accepts one trailing newline).
EMAIL_PATTERN = r"^[^@\s]+@[^@\s]+\.[^@\s]+$"

# Event-time settings of the usage and digital streams.
WATERMARK_DELAY = "10 minutes"
WINDOW_DURATION = "5 minutes"

# Allowed enum values.
CHANGE_OPS = ["U", "D"]
SUBSCRIPTION_STATUSES = ["ACTIVE", "SUSPENDED", "CANCELLED"]
USAGE_TYPES = ["DATA", "VOICE", "SMS"]
PAYMENT_STATUSES = ["SUCCESS", "FAILED", "PENDING"]
