"""Customer and subscription change feeds: typing, rules, current state, history and
change feeds between refreshes."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.functions import normalize, trim_lower, utc_timestamp
from switchyard.operators import cdc
from switchyard.operators.quality import expect_or_drop, quarantine
from switchyard.plans import schemas as s
from switchyard.plans.landing import LandingZone
from switchyard.session import new_workspace

PROVENANCE = ["_rescued_data", "_source_file", "_ingested_at"]
CUSTOMER_COLUMNS = [
    "event_id", "customer_id", "sequence", "effective_at", "customer_name", "email",
    "region", "segment",
]
SUBSCRIPTION_COLUMNS = [
    "event_id", "subscription_id", "customer_id", "sequence", "effective_at", "plan_id",
    "status",
]
HISTORY_COLUMNS = [*CUSTOMER_COLUMNS, "valid_from", "valid_to"]
# Refresh boundary used to publish the change feed between two refreshes.
FEED_BOUNDARY = "2026-04-01 00:00:00"


# ---------------------------------------------------------------- customers


def typed_customers(bronze: DataFrame) -> DataFrame:
    """Type customer changes: ``effective_at`` to timestamp, ``op`` normalized, ``email``
    trimmed and lower-cased; name, region and segment stay as sent."""
    return bronze.withColumns(
        {
            "effective_at": utc_timestamp("effective_at"),
            "op": normalize("op"),
            "email": trim_lower("email"),
        }
    )


def customer_rule() -> Column:
    """Nothing rescued; envelope complete; sequence positive; op U or D; an upsert also
    needs name, region, segment and a well-formed email."""
    c = F.col
    envelope = (
        c("_rescued_data").isNull()
        & c("event_id").isNotNull()
        & c("customer_id").isNotNull()
        & c("effective_at").isNotNull()
        & (c("sequence") > 0)
        & c("op").isin(*s.CHANGE_OPS)
    )
    payload = (
        c("customer_name").isNotNull()
        & c("region").isNotNull()
        & c("segment").isNotNull()
        & c("email").rlike(s.EMAIL_PATTERN)
    )
    return envelope & ((c("op") == "D") | payload)


def customer_changes_typed(landing: LandingZone) -> DataFrame:
    return typed_customers(landing.customer_changes())


def customer_changes_valid(landing: LandingZone) -> DataFrame:
    return expect_or_drop(customer_changes_typed(landing), customer_rule())


def customer_changes_rejected(landing: LandingZone) -> DataFrame:
    return quarantine(customer_changes_typed(landing), customer_rule(), s.CUSTOMER_REJECT)


def is_delete() -> Column:
    return F.col("op") == "D"


def current_customers(valid: DataFrame, keep_tombstones: bool = False) -> DataFrame:
    """SCD1 current state of customers from valid changes."""
    return cdc.scd1(
        valid.select(*CUSTOMER_COLUMNS, "op"), ["customer_id"], is_delete(),
        keep_tombstones=keep_tombstones,
    ).drop("op").select(*CUSTOMER_COLUMNS, *([cdc.IS_DELETE] if keep_tombstones else []))


def customer_history_of(valid: DataFrame) -> DataFrame:
    """SCD2 history of customers, tracking region and segment."""
    return cdc.scd2(
        valid.select(*CUSTOMER_COLUMNS, "op"), ["customer_id"], is_delete(),
        tracked=["region", "segment"],
    ).select(*HISTORY_COLUMNS)


def validate_customer_changes(spark: SparkSession, root: str) -> DataFrame:
    """Typed customer changes that pass the customer rule (input of the change-apply steps)."""
    return customer_changes_valid(LandingZone(spark, root)).select(
        *CUSTOMER_COLUMNS, "op", *PROVENANCE
    )


def quarantine_customer_changes(spark: SparkSession, root: str) -> DataFrame:
    """Typed customer changes that fail the customer rule, with the reject reason."""
    return customer_changes_rejected(LandingZone(spark, root)).select(
        *CUSTOMER_COLUMNS, "op", *PROVENANCE, "reject_reason"
    )


def customer_current(spark: SparkSession, root: str) -> DataFrame:
    """Current state of every existing customer (SCD Type 1), deletes applied."""
    return current_customers(customer_changes_valid(LandingZone(spark, root)))


def customer_history(spark: SparkSession, root: str) -> DataFrame:
    """Customer history (SCD Type 2) over region and segment."""
    return customer_history_of(customer_changes_valid(LandingZone(spark, root)))


def customer_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """Change feed of customer current state between the refresh that had the lines landed
    before the boundary and the refresh that has all lines."""
    valid = customer_changes_valid(LandingZone(spark, root))
    seen_before = F.col("_landed_at") < F.lit(FEED_BOUNDARY).cast("timestamp")
    feed = cdc.scd1_change_feed(valid, ["customer_id"], is_delete(), seen_before, CUSTOMER_COLUMNS)
    return feed.select(cdc.CHANGE_TYPE, *CUSTOMER_COLUMNS)


def change_log_of(valid: DataFrame) -> DataFrame:
    """Entries of the change log of customer current state, with one refresh per arrival day."""
    log = cdc.scd1_change_log(
        valid, ["customer_id"], is_delete(), F.to_date("_landed_at"), CUSTOMER_COLUMNS
    )
    return log.withColumnRenamed("refresh", "refresh_date")


def append_change_log(valid: DataFrame, path: str) -> None:
    """Append the entries of refreshes that the log at ``path`` does not have yet, laid out by
    refresh, so that a reader can take those after a date. Earlier entries are never altered;
    a repeated refresh adds none."""
    spark = valid.sparkSession
    log = change_log_of(valid)
    try:
        last = spark.read.schema(log.schema).parquet(path).agg(F.max("refresh_date")).first()[0]
    except AnalysisException:  # no log yet
        last = None
    new = log if last is None else log.where(F.col("refresh_date") > F.lit(last))
    new.repartition("refresh_date").write.mode("append").partitionBy("refresh_date").parquet(path)


def customer_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Every change of the customer current-state table, refreshed once per arrival day: the
    stored log after an earlier run over the lines landed before the boundary and a second run
    that continues it."""
    path = f"{new_workspace(spark, 'customer-change-log')}/log"
    valid = customer_changes_valid(LandingZone(spark, root))
    append_change_log(valid.where(F.col("_landed_at") < F.lit(FEED_BOUNDARY).cast("timestamp")), path)
    append_change_log(valid, path)
    log = spark.read.schema(change_log_of(valid).schema).parquet(path)
    return log.select("refresh_date", cdc.CHANGE_TYPE, *CUSTOMER_COLUMNS)


def consistency_issues(history: DataFrame, current: DataFrame, key: str) -> DataFrame:
    """Keys where the open history versions and the current state disagree:
    ``only_current``, ``only_history`` or ``differs`` (any column, NULL equal to NULL)."""
    cols = current.columns
    open_versions = history.where(F.col("valid_to").isNull()).select(*cols)
    feed = cdc.change_feed(open_versions, current, [key])
    return feed.groupBy(key).agg(
        F.max(
            F.when(F.col(cdc.CHANGE_TYPE) == "insert", "only_current")
            .when(F.col(cdc.CHANGE_TYPE) == "delete", "only_history")
            .otherwise("differs")
        ).alias("issue")
    )


def scd_consistency_check(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose open history version disagrees with current state (empty when
    both tables are right)."""
    valid = customer_changes_valid(LandingZone(spark, root))
    return consistency_issues(customer_history_of(valid), current_customers(valid), "customer_id")


# ------------------------------------------------------------ subscriptions


def typed_subscriptions(bronze: DataFrame) -> DataFrame:
    """Type subscription changes: ``effective_at`` to timestamp; ``op`` and ``status``
    normalized."""
    return bronze.withColumns(
        {
            "effective_at": utc_timestamp("effective_at"),
            "op": normalize("op"),
            "status": normalize("status"),
        }
    )


def subscription_rule() -> Column:
    """Nothing rescued; envelope complete (customer even on a delete); sequence positive;
    op U or D; an upsert also needs a plan and a known status."""
    c = F.col
    envelope = (
        c("_rescued_data").isNull()
        & c("event_id").isNotNull()
        & c("subscription_id").isNotNull()
        & c("customer_id").isNotNull()
        & c("effective_at").isNotNull()
        & (c("sequence") > 0)
        & c("op").isin(*s.CHANGE_OPS)
    )
    payload = c("plan_id").isNotNull() & c("status").isin(*s.SUBSCRIPTION_STATUSES)
    return envelope & ((c("op") == "D") | payload)


def subscription_changes_typed(landing: LandingZone) -> DataFrame:
    return typed_subscriptions(landing.subscription_changes())


def subscription_changes_valid(landing: LandingZone) -> DataFrame:
    return expect_or_drop(subscription_changes_typed(landing), subscription_rule())


def current_subscriptions(valid: DataFrame, keep_tombstones: bool = False) -> DataFrame:
    return cdc.scd1(
        valid.select(*SUBSCRIPTION_COLUMNS, "op"), ["subscription_id"], is_delete(),
        keep_tombstones=keep_tombstones,
    ).drop("op").select(*SUBSCRIPTION_COLUMNS, *([cdc.IS_DELETE] if keep_tombstones else []))


SUBSCRIPTION_HISTORY_COLUMNS = [*SUBSCRIPTION_COLUMNS, "valid_from", "valid_to"]


def subscription_history_of(valid: DataFrame) -> DataFrame:
    """SCD2 history of subscriptions, tracking status, plan and owner."""
    return cdc.scd2(
        valid.select(*SUBSCRIPTION_COLUMNS, "op"), ["subscription_id"], is_delete(),
        tracked=["status", "plan_id", "customer_id"],
    ).select(*SUBSCRIPTION_HISTORY_COLUMNS)


def subscription_history(spark: SparkSession, root: str) -> DataFrame:
    """Subscription history (SCD Type 2) over status, plan and owner: the base for churn
    and plan-change reports. Open versions equal the current subscriptions."""
    return subscription_history_of(subscription_changes_valid(LandingZone(spark, root)))


def validate_subscription_changes(spark: SparkSession, root: str) -> DataFrame:
    """Typed subscription changes that pass the subscription rule."""
    return subscription_changes_valid(LandingZone(spark, root)).select(
        *SUBSCRIPTION_COLUMNS, "op", *PROVENANCE
    )


def quarantine_subscription_changes(spark: SparkSession, root: str) -> DataFrame:
    """Typed subscription changes that fail the subscription rule, with the reject reason."""
    rejected = quarantine(
        subscription_changes_typed(LandingZone(spark, root)), subscription_rule(),
        s.SUBSCRIPTION_REJECT,
    )
    return rejected.select(*SUBSCRIPTION_COLUMNS, "op", *PROVENANCE, "reject_reason")


def subscription_current(spark: SparkSession, root: str) -> DataFrame:
    """Current state of every existing subscription (SCD Type 1); the latest owner wins."""
    return current_subscriptions(subscription_changes_valid(LandingZone(spark, root)))


def subscription_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """Change feed of subscription current state between two refreshes."""
    valid = subscription_changes_valid(LandingZone(spark, root))
    seen_before = F.col("_landed_at") < F.lit(FEED_BOUNDARY).cast("timestamp")
    feed = cdc.scd1_change_feed(
        valid, ["subscription_id"], is_delete(), seen_before, SUBSCRIPTION_COLUMNS
    )
    return feed.select(cdc.CHANGE_TYPE, *SUBSCRIPTION_COLUMNS)
