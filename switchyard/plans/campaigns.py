"""Marketing campaigns and what follows from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from switchyard.operators.asof import latest_before
from switchyard.plans.changes import subscription_changes_valid
from switchyard.plans.digital import attributes_of, silver_digital
from switchyard.plans.landing import LandingZone

OFFER_CLICK = "offer_click"
# How long a click is credited for what the customer starts after it.
CREDITED = "720 HOURS"


def plan_starts(valid: DataFrame) -> DataFrame:
    """Upserts of valid subscription changes that put an active subscription on a plan it was
    not on before: ``subscription_id, customer_id, plan_id, event_time``."""
    in_order = Window.partitionBy("subscription_id").orderBy("sequence", "event_id")
    upserts = valid.where(F.col("op") == "U").withColumn("_before", F.lag("plan_id").over(in_order))
    started = (F.col("status") == "ACTIVE") & ~F.col("plan_id").eqNullSafe(F.col("_before"))
    return upserts.where(started).select(
        "subscription_id", "customer_id", "plan_id", F.col("effective_at").alias("event_time")
    )


def credited_campaigns(clicks: DataFrame, starts: DataFrame) -> DataFrame:
    """Clicks, clicking customers and credited plan starts per campaign. A plan start is credited
    to the customer's latest click before it."""
    credited = latest_before(starts, clicks, "customer_id", "event_time", "campaign_id", CREDITED)
    per_start = credited.where("campaign_id IS NOT NULL").groupBy("campaign_id").agg(F.count("*").alias("plan_starts"))
    totals = clicks.groupBy("campaign_id").agg(
        F.count("*").alias("clicks"), F.count_distinct("customer_id").alias("customers")
    )
    return totals.join(per_start, "campaign_id", "left").select(
        "campaign_id", "clicks", "customers", F.coalesce("plan_starts", F.lit(0)).cast("bigint").alias("plan_starts")
    )


def campaign_plan_starts(spark: SparkSession, root: str) -> DataFrame:
    """New and changed plans credited to the campaign whose offer the customer last clicked."""
    landing = LandingZone(spark, root)
    clicks = attributes_of(silver_digital(landing)).where(
        (F.col("event_name") == OFFER_CLICK) & F.col("campaign_id").isNotNull()
    )
    return credited_campaigns(clicks, plan_starts(subscription_changes_valid(landing)))
