"""How recurring revenue and the number of subscriptions move from month to month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from switchyard.functions import utc_month
from switchyard.operators import cdc
from switchyard.operators.joins import lookup_join
from switchyard.plans.changes import (
    customer_changes_valid, is_delete, subscription_changes_valid,
)
from switchyard.plans.landing import LandingZone

# Exact sums of fees; the report shows doubles, as the plans do.
FEE = "decimal(38,6)"


def revenue_periods(subscriptions: DataFrame, customers: DataFrame, plans: DataFrame) -> DataFrame:
    """Monthly fee of each subscription while it is active and its customer exists, from valid
    changes: ``subscription_id, fee, from_month, to_month`` (exclusive; NULL while it lasts).
    States are those at the end of a month."""
    month = utc_month("effective_at")
    columns = ["event_id", "sequence"]
    active = cdc.scd1_by_period(
        subscriptions.select("subscription_id", "customer_id", "plan_id", "status", *columns, "op", "effective_at"),
        ["subscription_id"], is_delete(), month,
    ).where(~F.col(cdc.IS_DELETE) & (F.col("status") == "ACTIVE"))
    existing = cdc.scd1_by_period(
        customers.select("customer_id", *columns, "op", "effective_at"), ["customer_id"], is_delete(), month
    ).where(~F.col(cdc.IS_DELETE))
    fees = plans.select("plan_id", F.col("monthly_fee").cast(FEE).alias("fee")).where("fee <> 0")
    charged = lookup_join(active, fees, "plan_id", "inner").select(
        "subscription_id", "customer_id", "fee", F.col("from_period").alias("s_from"), F.col("to_period").alias("s_to")
    )
    known = existing.select("customer_id", F.col("from_period").alias("c_from"), F.col("to_period").alias("c_to"))
    both = charged.join(known, "customer_id").select(
        "subscription_id", "fee",
        F.greatest("s_from", "c_from").alias("from_month"), F.least("s_to", "c_to").alias("to_month"),
    )
    return both.where("to_month IS NULL OR from_month < to_month")


def revenue_movement(periods: DataFrame) -> DataFrame:
    """Opening and closing revenue of each month with movement, and what moved it."""
    start = periods.select("subscription_id", F.col("from_month").alias("month"), F.lit(0).cast(FEE).alias("old"), F.col("fee").alias("new"))
    end = periods.where("to_month IS NOT NULL").select(
        "subscription_id", F.col("to_month").alias("month"), F.col("fee").alias("old"), F.lit(0).cast(FEE).alias("new")
    )
    # Periods of a subscription don't overlap, so a month sees one end and one start at most.
    moved = start.unionByName(end).groupBy("subscription_id", "month").agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    rise = F.col("new") - F.col("old")
    kinds = {
        "new_revenue": (rise > 0) & (F.col("old") == 0),
        "expansion_revenue": (rise > 0) & (F.col("old") != 0),
        "contraction_revenue": (rise < 0) & (F.col("new") != 0),
        "lost_revenue": (rise < 0) & (F.col("new") == 0),
    }
    months = moved.where(rise != 0).groupBy("month").agg(
        F.sum(rise).cast(FEE).alias("_rise"),
        *[F.coalesce(F.sum(F.when(kind, F.abs(rise))), F.lit(0)).alias(name) for name, kind in kinds.items()],
    )
    # One row per month.
    closing = F.sum("_rise").over(Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return months.withColumn("_closing", closing).select(
        "month",
        (F.col("_closing") - F.col("_rise")).cast("double").alias("opening_revenue"),
        *[F.col(name).cast("double").alias(name) for name in kinds],
        F.col("_closing").cast("double").alias("closing_revenue"),
    )


def revenue_movement_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Each month's change in recurring revenue: new, expansion, contraction and lost."""
    landing = LandingZone(spark, root)
    return revenue_movement(
        revenue_periods(subscription_changes_valid(landing), customer_changes_valid(landing), landing.plans())
    )


def subscription_losses(valid: DataFrame) -> DataFrame:
    """Valid changes that end a held (active or suspended) subscription, in sequence order."""
    in_order = Window.partitionBy("subscription_id").orderBy("sequence", is_delete(), "event_id")
    held = (F.col("op") == "U") & F.col("status").isin("ACTIVE", "SUSPENDED")
    return valid.withColumn("_held", held).withColumn("_was_held", F.lag("_held").over(in_order)).where("_was_held AND NOT _held")


def subscription_churn_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Subscriptions lost per month, by cancellation or deletion."""
    lost = subscription_losses(subscription_changes_valid(LandingZone(spark, root)))
    return lost.groupBy(utc_month("effective_at").alias("churn_month")).agg(
        F.count_if(~is_delete()).alias("cancelled"),
        F.count_if(is_delete()).alias("deleted"),
        F.count_distinct("subscription_id").alias("subscriptions"),
    )
