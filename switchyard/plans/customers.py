"""Who customers are, and how long they have been with the company."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.operators.components import connected_by
from switchyard.plans.changes import current_customers, customer_changes_valid
from switchyard.plans.landing import LandingZone

TENURE_UNTIL = "2026-07-01 00:00:00"


def persons(valid: DataFrame) -> DataFrame:
    """The person behind every customer id in valid changes: ids that ever had a common email, also
    by way of other ids, are one person, named by the least id."""
    emails = valid.where("op = 'U'").select("customer_id", "email")
    found = connected_by(emails, "customer_id", "email").withColumnRenamed("component", "person_id")
    sizes = found.groupBy("person_id").agg(F.count("*").alias("accounts"))
    return found.join(sizes, "person_id").select("customer_id", "person_id", "accounts")


def customer_identities(spark: SparkSession, root: str) -> DataFrame:
    """Customer ids that belong to the same person, so that people can be counted."""
    return persons(customer_changes_valid(LandingZone(spark, root)))


def tenure_by_region(valid: DataFrame, as_of: str) -> DataFrame:
    """Whole months from the first valid change of current customers to ``as_of``, per region."""
    until = F.lit(as_of).cast("timestamp")
    firsts = valid.groupBy("customer_id").agg(F.min("effective_at").alias("since"))
    apart = (F.year(until) - F.year("since")) * 12 + F.month(until) - F.month("since")
    full = apart - F.when(F.col("since") + F.make_ym_interval(F.lit(0), apart) > until, 1).otherwise(0)
    months = F.greatest(full, F.lit(0)).cast("bigint").alias("months")
    current = current_customers(valid).select("customer_id", "region")
    return current.join(firsts, "customer_id").select("region", months).groupBy("region").agg(
        F.count("*").alias("customers"),
        F.avg("months").alias("avg_months"),
        F.min("months").alias("min_months"),
        F.max("months").alias("max_months"),
    )


def customer_tenure_by_region(spark: SparkSession, root: str, as_of: str = TENURE_UNTIL) -> DataFrame:
    """How long current customers have been with the company, in months, per region."""
    return tenure_by_region(customer_changes_valid(LandingZone(spark, root)), as_of)
