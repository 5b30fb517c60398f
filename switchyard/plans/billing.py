"""Invoices and payments: silver tables, quarantines and billing products.

Billing products aggregate *before* joining: invoice rows are reduced to one row per
(invoice, date) and payments to one row per invoice, so the join between them carries one
row per invoice whatever the number of repeated lines, and a repeated invoice row repeats
its payment by multiplication rather than by fan-out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.functions import money, normalize, utc_timestamp
from switchyard.functions.typing import utc_date_text
from switchyard.operators.quality import expect_or_drop, quarantine
from switchyard.plans import schemas as s
from switchyard.plans.changes import current_customers, customer_changes_valid
from switchyard.plans.landing import LandingZone

PROVENANCE = ["_rescued_data", "_source_file", "_ingested_at"]
INVOICE_COLUMNS = ["invoice_id", "customer_id", "invoice_date", "amount", "status"]
PAYMENT_COLUMNS = ["payment_id", "invoice_id", "customer_id", "payment_time", "amount", "status"]
SUM_TYPE = "decimal(28,2)"
WIDE_SUM_TYPE = "decimal(38,2)"


def typed_invoices(bronze: DataFrame) -> DataFrame:
    return bronze.withColumns(
        {
            "invoice_date": utc_date_text("invoice_date"),
            "amount": money("amount"),
            "status": normalize("status"),
        }
    )


def invoice_rule() -> Column:
    """Invoice id, customer, date and any status present; amount not negative. Rescued data
    is not checked."""
    c = F.col
    return (
        c("invoice_id").isNotNull()
        & c("customer_id").isNotNull()
        & c("invoice_date").isNotNull()
        & c("status").isNotNull()
        & (c("amount") >= 0)
    )


def typed_payments(bronze: DataFrame) -> DataFrame:
    return bronze.withColumns(
        {
            "payment_time": utc_timestamp("payment_time"),
            "amount": money("amount"),
            "status": normalize("status"),
        }
    )


def payment_rule() -> Column:
    """Payment id, invoice, customer and time present; amount not negative; known status."""
    c = F.col
    return (
        c("payment_id").isNotNull()
        & c("invoice_id").isNotNull()
        & c("customer_id").isNotNull()
        & c("payment_time").isNotNull()
        & (c("amount") >= 0)
        & c("status").isin(*s.PAYMENT_STATUSES)
    )


def valid_invoices(landing: LandingZone) -> DataFrame:
    return expect_or_drop(typed_invoices(landing.invoices()), invoice_rule())


def valid_payments(landing: LandingZone) -> DataFrame:
    return expect_or_drop(typed_payments(landing.payments()), payment_rule())


def paid_amounts(payments: DataFrame) -> DataFrame:
    """Sum of successful payments per invoice id (no dedup of payment ids)."""
    return (
        payments.where(F.col("status") == "SUCCESS")
        .groupBy("invoice_id")
        .agg(F.sum("amount").cast(SUM_TYPE).alias("paid_amount"))
    )


def settlement_of(invoices: DataFrame, paid: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Per (invoice_id, invoice_date, *extra_keys): invoice rows, invoiced, collected and
    outstanding amounts, each invoice row paired with its invoice's paid amount."""
    per_invoice = invoices.groupBy("invoice_id", "invoice_date", *extra_keys).agg(
        F.count(F.lit(1)).alias("invoice_rows"),
        F.sum("amount").cast(SUM_TYPE).alias("invoiced_amount"),
    )
    joined = per_invoice.join(paid, "invoice_id", "left")
    collected = (
        F.col("invoice_rows").cast("decimal(20,0)")
        * F.coalesce(F.col("paid_amount"), F.lit(0).cast(SUM_TYPE))
    ).cast(WIDE_SUM_TYPE)
    return joined.select(
        "invoice_id",
        "invoice_date",
        *extra_keys,
        "invoice_rows",
        "invoiced_amount",
        collected.alias("collected_amount"),
        (F.col("invoiced_amount") - collected).cast(WIDE_SUM_TYPE).alias("outstanding_amount"),
    )


# ------------------------------------------------------------------ jobs


def invoices_silver(spark: SparkSession, root: str) -> DataFrame:
    """Typed invoices that pass the invoice rule; repeated invoices kept."""
    return valid_invoices(LandingZone(spark, root)).select(*INVOICE_COLUMNS, *PROVENANCE)


def invoice_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Typed invoices that fail the invoice rule, kept instead of lost."""
    typed = typed_invoices(LandingZone(spark, root).invoices())
    return quarantine(typed, invoice_rule(), s.INVOICE_REJECT).select(
        *INVOICE_COLUMNS, *PROVENANCE, "reject_reason"
    )


def payments_silver(spark: SparkSession, root: str) -> DataFrame:
    """Typed payments that pass the payment rule; repeated payments kept."""
    return valid_payments(LandingZone(spark, root)).select(*PAYMENT_COLUMNS, *PROVENANCE)


def payment_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Typed payments that fail the payment rule, kept instead of lost."""
    typed = typed_payments(LandingZone(spark, root).payments())
    return quarantine(typed, payment_rule(), s.PAYMENT_REJECT).select(
        *PAYMENT_COLUMNS, *PROVENANCE, "reject_reason"
    )


def paid_per_invoice(spark: SparkSession, root: str) -> DataFrame:
    """Total successfully paid per invoice id."""
    return paid_amounts(valid_payments(LandingZone(spark, root)))


def invoice_settlement(spark: SparkSession, root: str) -> DataFrame:
    """Per invoice and date: rows, invoiced, collected and outstanding amounts."""
    landing = LandingZone(spark, root)
    return settlement_of(valid_invoices(landing), paid_amounts(valid_payments(landing)))


def billing_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily billing by invoice date: distinct invoices, invoiced, collected, outstanding."""
    landing = LandingZone(spark, root)
    return billing_summary_of(valid_invoices(landing), valid_payments(landing))


def billing_summary_of(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Billing summary from silver invoices and payments."""
    per_invoice = settlement_of(invoices, paid_amounts(payments))
    return per_invoice.groupBy("invoice_date").agg(
        F.count(F.lit(1)).alias("invoice_count"),
        F.sum("invoiced_amount").cast(SUM_TYPE).alias("invoiced_amount"),
        F.sum("collected_amount").cast(WIDE_SUM_TYPE).alias("collected_amount"),
        F.sum("outstanding_amount").cast(WIDE_SUM_TYPE).alias("outstanding_amount"),
    )


def orphan_payments(spark: SparkSession, root: str) -> DataFrame:
    """Successful payments whose invoice id matches no valid invoice."""
    landing = LandingZone(spark, root)
    invoice_ids = valid_invoices(landing).select("invoice_id")
    paid = valid_payments(landing).where(F.col("status") == "SUCCESS")
    return paid.join(invoice_ids, "invoice_id", "left_anti").select(
        "payment_id", "invoice_id", "customer_id", "payment_time", "amount"
    )


def invoice_payment_attempts(spark: SparkSession, root: str) -> DataFrame:
    """Payment attempts per invoice id from valid payments: ``attempts``,
    ``failed_attempts``, ``successful_payments``, ``first_success_time`` and
    ``failed_before_success`` (failed attempts timed before the first success; all failed
    attempts when nothing succeeded). Two partial aggregations joined on the invoice id,
    so an invoice with very many attempts is never gathered into one task."""
    payments = valid_payments(LandingZone(spark, root))
    failed = F.col("status") == "FAILED"
    success = F.col("status") == "SUCCESS"
    per_invoice = payments.groupBy("invoice_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(failed).alias("failed_attempts"),
        F.count_if(success).alias("successful_payments"),
        F.min(F.when(success, F.col("payment_time"))).alias("first_success_time"),
    )
    firsts = per_invoice.select("invoice_id", "first_success_time")
    before = (
        payments.where(failed)
        .join(firsts, "invoice_id", "inner")
        .where(F.col("first_success_time").isNull() | (F.col("payment_time") < F.col("first_success_time")))
        .groupBy("invoice_id")
        .agg(F.count(F.lit(1)).alias("failed_before_success"))
    )
    return per_invoice.join(before, "invoice_id", "left").select(
        "invoice_id",
        F.col("attempts").cast("bigint"),
        F.col("failed_attempts").cast("bigint"),
        F.col("successful_payments").cast("bigint"),
        "first_success_time",
        F.coalesce(F.col("failed_before_success"), F.lit(0)).cast("bigint").alias("failed_before_success"),
    )


def billing_by_region_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly invoiced and collected amounts per current customer region."""
    landing = LandingZone(spark, root)
    per_invoice = settlement_of(
        valid_invoices(landing), paid_amounts(valid_payments(landing)), ("customer_id",)
    )
    regions = current_customers(customer_changes_valid(landing)).select("customer_id", "region")
    joined = per_invoice.join(regions, "customer_id", "left")
    return joined.groupBy(
        F.trunc("invoice_date", "month").alias("invoice_month"), "region"
    ).agg(
        F.count_distinct("invoice_id").alias("invoice_count"),
        F.sum("invoiced_amount").cast(SUM_TYPE).alias("invoiced_amount"),
        F.sum("collected_amount").cast(WIDE_SUM_TYPE).alias("collected_amount"),
    )
