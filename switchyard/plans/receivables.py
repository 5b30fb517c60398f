"""What customers still owe, and how billed figures move as late invoices and payments land."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from switchyard.plans.billing import SUM_TYPE, WIDE_SUM_TYPE, paid_amounts, valid_invoices, valid_payments
from switchyard.plans.landing import LandingZone
from switchyard.session import new_workspace
from switchyard.sources.landing import ORDER_COLUMNS

AGED_ON = "2026-06-30"
# Oldest age in days of each band of what is owed; the last band has no end.
BANDS = {"owed_0_30": 30, "owed_31_60": 60, "owed_61_90": 90, "owed_over_90": None}

FIGURES = ["invoice_count", "invoiced_amount", "collected_amount", "outstanding_amount"]
# A run over the lines landed before this time is followed by one over all of them.
FIRST_RUN_UNTIL = "2026-04-01 00:00:00"


def aged_receivables(invoices: DataFrame, paid: DataFrame, as_of: str) -> DataFrame:
    """What each customer owes on ``as_of``, by the age of the invoices in days.

    An invoice counts with its last landed row. What was paid beyond an invoice's amount does not
    reduce another one."""
    values = F.struct("customer_id", "invoice_date", "amount")
    last = invoices.groupBy("invoice_id").agg(F.max_by(values, F.struct(*ORDER_COLUMNS)).alias("_last"))
    day = F.lit(as_of).cast("date")
    owed = F.col("amount") - F.coalesce("paid_amount", F.lit(0).cast(SUM_TYPE))
    owing = (
        last.select("invoice_id", "_last.*")
        .where(F.col("invoice_date") <= day)
        .join(paid, "invoice_id", "left")
        .select("customer_id", F.date_diff(day, "invoice_date").alias("age"), owed.alias("owed"))
        .where("owed > 0")
    )
    bands, youngest = [], 0
    for name, oldest in BANDS.items():
        fits = F.col("age") >= youngest
        if oldest is not None:
            fits &= F.col("age") <= oldest
            youngest = oldest + 1
        bands.append(F.sum(F.when(fits, F.col("owed")).otherwise(0)).cast(WIDE_SUM_TYPE).alias(name))
    return owing.groupBy("customer_id").agg(
        F.count("*").alias("open_invoices"), *bands, F.sum("owed").cast(WIDE_SUM_TYPE).alias("owed")
    )


def receivables_aging(spark: SparkSession, root: str, as_of: str = AGED_ON) -> DataFrame:
    """What each customer still owes, split by the age of the invoices, for collections."""
    landing = LandingZone(spark, root)
    return aged_receivables(valid_invoices(landing), paid_amounts(valid_payments(landing)), as_of)


def restatements_of(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """The billing summary's rows that are new or changed after each refresh, with one refresh per
    day on which lines landed: ``refresh_date``, ``invoice_date`` and the figures after it.

    Figures are running sums of what each day adds, so no earlier summary is computed again. An
    invoice's or a date's series has one row per day at most, however many lines landed."""
    day = F.to_date("_landed_at").alias("refresh_date")
    billed = invoices.groupBy("invoice_id", "invoice_date", day).agg(
        F.count("*").alias("rows"), F.sum("amount").cast(SUM_TYPE).alias("amount")
    )
    received = payments.where(F.col("status") == "SUCCESS").groupBy("invoice_id", day).agg(F.sum("amount").cast(SUM_TYPE).alias("paid"))
    # A payment counts for every date that its invoice was issued with.
    for_dates = billed.select("invoice_id", "invoice_date").distinct().join(received, "invoice_id")
    moves = billed.unionByName(for_dates, allowMissingColumns=True).groupBy("invoice_id", "invoice_date", "refresh_date").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("rows", "amount", "paid")]
    )

    def so_far(value: str, *keys: str) -> Column:
        w = Window.partitionBy(*keys).orderBy("refresh_date")
        return F.sum(value).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))

    invoice = ("invoice_id", "invoice_date")
    series = moves.select(
        *invoice, "refresh_date", "rows", "amount", "paid", so_far("rows", *invoice).alias("all_rows"), so_far("paid", *invoice).alias("all_paid")
    )
    # Every invoice row is paired with all that was paid for its invoice.
    after = F.col("all_rows").cast("decimal(20,0)") * F.col("all_paid").cast(SUM_TYPE)
    before = (F.col("all_rows") - F.col("rows")).cast("decimal(20,0)") * (F.col("all_paid") - F.col("paid")).cast(SUM_TYPE)
    first = (F.col("all_rows") == F.col("rows")) & (F.col("rows") > 0)
    daily = series.groupBy("invoice_date", "refresh_date").agg(
        F.count_if(first).alias("invoices"),
        F.sum("amount").cast(SUM_TYPE).alias("invoiced"),
        F.sum(after - before).cast(WIDE_SUM_TYPE).alias("collected"),
    ).where("invoices != 0 OR invoiced != 0 OR collected != 0")
    invoiced, collected = so_far("invoiced", "invoice_date"), so_far("collected", "invoice_date")
    return daily.select(
        "refresh_date",
        "invoice_date",
        so_far("invoices", "invoice_date").alias("invoice_count"),
        invoiced.cast(SUM_TYPE).alias("invoiced_amount"),
        collected.cast(WIDE_SUM_TYPE).alias("collected_amount"),
        (invoiced - collected).cast(WIDE_SUM_TYPE).alias("outstanding_amount"),
    )


def append_restatements(invoices: DataFrame, payments: DataFrame, path: str) -> None:
    """Append the restatements of refreshes that the log at ``path`` does not have yet, laid out by
    refresh. Rows of earlier refreshes are never altered, and a repeated refresh adds none."""
    rows = restatements_of(invoices, payments)
    try:
        last = rows.sparkSession.read.schema(rows.schema).parquet(path).agg(F.max("refresh_date")).first()[0]
    except AnalysisException:  # no log yet
        last = None
    new = rows if last is None else rows.where(F.col("refresh_date") > F.lit(last))
    new.repartition("refresh_date").write.mode("append").partitionBy("refresh_date").parquet(path)


def restated_summary(log: DataFrame) -> DataFrame:
    """The billing summary after the last refresh in ``log``: the latest row of each date."""
    latest = F.max_by(F.struct(*FIGURES), "refresh_date").alias("_latest")
    return log.groupBy("invoice_date").agg(latest).select("invoice_date", "_latest.*")


def billing_restatements(spark: SparkSession, root: str) -> DataFrame:
    """How each invoice date's billed figures moved from refresh to refresh: the stored log after a
    run over the lines landed first and a second run that continues it."""
    path = f"{new_workspace(spark, 'billing-restatements')}/log"
    landing = LandingZone(spark, root)
    invoices, payments = valid_invoices(landing), valid_payments(landing)
    early = F.col("_landed_at") < F.lit(FIRST_RUN_UNTIL).cast("timestamp")
    append_restatements(invoices.where(early), payments.where(early), path)
    append_restatements(invoices, payments, path)
    log = spark.read.schema(restatements_of(invoices, payments).schema).parquet(path)
    return log.select("refresh_date", "invoice_date", *FIGURES)
