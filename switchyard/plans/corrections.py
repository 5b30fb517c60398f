"""Correcting stored tables after the fact: erasing customers, and readmitting changes that were
quarantined for a field which has since been declared."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.functions.variant import string_at
from switchyard.operators import cdc
from switchyard.operators.joins import lookup_join
from switchyard.operators.quality import REJECT_REASON, expect_or_drop, quarantine
from switchyard.plans import changes, digital, usage
from switchyard.plans import schemas as s
from switchyard.plans.landing import LandingZone
from switchyard.session import new_workspace
from switchyard.streaming.cdc_incremental import IncrementalCurrentState

# ------------------------------------------------------------------ erasure

def store_customer_tables(landing: LandingZone, path: str) -> dict[str, str]:
    """Store every table that holds a customer's data below ``path``; returns name to path.

    Landed lines are parsed once, into the bronze tables, which keep their order of arrival; the
    other tables are made from stored ones."""
    tables = {}

    def store(name: str, table: DataFrame) -> DataFrame:
        tables[name] = f"{path}/{name}"
        table.write.parquet(tables[name])
        return landing.spark.read.parquet(tables[name])

    typed = changes.typed_customers(store("ingest_customer_changes", landing.customer_changes()))
    columns = [*changes.CUSTOMER_COLUMNS, "op", *changes.PROVENANCE]
    valid = store("validate_customer_changes", expect_or_drop(typed, changes.customer_rule()).select(*columns))
    rejected = quarantine(typed, changes.customer_rule(), s.CUSTOMER_REJECT)
    store("quarantine_customer_changes", rejected.select(*columns, REJECT_REASON))
    store("customer_history", changes.customer_history_of(valid))

    typed = usage.typed_usage(store("ingest_usage_files", landing.usage()))
    columns = [*usage.USAGE_COLUMNS, *usage.PROVENANCE]
    store("usage_events_silver", usage.silver_usage_of(typed).select(*columns))
    rejected = quarantine(typed, usage.usage_rule(), s.USAGE_REJECT)
    store("usage_quarantine", rejected.select(*columns, REJECT_REASON))

    typed = digital.shred(store("ingest_digital_events", landing.digital_events()))
    store("digital_events_silver", digital.as_output(digital.silver_digital_of(typed)))
    rejected = quarantine(typed, digital.digital_rule(), s.DIGITAL_REJECT)
    store("digital_quarantine", digital.as_output(rejected, REJECT_REASON))
    return tables


def customer_of(table: DataFrame) -> Column:
    """Where a row names its customer: a column, or a key of the record kept whole."""
    if "customer_id" in table.columns:
        return F.col("customer_id")
    return string_at(F.col("raw_event"), "$.customer_id")


def deleted_customers(valid: DataFrame) -> DataFrame:
    """Customers that valid changes mention but whose last change deletes them, as tombstones:
    ``customer_id`` and the greatest ``sequence``. Keep them: they outlive the erased rows."""
    state = changes.current_customers(valid, keep_tombstones=True)
    return state.where(F.col(cdc.IS_DELETE)).select("customer_id", "sequence")


def without_erased(valid: DataFrame, tombstones: DataFrame) -> DataFrame:
    """Valid customer changes without those that an erasure has overtaken: a change of an erased
    customer counts only if its sequence is greater than the tombstone's."""
    last = tombstones.groupBy("customer_id").agg(F.max("sequence").alias("_erased_up_to"))
    marked = lookup_join(valid, last, "customer_id", "left")
    return marked.where("_erased_up_to IS NULL OR sequence > _erased_up_to").select(valid.columns)


def erase(table: DataFrame, tombstones: DataFrame) -> DataFrame:
    """``table`` without the rows of erased customers; ids are compared exactly, and rows
    without a customer stay."""
    erased = tombstones.select(F.col("customer_id").alias("_customer")).distinct()
    return lookup_join(table.withColumn("_customer", customer_of(table)), erased, "_customer", "left_anti").select(table.columns)


def rewrite_without(
    spark: SparkSession, tables: Mapping[str, str], tombstones: DataFrame, target: str
) -> DataFrame:
    """Rewrite stored tables (name to path) below ``target`` without the rows
    of erased customers; returns ``dataset, rows_removed, rows_kept``."""
    report = []
    for name, path in tables.items():
        stored = spark.read.parquet(path)
        erase(stored, tombstones).write.mode("errorifexists").parquet(f"{target}/{name}")
        kept = spark.read.schema(stored.schema).parquet(f"{target}/{name}").count()
        report.append((name, stored.count() - kept, kept))
    return spark.createDataFrame(report, "dataset string, rows_removed bigint, rows_kept bigint")


def erase_deleted_customers(spark: SparkSession, root: str) -> DataFrame:
    """Erase deleted customers from every stored customer, usage and digital table, and report
    what was removed."""
    workspace = new_workspace(spark, "erasure")
    tables = store_customer_tables(LandingZone(spark, root), f"{workspace}/tables")
    valid = spark.read.parquet(tables["validate_customer_changes"])
    deleted_customers(valid).write.parquet(f"{workspace}/tombstones")
    return rewrite_without(spark, tables, spark.read.parquet(f"{workspace}/tombstones"), f"{workspace}/erased")


# -------------------------------------------------------------- readmission

LOYALTY_TIER = "loyalty_tier"


def declare_field(df: DataFrame, name: str) -> DataFrame:
    """Turn the rescued field ``name`` into a text column of its own; ``_rescued_data`` keeps the
    rest and is NULL if there is none. A rescued JSON null gives NULL, as in a declared field."""
    rescued = F.from_json("_rescued_data", "map<string,string>")
    rest = F.map_filter(rescued, lambda k, _: k != name)
    return df.withColumns(
        {
            name: F.nullif(rescued[name], F.lit("null")),
            "_rescued_data": F.when(F.size(rest) > 0, F.to_json(rest)),
        }
    )


def readmitted(quarantined: DataFrame, name: str, rule: Column) -> tuple[DataFrame, DataFrame]:
    """Judge quarantined rows again with the field ``name`` declared: (rows that now pass
    ``rule``, rows that stay). A row that stays keeps all that was rescued."""
    judged = declare_field(quarantined.withColumn("_before", F.col("_rescued_data")), name)
    judged = judged.withColumn("_passes", F.coalesce(rule, F.lit(False)))
    passing = judged.where("_passes").drop("_passes", "_before", REJECT_REASON)
    return passing, judged.where("NOT _passes").withColumn("_rescued_data", F.col("_before")).drop("_passes", "_before")


def readmit_customer_changes(spark: SparkSession, root: str) -> DataFrame:
    """Customer current state after declaring the loyalty tier: changes quarantined only for it
    join the valid ones, and are folded into the current state by sequence."""
    workspace = new_workspace(spark, "readmission")
    stored = {}
    for name, job in (("valid", changes.validate_customer_changes), ("quarantine", changes.quarantine_customer_changes)):
        job(spark, root).write.parquet(f"{workspace}/{name}")
        stored[name] = spark.read.parquet(f"{workspace}/{name}")
    passing, staying = readmitted(stored["quarantine"], LOYALTY_TIER, changes.customer_rule())
    valid = declare_field(stored["valid"], LOYALTY_TIER)
    valid.write.parquet(f"{workspace}/declared/valid/load=first")
    passing.write.parquet(f"{workspace}/declared/valid/load=readmitted")
    staying.write.parquet(f"{workspace}/declared/quarantine")

    columns = [*changes.CUSTOMER_COLUMNS, LOYALTY_TIER]
    state = IncrementalCurrentState(
        spark, f"{workspace}/declared/current", ["customer_id"], [*columns, "op"], changes.is_delete
    )
    for number, load in enumerate(("first", "readmitted")):
        state.apply(spark.read.schema(valid.schema).parquet(f"{workspace}/declared/valid/load={load}"), number)
    return state.current().select(*columns)
