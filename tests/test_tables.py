"""Properties of the jobs over the given landing tables."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from switchyard.operators import cdc
from switchyard.plans import billing, changes, usage
from switchyard.plans.landing import LandingZone


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.mark.parametrize(
    "valid, rejected, feed",
    [
        (changes.validate_customer_changes, changes.quarantine_customer_changes, "customer_changes"),
        (changes.validate_subscription_changes, changes.quarantine_subscription_changes, "subscription_changes"),
        (billing.invoices_silver, billing.invoice_quarantine, "invoices"),
        (billing.payments_silver, billing.payment_quarantine, "payments"),
    ],
)
def test_valid_and_quarantine_partition_bronze(spark, root, valid, rejected, feed):
    bronze = getattr(LandingZone(spark, root), feed)()
    n_valid, n_rejected = valid(spark, root).count(), rejected(spark, root).count()
    assert n_valid + n_rejected == bronze.count()
    assert rejected(spark, root).where(F.col("reject_reason").isNull()).count() == 0


def test_current_state_and_history_agree(spark, root):
    assert changes.scd_consistency_check(spark, root).count() == 0


@pytest.mark.parametrize(
    "current, key",
    [(changes.current_customers, "customer_id"), (changes.current_subscriptions, "subscription_id")],
)
def test_change_feed_applies(spark, root, current, key):
    lz = LandingZone(spark, root)
    valid = (
        changes.customer_changes_valid(lz) if key == "customer_id" else changes.subscription_changes_valid(lz)
    )
    before = current(valid.where(F.col("_landed_at") < F.lit(changes.FEED_BOUNDARY).cast("timestamp")))
    after = current(valid)
    feed = cdc.change_feed(before, after, [key])
    applied = cdc.apply_change_feed(before, feed, [key])
    assert sorted(map(tuple, applied.collect())) == sorted(map(tuple, after.collect()))


def test_settlement_adds_up_to_summary(spark, root):
    per_invoice = billing.invoice_settlement(spark, root)
    by_date = per_invoice.groupBy("invoice_date").agg(
        F.sum("invoiced_amount").alias("i"), F.sum("collected_amount").alias("c")
    )
    summary = {r["invoice_date"]: (r["invoiced_amount"], r["collected_amount"])
               for r in billing.billing_summary(spark, root).collect()}
    assert {r["invoice_date"]: (r["i"], r["c"]) for r in by_date.collect()} == summary


def test_approximate_queries_within_bounds(spark, root):
    silver = usage.silver_usage(LandingZone(spark, root)).collect()
    exact = defaultdict(set)
    values = defaultdict(list)
    for r in silver:
        day = r["event_time"].date()
        if r["customer_id"] is not None:
            exact[day].add(r["customer_id"])
        if r["event_type"] == "DATA" and r["bytes_down"] is not None:
            values[day].append(r["bytes_down"])
    approx = {r["usage_date"]: r["approx_customers"] for r in usage.daily_active_customers_approx(spark, root).collect()}
    assert set(approx) == set(exact)
    for day, ids in exact.items():
        assert abs(approx[day] - len(ids)) <= 0.05 * len(ids)
    for r in usage.usage_percentiles_approx(spark, root).collect():
        vals = sorted(values[r["usage_date"]])
        n = len(vals)
        for q, got in ((0.5, r["p50_bytes_down"]), (0.95, r["p95_bytes_down"])):
            want = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - want) for k in ranks) <= max(1, 0.01 * n)


def test_top_data_customers_matches_brute_force(spark, root):
    silver = usage.silver_usage(LandingZone(spark, root)).where(F.col("event_type") == "DATA").collect()
    totals = defaultdict(lambda: defaultdict(int))
    seen = defaultdict(set)
    for r in silver:
        month = r["event_time"].date().replace(day=1)
        if r["bytes_down"] is not None:
            totals[month][r["customer_id"]] += r["bytes_down"]
            seen[month].add(r["customer_id"])
    want = []
    for month, per in totals.items():
        ranked = sorted(per.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
        want += [(month, i + 1, c, b) for i, (c, b) in enumerate(ranked)]
    got = [tuple(r) for r in usage.top_data_customers(spark, root).collect()]
    assert sorted(got) == sorted(want)


def test_quarantine_reasons_add_up(spark, root):
    reasons = {r["failed_check"]: r["rows"] for r in usage.usage_quarantine_reasons(spark, root).collect()}
    assert sum(reasons.values()) == usage.usage_quarantine(spark, root).count()
    assert None not in reasons


def test_payment_attempts_match_brute_force(spark, root):
    rows = billing.payments_silver(spark, root).collect()
    per = defaultdict(list)
    for r in rows:
        per[r["invoice_id"]].append(r)
    want = {}
    for inv, ps in per.items():
        succ = [p["payment_time"] for p in ps if p["status"] == "SUCCESS"]
        first = min(succ) if succ else None
        failed = [p for p in ps if p["status"] == "FAILED"]
        before = sum(1 for p in failed if first is None or p["payment_time"] < first)
        want[inv] = (len(ps), len(failed), len(succ), first, before)
    got = {r["invoice_id"]: tuple(r)[1:] for r in billing.invoice_payment_attempts(spark, root).collect()}
    assert got == want


def test_subscription_history_agrees_with_current(spark, root):
    history = changes.subscription_history(spark, root)
    current = changes.subscription_current(spark, root)
    assert changes.consistency_issues(history, current, "subscription_id").count() == 0
