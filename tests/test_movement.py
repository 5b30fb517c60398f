"""Revenue movement, churn and credited campaigns against row-by-row models, on random changes
made up for the test."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F
from switchyard.plans import campaigns, revenue

CHANGE = "subscription_id string, customer_id string, event_id string, sequence long, op string, status string, plan_id string, effective_at timestamp"
PLANS = {"P1": 10.5, "P2": 20.0, "P3": None, "P4": 0.0}
MONTHS = [dt.datetime(2026, m, 1) for m in range(1, 8)]


def _subscription_changes(seed: int, n: int = 600) -> list[tuple]:
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        at = dt.datetime(2026, 1, 1) + dt.timedelta(hours=rng.randrange(0, 181 * 24))
        rows.append((
            f"S{rng.randrange(60)}", f"C{rng.randrange(20)}", f"e{i:04d}", rng.randrange(1, 30), rng.choice("UUUUD"),
            rng.choice(["ACTIVE", "ACTIVE", "SUSPENDED", "CANCELLED"]), rng.choice([*PLANS, "P9"]), at,
        ))
    return rows + rows[:30]


def _customer_changes(seed: int, n: int = 120) -> list[tuple]:
    return [(None, *r[1:]) for r in _subscription_changes(seed, n)]


def _state(rows: list[tuple], key: int, before: dt.datetime) -> dict[str, tuple]:
    best: dict[str, tuple] = {}
    for r in rows:
        rank = (r[3], r[4] == "D", r[2])
        if r[7] < before and (r[key] not in best or rank > best[r[key]][0]):
            best[r[key]] = (rank, r)
    return {k: v[1] for k, v in best.items() if v[1][4] != "D"}


def test_revenue_movement_matches_states_at_month_ends(spark):
    subscriptions, customers = _subscription_changes(1), _customer_changes(2)
    plans = spark.createDataFrame(list(PLANS.items()), "plan_id string, monthly_fee double")
    fees = []
    for instant in MONTHS:
        existing = _state(customers, 1, instant)
        fees.append({
            k: PLANS.get(r[6]) or 0.0
            for k, r in _state(subscriptions, 0, instant).items() if r[5] == "ACTIVE" and r[1] in existing
        })
    want = []
    for month, old, new in zip(MONTHS, fees, fees[1:]):
        moves = [(old.get(k, 0.0), new.get(k, 0.0)) for k in old | new if old.get(k, 0.0) != new.get(k, 0.0)]
        if moves:
            parts = [
                sum(b for a, b in moves if a == 0), sum(b - a for a, b in moves if 0 < a < b),
                sum(a - b for a, b in moves if 0 < b < a), sum(a for a, b in moves if b == 0),
            ]
            want.append((month.date(), sum(old.values()), *parts, sum(new.values())))
    periods = revenue.revenue_periods(
        spark.createDataFrame(subscriptions, CHANGE), spark.createDataFrame(customers, CHANGE), plans
    )
    assert sorted(map(tuple, revenue.revenue_movement(periods).collect())) == want


def test_losses_match_a_walk_through_each_subscription(spark):
    rows = _subscription_changes(3)
    want, held = [], {}
    for r in sorted(rows, key=lambda r: (r[0], r[3], r[4] == "D", r[2])):
        now = r[4] == "U" and r[5] in ("ACTIVE", "SUSPENDED")
        if held.get(r[0]) and not now:
            want.append((r[0], r[2]))
        held[r[0]] = now
    lost = revenue.subscription_losses(spark.createDataFrame(rows, CHANGE))
    assert sorted((r["subscription_id"], r["event_id"]) for r in lost.collect()) == sorted(want)


def test_plan_starts_and_credit(spark):
    at = lambda day, hour=0: dt.datetime(2026, 3, day, hour)
    rows = [
        ("S1", "C1", "e1", 1, "U", "ACTIVE", "P1", at(2)),  # first: a start
        ("S1", "C1", "e1", 1, "U", "ACTIVE", "P1", at(2)),  # the same line again
        ("S1", "C1", "e2", 2, "U", "SUSPENDED", "P2", at(3)),  # not active
        ("S1", "C1", "e3", 3, "U", "ACTIVE", "P2", at(4)),  # on that plan already
        ("S1", "C1", "e4", 4, "D", None, None, at(5)),
        ("S1", "C2", "e5", 5, "U", "ACTIVE", "P1", at(6)),  # another plan: a start
    ]
    starts = campaigns.plan_starts(spark.createDataFrame(rows, CHANGE))
    assert sorted((r["customer_id"], r["plan_id"]) for r in starts.collect()) == [("C1", "P1"), ("C2", "P1")]
    clicks = spark.createDataFrame(
        [("C1", at(1), "x"), ("C1", at(1), "x"), ("C2", at(7), "y")],
        "customer_id string, event_time timestamp, campaign_id string",
    )
    found = campaigns.credited_campaigns(clicks, starts).orderBy(F.col("campaign_id"))
    assert [tuple(r) for r in found.collect()] == [("x", 2, 1, 1), ("y", 1, 1, 0)]
