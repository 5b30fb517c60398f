"""Receivables, restatements, identities and tenure against row-by-row models, on random rows made
up for the test."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from switchyard.plans import customers, receivables
from switchyard.plans.billing import billing_summary_of, paid_amounts

INVOICE = "invoice_id string, customer_id string, invoice_date date, amount decimal(18,2), status string, _landed_at timestamp, _source_file string, _line_number int"
PAYMENT = "payment_id string, invoice_id string, customer_id string, payment_time timestamp, amount decimal(18,2), status string, _landed_at timestamp, _source_file string, _line_number int"


def _billing(seed: int) -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(seed)

    def landed(i: int) -> tuple:
        return dt.datetime(2026, 1, 1) + dt.timedelta(hours=rng.randrange(240)), f"f{rng.randrange(9)}", i

    invoices = [
        (f"I{rng.randrange(60)}", f"C{rng.randrange(9)}", dt.date(2026, 1, 1) + dt.timedelta(days=rng.randrange(200)),
         Decimal(rng.randrange(0, 20000)) / 100, rng.choice(["PAID", "OPEN"]), *landed(i))
        for i in range(120)
    ]
    payments = [
        (f"P{i}", f"I{rng.randrange(70)}", "C1", dt.datetime(2026, 2, 1), Decimal(rng.randrange(0, 9000)) / 100,
         rng.choice(["SUCCESS", "SUCCESS", "FAILED"]), *landed(i))
        for i in range(150)
    ]
    return invoices + invoices[:10], payments + payments[:10]


def _paid(payments: list[tuple]) -> dict[str, Decimal]:
    paid: dict[str, Decimal] = defaultdict(Decimal)
    for p in payments:
        if p[5] == "SUCCESS":
            paid[p[1]] += p[4]
    return paid


def test_receivables_match_the_last_rows_of_invoices(spark):
    invoices, payments = _billing(1)
    last = {}
    for row in sorted(invoices, key=lambda r: r[5:]):
        last[row[0]] = row
    want: dict[str, list] = defaultdict(lambda: [0, *[Decimal(0)] * 5])
    paid = _paid(payments)
    for row in last.values():
        owed, age = row[3] - paid[row[0]], (dt.date(2026, 6, 30) - row[2]).days
        if owed > 0 and age >= 0:
            entry = want[row[1]]
            entry[0] += 1
            entry[1 + min(max(age - 1, 0) // 30, 3)] += owed
            entry[5] += owed
    found = receivables.aged_receivables(
        spark.createDataFrame(invoices, INVOICE), paid_amounts(spark.createDataFrame(payments, PAYMENT)), "2026-06-30"
    ).collect()
    assert {r[0]: list(r)[1:] for r in found} == dict(want)


def _summary(invoices: list[tuple], payments: list[tuple]) -> dict[dt.date, tuple]:
    paid = _paid(payments)
    per_date: dict[dt.date, list[tuple]] = defaultdict(list)
    for row in invoices:
        per_date[row[2]].append(row)
    figures = {}
    for date, rows in per_date.items():
        billed, collected = sum(r[3] for r in rows), sum(paid[r[0]] for r in rows)
        figures[date] = (len({r[0] for r in rows}), billed, collected, billed - collected)
    return figures


def test_restatements_follow_every_refresh_and_survive_a_restart(spark, scratch):
    invoices, payments = _billing(2)
    want, before = set(), {}
    for day in sorted({r[-3].date() for r in invoices + payments}):
        after = _summary([r for r in invoices if r[-3].date() <= day], [r for r in payments if r[-3].date() <= day])
        want |= {(day, date, *figures) for date, figures in after.items() if before.get(date) != figures}
        before = after
    bills, paid = spark.createDataFrame(invoices, INVOICE), spark.createDataFrame(payments, PAYMENT)
    path = f"{scratch}/log"
    early = F.col("_landed_at") < F.lit("2026-01-05").cast("timestamp")
    receivables.append_restatements(bills.where(early), paid.where(early), path)
    for _ in range(2):  # the second time there is nothing new
        receivables.append_restatements(bills, paid, path)
    log = spark.read.parquet(path).select("refresh_date", "invoice_date", *receivables.FIGURES)
    found = [tuple(r) for r in log.collect()]
    assert len(found) == len(set(found)) and set(found) == want
    latest = {tuple(r) for r in receivables.restated_summary(log).collect()}
    assert latest == {tuple(r) for r in billing_summary_of(bills, paid).collect()}


def test_persons_are_joined_over_any_number_of_emails(spark):
    rng = random.Random(3)
    chain = [(f"A{i + d:03d}", f"chain{i}@example.com") for i in range(70) for d in (0, 1)]
    shared = [(f"B{i}", "desk@example.com") for i in range(300)]
    loose = [(f"C{rng.randrange(80)}", f"r{rng.randrange(90)}@example.com") for _ in range(90)]
    rows = chain + shared + loose + [("D1", "alone@example.com")]
    root = {c: c for c, _ in rows}

    def find(c: str) -> str:
        while root[c] != c:
            c = root[c]
        return c

    by_email = defaultdict(list)
    for c, email in rows:
        by_email[email].append(c)
    for members in by_email.values():
        for c in members:
            low, high = sorted((find(members[0]), find(c)))
            root[high] = low
    changes = spark.createDataFrame([("U", *r) for r in rows + rows[:20]] + [("D", "D1", "desk@example.com"), ("D", "E1", None)], "op string, customer_id string, email string")
    found = customers.persons(changes).collect()
    assert len(found) == len(root) and {r["customer_id"]: r["person_id"] for r in found} == {c: find(c) for c in root}
    sizes = defaultdict(int)
    for c in root:
        sizes[find(c)] += 1
    assert all(r["accounts"] == sizes[r["person_id"]] for r in found)
    assert customers.persons(changes.limit(0)).count() == 0


def test_tenure_counts_whole_months_from_the_first_change(spark):
    rows = [
        ("e1", "C1", 5, "2026-03-15 08:00:00", "U", "NORTH"), ("e2", "C2", 1, "2026-04-01 00:00:00", "U", "NORTH"),
        ("e3", "C3", 2, "2026-08-01 00:00:00", "U", "SOUTH"), ("e4", "C4", 3, "2025-01-01 00:00:00", "D", None),
        ("e5", "C5", 9, "2026-06-01 00:00:00", "U", "SOUTH"), ("e6", "C5", 4, "2025-06-30 23:00:00", "D", None),
    ]
    changes = spark.createDataFrame(rows, "event_id string, customer_id string, sequence long, effective_at string, op string, region string")
    changes = changes.withColumns({"effective_at": F.col("effective_at").cast("timestamp"), "customer_name": F.lit("n"), "email": F.lit("e"), "segment": F.lit("s")})
    found = {tuple(r) for r in customers.tenure_by_region(changes, "2026-07-01 00:00:00").collect()}
    assert found == {("NORTH", 2, 3.0, 3, 3), ("SOUTH", 2, 6.0, 0, 12)}
