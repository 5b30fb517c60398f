"""Small landing data sets built for the tests (made-up customers, plans and invoices)."""

from __future__ import annotations

from tests.conftest import write_landing


def _customer(eid, cid, seq, op, email, region, segment):
    rec = {"event_id": eid, "customer_id": cid, "sequence": seq,
           "effective_at": "2024-01-01T00:00:00Z", "op": op}
    if op == "D" and region is None:
        return rec
    rec.update({"customer_name": f"Customer {cid}", "email": email, "region": region, "segment": segment})
    return rec


# Three arrivals of customer changes: inserts, late and out-of-order changes, a delete
# without payload, rejected rows (bad email, sequence 0, NULL op).
CUSTOMER_ARRIVALS = [
    ("2024-01-02T08:00:00", [
        _customer("E01", "C001", 1, "U", "a1@example.com", "NORTH", "Consumer"),
        _customer("E02", "C002", 1, "U", "b@example.com", "EAST", "Consumer"),
        _customer("E03", "C003", 1, "U", "c@example.com", "WEST", "Enterprise"),
    ]),
    ("2024-01-03T08:00:00", [
        _customer("E04", "C001", 4, "u", "A4@Example.com", "SOUTH", "Consumer"),
        _customer("E05", "C002", 3, "D", None, None, None),
        _customer("E06", "C004", 1, "U", "d@example.com", "SOUTH", "Enterprise"),
        _customer("E07", "C005", 1, "U", "not-an-email", "EAST", "Consumer"),
    ]),
    ("2024-01-04T08:00:00", [
        _customer("E08", "C001", 2, "U", "a2@example.com", "NORTH", "Consumer"),
        _customer("E09", "C001", 3, "U", "a2@example.com", "SOUTH", "Consumer"),
        _customer("E10", "C002", 2, "U", "b@example.com", "WEST", "Consumer"),
        _customer("E11", "C003", 0, "U", "c@example.com", "EAST", "Enterprise"),
        _customer("E12", "C003", 2, None, "c@example.com", "EAST", "Enterprise"),
    ]),
]


def _subscription(sid, cid, seq, op, plan, status):
    rec = {"event_id": f"{sid}-{seq}", "subscription_id": sid, "customer_id": cid, "sequence": seq,
           "effective_at": "2024-01-01T00:00:00Z", "op": op}
    if plan is not None:
        rec["plan_id"] = plan
    if status is not None:
        rec["status"] = status
    return rec


SUBSCRIPTIONS = [
    _subscription("S1", "C001", 2, "U", "P2", "active"),
    _subscription("S1", "C001", 1, "U", "P1", "ACTIVE"),
    _subscription("S2", "C002", 1, "U", "P1", "ACTIVE"),
    _subscription("S2", "C002", 2, "D", None, None),
    _subscription("S3", "C003", 1, "U", "P3", "ACTIVE"),
    _subscription("S4", "C004", 1, "U", "P1", "PAUSED"),
]

PLANS = [
    {"plan_id": "P1", "plan_name": "Basic 4G", "monthly_fee": 299.0, "data_gb": 20},
    {"plan_id": "P2", "plan_name": "Premium 5G", "monthly_fee": 699.0, "data_gb": 100},
    {"plan_id": "P3", "plan_name": "Ultra 5G", "monthly_fee": 999.0, "data_gb": 200},
]


def write_customer_case(spark, root: str) -> None:
    files = [(f"landing/customers/c{i}.json", landed, recs) for i, (landed, recs) in enumerate(CUSTOMER_ARRIVALS)]
    write_landing(spark, root, "customer_change_files", files)
    write_landing(spark, root, "subscription_change_files",
                  [("landing/subscriptions/s0.json", "2024-01-02T09:00:00", SUBSCRIPTIONS)])
    write_landing(spark, root, "plan_files", [("landing/reference/plans.json", "2023-12-30T00:00:00", PLANS)])


def _invoice(iid, day, amount):
    return {"invoice_id": iid, "customer_id": "C001", "invoice_date": day, "amount": amount, "status": "ISSUED"}


def _payment(pid, iid, amount, status):
    return {"payment_id": pid, "invoice_id": iid, "customer_id": "C001",
            "payment_time": "2024-03-05T10:00:00Z", "amount": amount, "status": status}


INVOICES = [
    _invoice("I1", "2024-01-01", 699.0),
    _invoice("I2", "2024-01-01", 999.0),
    _invoice("I3", "2024-02-01", 699.0),
    _invoice("I4", "2024-02-01", -5.0),
    _invoice("I5", "2024-03-01", 100.0),
    _invoice("I5", "2024-03-01", 100.0),
]
PAYMENTS = [
    _payment("A1", "I1", 400.0, "SUCCESS"),
    _payment("A2", "I1", 299.0, "success "),
    _payment("A3", "I2", 999.0, "FAILED"),
    _payment("A4", "I3", 800.0, "SUCCESS"),
    _payment("A5", "I5", 100.0, "SUCCESS"),
    _payment("A6", "I9", 50.0, "SUCCESS"),
    _payment("A7", "I2", 10.0, "SUCCESS\t"),
]


def write_billing_case(spark, root: str) -> None:
    write_landing(spark, root, "invoice_files", [("landing/invoices/i.json", "2024-03-02T00:00:00", INVOICES)])
    write_landing(spark, root, "payment_files", [("landing/payments/p.json", "2024-03-06T00:00:00", PAYMENTS)])
