"""Billing products and the customer profile with its measures and personal-data controls."""

from __future__ import annotations

from decimal import Decimal

import pytest
from switchyard.plans import billing

from tests.cases import write_billing_case


def test_billing_summary(spark, scratch):
    write_billing_case(spark, scratch)
    got = sorted(tuple(r) for r in billing.billing_summary(spark, scratch).collect())
    d = Decimal
    assert [(str(r[0]), *r[1:]) for r in got] == [
        ("2024-01-01", 2, d("1698.00"), d("699.00"), d("999.00")),
        ("2024-02-01", 1, d("699.00"), d("800.00"), d("-101.00")),
        ("2024-03-01", 1, d("200.00"), d("200.00"), d("0.00")),
    ]


def test_billing_partitions_and_orphans(spark, scratch):
    write_billing_case(spark, scratch)
    assert billing.invoices_silver(spark, scratch).count() == 5
    assert [r["invoice_id"] for r in billing.invoice_quarantine(spark, scratch).collect()] == ["I4"]
    # A tab-padded status is not trimmed and fails; an unknown invoice is an orphan.
    assert [r["payment_id"] for r in billing.payment_quarantine(spark, scratch).collect()] == ["A7"]
    assert [r["invoice_id"] for r in billing.orphan_payments(spark, scratch).collect()] == ["I9"]
    paid = {r["invoice_id"]: r["paid_amount"] for r in billing.paid_per_invoice(spark, scratch).collect()}
    assert paid == {"I1": Decimal("699.00"), "I3": Decimal("800.00"), "I5": Decimal("100.00"), "I9": Decimal("50.00")}
    settle = {r["invoice_id"]: r for r in billing.invoice_settlement(spark, scratch).collect()}
    assert settle["I5"]["invoice_rows"] == 2 and settle["I5"]["collected_amount"] == Decimal("200.00")


def test_invoice_payment_attempts(spark, scratch):
    write_billing_case(spark, scratch)
    got = {r["invoice_id"]: tuple(r)[1:] for r in billing.invoice_payment_attempts(spark, scratch).collect()}
    assert got["I1"][:3] == (2, 0, 2)
    assert got["I2"] == (1, 1, 0, None, 1)
    assert got["I9"][:3] == (1, 0, 1)
