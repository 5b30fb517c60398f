"""Expected rows of jobs over small landing tables (all records are made up)."""

from __future__ import annotations

import json

import pytest

from switchyard.plans import changes, usage
from tests.cases import write_customer_case
from tests.conftest import write_landing, write_topic


def rows(df) -> set[tuple]:
    """Rows as text, numbers without trailing zeros; fails on repeated rows."""
    out = [tuple(None if v is None else format(v, "g") if isinstance(v, float) else str(v) for v in r) for r in df.collect()]
    assert len(out) == len(set(out))
    return set(out)


def _usage(eid, time, customer, tower, kind, up, down, seconds):
    return {"event_id": eid, "event_time": f"2024-03-{time}Z", "customer_id": customer, "tower_id": tower,
            "event_type": kind, "bytes_up": up, "bytes_down": down, "duration_seconds": seconds}


@pytest.fixture(scope="module")
def used(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("usage"))
    write_customer_case(spark, root)
    first = _usage("U1", "01T10:00:00", "C001", "T1", "DATA", 10, 100, 1)
    write_landing(spark, root, "usage_files", [("in/u.json", "2024-03-02T01:00:00", [
        first,
        _usage("U2", "01T23:59:59", "C001", "T1", "data ", 5, 50, 2),
        _usage("U3", "02T00:00:00", "C003", "T2", "VOICE", 0, 0, 60),
        _usage("U4", "01T11:00:00", "C002", "T9", "SMS", 0, 0, 0),
        _usage("U5", "01T11:00:00", "C001", "T1", "FAX", 1, 1, 1),
        first,
    ])])
    towers = [{"tower_id": "T1", "region_id": "RG01", "city": None, "technology": "5G"},
              {"tower_id": "T2", "region_id": "RG02", "city": "Pune", "technology": "4G"}]
    write_landing(spark, root, "tower_files", [("in/t.json", "2023-12-30T00:00:00", towers)])
    write_topic(spark, root, [
        (0, 0, "2024-03-01T10:00:05", first),
        (0, 1, "2024-03-01T10:01:05", _usage("U9", "01T10:01:00", "C003", "T2", "SMS", 0, 0, 0)),
    ])
    return root


def test_usage_by_region_takes_the_customers_current_region(spark, used):
    # C002 was deleted, so its usage has no region.
    assert rows(usage.usage_by_region(spark, used)) == {
        ("2024-03-01", "SOUTH", "DATA", "2", "15", "150", "3"),
        ("2024-03-02", "WEST", "VOICE", "1", "0", "0", "60"),
        ("2024-03-01", None, "SMS", "1", "0", "0", "0"),
    }


def test_usage_by_tower_day(spark, used):
    assert rows(usage.usage_by_tower_day(spark, used)) == {
        ("2024-03-01", "RG01", "5G", "2", "150"),
        ("2024-03-02", "RG02", "4G", "1", "0"),
        ("2024-03-01", None, None, "1", "0"),
    }


def test_customer_usage_monthly(spark, used):
    assert rows(usage.customer_usage_monthly(spark, used)) == {
        ("C001", "2024-03-01", "DATA", "2", "15", "150", "3"),
        ("C002", "2024-03-01", "SMS", "1", "0", "0", "0"),
        ("C003", "2024-03-01", "VOICE", "1", "0", "0", "60"),
    }


def test_an_event_of_both_sources_counts_twice_but_is_one_event(spark, used):
    assert rows(usage.usage_all_sources_daily(spark, used)) == {
        ("2024-03-01", "DATA", "3", "2", "250"),
        ("2024-03-01", "SMS", "2", "2", "0"),
        ("2024-03-02", "VOICE", "1", "1", "0"),
    }


@pytest.fixture(scope="module")
def clicked(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("digital"))

    def event(eid, customer, **more):
        return {"event_id": eid, "event_time": "2024-03-01T10:00:00Z", "customer_id": customer, "event_name": "offer_click"} | more

    offer = {"campaign": {"id": "CMP1", "channel": "push"}, "geo": {"city": "Pune"}}
    write_landing(spark, root, "digital_event_files", [("in/d.json", "2024-03-01T12:00:00", [
        event("D1", "C001", payload=offer),
        event("D2", "C001", payload={"campaign": {"id": "CMP1"}}),
        event("D3", "C003", payload=offer),
        event("D4", "C003"),
        event("D3", "C003", payload=offer),
        event("D5", None, payload=offer),
        event("D6", "C003", event_time="soon"),
        "{broken",
    ])])
    return root


def _change(key, sequence, op, **values):
    return {"event_id": f"{key}-{sequence}", "sequence": sequence, "effective_at": "2026-01-01T00:00:00Z", "op": op} | values


@pytest.mark.parametrize("job, table, key, shown, fixed", [
    (changes.customer_change_feed, "customer_change_files", "customer_id", "region",
     {"customer_name": "A", "email": "a@example.com", "segment": "Consumer"}),
    (changes.subscription_change_feed, "subscription_change_files", "subscription_id", "plan_id",
     {"customer_id": "C1", "status": "ACTIVE"}),
])
def test_change_feed_between_two_refreshes(spark, scratch, job, table, key, shown, fixed):
    def change(name, sequence, op, value):
        return _change(name, sequence, op, **fixed, **{key: name, shown: value})

    write_landing(spark, scratch, table, [
        ("in/a.json", "2026-03-31T23:59:59", [change("K1", 1, "U", "old"), change("K3", 1, "U", "x"), change("K4", 2, "U", "y")]),
        ("in/b.json", "2026-04-01T00:00:00", [
            change("K1", 2, "U", "new"), change("K2", 1, "U", "x"), change("K3", 2, "D", "x"), change("K4", 1, "U", "late"),
        ]),
    ])
    assert rows(job(spark, scratch).select("change_type", key, shown)) == {
        ("update_preimage", "K1", "old"), ("update_postimage", "K1", "new"), ("insert", "K2", "x"), ("delete", "K3", "x"),
    }


def test_consistency_check_names_each_kind_of_issue(spark):
    current = spark.createDataFrame([("same", None), ("new", "x"), ("other", "x")], "id string, v string")
    history = spark.createDataFrame(
        [("same", None, None), ("gone", "x", None), ("other", "y", None), ("new", "x", 5)], "id string, v string, valid_to int"
    )
    assert rows(changes.consistency_issues(history, current, "id")) == {
        ("new", "only_current"), ("gone", "only_history"), ("other", "differs"),
    }
