"""Erasure of deleted customers and readmission of quarantined changes."""

from __future__ import annotations

import json

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from switchyard.plans import changes, corrections, schemas
from switchyard.plans.landing import LandingZone
from switchyard.sources.landing import land_json

from tests.conftest import write_landing


def _change(customer: str | None, sequence: int, op: str = "U", **more) -> dict:
    return {
        "event_id": f"{customer}-{sequence}", "customer_id": customer, "sequence": sequence,
        "effective_at": "2026-01-02T00:00:00Z", "customer_name": "N", "email": "n@example.com", "region": "NORTH",
        "segment": "Consumer", "op": op, **more,
    }


def _usage(event: str, customer: str | None) -> dict:
    return {
        "event_id": event, "event_time": "2026-01-02T00:00:00Z", "customer_id": customer, "tower_id": "T",
        "event_type": "DATA", "bytes_up": 1, "bytes_down": 1, "duration_seconds": 1,
    }


def test_erasure_parses_landed_lines_once(spark, scratch, monkeypatch):
    day = "2026-01-03T00:00:00"
    write_landing(spark, scratch, "customer_change_files", [("c.json", day, [_change("GONE", 1), _change("GONE", 5, "D")])])
    write_landing(spark, scratch, "usage_files", [("u.json", day, [_usage("1", "GONE")])])
    write_landing(spark, scratch, "digital_event_files", [("d.json", day, [{"event_id": "1", "customer_id": "GONE"}])])
    read, lines = [], LandingZone.lines
    monkeypatch.setattr(LandingZone, "lines", lambda self, table: read.append(table) or lines(self, table))
    assert sum(r["rows_removed"] for r in corrections.erase_deleted_customers(spark, scratch).collect()) == 9
    assert sorted(read) == ["customer_change_files", "digital_event_files", "usage_files"]


def test_a_second_erasure_removes_nothing_and_late_changes_revive_nobody(spark, scratch):
    write_landing(spark, scratch, "customer_change_files", [("c.json", "2026-01-03T00:00:00", [
        _change("GONE", 1), _change("GONE", 5, "D"), _change("STAYS", 1), _change("STAYS", 2),
    ])])
    valid = changes.customer_changes_valid(LandingZone(spark, scratch))
    valid.write.parquet(f"{scratch}/valid")
    tombstones = corrections.deleted_customers(valid)
    assert [tuple(r) for r in tombstones.collect()] == [("GONE", 5)]
    table = {"valid": f"{scratch}/valid"}
    first = corrections.rewrite_without(spark, table, tombstones, f"{scratch}/first")
    table = {"valid": f"{scratch}/first/valid"}
    second = corrections.rewrite_without(spark, table, tombstones, f"{scratch}/second")
    assert [tuple(r)[1:] for r in (first.first(), second.first())] == [(2, 2), (0, 2)]

    kept = spark.read.parquet(f"{scratch}/second/valid")
    late = valid.where("customer_id = 'GONE' AND op = 'U'")
    for sequence, known in ((4, {"STAYS"}), (6, {"GONE", "STAYS"})):
        log = kept.unionByName(late.withColumn("sequence", F.lit(sequence).cast("long")))
        current = changes.current_customers(corrections.without_erased(log, tombstones))
        assert {r["customer_id"] for r in current.collect()} == known


def test_readmission_equals_a_first_load_with_the_field_declared(spark, scratch):
    rows = [
        _change("A", 1), _change("A", 2, loyalty_tier="gold"), _change("A", 1, loyalty_tier="old"),
        _change("B", 3), _change("B", 2, loyalty_tier="silver"), _change("C", 1), _change("C", 2, "D", loyalty_tier=None),
        _change("D", 1, loyalty_tier="x", Email="y"), _change("E", 1, loyalty_tier=3), _change("F", 1, "X", loyalty_tier="x"),
        _change("G", 1, loyalty_tier=None), _change("H", 1, Loyalty_Tier="x"), _change("I", 1, loyalty_tier={"a": 1}),
    ]
    write_landing(spark, scratch, "customer_change_files", [("c.json", "2026-01-03T00:00:00", rows)])
    declared = StructType(list(schemas.CUSTOMER_CHANGES.fields)).add("loyalty_tier", "string")
    typed = changes.typed_customers(land_json(LandingZone(spark, scratch).lines("customer_change_files"), declared))
    valid = typed.where(changes.customer_rule())
    best: dict = {}
    for r in valid.collect():
        if r["customer_id"] not in best or r["sequence"] > best[r["customer_id"]]["sequence"]:
            best[r["customer_id"]] = r
    want = {k: (r["sequence"], r["loyalty_tier"]) for k, r in best.items() if r["op"] != "D"}
    found = corrections.readmit_customer_changes(spark, scratch).collect()
    assert {r["customer_id"]: (r["sequence"], r["loyalty_tier"]) for r in found} == want
    assert want["A"] == (2, "gold") and want["I"] == (1, json.dumps({"a": 1}, separators=(",", ":")))

    quarantined = changes.quarantine_customer_changes(spark, scratch)
    passing, staying = corrections.readmitted(quarantined, "loyalty_tier", changes.customer_rule())
    assert passing.count() + staying.count() == quarantined.count()
    again, rest = corrections.readmitted(staying.drop("loyalty_tier"), "loyalty_tier", changes.customer_rule())
    assert (again.count(), rest.count()) == (0, staying.count())
