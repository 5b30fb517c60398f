"""Watermarks, late rows, deduplication within the watermark and closed windows."""

from __future__ import annotations

import datetime as dt
import random

from switchyard.plans import usage
from switchyard.plans.landing import LandingZone

from tests.conftest import write_landing, write_topic
from tests.simulate import closed_windows, simulate


def _event(eid, time, cust, tower, etype, up, down, dur):
    return {"event_id": eid, "event_time": f"2024-01-01T{time}Z", "customer_id": cust, "tower_id": tower,
            "event_type": etype, "bytes_up": up, "bytes_down": down, "duration_seconds": dur}


# The published seven-event realtime case; the first six share one window.
ARRIVAL_1 = [
    _event("RT001", "10:00:00", "C001", "T001", "DATA", 1000, 5000, 0),
    _event("RT002", "10:00:05", "C003", "T002", "VOICE", 0, 0, 60),
    _event("RT003", "10:00:10", "C004", "T001", "SMS", 0, 0, 0),
    _event("RT003", "10:00:11", "C004", "T001", "SMS", 0, 0, 0),
    _event("RT004", "10:00:15", "C001", "T003", "DATA", 2000, 7000, 0),
    _event("RT_BAD", "10:00:20", "C003", "T002", "DATA", -1, 100, 0),
]
ARRIVAL_2 = [_event("RT_WM001", "10:20:00", "C001", "T003", "DATA", 1, 1, 0)]


def _topic(spark, root, arrivals):
    records, offset = [], 0
    for day, events in arrivals:
        for e in events:
            records.append((offset % 2, offset, f"2024-01-{day:02d}T10:30:00", e))
            offset += 1
    write_topic(spark, root, records)


def test_realtime_published_case(spark, scratch):
    _topic(spark, scratch, [(1, ARRIVAL_1), (2, ARRIVAL_2)])
    assert usage.ingest_usage_topic(spark, scratch).count() == 7
    silver = usage.usage_realtime_silver(spark, scratch).collect()
    assert sorted(r["event_id"] for r in silver) == ["RT001", "RT002", "RT003", "RT004", "RT_WM001"]
    assert [r["event_id"] for r in usage.usage_realtime_quarantine(spark, scratch).collect()] == ["RT_BAD"]
    gold = sorted((r["event_type"], r["event_count"], r["bytes_up"], r["bytes_down"], r["duration_seconds"])
                  for r in usage.usage_realtime_5m(spark, scratch).collect())
    assert gold == [("DATA", 2, 3000, 12000, 0), ("SMS", 1, 0, 0, 0), ("VOICE", 1, 0, 0, 60)]
    progress = {r["kafka_partition"]: tuple(r)[1:] for r in usage.kafka_partition_progress(spark, scratch).collect()}
    assert progress == {0: (0, 6, 4, 0), 1: (1, 5, 3, 0)}


def test_lateness_equality_and_expiry(spark, scratch):
    arrival_3 = [
        _event("N1", "10:01:00", "C9", "T1", "SMS", 0, 0, 0),
        _event("N2", "10:10:00", "C9", "T1", "SMS", 0, 0, 0),
        _event("N3", "10:10:01", "C9", "T1", "SMS", 0, 0, 0),
        _event("RT001", "10:21:00", "C001", "T001", "DATA", 1, 1, 0),
    ]
    _topic(spark, scratch, [(1, ARRIVAL_1), (2, ARRIVAL_2), (3, arrival_3)])
    kept = {r["event_id"] for r in usage.usage_realtime_silver(spark, scratch).collect()}
    assert "N1" not in kept and "N2" not in kept
    assert "N3" in kept
    assert [r["event_id"] for r in usage.usage_realtime_silver(spark, scratch).collect()].count("RT001") == 2


def test_validation_after_dedup_follows_stream_order(spark, scratch):
    bad_x = _event("x", "10:00:00", None, "T1", "SMS", 0, 0, 0)
    files = [
        ("landing/usage/1.json", "2024-01-01T11:00:00",
         [bad_x, _event("y", "10:00:00", "C1", "T1", "SMS", 0, 0, 0)]),
        ("landing/usage/2.json", "2024-01-02T11:00:00",
         [_event("x", "10:00:05", "C1", "T1", "SMS", 0, 0, 0), _event("w", "12:00:00", None, "T1", "SMS", 0, 0, 0)]),
        ("landing/usage/3.json", "2024-01-03T11:00:00", [_event("z", "10:00:30", "C1", "T1", "SMS", 0, 0, 0)]),
    ]
    write_landing(spark, scratch, "usage_files", files)
    assert [r["event_id"] for r in usage.usage_events_silver(spark, scratch).collect()] == ["y"]
    late = usage.usage_late_rows(spark, scratch).collect()
    assert [r["event_id"] for r in late] == ["z"]
    assert late[0]["watermark"] == dt.datetime(2024, 1, 1, 11, 50)


def _random_usage(seed: int, n: int = 400):
    rnd = random.Random(seed)
    base = dt.datetime(2024, 1, 1)
    files = {}
    for i in range(n):
        day = rnd.randrange(6)
        eid = f"e{rnd.randrange(n // 3)}" if rnd.random() < 0.9 else None
        t = base + dt.timedelta(days=day, minutes=rnd.randrange(-600, 900))
        text = t.isoformat() + "Z" if rnd.random() > 0.05 else "not-a-time"
        rec = {"event_id": eid, "event_time": text, "customer_id": rnd.choice(["C1", "C2", None]),
               "tower_id": "T1", "event_type": rnd.choice(["DATA", "VOICE", "sms ", "FAX"]),
               "bytes_up": rnd.choice([1, 5, None, -1]), "bytes_down": rnd.randrange(100), "duration_seconds": 1}
        files.setdefault((day, i % 3), []).append(rec)
    return [(f"landing/usage/d{d}-f{k}.json", f"2024-01-0{d + 1}T{10 + k}:00:00", recs)
            for (d, k), recs in sorted(files.items())]


def test_replay_matches_row_by_row_model(spark, scratch):
    write_landing(spark, scratch, "usage_files", _random_usage(7))
    lz = LandingZone(spark, scratch)
    typed = usage.usage_typed(lz).withColumn("_ok", usage.usage_rule())
    rows = [r.asDict() for r in typed.collect()]
    kept, late = simulate(rows, "event_id", "event_time", "_trigger",
                          ["_landed_at", "_source_file", "_line_number"], lambda r: r["_ok"] is True)
    ident = lambda r: (r["_source_file"], r["_line_number"])
    silver = usage.silver_usage(lz)
    assert sorted(map(ident, silver.collect())) == sorted(map(ident, kept))
    got_late = usage.usage_late_rows(spark, scratch).collect()
    assert len(got_late) == len(late)
    windows = {(r["window_start"], r["event_type"]): tuple(r)[3:] for r in usage.window_totals(silver).collect()}
    assert windows == closed_windows(kept)
