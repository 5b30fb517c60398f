"""Structured Streaming jobs over real files: triggered runs, restart, discovery."""

from __future__ import annotations

import json
import os

from switchyard.plans import usage
from switchyard.plans.landing import LandingZone
from switchyard.streaming.discovery import FileDiscovery
from switchyard.plans.refresh import Refresh

from tests.conftest import ts, write_landing
from tests.test_event_time import _random_usage


def _deliver(landing: str, path: str, landed: str, records: list) -> None:
    target = os.path.join(landing, path)
    os.makedirs(os.path.dirname(target), exist_ok=True)
    with open(target, "w") as fh:
        fh.write("\n".join(json.dumps(r) for r in records) + "\n")
    stamp = ts(landed).timestamp()
    os.utime(target, (stamp, stamp))


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


SILVER_KEY = ["_source_file", "event_id", "event_time", "bytes_down"]
WINDOW_KEY = ["window_start", "event_type", "event_count", "bytes_up", "bytes_down", "duration_seconds"]


def test_usage_tables_do_not_depend_on_batching_or_restarts(spark, scratch):
    files = _random_usage(11, n=240)
    write_landing(spark, scratch, "usage_files", files)
    lz = LandingZone(spark, scratch)
    silver = usage.silver_usage(lz)
    expected = _rows(silver, SILVER_KEY), _rows(usage.window_totals(silver), WINDOW_KEY)
    days = sorted({landed[:10] for _, landed, _ in files})
    for name, groups in (("daily", [[d] for d in days]), ("once", [days])):
        landing = f"{scratch}/{name}/landing"
        for group in groups:
            write_landing(
                spark, landing, "arrivals", [f for f in files if f[1][:10] in group]
            )
            os.makedirs(f"{landing}/usage_files", exist_ok=True)
            for part in os.listdir(f"{landing}/arrivals.parquet"):
                if part.startswith("part-"):
                    os.replace(f"{landing}/arrivals.parquet/{part}", f"{landing}/usage_files/{part}")
            # Each run continues from the stored progress in a new instance.
            path = Refresh(spark, landing, f"{scratch}/{name}")
            path.run_usage()
        found = [path.tables.table(t) for t in ("usage_events_silver", "usage_5m")]
        assert (_rows(found[0], SILVER_KEY), _rows(found[1], WINDOW_KEY)) == expected
        path.run_usage()  # nothing new
        assert (found[0].count(), found[1].count()) == tuple(map(len, expected))


def test_discovery_picks_up_only_new_files(spark, scratch):
    landing = f"{scratch}/landing"
    discovery = FileDiscovery(spark, landing, scratch, max_files_per_trigger=1)
    _deliver(landing, "a/1.json", "2024-01-01T00:00:00", [{"x": 1}, {"x": 2}])
    first = discovery.run("1")
    assert _rows(first, ["_source_file", "lines"]) == [("a/1.json", 2)]
    _deliver(landing, "a/2.json", "2024-01-02T00:00:00", [{"x": 1}])
    _deliver(landing, "a/1-resent.json", "2024-01-02T00:00:00", [{"x": 1}, {"x": 2}])
    second = FileDiscovery(spark, landing, scratch, max_files_per_trigger=1).run("2")
    assert _rows(second, ["_source_file", "lines"]) == [("a/1-resent.json", 2), ("a/2.json", 1)]


def test_topic_stream_published_case_with_builtin_operators(spark, scratch):
    from switchyard.streaming.topic_stream import TopicStreamingPath, TopicStreamPaths
    from tests.conftest import write_topic
    from tests.test_event_time import ARRIVAL_1, ARRIVAL_2

    records = f"{scratch}/records"
    offset = 0
    for arrival, events in enumerate([ARRIVAL_1, ARRIVAL_2], start=1):
        batch = []
        for e in events:
            batch.append((offset % 2, offset, f"2024-01-0{arrival}T10:30:00", e))
            offset += 1
        write_topic(spark, f"{scratch}/a{arrival}", batch)
        os.makedirs(records, exist_ok=True)
        os.replace(f"{scratch}/a{arrival}/usage_topic.parquet", f"{records}/arrival{arrival}")
        if arrival == 1:
            stream = TopicStreamingPath(
                spark,
                spark.readStream.schema(spark.read.parquet(f"{records}/arrival1").schema)
                .option("recursiveFileLookup", "true").parquet(records),
                TopicStreamPaths(f"{scratch}/ws"),
            )
        stream.refresh()
        if arrival == 1:
            assert stream.table("usage_realtime_5m").count() == 0
    assert stream.table("bronze").count() == 7
    assert sorted(r["event_id"] for r in stream.table("silver").collect()) == [
        "RT001", "RT002", "RT003", "RT004", "RT_WM001"
    ]
    assert [r["event_id"] for r in stream.table("quarantine").collect()] == ["RT_BAD"]
    gold = sorted((r["event_type"], r["event_count"], r["bytes_up"], r["bytes_down"], r["duration_seconds"])
                  for r in stream.table("usage_realtime_5m").collect())
    assert gold == [("DATA", 2, 3000, 12000, 0), ("SMS", 1, 0, 0, 0), ("VOICE", 1, 0, 0, 60)]
