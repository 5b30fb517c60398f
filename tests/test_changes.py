"""Change data capture: validation, SCD1, SCD2, change feed and incremental folds."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from switchyard.operators import cdc
from switchyard.plans import changes
from switchyard.plans.changes import CUSTOMER_COLUMNS, current_customers, customer_history_of
from switchyard.streaming.cdc_incremental import IncrementalCurrentState, IncrementalHistory

from tests.cases import write_customer_case


def test_validation_partitions_changes(spark, scratch):
    write_customer_case(spark, scratch)
    valid = {r["event_id"] for r in changes.validate_customer_changes(spark, scratch).collect()}
    rejected = changes.quarantine_customer_changes(spark, scratch).collect()
    assert {r["event_id"] for r in rejected} == {"E07", "E11", "E12"}
    assert {r["reject_reason"] for r in rejected} == {"Invalid customer CDC envelope or payload"}
    assert len(valid) == 9 and not valid & {"E07", "E11", "E12"}
    e04 = [r for r in changes.validate_customer_changes(spark, scratch).collect() if r["event_id"] == "E04"][0]
    assert e04["op"] == "U" and e04["email"] == "a4@example.com"


def test_current_state(spark, scratch):
    write_customer_case(spark, scratch)
    rows = changes.customer_current(spark, scratch).collect()
    assert sorted(r["event_id"] for r in rows) == ["E03", "E04", "E06"]
    assert set(rows[0].asDict()) == set(CUSTOMER_COLUMNS)


def test_history(spark, scratch):
    write_customer_case(spark, scratch)
    got = sorted(
        (r["customer_id"], r["event_id"], r["region"], r["valid_from"], r["valid_to"])
        for r in changes.customer_history(spark, scratch).collect()
    )
    assert got == [
        ("C001", "E04", "SOUTH", 3, None),
        ("C001", "E08", "NORTH", 1, 3),
        ("C002", "E02", "EAST", 1, 2),
        ("C002", "E10", "WEST", 2, 3),
        ("C003", "E03", "WEST", 1, None),
        ("C004", "E06", "SOUTH", 1, None),
    ]
    assert changes.scd_consistency_check(spark, scratch).count() == 0


def test_history_with_repeated_change(spark):
    rows = [
        ("e1", "K", 1, "U", "A"),
        ("e2", "K", 2, "U", "A"),
        ("e2", "K", 2, "U", "A"),
    ]
    df = spark.createDataFrame(rows, "event_id string, key string, sequence long, op string, region string")
    got = cdc.scd2(df, ["key"], F.col("op") == "D", ["region"]).collect()
    assert [(r["event_id"], r["valid_from"], r["valid_to"]) for r in got] == [("e2", 1, None)]


def test_change_feed_round_trip(spark, scratch):
    write_customer_case(spark, scratch)
    valid = changes.customer_changes_valid(changes.LandingZone(spark, scratch))
    first = current_customers(valid.where(F.to_date("_landed_at") <= "2024-01-02"))
    second = current_customers(valid.where(F.to_date("_landed_at") <= "2024-01-03"))
    third = current_customers(valid)
    feed = cdc.change_feed(first, second, ["customer_id"])
    got = sorted((r["change_type"], r["customer_id"]) for r in feed.collect())
    assert got == [("delete", "C002"), ("insert", "C004"),
                   ("update_postimage", "C001"), ("update_preimage", "C001")]
    assert cdc.change_feed(second, third, ["customer_id"]).count() == 0
    applied = cdc.apply_change_feed(first, feed, ["customer_id"])
    assert sorted(map(tuple, applied.collect())) == sorted(map(tuple, second.select(*first.columns).collect()))


def _random_changes(seed: int, keys: int = 30, n: int = 200):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        k = f"K{rnd.randrange(keys)}"
        seq = rnd.randrange(1, 12)
        op = "D" if rnd.random() < 0.15 else "U"
        region = rnd.choice(["N", "S", None])
        rows.append((f"e{i}", k, seq, "2024-01-01", "name", "m@x.io", region, rnd.choice(["A", "B"]), op,
                     f"f{i % 7}", i, rnd.randrange(5)))
    return rows


SCHEMA = ("event_id string, customer_id string, sequence long, effective_at string, customer_name string, "
          "email string, region string, segment string, op string, _source_file string, _line_number int, "
          "day int")


def _brute_current(rows):
    best = {}
    for r in rows:
        key = (r[2], r[8] == "D", r[0])
        if r[1] not in best or key > best[r[1]][0]:
            best[r[1]] = (key, r)
    return {k: v[1][0] for k, v in best.items() if v[1][8] != "D"}


def test_scd1_matches_brute_force_and_ignores_order(spark):
    rows = _random_changes(1)
    shuffled = rows[:]
    random.Random(2).shuffle(shuffled)
    for data in (rows, shuffled):
        df = spark.createDataFrame(data, SCHEMA).drop("day", "_source_file", "_line_number")
        got = {r["customer_id"]: r["event_id"] for r in current_customers(df).collect()}
        assert got == _brute_current(rows)


def test_open_history_equals_current(spark):
    df = spark.createDataFrame(_random_changes(3), SCHEMA)
    history = customer_history_of(df)
    assert changes.consistency_issues(history, current_customers(df), "customer_id").count() == 0
    # Versions of one key never overlap.
    for key, versions in _group(history.collect()).items():
        spans = sorted(
            ((v["valid_from"], v["valid_to"]) for v in versions),
            key=lambda s: (s[0], s[1] is None, s[1] or 0),
        )
        for (a, b), (c, _) in zip(spans, spans[1:]):
            assert b is not None and a <= b <= c


def _group(rows):
    out = {}
    for r in rows:
        out.setdefault(r["customer_id"], []).append(r)
    return out


def test_incremental_folds_equal_batch_with_replay_and_restart(spark, scratch):
    df = spark.createDataFrame(_random_changes(4), SCHEMA)
    cols = [*CUSTOMER_COLUMNS, "op"]

    def is_delete():
        return F.col("op") == "D"

    current = IncrementalCurrentState(spark, f"{scratch}/cur", ["customer_id"], cols, is_delete)
    history = IncrementalHistory(spark, f"{scratch}/hist", ["customer_id"], CUSTOMER_COLUMNS, is_delete,
                                 ["region", "segment"], ["_source_file", "_line_number"])
    for day in range(5):
        batch = df.where(F.col("day") == day)
        current.apply(batch, day)
        history.apply(batch, day)
        if day == 2:
            current.apply(batch, day)
            history.apply(batch, day)
            current = IncrementalCurrentState(spark, f"{scratch}/cur", ["customer_id"], cols, is_delete)
            history = IncrementalHistory(spark, f"{scratch}/hist", ["customer_id"], CUSTOMER_COLUMNS,
                                         is_delete, ["region", "segment"], ["_source_file", "_line_number"])
    expect_current = sorted(map(tuple, current_customers(df).collect()))
    assert sorted(map(tuple, current.current().select(*CUSTOMER_COLUMNS).collect())) == expect_current
    expect_history = sorted(map(tuple, customer_history_of(df).collect()))
    got_history = sorted(map(tuple, history.history().select(*customer_history_of(df).columns).collect()))
    assert got_history == expect_history


def _files(folder: str) -> dict[str, int]:
    """Rows of each stored Parquet file below a folder."""
    return {str(f): pq.read_metadata(f).num_rows for f in Path(folder).rglob("*.parquet")}


BATCH_COLUMNS = ["event_id", "customer_id", "subscription_id", "sequence", "region", "segment"]


def _new_keys(spark, batches: int):
    """Each batch brings 20 new keys; every ninth is deleted at once."""
    rows = [
        (f"e{i}", f"K{i:03}", f"K{i:03}", i, "N", "A", "D" if i % 9 == 0 else "U", "f", i, i // 20)
        for i in range(20 * batches)
    ]
    kinds = "event_id string, customer_id string, subscription_id string, sequence long, region string, segment string"
    df = spark.createDataFrame(rows, f"{kinds}, op string, _source_file string, _line_number int, day int")
    return df, {r[1] for r in rows if r[6] == "U"}


def _stored_rows(folder: str) -> int:
    return sum(pq.read_metadata(f).num_rows for f in Path(folder).rglob("*.parquet"))


@pytest.mark.parametrize("key", ["customer_id", "subscription_id"])
def test_batches_do_not_write_the_whole_state_again(spark, scratch, key):
    df, alive = _new_keys(spark, 16)
    state = IncrementalCurrentState(spark, scratch, [key], [*BATCH_COLUMNS, "op"], lambda: F.col("op") == "D")
    for day in range(16):
        state.apply(df.where(F.col("day") == day), day)
    assert {r[key] for r in state.current().collect()} == alive
    # Each row once, and again at most once for each doubling of the batches.
    assert _stored_rows(scratch) <= 320 * 5


def test_history_batches_store_only_what_they_touch(spark, scratch):
    df, alive = _new_keys(spark, 6)
    history = IncrementalHistory(spark, scratch, ["customer_id"], BATCH_COLUMNS, lambda: F.col("op") == "D",
                                 ["region", "segment"], ["_source_file", "_line_number"])
    for day in range(6):
        history.apply(df.where(F.col("day") == day), day)
    assert {r.customer_id for r in history.history().collect()} == alive
    assert _stored_rows(f"{scratch}/log") == 120
    assert _stored_rows(f"{scratch}/history") == len(alive)


def test_history_does_not_depend_on_where_keys_are_cut(spark):
    rnd = random.Random(9)
    rows = []
    for i in range(600):
        k = rnd.choice(["HOT", "HOT", "HOT", "K1", "K2"])
        rows.append((f"e{i}", k, rnd.randrange(1, 80), rnd.choice(["U", "U", "U", "D"]),
                     rnd.choice(["N", "S", None]), rnd.choice(["A", "B"])))
    df = spark.createDataFrame(
        rows, "event_id string, customer_id string, sequence long, op string, region string, segment string"
    )

    def history(cut: int) -> list:
        found = cdc.scd2(df, ["customer_id"], F.col("op") == "D", ["region", "segment"], segment=cut)
        return sorted(map(tuple, found.collect()))

    assert history(1) == history(7) == history(10**9)


def test_history_of_one_key_with_very_many_changes(spark):
    n = 400_000
    region = F.when(F.pmod(F.xxhash64("id"), F.lit(4)) == 0, "S").otherwise("N")
    df = spark.range(1, n + 1, numPartitions=8).select(
        F.col("id").cast("string").alias("event_id"), F.lit("HOT").alias("customer_id"),
        F.col("id").alias("sequence"), F.lit("U").alias("op"), region.alias("region"),
    )
    regions = [r[0] for r in df.orderBy("sequence").select("region").collect()]
    versions = 1 + sum(a != b for a, b in zip(regions, regions[1:]))
    for cut in (1000, 1000, cdc.SEGMENT):
        found = cdc.scd2(df, ["customer_id"], F.col("op") == "D", ["region"], segment=cut)
        total = found.agg(F.count("*"), F.sum(F.coalesce("valid_to", F.lit(n + 1)) - F.col("valid_from"))).first()
        assert tuple(total) == (versions, n)


def test_single_pass_change_feed_equals_snapshot_difference(spark):
    df = spark.createDataFrame(_random_changes(5), SCHEMA)
    in_before = F.col("day") < 3
    before = current_customers(df.where(in_before))
    after = current_customers(df)
    want = sorted(map(tuple, cdc.change_feed(before, after, ["customer_id"]).collect()))
    feed = cdc.scd1_change_feed(df, ["customer_id"], F.col("op") == "D", in_before, CUSTOMER_COLUMNS)
    got = sorted(map(tuple, feed.select(cdc.CHANGE_TYPE, *CUSTOMER_COLUMNS).collect()))
    assert got == want


def test_change_log_leads_from_an_empty_table_to_every_day(spark):
    df = spark.createDataFrame(_random_changes(6), SCHEMA)
    log = cdc.scd1_change_log(df, ["customer_id"], F.col("op") == "D", F.col("day"), CUSTOMER_COLUMNS).persist()
    state = current_customers(df.limit(0))
    for day in range(5):
        today = log.where(F.col("refresh") == day).drop("refresh")
        after = current_customers(df.where(F.col("day") <= day))
        want = cdc.change_feed(state, after, ["customer_id"])
        assert sorted(map(tuple, today.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
        state = after
