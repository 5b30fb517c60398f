"""Physical plan checks: no Python in the hot path, no cartesian products, pruned scans,
partial aggregation before shuffles."""

from __future__ import annotations

import re

import pytest

from switchyard.plans import billing, changes, usage


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


QUERIES = [
    changes.customer_current,
    changes.customer_history,
    changes.customer_change_feed,
    billing.billing_summary,
    usage.usage_events_silver,
    usage.usage_5m,
    usage.usage_by_region,
    usage.top_data_customers,
    usage.usage_realtime_silver,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_no_python_and_no_cartesian(spark, root, query):
    plan = _plan(query(spark, root))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan, forbidden


def test_landing_scan_reads_only_needed_columns(spark, root):
    plan = _plan(usage.kafka_partition_progress(spark, root))
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint>" in plan
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,telecom-usage)]" in plan


def test_aggregations_are_partial_before_shuffle(spark, root):
    plan = _plan(usage.usage_by_region(spark, root))
    assert "partial_" in plan
    plan = _plan(billing.billing_summary(spark, root))
    assert plan.count("partial_sum") >= 2


def test_top_k_is_limited_before_the_shuffle(spark, root):
    # One group limit before the exchange and one after it.
    assert _plan(usage.top_data_customers(spark, root)).count("WindowGroupLimit") == 2


def test_hot_key_history_is_split_across_tasks(spark):
    from pyspark.sql import functions as F

    from switchyard.operators import cdc

    rows = [(f"e{i}", "HOT", i, "U", "N" if i % 3 else "S") for i in range(1, 200)]
    df = spark.createDataFrame(rows, "event_id string, customer_id string, sequence long, op string, region string")
    plan = _plan(cdc.scd2(df, ["customer_id"], F.col("op") == "D", ["region"]))
    assert re.search(r"hashpartitioning\(customer_id#\d+, _segment#\d+", plan)
