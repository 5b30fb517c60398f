"""Usage facts against row-by-row models, on random rows made up for the test and on landed data."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from switchyard.plans import usage
from switchyard.plans.landing import LandingZone

USAGE = "event_id string, event_time timestamp, customer_id string, tower_id string"
CHANGE = "customer_id string, event_id string, sequence long, op string, region string, segment string, effective_at timestamp"


def test_towers_add_up_to_event_types(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    sums = [F.sum(c).alias(c) for c in ("event_count", "bytes_up", "bytes_down", "duration_seconds")]
    per_type, per_tower = (
        {tuple(r) for r in job(spark, root).groupBy("window_start").agg(*sums).collect()}
        for job in (usage.usage_realtime_5m, usage.tower_load_5m)
    )
    assert per_tower == per_type and per_tower
