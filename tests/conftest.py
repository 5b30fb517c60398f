"""Shared fixtures: a local Spark session, the test-data folder, and builders of small
landing tables."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import time

import pytest
from pyspark.sql import SparkSession

# Python-side datetimes are UTC, like the session.
os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("switchyard-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="switchyard-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="switchyard-case-")


LANDING_SCHEMA = "file_path string, line_number int, landed_at timestamp, line string"


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def landing_rows(files: list[tuple[str, str, list]]) -> list[tuple]:
    """Rows of a landing table from ``(file_path, landed_at, [record or raw line, ...])``;
    dict records are written as compact JSON."""
    rows = []
    for path, landed, records in files:
        for i, rec in enumerate(records, start=1):
            line = rec if isinstance(rec, str) else json.dumps(rec, separators=(",", ":"))
            rows.append((path, i, ts(landed), line))
    return rows


def write_landing(spark, root: str, table: str, files: list[tuple[str, str, list]]) -> None:
    spark.createDataFrame(landing_rows(files), LANDING_SCHEMA).coalesce(1).write.mode(
        "overwrite"
    ).parquet(f"{root}/{table}.parquet")


def write_topic(spark, root: str, records: list[tuple]) -> None:
    """Topic records ``(partition, offset, timestamp text, payload dict or raw text)``."""
    rows = []
    for part, off, stamp, payload in records:
        text = payload if isinstance(payload, str) else json.dumps(payload, separators=(",", ":"))
        rows.append((None, bytearray(text.encode()), "telecom-usage", part, off, ts(stamp)))
    spark.createDataFrame(
        rows, "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    ).coalesce(1).write.mode("overwrite").parquet(f"{root}/usage_topic.parquet")
