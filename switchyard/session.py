"""Session settings the library relies on, and the shared folder for durable state.

Times in the feeds are UTC; dates such as ``usage_date`` are UTC calendar days. Every job
therefore runs with the session time zone pinned to UTC.

Durable state (stream checkpoints, stored tables of incremental jobs) lives under the shared
folder named by ``spark.checkpoint.dir``. On a cluster that setting must point at shared
storage; only a local session without it gets a private scratch folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC so text times and calendar days are read as UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint directory). A local
    session without one gets a fresh scratch folder, which is then registered as the
    session's checkpoint directory. A cluster session without one is an error, because a
    machine-local folder would not survive the loss of that machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage for stream "
            "checkpoints and stored tables"
        )
    root = tempfile.mkdtemp(prefix="switchyard-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def ensure_folder(path: str) -> str:
    """Create a local folder if needed (object stores need no folders)."""
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def new_workspace(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared root for one run of a stateful job."""
    return ensure_folder(f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}")
