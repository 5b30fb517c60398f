"""Run streaming queries as triggered, incremental runs.

Each run processes what has arrived since the last run and stops (``availableNow``); the
checkpoint records progress, the watermark and operator state, so the next run resumes
where the last one stopped, also after a crash or in a new session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def run_available(
    df: DataFrame,
    sink_path: str,
    checkpoint: str,
    output_mode: str = "append",
    partition_by: list[str] | None = None,
    name: str | None = None,
    timeout_seconds: float | None = None,
) -> StreamingQuery:
    """Write a streaming DataFrame to Parquet at ``sink_path`` until everything available
    has been processed, then stop. The file sink commits each micro-batch exactly once."""
    writer = (
        df.writeStream.format("parquet")
        .outputMode(output_mode)
        .option("path", sink_path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination(timeout_seconds)
    if query.isActive:
        query.stop()
        raise TimeoutError(f"streaming run {name or sink_path} did not finish in time")
    if query.exception():
        raise query.exception()
    return query
