"""New-file discovery: each run picks up only landing files not processed before.

The file stream source records every processed file in its checkpoint, so runs sharing one
checkpoint never see a file twice, and a copy delivered under a new path is a new file.
``maxFilesPerTrigger`` bounds the work per micro-batch without changing the result, because
a file is always read whole within one micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.session import ensure_folder
from switchyard.sources.landing import SOURCE_FILE, landing_lines_stream


class FileDiscovery:
    """Per-run line counts of newly discovered landing files under one progress record."""

    def __init__(self, spark: SparkSession, landing: str, workspace: str, max_files_per_trigger: int | None = 50):
        self.spark = spark
        self.landing = ensure_folder(landing)
        self.workspace = workspace
        self.max_files_per_trigger = max_files_per_trigger

    @property
    def checkpoint(self) -> str:
        return f"{self.workspace}/checkpoints/discovery"

    def _output(self, run: str) -> str:
        return f"{self.workspace}/discovered/run={run}"

    def run(self, run: str, timeout_seconds: float | None = None) -> DataFrame:
        """Process every file not yet recorded, then stop; returns ``_source_file, lines``
        for the files this run picked up."""
        lines = landing_lines_stream(
            self.spark, self.landing, self.max_files_per_trigger, relative_to=self.landing
        )
        out = self._output(run)

        def per_batch(batch: DataFrame, batch_id: int) -> None:
            counts = batch.groupBy(SOURCE_FILE).agg(F.count(F.lit(1)).alias("lines"))
            # Overwrite by batch id: a replayed micro-batch rewrites its own folder.
            counts.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

        query = (
            lines.writeStream.foreachBatch(per_batch)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination(timeout_seconds)
        if query.isActive:
            query.stop()
            raise TimeoutError("discovery run did not finish in time")
        if query.exception():
            raise query.exception()
        return self.discovered(run)

    def discovered(self, run: str) -> DataFrame:
        path = self._output(run)
        try:
            df = self.spark.read.parquet(path)
        except Exception:
            return self.spark.createDataFrame([], f"{SOURCE_FILE} string, lines bigint")
        return df.groupBy(SOURCE_FILE).agg(F.sum("lines").cast("bigint").alias("lines"))
