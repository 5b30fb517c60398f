"""Incremental change apply: fold each batch of changes into stored SCD tables.

Each batch writes what it changed into a folder named by its number, from the state that
earlier batches left. Replaying a batch rewrites its own folder from the same inputs, and
SCD1's tie-breaking makes folding the same change twice harmless, so a replay changes
nothing. A restart resumes after the last batch.

* Current state (SCD1) keeps deletes as tombstones, so a late upsert with a lower sequence
  cannot revive a deleted key; the published table drops them.
* History (SCD2) cannot be folded from the collapsed history, because a late change may
  split, merge or move versions. The valid change log is retained, and only the keys
  touched by the batch are recomputed from it and written; untouched keys keep the versions
  that an earlier batch stored.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from switchyard.operators import cdc
from switchyard.session import ensure_folder


BATCH = "batch"
COMMIT_SCHEMA = "batch long"


class VersionedTables:
    """Tables in folders by batch number, with a commit record per batch.

    Folders and commit records are written through Spark, so any storage Spark can write
    works. A batch's folders are written before its commit record; readers only
    use committed ones."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = ensure_folder(root)
        self._committed: list[int] | None = None

    def _commits(self) -> str:
        return f"{self.root}/_commits"

    def committed(self) -> list[int]:
        if self._committed is None:
            try:
                rows = self.spark.read.schema(COMMIT_SCHEMA).parquet(self._commits()).collect()
                self._committed = sorted({r["batch"] for r in rows})
            except AnalysisException:
                self._committed = []
        return self._committed

    def last_committed(self) -> int | None:
        return max(self.committed(), default=None)

    def commit(self, batch: int) -> None:
        marker = self.spark.createDataFrame([(batch,)], COMMIT_SCHEMA).coalesce(1)
        marker.write.mode("overwrite").parquet(f"{self._commits()}/b={batch}")
        self.committed()
        if batch not in self._committed:
            self._committed = sorted([*self._committed, batch])

    def path(self, table: str, batch: int) -> str:
        return f"{self.root}/{table}/batch={batch}"

    def write(self, df: DataFrame, table: str, batch: int) -> None:
        df.write.mode("overwrite").parquet(self.path(table, batch))

    def read(self, table: str, schema: StructType, before: float = math.inf) -> DataFrame:
        """What the committed batches ``before`` a number wrote, with their number in ``batch``."""
        schema = StructType([*schema.fields, StructField(BATCH, LongType())])
        paths = [self.path(table, b) for b in self.committed() if b < before]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", f"{self.root}/{table}").parquet(*paths)


def _first(batch: int) -> int:
    """The first batch whose changes the folder of ``batch`` holds: the last 1, 2, 4, ... batches,
    by the greatest power of two that divides ``batch + 1``."""
    return batch & (batch + 1)


class IncrementalCurrentState:
    """SCD1 current state maintained by folding batches of valid changes.

    The stored state is a few folders, ``batch=<number>``, each the fold of a run of batches that
    ends with its own. A batch folds its changes with the newest of these folders: every second
    batch with the one before, every fourth with the last three, and so on. So a change is written
    again once for each doubling of the batches, not with every batch, and the state after ``n``
    batches is read from ``log2(n) + 1`` folders at most. Number the batches upwards.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str],
        columns: Sequence[str],
        is_delete: Callable[[], Column],
        sequence: str = "sequence",
    ):
        self.spark, self.root = spark, ensure_folder(root)
        self.keys, self.columns, self.is_delete, self.sequence = list(keys), list(columns), is_delete, sequence
        self._applied = self._stored_batches()

    def _stored_batches(self) -> set[int]:
        try:
            files = self.spark.read.schema("batch int").parquet(self.root).inputFiles()
        except AnalysisException:
            return set()
        return {int(b) for b in re.findall(r"/batch=(\d+)/", "\n".join(files))}

    def last_batch(self) -> int | None:
        """The last batch applied; a restarted job goes on behind it."""
        return max(self._applied, default=None)

    def _folders(self, first: int, last: int) -> list[str]:
        """The folders that together hold the batches from ``first`` to ``last``."""
        found = []
        for batch in sorted(self._applied, reverse=True):
            if first <= batch <= last:
                found.append(f"{self.root}/batch={batch}")
                last = _first(batch) - 1
        return found

    def _fold(self, state: DataFrame) -> DataFrame:
        return cdc.scd1_fold(state, self.keys, self.sequence, keep_tombstones=True)

    def apply(self, changes: DataFrame, batch: int) -> None:
        """Fold ``changes`` in as number ``batch``. Repeating a batch writes what it wrote."""
        new = changes.select(*self.columns, F.coalesce(self.is_delete(), F.lit(False)).alias(cdc.IS_DELETE))
        folders = self._folders(_first(batch), batch - 1)
        state = new.unionByName(self.spark.read.schema(new.schema).parquet(*folders)) if folders else new
        self._fold(state).select(*new.columns).write.mode("overwrite").parquet(f"{self.root}/batch={batch}")
        self._applied.add(batch)

    def current(self) -> DataFrame:
        if not self._applied:
            raise RuntimeError("no batch has been applied")
        folders = self._folders(0, max(self._applied))
        state = self.spark.read.schema(self.spark.read.parquet(folders[0]).schema).parquet(*folders)
        return self._fold(state).where(~F.col(cdc.IS_DELETE)).select(*self.columns)


class IncrementalHistory:
    """SCD2 history maintained from a retained change log, recomputing touched keys."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str],
        columns: Sequence[str],
        is_delete: Callable[[], Column],
        tracked: Sequence[str],
        identity: Sequence[str],
        sequence: str = "sequence",
    ):
        self.tables = VersionedTables(spark, root)
        self.keys, self.columns, self.is_delete = list(keys), list(columns), is_delete
        self.tracked, self.identity, self.sequence = list(tracked), list(identity), sequence

    def _history(self, log: DataFrame) -> DataFrame:
        return cdc.scd2(
            log.select(*self.columns, "op"), self.keys, self.is_delete(), self.tracked, self.sequence
        )

    def apply(self, changes: DataFrame, batch: int) -> None:
        """``changes`` carries the change columns, ``op`` and identity columns that tell a
        replayed line from a new one."""
        new = changes.select(*self.columns, "op", *self.identity)
        log = self.tables.read("log", new.schema, before=batch).drop(BATCH)
        # The log keeps each landed change once: a replayed line is not appended twice.
        known = log.join(new.select(*self.keys).distinct(), self.keys, "left_semi").select(*self.identity)
        self.tables.write(new.join(known, self.identity, "left_anti"), "log", batch)
        added = self.tables.spark.read.schema(new.schema).parquet(self.tables.path("log", batch))
        touched = added.select(*self.keys).distinct()
        recomputed = self._history(log.join(touched, self.keys, "left_semi").unionByName(added))
        self.tables.write(recomputed, "history", batch)
        self.tables.commit(batch)

    def history(self) -> DataFrame:
        """The versions of each key as the last batch with a change of it left them."""
        last = self.tables.last_committed()
        if last is None:
            raise RuntimeError("no batch has been committed")
        schemas = (self.tables.spark.read.parquet(self.tables.path(t, last)).schema for t in ("log", "history"))
        log, history = (self.tables.read(t, schema) for t, schema in zip(("log", "history"), schemas))
        newest = log.groupBy(*self.keys).agg(F.max(BATCH).alias(BATCH))
        return history.join(newest, [*self.keys, BATCH], "left_semi").drop(BATCH)
