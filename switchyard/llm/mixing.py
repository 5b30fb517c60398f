"""Mixing sources to target weights, by water-filling with a cap on repetitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from switchyard.llm.state import stored
from switchyard.llm.texts import word_count

# Parts into which each source is cut, so that no task orders a whole source.
SLOTS = 1024


def source_targets(sizes: DataFrame, weights: Sequence[float], max_epochs: float) -> DataFrame:
    """Words to take from each source: (source, source_size, target).

    Sources in code-point order, null last, weigh ``weights`` in turn and share the sum of
    all sizes. A target above ``max_epochs`` times its source is clamped there and the excess
    goes to the others by weight, again and again until none is above. Ordered by the share at
    which each source fills up, this has a closed form: the sources clamped are the first ones
    that fill up before the level that the rest would reach. ``sizes`` has one row per source.
    """
    order = W.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    everything = W.partitionBy()
    earlier = W.orderBy("fills_at", F.col("source").asc_nulls_last()).rowsBetween(
        W.unboundedPreceding, -1
    )
    sources = (
        sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1) * 1.0)
        .withColumn("cap", F.col("source_size") * float(max_epochs))
        .withColumn("fills_at", F.col("cap") / F.col("weight"))
        .withColumn(
            "level",
            (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0)))
            / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))),
        )
    )
    open_level = F.when(F.col("fills_at") > F.col("level"), F.struct("fills_at", "level"))
    level = F.min(open_level).over(everything)["level"]
    return sources.withColumn("final", level).select(
        "source",
        "source_size",
        F.least("cap", F.coalesce(F.col("weight") * F.col("final"), "cap")).alias("target"),
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    max_epochs: float = 3,
    seed: int = 42,
) -> DataFrame:
    """How much of every document of ``docs`` (doc_id, text, source) goes into the mix.

    Each source is repeated whole as often as its target allows. The rest of the target is
    filled with documents in an order seeded by ``seed``; the last of them gives only the
    words still missing, so a source meets its target to the word. The same input and seed
    give the same mix.

    Returns doc_id, size (words), source_size, target (of its source) and taken (words taken,
    repetitions counted), one row per input row. A null text has size 0 and a null source is a
    source of its own. Of repeated rows that are equal, any may be the one taken. Other
    columns are ignored. An empty table gives an empty result.
    """
    place = F.xxhash64(F.lit(seed), F.col("doc_id"))
    sizes = stored(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size")).select(
            "*", place.alias("place"), F.pmod(place, F.lit(SLOTS)).alias("slot")
        )
    )
    slots = sizes.groupBy("source", "slot").agg(F.sum("size").alias("slot_size"))
    targets = source_targets(
        slots.groupBy("source").agg(F.sum("slot_size").alias("source_size")), weights, max_epochs
    )
    before = W.partitionBy("source").orderBy("slot").rowsBetween(W.unboundedPreceding, -1)
    ends = slots.withColumn("slot_start", F.coalesce(F.sum("slot_size").over(before), F.lit(0)))
    plan = (
        ends.alias("e")
        .join(targets.alias("t"), F.col("e.source").eqNullSafe(F.col("t.source")))
        .select("e.source", "slot", "slot_start", "source_size", "target")
        .withColumn("wanted", F.round("target").cast("long"))
        .withColumn(
            "epochs",
            F.when(F.col("source_size") > 0, F.floor(F.col("wanted") / F.col("source_size"))).otherwise(0),
        )
        .withColumn("rest", F.col("wanted") - F.col("epochs") * F.col("source_size"))
    )
    inside = W.partitionBy("s.source", "s.slot").orderBy("place", "doc_id", "size").rowsBetween(
        W.unboundedPreceding, -1
    )
    start = F.col("slot_start") + F.coalesce(F.sum("size").over(inside), F.lit(0))
    part = F.greatest(F.lit(0), F.least(F.col("size"), F.col("rest") - start))
    return (
        sizes.alias("s")
        .join(
            plan.alias("p"),
            F.col("s.source").eqNullSafe(F.col("p.source")) & (F.col("s.slot") == F.col("p.slot")),
        )
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (F.col("epochs") * F.col("size") + part).cast("long").alias("taken"),
        )
    )
