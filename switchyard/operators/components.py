"""Connected components of things that share something, such as accounts with a common email."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchyard.session import shared_root


def _stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_root(df.sparkSession))
    return df.checkpoint()


def _roots(parents: DataFrame) -> DataFrame:
    """``parents`` (node, parent) with every node handed to the last of its line. The distance
    covered doubles each time, so a line of a million nodes takes 20 steps."""
    while True:
        above = parents.select(F.col("node").alias("parent"), F.col("parent").alias("next"))
        further = _stored(parents.join(above, "parent").select("node", F.col("next").alias("parent"), (F.col("next") != F.col("parent")).alias("moved")))
        parents = further.select("node", "parent")
        if further.where("moved").isEmpty():
            return parents


def connected_by(members: DataFrame, node: str, shared: str) -> DataFrame:
    """Component of every ``node`` in ``members``: the columns ``node`` and ``component``, the
    least node that can be reached over common values of ``shared``, however long the way.

    Each round hands every component to the least one it shares a value with, and only values
    that still lie in several components are looked at again. A value that very many nodes have
    is reduced to its least component before the shuffle, so its members are never paired nor
    gathered in one task. A NULL in ``shared`` connects nothing; rows with a NULL node are left out.
    """
    known = members.where(F.col(node).isNotNull())
    found = _stored(known.select(F.col(node).alias("node"), F.col(node).alias("component")).distinct())
    held = _stored(known.where(F.col(shared).isNotNull()).select(F.col(node).alias("node"), F.col(shared).alias("value")).distinct())
    while True:
        least = held.groupBy("value").agg(F.min("node").alias("parent"), F.max("node").alias("last"))
        held = _stored(held.join(least.where("parent != last").select("value", "parent"), "value"))
        if held.isEmpty():
            return found.select(F.col("node").alias(node), "component")
        roots = _roots(_stored(held.groupBy("node").agg(F.min("parent").alias("parent"))))
        held = held.select("node", "value").join(roots, "node").select(F.col("parent").alias("node"), "value").distinct()
        moved = roots.select(F.col("node").alias("component"), "parent")
        found = _stored(found.join(moved, "component", "left").select("node", F.coalesce("parent", "component").alias("component")))
