"""Connected components: of large link tables, and of links between two blocks of rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchyard.llm.state import stored


def block_components(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What ``linked``, a boolean matrix of links between two blocks, connects: for each row and
    each column the smallest row of its component, or the number of rows if it has no link."""
    rows = len(linked)
    label = np.where(linked.any(axis=1), np.arange(rows), rows)
    while True:
        seen = np.where(linked, label[:, None], rows).min(axis=0, initial=rows)
        new = np.minimum(label, np.where(linked, seen[None, :], rows).min(axis=1, initial=rows))
        if (new == label).all():
            return label, seen
        label = new


def _mark(edges: DataFrame) -> tuple:
    return edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node in ``links`` (a, b): (node, component), component being
    the smallest node reachable. Nodes without links to others are left out.

    Large-star and small-star steps alternate: every node's neighbours are handed to its
    smallest neighbour, until only stars remain. Each step is one aggregation and one join, so
    a node with very many links is spread over tasks, and stored, so lost executors cost no
    earlier step.
    """
    edges = stored(
        links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    mark = _mark(edges)
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = (
            both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        )
        large = stored(large.filter("a != b").distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(small.union(least.select("a", F.col("m").alias("b"))).distinct())
        before, mark = mark, _mark(edges)
        if mark == before:
            break
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
