"""Near-duplicate vectors by cosine, found with NN-descent."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from switchyard.llm.graph import block_components, connected_components
from switchyard.llm.state import stored

# Neighbours a vector's list holds before it counts as saturated.
LIST = 16
# Vectors that a leaf of a random-projection tree holds, about.
LEAF = 256
TREES = 8
# Side of a block of exact comparisons.
BLOCK = 2048
# Vectors whose links the audit counts exactly, and the share of them to be found.
AUDITED, RECALL = 2000, 0.99
EDGE = "a long, b long, cosine double"


def _matrix(units: pd.Series) -> np.ndarray:
    return np.stack(units.to_numpy())


def _leaf_codes(vectors: DataFrame, seed: int) -> DataFrame:
    """Add codes: for each tree, on which sides of 24 random planes a vector lies."""

    def code(batches):
        for batch in batches:
            codes = [None] * len(batch)
            for size, part in batch.reset_index(drop=True).groupby("dims"):
                planes = np.random.default_rng([seed, size]).standard_normal((size, TREES * 24))
                sides = (_matrix(part["unit"]) @ planes > 0).reshape(len(part), TREES, 24)
                for i, row in zip(part.index, sides @ (1 << np.arange(23, -1, -1))):
                    codes[i] = row
            yield batch.assign(codes=codes)

    return vectors.mapInPandas(code, "vec_id long, label string, dims int, unit array<double>, codes array<long>")


def _leaf_neighbours(leaf: pd.DataFrame, least: float) -> pd.DataFrame:
    ids, units = leaf["vec_id"].to_numpy(), _matrix(leaf["unit"])
    close = units @ units.T
    np.fill_diagonal(close, -1)
    keep = np.argsort(-close, axis=1)[:, :LIST]
    rows = np.repeat(np.arange(len(ids)), keep.shape[1])
    found = close[rows, keep.ravel()]
    near = found >= least
    return pd.DataFrame({"a": ids[rows[near]], "b": ids[keep.ravel()[near]], "cosine": found[near]})


def _first_lists(vectors: DataFrame, least: float, seed: int) -> DataFrame:
    """Neighbours that share a leaf of a random-projection tree; leaves stay small, however
    many vectors lie together."""
    sizes = vectors.groupBy("label", "dims").agg(F.count("*").alias("n"))
    depth = F.least(F.lit(24), F.greatest(F.lit(0), F.ceil(F.log2(F.col("n") / LEAF)))).cast("int")
    leaves = (
        _leaf_codes(vectors, seed)
        .select("*", F.posexplode("codes").alias("tree", "code"))
        .join(sizes.withColumn("depth", depth), ["label", "dims"])
        .withColumn("leaf", F.floor(F.col("code") / F.pow(F.lit(2), 24 - F.col("depth"))))
    )
    place = ["label", "dims", "tree", "leaf"]
    full = leaves.groupBy(place).agg(F.ceil(F.count("*") / (4 * LEAF)).cast("int").alias("parts"))
    return (
        leaves.join(full, place)
        .withColumn("part", F.pmod(F.xxhash64("vec_id", "tree"), F.col("parts")))
        .select(*place, "part", "vec_id", "unit")
        .groupBy(*place, "part")
        .applyInPandas(lambda leaf: _leaf_neighbours(leaf, least), EDGE)
    )


def _lists(edges: DataFrame) -> DataFrame:
    """Each vector's LIST nearest neighbours among ``edges``, taken both ways."""
    both = edges.union(edges.select("b", "a", "cosine")).groupBy("a", "b").agg(F.max("cosine").alias("cosine"))
    ranked = W.partitionBy("a").orderBy(F.desc("cosine"), "b")
    return both.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= LIST).drop("rank")


def _refined(edges: DataFrame, vectors: DataFrame, least: float, threshold: float) -> DataFrame:
    """Neighbours of neighbours, round after round until a round finds no new link.

    Only vectors whose lists are not yet full of links take part; the others' lists are
    enlarged later.
    """
    units = vectors.select("vec_id", "label", "unit")
    edges = stored(_lists(edges))
    while True:
        full = edges.groupBy("a").agg(F.count_if(F.col("cosine") >= threshold).alias("n")).filter(F.col("n") >= LIST)
        open_lists = edges.join(full, "a", "left_anti")
        via = open_lists.select(F.col("a").alias("via"), F.col("b").alias("c"))
        steps = open_lists.select("a", F.col("b").alias("via")).join(via, "via").filter("a < c")
        known = edges.select("a", F.col("b").alias("c"))
        pairs = steps.select("a", "c").distinct().join(known, ["a", "c"], "left_anti")
        dot = F.aggregate(F.zip_with("u.unit", "w.unit", lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
        new = stored(
            pairs.join(units.alias("u"), F.col("a") == F.col("u.vec_id"))
            .join(units.alias("w"), F.col("c") == F.col("w.vec_id"))
            .filter("u.label = w.label and size(u.unit) = size(w.unit)")
            .select("a", F.col("c").alias("b"), dot.alias("cosine"))
            .filter(F.col("cosine") >= least)
        )
        if new.isEmpty():
            return edges
        before, edges = edges, stored(_lists(edges.union(new)))
        if edges.exceptAll(before).filter(F.col("cosine") >= threshold).isEmpty():
            return edges


def _compare_block(block: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """For each asked vector its links in the block; and what the block connects."""
    asked, all_ = block[block["asked"]], block[~block["asked"]]
    if asked.empty or all_.empty:
        return pd.DataFrame({"vec_id": [], "root": [], "n": [], "link": []})
    ids, others = asked["vec_id"].to_numpy(), all_["vec_id"].to_numpy()
    linked = (_matrix(asked["unit"]) @ _matrix(all_["unit"]).T >= threshold) & (ids[:, None] != others[None, :])
    rows, columns = block_components(linked)
    own, theirs = rows < len(ids), columns < len(ids)
    open_ = np.flatnonzero(~all_["full"].to_numpy())
    r, c = np.nonzero(linked[:, open_])
    return pd.DataFrame(
        {
            "vec_id": np.concatenate([ids[own], others[theirs], others[open_[c]]]),
            "root": np.concatenate([ids[rows[own]], ids[columns[theirs]], ids[r]]),
            "n": np.concatenate([linked.sum(axis=1)[own], np.zeros(theirs.sum() + len(c), dtype=int)]),
            "link": np.repeat([False, True], [own.sum() + theirs.sum(), len(c)]),
        }
    )


def _against_all(asked: DataFrame, vectors: DataFrame, threshold: float) -> DataFrame:
    """Compare the vectors of ``asked`` (vec_id, full) with all of their label, in blocks.

    Returns (vec_id, root, n, link): how many links an asked vector has in a block, what the
    block connects (vec_id, root), and, marked as link, each link of an asked vector to one
    whose own list is not full.
    """
    flagged = vectors.join(asked, "vec_id", "left")
    space = ["label", "dims"]
    blocks = flagged.groupBy(space).agg(
        F.ceil(F.count("*") / BLOCK).cast("int").alias("columns"),
        F.ceil(F.count("full") / BLOCK).cast("int").alias("rows"),
    ).filter("rows > 0")
    spread = flagged.join(blocks, space).withColumn("place", F.xxhash64("vec_id"))
    rows = spread.filter(F.col("full").isNotNull()).select(
        *space, F.pmod("place", "rows").alias("row"),
        F.explode(F.sequence(F.lit(0), F.col("columns") - 1)).alias("column"),
        F.lit(True).alias("asked"), "full", "vec_id", "unit",
    )
    columns = spread.select(
        *space, F.explode(F.sequence(F.lit(0), F.col("rows") - 1)).alias("row"),
        F.pmod("place", "columns").alias("column"),
        F.lit(False).alias("asked"), F.coalesce("full", F.lit(False)).alias("full"), "vec_id", "unit",
    )
    return (
        rows.union(columns)
        .groupBy(*space, "row", "column")
        .applyInPandas(lambda b: _compare_block(b, threshold), "vec_id long, root long, n long, link boolean")
    )


def embedding_duplicates(vectors: DataFrame, threshold: float = 0.98, seed: int = 42) -> DataFrame:
    """Link vectors of ``vectors`` (vec_id, embedding, label) with cosine >= ``threshold``.

    NN-descent: neighbour lists start from random-projection trees and improve by joins with
    neighbours of neighbours. They keep neighbours within twice the threshold's angle, which is
    as far as a link's link can lie. Vectors with a list full of links get an enlarged list:
    they are compared with their whole label in blocks. An audit counts the links of a sample
    exactly, and as long as it finds too many missing, new trees extend the lists.

    Only vectors with equal labels, not null, are compared, and only those of equal length.
    Vectors that are null, empty, zero or hold null or non-finite components link with
    nothing. Returns vec_id, n_links, component_id (smallest vec_id reachable) and kept
    (vec_id is component_id), one row per vec_id: repeated rows are one vector, the first by
    label and embedding. Rows without vec_id link with nothing. Other columns are ignored. An
    empty table gives an empty result.
    """
    one = vectors.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("v"))
    numbers = F.transform("v.embedding", lambda x: x.cast("double"))
    norm = F.sqrt(F.aggregate(numbers, F.lit(0.0), lambda s, x: s + x * x))
    ids = one.select("vec_id")
    usable = stored(
        one.select("vec_id", F.col("v.label").cast("string").alias("label"), numbers.alias("numbers"), norm.alias("norm"))
        .filter("vec_id is not null and label is not null and norm > 0 and norm < double('Infinity')")
        .select("vec_id", "label", F.size("numbers").alias("dims"), F.transform("numbers", lambda x: x / F.col("norm")).alias("unit"))
    )
    least = math.cos(min(math.pi, 2 * math.acos(threshold)))
    sample = stored(usable.select("vec_id").orderBy(F.xxhash64("vec_id")).limit(AUDITED).withColumn("full", F.lit(True)))
    exact = stored(
        _against_all(sample, usable, threshold).filter("not link").groupBy("vec_id").agg(F.sum("n").alias("n")).join(sample, "vec_id", "left_semi")
    )
    edges, recall = None, 0.0
    while recall < RECALL:
        found = _first_lists(usable, least, seed)
        edges = _refined(found if edges is None else edges.union(found), usable, least, threshold)
        links = stored(edges.filter(F.col("cosine") >= threshold))
        listed = links.groupBy("a").agg(F.count("*").alias("listed"))
        most = F.least("n", F.lit(LIST))
        have, want = (
            exact.join(listed, F.col("vec_id") == F.col("a"), "left")
            .agg(F.sum(F.least(F.coalesce("listed", F.lit(0)), most)), F.sum(most))
            .first()
        )
        recall = have / want if want else 1.0
        seed += 1

    full = listed.filter(F.col("listed") >= LIST).select(F.col("a").alias("vec_id"), F.lit(True).alias("full"))
    enlarged = stored(_against_all(stored(full), usable, threshold))
    counted = enlarged.filter("not link").groupBy("vec_id").agg(F.sum("n").alias("n"))
    counted = counted.join(full, "vec_id", "left_semi")
    others = (
        links.select(F.col("a").alias("vec_id"), F.col("b").alias("root"))
        .union(links.select("b", "a"))
        .union(enlarged.filter("link").select("vec_id", "root"))
        .distinct()
        .join(full, "vec_id", "left_anti")
        .groupBy("vec_id")
        .agg(F.count("*").alias("n"))
    )
    components = connected_components(
        links.select("a", "b").union(enlarged.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    )
    return (
        ids.join(counted.union(others), "vec_id", "left")
        .join(components.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select(
            "vec_id",
            F.coalesce("n", F.lit(0)).alias("n_links"),
            F.coalesce("component", "vec_id").alias("component_id"),
            F.coalesce("component", "vec_id").eqNullSafe(F.col("vec_id")).alias("kept"),
        )
    )
