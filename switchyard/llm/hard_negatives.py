"""Hard negatives for training retrieval models: close rows of another label, by exact scores."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from switchyard.llm.state import stored

# Dimensions multiplied at once. Residues of the primes are at most 254 either way, so a sum of
# 256 products stays below 2**24 and float32 holds it exactly.
SLICE = 256
PRIMES = (509, 503, 499, 491, 487, 479, 467, 463)
# Vectors on each side of a block, and anchors scored at once inside it.
BLOCK, STRIP = 8192, 256
# Scores stay below this, so that they fit a long.
MOST = 2**62
SCORED = "anchor_id long, vec_id long, score long"


def _centred(values: np.ndarray, prime: int) -> np.ndarray:
    """Residues between -prime/2 and prime/2."""
    half = prime // 2
    return (values + half) % prime - half


def exact_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Integer inner products of the rows of ``left`` with those of ``right``.

    The matrices are multiplied in float32 modulo as many primes as the largest possible
    product needs. Chinese remaindering puts the signed result together from the residues, as
    digits of a number system whose places are the primes' products.
    """
    norms = [math.sqrt(float((m.astype(np.float64) ** 2).sum(axis=1).max(initial=0))) for m in (left, right)]
    reach, used = 2.001 * norms[0] * norms[1] + 1, 1
    while math.prod(PRIMES[:used]) <= reach:
        used += 1
    total, digits = np.zeros((len(left), len(right)), dtype=np.int64), []
    for n, prime in enumerate(PRIMES[:used]):
        a, b = (_centred(m, prime).astype(np.float32) for m in (left, right))
        digit = np.zeros(total.shape, dtype=np.int64)
        for at in range(0, left.shape[1], SLICE):
            digit += (a[:, at : at + SLICE] @ b[:, at : at + SLICE].T).astype(np.int64)
        for lower, earlier in zip(digits, PRIMES):
            digit = (digit - lower) % prime * pow(earlier, -1, prime)
        digits.append(_centred(digit, prime))
        total += digits[n] * math.prod(PRIMES[:n])
    return total


def best(scores: np.ndarray, eligible: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest eligible scores, highest first, the earlier one on a tie."""
    at = np.flatnonzero(eligible)
    if len(at) > count:
        at = at[scores[at] >= np.partition(scores[at], -count)[-count]]
    return at[np.argsort(-scores[at], kind="stable")][:count]


def _strips(rows: pd.DataFrame, anchors: pd.DataFrame):
    """Each anchor with its scores against all rows, which are in order of vec_id."""
    vectors = np.stack(rows["vector"].to_numpy())
    for at in range(0, len(anchors), STRIP):
        strip = anchors.iloc[at : at + STRIP]
        yield from zip(strip.itertuples(), exact_products(np.stack(strip["vector"].to_numpy()), vectors))


def _frame(found: list[tuple], names: list[str]) -> pd.DataFrame:
    """Rows from (value or array, ..., array) entries."""
    columns = zip(*([np.full(len(e[-1]), x) if np.isscalar(x) else x for x in e] for e in found))
    return pd.DataFrame(dict(zip(names, map(np.concatenate, columns)))) if found else pd.DataFrame(columns=names)


def block_positives(rows: pd.DataFrame, anchors: pd.DataFrame, count: int) -> pd.DataFrame:
    rows, found = rows.sort_values("vec_id"), []
    ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
    for anchor, scores in _strips(rows, anchors) if len(rows) and len(anchors) else ():
        at = best(scores, (labels == anchor.label) & (ids != anchor.vec_id), count)
        found.append((anchor.vec_id, ids[at], scores[at]))
    return _frame(found, ["anchor_id", "vec_id", "score"])


def block_negatives(
    rows: pd.DataFrame, anchors: pd.DataFrame, count: int, band: tuple[int, int]
) -> pd.DataFrame:
    rows, found = rows.sort_values("vec_id"), []
    ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
    for anchor, scores in _strips(rows, anchors) if len(rows) and len(anchors) else ():
        other = labels != anchor.label
        for positive in anchor.positives:
            score = int(positive["score"])
            least, most = -(-band[0] * score // 100), band[1] * score // 100
            at = best(scores, other & (scores >= least) & (scores <= most), count)
            found.append((anchor.vec_id, int(positive["vec_id"]), score, ids[at], scores[at]))
    return _frame(found, ["anchor_id", "positive_id", "positive_score", "vec_id", "score"])


def _compared(vectors: DataFrame, anchors: DataFrame, compare, schema: str) -> DataFrame:
    """``compare`` applied to every block of vectors with every block of anchors."""
    per_size = vectors.groupBy("dims").agg(F.ceil(F.count("*") / BLOCK).alias("rows"))
    asked = anchors.groupBy("dims").agg(F.ceil(F.count("*") / BLOCK).alias("columns"))
    grid = F.broadcast(stored(per_size.join(asked, "dims")))  # a row per vector length

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        return side.join(grid, "dims").select(
            *(F.col(c).alias(c) for c in side.columns),  # both sides stem from one table
            F.pmod(F.xxhash64("vec_id"), F.col(own)).alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias(other),
        )

    place = ["dims", "rows", "columns"]
    left, right = dealt(vectors, "rows", "columns"), dealt(anchors, "columns", "rows")
    return left.groupBy(place).cogroup(right.groupBy(place)).applyInPandas(compare, schema)


def _first(scored: DataFrame, keys: list[str], count: int) -> DataFrame:
    order = W.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    band: tuple[int, int] = (30, 90),
    scale: int = 256,
) -> DataFrame:
    """Find hard negatives in ``vectors`` (vec_id, embedding, label) for the rows ``is_anchor``
    selects.

    Components are rounded down to whole multiples of 1/``scale``; a score is the exact integer
    inner product of two vectors. An anchor's positives are the ``positives`` other rows of its
    label with the highest scores. The hard negatives of an anchor and a positive are the
    ``negatives`` rows of other labels with the highest scores among those between band[0] and
    band[1] per cent of the positive's score. On equal scores the smaller vec_id comes first.
    Anchors meet all vectors in blocks, each of which hands on only its best rows.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score; pairs without negatives have no row. Rows without vec_id or label, and
    vectors that are null, empty, hold null or non-finite components, or components so large
    that scores could leave the range of a long, take no part. Vectors of different lengths
    are not compared. Repeated rows are one vector: the first by label and embedding. Other
    columns are ignored. An empty table gives an empty result.
    """
    one = vectors.filter("vec_id is not null").groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("v"))
    numbers = F.transform("v.embedding", lambda x: x.cast("double") * scale)
    usable = F.forall("numbers", lambda x: F.coalesce(F.abs(x) < F.sqrt(F.lit(MOST) / F.size("numbers")) - 1, F.lit(False)))
    quantised = stored(
        one.select("vec_id", F.col("v.label").cast("string").alias("label"), numbers.alias("numbers"))
        .filter(F.col("label").isNotNull() & (F.size("numbers") > 0) & usable)
        .select("vec_id", "label", F.size("numbers").alias("dims"), F.transform("numbers", lambda x: F.floor(x)).alias("vector"))
    )
    anchors = quantised.filter(is_anchor)
    close = _compared(quantised, anchors, lambda rows, asked: block_positives(rows, asked, positives), SCORED)
    chosen = _first(close, ["anchor_id"], positives).groupBy(F.col("anchor_id").alias("vec_id"))
    chosen = chosen.agg(F.collect_list(F.struct("vec_id", "score")).alias("positives"))
    found = _compared(
        quantised,
        stored(anchors.join(chosen, "vec_id")),
        lambda rows, asked: block_negatives(rows, asked, negatives, band),
        "anchor_id long, positive_id long, positive_score long, vec_id long, score long",
    )
    return _first(found, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id",
        "positive_id",
        F.col("rank").cast("int").alias("rank"),
        F.col("vec_id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
