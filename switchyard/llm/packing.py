"""Packing documents into sequences of fixed length, as a cutting-stock problem."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from switchyard.llm.state import stored
from switchyard.llm.texts import TEXTS_PER_CALL
from switchyard.llm.tokenizing import encoder, read_vocabulary

END_OF_DOCUMENT = 1
# Lengths are planned in steps of this many tokens; a piece wastes less than one step.
STEP = 16
# Parts into which each length class is cut, so that no task ranks a whole class.
PARTS = 1024


def cut_documents(docs: DataFrame, vocabulary: str, capacity: int, with_ids: bool = False) -> DataFrame:
    """Token pieces of ``docs`` (doc_id, text): full sequences first, then what is left.

    ``vocabulary`` is the JSON text from ``read_vocabulary``. Returns doc_id, start, length,
    ids_crc32, doc_tokens and, if asked for, the ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # one row per token id
    schema = "start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * with_ids
    end = np.array([END_OF_DOCUMENT], dtype="<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(shared.value)
        for whole in batches:
            parts = [whole.slice(at, TEXTS_PER_CALL) for at in range(0, whole.num_rows, TEXTS_PER_CALL)]
            # The encoder takes as many texts at a time as it likes.
            encoded = words.encode(text or "" for part in parts for text in part.column("text").to_pylist())
            for batch in parts:
                owner, rows, ids = [], [], []
                for i, text_ids in enumerate(islice(encoded, batch.num_rows)):
                    tokens = text_ids + end
                    size = len(tokens) // 4
                    for start in range(0, size, capacity):
                        piece = tokens[4 * start : 4 * (start + capacity)]
                        owner.append(i)
                        rows.append((start, len(piece) // 4, zlib.crc32(piece), size))
                        if with_ids:
                            ids.append(np.frombuffer(piece, dtype="<i4"))
                columns = np.array(rows, dtype=np.int64).reshape(-1, 4).T
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(pa.array(owner, pa.int64())),
                        *map(pa.array, columns),
                        *([pa.array(ids, pa.list_(pa.int32()))] if with_ids else []),
                    ],
                    names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"] + ["ids"] * with_ids,
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(pieces, f"doc_id {kind}, {schema}")


def best_pattern(prices: np.ndarray) -> tuple[float, np.ndarray]:
    """The most valuable pattern: how many pieces of each class (its size is its index) fill
    one sequence, by dynamic programming over the space used (an unbounded knapsack)."""
    room = len(prices) - 1
    value, choice = np.zeros(room + 1), np.zeros(room + 1, dtype=int)
    for used in range(1, room + 1):
        options = value[used - 1 :: -1] + prices[1 : used + 1]
        best = int(options.argmax())
        value[used], choice[used] = max((options[best], best + 1), (value[used - 1], 0))
    pattern, used = np.zeros(room + 1), room
    while used > 0:
        pattern[choice[used]] += choice[used] > 0
        used -= max(1, choice[used])
    return float(value[room]), pattern


def solve_patterns(counts: np.ndarray, rounds: int = 20_000) -> list[tuple[np.ndarray, float]]:
    """Patterns and how often to use each (fractions allowed), with the fewest sequences that
    hold ``counts[k]`` pieces of every size k.

    Column generation: the linear program over a few patterns gives each size a price, the
    knapsack finds a pattern worth more than one sequence at these prices, and it enters the
    program; when there is none, the solution is optimal. ``rounds`` bounds the patterns
    tried; each round's solution is feasible.
    """
    room = len(counts) - 1
    sizes = np.flatnonzero(counts)
    patterns = np.diag(room // sizes).astype(float)
    inverse = np.diag(1 / np.diag(patterns)) if len(sizes) else patterns
    used = inverse @ counts[sizes]
    for _ in range(rounds if len(sizes) else 0):
        prices = np.full(room + 1, -1.0)
        prices[sizes] = inverse.sum(axis=0)
        value, pattern = best_pattern(prices)
        if value <= 1 + 1e-7:
            break
        column = inverse @ pattern[sizes]
        ratio = np.where(column > 1e-9, used / np.where(column > 1e-9, column, 1), np.inf)
        out = int(ratio.argmin())
        patterns[:, out] = pattern[sizes]
        row = inverse[out] / column[out]
        inverse -= np.outer(column, row)
        inverse[out] = row
        step = ratio[out]
        used = np.maximum(used - step * column, 0)
        used[out] = step
    full = np.zeros((len(sizes), room + 1))
    full[:, sizes] = patterns.T
    return list(zip(full, used))


def plan_sequences(counts: np.ndarray) -> list[tuple[int, int, int, int, int]]:
    """Which pieces go where: (size, first rank, last rank, pieces in a sequence, first sequence).

    Patterns are used as often as their rounded-down share of the solution and the pieces
    allow. The few pieces left fill sequences from the largest down.
    """
    left, taken = counts.astype(np.int64).copy(), np.zeros(len(counts), dtype=np.int64)
    rows, sequence = [], 0

    def use(pattern: np.ndarray, most: float) -> None:
        nonlocal sequence
        sizes = np.flatnonzero(pattern)
        times = int(min([most, *(left[sizes] // pattern[sizes])]))
        if times > 0:
            for size in sizes:
                each = int(pattern[size])
                rows.append((int(size), int(taken[size]), int(taken[size]) + times * each - 1, each, sequence))
                taken[size] += times * each
                left[size] -= times * each
            sequence += times

    for pattern, share in solve_patterns(counts):
        if pattern.any():
            use(pattern.astype(np.int64), np.floor(share + 1e-6))
    while left.any():
        pattern, room = np.zeros_like(left), len(counts) - 1
        for size in np.flatnonzero(left)[::-1]:
            pattern[size] = min(left[size], room // size)
            room -= size * pattern[size]
        use(pattern, np.inf)
    return rows


def pack_documents(
    docs: DataFrame, tokenizer: str, capacity: int = 2048, with_ids: bool = False
) -> DataFrame:
    """Pack every document of ``docs`` (doc_id, text) into sequences of ``capacity`` tokens.

    ``tokenizer`` is the path of a byte-level BPE file. A document's ids end with id 1. It is
    cut only where it is longer than a sequence; its last piece shares a sequence with others.
    The histogram of piece lengths decides the patterns; pieces, ranked within their length,
    then find their place in them by a join.

    Returns one row per piece: doc_id, start, length, ids_crc32, doc_tokens, sequence_id and
    offset, with ids if asked for. A null text counts as empty and gives one piece, the end
    id. Repeated rows are packed as often as they occur, rows without doc_id like any other.
    Other columns are ignored. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    size = F.ceil(F.col("length") / STEP).cast("int")
    pieces = stored(
        cut_documents(docs, read_vocabulary(tokenizer), capacity, with_ids)
        .withColumn("size", size)
        .withColumn("part", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(PARTS)))
    )
    parts = stored(pieces.groupBy("size", "part").agg(F.count("*").alias("n")))
    counts = np.zeros(-(-capacity // STEP) + 1, dtype=np.int64)
    for row in parts.groupBy("size").agg(F.sum("n").alias("n")).collect():  # a row per length class
        counts[row["size"]] = row["n"]
    places = spark.createDataFrame(
        plan_sequences(counts), "size int, first long, last long, each long, sequence long"
    )
    before = W.partitionBy("size").orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    starts = parts.select("size", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    inside = W.partitionBy("size", "part").orderBy("doc_id", "start", "ids_crc32")
    ranked = pieces.join(starts, ["size", "part"]).withColumn(
        "rank", F.col("before") + F.row_number().over(inside) - 1
    )
    # A few rows for each length class, of which there are capacity / STEP.
    placed = ranked.join(
        F.broadcast(places.withColumnRenamed("size", "of")),
        (F.col("size") == F.col("of")) & F.col("rank").between(F.col("first"), F.col("last")),
    ).withColumn(
        "sequence_id", F.col("sequence") + F.floor((F.col("rank") - F.col("first")) / F.col("each"))
    )
    earlier = W.partitionBy("sequence_id").orderBy(F.desc("length"), "size", "rank").rowsBetween(
        W.unboundedPreceding, -1
    )
    return placed.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("offset"),
        *(["ids"] if with_ids else []),
    )


def token_sequences(packed: DataFrame) -> DataFrame:
    """The training sequences themselves, (sequence_id, ids), from pieces packed with ids."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.flatten(F.transform(pieces, lambda p: p["ids"])).alias("ids")
    )
