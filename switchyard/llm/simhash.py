"""Near duplicates by SimHash fingerprints, found with multi-index hashing."""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchyard.llm.graph import connected_components, block_components
from switchyard.llm.state import stored

BITS = 64
SEED = 42
# For each byte, its eight bits as eight bytes.
SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view("<u8")[:, 0]
# A lookup value whose table and query entries make more pairs than this is compared in blocks.
PAIRS = 4096
# Rows and columns of a block.
BLOCK = 1024


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a whole text: bit i is set if more than half of its shingles' hashes have it.

    A-Z are lower-cased; shingles are ``shingle_words`` words joined by spaces, repeats
    included, or all words if there are fewer. Without words the fingerprint is 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.append(np.flatnonzero(np.frombuffer(joined, dtype=np.uint8) == 32), len(joined))
    starts = np.append(0, ends[:-1] + 1)
    width = min(shingle_words, len(words))
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist())
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], dtype="<u8")
    # Eight one-byte counters side by side, emptied before they can overflow.
    lanes = SPREAD[hashes.view(np.uint8).reshape(-1, 8)]
    sums = np.add.reduceat(lanes, np.arange(0, len(lanes), 255), axis=0)
    counts = sums.view(np.uint8).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    set_bits = np.packbits(2 * counts > len(hashes), bitorder="little")
    return int(set_bits.view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """The fingerprint of each whole text, as a signed 64-bit integer."""

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return prints(text)


def _segments(distance: int, count: int = 3) -> list[tuple[int, int, int]]:
    """(shift, width, radius) of each segment. Two fingerprints within ``distance`` are within
    the radius in one segment at least, because the radii plus one add up to ``distance`` + 1."""
    radii = [(distance + 1 + i) // count - 1 for i in reversed(range(count))]
    widths = [(BITS + i) // count for i in range(count)]
    return list(zip(accumulate([0, *widths[:-1]]), widths, radii))


def _ball(value: Column, width: int, radius: int) -> Column:
    """All values that differ from ``value`` in at most ``radius`` bits."""
    ball = F.array(value)
    for _ in range(radius):
        flips = F.array(*(F.lit(1 << i) for i in range(width)))
        ball = F.array_distinct(
            F.flatten(F.transform(ball, lambda v: F.array_union(F.array(v), F.transform(flips, lambda b: v.bitwiseXOR(b)))))
        )
    return ball


def _compare_block(block: pd.DataFrame, distance: int) -> pd.DataFrame:
    table = block.loc[~block["query"], "fingerprint"].to_numpy()
    query = block.loc[block["query"], "fingerprint"].to_numpy()
    apart = np.bitwise_count(table.view(np.uint64)[:, None] ^ query.view(np.uint64)[None, :])
    rows, columns = block_components(apart <= distance)
    nodes, roots = np.concatenate([table, query]), np.concatenate([rows, columns])
    linked = roots < len(table)
    return pd.DataFrame({"a": table[roots[linked]], "b": nodes[linked]})


def fingerprint_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect the distinct ``prints`` (fingerprint) differing in at most
    ``distance`` bits, however long the chain.

    Each fingerprint is filed under the value of each of its segments, and looks up the small
    Hamming ball around that value. A match counts after comparing all bits. Where very many
    fingerprints meet under one value, as copies edited in a few words do, the pairs are
    compared in blocks that return links enough to connect what the block links.
    """
    entries = []
    for number, (shift, width, radius) in enumerate(_segments(distance)):
        # The segment's number, above its bits, keeps the tables apart.
        value = F.shiftrightunsigned("fingerprint", shift).bitwiseAND(F.lit((1 << width) - 1))
        value = value.bitwiseOR(F.lit(number << 32))
        filed = F.struct(F.lit(False).alias("query"), value.alias("value"))
        asked = F.transform(
            _ball(value, width, radius),
            lambda v: F.struct(F.lit(True).alias("query"), v.alias("value")),
        )
        entries.append(F.array_union(F.array(filed), asked))
    rows = prints.select("fingerprint", F.explode(F.flatten(F.array(*entries))).alias("e")).select(
        "fingerprint", "e.query", "e.value"
    )
    meets = (
        rows.groupBy("value")
        .agg(F.count_if(~F.col("query")).alias("filed"), F.count_if("query").alias("asked"))
        .filter(F.col("filed") * F.col("asked") > PAIRS)
    )
    crowded = stored(meets.withColumn("blocks", F.ceil(F.greatest("filed", "asked") / BLOCK).cast("int")))

    sparse = rows.join(crowded, "value", "left_anti")
    filed = sparse.filter(~F.col("query")).select("value", F.col("fingerprint").alias("a"))
    asked = sparse.filter("query").select("value", F.col("fingerprint").alias("b"))
    differing = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    pairs = filed.join(asked, "value").filter((F.col("a") < F.col("b")) & (differing <= distance))

    side = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    dense = rows.join(crowded, "value").withColumn("side", side).withColumn("other", F.explode(every))
    row_block = F.when(F.col("query"), F.col("other")).otherwise(F.col("side")).alias("row_block")
    column_block = F.when(F.col("query"), F.col("side")).otherwise(F.col("other")).alias("column_block")
    blocks = (
        dense.select("value", row_block, column_block, "query", "fingerprint")
        .groupBy("value", "row_block", "column_block")
        .applyInPandas(lambda block: _compare_block(block, distance), "a long, b long")
    )
    return pairs.select("a", "b").union(blocks)


def simhash_duplicates(docs: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) whose fingerprints are linked.

    Fingerprints link when they differ in at most ``distance`` bits; groups follow links to
    any length. Returns doc_id, fingerprint (16 hexadecimal digits) and component_id, the
    smallest doc_id of the group, one row per input row. A text that is null or has no word
    has fingerprint zero and is linked like any other. Repeated rows share a group. In a group
    without any doc_id, component_id is null. Other columns are ignored. An empty table gives
    an empty result.
    """
    rows = stored(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")))
    prints = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    found = connected_components(fingerprint_links(prints.select("fingerprint"), distance))
    joined = prints.join(found, prints["fingerprint"] == found["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    joined = stored(joined)
    smallest = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    members = joined.join(smallest, "component").select("fingerprint", "component_id")
    return rows.join(members, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
