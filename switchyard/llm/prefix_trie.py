"""The prefix trie of conversations: which openings they share, and what sharing saves."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from switchyard.llm.state import stored
from switchyard.llm.texts import word_count

# A prefix's digest: two 64-bit hashes, combined over its turns.
KEY = ["k1", "k2"]
# Bits of one bitmap, and the most and fewest bitmaps in each row of the sketch (16 MB a row).
BITMAP, MOST_BITMAPS = 1 << 15, 1 << 12
# Conversation ids joined to one text before they are hashed.
IDS = 1024


def prefixes(turns: DataFrame) -> DataFrame:
    """Every prefix of every conversation: conv_id, depth, its digest, that of the prefix one turn
    shorter (p1, p2) and of the whole conversation (e1, e2), and the words of its last turn.

    A digest is the exclusive or of its turns' hashes, each taken with the turn's place.
    """
    said = turns.filter("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    inside = W.partitionBy("conv_id")
    in_order = inside.orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    so_far = in_order.rowsBetween(W.unboundedPreceding, W.currentRow)
    hashed = said.withColumn("depth", F.row_number().over(in_order)).select(
        "conv_id", "turn", "role", "text", "depth",
        *(F.xxhash64(F.lit(seed), "depth", F.length("role"), "role", "text").alias(f"h{seed}") for seed in (1, 2)),
    )
    digests = {f"k{i}": F.bit_xor(f"h{i}").over(so_far) for i in (1, 2)}
    wholes = {f"e{i}": F.bit_xor(f"h{i}").over(inside) for i in (1, 2)}
    return hashed.withColumns(digests | wholes).select(
        "conv_id", "depth", *KEY, *(F.col(f"k{i}").bitwiseXOR(F.col(f"h{i}")).alias(f"p{i}") for i in (1, 2)),
        "e1", "e2", word_count(F.col("text")).alias("words"),
    )


def sketch(paths: DataFrame) -> np.ndarray:
    """Count-min sketch of all prefix digests, as bits: which counters stand above one.

    It has two rows of counters, as many as the prefixes need, up to 16 MB of bits a row.
    Beyond that more prefixes count as possibly shared; the result is the same.
    """
    wanted = max(1, paths.count() * 16 // BITMAP)
    bitmaps = min(MOST_BITMAPS, 1 << (wanted - 1).bit_length())
    slots = F.explode(
        F.array(*(F.struct(F.lit(i).alias("row"), F.pmod(k, F.lit(bitmaps * BITMAP)).alias("slot")) for i, k in enumerate(KEY)))
    ).alias("at")
    crowded = paths.select(slots).groupBy("at").count().filter("count > 1")
    place = F.col("at.slot")
    found = crowded.groupBy("at.row", F.floor(place / BITMAP).alias("bitmap")).agg(
        F.bitmap_construct_agg(place % BITMAP).alias("bits")
    )
    bits = np.zeros((len(KEY), bitmaps, BITMAP // 8), dtype=np.uint8)
    for row in found.toLocalIterator():
        bits[row["row"], row["bitmap"]] = np.frombuffer(row["bits"], dtype=np.uint8)
    return bits.reshape(len(KEY), -1)


def screened(paths: DataFrame) -> DataFrame:
    """Add what the sketch says: a digest is possibly shared (shared, parent_shared, end_shared),
    or certainly in one conversation only."""
    shared = paths.sparkSession.sparkContext.broadcast(sketch(paths))  # at most 32 MB
    flags = {"shared": "k", "parent_shared": "p", "end_shared": "e"}

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for batch in batches:
            for name, key in flags.items():
                above = np.ones(batch.num_rows, dtype=bool)
                for row, part in zip(bits, "12"):
                    slot = batch.column(key + part).to_numpy() % (8 * len(row))
                    above &= (row[slot >> 3] >> (slot & 7) & 1).astype(bool)
                batch = batch.append_column(name, pa.array(above))
            yield batch

    fields = [f"{f.name} {f.dataType.simpleString()}" for f in paths.schema]
    return paths.mapInArrow(screen, ", ".join([*fields, *(f"{name} boolean" for name in flags)]))


def _ends_digest(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined conv_ids of each digest in ``ends`` (k1, k2, conv_id), in order.

    The ids are joined in parts first; the parts then pass by one after another, so a prefix
    that very many conversations end in needs no more memory.
    """
    part = F.floor(F.col("conv_id") / IDS).alias("part")
    joined = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((r["k1"], r["k2"], r["ids"]) for batch in batches for r in batch.to_pylist())
        for (k1, k2), parts in groupby(rows, key=lambda r: r[:2]):
            sha = hashlib.sha256(next(parts)[2].encode())
            for _, _, ids in parts:
                sha.update(b"," + ids.encode())
            yield pa.RecordBatch.from_pydict({"k1": [k1], "k2": [k2], "ends_sha256": [sha.hexdigest()]})

    parts = ends.groupBy(*KEY, part).agg(joined.alias("ids"))
    return parts.repartition(*KEY).sortWithinPartitions(*KEY, "part").select(*KEY, "ids").mapInArrow(
        digest, "k1 long, k2 long, ends_sha256 string"
    )


def _shared_nodes(paths: DataFrame) -> DataFrame:
    """Exact nodes of the prefixes in ``paths`` that are possibly shared.

    A node belongs to its smallest conversation, and that conversation to all nodes above: what
    lies below a node is added up over the conversations that pass it, each bringing what
    belongs to it. So every sum is an aggregation that combines before the shuffle.
    """
    is_end = (F.col("k1") == F.col("e1")) & (F.col("k2") == F.col("e2"))
    owners = paths.groupBy(*KEY).agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.count("*").alias("n"),
        F.count_if(is_end).alias("ends"),
    )
    owned = paths.join(owners.drop(*KEY), ["conv_id", "depth"], "left")
    down = W.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(W.unboundedPreceding, W.currentRow)
    along = W.partitionBy("conv_id").orderBy("depth")
    next_owned = F.lead(F.struct("depth", F.col("n").isNotNull().alias("owned"))).over(along)
    child = F.when(next_owned["depth"] == F.col("depth") + 1, next_owned["owned"]).otherwise(~is_end)
    own_leaf = F.max(F.coalesce(is_end & (F.col("n") == F.col("ends")), F.lit(False))).over(W.partitionBy("conv_id"))
    passed = owned.select(
        "conv_id", "depth", *KEY, "p1", "p2", "parent_shared", "words", "n",
        child.cast("long").alias("children"),
        (~F.col("end_shared") | own_leaf).cast("long").alias("leaves"),
        F.sum(F.coalesce((F.col("n") - 1) * F.col("words"), F.lit(0))).over(down).alias("saved"),
    )
    nodes = passed.groupBy(*KEY).agg(
        F.min("conv_id").alias("conv_id"),
        *(F.first(c).alias(c) for c in ("depth", "p1", "p2", "parent_shared", "words")),
        F.count("*").alias("n_convs"),
        F.sum("children").alias("n_children"),
        F.sum("leaves").alias("n_leaves"),
        F.sum("saved").alias("saved_tokens"),
    )
    return nodes.join(_ends_digest(paths.filter(is_end).select(*KEY, "conv_id")), KEY, "left")


def _with_parents(nodes: DataFrame, shared: DataFrame) -> DataFrame:
    """Add parent_conv_id to nodes whose parent is among the ``shared`` ones.

    Parents with many children are few, since each child has one parent; they are broadcast, so
    that their children need not meet in one task.
    """
    many = max(1, nodes.count() // 10_000)
    names = {"k1": "p1", "k2": "p2", "conv_id": "above", "n_children": "siblings"}
    parents = shared.select(*(F.col(c).alias(name) for c, name in names.items()))
    busy = parents.filter(F.col("siblings") > many).withColumnRenamed("above", "busy").drop("siblings")
    marked = nodes.join(F.broadcast(busy), ["p1", "p2"], "left")  # 10,000 rows at most
    rest = marked.filter("busy is null").join(parents.filter(F.col("siblings") <= many), ["p1", "p2"])
    return rest.select(*nodes.columns, F.col("above").alias("parent_conv_id")).union(
        marked.filter("busy is not null").select(*nodes.columns, F.col("busy").alias("parent_conv_id"))
    )


def _sha(text: Column) -> Column:
    return F.sha2(text.cast("string"), 256)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Build the prefix trie of ``turns`` (conv_id, turn, role, text).

    Each distinct sequence of first turns is a node; the root is the empty sequence. Prefix
    digests are counted in a count-min sketch first. An estimate of one proves that a prefix
    occurs once, so the rest of that conversation becomes nodes on the spot, and only prefixes
    that may be shared are shuffled to be grouped exactly.

    Returns a row per node: conv_id (the smallest conversation that starts with it), depth,
    parent_conv_id (the parent's conv_id, null for the root), n_convs, n_children, n_leaves (of
    its subtree), saved_tokens (words that its subtree holds once instead of once for each
    conversation) and ends_sha256 (of the conversations that end there: their ids in order,
    joined by commas).

    Turns are ordered by turn, nulls first, then by role and text. A null role or text is empty.
    Repeated rows are turns of their own. Rows without conv_id are left out. ``conversations``
    (conv_id) names conversations that may have no turns; they end in the root. Other columns
    are ignored. Without any conversation the result is empty.
    """
    paths = stored(screened(stored(prefixes(turns))))
    is_end = (F.col("k1") == F.col("e1")) & (F.col("k2") == F.col("e2"))
    shared = stored(_shared_nodes(paths.filter("shared")))
    single = paths.filter("not shared").select(
        "conv_id", "depth", "p1", "p2", "parent_shared", F.lit(1).alias("n_convs"),
        (~is_end).cast("long").alias("n_children"), F.lit(1).alias("n_leaves"), F.lit(0).alias("saved_tokens"),
        F.when(is_end, _sha(F.col("conv_id"))).alias("ends_sha256"),
    )
    nodes = single.union(shared.select(single.columns))

    # The root: a few totals over all nodes, and the conversations without turns.
    starts = paths.filter("depth = 1").select("conv_id")
    named = starts.limit(0) if conversations is None else conversations.select("conv_id").dropna().distinct()
    silent = named.join(starts, "conv_id", "left_anti")
    least, convs = starts.union(silent).agg(F.min("conv_id"), F.count("*")).first()
    children, leaves = nodes.agg(F.count_if(F.col("depth") == 1), F.count_if(F.col("n_children") == 0)).first()
    saved = shared.agg(F.sum((F.col("n_convs") - 1) * F.col("words"))).first()[0]
    ends = _ends_digest(silent.select(F.lit(0).cast("long").alias("k1"), F.lit(0).cast("long").alias("k2"), "conv_id"))
    digest = [row["ends_sha256"] for row in ends.collect()]  # one row or none
    schema = (
        "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long, ends_sha256 string"
    )
    root = (least, 0, None, convs, children, max(leaves, 1), saved or 0, *(digest or [None]))
    found = paths.sparkSession.createDataFrame([root] if convs else [], schema)

    top, below_shared = F.col("depth") == 1, F.col("parent_shared")
    for part in (
        nodes.filter(top).withColumn("parent_conv_id", F.lit(least)),
        nodes.filter(~top & ~below_shared).withColumn("parent_conv_id", F.col("conv_id")),
        _with_parents(nodes.filter(~top & below_shared), shared),
    ):
        found = found.union(part.select(found.columns))
    return found.withColumn("ends_sha256", F.coalesce("ends_sha256", _sha(F.lit(""))))
