"""Benchmark passages in training documents, found by a prefix-filtered set join."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchyard.llm.state import stored

# A word is a run of digits, letters and characters beyond ASCII; A-Z count as a-z.
WORD = r"([^\x00-\x2F\x3A-\x60\x7B-\x7F]+)"
FOLD = bytes(b if b > 127 or chr(b) in string.digits + string.ascii_lowercase else 32 for b in range(256))
# Words of a shingle; a window with fewer words is one shingle.
SHINGLE = 5
# Benchmark windows searched for at once, which bounds what is broadcast.
BLOCK = 100_000
# Bytes of text handled together, and the step in which a longer text is cut into words.
TEXT_BYTES = 8 << 20


@dataclass(frozen=True)
class Windows:
    """Benchmark windows as numbers: each word of theirs has a code from 1, 0 is any other."""

    vocabulary: dict[bytes, int]
    codes: np.ndarray  # a row per window, padded with 0
    lengths: np.ndarray
    items: list[str]  # sorted
    item_ends: np.ndarray  # where each window's entries in item_numbers end
    item_numbers: np.ndarray


@dataclass(frozen=True)
class Shingles:
    """Sorted shingle keys, with a sieve that sends most other keys away at once."""

    sizes: list[int]
    keys: np.ndarray
    sieve: np.ndarray

    def find(self, codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places in ``codes`` where a known shingle starts, and its number."""
        shift = np.uint64(65 - len(self.sieve).bit_length())
        for size in self.sizes:
            keys = shingle_keys(codes, size)
            at = np.flatnonzero(self.sieve[keys >> shift])
            number = np.searchsorted(self.keys, keys[at])
            known = self.keys[np.minimum(number, len(self.keys) - 1)] == keys[at]
            yield at[known], number[known]


def shingle_keys(codes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit key for every ``size`` codes in a row."""
    count = max(0, len(codes) - size + 1)
    key = np.full(count, size, dtype=np.uint64)
    for i in range(size):
        key ^= codes[i : i + count].astype(np.uint64)
        key *= np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(29)
    return key * np.uint64(0x9E3779B97F4A7C15)


def shingle_set(sizes: list[int], keys: np.ndarray) -> Shingles:
    keys = np.unique(keys)
    bits = max(16, (16 * len(keys)).bit_length())
    sieve = np.zeros(1 << bits, dtype=bool)
    sieve[keys >> np.uint64(64 - bits)] = True
    return Shingles(sizes, keys, sieve)


def benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Distinct windows of ``window`` words in a row of the items' texts, each with its items:
    (words, items). An item with fewer words is one window."""
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = F.regexp_extract_all(lower, F.lit(WORD), F.lit(1))
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - window + 1))
    return (
        benchmark.select(F.col("item_id").cast("string").alias("item"), words.alias("words"))
        .filter("item is not null and size(words) > 0")
        .select("item", F.explode(F.transform(starts, lambda i: F.slice("words", i, window))).alias("words"))
        .groupBy("words")
        .agg(F.collect_set("item").alias("items"))
    )


def numbered_windows(block: pa.Table) -> Windows:
    words = [[word.encode() for word in row] for row in block.column("words").to_pylist()]
    vocabulary = {word: code for code, word in enumerate(sorted({w for row in words for w in row}), start=1)}
    lengths = np.array([len(row) for row in words], dtype=np.int64)
    codes = np.zeros((len(words), max(lengths, default=1)), dtype=np.int32)
    for row, found in zip(codes, words):
        row[: len(found)] = [vocabulary[word] for word in found]
    owners = block.column("items").to_pylist()
    items = sorted({item for row in owners for item in row})
    number = {item: i for i, item in enumerate(items)}
    return Windows(
        vocabulary, codes, lengths, items, np.cumsum([len(row) for row in owners], dtype=np.int64),
        np.array([number[item] for row in owners for item in row], dtype=np.int64),
    )


def window_shingles(windows: Windows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every shingle of every window: (window, place in it, key)."""
    parts = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))]
    for length in np.unique(windows.lengths):
        rows = np.flatnonzero(windows.lengths == length)
        size = min(SHINGLE, int(length))
        for place in range(length - size + 1):
            # Each row holds one shingle, so keys are taken column by column.
            keys = shingle_keys(windows.codes[rows, place : place + size].ravel(), size)[::size]
            parts.append((rows, np.full(len(rows), place), keys))
    return tuple(np.concatenate(column) for column in zip(*parts))


def text_groups(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in groups of about TEXT_BYTES of text; a longer text stands alone."""
    size = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(size, dtype=np.int64) // TEXT_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        yield batch.slice(start, end - start)


def coded(texts: pa.Array, vocabulary: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Word codes of the texts one after another, a 0 after each, and how many words each has."""
    codes, sizes = [], []
    for text in texts:
        clean = (text.as_py() or b"").lower().translate(FOLD)
        start, size = 0, 0
        while start < len(clean):
            end = clean.find(b" ", start + TEXT_BYTES)
            end = len(clean) if end < 0 else end
            found = clean[start:end].split()
            codes.append(np.array([vocabulary.get(word, 0) for word in found], dtype=np.int32))
            start, size = end, size + len(found)
        codes.append(np.zeros(1, dtype=np.int32))
        sizes.append(size)
    return np.concatenate(codes), np.array(sizes, dtype=np.int64)


def shingle_counts(docs: DataFrame, windows: Broadcast, shingles: Broadcast) -> np.ndarray:
    """How often each shingle occurs in all of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shingles.value
        counts = np.zeros(len(known.keys), dtype=np.int64)
        for batch in batches:
            for group in text_groups(batch):
                for _, number in known.find(coded(group.column("text"), windows.value.vocabulary)[0]):
                    counts += np.bincount(number, minlength=len(counts))
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], names=["shingle", "n"])

    found = docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    table = found.toArrow()  # a row per shingle of the block at most
    counts = np.zeros(len(shingles.value.keys), dtype=np.int64)
    counts[table.column("shingle").to_numpy()] = table.column("n").to_numpy()
    return counts


@dataclass(frozen=True)
class Prefixes:
    """The rarest shingle of every window, which any occurrence of the window must hold."""

    shingles: Shingles
    ends: np.ndarray  # where each shingle's entries in window and place end
    window: np.ndarray
    place: np.ndarray


def rarest_shingles(windows: Windows, shingles: Shingles, counts: np.ndarray) -> Prefixes:
    window, place, key = window_shingles(windows)
    order = np.lexsort((place, counts[np.searchsorted(shingles.keys, key)], window))
    first = order[np.unique(window[order], return_index=True)[1]]
    first = first[np.argsort(key[first], kind="stable")]
    chosen = shingle_set(shingles.sizes, key[first])
    ends = np.searchsorted(key[first], chosen.keys, side="right")
    return Prefixes(chosen, ends, window[first], place[first])


def occurrences(codes: np.ndarray, windows: Windows, prefixes: Prefixes) -> tuple[np.ndarray, np.ndarray]:
    """Where in ``codes`` which window stands: candidates share the prefix, fit within the codes
    at the place it gives them, and are then compared word by word."""
    starts, found = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for at, number in prefixes.shingles.find(codes):
        first = np.where(number > 0, prefixes.ends[number - 1], 0)
        entries = prefixes.ends[number] - first
        inside = np.arange(entries.sum()) - np.repeat(np.cumsum(entries) - entries, entries)
        entry = np.repeat(first, entries) + inside
        window, start = prefixes.window[entry], np.repeat(at, entries) - prefixes.place[entry]
        fits = (start >= 0) & (start + windows.lengths[window] <= len(codes))
        window, start = window[fits], start[fits]
        for i in range(windows.codes.shape[1]):
            beyond = i >= windows.lengths[window]
            same = beyond | (codes[np.minimum(start + i, len(codes) - 1)] == windows.codes[window, i])
            window, start = window[same], start[same]
        starts.append(start)
        found.append(window)
    return np.concatenate(starts), np.concatenate(found)


def _lists(owner: np.ndarray, rows: int, values: pa.Array) -> pa.ListArray:
    """``values``, sorted by ``owner``, as one list for each of ``rows`` rows."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(rows + 1)), pa.int32()), values)


def marked(group: pa.RecordBatch, windows: Windows, prefixes: Prefixes) -> tuple[pa.Array, pa.Array, pa.Array]:
    """For each text: its number of words, the spans that windows cover (with those it had) and
    the items they belong to."""
    codes, sizes = coded(group.column("text"), windows.vocabulary)
    begin = np.cumsum(sizes + 1) - sizes - 1
    start, window = occurrences(codes, windows, prefixes)
    earlier = group.column("spans")
    base = begin[pc.list_parent_indices(earlier).to_numpy()]
    opened, closed = (base + pc.struct_field(earlier.flatten(), [i]).to_numpy() for i in (0, 1))
    ends = np.concatenate([start + windows.lengths[window], closed])
    change = np.bincount(np.concatenate([start, opened]), minlength=len(codes) + 1) - np.bincount(
        ends, minlength=len(codes) + 1
    )
    edges = np.flatnonzero(np.diff(np.cumsum(change) > 0, prepend=False))
    first, last = edges[::2], edges[1::2]
    owner = np.searchsorted(begin, first, side="right") - 1
    bounds = [pa.array(x - begin[owner], pa.int64()) for x in (first, last)]
    spans = _lists(owner, len(sizes), pa.StructArray.from_arrays(bounds, names=["start", "end"]))

    text = np.searchsorted(begin, start, side="right") - 1
    pairs = np.unique(text * max(1, len(windows.lengths)) + window)
    text, window = np.divmod(pairs, max(1, len(windows.lengths)))
    many = np.diff(windows.item_ends, prepend=0)[window]
    inside = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
    item = windows.item_numbers[np.repeat(windows.item_ends[window] - many, many) + inside]
    text, item = np.divmod(np.unique(np.repeat(text, many) * max(1, len(windows.items)) + item), max(1, len(windows.items)))
    names = pa.array(windows.items, pa.string()).take(pa.array(item))
    return pa.array(sizes), spans, _lists(text, len(sizes), names)


def _search(docs: DataFrame, block: DataFrame, keep_text: bool) -> DataFrame:
    """``docs`` with the passages that one block of windows covers added to their spans, items."""
    context = docs.sparkSession.sparkContext
    windows = context.broadcast(numbered_windows(block.toArrow()))  # about BLOCK windows
    keys = window_shingles(windows.value)[2]
    sizes = sorted({min(SHINGLE, int(n)) for n in np.unique(windows.value.lengths)})
    shingles = context.broadcast(shingle_set(sizes, keys))
    counts = shingle_counts(docs, windows, shingles)
    prefixes = context.broadcast(rarest_shingles(windows.value, shingles.value, counts))
    kept = ["doc_id"] + ["text"] * keep_text + ["items"]

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in text_groups(batch):
                found = marked(group, windows.value, prefixes.value)
                yield pa.RecordBatch.from_arrays(
                    [*(group.column(c) for c in kept), *found], names=[*kept, "n_words", "spans", "more"]
                )

    fields = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept)
    found = docs.mapInArrow(
        mark, f"{fields}, n_words long, spans array<struct<start: long, end: long>>, more array<string>"
    )
    return found.withColumn("items", F.array_sort(F.array_union("items", "more"))).drop("more")


def span_words(spans: Column | str) -> Column:
    """Number of words in ``spans``."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Find passages of ``benchmark`` (item_id, text) in every text of ``docs`` (doc_id, text).

    A passage is an item's ``window`` words in a row; an item with fewer words is one passage.
    Words are runs of letters, digits and characters beyond ASCII, with A-Z lower-cased. The
    join is prefix-filtered: shingles are ordered by how rare they are in all of ``docs``, and
    since a whole window must be contained, its rarest shingle is all the prefix it needs.
    Where a document has one, the place of the shingle in the window says where the window must
    lie, and its words are compared. Texts are never shuffled. The benchmark is broadcast in
    blocks of about BLOCK windows; each further block takes another pass over the documents.

    Returns one row per row of ``docs``: doc_id, n_words, spans (start and end of each run of
    covered words, counted from 0, end exclusive) and items (item_ids as text, sorted, each
    once). A null text has no words. Repeated rows, and rows without doc_id, get a row each.
    Items without item_id or words are left out; an item_id on several rows is one item. Other
    columns are ignored. Without documents the result is empty; without a benchmark no document
    has spans.
    """
    windows = stored(benchmark_windows(benchmark, window))
    blocks = max(1, -(-windows.count() // BLOCK))
    found = docs.select(
        "doc_id",
        F.col("text").cast("binary").alias("text"),
        F.array().cast("array<string>").alias("items"),
        F.array().cast("array<struct<start: long, end: long>>").alias("spans"),
    )
    for number in range(blocks):
        block = windows.filter(F.pmod(F.xxhash64("words"), F.lit(blocks)) == number)
        found = _search(stored(found) if number else found, block, keep_text=number + 1 < blocks)
    return found.select("doc_id", "n_words", "spans", "items")
