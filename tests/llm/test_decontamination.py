"""Benchmark passages against a plain search of every window, on small rows made up here."""

from __future__ import annotations

import random
import re

import pytest

from switchyard.llm import decontamination
from switchyard.llm.decontamination import find_benchmark_passages

ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DOCS = "doc_id long, text string, spans int, items string"
ITEMS = "item_id long, text string, n_words string"


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER))


def plain(docs: list[tuple], items: list[tuple], window: int) -> list[tuple]:
    windows: dict[tuple, set] = {}
    for item in items:
        found = words(item[1]) if item[0] is not None else []
        for i in range(max(1, len(found) - window + 1)) if found else ():
            windows.setdefault(tuple(found[i : i + window]), set()).add(str(item[0]))
    result = []
    for doc in docs:
        text, hit, seen = words(doc[1]), set(), set()
        for length in {len(w) for w in windows}:
            for i in range(len(text) - length + 1):
                if (owners := windows.get(tuple(text[i : i + length]))) is not None:
                    hit |= set(range(i, i + length))
                    seen |= owners
        result.append((doc[0], len(text), sorted(hit), sorted(seen)))
    return sorted(result, key=repr)


def found_by(docs, items, window: int) -> list[tuple]:
    rows = find_benchmark_passages(docs, items, window).collect()
    hits = [(r, sorted(i for s in r["spans"] for i in range(s["start"], s["end"]))) for r in rows]
    return sorted(((r["doc_id"], r["n_words"], hit, r["items"]) for r, hit in hits), key=repr)


@pytest.fixture(scope="module")
def rows() -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(7)

    def text(count: int) -> str:
        return " ".join(rng.choice(["a", "B", "c-D", "été", "Ünd", "7", "e_f", "g"]) for _ in range(count))

    items = [(i, text(rng.choice([1, 3, 4, 9, 10, 25]))) for i in range(12)]
    items += [(3, items[5][1]), (20, items[5][1]), (21, None), (22, "!?"), (None, text(12)), (23, text(3000))]
    docs = [(i, text(rng.randint(0, 60))) for i in range(40)]
    docs += [(50 + i, f"{text(4)}, {item[1]}! {text(4)}") for i, item in enumerate(items)]
    docs += [(90, None), (91, ""), (92, "... --"), (93, text(30_000)), docs[1], (None, items[0][1])]
    return [(*d, 1, "clash") for d in docs], [(*i, "clash") for i in items]


@pytest.mark.parametrize("window", [4, 10])
def test_passages_equal_a_plain_search(spark, rows, window):
    docs, items = rows
    found = found_by(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS), window)
    assert found == plain(docs, items, window)


def test_a_benchmark_in_several_blocks_and_texts_in_pieces(spark, rows, monkeypatch):
    docs, items = rows
    monkeypatch.setattr(decontamination, "BLOCK", 2000)
    monkeypatch.setattr(decontamination, "TEXT_BYTES", 500)
    found = found_by(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS), 10)
    assert found == plain(docs, items, 10)


def test_empty_tables(spark, rows):
    docs, items = (spark.createDataFrame(r, s) for r, s in zip(rows, (DOCS, ITEMS)))
    assert find_benchmark_passages(docs.limit(0), items).collect() == []
    assert found_by(docs, items.limit(0), 10) == plain(rows[0], [], 10)
