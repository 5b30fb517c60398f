"""The prefix trie against one built turn by turn, on small conversations made up here."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from switchyard.llm import prefix_trie as module
from switchyard.llm.prefix_trie import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, depth string, n_convs int"
NODE = [
    "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256",
]


def plain(rows: list[tuple], silent: list[int]) -> set[tuple]:
    turns: dict[int, list] = {c: [] for c in silent}
    for conv, turn, role, text in rows:
        if conv is not None:
            turns.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    said = {c: tuple(t[2:] for t in sorted(v)) for c, v in turns.items()}
    members, below = defaultdict(list), defaultdict(set)
    for conv, path in said.items():
        for d in range(len(path) + 1):
            members[path[:d]].append(conv)
            for upper in range(d + 1):
                below[path[:upper]].add(path[:d])
    nodes = set()
    for path, convs in members.items():
        inside = below[path]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].split()) for p in inside if p)
        ends = ",".join(str(c) for c in sorted(convs) if said[c] == path)
        nodes.add(
            (
                min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs),
                sum(len(p) == len(path) + 1 for p in inside), sum(len(below[p]) == 1 for p in inside),
                saved, hashlib.sha256(ends.encode()).hexdigest(),
            )
        )
    return nodes


def nodes_of(found) -> set[tuple]:
    rows = found.select(NODE).collect()
    nodes = {tuple(r) for r in rows}
    assert len(nodes) == len(rows)
    return nodes


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(9)
    rows = []
    for conv in range(3000):
        # A third of all conversations are equal, many others begin alike.
        length = 3 if conv % 3 == 0 else rng.randint(1, 6)
        for turn in range(length):
            text = "same words here" if conv % 3 == 0 else f"w{rng.randint(0, 2 + 40 * turn)} and more"
            rows.append((conv, turn, ("user", "assistant")[turn % 2], text))
    rows += [(5000, None, "user", "first"), (5000, 1, None, None), (5001, 1, "", ""), (None, 1, "user", "x")]
    return rows + rows[:2] + [(5002, i, "user", "again") for i in range(400)]


@pytest.mark.parametrize("bitmaps", [module.MOST_BITMAPS, 1])
def test_nodes_equal_a_plain_trie(spark, rows, monkeypatch, bitmaps):
    # With one bitmap the sketch raises false alarms; the nodes stay the same.
    monkeypatch.setattr(module, "MOST_BITMAPS", bitmaps)
    table = spark.createDataFrame([(*r, "clash", 1) for r in rows], TURNS)
    silent = spark.createDataFrame([(i,) for i in (7000, 7001, 7001, 0, None)], "conv_id long")
    assert nodes_of(prefix_trie(table, silent)) == plain(rows, [7000, 7001])


def test_few_or_no_conversations(spark):
    table = spark.createDataFrame([], TURNS)
    assert prefix_trie(table).collect() == []
    silent = spark.createDataFrame([(4,)], "conv_id long")
    assert nodes_of(prefix_trie(table, silent)) == plain([], [4])
    one = [(1, 1, "user", "hello there")]
    assert nodes_of(prefix_trie(spark.createDataFrame([(*one[0], None, None)], TURNS))) == plain(one, [])
