"""Hard negatives against plain integer scores, on small rows made up here."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from switchyard.llm import hard_negatives
from switchyard.llm.hard_negatives import exact_products, mine_hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, score string, rank int"


@pytest.mark.parametrize("size, most", [(1, 3), (64, 300), (64, 2**28), (700, 2**25)])
def test_products_are_exact(size, most):
    rng = np.random.default_rng(size)
    left, right = (rng.integers(-most, most + 1, (n, size)) for n in (7, 11))
    want = [[sum(int(x) * int(y) for x, y in zip(a, b)) for b in right] for a in left]
    assert exact_products(left, right).tolist() == want


def plain(rows: list[tuple]) -> list[tuple]:
    usable = {
        r[0]: (r[2], [math.floor(256 * x) for x in r[1]])
        for r in rows
        if r[0] is not None and r[2] is not None and r[1] and all(x is not None and abs(x) < 1e6 for x in r[1])
    }
    found = []
    for anchor in (i for i in usable if i % 10 == 0):
        label, vector = usable[anchor]
        scored = sorted(
            (-sum(a * b for a, b in zip(vector, v)), i) for i, (_, v) in usable.items() if len(v) == len(vector)
        )
        positives = [(i, -s) for s, i in scored if usable[i][0] == label and i != anchor][:3]
        others = [(i, -s) for s, i in scored if usable[i][0] != label]
        for positive, score in positives:
            fits = [(i, s) for i, s in others if 30 * score <= 100 * s <= 90 * score][:4]
            found += [(anchor, positive, n, i, score, s) for n, (i, s) in enumerate(fits, start=1)]
    return sorted(found)


@pytest.mark.parametrize("block, strip", [(8192, 256), (16, 2)])
def test_negatives_equal_a_plain_search(spark, monkeypatch, block, strip):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    monkeypatch.setattr(hard_negatives, "STRIP", strip)
    rng = random.Random(8)
    rows = [(i, [rng.uniform(-1, 1) for _ in range(8)], i % 3) for i in range(150)]
    rows += [(200 + i, rows[10][1], i % 3) for i in range(20)]  # ties
    rows += [(300 + i, [rng.uniform(-1, 1) for _ in range(5)], i % 2) for i in range(20)]
    odd = [None, [], [math.nan] * 8, [math.inf] * 8, [None] * 8, [1e300] * 8, [0.0] * 8]
    rows += [(400 + 10 * i, v, 1) for i, v in enumerate(odd)] + [(500, rows[0][1], None), (None, rows[0][1], 1)]
    table = spark.createDataFrame([(*r, "clash", 1) for r in rows + rows[:3]], SCHEMA)
    found = mine_hard_negatives(table, F.col("vec_id") % 10 == 0, positives=3, negatives=4)
    assert sorted(map(tuple, found.collect())) == plain(rows)
    assert mine_hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).collect() == []
