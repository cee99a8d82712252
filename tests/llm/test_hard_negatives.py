"""Mined negatives equal those found by scoring all rows."""

import math

import numpy as np
from pyspark.sql import functions as F

from scoreline.llm import hard_negatives
from scoreline.llm.hard_negatives import Tree


def expected(rows):
    kept = {}
    for key, label, vector in rows:
        if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            row = (label, [math.floor(256 * x) for x in vector])
            kept[key] = min(row, kept.get(key, row))
    score = lambda a, b: sum(x * y for x, y in zip(kept[a][1], kept[b][1]))
    out = []
    for anchor in (key for key in kept if key % 10 == 0):
        ranked = sorted((-score(anchor, key), key) for key in kept if key != anchor)
        same = [pair for pair in ranked if kept[pair[1]][0] == kept[anchor][0]]
        other = [pair for pair in ranked if kept[pair[1]][0] != kept[anchor][0]]
        for p, positive in same[:5]:
            fits = [(n, key) for n, key in other if 30 * -p <= 100 * -n <= 90 * -p]
            out += [(anchor, positive, k + 1, key, -p, -n) for k, (n, key) in enumerate(fits[:10])]
    return sorted(out)


def found(spark, rows):
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>").withColumn("leaf", F.lit("x"))
    return sorted(map(tuple, hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()))


def vectors(count):
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(6, 8))
    rows = [(k, int(draw.integers(0, 3)), (centres[k % 6] + draw.normal(size=8) / 4).astype("f4").tolist())
            for k in range(count)]
    rows += [(1000 + k, k % 2, rows[0][2]) for k in range(60)]  # equal vectors
    return rows + [(2000, None, rows[1][2]), (2010, 1, None), (2020, 1, [1.0, None] * 4), (2030, 0, [float("nan")] * 8),
                   (2040, 2, [float("inf")] * 8), (2050, 1, [0.0] * 8), (2060, 1, [0.5, -0.5]), (2070, 0, []), rows[3], rows[5],
                   (10, 1, [0.25] * 8)]


def test_negatives_equal_a_full_comparison(spark, monkeypatch):
    rows = vectors(400)
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", 30)
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 20)
    monkeypatch.setattr(hard_negatives, "GROUP_SEARCHES", 100)
    assert found(spark, rows) == expected(rows)


def test_small_and_empty_tables(spark):
    assert found(spark, vectors(9)[:9]) == expected(vectors(9)[:9])
    assert found(spark, []) == []


def test_tree_skips_leaves_but_none_with_a_hit(monkeypatch):
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", 30)
    rows = np.floor(256 * np.array([row[2] for row in vectors(600)[:600]]))
    tree = Tree(rows, len(rows), float((rows**2).sum(axis=1).max()))
    leaf, ranges = tree.place(rows)
    for node, child, near, far in ranges:
        tree.near[node][:, child], tree.far[node][:, child] = near, far
    scores = rows[:50] @ rows.T
    low, high = np.percentile(scores, [97, 99], axis=1)
    reached = tree.reached(rows[:50], low, high)
    hits = [set(leaf[(s >= a) & (s <= b)].tolist()) for s, a, b in zip(scores, low, high)]
    assert all(own <= set(found) for own, found in zip(hits, reached))
    assert sum(map(len, reached)) < 0.7 * 50 * tree.leaves
