import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm.cover_tree import CoverTree, mine_hard_negatives

VECTORS = "vec_id long, embedding array<float>, label int, rank string, number int"


def by_hand(rows, is_anchor, positives=5, negatives=10, window=(30, 90)):
    """Every anchor's score with every row, sorted."""
    rows = [(i, [math.floor(256 * x) for x in v], label) for i, v, label, *_ in rows if None not in (i, v, label) and len(v) and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for anchor, query, label in rows:
        if is_anchor(anchor):
            scores = sorted((-sum(a * b for a, b in zip(query, v)), i, other) for i, v, other in rows if i != anchor)
            for score, positive, _ in [s for s in scores if s[2] == label][:positives]:
                inside = [(i, s) for s, i, other in scores if other != label and window[0] * -score <= 100 * -s <= window[1] * -score]
                found += [(anchor, positive, rank, i, -score, -s) for rank, (i, s) in enumerate(inside[:negatives], 1)]
    return sorted(found)


def clustered(seed, count, width=6):
    """Made-up vectors around a few centres, some of them equal, longer than others or all zeros."""
    draw = random.Random(seed)
    centres = [[draw.gauss(0, 1) for _ in range(width)] for _ in range(5)]
    rows = []
    for i in range(count):
        size = draw.choice([0.1, 1, 3])
        vector = [float(np.float32(size * (x + draw.gauss(0, 0.3)))) for x in draw.choice(centres)]
        if i % 9 == 0 and rows:
            vector = rows[-1][1]
        rows.append((i, vector if i % 50 else [0.0] * width, draw.randrange(4), "x", 1))
    return rows


@pytest.mark.parametrize("components, anchors_at_once", [(2_000_000, 4096), (600, 7)])
def test_negatives_match_comparing_all(spark, monkeypatch, components, anchors_at_once):
    monkeypatch.setattr("marquee.llm.cover_tree.TREE_COMPONENTS", components)
    monkeypatch.setattr("marquee.llm.cover_tree.ANCHORS_AT_ONCE", anchors_at_once)
    nan, inf = float("nan"), float("inf")
    odd = [(7, None, 1), (None, [1.0], 1), (14, [1.0], None), (21, [], 1), (28, [nan, 1.0], 1), (35, [inf], 1), (42, [None, 1.0], 1), (1001, [5.0], 1), (1008, [0.5] * 9, 2)]
    monkeypatch.setattr("marquee.llm.cover_tree.CoverTree.__init__.__defaults__", (30,))
    rows = clustered(1, 300) + [(*r, None, 2) for r in odd]
    table = spark.createDataFrame(rows, VECTORS).repartition(5)
    found = sorted(map(tuple, mine_hard_negatives(table, F.col("vec_id") % 7 == 0).collect()))
    assert found == by_hand(rows, lambda i: i % 7 == 0) and len(found) > 500
    assert max(n for *_, n, _, _ in found) > 0


def test_windows_with_few_or_no_rows(spark):
    rows = [(0, [1.0], 1), (1, [1.0], 1), (2, [0.9], 2), (3, [0.3], 2), (4, [0.9], 3), (5, [0.29], 2), (6, [0.91], 2), (7, [-1.0], 1)]
    table = spark.createDataFrame([(*r, None, None) for r in rows], VECTORS)
    assert sorted(map(tuple, mine_hard_negatives(table, F.col("vec_id") == 0).collect())) == by_hand(rows, lambda i: i == 0)
    assert mine_hard_negatives(table, F.col("vec_id") == 99).collect() == []
    assert mine_hard_negatives(table.limit(0), F.lit(True)).collect() == []


def test_searches_skip_nodes_but_find_the_best():
    """Bounds hold for every row below a node, and a search for near rows leaves most leaves of clustered vectors out."""
    vectors = np.array([np.floor(np.array(v) * 256) for _, v, *_ in clustered(5, 3000)], dtype=np.int64)
    tree = CoverTree(vectors, leaf_rows=20)
    order, everything = np.arange(len(vectors)), np.ones(len(vectors), dtype=bool)
    for query in vectors[1:200:13]:
        lowest, highest = tree.bounds(query)
        scores = vectors @ query
        below = [tree.rows[n] for n in range(len(tree.rows))]
        for node in reversed(range(len(below))):
            below[node] = np.concatenate([below[node], *[below[c] for c in tree.children[node]]])
            assert lowest[node] <= scores[below[node]].min() and scores[below[node]].max() <= highest[node]
        [(rows, found)] = tree.best(query, everything, order, np.array([-(2**62)]), np.array([2**62]), 5)
        assert rows.tolist() == np.lexsort([order, -scores])[:5].tolist() and found.tolist() == scores[rows].tolist()
    assert len(tree.rows) > 50
    assert np.sort(np.concatenate(tree.rows)).tolist() == order.tolist()
