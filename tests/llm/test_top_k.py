import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm.top_k import contenders, top_k_inner_products

SCHEMA = "vec_id long, embedding array<float>, score string"


def brute_force(rows, is_query, k):
    values = {i: np.floor(1024 * np.float64(np.float32(v))).astype(np.int64) for i, v in rows}
    expected = []
    for q in filter(is_query, values):
        scores = sorted((-int(values[q] @ values[i]), i) for i in values if i != q)[:k]
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    return sorted(expected)


@pytest.mark.parametrize("queries_at_once", [4, 2048])
def test_matches_brute_force(spark, queries_at_once):
    rng = np.random.default_rng(5)
    vectors = rng.normal(0, 1, (1500, 16)).round(1)
    vectors[200:260] = vectors[100]
    rows = [(i * 3, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(100000, None), (100100, [float("inf")] * 16), (100200, [None] * 16), (None, rows[0][1])]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], SCHEMA).repartition(3)
    found = top_k_inner_products(table, F.col("vec_id") % 100 == 0, k=10, queries_at_once=queries_at_once)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, lambda i: i % 100 == 0, 10)


def test_few_or_no_rows(spark):
    rows = [(0, [1.0, 2.0]), (5, [0.5, 1.0])]
    found = top_k_inner_products(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA), F.col("vec_id") == 0)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, lambda i: i == 0, 10)
    assert top_k_inner_products(spark.createDataFrame([], SCHEMA), F.col("vec_id") == 0).collect() == []


def test_the_result_reads_what_each_block_wrote(spark):
    rows = [(i, [float(i), 1.0], "x") for i in range(40)]
    found = top_k_inner_products(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") >= 0, k=2, queries_at_once=10)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Union" not in plan and "MapInPandas" not in plan and found.count() == 80


def test_bounds_rule_out_most_candidates():
    rng = np.random.default_rng(3)
    block, queries = np.floor(1024 * rng.normal(0, 1, (2000, 64))), np.floor(1024 * rng.normal(0, 1, (20, 64)))
    left = contenders(queries, block, np.zeros((20, 2000), dtype=bool), np.full(20, -np.inf), 10)
    best = np.argsort(-(queries @ block.T), axis=1)[:, :10]
    assert np.take_along_axis(left, best, 1).all() and left.mean() < 0.1
