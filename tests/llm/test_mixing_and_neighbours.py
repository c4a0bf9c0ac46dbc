"""Source mixing and nearest neighbours against their definitions. All rows are made up."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from orthoplane.llm import mixing, neighbours


def test_fill_is_as_close_as_any_subset():
    sizes, counts = np.array([7, 11, 30]), np.array([3, 2, 1])
    sums = {7 * a + 11 * b + 30 * c for a in range(4) for b in range(3) for c in range(2)}
    for budget in range(80):
        taken = mixing.fill(sizes, counts, budget)
        assert (taken <= counts).all() and int(taken @ sizes) == max(s for s in sums if s <= budget)


def test_mix_reaches_targets_and_repeats(spark):
    rows = [(i, "w " * (1 + i % 13), "abc"[i % 3] if i % 10 else None, "x") for i in range(600)] + [(900, None, "z", None), (None, "w", "b", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target string")
    mixed = mixing.mix(docs)
    by_source = mixed.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"), F.max("copies").alias("most"))
    for row in by_source.collect():
        assert abs(row.taken - row.target) <= 1 and row.most <= 3
    assert mixed.count() == len(rows)
    assert sorted(map(str, mixed.collect())) == sorted(map(str, mixing.mix(docs.repartition(7)).collect()))


def test_neighbours_find_nine_in_ten_and_order_ties(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(1500, 16)).round(3)
    x[100:160] = x[7]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16), (9003, [None] * 16)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(vectors, vectors.filter("vec_id % 50 = 0"), k=10).toPandas()
    hits = 0
    for query, got in found.groupby("query_id"):
        scores = x @ x[query]
        scores[query] = -np.inf
        best = np.lexsort((np.arange(len(x)), -scores.round(9)))[:10]
        got = got.sort_values("rank")
        assert np.allclose(got["score"], scores[got["vec_id"]]) and len(got) == 10
        hits += len(set(best) & set(got["vec_id"]))
    assert hits >= 0.9 * len(found) and found["query_id"].nunique() == 30


@pytest.mark.parametrize("rows, longest", [(21, 4096), (600, 30)])
def test_neighbours_of_few_vectors_and_of_unequal_lengths(spark, rows, longest):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(rows, 16))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    x[::40] *= 10
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = neighbours.nearest(vectors, vectors.filter("vec_id % 7 = 0"), longest=longest).toPandas()
    queries = range(0, rows, 7)
    assert found.groupby("query_id").size().to_dict() == dict.fromkeys(queries, 20)
    best = {q: [i for i in np.argsort(-(x @ x[q])) if i != q][:20] for q in queries}
    hits = sum(len(set(best[q]) & set(got["vec_id"])) for q, got in found.groupby("query_id"))
    assert hits >= 0.95 * len(found)
