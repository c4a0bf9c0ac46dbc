"""Approximate nearest neighbours by cross-polytope hashing with exact reranking.

Each table rotates vectors at random, by sign flips and fast Hadamard transforms, and
files a vector under the signed axis nearest to its direction. A query looks under its
several nearest axes in every table, and whatever lies there is compared exactly. So are
the few longest vectors, which can have the largest inner products in any direction. Equal
vectors are filed once, and axes that many vectors share are searched in parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import reliable_checkpoint

#: Vectors under one axis that a query is compared with in one step.
PART_ROWS = 20_000
#: Queries, and longest vectors, that are compared with each other in one step.
BLOCK_QUERIES, BLOCK_ROWS = 1_000, 512


def rotate(x: np.ndarray, seed: int) -> np.ndarray:
    """Rows of ``x``, whose length is a power of two, under three rounds of seeded sign
    flips and Hadamard transforms."""
    rng, n = np.random.default_rng(seed), x.shape[1]
    for _ in range(3):
        x = x * rng.choice([-1.0, 1.0], n)
        half = 1
        while half < n:
            pairs = x.reshape(len(x), -1, 2, half)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), n)
            half *= 2
    return x / n**1.5


def nearest_axes(x: np.ndarray, seed: int, count: int) -> np.ndarray:
    """The ``count`` signed axes nearest to each rotated row, the nearest first."""
    turned = rotate(x, seed)
    return np.argsort(-np.concatenate([turned, -turned], axis=1), axis=1, kind="stable")[:, :count]


def _filed(vectors: DataFrame, width: int, tables: int, probes: int) -> DataFrame:
    """``(key, vector, table, axis)``, ``probes`` axes in each table for every vector."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if not len(pdf):
                continue
            x = np.zeros((len(pdf), width))
            for row, v in zip(x, pdf["vector"]):
                row[: len(v)] = v
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            for table in range(tables):
                axes = nearest_axes(x, table, probes)
                many = axes.shape[1]  # short vectors have few axes
                yield pd.DataFrame({"key": pdf["key"].repeat(many), "vector": pdf["vector"].repeat(many), "table": table, "axis": axes.ravel()})

    return vectors.mapInPandas(run, f"key long, vector {vectors.schema['vector'].dataType.simpleString()}, table int, axis int")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, tables: int = 10, probes: int = 16, longest: int = 64) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` rows of ``vectors`` with the largest
    inner product for each row of ``queries``; both hold ``(vec_id long, embedding)``.

    A query's own id is no candidate. Ties go to the smaller vec_id; repeated rows count
    once. Vectors that are null, all zero, or hold null, NaN or infinite numbers take no
    part. Shorter vectors count as filled up with zeros. ``tables``, ``probes`` and
    ``longest``, the number of longest vectors that every query is compared with, trade
    speed for recall; the scores are exact.
    """
    sound = "vec_id IS NOT NULL AND forall(vector, v -> v IS NOT NULL AND abs(v) < double('inf')) AND exists(vector, v -> v <> 0)"
    usable = lambda df: df.select("vec_id", F.col("embedding").alias("vector")).filter(sound).distinct()
    rows, asked = usable(vectors), usable(queries)
    # Of equal vectors only the smallest k + 1 ids can be among any query's k neighbours.
    order = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    distinct = rows.withColumn("n", order).filter(F.col("n") <= k + 1).groupBy("vector").agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))
    distinct = reliable_checkpoint(distinct.select(F.col("ids")[0].alias("key"), "vector", "ids"))
    unique = asked.groupBy("vector").agg(F.min("vec_id").alias("key")).select("key", "vector")
    n_queries, query_size = unique.agg(F.count("*"), F.max(F.size("vector"))).first()
    size = max(distinct.agg(F.max(F.size("vector"))).first()[0] or 1, query_size or 1)
    width = 1 << (size - 1).bit_length()
    filed = _filed(distinct.select("key", "vector"), width, tables, 1)
    looked = _filed(unique, width, tables, probes)

    parts = filed.groupBy("table", "axis").agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias("parts"))
    parts = F.broadcast(reliable_checkpoint(parts))  # tables x 2 width rows at most
    filed = filed.join(parts, ["table", "axis"]).withColumn("part", F.pmod(F.xxhash64("key"), F.col("parts")).cast("int"))
    looked = looked.join(parts, ["table", "axis"]).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))

    # The longest vectors, k + 1 at least, so that no query is left with fewer than k.
    longest = max(longest, k + 1)
    blocks, cuts = -(-n_queries // BLOCK_QUERIES) or 1, -(-longest // BLOCK_ROWS)
    among = lambda n: F.pmod(F.xxhash64("key"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    squared = F.aggregate("vector", F.lit(0.0), lambda a, v: a + v.cast("double") * v)
    top = distinct.select("key", "vector").orderBy(squared.desc(), "key").limit(longest)
    cell = ["key", "vector", F.lit(-1).alias("table")]
    filed = filed.select("key", "vector", "table", "axis", "part").union(top.select(*cell, each(blocks).alias("axis"), among(cuts).alias("part")))
    looked = looked.select("key", "vector", "table", "axis", "part").union(unique.select(*cell, among(blocks).alias("axis"), each(cuts).alias("part")))

    def best(q: pd.DataFrame, x: pd.DataFrame) -> pd.DataFrame:
        if not len(q) or not len(x):
            return pd.DataFrame({"query": [], "key": [], "score": []})
        a, b = np.zeros((len(q), width)), np.zeros((len(x), width))
        for to, vs in ((a, q["vector"]), (b, x["vector"])):
            for row, v in zip(to, vs):
                row[: len(v)] = v
        scores, many, keys = a @ b.T, min(2 * (k + 1), len(x)), x["key"].to_numpy()
        # Sums of the same products can differ in their last bits; such scores are ties here.
        scores = ((scores.view("int64") + (1 << 11)) & -(1 << 12)).view("float64") + 0.0
        top = np.argpartition(-scores, many - 1, axis=1)[:, :many]
        least = np.take_along_axis(scores, top, 1).min(axis=1)
        for i in np.flatnonzero((scores >= least[:, None]).sum(axis=1) > many):
            tied = np.flatnonzero(scores[i] >= least[i])
            top[i] = tied[np.lexsort((keys[tied], -scores[i, tied]))[:many]]
        return pd.DataFrame({"query": q["key"].repeat(many), "key": keys[top].ravel(), "score": np.take_along_axis(scores, top, 1).ravel()})

    on = ["table", "axis", "part"]
    found = looked.groupBy(*on).cogroup(filed.groupBy(*on)).applyInPandas(best, "query long, key long, score double")
    ranked = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "key"))
    found = found.groupBy("query", "key").agg(F.max("score").alias("score")).withColumn("n", ranked).filter(F.col("n") <= 2 * (k + 1))

    # The exact score of each pair that is left, on the stored vectors and in their order.
    exact = F.aggregate(F.zip_with("q", "vector", lambda a, b: F.coalesce(a.cast("double") * b.cast("double"), F.lit(0.0))), F.lit(0.0), lambda a, v: a + v)
    pairs = found.select("query", "key").join(distinct, "key").join(unique.select(F.col("key").alias("query"), F.col("vector").alias("q")), "query")
    lists = pairs.select("q", exact.alias("score"), F.explode("ids").alias("vec_id")).groupBy("q").agg(
        F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("less"), "vec_id"))).alias("all"))
    own = asked.join(lists, F.col("vector") == F.col("q")).select(F.col("vec_id").alias("query_id"), F.slice(F.filter("all", lambda r: r["vec_id"] != F.col("vec_id")), 1, k).alias("top"))
    return own.select("query_id", F.posexplode("top").alias("at", "hit")).select(
        "query_id", (F.col("at") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.less")).alias("score"))
