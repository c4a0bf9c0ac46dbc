"""Exact closest pair per group, under any partitioning.

Plan, per group (a whole-table search is one group):

1. Two distinct members at one position are a pair at distance 0; the smallest such
   position answers the group.
2. Otherwise every group gets an upper bound ``U`` on its closest distance: the smaller
   of its bounding-box diagonal and the closest x-neighbours found inside each partition
   (``mapInPandas``; a real pair, so a valid bound).
3. Occupancy check: with cells of side ``U``, if some cell holds ``m`` members, splitting
   it into ``k x k`` sub-cells with ``k*k < m`` puts two members in one sub-cell, so
   ``U * sqrt(2) / k`` is a smaller bound. Crowded groups shrink their ``U`` until no cell
   holds more than ``MAX_OCCUPANCY`` members (each round is one aggregation).
4. Every member meets the members of its own and the eight neighbouring cells (an
   equi-join on cell keys); any pair closer than ``U`` is among them, so the minimum is
   exact. Each unordered pair is kept once by ordering its members by position.

Only one row per group (its bound) is iterated on; no group's members are gathered into
one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.geometry import valid_point
from ..session import checkpoint_root, reliable_checkpoint

MAX_OCCUPANCY = 16
_NEIGHBOURS_IN_PARTITION = 4
_SAFETY = 1.0 + 1e-9
_PAIR_COLS = ["x1", "y1", "x2", "y2", "distance"]


def _group_key(by: list[str]):
    # A canonical text key: JSON keeps a null group apart from every value.
    return F.to_json(F.struct(*by)) if by else F.lit("")


def _lag_bounds(pts: DataFrame) -> DataFrame:
    """Per group, the smallest squared distance between near x-neighbours inside any one
    partition (only real pairs, so it bounds the true minimum from above)."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best: dict[str, float] = {}
        for pdf in batches:
            for g, sub in pdf.groupby("_g", sort=False):
                xs = sub["x"].to_numpy(dtype=float)
                ys = sub["y"].to_numpy(dtype=float)
                order = np.lexsort((ys, xs))
                xs, ys = xs[order], ys[order]
                m = math.inf
                for k in range(1, min(_NEIGHBOURS_IN_PARTITION, len(xs) - 1) + 1):
                    d2 = (xs[k:] - xs[:-k]) ** 2 + (ys[k:] - ys[:-k]) ** 2
                    d2 = d2[d2 > 0]
                    if len(d2):
                        m = min(m, float(d2.min()))
                if m < math.inf:
                    best[g] = min(best.get(g, math.inf), m)
        yield pd.DataFrame(
            {"_g": pd.Series(list(best.keys()), dtype=object), "lag_d2": pd.Series(list(best.values()), dtype=float)}
        )

    schema = T.StructType([T.StructField("_g", T.StringType()), T.StructField("lag_d2", T.DoubleType())])
    return pts.select("_g", "x", "y").mapInPandas(scan, schema=schema).groupBy("_g").agg(F.min("lag_d2").alias("lag_d2"))


def _cells(pts: DataFrame, params: DataFrame) -> DataFrame:
    s = F.col("side")
    return pts.join(params.select("_g", "side"), "_g").withColumns(
        {"cx": F.floor(F.col("x") / s), "cy": F.floor(F.col("y") / s)}
    )


def group_closest_pairs(
    points: DataFrame, by: list[str] | None = None, *, point_id: str, x: str = "x", y: str = "y"
) -> DataFrame:
    """The two nearest distinct members of each group: ``(*by, x1, y1, x2, y2, distance)``.

    Members are distinct values of ``point_id`` with finite coordinates (rows repeating an
    id are copies). The answer has the smallest squared distance ``dx*dx + dy*dy``, the
    member with the smaller ``(x, y)`` first, and ties go to the smallest
    ``(x1, y1, x2, y2)``. Groups with fewer than two members give no row.
    """
    by = list(by or [])
    checkpoint_root(points.sparkSession)  # iterations below cut lineage with checkpoints
    base = (
        points.filter(valid_point(x, y))
        .select(*by, point_id, (F.col(x) + F.lit(0.0)).alias("x"), (F.col(y) + F.lit(0.0)).alias("y"))
        .withColumn("_g", _group_key(by))
        .dropDuplicates(["_g", point_id])
    )
    pts = base.select("_g", point_id, "x", "y").persist(StorageLevel.MEMORY_AND_DISK)
    groups = base.select("_g", *by).dropDuplicates(["_g"])

    # 1. Repeated positions: distance 0.
    repeats = pts.groupBy("_g", "x", "y").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= 2)
    zero = repeats.groupBy("_g").agg(F.min(F.struct("x", "y")).alias("p")).select(
        "_g", F.col("p.x").alias("x1"), F.col("p.y").alias("y1"), F.col("p.x").alias("x2"),
        F.col("p.y").alias("y2"), F.lit(0.0).alias("distance"),
    )
    zero = reliable_checkpoint(zero)
    rest = pts.join(zero.select("_g"), "_g", "left_anti")

    # 2. Starting bound per group.
    stats = rest.groupBy("_g").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"), F.max("y").alias("y1"),
    ).filter(F.col("n") >= 2)
    diag = F.sqrt((F.col("x1") - F.col("x0")) ** 2 + (F.col("y1") - F.col("y0")) ** 2)
    params = reliable_checkpoint(
        stats.join(_lag_bounds(rest), "_g", "left")
        .select("_g", F.least(diag, F.coalesce(F.sqrt("lag_d2"), diag)).alias("side"))
        .withColumn("side", F.col("side") * F.lit(_SAFETY))
    )

    # 3. Shrink the bound of crowded groups until every cell is sparse.
    for _ in range(64):
        occ = _cells(rest, params).groupBy("_g", "cx", "cy").agg(F.count(F.lit(1)).alias("m"))
        worst = occ.groupBy("_g").agg(F.max("m").alias("m"))
        crowded = worst.filter(F.col("m") > MAX_OCCUPANCY)
        k = F.floor(F.sqrt(F.col("m").cast("double") - 1))
        shrink = reliable_checkpoint(crowded.select("_g", (F.lit(math.sqrt(2.0) * _SAFETY) / k).alias("f")))
        if shrink.count() == 0:
            break
        params = reliable_checkpoint(
            params.join(shrink, "_g", "left")
            .select("_g", (F.col("side") * F.coalesce(F.col("f"), F.lit(1.0))).alias("side"))
        )

    # 4. Neighbour-cell self-join.
    home = _cells(rest, params).select("_g", "cx", "cy", "x", "y")
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx in (-1, 0, 1) for dy in (-1, 0, 1)])
    probe = (
        home.withColumn("o", F.explode(offsets))
        .select(
            "_g",
            (F.col("cx") + F.col("o.dx")).alias("cx"),
            (F.col("cy") + F.col("o.dy")).alias("cy"),
            F.col("x").alias("bx"),
            F.col("y").alias("by"),
        )
    )
    a_first = (F.col("x") < F.col("bx")) | ((F.col("x") == F.col("bx")) & (F.col("y") < F.col("by")))
    cand = home.join(probe, ["_g", "cx", "cy"]).filter(a_first)
    dx, dy = F.col("x") - F.col("bx"), F.col("y") - F.col("by")
    d2 = dx * dx + dy * dy
    best = cand.groupBy("_g").agg(
        F.min(F.struct(d2.alias("d2"), F.col("x").alias("x1"), F.col("y").alias("y1"),
                       F.col("bx").alias("x2"), F.col("by").alias("y2"))).alias("b")
    )
    near = best.select(
        "_g", F.col("b.x1").alias("x1"), F.col("b.y1").alias("y1"), F.col("b.x2").alias("x2"),
        F.col("b.y2").alias("y2"), F.sqrt("b.d2").alias("distance"),
    )
    found = zero.unionByName(near)
    return groups.join(found, "_g").select(*by, *_PAIR_COLS)
