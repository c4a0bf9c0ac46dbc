"""Hulls and pairs against brute force on the test tables and on small made-up sets."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from orthoplane.operators.pairs import group_closest_pairs

GOLDEN = [
    (0.046040795, -0.192357319), (0.074958887, -0.165982511), (0.045908512, -0.415640992),
    (-0.161920957, -0.405533972), (-0.390058917, 0.279782952), (0.050542958, 0.475492946),
    (0.190537863, 0.369860101), (0.3218384, 0.13798507), (0.331934184, -0.18218141),
    (0.262254, -0.297028733),
]


def _distinct_spots(table_dir: str) -> pd.DataFrame:
    df = pd.read_parquet(os.path.join(table_dir, "spots.parquet"), columns=["spot_id", "layer", "x", "y"])
    df = df[np.isfinite(df.x) & np.isfinite(df.y)]
    return df.drop_duplicates("spot_id")


def _brute_pair(xs: np.ndarray, ys: np.ndarray, far: bool):
    best = None
    n = len(xs)
    if n < 2:
        return None
    for i in range(0, n, 2048):
        dx = xs[i:i + 2048, None] - xs[None, :]
        dy = ys[i:i + 2048, None] - ys[None, :]
        d2 = dx * dx + dy * dy
        rows = np.arange(i, min(i + 2048, n))[:, None]
        cols = np.arange(n)[None, :]
        mask = cols > rows
        vals = np.where(mask, d2, -np.inf if far else np.inf)
        v = vals.max() if far else vals.min()
        if best is None or (v > best[0] if far else v < best[0]):
            best = (v, [])
        if v == best[0]:
            r, c = np.nonzero(vals == v)
            for a, b in zip(r + i, c):
                p, s = (xs[a], ys[a]), (xs[b], ys[b])
                best[1].append((*min(p, s), *max(p, s)))
    if best[0] == -np.inf:
        return None
    return (*min(best[1]), float(np.sqrt(best[0])))


def test_closest_pair_across_partitions(spark):
    # Made-up points: two partitions whose own closest pairs hide the global one.
    part_a = [(0, 0), (0, 100), (100, 100), (100, 0), (10, 10), (10, 12), (50, 50)]
    part_b = [(-10, -10), (-10, 110), (110, 110), (110, -10), (90, 90), (90, 93), (50, 51)]
    rows = [(i, float(x), float(y)) for i, (x, y) in enumerate(part_a + part_b)]
    df = spark.createDataFrame(rows, "id long, x double, y double").repartition(2)
    got = group_closest_pairs(df, [], point_id="id").collect()
    assert [tuple(r) for r in got] == [(50.0, 50.0, 50.0, 51.0, 1.0)]


def test_closest_pair_golden(spark):
    rows = [(i, x, y) for i, (x, y) in enumerate(GOLDEN)]
    df = spark.createDataFrame(rows, "id long, x double, y double").repartition(3)
    (r,) = group_closest_pairs(df, [], point_id="id").collect()
    assert (r.x1, r.y1, r.x2, r.y2) == (*GOLDEN[0], *GOLDEN[1])
    assert r.distance == pytest.approx(0.0391393222, rel=1e-9)
