"""Nearest spots, clusters, hot cells and the spot store against plain NumPy versions."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from orthoplane.operators.nearest import nearest_points
from orthoplane.operators.squares import SquareIndex, covering, square_tree


def uneven_points(seed: int, n: int = 600) -> np.ndarray:
    """Made-up points: an empty stretch, two dense towns and one position held many times."""
    rng = np.random.default_rng(seed)
    towns = [rng.normal((900, 40), 0.5, (n // 3, 2)), rng.normal((-300, -700), 3, (n // 3, 2))]
    return np.concatenate([*towns, rng.uniform(-1000, 1000, (n // 4, 2)), np.full((n - 2 * (n // 3) - n // 4, 2), 12.5)])


def as_points(spark, xy):
    return spark.createDataFrame(pd.DataFrame({"point_id": np.arange(len(xy)) * 3, "x": xy[:, 0], "y": xy[:, 1]}))


@pytest.mark.parametrize("n", [3, 600])
def test_nearest_points_at_any_density(spark, n):
    xy = uneven_points(1, n)
    places = np.concatenate([uneven_points(2, 60), [[1e5, -2e5], [12.5, 12.5], [880, 40]]])
    frame = spark.createDataFrame(pd.DataFrame({"place_id": range(len(places)), "px": places[:, 0], "py": places[:, 1]}))
    found = {(r.place_id, r.rank): (r.point_id, r.squared) for r in nearest_points(frame, as_points(spark, xy), 5).collect()}
    expected = {}
    for i, p in enumerate(places):
        d = xy - p
        squared = d[:, 0] * d[:, 0] + d[:, 1] * d[:, 1]
        for rank, j in enumerate(np.argsort(squared, kind="stable")[:5], 1):
            expected[i, rank] = (3 * j, squared[j])
    assert found == expected


def usable(data_root, sf):
    spots = pd.read_parquet(os.path.join(data_root, sf, "spots.parquet"))
    return spots[np.isfinite(spots["x"]) & np.isfinite(spots["y"])].drop_duplicates("spot_id")


def test_places_meet_only_squares_within_reach(spark):
    rng = np.random.default_rng(8)
    xy = np.vstack([rng.normal(500, 3, (4000, 2)), rng.uniform(0, 1000, (400, 2))])  # a made-up town on a wide plain
    points = as_points(spark, xy)
    squares = covering(points)
    index = SquareIndex(square_tree(points, squares, 50).toPandas(), squares)
    leaf = index.leaf_of(xy[:, 0], xy[:, 1])
    assert (np.bincount(leaf, minlength=len(index.n))[~index.split] == index.n[~index.split]).all()
    at = rng.uniform(0, 1000, (200, 2))
    squared = ((at[:, None] - xy) ** 2).sum(axis=2)
    place, near = index.leaves_near(at[:, 0], at[:, 1], np.sort(squared, axis=1)[:, 4], 5)
    nearest = {(i, leaf[j]) for i, row in enumerate(squared) for j in np.argsort(row)[:5]}
    assert nearest <= set(zip(place, near)) and len(place) < 4 * len(at)
