"""The grid join gives the same pairs with hot cells salted, and the boundary rules
hold on made-up rectangles."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from orthoplane.operators import joins
from orthoplane.operators.grid import hot_cells, plan_grid, point_cells
from orthoplane.operators.joins import containment_pairs, count_per_rect, point_rect_pairs
from orthoplane.session import read_table
from orthoplane.sources.tables import read_zones, usable_spots


def test_salted_join_matches_plain(spark, data_root):
    table_dir = os.path.join(data_root, "sf0.01")
    spots = usable_spots(read_table(spark, table_dir, "spots")).select("spot_id", "x", "y")
    zones = read_zones(spark, table_dir).select("zone_id", "xmin", "ymin", "xmax", "ymax")
    grid = plan_grid(zones.filter(F.col("xmin").isNotNull()))
    assert hot_cells(spark, point_cells(spots, grid), 50), "the threshold must make some cells hot"
    plain = point_rect_pairs(spots, zones, point_id="spot_id").select("spot_id", "zone_id")
    salted = point_rect_pairs(spots, zones, point_id="spot_id", hot_rows=50).select("spot_id", "zone_id")
    assert sorted(map(tuple, plain.collect())) == sorted(map(tuple, salted.collect()))


def test_boundaries_and_duplicates(spark):
    # Made-up points and rectangles covering the boundary rules.
    pts = spark.createDataFrame([(1, 1.0, 1.0), (2, 1.0, 1.0), (3, 0.0, 5.0), (4, 5.0, 5.0), (5, 10.0, 10.0)],
                                "pid long, x double, y double")
    rects = spark.createDataFrame(
        [(1, 0.0, 0.0, 10.0, 10.0), (2, 10.0, 10.0, 0.0, 0.0), (3, 20.0, 20.0, 30.0, 30.0), (4, 5.0, 0.0, 5.0, 10.0)],
        "rid long, x1 double, y1 double, x2 double, y2 double",
    ).select("rid", F.least("x1", "x2").alias("xmin"), F.least("y1", "y2").alias("ymin"),
             F.greatest("x1", "x2").alias("xmax"), F.greatest("y1", "y2").alias("ymax"))
    counts = {r.rid: r.n for r in count_per_rect(pts.select("x", "y"), rects, "rid", count_col="n").collect()}
    assert counts == {1: 3, 2: 3, 3: 0, 4: 0}
    closed = point_rect_pairs(pts, rects, boundary="include").select("pid", "rid").collect()
    assert {(r.pid, r.rid) for r in closed} >= {(3, 1), (5, 1), (4, 4)}
    nested = containment_pairs(rects, rects).select("i_rid", "o_rid").collect()
    assert nested == []


@pytest.mark.parametrize("group_rows", [1_000_000, 300])
@pytest.mark.parametrize("boundary", ["exclude", "include"])
def test_counts_equal_brute_force(spark, group_rows, boundary):
    # Made-up whole coordinates, so that many points share a place or lie on a boundary.
    rng = np.random.default_rng(3)
    x, y = rng.integers(-20, 20, (2, 3000)).astype(float)
    x[:1000], y[:1000] = 5.0, 5.0
    corners = np.sort(rng.integers(-25, 25, (400, 2, 2)), axis=1).astype(float)
    corners[:5] *= 100
    (xmin, ymin), (xmax, ymax) = corners[:, 0].T, corners[:, 1].T
    rects = spark.createDataFrame([(i, *map(float, c)) for i, c in enumerate(zip(xmin, ymin, xmax, ymax))],
                                  "rid long, xmin double, ymin double, xmax double, ymax double")
    # Every third point comes twice.
    ids = np.r_[np.arange(3000), np.arange(0, 3000, 3)]
    points = spark.createDataFrame([(int(i), float(x[i]), float(y[i])) for i in ids], "pid long, x double, y double")
    less = np.less if boundary == "exclude" else np.less_equal
    inside = less(xmin[:, None], x) & less(x, xmax[:, None]) & less(ymin[:, None], y) & less(y, ymax[:, None])
    for point_id, expected in (("pid", inside.sum(axis=1)), (None, inside[:, ids].sum(axis=1))):
        found = count_per_rect(points, rects, "rid", point_id=point_id, boundary=boundary, group_rows=group_rows).collect()
        assert {r.rid: r.point_count for r in found} == dict(enumerate(expected.tolist()))


def test_point_counts_are_dealt_over_tasks_by_number_of_points(spark, monkeypatch):
    monkeypatch.setattr(joins, "TASK_POINTS", 50)
    points = spark.range(2000).selectExpr("id AS spot", "double(id % 50) AS x", "double(id div 50) AS y")
    rects = spark.range(40).selectExpr("id", "double(id) - 0.5 AS xmin", "-1D AS ymin", "double(id) + 0.5 AS xmax", "99D AS ymax")
    counts = joins._counts(points, rects, "id", None, "spot", "x", "y", "exclude", 500_000)
    assert counts.rdd.getNumPartitions() >= 40
    got = joins.count_per_rect(points, rects, "id", point_id="spot")
    assert {r.point_count for r in got.collect()} == {40}
