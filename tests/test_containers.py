"""Rectangles around points and other rectangles, found without pairing everything."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from orthoplane.operators.joins import container_lists, first_containers, with_containers
from orthoplane.plans import spot_zone


@pytest.mark.parametrize("hot_rows", [200_000, 100])
def test_containers_equal_brute_force(spark, hot_rows):
    # Made-up whole coordinates, many of them on edges, and one rectangle around nearly all.
    rng = np.random.default_rng(5)
    corners = lambda n, wide: np.stack([low := rng.integers(-50, 50, (n, 2)), low + rng.integers(0, wide, (n, 2))], axis=1).reshape(n, 4).astype(float)
    inner, outer = corners(3000, 4), corners(200, 30)
    inner[:1000], outer[0] = [5, 5, 5, 5], [-49, -49, 10_000, 10_000]
    frame = lambda box, name: spark.createDataFrame([(i, *map(float, b)) for i, b in enumerate(box)], f"{name} long, xmin double, ymin double, xmax double, ymax double")
    around = (outer[:, :2] < inner[:, None, :2]).all(axis=2) & (outer[:, 2:] > inner[:, None, 2:]).all(axis=2)
    small, large = frame(inner, "i"), frame(outer, "o").withColumn("area", (F.col("xmax") - F.col("xmin")) * (F.col("ymax") - F.col("ymin")))
    lists = {r.i: r.containers for r in container_lists(small, "i", large, "o", hot_rows=hot_rows).collect()}
    assert lists == {i: np.flatnonzero(row).tolist() for i, row in enumerate(around)}
    area = (outer[:, 2] - outer[:, 0]) * (outer[:, 3] - outer[:, 1])
    first = {r.i: (r.container, r.containers) for r in first_containers(small, "i", large, "o", "area", hot_rows=hot_rows).collect()}
    assert first == {i: (min(found, key=lambda o: (area[o], o), default=None), len(found)) for i, found in lists.items()}


@pytest.mark.parametrize("query", [
    spot_zone.spot_zone_lists, spot_zone.spot_in_zone_join, spot_zone.spots_outside_zones, spot_zone.containment_lists, spot_zone.containment_join,
    spot_zone.box_home_zone, spot_zone.hourly_zone_counts, spot_zone.zone_layer_counts])
def test_no_pairs_are_joined(spark, data_root, capsys, query):
    query(spark, os.path.join(data_root, "sf0.01")).explain()
    assert "Join" not in capsys.readouterr().out


def test_containers_reach_their_inner_rectangles_without_pairs(spark):
    corners = ["double(id % 50) xmin", "double(id % 50) ymin", "double(100 - id % 7) xmax", "double(100 - id % 7) ymax"]
    outer = spark.range(60).selectExpr("id AS line_id", "concat('r', id % 3) AS id", *corners)
    inner = spark.range(300).selectExpr("id AS piece", "double(id % 99) xmin", "double(id % 99) ymin", "double(id % 99 + 1) xmax", "double(id % 99 + 1) ymax")
    frames = outer.collect()
    for hot_rows in (10, 20_000):
        found = with_containers(inner, outer, ["id", "line_id"], hot_rows=hot_rows)
        rows = found.collect()
        assert len(rows) == 300
        for r in rows:
            around = sorted((f.id, f.line_id) for f in frames if f.xmin < r.xmin and f.ymin < r.ymin and f.xmax > r.xmax and f.ymax > r.ymax)
            assert [tuple(c) for c in r.containers] == around
        # Only rectangles are shuffled: nothing is gathered after the lists meet the inner ones.
        plan = found._jdf.queryExecution().optimizedPlan().toString()
        assert plan.index("Join LeftOuter") < plan.index("Aggregate")
