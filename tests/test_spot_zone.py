"""Containment, range and count queries against their reference SQL run in DuckDB."""

from __future__ import annotations

import os

import pytest

from orthoplane.plans import spot_zone as q

from .oracle import assert_same, duck

CHECKED = [
    "zone_spot_counts", "zone_density", "top_zones_by_spots", "zone_layer_counts", "hourly_zone_counts",
    "spot_in_zone_join", "spot_zone_lists", "spots_outside_zones", "containment_join", "containment_lists",
    "box_home_zone", "nested_boxes", "box_spot_counts", "normalize_boxes", "range_query", "range_query_all_windows",
    "spot_range_query", "layer_extents", "repeated_positions", "clean_spots",
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CHECKED)
def test_matches_reference_sql(spark, data_root, sf, name):
    table_dir = os.path.join(data_root, sf)
    assert_same(getattr(q, name)(spark, table_dir), duck(table_dir), getattr(q, f"{name.upper()}_SQL"))


def test_box_rings_keep_corner_order(spark, data_root):
    table_dir = os.path.join(data_root, "odd")
    for r in q.box_rings(spark, table_dir).limit(200).collect():
        if r.ring is not None:
            (a, b, c, d, e) = [(p.x, p.y) for p in r.ring]
            assert a == e and a[0] == b[0] and b[1] == c[1] and c[0] == d[0] and d[1] == a[1]


def test_approx_counts_within_bound(spark, data_root):
    table_dir = os.path.join(data_root, "sf0.01")
    exact = {r.zone_id: r.spot_count for r in q.zone_spot_counts(spark, table_dir).collect()}
    est = {r.zone_id: r.spot_count for r in q.approx_zone_counts(spark, table_dir).collect()}
    assert est.keys() == exact.keys()
    misses = sum(1 for z in exact if abs(est[z] - exact[z]) > 0.05 * exact[z] + 20)
    assert misses <= 0.05 * len(exact)


def test_approx_positions_within_bound(spark, data_root):
    import pandas as pd
    import numpy as np

    table_dir = os.path.join(data_root, "sf0.01")
    s = pd.read_parquet(os.path.join(table_dir, "spots.parquet"))
    s = s[np.isfinite(s.x) & np.isfinite(s.y)]
    want = s.assign(x=s.x + 0.0, y=s.y + 0.0).groupby("layer", dropna=False)[["x", "y"]].apply(
        lambda g: len(set(zip(g.x, g.y))))
    got = {r.layer: r.positions for r in q.approx_distinct_positions(spark, table_dir).collect()}
    for layer, n in want.items():
        key = None if isinstance(layer, float) else layer
        assert abs(got[key] - n) <= 0.05 * n + 1
