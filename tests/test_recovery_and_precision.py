"""Stores after a failed read, text outputs in order, and areas that need all digits."""

from __future__ import annotations

import pytest
from orthoplane.plans.incremental import latest_zone_counts, merge_zone_counts


def test_damaged_commit_stops_the_load(spark, tmp_path):
    store = str(tmp_path / "store")
    spots = spark.createDataFrame([(1, 1.0, 1.0), (2, 2.0, 2.0), (2, 2.0, 2.0)], "spot_id long, x double, y double")
    zones = spark.createDataFrame([(7, 0.0, 0.0, 5.0, 5.0)], "zone_id long, xmin double, ymin double, xmax double, ymax double")
    assert merge_zone_counts(spark, spots, zones, store).first().spot_count == 2
    assert merge_zone_counts(spark, spots, zones, store).first().spot_count == 2  # a repeated load adds nothing
    marker = next((tmp_path / "store" / "commits" / "load=2").glob("part-*.parquet"))
    whole = marker.read_bytes()
    marker.write_bytes(b"deliberately damaged for this test")
    marker.with_name(f".{marker.name}.crc").unlink(missing_ok=True)
    with pytest.raises(Exception):
        merge_zone_counts(spark, spots, zones, store)
    marker.write_bytes(whole)
    assert latest_zone_counts(spark, store).first().spot_count == 2
