"""Loaders for the typed tables: spots (points), boxes and zones (rectangles) and windows
(query rectangles).

Spots: rows sharing a ``spot_id`` are redelivered copies of one observation; only rows
with finite ``x`` and ``y`` are usable. Rectangles get normalized corners, null when a
corner value is null or not finite. Windows are taken as (xmin, ymin, xmax, ymax) =
(x1, y1, x2, y2) without reordering, so a reversed window is empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.geometry import normalize_rects, valid_point
from ..session import read_table


def read_spots(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "spots")


def usable_spots(spots: DataFrame) -> DataFrame:
    """Spot rows with finite coordinates, copies included."""
    return spots.filter(valid_point("x", "y"))


def distinct_spots(spots: DataFrame) -> DataFrame:
    """One row per spot_id with finite coordinates (copies are identical, any one is kept)."""
    return usable_spots(spots).dropDuplicates(["spot_id"])


def read_zones(spark: SparkSession, table_dir: str) -> DataFrame:
    """Zones with normalized corners."""
    return normalize_rects(read_table(spark, table_dir, "zones"))


def read_boxes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Boxes with normalized corners."""
    return normalize_rects(read_table(spark, table_dir, "boxes"))


def read_windows(spark: SparkSession, table_dir: str) -> DataFrame:
    """Query windows as stored: xmin = x1, ymin = y1, xmax = x2, ymax = y2."""
    w = read_table(spark, table_dir, "windows")
    return w.withColumns({"xmin": F.col("x1"), "ymin": F.col("y1"), "xmax": F.col("x2"), "ymax": F.col("y2")})


def first_window(spark: SparkSession, table_dir: str, window_id: int | None = 1) -> tuple[float, float, float, float] | None:
    """The (xmin, ymin, xmax, ymax) of one window: ``window_id``, or the smallest id when
    None. One row reaches the driver."""
    w = read_table(spark, table_dir, "windows")
    if window_id is not None:
        w = w.filter(F.col("window_id") == window_id)
    row = w.orderBy("window_id").select("x1", "y1", "x2", "y2").first()
    return None if row is None else (row["x1"], row["y1"], row["x2"], row["y2"])
