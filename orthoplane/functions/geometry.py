"""Column expressions for points and axis-aligned rectangles.

All of these are built-in Spark expressions, so they stay inside whole-stage code
generation and reach the Parquet scan as pushed filters where Catalyst allows it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_INF = float("inf")


def is_finite(c: Column | str) -> Column:
    """True when the value is non-null, not NaN and not infinite; never null itself."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(_INF)), F.lit(False))


def valid_point(x: str = "x", y: str = "y") -> Column:
    """Both coordinates finite."""
    return is_finite(x) & is_finite(y)


def valid_rect(x1: str = "x1", y1: str = "y1", x2: str = "x2", y2: str = "y2") -> Column:
    """All four corner values finite."""
    return is_finite(x1) & is_finite(y1) & is_finite(x2) & is_finite(y2)


def normalized_corners(x1: str = "x1", y1: str = "y1", x2: str = "x2", y2: str = "y2") -> dict[str, Column]:
    """``xmin, ymin, xmax, ymax`` columns, null unless all four corner values are finite."""
    ok = valid_rect(x1, y1, x2, y2)
    return {
        "xmin": F.when(ok, F.least(x1, x2)),
        "ymin": F.when(ok, F.least(y1, y2)),
        "xmax": F.when(ok, F.greatest(x1, x2)),
        "ymax": F.when(ok, F.greatest(y1, y2)),
    }


def normalize_rects(df: DataFrame, x1: str = "x1", y1: str = "y1", x2: str = "x2", y2: str = "y2") -> DataFrame:
    """Add ``xmin, ymin, xmax, ymax`` (null for an invalid rectangle) to every row."""
    return df.withColumns(normalized_corners(x1, y1, x2, y2))


def rect_area(xmin: str = "xmin", ymin: str = "ymin", xmax: str = "xmax", ymax: str = "ymax") -> Column:
    return (F.col(xmax) - F.col(xmin)) * (F.col(ymax) - F.col(ymin))


def valid_rects(df: DataFrame, positive_area: bool = False) -> DataFrame:
    """Normalized rectangles with finite corners, optionally only those of positive area.

    The filters are written on the raw corner columns so that Parquet can skip row groups
    holding only nulls.
    """
    out = normalize_rects(df.filter(valid_rect()))
    if positive_area:
        out = out.filter((F.col("xmax") > F.col("xmin")) & (F.col("ymax") > F.col("ymin")))
    return out


def ring_of_corners(x1: str = "x1", y1: str = "y1", x2: str = "x2", y2: str = "y2") -> Column:
    """The closed ring (x1,y1) (x1,y2) (x2,y2) (x2,y1) (x1,y1) in stored corner order."""

    def pt(a: str, b: str) -> Column:
        return F.struct(F.col(a).alias("x"), F.col(b).alias("y"))

    ring = F.array(pt(x1, y1), pt(x1, y2), pt(x2, y2), pt(x2, y1), pt(x1, y1))
    return F.when(valid_rect(x1, y1, x2, y2), ring)


def squared_distance(ax: Column, ay: Column, bx: Column, by: Column) -> Column:
    dx = ax - bx
    dy = ay - by
    return dx * dx + dy * dy


def hour_of(ts: str | Column) -> Column:
    """Timestamp truncated to the UTC hour, independent of the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    secs = F.unix_seconds(ts)
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(3600)))
