"""Uniform grids that turn spatial predicates into equi-joins.

A bare inequality join plans as a broadcast nested loop (every row against every row).
Giving both sides a grid-cell key lets Catalyst pick a hash or sort-merge join on the
cell, with the exact predicate as a residual filter.

Rectangles go to the cells they cover on one of several levels: level ``L`` has cells of
side ``base * LEVEL_FACTOR ** L`` and a rectangle takes the lowest level on which its
longer side spans at most ``MAX_CELLS_PER_AXIS`` cells. Points go to one cell on every level in use, so
a rectangle and a point it contains always share exactly one cell key and each match is
produced once, with no deduplication.

Hot cells - one dense spot can hold a third of all points - are found from a
deterministic sample of the point side and split into ``salt`` buckets; the matching
rectangles are replicated once per bucket, so no task receives more than about
``hot_rows`` points of one cell.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LEVEL_FACTOR = 8
MAX_CELLS_PER_AXIS = 7
DEFAULT_HOT_ROWS = 2_000_000
SAMPLE_FRACTION = 0.01


@dataclass(frozen=True)
class Grid:
    """A stack of grid levels: cell side of level ``L`` is ``base * LEVEL_FACTOR ** L``."""

    base: float
    levels: tuple[int, ...]

    def side(self, level: int) -> float:
        return self.base * LEVEL_FACTOR**level


def plan_grid(rects: DataFrame, quantile: float = 0.75) -> Grid:
    """Pick a grid for the normalized rectangles ``rects`` (xmin, ymin, xmax, ymax).

    One small aggregation returns the ``quantile`` of rectangle sides and the largest
    side; the base cell is that quantile, so most rectangles cover at most 2 x 2 cells.
    """
    side = F.greatest(F.col("xmax") - F.col("xmin"), F.col("ymax") - F.col("ymin"))
    row = (
        rects.filter(F.col("xmin").isNotNull())
        .agg(
            F.percentile_approx(F.when(side > 0, side), quantile, 1000).alias("q"),
            F.max(side).alias("mx"),
        )
        .first()
    )
    q = row["q"] if row and row["q"] else None
    mx = row["mx"] if row and row["mx"] else 0.0
    base = float(q) if q else (float(mx) if mx else 1.0)
    top = 0
    if mx and mx > MAX_CELLS_PER_AXIS * base:
        top = math.ceil(math.log(mx / (MAX_CELLS_PER_AXIS * base), LEVEL_FACTOR))
    return Grid(base=base, levels=tuple(range(top + 1)))


def widened(grid: Grid, side: float) -> Grid:
    """``grid`` with base cells of at least ``side`` and no more levels than its rectangles need."""
    if side <= grid.base:
        return grid
    levels = len(grid.levels)
    while levels > 1 and side * LEVEL_FACTOR ** (levels - 2) >= grid.side(grid.levels[-1]):
        levels -= 1
    return Grid(side, tuple(range(levels)))


def rect_level(grid: Grid) -> Column:
    """The level of each normalized rectangle."""
    side = F.greatest(F.col("xmax") - F.col("xmin"), F.col("ymax") - F.col("ymin"))
    if len(grid.levels) == 1:
        return F.lit(0)
    need = F.log(float(LEVEL_FACTOR), side / F.lit(MAX_CELLS_PER_AXIS * grid.base))
    lvl = F.when(side > F.lit(MAX_CELLS_PER_AXIS * grid.base), F.ceil(need)).otherwise(F.lit(0))
    return F.least(lvl.cast("int"), F.lit(grid.levels[-1]))


def side_of(grid: Grid, level: Column) -> Column:
    return F.lit(grid.base) * F.pow(F.lit(float(LEVEL_FACTOR)), level.cast("double"))


def explode_rect_cells(rects: DataFrame, grid: Grid) -> DataFrame:
    """One row per (rectangle, covered cell) with key columns ``_lvl, _cx, _cy``."""
    with_lvl = rects.withColumn("_lvl", rect_level(grid))
    side = side_of(grid, F.col("_lvl"))
    return (
        with_lvl.withColumn("_cx", F.explode(F.sequence(F.floor(F.col("xmin") / side), F.floor(F.col("xmax") / side))))
        .withColumn("_cy", F.explode(F.sequence(F.floor(F.col("ymin") / side), F.floor(F.col("ymax") / side))))
    )


def point_cells(points: DataFrame, grid: Grid, x: str = "x", y: str = "y") -> DataFrame:
    """One row per (point, level in use) with key columns ``_lvl, _cx, _cy``."""
    if len(grid.levels) == 1:
        s = F.lit(grid.base)
        return points.withColumns(
            {"_lvl": F.lit(0), "_cx": F.floor(F.col(x) / s), "_cy": F.floor(F.col(y) / s)}
        )
    keys = F.array(
        *[
            F.struct(
                F.lit(lv).alias("_lvl"),
                F.floor(F.col(x) / F.lit(grid.side(lv))).alias("_cx"),
                F.floor(F.col(y) / F.lit(grid.side(lv))).alias("_cy"),
            )
            for lv in grid.levels
        ]
    )
    return points.withColumn("_k", F.explode(keys)).select("*", "_k.*").drop("_k")


def hot_cells(spark: SparkSession, keyed_points: DataFrame, hot_rows: int) -> list[tuple[int, int, int, int]]:
    """Cells estimated to hold more than ``hot_rows`` points, with a bucket count each.

    The estimate comes from a fixed-seed sample, so reruns see the same buckets. Only
    cells above the threshold reach the driver: at most ``rows / hot_rows`` of them.
    """
    est = F.col("n") / F.lit(SAMPLE_FRACTION)
    rows = (
        keyed_points.select("_lvl", "_cx", "_cy")
        .sample(fraction=SAMPLE_FRACTION, seed=7)
        .groupBy("_lvl", "_cx", "_cy")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(est > F.lit(hot_rows))
        .select("_lvl", "_cx", "_cy", F.ceil(est / F.lit(hot_rows)).cast("int").alias("_nsalt"))
        .collect()
    )
    return [(r["_lvl"], r["_cx"], r["_cy"], r["_nsalt"]) for r in rows]


def salt_sides(
    spark: SparkSession, points: DataFrame, rects: DataFrame, hot: list[tuple[int, int, int, int]], salt_by: Column
) -> tuple[DataFrame, DataFrame]:
    """Add ``_salt`` to both keyed sides: points in a hot cell spread over its buckets by
    ``salt_by``; rectangles in a hot cell are copied once per bucket."""
    if not hot:
        return points.withColumn("_salt", F.lit(0)), rects.withColumn("_salt", F.lit(0))
    hot_df = F.broadcast(
        spark.createDataFrame(hot, "_lvl int, _cx long, _cy long, _nsalt int")
    )  # bounded: at most rows / hot_rows cells
    keys = ["_lvl", "_cx", "_cy"]
    p = points.join(hot_df, keys, "left").withColumn(
        "_salt", F.when(F.col("_nsalt").isNull(), F.lit(0)).otherwise(F.pmod(salt_by, F.col("_nsalt")).cast("int"))
    )
    r = rects.join(hot_df, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_nsalt"), F.lit(1)) - 1))
    )
    return p.drop("_nsalt"), r.drop("_nsalt")


def crowded_cells(points: DataFrame, rects: DataFrame, rows: int) -> list[tuple[int, int, int, int, int]]:
    """``(_lvl, _cx, _cy, _salt, _other)`` for cells estimated to hold more than ``rows`` points
    or rectangles: into how many parts to split the points and the rectangles.

    One fixed-seed sample of both keyed sides finds them; at most a cell per ``rows`` rows
    reaches the driver.
    """
    keys = ["_lvl", "_cx", "_cy"]
    both = points.select(*keys, F.lit(1).alias("p")).unionByName(rects.select(*keys, F.lit(0).alias("p")))
    parts = lambda n: F.ceil(F.greatest(n / (SAMPLE_FRACTION * rows), F.lit(1.0))).cast("int")
    found = both.sample(fraction=SAMPLE_FRACTION, seed=7).groupBy(*keys).agg(
        parts(F.sum("p")).alias("_salt"), parts(F.sum(1 - F.col("p"))).alias("_other"))
    return [tuple(r) for r in found.filter("_salt > 1 OR _other > 1").collect()]


def split_cells(side: DataFrame, crowded: list[tuple[int, int, int, int, int]], by: Column, own: str, other: str) -> DataFrame:
    """One keyed side of a join with its part ``own`` of a crowded cell, chosen ``by`` a hash,
    and a copy for each part ``other`` of the other side."""
    if not crowded:
        return side
    parts = side.sparkSession.createDataFrame(crowded, "_lvl int, _cx long, _cy long, _salt int, _other int")
    met = side.join(F.broadcast(parts), ["_lvl", "_cx", "_cy"], "left")
    met = met.withColumn(own, F.pmod(by, F.coalesce(own, F.lit(1))).cast("int"))
    return met.withColumn(other, F.explode(F.sequence(F.lit(0), F.coalesce(other, F.lit(1)) - 1)))
