"""Squares sized by density: a quadtree of points held as a table.

A square that holds more than a given number of points is replaced by its four quarters,
down to a smallest side. Sides are powers of two and corners their multiples, so every
level's square of a point is exact. Nodes are rows ``(level, cx, cy, n, split)``, where
``cx, cy`` count squares of the level from the origin; a level with larger numbers has
smaller squares.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import reliable_checkpoint

NODE = ["level", "cx", "cy"]
#: Levels of squares that are counted together: the first ones, and those below squares that are too full.
_LEVELS = (7, 3)


@dataclass(frozen=True)
class Squares:
    """Levels of squares: level 0 is four squares of side ``half`` around the origin, unless
    it is taken as one (``-half <= x, y < half``); each level halves the side."""

    half: float
    depth: int

    def side(self, level: Column) -> Column:
        """The side of a level's squares; level 0 is the whole plane of side ``2 * half``."""
        return F.lit(2.0 * self.half) / F.pow(F.lit(2.0), level.cast("double"))

    def index(self, value: Column, level: Column) -> Column:
        """Which square along an axis holds ``value``, counted from the lower end of the plane."""
        # Both terms are exact: sides are powers of two that divide ``half``.
        at = F.floor(value / self.side(level)) + F.floor(F.lit(self.half) / self.side(level))
        return F.when(level == 0, F.lit(0)).otherwise(at).cast("long")

    def low(self, index: Column, level: Column) -> Column:
        """The lower end of a square along an axis."""
        return index.cast("double") * self.side(level) - F.lit(self.half)

    def holds(self, x: str = "x", y: str = "y") -> Column:
        inside = lambda c: (F.col(c) >= -self.half) & (F.col(c) < self.half)
        return inside(x) & inside(y)


def covering(points: DataFrame, depth: int = 24) -> Squares:
    """Squares around the origin that hold all of ``points(x, y)``; one small aggregation."""
    far = points.agg(F.max(F.greatest(F.abs("x"), F.abs("y")))).first()[0] or 1.0
    half = 1.0
    while half <= far:
        half *= 2
    return Squares(half, depth)


def square_tree(points: DataFrame, squares: Squares, capacity: int) -> DataFrame:
    """The nodes of the tree over ``points(x, y)``: squares whose parent is split, or level 0.

    A node is ``split`` when it holds more than ``capacity`` points and is not on the last
    level. Points outside the plane of ``squares`` are left out. A few levels are counted at a
    time, the next ones only for points in squares that are still too full.
    """
    at = lambda c, level: squares.index(F.col(c), F.lit(level))
    left, top, found = points.filter(squares.holds()).select("x", "y"), 0, []
    while True:
        low = min(top + _LEVELS[top > 0], squares.depth)
        cells = left.groupBy(at("x", low).alias("fx"), at("y", low).alias("fy")).agg(F.count("*").alias("n"))
        up = F.pow(F.lit(2.0), F.lit(low) - F.col("level"))
        cells = cells.withColumn("level", F.explode(F.sequence(F.lit(top), F.lit(low))))
        counts = cells.groupBy("level", F.floor(F.col("fx") / up).alias("cx"), F.floor(F.col("fy") / up).alias("cy")).agg(F.sum("n").alias("n"))
        # Counts only shrink on the way down, so a square exists when its parent is too full.
        counts = reliable_checkpoint(counts.withColumn("split", (F.col("n") > capacity) & (F.col("level") < squares.depth)))
        parents = counts.filter("split").select((F.col("level") + 1).alias("level"), F.col("cx").alias("px"), F.col("cy").alias("py"))
        half = lambda c: F.floor(F.col(c) / 2)
        below = counts.filter(F.col("level") > top).withColumns({"px": half("cx"), "py": half("cy")}).join(parents, ["level", "px", "py"], "left_semi")
        nodes = below.select(*NODE, "n", "split")
        if not top:
            nodes = nodes.unionByName(counts.filter("level = 0").select(*NODE, "n", "split"))
        found.append(reliable_checkpoint(nodes))
        full = found[-1].filter(F.col("split") & (F.col("level") == low)).select(F.col("cx").alias("fx"), F.col("cy").alias("fy"))
        if low == squares.depth or full.isEmpty():
            return reduce(DataFrame.unionByName, found)
        # At most one square for every ``capacity`` points.
        left = left.withColumns({"fx": at("x", low), "fy": at("y", low)}).join(F.broadcast(full), ["fx", "fy"], "left_semi").select("x", "y")
        top = low


class SquareIndex:
    """The nodes of a tree of few squares as arrays, to look up many places at once."""

    def __init__(self, nodes: pd.DataFrame, squares: Squares):
        level, cx, cy = (nodes[c].to_numpy("int64") for c in NODE)
        key = self._key(level, cx, cy)
        order = np.argsort(key)
        self.key, self.level, self.cx, self.cy = key[order], level[order], cx[order], cy[order]
        self.n, self.split, self.half = nodes["n"].to_numpy("int64")[order], nodes["split"].to_numpy("bool")[order], squares.half
        self.side = 2.0 * squares.half / 2.0**self.level
        self.x, self.y = self.cx * self.side - squares.half, self.cy * self.side - squares.half

    @staticmethod
    def _key(level, cx, cy):
        return (level << 56) | (cx << 28) | cy

    def _find(self, level, cx, cy) -> np.ndarray:
        """The number of each node, -1 where there is none."""
        key = self._key(level, cx, cy)
        at = np.minimum(np.searchsorted(self.key, key), len(self.key) - 1)
        return np.where(self.key[at] == key, at, -1) if len(self.key) else np.full(len(key), -1)

    def leaf_of(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """The number of the leaf that holds each place, -1 in empty squares and outside the plane."""
        inside = (x >= -self.half) & (x < self.half) & (y >= -self.half) & (y < self.half)
        leaf = np.where(inside & (len(self.key) > 0), 0, -1)
        todo = np.flatnonzero(leaf == 0)
        while len(todo := todo[self.split[leaf[todo]]]):
            at = leaf[todo]
            middle = self.side[at] / 2
            right, upper = x[todo] >= self.x[at] + middle, y[todo] >= self.y[at] + middle
            leaf[todo] = self._find(self.level[at] + 1, 2 * self.cx[at] + right, 2 * self.cy[at] + upper)
            todo = todo[leaf[todo] >= 0]
        return leaf

    def leaves_near(self, x: np.ndarray, y: np.ndarray, reach: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """``(place, leaf)``: the leaves that can hold one of the ``k`` nearest points of each place,
        none of which is farther than the squared distance ``reach``."""
        reach, place = reach.copy(), np.arange(len(x) if len(self.key) else 0)
        node, places, leaves = np.zeros(len(place), "int64"), [place[:0]], [place[:0]]
        while len(place):
            low_x, low_y, side = self.x[node], self.y[node], self.side[node]
            px, py = x[place], y[place]
            far = np.maximum(abs(px - low_x), abs(low_x + side - px)) ** 2 + np.maximum(abs(py - low_y), abs(low_y + side - py)) ** 2
            full = self.n[node] >= k
            np.minimum.at(reach, place[full], far[full])
            near = np.maximum(np.maximum(low_x - px, px - low_x - side), 0) ** 2 + np.maximum(np.maximum(low_y - py, py - low_y - side), 0) ** 2
            # A little more than the reach counts, so that rounding never hides a square.
            close = near <= reach[place] * (1 + 1e-9)
            place, node = place[close], node[close]
            split = self.split[node]
            places.append(place[~split])
            leaves.append(node[~split])
            place, node = np.repeat(place[split], 4), np.repeat(node[split], 4)
            quarter = np.arange(len(node)) % 4
            node = self._find(self.level[node] + 1, 2 * self.cx[node] + quarter // 2, 2 * self.cy[node] + quarter % 2)
            place, node = place[node >= 0], node[node >= 0]
        return np.concatenate(places), np.concatenate(leaves)


def with_leaf(points: DataFrame, tree: DataFrame, squares: Squares) -> DataFrame:
    """``points`` with the ``level, cx, cy`` of the leaf that holds each; null outside the plane.

    A point asks on the levels that have leaves, usually few, and is in one of them.
    """
    leaves = tree.filter("NOT split").select(*NODE)
    levels = sorted(r["level"] for r in leaves.select("level").distinct().collect())  # one number per level
    level = F.explode(F.array(*map(F.lit, levels)) if levels else F.array().cast("array<int>"))
    keyed = points.filter(squares.holds()).withColumn("level", level)
    keyed = keyed.withColumns({"cx": squares.index(F.col("x"), F.col("level")), "cy": squares.index(F.col("y"), F.col("level"))})
    # The leaves are few next to their points, so the points stay where they are.
    placed = keyed.join(F.broadcast(leaves), NODE).select(*points.columns, *NODE)
    none = {c: F.lit(None).cast(placed.schema[c].dataType) for c in NODE}
    return placed.unionByName(points.filter(~squares.holds()).withColumns(none))
