"""The nearest points of each place, exact at any density.

Points lie in a tree of squares sized by density. A place first meets the points of its own
square, which bounds the distance of its k-th neighbour. Only where a circle of that size leaves
the square does the place also meet the other squares that the circle reaches. So points
travel once or twice, and nearly every place meets a few hundred points.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.frames import group_slices, whole_groups
from ..session import reliable_checkpoint
from .squares import SquareIndex, covering, square_tree

#: Points up to which a square is not divided further, while there are fewer than ``SQUARES`` times as many.
LEAF_POINTS = 500
#: Bounds the number of squares, which every task looks places up in.
SQUARES = 20_000
#: Distances computed at once.
_DISTANCES = 1 << 20


def _nearest(places: np.ndarray, points: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(place, point, squared)`` for the ``k`` nearest points of each place, ties to the first point."""
    step, found = max(1, _DISTANCES // len(points)), []
    for start in range(0, len(places), step):
        dx, dy = (places[start : start + step, axis, None] - points[:, axis] for axis in (0, 1))
        squared = dx * dx + dy * dy
        last = np.partition(squared, k - 1, axis=1)[:, k - 1 : k] if k < len(points) else np.inf
        place, point = np.nonzero(squared <= last)
        squared = squared[place, point]
        order = np.lexsort((point, squared, place))
        place, point, squared = place[order], point[order], squared[order]
        rank = np.arange(len(place)) - np.searchsorted(place, place)
        found.append((place[rank < k] + start, ids[point[rank < k]], squared[rank < k]))
    return tuple(map(np.concatenate, zip(*found)))


def _meet(places: DataFrame, points: DataFrame, k: int) -> DataFrame:
    """``(place_id, px, py, leaf, ids, squares)``: for each of ``places(place_id, px, py, leaf)`` its
    ``k`` nearest of the points in that leaf, by distance."""
    columns = ["leaf", "place", "id", "x", "y"]
    places = places.select("leaf", F.lit(1).alias("place"), F.col("place_id").alias("id"), F.col("px").alias("x"), F.col("py").alias("y"))
    both = points.select("leaf", F.lit(0).alias("place"), F.col("point_id").alias("id"), "x", "y").unionByName(places)

    def run(batches):
        for pdf in whole_groups(batches, ["leaf"], 20_000):
            kind, ids, at = pdf["place"].to_numpy(), pdf["id"].to_numpy(), pdf[["x", "y"]].to_numpy()
            rows, near, squares = [], [], []
            for group in group_slices(pdf, ["leaf"]):
                first = group.start + int(np.searchsorted(kind[group], 1))
                if group.start < first < group.stop:
                    place, found, squared = _nearest(at[first : group.stop], at[group.start : first], ids[group.start : first], k)
                    ends = np.flatnonzero(np.diff(place)) + 1
                    rows.append(np.arange(first, group.stop))
                    near += np.split(found, ends)
                    squares += np.split(squared, ends)
            if rows:
                out = pdf.iloc[np.concatenate(rows)][["id", "x", "y", "leaf"]].set_axis(["place_id", "px", "py", "leaf"], axis=1)
                yield out.assign(ids=near, squares=squares)

    met = both.select(*columns).repartition("leaf").sortWithinPartitions("leaf", "place", "id")
    return met.mapInPandas(run, "place_id long, px double, py double, leaf long, ids array<long>, squares array<double>")


def nearest_points(places: DataFrame, points: DataFrame, k: int) -> DataFrame:
    """``(place_id, rank, point_id, squared)``: the ``k`` nearest of ``points(point_id, x, y)``
    for each of ``places(place_id, px, py)``; fewer only when there are fewer points.

    Ids are unique whole numbers and coordinates finite. Ranks go by squared distance, then by
    point id; points at one position each take a rank.
    """
    squares = covering(points)
    tree = square_tree(points, squares, max(LEAF_POINTS, points.count() // SQUARES))
    index = SquareIndex(tree.toPandas(), squares)  # a few squares for each of SQUARES

    def leaf_of(x: str, y: str):
        def run(batches):
            for pdf in batches:
                yield pdf.assign(leaf=index.leaf_of(pdf[x].to_numpy("float64"), pdf[y].to_numpy("float64")))
        return run

    placed = points.select("point_id", "x", "y").mapInPandas(leaf_of("x", "y"), "point_id long, x double, y double, leaf long")
    # Many points can share a position in the smallest squares; k of them are enough.
    deepest = [int(i) for i in np.flatnonzero(~index.split & (index.level == squares.depth))]
    if deepest:
        small = F.col("leaf").isin(deepest)
        crowded = placed.filter(small).withColumn("at", F.row_number().over(Window.partitionBy("x", "y").orderBy("point_id")))
        placed = placed.filter(~small).unionByName(crowded.filter(F.col("at") <= k).drop("at"))
    homes = places.select("place_id", "px", "py").mapInPandas(leaf_of("px", "py"), "place_id long, px double, py double, leaf long")
    homes = reliable_checkpoint(homes)
    # A place whose own square is empty has no bound yet.
    empty = homes.filter("leaf < 0").withColumns({"ids": F.array().cast("array<long>"), "squares": F.array().cast("array<double>")})
    first = reliable_checkpoint(_meet(homes.filter("leaf >= 0"), placed, k).unionByName(empty))

    def others(batches):
        for pdf in batches:
            x, y, home = pdf["px"].to_numpy("float64"), pdf["py"].to_numpy("float64"), pdf["leaf"].to_numpy()
            place, leaf = index.leaves_near(x, y, pdf["reach"].fillna(np.inf).to_numpy("float64"), k)
            place, leaf = place[leaf != home[place]], leaf[leaf != home[place]]
            yield pdf[["place_id", "px", "py"]].iloc[place].assign(leaf=leaf)

    reach = F.when(F.size("squares") >= k, F.element_at("squares", -1))
    more = first.select("place_id", "px", "py", "leaf", reach.alias("reach")).mapInPandas(others, "place_id long, px double, py double, leaf long")
    more = _meet(reliable_checkpoint(more), placed, k)
    lists = first.select("place_id", "ids", "squares").unionByName(more.select("place_id", "ids", "squares"))
    found = F.transform(F.arrays_zip("squares", "ids"), lambda p: F.struct(p["squares"].alias("squared"), p["ids"].alias("point_id")))
    best = lists.groupBy("place_id").agg(F.slice(F.sort_array(F.flatten(F.collect_list(found))), 1, k).alias("best"))
    return best.select("place_id", F.posexplode("best").alias("at", "p")).select(
        "place_id", (F.col("at") + 1).alias("rank"), "p.point_id", "p.squared")
