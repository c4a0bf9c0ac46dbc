"""Spatial joins expressed as grid-keyed equi-joins.

* ``point_rect_pairs`` - points inside rectangles, boundary excluded or included.
* ``containment_pairs`` - rectangles strictly inside other rectangles.
* ``container_lists``, ``first_containers``, ``with_containers`` - for every point or rectangle, those around it.
* ``count_per_rect`` - points inside each rectangle, zero counts kept.
* ``group_counts_per_rect`` - the same for each group of points, without zeros.

Rectangles must carry normalized ``xmin, ymin, xmax, ymax`` (see
``functions.geometry.normalize_rects``); rows where they are null are invalid and match
nothing. Join order and build side are left to Catalyst and adaptive execution, which
broadcasts the rectangle side at run time only when its measured size is small.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.frames import group_slices, whole_groups
from ..functions.geometry import valid_point
from .grid import (
    DEFAULT_HOT_ROWS,
    Grid,
    crowded_cells,
    explode_rect_cells,
    hot_cells,
    plan_grid,
    point_cells,
    rect_level,
    salt_sides,
    side_of,
    split_cells,
    widened,
)

_KEYS = ["_lvl", "_cx", "_cy", "_salt"]
#: Inner rectangles of one cell that a task takes at a time when it looks for those around them.
CONTAINER_ROWS = 200_000
#: Points that a task counts on average.
TASK_POINTS = 250_000
#: Comparisons of an inner and an outer rectangle made at once.
_HITS = 1 << 22


def _usable_rects(rects: DataFrame, boundary: str) -> DataFrame:
    ok = F.col("xmin").isNotNull() & F.col("ymin").isNotNull() & F.col("xmax").isNotNull() & F.col("ymax").isNotNull()
    if boundary == "exclude":
        # An open rectangle of zero width or height contains no point.
        return rects.filter(ok & (F.col("xmax") > F.col("xmin")) & (F.col("ymax") > F.col("ymin")))
    if boundary == "include":
        return rects.filter(ok & (F.col("xmax") >= F.col("xmin")) & (F.col("ymax") >= F.col("ymin")))
    raise ValueError("boundary must be 'exclude' or 'include'")


def point_rect_pairs(
    points: DataFrame,
    rects: DataFrame,
    *,
    boundary: str = "exclude",
    x: str = "x",
    y: str = "y",
    point_id: str | None = None,
    grid: Grid | None = None,
    hot_rows: int | None = DEFAULT_HOT_ROWS,
) -> DataFrame:
    """Every (point, rectangle) pair with the point inside the rectangle.

    ``boundary='exclude'``: ``xmin < x < xmax`` and ``ymin < y < ymax``;
    ``'include'``: the closed rectangle. Points need finite ``x, y``. When ``point_id`` is
    given, rows repeating a point id are copies and each id matches a rectangle once;
    the copies are dropped inside the join's own partitioning, costing no extra shuffle.
    Output columns are the point columns followed by the rectangle columns; the two
    sides must not share column names. ``hot_rows=None`` skips the hot-cell sample (for
    streaming inputs, where no action may run on the point side).
    """
    spark = points.sparkSession
    rects = _usable_rects(rects, boundary)
    grid = grid or plan_grid(rects)
    pts = point_cells(points.filter(valid_point(x, y)), grid, x, y)
    cells = explode_rect_cells(rects, grid)
    hot = hot_cells(spark, pts, hot_rows) if hot_rows else []
    salt_by = F.xxhash64(F.col(point_id)) if point_id else F.xxhash64(F.col(x), F.col(y))
    pts, cells = salt_sides(spark, pts, cells, hot, salt_by)
    # Salt is only a key when some cell is hot; a constant key column would hide the
    # repartitioning below from the join and the deduplication.
    keys = _KEYS if hot else _KEYS[:3]
    if point_id:
        # Copies of a point share its cell (and salt), so dropping them inside the join's
        # hash partitioning needs no shuffle of its own.
        pts = pts.repartition(*keys).dropDuplicates(keys + [point_id])
    if boundary == "exclude":
        inside = (F.col("xmin") < F.col(x)) & (F.col(x) < F.col("xmax")) & (F.col("ymin") < F.col(y)) & (F.col(y) < F.col("ymax"))
    else:
        inside = (F.col("xmin") <= F.col(x)) & (F.col(x) <= F.col("xmax")) & (F.col("ymin") <= F.col(y)) & (F.col(y) <= F.col("ymax"))
    joined = pts.alias("p").join(cells.alias("r"), keys).filter(inside)
    point_cols = [c for c in points.columns]
    rect_cols = [c for c in rects.columns]
    return joined.select(*[F.col(f"p.{c}") for c in point_cols], *[F.col(f"r.{c}") for c in rect_cols])


def containment_pairs(
    inner: DataFrame,
    outer: DataFrame,
    *,
    grid: Grid | None = None,
    hot_rows: int = DEFAULT_HOT_ROWS,
) -> DataFrame:
    """Every (inner, outer) pair where the outer rectangle strictly contains the inner one:
    ``o.xmin < i.xmin``, ``o.ymin < i.ymin``, ``i.xmax < o.xmax``, ``i.ymax < o.ymax``.

    Both sides carry normalized corners. Inner columns come out prefixed ``i_`` and outer
    columns ``o_``. The inner rectangle's min corner lies strictly inside every container,
    so it is the probe point of a boundary-excluding point join.
    """
    ok = F.col("xmin").isNotNull() & F.col("ymin").isNotNull() & F.col("xmax").isNotNull() & F.col("ymax").isNotNull()
    i = inner.filter(ok)
    i = i.select(*[F.col(c).alias(f"i_{c}") for c in i.columns])
    o = outer.select(*[F.col(c).alias(f"o_{c}") for c in outer.columns]).withColumns(
        {"xmin": F.col("o_xmin"), "ymin": F.col("o_ymin"), "xmax": F.col("o_xmax"), "ymax": F.col("o_ymax")}
    )
    pairs = point_rect_pairs(i, o, boundary="exclude", x="i_xmin", y="i_ymin", grid=grid, hot_rows=hot_rows)
    return pairs.filter((F.col("i_xmax") < F.col("o_xmax")) & (F.col("i_ymax") < F.col("o_ymax"))).drop(
        "xmin", "ymin", "xmax", "ymax"
    )


_CELL = ["_cx", "_cy", "_salt"]
_CORNERS = ["xmin", "ymin", "xmax", "ymax"]


def _container_grid(outer: DataFrame) -> Grid:
    """Cells of which the rectangles ``outer`` touch about 16 on average."""
    wide, high = F.col("xmax") - F.col("xmin"), F.col("ymax") - F.col("ymin")
    around, area = outer.agg(F.avg(wide + high), F.avg(wide * high)).first()
    return Grid((around + (around * around + 60 * area) ** 0.5) / 30 if around else 1.0, (0,))


def with_containers(inner: DataFrame, outer: DataFrame, fields: list[str], *, hot_rows: int = 20_000) -> DataFrame:
    """Every row of ``inner`` with ``containers``: the ``fields`` of the outer rectangles strictly
    around it, as sorted structs; empty when there are none.

    The outer rectangles of a cell travel as one sorted list, from which each inner rectangle
    takes those around it. So no pairs are shuffled, and lists are not gathered again.
    """
    spark = inner.sparkSession
    outer = _usable_rects(outer, "exclude").select(*fields, *_CORNERS)
    grid = _container_grid(outer)
    placed, cells = point_cells(inner, grid, "xmin", "ymin"), explode_rect_cells(outer, grid)
    hot = hot_cells(spark, placed.filter(F.col("_cx").isNotNull()), hot_rows)
    placed, cells = salt_sides(spark, placed, cells, hot, F.xxhash64(*inner.columns))
    keys = _KEYS if hot else _KEYS[:3]
    lists = cells.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct(*fields, *_CORNERS))).alias("_near"))
    around = F.filter("_near", lambda o: (o["xmin"] < F.col("xmin")) & (o["ymin"] < F.col("ymin")) & (o["xmax"] > F.col("xmax")) & (o["ymax"] > F.col("ymax")))
    found = F.transform(around, lambda o: F.struct(*(o[f].alias(f) for f in fields)))
    none = F.array().cast(T.ArrayType(outer.select(*fields).schema))
    return placed.join(lists.hint("merge"), keys, "left").select(*inner.columns, F.coalesce(found, none).alias("containers"))


def meet_in_cells(inner: DataFrame, inner_id: str, outer: DataFrame, outer_id: str, order: str | None = None, hot_rows: int = CONTAINER_ROWS) -> DataFrame:
    """Both sides in partitions of whole cells, to be read with :func:`cells_of`.

    An inner rectangle goes to the one cell of its lower corner and an outer one to all that it
    touches, so whatever surrounds an inner rectangle is known in one place and no pairs are
    shuffled. Cells are so large that outer rectangles touch about 16 of them on average.
    """
    valid = F.greatest(*(F.col(c).isNull().cast("int") for c in _CORNERS)) == 0
    outer = _usable_rects(outer, "exclude").filter(F.col(outer_id).isNotNull())
    grid = _container_grid(outer)
    inner = inner.filter(valid).select(F.col(inner_id).alias("_id"), *_CORNERS, F.lit(0.0).alias("_order"), F.lit(1).alias("_inner"))
    outer = outer.select(F.col(outer_id).alias("_id"), *_CORNERS, (F.col(order) if order else F.lit(0.0)).alias("_order"), F.lit(0).alias("_inner"))
    inner, cells = point_cells(inner, grid, "xmin", "ymin"), explode_rect_cells(outer, grid)
    inner, cells = salt_sides(inner.sparkSession, inner, cells, hot_cells(inner.sparkSession, inner, hot_rows), F.xxhash64("_id"))
    columns = [*_CELL, "_inner", "_id", "_order", *_CORNERS]
    return inner.select(*columns).unionByName(cells.select(*columns)).repartition(*_CELL).sortWithinPartitions(*_CELL, "_inner", "xmin")


def cells_of(batches):
    """``(ids, box, outers, inners)`` for each cell of a partition: ids and corners of some rows,
    the places of the cell's outer rectangles among them, by order and id, and the slice of
    its inner ones, by ``xmin``."""
    for pdf in whole_groups(batches, _CELL):
        ids, ranks, box, inner = (pdf[c].to_numpy() for c in ("_id", "_order", _CORNERS, "_inner"))
        for rows in group_slices(pdf, _CELL):
            first = rows.start + int(np.searchsorted(inner[rows], 1))
            yield ids, box, rows.start + np.lexsort((ids[rows.start : first], ranks[rows.start : first])), slice(first, rows.stop)


def _containers(inner: DataFrame, inner_id: str, outer: DataFrame, outer_id: str, found, fields: str, order: str | None, hot_rows: int) -> DataFrame:
    """``(inner_id, xmin, ymin, *fields)`` for every valid inner rectangle, matched or not, with what
    ``found(hits, ids)`` makes of the outer rectangles strictly around it.

    ``hits`` has a row for each of some inner rectangles and a column for each outer one near
    them, whose ids come by ``order``, then by id.
    """
    met = meet_in_cells(inner, inner_id, outer, outer_id, order, hot_rows)
    names = [inner_id, "xmin", "ymin", *(field.split()[0] for field in fields.split(", "))]

    def blocks(batches):
        for ids, box, outers, inners in cells_of(batches):
            step = max(1, _HITS // max(1, len(outers)))
            o = box[outers]
            for start in range(inners.start, inners.stop, step):
                part = box[start : min(start + step, inners.stop)]
                (x0, y0), (x1, y1) = part[:, :2].max(axis=0), part[:, 2:].min(axis=0)
                near = (o[:, 0] < x0) & (o[:, 1] < y0) & (o[:, 2] > x1) & (o[:, 3] > y1)
                a = o[near]
                hits = (a[:, 0] < part[:, :1]) & (a[:, 1] < part[:, 1:2]) & (a[:, 2] > part[:, 2:3]) & (a[:, 3] > part[:, 3:])
                yield ids[start : start + len(part)], part[:, 0], part[:, 1], *found(hits, ids[outers[near]])

    def run(batches):
        # Most cells hold little; rows go back to Spark in larger batches.
        held, size = [], 0
        for block in blocks(batches):
            held.append(block)
            size += len(block[0]) + (sum(map(len, block[3])) if block[3].dtype == object else 0)
            if size > _HITS // 8:
                yield pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*held)))))
                held, size = [], 0
        if held:
            yield pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*held)))))

    id_type = inner.schema[inner_id].dataType.simpleString()
    return met.mapInPandas(run, f"{inner_id} {id_type}, xmin double, ymin double, {fields}")


def container_lists(inner: DataFrame, inner_id: str, outer: DataFrame, outer_id: str, *, hot_rows: int = CONTAINER_ROWS) -> DataFrame:
    """``(inner_id, containers)`` for every valid row of ``inner``: the sorted ids of the outer
    rectangles strictly around it, empty when none. A point is a rectangle without extent.
    Ids are whole numbers."""

    def found(hits: np.ndarray, ids: np.ndarray):
        lists = np.empty(len(hits), object)
        lists[:] = np.split(ids[np.nonzero(hits)[1]], np.cumsum(hits.sum(axis=1))[:-1]) if len(hits) > 1 else [ids[hits[0]]]
        return (lists,)

    return _containers(inner, inner_id, outer, outer_id, found, "containers array<bigint>", None, hot_rows).drop("xmin", "ymin")


def first_containers(inner: DataFrame, inner_id: str, outer: DataFrame, outer_id: str, order: str | None = None, *,
                     hot_rows: int = CONTAINER_ROWS) -> DataFrame:
    """``(inner_id, xmin, ymin, container, containers)`` for every valid row of ``inner``: of the outer
    rectangles strictly around it the first by the number ``order``, then by id, null when
    none, and how many there are."""

    def found(hits: np.ndarray, ids: np.ndarray):
        counts = hits.sum(axis=1)
        return (ids[hits.argmax(axis=1)] if len(ids) else np.zeros(len(hits), "int64")), counts

    firsts = _containers(inner, inner_id, outer, outer_id, found, "container bigint, containers bigint", order, hot_rows)
    return firsts.withColumn("container", F.when(F.col("containers") > 0, F.col("container")))


def _ranges_below(values: np.ndarray, weights: np.ndarray, start: np.ndarray, stop: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """The weight of ``values[start:stop]`` below ``limit`` for each query; values are 0, 1, ... in any order.

    Values are split bit by bit, the highest first, and each query follows its limit's bits.
    """
    found = np.zeros(len(limit), "int64")
    for bit in range(len(values).bit_length() - 1, -1, -1):
        low = (values >> bit & 1) == 0
        lows, weight = np.r_[0, np.cumsum(low)], np.r_[0, np.cumsum(weights * low)]
        above = (limit >> bit & 1) == 1
        found += np.where(above, weight[stop] - weight[start], 0)
        start, stop = (np.where(above, lows[-1] + at - lows[at], lows[at]) for at in (start, stop))
        values, weights = np.r_[values[low], values[~low]], np.r_[weights[low], weights[~low]]
    return found


def weight_inside(points: pd.DataFrame, rects: pd.DataFrame, boundary: str) -> np.ndarray:
    """For each rectangle the sum of ``n`` over the points ``(x, y, n)`` inside it, without pairing them."""
    after, before = ("right", "left") if boundary == "exclude" else ("left", "right")
    points = points.sort_values("x")
    x, y = points["x"].to_numpy(), points["y"].to_numpy()
    by_y = np.argsort(y, kind="stable")
    rank = np.empty(len(y), "int64")
    rank[by_y] = np.arange(len(y))
    start, stop = np.searchsorted(x, rects["xmin"], after), np.searchsorted(x, rects["xmax"], before)
    low, high = np.searchsorted(y[by_y], rects["ymin"], after), np.searchsorted(y[by_y], rects["ymax"], before)
    # An open rectangle between two equal coordinates ends before it starts.
    stop, high = np.maximum(start, stop), np.maximum(low, high)
    below = _ranges_below(rank, points["n"].to_numpy("int64"), np.r_[start, start], np.r_[stop, stop], np.r_[low, high])
    return below[len(rects) :] - below[: len(rects)]


def count_per_rect(
    points: DataFrame,
    rects: DataFrame,
    rect_id: str,
    *,
    point_id: str | None = None,
    x: str = "x",
    y: str = "y",
    boundary: str = "exclude",
    count_col: str = "point_count",
    group_rows: int = 500_000,
) -> DataFrame:
    """Every row of ``rects`` with the number of points strictly inside it; 0 when none.

    ``rect_id`` must be unique per rectangle row (equal rectangles stay separate rows).
    With ``point_id`` each distinct id counts once. Points and rectangles meet in grid cells,
    where sorted coordinates answer every rectangle, so the work follows the number of points
    and rectangles, not of pairs. Cells with more than about ``group_rows`` points or
    rectangles are split on that side, and the parts' counts add up.
    """
    counts = _counts(points, rects, rect_id, None, point_id, x, y, boundary, group_rows)
    counts = counts.groupBy(F.col("_rect").alias(rect_id)).agg(F.sum("n").alias(count_col))
    return rects.join(counts, rect_id, "left").withColumn(count_col, F.coalesce(F.col(count_col), F.lit(0)).cast("long"))


def group_counts_per_rect(
    points: DataFrame, rects: DataFrame, rect_id: str, by: str, *, point_id: str | None = None, count_col: str = "point_count",
    group_rows: int = 500_000,
) -> DataFrame:
    """``(rect_id, by, count_col)``: the points strictly inside each rectangle for each value of
    ``by``, where there are any; null is a value. Points ``(x, y)`` are counted as in
    :func:`count_per_rect`, without pairs."""
    counts = _counts(points, rects, rect_id, by, point_id, "x", "y", "exclude", group_rows)
    return counts.groupBy(F.col("_rect").alias(rect_id), F.col("_by").alias(by)).agg(F.sum("n").alias(count_col))


def _counts(points: DataFrame, rects: DataFrame, rect_id: str, by: str | None, point_id: str | None, x: str, y: str, boundary: str, group_rows: int) -> DataFrame:
    """``(_rect, n)``, with ``by`` also ``_by``: numbers of points to be added up for each rectangle."""
    spark = points.sparkSession
    corners = _usable_rects(rects, boundary).filter(F.col(rect_id).isNotNull()).select(F.col(rect_id).alias("_rect"), "xmin", "ymin", "xmax", "ymax")
    usable = points.filter(valid_point(x, y))
    extent = F.greatest(F.max(x) - F.min(x), F.max(y) - F.min(y))
    rows, extent = usable.agg(F.count("*"), extent.cast("double")).first()
    # Cells hold many points each, as a cell costs far more than a point.
    grid = widened(plan_grid(corners), (extent or 0.0) / max(10 * rows / group_rows, 1.0) ** 0.5)
    place = [F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"), *([F.col(by).alias("_by")] if by else [])]
    if point_id:
        pts, part = usable.select(F.col(point_id).alias("_point"), *place, F.lit(1).cast("long").alias("n")), F.xxhash64("_point")
    else:  # points at one place travel as one row
        pts, part = usable.select(*place).groupBy("x", "y", *(["_by"] if by else [])).agg(F.count("*").alias("n")), F.xxhash64("x", "y")
    pts, cells = point_cells(pts, grid), explode_rect_cells(corners, grid)
    crowded = crowded_cells(pts, cells, group_rows)
    pts = split_cells(pts, crowded, part, "_salt", "_other")
    cells = split_cells(cells, crowded, F.xxhash64("_rect"), "_other", "_salt")
    keys = [*_KEYS, "_other"] if crowded else _KEYS[:3]
    if len(grid.levels) == 1:
        keys = keys[1:]  # a constant key would hide the repartitioning below from the steps after it
    # Left alone, Spark joins small partitions until a task holds millions of points; a fixed number stays.
    tasks = rows * len(grid.levels) // TASK_POINTS
    if tasks > spark.sparkContext.defaultParallelism:
        pts = pts.repartition(max(tasks, int(spark.conf.get("spark.sql.shuffle.partitions"))), *keys)
    elif point_id:
        pts = pts.repartition(*keys)
    if point_id:
        # Copies of a point share its cell and part, so dropping them here needs no shuffle of its own.
        pts = pts.dropDuplicates([*keys, "_point"])
    columns = ["_rect", *(["_by"] if by else []), "n"]

    def count(inside: pd.DataFrame, around: pd.DataFrame) -> pd.DataFrame:
        if not len(inside) or not len(around):
            return pd.DataFrame({"_rect": around["_rect"][:0], "_by": inside["_by"][:0] if by else [], "n": []})[columns]
        if not by:
            return pd.DataFrame({"_rect": around["_rect"], "n": weight_inside(inside, around, boundary)})
        found = []
        for _, group in inside.groupby("_by", dropna=False, sort=False):
            n = weight_inside(group, around, boundary)
            some = n > 0
            found.append(pd.DataFrame({"_rect": around["_rect"][some], "_by": group["_by"].iloc[0], "n": n[some]}))
        return pd.concat([f for f in found if len(f)] or found[:1], ignore_index=True)

    schema = T.StructType([corners.schema["_rect"], *([pts.schema["_by"]] if by else []), T.StructField("n", T.LongType())])
    return pts.select(*keys, *(["_by"] if by else []), "x", "y", "n").groupBy(*keys).cogroup(cells.groupBy(*keys)).applyInPandas(count, schema)


def overlap_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Every pair of a ``left`` and a ``right`` rectangle whose interiors overlap, with the
    shared rectangle's corners ``xmin, ymin, xmax, ymax``.

    Both sides carry normalized corners; their columns come out prefixed ``l_`` and ``r_``.
    Each side takes the cells that it covers on its own grid level and on the coarser ones,
    and a pair counts on the coarser level of the two, in the cell that holds the shared
    rectangle's lower corner. So it is found once, with no deduplication.
    """
    corners = ["xmin", "ymin", "xmax", "ymax"]
    left, right = (_usable_rects(df, "exclude") for df in (left, right))
    grid = plan_grid(left.select(*corners).unionByName(right.select(*corners)))

    def keyed(df: DataFrame, mark: str) -> DataFrame:
        levels = F.explode(F.sequence("_own", F.lit(grid.levels[-1])))
        cells = df.withColumn("_own", rect_level(grid)).withColumn("_lvl", levels)
        for axis in "xy":
            cell = lambda c: F.floor(F.col(c) / side_of(grid, F.col("_lvl")))
            cells = cells.withColumn(f"_c{axis}", F.explode(F.sequence(cell(f"{axis}min"), cell(f"{axis}max"))))
        return cells.select(*_KEYS[:3], *(F.col(c).alias(mark + c) for c in [*df.columns, "_own"]))

    both = keyed(left, "l_").join(keyed(right, "r_"), _KEYS[:3])
    both = both.filter(F.col("_lvl") == F.greatest("l__own", "r__own"))
    shared = both.withColumns({
        "xmin": F.greatest("l_xmin", "r_xmin"), "ymin": F.greatest("l_ymin", "r_ymin"),
        "xmax": F.least("l_xmax", "r_xmax"), "ymax": F.least("l_ymax", "r_ymax")})
    at = lambda c: F.floor(F.col(c) / side_of(grid, F.col("_lvl")))
    found = shared.filter((F.col("xmin") < F.col("xmax")) & (F.col("ymin") < F.col("ymax")) & (at("xmin") == F.col("_cx")) & (at("ymin") == F.col("_cy")))
    return found.drop(*_KEYS[:3], "l__own", "r__own")
