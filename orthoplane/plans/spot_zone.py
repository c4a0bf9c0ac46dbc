"""Queries that relate spots, boxes, zones and windows through containment.

Each public function takes ``(spark, table_dir)``, reads the Parquet tables it needs
from ``table_dir`` and returns a DataFrame. The ``*_SQL`` constants state the same
results in plain SQL over the raw tables (DuckDB dialect); the tests compare the two.

Shared rules: a spot is a distinct ``spot_id`` with finite ``x, y`` (rows repeating a
``spot_id`` are copies); rectangles are normalized and invalid when a corner is null or
not finite; "strictly inside" excludes the boundary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.geometry import hour_of, rect_area, ring_of_corners, valid_rect
from ..operators.joins import container_lists, containment_pairs, count_per_rect, first_containers, group_counts_per_rect, point_rect_pairs
from ..session import read_table, scratch_dir
from ..sources.tables import distinct_spots, first_window, read_boxes, read_windows, read_zones, usable_spots

# DuckDB building blocks shared by the SQL statements below.
_SPOTS_SQL = (
    "SELECT spot_id, any_value(layer) AS layer, any_value(x) AS x, any_value(y) AS y, "
    "any_value(seen_at) AS seen_at FROM spots WHERE isfinite(x) AND isfinite(y) GROUP BY spot_id"
)
_ZONES_SQL = (
    "SELECT zone_id, code, least(x1, x2) AS xmin, least(y1, y2) AS ymin, greatest(x1, x2) AS xmax, "
    "greatest(y1, y2) AS ymax FROM zones WHERE isfinite(x1) AND isfinite(y1) AND isfinite(x2) AND isfinite(y2)"
)
_BOXES_SQL = (
    "SELECT box_id, least(x1, x2) AS xmin, least(y1, y2) AS ymin, greatest(x1, x2) AS xmax, "
    "greatest(y1, y2) AS ymax FROM boxes WHERE isfinite(x1) AND isfinite(y1) AND isfinite(x2) AND isfinite(y2)"
)
_SPOT_IN_ZONE_SQL = (
    f"SELECT s.spot_id, s.layer, s.seen_at, z.zone_id FROM ({_SPOTS_SQL}) s JOIN ({_ZONES_SQL}) z "
    "ON z.xmin < s.x AND s.x < z.xmax AND z.ymin < s.y AND s.y < z.ymax"
)
_BOX_IN_ZONE_SQL = (
    f"SELECT b.box_id, z.zone_id, (z.xmax - z.xmin) * (z.ymax - z.ymin) AS zone_area FROM ({_BOXES_SQL}) b "
    f"JOIN ({_ZONES_SQL}) z ON z.xmin < b.xmin AND z.ymin < b.ymin AND b.xmax < z.xmax AND b.ymax < z.ymax"
)


def _zones(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_zones(spark, table_dir).select("zone_id", "xmin", "ymin", "xmax", "ymax")


def _spot_corners(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every distinct spot as a rectangle without extent."""
    x, y = F.col("x"), F.col("y")
    spots = distinct_spots(read_table(spark, table_dir, "spots").select("spot_id", "x", "y"))
    return spots.select("spot_id", x.alias("xmin"), y.alias("ymin"), x.alias("xmax"), y.alias("ymax"))


# --- counts per zone -------------------------------------------------------------------

ZONE_SPOT_COUNTS_SQL = f"""
SELECT z.zone_id, z.code, count(p.spot_id)::BIGINT AS spot_count
FROM zones z LEFT JOIN ({_SPOT_IN_ZONE_SQL}) p ON p.zone_id = z.zone_id
GROUP BY z.zone_id, z.code
"""


def zone_spot_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Distinct spots strictly inside each zone; every zone row kept, zero when empty."""
    spots = usable_spots(read_table(spark, table_dir, "spots")).select("spot_id", "x", "y")
    zones = read_zones(spark, table_dir).select("zone_id", "code", "xmin", "ymin", "xmax", "ymax")
    counted = count_per_rect(spots, zones, "zone_id", point_id="spot_id", count_col="spot_count")
    return counted.select("zone_id", "code", "spot_count")


ZONE_DENSITY_SQL = f"""
SELECT z.zone_id, count(p.spot_id)::BIGINT AS spot_count,
       (greatest(z.x1, z.x2) - least(z.x1, z.x2)) * (greatest(z.y1, z.y2) - least(z.y1, z.y2)) AS area,
       CASE WHEN (greatest(z.x1, z.x2) - least(z.x1, z.x2)) * (greatest(z.y1, z.y2) - least(z.y1, z.y2)) = 0
            THEN NULL ELSE count(p.spot_id) / ((greatest(z.x1, z.x2) - least(z.x1, z.x2))
                 * (greatest(z.y1, z.y2) - least(z.y1, z.y2))) END AS density
FROM zones z LEFT JOIN ({_SPOT_IN_ZONE_SQL}) p ON p.zone_id = z.zone_id
GROUP BY z.zone_id, z.x1, z.x2, z.y1, z.y2
"""


def zone_density(spark: SparkSession, table_dir: str) -> DataFrame:
    """Spots strictly inside per unit of zone area; density null for a zero-area zone."""
    spots = usable_spots(read_table(spark, table_dir, "spots")).select("spot_id", "x", "y")
    zones = read_zones(spark, table_dir).select("zone_id", "xmin", "ymin", "xmax", "ymax")
    counted = count_per_rect(spots, zones, "zone_id", point_id="spot_id", count_col="spot_count")
    area = rect_area()
    return counted.select(
        "zone_id",
        "spot_count",
        area.alias("area"),
        F.when(area != 0, F.col("spot_count") / area).alias("density"),
    )


TOP_ZONES_BY_SPOTS_SQL = f"""
SELECT row_number() OVER (ORDER BY spot_count DESC, zone_id)::INTEGER AS rank, zone_id, spot_count
FROM ({ZONE_SPOT_COUNTS_SQL}) c
ORDER BY spot_count DESC, zone_id LIMIT 10
"""


def top_zones_by_spots(spark: SparkSession, table_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` zones with the most spots strictly inside, ties to the smaller zone_id.

    ``orderBy(...).limit(k)`` plans as a distributed top-k (TakeOrderedAndProject); the
    rank is numbered over the ``k`` survivors only.
    """
    top = zone_spot_counts(spark, table_dir).orderBy(F.desc("spot_count"), F.asc("zone_id")).limit(k)
    # The window below sees at most k rows.
    rank = F.row_number().over(Window.orderBy(F.desc("spot_count"), F.asc("zone_id")))
    return top.select(rank.cast("int").alias("rank"), "zone_id", "spot_count")


ZONE_LAYER_COUNTS_SQL = f"""
SELECT zone_id, layer, count(*)::BIGINT AS spot_count FROM ({_SPOT_IN_ZONE_SQL}) p GROUP BY zone_id, layer
"""


def zone_layer_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Distinct spots strictly inside each zone per layer, for (zone, layer) pairs with any."""
    spots = usable_spots(read_table(spark, table_dir, "spots")).select("spot_id", "x", "y", "layer")
    return group_counts_per_rect(spots, _zones(spark, table_dir), "zone_id", "layer", point_id="spot_id", count_col="spot_count")


HOURLY_ZONE_COUNTS_SQL = f"""
SELECT zone_id, to_timestamp(floor(epoch(seen_at) / 3600) * 3600) AS hour, count(*)::BIGINT AS spot_count
FROM ({_SPOT_IN_ZONE_SQL}) p GROUP BY 1, 2
"""


def hourly_zone_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Distinct spots strictly inside each zone per UTC hour of ``seen_at``."""
    # Hours travel as whole numbers, so that no time zone plays a part.
    hour = F.unix_seconds(hour_of("seen_at")).alias("hour")
    spots = usable_spots(read_table(spark, table_dir, "spots")).select("spot_id", "x", "y", hour)
    counts = group_counts_per_rect(spots, _zones(spark, table_dir), "zone_id", "hour", point_id="spot_id", count_col="spot_count")
    return counts.withColumn("hour", F.timestamp_seconds("hour"))


def approx_zone_counts(spark: SparkSession, table_dir: str, fraction: float = 0.5) -> DataFrame:
    """Estimated spots strictly inside each zone, counted on a hash sample of spot ids.

    A spot is kept when a hash of its id falls below ``fraction``, so copies of a spot
    are kept or dropped together and reruns pick the same sample. The count is scaled by
    ``1 / fraction``. With the default 0.5 the binomial error stays within 5% of the
    exact count plus 20 for at least 95% of zones of any size.
    """
    buckets = 1 << 20
    keep = F.pmod(F.xxhash64("spot_id"), F.lit(buckets)) < F.lit(int(fraction * buckets))
    spots = usable_spots(read_table(spark, table_dir, "spots")).filter(keep).select("spot_id", "x", "y")
    zones = read_zones(spark, table_dir).select("zone_id", "xmin", "ymin", "xmax", "ymax")
    counted = count_per_rect(spots, zones, "zone_id", point_id="spot_id", count_col="n")
    return counted.select("zone_id", F.round(F.col("n") / F.lit(fraction)).cast("long").alias("spot_count"))


# --- spot-zone pairs and lists ---------------------------------------------------------

SPOT_IN_ZONE_JOIN_SQL = f"SELECT spot_id, zone_id FROM ({_SPOT_IN_ZONE_SQL}) p"


def spot_in_zone_join(spark: SparkSession, table_dir: str) -> DataFrame:
    """(spot_id, zone_id) for every distinct spot strictly inside a zone."""
    return spot_zone_lists(spark, table_dir).select("spot_id", F.explode("zone_ids").alias("zone_id"))


SPOT_ZONE_LISTS_SQL = f"""
SELECT s.spot_id, coalesce(list_sort(list(DISTINCT p.zone_id) FILTER (WHERE p.zone_id IS NOT NULL)), []) AS zone_ids
FROM ({_SPOTS_SQL}) s LEFT JOIN ({_SPOT_IN_ZONE_SQL}) p ON p.spot_id = s.spot_id
GROUP BY s.spot_id
"""


def spot_zone_lists(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every distinct spot with the sorted ids of the zones it is strictly inside."""
    lists = container_lists(_spot_corners(spark, table_dir), "spot_id", _zones(spark, table_dir), "zone_id")
    return lists.select("spot_id", F.col("containers").alias("zone_ids"))


SPOTS_OUTSIDE_ZONES_SQL = f"""
SELECT s.spot_id, s.x, s.y FROM ({_SPOTS_SQL}) s
WHERE NOT EXISTS (SELECT 1 FROM ({_SPOT_IN_ZONE_SQL}) p WHERE p.spot_id = s.spot_id)
"""


def spots_outside_zones(spark: SparkSession, table_dir: str) -> DataFrame:
    """Distinct spots strictly inside no zone (edges count as outside)."""
    spots = first_containers(_spot_corners(spark, table_dir), "spot_id", _zones(spark, table_dir), "zone_id")
    return spots.filter(F.col("containers") == 0).select("spot_id", F.col("xmin").alias("x"), F.col("ymin").alias("y"))


# --- boxes and zones -------------------------------------------------------------------

CONTAINMENT_JOIN_SQL = f"SELECT box_id, zone_id FROM ({_BOX_IN_ZONE_SQL}) p"


def _box_corners(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_boxes(spark, table_dir).select("box_id", "xmin", "ymin", "xmax", "ymax")


def containment_join(spark: SparkSession, table_dir: str) -> DataFrame:
    """(box_id, zone_id) for every zone strictly containing a box."""
    lists = container_lists(_box_corners(spark, table_dir), "box_id", _zones(spark, table_dir), "zone_id")
    return lists.select("box_id", F.explode("containers").alias("zone_id"))


CONTAINMENT_LISTS_SQL = f"""
SELECT b.box_id, coalesce(list_sort(list(DISTINCT p.zone_id) FILTER (WHERE p.zone_id IS NOT NULL)), []) AS zone_ids,
       count(DISTINCT p.zone_id)::INTEGER AS match_count
FROM boxes b LEFT JOIN ({_BOX_IN_ZONE_SQL}) p ON p.box_id = b.box_id
GROUP BY b.box_id
"""


def containment_lists(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every box with the sorted ids of the zones strictly containing it (empty if none)."""
    boxes = _box_corners(spark, table_dir)
    lists = container_lists(boxes, "box_id", _zones(spark, table_dir), "zone_id")
    invalid = boxes.filter(F.col("xmin").isNull()).select("box_id", F.array().cast(T.ArrayType(T.LongType())).alias("containers"))
    ids = F.col("containers")
    return lists.unionByName(invalid).select("box_id", ids.alias("zone_ids"), F.size(ids).cast("int").alias("match_count"))


BOX_HOME_ZONE_SQL = f"""
SELECT b.box_id, arg_min(p.zone_id, (p.zone_area, p.zone_id)) AS zone_id, count(p.zone_id)::BIGINT AS zone_count
FROM ({_BOXES_SQL}) b LEFT JOIN ({_BOX_IN_ZONE_SQL}) p ON p.box_id = b.box_id
GROUP BY b.box_id
"""


def box_home_zone(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every valid box with its smallest containing zone (ties to the smaller id) and the
    number of zones containing it."""
    zones = _zones(spark, table_dir).withColumn("area", rect_area())
    homes = first_containers(_box_corners(spark, table_dir), "box_id", zones, "zone_id", "area")
    return homes.select("box_id", F.col("container").alias("zone_id"), F.col("containers").alias("zone_count"))


NESTED_BOXES_SQL = f"""
SELECT i.box_id AS inner_box_id, o.box_id AS outer_box_id FROM ({_BOXES_SQL}) i JOIN ({_BOXES_SQL}) o
ON o.xmin < i.xmin AND o.ymin < i.ymin AND i.xmax < o.xmax AND i.ymax < o.ymax
"""


def nested_boxes(spark: SparkSession, table_dir: str) -> DataFrame:
    """(inner_box_id, outer_box_id) for every box strictly containing another."""
    boxes = read_boxes(spark, table_dir).select("box_id", "xmin", "ymin", "xmax", "ymax")
    pairs = containment_pairs(boxes, boxes)
    return pairs.select(F.col("i_box_id").alias("inner_box_id"), F.col("o_box_id").alias("outer_box_id"))


BOX_SPOT_COUNTS_SQL = f"""
SELECT b.box_id, count(p.spot_id)::BIGINT AS spot_count
FROM boxes b LEFT JOIN (
  SELECT b2.box_id, s.spot_id FROM ({_BOXES_SQL}) b2 JOIN ({_SPOTS_SQL}) s
  ON b2.xmin < s.x AND s.x < b2.xmax AND b2.ymin < s.y AND s.y < b2.ymax
) p ON p.box_id = b.box_id
GROUP BY b.box_id
"""


def box_spot_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Distinct spots strictly inside each box; every box row kept, zero when empty."""
    spots = usable_spots(read_table(spark, table_dir, "spots")).select("spot_id", "x", "y")
    boxes = read_boxes(spark, table_dir).select("box_id", "xmin", "ymin", "xmax", "ymax")
    return count_per_rect(spots, boxes, "box_id", point_id="spot_id", count_col="spot_count").select("box_id", "spot_count")


# --- per-row box shapes ----------------------------------------------------------------

NORMALIZE_BOXES_SQL = """
SELECT box_id, layer, x1, y1, x2, y2, xmin, ymin, xmax, ymax,
       CASE WHEN ok THEN (xmax - xmin) * (ymax - ymin) END AS area FROM (
  SELECT box_id, layer, x1, y1, x2, y2,
         CASE WHEN ok THEN least(x1, x2) END AS xmin, CASE WHEN ok THEN least(y1, y2) END AS ymin,
         CASE WHEN ok THEN greatest(x1, x2) END AS xmax, CASE WHEN ok THEN greatest(y1, y2) END AS ymax, ok
  FROM (SELECT *, coalesce(isfinite(x1) AND isfinite(y1) AND isfinite(x2) AND isfinite(y2), false) AS ok FROM boxes) b
) n
"""


def normalize_boxes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every box with ordered corners and area; all five null for an invalid box."""
    boxes = read_boxes(spark, table_dir)
    return boxes.select("box_id", "layer", "x1", "y1", "x2", "y2", "xmin", "ymin", "xmax", "ymax", rect_area().alias("area"))


def box_rings(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every box as the closed ring of its corners in stored order; null when invalid."""
    boxes = read_table(spark, table_dir, "boxes")
    return boxes.select("box_id", ring_of_corners().alias("ring"))


# --- windows ---------------------------------------------------------------------------

RANGE_QUERY_SQL = """
SELECT b.box_id, b.layer, b.x1, b.y1, b.x2, b.y2 FROM boxes b, (SELECT * FROM windows WHERE window_id = 1) w
WHERE isfinite(b.x1) AND isfinite(b.y1) AND isfinite(b.x2) AND isfinite(b.y2)
  AND b.x1 BETWEEN w.x1 AND w.x2 AND b.x2 BETWEEN w.x1 AND w.x2
  AND b.y1 BETWEEN w.y1 AND w.y2 AND b.y2 BETWEEN w.y1 AND w.y2
"""


def range_filter(rects: DataFrame, window: tuple[float, float, float, float]) -> DataFrame:
    """Rectangles lying wholly inside ``window`` = (xmin, ymin, xmax, ymax), boundary
    included, written on the raw corner columns so the bounds reach the Parquet scan.
    The window is not reordered: a reversed window matches nothing."""
    wx1, wy1, wx2, wy2 = window
    inside = (
        F.col("x1").between(wx1, wx2)
        & F.col("x2").between(wx1, wx2)
        & F.col("y1").between(wy1, wy2)
        & F.col("y2").between(wy1, wy2)
    )
    return rects.filter(inside & valid_rect())


def range_query(spark: SparkSession, table_dir: str) -> DataFrame:
    """Boxes lying wholly inside window 1, boundary included."""
    window = first_window(spark, table_dir, 1)
    boxes = read_table(spark, table_dir, "boxes").select("box_id", "layer", "x1", "y1", "x2", "y2")
    if window is None:
        return boxes.limit(0)
    return range_filter(boxes, window)


RANGE_QUERY_ALL_WINDOWS_SQL = """
SELECT w.window_id, b.box_id FROM boxes b JOIN windows w
ON isfinite(b.x1) AND isfinite(b.y1) AND isfinite(b.x2) AND isfinite(b.y2)
  AND b.x1 BETWEEN w.x1 AND w.x2 AND b.x2 BETWEEN w.x1 AND w.x2
  AND b.y1 BETWEEN w.y1 AND w.y2 AND b.y2 BETWEEN w.y1 AND w.y2
"""


def range_query_all_windows(spark: SparkSession, table_dir: str) -> DataFrame:
    """(window_id, box_id) for every box lying wholly inside a window, boundary included.

    A box is inside a closed window exactly when its min corner is in the window and its
    max corner is too, so the min corner drives a boundary-including grid join.
    """
    boxes = read_boxes(spark, table_dir).filter(F.col("xmin").isNotNull())
    probes = boxes.select("box_id", F.col("xmin").alias("bx0"), F.col("ymin").alias("by0"), F.col("xmax").alias("bx1"), F.col("ymax").alias("by1"))
    windows = read_windows(spark, table_dir).select("window_id", "xmin", "ymin", "xmax", "ymax")
    pairs = point_rect_pairs(probes, windows, boundary="include", x="bx0", y="by0")
    inside = (F.col("bx1") <= F.col("xmax")) & (F.col("by1") <= F.col("ymax"))
    return pairs.filter(inside).select("window_id", "box_id")


SPOT_RANGE_QUERY_SQL = f"""
SELECT w.window_id, s.spot_id FROM ({_SPOTS_SQL}) s JOIN windows w
ON w.x1 <= s.x AND s.x <= w.x2 AND w.y1 <= s.y AND s.y <= w.y2
"""


def spot_range_query(spark: SparkSession, table_dir: str) -> DataFrame:
    """(window_id, spot_id) for every distinct spot inside a window, boundary included."""
    spots = usable_spots(read_table(spark, table_dir, "spots")).select("spot_id", "x", "y")
    windows = read_windows(spark, table_dir).select("window_id", "xmin", "ymin", "xmax", "ymax")
    return point_rect_pairs(spots, windows, boundary="include", point_id="spot_id").select("window_id", "spot_id")


# --- per-layer spot summaries ----------------------------------------------------------

LAYER_EXTENTS_SQL = f"""
SELECT layer, count(*)::BIGINT AS spot_count, min(x) AS min_x, max(x) AS max_x, min(y) AS min_y, max(y) AS max_y
FROM ({_SPOTS_SQL}) s GROUP BY layer
"""


def layer_extents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Bounding rectangle and distinct spot count of each layer (null layer is a group)."""
    spots = distinct_spots(read_table(spark, table_dir, "spots"))
    return spots.groupBy("layer").agg(
        F.count(F.lit(1)).alias("spot_count"),
        F.min("x").alias("min_x"),
        F.max("x").alias("max_x"),
        F.min("y").alias("min_y"),
        F.max("y").alias("max_y"),
    )


REPEATED_POSITIONS_SQL = f"""
SELECT x + 0.0 AS x, y + 0.0 AS y, count(*)::BIGINT AS spot_count FROM ({_SPOTS_SQL}) s
GROUP BY x + 0.0, y + 0.0 HAVING count(*) >= 2
"""


def repeated_positions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Positions held by two or more distinct spots (0.0 and -0.0 are one position)."""
    spots = distinct_spots(read_table(spark, table_dir, "spots"))
    pos = spots.select((F.col("x") + F.lit(0.0)).alias("x"), (F.col("y") + F.lit(0.0)).alias("y"))
    return pos.groupBy("x", "y").agg(F.count(F.lit(1)).alias("spot_count")).filter(F.col("spot_count") >= 2)


def approx_distinct_positions(spark: SparkSession, table_dir: str, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct positions per layer (HyperLogLog++, relative error ``rsd``)."""
    spots = usable_spots(read_table(spark, table_dir, "spots"))
    pos = F.struct((F.col("x") + F.lit(0.0)).alias("x"), (F.col("y") + F.lit(0.0)).alias("y"))
    return spots.groupBy("layer").agg(F.approx_count_distinct(pos, rsd).cast("long").alias("positions"))


# --- cleaning --------------------------------------------------------------------------

CLEAN_SPOTS_SQL = """
SELECT spot_id, any_value(layer) AS layer, any_value(x) AS x, any_value(y) AS y,
       any_value(seen_at) AS seen_at, any_value(landed_at) AS landed_at
FROM spots WHERE isfinite(x) AND isfinite(y) GROUP BY spot_id
"""


def split_spots(spots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine): one row per spot_id with finite coordinates, and one row per
    spot_id whose x or y is null or not finite."""
    clean = distinct_spots(spots)
    bad = spots.filter(~(F.coalesce(F.col("x").isNotNull() & F.col("y").isNotNull(), F.lit(False)))
                       | ~F.coalesce(~F.isnan("x") & ~F.isnan("y") & (F.abs("x") < float("inf")) & (F.abs("y") < float("inf")), F.lit(False)))
    return clean, bad.dropDuplicates(["spot_id"])


def write_clean_spots(spots: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write the clean table to ``out_dir/clean`` and the quarantine to
    ``out_dir/quarantine``; a rerun replaces both."""
    clean, bad = split_spots(spots)
    clean_path, bad_path = f"{out_dir}/clean", f"{out_dir}/quarantine"
    clean.write.mode("overwrite").parquet(clean_path)
    bad.write.mode("overwrite").parquet(bad_path)
    return clean_path, bad_path


def clean_spots(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per spot_id with finite coordinates, all columns copied unchanged; the clean
    table and the quarantine of unusable spots are written below ``out_dir``, or a scratch
    folder, and the clean table is read back. A rerun with the same folder replaces both."""
    clean_path, _ = write_clean_spots(read_table(spark, table_dir, "spots"), out_dir or scratch_dir(spark, "clean-spots"))
    return spark.read.parquet(clean_path).select("spot_id", "layer", "x", "y", "seen_at", "landed_at")
