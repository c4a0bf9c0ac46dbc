"""Queries over the raw line tables (point_lines, box_lines, frame_lines, piece_lines):
parsing, quarantine and load reports, the text exports of spots and boxes, and the
file-to-file jobs run on the stored line tables.

Job queries write their outputs below a fresh folder under the session's checkpoint
root and return the typed result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.geometry import valid_rect
from ..functions.numbers import with_number_text
from ..jobs import file_jobs
from ..session import read_table, scratch_dir
from ..sources import lines as L
from ..sources.sinks import write_table, write_text_lines
from ..sources.tables import distinct_spots, first_window

_LINE_TABLES = ["point_lines", "box_lines", "frame_lines", "piece_lines"]


def _set_aside(spark: SparkSession, table_dir: str, tables: list[str], path: str | None, stop_at_bad_line: bool) -> None:
    path = path or f"{scratch_dir(spark, tables[0])}/quarantine"
    L.set_aside([(read_table(spark, table_dir, t), t) for t in tables], path, stop_at_bad_line)


def read_points(spark: SparkSession, table_dir: str, quarantine: str | None = None, stop_at_bad_line: bool = False) -> DataFrame:
    """Good point lines as typed points (line_id, file_name, line_no, x, y).

    Bad lines go to the folder ``quarantine`` with their reasons, below a scratch folder
    unless one is given; with ``stop_at_bad_line`` the first one raises an error instead.
    """
    _set_aside(spark, table_dir, ["point_lines"], quarantine, stop_at_bad_line)
    return L.read_points(read_table(spark, table_dir, "point_lines"))


def read_rects(spark: SparkSession, table_dir: str, quarantine: str | None = None, stop_at_bad_line: bool = False) -> DataFrame:
    """Good box lines as typed rectangles with their original tokens; bad lines as in
    :func:`read_points`."""
    _set_aside(spark, table_dir, ["box_lines"], quarantine, stop_at_bad_line)
    return L.read_rects(read_table(spark, table_dir, "box_lines"))


def read_keyed_rects(spark: SparkSession, table_dir: str, quarantine: str | None = None, stop_at_bad_line: bool = False) -> DataFrame:
    """Good frame and piece lines as keyed rectangles, tagged with their source table; bad
    lines of both as in :func:`read_points`."""
    _set_aside(spark, table_dir, ["frame_lines", "piece_lines"], quarantine, stop_at_bad_line)
    frames = L.read_keyed_rects(read_table(spark, table_dir, "frame_lines"), "frame_lines")
    pieces = L.read_keyed_rects(read_table(spark, table_dir, "piece_lines"), "piece_lines")
    return frames.unionByName(pieces)


def bad_line_quarantine(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every bad line of the four line tables with its reason."""
    parts = [L.quarantine(read_table(spark, table_dir, t), t) for t in _LINE_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def line_file_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per (source table, file): line counts, first bad line and distinct good lines."""
    parts = [L.file_report(read_table(spark, table_dir, t), t) for t in _LINE_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _xy(u: str, v: str):
    return F.concat(F.col(u), F.lit(" "), F.col(v))


def box_polygons(boxes: DataFrame) -> DataFrame:
    """``(box_id, wkt)`` for every box with four finite corners, corners in stored order."""
    ok = boxes.filter(valid_rect()).select("box_id", "x1", "y1", "x2", "y2")
    t = with_number_text(ok, {"a": "x1", "b": "y1", "c": "x2", "d": "y2"}, style="plain")
    wkt = F.concat(F.lit("POLYGON (("), F.concat_ws(", ", _xy("a", "b"), _xy("a", "d"), _xy("c", "d"), _xy("c", "b"), _xy("a", "b")), F.lit("))"))
    return t.select("box_id", wkt.alias("wkt"))


def write_box_polygons(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every valid box as one WKT polygon line, written to a text folder."""
    out = scratch_dir(spark, "box-polygons")
    write_table(box_polygons(read_table(spark, table_dir, "boxes")), f"{out}/table")
    stored = spark.read.parquet(f"{out}/table")
    write_text_lines(stored, "wkt", f"{out}/lines")
    return stored


def spot_lines(spots: DataFrame) -> DataFrame:
    """``(spot_id, line)`` with ``line = 'x,y'`` in Java double text, one per spot."""
    t = with_number_text(distinct_spots(spots).select("spot_id", "x", "y"), {"tx": "x", "ty": "y"})
    return t.select("spot_id", F.concat(F.col("tx"), F.lit(","), F.col("ty")).alias("line"))


def write_spot_lines(spark: SparkSession, table_dir: str, out_dir: str | None = None, single_file: bool = False) -> DataFrame:
    """Spots exported as headerless ``x,y`` lines below ``out_dir/lines``, or a scratch
    folder: in parallel part files, unless one file is asked for."""
    out = out_dir or scratch_dir(spark, "spot-lines")
    write_table(spot_lines(read_table(spark, table_dir, "spots")), f"{out}/table")
    stored = spark.read.parquet(f"{out}/table")
    write_text_lines(stored, "line", f"{out}/lines", single_file)
    return stored


def keyed_containment_lists(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every good piece line with its containing frame lines as (id, line_id)."""
    return file_jobs.keyed_containment_lists(
        read_table(spark, table_dir, "frame_lines"), read_table(spark, table_dir, "piece_lines")
    )


def range_query_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """The range job on box_lines with the window of the smallest window_id."""
    window = first_window(spark, table_dir, None)
    out = scratch_dir(spark, "range-query-job")
    return file_jobs.range_job(spark, window, read_table(spark, table_dir, "box_lines"), out)


def containment_join_job(spark: SparkSession, table_dir: str) -> DataFrame:
    out = scratch_dir(spark, "containment-join-job")
    return file_jobs.containment_join_job(
        spark, read_table(spark, table_dir, "frame_lines"), read_table(spark, table_dir, "piece_lines"), out
    )


def point_count_job(spark: SparkSession, table_dir: str) -> DataFrame:
    out = scratch_dir(spark, "point-count-job")
    return file_jobs.point_count_job(
        spark, read_table(spark, table_dir, "point_lines"), read_table(spark, table_dir, "box_lines"), out
    )


def convex_hull_job(spark: SparkSession, table_dir: str) -> DataFrame:
    out = scratch_dir(spark, "convex-hull-job")
    return file_jobs.convex_hull_job(spark, read_table(spark, table_dir, "point_lines"), out)


def closest_pair_job(spark: SparkSession, table_dir: str) -> DataFrame:
    out = scratch_dir(spark, "closest-pair-job")
    return file_jobs.closest_pair_job(spark, read_table(spark, table_dir, "point_lines"), out)


def farthest_pair_job(spark: SparkSession, table_dir: str) -> DataFrame:
    out = scratch_dir(spark, "farthest-pair-job")
    return file_jobs.farthest_pair_job(spark, read_table(spark, table_dir, "point_lines"), out)


def point_file_partials_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each point file's closest pair and hull, from the stored line table."""
    out = scratch_dir(spark, "point-file-partials-job")
    return file_jobs.point_file_partials_job(spark, read_table(spark, table_dir, "point_lines"), out)


def union_file_partials_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each rectangle file dissolved on its own, from the stored line table."""
    out = scratch_dir(spark, "union-file-partials-job")
    return file_jobs.union_file_partials_job(spark, read_table(spark, table_dir, "box_lines"), out)
