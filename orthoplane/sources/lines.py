"""Readers for headerless comma-separated text lines: points, rectangles and keyed
rectangles, with every bad line set aside with a reason.

A line table has ``line_id, file_name, line_no, line``; ``read_text_lines`` builds one
from text files. Parsing (see ``functions.numbers``): drop one final carriage return,
split on every comma keeping empty fields, and require each needed field, trimmed of
characters up to U+0020, to be a finite decimal numeral. Later fields are ignored.

Reasons: ``missing_field`` when the line has fewer fields than its last needed one,
otherwise ``bad_number`` when a needed field is not a finite numeral.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numbers import drop_final_cr, parse_numeral, split_fields

# Needed field range (first, last), 1-based, of each raw line table.
NEEDED_FIELDS = {
    "point_lines": (1, 2),
    "box_lines": (1, 4),
    "frame_lines": (2, 5),
    "piece_lines": (2, 5),
}

_LINE_COLS = ["line_id", "file_name", "line_no", "line"]


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files as a line table ``(line_id, file_name, line_no, line)``.

    Lines are split on line feeds only, so a carriage return before it stays part of the
    line. ``line_no`` is the 1-based position in its file even when a large file is read
    in several splits: each split's rows are numbered from the count of lines in the
    earlier splits of the same file (one small aggregation over splits).
    """
    raw = (
        spark.read.option("lineSep", "\n")
        .text(path)
        .select(
            F.col("value").alias("line"),
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_mid"),
        )
    )
    blocks = raw.groupBy("file_name", "_block").agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    per_file = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    files = Window.orderBy("file_name")
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_n").over(per_file), F.lit(0)))
    # One row per file reaches this window: the file index gives each file its id range.
    file_ids = blocks.select("file_name").distinct().withColumn("_file_ix", F.row_number().over(files))
    blocks = blocks.join(file_ids, "file_name")
    lines = raw.join(blocks, ["file_name", "_block"])
    line_no = F.col("_offset") + (F.col("_mid") - F.col("_first")) + 1
    return lines.select(
        (F.col("_file_ix").cast("long") * F.lit(1 << 36) + line_no).alias("line_id"),
        "file_name",
        line_no.alias("line_no"),
        "line",
    )


def parse_fields(lines: DataFrame, first: int, last: int) -> DataFrame:
    """Add ``_fields`` (all fields), ``_v1.._vN`` (parsed needed fields) and ``reason``
    (null for a good line).

    The readers below filter on ``reason`` together with the partition id, which the
    optimizer treats as non-deterministic: later predicates then stay above the parsing
    projection, so each line is parsed once instead of the parse being copied into
    every predicate written on the parsed columns.
    """
    fields = split_fields("line")
    df = lines.withColumn("_fields", fields)
    vals = {f"_v{i - first + 1}": parse_numeral(F.get(F.col("_fields"), i - 1)) for i in range(first, last + 1)}
    df = df.withColumns(vals)
    any_bad = None
    for name in vals:
        cond = F.col(name).isNull()
        any_bad = cond if any_bad is None else (any_bad | cond)
    reason = F.when(F.size("_fields") < last, F.lit("missing_field")).when(any_bad, F.lit("bad_number"))
    return df.withColumn("reason", reason)


def _good(p: DataFrame) -> DataFrame:
    return p.withColumn("_part", F.spark_partition_id()).filter(F.col("reason").isNull() & (F.col("_part") >= 0))


def _bad(p: DataFrame) -> DataFrame:
    return p.withColumn("_part", F.spark_partition_id()).filter(F.col("reason").isNotNull() & (F.col("_part") >= 0))


def _raw_tokens(first: int, last: int) -> Column:
    return F.array_join(F.slice(F.col("_fields"), first, last - first + 1), ",")


def read_points(lines: DataFrame) -> DataFrame:
    """Good ``x,y`` lines as ``(line_id, file_name, line_no, x, y)``."""
    p = _good(parse_fields(lines, 1, 2))
    return p.select("line_id", "file_name", "line_no", F.col("_v1").alias("x"), F.col("_v2").alias("y"))


def read_rects(lines: DataFrame) -> DataFrame:
    """Good ``x1,y1,x2,y2`` lines with their original tokens in ``raw``."""
    p = _good(parse_fields(lines, 1, 4))
    return p.select(
        "line_id", "file_name", "line_no",
        F.col("_v1").alias("x1"), F.col("_v2").alias("y1"), F.col("_v3").alias("x2"), F.col("_v4").alias("y2"),
        _raw_tokens(1, 4).alias("raw"),
    )


def read_keyed_rects(lines: DataFrame, source: str) -> DataFrame:
    """Good ``id,x1,y1,x2,y2`` lines; ``id`` is field 1 as written, ``raw`` fields 2-5."""
    p = _good(parse_fields(lines, 2, 5))
    return p.select(
        F.lit(source).alias("source"), "line_id", "file_name", "line_no",
        F.get(F.col("_fields"), 0).alias("id"),
        F.col("_v1").alias("x1"), F.col("_v2").alias("y1"), F.col("_v3").alias("x2"), F.col("_v4").alias("y2"),
        _raw_tokens(2, 5).alias("raw"),
    )


def quarantine(lines: DataFrame, source: str) -> DataFrame:
    """Bad lines of one table: ``(source, line_id, file_name, line_no, line, reason)``."""
    first, last = NEEDED_FIELDS[source]
    p = _bad(parse_fields(lines, first, last))
    return p.select(F.lit(source).alias("source"), "line_id", "file_name", "line_no", "line", "reason")


class BadLineError(ValueError):
    """An input line that is no good, where the caller asked to stop at such lines."""


def set_aside(tables: list[tuple[DataFrame, str]], path: str, stop_at_bad_line: bool = False) -> None:
    """Write the bad lines of ``(lines, source)`` tables with their reasons to ``path``.

    With ``stop_at_bad_line`` the first one raises a :class:`BadLineError` instead, before
    anything is written.
    """
    bad = reduce(DataFrame.unionByName, (quarantine(lines, source) for lines, source in tables))
    if not stop_at_bad_line:
        bad.write.mode("overwrite").parquet(path)
    elif first := bad.orderBy("source", "file_name", "line_no").first():
        raise BadLineError(f"{first['file_name']}, line {first['line_no']}: {first['reason']}")


def file_report(lines: DataFrame, source: str) -> DataFrame:
    """Per file: lines, good and bad lines, first bad line number, distinct good texts."""
    first, last = NEEDED_FIELDS[source]
    p = parse_fields(lines, first, last)
    bad = F.col("reason").isNotNull()
    return p.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(~bad, 1)).alias("good_lines"),
        F.count(F.when(bad, 1)).alias("bad_lines"),
        F.min(F.when(bad, F.col("line_no"))).alias("first_bad_line_no"),
        F.count_distinct(F.when(~bad, drop_final_cr("line"))).alias("distinct_good_lines"),
    ).select(F.lit(source).alias("source"), "file_name", "lines", "good_lines", "bad_lines", "first_bad_line_no",
             "distinct_good_lines")
