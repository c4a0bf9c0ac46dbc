"""Command line for the file-to-file jobs.

    python -m orthoplane.jobs range-query --windows W --rects R --out DIR
    python -m orthoplane.jobs containment-join --frames F --pieces P --out DIR
    python -m orthoplane.jobs point-count --points P --rects R --out DIR
    python -m orthoplane.jobs convex-hull --points P --out DIR
    python -m orthoplane.jobs closest-pair --points P --out DIR
    python -m orthoplane.jobs farthest-pair --points P --out DIR
    python -m orthoplane.jobs polygon-union --rects R --out DIR
    python -m orthoplane.jobs point-file-partials --points P --out DIR
    python -m orthoplane.jobs union-file-partials --rects R --out DIR

Inputs are text files or folders of them (headerless comma-separated lines); ``--single-file``
writes the result as one part file, and ``--stop-at-bad-line`` ends a job without a result at
the first bad line instead of setting such lines aside. The Spark master and settings come from
``spark-submit`` or the environment.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from ..sources.lines import read_text_lines
from . import file_jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="orthoplane.jobs")
    sub = parser.add_subparsers(dest="job", required=True)
    specs = {
        "range-query": ["windows", "rects"],
        "containment-join": ["frames", "pieces"],
        "point-count": ["points", "rects"],
        "convex-hull": ["points"],
        "closest-pair": ["points"],
        "farthest-pair": ["points"],
        "polygon-union": ["rects"],
        "point-file-partials": ["points"],
        "union-file-partials": ["rects"],
    }
    for name, inputs in specs.items():
        p = sub.add_parser(name)
        for i in inputs:
            p.add_argument(f"--{i}", required=True)
        p.add_argument("--out", required=True)
        p.add_argument("--stop-at-bad-line", action="store_true")
        if not name.endswith("partials"):
            p.add_argument("--single-file", action="store_true")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"orthoplane-{args.job}").getOrCreate()

    def lines(path: str):
        return read_text_lines(spark, path)

    if args.job == "range-query":
        file_jobs.range_query_job(spark, lines(args.windows), lines(args.rects), args.out, args.single_file, args.stop_at_bad_line)
    elif args.job == "containment-join":
        file_jobs.containment_join_job(spark, lines(args.frames), lines(args.pieces), args.out, args.single_file, args.stop_at_bad_line)
    elif args.job == "point-count":
        file_jobs.point_count_job(spark, lines(args.points), lines(args.rects), args.out, args.single_file, args.stop_at_bad_line)
    elif args.job == "convex-hull":
        file_jobs.convex_hull_job(spark, lines(args.points), args.out, args.single_file, args.stop_at_bad_line)
    elif args.job == "closest-pair":
        file_jobs.closest_pair_job(spark, lines(args.points), args.out, args.single_file, args.stop_at_bad_line)
    elif args.job == "farthest-pair":
        file_jobs.farthest_pair_job(spark, lines(args.points), args.out, args.single_file, args.stop_at_bad_line)
    elif args.job == "polygon-union":
        from ..plans.unions import polygon_union_job_on

        polygon_union_job_on(spark, lines(args.rects), args.out, args.single_file, args.stop_at_bad_line)
    elif args.job == "point-file-partials":
        file_jobs.point_file_partials_job(spark, lines(args.points), args.out, args.stop_at_bad_line)
    elif args.job == "union-file-partials":
        file_jobs.union_file_partials_job(spark, lines(args.rects), args.out, args.stop_at_bad_line)
    spark.stop()


if __name__ == "__main__":
    main()
