"""Planar spatial analytics on Spark DataFrames.

Points are ``x, y`` double columns and axis-aligned rectangles are ``x1, y1, x2, y2``
double columns (two opposite corners in any order). Every operator takes and returns
DataFrames, runs on stock Spark with no spatial extension, and gives the same answer
however the input is partitioned.

Subpackages:

* ``functions`` - column expressions: corner ordering, validity, number parsing and
  number formatting.
* ``sources`` - table loaders, spot cleaning and the text-line readers.
* ``operators`` - grid joins, range filters, convex hulls, closest and farthest pairs,
  rectangle unions, connected components and coverage.
* ``plans`` - the named queries, each a function of ``(spark, table_dir)``.
* ``jobs`` - file-to-file batch jobs with a command line.
* ``streaming`` - Structured Streaming versions of the counting, hull and pair queries.
"""

__all__ = ["functions", "sources", "operators", "plans", "jobs", "streaming"]
