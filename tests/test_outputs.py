"""Text formats, jobs, coverage, boundary segments and box components against plain
Python computations on the test tables."""

from __future__ import annotations

import os
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from orthoplane.plans import lines

from .test_lines import parse


def java_text(v: float) -> str:
    """Java's double text with shortest digits, built from Python's shortest repr."""
    if v == 0:
        return "0.0"
    d = Decimal(repr(abs(v)))
    sign, digits, exp = d.as_tuple()
    digs = "".join(map(str, digits)).rstrip("0") or "0"
    e = len("".join(map(str, digits))) - 1 + exp
    neg = "-" if v < 0 else ""
    if 1e-3 <= abs(v) < 1e7:
        n = len(digs)
        if e >= n - 1:
            s = digs + "0" * (e - n + 1) + ".0"
        elif e >= 0:
            s = digs[:e + 1] + "." + digs[e + 1:]
        else:
            s = "0." + "0" * (-e - 1) + digs
    else:
        s = digs[0] + "." + (digs[1:] or "0") + "E" + str(e)
    return neg + s


def plain_text(v: float) -> str:
    s = format(Decimal(repr(v)), "f")
    if "." in s:
        s = s.rstrip("0").rstrip(".")
    return s


def _good_points(data_root, sf):
    df = pd.read_parquet(os.path.join(data_root, sf, "point_lines.parquet"))
    out = []
    for r in df.itertuples():
        _, vals, reason = parse(r.line, 1, 2)
        if not reason:
            out.append((r.line_id, *vals))
    return out


def test_spot_lines_and_wkt(spark, data_root):
    table_dir = os.path.join(data_root, "odd")
    for r in lines.write_spot_lines(spark, table_dir).limit(3000).collect():
        x, y = r.line.split(",")
        assert r.line == f"{java_text(float(x))},{java_text(float(y))}"
    boxes = pd.read_parquet(os.path.join(table_dir, "boxes.parquet")).set_index("box_id")
    for r in lines.write_box_polygons(spark, table_dir).limit(3000).collect():
        b = boxes.loc[r.box_id]
        a, c, e, f = (plain_text(float(v)) for v in (b.x1, b.y1, b.x2, b.y2))
        assert r.wkt == f"POLYGON (({a} {c}, {a} {f}, {e} {f}, {e} {c}, {a} {c}))"
