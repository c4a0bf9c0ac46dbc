"""Line readers, quarantine and the line jobs against a plain-Python reading of the rules."""

from __future__ import annotations

import math
import os
import re

import pandas as pd
import pytest

from orthoplane.plans import lines as q

NUMERAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
NEEDED = {"point_lines": (1, 2), "box_lines": (1, 4), "frame_lines": (2, 5), "piece_lines": (2, 5)}


def _trim(s: str) -> str:
    i, j = 0, len(s)
    while i < j and ord(s[i]) <= 0x20:
        i += 1
    while j > i and ord(s[j - 1]) <= 0x20:
        j -= 1
    return s[i:j]


def parse(line: str, first: int, last: int):
    """(fields, values, reason) by the documented rule."""
    if line.endswith("\r"):
        line = line[:-1]
    fields = line.split(",")
    if len(fields) < last:
        return fields, None, "missing_field"
    vals = []
    for f in fields[first - 1:last]:
        t = _trim(f)
        if not NUMERAL.fullmatch(t):
            return fields, None, "bad_number"
        v = float(t)
        if not math.isfinite(v):
            return fields, None, "bad_number"
        vals.append(v)
    return fields, vals, None


def _table(data_root, sf, name):
    return pd.read_parquet(os.path.join(data_root, sf, f"{name}.parquet"))


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_readers_and_quarantine(spark, data_root, sf):
    table_dir = os.path.join(data_root, sf)
    want_pts, want_bad = {}, {}
    for src, (first, last) in NEEDED.items():
        for r in _table(data_root, sf, src).itertuples():
            fields, vals, reason = parse(r.line, first, last)
            if reason:
                want_bad[(src, r.line_id)] = reason
            elif src == "point_lines":
                want_pts[r.line_id] = tuple(vals)
    got_pts = {r.line_id: (r.x, r.y) for r in q.read_points(spark, table_dir).collect()}
    assert got_pts == want_pts
    got_bad = {(r.source, r.line_id): r.reason for r in q.bad_line_quarantine(spark, table_dir).collect()}
    assert got_bad == want_bad


def test_rect_tokens_kept(spark, data_root):
    table_dir = os.path.join(data_root, "sf0.01")
    want = {}
    for r in _table(data_root, "sf0.01", "box_lines").itertuples():
        fields, vals, reason = parse(r.line, 1, 4)
        if not reason:
            want[r.line_id] = (*vals, ",".join(fields[0:4]))
    got = {r.line_id: (r.x1, r.y1, r.x2, r.y2, r.raw) for r in q.read_rects(spark, table_dir).collect()}
    assert got == want


def test_line_file_report(spark, data_root):
    table_dir = os.path.join(data_root, "odd")
    got = {(r.source, r.file_name): tuple(r)[2:] for r in q.line_file_report(spark, table_dir).collect()}
    for src, (first, last) in NEEDED.items():
        df = _table(data_root, "odd", src)
        for fname, g in df.groupby("file_name"):
            good = [parse(line, first, last)[2] is None for line in g.line]
            bad_nos = [n for n, ok in zip(g.line_no, good) if not ok]
            texts = {line[:-1] if line.endswith("\r") else line for line, ok in zip(g.line, good) if ok}
            assert got[(src, fname)] == (len(g), sum(good), len(g) - sum(good), min(bad_nos) if bad_nos else None, len(texts))


def _rects(data_root, sf, name, first):
    out = []
    for r in _table(data_root, sf, name).itertuples():
        fields, vals, reason = parse(r.line, first, first + 3)
        if not reason:
            x1, y1, x2, y2 = vals
            out.append((r.line_id, fields[0] if first == 2 else None, ",".join(fields[first - 1:first + 3]),
                        min(x1, x2), min(y1, y2), max(x1, x2), max(y1, y2)))
    return out


def test_containment_join_job_and_lists(spark, data_root):
    table_dir = os.path.join(data_root, "odd")
    frames = _rects(data_root, "odd", "frame_lines", 2)
    pieces = _rects(data_root, "odd", "piece_lines", 2)
    want_lines, want_lists = {}, {}
    for lid, pid, raw, a, b, c, d in pieces:
        inside = sorted((fid, flid, fraw) for flid, fid, fraw, fa, fb, fc, fd in frames
                        if fa < a and fb < b and c < fc and d < fd)
        want_lines[lid] = (len(inside), "([" + raw + "]," + "".join(f"[{f[2]}]" for f in inside) + ")")
        want_lists[lid] = (pid, [(f[0], f[1]) for f in inside])
    got = {r.line_id: (r.match_count, r.line) for r in q.containment_join_job(spark, table_dir).collect()}
    assert got == want_lines
    got_lists = {r.line_id: (r.id, [tuple(c) for c in r.containers]) for r in q.keyed_containment_lists(spark, table_dir).collect()}
    assert got_lists == want_lists


def test_point_count_job(spark, data_root):
    table_dir = os.path.join(data_root, "odd")
    pts = []
    for r in _table(data_root, "odd", "point_lines").itertuples():
        _, vals, reason = parse(r.line, 1, 2)
        if not reason:
            pts.append(vals)
    px = pd.Series([p[0] for p in pts])
    py = pd.Series([p[1] for p in pts])
    want = {}
    for lid, _, raw, a, b, c, d in _rects(data_root, "odd", "box_lines", 1):
        n = int(((px > a) & (px < c) & (py > b) & (py < d)).sum())
        want[lid] = (n, f"([{raw}],{n})")
    got = {r.line_id: (r.point_count, r.line) for r in q.point_count_job(spark, table_dir).collect()}
    assert got == want
