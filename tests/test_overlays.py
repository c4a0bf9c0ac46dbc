"""Overlaps, gaps, service areas, strips and per-file results against plain NumPy versions."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from orthoplane.functions.frames import whole_groups

#: Made-up rectangles on a small lattice: x1, y1, x2, y2 in any corner order.
ZONES = [(0, 0, 10, 10), (10, 0, 20, 10), (24, 0, 20, -4), (40, 40, 44, 44), (5, 5, 5, 9), (30, 0, 36, 6)]
BOXES = [(2, 2, 8, 8), (3, 3, 4, 20), (0, 4, 2, 6), (30, 0, 33, 3), (36, 6, 33, 3), (40, 40, 44, 44), (12, -5, 13, 50), (7, 7, 7, 30)]
#: In a merged zone, on the edge between two, on an outer edge, on a corner contact, in no zone.
SPOTS = [(1.0, 1.0), (10.0, 5.0), (0.0, 5.0), (20.0, 0.0), (-3.0, 0.0), (41.0, 41.0), (41.0, 41.0), (10.0, 10.0), (None, 1.0)]


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    for name, key, rows in (("zones", "zone_id", ZONES), ("boxes", "box_id", BOXES)):
        pd.DataFrame(np.array(rows, float), columns=["x1", "y1", "x2", "y2"]).rename_axis(key).reset_index().to_parquet(folder / f"{name}.parquet")
    pd.DataFrame(SPOTS, columns=["x", "y"]).rename_axis("spot_id").reset_index().to_parquet(folder / "spots.parquet")
    return str(folder)


def pieces(cells: np.ndarray) -> list[set]:
    """Groups of true cells that share an edge."""
    left, out = set(map(tuple, np.argwhere(cells))), []
    while left:
        group, reached = set(), [left.pop()]
        while reached:
            i, j = reached.pop()
            group.add((i, j))
            for cell in ((i + 1, j), (i - 1, j), (i, j + 1), (i, j - 1)):
                if cell in left:
                    left.remove(cell)
                    reached.append(cell)
        out.append(group)
    return out


def raster(rects) -> np.ndarray:
    """Unit cells of the plane from -10 to 60 that ``rects`` cover."""
    cells = np.zeros((70, 70), bool)
    for x1, y1, x2, y2 in rects:
        cells[min(x1, x2) + 10 : max(x1, x2) + 10, min(y1, y2) + 10 : max(y1, y2) + 10] = True
    return cells


def test_a_large_group_is_put_together_once(monkeypatch):
    joined, concat = [], pd.concat
    monkeypatch.setattr(pd, "concat", lambda frames, **kw: joined.append(sum(map(len, frames))) or concat(frames, **kw))
    batches = [pd.DataFrame({"g": [g] * 10}) for g in [1, *[2] * 30, 3]]
    assert [len(pdf) for pdf in whole_groups(iter(batches), ["g"])] == [10, 300, 10] and sum(joined) == 320


def lines(spark, rows):
    """A line table from made-up ``(file, text)`` rows."""
    numbered = [(i, name, i + 1, text) for i, (name, text) in enumerate(rows)]
    return spark.createDataFrame(numbered, "line_id long, file_name string, line_no long, line string")
