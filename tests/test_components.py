"""Connected components against graphs whose components are known."""

from __future__ import annotations

import pytest

from orthoplane.operators import components as C


@pytest.mark.parametrize(("contract_rows", "contract"), [(C.CONTRACT_ROWS, True), (1, True), (1, False)])
def test_components(spark, monkeypatch, contract_rows, contract):
    monkeypatch.setattr(C, "CONTRACT_ROWS", contract_rows)
    # Made-up graph: a path 0..9 with shuffled ids, a triangle, and isolated nodes.
    path = [7, 3, 9, 0, 5, 8, 1, 6, 2, 4]
    edges = [(a, b) for a, b in zip(path, path[1:])] + [(20, 21), (21, 22), (22, 20), (30, 30), (40, None)]
    nodes = spark.createDataFrame([(i,) for i in list(range(10)) + [20, 21, 22, 30, 40]], "id long")
    e = spark.createDataFrame(edges, "src long, dst long")
    got = {r.id: r.label for r in C.connected_components(nodes, e, contract).collect()}
    assert got == {**{i: 0 for i in range(10)}, 20: 20, 21: 20, 22: 20, 30: 30, 40: 40}


def test_long_path_spread_over_tasks(spark):
    """A 300-node path with descending ids, its edges dealt over many tasks."""
    n = 300
    nodes = spark.range(n)
    edges = spark.range(n - 1).selectExpr(f"{n - 1} - id AS src", f"{n - 2} - id AS dst").repartition(24)
    got = C.connected_components(nodes, edges)
    assert [r.label for r in got.select("label").distinct().collect()] == [0]
    assert got.count() == n


def test_no_edges(spark):
    empty = spark.createDataFrame([], "src long, dst long")
    got = C.connected_components(spark.range(3), empty)
    assert sorted((r.id, r.label) for r in got.collect()) == [(0, 0), (1, 1), (2, 2)]


def test_graph_that_fits_a_task_needs_no_rounds(spark, monkeypatch):
    monkeypatch.setattr(C, "_linked_to_smallest", None)
    edges = spark.range(299).selectExpr("299 - id AS src", "298 - id AS dst").repartition(24)
    assert C.connected_components(spark.range(300), edges).filter("label != 0").isEmpty()
