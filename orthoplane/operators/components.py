"""Connected components of a graph held as DataFrames.

Edges are rewritten until every component is a star around its smallest id. Each round
first contracts runs of edges inside the tasks that hold them, which collapses chains
without a shuffle, and then links neighbours across tasks: the neighbours above a node
move to the smallest node next to it, and so do the ones below it (the "large star" and
"small star" steps). The rounds end when the edges are stars, at any size and for any
numbering of the nodes. Edges are checkpointed each round to cut the lineage.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import reliable_checkpoint

#: Edges contracted together inside a task; bounds the task's memory, not the graph.
CONTRACT_ROWS = 2_000_000


def smallest_reachable(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids of the edges and, for each, the smallest id they connect it to."""
    ids, at = np.unique(np.concatenate([src, dst]), return_inverse=True)
    a, b = at[: len(src)], at[len(src) :]
    root = np.arange(len(ids))
    while True:
        ra, rb = root[a], root[b]
        apart = ra != rb
        if not apart.any():
            return ids, ids[root]
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while not np.array_equal(up := root[root], root):
            root = up


def _contract(batches):
    held: list[pd.DataFrame] = []

    def stars():
        edges = pd.concat(held, ignore_index=True)
        ids, roots = smallest_reachable(edges["src"].to_numpy(), edges["dst"].to_numpy())
        moved = ids != roots
        return pd.DataFrame({"src": ids[moved], "dst": roots[moved]})

    for pdf in batches:
        held.append(pdf)
        if sum(map(len, held)) >= CONTRACT_ROWS:
            yield stars()
            held.clear()
    if held:
        yield stars()


def _contracted(edges: DataFrame) -> DataFrame:
    """The edges contracted where they lie, and what is left once more in as few tasks as can hold it."""
    near = reliable_checkpoint(edges.mapInPandas(_contract, schema="src long, dst long"))
    tasks = near.count() // CONTRACT_ROWS + 1
    return reliable_checkpoint(near.coalesce(tasks).mapInPandas(_contract, schema="src long, dst long"))


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node has one edge down at most, and only nodes without one are centres."""
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("src").alias("id"), F.lit(1).alias("down"), F.lit(0).alias("centre")),
        F.struct(F.col("dst").alias("id"), F.lit(0).alias("down"), F.lit(1).alias("centre")),
    )).alias("e")).select("e.*")
    seen = ends.groupBy("id").agg(F.sum("down").alias("down"), F.max("centre").alias("centre"))
    return seen.filter((F.col("down") > 1) | ((F.col("down") == 1) & (F.col("centre") == 1))).isEmpty()


def _linked_to_smallest(edges: DataFrame) -> DataFrame:
    """One large-star and one small-star step over edges with ``src > dst``."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    low = both.groupBy("src").agg(F.min("dst").alias("low")).select("src", F.least("src", "low").alias("low"))
    large = both.filter(F.col("dst") > F.col("src")).join(low, "src").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
    large = large.distinct()
    below = large.groupBy("src").agg(F.min("dst").alias("low"))
    small = large.join(below, "src").filter(F.col("dst") != F.col("low")).select(F.col("dst").alias("src"), F.col("low").alias("dst"))
    return small.unionByName(below.select("src", F.col("low").alias("dst"))).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame, contract: bool = True) -> DataFrame:
    """``(id, label)`` for every node of ``nodes(id)`` given undirected ``edges(src, dst)``.

    ``label`` is the smallest id in the node's component. Edges with a null end are
    ignored; a node without edges is its own component. Without ``contract`` only DataFrame
    functions run, in more rounds where chains are long.
    """
    settled = _contracted if contract else reliable_checkpoint
    links = edges.select(F.col("src").cast("long").alias("src"), F.col("dst").cast("long").alias("dst"))
    down = links.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"), (F.col("src") != F.col("dst")).alias("apart"))
    stars = settled(down.filter("apart").select("src", "dst"))
    while not _are_stars(stars):
        stars = settled(_linked_to_smallest(stars))
    found = stars.select(F.col("src").alias("id"), F.col("dst").alias("_low"))
    return nodes.select("id").distinct().join(found, "id", "left").select("id", F.coalesce("_low", "id").alias("label"))
