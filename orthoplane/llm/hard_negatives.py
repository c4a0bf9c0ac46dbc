"""Hard negatives for contrastive training: rows of another label that an anchor scores
nearly as high as one of its positives, found with STR-packed R-trees.

Vectors become integers, so scores are exact. They are dealt out to trees of bounded size.
A tree sorts its vectors by one coordinate after the other and tiles them into leaves; the
box around a node bounds each coordinate's share of an inner product, and so the score of
all that it holds. A search takes the most promising node first. It skips boxes outside the
window of scores and those that cannot reach the k-th best row found so far.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import reliable_checkpoint

LEAF_ROWS, FANOUT = 64, 8
#: Vectors of one tree, and anchors that search it in one task.
TREE_ROWS, BLOCK_ANCHORS = 8_192, 8_192


def tiles(x: np.ndarray, leaf_rows: int = LEAF_ROWS) -> list[np.ndarray]:
    """The rows of ``x`` in sort-tile-recursive order, one array of positions per leaf.

    Coordinates are taken from the one that spreads most; each cuts a tile into as many
    slabs as the leaves that are left need in every remaining coordinate.
    """
    by_spread = np.argsort(-x.std(axis=0), kind="stable") if len(x) else []

    def tile(rows: np.ndarray, depth: int) -> Iterator[np.ndarray]:
        leaves = -(-len(rows) // leaf_rows)
        if leaves <= 1 or depth == len(by_spread):
            yield from np.array_split(rows, max(1, leaves))
            return
        slabs = int(np.ceil(leaves ** (1 / (len(by_spread) - depth)) - 1e-9))
        rows = rows[np.argsort(x[rows, by_spread[depth]], kind="stable")]
        for slab in np.array_split(rows, slabs):
            yield from tile(slab, depth + 1)

    return list(tile(np.arange(len(x)), 0)) if len(x) else []


class Tree:
    """An R-tree over integer vectors, packed once. ``ids`` and ``labels`` describe its rows."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, x: np.ndarray):
        leaves = tiles(x)
        order = np.concatenate(leaves) if leaves else np.zeros(0, "int64")
        self.ids, self.labels, self.x = ids[order], labels[order], x[order]
        ends = np.cumsum([0, *map(len, leaves)])
        #: Nodes of all levels, leaves first: the rows or nodes below each one.
        self.below = [range(a, b) for a, b in zip(ends, ends[1:])]
        self.leaves = len(leaves)
        low = [self.x[r.start : r.stop].min(axis=0) for r in self.below]
        high = [self.x[r.start : r.stop].max(axis=0) for r in self.below]
        start, stop = 0, len(self.below)
        while stop - start > 1:
            for at in range(start, stop, FANOUT):
                end = min(at + FANOUT, stop)
                self.below.append(range(at, end))
                low.append(np.min(low[at:end], axis=0))
                high.append(np.max(high[at:end], axis=0))
            start, stop = stop, len(self.below)
        self.low, self.high = np.array(low).reshape(-1, x.shape[1]), np.array(high).reshape(-1, x.shape[1])

    def intervals(self, anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and the largest inner product with ``anchor`` that each node's box allows."""
        up, down = np.maximum(anchor, 0), np.minimum(anchor, 0)
        return self.low @ up + self.high @ down, self.high @ up + self.low @ down


class Search:
    """The searches of one anchor in one tree; scores of opened leaves are kept between them."""

    def __init__(self, tree: Tree, anchor_id: int, label: int, anchor: np.ndarray):
        self.tree, self.id, self.label, self.anchor = tree, anchor_id, label, anchor
        self.least, self.most = tree.intervals(anchor)
        self.scores: dict[int, np.ndarray] = {}

    def best(self, k: int, same_label: bool, lowest: float = -np.inf, highest: float = np.inf) -> list[tuple[int, int]]:
        """``(score, id)`` of the first ``k`` other rows, by score and then by smaller id, that
        have the anchor's label or another one and score from ``lowest`` to ``highest``."""
        tree, found = self.tree, []  # a heap with the worst row on top
        queue = [(-self.most[-1], len(tree.below) - 1)] if tree.below else []
        while queue:
            bound, node = heapq.heappop(queue)
            if len(found) == k and -bound < found[0][0]:
                break
            rows = tree.below[node]
            if node >= tree.leaves:
                for n in rows:
                    if self.most[n] >= lowest and self.least[n] <= highest:
                        heapq.heappush(queue, (-self.most[n], n))
                continue
            part = slice(rows.start, rows.stop)
            if node not in self.scores:
                self.scores[node] = tree.x[part] @ self.anchor
            scores = self.scores[node]
            fits = (scores >= lowest) & (scores <= highest) & ((tree.labels[part] == self.label) == same_label)
            if len(found) == k:
                fits &= scores >= found[0][0]
            for i in np.flatnonzero(fits):
                row_id = int(tree.ids[rows.start + i])
                if row_id == self.id:
                    continue
                entry = (int(scores[i]), -row_id)
                if len(found) < k:
                    heapq.heappush(found, entry)
                elif entry > found[0]:
                    heapq.heapreplace(found, entry)
        return [(score, -row_id) for score, row_id in sorted(found, reverse=True)]


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    x = np.zeros((len(vectors), width), "int64")
    for row, v in zip(x, vectors):
        row[: len(v)] = v
    # Sums of products below 2**53 are exact, and far faster, in double precision.
    return x.astype("float64") if len(x) and width * float(np.abs(x).max()) ** 2 < 2**53 else x


def _searched(anchors: DataFrame, trees: DataFrame, width: int, search, schema: str) -> DataFrame:
    """The rows that ``search(Search, row of anchors)`` yields for each anchor in each tree."""

    def run(asking: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asking) and len(held):
            tree = Tree(held["vec_id"].to_numpy("int64"), held["label"].to_numpy("int64"), _matrix(held["vector"], width))
            x = _matrix(asking["vector"], width)
            if x.dtype != tree.x.dtype:
                x = x.astype("int64")
                tree = Tree(tree.ids, tree.labels, tree.x.astype("int64"))
            for row, anchor in zip(asking.itertuples(), x):
                out += search(Search(tree, row.vec_id, row.label, anchor), row)
        return pd.DataFrame(out, columns=[field.split()[0] for field in schema.split(", ")])

    return anchors.groupBy("tree", "block").cogroup(trees.groupBy("tree", "block")).applyInPandas(run, schema)


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10,
    window: tuple[int, int] = (30, 90), scale: int = 256,
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    ``vectors`` and ``anchors`` hold ``(vec_id long, label int, embedding)``. Components
    count as ``floor(scale * x)``, and scores are inner products of these integers; higher
    ones come first, ties by smaller id. An anchor's positives are its first ``positives``
    other rows of its label. For each, the result has the first ``negatives`` rows of other
    labels whose score is ``window`` percent of the positive's, both ends included; so a
    negative positive score has none.

    Rows with a null id, label or vector, or with a null or non-finite component, take no
    part; repeated rows count once. Shorter vectors count as filled up with zeros. Scores
    must fit 64 bits. Empty tables give no rows.
    """
    sound = "vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL AND forall(embedding, v -> v IS NOT NULL AND abs(v) < double('inf'))"
    whole = F.transform("embedding", lambda v: F.floor(v.cast("double") * scale))
    usable = lambda df: df.filter(sound).select(F.col("vec_id").cast("long"), F.col("label").cast("int"), whole.alias("vector")).distinct()
    rows, asking = reliable_checkpoint(usable(vectors)), reliable_checkpoint(usable(anchors))
    count, width = rows.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    asked, longest = asking.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    width, trees, blocks = max(width, longest, 1), -(-count // TREE_ROWS) or 1, -(-asked // BLOCK_ANCHORS) or 1
    among = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = rows.select("*", among(trees).alias("tree"), each(blocks).alias("block"))
    spread = lambda df: df.select("*", each(trees).alias("tree"), among(blocks).alias("block"))

    def nearest(search: Search, row) -> Iterator[tuple]:
        for score, row_id in search.best(positives, same_label=True):
            yield row.vec_id, row_id, score

    def windowed(search: Search, row) -> Iterator[tuple]:
        for positive, score in zip(row.positive_ids, row.positive_scores):
            # Whole numbers n with low * score <= 100 * n <= high * score.
            lowest, highest = -(-window[0] * int(score) // 100), window[1] * int(score) // 100
            if lowest <= highest:
                for found, row_id in search.best(negatives, False, lowest, highest):
                    yield row.vec_id, positive, score, row_id, found

    first = lambda df, by, score, other, n: df.withColumn("rank", F.row_number().over(
        Window.partitionBy(*by).orderBy(F.desc(score), other))).filter(F.col("rank") <= n)
    near = _searched(spread(asking), rows, width, nearest, "anchor_id long, positive_id long, positive_score long")
    near = first(near, ["anchor_id"], "positive_score", "positive_id", positives)
    lists = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_list(F.struct("rank", "positive_id", "positive_score"))).alias("p"))
    known = asking.join(lists, "vec_id").select("vec_id", "label", "vector", F.col("p.positive_id").alias("positive_ids"), F.col("p.positive_score").alias("positive_scores"))
    hits = _searched(spread(reliable_checkpoint(known)), rows, width, windowed,
                     "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    hits = first(hits, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return hits.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
