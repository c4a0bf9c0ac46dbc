"""Mixing sources to target weights by fitting each source's word budget exactly.

Documents of one source and one length are interchangeable, so a source is a histogram of
lengths. It is taken whole as often as its budget allows; an even share of every length
follows; and a bounded knapsack over the lengths that are left spends the rest to the
word where the lengths permit. Which documents of a length are taken is decided by a
seeded hash.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import reliable_checkpoint

WORDS = r"[^\x20\x09-\x0D]+"
#: Words of a budget that are left to the knapsack; more is spent on the longest documents first.
KNAPSACK_WORDS = 65_536
#: Documents of one source and length that are ranked in one sort.
RANKED_ROWS = 50_000


def fill(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many of ``counts`` documents to take of each size so that their words come as
    close to ``budget`` as possible without passing it."""
    taken = np.zeros(len(sizes), "int64")
    reach = np.zeros(budget + 1, bool)
    reach[0] = True
    step = np.full(budget + 1, -1)
    items: list[tuple[int, int]] = []
    for i, (size, count) in enumerate(zip(sizes.tolist(), counts.tolist())):
        many = 1
        while count > 0 and size * min(many, count) <= budget and not reach[budget]:
            many = min(many, count)
            new = np.zeros_like(reach)
            new[size * many :] = reach[: budget + 1 - size * many]
            new &= ~reach
            step[new] = len(items)
            items.append((i, many))
            reach |= new
            count, many = count - many, many * 2
    left = int(np.flatnonzero(reach)[-1])
    while left:
        i, many = items[step[left]]
        taken[i] += many
        left -= int(sizes[i]) * many
    return taken


def take_by_size(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """Documents to take of each size for ``budget`` words, less than all of them hold."""
    total = int((sizes * counts).sum())
    taken = np.array([c * budget // total for c in counts.tolist()], "int64")
    left = budget - int((sizes * taken).sum())
    for i in np.argsort(-sizes):
        if left <= KNAPSACK_WORDS:
            break
        more = min(int(counts[i] - taken[i]), (left - KNAPSACK_WORDS) // int(sizes[i]))
        taken[i] += more
        left -= more * int(sizes[i])
    return taken + fill(sizes, counts - taken, left)


def _fit(pdf: pd.DataFrame) -> pd.DataFrame:
    """The plan of one source: its lengths, each with whole copies and documents taken once more."""
    pdf = pdf.sort_values("size", ignore_index=True)  # the same lengths get the same plan
    sizes, counts = pdf["size"].to_numpy("int64"), pdf["docs"].to_numpy("int64")
    total, target = int((sizes * counts).sum()), float(pdf["target"].iloc[0])
    budget = round(target)
    whole = budget // total
    return pdf.assign(whole=whole, extra=take_by_size(sizes, counts, budget - whole * total))[["source", "size", "docs", "whole", "extra"]]


def _numbered(sources: DataFrame) -> DataFrame:
    """``sources`` with ``place``, the position of each in code point order, null last."""
    key = [F.col("source").isNull(), F.col("source")]
    ranged = reliable_checkpoint(sources.repartitionByRange(*key).withColumn("part", F.spark_partition_id()))
    before, offset = {}, 0
    for row in ranged.groupBy("part").count().orderBy("part").collect():  # one row per partition
        before[row["part"]], offset = offset, offset + row["count"]
    if not before:
        return ranged.drop("part").withColumn("place", F.lit(0))
    start = F.create_map(*[F.lit(x) for pair in before.items() for x in pair])[F.col("part")]
    within = F.row_number().over(Window.partitionBy("part").orderBy(*key)) - 1
    return ranged.select("source", "source_size", (start + within).alias("place"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """``(source, source_size, target)`` from ``sizes(source, size)``.

    Sources in code point order, null last, get ``weights`` in turn and share all words by
    them. A target stops at ``max_repeats`` times its source; what is over is shared by the
    others in the same way.
    """
    sources = _numbered(sizes.groupBy("source").agg(F.sum("size").cast("long").alias("source_size")))
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("place") % len(weights) + 1).cast("int"))
    sources = reliable_checkpoint(sources.select("source", "source_size", weight.alias("weight")))
    level, most = 0.0, F.col("source_size") * float(max_repeats)
    while True:  # the words per weight rise until no further source is full
        full = most <= F.col("weight") * level
        at = sources.agg(F.sum("source_size"), F.sum(F.when(full, most)), F.sum(F.when(~full, F.col("weight")))).first()
        higher = ((at[0] or 0) - (at[1] or 0.0)) / at[2] if at[2] else level
        if higher <= level:
            break
        level = higher
    return sources.select("source", "source_size", F.least(most, F.col("weight") * level).alias("target"))


def mix(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_repeats: int = 3, seed: int = 17) -> DataFrame:
    """``(doc_id, source, size, source_size, target, copies)`` for every row of
    ``docs(doc_id, text, source)``.

    ``size`` counts words (null text: 0) and ``copies`` is how often the mix takes the
    document; documents without words are never taken. Null is a source of its own.
    Repeated rows count and are taken one by one; the same rows and seed give the same
    mix in any order and partitioning.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long")
    rows = reliable_checkpoint(docs.select("doc_id", "source", size.alias("size")))
    targets = reliable_checkpoint(source_targets(rows, weights, max_repeats))
    lengths = rows.filter("size > 0").groupBy("source", "size").agg(F.count("*").alias("docs"))
    budgets = lengths.join(targets.select(F.col("source").alias("_source"), "target"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    plan = budgets.groupBy("source").applyInPandas(_fit, f"source {docs.schema['source'].dataType.simpleString()}, size long, docs long, whole long, extra long")
    plan = reliable_checkpoint(plan.withColumnsRenamed({"source": "_source", "size": "_size"}))
    planned = rows.join(plan, F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size")), "left")
    # Large groups are ranked in cells of the hash's range; whole cells come before a document's own.
    order = F.xxhash64(F.col("doc_id"), F.lit(seed))
    cells = F.ceil(F.col("docs") / RANKED_ROWS)
    planned = planned.select("doc_id", "source", "size", "whole", "extra", order.alias("order"),
                             F.floor((F.shiftrightunsigned(order, 11) / float(1 << 53)) * cells).alias("cell"))
    full = planned.filter("extra > 0").groupBy("source", "size", "cell").count()
    earlier = Window.partitionBy("source", "size").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    full = full.select(F.col("source").alias("_source"), F.col("size").alias("_size"), F.col("cell").alias("_cell"),
                       F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before")).filter("before > 0")
    at = F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size")) & (F.col("cell") == F.col("_cell"))
    rank = F.row_number().over(Window.partitionBy("source", "size", "cell").orderBy("order", "doc_id"))
    ranked = planned.join(full, at, "left").withColumn("rank", rank + F.coalesce("before", F.lit(0)))
    copies = F.coalesce(F.col("whole") + (F.col("rank") <= F.col("extra")).cast("long"), F.lit(0))
    chosen = ranked.select("doc_id", "source", "size", copies.alias("copies"))
    facts = targets.withColumnRenamed("source", "_source")
    return chosen.join(facts, F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", "source", "size", "source_size", "target", "copies")
