"""What every filter of a chain removes, and what it costs, under every order of the filters.

A filter's failing documents are kept as sorted posting lists, one for each part of the
corpus and each range of ids. Merging the lists of a range gives the documents that any
set of filters removes together: each merge looks up the shorter list in the longer one,
where a search goes on from where the last one ended, and what is missing there is new.
Ranges do not overlap, so their sizes add up to those of a part, and all orders follow
from the sizes of the unions.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import reliable_checkpoint

#: Filters in the order of their bits: too short, repetitive, shouting, signs of code or
#: tables, and a copy of an earlier text.
FILTERS = "ABCDE"
#: Lists that are no filters: every document, and those that one would rather keep or lose.
_ALL, _GOOD, _TOXIC = len(FILTERS), len(FILTERS) + 1, len(FILTERS) + 2
#: Ids in one range; bounds what meets in a task.
RANGE_IDS = 1 << 14
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_SIGNS = re.compile(r"[#$%&*|]")


def failures(text: str) -> int:
    """The bits of the filters that a text fails on its own.

    A: under 200 words; B: under half of its words are distinct; C: over 3% of its
    characters are A-Z; D: it holds one of ``#$%&*|``.
    """
    raw = text.encode()
    words = raw.split()
    capitals = len(raw) - len(raw.translate(None, _CAPITALS))
    failed = (len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * capitals > 3 * len(text), _SIGNS.search(text) is not None)
    return sum(bit << i for i, bit in enumerate(failed))


def marked_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(part, doc_id, marks int)`` for ``docs(doc_id, text, lang)``: the bits of the filters
    that each document fails, and of its labels in ``labels(doc_id, quality, toxic)``.

    A null text counts as empty and a null language as ''. Rows without an id are left out.
    """

    @F.pandas_udf("marks int, digest binary")
    def judge(texts: pd.Series) -> pd.DataFrame:
        texts = [t or "" for t in texts]
        return pd.DataFrame({"marks": list(map(failures, texts)), "digest": [blake2b(t.encode(), digest_size=16).digest() for t in texts]})

    read = docs.filter("doc_id IS NOT NULL").select(F.coalesce("lang", F.lit("")).alias("part"), "doc_id", judge("text").alias("j"))
    judged = reliable_checkpoint(read.select("part", "doc_id", "j.*"))
    # Written on its own, so that Spark can split the join where one text has many copies.
    firsts = judged.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).filter("n > 1")
    copies = judged.join(reliable_checkpoint(firsts.select("digest", "first")), "digest", "left")
    known = labels.groupBy(F.col("doc_id").alias("labelled")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("bad"))
    joined = copies.join(known, F.col("doc_id") == F.col("labelled"), "left")
    bit = lambda condition, at: F.when(condition, 1 << at).otherwise(0)
    marks = F.col("marks") + bit(F.col("doc_id") > F.col("first"), 4) + (1 << _ALL) + bit(F.col("good"), _GOOD) + bit(F.col("bad"), _TOXIC)
    return joined.select("part", "doc_id", marks.alias("marks"))


def posting_lists(marked: DataFrame) -> DataFrame:
    """``(part, id_range, list int, ids binary)``: the sorted ids, as packed 64-bit integers,
    of each bit of ``marked(part, doc_id, marks)``.

    Rows that share an id in a part are one document with the marks of all of them.
    """

    def build(pdf: pd.DataFrame) -> pd.DataFrame:
        ids, at = np.unique(pdf["doc_id"].to_numpy("int64"), return_inverse=True)
        marks = np.zeros(len(ids), "int64")
        np.bitwise_or.at(marks, at, pdf["marks"].to_numpy("int64"))
        lists = [ids[marks >> i & 1 == 1].tobytes() for i in range(_TOXIC + 1)]
        return pd.DataFrame({"part": pdf["part"].iloc[0], "id_range": pdf["id_range"].iloc[0], "list": range(len(lists)), "ids": lists})

    ranged = marked.withColumn("id_range", F.floor(F.col("doc_id") / RANGE_IDS))
    return ranged.groupBy("part", "id_range").applyInPandas(build, "part string, id_range long, list int, ids binary")


def found_in(ids: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Which of the sorted ``ids`` are in the sorted ``among``.

    The keys come in order, so each binary search starts from the place of the last one.
    """
    if not len(among):
        return np.zeros(len(ids), bool)
    return among[np.minimum(np.searchsorted(among, ids), len(among) - 1)] == ids


def union_sizes(lists: list[np.ndarray]) -> np.ndarray:
    """For every set of filters, as a bit mask: how many documents fail one of them, and how
    many of these are good and toxic."""
    unions, sizes = [np.zeros(0, "int64")], np.zeros((1 << len(FILTERS), 3), "int64")
    for chosen in range(1, len(sizes)):
        first = (chosen & -chosen).bit_length() - 1
        rest = chosen & (chosen - 1)
        new = lists[first][~found_in(lists[first], unions[rest])]
        sizes[chosen] = sizes[rest] + [len(new), found_in(new, lists[_GOOD]).sum(), found_in(new, lists[_TOXIC]).sum()]
        unions.append(np.insert(unions[rest], np.searchsorted(unions[rest], new), new))
    return sizes


def _report(total: int, sizes: np.ndarray) -> Iterator[tuple]:
    """The rows of one part: every order of the filters, step by step."""
    every = len(sizes) - 1
    steps = []
    for order in permutations(range(len(FILTERS))):
        gone = 0
        for step, f in enumerate(order, 1):
            lost = sizes[gone | 1 << f] - sizes[gone]
            gone |= 1 << f
            steps.append((order, step, f, total - sizes[gone][0], *lost))
    share = [sum(s[4] for s in steps if s[2] == f) for f in range(len(FILTERS))]
    for order, step, f, kept, removed, good, toxic in steps:
        alone = sizes[every][0] - sizes[every ^ 1 << f][0]
        yield "".join(FILTERS[i] for i in order), step, kept, removed, sizes[1 << f][0] - removed, alone, good, toxic, share[f]


def audit(lists: DataFrame) -> DataFrame:
    """One row for each part, order of the filters and step, from :func:`posting_lists`.

    ``kept`` and ``removed`` count the documents after and at this step; ``redundant`` those
    that fail its filter but went earlier, ``unique_fails`` those that fail no other one;
    ``good_lost`` and ``toxic_lost`` the labelled ones among the removed. ``shapley`` is what
    the filter removes, summed over all orders. Without documents there are no rows.
    """

    def count(pdf: pd.DataFrame) -> pd.DataFrame:
        ids = [np.frombuffer(b, "int64") for b in pdf.sort_values("list")["ids"]]
        sizes = union_sizes(ids)
        sizes[0, 0] = len(ids[_ALL])  # no filter removes nothing: the place holds the total
        out = pd.DataFrame(sizes, columns=["documents", "good", "toxic"])
        return out.assign(part=pdf["part"].iloc[0], chosen=range(len(sizes)))

    def report(pdf: pd.DataFrame) -> pd.DataFrame:
        sizes = pdf.sort_values("chosen")[["documents", "good", "toxic"]].to_numpy("int64")
        total, sizes[0, 0] = int(sizes[0, 0]), 0
        rows = pd.DataFrame(_report(total, sizes), columns=names[1:])
        rows.insert(0, "part", pdf["part"].iloc[0])
        return rows

    schema = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
              "good_lost long, toxic_lost long, shapley long")
    names = [field.split()[0] for field in schema.split(", ")]
    ranges = lists.groupBy("part", "id_range").applyInPandas(count, "documents long, good long, toxic long, part string, chosen int")
    sums = ranges.groupBy("part", "chosen").agg(*(F.sum(c).alias(c) for c in ("documents", "good", "toxic")))
    return sums.groupBy("part").applyInPandas(report, schema)
