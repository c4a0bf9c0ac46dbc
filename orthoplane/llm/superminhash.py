"""Near-duplicate texts by the similarity of their word shingles, found with SuperMinHash.

Every shingle deals the slots of a signature out in an order of its own, and a slot keeps
the smallest rank, with a random fraction, that any shingle of the text gives it. As one
shingle never takes a rank twice, signatures estimate similarity with less variance than
independent hashes do, and as later ranks are larger, a text is done as soon as every slot
is taken at an earlier one. Texts that meet in a band of their signatures and agree in most
slots are likely links. Chains of likely links make clusters, and within a cluster links are
confirmed on the full sets. Both steps look for chains and not for all pairs: a text that is
reached once is not compared again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.frames import group_slices, whole_groups
from ..operators.components import connected_components
from ..session import reliable_checkpoint
from .batches import by_length
from .line_templates import _roughly_in

#: Two texts of similarity 0.8 share none of the bands in one of 20 million cases.
BANDS, BAND_SLOTS = 32, 4
SLOTS = BANDS * BAND_SLOTS
#: Agreeing slots below which texts count as no candidates. A pair of similarity 0.8 agrees in
#: 102, and in fewer than 76 in one of 30 million cases.
MIN_AGREEING = 76
#: Shingles whose ranks are drawn at a time, and words that a task remembers.
_BLOCK, _KNOWN = 1 << 15, 200_000
#: Texts of a band, and shingles of a cluster, that one block holds; two blocks meet in a task.
_BAND_ROWS, _CLUSTER_SHINGLES = 10_000, 1_000_000
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], "uint64")


def _mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every bit over all others."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


class WordHashes(dict):
    """The hash of each word, remembered."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _KNOWN:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def shingle_set(text: str | None, hashes: WordHashes, shingle: int = 4) -> np.ndarray:
    """The sorted 64-bit hashes of a text's distinct word shingles; of all its words together
    if they are fewer. A-Z count as a-z; words are runs of anything but ASCII white space."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, "uint64")
    values = _mix(np.fromiter(map(hashes.__getitem__, words), "uint64", len(words)))
    size = min(shingle, len(words))
    total = np.full(len(words) - size + 1, size, "uint64")
    for i in range(size):
        total = _mix(total * _ODD[i % len(_ODD)] + values[i : len(values) - size + 1 + i])
    return np.unique(total)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``SLOTS`` minima per set; all ones where a set is empty."""
    best = np.full((len(sets), SLOTS), ~np.uint64(0))
    if not sets:
        return best
    turns = np.arange(SLOTS, dtype="uint64") * _ODD[0]
    flat, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), list(map(len, sets)))
    for at in range(0, len(flat), _BLOCK):
        shingles, texts = flat[at : at + _BLOCK], owner[at : at + _BLOCK]
        places = np.tile(np.arange(SLOTS, dtype="uint8"), (len(shingles), 1))
        for rank in range(SLOTS):
            draw = _mix(shingles + turns[rank])
            # The next slot of each shingle's order, picked among those that it has not dealt out.
            pick = rank + ((draw & np.uint64(0xFFFFFFFF)) * np.uint64(SLOTS - rank) >> np.uint64(32)).astype("int64")
            rows = np.arange(len(shingles))
            slot = places[rows, pick]
            places[rows, pick] = places[:, rank]
            np.minimum.at(best, (texts, slot), np.uint64(rank << 32) | draw >> np.uint64(32))
            first, last = texts[0], texts[-1] + 1
            waiting = (best[first:last].max(axis=1) >= (rank + 1) << 32)[texts - first]
            if not waiting.any():
                break
            if waiting.mean() < 0.8:
                shingles, texts, places = shingles[waiting], texts[waiting], places[waiting]
    return best


def sketches(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``(doc_id, n_shingles, set_id long, bands array<long>, slots binary)`` for ``docs(doc_id, text)``.

    ``set_id`` is a hash of the whole set, ``slots`` has one byte of each minimum. Texts
    without words have no set: null ids and bands.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for pdf in by_length(batches):
            sets = [shingle_set(t, hashes, shingle) for t in pdf["text"]]
            minima = signatures(sets)
            keys = np.zeros((len(sets), BANDS), "uint64") + np.arange(BANDS, dtype="uint64")
            for i in range(BAND_SLOTS):
                keys = _mix(keys * _ODD[1] + minima[:, i::BAND_SLOTS])
            yield pd.DataFrame({
                "doc_id": pdf["doc_id"], "n_shingles": list(map(len, sets)), "set_id": [_set_id(s) for s in sets],
                "bands": list(keys.view("int64")), "slots": [m.tobytes() for m in minima.astype("uint8")]})

    # Bigint columns with nulls reach pandas as floats, so ids travel as text.
    made = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text").mapInPandas(
        run, "doc_id string, n_shingles long, set_id long, bands array<long>, slots binary")
    some = lambda c: F.when(F.col("n_shingles") > 0, F.col(c)).alias(c)
    return made.select(F.col("doc_id").cast(docs.schema["doc_id"].dataType).alias("doc_id"), "n_shingles", some("set_id"), some("bands"), some("slots"))


def _set_id(shingles: np.ndarray) -> int:
    return int.from_bytes(blake2b(shingles.tobytes(), digest_size=8).digest(), "big", signed=True)


def chained(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect whichever of ``n`` rows are connected by chains of near rows.

    ``near(i, rows)`` tells which of ``rows`` are near row ``i``.
    """
    links, left = [], np.arange(n)
    while len(left) > 1:
        reached, left = [int(left[0])], left[1:]
        while reached and len(left):
            i = reached.pop()
            hit = near(i, left)
            reached += (found := left[hit].tolist())
            links += [(i, j) for j in found]
            left = left[~hit]
    return links


def _in_blocks(rows: DataFrame, key: str, size: Column, most: int) -> DataFrame:
    """``(set_id, cell)``, so that any two rows of a ``key`` meet in a cell of two blocks.

    A block has rows of a total ``size`` of about ``most``; a key within that has one cell.
    """
    blocks = reliable_checkpoint(rows.groupBy(key).agg(F.ceil(F.sum(size) / most).cast("int").alias("blocks"), F.count("*").alias("n")).filter("n > 1"))
    block = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    held = rows.join(blocks, key).withColumn("block", block)
    held = held.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cell = F.xxhash64(key, F.least("block", "other"), F.greatest("block", "other"))
    return held.select("set_id", cell.alias("cell"))


def _linked(cells: DataFrame, values: DataFrame, nearness: Callable[[pd.Series], Callable]) -> DataFrame:
    """``(src, dst)``: chained rows of each of ``cells(set_id, cell)``, near by ``nearness``
    of what ``values(set_id, value)`` has for them."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in whole_groups(batches, ["cell"]):
            ids, values, links = pdf["set_id"].to_numpy("int64"), pdf["value"], []
            for rows in group_slices(pdf, ["cell"]):
                own = ids[rows]
                if len(own) > 1:
                    links += [(own[i], own[j]) for i, j in chained(len(own), nearness(values.iloc[rows]))]
            yield pd.DataFrame(links, columns=["src", "dst"], dtype="int64")

    held = cells.join(values, "set_id").repartition("cell").sortWithinPartitions("cell")
    return held.mapInPandas(run, "src long, dst long")


def _agreeing(slots: pd.Series):
    minima = np.frombuffer(b"".join(slots), "uint8").reshape(len(slots), SLOTS)
    return lambda i, rows: (minima[rows] == minima[i]).sum(axis=1) >= MIN_AGREEING


def _similar(percent: int):
    def of(shingles: pd.Series):
        sizes = shingles.str.len().to_numpy("int64") // 8
        names, codes = np.unique(np.frombuffer(b"".join(shingles), "int64"), return_inverse=True)
        ends, held = np.cumsum(sizes), np.zeros(len(names), "int32")

        def near(i: int, rows: np.ndarray) -> np.ndarray:
            own = codes[ends[i] - sizes[i] : ends[i]]
            held[own] = 1
            shared = np.add.reduceat(held[codes], ends - sizes)[rows]
            held[own] = 0
            return 100 * shared >= percent * (sizes[i] + sizes[rows] - shared)

        return near

    return of


def _shingles_of(wanted: DataFrame, docs: DataFrame, shingle: int) -> DataFrame:
    """``(set_id, label, n_shingles, shingles binary)`` of ``wanted(set_id, label, doc_id, n_shingles)``."""

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for pdf in by_length(batches):
            found = [shingle_set(t, hashes, shingle) for t in pdf["text"]]
            yield pd.DataFrame({"doc_id": pdf["doc_id"], "set_id": list(map(_set_id, found)), "shingles": [s.tobytes() for s in found]})

    slim = docs.filter("doc_id IS NOT NULL").select("doc_id", "text", F.xxhash64("doc_id").alias("_at"))
    near = _roughly_in(slim, wanted.select(F.xxhash64("doc_id").alias("_at")), "_at").select(F.col("doc_id").cast("string").alias("doc_id"), "text")
    read = near.mapInPandas(sets, "doc_id string, set_id long, shingles binary")
    found = wanted.withColumn("doc_id", F.col("doc_id").cast("string")).join(read, ["doc_id", "set_id"])
    return found.select("set_id", "label", "n_shingles", "shingles").dropDuplicates(["set_id"])


def near_duplicates(docs: DataFrame, shingle: int = 4, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs(doc_id, text)``.

    Texts are linked when the shingles that they share are ``percent`` of those that either
    has; ``component_id`` is the smallest doc_id that a text reaches over links, and the
    document of that id is the one to keep. Null texts and texts without words are linked
    with nothing. Rows without an id are linked with nothing either and stay. Rows that
    share an id and a text stay repeated. Other columns are ignored.
    """
    marked = reliable_checkpoint(sketches(docs, shingle))
    sets = marked.filter("doc_id IS NOT NULL AND set_id IS NOT NULL")
    classes = reliable_checkpoint(sets.groupBy("set_id").agg(
        F.min("doc_id").alias("first"), F.max("n_shingles").alias("n_shingles"), F.any_value("bands").alias("bands"), F.any_value("slots").alias("slots")))
    nodes = classes.select(F.col("set_id").alias("id"))
    banded = classes.select("set_id", F.explode("bands").alias("band"))
    likely = _linked(_in_blocks(banded, "band", F.lit(1), _BAND_ROWS), classes.select("set_id", F.col("slots").alias("value")), _agreeing)
    clusters = connected_components(nodes, likely).select(F.col("id").alias("set_id"), "label")
    shared = clusters.groupBy("label").count().filter("count > 1").select("label")
    wanted = clusters.join(shared, "label").join(classes.select("set_id", "n_shingles", F.col("first").alias("doc_id")), "set_id")
    texts = reliable_checkpoint(_shingles_of(reliable_checkpoint(wanted), docs, shingle))
    links = _linked(_in_blocks(texts, "label", F.col("n_shingles"), _CLUSTER_SHINGLES), texts.select("set_id", F.col("shingles").alias("value")), _similar(percent))
    labels = connected_components(nodes, links).select(F.col("id").alias("set_id"), "label")

    placed = classes.select("set_id", "first").join(labels, "set_id")
    named = placed.join(placed.groupBy("label").agg(F.min("first").alias("component_id")), "label").select("set_id", "component_id")
    out = marked.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.col("set_id")).alias("set_id")).join(named, "set_id", "left")
    component = F.coalesce("component_id", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))
