"""Near-duplicate texts by SimHash fingerprints, found by hashing Hamming balls.

A fingerprint holds, bit by bit, the majority over the hashes of a text's word shingles.
Two fingerprints at most ``r`` bits apart always share a value that is at most ``r // 2``
bits from one and ``r - r // 2`` from the other. So every distinct fingerprint emits all
values in its half-radius ball, one shuffle brings equal values together, and whoever
meets there is linked to one member of the meeting instead of to each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..session import reliable_checkpoint

_SEED = 42
#: For each byte, its eight bits spread over the eight bytes of one integer, so that adding
#: up to 255 of these counts all bits at once.
_SPREAD = np.unpackbits(np.arange(256, dtype="uint8")[:, None], axis=1).view("uint64").ravel()


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The 64-bit fingerprint of one text, as a signed integer; 0 without any word.

    A-Z are lower-cased, words are runs of anything but ASCII white space, and a text of
    fewer words than a shingle has one shingle of all its words.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    stops = ends[min(shingle, len(words)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], _SEED) for a, b in zip(starts, stops)], "uint64")
    spread = _SPREAD[hashes.astype(">u8").view("uint8").reshape(-1, 8)]
    counts = np.add.reduceat(spread, np.arange(0, len(hashes), 255), axis=0)
    ones = counts.view("uint8").sum(axis=0, dtype="int64")
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``(doc_id, fingerprint long)`` for every row of ``docs(doc_id, text)``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            values = [fingerprint(t, shingle) for t in pdf["text"]]
            yield pd.DataFrame({"doc_id": pdf["doc_id"], "fingerprint": np.array(values, "int64")})

    # Bigint columns with nulls reach pandas as floats, so ids travel as text.
    ids = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text")
    found = ids.mapInPandas(run, "doc_id string, fingerprint long")
    return found.select(F.col("doc_id").cast(docs.schema["doc_id"].dataType).alias("doc_id"), "fingerprint")


def _ball(radius: int) -> list[int]:
    """All 64-bit masks of at most ``radius`` bits, the fewest bits first, as signed integers."""
    masks = [sum(1 << b for b in bits) for n in range(radius + 1) for bits in combinations(range(64), n)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def linked_fingerprints(distinct: DataFrame, max_distance: int = 2) -> DataFrame:
    """Edges ``(src, dst)`` between values of ``distinct(fingerprint)`` that connect all
    pairs at most ``max_distance`` bits apart, directly or over other such pairs."""
    near, far = max_distance // 2, max_distance - max_distance // 2
    masks, inner = _ball(far), len(_ball(near))
    variants = distinct.select("fingerprint", F.posexplode(F.array(*map(F.lit, masks))).alias("i", "mask")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("variant"), (F.col("i") < inner).alias("near")
    )
    # A meeting holds at most one fingerprint for each mask, however many texts there are.
    hub = F.min(F.when(F.col("near"), F.col("fingerprint"))).over(Window.partitionBy("variant"))
    met = variants.select("fingerprint", hub.alias("hub")).filter("hub != fingerprint").distinct()
    apart = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("hub")))
    return met.filter(apart <= max_distance).select(F.col("fingerprint").alias("src"), F.col("hub").alias("dst"))


def near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """``(doc_id, fingerprint long, component_id)`` for every row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest doc_id that a text reaches over links of at most
    ``max_distance`` differing bits. Other columns of ``docs`` are ignored. A null text
    counts as empty; texts without words share fingerprint 0; a row with a null doc_id
    gets a component but never names one. Repeated rows stay repeated.
    """
    marked = reliable_checkpoint(fingerprints(docs, shingle))
    classes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    nodes = classes.select(F.col("fingerprint").alias("id"))
    found = connected_components(nodes, linked_fingerprints(classes.select("fingerprint"), max_distance))
    labelled = classes.join(found, F.col("fingerprint") == F.col("id"))
    smallest = labelled.groupBy("label").agg(F.min("first").alias("component_id"))
    named = labelled.select("fingerprint", "label").join(smallest, "label").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
