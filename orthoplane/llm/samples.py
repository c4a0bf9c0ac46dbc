"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str = "doc_id", folds: int = 5):
    """The fold of a document: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int, seed: int = 11) -> DataFrame:
    """``(text, label int)`` of at most ``rows`` labelled documents, chosen by a seeded hash.

    ``labels(doc_id, label)`` without nulls counts; of a repeated doc_id any one row is
    used. The ids of the sample are the only thing broadcast.
    """
    chosen = labels.dropna().dropDuplicates(["doc_id"]).orderBy(F.xxhash64(F.col("doc_id"), F.lit(seed)), "doc_id").limit(rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", F.col("label").cast("int").alias("label"))), "doc_id")
    return texts.select("text", "label")
