"""Toxicity severity by cumulative-link ordinal regression on sparse text features.

A text's features are its distinct words and their beginnings. One weight per feature is
shared by all grades; ordered thresholds split the weighted sum into grades, and the
expected severity is the sum of the probabilities of reaching each grade.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import reliable_checkpoint
from .samples import labelled_sample

_WORDS = re.compile(r"\w+")
_PREFIXES = (4, 5, 6, 7)
#: Words whose features in the model a task remembers.
_KNOWN = 200_000


def words_of(text: str | None) -> set[str]:
    """A text's distinct words in lower case."""
    return set(_WORDS.findall((text or "").lower()))


def features_of(word: str) -> set[int]:
    """Hashes of a word and of its beginnings."""
    parts = [word[:n] + "*" for n in _PREFIXES if len(word) > n]
    return {crc32(part.encode("utf-8", "replace")) for part in (word, *parts)}


def features(text: str | None) -> set[int]:
    """The features of all words of a text."""
    return set().union(*map(features_of, words_of(text)))


@dataclass
class SeverityModel:
    """``weights`` by feature, and the thresholds of grades 1, 2, ... in order."""

    weights: dict[int, float]
    thresholds: np.ndarray

    def reached(self, sums: np.ndarray) -> np.ndarray:
        """For each weighted sum, the probability of reaching each grade."""
        return 1 / (1 + np.exp(-np.clip(sums[:, None] - self.thresholds, -50, 50)))

    def sums(self, texts: Iterable[str | None]) -> np.ndarray:
        """The weighted sum of each text; words and their beginnings count once in a text."""
        weighted = self._weighted
        return np.array([sum(map(self.weights.get, set().union(*map(weighted, words_of(t))))) for t in texts], "float64")

    @cached_property
    def _weighted(self) -> Callable[[str], tuple[int, ...]]:
        return lru_cache(_KNOWN)(lambda word: tuple(features_of(word) & self.weights.keys()))


def train(rows: np.ndarray, cols: np.ndarray, grades: np.ndarray, n_features: int, steps: int = 400, decay: float = 2e-4) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds that fit ``grades``; ``rows`` and ``cols`` say which document has which feature."""
    top = max(int(grades.max(initial=0)), 1)
    weights, raw = np.zeros(n_features), np.r_[2.0, np.zeros(top - 1)]  # later thresholds lie exp(raw) higher
    moments = [np.zeros(n_features + top), np.zeros(n_features + top)]
    for step in range(1, steps + 1):
        gaps = np.r_[raw[0], np.exp(raw[1:])]
        edges = np.cumsum(gaps)
        sums = np.bincount(rows, weights[cols], len(grades))
        reach = np.c_[np.ones(len(grades)), 1 / (1 + np.exp(-np.clip(sums[:, None] - edges, -50, 50))), np.zeros(len(grades))]
        slope = reach * (1 - reach)
        at = np.arange(len(grades))
        likely = np.maximum(reach[at, grades] - reach[at, grades + 1], 1e-12)
        push = (slope[at, grades + 1] - slope[at, grades]) / likely / len(grades)
        by_edge = np.zeros(top + 2)
        np.add.at(by_edge, grades, slope[at, grades] / likely / len(grades))
        np.add.at(by_edge, grades + 1, -slope[at, grades + 1] / likely / len(grades))
        by_gap = np.cumsum(by_edge[1:-1][::-1])[::-1] * np.r_[1.0, gaps[1:]]
        grad = np.r_[np.bincount(cols, push[rows], n_features) + decay * weights, by_gap]
        moments[0] += 0.1 * (grad - moments[0])
        moments[1] += 0.001 * (grad**2 - moments[1])
        move = 0.05 * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.999**step)) + 1e-9)
        weights, raw = weights - move[:n_features], raw - move[n_features:]
    return weights, np.cumsum(np.r_[raw[0], np.exp(raw[1:])])


def fit_severity(docs: DataFrame, labels: DataFrame, rows: int = 12_000, n_features: int = 4_096) -> SeverityModel:
    """Fit on at most ``rows`` documents of ``labels(doc_id, label)``, label 1 for toxic ones.

    Kept are the ``n_features`` features that tell toxic texts from others most clearly.
    Labels do not say how severe a toxic text is, so half of the toxic texts, those with
    the most features that only toxic texts tend to have, form grade 2 and the others
    grade 1. Without toxic examples every text is rated harmless.
    """

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            found = [np.fromiter(features(t), "int64") for t in pdf["text"]]
            yield pd.DataFrame({"doc": [crc32((t or "").encode("utf-8", "replace")) for t in pdf["text"]], "label": pdf["label"], "found": found})

    sample = reliable_checkpoint(labelled_sample(docs, labels, rows).mapInPandas(listed, "doc long, label int, found array<long>"))
    counts = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect() if r["label"] in (0, 1)}
    toxic, clean = counts.get(1, 0), counts.get(0, 0)
    if not toxic or not clean:
        return SeverityModel({}, np.array([50.0, 51.0]))
    seen = sample.select("label", F.explode("found").alias("feature")).groupBy("feature").agg(
        F.sum("label").alias("t"), F.sum(1 - F.col("label")).alias("c")).filter("t + c >= 4")
    t, c = F.col("t") / toxic, F.col("c") / clean
    clear = F.pow(t - c, 2) / ((F.col("t") + F.col("c")) / (toxic + clean))
    best = seen.orderBy(clear.desc(), "feature").limit(n_features).toPandas()
    place = pd.Series(np.arange(len(best)), index=best["feature"])

    def narrowed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            cols = [place[place.index.intersection(x)].to_numpy("int32").tobytes() for x in pdf["found"]]
            yield pd.DataFrame({"doc": pdf["doc"], "label": pdf["label"], "cols": cols})

    # At most rows x n_features small numbers.
    found = sample.mapInPandas(narrowed, "doc long, label int, cols binary").toPandas().sort_values(["doc", "label"])
    cols = [np.frombuffer(b, "int32") for b in found["cols"]]
    offending = ((best["t"] + 0.5) / toxic > 5 * (best["c"] + 0.5) / clean).to_numpy()
    extent = np.array([offending[x].sum() for x in cols])
    is_toxic = found["label"].to_numpy() == 1
    grades = is_toxic * (1 + (extent > np.median(extent[is_toxic])).astype(int))
    weights, thresholds = train(np.repeat(np.arange(len(cols)), list(map(len, cols))), np.concatenate(cols), grades, len(best))
    return SeverityModel(dict(zip(best["feature"].tolist(), weights.tolist())), thresholds)


def with_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """``(doc_id, toxic_probability, expected_severity, severity)`` for every row of ``docs(doc_id, text)``.

    ``toxic_probability`` is that of grade 1 or more, ``severity`` the most likely grade.
    Null and empty texts have no features and come out harmless. Other columns are ignored.
    """

    @F.pandas_udf("toxic_probability double, expected_severity double, severity int")
    def rate(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            reach = model.reached(model.sums(texts))
            each = np.c_[np.ones(len(reach)), reach] - np.c_[reach, np.zeros(len(reach))]
            yield pd.DataFrame({"toxic_probability": reach[:, 0], "expected_severity": reach.sum(axis=1), "severity": each.argmax(axis=1).astype("int32")})

    return docs.select("doc_id", rate("text").alias("r")).select("doc_id", "r.*")
