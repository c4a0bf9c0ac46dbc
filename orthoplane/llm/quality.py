"""A text quality classifier on random-indexing word vectors.

Every word has a sparse random index vector. A word's vector is its own index vector plus
the sum of those of its neighbours in a bounded sample of labelled texts. A document is
the mean of its words' vectors, which a network of two layers turns into a probability;
a temperature fitted on texts that the network did not see calibrates it. Words share a
fixed number of vectors by hash, so unseen words have one too and the model's size does
not depend on the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .samples import labelled_sample

#: Runs of letters and digits, and runs of other signs, are words of their own.
_WORDS = re.compile(r"\w+|[^\w\s]+")
SLOTS, DIM, WINDOW = 1 << 15, 64, 2
#: Word vectors that are summed at a time, and words whose slots a task remembers.
_BLOCK, _KNOWN = 65_536, 200_000


def index_vectors(seed: int = 5) -> np.ndarray:
    """One vector per slot with eight entries of 1 or -1."""
    rng = np.random.default_rng(seed)
    at = rng.random((SLOTS, DIM)).argpartition(8, axis=1)[:, :8]
    vectors = np.zeros((SLOTS, DIM), "float32")
    np.put_along_axis(vectors, at, rng.choice(np.array([-1, 1], "float32"), at.shape), axis=1)
    return vectors


class Slots(dict):
    """The slot of each word, remembered."""

    def __missing__(self, word: str) -> int:
        if len(self) >= _KNOWN:
            self.clear()
        self[word] = slot = crc32(word.encode("utf-8", "replace")) % SLOTS
        return slot

    def of(self, text: str | None) -> np.ndarray:
        return np.array(list(map(self.__getitem__, _WORDS.findall(text or ""))), "int64")


def _context_vectors(sample: DataFrame, tasks: int = 4) -> np.ndarray:
    """The summed index vectors of each slot's neighbours, over all texts of the sample."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index, slots, sums = index_vectors(), Slots(), np.zeros((SLOTS, DIM), "float32")
        for pdf in batches:
            for text in pdf["text"]:
                ids = slots.of(text)
                for at in range(0, len(ids), _BLOCK):
                    part = ids[at : at + _BLOCK]
                    own, near = index[part], np.zeros((len(part), DIM), "float32")
                    for gap in range(1, WINDOW + 1):
                        near[:-gap] += own[gap:]
                        near[gap:] += own[:-gap]
                    order = part.argsort()
                    found, first = np.unique(part[order], return_index=True)
                    sums[found] += np.add.reduceat(near[order], first, axis=0)
        used = np.flatnonzero(sums.any(axis=1))
        yield pd.DataFrame({"slot": used, "vector": [sums[i].tobytes() for i in used]})

    sums = np.zeros((SLOTS, DIM), "float32")
    found = sample.repartition(tasks).mapInPandas(run, "slot long, vector binary")
    for row in found.collect():  # SLOTS rows for each task at most
        sums[row["slot"]] += np.frombuffer(row["vector"], "float32")
    return sums


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def pool(ids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """The mean vector of a document's words; zero without words."""
    total = np.zeros(vectors.shape[1], "float64")
    for at in range(0, len(ids), _BLOCK):
        total += vectors[ids[at : at + _BLOCK]].sum(axis=0)
    return (total / max(len(ids), 1)).astype("float32")


@dataclass
class Network:
    """Two layers over standardised inputs, and the temperature of its outputs."""

    mean: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh((x - self.mean) / self.scale @ w1 + b1) @ w2 + b2

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -50, 50)))


def train(x: np.ndarray, y: np.ndarray, hidden: int = 24, epochs: int = 60, decay: float = 1e-4, seed: int = 3) -> Network:
    """Fit by Adam on four fifths of the rows, then the temperature on the rest."""
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(x))
    kept, fit = order[: len(x) // 5], order[len(x) // 5 :]
    net = Network(x[fit].mean(axis=0), x[fit].std(axis=0) + 1e-3,
                  [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden), np.zeros(hidden), np.zeros(1)])
    first, second, step = [np.zeros_like(p) for p in net.layers], [np.zeros_like(p) for p in net.layers], 0
    for _ in range(epochs):
        for at in np.array_split(rng.permutation(fit), max(1, len(fit) // 128)):
            z = (x[at] - net.mean) / net.scale
            w1, b1, w2, b2 = net.layers
            h = np.tanh(z @ w1 + b1)
            error = (1 / (1 + np.exp(-np.clip(h @ w2 + b2, -50, 50))) - y[at]) / len(at)
            back = np.outer(error, w2) * (1 - h * h)
            grads = [z.T @ back + decay * w1, back.sum(axis=0), h.T @ error + decay * w2, error.sum(keepdims=True)]
            step += 1
            for p, g, m, v in zip(net.layers, grads, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= 0.003 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    if len(kept):
        logits = net.logits(x[kept])
        loss = lambda t: np.logaddexp(0, np.where(y[kept] == 1, -logits, logits) / t).mean()
        net.temperature = min(np.geomspace(0.25, 8, 60).tolist(), key=loss)
    return net


@dataclass
class QualityModel:
    vectors: np.ndarray
    network: Network


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = 10_000) -> QualityModel:
    """Fit on at most ``rows`` documents of ``labels(doc_id, label)`` with labels 0 and 1.

    Without any labelled text the model gives every document 0.5.
    """
    sample = labelled_sample(docs, labels, rows)
    vectors = _unit(_context_vectors(sample)) + _unit(index_vectors())

    def pooled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        slots = Slots()
        for pdf in batches:
            yield pd.DataFrame({"label": pdf["label"], "x": [pool(slots.of(t), vectors).tobytes() for t in pdf["text"]]})

    found = sample.mapInPandas(pooled, "label int, x binary").toPandas()  # rows x DIM numbers at most
    if found.empty:
        return QualityModel(vectors, Network(np.zeros(DIM), np.ones(DIM), [np.zeros((DIM, 1)), np.zeros(1), np.zeros(1), np.zeros(1)]))
    found = found.sort_values(["label", "x"])  # the same sample gives the same model
    x = np.stack([np.frombuffer(b, "float32") for b in found["x"]]).astype("float64")
    return QualityModel(vectors, train(x, found["label"].to_numpy("float64")))


def with_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``quality_score``, the probability of label 1, from ``text`` alone.

    Every row stays. Null and empty texts are scored like a text without words. A column
    of that name in ``docs`` is replaced.
    """
    context = docs.sparkSession.sparkContext.broadcast(model)  # SLOTS x DIM numbers

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        slots, fitted = Slots(), context.value
        for texts in batches:
            x = np.stack([pool(slots.of(t), fitted.vectors) for t in texts]) if len(texts) else np.zeros((0, DIM))
            yield pd.Series(fitted.network.probability(x))

    return docs.withColumn("quality_score", score("text"))
