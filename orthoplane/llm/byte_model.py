"""Scoring texts by prediction by partial matching.

A text is a run of bytes: its words with one space after each, and an end. Every byte is
predicted from the ``ORDER`` bytes before it, which reach into the word before. A context
that has never been followed by the byte escapes to the context that is one byte shorter,
with a probability of half the number of different bytes that it has been followed by, over
all times it was; each of those bytes gives up half a count for it. What the longer context
has been followed by is then excluded. Below single bytes all remaining
ones are equally likely.

The trie of contexts is a table with a row per distinct run of ``ORDER + 1`` bytes (a gram)
and grows with the corpus. Shorter contexts are sums over its rows. Each distinct gram is
priced once, in buckets that hold all contexts with the same last three bytes. Texts are
dealt into blocks; a block asks once for each of its distinct grams and words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import scratch_dir
from .batches import by_length

#: Bytes of context, and how many of them stay together when grams are priced.
ORDER, TOGETHER = 5, 3
#: Text bytes that a block aims at, and grams in a bucket.
BLOCK_BYTES, BUCKET_GRAMS = 16_000_000, 1_000_000
_SLOT_BITS = 21


def tokens_of(text: str | None) -> list[bytes]:
    """The runs of anything but ASCII white space, A-Z in lower case, and an empty one for the end."""
    return [*(text or "").encode().lower().split(), b""]


def grams_of(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of the tokenised texts behind its context, as one integer, and where texts start."""
    runs = [b"\n" * ORDER + b" ".join(tokens) + b"\n" for tokens in texts]
    read = np.frombuffer(b"".join(runs), "uint8")
    pairs = read[:-1].astype("uint16") << 8 | read[1:]
    grams = np.zeros(len(read) - ORDER, "int64")
    for i in range(0, ORDER + 1, 2):  # ORDER is odd
        grams <<= 16
        grams |= pairs[i : len(grams) + i]
    sizes = np.fromiter(map(len, runs), "int64", len(runs)) - ORDER
    starts = np.cumsum(sizes) - sizes
    # Between two runs, the first bytes of the later one are context only.
    text_bytes = np.ones(len(grams), bool)
    text_bytes[((starts + np.arange(len(runs)) * ORDER)[1:, None] - np.arange(1, ORDER + 1)).ravel()] = False
    return grams[text_bytes], starts


def distinct(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct ``grams`` and how often each occurs."""
    grams = np.sort(grams)  # several times faster than np.unique
    first = np.flatnonzero(np.r_[True, grams[1:] != grams[:-1]][: len(grams)])
    return grams[first], np.diff(np.r_[first, len(grams)])


class Places:
    """Where integers stand among sorted distinct ``keys``, which include them all.

    Two tables of slots answer most; only integers that lost both slots to others are searched for.
    """

    _FACTORS = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F

    def __init__(self, keys: np.ndarray):
        self.keys, self.tables = keys, []
        lost = np.arange(len(keys), dtype="int32")
        for factor in self._FACTORS:
            table = np.zeros(1 << _SLOT_BITS, "int32")
            slots = self._slot(keys[lost], factor)
            table[slots] = lost
            lost = lost[table[slots] != lost]
            self.tables.append(table)

    @staticmethod
    def _slot(grams: np.ndarray, factor: int) -> np.ndarray:
        return ((grams.view("uint64") * np.uint64(factor)) >> np.uint64(64 - _SLOT_BITS)).view("int64")

    def __call__(self, wanted: np.ndarray) -> np.ndarray:
        first, second = self.tables
        at = first[self._slot(wanted, self._FACTORS[0])]
        other = np.flatnonzero(self.keys[at] != wanted)
        at[other] = second[self._slot(wanted[other], self._FACTORS[1])]
        other = other[self.keys[at[other]] != wanted[other]]
        at[other] = np.searchsorted(self.keys, wanted[other])
        return at


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found, at = np.unique(keys, return_inverse=True)
    return found, np.bincount(at, counts, len(found))


def _values(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The value of each wanted key, 0 for unknown ones. ``keys`` are sorted."""
    if not len(keys):
        return np.zeros(len(wanted))
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0.0)


def prices(wanted: np.ndarray, grams: np.ndarray, counts: np.ndarray, short: np.ndarray, short_counts: np.ndarray) -> np.ndarray:
    """The log10 probability of each wanted gram's last byte behind its context.

    ``grams`` with their ``counts`` hold all trained grams whose contexts end in the same
    ``TOGETHER`` bytes as a wanted one; ``short`` holds all trained runs of ``TOGETHER`` bytes.
    """
    logs, open_ = np.zeros(len(wanted)), np.ones(len(wanted), bool)
    # What the longer context has been followed by: how often the shorter one was, and how many bytes.
    excluded, kinds_before = np.zeros(len(wanted)), np.zeros(len(wanted))
    mask = lambda order: (1 << 8 * (order + 1)) - 1
    level = lambda order: (grams, counts) if order >= TOGETHER else (short, short_counts)
    keys, n = _summed(grams, counts)
    for order in range(ORDER, -1, -1):
        contexts, kinds = distinct(keys >> 8)
        totals = np.bincount(np.searchsorted(contexts, keys >> 8), n, len(contexts))
        here = (wanted & mask(order)) >> 8
        new = _values(contexts, kinds, here) - kinds_before
        weight = _values(contexts, totals, here) - excluded
        times = _values(keys, n, wanted & mask(order))
        hit, escape = open_ & (times > 0), open_ & (times == 0) & (new > 0)
        logs[hit] += np.log10((times[hit] - 0.5) / weight[hit])
        logs[escape] += np.log10(new[escape] / 2 / weight[escape])
        open_ &= ~hit
        kinds_before += new
        if order:
            source, source_counts = level(order - 1)
            shorter, m = _summed(source & mask(order - 1), source_counts)
            covered = np.bincount(np.searchsorted(contexts, keys >> 8), _values(shorter, m, keys & mask(order - 1)), len(contexts))
            excluded = _values(contexts, covered, here)
            keys, n = shorter, m
    logs[open_] -= np.log10(256 - kinds_before[open_])
    return logs


def _count_words(rows: DataFrame) -> DataFrame:
    """``(word, n)``: how often each token occurs in the texts that train."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in by_length(batches):
            words = Counter(chain.from_iterable(map(tokens_of, pdf["text"])))
            yield pd.DataFrame({"word": [*words], "n": [*words.values()]})

    counted = rows.filter("trains").select("text").mapInPandas(run, "word binary, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def _count_grams(rows: DataFrame) -> DataFrame:
    """``(gram, n)`` for every gram of all texts, counted in those that train."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in by_length(batches, chars=4_000_000):
            for trains, texts in pdf.groupby("trains")["text"]:
                grams, n = distinct(grams_of([tokens_of(t) for t in texts])[0])
                yield pd.DataFrame({"gram": grams, "n": n if trains else 0})

    return rows.select("text", "trains").mapInPandas(run, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def _price_grams(counted: DataFrame) -> DataFrame:
    """``(gram, price)`` for the rows of ``counted(gram, n)``."""
    runs = counted.filter("n > 0").groupBy((F.col("gram") % (1 << 8 * TOGETHER)).alias("run")).agg(F.sum("n").alias("n"))
    runs = runs.orderBy("run").toPandas()  # at most 256 ** TOGETHER rows, some 10,000 in most languages
    short = counted.sparkSession.sparkContext.broadcast((runs["run"].to_numpy("int64"), runs["n"].to_numpy("float64")))

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        grams, n = pdf["gram"].to_numpy(), pdf["n"].to_numpy("float64")
        return pd.DataFrame({"gram": grams, "price": prices(grams, grams[n > 0], n[n > 0], *short.value)})

    buckets = counted.count() // BUCKET_GRAMS + 1
    ending = F.shiftright("gram", 8) % (1 << 8 * TOGETHER)
    dealt = counted.withColumn("bucket", F.pmod(F.xxhash64(ending), F.lit(buckets)))
    return dealt.groupBy("bucket").applyInPandas(run, "gram long, price double")


def score_block(texts: pd.DataFrame, answers: pd.DataFrame, total: int, kinds: int) -> Iterator[pd.DataFrame]:
    """``texts`` with their scores, a few MB at a time.

    ``answers(word, gram, value)`` has the count of each trained token, with the gram -1, and
    the price of each gram, with an empty word.
    """
    is_word = answers["gram"].to_numpy() < 0
    counts = dict(zip(answers["word"][is_word], answers["value"][is_word]))
    priced = answers[~is_word].sort_values("gram")
    places, price = Places(priced["gram"].to_numpy("int64")), priced["value"].to_numpy()
    for pdf in by_length(iter([texts])):
        tokens = [tokens_of(t) for t in pdf["text"]]
        sizes = np.fromiter(map(len, tokens), "int64", len(tokens))
        seen = np.fromiter((c for each in tokens for c in map(counts.get, each, repeat(0.0))), "float64", sizes.sum())
        grams, starts = grams_of(tokens)
        first = np.cumsum(sizes) - sizes
        yield pdf[["doc_id", "trains"]].assign(
            n_tokens=sizes, n_known=np.add.reduceat((seen > 0).astype("int64"), first),
            base_score=np.add.reduceat(np.log10((seen + 0.5) / (total + 0.5 * (kinds + 1))), first),
            score=np.add.reduceat(price[places(grams)], starts))


def score_texts(docs: DataFrame) -> DataFrame:
    """Score every row of ``docs(doc_id, text, trains boolean)``, learning from those with ``trains``.

    Returns ``(doc_id, trains, n_tokens, n_known, train_tokens, base_score, score)``. A
    text's tokens are its words and one end. ``score`` is the model's log10 probability of
    the text, ``base_score`` that of single tokens by their smoothed counts. Null texts count
    as empty, and long ones are scored whole. Repeated rows are learned from and scored each.
    Where nothing trains, all bytes are equally likely. An empty table gives no rows. Other
    columns are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("string").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
                       F.coalesce("trains", F.lit(False)).alias("trains"))

    def written(table: DataFrame, name: str) -> DataFrame:
        path = scratch_dir(spark, name)
        table.write.parquet(path)
        return spark.read.parquet(path)

    vocabulary = written(_count_words(rows), "words")
    total, kinds = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    priced = written(_price_grams(written(_count_grams(rows), "grams")), "prices")
    known = vocabulary.select("word", F.lit(-1).cast("long").alias("gram"), F.col("n").cast("double").alias("value")).unionByName(
        priced.select(F.lit(b"").alias("word"), "gram", F.col("price").alias("value")))

    # The texts are shuffled once, for both of their uses, to more tasks the more there are.
    blocks = rows.agg(F.ceil(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)) / BLOCK_BYTES)).first()[0] or 1
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks))).repartition(4 * blocks, "block")

    def ask(key: tuple, texts: pd.DataFrame) -> pd.DataFrame:
        words, grams = set(), []
        for pdf in by_length(iter([texts])):
            tokens = [tokens_of(t) for t in pdf["text"]]
            words.update(*tokens)
            grams.append(distinct(grams_of(tokens)[0])[0])
        grams, _ = distinct(np.concatenate(grams))
        asked = pd.DataFrame({"word": [*words, *repeat(b"", len(grams))], "gram": np.concatenate([np.full(len(words), -1), grams])})
        return asked.assign(block=key[0])

    # All columns go in, though two would do: only so is the shuffle the same one as for the scores.
    wanted = dealt.groupBy("block").applyInPandas(ask, "word binary, gram long, block long")
    answers = wanted.join(known, ["gram", "word"]).select("block", "word", "gram", "value")

    def score(texts: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        return pd.concat(score_block(texts, answers, total, kinds))

    scored = dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(
        score, "doc_id string, trains boolean, n_tokens long, n_known long, base_score double, score double")
    return scored.select(F.col("doc_id").cast(docs.schema["doc_id"].dataType).alias("doc_id"), "trains", "n_tokens", "n_known",
                         F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
