"""SentencePiece encoding and decoding with a table of distinct chunks.

White space becomes the marker U+2581 in front of what follows it. When no piece of the
vocabulary holds a marker after another character, no piece can cross into the next
marked word, so each distinct marked word is segmented once per task and a text's ids are
its words' ids joined in order.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from .batches import by_length

MARKER = "▁"
_CHUNK = re.compile(f"{MARKER}*[^{MARKER}]+|{MARKER}+")
#: Distinct chunks that a task keeps before it starts its table anew.
TABLE_ROWS = 100_000


def read_model(spark: SparkSession, path: str) -> bytes:
    """The bytes of a model file that Spark can reach; a few MB at most, so they travel
    with the tasks and executors need no copy of the file."""
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])


class ChunkTable(dict):
    """Ids of marked words as packed little-endian 32-bit integers, segmented on first use."""

    def __init__(self, processor: SentencePieceProcessor):
        super().__init__()
        self._processor = processor

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= TABLE_ROWS:
            self.clear()
        # The library puts a marker before what it encodes, unless that is empty; so the
        # chunk's own first one goes.
        ids = self._processor.encode(chunk[1:]) if len(chunk) > 1 else [self._processor.piece_to_id(MARKER)]
        ids = np.array(ids, "<u4").tobytes()
        self[chunk] = ids
        return ids


def _check(processor: SentencePieceProcessor) -> None:
    """Raise unless words can be segmented apart from each other."""
    crossing = re.compile(f"[^{MARKER}]{MARKER}")
    pieces = map(processor.id_to_piece, range(processor.vocab_size()))
    if any(map(crossing.search, pieces)) or processor.encode_as_pieces("a  b ") != processor.encode_as_pieces("a") + processor.encode_as_pieces(" b") + [MARKER]:
        raise ValueError("pieces of this model cross white space, or it changes white space")


def encode_packed(table: ChunkTable, text: str) -> bytes:
    """The packed ids of ``text`` without begin and end."""
    if not text:
        return b""
    chunks = _CHUNK.findall(MARKER + text.replace(" ", MARKER))
    return b"".join(map(table.__getitem__, chunks))


def encode_and_decode(docs: DataFrame, model: bytes) -> DataFrame:
    """``(doc_id, ids binary, decoded string)`` for every row of ``docs(doc_id, text)``.

    ``ids`` packs the begin id, the text's ids and the end id as little-endian unsigned
    32-bit integers; ``decoded`` is what the library makes of them. A null text counts as
    empty and gets begin and end only. Other columns are ignored, repeated rows and null
    ids stay.
    """
    _check(SentencePieceProcessor(model_proto=model))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        processor = SentencePieceProcessor(model_proto=model)
        table = ChunkTable(processor)
        begin, end = (np.array([i], "<u4").tobytes() for i in (processor.bos_id(), processor.eos_id()))
        for pdf in by_length(batches):
            ids = [begin + encode_packed(table, t or "") + end for t in pdf["text"]]
            decoded = [processor.decode(np.frombuffer(x, "<u4").tolist()) for x in ids]
            yield pd.DataFrame({"doc_id": pdf["doc_id"], "ids": ids, "decoded": decoded})

    rows = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text")
    made = rows.mapInPandas(run, "doc_id string, ids binary, decoded string")
    return made.select(F.col("doc_id").cast(docs.schema["doc_id"].dataType).alias("doc_id"), "ids", "decoded")
