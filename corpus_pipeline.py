"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes ``(spark, docs, table_dir)`` and returns the documents that it keeps, with
the columns they came with; the last one returns token ids. Stages pass their documents
on as Parquet, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orthoplane.llm import line_templates, mixing, pieces, quality, simhash
from orthoplane.llm.samples import fold
from orthoplane.session import read_table, scratch_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects, with a score below 0.3."""
    labels = read_table(spark, table_dir, "labels").filter(fold() != 0)
    model = quality.fit_quality(read_table(spark, table_dir, "documents"), labels.select("doc_id", F.col("quality").alias("label")))
    return quality.with_quality(docs, model).filter("quality_score >= 0.3").select(*docs.columns)


def cut_recurring_lines(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Cut lines that recur across documents; ``n_chars`` follows the text. No document goes."""
    dropped = line_templates.free_name("lines_dropped", docs.columns)
    cut = line_templates.drop_recurring_lines(docs, count_as=dropped)
    if "n_chars" in docs.columns:
        n_chars = F.when(F.col(dropped) > 0, F.length("text")).otherwise(F.col("n_chars"))
        cut = cut.withColumn("n_chars", n_chars.cast(docs.schema["n_chars"].dataType))
    return cut.select(*docs.columns)


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group; documents without an id all stay."""
    found = simhash.near_duplicates(docs, shingle=3, max_distance=2)
    first = found.filter("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").unionByName(docs.filter("doc_id IS NULL")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Repeat or drop documents so that sources reach their target weights.

    Documents without words go. Rows that share an id are taken equally often.
    """
    doc, copies, copy = (line_templates.free_name(name, docs.columns) for name in ("_doc", "_copies", "_copy"))
    mixed = mixing.mix(docs).groupBy(F.col("doc_id").alias(doc)).agg(F.max("copies").cast("int").alias(copies))
    taken = docs.join(mixed.filter(F.col(copies) > 0), F.col("doc_id").eqNullSafe(F.col(doc)))
    return taken.withColumn(copy, F.explode(F.sequence(F.lit(1), copies))).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """``(doc_id, ids, decoded)`` by the SentencePiece model in the folder ``$TOKENIZER_DIR``."""
    path = "file://" + os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.encode_and_decode(docs, pieces.read_model(spark, path))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", cut_recurring_lines),
    ("near dedup", keep_one_near_duplicate),
    ("source mix", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, table_dir: str) -> DataFrame:
    """All stages over the documents of ``table_dir``."""
    docs = read_table(spark, table_dir, "documents")
    for name, stage in STAGES:
        path = scratch_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, table_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
