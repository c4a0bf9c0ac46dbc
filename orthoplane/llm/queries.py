"""The corpus operators applied to the tables of a folder, one function per report."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import read_table, table_path
from . import byte_model, exact_dedup, filter_audit, line_templates, mixing, neighbours, pieces, pseudonyms, quality, simhash, superminhash, toxicity
from .samples import fold


def recurring_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document with the lines that recur across documents cut from its text."""
    docs = read_table(spark, table_dir, "documents").select("doc_id", "text")
    return line_templates.drop_recurring_lines(docs)


def near_duplicates(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each document's fingerprint in hexadecimal and its group of near-duplicates."""
    found = simhash.near_duplicates(read_table(spark, table_dir, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def piece_round_trip(spark: SparkSession, table_dir: str, model_path: str | None = None) -> DataFrame:
    """Digests of each document's SentencePiece ids and of the text decoded from them.

    ``model_path`` defaults to ``piece_bpe_32k.model`` in the folder ``$TOKENIZER_DIR``.
    """
    model_path = model_path or "file://" + os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    made = pieces.encode_and_decode(read_table(spark, table_dir, "documents"), pieces.read_model(spark, model_path))
    return made.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def exact_duplicates(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each document's group of equal texts and the document that stays for it."""
    found = exact_dedup.exact_duplicates(spark, table_path(table_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def source_mix(spark: SparkSession, table_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    mixed = mixing.mix(read_table(spark, table_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")


def document_quality(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each document's quality score, learned from labels outside the held-out fold 0."""
    docs, labels = read_table(spark, table_dir, "documents"), read_table(spark, table_dir, "labels")
    known = labels.filter(fold() != 0).select("doc_id", F.col("quality").alias("label"))
    scored = quality.with_quality(docs.select("doc_id", "text"), quality.fit_quality(docs, known))
    return scored.select("doc_id", (fold() == 0).alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= 0.3).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each document's toxicity, learned from labels outside the held-out fold 0."""
    docs, labels = read_table(spark, table_dir, "documents"), read_table(spark, table_dir, "labels")
    known = labels.filter(fold() != 0).select("doc_id", F.col("toxic").alias("label"))
    rated = toxicity.with_severity(docs, toxicity.fit_severity(docs, known))
    return rated.select("doc_id", (fold() == 0).alias("held_out"), F.col("toxic_probability").alias("score"), "expected_severity",
                        "severity", (F.col("toxic_probability") >= 0.5).cast("int").alias("toxic"))


def text_likelihood(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each document's log10 probability under a model that fold 1 is held out from."""
    docs = read_table(spark, table_dir, "documents").withColumn("trains", fold() != 1)
    scored = byte_model.score_texts(docs)
    return scored.select("doc_id", (~F.col("trains")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def nearest_vectors(spark: SparkSession, table_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every vector whose id is divisible by 20."""
    vectors = read_table(spark, table_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.filter("vec_id % 20 = 0"))


def pseudonymised_documents(spark: SparkSession, table_dir: str, key: str = "orthoplane") -> DataFrame:
    """Every document with its personal data under pseudonyms. Keep the key of real data secret."""
    made = pseudonyms.with_pseudonyms(read_table(spark, table_dir, "documents"), key)
    return made.select("doc_id", "text", F.size("spans").alias("replaced"), "spans")


def filter_interactions(spark: SparkSession, table_dir: str) -> DataFrame:
    """What five text filters remove from each language, step by step in every order."""
    marked = filter_audit.marked_documents(read_table(spark, table_dir, "documents"), read_table(spark, table_dir, "labels"))
    return filter_audit.audit(filter_audit.posting_lists(marked))


def similar_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each document's number of distinct 4-word shingles and its group of similar documents."""
    return superminhash.near_duplicates(read_table(spark, table_dir, "documents"))
