"""Exact deduplication as a stream with state on disk.

Documents arrive as a file stream. For every digest of a normalised text, keyed state that
never expires keeps the smallest document id, where that document lies (file and row) and
how many came. The state lives in RocksDB below the executors' scratch folders, with its
changelog in the shared checkpoint folder. Digests that came more than once are confirmed
on the full texts; should two texts ever share a digest, they are told apart.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import reliable_checkpoint, scratch_dir

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Each state partition is a store of its own; most are small and need no reserved space.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


@contextmanager
def _state_on_disk(spark: SparkSession):
    before = {key: spark.conf.get(key, None) for key in _STATE_SETTINGS}
    for key, value in _STATE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def update_seen(spark: SparkSession, path: str, state_dir: str, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Stream the document files at ``path`` that are new to ``state_dir`` into its state.

    Returns ``(digest, keep_id, keep_file, keep_row, group_size)``, one row per digest seen
    so far. Calling it again continues where the last call ended, so files added since
    then are compared with everything seen before.
    """
    schema = spark.read.parquet(path).select("doc_id", "text").schema
    # A stream takes a single file only as a pattern; this one matches just the path itself.
    arriving = spark.readStream.schema(schema).parquet(f"{path[:-1]}[{path[-1]}]")
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("keep_id"),
                     F.col("_metadata.file_path").alias("keep_file"), F.col("_metadata.row_index").alias("keep_row"))
    seen = arriving.select(digest(normalised(F.col("text"))).alias("digest"), place.alias("place")).groupBy("digest").agg(
        F.min("place").alias("place"), F.count("*").alias("group_size"))
    changes = f"{state_dir}/changes"

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{changes}/batch={batch_id}")

    with _state_on_disk(spark):
        query = seen.writeStream.outputMode("update").foreachBatch(store).trigger(availableNow=True).option(
            "checkpointLocation", f"{state_dir}/checkpoint").start()
        query.awaitTermination()
    # Later batches write the grown state of a digest again.
    kept_schema = "digest string, place struct<no_id: boolean, keep_id: {}, keep_file: string, keep_row: long>, group_size long, batch long"
    latest = spark.read.schema(kept_schema.format(schema["doc_id"].dataType.simpleString())).parquet(changes)
    latest = latest.groupBy("digest").agg(F.min("place").alias("place"), F.max("group_size").alias("group_size"))
    return latest.select("digest", "place.keep_id", "place.keep_file", "place.keep_row", "group_size")


def exact_duplicates(spark: SparkSession, path: str, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, digest)`` for every document row at ``path``.

    Texts are equal when they agree after white space is normalised. Of equal texts the
    row with the smallest doc_id stays, of equal ids the first stored one; a null doc_id
    comes last. Null texts count as empty and are duplicates of each other.
    """
    docs = spark.read.parquet(path)
    if docs.isEmpty():
        return docs.select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(0).cast("long").alias("group_size"),
                           F.lit(True).alias("kept"), F.lit("").alias("digest"))
    seen = update_seen(spark, path, scratch_dir(spark, "seen"), digest)
    texts = docs.select("doc_id", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"),
                        normalised(F.col("text")).alias("text")).withColumn("digest", digest(F.col("text")))
    # Equal texts meet as one row per task here, so a large group costs no more than a small one.
    shared = texts.groupBy("digest", "text").count().groupBy("digest").count().filter("count > 1").select("digest")
    shared = reliable_checkpoint(shared)
    found = texts.drop("text").join(seen, "digest")
    if not shared.isEmpty():
        own = texts.join(shared, "digest").groupBy("digest", "text").agg(
            F.min(F.struct(F.col("doc_id").isNull(), F.col("doc_id").alias("keep_id"), F.col("file").alias("keep_file"),
                           F.col("row").alias("keep_row"))).alias("place"), F.count("*").alias("group_size"))
        apart = texts.join(own, ["digest", "text"]).select(
            "digest", "doc_id", "file", "row", "place.keep_id", "place.keep_file", "place.keep_row", "group_size")
        found = found.join(shared, "digest", "left_anti").unionByName(apart)
    stays = (F.col("file") == F.col("keep_file")) & (F.col("row") == F.col("keep_row"))
    return found.select("doc_id", "keep_id", "group_size", stays.alias("kept"), "digest")
