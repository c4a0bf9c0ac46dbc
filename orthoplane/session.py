"""Session helpers: scratch folders for checkpoints and intermediate tables.

On a cluster ``spark.checkpoint.dir`` names a shared folder that every executor can read;
intermediate tables and reliable checkpoints go below it. A session with a ``local``
master may leave it unset and gets a temporary folder; on a cluster that is an error.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, or a temporary one for a local master."""
    root = spark.conf.get(_CONF_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise ValueError(f"set {_CONF_KEY} to a folder that every executor can read")
        root = tempfile.mkdtemp(prefix="orthoplane-")
        spark.conf.set(_CONF_KEY, root)
    # The RDD-level setting backs DataFrame.checkpoint(); keep it in step with the conf.
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path below the checkpoint root for one run of ``name``."""
    return checkpoint_root(spark).rstrip("/") + f"/{name}-{uuid.uuid4().hex[:12]}"


def table_path(table_dir: str, name: str) -> str:
    """Path of one Parquet table inside a folder of tables."""
    return f"{table_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, table_dir: str, name: str):
    """Read the Parquet table ``name`` from ``table_dir``."""
    return spark.read.parquet(table_path(table_dir, name))


def read_if_written(spark: SparkSession, path: str):
    """The Parquet table at ``path``, or None where nothing has been written yet.

    Any other failure to read is an error: taking it for an empty table would lose data.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def reliable_checkpoint(df):
    """``df.checkpoint()`` without computing ``df`` twice: an eager checkpoint first counts
    the rows and then writes them, so the rows are kept in memory (spilling to disk)
    between the two passes and released once written to the checkpoint folder."""
    from pyspark import StorageLevel

    checkpoint_root(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = kept.checkpoint()
    kept.unpersist()
    return out
