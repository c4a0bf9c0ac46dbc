"""Zone counts kept current by merging newly landed spots into stored counts.

Store layout under ``store_dir``:

* ``ids/load=<n>`` - the spot ids counted by load ``n``;
* ``counts/load=<n>`` - the full ``(zone_id, spot_count)`` table after load ``n``;
* ``commits/load=<n>`` - written last; a load counts only once its marker exists.

A load counts only spots whose id no committed load has counted (copies arriving in two
loads count once), adds the per-zone counts of those spots to the latest committed
table, and writes new folders, never the ones it reads. A load that stopped before its
marker is redone from scratch under the same number, and a repeated load finds no new
ids and leaves the counts unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import count_per_rect
from ..session import read_if_written
from ..sources.tables import usable_spots


def _committed(spark: SparkSession, store_dir: str) -> list[int]:
    commits = read_if_written(spark, f"{store_dir}/commits")
    return sorted(r["load"] for r in commits.select("load").distinct().collect()) if commits else []


def latest_zone_counts(spark: SparkSession, store_dir: str) -> DataFrame | None:
    loads = _committed(spark, store_dir)
    if not loads:
        return None
    return spark.read.parquet(f"{store_dir}/counts/load={loads[-1]}")


def merge_zone_counts(spark: SparkSession, new_spots: DataFrame, zones: DataFrame, store_dir: str) -> DataFrame:
    """Merge one load of spots into the stored zone counts; returns the new table.

    ``zones`` carries ``zone_id`` and normalized corners; every zone row gets a count.
    """
    loads = _committed(spark, store_dir)
    load = (loads[-1] + 1) if loads else 1
    spots = usable_spots(new_spots).select("spot_id", "x", "y")
    if loads:
        seen = spark.read.parquet(f"{store_dir}/ids").filter(F.col("load").isin(loads)).select("spot_id")
        spots = spots.join(seen, "spot_id", "left_anti")
    spots.dropDuplicates(["spot_id"]).write.mode("overwrite").parquet(f"{store_dir}/ids/load={load}")
    counted = spark.read.parquet(f"{store_dir}/ids/load={load}")
    delta = count_per_rect(counted, zones.select("zone_id", "xmin", "ymin", "xmax", "ymax"), "zone_id", count_col="n")
    base = latest_zone_counts(spark, store_dir)
    if base is None:
        merged = delta.select("zone_id", F.col("n").alias("spot_count"))
    else:
        merged = base.join(delta, "zone_id", "full").select(
            "zone_id", (F.coalesce("spot_count", F.lit(0)) + F.coalesce("n", F.lit(0))).cast("long").alias("spot_count"))
    merged.write.mode("overwrite").parquet(f"{store_dir}/counts/load={load}")
    spark.createDataFrame([(load,)], "load_no long").write.mode("overwrite").parquet(f"{store_dir}/commits/load={load}")
    return spark.read.parquet(f"{store_dir}/counts/load={load}")
