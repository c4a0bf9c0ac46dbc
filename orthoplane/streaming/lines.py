"""Ingest of point-line files as they arrive: good points to one table, bad lines with
their reason to a quarantine table. The file source with its checkpoint takes each file
exactly once; each batch writes its own ``batch=<id>`` folders, so a replayed batch
rewrites the same rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ..sources.lines import quarantine, read_points


def point_line_ingest(lines: DataFrame, points_dir: str, quarantine_dir: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """``lines`` is a streaming line table (line_id, file_name, line_no, line)."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        read_points(batch).write.mode("overwrite").parquet(f"{points_dir}/batch={batch_id}")
        quarantine(batch, "point_lines").write.mode("overwrite").parquet(f"{quarantine_dir}/batch={batch_id}")
        batch.unpersist()

    w = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
    return w.trigger(**(trigger or {"availableNow": True})).start()
