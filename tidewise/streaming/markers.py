"""Event time that only marker rows move on."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewise.operators.ordered import running_max
from tidewise.streaming.io import start_batches, write_batch


def run_marker_watermark(
    stream: DataFrame, order_col: str, ts: str, is_marker: Column, path: str, clock_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Write each row with the watermark before and after it, and whether it is ``late``: at or behind the one before.

    The watermark is the latest time of the marker rows so far, in the order of ``order_col``.
    Spark's own watermark moves with every row, and only between batches; this one is exact
    for each row. Rows must arrive in order, in any order within a batch. The watermark after
    a batch goes to ``clock_path``, one version per batch, of which only the latest is needed.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        clock = None
        if batch_id:
            clock = batch.sparkSession.read.parquet(os.path.join(clock_path, f"batch={batch_id - 1}")).first().clock
        clock = F.lit(clock).cast("timestamp")
        marked = batch.withColumn("_marker", F.when(is_marker, F.col(ts))).persist()
        try:
            rows = running_max(marked, order_col, "_marker", "watermark_before", include_current=False)
            before = F.greatest("watermark_before", clock)
            rows = rows.withColumn("watermark_before", before).withColumn("watermark_after", F.greatest("watermark_before", "_marker"))
            late = F.coalesce(F.col(ts) <= F.col("watermark_before"), F.lit(False))
            write_batch(rows.withColumn("late", late).drop("_marker"), path, batch_id)
            write_batch(marked.agg(F.greatest(F.max("_marker"), clock).alias("clock")), clock_path, batch_id)
        finally:
            marked.unpersist()

    return start_batches(stream, handle, checkpoint, trigger=trigger)
