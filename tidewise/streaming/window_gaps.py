"""Windows in which only one of two feeds had lines, reported when they close and corrected by late lines."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewise.functions.times import duration_micros, floor_time, shift
from tidewise.streaming.io import last_batch, start_batches, write_batch


def _gaps(groups: DataFrame, feeds: tuple[str, str]) -> DataFrame:
    """``missing`` names the feed without lines, ``lines`` counts those of the other; both null where both have lines."""
    left, right = feeds
    return groups.select(
        "key",
        "window_start",
        F.when(F.col(left) == 0, F.lit(left)).when(F.col(right) == 0, F.lit(right)).alias("missing"),
        F.when((F.col(left) == 0) | (F.col(right) == 0), F.col(left) + F.col(right)).alias("lines"),
    )


def run_window_gaps(
    left: DataFrame,
    right: DataFrame,
    feeds: tuple[str, str],
    size: str,
    delay: str,
    path: str,
    open_path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Compare two streams of ``key, ts`` per key and tumbling window of ``size``; ``feeds`` names them.

    A window closes once a line comes from ``delay`` after its end. Each batch writes to ``path``
    the gaps of the windows that close, and every closed window that late lines change: with
    its new count, or with a null ``missing`` if they fill the gap. The line counts of all
    windows stay in state, so no line is too late. Windows that are still open wait in
    ``open_path``, one version per batch, of which only the latest two are needed.
    """

    def side(stream: DataFrame, is_left: int) -> DataFrame:
        timed = stream.where("key IS NOT NULL AND ts IS NOT NULL")
        return timed.select("key", floor_time("ts", size).alias("window_start"), F.lit(is_left).alias("_left"))

    lines = side(left, 1).unionByName(side(right, 0))
    counts = lines.groupBy("key", "window_start").agg(
        F.sum("_left").cast("bigint").alias(feeds[0]), F.sum(1 - F.col("_left")).cast("bigint").alias(feeds[1])
    )
    waits = duration_micros(size) + duration_micros(delay)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            waiting = batch.limit(0)
            if batch_id:
                waiting = batch.sparkSession.read.schema(batch.schema).parquet(os.path.join(open_path, f"batch={batch_id - 1}"))
            groups = batch.unionByName(waiting.join(batch, ["key", "window_start"], "left_anti"))
            # The latest window is always open, so its start is the clock that the next batch goes on from.
            clock = groups.agg(F.max("window_start")).first()[0]
            closed = F.col("window_start") <= shift(F.lit(clock).cast("timestamp"), -waits)
            write_batch(_gaps(groups.where(closed), feeds), path, batch_id)
            write_batch(groups.where(~closed), open_path, batch_id)
        finally:
            batch.unpersist()

    return start_batches(counts, handle, checkpoint, "update", trigger)


def finish_window_gaps(spark: SparkSession, feeds: tuple[str, str], path: str, open_path: str, checkpoint: str) -> None:
    """Report the gaps of the windows that were still open when input ended.

    They take the place of the next batch. Should the job be started again with more input,
    that batch replaces them and goes on from the open windows.
    """
    last = last_batch(spark, checkpoint)
    write_batch(_gaps(spark.read.parquet(os.path.join(open_path, f"batch={last}")), feeds), path, last + 1)
