"""Streaming window aggregations in update and complete modes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewise.functions.text import space_words
from tidewise.operators.windows import window_col
from tidewise.plans.rooms import action_uv_sums


def _flat(g: DataFrame, keys: Sequence[str]) -> DataFrame:
    rest = [c for c in g.columns if c != "_w" and c not in keys]
    return g.select(
        F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), *keys, *rest
    )


def windowed_counts(
    stream: DataFrame, ts: str, size: str, keys: Sequence[str], delay: str | None = None
) -> DataFrame:
    """Row counts per window and key; with ``delay`` the state of closed windows is dropped.

    Run it in update mode to emit only the counts that changed in a trigger.
    Spark drops a late row when its window ended at or before the watermark
    of the previous micro-batch, so the live filter trails the per-row rule
    of :func:`tidewise.operators.lateness.window_end_late` by one batch.
    """
    s = stream.withWatermark(ts, delay) if delay else stream
    return _flat(s.groupBy(window_col(ts, size).alias("_w"), *keys).agg(F.count(F.lit(1)).alias("count")), keys)


def word_counts(lines: DataFrame, size: str, ts: str = "ts") -> DataFrame:
    """Per window of arrival time and word (single-space split), the number of occurrences.

    No watermark: late lines update old windows, so run it in complete mode.
    """
    w = lines.select(ts, F.explode(space_words("value")).alias("word"))
    return _flat(w.groupBy(window_col(ts, size).alias("_w"), "word").agg(F.count(F.lit(1)).alias("count")), ["word"])


def conditional_sums_by_window(
    stream: DataFrame, ts: str, size: str, keys: Sequence[str], sums: Sequence[Column], delay: str | None = None
) -> DataFrame:
    """Per window and key, the given conditional sums (a pivot that streams accept)."""
    s = stream.withWatermark(ts, delay) if delay else stream
    return _flat(s.groupBy(window_col(ts, size).alias("_w"), *keys).agg(*sums), keys)


def room_uv_by_processing_time(stream: DataFrame, size: str = "10 seconds", delay: str = "10 seconds") -> DataFrame:
    """Per room and window of the processing clock, one visitor total per known action.

    Every row of a micro-batch has that batch's clock, so none is late. ``delay`` covers a
    clock that was set back between two batches; after it, Spark drops a window's state.
    The watermark moves only when rows arrive, so run it in update mode to see the last
    window of an idle stream.
    """
    clocked = stream.withColumn("processed_at", F.current_timestamp())
    return conditional_sums_by_window(clocked, "processed_at", size, ["room_id"], action_uv_sums(), delay)
