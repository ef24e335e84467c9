"""Watermarks and late data on tables replayed in arrival order.

A bounded-delay watermark is the largest event time seen so far minus a
delay. Here it advances after every row, in an explicit arrival order, so
results are deterministic (a live engine advances it on a timer or per
micro-batch, which makes them depend on timing).

Lateness belongs to a row's window, not to the row. For a tumbling window
``[s, e)`` let ``last = e - 1 ms``, its last millisecond. With ``wm`` the
watermark before the row:

* ``on_time`` when there is no watermark yet or ``wm < last``;
* ``late_accepted`` when ``last <= wm < last + allowed_lateness``: the
  window has fired and re-fires with a corrected result;
* ``too_late`` otherwise: the row goes to a side output.

The running maximum is a distributed prefix scan
(:func:`tidewise.operators.ordered.running_max`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewise.functions.times import MICROS_PER_MS, duration_micros, floor_time, shift
from tidewise.operators.ordered import running_max

ON_TIME = "on_time"
LATE_ACCEPTED = "late_accepted"
TOO_LATE = "too_late"


def with_watermark_before(
    df: DataFrame, order_col: str, ts_col: str, delay: str | int, out_col: str = "watermark"
) -> DataFrame:
    """Add ``out_col``: the watermark just before each row (largest earlier time minus ``delay``)."""
    seen = running_max(df, order_col, ts_col, "_wm_max", include_current=False)
    return seen.withColumn(out_col, shift("_wm_max", -duration_micros(delay))).drop("_wm_max")


def watermark_trace(df: DataFrame, order_col: str, ts_col: str, delay: str | int) -> DataFrame:
    """Per row: ``watermark`` after the row, and ``behind`` (time at or below the watermark before it)."""
    d = duration_micros(delay)
    before = running_max(df, order_col, ts_col, "_before", include_current=False)
    wm_before = shift("_before", -d)
    return before.select(
        *df.columns,
        shift(F.greatest(F.col("_before"), F.col(ts_col)), -d).alias("watermark"),
        F.when(F.col(ts_col).isNull() | wm_before.isNull(), F.lit(None).cast("boolean"))
        .otherwise(F.col(ts_col) <= wm_before)
        .alias("behind"),
    )


def lateness_status(
    ts: Column,
    window_start: Column,
    size: str | int,
    watermark: Column,
    allowed_lateness: str | int,
) -> Column:
    """``on_time``, ``late_accepted`` or ``too_late`` for a row of a tumbling window (null without a time)."""
    last_us = F.unix_micros(window_start) + F.lit(duration_micros(size) - MICROS_PER_MS)
    wm = F.unix_micros(watermark)
    return (
        F.when(ts.isNull(), F.lit(None).cast("string"))
        .when(watermark.isNull() | (wm < last_us), F.lit(ON_TIME))
        .when(wm < last_us + F.lit(duration_micros(allowed_lateness)), F.lit(LATE_ACCEPTED))
        .otherwise(F.lit(TOO_LATE))
    )


def classify_lateness(
    df: DataFrame,
    order_col: str,
    ts_col: str,
    size: str | int,
    delay: str | int,
    allowed_lateness: str | int,
) -> DataFrame:
    """Add ``window_start``, ``watermark`` (before the row) and ``status`` to every row."""
    wm = with_watermark_before(df, order_col, ts_col, delay)
    start = F.when(F.col(ts_col).isNotNull(), floor_time(ts_col, size))
    return wm.withColumn("window_start", start).withColumn(
        "status",
        lateness_status(F.col(ts_col), F.col("window_start"), size, F.col("watermark"), allowed_lateness),
    )


def window_end_late(
    df: DataFrame, order_col: str, ts_col: str, size: str | int, delay: str | int
) -> DataFrame:
    """Add ``window_start``, ``window_end``, ``watermark`` and ``late`` (window end at or below it).

    This is the micro-batch engine's rule for a watermarked windowed
    aggregation read one row per trigger: a row is dropped once the
    watermark has reached its window's end.
    """
    wm = with_watermark_before(df, order_col, ts_col, delay)
    start = floor_time(ts_col, size)
    end = shift(start, duration_micros(size))
    return (
        wm.withColumn("window_start", start)
        .withColumn("window_end", end)
        .withColumn("late", F.coalesce(F.col("window_end") <= F.col("watermark"), F.lit(False)))
    )
