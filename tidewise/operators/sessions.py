"""Gap-based sessions that scale past hot keys and hot instants.

A session is a maximal run of events in which each is at most ``gap``
after the previous one (exactly ``gap`` apart stays together); it starts at
its first event and ends at its last event plus ``gap``.

Spark's batch ``session_window`` sorts each key whole in one task, which a
key holding a tenth of the rows would overload. This works in two levels:

1. Repeated ``(key, instant)`` pairs collapse into one weighted point with a
   map-side partial aggregate, so a burst of identical stale records costs
   one row.
2. Points are cut by key and a time bucket (a minute by default, so even
   a key busy all week spreads over one task per minute); runs are found
   inside each bucket with ``lag`` and a running sum, giving session pieces.
3. Pieces of the same key are chained across bucket edges. Per key there
   are at most ``span / gap + span / bucket`` pieces, so this last scan is
   small even for the busiest key, and for the keyless form.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewise.functions.times import MICROS_PER_SECOND, duration_micros


def sessionize(
    df: DataFrame,
    ts_col: str,
    gap: str | int,
    keys: Sequence[str] = (),
    weight: Column | None = None,
    bucket: str | int = 60 * MICROS_PER_SECOND,
    start_col: str = "session_start",
    end_col: str = "session_end",
    count_col: str = "count",
) -> DataFrame:
    """One row per key and session: ``keys``, start, end and the summed ``weight``.

    ``weight`` defaults to 1 per row. Rows with a null time take no part.
    """
    gap_us = duration_micros(gap)
    bucket_us = duration_micros(bucket)
    w = weight if weight is not None else F.lit(1)
    points = (
        df.where(F.col(ts_col).isNotNull())
        .groupBy(*keys, F.col(ts_col).alias("_t"))
        .agg(F.sum(w).cast("bigint").alias("_w"))
        .withColumn("_tu", F.unix_micros("_t"))
        .withColumn("_b", F.floor(F.col("_tu") / F.lit(bucket_us)))
    )
    in_bucket = Window.partitionBy(*keys, "_b").orderBy("_tu")
    pieces = (
        points.withColumn(
            "_brk",
            F.when(F.col("_tu") - F.lag("_tu").over(in_bucket) > F.lit(gap_us), 1).otherwise(0),
        )
        .withColumn("_piece", F.sum("_brk").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*keys, "_b", "_piece")
        .agg(F.min("_tu").alias("_s"), F.max("_tu").alias("_l"), F.sum("_w").alias("_w"))
    )
    across = Window.partitionBy(*keys).orderBy("_s")
    chained = pieces.withColumn(
        "_new",
        F.when(F.coalesce(F.col("_s") - F.lag("_l").over(across) > F.lit(gap_us), F.lit(True)), 1).otherwise(0),
    ).withColumn("_sid", F.sum("_new").over(across.rowsBetween(Window.unboundedPreceding, 0)))
    return chained.groupBy(*keys, "_sid").agg(
        F.timestamp_micros(F.min("_s")).alias(start_col),
        F.timestamp_micros(F.max("_l") + F.lit(gap_us)).alias(end_col),
        F.sum("_w").cast("bigint").alias(count_col),
    ).drop("_sid")
