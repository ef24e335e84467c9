"""Event-time windows: tumbling, sliding, per-pane incremental, raw rows and concatenation.

Windows are half-open ``[start, end)`` and aligned to the Unix epoch, and
come out as flat ``window_start`` / ``window_end`` columns. Grouped forms
use ``groupBy(..., F.window(...))`` so the partial aggregate runs map-side
before the shuffle; a sliding window copies each row into ``size / slide``
windows inside the same stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewise.functions.times import duration_micros

WINDOW_START = "window_start"
WINDOW_END = "window_end"


def _interval(spec: str | int) -> str:
    return f"{duration_micros(spec)} microseconds"


def window_col(ts: str, size: str | int, slide: str | int | None = None) -> Column:
    if slide is None:
        return F.window(ts, _interval(size))
    return F.window(ts, _interval(size), _interval(slide))


def windowed_agg(
    df: DataFrame,
    ts: str,
    size: str | int,
    aggs: Sequence[Column],
    keys: Sequence[str | Column] = (),
    slide: str | int | None = None,
) -> DataFrame:
    """``aggs`` per key and window: ``keys``, ``window_start``, ``window_end``, then the aggregates."""
    g = df.groupBy(*keys, window_col(ts, size, slide).alias("_w")).agg(*aggs)
    key_names = [k if isinstance(k, str) else None for k in keys]
    rest = [c for c in g.columns if c != "_w"]
    return g.select(
        *[c for c in rest if c in key_names],
        F.col("_w.start").alias(WINDOW_START),
        F.col("_w.end").alias(WINDOW_END),
        *[c for c in rest if c not in key_names],
    )


def pane_sums(
    df: DataFrame,
    ts: str,
    size: str | int,
    slide: str | int,
    sums: dict[str, Column],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Sliding-window sums kept as one running sum per key.

    Each ``slide``-long pane is summed once. It is added where it enters the windows of
    ``size`` (a multiple of ``slide``) and subtracted where it leaves them, so the work
    before the output does not grow with the length of a window. A key has at most two
    such steps per pane of the time span. Windows without rows do not appear.
    """
    size_us, slide_us = duration_micros(size), duration_micros(slide)
    if size_us % slide_us:
        raise ValueError("window size must be a multiple of the slide")
    panes = windowed_agg(df, ts, slide_us, [v.alias(k) for k, v in sums.items()], keys)
    start = F.unix_micros(WINDOW_START)
    held = {**{k: F.col(k) for k in sums}, "_panes": F.lit(1)}
    enters = panes.select(*keys, (start - (size_us - slide_us)).alias("_at"), *[c.alias(k) for k, c in held.items()])
    leaves = panes.select(*keys, (start + slide_us).alias("_at"), *[(-c).alias(k) for k, c in held.items()])
    steps = enters.unionByName(leaves).groupBy(*keys, "_at").agg(*[F.sum(k).alias(k) for k in held])
    order = Window.partitionBy(*keys).orderBy("_at")
    running = steps.select(*keys, "_at", F.lead("_at").over(order).alias("_next"), *[F.sum(k).over(order).alias(k) for k in held])
    # The sums stay the same for all window starts before the next step.
    starts = F.explode(F.sequence(F.col("_at"), F.col("_next") - slide_us, F.lit(slide_us)))
    found = running.where("_panes > 0").select(*keys, starts.alias("_at"), *sums)
    return found.select(
        *keys, F.timestamp_micros("_at").alias(WINDOW_START), F.timestamp_micros(F.col("_at") + size_us).alias(WINDOW_END), *sums
    )


def window_rows(df: DataFrame, ts: str, size: str | int, slide: str | int | None = None) -> DataFrame:
    """Every row once per window containing it, with ``window_start`` and ``window_end`` first."""
    w = window_col(ts, size, slide)
    return df.select(w.alias("_w"), *df.columns).select(
        F.col("_w.start").alias(WINDOW_START), F.col("_w.end").alias(WINDOW_END), *df.columns
    )


def window_concat(
    df: DataFrame,
    ts: str,
    size: str | int,
    text_col: str,
    order_cols: Sequence[str],
    sep: str = "-",
    keys: Sequence[str] = (),
    slide: str | int | None = None,
    out_col: str = "text",
) -> DataFrame:
    """Per window, the ``text_col`` values joined with ``sep`` in ``order_cols`` order.

    Values are sorted inside each window's group after the shuffle; a
    window's text is the output itself, so its size is that of the result.
    """
    ordered = F.struct(*[F.col(c) for c in order_cols], F.col(text_col).alias("_v"))
    g = windowed_agg(df, ts, size, [F.collect_list(ordered).alias("_parts")], keys, slide)
    return g.select(
        *keys,
        WINDOW_START,
        WINDOW_END,
        F.array_join(F.transform(F.array_sort("_parts"), lambda p: p["_v"]), sep).alias(out_col),
    )
