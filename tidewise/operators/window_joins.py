"""Joins of two inputs on key and tumbling window.

Rows of both sides are assigned to the epoch-aligned window of their own
time, and the sides are joined on ``(keys, window_start)``. Per key and
window this gives every pair when both sides have rows; the one-sided
forms return the rows of one side whose key and window hold nothing on
the other side (an anti join), padded with default values. The full form
puts all three together, so a busy key and window can be split over tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewise.functions.times import floor_time
from tidewise.functions.udfs import flat_map_rows
from tidewise.operators.joins import outer_join

_LW = "_wj_left_window"
_RW = "_wj_right_window"


def _with_window(df: DataFrame, ts: str, size: str | int, name: str) -> DataFrame:
    return df.withColumn(name, floor_time(ts, size))


def _cond(left: DataFrame, right: DataFrame, keys: Sequence[tuple[str, str]]) -> Column:
    c = left[_LW] == right[_RW]
    for lk, rk in keys:
        c = c & (left[lk] == right[rk])
    return c


def window_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[tuple[str, str]],
    left_ts: str,
    right_ts: str,
    size: str | int,
    how: str = "inner",
) -> DataFrame:
    """Window join of two inputs with disjoint column names.

    ``how``: ``inner`` (all pairs of a key and window), ``left_only`` (left
    rows whose key and window have no right row), ``right_only`` (the
    mirror), or ``full`` (pairs plus both kinds of lone rows, with the other
    side's columns null). The window columns are dropped from the result.
    """
    lf = _with_window(left, left_ts, size, _LW)
    rf = _with_window(right, right_ts, size, _RW)
    cond = _cond(lf, rf, keys)
    if how == "inner":
        return lf.join(rf, cond, "inner").drop(_LW, _RW)
    if how == "left_only":
        return lf.join(rf, cond, "left_anti").drop(_LW)
    if how == "right_only":
        return rf.join(lf, cond, "left_anti").drop(_RW)
    if how == "full":
        return outer_join(lf, rf, [(_LW, _RW), *keys], "full").drop(_LW, _RW)
    raise ValueError(f"unsupported window join {how!r}")


def window_cogroup_rows(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[tuple[str, str]],
    left_ts: str,
    right_ts: str,
    size: str | int,
    fn: Callable[[list[dict], list[dict]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Call ``fn(left_rows, right_rows)`` once per key and window; either side may be empty.

    Like :func:`window_cogroup`, but with plain rows instead of pandas frames, and many
    groups in each batch sent to Python: the better choice for many small groups. ``fn``
    returns tuples in the order of ``schema``. Timestamps are local to the session's zone.
    A group must fit in memory; the rows that ``fn`` yields need not.
    """
    names = [f"_key_{i}" for i in range(len(keys))]

    def side(df: DataFrame, own: Sequence[str], ts: str, here: str, there: DataFrame, other: str) -> DataFrame:
        none = F.lit(None).cast(there.schema)
        key = [F.col(k).alias(n) for k, n in zip(own, names)]
        return df.select(*key, floor_time(ts, size).alias(_LW), F.struct(*df.columns).alias(here), none.alias(other))

    both = side(left, [k for k, _ in keys], left_ts, "l", right, "r").unionByName(
        side(right, [k for _, k in keys], right_ts, "r", left, "l")
    )
    groups = both.groupBy(*names, _LW).agg(F.collect_list("l").alias("l"), F.collect_list("r").alias("r"))

    zone = left.sparkSession.conf.get("spark.sql.session.timeZone")
    times = [[f.name for f in df.schema if isinstance(f.dataType, T.TimestampType)] for df in (left, right)]

    def local(rows: list[dict], names: list[str]) -> list[dict]:
        for row in rows:
            for name in names:
                row[name] = row[name] and pd.Timestamp(row[name]).tz_convert(zone).tz_localize(None)
        return rows

    return flat_map_rows(groups.select("l", "r"), lambda l, r: fn(local(l, times[0]), local(r, times[1])), schema)


def window_cogroup(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[tuple[str, str]],
    left_ts: str,
    right_ts: str,
    size: str | int,
    fn,
    schema: str,
) -> DataFrame:
    """Call ``fn(left_rows, right_rows)`` once per key and window; either side may be empty.

    ``fn`` takes two pandas frames (each with a ``window_start`` column) and
    returns a pandas frame of ``schema``. Both sides are co-partitioned by
    key and window and each group is buffered in one Python worker, so a
    group must fit in memory; prefer :func:`window_join` when the function
    is a join.
    """
    lk = [k[0] for k in keys]
    rk = [k[1] for k in keys]
    lg = _with_window(left, left_ts, size, "window_start").groupBy(*lk, "window_start")
    rg = _with_window(right, right_ts, size, "window_start").groupBy(*rk, "window_start")
    return lg.cogroup(rg).applyInPandas(fn, schema)
