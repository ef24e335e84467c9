"""Time-bounded joins: rows of equal key whose times lie within a range.

A plain equi-join on the key followed by a range filter compares every
pair of a key's rows. With one hot user holding a tenth of the data that
is quadratic in a single task. Here both sides also carry a time bucket of
width ``upper - lower`` and join on ``(key, bucket)``: a row of one side
is copied into the (at most two) buckets that its range touches, the other
side stays single, and each pair is found exactly once. A hot key is then
spread over its time buckets, and adaptive execution can still split a
bucket that is itself skewed.

Pairs come from an inner join; a preserved side's unmatched rows come from
anti joins against the first and last time of the other side in each of a
key's buckets, so neither side is copied there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewise.functions.times import MICROS_PER_SECOND, duration_micros

_LB = "_ij_lbucket"
_RB = "_ij_rbucket"
_FIRST = "_ij_first"
_LAST = "_ij_last"


def _pairs(on: Sequence[str | tuple[str, str]]) -> list[tuple[str, str]]:
    return [(k, k) if isinstance(k, str) else (k[0], k[1]) for k in on]


def _range_cond(
    left: DataFrame,
    right: DataFrame,
    left_ts: str,
    right_ts: str,
    lower_us: int,
    upper_us: int,
    lower_inclusive: bool,
    upper_inclusive: bool,
) -> Column:
    lu = F.unix_micros(left[left_ts])
    ru = F.unix_micros(right[right_ts])
    lo = ru >= lu + F.lit(lower_us) if lower_inclusive else ru > lu + F.lit(lower_us)
    hi = ru <= lu + F.lit(upper_us) if upper_inclusive else ru < lu + F.lit(upper_us)
    return lo & hi


def _bucket(ts: str, width_us: int, shift_us: int = 0) -> Column:
    return F.floor((F.unix_micros(F.col(ts)) + F.lit(shift_us)) / F.lit(width_us)).cast("bigint")


def _copies(ts: str, width_us: int, lo_shift: int, hi_shift: int) -> Column:
    """Every bucket index between those of ``ts + lo_shift`` and ``ts + hi_shift``."""
    return F.explode(F.sequence(_bucket(ts, width_us, lo_shift), _bucket(ts, width_us, hi_shift)))


def interval_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str | tuple[str, str]],
    left_ts: str,
    right_ts: str,
    lower: str | int,
    upper: str | int,
    how: str = "inner",
    lower_inclusive: bool = True,
    upper_inclusive: bool = True,
    bucket_width: str | int | None = None,
) -> DataFrame:
    """Pairs with equal keys and ``left_ts + lower <= right_ts <= left_ts + upper``.

    ``on`` names key columns, either shared names or ``(left, right)`` pairs;
    all other column names must differ between the sides. ``lower`` and
    ``upper`` are signed durations (text such as ``"-1 second"`` or micros).
    Either end can be made exclusive. ``how`` is ``inner``, ``left``,
    ``right`` or ``full``; unmatched rows of a preserved side appear once,
    with the other side's columns null. Rows with a null key or time never
    pair. The result has the left columns, then the right columns.

    Pairs always come from an inner join, whose skewed partitions adaptive
    execution can split on either side. Unmatched rows come from anti joins
    against the other side reduced to one row per key and bucket, so a hot
    key (or a burst of stale copies at one instant) costs few rows there.
    """
    lower_us, upper_us = duration_micros(lower), duration_micros(upper)
    if upper_us < lower_us:
        raise ValueError("upper bound is below lower bound")
    width = duration_micros(bucket_width) if bucket_width else max(upper_us - lower_us, MICROS_PER_SECOND)
    pairs = _pairs(on)
    how = {"left_outer": "left", "right_outer": "right", "outer": "full", "full_outer": "full"}.get(how, how)
    if how not in ("inner", "left", "right", "full"):
        raise ValueError(f"unsupported join type {how!r}")
    lkeys = [lk for lk, _ in pairs]
    rkeys = [rk for _, rk in pairs]

    def keyed(lf: DataFrame, rf: DataFrame) -> Column:
        cond = lf[_LB] == rf[_RB]
        for lk, rk in pairs:
            cond = cond & (lf[lk] == rf[rk])
        return cond & _range_cond(lf, rf, left_ts, right_ts, lower_us, upper_us, lower_inclusive, upper_inclusive)

    def lone(rows: DataFrame, keys: list[str], ts: str, other: DataFrame, other_keys: list[str], other_ts: str, first_us: int) -> DataFrame:
        """The ``rows`` without a partner in ``other``, whose times reach from ``first_us`` after them over the whole range.

        In buckets as wide as the range, a row's partners start in its own bucket or in the one before.
        If it has any there, the first or the last of that bucket is one.
        """
        span = max(upper_us - lower_us, 1)

        def start(micros: Column) -> Column:
            return micros - F.pmod(micros, F.lit(span))

        ends = other.groupBy(*other_keys, start(F.unix_micros(other_ts) + F.lit(first_us)).alias(_RB)).agg(
            F.min(other_ts).alias(_FIRST), F.max(other_ts).alias(_LAST)
        )
        for back in (0, span):
            cond = start(F.unix_micros(rows[ts])) - F.lit(back) == ends[_RB]
            for k, ok in zip(keys, other_keys):
                cond = cond & (rows[k] == ends[ok])
            bounds = (lower_us, upper_us, lower_inclusive, upper_inclusive)
            near = [
                _range_cond(rows, ends, ts, end, *bounds) if other is right else _range_cond(ends, rows, end, ts, *bounds)
                for end in (_FIRST, _LAST)
            ]
            rows = rows.join(ends, cond & (near[0] | near[1]), "left_anti")
        return rows

    # A left row's range touches at most two right buckets: copy it into both.
    lf = left.withColumn(_LB, _copies(left_ts, width, lower_us, upper_us))
    rf = right.withColumn(_RB, _bucket(right_ts, width))
    result = lf.join(rf, keyed(lf, rf), "inner").select(
        *[lf[c] for c in left.columns], *[rf[c] for c in right.columns]
    )
    if how in ("left", "full"):
        alone = lone(left, lkeys, left_ts, right, rkeys, right_ts, -upper_us)
        nulls = [F.lit(None).cast(f.dataType).alias(f.name) for f in right.schema.fields]
        result = result.unionByName(alone.select(*left.columns, *nulls))
    if how in ("right", "full"):
        alone = lone(right, rkeys, right_ts, left, lkeys, left_ts, lower_us)
        nulls = [F.lit(None).cast(f.dataType).alias(f.name) for f in left.schema.fields]
        result = result.unionByName(alone.select(*nulls, *right.columns))
    return result


def interval_exists(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str | tuple[str, str]],
    left_ts: str,
    right_ts: str,
    lower: str | int,
    upper: str | int,
    negate: bool = False,
    bucket_width: str | int | None = None,
) -> DataFrame:
    """Left rows that have (or, with ``negate``, lack) a partner in the interval join.

    A semi join: each left row appears at most once, however many partners
    it has. Only the right side's distinct ``(key, time)`` points are
    shuffled, so repeated right rows cost nothing extra.
    """
    lower_us, upper_us = duration_micros(lower), duration_micros(upper)
    width = duration_micros(bucket_width) if bucket_width else max(upper_us - lower_us, MICROS_PER_SECOND)
    pairs = _pairs(on)
    lf = left.withColumn(_LB, _bucket(left_ts, width))
    points = right.select(*[rk for _, rk in pairs], right_ts).distinct()
    rf = points.withColumn(_RB, _copies(right_ts, width, -upper_us, -lower_us))
    cond = lf[_LB] == rf[_RB]
    for lk, rk in pairs:
        cond = cond & (lf[lk] == rf[rk])
    cond = cond & _range_cond(lf, rf, left_ts, right_ts, lower_us, upper_us, True, True)
    return lf.join(rf, cond, "left_anti" if negate else "left_semi").drop(_LB)
