"""Scans in arrival order without funnelling rows through one task.

Watermarks, out-of-order flags and count windows depend on every earlier
row in an arrival order. ``Window.orderBy`` with no partition would sort
the whole table in a single task. Instead rows are cut into buckets of
consecutive order values; each bucket is summarised (its maximum or its
row count), the small per-bucket table is scanned, and the carry from all
earlier buckets is joined back so each bucket finishes on its own.

Buckets are cut at quantiles of the order column, so they hold about equal
row counts whatever the gaps in it. Their number grows with the rows; Spark
picks how to join the per-bucket table from its size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_ord_bucket"
DEFAULT_ROWS_PER_BUCKET = 1 << 20
# Few rows are spread as well, so that every input takes the same path.
MIN_BUCKETS = 8


@dataclass(frozen=True)
class Bucketing:
    """Rising order values at which a new bucket begins."""

    edges: tuple[float, ...]

    def assign(self, df: DataFrame, order_col: str) -> DataFrame:
        """``df`` with the bucket of each row; rows without an order value share bucket -1."""
        splits = [-math.inf, *self.edges, math.inf]
        if len(splits) < 3:
            return df.withColumn(BUCKET, F.lit(0.0))
        value = df.withColumn("_ord_value", F.coalesce(F.col(order_col).cast("double"), F.lit(math.nan)))
        found = Bucketizer(splits=splits, inputCol="_ord_value", outputCol=BUCKET, handleInvalid="keep").transform(value)
        return found.withColumn(BUCKET, F.when(F.isnan("_ord_value"), F.lit(-1.0)).otherwise(F.col(BUCKET))).drop("_ord_value")


def plan_buckets(df: DataFrame, order_col: str, rows_per_bucket: int | None = None) -> Bucketing:
    """Cut an integer order column into buckets of about ``rows_per_bucket`` rows.

    ``rows_per_bucket`` defaults to :data:`DEFAULT_ROWS_PER_BUCKET`, read when called.
    """
    order = df.select(order_col)
    buckets = max(MIN_BUCKETS, math.ceil(order.count() / (rows_per_bucket or DEFAULT_ROWS_PER_BUCKET)))
    cuts = [i / buckets for i in range(1, buckets)]
    found = order.agg(F.percentile_approx(order_col, cuts, max(10_000, 4 * buckets))).first()[0]
    return Bucketing(tuple(sorted({float(x) for x in found or ()})))


def _carry(summary: DataFrame, keys: Sequence[str], value: str, fn) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    return summary.select(*keys, BUCKET, fn(value).over(w).alias("_carry"))


def running_max(
    df: DataFrame,
    order_col: str,
    value_col: str,
    out_col: str,
    keys: Sequence[str] = (),
    include_current: bool = False,
    bucketing: Bucketing | None = None,
    include_ties: bool = False,
) -> DataFrame:
    """Add ``out_col``: the largest ``value_col`` among rows before this one in ``order_col`` order.

    With ``include_current`` the row itself counts too. Nulls are ignored;
    the result is null while no earlier value exists. ``order_col`` must be
    an integer column, with unique values per key unless ``include_ties`` is
    set: then all rows of an equal order value count, this one included.
    """
    b = bucketing or plan_buckets(df, order_col)
    end = 0 if include_current else -1
    rows = b.assign(df, order_col)
    summary = rows.groupBy(*keys, BUCKET).agg(F.max(value_col).alias("_bmax"))
    carry = _carry(summary, keys, "_bmax", F.max)
    w = Window.partitionBy(*keys, BUCKET).orderBy(order_col)
    if include_ties:
        w = w.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    else:
        w = w.rowsBetween(Window.unboundedPreceding, end)
    return (
        rows.join(carry, [*keys, BUCKET], "left")
        .withColumn(out_col, F.greatest(F.max(value_col).over(w), F.col("_carry")))
        .drop(BUCKET, "_carry")
    )


def sequence_number(
    df: DataFrame,
    order_cols: Sequence[str],
    out_col: str,
    keys: Sequence[str] = (),
    bucketing: Bucketing | None = None,
) -> DataFrame:
    """Add ``out_col``: the 0-based rank of each row within its key by ``order_cols``.

    The first order column must be an integer arrival number; later ones
    break ties (such as a word's position within its line). The per-key
    counts of earlier buckets are added to a ``row_number`` taken inside
    each bucket, so no key is ever sorted whole in one task.
    """
    first = order_cols[0]
    b = bucketing or plan_buckets(df, first)
    rows = b.assign(df, first)
    summary = rows.groupBy(*keys, BUCKET).agg(F.count(F.lit(1)).alias("_bn"))
    carry = _carry(summary, keys, "_bn", F.sum)
    w = Window.partitionBy(*keys, BUCKET).orderBy(*order_cols)
    return (
        rows.join(carry, [*keys, BUCKET], "left")
        .withColumn(out_col, F.coalesce(F.col("_carry"), F.lit(0)) + F.row_number().over(w) - 1)
        .drop(BUCKET, "_carry")
    )


def count_windows(
    df: DataFrame,
    order_cols: Sequence[str],
    size: int,
    keys: Sequence[str] = (),
    aggs: Sequence[Column] = (),
    index_col: str = "group_index",
) -> DataFrame:
    """Consecutive groups of ``size`` rows per key in arrival order; unfinished groups are dropped.

    Returns one row per full group with ``index_col`` (0 for the first),
    ``count`` and any extra ``aggs`` evaluated over the group's rows.
    """
    seq = sequence_number(df, order_cols, "_seq", keys)
    grouped = seq.groupBy(*keys, (F.floor(F.col("_seq") / F.lit(size))).cast("bigint").alias(index_col)).agg(
        F.count(F.lit(1)).alias("count"), *aggs
    )
    return grouped.where(F.col("count") == F.lit(size))
