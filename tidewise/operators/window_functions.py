"""User functions over windows: reduce, accumulate, apply, and running totals.

Folds and accumulators that map onto built-in aggregates run as Spark's
partial and final aggregation: each task folds its rows, partial results
merge after the shuffle. ``window_apply`` is the escape hatch for a
function of all a window's rows; it buffers each group in a Python worker.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewise.operators.windows import WINDOW_END, WINDOW_START, window_col, windowed_agg

# Associative folds and the built-in aggregate that computes each.
FOLDS: dict[str, Callable[[Column], Column]] = {
    "sum": F.sum,
    "min": F.min,
    "max": F.max,
    "and": F.bool_and,
    "or": F.bool_or,
}


def window_reduce(
    df: DataFrame,
    ts: str,
    size: str | int,
    value: Column,
    fold: str,
    keys: Sequence[str] = (),
    slide: str | int | None = None,
    out_col: str = "value",
) -> DataFrame:
    """Fold ``value`` pairwise within each key and window with an associative ``fold``."""
    if fold not in FOLDS:
        raise ValueError(f"unknown fold {fold!r}; use one of {sorted(FOLDS)}")
    return windowed_agg(df, ts, size, [FOLDS[fold](value).alias(out_col)], keys, slide)


@dataclass(frozen=True)
class Field:
    """One field of an accumulator.

    ``start`` is its value with nothing added, ``add`` is each row's contribution, and
    ``merge`` names the associative operation that combines contributions and partial
    values (one of :data:`FOLDS`). Structs compare field by field, so ``min`` and ``max``
    over a struct also find the row that comes first or last.
    """

    add: Column
    merge: str = "sum"
    start: Column | None = None

    def folded(self) -> Column:
        if self.merge not in FOLDS:
            raise ValueError(f"unknown fold {self.merge!r}; use one of {sorted(FOLDS)}")
        value = FOLDS[self.merge](self.add)
        return value if self.start is None else F.coalesce(value, self.start)


@dataclass(frozen=True)
class Accumulator:
    """An aggregate of the caller's own: named fields, and the result made from their final values.

    Spark folds each task's rows first and merges the partial values after the shuffle.
    """

    fields: dict[str, Field]
    result: Callable[[dict[str, Column]], Column]

    def column(self) -> Column:
        """The aggregate as an expression for ``groupBy(...).agg``."""
        return self.result({name: field.folded() for name, field in self.fields.items()})


def window_aggregate(
    df: DataFrame,
    ts: str,
    size: str | int,
    acc: Accumulator,
    keys: Sequence[str] = (),
    slide: str | int | None = None,
    out_col: str = "value",
) -> DataFrame:
    """Run ``acc`` per key and window as a partial-then-final aggregation."""
    return windowed_agg(df, ts, size, [acc.column().alias(out_col)], keys, slide)


def window_apply(
    df: DataFrame,
    ts: str,
    size: str | int,
    fn,
    schema: str,
    keys: Sequence[str] = (),
    slide: str | int | None = None,
) -> DataFrame:
    """Call ``fn(pandas_frame)`` with all rows of one key and window; it returns any number of rows.

    The frame carries ``window_start`` and ``window_end``. Each group is
    buffered whole in one Python worker.
    """
    w = window_col(ts, size, slide)
    rows = df.select(*df.columns, w.alias("_w")).select(
        *df.columns, F.col("_w.start").alias(WINDOW_START), F.col("_w.end").alias(WINDOW_END)
    )
    return rows.groupBy(*keys, WINDOW_START, WINDOW_END).applyInPandas(fn, schema)


def running_totals(
    windowed: DataFrame, keys: Sequence[str], end_col: str, value_col: str, out_col: str = "running_total"
) -> DataFrame:
    """Add each key's running sum of ``value_col`` over windows ending at or before this one.

    A key has at most one row per window, and the window count is bounded
    by the time span over the slide, so each key's scan is small even for
    the busiest key.
    """
    w = Window.partitionBy(*keys).orderBy(end_col).rangeBetween(Window.unboundedPreceding, 0)
    return windowed.withColumn(out_col, F.sum(value_col).over(w))
