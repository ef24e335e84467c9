"""Equi-joins, forced join strategies, outer joins with defaults, key/value pairs and grids.

By default no hint is given: Catalyst and adaptive execution pick broadcast,
shuffled-hash or sort-merge from sizes measured at run time. A strategy can
be forced. Forcing a broadcast first counts the side to be replicated and
refuses beyond a row bound, because a broadcast that grows with the data
eventually exhausts executor memory.

Adaptive execution can split a hot key of an inner join, but not the kept
side's partner of an outer one. ``outer_join`` therefore takes pairs from an
inner join and lone rows from anti joins against the distinct keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Join strategy names and the Spark hint that forces each one.
STRATEGY_HINTS = {
    "broadcast": "broadcast",
    "shuffle_hash": "shuffle_hash",
    "sort_merge": "merge",
}
# Physical operator that shows a strategy took effect.
STRATEGY_OPERATORS = {
    "broadcast": "BroadcastHashJoin",
    "shuffle_hash": "ShuffledHashJoin",
    "sort_merge": "SortMergeJoin",
}
DEFAULT_BROADCAST_ROWS = 5_000_000


class BroadcastTooLarge(ValueError):
    pass


def checked_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``df`` hinted for broadcast after proving it has at most ``max_rows`` rows."""
    n = df.count()
    if n > max_rows:
        raise BroadcastTooLarge(f"{n} rows exceed the broadcast bound of {max_rows}")
    return F.broadcast(df)


def _join_cond(left: DataFrame, right: DataFrame, on: Sequence[str | tuple[str, str]]) -> Column:
    cond = None
    for k in on:
        lk, rk = (k, k) if isinstance(k, str) else k
        c = left[lk] == right[rk]
        cond = c if cond is None else cond & c
    return cond


def equi_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str | tuple[str, str]],
    how: str = "inner",
    strategy: str | None = None,
    build_side: str = "right",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Join on equal keys, optionally forcing ``strategy`` with ``build_side`` as the hashed side.

    ``on`` holds shared column names or ``(left, right)`` pairs; with pairs
    both key columns are kept. ``strategy`` is ``broadcast``,
    ``shuffle_hash`` or ``sort_merge``. A broadcast whose side exceeds
    ``max_broadcast_rows`` raises :class:`BroadcastTooLarge`.
    """
    if strategy is not None and strategy not in STRATEGY_HINTS:
        raise ValueError(f"unknown join strategy {strategy!r}")
    if strategy is not None:
        side = right if build_side == "right" else left
        if strategy == "broadcast":
            side = checked_broadcast(side, max_broadcast_rows)
        else:
            side = side.hint(STRATEGY_HINTS[strategy])
        if build_side == "right":
            right = side
        else:
            left = side
    if all(isinstance(k, str) for k in on):
        return left.join(right, list(on), how)
    return left.join(right, _join_cond(left, right, on), how)


def outer_join(left: DataFrame, right: DataFrame, on: Sequence[tuple[str, str]], how: str) -> DataFrame:
    """Left, right or full outer join whose hot keys can be split over tasks.

    The inputs have disjoint column names, and all columns are kept. Each side with
    lone rows is read twice.
    """
    cond = _join_cond(left, right, on)
    parts = [left.join(right, cond)]
    if how in ("left", "full"):
        keys = right.select(*[r for _, r in on]).distinct()
        parts.append(left.join(keys, _join_cond(left, keys, on), "left_anti"))
    if how in ("right", "full"):
        keys = left.select(*[k for k, _ in on]).distinct()
        parts.append(right.join(keys, _join_cond(keys, right, on), "left_anti"))
    joined = parts[0]
    for lone in parts[1:]:
        joined = joined.unionByName(lone, allowMissingColumns=True)
    return joined


def physical_plan(df: DataFrame) -> str:
    """The physical plan Spark chose for ``df``, as text."""
    return df._jdf.queryExecution().executedPlan().toString()


def strategy_used(df: DataFrame, strategy: str) -> bool:
    """Whether the planned query uses the physical join operator of ``strategy``."""
    return STRATEGY_OPERATORS[strategy] in physical_plan(df)


def outer_join_with_defaults(
    left: DataFrame,
    right: DataFrame,
    on: str | tuple[str, str],
    how: str,
    left_defaults: dict[str, object],
    right_defaults: dict[str, object],
    key_out: str | None = None,
) -> DataFrame:
    """Outer join giving one merged key and defaults for the columns of an absent side.

    A marker column on each side tells a missing partner from a null value,
    so a real null inside a present row stays null. ``left_defaults`` fills
    left columns when the left side is absent, and the same for the right.
    """
    lk, rk = (on, on) if isinstance(on, str) else on
    lm, rm = "_left_present", "_right_present"
    lf = left.withColumn(lm, F.lit(True))
    rf = right.withColumn(rm, F.lit(True))
    if lk == rk:
        rf = rf.withColumnRenamed(rk, "_right_key")
        rk = "_right_key"
    joined = outer_join(lf, rf, [(lk, rk)], how)
    cols = [F.coalesce(F.col(lk), F.col(rk)).alias(key_out or lk)]
    for c in left.columns:
        if c == lk:
            continue
        if c in left_defaults:
            cols.append(F.when(F.col(lm).isNull(), F.lit(left_defaults[c])).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    for c in right.columns:
        if c == (on if isinstance(on, str) else on[1]):
            continue
        if c in right_defaults:
            cols.append(F.when(F.col(rm).isNull(), F.lit(right_defaults[c])).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)


def pair_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_value: str,
    right_value: str,
    how: str = "inner",
    pair_col: str = "pair",
) -> DataFrame:
    """Key/value join giving ``(key, pair)`` with ``pair = struct(left, right)``.

    ``how`` is ``inner``, ``left`` or ``right``; the absent side's value is null.
    """
    lf = left.select(F.col(key).alias("_k"), F.col(left_value).alias("_lv"))
    rf = right.select(F.col(key).alias("_k2"), F.col(right_value).alias("_rv"))
    joined = lf.join(rf, lf["_k"] == rf["_k2"], how)
    k = F.col("_k") if how != "right" else F.col("_k2")
    return joined.select(
        k.alias(key), F.struct(F.col("_lv").alias("left"), F.col("_rv").alias("right")).alias(pair_col)
    )


def grid(rows: DataFrame, columns: DataFrame) -> DataFrame:
    """Every row of ``rows`` with every row of ``columns`` (a cartesian product).

    Meant for report grids of two small key domains; the product itself is
    the requested result. Spark plans it from the sizes of both sides.
    """
    return rows.crossJoin(columns)
