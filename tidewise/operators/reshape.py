"""Long-to-wide and wide-to-long reshaping.

Pivots over a listed set of values skip the job that would discover them,
and fill only the generated columns, never the keys. Conditional pivots
(``sum`` or ``max`` of ``CASE WHEN``) give control over what rows of other
categories contribute.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewise.functions.columns import literal_pattern


def pivot_listed(
    df: DataFrame,
    group_cols: Sequence[str],
    pivot_col: str,
    values: Sequence[str],
    value_col: str,
    agg: str = "sum",
    fill: object | None = 0,
) -> DataFrame:
    """Long to wide over ``values``: one column per listed value, gaps filled with ``fill``.

    Every group appears, even one with no row of a listed value.
    """
    fn = getattr(F, agg)
    wide = df.groupBy(*group_cols).pivot(pivot_col, list(values)).agg(fn(value_col))
    return wide.fillna(fill, subset=list(values)) if fill is not None else wide


def distinct_names(values: Sequence[str], taken: Sequence[str] = ()) -> list[str]:
    """A column name for each value, distinct without regard to case: repeats get the next free number."""
    used = {t.lower() for t in taken} | {v.lower() for v in values}
    names, seen = [], {t.lower() for t in taken}
    for value in values:
        name, number = value, 1
        while name.lower() in (seen if number == 1 else used):
            number += 1
            name = f"{value}_{number}"
        seen.add(name.lower())
        used.add(name.lower())
        names.append(name)
    return names


def pivot_discovered(
    df: DataFrame,
    group_cols: Sequence[str],
    pivot_col: str,
    value_col: str,
    agg: str = "sum",
    fill: object | None = None,
) -> DataFrame:
    """Long to wide over the distinct values found in ``pivot_col`` (one extra job finds them).

    The distinct values travel to the driver to become the schema (Spark
    caps them at ``spark.sql.pivotMaxValues``), so this suits columns with a
    small fixed domain; for anything larger list the values explicitly.

    Values that differ only in case would give column names that Spark and
    most file formats cannot tell apart. In sorted order, the first keeps its
    value as its name and the next get ``_2``, ``_3`` and so on. Every generated
    column has its exact value as ``value`` in its metadata.
    """
    fn = getattr(F, agg)
    wide = df.groupBy(*group_cols).pivot(pivot_col).agg(fn(value_col))
    values = wide.columns[len(group_cols):]
    temp = [f"_pivot_{i}" for i in range(len(values))]
    wide = wide.toDF(*group_cols, *temp)
    if fill is not None:
        wide = wide.fillna(fill, subset=temp)
    names = distinct_names(values, taken=group_cols)
    return wide.select(
        *group_cols, *[F.col(t).alias(n, metadata={"value": v}) for t, n, v in zip(temp, names, values)]
    )


def conditional_pivot(
    df: DataFrame,
    group_cols: Sequence[str | Column],
    pivot_col: str,
    values: Sequence[str],
    value_col: str,
    agg: str = "sum",
    otherwise: object | None = 0,
    names: dict[str, str] | None = None,
    null_as: object | None = None,
) -> DataFrame:
    """One column per listed value: ``agg(CASE WHEN pivot_col = v THEN value ELSE otherwise END)``.

    ``null_as`` replaces a null value inside a matching row before
    aggregating (``None`` leaves it out). Columns are named after their
    values unless ``names`` maps them.
    """
    fn = getattr(F, agg)
    v = F.col(value_col) if null_as is None else F.coalesce(F.col(value_col), F.lit(null_as))
    cols = []
    for val in values:
        e = F.when(F.col(pivot_col) == F.lit(val), v)
        if otherwise is not None:
            e = e.otherwise(F.lit(otherwise))
        cols.append(fn(e).alias((names or {}).get(val, val)))
    return df.groupBy(*group_cols).agg(*cols)


def unpivot_where(
    df: DataFrame,
    ids: Sequence[str],
    columns: Sequence[str],
    name_col: str,
    value_col: str,
    keep: Column | None = None,
) -> DataFrame:
    """Wide to long: one row per id row and listed column, kept when ``keep`` holds."""
    long = df.unpivot(list(ids), list(columns), name_col, value_col)
    return long.where(keep) if keep is not None else long


def pack_pairs(columns: Sequence[str], sep: str = ",", kv: str = ":") -> Column:
    """Text ``name:value,name:value,...`` over ``columns`` (nulls written as empty values)."""
    return F.concat_ws(
        sep, *[F.concat(F.lit(c + kv), F.coalesce(F.col(c).cast("string"), F.lit(""))) for c in columns]
    )


def unpack_pairs(
    df: DataFrame,
    keep: Sequence[str],
    packed_col: str,
    name_col: str,
    value_col: str,
    value_type: str = "bigint",
    sep: str = ",",
    kv: str = ":",
) -> DataFrame:
    """Explode packed ``name:value`` text back into rows of name and typed value."""
    part = F.explode(F.split(F.col(packed_col), literal_pattern(sep))).alias("_part")
    return df.select(*keep, packed_col, part).select(
        *keep,
        F.split_part("_part", F.lit(kv), F.lit(1)).alias(name_col),
        F.split_part("_part", F.lit(kv), F.lit(2)).try_cast(value_type).alias(value_col),
        packed_col,
    )
