"""Text column jobs: merging columns, splitting text into columns, keyed JSON lines."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def literal_pattern(text: str) -> str:
    """A regular expression that matches exactly ``text``."""
    return re.escape(text)


def merge_columns(columns: Sequence[str], sep: str = ",") -> Column:
    """Columns joined with ``sep`` as text; null fields are left out with no empty slot."""
    return F.concat_ws(sep, *[F.col(c).cast("string") for c in columns])


def merge_columns_keep_nulls(columns: Sequence[str], sep: str = ",", null_text: str = "null") -> Column:
    """Columns joined with ``sep``; a null keeps its slot as ``null_text``."""
    return F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit(null_text)) for c in columns])


def split_width(df: DataFrame, text_col: str, sep: str = ",") -> int:
    """Largest number of ``sep``-separated parts over all rows (one aggregate job)."""
    n = df.agg(F.max(F.size(F.split(F.col(text_col), literal_pattern(sep))))).first()[0]
    return int(n or 0)


def split_column(
    df: DataFrame, text_col: str, sep: str = ",", width: int | None = None, prefix: str = "col_"
) -> DataFrame:
    """Add ``<prefix>0 .. <prefix>(w-1)`` holding the parts of ``text_col``; short rows get nulls.

    ``w`` defaults to the widest row. Empty parts stay empty strings.
    """
    w = split_width(df, text_col, sep) if width is None else width
    parts = F.split(F.col(text_col), literal_pattern(sep))
    return df.select(*df.columns, *[F.get(parts, i).alias(f"{prefix}{i}") for i in range(w)])


def attribute_metadata(name: str, index: int) -> dict:
    """ML attribute metadata naming a numeric attribute at ``index``."""
    return {"ml_attr": {"type": "numeric", "name": name, "idx": index}}


def split_column_strict(
    df: DataFrame, text_col: str, width: int, sep: str = ",", prefix: str | None = None
) -> DataFrame:
    """Exactly ``width`` text columns ``<text_col>_i`` carrying attribute metadata.

    A row with fewer parts raises an error in the task, which fails the job.
    Parts beyond ``width`` are ignored.
    """
    pre = prefix if prefix is not None else f"{text_col}_"
    parts = F.split(F.col(text_col), literal_pattern(sep))
    checked = F.when(
        F.size(parts) >= F.lit(width), parts
    ).otherwise(
        F.raise_error(F.concat(F.lit(f"fewer than {width} parts in: "), F.coalesce(F.col(text_col), F.lit("null"))))
    )
    return df.withColumn("_parts", checked).select(
        *df.columns,
        *[
            F.col("_parts")[i].alias(f"{pre}{i}", metadata=attribute_metadata(f"{pre}{i}", i))
            for i in range(width)
        ],
    )


def keyed_json_line(
    prefix: str, id_col: str, date_text: Column | str, fields: Sequence[str]
) -> Column:
    """``prefix + id + '_' + date + '&' + JSON`` where every JSON value is a quoted string.

    Field order is kept and the JSON has no spaces.
    """
    d = F.lit(date_text) if isinstance(date_text, str) else date_text
    obj = F.to_json(F.struct(*[F.col(f).cast("string").alias(f) for f in fields]))
    return F.concat(F.lit(prefix), F.col(id_col).cast("string"), F.lit("_"), d, F.lit("&"), obj)
