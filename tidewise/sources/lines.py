"""Parsing text lines: comma-separated ticks and ``name;time`` hub bodies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewise.functions.times import parse_local_time
from tidewise.sources.messages import evaluate_once

TICK_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss.SSS"
POST_TIME_PATTERN = "yyyyMMdd HH:mm:ss"
LOCAL_OFFSET = "+08:00"
# A plain decimal number: optional sign, digits with an optional fraction.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def strict_double(text: Column) -> Column:
    """``text`` as a double when it is a plain decimal number, else null."""
    return F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))


def tick_fields(value: Column | str) -> tuple[Column, Column, Column, Column]:
    """(time text, parsed time, code, price) of a ``time,code,price`` line.

    Fields are split at ',', trimmed, and anything past the third ignored.
    """
    v = F.col(value) if isinstance(value, str) else value
    parts = F.split(v, ",")
    t_text = F.trim(F.get(parts, 0))
    code = F.trim(F.get(parts, 1))
    price = F.trim(F.get(parts, 2))
    return (
        t_text,
        parse_local_time(t_text, TICK_TIME_PATTERN, LOCAL_OFFSET),
        F.when(code != F.lit(""), code),
        strict_double(price),
    )


def parse_ticks(df: DataFrame, prefix: str) -> DataFrame:
    """Every line with ``<prefix>_time_text``, ``<prefix>_time``, ``<prefix>_code``, ``<prefix>_value``.

    Columns are null where a field is missing or does not parse; the raw
    ``value`` is kept for quarantine.
    """
    t_text, t, code, price = tick_fields("value")
    fields = F.struct(
        t_text.alias(f"{prefix}_time_text"),
        t.alias(f"{prefix}_time"),
        code.alias(f"{prefix}_code"),
        price.alias(f"{prefix}_value"),
    )
    return evaluate_once(df, ["line_no", "value"], fields).select(
        "line_no", f"{prefix}_time_text", f"{prefix}_time", f"{prefix}_code", f"{prefix}_value", "value"
    )


def split_ticks(df: DataFrame, prefix: str) -> tuple[DataFrame, DataFrame]:
    """(fully parsed tick rows, quarantined lines with ``line_no`` and ``value``)."""
    parsed = parse_ticks(df, prefix)
    ok = (
        F.col(f"{prefix}_time").isNotNull()
        & F.col(f"{prefix}_code").isNotNull()
        & F.col(f"{prefix}_value").isNotNull()
    )
    good = parsed.where(ok).drop("value")
    bad = parsed.where(~ok).select("line_no", "value")
    return good, bad


def timed_ticks(df: DataFrame, prefix: str) -> DataFrame:
    """Lines whose time parses, whatever their price: ``line_no``, time and code."""
    _, t, code, _ = tick_fields("value")
    fields = F.struct(t.alias(f"{prefix}_time"), code.alias(f"{prefix}_code"))
    return evaluate_once(df, ["line_no"], fields).where(F.col(f"{prefix}_time").isNotNull())


def post_fields(body: Column | str) -> tuple[Column, Column]:
    """(poster name, post time) of a ``name;yyyyMMdd HH:mm:ss`` body.

    The name is the text before the first ';' (all of it when there is none);
    the time is the second part read at UTC+8, null when missing or invalid.
    """
    b = (F.col(body) if isinstance(body, str) else body).cast("string")
    parts = F.split(b, ";")
    return F.get(parts, 0), parse_local_time(F.get(parts, 1), POST_TIME_PATTERN, LOCAL_OFFSET)


def decode_posts(df: DataFrame) -> DataFrame:
    """``seq_no``, ``enqueued_time``, ``name``, ``post_time`` for every hub message."""
    name, t = post_fields("body")
    return df.select("seq_no", "enqueued_time", name.alias("name"), t.alias("post_time"))
