"""Time helpers that never depend on the session time zone.

Spark reads a zone-less text with the session zone, and ``date_trunc`` and
``to_date`` also use it. The jobs here must give the same instants on any
cluster, so local wall-clock text is read with an explicit offset, and
hours and days are computed on epoch microseconds.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MS = 1_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_local_time(text: Column | str, pattern: str, offset: str = "+08:00") -> Column:
    """Read wall-clock ``text`` written exactly as ``pattern`` at a fixed UTC offset.

    Any text that does not match the whole pattern, or names an impossible
    date, gives null instead of an error. The offset is appended to the
    text and parsed with it, so the result does not depend on the session
    time zone.
    """
    # The parser alone accepts signs, long years and short fractions.
    shape = "".join("[0-9]" if c.isalpha() else re.escape(c) for c in pattern)
    instant = F.try_to_timestamp(F.concat(col_of(text), F.lit(" " + offset)), F.lit(pattern + " XXX"))
    return F.when(col_of(text).rlike(rf"\A{shape}\z"), instant)


def duration_micros(spec: str | int) -> int:
    """Microseconds in a duration given as micros or as text like '20 seconds'."""
    if isinstance(spec, int):
        return spec
    units = {
        "microsecond": 1,
        "millisecond": MICROS_PER_MS,
        "ms": MICROS_PER_MS,
        "second": MICROS_PER_SECOND,
        "s": MICROS_PER_SECOND,
        "minute": 60 * MICROS_PER_SECOND,
        "min": 60 * MICROS_PER_SECOND,
        "hour": MICROS_PER_HOUR,
        "h": MICROS_PER_HOUR,
        "day": MICROS_PER_DAY,
    }
    parts = spec.strip().split()
    if len(parts) != 2:
        raise ValueError(f"duration must look like '20 seconds', got {spec!r}")
    amount, unit = parts
    unit = unit.lower().rstrip("s") if unit.lower() not in ("ms", "s") else unit.lower()
    if unit not in units:
        raise ValueError(f"unknown duration unit in {spec!r}")
    return int(round(float(amount) * units[unit]))


def floor_time(ts: Column | str, size: str | int, offset: str | int = 0) -> Column:
    """Start of the epoch-aligned bucket of length ``size`` holding ``ts``."""
    size_us = duration_micros(size)
    off = duration_micros(offset) if offset else 0
    us = F.unix_micros(col_of(ts))
    return F.timestamp_micros(
        F.floor((us - F.lit(off)) / F.lit(size_us)).cast("bigint") * F.lit(size_us) + F.lit(off)
    )


def hour_start(ts: Column | str) -> Column:
    """Start of the whole UTC hour holding ``ts``."""
    return floor_time(ts, MICROS_PER_HOUR)


def local_date(ts: Column | str, offset_hours: int = 8) -> Column:
    """Calendar date of ``ts`` at a fixed UTC offset, independent of the session zone."""
    shifted = F.unix_micros(col_of(ts)) + F.lit(offset_hours * MICROS_PER_HOUR)
    return F.date_from_unix_date(F.floor(shifted / F.lit(MICROS_PER_DAY)).cast("int"))


def bucket_index(ts: Column | str, width: str | int) -> Column:
    """Integer index of the epoch-aligned bucket of ``width`` holding ``ts``."""
    return F.floor(F.unix_micros(col_of(ts)) / F.lit(duration_micros(width))).cast("bigint")


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds as a double."""
    return (F.unix_micros(col_of(later)) - F.unix_micros(col_of(earlier))) / F.lit(
        float(MICROS_PER_SECOND)
    )


def millis_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in milliseconds as a double."""
    return (F.unix_micros(col_of(later)) - F.unix_micros(col_of(earlier))) / F.lit(
        float(MICROS_PER_MS)
    )


def shift(ts: Column | str, amount: str | int) -> Column:
    """``ts`` moved by a signed duration (micros or text), exact to the microsecond."""
    return F.timestamp_micros(F.unix_micros(col_of(ts)) + F.lit(duration_micros(amount)))
