"""Decoding message envelopes.

A topic row carries ``topic``, ``kpart``, ``koffset``, ``kts`` and an undecoded
``value`` (UTF-8 bytes of a JSON object). Payloads are decoded with
``from_json`` against a declared schema in which every field is text:

* single and double quotes are both accepted;
* a JSON number arrives as its digits, so ids sent either way compare as text;
* a missing field, a JSON null, or a payload that is not a JSON object
  (null bytes, random bytes, ``ping``) gives null fields, never an error.

Time fields are read as local wall-clock text at a fixed offset with
:func:`tidewise.functions.times.parse_local_time`. All of it is expressions,
so decoding runs inside the scan's code-generated stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewise.functions.times import parse_local_time

ENVELOPE = ["kpart", "koffset", "kts"]
PAYLOAD_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"
PAYLOAD_OFFSET = "+08:00"

# Declared payload fields of the three topics.
BROWSE_FIELDS = ["browse_time", "browse_user"]
CLICK_FIELDS = ["click_time", "click_user"]
EVENT_FIELDS = ["eventTime", "eventType", "userID"]


def text_schema(fields: Sequence[str]) -> T.StructType:
    return T.StructType([T.StructField(f, T.StringType(), True) for f in fields])


def payload(value: Column | str, fields: Sequence[str]) -> Column:
    """Struct of the declared text ``fields`` decoded from a binary or text JSON payload.

    Null unless the payload is one JSON object and nothing else. The parser stops at
    the end of the first value, so the payload is read as the only element of an array.
    """
    v = (F.col(value) if isinstance(value, str) else value).cast("string")
    whole = F.when(F.rtrim(v).endswith("}"), F.concat(F.lit("["), v, F.lit("]")))
    options = {"mode": "PERMISSIVE", "allowSingleQuotes": "true"}
    parsed = F.from_json(whole, T.ArrayType(text_schema(fields)), options)
    # Filtering a one-element array reads the parsed value twice but parses it once.
    single = F.filter(F.array(parsed), lambda found: F.size(found) == 1)
    return F.get(F.get(single, F.lit(0)), F.lit(0))


def evaluate_once(df: DataFrame, keep: Sequence[str], fields: Column) -> DataFrame:
    """``keep`` columns plus the fields of the struct ``fields``, computed once per row.

    The optimizer copies a projected expression into every later filter and
    projection that reads it, so a payload decode read by a null filter and
    by the output would be parsed several times per row. Expanding the
    struct through a generator (``inline`` of a one-element array) computes
    it once; later operators read the generator's output columns. A null
    struct still yields one row, of nulls, so no record is lost.
    """
    return df.select(*keep, F.inline(F.array(fields)))


def payload_time(text: Column | str) -> Column:
    """A payload time field read exactly as ``yyyy-MM-dd HH:mm:ss`` at UTC+8, else null."""
    return parse_local_time(text, PAYLOAD_TIME_PATTERN, PAYLOAD_OFFSET)


def decode_messages(df: DataFrame, fields: Sequence[str], keep: Sequence[str] = ENVELOPE) -> DataFrame:
    """Envelope columns ``keep`` plus one text column per declared payload field."""
    return evaluate_once(df, keep, payload("value", fields))


def decode_timed(
    df: DataFrame,
    user_field: str,
    time_field: str,
    user_col: str,
    ts_col: str,
    keep: Sequence[str] = ENVELOPE,
    pattern: str = PAYLOAD_TIME_PATTERN,
    offset: str = PAYLOAD_OFFSET,
) -> DataFrame:
    """Decode a user and a local time field, keeping every record and its raw ``value``."""
    fields = evaluate_once(df, [*keep, "value"], payload("value", [time_field, user_field]))
    return fields.select(
        *keep,
        F.col(user_field).alias(user_col),
        parse_local_time(F.col(time_field), pattern, offset).alias(ts_col),
        "value",
    )


def split_valid(df: DataFrame, required: Sequence[str], raw: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(rows whose ``required`` columns are all set, the other rows with their ``raw`` columns).

    The two outputs partition the input: together they hold every row once.
    """
    ok = F.lit(True)
    for c in required:
        ok = ok & F.col(c).isNotNull()
    good = df.where(ok)
    bad = df.where(~ok)
    return good, bad.select(*raw)


def browse_records(df: DataFrame, keep: Sequence[str] = ENVELOPE) -> DataFrame:
    """Every browse record with ``browse_user`` and ``browse_ts`` (null when undecodable)."""
    return decode_timed(df, "browse_user", "browse_time", "browse_user", "browse_ts", keep)


def click_records(df: DataFrame, keep: Sequence[str] = ENVELOPE) -> DataFrame:
    """Every click record with ``click_user`` and ``click_ts`` (null when undecodable)."""
    return decode_timed(df, "click_user", "click_time", "click_user", "click_ts", keep)


def valid_browses(df: DataFrame, keep: Sequence[str] = ENVELOPE) -> DataFrame:
    """Decoded browses with a user and a time, repeats kept."""
    good, _ = split_valid(browse_records(df, keep), ["browse_user", "browse_ts"], [])
    return good.drop("value")


def valid_clicks(df: DataFrame, keep: Sequence[str] = ENVELOPE) -> DataFrame:
    """Decoded clicks with a user and a time, repeats kept."""
    good, _ = split_valid(click_records(df, keep), ["click_user", "click_ts"], [])
    return good.drop("value")


def app_events(df: DataFrame, keep: Sequence[str] = ENVELOPE) -> DataFrame:
    """Every app event record with its three payload fields as text."""
    return decode_messages(df, EVENT_FIELDS, keep)
