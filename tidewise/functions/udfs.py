"""User functions: registered scalar functions, a whole-row function, and row-to-rows functions.

Built-in expressions stay the fast path; the Python ones exist for logic that has no
built-in form. Rows travel to and from the Python workers in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

# Rows that a task turns into Python values at a time, and those it collects before it passes them on.
ROWS_READ = 100
ROWS_WRITTEN = 10_000


def zoned_text_to_instant(pattern: str = "%Y-%m-%d %H:%M:%S", zone: str = "Asia/Shanghai"):
    """A pandas UDF reading local text in ``zone`` as an instant; any failure gives null.

    ``pattern`` uses Python ``strptime`` codes and must match the whole text.
    """

    @F.pandas_udf(T.TimestampType())
    def to_instant(text: pd.Series) -> pd.Series:
        local = pd.to_datetime(text, format=pattern, errors="coerce", exact=True)
        return local.dt.tz_localize(zone, ambiguous="NaT", nonexistent="NaT").dt.tz_convert("UTC")

    return to_instant


def register_zoned_parser(spark: SparkSession, name: str = "zoned_to_timestamp", **kwargs):
    """Register :func:`zoned_text_to_instant` under ``name`` for SQL text and ``F.call_udf``."""
    return spark.udf.register(name, zoned_text_to_instant(**kwargs))


# Reads the text as if at UTC, then as a clock in the zone. The parser alone accepts signs, long
# years and short fractions, so the text must also have the pattern's shape. A time that a clock
# skips in that zone doesn't come back unchanged, and gives null.
LOCAL_INSTANT_SQL = r"""
CREATE OR REPLACE TEMPORARY FUNCTION {name}(text STRING, pattern STRING, zone STRING) RETURNS TIMESTAMP
RETURN CASE
  WHEN text RLIKE concat(r'\A', regexp_replace(regexp_replace(pattern, r'([^A-Za-z0-9 ])', r'\\$1'), '[A-Za-z]', '[0-9]'), r'\z')
   AND from_utc_timestamp(to_utc_timestamp(try_to_timestamp(concat(text, ' +00:00'), concat(pattern, ' XXX')), zone), zone)
       = try_to_timestamp(concat(text, ' +00:00'), concat(pattern, ' XXX'))
  THEN to_utc_timestamp(try_to_timestamp(concat(text, ' +00:00'), concat(pattern, ' XXX')), zone)
END
"""


def register_local_instant(spark: SparkSession, name: str = "local_instant") -> str:
    """Register ``name(text, pattern, zone)`` for SQL text: the instant at which a clock in ``zone`` shows ``text``.

    Null text, and text that doesn't read exactly in ``pattern``, give null. The session's
    time zone plays no part. It is a SQL function, so Spark compiles it into the query.
    """
    spark.sql(LOCAL_INSTANT_SQL.format(name=name))
    return name


def call_registered(name: str, *cols: Column | str) -> Column:
    """Call a function registered with ``spark.udf.register`` by its name."""
    return F.call_udf(name, *[F.col(c) if isinstance(c, str) else c for c in cols])


def row_function(fn: Callable[[pd.DataFrame], pd.Series], return_type: T.DataType | str):
    """Wrap ``fn`` (a frame of whole rows -> one value per row) as a UDF over ``struct(...)``.

    Use as ``row_function(fn, "string")(F.struct(*cols))``.
    """

    @F.pandas_udf(return_type)
    def apply(rows: pd.DataFrame) -> pd.Series:
        return fn(rows)

    return apply


def flat_map(
    df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str | T.StructType
) -> DataFrame:
    """Turn each row into any number of rows: ``fn`` maps a batch of input rows to its output rows.

    Runs per partition over Arrow batches (``mapInPandas``), so no shuffle
    is added and the work spreads with the input's partitions.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield fn(b)

    return df.mapInPandas(run, schema)


def flat_map_rows(df: DataFrame, fn: Callable[..., Iterable[tuple]], schema: str) -> DataFrame:
    """Turn each row into any number of rows: ``fn`` gets one row's values and returns tuples of ``schema``.

    Timestamps reach ``fn`` with their zone and are exact to the microsecond. A task holds few
    rows as Python values at a time, however many ``fn`` returns.
    """
    out = to_arrow_schema(T.StructType.fromDDL(schema))

    def packed(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in found], f.type) for i, f in enumerate(out)], schema=out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_READ):
                for values in zip(*[c.to_pylist() for c in batch.slice(start, ROWS_READ).columns]):
                    for row in fn(*values):
                        found.append(row)
                        if len(found) == ROWS_WRITTEN:
                            yield packed(found)
                            found = []
        yield packed(found)

    return df.mapInArrow(run, schema)
