"""Folds of the caller's own that depend on the order of rows.

The fold says what a single row amounts to and how two neighbouring stretches of rows
combine. Rows are range-partitioned by key and order, so a busy key spreads over many
tasks; each task folds its own stretches, and the few partial values of a key are then
combined in order. For an associative fold, the result is the same for any division.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema


@dataclass(frozen=True)
class Fold:
    """An ordered fold: ``start`` turns one row's values into a partial value, a tuple of ``schema``.

    ``combine`` takes the partial values of two neighbouring stretches, the earlier one
    first, and must be associative. A partial value may hold anything with a Spark type,
    such as the bytes of a sketch.
    """

    start: Callable[..., tuple]
    combine: Callable[[tuple, tuple], tuple]
    schema: str


def ordered_fold(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], values: Sequence[str], fold: Fold) -> DataFrame:
    """Per key, the fold over its rows in the order of ``order_cols``: the keys, then the columns of ``fold.schema``.

    ``fold.start`` gets the columns ``values`` of a row. Rows with equal ``order_cols`` come
    in no certain order. Nulls are keys like any other and come first in the order.
    """
    n = len(keys)
    partial = T.StructType.fromDDL(fold.schema)
    key_fields = [df.schema[k] for k in keys]
    schema = T.StructType([*key_fields, T.StructField("_piece", T.LongType()), *partial])
    columns = to_arrow_schema(schema)

    def stretches(start: Callable[..., tuple]) -> Callable:
        """Folds each run of rows with one key; the columns after the keys and the piece go to ``start``."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            key, piece, value = None, 0, None
            for batch in batches:
                done = []
                for row in zip(*[c.to_pylist() for c in batch.columns]):
                    if value is not None and row[:n] == key:
                        value = fold.combine(value, start(*row[n + 1 :]))
                        continue
                    if value is not None:
                        done.append((*key, piece, *value))
                    key, piece, value = row[:n], row[n], start(*row[n + 1 :])
                yield from table(done)
            yield from table([(*key, piece, *value)] if value is not None else [])

        return run

    def table(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), columns)], schema=columns)

    spread = df.repartitionByRange(*keys, *order_cols).sortWithinPartitions(*keys, *order_cols)
    # Ranges are numbered in order, and so are the stretches of a key that they hold.
    pieces = spread.select(*keys, F.spark_partition_id().cast("bigint").alias("_piece"), *values).mapInArrow(stretches(fold.start), schema)
    gathered = pieces.repartition(*keys).sortWithinPartitions(*keys, "_piece")
    return gathered.mapInArrow(stretches(lambda *value: value), schema).drop("_piece")
