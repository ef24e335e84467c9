"""Reading a dimension table from a relational database.

The caller supplies the connection (URL, table and properties such as the
driver class and credentials); nothing is hard-coded. The read is split
into ``num_partitions`` ranges of a numeric column so that executors pull
slices in parallel instead of one task reading the whole table.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class JdbcSource:
    url: str
    table: str
    properties: dict[str, str] = field(default_factory=dict)


def column_bounds(spark: SparkSession, src: JdbcSource, column: str) -> tuple[int, int]:
    """Smallest and largest ``column`` value, asked of the database in one pushed-down query."""
    q = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {src.table}) bounds"
    row = spark.read.jdbc(src.url, q, properties=dict(src.properties)).first()
    if row is None or row["lo"] is None:
        return 0, 0
    return int(row["lo"]), int(row["hi"])


def read_ranges(
    spark: SparkSession,
    src: JdbcSource,
    column: str,
    num_partitions: int,
    lower: int | None = None,
    upper: int | None = None,
) -> DataFrame:
    """Read ``src`` in ``num_partitions`` parallel ranges of ``column``.

    Bounds only shape the ranges; rows outside them still land in the first
    or last range, so nothing is filtered. When bounds are not given they
    are asked of the database first.
    """
    if lower is None or upper is None:
        lower, upper = column_bounds(spark, src, column)
    return spark.read.jdbc(
        src.url,
        src.table,
        column=column,
        lowerBound=lower,
        upperBound=max(upper, lower + 1),
        numPartitions=max(1, num_partitions),
        properties=dict(src.properties),
    )
