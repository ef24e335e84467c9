"""Table functions of the caller's own, called by name from SQL text on a whole table.

A function's class names its result's columns and how its input must be divided and
sorted (``analyze``), gets the rows of one part after another (``eval``), and may report
more at the end of each part (``terminate``).
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.udtf import AnalyzeArgument, AnalyzeResult, OrderingColumn, PartitioningColumn


def call_on_table(df: DataFrame, function: type, name: str) -> DataFrame:
    """Register ``function`` as ``name`` and call it from SQL text on all rows of ``df``."""
    df.sparkSession.udtf.register(name, F.udtf(function))
    return df.sparkSession.sql(f"SELECT * FROM {name}(TABLE({{df}}))", df=df)


class GrowthRuns:
    """Runs of rising totals: takes ``(group, period, total)`` rows and reports each run of two periods or more.

    The result's first columns keep the types of the input's.
    """

    @staticmethod
    def analyze(table: AnalyzeArgument) -> AnalyzeResult:
        group, period, total = table.dataType.fields
        schema = T.StructType(
            [
                T.StructField(group.name, group.dataType),
                T.StructField(f"first_{period.name}", period.dataType),
                T.StructField(f"last_{period.name}", period.dataType),
                T.StructField(f"{period.name}s", T.LongType()),
                T.StructField("growth", total.dataType),
            ]
        )
        return AnalyzeResult(schema, partitionBy=[PartitioningColumn(group.name)], orderBy=[OrderingColumn(period.name)])

    def __init__(self) -> None:
        self.run: list[tuple] = []

    def eval(self, row: Row) -> Iterator[tuple]:
        if self.run and row[2] <= self.run[-1][2]:
            yield from self.terminate()
            self.run = []
        self.run.append(tuple(row))

    def terminate(self) -> Iterator[tuple]:
        if len(self.run) > 1:
            first, last = self.run[0], self.run[-1]
            yield first[0], first[1], last[1], len(self.run), last[2] - first[2]
