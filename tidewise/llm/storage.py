"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidewise.sinks.files import new_folder


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read again.

    Later steps neither recompute it nor depend on the executors that made it,
    and Spark plans them with its real size.
    """
    path = new_folder(df.sparkSession, "tidewise")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
