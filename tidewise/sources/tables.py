"""Loading the raw tables a job receives.

Tables live as ``<base_dir>/<name>.parquet``. Only the columns a job asks
for are read, so the parquet scan prunes everything else, and filters
written after the read are pushed into the scan by Catalyst.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read table ``name`` under ``base_dir``, keeping only ``columns`` when given."""
    df = spark.read.parquet(table_path(base_dir, name))
    return df.select(*columns) if columns else df


def table_schema(spark: SparkSession, base_dir: str, name: str):
    """Schema of a stored table, for declaring a streaming read of the same files."""
    return spark.read.parquet(table_path(base_dir, name)).schema

