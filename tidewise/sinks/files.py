"""Batch sinks."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F


def new_folder(spark: SparkSession, name: str) -> str:
    """The path of a new folder that the driver and all executors share.

    It lies in the cluster's ``spark.checkpoint.dir``; in a temporary folder only where
    none is set, as in a local session.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="tidewise-")
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def write_text(df: DataFrame, path: str, column: str = "line") -> None:
    """Write one line per row of ``column`` to the text folder ``path``, replacing earlier output."""
    df.select(F.col(column).cast("string").alias("value")).write.mode("overwrite").text(path)


def write_partitions(df: DataFrame, writer: Callable[[Iterable[Row]], None]) -> None:
    """Hand each partition's rows to ``writer`` inside the executors.

    The writer runs once per partition, so it can open one connection per
    partition rather than one per row.
    """
    df.foreachPartition(writer)


def json_messages(df: DataFrame, options: dict[str, str] | None = None) -> DataFrame:
    """Rows rendered as keyless messages: ``key`` (null binary) and ``value`` (a JSON object).

    Timestamps are written in ISO 8601 at UTC, whatever the session zone.
    """
    opts = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX", "timeZone": "UTC"}
    opts.update(options or {})
    return df.select(
        F.lit(None).cast("binary").alias("key"),
        F.to_json(F.struct(*df.columns), opts).alias("value"),
    )


def publish(messages: DataFrame, fmt: str, options: dict[str, str], path: str | None = None) -> None:
    """Publish ``key``/``value`` messages with a batch writer of format ``fmt``.

    With ``fmt="kafka"`` the options name the brokers and topic; with a file
    format the messages land in ``path`` as a message folder.
    """
    w = messages.write.format(fmt).options(**options)
    if path is None:
        w.save()
    else:
        w.mode("append").save(path)
