"""Live-room action counters: per-action visitor columns, windows, field-wise sums, keyed export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewise.functions.columns import keyed_json_line
from tidewise.functions.times import local_date
from tidewise.operators.windows import windowed_agg
from tidewise.sinks.files import write_text
from tidewise.sources.tables import read_table

# The actions that get a visitor column, matched exactly (case and spaces matter).
ACTIONS = ["joinroom", "waitformic", "controlmic", "exitroom"]
UV_COLUMNS = [f"{a}_uv" for a in ACTIONS]
EXPORT_PREFIX = "ktvroomid:"
WINDOW = "10 seconds"


def read_rooms(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    return read_table(spark, tables_dir, "room_actions", columns)


def action_uv_sums() -> list[Column]:
    """Per action, the sum of uv over rows of exactly that action; 0 when nothing adds."""
    return [
        F.sum(F.when(F.col("action") == F.lit(a), F.coalesce(F.col("uv"), F.lit(0))).otherwise(F.lit(0)))
        .cast("bigint")
        .alias(f"{a}_uv")
        for a in ACTIONS
    ]


def room_uv(rooms: DataFrame) -> DataFrame:
    return rooms.groupBy("room_id").agg(*action_uv_sums())


def room_action_uv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per room, one visitor total per known action."""
    return room_uv(read_rooms(spark, tables_dir, ["room_id", "action", "uv"]))


def room_uv_windowed(rooms: DataFrame, clock_col: str, size: str = WINDOW) -> DataFrame:
    """Per room and tumbling window of ``clock_col``, one visitor total per known action."""
    return windowed_agg(rooms, clock_col, size, action_uv_sums(), ["room_id"])


def room_action_uv_windowed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per room and 10 s window of the arrival clock ``recv_ts``."""
    return room_uv_windowed(read_rooms(spark, tables_dir, ["room_id", "action", "uv", "recv_ts"]), "recv_ts")


def room_action_wallclock_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per room and 10 s window of the machine clock when the rows are processed.

    The clock is ``current_timestamp()``, fixed for one batch query, so a
    table read lands in one window per room; on a stream each micro-batch
    takes its own clock (see :func:`tidewise.streaming.aggregates.room_uv_by_processing_time`).
    """
    rooms = read_rooms(spark, tables_dir, ["room_id", "action", "uv"]).withColumn(
        "processed_at", F.current_timestamp()
    )
    return room_uv_windowed(rooms, "processed_at")


def group_reduce(rooms: DataFrame) -> DataFrame:
    """Field-wise sums of the four counters per room and exact action (null action its own group)."""
    return rooms.groupBy("room_id", "action").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ["uv", "m2", "m3", "m4"]]
    )


def room_action_group_reduce(spark: SparkSession, tables_dir: str) -> DataFrame:
    return group_reduce(read_rooms(spark, tables_dir, ["room_id", "action", "uv", "m2", "m3", "m4"]))


def export_lines(rooms: DataFrame, run_date: str | None = None) -> DataFrame:
    """``ktvroomid:<room>_<yyyyMMdd>&{json}`` per room with every JSON value a quoted string.

    ``run_date`` (``yyyyMMdd``) defaults to today's date at UTC+8.
    """
    date = (
        F.lit(run_date)
        if run_date
        else F.date_format(local_date(F.current_timestamp()), "yyyyMMdd")
    )
    totals = room_uv(rooms)
    return totals.select(keyed_json_line(EXPORT_PREFIX, "room_id", date, ["room_id", *UV_COLUMNS]).alias("line"))


def room_action_export(
    spark: SparkSession, tables_dir: str, run_date: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Keyed JSON export lines per room; written to ``out_dir`` as a text folder when given."""
    lines = export_lines(read_rooms(spark, tables_dir, ["room_id", "action", "uv"]), run_date)
    if out_dir is not None:
        write_text(lines, out_dir, "line")
    return lines
