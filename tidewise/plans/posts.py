"""Hub messages ``name;yyyyMMdd HH:mm:ss``: decoding, watermarked window counts and late posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewise.operators.lateness import window_end_late
from tidewise.sources.lines import decode_posts
from tidewise.sources.tables import read_table

WINDOW = "5 minutes"
WATERMARK_DELAY = "15 minutes"


def post_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """seq_no, enqueued_time, name and post_time of every message."""
    return decode_posts(read_table(spark, tables_dir, "post_msgs", ["seq_no", "enqueued_time", "body"]))


def kept_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return post_ingest(spark, tables_dir).where(F.col("name").isNotNull() & F.col("post_time").isNotNull())


def post_lateness(posts: DataFrame) -> DataFrame:
    """Posts with their 5 min window, the watermark before them and whether they came too late."""
    return window_end_late(posts, "seq_no", "post_time", WINDOW, WATERMARK_DELAY)


def post_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final counts per window and poster over posts that were not late."""
    on_time = post_lateness(kept_posts(spark, tables_dir)).where(~F.col("late"))
    return on_time.groupBy("window_start", "window_end", "name").agg(F.count(F.lit(1)).alias("count"))


def post_late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts whose window had already closed under the watermark when they arrived."""
    late = post_lateness(kept_posts(spark, tables_dir)).where(F.col("late"))
    return late.select("seq_no", "name", "post_time", "window_end", "watermark")
