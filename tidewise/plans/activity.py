"""One table of all member activity: browses, clicks and app events by local day."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewise.functions.times import local_date
from tidewise.sinks.files import new_folder
from tidewise.sources.messages import evaluate_once, payload, payload_time
from tidewise.sources.tables import read_table

RECORD = ["source", "topic", "kpart", "koffset"]
# Table, and the payload fields that hold time, user and event type.
SOURCES = {
    "browse": ("browse_msgs", "browse_time", "browse_user", None),
    "click": ("click_msgs", "click_time", "click_user", None),
    "event": ("event_msgs", "eventTime", "userID", "eventType"),
}
OUT = "source string, topic string, kpart int, koffset bigint, ts timestamp, user_text string, user_id bigint, event_type string, day date"


def decoded(raw: DataFrame, source: str) -> DataFrame:
    """Every record of a topic with its time, user and event type, and its raw ``value``."""
    _, time, user, kind = SOURCES[source]
    fields = evaluate_once(raw, ["topic", "kpart", "koffset", "value"], payload("value", [f for f in (time, user, kind) if f]))
    return fields.select(
        F.lit(source).alias("source"),
        "topic",
        "kpart",
        "koffset",
        payload_time(time).alias("ts"),
        F.col(user).alias("user_text"),
        (F.col(kind) if kind else F.lit(None).cast("string")).alias("event_type"),
        "value",
    )


def with_member(rows: DataFrame, members: DataFrame) -> DataFrame:
    """``rows`` with the member whose login (browses, clicks) or id in digits (events) is the user text."""
    names = members.select(F.lit(False).alias("_by_id"), F.col("login").alias("_name"), "user_id")
    names = names.unionByName(
        members.select(F.lit(True).alias("_by_id"), F.col("user_id").cast("string").alias("_name"), "user_id")
    )
    names = names.groupBy("_by_id", "_name").agg(F.min("user_id").alias("user_id"))
    found = rows.join(names, ((F.col("source") == "event") == F.col("_by_id")) & (F.col("user_text") == F.col("_name")), "left")
    return found.drop("_by_id", "_name")


def land_activity(records: DataFrame, members: DataFrame, path: str, quarantine: str) -> None:
    """Write readable records to ``path``, divided by day, and the others with their raw value to ``quarantine``.

    Copies of a record (equal source, topic, partition and offset) are written once.
    """
    readable = F.col("ts").isNotNull() & F.col("user_text").isNotNull()
    good = with_member(records.where(readable).drop("value").dropDuplicates(RECORD), members)
    good = good.withColumn("day", local_date("ts"))
    # Rows of a day come together in few files; Spark splits the days that are too large for one task.
    good.hint("rebalance", "day").write.partitionBy("day").parquet(path)
    records.where(~readable).select(*RECORD, "value").dropDuplicates(RECORD).write.parquet(quarantine)


def activity_landing(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Land all browses, clicks and app events in ``folder`` (by default a new shared one) and read them back."""
    folder = folder or new_folder(spark, "activity")
    topics = [
        decoded(read_table(spark, tables_dir, table, ["topic", "kpart", "koffset", "value"]), source)
        for source, (table, *_) in SOURCES.items()
    ]
    members = read_table(spark, tables_dir, "members", ["user_id", "login"])
    land_activity(reduce(DataFrame.unionByName, topics), members, f"{folder}/days", f"{folder}/quarantine")
    landed = spark.read.schema(OUT).parquet(f"{folder}/days")
    return landed.select(*RECORD, "ts", "day", "user_text", "user_id", "event_type")
