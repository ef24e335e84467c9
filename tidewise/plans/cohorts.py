"""What members do from day to day: their records over all topics, purchase funnels and retention."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewise.functions.times import local_date
from tidewise.plans.members import read_members
from tidewise.sources.messages import app_events, browse_records, click_records, payload_time
from tidewise.sources.tables import read_table

RECORD = ["topic", "kpart", "koffset"]


def web_records(browses: DataFrame, clicks: DataFrame, members: DataFrame) -> DataFrame:
    """Browses and clicks of known members: the record's place, ``user_id``, ``ts`` and kind.

    They belong to the member with exactly that login, the one with the lowest id if there are several.
    """
    by_login = members.groupBy("login").agg(F.min("user_id").alias("user_id"))

    def side(records: DataFrame, kind: str) -> DataFrame:
        return records.select(*RECORD, F.col(f"{kind}_user").alias("login"), F.col(f"{kind}_ts").alias("ts"), F.lit(f"{kind}s").alias("kind"))

    both = side(browse_records(browses, RECORD), "browse").unionByName(side(click_records(clicks, RECORD), "click"))
    return both.where("ts IS NOT NULL").join(by_login, "login").drop("login")


def event_records(events: DataFrame, members: DataFrame) -> DataFrame:
    """App events of known members, in the same columns; they hold the member's id in digits."""
    by_id = members.select(F.col("user_id").cast("string").alias("userID"), "user_id").distinct()
    timed = app_events(events, RECORD).select(*RECORD, "userID", payload_time("eventTime").alias("ts"), F.lit("events").alias("kind"))
    return timed.where("ts IS NOT NULL").join(by_id, "userID").drop("userID")


def funnel(web: DataFrame, orders: DataFrame, payments: DataFrame, members: DataFrame) -> DataFrame:
    """Per local day and city, members who browsed, then clicked, then ordered, and had such an order paid.

    Each step must come at or after the first record of the step before it, on the same day.
    Every step is reduced to one row per member and day before the next one is joined.
    """
    day = local_date("ts").alias("day")
    own = ["user_id", "day"]

    def first(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy(*own).agg(F.min("ts").alias(name))

    browsed = first(web.where("kind = 'browses'").select("user_id", day, "ts"), "browsed")
    clicks = web.where("kind = 'clicks'").select("user_id", day, "ts").distinct()
    clicked = first(clicks.join(browsed, own).where("ts >= browsed"), "clicked")
    bought = orders.where("dt IS NOT NULL").select("user_id", local_date("dt").alias("day"), F.col("dt").alias("ts"), "order_id")
    after = bought.join(clicked, own).where("ts >= clicked").select(*own, "order_id").distinct()
    paid = payments.select("order_id", F.lit(1).alias("paid")).distinct()
    ordered = after.join(paid, "order_id", "left").groupBy(*own).agg(F.count(F.lit(1)).alias("ordered"), F.max("paid").alias("paid"))
    steps = browsed.join(clicked, own, "left").join(ordered, own, "left").join(members.select("user_id", "city"), "user_id")
    return steps.groupBy("day", "city").agg(*[F.count(c).alias(c) for c in ("browsed", "clicked", "ordered", "paid")])


def retention(days: DataFrame) -> DataFrame:
    """From ``days(user_id, day)`` of activity: members by their first day, and how many were active again later."""
    active = days.distinct()
    first = active.groupBy("user_id").agg(F.min("day").alias("first_day"))
    later = F.date_diff("day", "first_day").alias("days_later")
    counts = active.join(first, "user_id").groupBy("first_day", later).agg(F.count(F.lit(1)).alias("active"))
    cohorts = first.groupBy("first_day").agg(F.count(F.lit(1)).alias("cohort"))
    return counts.join(cohorts, "first_day").select("first_day", "days_later", "cohort", "active")


def _topics(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, name, [*RECORD, "value"]) for name in names]


def purchase_funnel_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many members of each city went from browsing to a paid order, per local day."""
    members = read_members(spark, tables_dir, ["user_id", "login", "city"])
    orders = read_table(spark, tables_dir, "order_stream", ["user_id", "order_id", "dt"])
    web = web_records(*_topics(spark, tables_dir, "browse_msgs", "click_msgs"), members)
    return funnel(web, orders, read_table(spark, tables_dir, "payment_stream", ["order_id"]), members)


def member_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members by the day they were first active, and how many came back on each later day."""
    members = read_members(spark, tables_dir, ["user_id", "login"])
    browses, clicks, events = _topics(spark, tables_dir, "browse_msgs", "click_msgs", "event_msgs")
    orders = read_table(spark, tables_dir, "order_stream", ["user_id", "dt"]).where("dt IS NOT NULL")

    def days(rows: DataFrame, ts: str | Column) -> DataFrame:
        return rows.select("user_id", local_date(ts).alias("day"))

    known = orders.join(members.select("user_id").distinct(), "user_id", "left_semi")
    records = web_records(browses, clicks, members).unionByName(event_records(events, members))
    return retention(days(records, "ts").unionByName(days(known, "dt")))
