"""Member dimension jobs: order joins, contact text, interests, dimension load, daily activity."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewise.functions.columns import merge_columns, merge_columns_keep_nulls, split_column, split_column_strict
from tidewise.functions.times import local_date
from tidewise.functions.udfs import flat_map
from tidewise.operators.joins import STRATEGY_HINTS, equi_join, outer_join, outer_join_with_defaults, strategy_used
from tidewise.sources.jdbc import JdbcSource, read_ranges
from tidewise.sources.messages import app_events, payload_time, valid_browses, valid_clicks
from tidewise.sources.tables import read_table

MEMBER_COLUMNS = ["user_id", "login", "name", "age", "phone", "address", "city", "interests", "updated_at"]
CONTACT_FIELDS = ["name", "age", "phone"]
ORDER_ROW = ["user_id", "line_no", "order_id", "name", "order_num"]


def read_members(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, tables_dir, "members", columns)


def read_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_stream", ORDER_ROW)


def member_side(members: DataFrame) -> DataFrame:
    return members.select("user_id", "login", F.col("name").alias("member_name"))


def order_side(orders: DataFrame) -> DataFrame:
    return orders.select(
        F.col("user_id").alias("order_user_id"), "line_no", "order_id", F.col("name").alias("product"), "order_num"
    )


ORDER_OUT = ["line_no", "order_id", "product", "order_num"]


def member_orders(members: DataFrame, orders: DataFrame, how: str, strategy: str | None = None) -> DataFrame:
    """Members joined with their order rows on user id; repeated keys multiply."""
    m, o = member_side(members), order_side(orders)
    on = [("user_id", "order_user_id")]
    if how in ("left", "full"):  # one member places a tenth of all orders
        j = outer_join(m, o, on, how)
    else:
        j = equi_join(m, o, on, how, strategy=strategy, build_side="left")
    if how == "full":
        return j.select(
            F.col("user_id").alias("member_user_id"), "login", "member_name", "order_user_id", *ORDER_OUT
        )
    key = F.col("order_user_id") if how == "right" else F.col("user_id")
    return j.select(key.alias("user_id"), "login", "member_name", *ORDER_OUT)


def _mo(spark: SparkSession, tables_dir: str, how: str, strategy: str | None = None) -> DataFrame:
    return member_orders(
        read_members(spark, tables_dir, ["user_id", "login", "name"]), read_orders(spark, tables_dir), how, strategy
    )


def member_order_inner(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _mo(spark, tables_dir, "inner")


def member_order_left(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _mo(spark, tables_dir, "left")


def member_order_right(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _mo(spark, tables_dir, "right")


def member_order_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _mo(spark, tables_dir, "full")


def member_order_outer_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full outer join with one merged user id and '-' for the text of an absent side."""
    m = read_members(spark, tables_dir, ["user_id", "login"])
    o = read_table(spark, tables_dir, "order_stream", ["user_id", "order_id"])
    return outer_join_with_defaults(m, o, "user_id", "full", {"login": "-"}, {"order_id": "-"}).select(
        "user_id", "login", "order_id"
    )


def strategy_runs(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The member-order inner join under each forced strategy, the member side being the hashed one."""
    return {s: _mo(spark, tables_dir, "inner", s) for s in STRATEGY_HINTS}


def member_order_strategy_join(spark: SparkSession, tables_dir: str, strategy: str = "sort_merge") -> DataFrame:
    """The member-order inner join forced to ``strategy``; fails if Spark planned another one."""
    df = _mo(spark, tables_dir, "inner", strategy)
    if not strategy_used(df, strategy):
        raise RuntimeError(f"join strategy {strategy} did not take effect")
    return df


def member_order_broadcast_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The member-order inner join with the members replicated to all tasks."""
    return member_order_strategy_join(spark, tables_dir, "broadcast")


def member_order_hash_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The member-order inner join with both sides partitioned by user and the members hashed."""
    return member_order_strategy_join(spark, tables_dir, "shuffle_hash")


def contact_merge(members: DataFrame) -> DataFrame:
    return members.select("user_id", *CONTACT_FIELDS, merge_columns(CONTACT_FIELDS).alias("value"))


def member_contact_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name, age and phone as one comma-separated text, null fields skipped."""
    return contact_merge(read_members(spark, tables_dir, ["user_id", *CONTACT_FIELDS]))


def contact_merge_keep_nulls(members: DataFrame) -> DataFrame:
    return members.select("user_id", merge_columns_keep_nulls(CONTACT_FIELDS).alias("value"))


def member_contact_merge_keep_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name, age and phone as comma-separated text, a null written as the word null."""
    return contact_merge_keep_nulls(read_members(spark, tables_dir, ["user_id", *CONTACT_FIELDS]))


def render_contact(rows: pd.DataFrame) -> pd.Series:
    """Name, age and phone of each row with ',' between; a missing field is the word null."""
    fields = [rows[c].astype(object).where(rows[c].notna(), "null").astype(str) for c in CONTACT_FIELDS]
    return fields[0].str.cat(fields[1:], sep=",")


def member_contact_render_row(
    spark: SparkSession, tables_dir: str, render: Callable[[pd.DataFrame], pd.Series] = render_contact
) -> DataFrame:
    """Each member's contact fields as one text, written by ``render`` from whole rows.

    ``age`` and ``phone`` reach it as nullable whole numbers, never as fractions.
    """

    def rendered(batch: pd.DataFrame) -> pd.DataFrame:
        rows = batch[CONTACT_FIELDS].astype({"age": "Int64", "phone": "Int64"})
        return pd.DataFrame({"user_id": batch["user_id"], "value": render(rows)})

    # Whole numbers travel as text, since pandas turns a number column with gaps into fractions.
    members = read_members(spark, tables_dir, ["user_id", *CONTACT_FIELDS])
    texts = members.select("user_id", "name", F.col("age").cast("string"), F.col("phone").cast("string"))
    return flat_map(texts, rendered, "user_id bigint, value string")


def contact_split(contacts: DataFrame, width: int | None = None) -> DataFrame:
    """``user_id``, ``value`` and ``col_0..`` split from ``value``; the widest row sets the width."""
    return split_column(contacts.select("user_id", "value"), "value", ",", width)


def contact_split_strict(contacts: DataFrame, width: int = 3) -> DataFrame:
    """``user_id``, ``value`` and ``value_0..value_2`` with attribute metadata; a short row fails the job."""
    return split_column_strict(contacts.select("user_id", "value"), "value", width)


def interest_rows(members: DataFrame) -> DataFrame:
    return members.select("user_id", F.explode("interests").alias("interest"))


def member_interest_explode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per interest tag of each member, empty strings and repeats kept."""
    return interest_rows(read_members(spark, tables_dir, ["user_id", "interests"]))


def load_member_dimension(
    spark: SparkSession, src: JdbcSource, num_partitions: int = 8, lower: int | None = None, upper: int | None = None
) -> DataFrame:
    """The member table read from a database in parallel ``user_id`` ranges, values untouched."""
    return read_ranges(spark, src, "user_id", num_partitions, lower, upper).select(*MEMBER_COLUMNS)


def activity_daily(
    members: DataFrame, browse_raw: DataFrame, click_raw: DataFrame, event_raw: DataFrame, orders: DataFrame
) -> DataFrame:
    """Per member and UTC+8 day: browses, clicks, app events and orders.

    Each source is first reduced to counts per member key and day with a
    map-side partial aggregate, so only small count rows reach the joins.
    Browses and clicks belong to the member whose login equals their user
    text; events to the member whose id written in digits equals userID;
    orders by user id.
    """
    by_login = (
        valid_browses(browse_raw, [])
        .select(F.col("browse_user").alias("login"), local_date("browse_ts").alias("day"), F.lit(1).alias("_b"), F.lit(0).alias("_c"))
        .unionByName(
            valid_clicks(click_raw, []).select(
                F.col("click_user").alias("login"), local_date("click_ts").alias("day"), F.lit(0).alias("_b"), F.lit(1).alias("_c")
            )
        )
        .groupBy("login", "day")
        .agg(F.sum("_b").alias("browses"), F.sum("_c").alias("clicks"))
    )
    logins = members.select("user_id", F.col("login").alias("_login"))
    web = by_login.join(logins, by_login["login"] == logins["_login"]).select(
        "user_id", "day", "browses", "clicks", F.lit(0).alias("events"), F.lit(0).alias("orders")
    )
    ev = app_events(event_raw, []).select(
        "userID", local_date(payload_time("eventTime")).alias("day")
    ).where(F.col("day").isNotNull())
    ids = members.select(F.col("user_id").alias("_uid"), F.col("user_id").cast("string").alias("_uid_text"))
    ev_counts = ev.groupBy("userID", "day").agg(F.count(F.lit(1)).alias("events"))
    app = ev_counts.join(ids, ev_counts["userID"] == ids["_uid_text"]).select(
        F.col("_uid").alias("user_id"), "day", F.lit(0).alias("browses"), F.lit(0).alias("clicks"), "events", F.lit(0).alias("orders")
    )
    od = (
        orders.where(F.col("dt").isNotNull())
        .groupBy("user_id", local_date("dt").alias("day"))
        .agg(F.count(F.lit(1)).alias("orders"))
        .select("user_id", "day", F.lit(0).alias("browses"), F.lit(0).alias("clicks"), F.lit(0).alias("events"), "orders")
    )
    totals = (
        web.unionByName(app)
        .unionByName(od)
        .groupBy("user_id", "day")
        .agg(*[F.sum(c).cast("bigint").alias(c) for c in ["browses", "clicks", "events", "orders"]])
    )
    attrs = members.select("user_id", "login", "city")
    return totals.join(attrs, "user_id").select(
        "user_id", "login", "city", "day", "browses", "clicks", "events", "orders"
    )


def member_activity_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    topic = ["kpart", "koffset", "kts", "value"]
    return activity_daily(
        read_members(spark, tables_dir, ["user_id", "login", "city"]),
        read_table(spark, tables_dir, "browse_msgs", topic),
        read_table(spark, tables_dir, "click_msgs", topic),
        read_table(spark, tables_dir, "event_msgs", topic),
        read_table(spark, tables_dir, "order_stream", ["user_id", "dt"]),
    )
