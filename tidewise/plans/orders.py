"""Order and payment streams: interval joins, key/value pairs, latency, watermarks and late rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tidewise.functions.times import MICROS_PER_DAY, MICROS_PER_HOUR, floor_time, hour_start, local_date, millis_between
from tidewise.operators.intervals import interval_join
from tidewise.operators.joins import pair_join
from tidewise.operators.lateness import (
    LATE_ACCEPTED,
    ON_TIME,
    TOO_LATE,
    classify_lateness,
    watermark_trace,
)
from tidewise.sinks.files import new_folder
from tidewise.sinks.publication import publish_rows, read_published
from tidewise.sources.tables import read_table

# A payment belongs to an order when stamped from 1 s before the order up to the order time.
PAY_LOWER = "-1000 milliseconds"
PAY_UPPER = 0
WINDOW = "5 seconds"
DELAY = "50 milliseconds"
ALLOWED_LATENESS = "2 seconds"
PAIR_OUT = ["order_id", "order_line_no", "payment_line_no", "order_dt", "payment_dt", "product", "channel"]


def read_orders(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, tables_dir, "order_stream", columns)


def read_payments(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, tables_dir, "payment_stream", columns)


def order_side(orders: DataFrame) -> DataFrame:
    return orders.select(
        "order_id", F.col("line_no").alias("order_line_no"), F.col("dt").alias("order_dt"), F.col("name").alias("product")
    )


def payment_side(payments: DataFrame) -> DataFrame:
    return payments.select(
        F.col("order_id").alias("pay_order_id"),
        F.col("line_no").alias("payment_line_no"),
        F.col("dt").alias("payment_dt"),
        F.col("name").alias("channel"),
        "pay_cents",
    )


def order_payments(orders: DataFrame, payments: DataFrame, lower_inclusive: bool = True) -> DataFrame:
    """Orders paired with payments of the same order id stamped in ``[order - 1 s, order]``."""
    return interval_join(
        order_side(orders),
        payment_side(payments),
        [("order_id", "pay_order_id")],
        "order_dt",
        "payment_dt",
        PAY_LOWER,
        PAY_UPPER,
        "inner",
        lower_inclusive=lower_inclusive,
    )


def _pay(spark: SparkSession, tables_dir: str, lower_inclusive: bool) -> DataFrame:
    return order_payments(
        read_orders(spark, tables_dir, ["line_no", "order_id", "name", "dt"]),
        read_payments(spark, tables_dir, ["line_no", "order_id", "name", "dt", "pay_cents"]),
        lower_inclusive,
    ).select(*PAIR_OUT)


def order_payment_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order-payment pairs with both bounds included."""
    return _pay(spark, tables_dir, True)


def order_payment_interval_open(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order-payment pairs with the lower bound open: a payment exactly 1 s early does not pair."""
    return _pay(spark, tables_dir, False)


def order_payment_unbounded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order-payment pair of equal order id, whatever their times."""
    o = order_side(read_orders(spark, tables_dir, ["line_no", "order_id", "name", "dt"]))
    p = payment_side(read_payments(spark, tables_dir, ["line_no", "order_id", "name", "dt", "pay_cents"]))
    return o.join(p, o["order_id"] == p["pay_order_id"]).select(
        "order_id", "order_line_no", "payment_line_no", "order_dt", "payment_dt", "pay_cents"
    )


def order_payment_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order id with ``pair = (order name, payment channel)``; orders without payment kept."""
    return pair_join(
        read_orders(spark, tables_dir, ["order_id", "name"]),
        read_payments(spark, tables_dir, ["order_id", "name"]),
        "order_id",
        "name",
        "name",
        "left",
    )


def payment_latency_hourly(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per UTC hour of order time: orders, paid orders, pairs and the mean payment lead in ms."""
    timed = order_side(orders).where(F.col("order_dt").isNotNull())
    pairs = interval_join(
        timed,
        payment_side(payments),
        [("order_id", "pay_order_id")],
        "order_dt",
        "payment_dt",
        PAY_LOWER,
        PAY_UPPER,
        "left",
    )
    per_order = pairs.groupBy("order_line_no", "order_dt").agg(
        F.count("payment_line_no").alias("_pairs"),
        F.sum(millis_between("order_dt", "payment_dt")).alias("_lead_sum"),
    )
    return per_order.groupBy(hour_start("order_dt").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(F.col("_pairs") > 0, 1)).alias("paid"),
        F.sum("_pairs").cast("bigint").alias("pairs"),
        (F.sum("_lead_sum") / F.sum("_pairs")).alias("mean_lead_ms"),
    )


def order_payment_latency_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payment_latency_hourly(
        read_orders(spark, tables_dir, ["line_no", "order_id", "name", "dt"]),
        read_payments(spark, tables_dir, ["line_no", "order_id", "name", "dt", "pay_cents"]),
    )


def lateness(orders: DataFrame) -> DataFrame:
    """Every order row with its 5 s window, the watermark before it and its lateness status."""
    return classify_lateness(orders, "line_no", "dt", WINDOW, DELAY, ALLOWED_LATENESS)


def order_lateness_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lateness(read_orders(spark, tables_dir, ["line_no", "order_id", "dt"])).select(
        "line_no", "order_id", "dt", "window_start", "watermark", "status"
    )


def window_counts(classified: DataFrame) -> DataFrame:
    """Corrected final count per order id and window over on-time and late-accepted rows."""
    kept = classified.where(F.col("status").isin(ON_TIME, LATE_ACCEPTED))
    return kept.groupBy("order_id", "window_start").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("status") == LATE_ACCEPTED, 1)).alias("late_rows"),
    ).select(
        "order_id",
        "window_start",
        F.timestamp_micros(F.unix_micros("window_start") + F.lit(5_000_000)).alias("window_end"),
        "rows",
        "late_rows",
    )


def order_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    timed = read_orders(spark, tables_dir, ["line_no", "order_id", "dt"]).where(F.col("dt").isNotNull())
    return window_counts(lateness(timed))


def late_rows(classified: DataFrame) -> DataFrame:
    """The side output: rows past their window's allowed lateness."""
    return classified.where(F.col("status") == TOO_LATE).select("line_no", "order_id", "name", "dt", "watermark")


def order_late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    timed = read_orders(spark, tables_dir, ["line_no", "order_id", "name", "dt"]).where(F.col("dt").isNotNull())
    return late_rows(lateness(timed))


def order_late_routing_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order row tagged once with its status and the output it is routed to.

    ``route`` is ``late`` for too-late rows (the side output) and ``main``
    otherwise; rows without a time are routed to ``main`` untagged. The
    live form is :func:`tidewise.streaming.stateful.route_late_rows`.
    """
    tagged = lateness(read_orders(spark, tables_dir, ["line_no", "order_id", "name", "dt"]))
    return tagged.select(
        "line_no",
        "order_id",
        "dt",
        "window_start",
        "watermark",
        "status",
        F.when(F.col("status") == TOO_LATE, F.lit("late")).otherwise(F.lit("main")).alias("route"),
    )


def order_watermark_trace(spark: SparkSession, tables_dir: str, delay: str | int = DELAY) -> DataFrame:
    """Bounded-delay watermark after each order row, and whether the row was behind it."""
    return watermark_trace(read_orders(spark, tables_dir, ["line_no", "dt"]), "line_no", "dt", delay).select(
        "line_no", "dt", "watermark", "behind"
    )


def reconcile(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order id: its order rows, its payments, the cents paid, and what is missing.

    Both sides are counted in one aggregation, so rows that were sent again don't multiply amounts.
    """
    none = F.lit(0).cast("bigint")
    one = F.lit(1).cast("bigint")
    rows = orders.select("order_id", one.alias("order_rows"), none.alias("payments"), none.alias("paid_cents")).unionByName(
        payments.select("order_id", none.alias("order_rows"), one.alias("payments"), F.col("pay_cents").alias("paid_cents"))
    )
    totals = rows.groupBy("order_id").agg(
        F.sum("order_rows").alias("order_rows"),
        F.sum("payments").alias("payments"),
        F.coalesce(F.sum("paid_cents"), none).alias("paid_cents"),
    )
    status = F.when(F.col("order_rows") == 0, "unknown_order").when(F.col("payments") == 0, "unpaid").otherwise("paid")
    return totals.withColumn("status", status)


def order_payment_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders against payments: paid, unpaid, and payments for unknown orders."""
    return reconcile(
        read_orders(spark, tables_dir, ["order_id"]), read_payments(spark, tables_dir, ["order_id", "pay_cents"])
    )


SPANS = {"hour": MICROS_PER_HOUR, "day": MICROS_PER_DAY}
QUANTILES = [0.5, 0.95, 0.99]
# Keeps the error of ranks well below one percent after any number of merges.
SKETCH_SIZE = 2000


def store_hourly_amounts(payments: DataFrame, path: str) -> None:
    """Write one mergeable summary of payment amounts per channel and local hour to ``path``."""
    timed = payments.where(F.col("dt").isNotNull() & F.col("pay_cents").isNotNull())
    hours = timed.groupBy(F.col("name").alias("channel"), floor_time("dt", MICROS_PER_HOUR).alias("hour"))
    hours.agg(F.kll_sketch_agg_bigint("pay_cents", SKETCH_SIZE).alias("amounts")).write.parquet(path)


def amount_percentiles(hourly: DataFrame, span: str) -> DataFrame:
    """Percentiles per channel and ``hour`` or ``day`` at UTC+8, merged from stored hourly summaries."""
    start = floor_time("hour", SPANS[span], -8 * MICROS_PER_HOUR)
    merged = hourly.groupBy("channel", start.alias("span_start")).agg(F.kll_merge_agg_bigint("amounts", SKETCH_SIZE).alias("amounts"))
    found = F.kll_sketch_get_quantile_bigint("amounts", F.array(*[F.lit(q) for q in QUANTILES]))
    return merged.select(
        "channel",
        F.lit(span).alias("span"),
        "span_start",
        F.kll_sketch_get_n_bigint("amounts").alias("payments"),
        *[found[i].alias(f"p{round(100 * q)}") for i, q in enumerate(QUANTILES)],
    )


def payment_amount_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and high percentiles of payments per channel, by hour and by day, from stored hourly summaries."""
    path = new_folder(spark, "hourly-amounts")
    store_hourly_amounts(read_payments(spark, tables_dir, ["name", "dt", "pay_cents"]), path)
    hourly = spark.read.schema("channel string, hour timestamp, amounts binary").parquet(path)
    return amount_percentiles(hourly, "hour").unionByName(amount_percentiles(hourly, "day"))


SALES = "day date, product string, orders bigint, quantity bigint"


def product_sales(orders: DataFrame) -> DataFrame:
    """Orders and quantity per local day and product; of an order sent more than once, the last row stands."""
    last = orders.groupBy("order_id").agg(F.max(F.struct("line_no", "dt", "name", "order_num")).alias("o"))
    days = last.groupBy(local_date("o.dt").alias("day"), F.col("o.name").alias("product"))
    return days.agg(F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("o.order_num"), F.lit(0)).cast("bigint").alias("quantity"))


def write_sales(rows: Iterator[Row], file: str) -> None:
    """One partition of the sales as a Parquet file."""
    columns = [("day", pa.date32()), ("product", pa.string()), ("orders", pa.int64()), ("quantity", pa.int64())]
    table = pa.Table.from_pylist([row.asDict() for row in rows], schema=pa.schema(columns))
    system, path = fs.FileSystem.from_uri(file)
    pq.write_table(table, path, filesystem=system)


def product_sales_publish(
    spark: SparkSession, tables_dir: str, write: Callable[[Iterator[Row], str], None] = write_sales, folder: str | None = None
) -> DataFrame:
    """Publish the daily sales per product through ``write``, and read back what then stands."""
    folder = folder or new_folder(spark, "product-sales")
    publish_rows(product_sales(read_orders(spark, tables_dir, ["line_no", "order_id", "name", "order_num", "dt"])), folder, write)
    return read_published(spark, folder, SALES)
