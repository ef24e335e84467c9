"""Trade and quote tick lines: parsing, three-second window joins, match rates, ordering checks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewise.functions.times import floor_time, local_date
from tidewise.operators.asof import asof_join
from tidewise.operators.folds import Fold, ordered_fold
from tidewise.operators.ordered import running_max
from tidewise.operators.window_functions import Accumulator, Field
from tidewise.operators.window_joins import window_cogroup_rows, window_join
from tidewise.sources.lines import split_ticks, timed_ticks
from tidewise.sources.tables import read_table

WINDOW = "3 seconds"
# Labels and padding of the window join's three outcomes.
INNER_LABEL = "Inner Join Test"
LEFT_LABEL = "Left Join Test"
RIGHT_LABEL = "Right Join Test"
OUT = ["code", "tx_time", "md_time", "tx_value", "md_value", "label"]


def read_lines(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name, ["line_no", "value"])


def parse_trades(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed trades: line_no, tx_time_text, tx_time, tx_code, tx_value; quarantined lines)."""
    return split_ticks(raw, "tx")


def parse_quotes(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed quotes: line_no, md_time_text, md_time, md_code, md_value; quarantined lines)."""
    return split_ticks(raw, "md")


def trade_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_trades(read_lines(spark, tables_dir, "trade_lines"))[0]


def quote_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_quotes(read_lines(spark, tables_dir, "quote_lines"))[0]


def _sides(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return trade_parse(spark, tables_dir), quote_parse(spark, tables_dir)


def trade_quote_join(trades: DataFrame, quotes: DataFrame, how: str) -> DataFrame:
    """Trades and quotes of one code in the same 3 s window, in the padded, labelled shape."""
    trades, quotes = trades.drop("line_no"), quotes.drop("line_no")
    j = window_join(trades, quotes, [("tx_code", "md_code")], "tx_time", "md_time", WINDOW, how)
    if how == "inner":
        return j.select(
            F.col("tx_code").alias("code"),
            F.col("tx_time_text").alias("tx_time"),
            F.col("md_time_text").alias("md_time"),
            "tx_value",
            "md_value",
            F.lit(INNER_LABEL).alias("label"),
        )
    if how == "left_only":
        return j.select(
            F.col("tx_code").alias("code"),
            F.col("tx_time_text").alias("tx_time"),
            F.lit("").alias("md_time"),
            "tx_value",
            F.lit(0.0).alias("md_value"),
            F.lit(LEFT_LABEL).alias("label"),
        )
    if how == "right_only":
        return j.select(
            F.col("md_code").alias("code"),
            F.lit("").alias("tx_time"),
            F.col("md_time_text").alias("md_time"),
            F.lit(0.0).alias("tx_value"),
            "md_value",
            F.lit(RIGHT_LABEL).alias("label"),
        )
    if how == "full":
        has_tx = F.col("tx_code").isNotNull()
        has_md = F.col("md_code").isNotNull()
        return j.select(
            F.coalesce("tx_code", "md_code").alias("code"),
            F.coalesce("tx_time_text", F.lit("")).alias("tx_time"),
            F.coalesce("md_time_text", F.lit("")).alias("md_time"),
            F.when(has_tx, F.col("tx_value")).otherwise(F.lit(0.0)).alias("tx_value"),
            F.when(has_md, F.col("md_value")).otherwise(F.lit(0.0)).alias("md_value"),
            F.when(has_tx & has_md, F.lit(INNER_LABEL))
            .when(has_tx, F.lit(LEFT_LABEL))
            .otherwise(F.lit(RIGHT_LABEL))
            .alias("label"),
        )
    raise ValueError(how)


def trade_quote_window_inner(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trade_quote_join(*_sides(spark, tables_dir), "inner")


def trade_quote_window_left_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trade_quote_join(*_sides(spark, tables_dir), "left_only")


def trade_quote_window_right_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trade_quote_join(*_sides(spark, tables_dir), "right_only")


def trade_quote_window_labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs, lone trades and lone quotes of each code and window."""
    return trade_quote_join(*_sides(spark, tables_dir), "full")


def label_window(trades: list[dict], quotes: list[dict]) -> Iterator[tuple]:
    """All pairs of one code and window, or the lone rows of the only side that is there."""
    if trades and quotes:
        for t in trades:
            for q in quotes:
                yield t["tx_code"], t["tx_time_text"], q["md_time_text"], t["tx_value"], q["md_value"], INNER_LABEL
    for t in trades if not quotes else []:
        yield t["tx_code"], t["tx_time_text"], "", t["tx_value"], 0.0, LEFT_LABEL
    for q in quotes if not trades else []:
        yield q["md_code"], "", q["md_time_text"], 0.0, q["md_value"], RIGHT_LABEL


def trade_quote_window_cogroup(
    spark: SparkSession,
    tables_dir: str,
    fn: Callable[[list[dict], list[dict]], Iterable[tuple]] = label_window,
    schema: str = "code string, tx_time string, md_time string, tx_value double, md_value double, label string",
) -> DataFrame:
    """``fn`` called once per code and window with its trades and quotes; either may be empty."""
    trades, quotes = _sides(spark, tables_dir)
    return window_cogroup_rows(trades, quotes, [("tx_code", "md_code")], "tx_time", "md_time", WINDOW, fn, schema)


def match_rate(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Per code: trades, trades whose window holds a quote of the code, and the share."""
    quoted = quotes.select(F.col("md_code").alias("_code"), floor_time("md_time", WINDOW).alias("_w")).distinct()
    t = trades.select("tx_code", floor_time("tx_time", WINDOW).alias("_tw"))
    j = t.join(quoted.withColumn("_hit", F.lit(1)), (t["tx_code"] == quoted["_code"]) & (t["_tw"] == quoted["_w"]), "left")
    return (
        j.groupBy(F.col("tx_code").alias("code"))
        .agg(F.count(F.lit(1)).alias("trades"), F.count("_hit").alias("matched"))
        .withColumn("rate", F.col("matched").cast("double") / F.col("trades"))
    )


def trade_quote_match_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return match_rate(*_sides(spark, tables_dir))


def out_of_order_flags(raw: DataFrame) -> DataFrame:
    """Lines with a valid time, the largest earlier time and whether this one goes backwards."""
    t = timed_ticks(raw, "tx")
    flagged = running_max(t, "line_no", "tx_time", "running_max", include_current=False)
    return flagged.select(
        "line_no",
        "tx_time",
        "tx_code",
        "running_max",
        F.coalesce(F.col("tx_time") < F.col("running_max"), F.lit(False)).alias("out_of_order"),
    )


def trade_out_of_order_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return out_of_order_flags(read_lines(spark, tables_dir, "trade_lines"))


def punctuated_watermark(raw: DataFrame) -> DataFrame:
    """Every timed line announces a watermark equal to its time: the watermark before and after it."""
    t = timed_ticks(raw, "tx")
    before = running_max(t, "line_no", "tx_time", "watermark_before", include_current=False)
    return before.select(
        "line_no",
        "tx_time",
        "watermark_before",
        F.greatest("watermark_before", "tx_time").alias("watermark_after"),
        F.coalesce(F.col("tx_time") <= F.col("watermark_before"), F.lit(False)).alias("late"),
    )


def trade_punctuated_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    return punctuated_watermark(read_lines(spark, tables_dir, "trade_lines"))


def trade_prevailing_quote(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each trade with the quote in force: its code's latest quote at or before the trade's time.

    Of quotes with an equal time, the one that arrived last counts.
    """
    trades, quotes = _sides(spark, tables_dir)
    quotes = quotes.select(F.col("line_no").alias("quote_line_no"), "md_time", "md_code", "md_value")
    found = asof_join(
        trades.drop("tx_time_text"), quotes, [("tx_code", "md_code")], "tx_time", "md_time", "quote_line_no"
    )
    return found.select(
        "line_no", F.col("tx_code").alias("code"), "tx_time", "tx_value", "quote_line_no", "md_time", "md_value"
    )


def price_summary() -> Accumulator:
    """Open, high, low, close and mean price, and the number of trades."""
    price, line = F.col("tx_value"), F.struct("tx_time", "line_no", "tx_value")

    def result(f: dict[str, Column]) -> Column:
        # Rounding of the sum must not take the mean out of the range of the prices.
        mean = F.least(F.greatest(f["sum"] / f["trades"], f["low"]), f["high"])
        return F.struct(
            f["first"]["tx_value"].alias("open"),
            f["high"].alias("high"),
            f["low"].alias("low"),
            f["last"]["tx_value"].alias("close"),
            mean.alias("mean_price"),
            f["trades"].alias("trades"),
        )

    return Accumulator(
        {
            "first": Field(line, "min"),
            "last": Field(line, "max"),
            "high": Field(price, "max"),
            "low": Field(price, "min"),
            "sum": Field(price),
            "trades": Field(F.lit(1).cast("bigint")),
        },
        result,
    )


def trade_price_daily(spark: SparkSession, tables_dir: str, summary: Accumulator | None = None) -> DataFrame:
    """Trades of each code and local day, summed up by an aggregate whose result is a struct."""
    trades = trade_parse(spark, tables_dir)
    days = trades.groupBy(F.col("tx_code").alias("code"), local_date("tx_time").alias("day"))
    return days.agg((summary or price_summary()).column().alias("_found")).select("code", "day", "_found.*")


def _price(price: float) -> tuple:
    return price, price, 0.0, 0.0, 1


def _moves(a: tuple, b: tuple) -> tuple:
    """Lowest and highest price, deepest fall, highest rise and number of trades of two stretches, ``a`` before ``b``."""
    fall, rise = max(a[2], b[2], a[1] - b[0]), max(a[3], b[3], b[1] - a[0])
    return min(a[0], b[0]), max(a[1], b[1]), fall, rise, a[4] + b[4]


PRICE_MOVES = Fold(_price, _moves, "low double, high double, max_fall double, max_rise double, trades bigint")


def trade_drawdown_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per code and local day, the deepest fall and the highest rise from one trade to a later one."""
    days = trade_parse(spark, tables_dir).select(
        F.col("tx_code").alias("code"), local_date("tx_time").alias("day"), "tx_time", "line_no", "tx_value"
    )
    found = ordered_fold(days, ["code", "day"], ["tx_time", "line_no"], ["tx_value"], PRICE_MOVES)
    return found.select("code", "day", "max_fall", "max_rise", "trades")
