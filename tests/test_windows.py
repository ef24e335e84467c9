import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from tests.helpers import epoch, rows
from tidewise.operators.lateness import classify_lateness, watermark_trace, window_end_late
from tidewise.operators.ordered import Bucketing, count_windows, plan_buckets, running_max, sequence_number
from tidewise.operators.sessions import sessionize
from tidewise.operators.window_functions import Accumulator, Field, running_totals, window_aggregate, window_apply, window_reduce
from tidewise.operators.window_joins import window_cogroup, window_cogroup_rows, window_join
from tidewise.operators.windows import pane_sums, window_concat, window_rows, windowed_agg


def word_rows(spark):
    data = [(1, 0, "a"), (2, 4, "a"), (3, 5, "b"), (4, 14, "a"), (5, 15, "a"), (6, 16, "a"), (7, 616, "a"), (8, 1217, "a")]
    return spark.createDataFrame([(s, epoch(t), w) for s, t, w in data], "seq long, ts timestamp, word string")


def test_tumbling_and_sliding(spark):
    w = word_rows(spark).where("word = 'a'")
    tumble = windowed_agg(w, "ts", "15 seconds", [F.count(F.lit(1)).alias("n")], ["word"])
    assert [(r.window_start, r.n) for r in tumble.orderBy("window_start").collect()] == [
        (epoch(0), 3), (epoch(15), 2), (epoch(615), 1), (epoch(1215), 1)]
    slide = windowed_agg(w, "ts", "15 seconds", [F.count(F.lit(1)).alias("n")], ["word"], "5 seconds")
    assert slide.count() == 12
    assert slide.orderBy("window_start").first().window_start == epoch(-10)
    panes = pane_sums(w, "ts", "15 seconds", "5 seconds", {"n": F.count(F.lit(1))}, ["word"])
    assert rows(panes, "window_start", "n") == rows(slide, "window_start", "n")
    totals = running_totals(slide, ["word"], "window_end", "n")
    assert totals.agg(F.max("running_total")).first()[0] == 21


def test_sessions(spark):
    w = word_rows(spark).where("word = 'a'")
    s = sessionize(w, "ts", "10 minutes", keys=["word"], bucket="5 minutes")
    assert rows(s, "session_start", "session_end", "count") == [(epoch(0), epoch(1216), 6), (epoch(1217), epoch(1817), 1)]
    g = sessionize(word_rows(spark), "ts", "10 minutes", bucket="1 minute")
    assert rows(g, "session_start", "count") == [(epoch(0), 7), (epoch(1217), 1)]


def test_sessions_collapse_repeated_instants(spark):
    df = spark.createDataFrame([("k", epoch(100))] * 50 + [("k", epoch(700)), ("k", epoch(1301.5))], "k string, ts timestamp")
    s = sessionize(df, "ts", "10 minutes", keys=["k"], bucket="1 minute")
    assert rows(s, "session_start", "count") == [(epoch(100), 51), (epoch(1301.5), 1)]


def test_count_windows_and_sequence(spark):
    w = word_rows(spark).where("word = 'a'")
    cw = count_windows(w, ["seq"], 5, keys=["word"], aggs=[F.min("seq").alias("first"), F.max("seq").alias("last")])
    assert rows(cw, "group_index", "first", "last", "count") == [(0, 1, 6, 5)]
    small = Bucketing((2, 4, 6))  # many buckets, so carries cross bucket edges
    seq = sequence_number(word_rows(spark), ["seq"], "i", keys=["word"], bucketing=small)
    assert rows(seq, "word", "seq", "i") == [("a", 1, 0), ("a", 2, 1), ("a", 4, 2), ("a", 5, 3), ("a", 6, 4), ("a", 7, 5),
                                           ("a", 8, 6), ("b", 3, 0)]


def test_running_max_across_buckets(spark):
    vals = [(i, v) for i, v in enumerate([5, 3, None, 9, 1, 2, 12, 4])]
    df = spark.createDataFrame(vals, "n long, v long")
    got = rows(running_max(df, "n", "v", "m", bucketing=Bucketing((3, 6))), "n", "m")
    assert got == [(0, None), (1, 5), (2, 5), (3, 5), (4, 9), (5, 9), (6, 9), (7, 12)]
    got = rows(running_max(df, "n", "v", "m", include_current=True, bucketing=Bucketing((3, 6))), "n", "m")
    assert [m for _, m in got] == [5, 5, 5, 9, 9, 9, 12, 12]


def test_buckets_hold_equal_row_counts_whatever_the_gaps(spark):
    df = spark.createDataFrame([(i, i) for i in range(999)] + [(10**12, 5)], "n long, v long")
    buckets = plan_buckets(df, "n", 100).assign(df, "n").groupBy("_ord_bucket").count().collect()
    assert len(buckets) == 10 and max(r["count"] for r in buckets) <= 102
    assert running_max(df, "n", "v", "m").where("n = 1000000000000").first().m == 998


def test_lateness_rule(spark):
    arrivals = [(1, 1000), (2, 5048), (3, 2000), (4, 5049), (5, 3000), (6, 7049), (7, 4000)]
    df = spark.createDataFrame([(a, epoch(ms / 1000)) for a, ms in arrivals], "arrival long, t timestamp")
    got = classify_lateness(df, "arrival", "t", "5 seconds", "50 milliseconds", "2 seconds")
    assert [r.status for r in got.orderBy("arrival").collect()] == [
        "on_time", "on_time", "on_time", "on_time", "late_accepted", "on_time", "too_late"]
    trace = watermark_trace(df, "arrival", "t", "50 milliseconds").orderBy("arrival").collect()
    assert trace[0].behind is None and trace[2].behind is True and trace[1].behind is False
    assert trace[-1].watermark == epoch(6.999)
    late = window_end_late(df, "arrival", "t", "5 seconds", "2 seconds").orderBy("arrival").collect()
    assert [r.late for r in late] == [False, False, False, False, False, False, True]


def test_window_rows_and_concat(spark):
    df = spark.createDataFrame([(1, epoch(0.5), "x"), (2, epoch(1.2), "y"), (3, epoch(1.2), "z")], "n long, ts timestamp, w string")
    assert window_rows(df, "ts", "3 seconds", "1 second").count() == 9
    c = window_concat(df, "ts", "3 seconds", "w", ["n"], "-", slide="1 second")
    got = {r.window_start: r.text for r in c.collect()}
    assert got[epoch(0)] == "x-y-z" and got[epoch(-2)] == "x" and got[epoch(1)] == "y-z"


def test_accumulator_of_two_fields_gives_a_mean(spark):
    df = spark.createDataFrame([(epoch(1), 2), (epoch(2), 4), (epoch(3), None), (epoch(16), 9)], "t timestamp, v long")
    mean = Accumulator(
        {"sum": Field(F.col("v"), start=F.lit(0)), "n": Field(F.lit(1))}, lambda total: total["sum"] / total["n"]
    )
    assert rows(window_aggregate(df, "t", "15 seconds", mean), "value") == [(2.0,), (9.0,)]


def test_window_fold_accumulator_apply(spark):
    w = word_rows(spark)
    red = window_reduce(w, "ts", "15 seconds", F.lit(1), "sum", ["word"], "5 seconds", "n")
    acc = window_aggregate(w, "ts", "15 seconds", Accumulator({"n": Field(F.lit(1))}, lambda total: total["n"]), ["word"], "5 seconds", "n")
    assert rows(red) == rows(acc)

    def apply(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"word": [pdf.word.iloc[0]], "window_start": [pdf.window_start.iloc[0]],
                             "line": [f"{pdf.word.iloc[0]},{len(pdf)}"]})

    applied = window_apply(w, "ts", "15 seconds", apply, "word string, window_start timestamp, line string", ["word"], "5 seconds")
    assert sorted(r.line for r in applied.collect()) == sorted(f"{r.word},{r.n}" for r in red.collect())


def tick_sides(spark):
    # Windows of 3 s: two trades with two quotes, one trade with one quote, then lone ones of each side.
    trades = [(0.5, 7.5), (2.9, 7.6), (31.0, 7.9), (60.0, 8.1), (61.5, 8.0), (62.0, 8.2)]
    quotes = [(0.0, 7.4), (1.1, 7.7), (32.9, 7.8), (90.0, 8.3)]
    t = spark.createDataFrame([("K", epoch(s), v) for s, v in trades], "tc string, tt timestamp, tv double")
    q = spark.createDataFrame([("K", epoch(s), v) for s, v in quotes], "qc string, qt timestamp, qv double")
    return t, q


def test_window_join_outcomes(spark):
    t, q = tick_sides(spark)
    keys = [("tc", "qc")]
    inner = window_join(t, q, keys, "tt", "qt", "3 seconds", "inner")
    left = window_join(t, q, keys, "tt", "qt", "3 seconds", "left_only")
    right = window_join(t, q, keys, "tt", "qt", "3 seconds", "right_only")
    full = window_join(t, q, keys, "tt", "qt", "3 seconds", "full")
    assert inner.count() == 5
    assert left.count() == 3 and right.count() == 1
    assert full.count() == inner.count() + left.count() + right.count()

    def co(l: pd.DataFrame, r: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"n_left": [len(l)], "n_right": [len(r)]})

    g = window_cogroup(t, q, keys, "tt", "qt", "3 seconds", co, "n_left long, n_right long")
    assert sum(r.n_left * r.n_right for r in g.collect()) == 5


def test_groups_return_more_rows_than_a_task_holds(spark):
    class Row(int):
        held = 0

        def __new__(cls):
            cls.held += 1
            return super().__new__(cls, cls.held)

        def __del__(self):
            type(self).held -= 1

    def many(left, right):
        for _ in range(35_000):
            yield (Row(),)

    t = spark.createDataFrame([("a", dt.datetime(2025, 3, 3))], "k string, tt timestamp")
    q = spark.createDataFrame([], "qk string, qt timestamp")
    found = window_cogroup_rows(t, q, [("k", "qk")], "tt", "qt", "3 seconds", many, "held long")
    assert found.count() == 35_000 and found.agg({"held": "max"}).first()[0] < 11_000
