"""Laws the jobs must satisfy on the real tables, and checks of their physical plans."""

import inspect
import os

import pytest
from pyspark.sql import functions as F
from tidewise.plans import chat, income, members, orders, posts, rooms, trades
from tidewise.sources.tables import read_table


@pytest.fixture(scope="module")
def d(data_root):
    return os.path.join(data_root, "sf0.01")


def multiset(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=lambda row: tuple((v is not None, repr(v)) for v in row))


def test_accepted_plus_late_rows_equal_timed_rows(spark, d):
    timed = read_table(spark, d, "order_stream").where(F.col("dt").isNotNull()).count()
    counted = orders.order_window_counts(spark, d).agg(F.sum("rows")).first()[0]
    assert counted + orders.order_late_rows(spark, d).count() == timed


def test_counted_plus_late_posts_equal_kept_posts(spark, d):
    kept = posts.kept_posts(spark, d).count()
    counted = posts.post_window_counts(spark, d).agg(F.sum("count")).first()[0]
    assert counted + posts.post_late_rows(spark, d).count() == kept


def test_open_interval_drops_only_exact_second_pairs(spark, d):
    closed = orders.order_payment_interval(spark, d)
    opened = orders.order_payment_interval_open(spark, d)
    exact = closed.where(F.unix_micros("order_dt") - F.unix_micros("payment_dt") == 1_000_000)
    cols = ["order_line_no", "payment_line_no"]
    assert multiset(opened, cols) == multiset(closed.exceptAll(exact), cols)


def test_window_join_labels_are_the_three_outcomes(spark, d):
    parts = [trades.trade_quote_window_inner, trades.trade_quote_window_left_only, trades.trade_quote_window_right_only]
    union = parts[0](spark, d)
    for p in parts[1:]:
        union = union.unionByName(p(spark, d))
    cols = trades.OUT
    assert multiset(trades.trade_quote_window_labelled(spark, d), cols) == multiset(union, cols)


def test_sliding_counts_triple_occurrences(spark, d):
    words = chat.words(chat.read_chat(spark, d)).groupBy("word").count()
    slid = chat.word_sliding_keyed(spark, d).groupBy("word").agg(F.sum("count").alias("s"))
    totals = chat.word_window_running_totals(spark, d).groupBy("word").agg(F.max("running_total").alias("t"))
    j = words.join(slid, "word").join(totals, "word")
    assert j.where((F.col("s") != 3 * F.col("count")) | (F.col("t") != 3 * F.col("count"))).count() == 0
    assert multiset(chat.word_window_incremental(spark, d), ["word", "window_start", "count"]) == multiset(
        chat.word_window_reduce_by_key(spark, d), ["word", "window_start", "count"]
    )


def test_count_windows_law(spark, d):
    w = chat.words(chat.read_chat(spark, d))
    n = w.count()
    assert chat.word_count_global(spark, d).count() == n // 5
    per_word = w.groupBy("word").count().select(F.sum(F.floor(F.col("count") / 5))).first()[0]
    assert chat.word_count_keyed(spark, d).count() == per_word


def test_packed_unpivot_equals_plain_unpivot(spark, d):
    wide = income.wide_income(income.read_ledger(spark, d))
    cols = ["month", "project", "income"]
    assert multiset(income.unpivot_packed(wide), cols) == multiset(income.unpivot_positive(wide), cols)


def test_contact_split_joins_back(spark, d):
    contacts = members.contact_merge(members.read_members(spark, d, ["user_id", "name", "age", "phone"]))
    split = members.contact_split(contacts)
    back = split.select("value", F.concat_ws(",", "col_0", "col_1", "col_2").alias("joined"))
    assert back.where(F.col("value") != F.col("joined")).count() == 0


def test_room_totals_agree(spark, d):
    reduced = rooms.room_action_group_reduce(spark, d).where(F.col("action").isin("joinroom", "exitroom"))
    per_room = reduced.groupBy("room_id").agg(F.sum(F.coalesce("uv", F.lit(0))).alias("t"))
    uv = rooms.room_action_uv(spark, d).select("room_id", (F.col("joinroom_uv") + F.col("exitroom_uv")).alias("t"))
    assert multiset(per_room, ["room_id", "t"]) == multiset(uv.join(per_room.select("room_id"), "room_id"), ["room_id", "t"])


def sig_returns_frame(fn) -> bool:
    ann = inspect.signature(fn).return_annotation
    return "DataFrame" in str(ann) and "dict" not in str(ann)


BOUNDED_SINGLE = ("_ord_bucket", "_sid", "_new")


def test_caller_functions_give_the_rows_of_their_built_in_counterparts(spark, d):
    for mine, built_in in (
        (members.member_contact_render_row, members.member_contact_merge_keep_nulls),
        (trades.trade_quote_window_cogroup, trades.trade_quote_window_labelled),
    ):
        found, wanted = mine(spark, d), built_in(spark, d)
        assert found.exceptAll(wanted.select(*found.columns)).isEmpty() and found.count() == wanted.count()
