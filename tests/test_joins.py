import random

import pytest
from pyspark.sql import functions as F

from tests.helpers import epoch, rows
from tidewise.operators.intervals import interval_exists, interval_join
from tidewise.operators.joins import (
    checked_broadcast,
    BroadcastTooLarge,
    equi_join,
    grid,
    outer_join,
    outer_join_with_defaults,
    pair_join,
    strategy_used,
)


def persons_orders(spark):
    persons = spark.createDataFrame(
        [(11, "Ute", "Hof"), (12, "Ravi", None), (13, "Zoe", "Quai"), (14, "Ines", "Lane"), (15, "Olu", "Rise")],
        "id_person int, name string, address string",
    )
    orders = spark.createDataFrame(
        [(80, 6, 12), (81, 9, 12), (82, 2, 12), (83, 4, 14), (84, 1, 99), (85, 3, None)],
        "id_order int, orderNum int, person int",
    )
    return persons, orders


def test_equi_join_types(spark):
    p, o = persons_orders(spark)
    on = [("id_person", "person")]
    assert equi_join(p, o, on, "inner").count() == 4
    assert equi_join(p, o, on, "left").count() == 7
    assert equi_join(p, o, on, "right").count() == 6
    full = equi_join(p, o, on, "full")
    assert full.count() == 9
    assert set(full.columns) >= {"id_person", "person"}


def test_split_outer_join_equals_plain_outer_join(spark):
    p, o = persons_orders(spark)
    p = p.union(p.where("id_person = 12")).union(spark.createDataFrame([(None, "Nul", None)], p.schema))
    for how in ("left", "right", "full"):
        plain = p.join(o, p["id_person"] == o["person"], how)
        assert rows(outer_join(p, o, [("id_person", "person")], how), *plain.columns) == rows(plain)


def test_forced_strategies_agree_and_take_effect(spark):
    p, o = persons_orders(spark)
    on = [("id_person", "person")]
    results = {}
    for s in ["broadcast", "shuffle_hash", "sort_merge"]:
        df = equi_join(p, o, on, "inner", strategy=s, build_side="left")
        assert strategy_used(df, s), s
        results[s] = rows(df)
    assert results["broadcast"] == results["shuffle_hash"] == results["sort_merge"]


def test_broadcast_bound_is_checked(spark):
    big = spark.range(100)
    try:
        checked_broadcast(big, max_rows=10)
        raise AssertionError("expected refusal")
    except BroadcastTooLarge:
        pass
    p, o = persons_orders(spark)
    with pytest.raises(BroadcastTooLarge):
        equi_join(o, p, [("person", "id_person")], "inner", strategy="broadcast", max_broadcast_rows=2)


def test_outer_defaults_mark_missing_partner_only(spark):
    names = spark.createDataFrame([(1, "a"), (2, None), (3, "c")], "id int, name string")
    cities = spark.createDataFrame([(1, "x"), (2, "y"), (4, None)], "id int, city string")
    got = rows(outer_join_with_defaults(names, cities, "id", "full", {"name": "-"}, {"city": "-"}))
    assert got == [(1, "a", "x"), (2, None, "y"), (3, "c", "-"), (4, "-", None)]


def test_pair_join(spark):
    left = spark.createDataFrame([("1", "a"), ("2", "b"), ("3", "c"), ("4", "d")], "key string, v string")
    right = spark.createDataFrame([("1", "w"), ("2", "x"), ("3", "y"), ("5", "z")], "key string, v string")
    assert sorted(r.key for r in pair_join(left, right, "key", "v", "v", "inner").collect()) == ["1", "2", "3"]
    assert sorted(r.key for r in pair_join(left, right, "key", "v", "v", "left").collect()) == ["1", "2", "3", "4"]
    assert sorted(r.key for r in pair_join(left, right, "key", "v", "v", "right").collect()) == ["1", "2", "3", "5"]
    r = pair_join(left, right, "key", "v", "v", "left").where("key = '4'").first()
    assert r.pair.left == "d" and r.pair.right is None


def test_grid(spark):
    a = spark.createDataFrame([("m1",), ("m2",)], "month string")
    b = spark.createDataFrame([("p1",), ("p2",), ("P1",)], "project string")
    assert grid(a, b).count() == 6


def range_sides(spark):
    browses = spark.createDataFrame(
        [("u1", epoch(0), 1), ("u2", epoch(0), 2), ("u3", epoch(10), 3)], "bu string, bt timestamp, bid int"
    )
    clicks = spark.createDataFrame(
        [("u1", epoch(0), 1), ("u1", epoch(20), 2), ("u2", epoch(21), 3), ("u3", epoch(9), 4)],
        "cu string, ct timestamp, cid int",
    )
    return browses, clicks


def test_interval_edges(spark):
    b, c = range_sides(spark)
    counts = {h: interval_join(b, c, [("bu", "cu")], "bt", "ct", 0, "20 seconds", h).count() for h in ["inner", "left", "right", "full"]}
    assert counts == {"inner": 2, "left": 4, "right": 4, "full": 6}


def test_interval_open_ends(spark):
    # Three payments at their order's instant and one a second before it; bounds -1 s and 0.
    o = spark.createDataFrame([(k, epoch(50)) for k in "wxyz"], "oid string, ot timestamp")
    p = spark.createDataFrame([(k, epoch(50 - (k == "z"))) for k in "wxyz"], "pid string, pt timestamp")
    j = lambda **kw: interval_join(o, p, [("oid", "pid")], "ot", "pt", "-1 second", 0, **kw).count()
    assert j() == 4
    assert j(lower_inclusive=False) == 3
    assert j(upper_inclusive=False) == 1


def brute(left, right, lo, hi):
    pairs = [(l, r) for l in left for r in right if l[0] == r[0] and l[1] is not None and r[1] is not None
             and l[1] + lo <= r[1] <= l[1] + hi]
    return pairs


def test_interval_join_matches_brute_force_with_hot_key(spark):
    rnd = random.Random(7)
    # A hot key with many rows at one instant, plus scattered keys and null times.
    left = [("hot", 100.0, i) for i in range(40)] + [
        (rnd.choice("abc"), rnd.choice([None, rnd.uniform(0, 200)]), 100 + i) for i in range(200)
    ]
    right = [("hot", rnd.uniform(90, 130), 1000 + i) for i in range(30)] + [
        (rnd.choice("abcd"), rnd.uniform(0, 200), 2000 + i) for i in range(200)
    ]
    ldf = spark.createDataFrame([(k, None if t is None else epoch(t), i) for k, t, i in left], "lk string, lt timestamp, li int")
    rdf = spark.createDataFrame([(k, epoch(t), i) for k, t, i in right], "rk string, rt timestamp, ri int")
    expect = brute(left, right, -3, 12)
    got = interval_join(ldf, rdf, [("lk", "rk")], "lt", "rt", "-3 seconds", "12 seconds", "inner")
    assert rows(got, "li", "ri") == sorted((l[2], r[2]) for l, r in expect)
    matched_l = {l[2] for l, _ in expect}
    matched_r = {r[2] for _, r in expect}
    full = interval_join(ldf, rdf, [("lk", "rk")], "lt", "rt", "-3 seconds", "12 seconds", "full")
    assert full.count() == len(expect) + (len(left) - len(matched_l)) + (len(right) - len(matched_r))
    left_only = full.where(F.col("ri").isNull()).select("li").collect()
    assert sorted(r.li for r in left_only) == sorted(set(l[2] for l in left) - matched_l)
    semi = interval_exists(ldf, rdf, [("lk", "rk")], "lt", "rt", "-3 seconds", "12 seconds")
    assert sorted(r.li for r in semi.collect()) == sorted(matched_l)
    anti = interval_exists(ldf, rdf, [("lk", "rk")], "lt", "rt", "-3 seconds", "12 seconds", negate=True)
    assert anti.count() == len(left) - len(matched_l)


@pytest.mark.parametrize("lower,upper", [(0, 20), (-7, 5), (3, 3), (-9, -2)])
@pytest.mark.parametrize("ends", [(True, True), (False, True), (True, False), (False, False)])
def test_lone_rows_of_interval_joins_equal_brute_force(spark, lower, upper, ends):
    rng = random.Random(upper)
    left, right = [[(rng.choice(["a", "a", "b", None]), rng.choice([None, *range(-60, 60)]), i) for i in range(60)] for _ in range(2)]
    frames = [
        spark.createDataFrame(rows, "k string, t int, i int").select(F.col("k").alias(f"{s}k"), F.timestamp_micros("t").alias(f"{s}t"), F.col("i").alias(f"{s}i"))
        for rows, s in ((left, "l"), (right, "r"))
    ]

    def pair(x, y):
        return None not in (*x[:2], *y[:2]) and x[0] == y[0] and (
            x[1] + lower < y[1] < x[1] + upper or (ends[0] and y[1] == x[1] + lower and (ends[1] or lower < upper)) or (ends[1] and y[1] == x[1] + upper and (ends[0] or lower < upper))
        )

    wanted = {(x[2], y[2]) for x in left for y in right if pair(x, y)}
    wanted |= {(x[2], None) for x in left if not any(pair(x, y) for y in right)} | {(None, y[2]) for y in right if not any(pair(x, y) for x in left)}
    found = interval_join(*frames, [("lk", "rk")], "lt", "rt", lower, upper, "full", *ends).select("li", "ri").collect()
    assert len(found) == len(wanted) and {tuple(r) for r in found} == wanted


def test_lone_rows_need_one_shuffle_of_the_other_side(spark, capsys):
    left, right = [spark.range(9).select(F.col("id").alias(f"{s}k"), F.timestamp_seconds("id").alias(f"{s}t")) for s in "lr"]
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        interval_join(left, right, [("lk", "rk")], "lt", "rt", 0, "20 seconds", "right").explain()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    plan = capsys.readouterr().out
    assert plan.count("ReusedExchange") == 1
    assert plan.count("Generate explode") == 1  # only the pairs need copies in several buckets
