"""Randomised comparisons of the distributed scans with plain-Python versions."""

import random

from tests.helpers import epoch
from tidewise.operators.ordered import Bucketing, running_max, sequence_number
from tidewise.operators.sessions import sessionize

GAP = 600


def brute_sessions(points, gap):
    out = []
    by_key = {}
    for k, t in points:
        by_key.setdefault(k, []).append(t)
    for k, ts in by_key.items():
        ts.sort()
        start = prev = ts[0]
        n = 0
        for t in ts:
            if t - prev > gap:
                out.append((k, start, prev + gap, n))
                start, n = t, 0
            n += 1
            prev = t
        out.append((k, start, prev + gap, n))
    return sorted(out)


def random_points(rnd, n):
    pts = []
    for _ in range(n):
        k = rnd.choice(["hot", "hot", "hot", "a", "b"])
        base = rnd.choice([0, 1000, 5000, 20000])
        # Ties, exact-gap steps and scattered times.
        t = base + rnd.choice([0, GAP, 2 * GAP, rnd.randint(0, 4000)])
        pts.append((k, t))
    return pts


def test_sessions_match_brute_force(spark):
    rnd = random.Random(11)
    for trial in range(3):
        pts = random_points(rnd, 300)
        df = spark.createDataFrame([(k, epoch(t)) for k, t in pts], "k string, ts timestamp")
        # A bucket far below the gap forces pieces to chain across many bucket edges.
        got = sessionize(df, "ts", GAP * 1_000_000, keys=["k"], bucket=[60, 600, 3600][trial] * 1_000_000)
        rows_ = sorted(
            (r.k, int(r.session_start.timestamp()), int(r.session_end.timestamp()), r["count"]) for r in got.collect()
        )
        assert rows_ == brute_sessions(pts, GAP)


def test_sequence_numbers_and_running_max_match_brute_force(spark):
    rnd = random.Random(5)
    n = 400
    order = rnd.sample(range(10_000), n)
    keys = [rnd.choice(["hot", "hot", "x", "y"]) for _ in range(n)]
    vals = [rnd.choice([None, rnd.randint(0, 1000)]) for _ in range(n)]
    df = spark.createDataFrame(list(zip(order, keys, vals)), "o long, k string, v long")
    b = Bucketing(tuple(range(500, 10_000, 500)))
    seq = {(r.o): r.i for r in sequence_number(df, ["o"], "i", ["k"], bucketing=b).collect()}
    mx = {(r.o): r.m for r in running_max(df, "o", "v", "m", bucketing=b).collect()}
    rows_ = sorted(zip(order, keys, vals))
    seen = {}
    best = None
    for o, k, v in rows_:
        assert seq[o] == seen.get(k, 0)
        seen[k] = seen.get(k, 0) + 1
        assert mx[o] == best
        if v is not None:
            best = v if best is None else max(best, v)


def test_window_join_outcomes_match_brute_force(spark):
    from tidewise.operators.window_joins import window_join

    rnd = random.Random(3)
    left = [(rnd.choice(["hot", "hot", "c1", "c2"]), rnd.uniform(0, 30), i) for i in range(120)]
    right = [(rnd.choice(["hot", "c1", "c3"]), rnd.uniform(0, 30), 1000 + i) for i in range(60)]
    ldf = spark.createDataFrame([(k, epoch(t), i) for k, t, i in left], "lk string, lt timestamp, li long")
    rdf = spark.createDataFrame([(k, epoch(t), i) for k, t, i in right], "rk string, rt timestamp, ri long")
    w = lambda t: int(t // 3)
    pairs = sorted((l[2], r[2]) for l in left for r in right if l[0] == r[0] and w(l[1]) == w(r[1]))
    lone_l = sorted(l[2] for l in left if not any(l[0] == r[0] and w(l[1]) == w(r[1]) for r in right))
    lone_r = sorted(r[2] for r in right if not any(l[0] == r[0] and w(l[1]) == w(r[1]) for l in left))
    keys = [("lk", "rk")]
    got = sorted((r.li, r.ri) for r in window_join(ldf, rdf, keys, "lt", "rt", "3 seconds", "inner").collect())
    assert got == pairs
    assert sorted(r.li for r in window_join(ldf, rdf, keys, "lt", "rt", "3 seconds", "left_only").collect()) == lone_l
    assert sorted(r.ri for r in window_join(ldf, rdf, keys, "lt", "rt", "3 seconds", "right_only").collect()) == lone_r
    assert window_join(ldf, rdf, keys, "lt", "rt", "3 seconds", "full").count() == len(pairs) + len(lone_l) + len(lone_r)
