"""As-of joins against brute force."""

import random

import pytest

import tidewise.operators.ordered as ordered
from tests.helpers import epoch, rows
from tidewise.operators.asof import asof_join


@pytest.mark.parametrize("rows_per_bucket", [3, 1 << 20])
def test_latest_row_at_or_before(spark, monkeypatch, rows_per_bucket):
    monkeypatch.setattr(ordered, "DEFAULT_ROWS_PER_BUCKET", rows_per_bucket)
    draw = random.Random(4)

    def side(n):
        # One busy key, ties in time, and null keys and times.
        return [(i, draw.choice(["a", "a", "a", "b", None]), draw.choice([None, *range(12)])) for i in range(n)]

    left, right = side(40), side(25)
    timed = lambda data: [(n, k, None if t is None else epoch(t)) for n, k, t in data]
    l = spark.createDataFrame(timed(left), "n long, k string, t timestamp")
    r = spark.createDataFrame(timed(right), "rn long, rk string, rt timestamp")
    expect = []
    for n, k, t in left:
        known = [(rt, rn) for rn, rk, rt in right if None not in (k, t, rk, rt) and rk == k and rt <= t]
        expect.append((n, max(known)[1] if known else None))
    assert rows(asof_join(l, r, [("k", "rk")], "t", "rt", "rn"), "n", "rn") == sorted(expect)
