"""Jobs without reference SQL, checked by exact round trips on the real tables."""

import json
import os

import pytest
from pyspark.sql import functions as F

from tidewise.plans import  income, orders, rooms


@pytest.fixture(scope="module")
def d(data_root):
    return os.path.join(data_root, "sf0.01")


def test_discovered_pivot_unpivots_to_the_ledger_sums(spark, d):
    wide = income.income_pivot_discovered(spark, d)
    names = ["month", *[f.metadata["value"] for f in wide.schema[1:]]]
    temp = wide.toDF("month", *[f"c{i}" for i in range(1, len(names))])
    long = temp.unpivot(["month"], [f"c{i}" for i in range(1, len(names))], "k", "income")
    key = lambda r: tuple((v is not None, repr(v)) for v in r)
    got = sorted(((r.month, names[int(r.k[1:])], r.income) for r in long.where("income != -1").collect()), key=key)
    ledger = income.read_ledger(spark, d).groupBy("month", "project").agg(F.sum("income").alias("s"))
    expect = sorted(((r.month, r.project, r.s) for r in ledger.collect() if r.s is not None and r.s != -1), key=key)
    assert got == expect


def test_export_lines_parse_back_to_room_totals(spark, d):
    lines = rooms.room_action_export(spark, d, run_date="20250310").collect()
    parsed = {}
    for r in lines:
        head, body = r.line.split("&", 1)
        assert head.startswith("ktvroomid:") and head.endswith("_20250310")
        obj = json.loads(body)
        assert list(obj) == ["room_id", "joinroom_uv", "waitformic_uv", "controlmic_uv", "exitroom_uv"]
        assert all(isinstance(v, str) for v in obj.values())
        parsed[obj["room_id"]] = tuple(int(obj[k]) for k in list(obj)[1:])
    totals = {r.room_id: tuple(r)[1:] for r in rooms.room_action_uv(spark, d).collect()}
    assert parsed == totals


def test_wallclock_windows_hold_the_room_totals(spark, d):
    w = rooms.room_action_wallclock_window(spark, d)
    summed = w.groupBy("room_id").agg(*[F.sum(c).alias(c) for c in rooms.UV_COLUMNS])
    assert sorted(tuple(r) for r in summed.collect()) == sorted(tuple(r) for r in rooms.room_action_uv(spark, d).collect())


def test_routing_matches_lateness_status(spark, d):
    routed = orders.order_late_routing_stream(spark, d)
    status = orders.order_lateness_status(spark, d)
    a = sorted((r.line_no, r.status, r.route) for r in routed.collect())
    b = sorted((r.line_no, r.status, "late" if r.status == "too_late" else "main") for r in status.collect())
    assert a == b


def test_forced_strategies_on_the_tables(spark, d):
    from tidewise.operators.joins import strategy_used
    from tidewise.plans import members

    runs = members.strategy_runs(spark, d)
    results = {}
    for strategy, df in runs.items():
        assert strategy_used(df, strategy), strategy
        results[strategy] = sorted(tuple(r) for r in df.select("line_no", "user_id", "order_id").collect())
    assert results["broadcast"] == results["shuffle_hash"] == results["sort_merge"]
    assert len(results["sort_merge"]) == members.member_order_inner(spark, d).count()


def test_case_max_pivot_hands_partitions_to_writer(spark, d, scratch_dir):
    out = os.path.join(scratch_dir, "written")
    os.makedirs(out)

    def writer(part):
        import uuid

        lines = [json.dumps([r.month, r.p07]) for r in part]
        with open(os.path.join(out, uuid.uuid4().hex), "w") as f:
            f.write("\n".join(lines))

    df = income.income_pivot_case_max(spark, d, writer)
    written = []
    for name in os.listdir(out):
        with open(os.path.join(out, name)) as f:
            written += [tuple(json.loads(x)) for x in f.read().splitlines() if x]
    key = lambda r: (r[0] is not None, r[0] or "")
    assert sorted(written, key=key) == sorted(((r.month, r.p07) for r in df.collect()), key=key)
    assert spark.catalog.tableExists("project_income")
