"""Folds, table functions and writers that a caller supplies."""

import os
import random

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.udtf import AnalyzeResult, PartitioningColumn

from tests.helpers import rows
from tidewise.functions.table_functions import call_on_table
from tidewise.operators.folds import Fold, ordered_fold
from tidewise.operators.windows import pane_sums, windowed_agg
from tidewise.plans import orders
from tidewise.sinks.publication import _source, publish_rows, read_published

JOINED = Fold(lambda word: (word,), lambda a, b: (a[0] + b[0],), "text string")


@pytest.mark.parametrize("partitions", [1, 7])
def test_fold_keeps_the_order(spark, partitions):
    rng = random.Random(1)
    letters = [(rng.choice(["hot", "hot", "hot", "b", None]), i, rng.choice("abc")) for i in range(2000)]
    shuffled = rng.sample(letters, len(letters))
    df = spark.createDataFrame(shuffled, "key string, at int, letter string").repartition(partitions)
    found = {r.key: r.text for r in ordered_fold(df, ["key"], ["at"], ["letter"], JOINED).collect()}
    assert found == {k: "".join(c for key, _, c in letters if key == k) for k in ("hot", "b", None)}
    assert ordered_fold(df.limit(0), ["key"], ["at"], ["letter"], JOINED).count() == 0


class Longest:
    """The longest text of each group, with its length."""

    @staticmethod
    def analyze(table) -> AnalyzeResult:
        return AnalyzeResult(T.StructType().add("text", T.StringType()).add("n", T.IntegerType()), partitionBy=[PartitioningColumn("k")])

    def __init__(self):
        self.best = ""

    def eval(self, row: Row):
        self.best = max(self.best, row.text, key=len)

    def terminate(self):
        yield self.best, len(self.best)


def test_another_table_function(spark):
    df = spark.createDataFrame([(1, "a"), (1, "abc"), (2, "xy"), (2, "")], "k int, text string")
    assert rows(call_on_table(df, Longest, "longest")) == [("abc", 3), ("xy", 2)]


def write_lines(found, file: str) -> None:
    """One name per line; fails at a row named ``bad``, after writing those before it."""
    with open(file.removeprefix("file://"), "w") as out:
        for row in found:
            if row.name == "bad":
                raise ValueError("this row can't be written")
            out.write(f"{row.name}\n")


def test_failed_task_runs_again(spark, scratch_dir):
    folder = f"file://{scratch_dir}/names"
    writer = _source(folder, write_lines)({}).writer(None, False)
    with pytest.raises(ValueError):
        writer.write(iter([Row(name="a"), Row(name="bad")]))
    writer.commit([writer.write(iter([Row(name="a"), Row(name="b")])), writer.write(iter([]))])
    assert rows(read_published(spark, folder, "value string", "text")) == [("a",), ("b",)]


def test_publication_is_all_or_nothing(spark, scratch_dir):
    folder = f"file://{scratch_dir}/names"

    def publish(*names: str) -> None:
        publish_rows(spark.createDataFrame([(n,) for n in names], "name string").repartition(3), folder, write_lines)

    def standing() -> list[str]:
        return [r.value for r in read_published(spark, folder, "value string", "text").orderBy("value").collect()]

    assert standing() == []
    publish("b", "a")
    assert standing() == ["a", "b"]
    with pytest.raises(Exception, match="can't be written"):
        publish("c", "bad")
    assert standing() == ["a", "b"]
    publish("d")
    assert standing() == ["d"]


def test_percentiles_stay_within_their_error(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    found = orders.payment_amount_percentiles(spark, tables).collect()
    table = spark.read.parquet(f"{tables}/payment_stream.parquet").dropna(subset=["dt", "pay_cents"])
    amounts = {}
    for r in table.select("name", F.unix_seconds("dt").alias("t"), "pay_cents").collect():
        for span, size in (("hour", 3600), ("day", 86400)):
            start = (r.t + 8 * 3600) // size * size - 8 * 3600
            amounts.setdefault((r.name, span, start), []).append(r.pay_cents)
    assert {(r.channel, r.span, int(r.span_start.timestamp())) for r in found} == set(amounts)
    for r in found:
        own = amounts[r.channel, r.span, int(r.span_start.timestamp())]
        assert r.payments == len(own) and r.p50 <= r.p95 <= r.p99
        for q, value in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert value in own
            assert sum(a < value for a in own) <= (q + 0.01) * len(own)
            assert sum(a <= value for a in own) >= (q - 0.01) * len(own)


def test_running_sums_equal_windows(spark):
    rng = random.Random(2)
    found = [(rng.choice("ab"), 1_741_000_000_000_000 + rng.randrange(400) * 700_000, rng.randrange(-3, 4)) for _ in range(300)]
    df = spark.createDataFrame(found, "k string, us bigint, n int").withColumn("ts", F.timestamp_micros("us"))
    sums = {"n": F.sum("n"), "rows": F.count(F.lit(1))}
    columns = ["k", "window_start", "window_end", "n", "rows"]
    for size in ("2 seconds", "30 seconds"):
        running = pane_sums(df, "ts", size, "2 seconds", sums, ["k"])
        assert rows(running, *columns) == rows(windowed_agg(df, "ts", size, [c.alias(k) for k, c in sums.items()], ["k"], "2 seconds"), *columns)
