from pyspark.sql import functions as F

from tests.llm.texts import docs, words
from tidewise.llm.mixing import emitted, mixed, targets


def water_filling(sizes, weights):
    """Targets found by raising a common level step by step."""
    total, full = sum(sizes.values()), set()
    while True:
        level = (total - sum(3 * sizes[s] for s in full)) / max(1e-9, sum(w for s, w in weights.items() if s not in full))
        over = {s for s in sizes if s not in full and level * weights[s] > 3 * sizes[s]}
        if not over:
            return {s: 3 * sizes[s] if s in full else level * weights[s] for s in sizes}
        full |= over


def test_targets_equal_water_filling(spark):
    sizes, weights = {"a": 10, "b": 900, "c": 30, "d": 5, "e": 0}, {"a": 5.0, "b": 1.0, "c": 2.0, "d": 1.0, "e": 1.0}
    rows = spark.createDataFrame([(s, sizes[s], weights[s]) for s in sizes], "source string, source_size bigint, weight double")
    found = {r.source: r.target for r in targets(rows).collect()}
    assert all(abs(found[s] - t) < 1e-6 for s, t in water_filling(sizes, weights).items())


def test_taken_words_come_near_the_targets(spark):
    parts = [docs(spark, {1000 * k + i: " ".join(words(i, 5 + i % 40)) for i in range(n)}, source=s)
             for k, (s, n) in enumerate([("a", 300), ("b", 100), (None, 30)])]
    table = parts[0].union(parts[1]).union(parts[2]).union(docs(spark, [(9000, None), (None, ""), (9001, "x"), (9001, "x")]))
    found = mixed(table)
    assert [tuple(r) for r in found.orderBy("doc_id").collect()] == [tuple(r) for r in mixed(table).orderBy("doc_id").collect()]
    sums = found.groupBy("target").agg(F.sum("taken").alias("taken"), F.max("copies").alias("copies")).collect()
    assert len(sums) == 3 and all(abs(r.taken - r.target) <= 45 and r.copies <= 3 for r in sums)
    copies = {r.doc_id: r.n for r in emitted(table).groupBy("doc_id").agg(F.count("*").alias("n")).collect()}
    wanted = found.groupBy("doc_id").agg(F.sum("copies").alias("n")).where("n > 0").collect()
    assert copies == {r.doc_id: r.n for r in wanted}
    assert emitted(table).columns == table.columns


def test_no_rows(spark):
    assert mixed(docs(spark, {})).count() == 0
