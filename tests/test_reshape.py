from pyspark.sql import functions as F

from tests.helpers import rows
from tidewise.operators.reshape import (
    conditional_pivot,
    pack_pairs,
    pivot_discovered,
    pivot_listed,
    unpack_pairs,
    unpivot_where,
)


def ratings(spark):
    data = [("ann", "tea", 7), ("ann", "tea", 1), ("ann", "rye", 6), ("ben", "oat", 9), ("cas", None, 2)]
    return spark.createDataFrame(data, "taster string, sample string, score int")


def test_pivot_discovered_fills_generated_columns(spark):
    wide = pivot_discovered(ratings(spark).where("sample IS NOT NULL"), ["taster"], "sample", "score", "sum", -1)
    assert wide.columns == ["taster", "oat", "rye", "tea"]
    assert rows(wide) == [("ann", -1, 6, 8), ("ben", 9, -1, -1)]


def test_discovered_values_that_differ_in_case_can_be_stored(spark, scratch_dir):
    df = spark.createDataFrame([("g", "Ab", 1), ("g", "ab", 2), ("g", "AB", 3), ("g", "ab_2", 4)], "g string, k string, v int")
    wide = pivot_discovered(df, ["g"], "k", "v", "sum", 0)
    wide.write.parquet(scratch_dir + "/wide")
    back = spark.read.parquet(scratch_dir + "/wide")
    assert back.columns == ["g", "AB", "Ab_3", "ab_4", "ab_2"] and rows(back) == [("g", 3, 1, 2, 4)]
    assert [f.metadata["value"] for f in back.schema[1:]] == ["AB", "Ab", "ab", "ab_2"]


def revenue(spark, names=("month", "project", "income")):
    data = [("2031-07", "p1", 12), ("2031-07", "p1", 30), ("2031-08", "p3", 5), ("2031-08", "px", 71), ("2031-09", "p2", 0),
            (None, "p1", None)]
    return spark.createDataFrame(data, f"`{names[0]}` string, `{names[1]}` string, `{names[2]}` int")


def test_pivot_listed_and_unpivot_round_trip(spark):
    values = ["p1", "p2", "p3", "px"]
    wide = pivot_listed(revenue(spark), ["month"], "project", values, "income")
    assert rows(wide) == [(None, 0, 0, 0, 0), ("2031-07", 42, 0, 0, 0), ("2031-08", 0, 0, 5, 71),
                          ("2031-09", 0, 0, 0, 0)]
    long = unpivot_where(wide, ["month"], values, "project", "income", F.col("income") > 0)
    assert long.count() == 3
    back = pivot_listed(long, ["month"], "project", values, "income")
    assert rows(back) == [r for r in rows(wide) if any(r[1:])]


def test_non_ascii_identifiers(spark):
    df = revenue(spark, ("年月", "项目", "收入"))
    wide = pivot_listed(df, ["年月"], "项目", ["p1", "p2"], "收入")
    assert wide.columns == ["年月", "p1", "p2"]


def test_conditional_max_keeps_zero_from_other_rows(spark):
    df = spark.createDataFrame([("m", "a", -5), ("m", "b", 3), ("n", "a", -2), ("o", "a", None)], "g string, k string, v int")
    got = rows(conditional_pivot(df, ["g"], "k", ["a"], "v", "max", 0))
    assert got == [("m", 0), ("n", -2), ("o", None)]


def test_packed_pairs_round_trip(spark):
    wide = spark.createDataFrame([("m", 5, -1, 0)], "month string, p01 long, p02 long, p03 long")
    packed = wide.select("month", pack_pairs(["p01", "p02", "p03"]).alias("packed"))
    assert packed.first().packed == "p01:5,p02:-1,p03:0"
    back = unpack_pairs(packed, ["month"], "packed", "project", "income")
    assert rows(back, "project", "income") == [("p01", 5), ("p02", -1), ("p03", 0)]
    piped = wide.select("month", pack_pairs(["p01", "p02"], sep="|").alias("packed"))
    assert rows(unpack_pairs(piped, ["month"], "packed", "k", "v", sep="|"), "k", "v") == [("p01", 5), ("p02", -1)]
