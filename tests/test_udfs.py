import pandas as pd
from pyspark.sql import functions as F

from tests.helpers import epoch
from tidewise.functions.times import parse_local_time
from tidewise.functions.udfs import (
    call_registered,
    flat_map,
    flat_map_rows,
    register_local_instant,
    register_zoned_parser,
    row_function,
)


def test_registered_parser_agrees_with_builtin(spark):
    register_zoned_parser(spark, "zoned_to_ts_test", zone="Etc/GMT-8")
    df = spark.createDataFrame([("2020-12-21 17:30:00",), ("2020-12-21T17:30:00",), ("nonsense",), (None,)], "t string")
    got = df.select(
        call_registered("zoned_to_ts_test", "t").alias("udf"), parse_local_time("t", "yyyy-MM-dd HH:mm:ss").alias("builtin")
    ).collect()
    assert [r.udf for r in got] == [r.builtin for r in got]
    assert got[0].udf == epoch(1608543000)
    assert spark.sql("SELECT zoned_to_ts_test('2020-12-21 17:30:00') AS x").first().x == epoch(1608543000)


def test_row_function_over_struct(spark):
    df = spark.createDataFrame([("Ann", 20, 10000000001), ("Bo", None, 13000000000)], "name string, age int, phone bigint")

    def render(rows: pd.DataFrame) -> pd.Series:
        return rows.apply(lambda r: ",".join("null" if pd.isna(v) else str(int(v)) if not isinstance(v, str) else v for v in r), axis=1)

    got = df.select(row_function(render, "string")(F.struct("name", "age", "phone")).alias("v")).collect()
    assert [r.v for r in got] == ["Ann,20,10000000001", "Bo,null,13000000000"]


def test_flat_map(spark):
    df = spark.createDataFrame([(1, "a b"), (2, ""), (3, "c")], "n long, text string")

    def words(b: pd.DataFrame) -> pd.DataFrame:
        out = b.assign(word=b.text.str.split()).explode("word").dropna(subset=["word"])
        return out[["n", "word"]]

    got = sorted(tuple(r) for r in flat_map(df, words, "n long, word string").collect())
    assert got == [(1, "a"), (1, "b"), (3, "c")]


def test_local_instant_called_from_sql_text(spark):
    name = register_local_instant(spark, "instant_test")

    def read(text, pattern, zone):
        return spark.sql(f"SELECT unix_micros({name}(:t, :p, :z)) AS x", args={"t": text, "p": pattern, "z": zone}).first().x

    seconds = "yyyy-MM-dd HH:mm:ss"
    assert read("2020-12-21 17:30:00", seconds, "GMT+8") == 1608543000 * 10**6
    assert read("2020-12-21 09:30:00", seconds, "UTC") == 1608543000 * 10**6
    assert read("21.12.2020 09:30:00.250", "dd.MM.yyyy HH:mm:ss.SSS", "UTC") == 1608543000 * 10**6 + 250_000
    for text in ("2020-12-21 17:30", "2020-02-30 00:00:00", "+12020-12-21 17:30:00", "2020-12-21 17:30:00 ", "", None):
        assert read(text, seconds, "GMT+8") is None
    assert read("21x12.2020", "dd.MM.yyyy", "UTC") is None
    # Clocks in Berlin went from 02:00 to 03:00 that night.
    assert read("2021-03-28 02:30:00", seconds, "Europe/Berlin") is None


def test_flat_map_rows_keeps_microseconds(spark):
    df = spark.sql("SELECT n, timestamp_micros(1608543000123456) AS t FROM VALUES (0L), (2L), (1L) AS v(n)")
    got = flat_map_rows(df, lambda n, t: [(i, t) for i in range(n)], "i long, t timestamp")
    assert sorted(tuple(r) for r in got.selectExpr("i", "unix_micros(t)").collect()) == [(i, 1608543000123456) for i in (0, 0, 1)]
