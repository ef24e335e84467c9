import datetime as dt

from pyspark.sql import functions as F

from tidewise.functions.columns import (
    keyed_json_line,
    merge_columns,
    merge_columns_keep_nulls,
    split_column,
    split_column_strict,
)
from tidewise.functions.text import jvm_split, space_words, whitespace_words
from tidewise.functions.times import hour_start, local_date, parse_local_time
from tidewise.sources.lines import decode_posts, split_ticks
from tidewise.sources.messages import browse_records, decode_messages

UTC = dt.timezone.utc


def test_local_time_is_strict_and_zone_independent(spark):
    texts = [
        ("2025-03-03 00:15:02",),
        ("2025-03-03T00:15:02",),
        ("2025/03/03 00:15:02",),
        ("2025-02-30 00:00:00",),
        ("2025-03-03 0:15:02",),
        ("",),
        (None,),
    ]
    df = spark.createDataFrame(texts, "t string")
    prev = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = [r[0] for r in df.select(F.unix_micros(parse_local_time("t", "yyyy-MM-dd HH:mm:ss"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", prev)
    expect = int(dt.datetime(2025, 3, 2, 16, 15, 2, tzinfo=UTC).timestamp() * 1_000_000)
    assert got == [expect, None, None, None, None, None, None]


def test_local_date_and_hour(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 3, 2, 16, 30, tzinfo=UTC),)], "t timestamp")
    r = df.select(local_date("t").alias("d"), hour_start("t").alias("h")).first()
    assert r.d == dt.date(2025, 3, 3)
    assert r.h.astimezone(UTC) == dt.datetime(2025, 3, 2, 16, 0, tzinfo=UTC)


def test_json_payloads_decode_leniently(spark):
    # Made-up payloads covering the shapes a topic carries.
    payloads = [
        (b'{"browse_time":"2025-03-03 00:15:02","browse_user":"usr_7"}',),
        (b"{'browse_time':'2025-03-03 00:15:02','browse_user':' USR_7 '}",),
        (b"ping",),
        (None,),
        (b"\xff\xfe\x00junk",),
        (b'{"browse_time":null,"browse_user":"usr_1"}',),
        (b'{"browse_user":"usr_2"}',),
        (b'{"eventTime":"x","eventType":"view","userID":1014}',),
    ]
    df = spark.createDataFrame(payloads, "value binary").select(
        F.lit(0).alias("kpart"), F.lit(0).cast("bigint").alias("koffset"), F.current_timestamp().alias("kts"), "value"
    )
    rec = browse_records(df).collect()
    assert [r.browse_user for r in rec] == ["usr_7", " USR_7 ", None, None, None, "usr_1", "usr_2", None]
    assert [r.browse_ts is not None for r in rec] == [True, True, False, False, False, False, False, False]
    ev = decode_messages(df, ["eventTime", "eventType", "userID"]).collect()
    assert ev[-1].userID == "1014"


def test_word_rules(spark):
    df = spark.createDataFrame([("  Ann\tbob  cé\u000bd ",), ("",), ("a\tb c",)], "v string")
    got = [r[0] for r in df.select(whitespace_words("v")).collect()]
    assert got == [["Ann", "bob", "cé", "d"], [], ["a", "b", "c"]]
    got = [r[0] for r in df.select(space_words("v")).collect()]
    assert got == [["Ann\tbob", "cé\u000bd"], [], ["a\tb", "c"]]


def test_jvm_split_drops_trailing_empties(spark):
    df = spark.createDataFrame([(",a,,b,,",), ("",), (",,",)], "v string")
    got = [r[0] for r in df.select(jvm_split("v", ",")).collect()]
    assert got == [["", "a", "", "b"], [""], []]


def test_merge_and_split_columns(spark):
    df = spark.createDataFrame(
        [("Ann", 20, 10000000001), ("Bo", None, 13000000000), (None, None, None)], "name string, age int, phone bigint"
    )
    merged = df.select(merge_columns(["name", "age", "phone"]).alias("value"))
    assert [r.value for r in merged.collect()] == ["Ann,20,10000000001", "Bo,13000000000", ""]
    kept = df.select(merge_columns_keep_nulls(["name", "age", "phone"]).alias("value"))
    assert [r.value for r in kept.collect()] == ["Ann,20,10000000001", "Bo,null,13000000000", "null,null,null"]
    split = split_column(merged, "value").collect()
    assert [tuple(r)[1:] for r in split] == [("Ann", "20", "10000000001"), ("Bo", "13000000000", None), ("", None, None)]
    strict = split_column_strict(kept, "value", 3)
    assert strict.schema["value_1"].metadata["ml_attr"]["idx"] == 1
    assert [tuple(r)[1:] for r in strict.collect()][1] == ("Bo", "null", "13000000000")


def test_split_strict_fails_on_short_row(spark):
    import pytest

    df = spark.createDataFrame([("Ann,20",)], "value string")
    with pytest.raises(Exception):
        split_column_strict(df, "value", 3).collect()


def test_keyed_json_line(spark):
    df = spark.createDataFrame([("001", 10, 0)], "room_id string, joinroom_uv long, exitroom_uv long")
    line = df.select(keyed_json_line("ktvroomid:", "room_id", "20250310", ["room_id", "joinroom_uv", "exitroom_uv"])).first()[0]
    assert line == 'ktvroomid:001_20250310&{"room_id":"001","joinroom_uv":"10","exitroom_uv":"0"}'


def test_tick_lines_and_quarantine(spark):
    lines = [
        (0, "2025-03-03 09:33:45.543,600224,51.12"),
        (1, "2025-03-03 09:33:45.543, 600224, 5.10"),
        (2, "2025-03-03 09:33:45.543,600224"),
        (3, "2025-03-03 09:33:45.543,600224,N/A"),
        (4, "20250303 09:33:45,600224,1.00"),
        (5, ""),
        (6, "2025-03-03 09:33:45.543,600224,9.99,X"),
    ]
    df = spark.createDataFrame(lines, "line_no long, value string")
    good, bad = split_ticks(df, "tx")
    assert sorted(r.line_no for r in good.collect()) == [0, 1, 6]
    assert sorted(r.line_no for r in bad.collect()) == [2, 3, 4, 5]
    assert good.where("line_no = 1").first().tx_code == "600224"


def test_post_bodies(spark):
    # Made-up hub bodies.
    bodies = [(0, b"ann;20250303 00:19:30"), (1, b"bo 20250303 00:19:30"), (2, b"cy;20250303 99:19:30"),
              (3, b"di;20250303 00:19:30;mobile"), (4, None), (5, b"")]
    df = spark.createDataFrame(bodies, "seq_no long, body binary").withColumn("enqueued_time", F.current_timestamp())
    got = {r.seq_no: (r.name, r.post_time is not None) for r in decode_posts(df).collect()}
    assert got == {0: ("ann", True), 1: ("bo 20250303 00:19:30", False), 2: ("cy", False),
                   3: ("di", True), 4: (None, False), 5: ("", False)}


def test_texts_that_only_resemble_the_pattern_are_refused(spark):
    from tidewise.functions.times import parse_local_time

    times = ["2031-07-01 09:30:21.400", "2031-07-01 09:30:21.4", "+12031-07-01 09:30:21.400", "2031-07-01 09:30:21.400\n", None]
    df = spark.createDataFrame([(t,) for t in times], "t string")
    assert [r[0] is not None for r in df.select(parse_local_time("t", "yyyy-MM-dd HH:mm:ss.SSS")).collect()] == [True] + [False] * 4


def test_only_a_single_json_object_is_decoded(spark):
    from tidewise.sources.messages import payload

    texts = ['{"a": "x"}', " {'a': 'x'} ", '{"a": "x"} more', '{"a": "x"}]', '{"a": "x"},{"a": "y"}', "ping", "", None, '[{"a": "x"}]']
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(payload("t", ["a"])["a"]).collect()] == ["x", "x"] + [None] * 7
