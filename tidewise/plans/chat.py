"""Chat lines: tokenizing, word windows (tumbling, sliding, session, count), folds and arrival-time windows.

Two word rules are used (see :mod:`tidewise.functions.text`): runs of
white space for line-time jobs, single spaces for arrival-time jobs.
Jobs that only need totals over all words never explode lines into words:
they sum each line's word count, so their cost follows lines, not words.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewise.functions.text import SINGLE_SPACE, WHITESPACE_RUN, space_words, split_words, tokenize
from tidewise.functions.udfs import flat_map_rows
from tidewise.operators.ordered import count_windows
from tidewise.operators.sessions import sessionize
from tidewise.operators.window_functions import Accumulator, Field, running_totals, window_aggregate, window_reduce
from tidewise.operators.windows import pane_sums, window_concat, window_rows, windowed_agg
from tidewise.sinks.files import new_folder
from tidewise.sources.tables import read_table
from tidewise.streaming.count_groups import run_count_groups
from tidewise.streaming.io import read_table_stream

TUMBLE = "15 seconds"
SLIDE = "5 seconds"
SESSION_GAP = "10 minutes"
COUNT_WINDOW = 5
ARRIVAL_SIZE = "3 seconds"
ARRIVAL_SLIDE = "1 second"
RECENT_SIZE = "30 seconds"
COMPLETE_WINDOW = "4 minutes"


def read_chat(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "chat_lines", ["line_no", "ts", "value"])


def words(lines: DataFrame, pattern: str = WHITESPACE_RUN) -> DataFrame:
    """One row per word occurrence: line_no, ts, position, word."""
    return tokenize(lines, "value", ["line_no", "ts"], pattern)


def line_word_counts(lines: DataFrame, pattern: str = WHITESPACE_RUN) -> DataFrame:
    """Lines holding at least one word, with ``n`` their word count."""
    return lines.select("line_no", "ts", F.size(split_words("value", pattern)).alias("n")).where(F.col("n") > 0)


def chat_tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per word of every line with its 0-based position."""
    return words(read_chat(spark, tables_dir)).select("line_no", "ts", F.col("position").cast("int"), "word")


def keyed_counts(w: DataFrame, size: str, slide: str | None = None) -> DataFrame:
    return windowed_agg(w, "ts", size, [F.count(F.lit(1)).alias("count")], ["word"], slide)


def global_counts(lines: DataFrame, size: str, slide: str | None = None) -> DataFrame:
    return windowed_agg(lines, "ts", size, [F.sum("n").cast("bigint").alias("count")], [], slide)


def word_tumbling_keyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyed_counts(words(read_chat(spark, tables_dir)), TUMBLE)


def word_tumbling_global(spark: SparkSession, tables_dir: str) -> DataFrame:
    return global_counts(line_word_counts(read_chat(spark, tables_dir)), TUMBLE)


def word_sliding_keyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyed_counts(words(read_chat(spark, tables_dir)), TUMBLE, SLIDE)


def word_sliding_global(spark: SparkSession, tables_dir: str) -> DataFrame:
    return global_counts(line_word_counts(read_chat(spark, tables_dir)), TUMBLE, SLIDE)


def word_session_keyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per word, bursts separated by 10 minutes of silence."""
    return sessionize(words(read_chat(spark, tables_dir)), "ts", SESSION_GAP, keys=["word"]).select(
        "word", "session_start", "session_end", "count"
    )


def word_session_global(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bursts of chat over all words; each line weighs its word count."""
    lines = line_word_counts(read_chat(spark, tables_dir))
    return sessionize(lines, "ts", SESSION_GAP, weight=F.col("n")).select("session_start", "session_end", "count")


def word_count_keyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per word, full groups of 5 consecutive occurrences in arrival order."""
    w = words(read_chat(spark, tables_dir))
    return count_windows(
        w,
        ["line_no", "position"],
        COUNT_WINDOW,
        keys=["word"],
        aggs=[F.min("line_no").alias("first_line_no"), F.max("line_no").alias("last_line_no")],
    ).select("word", "group_index", "first_line_no", "last_line_no", "count")


def word_count_global(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full groups of 5 consecutive word occurrences over the whole chat."""
    w = words(read_chat(spark, tables_dir))
    return count_windows(
        w,
        ["line_no", "position"],
        COUNT_WINDOW,
        aggs=[F.min("line_no").alias("first_line_no"), F.max("line_no").alias("last_line_no")],
    ).select("group_index", "first_line_no", "last_line_no", "count")


def word_window_reduce(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each word's ones folded by addition within 15 s windows sliding by 5 s."""
    return window_reduce(
        words(read_chat(spark, tables_dir)), "ts", TUMBLE, F.lit(1).cast("bigint"), "sum", ["word"], SLIDE, "count"
    )


def occurrences() -> Accumulator:
    """Counts occurrences: starts at 0, adds 1 per row, merges partial counts by addition."""
    ones = Field(add=F.lit(1).cast("bigint"), merge="sum", start=F.lit(0).cast("bigint"))
    return Accumulator({"count": ones}, lambda total: total["count"])


def word_window_aggregate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each word's occurrences counted with an accumulator in 15 s windows sliding by 5 s."""
    return window_aggregate(words(read_chat(spark, tables_dir)), "ts", TUMBLE, occurrences(), ["word"], SLIDE, "count")


def word_window_apply_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per word and sliding window, the text ``word,count`` with the window bounds."""
    c = keyed_counts(words(read_chat(spark, tables_dir)), TUMBLE, SLIDE)
    return c.select("window_start", "window_end", F.concat_ws(",", "word", F.col("count").cast("string")).alias("line"))


def word_window_running_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per word, each sliding window's count and the running total over windows fired so far."""
    c = keyed_counts(words(read_chat(spark, tables_dir)), TUMBLE, SLIDE).withColumnRenamed("count", "window_count")
    return running_totals(c, ["word"], "window_end", "window_count").select(
        "word", "window_start", "window_end", "window_count", "running_total"
    )


def arrival_words(lines: DataFrame) -> DataFrame:
    return words(lines, SINGLE_SPACE)


def word_window_reduce_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-word counts over 3 s arrival windows sliding by 1 s."""
    return keyed_counts(arrival_words(read_chat(spark, tables_dir)), ARRIVAL_SIZE, ARRIVAL_SLIDE)


def word_window_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same counts kept as running sums: each slide adds the second that enters and subtracts the one that leaves."""
    return pane_sums(
        arrival_words(read_chat(spark, tables_dir)),
        "ts",
        ARRIVAL_SIZE,
        ARRIVAL_SLIDE,
        {"count": F.count(F.lit(1))},
        ["word"],
    ).select("word", "window_start", "window_end", F.col("count").cast("bigint"))


def chat_word_window_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every word occurrence once per 30 s window sliding by 1 s that contains it."""
    w = arrival_words(read_chat(spark, tables_dir)).select("line_no", "ts", F.col("position").cast("int"), "word")
    return window_rows(w, "ts", RECENT_SIZE, ARRIVAL_SLIDE).select(
        "window_start", "window_end", "line_no", "position", "word"
    )


def chat_word_window_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word occurrences per 3 s arrival window sliding by 1 s."""
    return global_counts(line_word_counts(read_chat(spark, tables_dir), SINGLE_SPACE), ARRIVAL_SIZE, ARRIVAL_SLIDE)


def chat_word_window_concat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A window's words joined with '-' in arrival order.

    Each line is joined once before windowing, so only line texts (not
    single words) are copied into the three windows and sorted.
    """
    lines = read_chat(spark, tables_dir).select(
        "line_no", "ts", F.array_join(space_words("value"), "-").alias("_text"), F.size(space_words("value")).alias("_n")
    ).where(F.col("_n") > 0)
    return window_concat(lines, "ts", ARRIVAL_SIZE, "_text", ["line_no"], "-", slide=ARRIVAL_SLIDE)


def chat_word_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency of each word value per 3 s arrival window sliding by 1 s."""
    return keyed_counts(arrival_words(read_chat(spark, tables_dir)), ARRIVAL_SIZE, ARRIVAL_SLIDE).select(
        "window_start", "window_end", "word", "count"
    )


def chat_word_count_complete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts per 4 min arrival window: the final complete table of the streaming count."""
    return keyed_counts(arrival_words(read_chat(spark, tables_dir)), COMPLETE_WINDOW).select(
        "window_start", "window_end", "word", "count"
    )


def _count_stream(spark: SparkSession, tables_dir: str, keys: Sequence[str]) -> DataFrame:
    """Run the live count over all chat lines that are there, and read what it wrote."""
    lines = read_table_stream(spark, tables_dir, "chat_lines")
    folder = new_folder(spark, "word-count")
    out = f"{folder}/groups"
    query = run_count_groups(
        words(lines), keys, ["line_no", "position"], COUNT_WINDOW, out, f"{folder}/state", f"{folder}/checkpoint", {"availableNow": True}
    )
    query.awaitTermination()
    place = "struct<line_no:bigint,position:int>"
    schema = "".join(f"{k} string, " for k in keys) + f"group_index bigint, first {place}, last {place}, count bigint"
    found = spark.read.schema(schema).parquet(out)
    return found.select(
        *keys, "group_index", F.col("first.line_no").alias("first_line_no"), F.col("last.line_no").alias("last_line_no"), "count"
    )


def word_count_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fifth occurrence of each word, reported by the live job."""
    return _count_stream(spark, tables_dir, ["word"])


def word_count_stream_global(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fifth word over the whole chat, reported by the live job."""
    return _count_stream(spark, tables_dir, [])


def spaced_words(text: str | None, stamp: dt.datetime) -> Iterator[tuple]:
    """The words between single spaces, each with its line's stamp."""
    for word in (text or "").split(" "):
        if word:
            yield word, stamp


def chat_word_flat_map(
    spark: SparkSession,
    tables_dir: str,
    fn: Callable[[str | None, dt.datetime], Iterable[tuple]] = spaced_words,
    schema: str = "word string, ts timestamp",
) -> DataFrame:
    """Each chat line turned into any number of rows by ``fn``, which gets its text and arrival stamp."""
    return flat_map_rows(read_table(spark, tables_dir, "chat_lines", ["value", "ts"]), fn, schema)
