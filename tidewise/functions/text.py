"""Word splitting.

Two rules are in use. ``whitespace_words`` splits on runs of the six ASCII
white-space characters (space, tab, line feed, carriage return, form feed,
vertical tab) and drops empty pieces. ``space_words`` splits on single
spaces only, so tabs stay inside words, and also drops empty pieces.
Case, accents and other Unicode are kept exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewise.functions.times import col_of

WHITESPACE_RUN = r"[ \t\n\r\f\u000B]+"
SINGLE_SPACE = " "


def split_words(text: Column | str, pattern: str = WHITESPACE_RUN) -> Column:
    """Array of the non-empty pieces of ``text`` between matches of ``pattern``."""
    return F.filter(F.split(col_of(text), pattern), lambda w: w != F.lit(""))


def whitespace_words(text: Column | str) -> Column:
    return split_words(text, WHITESPACE_RUN)


def space_words(text: Column | str) -> Column:
    return split_words(text, SINGLE_SPACE)


def jvm_split(text: Column | str, pattern: str) -> Column:
    """Split like ``java.lang.String.split``: trailing empty pieces dropped, a leading one kept.

    An empty text gives one empty piece, and a text of separators only gives
    no pieces, as on the JVM.
    """
    t = col_of(text)
    parts = F.split(t, pattern)
    first_kept = F.array_position(F.transform(F.reverse(parts), lambda w: w != F.lit("")), F.lit(True))
    trailing = F.when(first_kept == 0, F.size(parts)).otherwise(first_kept - 1)
    return F.when(t == F.lit(""), F.array(F.lit(""))).otherwise(
        F.slice(parts, 1, (F.size(parts) - trailing).cast("int"))
    )


def tokenize(
    df: DataFrame,
    text_col: str,
    keep: list[str],
    pattern: str = WHITESPACE_RUN,
    word_col: str = "word",
    position_col: str = "position",
) -> DataFrame:
    """One row per word of ``text_col``, with its 0-based position among the line's kept words.

    The split, the filter and the explode are all JVM expressions, so the
    whole job stays in one code-generated stage with no shuffle.
    """
    return df.select(
        *keep, F.posexplode(split_words(text_col, pattern)).alias(position_col, word_col)
    )
