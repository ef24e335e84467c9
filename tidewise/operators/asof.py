"""As-of joins: each row with the latest row of the other side at or before its time.

Both sides are laid on one time line and scanned in buckets of time
(:mod:`tidewise.operators.ordered`), so neither a busy key nor a long gap
since the last match needs one task to hold a key's whole history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewise.operators.ordered import running_max


def asof_join(
    left: DataFrame, right: DataFrame, keys: Sequence[tuple[str, str]], left_ts: str, right_ts: str, tie: str
) -> DataFrame:
    """Every left row with its key's latest right row whose time isn't later, or nulls.

    Among right rows with an equal time, the one with the largest ``tie`` counts. Left rows
    with a null key or time find nothing. Column names of the two sides must differ.
    """
    names = [f"_key_{i}" for i in range(len(keys))]
    given = right.select(
        *[F.col(k).alias(n) for (_, k), n in zip(keys, names)],
        F.unix_micros(right_ts).alias("_at"),
        F.struct(F.unix_micros(right_ts).alias("at"), F.col(tie).alias("tie"), F.struct(*right.columns).alias("row")).alias("_right"),
        F.lit(None).cast(left.schema).alias("_left"),
    ).dropna(subset=[*names, "_at"])
    asked = left.select(
        *[F.col(k).alias(n) for (k, _), n in zip(keys, names)],
        F.unix_micros(left_ts).alias("_at"),
        F.lit(None).cast(given.schema["_right"].dataType).alias("_right"),
        F.struct(*left.columns).alias("_left"),
    )
    both = running_max(asked.unionByName(given), "_at", "_right", "_found", names, include_ties=True)
    return both.where(F.col("_left").isNotNull()).select("_left.*", "_found.row.*")
