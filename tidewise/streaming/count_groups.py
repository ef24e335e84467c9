"""Count windows over whole streams: full groups of consecutive rows, per key or over all rows.

Each micro-batch is numbered by the distributed scan that tables use, so neither a
busy key nor the whole stream has to fit in one task. What a batch leaves unfinished
goes to a state table, one version per batch, from which the next batch goes on. A
batch that is run again after a stop reads the same state and replaces its own
output, so no group is lost or repeated.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidewise.operators.ordered import sequence_number
from tidewise.streaming.io import start_batches, write_batch


def run_count_groups(
    stream: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    size: int,
    path: str,
    state_path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Write each full group of ``size`` rows to ``path`` once its last row has been read.

    Rows must arrive in the order of ``order_cols``, in any order within a micro-batch; the
    first of these columns is an integer. Output: the keys, ``group_index`` (0 for a key's
    first group), the order columns of the group's ``first`` and ``last`` row, and ``count``.
    The state holds one row per key. Only its latest two versions are needed.
    """
    key = F.struct(*keys) if keys else F.struct(F.lit(0).alias("all"))
    place = F.struct(*order_cols)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(key.alias("_key"), *order_cols)
        waiting_type = T.ArrayType(rows.select(place.alias("place")).schema["place"].dataType)
        state_type = T.StructType([rows.schema["_key"], T.StructField("done", T.LongType()), T.StructField("waiting", waiting_type)])
        if batch_id:
            state = batch.sparkSession.read.schema(state_type).parquet(os.path.join(state_path, f"batch={batch_id - 1}"))
        else:
            state = batch.sparkSession.createDataFrame([], state_type)
        rows = rows.unionByName(state.select("_key", F.inline("waiting"))).persist()
        numbered = sequence_number(rows, order_cols, "_seq", ["_key"])
        groups = numbered.groupBy("_key", F.floor(F.col("_seq") / size).alias("_group")).agg(
            F.count(F.lit(1)).alias("count"),
            F.min(place).alias("first"),
            F.max(place).alias("last"),
            F.collect_list(place).alias("rows"),  # at most ``size``
        )
        groups = groups.persist()
        try:
            full = groups.where(F.col("count") == size).join(state.select("_key", "done"), "_key", "left")
            index = F.coalesce("done", F.lit(0)) + F.col("_group")
            own = [F.col(f"_key.{k}").alias(k) for k in keys]
            write_batch(full.select(*own, index.alias("group_index"), "first", "last", "count"), path, batch_id)
            # A key has at most one unfinished group.
            finished = F.col("count") == size
            after = groups.select("_key", finished.cast("bigint").alias("done"), F.when(~finished, F.col("rows")).alias("waiting"))
            after = after.unionByName(state.withColumn("waiting", F.lit(None).cast(waiting_type)))
            after = after.groupBy("_key").agg(F.sum("done").alias("done"), F.max("waiting").alias("waiting"))
            write_batch(after, state_path, batch_id)
        finally:
            groups.unpersist()
            rows.unpersist()

    return start_batches(stream, handle, checkpoint, trigger=trigger)
