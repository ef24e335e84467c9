"""Landing topics as typed rows with a quarantine for records that fail to decode."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tidewise.streaming.io import start_batches, write_batch


def ingest(
    stream: DataFrame,
    split: Callable[[DataFrame], tuple[DataFrame, DataFrame]],
    table_path: str,
    quarantine_path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Decode each micro-batch with ``split`` into typed rows and quarantined raw records.

    Both outputs of a batch are written under its batch id and replaced if
    the batch is replayed after a failure, so a restart from the checkpoint
    neither loses nor repeats rows. The batch is cached while both outputs
    are written so the source is decoded once.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            good, bad = split(batch)
            write_batch(good, table_path, batch_id)
            write_batch(bad, quarantine_path, batch_id)
        finally:
            batch.unpersist()

    return start_batches(stream, handle, checkpoint, trigger=trigger)
