"""Replaying small row sets as a file stream, one file per micro-batch."""

import os

import pyarrow as pa
import pyarrow.parquet as pq


def drop_file(folder: str, index: int, table: pa.Table) -> None:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"part-{index:05d}.parquet")
    pq.write_table(table, path)
    # File streams pick files up in modification-time order.
    os.utime(path, (1_700_000_000 + index, 1_700_000_000 + index))


def run_available(query) -> None:
    query.awaitTermination(120)
    if query.exception() is not None:
        raise query.exception()
