"""Custom per-key state on streams: lateness tags, count windows and running window totals.

Each operator runs as ``applyInPandasWithState``: Spark shuffles rows by
key, hands each key's new rows of a micro-batch to Python as pandas frames
together with that key's state, and checkpoints the state so a restarted
query resumes where it stopped.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidewise.functions.times import MICROS_PER_MS, duration_micros
from tidewise.operators.lateness import LATE_ACCEPTED, ON_TIME, TOO_LATE
from tidewise.streaming.io import start_batches, write_batch

_NS_PER_MS = 1_000_000


def tag_lateness(
    stream: DataFrame,
    keys: Sequence[str],
    ts: str,
    size: str,
    delay: str,
    allowed_lateness: str,
    out_schema: str,
) -> DataFrame:
    """Tag every row once as ``on_time``, ``late_accepted`` or ``too_late`` against the live watermark.

    Runs without timeouts, so Spark hands over every row, late ones
    included, and the current watermark is read from the state handle.
    ``out_schema`` lists the input columns followed by
    ``window_start timestamp, status string``.
    """
    size_ms = duration_micros(size) // MICROS_PER_MS
    allowed_ms = duration_micros(allowed_lateness) // MICROS_PER_MS

    def tag(key, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        wm = state.getCurrentWatermarkMs()
        for pdf in frames:
            t_ms = pdf[ts].astype("int64") // _NS_PER_MS
            start_ms = (t_ms // size_ms) * size_ms
            last = start_ms + size_ms - 1
            status = pd.Series(TOO_LATE, index=pdf.index)
            status[wm < last + allowed_ms] = LATE_ACCEPTED
            status[wm < last] = ON_TIME
            out = pdf.copy()
            out["window_start"] = pd.to_datetime(start_ms, unit="ms", utc=True)
            out["status"] = status
            yield out

    return (
        stream.withWatermark(ts, delay)
        .groupBy(*keys)
        .applyInPandasWithState(tag, out_schema, "seen long", "append", GroupStateTimeout.NoTimeout)
    )


def route_late_rows(
    tagged: DataFrame, main_path: str, late_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Write rows tagged ``too_late`` to the side output and all others to the main output."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_batch(batch.where(F.col("status") != TOO_LATE), main_path, batch_id)
            write_batch(batch.where(F.col("status") == TOO_LATE), late_path, batch_id)
        finally:
            batch.unpersist()

    return start_batches(tagged, handle, checkpoint, trigger=trigger)


def count_windows_stream(
    stream: DataFrame, keys: Sequence[str], order_col: str, size: int, out_schema: str
) -> DataFrame:
    """Per key, full groups of ``size`` consecutive rows in ``order_col`` order.

    Rows of a micro-batch are sorted by ``order_col``; fewer than ``size``
    leftover rows wait in state for the next batch, so an unfinished group
    is never emitted. ``out_schema`` is the key columns followed by
    ``group_index long, first_order long, last_order long, count long``.
    """

    def fold(key, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.exists:
            pending, next_index = state.get
            pending = list(pending)
        else:
            pending, next_index = [], 0
        new = pd.concat(list(frames), ignore_index=True)[order_col].astype("int64").tolist()
        seq = sorted(pending + new)
        full = len(seq) // size
        rows = []
        for g in range(full):
            chunk = seq[g * size : (g + 1) * size]
            rows.append((*key, next_index + g, chunk[0], chunk[-1], size))
        state.update((seq[full * size :], next_index + full))
        cols = [*keys, "group_index", "first_order", "last_order", "count"]
        yield pd.DataFrame(rows, columns=cols)

    return stream.groupBy(*keys).applyInPandasWithState(
        fold, out_schema, "pending array<long>, next_index long", "append", GroupStateTimeout.NoTimeout
    )


def running_window_totals_stream(
    stream: DataFrame,
    key: str,
    ts: str,
    size: str,
    slide: str,
    delay: str,
) -> DataFrame:
    """Per key, each sliding window's count and the key's running total over fired windows.

    Open windows and the running total live in the key's state. When the
    watermark passes a window's end, it fires in end order and its count is
    added to the total. Output: key, window_start, window_end,
    window_count, running_total.
    """
    size_ms = duration_micros(size) // MICROS_PER_MS
    slide_ms = duration_micros(slide) // MICROS_PER_MS
    per_row = -(-size_ms // slide_ms)
    out_schema = f"{key} string, window_start timestamp, window_end timestamp, window_count long, running_total long"

    def step(k, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.exists:
            starts, counts, total = state.get
            open_windows = dict(zip(list(starts), list(counts)))
        else:
            open_windows, total = {}, 0
        # Spark's own watermark trails by a window's length, see below.
        wm = state.getCurrentWatermarkMs()
        wm = wm + size_ms if wm > 0 else 0
        if not state.hasTimedOut:
            for pdf in frames:
                t = (pdf[ts].astype("int64") // _NS_PER_MS).to_numpy()
                # Every window start containing t: the last aligned start, then one slide back at a time.
                starts = ((t // slide_ms) * slide_ms)[:, None] - np.arange(per_row)[None, :] * slide_ms
                inside = (starts > (t - size_ms)[:, None]) & (starts + size_ms > wm)
                values, counts = np.unique(starts[inside], return_counts=True)
                for v, c in zip(values.tolist(), counts.tolist()):
                    open_windows[v] = open_windows.get(v, 0) + c
        out = []
        for s in sorted(open_windows):
            if s + size_ms <= wm:
                c = open_windows.pop(s)
                total += c
                out.append((k[0], s, s + size_ms, c, total))
        if open_windows:
            state.update((list(open_windows.keys()), list(open_windows.values()), total))
            state.setTimeoutTimestamp(max(1, min(open_windows)))
        else:
            state.update(([], [], total))
        yield pd.DataFrame(
            [
                (r[0], pd.Timestamp(r[1], unit="ms", tz="UTC"), pd.Timestamp(r[2], unit="ms", tz="UTC"), r[3], r[4])
                for r in out
            ],
            columns=[key, "window_start", "window_end", "window_count", "running_total"],
        )

    # Spark drops rows older than its watermark. Held back by a window's length, that only
    # drops rows whose windows have all closed.
    held_back = f"{(duration_micros(delay) + duration_micros(size)) // MICROS_PER_MS} milliseconds"
    return (
        stream.withWatermark(ts, held_back)
        .groupBy(key)
        .applyInPandasWithState(
            step,
            out_schema,
            "starts array<long>, counts array<long>, total long",
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )


WINDOW_COUNT_SCHEMA = (
    "kind string, key string, line_no long, ts timestamp, window_start timestamp, rows long, late_rows long"
)


def window_counts_with_lateness(
    stream: DataFrame,
    key: str,
    order_col: str,
    ts: str,
    size: str,
    delay: str,
    allowed_lateness: str,
) -> DataFrame:
    """Per key and tumbling window, row counts that accept rows up to ``allowed_lateness`` late.

    Each key's open windows and their counts live in state. Every row is
    tagged against the live watermark: on-time and late-accepted rows
    update their window and a ``count`` row with the corrected totals is
    emitted; too-late rows are emitted as ``late`` rows (the side output).
    A window leaves the state once the watermark passes its last
    millisecond plus the allowed lateness, since no row can change it then.
    Output columns follow :data:`WINDOW_COUNT_SCHEMA`.
    """
    size_ms = duration_micros(size) // MICROS_PER_MS
    allowed_ms = duration_micros(allowed_lateness) // MICROS_PER_MS

    def step(k, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.exists:
            starts, rows_, lates = state.get
            counts = {s: [r, l] for s, r, l in zip(starts, rows_, lates)}
        else:
            counts = {}
        wm = state.getCurrentWatermarkMs()
        out = []
        for pdf in frames:
            pdf = pdf.sort_values(order_col)
            t_ms = pdf[ts].astype("int64") // _NS_PER_MS
            start = (t_ms // size_ms) * size_ms
            last = start + size_ms - 1
            too_late = wm >= last + allowed_ms
            accepted_late = (wm >= last) & ~too_late
            late_rows = pdf[too_late]
            if len(late_rows):
                out.append(pd.DataFrame({
                    "kind": "late", "key": k[0], "line_no": late_rows[order_col].astype("int64"),
                    "ts": late_rows[ts], "window_start": pd.to_datetime(start[too_late], unit="ms", utc=True),
                    "rows": None, "late_rows": None,
                }))
            kept = pd.DataFrame({"start": start[~too_late], "late": accepted_late[~too_late].astype("int64")})
            changed = set()
            for s, g in kept.groupby("start"):
                c = counts.setdefault(int(s), [0, 0])
                c[0] += len(g)
                c[1] += int(g["late"].sum())
                changed.add(int(s))
            if changed:
                ch = sorted(changed)
                out.append(pd.DataFrame({
                    "kind": "count", "key": k[0], "line_no": None, "ts": None,
                    "window_start": pd.to_datetime(ch, unit="ms", utc=True),
                    "rows": [counts[s][0] for s in ch], "late_rows": [counts[s][1] for s in ch],
                }))
        for s in [s for s in counts if wm >= s + size_ms - 1 + allowed_ms]:
            del counts[s]
        keys_ = sorted(counts)
        state.update((keys_, [counts[s][0] for s in keys_], [counts[s][1] for s in keys_]))
        cols = ["kind", "key", "line_no", "ts", "window_start", "rows", "late_rows"]
        yield pd.concat(out, ignore_index=True)[cols] if out else pd.DataFrame(columns=cols)

    return (
        stream.withWatermark(ts, delay)
        .groupBy(key)
        .applyInPandasWithState(
            step,
            WINDOW_COUNT_SCHEMA,
            "starts array<long>, rows array<long>, lates array<long>",
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )


def route_window_counts(
    tagged: DataFrame, counts_path: str, late_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Write corrected counts and too-late rows of :func:`window_counts_with_lateness` to two outputs."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_batch(batch.where(F.col("kind") == "count").drop("kind", "line_no", "ts"), counts_path, batch_id)
            write_batch(batch.where(F.col("kind") == "late").drop("kind", "rows", "late_rows"), late_path, batch_id)
        finally:
            batch.unpersist()

    return start_batches(tagged, handle, checkpoint, trigger=trigger)


def latest_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The last corrected count of each key and window among batch-partitioned count outputs."""
    w = Window.partitionBy(*keys, "window_start").orderBy(F.col("batch").desc())
    return counts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", "batch")
