"""Sessions and windows whose state is corrected by late rows, however late they arrive.

Each key keeps its sessions or windows in time order, in a state map of blocks of time. A
row near the end of a key's timeline reads and writes its last block only; a late row
reads as far back as it is late. A block covers more time where a key has few entries.
Rows are first added up within each task, so a busy key sends a few sums and not all of
its rows to the task that holds its state.

Both operators report changes. :func:`latest` turns the changes of all batches into the
result as it stands. They need Spark's RocksDB state store, see :func:`large_state`.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from tidewise.functions.times import duration_micros

_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
WINDOWS_PER_BLOCK = 256
GAPS_PER_BLOCK = 256
# A call to the state costs more than a few dozen entries do, so a quiet key's entries share blocks up to this size.
ENTRIES_PER_BLOCK = 32


@contextmanager
def large_state(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB, on disk beyond what fits memory."""
    before = spark.conf.get(_PROVIDER)
    spark.conf.set(_PROVIDER, _ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(_PROVIDER, before)


class Timeline:
    """The entries of one key by time: ``time -> values``, all whole numbers.

    A block starts at a multiple of ``width`` and reaches up to the next block. It is cut
    when it has more than ``ENTRIES_PER_BLOCK`` entries, but never within one ``width``.
    """

    def __init__(self, handle: StatefulProcessorHandle, width: int):
        self.width = width
        self.blocks = handle.getMapState("blocks", "number bigint", "entries array<array<bigint>>")
        self.numbers = handle.getValueState("numbers", "numbers array<bigint>")

    def open(self) -> None:
        """Turn to the key at hand."""
        self.known = list(self.numbers.get()[0]) if self.numbers.exists() else []
        self.stored = set(self.known)
        self.read: dict[int, dict[int, tuple]] = {}
        self.changed: set[int] = set()

    def _block(self, number: int) -> dict[int, tuple]:
        if number not in self.read:
            entries = self.blocks.getValue((number,))[0] if number in self.stored else []
            self.read[number] = {e[0]: tuple(e[1:]) for e in entries}
        return self.read[number]

    def _number(self, time: int) -> int:
        """The block that covers ``time``; before the first one, a new block."""
        later = bisect_right(self.known, time // self.width)
        return self.known[later - 1] if later else time // self.width

    def _cut(self, number: int) -> None:
        """Move the later half of a block to a new one."""
        block = self._block(number)
        widths = sorted({time // self.width for time in block})
        if len(widths) > 1:
            new = widths[len(widths) // 2]
            self.read[new] = {time: block.pop(time) for time in list(block) if time // self.width >= new}
            insort(self.known, new)
            self.changed.add(new)

    def get(self, time: int) -> tuple | None:
        return self._block(self._number(time)).get(time)

    def before(self, time: int) -> tuple[int, tuple] | None:
        """The last entry before ``time``."""
        for number in reversed(self.known[: bisect_right(self.known, time // self.width)]):
            earlier = [entry for entry in self._block(number).items() if entry[0] < time]
            if earlier:
                return max(earlier)
        return None

    def since(self, time: int) -> Iterator[tuple[int, tuple]]:
        """The entries at or after ``time``, in order."""
        for number in self.known[bisect_left(self.known, self._number(time)) :]:
            yield from sorted(entry for entry in self._block(number).items() if entry[0] >= time)

    def put(self, time: int, values: tuple) -> None:
        number = self._number(time)
        if number not in self.known:
            insort(self.known, number)
        block = self._block(number)
        new = time not in block
        block[time] = values
        self.changed.add(number)
        if new and len(block) > ENTRIES_PER_BLOCK and time // self.width > number:
            self._cut(number)

    def remove(self, time: int) -> None:
        number = self._number(time)
        del self._block(number)[time]
        self.changed.add(number)

    def save(self) -> None:
        for number in self.changed:
            if self.read[number]:
                self.blocks.updateValue((number,), ([[time, *values] for time, values in self.read[number].items()],))
            else:
                self.known.remove(number)
                if number in self.stored:
                    self.blocks.removeKey((number,))
        if set(self.known) != self.stored:
            self.numbers.update((self.known,))


class _Sessions(StatefulProcessor):
    """Merges pieces of sessions into the sessions of their key."""

    def __init__(self, key: str, gap: int, sums: Sequence[str]):
        self.key, self.gap, self.sums = key, gap, sums

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.line = Timeline(handle, self.gap * GAPS_PER_BLOCK)

    def _joined(self, rows: Iterator[Row]) -> Iterator[tuple[int, int, list[int]]]:
        """The key's new pieces as first time, last time and sums; those that belong together as one."""
        pieces = sorted(tuple(row)[1:] for row in rows)
        start, last, *sums = pieces[0]
        for first, end, *more in pieces[1:]:
            if first > last + self.gap:
                yield start, last, sums
                start, last, sums = first, end, more
            else:
                last, sums = max(last, end), [a + b for a, b in zip(sums, more)]
        yield start, last, sums

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        self.line.open()
        touched = set()
        for start, last, sums in self._joined(rows):
            # The new pieces are apart from each other, so only stored sessions can join them.
            if self.line.stored:
                near = [e for e in [self.line.before(start)] if e and e[1][0] + self.gap >= start]
                last = max([last, *(values[0] for _, values in near)])
                for time, values in self.line.since(start):
                    if time > last + self.gap:
                        break
                    near.append((time, values))
                    last = max(last, values[0])
                for time, values in near:
                    self.line.remove(time)
                    touched.add(time)
                    start = min(start, time)
                    sums = [a + b for a, b in zip(sums, values[1:])]
            self.line.put(start, (last, *sums))
            touched.add(start)
        self.line.save()
        gone = (None,) * (1 + len(self.sums))
        # One row for each key: rows are what costs most on their way out of Python.
        yield Row(**{self.key: key[0], "_changes": [(time, *(self.line.get(time) or gone)) for time in sorted(touched)]})

    def close(self) -> None:
        pass


def _typed(stream: DataFrame, columns: Sequence[str], *more: str) -> str:
    """A schema in text: columns of ``stream``, then whole numbers."""
    return ", ".join([f"`{c}` {stream.schema[c].dataType.simpleString()}" for c in columns] + [f"`{c}` bigint" for c in more])


def live_sessions(stream: DataFrame, key: str, ts: str, gap: str | int, sums: dict[str, Column]) -> DataFrame:
    """Per key, runs of rows each at most ``gap`` after the one before, with the sum of each of ``sums``.

    A late row extends a session or joins two into one. Output: key, ``session_start``,
    ``session_end`` (the last row plus ``gap``) and the sums of every session that a batch
    changes; a session that no longer starts there has nulls. Rows without key or time take
    no part. Sessions stay in state for good, since any of them may still change.
    """
    gap_us, names = duration_micros(gap), list(sums)
    rows = stream.where(F.col(key).isNotNull() & F.col(ts).isNotNull())
    rows = rows.select(key, F.unix_micros(ts).alias("_start"), *[c.cast("bigint").alias(n) for n, c in sums.items()])

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.sort_values([key, "_start"], ignore_index=True)
            new = (batch[key] != batch[key].shift()) | (batch["_start"].diff() > gap_us)
            runs = batch.assign(_last=batch["_start"]).groupby(new.cumsum().to_numpy())
            yield runs.agg({key: "first", "_start": "first", "_last": "last", **dict.fromkeys(names, "sum")})

    schema = _typed(rows, [key], "_start", "_last", *names)
    found = (
        rows.mapInPandas(pieces, schema)
        .groupBy(key)
        .transformWithState(_Sessions(key, gap_us, names), f"{_typed(rows, [key])}, _changes array<array<bigint>>", "Append", "None")
        .select(key, F.explode("_changes").alias("_change"))
        .select(key, *[F.col("_change")[i].alias(name) for i, name in enumerate(["_start", "_last", *names])])
    )
    end = F.timestamp_micros(F.col("_last") + gap_us)
    return found.select(key, F.timestamp_micros("_start").alias("session_start"), end.alias("session_end"), *names)


class _Windows(StatefulProcessor):
    """Adds sums to the windows of their key, and carries the caller's values from window to window."""

    def __init__(self, key: str, size: int, sums: Sequence[str], values: Sequence[str], step: Callable):
        self.key, self.size, self.sums, self.values, self.step = key, size, sums, values, step

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.line = Timeline(handle, self.size * WINDOWS_PER_BLOCK)

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        self.line.open()
        n = len(self.sums)
        touched = set()
        for row in rows:
            old = self.line.get(row["_start"]) or (0,) * n
            self.line.put(row["_start"], (*[a + row[s] for a, s in zip(old, self.sums)], *old[n:]))
            touched.add(row["_start"])
        changed = []
        while touched:
            first = min(touched)
            before = self.line.before(first)
            carried = before[1][n:] if before else None
            for time, values in self.line.since(first):
                carried = tuple(self.step(carried, values[:n]))
                if time not in touched and carried == values[n:]:
                    break  # the windows after this one stay as they are
                touched.discard(time)
                self.line.put(time, (*values[:n], *carried))
                changed.append((time, *values[:n], *carried))
        self.line.save()
        for time, *found in changed:
            yield Row(**{self.key: key[0]}, _start=time, **dict(zip([*self.sums, *self.values], found)))

    def close(self) -> None:
        pass


def live_windows(
    stream: DataFrame,
    key: str,
    ts: str,
    size: str | int,
    sums: dict[str, Column],
    values: Sequence[str],
    step: Callable[[tuple | None, tuple], Sequence[int]],
) -> DataFrame:
    """Tumbling windows per key, with whole numbers that a function of the caller carries from window to window.

    ``step(before, sums)`` gets what it returned for the key's window before (None for the
    first) and this window's ``sums``, and returns its ``values``. A late row changes its own
    window and those after it, up to the first whose values stay the same. Output: key,
    ``window_start``, sums and values of every window that a batch changes. Rows without key
    or time take no part. Windows stay in state for good, since any of them may still change.
    """
    size_us, names = duration_micros(size), list(sums)
    rows = stream.where(F.col(key).isNotNull() & F.col(ts).isNotNull())
    start = F.floor(F.unix_micros(ts) / size_us) * size_us
    rows = rows.select(key, start.alias("_start"), *[c.cast("bigint").alias(n) for n, c in sums.items()])

    def added(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.groupby([key, "_start"], as_index=False).sum()

    found = (
        rows.mapInPandas(added, _typed(rows, [key], "_start", *names))
        .groupBy(key)
        .transformWithState(
            _Windows(key, size_us, names, values, step), _typed(rows, [key], "_start", *names, *values), "Append", "None"
        )
    )
    return found.select(key, F.timestamp_micros("_start").alias("window_start"), *names, *values)


def latest(changes: DataFrame, keys: Sequence[str], standing: str) -> DataFrame:
    """Of the changes of all batches, the last one per ``keys``, unless its ``standing`` column is null."""
    last = Window.partitionBy(*keys).orderBy(F.col("batch").desc())
    found = changes.withColumn("_n", F.row_number().over(last)).where(F.col("_n") == 1)
    return found.where(F.col(standing).isNotNull()).drop("_n", "batch")
