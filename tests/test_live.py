"""Live jobs fed out of order, in several runs from one checkpoint, against the table operators."""

import datetime as dt
import os
import random

import pyarrow as pa
import pytest
from pyspark.sql import Row
from tidewise.streaming.timelines import ENTRIES_PER_BLOCK, GAPS_PER_BLOCK, _Sessions

START = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)
EVENTS = pa.schema([("key", pa.string()), ("ts", pa.timestamp("us", tz="UTC"))])


def events(seed: int, n: int, seconds: int) -> list[tuple]:
    """Rows of three keys in no order, half of them of one key, with repeated times and missing values."""
    rng = random.Random(seed)
    found = [(rng.choice(["a", "a", "b", "c"]), START + dt.timedelta(seconds=rng.randrange(seconds))) for _ in range(n)]
    return [*found, (None, START), ("a", None)]


def parts(found: list[tuple], n: int) -> list[list[tuple]]:
    return [found[i::n] for i in range(n)]


ROOMS = pa.schema(
    [("line_no", pa.int64()), ("room_id", pa.string()), ("action", pa.string()), ("uv", pa.int64()), ("recv_ts", pa.timestamp("us", tz="UTC"))]
)


class State(dict):
    """Stands in for one stored value or map of a key."""

    exists = dict.__len__
    getValue = dict.__getitem__
    updateValue = dict.__setitem__
    removeKey = dict.__delitem__

    def get(self):
        return self["value"]

    def update(self, value):
        self["value"] = value


class Handle:
    getMapState = getValueState = staticmethod(lambda *_: State())


def sessions_of_one_key() -> _Sessions:
    sessions = _Sessions("key", 10, ["n"])
    sessions.init(Handle())
    return sessions


def feed(sessions: _Sessions, times: list[int]) -> list[Row]:
    return list(sessions.handleInputRows(("a",), iter([Row(key="a", _start=t, _last=t, n=1) for t in times]), None))


def test_sessions_of_a_key_leave_in_one_row():
    # Rows of a batch come in no order; two of them touch the one at 100.
    found = feed(sessions_of_one_key(), [500, 110, 90, 100, 300])
    assert found == [Row(key="a", _changes=[(90, 110, 3), (300, 300, 1), (500, 500, 1)])]


def test_sessions_of_a_quiet_key_share_a_block():
    sessions = sessions_of_one_key()
    feed(sessions, [day * 100_000 for day in range(0, 20, 2)])
    feed(sessions, [day * 100_000 for day in range(1, 20, 2)])
    assert len(sessions.line.blocks) == 1


@pytest.mark.parametrize("span", [2_000, 20_000, 2_000_000])
def test_blocks_stay_small_and_hold_every_session(span):
    rng, sessions, told, standing = random.Random(span), sessions_of_one_key(), [], {}
    for _ in range(40):
        times = [rng.randrange(-span, span) for _ in range(rng.choice([1, 5, 60]))]
        told += times
        for time, *values in feed(sessions, times)[0]["_changes"]:
            standing[time] = values
    wanted = {}
    for time in sorted(told):
        if not wanted or time > last + 10:
            start, wanted[time] = time, [time, 0]
        last = time
        wanted[start] = [last, wanted[start][1] + 1]
    assert {time: values for time, values in standing.items() if values[0] is not None} == wanted
    blocks = sessions.line.blocks
    assert {time: values for (entries,) in blocks.values() for time, *values in entries} == wanted
    # A block's first width can be full, whatever follows it.
    assert max(len(entries) for (entries,) in blocks.values()) <= GAPS_PER_BLOCK + ENTRIES_PER_BLOCK
    assert span < 2_000_000 or max(len(entries) for (entries,) in blocks.values()) <= ENTRIES_PER_BLOCK
