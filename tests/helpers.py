import datetime as dt


def ts(seconds: float, base: dt.datetime = dt.datetime(2025, 3, 3)) -> dt.datetime:
    """A naive UTC instant ``seconds`` after ``base`` (tests run with the process zone at UTC)."""
    return base + dt.timedelta(seconds=seconds)


def epoch(seconds: float) -> dt.datetime:
    """A naive UTC instant ``seconds`` after the Unix epoch."""
    return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=seconds)


def _key(row):
    return tuple((v is not None, v if v is not None else 0) for v in row)


def rows(df, *cols):
    """Collected rows as sorted tuples; nulls sort first."""
    sel = df.select(*cols) if cols else df
    return sorted((tuple(r) for r in sel.collect()), key=_key)
