"""Removing passages that occurred earlier in the corpus, by winnowing over word hashes.

A passage is a run of at least 50 equal words, wherever it starts and ends in its lines.
Each sequence of 50 words has a fingerprint: the smallest hash of the 25-word sequences
in it. It depends on the 50 words alone, so two texts that share a passage always share a
fingerprint. Neighbouring sequences mostly have the same one and form a block, and blocks
whose fingerprint occurs only once can't repeat and go no further.

Equal blocks are reduced to their first place before the join: a passage that a third of
all documents share costs one comparison for each of them. Where a passage starts or ends,
blocks with the same fingerprint differ; only those are compared by each 50 words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, StructType

from tidewise.llm.storage import stored
from tidewise.llm.words import mix, run_hashes, word_hashes, word_places
from tidewise.sources.tables import read_table

PASSAGE_WORDS = 50
SEED_WORDS = 25
# Short texts are read together, up to this size.
GROUP_BYTES = 1 << 18

_LEFT = StructType().add("text", BinaryType()).add("removed", IntegerType())


def blocks(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """The blocks of some texts: number of the text, fingerprint, content hash, first and last start, ``again``.

    ``again`` says that the same block is further up in its text. Neighbours of that kind
    are put together, so a text that goes round in circles has few.
    """
    joined = b"\n".join(texts)
    words = word_hashes(joined)
    if len(words) < PASSAGE_WORDS:
        return (*(np.empty(0, dtype=np.int64),) * 5, np.empty(0, dtype=bool))
    text_ends = np.searchsorted(word_places(joined)[0], np.cumsum([len(t) + 1 for t in texts]))
    seed_starts = np.arange(len(words) - SEED_WORDS + 1)
    seeds = run_hashes(words, seed_starts, seed_starts + SEED_WORDS)
    # The leftmost smallest seed of each sequence.
    smallest = np.lib.stride_tricks.sliding_window_view(seeds, PASSAGE_WORDS - SEED_WORDS + 1).argmin(axis=1)
    smallest += np.arange(len(smallest))
    n_words = np.diff(text_ends, prepend=0)
    word_text = np.repeat(np.arange(len(texts)), n_words)[: len(smallest)]
    inside = np.arange(len(smallest)) + PASSAGE_WORDS <= text_ends[word_text]
    first = np.flatnonzero((np.diff(smallest, prepend=-1) != 0) | np.diff(inside, prepend=False) | (np.diff(word_text, prepend=0) != 0))
    last = np.append(first[1:], len(smallest)) - 1
    first, last = first[inside[first]], last[inside[first]]
    text = word_text[first]
    content = run_hashes(words, first, last + PASSAGE_WORDS)
    order = np.lexsort((first, content, text))
    again = np.zeros(len(first), dtype=bool)
    again[order[1:]] = (np.diff(content[order]) == 0) & (np.diff(text[order]) == 0)
    starts = np.ones(len(first), dtype=bool)
    starts[1:] = ~(again[1:] & again[:-1] & (text[1:] == text[:-1]))
    kept = np.flatnonzero(starts)
    before = (text_ends - n_words)[text[kept]]
    last = last[np.append(kept[1:], len(first))[: len(kept)] - 1]
    fingerprint = seeds[smallest[first[kept]]]
    return text[kept], fingerprint.view(np.int64), content[kept].view(np.int64), first[kept] - before, last - before, again[kept]


def _groups(texts: list[bytes]) -> Iterator[tuple[int, list[bytes]]]:
    """Neighbouring texts to be read together, with the number of the first one."""
    at, size = 0, 0
    for i, text in enumerate(texts):
        if i > at and size + len(text) > GROUP_BYTES:
            yield at, texts[at:i]
            at, size = i, 0
        size += len(text)
    if texts:
        yield at, texts[at:]


def _all_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for start, texts in _groups([t or b"" for t in batch.column(2).to_pylist()]):
            row, *others = blocks(texts)
            found.append((row + start, *others))
        if found:
            row, fingerprint, content, first, last, again = (np.concatenate(p) for p in zip(*found))
            at = pa.array(row)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(at),
                    batch.column(1).take(at),
                    pa.array(fingerprint),
                    pa.array(content),
                    pa.array(first.astype(np.int32)),
                    pa.array(last.astype(np.int32)),
                    pa.array(again),
                ],
                ["id", "text_key", "fingerprint", "content", "first", "last", "again"],
            )


def _sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of each 50-word sequence in the given blocks of a text."""
    for batch in batches:
        rows, starts, hashes = [], [], []
        for row, (text, firsts, lasts) in enumerate(zip(*batch.columns[2:])):
            spans = zip(firsts.as_py(), lasts.as_py())
            at = np.concatenate([np.arange(first, last + 1) for first, last in spans])
            rows.append(np.full(len(at), row))
            starts.append(at)
            hashes.append(run_hashes(word_hashes(text.as_py()), at, at + PASSAGE_WORDS))
        if rows:
            at = pa.array(np.concatenate(rows))
            first = pa.array(np.concatenate(starts).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(at),
                    batch.column(1).take(at),
                    pa.array(np.concatenate(hashes).view(np.int64)),
                    first,
                    first,
                ],
                ["id", "text_key", "content", "first", "last"],
            )


def without_passages(text: bytes, first: np.ndarray, last: np.ndarray, least: float = 0) -> tuple[bytes, int]:
    """A text without the 50-word sequences that start from ``first`` to ``last``, and the number of deleted lines.

    It stays whole if some words would be left, but a smaller share of them than ``least``.
    """
    starts, ends = word_places(text)
    n = len(starts)

    def covered(begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        edges = np.zeros(n + 1, dtype=np.int64)
        np.add.at(edges, begin, 1)
        np.add.at(edges, end, -1)
        return np.cumsum(edges) > 0

    gone = covered(first, last + PASSAGE_WORDS)
    if 0 < n - gone[:n].sum() < least * n:
        return text, 0
    gap_gone = covered(first + 1, last + PASSAGE_WORDS)  # between a word and the one before it
    lines = text.split(b"\n")
    line_ends = np.cumsum([len(line) + 1 for line in lines])
    word_ends = np.searchsorted(starts, line_ends)
    kept, at, word = [], 0, 0
    gone_before = np.concatenate([[0], np.cumsum(gone)])
    for line, line_end, word_end in zip(lines, line_ends.tolist(), word_ends.tolist()):
        n_gone = gone_before[word_end] - gone_before[word]
        if word == word_end:
            if not gap_gone[word]:
                kept.append(line)
        elif not n_gone:
            kept.append(line)
        elif n_gone < word_end - word:
            edges = np.flatnonzero(np.diff(~gone[word:word_end], prepend=False, append=False)) + word
            pieces = [
                text[at if a == word else starts[a] : line_end - 1 if b == word_end else ends[b - 1]]
                for a, b in zip(edges[::2], edges[1::2])
            ]
            kept.append(b" ".join(pieces))
        at, word = line_end, word_end
    return b"\n".join(kept), len(lines) - len(kept)


def _later(places: DataFrame) -> DataFrame:
    """The places whose content occurs at an earlier one."""
    place = F.struct("id", "text_key", "first")
    first = places.groupBy("content").agg(F.min(place).alias("low"), F.max(place).alias("high"))
    first = first.where("low != high").select("content", "low")
    return places.join(first, "content").where(place > F.col("low")).select("id", "text_key", "first", "last")


def without_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", removed_col: str = "removed_lines", least: float = 0
) -> DataFrame:
    """``docs`` with repeated passages deleted from the text, and the number of deleted lines.

    A word goes if it is part of a run of at least 50 words that occurs earlier: in a
    document with a smaller id, or further up in the same one. The first occurrence
    stays. Lines with no other words go as a whole, and blank lines within a run go with
    it; where a run starts or ends inside a line, the line's other words stay. Words
    compare without regard to the case of A-Z, and to the white space and line breaks
    between them. Null texts stay null and empty ones empty. Null ids count as smallest.
    Rows equal in id and text count as one document, and get the same result. Other
    columns pass unchanged; a column that is already named ``removed_col`` is replaced.

    ``least`` spares texts of which a smaller share of words would be left, but not none:
    cut to scraps, an edited copy could no longer be told from a text of its own.
    """

    @F.pandas_udf(_LEFT)
    def cut(text: pd.Series, first: pd.Series, last: pd.Series) -> pd.DataFrame:
        rows = [(None, 0) if t is None else without_passages(t, a, b, least) for t, a, b in zip(text, first, last)]
        return pd.DataFrame(rows, columns=["text", "removed"])

    text_key = F.xxhash64(F.col(text_col))
    texts = docs.select(F.col(id_col).alias("id"), text_key.alias("text_key"), F.col(text_col).cast("binary").alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    places = stored(
        texts.mapInArrow(
            _all_blocks,
            f"id {id_type}, text_key bigint, fingerprint bigint, content bigint, first int, last int, again boolean",
        )
    )
    new = places.where("NOT again").drop("again")
    common = new.groupBy("fingerprint").agg(
        F.count(F.lit(1)).alias("places"), (F.min("content") != F.max("content")).alias("differ")
    )
    common = stored(common.where("places > 1").select("fingerprint", "differ"))
    candidates = stored(new.join(common, "fingerprint").drop("fingerprint"))

    # Of equal blocks, all but the first are repeated anyway.
    edges = candidates.where("differ").groupBy("content").agg(F.min(F.struct("id", "text_key", "first", "last")).alias("low"))
    edges = edges.select(F.col("low.id").alias("edge_id"), F.col("low.text_key").alias("edge_key"), "low.first", "low.last")
    edges = stored(edges.groupBy("edge_id", "edge_key").agg(F.collect_list(F.struct("first", "last")).alias("spans")))
    same = (F.col("text_key") == F.col("edge_key")) & F.col("id").eqNullSafe(F.col("edge_id"))
    sequences = stored(
        texts.join(edges, same)
        .select("id", "text_key", "text", F.col("spans.first"), F.col("spans.last"))
        .mapInArrow(_sequences, f"id {id_type}, text_key bigint, content bigint, first int, last int")
    )

    again = places.where("again").select("id", "text_key", "first", "last")
    later = again.unionByName(_later(candidates)).unionByName(_later(sequences))
    repeated = stored(later.groupBy("id", "text_key").agg(F.collect_set(F.struct("first", "last")).alias("spans")))

    keyed = docs.alias("d").join(
        repeated.alias("r"),
        (text_key == F.col("r.text_key")) & F.col(f"d.`{id_col}`").eqNullSafe(F.col("r.id")),
        "left",
    )
    spans = F.col("r.spans")
    # Only texts with repeated passages go to Python.
    left = cut(F.when(spans.isNotNull(), F.col(f"d.`{text_col}`").cast("binary")), spans["first"], spans["last"])
    own = [F.col(f"d.`{c}`") for c in docs.columns if c not in (text_col, removed_col)]
    text = F.when(spans.isNull(), F.col(f"d.`{text_col}`")).otherwise(left["text"].cast("string")).alias(text_col)
    return keyed.select(*own, text, F.when(spans.isNull(), 0).otherwise(left["removed"]).alias(removed_col))


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the passages that occurred earlier."""
    return without_repeated_lines(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))
