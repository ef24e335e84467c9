"""Drawing documents that resemble a target: importance resampling over hashed word runs.

Words and short runs of words fall into buckets. A bucket's gain is the logarithm of its
share in the target texts over its share in all documents. A document's weight is the sum
of its gains, and adding a random (Gumbel) number to it makes the highest scores a draw
without replacement in proportion to the weights.

The scores are ranked by parallel sorting with regular sampling: sorted runs give evenly
spaced samples, which split the order into segments of about equal size; the segments are
exchanged and sorted, and the sizes of those before them give exact ranks.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from hashlib import sha256
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewise.llm.storage import stored
from tidewise.sources.tables import read_table

BUCKETS = 10_000
MIN_WORDS = 20
PERCENT = 10
SEED = 2024
SEGMENT_ROWS = 1 << 20
SAMPLES_PER_SEGMENT = 32

# Words are runs of ASCII letters and digits and of all characters beyond ASCII.
_SPACED = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
_PIECE = 1 << 18


def _words(text: bytes) -> Iterator[list[bytes]]:
    """The lower-cased words of a text in order, in lists of bounded size."""
    text, at = text.translate(_SPACED), 0
    while at < len(text):
        end = at + _PIECE
        if end < len(text):  # cut before the piece's last word, or after one longer than a piece
            end = text.rfind(b" ", at, end) + 1 or text.find(b" ", end) + 1 or len(text)
        yield text[at:end].split()
        at = end


def features(text: bytes | None, longest: int = 1) -> Iterator[np.ndarray]:
    """Buckets of all runs of one to ``longest`` words, repeats included; the first array of each piece holds the words."""
    before: list[bytes] = []
    for words in _words(text or b""):
        yield np.fromiter(map(crc32, words), dtype=np.int64, count=len(words)) % BUCKETS
        for n in range(2, longest + 1):
            joined = before[max(0, len(before) - n + 1) :] + words
            runs = [crc32(b" ".join(joined[i : i + n])) for i in range(len(joined) - n + 1)]
            yield np.array(runs, dtype=np.int64) % BUCKETS
        before = (before + words)[-longest:]


def bucket_counts(texts: DataFrame, longest: int = 1) -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket; every task adds up its own first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0):
                for found in features(text.as_py(), longest):
                    total += np.bincount(found, minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counted = texts.select(F.col("text").cast("binary")).mapInArrow(count, "bucket bigint, n bigint")
    table = counted.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(BUCKETS, dtype=np.int64)
    counts[table["bucket"].to_numpy()] = table["n"].to_numpy()
    return counts


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, 1000 times the logarithm of its smoothed share in the target over that in the source, rounded down."""
    s_all, t_all = int(source.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    shares = [(t + 1) * float(s_all) / ((s + 1) * float(t_all)) for s, t in zip(source.tolist(), target.tolist())]
    return np.array([math.floor(1000 * math.log(x)) for x in shares], dtype=np.int64)


def _luck(key: str, seed: int) -> int:
    """A Gumbel-distributed number in thousandths that depends on the seed and the id only."""
    share = (int(sha256(f"{seed}:{key}".encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
    return math.floor(-1000 * math.log(-math.log(share)))


def scored(docs: DataFrame, gain: np.ndarray, id_col: str, longest: int, seed: int) -> DataFrame:
    """Per document: id, ``n_words``, ``n_features``, ``weight`` and ``score``."""
    shared = docs.sparkSession.sparkContext.broadcast(gain)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, text in zip(batch.column(1).to_pylist(), batch.column(2)):
                n_words = n = weight = 0
                for i, found in enumerate(features(text.as_py(), longest)):
                    n_words += len(found) if i % longest == 0 else 0
                    n += len(found)
                    weight += int(shared.value[found].sum())
                rows.append((n_words, n, weight, weight + _luck(key or "", seed)))
            columns = [pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 4)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", "n_words", "n_features", "weight", "score"])

    wanted = docs.select(F.col(id_col).alias("id"), F.col(id_col).cast("string").alias("key"), F.col("text").cast("binary"))
    kind = wanted.schema["id"].dataType.simpleString()
    return wanted.mapInArrow(score, f"id {kind}, n_words bigint, n_features bigint, weight bigint, score bigint")


def _keys(rows: pa.RecordBatch) -> list[tuple]:
    """Sort keys that are all different: falling score, then rising id with null last, then place."""
    columns = [rows.column(c).to_pylist() for c in ("score", "id", "place")]
    return [(-score, own is None, 0 if own is None else own, place) for score, own, place in zip(*columns)]


def ranked(rows: DataFrame, most: int, segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """``rows`` with ``rank`` 1 to ``most`` by falling ``score``, ties by rising ``id``; null beyond that.

    ``rows`` must be stored, with a ``place`` that tells equal rows apart. Only segments that
    reach into the first ``most`` ranks are exchanged. The driver gets some 32 samples a
    segment and one or more of each run, never the rows.
    """
    order = [F.col("score").desc(), F.col("id").asc_nulls_last(), F.col("place")]
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    stride = max(1, segment_rows // SAMPLES_PER_SEGMENT)

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = 0
        for batch in batches:
            yield batch.take(pa.array(np.arange(-seen % stride, len(batch), stride)))
            seen += len(batch)

    samples = sorted(_keys(rows.sortWithinPartitions(*order).mapInArrow(sample, fields).toArrow().combine_chunks()))
    every = segment_rows // stride
    splitters = rows.sparkSession.sparkContext.broadcast(samples[every::every])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [bisect_right(splitters.value, key) for key in _keys(batch)]
            yield batch.append_column("segment", pa.array(found, pa.int32()))

    placed = rows.mapInArrow(place, f"{fields}, segment int")
    sizes = {r.segment: r["count"] for r in placed.groupBy("segment").count().collect()}
    before = [0, *accumulate(sizes.get(i, 0) for i in range(len(splitters.value) + 1))]
    last = bisect_left(before, most) - 1  # the last segment that starts before the last wanted rank

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment, rank = None, 0
        for batch in batches:
            ranks = []
            for own in batch.column("segment").to_pylist():
                segment, rank = own, (rank if own == segment else before[own]) + 1
                ranks.append(rank if rank <= most else None)
            yield batch.drop_columns("segment").append_column("rank", pa.array(ranks, pa.int64()))

    first = placed.where(F.col("segment") <= last).repartition("segment").sortWithinPartitions("segment", *order)
    rest = placed.where(F.col("segment") > last).drop("segment").withColumn("rank", F.lit(None).cast("bigint"))
    return first.mapInArrow(number, f"{fields}, rank bigint").unionByName(rest)


def resampled(
    docs: DataFrame,
    target: DataFrame,
    id_col: str = "doc_id",
    longest: int = 1,
    min_words: int = MIN_WORDS,
    percent: int = PERCENT,
    seed: int = SEED,
    segment_rows: int = SEGMENT_ROWS,
) -> DataFrame:
    """Per document: id, ``n_features``, ``weight``, ``score``, and ``rank`` if it is drawn.

    Drawn are the ``percent`` highest scores among documents with at least ``min_words``
    words, rounded down. Null and empty texts have no features and weigh 0. Equal scores go
    by id, null ids last. Rows that repeat an id are drawn one by one. Without target texts,
    the draw favours documents of rare words. Ids may be of any type that has an order.
    """
    gain = gains(bucket_counts(docs, longest), bucket_counts(target, longest))
    rows = stored(scored(docs, gain, id_col, longest, seed).withColumn("place", F.monotonically_increasing_id()))
    long_enough = F.col("n_words") >= min_words
    most = rows.where(long_enough).count() * percent // 100
    short = rows.where(~long_enough).withColumn("rank", F.lit(None).cast("bigint"))
    found = ranked(rows.where(long_enough), most, segment_rows).unionByName(short)
    return found.select(F.col("id").alias(id_col), "n_features", "weight", "score", "rank")


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with their weights, and a tenth of them drawn to resemble the benchmark."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    return resampled(docs, read_table(spark, tables_dir, "benchmark", ["text"]))
