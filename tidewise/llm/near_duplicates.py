"""Near-duplicate documents by MinHash signatures and a multi-index Hamming join.

A signature has 32 MinHash values of 32 bits, cut into 8 chunks of 4 values. Two
signatures that differ in at most 15 values have, by the pigeonhole principle, a
chunk with at most one difference. So each chunk gives four keys, each leaving out
one value, and such a pair always shares a key. Of pairs whose shingle sets have a
similarity of exactly 0.75, the keys miss about 2 in 100,000; of more similar
pairs, fewer.

Candidates are confirmed on the full shingle sets. Equal sets are one node from the
start. Within a bucket of equal keys, every node is first compared with the
bucket's lowest node only. Nodes that these links have joined need no more work, so
large groups of copies cost one comparison for each copy. Nodes of one bucket that are
still in different groups get a longer signature of single bits. Pairs within its
distance threshold are confirmed as well, so no link between groups is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewise.llm.components import components
from tidewise.llm.storage import stored
from tidewise.llm.words import mix, shingle_set
from tidewise.sources.tables import read_table

VALUES = 32
CHUNK = 4
SHINGLE_WORDS = 5
PERCENT = 75

_FACTORS = mix(np.arange(1, VALUES + 1, dtype=np.uint64)) | np.uint64(1)
_BLOCK = 4096

# One-bit values tell how similar two sets are: on average, an eighth of them differ at a
# similarity of 0.75. More than this number of differing bits has a chance of one in a million there.
BITS = 2048
MAX_DISTANCE = 328
_BIT_FACTORS = mix(np.arange(1000, 1000 + BITS, dtype=np.uint64)) | np.uint64(1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each of 32 hash functions over a non-empty set, as int32."""
    low = np.full(VALUES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for i in range(0, len(shingles), _BLOCK):
        low = np.minimum(low, (_FACTORS[:, None] * shingles[i : i + _BLOCK]).min(axis=1))
    return (low >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, keys, signatures = [], [], []
        for text in batch.column(1):
            s = shingle_set(text.as_py(), SHINGLE_WORDS)
            counts.append(len(s))
            # Two sums over differently mixed values identify the set.
            keys.append((s.sum(dtype=np.uint64), mix(s).sum(dtype=np.uint64)))
            signatures.append(signature(s) if len(s) else None)
        key = np.array(keys, dtype=np.uint64).reshape(-1, 2).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array(counts, pa.int64()),
                pa.array(key[:, 0]),
                pa.array(key[:, 1]),
                pa.array(signatures, pa.list_(pa.int32())),
            ],
            ["id", "n", "k1", "k2", "sig"],
        )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(0, len(batch), 256):  # sets are larger than their texts
            part = batch.slice(i, 256)
            sets = [shingle_set(t.as_py(), SHINGLE_WORDS).view(np.int64) for t in part.column(1)]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sets, pa.list_(pa.int64()))], ["id", "shingles"])


def _bit_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One bit of each of 2048 MinHash values, packed into 64-bit numbers."""
    for batch in batches:
        packed = []
        for shingles in batch.column(1):
            s = shingles.values.to_numpy().view(np.uint64)
            low = np.full(BITS, np.iinfo(np.uint64).max, dtype=np.uint64)
            for i in range(0, len(s), 128):
                low = np.minimum(low, (s[i : i + 128, None] * _BIT_FACTORS).min(axis=0))
            packed.append(np.packbits((low >> np.uint64(31)).astype(np.uint8) & 1).view(np.int64))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.list_(pa.int64()))], ["id", "bits"])


def _bucket_keys() -> Column:
    """All keys of a signature: for each chunk, its values with one left out."""
    keys = []
    for chunk in range(0, VALUES, CHUNK):
        for kept in combinations(range(chunk, chunk + CHUNK), CHUNK - 1):
            keys.append(F.xxhash64(F.lit(",".join(map(str, kept))), *[F.col("sig")[i] for i in kept]))
    return F.array(*keys)


def _similar_sizes(a: str, b: str) -> Column:
    """Sets whose sizes differ too much can't reach the similarity."""
    return F.least(a, b) * 100 >= F.greatest(a, b) * PERCENT


def _distance(a: str, b: str) -> Column:
    """How many bits differ between two arrays of packed bits.

    Written out as a sum over the elements, it makes the join's code too long for the JVM to compile.
    """
    differing = F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return F.aggregate(differing, F.lit(0), lambda total, n: total + n)


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` whose full shingle sets are similar enough."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("sa"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("sb"))
    common = F.size(F.array_intersect("sa", "sb"))
    both = pairs.join(left, "a").join(right, "b")
    return both.where(common * 100 >= (F.size("sa") + F.size("sb") - common) * PERCENT).select("a", "b")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: id, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when at least 75% of their combined 5-word shingles are
    common. ``component_id`` is the smallest id that links lead to; ``kept`` marks
    the document with that id. Null or wordless texts are linked with nothing. Rows
    that repeat an id count as one document, and each gets a result row. A null id
    gets a null component and is kept. Other columns of ``docs`` are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    sketches = stored(
        texts.mapInArrow(_sketches, f"id {id_type}, n bigint, k1 bigint, k2 bigint, sig array<int>")
    )
    known = sketches.where("n > 0 AND id IS NOT NULL")
    # Equal sets are one node, named by their lowest id.
    nodes = known.groupBy("k1", "k2", "n").agg(F.min("id").alias("id"), F.first("sig").alias("sig"))
    keys = stored(nodes.select("id", "n", F.explode(_bucket_keys()).alias("key")))

    lowest = keys.groupBy("key").agg(F.min(F.struct("id", "n")).alias("low"), F.count("id").alias("members"))
    shared = stored(keys.join(lowest.where("members > 1").drop("members"), "key"))
    stars = (
        shared.where(F.col("id") != F.col("low.id"))
        .where(_similar_sizes("n", "low.n"))
        .select(F.col("low.id").alias("a"), F.col("id").alias("b"))
        .distinct()
    )
    sets = stored(
        texts.join(shared.select("id").distinct(), "id", "left_semi").mapInArrow(
            _sets, f"id {id_type}, shingles array<bigint>"
        )
    )
    links = stored(_confirmed(stars, sets))
    groups = components(links)

    # What the first links have not joined: pairs of one bucket in different groups.
    placed = shared.join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "key", "id", "n", F.coalesce("component", "id").alias("grp")
    )
    mixed = placed.groupBy("key").agg(F.min("grp").alias("g1"), F.max("grp").alias("g2")).where("g1 < g2")
    open_members = stored(placed.join(mixed.select("key"), "key"))
    bits = sets.join(open_members.select("id").distinct(), "id", "left_semi").mapInArrow(
        _bit_signatures, f"id {id_type}, bits array<bigint>"
    )
    own_keys = open_members.groupBy("id").agg(F.collect_set("key").alias("keys"))
    open_members = stored(open_members.join(stored(bits).join(own_keys, "id"), "id"))
    other = open_members.select("key", *[F.col(c).alias(f"{c}_b") for c in ("id", "n", "grp", "bits", "keys")])
    rest = (
        open_members.join(other, "key")
        .where((F.col("grp") < F.col("grp_b")) & _similar_sizes("n", "n_b") & (_distance("bits", "bits_b") <= MAX_DISTANCE))
        # A pair with several common buckets is taken in one of them.
        .where(F.col("key") == F.array_min(F.array_intersect("keys", "keys_b")))
        .select(F.col("id").alias("a"), F.col("id_b").alias("b"))
    )
    links = links.union(_confirmed(rest, sets))
    copies = known.join(nodes.select("k1", "k2", "n", F.col("id").alias("b")), ["k1", "k2", "n"])
    copies = copies.select(F.col("id").alias("a"), "b").where("a != b")
    groups = components(links.union(copies))

    return sketches.join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        F.col("id").alias(id_col),
        F.col("n").alias("n_shingles"),
        F.coalesce("component", "id").alias("component_id"),
        (F.col("component").isNull() | (F.col("component") == F.col("id"))).alias("kept"),
    )


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))
