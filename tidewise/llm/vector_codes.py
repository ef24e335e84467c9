"""Short codes for vectors: product quantisation in exact integer arithmetic.

Components become integers, and each vector is cut into equal parts. Every part
position has a codebook of typical parts, found by rounds of nearest-entry assignment
and averaging; a vector's code lists the nearest entry of each part.

Distances come from matrix products in double precision, which are fast but exact only
below 2**53. So larger integers are split into limbs whose products stay below that, and
the products of limbs are put together as 64-bit integers. Results are therefore the
same on any machine and for any division of the rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewise.llm.storage import stored
from tidewise.sources.tables import read_table

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6
BLOCK = 4096  # vectors per matrix product


def limbs(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """``values`` as doubles of at most ``bits`` bits each, lowest first; only the last is signed."""
    found = []
    while len(values) and np.abs(values).max() >= 1 << bits:
        found.append((values & ((1 << bits) - 1)).astype(np.float64))
        values = values >> bits
    return [*found, values.astype(np.float64)]


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The matrix product of two stacks of integer matrices, exact as long as it fits 64 bits."""
    bits = (53 - int(a.shape[-1]).bit_length()) // 2
    total = np.zeros((*a.shape[:-1], b.shape[-1]), dtype=np.int64)
    for i, x in enumerate(limbs(a, bits)):
        for j, y in enumerate(limbs(b, bits)):
            total += (x @ y).astype(np.int64) << (bits * (i + j))
    return total


def nearest(parts: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ``parts[position, vector, component]``, the nearest entry of each part and its squared distance.

    ``codebooks`` is ``[position, entry, component]``. Ties go to the lower entry.
    """
    lengths = (codebooks**2).sum(axis=2)[:, None, :]
    distances = lengths - 2 * exact_products(parts, codebooks.transpose(0, 2, 1))
    best = distances.argmin(axis=2)
    return best, np.take_along_axis(distances, best[:, :, None], axis=2)[:, :, 0] + (parts**2).sum(axis=2)


@dataclass(frozen=True)
class Codebooks:
    """``entries[position, entry, component]``, all integers."""

    entries: np.ndarray

    def digest(self) -> str:
        """SHA-256 of all components in order, as decimal numbers with commas between them."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()

    def blocks(self, vectors: pa.Array) -> Iterator[np.ndarray]:
        """Vectors of one length as ``[position, vector, component]``, in blocks of bounded size."""
        n_parts, _, width = self.entries.shape
        whole = vectors.flatten().to_numpy().reshape(-1, n_parts, width)
        for at in range(0, len(whole), BLOCK):
            yield np.ascontiguousarray(whole[at : at + BLOCK].transpose(1, 0, 2))


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int, parts: int) -> DataFrame:
    """``doc`` (the row's other columns), ``id`` and the vector ``v`` as ``floor(scale * x)``, usable rows only."""
    x = F.col(vector_col)
    # Beyond this, squared distances would not fit 64 bits.
    most = F.sqrt(F.lit(float(1 << 60)) / F.greatest(F.size(x), F.lit(1))) / scale
    usable = F.forall(x, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c.cast("double")) < most), F.lit(False)))
    rest = [F.col(f"`{c}`") for c in vectors.columns if c not in (id_col, vector_col)]
    return vectors.where(x.isNotNull() & (F.size(x) > 0) & usable).select(
        F.struct(F.lit(0).alias("_"), *rest).alias("doc"),
        F.col(id_col).alias("id"),
        F.transform(x, lambda c: F.floor(c.cast("double") * scale)).alias("v"),
    )


def _averaged(whole: DataFrame, books: Codebooks) -> Codebooks:
    """Each entry replaced by the mean, rounded down, of the parts nearest to it; unused entries stay."""
    shape = books.entries.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(shape, dtype=np.int64), np.zeros(shape[:2], dtype=np.int64)
        position = np.arange(shape[0])[:, None]
        for batch in batches:
            for parts in books.blocks(batch.column(0)):
                best, _ = nearest(parts, books.entries)
                np.add.at(sums, (position, best), parts)
                np.add.at(counts, (position, best), 1)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(counts.ravel()[used]), pa.array(list(sums.reshape(-1, shape[2])[used]), pa.list_(pa.int64()))],
            ["entry", "n", "total"],
        )

    found = whole.select("v").mapInArrow(add_up, "entry bigint, n bigint, total array<bigint>")
    totals = [F.sum(F.col("total")[i]).alias(f"t{i}") for i in range(shape[2])]
    entries = books.entries.reshape(-1, shape[2]).copy()
    for row in found.groupBy("entry").agg(F.sum("n").alias("n"), *totals).collect():  # at most one row per entry
        entries[row.entry] = [row[f"t{i}"] // row.n for i in range(shape[2])]
    return Codebooks(entries.reshape(shape))


def compressed(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    scale: int = SCALE,
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
) -> tuple[DataFrame, Codebooks | None]:
    """Per usable vector: its id, ``codes`` (an entry number per part), ``error`` and the other columns as ``doc``.

    ``error`` is the squared distance between the whole-number vector and its entries.
    The codebooks start as the parts of the vectors with the smallest ids and are averaged
    ``rounds`` times over all vectors.

    Left out are vectors that are null or empty, that hold a null, non-finite or extremely
    large component (64-bit distances must hold them), or whose length differs from that of
    the smallest id. Null ids come after all others. Repeated rows are coded each. Without
    any usable vector there are no rows and no codebooks.
    """
    whole = stored(whole_vectors(vectors, id_col, vector_col, scale, parts))
    order = [F.col("id").asc_nulls_last(), "v"]
    first = whole.orderBy(*order).select("v").first()
    if first is None:
        return whole.select("id", F.array().cast("array<int>").alias("codes"), F.lit(0).cast("bigint").alias("error"), "doc"), None
    length = len(first.v)
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    whole = whole.where(F.size("v") == length)
    start = np.array([r.v for r in whole.orderBy(*order).select("v").limit(entries).collect()], dtype=np.int64)
    books = Codebooks(np.ascontiguousarray(start.reshape(len(start), parts, -1).transpose(1, 0, 2)))
    for _ in range(rounds):
        books = _averaged(whole, books)

    def code(batches: Iterator[pa.RecordBatch], books: Codebooks = books) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [nearest(p, books.entries) for p in books.blocks(batch.column(2))]
            codes = np.concatenate([best.T for best, _ in found] or [np.empty((0, parts))]).astype(np.int32)
            errors = np.concatenate([distance.sum(axis=0) for _, distance in found] or [np.empty(0, dtype=np.int64)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array(list(codes), pa.list_(pa.int32())), pa.array(errors), batch.column(0)],
                ["id", "codes", "error", "doc"],
            )

    types = {f.name: f.dataType.simpleString() for f in whole.schema}
    return whole.mapInArrow(code, f"id {types['id']}, codes array<int>, error bigint, doc {types['doc']}"), books


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's code of two hexadecimal digits per part, its error, and its label's total error."""
    found, books = compressed(read_table(spark, tables_dir, "embeddings", ["vec_id", "embedding", "label"]))
    coded = stored(
        found.select(
            F.col("id").alias("vec_id"),
            F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "").alias("code"),
            "error",
            F.col("doc.label").alias("label"),
        )
    )
    # The largest labels are summed before the shuffle, and their rows can be split in the join.
    labels = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", "code", "error", "label_error", F.lit(books.digest() if books else None).cast("string").alias("codebooks_sha256")
    )
