"""Exact top-k search by inner product, with MaxScore pruning over integer vectors.

Each component is a term, and its posting list holds that component of every vector.
A component's highest possible contribution in a block of vectors bounds what it can
add to a query's score. The terms with the largest bounds are essential: their lists
are traversed whole. The others are probed in order of their bounds, and only for
vectors that could still reach the k-th best score so far.

Vectors are dealt into shards and queries into blocks. Each shard meets each block in
one task of bounded size, which keeps the best k of each query. These short lists are
merged at the end.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewise.llm.storage import stored
from tidewise.sources.tables import read_table

SCALE = 1024
# Vectors of a shard and queries of a block, on average: with 64 components, 32 MB each.
CELL_ROWS = 65536
# Smaller shards than this aren't worth a task of their own.
VECTOR_BLOCK = 4096
PROBES = 8

_FOUND = "query_id bigint, vec_id bigint, score bigint"


def _matrix(vectors: pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """Vectors as int64 rows; shorter ones are filled with zeros."""
    rows = pa.concat_arrays(vectors.chunks)
    lengths = np.diff(rows.offsets.to_numpy())
    out = np.zeros((len(rows), max(width, int(lengths.max(initial=0)))), dtype=np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = rows.flatten().to_numpy()
    return out


def best_in_block(
    query: np.ndarray, postings: np.ndarray, low: np.ndarray, high: np.ndarray, needed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Vectors that score at least ``needed``, and their scores.

    ``postings`` has one row per component, with its value in each vector; ``low`` and
    ``high`` are the smallest and largest of these values.
    """
    bounds = np.maximum(query * low, query * high)
    order = np.argsort(-bounds, kind="stable")
    # rest[i]: the most that the terms from the i-th on can add.
    rest = np.append(np.cumsum(bounds[order][::-1])[::-1], 0)
    # Essential terms: without them, the others could not reach the score.
    essential = max(PROBES, int(np.argmax(rest < max(needed, 1))))
    terms = order[:essential]
    scores = query[terms] @ postings[terms]
    rows = np.flatnonzero(scores + rest[min(essential, len(order))] >= needed)
    scores = scores[rows]
    for at in range(essential, len(order), PROBES):
        terms = order[at : at + PROBES]
        scores = scores + query[terms] @ postings[np.ix_(terms, rows)]
        open_ = scores + rest[min(at + PROBES, len(order))] >= needed
        rows, scores = rows[open_], scores[open_]
    return rows, scores


def _top(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    if len(scores) > 4 * k:  # ties with the k-th stay in
        keep = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
        scores, ids = scores[keep], ids[keep]
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


def _whole_numbers(vector: str) -> Column:
    return F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * SCALE))


def _search_cell(vectors: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """The ``k`` best vectors of one shard for each query of one block."""
    best = []
    if len(vectors) and len(queries):
        ids, own = queries["id"].to_numpy(), vectors["id"].to_numpy()
        asked = _matrix(queries["v"])
        values = _matrix(vectors["v"], asked.shape[1])
        asked = np.pad(asked, ((0, 0), (0, values.shape[1] - asked.shape[1])))
        # Doubles are faster, and exact as long as no score can reach 2^53.
        largest = np.abs(asked.astype(float)).sum(axis=1).max() * np.abs(values.astype(float)).max(initial=0)
        if largest < 2**52:
            asked, values = asked.astype(float), values.astype(float)
        best = [(np.empty(0, dtype=values.dtype), np.empty(0, dtype=np.int64)) for _ in ids]
        for at in range(0, len(own), VECTOR_BLOCK):
            names = own[at : at + VECTOR_BLOCK]
            postings = np.ascontiguousarray(values[at : at + VECTOR_BLOCK].T)
            low, high = postings.min(axis=1), postings.max(axis=1)
            for i, query in enumerate(asked):
                scores, found = best[i]
                needed = scores[-1] if len(scores) == k else np.iinfo(np.int64).min // 2
                rows, new = best_in_block(query, postings, low, high, needed)
                other = names[rows] != ids[i]
                if other.any():
                    best[i] = _top(np.concatenate([scores, new[other]]), np.concatenate([found, names[rows][other]]), k)
    columns = [
        np.repeat(ids, [len(s) for s, _ in best]) if best else [],
        np.concatenate([n for _, n in best]) if best else [],
        np.concatenate([s for s, _ in best]).astype(np.int64) if best else [],
    ]
    return pa.table([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Each query's ``k`` best vectors: ``query_id, rank, vec_id, score``; ties go to the smaller id.

    Components become ``floor(1024 * x)`` and the score is their exact inner product.
    A vector is no candidate for a query with the same id. Rows with a null id or
    vector, or with a null or non-finite component, take no part. Repeated candidates
    are listed as often as they occur; rows that repeat a query id are one query.
    A query with fewer than ``k`` candidates gets them all. One task compares about
    ``cell_rows`` vectors with as many queries at most.
    """

    def usable(df: DataFrame) -> DataFrame:
        x = F.col(vector_col)
        finite = F.forall(x, lambda v: F.coalesce(F.abs(v.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(v))
        whole = df.where(F.col(id_col).isNotNull() & x.isNotNull() & finite)
        return whole.select(F.col(id_col).cast("bigint").alias("id"), _whole_numbers(vector_col).alias("v"))

    # Rows are dealt by their place, so that repeated ids and vectors spread over all shards.
    candidates = stored(usable(vectors).withColumn("place", F.monotonically_increasing_id()))
    wanted = stored(usable(queries).groupBy("id").agg(F.min("v").alias("v")))
    size = candidates.count()
    tasks = min(math.ceil(size / VECTOR_BLOCK), 2 * vectors.sparkSession.sparkContext.defaultParallelism)
    n_shards = max(1, tasks, math.ceil(size / cell_rows))
    n_blocks = max(1, math.ceil(wanted.count() / cell_rows))

    def dealt(df: DataFrame, by: str, own: str, parts: int, other: str, copies: int) -> DataFrame:
        place = F.pmod(F.xxhash64(by), F.lit(parts)).cast("int").alias(own)
        return df.select("id", "v", place, F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(other))

    shards = dealt(candidates, "place", "shard", n_shards, "block", n_blocks).groupBy("shard", "block")
    blocks = dealt(wanted, "id", "block", n_blocks, "shard", n_shards).groupBy("shard", "block")

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        return _search_cell(left, right, k)

    found = shards.cogroup(blocks).applyInArrow(search, _FOUND)
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches among all embeddings for every hundredth id."""
    vectors = read_table(spark, tables_dir, "embeddings", ["vec_id", "embedding"])
    return top_k(vectors, vectors.where("vec_id % 100 = 0"))
