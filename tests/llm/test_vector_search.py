import math

import numpy as np
import pytest

from tidewise.llm.vector_search import top_k


@pytest.mark.parametrize("cell_rows", [65536, 3])  # 3: several blocks of queries and hundreds of shards
def test_equals_brute_force(spark, cell_rows):
    rng = np.random.default_rng(1)
    vectors = {i: [float(x) for x in rng.normal(size=12).astype(np.float32)] for i in range(600)}
    vectors |= {i: vectors[3] for i in range(700, 730)}  # ties
    odd = [(900, None), (901, [None] * 12), (902, [math.nan] * 12), (903, [math.inf] * 12), (None, vectors[1])]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id bigint, embedding array<float>")
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in vectors.items()}
    wanted = set()
    for q in (i for i in whole if i % 100 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        wanted |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:10])}
    found = [tuple(r) for r in top_k(table, table.where("vec_id % 100 = 0"), cell_rows=cell_rows).collect()]
    assert len(found) == len(wanted) and set(found) == wanted


def test_few_candidates(spark):
    table = spark.createDataFrame([(100, [1.0]), (100, [1.0]), (1, [-2.0]), (1, [-2.0])], "vec_id bigint, embedding array<float>")
    found = [tuple(r) for r in top_k(table, table.where("vec_id = 100")).orderBy("rank").collect()]
    assert found == [(100, 1, 1, -2048 * 1024), (100, 2, 1, -2048 * 1024)]
    assert top_k(table.limit(0), table.limit(0)).count() == 0


def test_scores_above_exact_doubles(spark):
    vectors = {1: [1e5 + 1 / 1024, 1.0], 2: [1e5, 1.0], 3: [1e5 + 2 / 1024, 0.0, 5.0]}
    table = spark.createDataFrame(list(vectors.items()), "vec_id bigint, embedding array<double>")
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in vectors.items()}
    scores = sorted((-sum(a * b for a, b in zip(whole[1], whole[i])), i) for i in (2, 3))
    found = [(-r.score, r.vec_id) for r in top_k(table, table.where("vec_id = 1")).orderBy("rank").collect()]
    assert found == scores and -scores[0][0] > 2**53
