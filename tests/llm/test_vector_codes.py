import hashlib
import math

import numpy as np

from tidewise.llm.vector_codes import compressed, embedding_codes, exact_products

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def plain_codes(rows: list[tuple], parts: int = 8, entries: int = 16, rounds: int = 6):
    """The same codes with Python's whole numbers, one vector at a time."""
    whole = {i: [math.floor(4096 * x) for x in v] for i, v in rows}
    width = len(rows[0][1]) // parts
    cut = {i: [v[p * width : (p + 1) * width] for p in range(parts)] for i, v in whole.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def best(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), n) for n, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            near = [(best(c[p], book)[1], c[p]) for c in cut.values()]
            for n in range(len(book)):
                own = [part for at, part in near if at == n]
                near_n = [sum(column) // len(own) for column in zip(*own)]
                if own:
                    books[p] = [*books[p][:n], near_n, *books[p][n + 1 :]]
    coded = {i: [best(c[p], books[p]) for p in range(parts)] for i, c in cut.items()}
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return {i: ("".join(f"{n:02x}" for _, n in c), sum(d for d, _ in c)) for i, c in coded.items()}, digest


def test_equals_plain_arithmetic(spark, tmp_path):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.normal(size=16).astype(np.float32)]) for i in range(5, 300)]
    rows += [(i, rows[0][1]) for i in range(300, 320)]  # copies share a code
    odd = [(0, None), (1, [None] * 16), (2, [math.nan] * 16), (3, [math.inf] * 16), (4, [])]
    table = [(i, v, None if i % 3 == 0 else i % 3) for i, v in [*odd, *rows]]
    spark.createDataFrame(table, SCHEMA).repartition(7).write.parquet(f"{tmp_path}/embeddings.parquet")
    wanted, digest = plain_codes(rows)
    labels = {k: sum(e for i, (_, e) in wanted.items() if i % 3 == k) for k in range(3)}
    found = {r.vec_id: tuple(r)[1:] for r in embedding_codes(spark, str(tmp_path)).collect()}
    assert found == {i: (code, error, labels[i % 3], digest) for i, (code, error) in wanted.items()}


def test_products_beyond_double_precision():
    rng = np.random.default_rng(4)
    a = rng.integers(-(1 << 29), 1 << 29, (2, 5, 6))
    b = rng.integers(-(1 << 29), 1 << 29, (2, 6, 4))
    wanted = a.astype(object) @ b.astype(object)
    assert max(abs(x) for x in wanted.ravel()) > 1 << 53
    assert (exact_products(a, b) == wanted).all()


def test_odd_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    found, books = compressed(empty)
    assert found.count() == 0 and books is None
    # Fewer vectors than entries, a null id, a repeated row, another length, clashing names, a component too large.
    rows = [(1, [1.0] * 8, 1), (1, [1.0] * 8, 1), (None, [2.0] * 8, 2), (2, [1.0] * 16, 3), (3, [1e30] * 8, 4)]
    table = spark.createDataFrame([(*r, "a", "b", "c") for r in rows], f"{SCHEMA}, id string, v string, doc string")
    found, books = compressed(table)
    assert books.entries.shape == (8, 3, 1)
    assert sorted((r.id or 0, r.codes[0], r.error, r.doc.doc) for r in found.collect()) == [(0, 2, 0, "c"), (1, 0, 0, "c"), (1, 0, 0, "c")]
