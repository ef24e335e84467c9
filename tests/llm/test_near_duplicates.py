import random
import re

import numpy as np
from pyspark.sql import functions as F

from tests.llm.texts import docs, words
from tidewise.llm.components import components
from tidewise.llm.near_duplicates import BITS, MAX_DISTANCE, _distance, near_duplicates, signature
from tidewise.llm.words import shingle_set, word_hashes


def brute_force(texts):
    """Component of each id, comparing every pair of plain shingle sets."""
    sets = {}
    for i, t in texts.items():
        w = (t or "").lower().split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in texts}
    for i in texts:
        for j in texts:
            both = len(sets[i] & sets[j])
            if i < j and both and both * 100 >= len(sets[i] | sets[j]) * 75 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return group, {i: len(s) for i, s in sets.items()}


def test_groups_equal_brute_force(spark):
    rng = random.Random(3)
    texts = {}
    for i in range(120):
        base = words(i % 12, 80)
        for _ in range(rng.randrange(6)):
            base[rng.randrange(80)] = f"new{rng.randrange(10**6)}"
        texts[i] = " ".join(base)
    texts |= {200: "Two Words", 201: "two\twords ", 202: "two", 203: "", 204: None, 205: " \n", 206: "x " * 70_000}
    group, sizes = brute_force(texts)
    found = {r.doc_id: r for r in near_duplicates(docs(spark, texts)).collect()}
    assert {i: r.component_id for i, r in found.items()} == group
    assert {i: r.n_shingles for i, r in found.items()} == sizes
    assert all(r.kept == (r.component_id == i) for i, r in found.items())


def test_texts_around_one_long_passage_equal_brute_force(spark):
    rng = random.Random(5)
    passage = words(1, 60)
    texts = {}
    for i in range(90):  # about as much of their own as of the passage; every third one has an edited copy
        text = passage + words(100 + i - (i % 3 == 1), rng.randrange(8, 40) if i % 3 != 1 else 40)
        text[rng.randrange(len(text))] = f"new{i}"
        texts[i] = " ".join(text)
    group, _ = brute_force(texts)
    assert {r.doc_id: r.component_id for r in near_duplicates(docs(spark, texts)).collect()} == group
    assert 1 < len(set(group.values())) < 90


def test_repeated_rows_null_ids_and_no_rows(spark):
    text = " ".join(words(1, 30))
    found = near_duplicates(docs(spark, [(5, text), (5, text), (9, text), (None, text)])).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in found) == [
        (0, 0, True), (5, 5, True), (5, 5, True), (9, 5, False),
    ]
    assert near_duplicates(docs(spark, {})).count() == 0


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a bigint, b bigint")
    assert {tuple(r) for r in components(links).collect()} == {(i, 0) for i in range(41)} | {(100, 100), (101, 100)}


def test_word_hashes_don_t_depend_on_place_or_piece():
    assert list(word_hashes(b"One two  ONE\n")) == [*word_hashes(b"one two"), *word_hashes(b"x one")[1:]]
    long = b"ab " * 100_000 + b"c" * 200_000 + b" ab"
    hashes = word_hashes(long)
    assert len(hashes) == 100_002 and set(hashes[:-2]) == {hashes[-1]}
    assert len(shingle_set(b"a b c d e f")) == 2 and len(shingle_set(None)) == 0


def test_shingle_sets_are_sorted_and_distinct():
    found = shingle_set(b"a b c d e f a b c d e f a b c d e")
    assert len(found) == 6 and list(found) == sorted(set(found.tolist()))


def test_signature_of_a_large_set_is_the_smallest_of_its_parts():
    shingles = np.random.default_rng(1).integers(0, 2**64 - 1, 10_000, dtype=np.uint64)
    parts = [signature(shingles[i : i + 3_000]).view(np.uint32) for i in range(0, 10_000, 3_000)]
    assert list(signature(shingles).view(np.uint32)) == list(np.min(parts, axis=0))


def test_distance_counts_bits_in_code_the_jvm_compiles(spark, capsys):
    n = BITS // 64
    sides = [spark.range(2).select("id", F.array(*[F.xxhash64(F.lit(s), F.lit(i)) for i in range(n)]).alias(s)) for s in "ab"]
    row = sides[0].join(sides[1], "id").select("a", "b", _distance("a", "b").alias("d")).first()
    assert row.d == sum(((x ^ y) & (2**64 - 1)).bit_count() for x, y in zip(row.a, row.b)) > 0
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # the plan then shows its code before it runs
    try:
        sides[0].hint("merge").join(sides[1], "id").where(_distance("a", "b") <= MAX_DISTANCE).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000  # HotSpot only interprets larger methods
