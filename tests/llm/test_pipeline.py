import os

import pytest

import corpus_pipeline
from tests.llm.texts import words

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, key string, text_key string"
STAGES = dict(corpus_pipeline.STAGES)


def table(spark, texts: list[tuple]):
    """Documents with extra columns whose names the stages use inside."""
    return spark.createDataFrame([(i, t, "en", "a", len(t or ""), "x", "y") for i, t in texts], SCHEMA)


@pytest.fixture()
def folder(spark, tmp_path):
    """Tables with one benchmark item and labelled texts in one language."""
    spark.createDataFrame([(1, " ".join(words(77, 40)))], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    table(spark, [(i, "the cat sat on the mat") for i in range(9)]).write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path)


def test_edited_copies_leave_no_scraps(spark, folder):
    text = words(1, 400)
    copies = [(i, " ".join([*text[:i], "edited", *text[i + 1 : 200 + i], "twice", *text[201 + i :]])) for i in range(5)]
    shared = " ".join(words(2, 80))
    own = [(10 + i, f"{shared} {' '.join(words(10 + i, 70))}") for i in range(2)]
    docs = table(spark, [*copies, *own])
    for name in ("line dedup", "near-duplicate removal"):
        docs = corpus_pipeline.stored(STAGES[name](spark, docs, folder))
    assert {r.doc_id: r.text for r in docs.collect()} == {0: copies[0][1], 10: own[0][1], 11: " ".join(words(11, 70))}


def test_missing_ids_and_repeated_rows(spark, folder):
    leak, one, two = (" ".join(words(seed, 40)) for seed in (77, 78, 79))
    docs = table(spark, [(None, leak), (None, one), (None, two), (5, one), (6, two + " more"), (6, two + " more"), (7, None), (7, None)])
    left = STAGES["benchmark decontamination"](spark, docs, folder)
    assert sorted((r.doc_id or 0, r.text or "") for r in left.collect()) == sorted(
        [(0, one), (0, two), (5, one), (6, two + " more"), (6, two + " more"), (7, ""), (7, "")]
    )
    left = STAGES["near-duplicate removal"](spark, left, folder)
    assert sorted((r.doc_id, r.text or "") for r in left.collect()) == [(5, one), (6, two + " more"), (7, "")]


def test_empty_table(spark, folder):
    docs = table(spark, []).select("*")
    for _, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, folder))
        assert docs.columns == corpus_pipeline.COLUMNS and docs.count() == 0


def test_every_stage_takes_effect(spark, data_root):
    folder = os.path.join(data_root, "odd")
    rows = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    counts = [rows.count()]
    for _, stage in corpus_pipeline.STAGES:
        rows = corpus_pipeline.stored(stage(spark, rows, folder))
        assert rows.columns == corpus_pipeline.COLUMNS
        counts.append(rows.count())
    assert all(a > b for a, b in zip(counts[:4], counts[1:5]))
    assert counts[4] > 0.7 * counts[0]
