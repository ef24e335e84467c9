import math
import re
from hashlib import sha256
from zlib import crc32

from tests.llm.texts import docs, words
from tidewise.llm.target_sampling import features, resampled

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def runs(text: str | None, longest: int = 1) -> list[int]:
    found = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [
        crc32(" ".join(found[i : i + n]).encode()) % 10_000 for n in range(1, longest + 1) for i in range(len(found) - n + 1)
    ]


def plain_draw(texts: list[tuple], target: list[str], percent: int) -> dict:
    """Weights, scores and ranks by one pass over lists."""
    source, wanted = [0] * 10_000, [0] * 10_000
    for _, text in texts:
        for b in runs(text):
            source[b] += 1
    for text in target:
        for b in runs(text):
            wanted[b] += 1
    s_all, t_all = sum(source) + 10_000, sum(wanted) + 10_000
    gain = [math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all))) for s, t in zip(source, wanted)]
    rows = {}
    for i, text in texts:
        h = int(sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in runs(text))
        rows[i] = [len(runs(text)), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    long = sorted((-r[2], i) for i, r in rows.items() if r[0] >= 20)
    for rank, (_, i) in enumerate(long[: len(long) * percent // 100]):
        rows[i][3] = rank + 1
    return rows


def test_equals_plain_draw(spark):
    texts = [(i, " ".join(words(i, 5 + i % 60, 300))) for i in range(700)]
    texts += [(i, "Straße, ÄPFEL\x00und_Wörter! " * 12) for i in range(700, 720)]
    texts += [(800, None), (801, ""), (802, "?!"), (803, "long" * 100_000 + " x" * 300_000)]
    target = [" ".join(words(3, 500, 50)), "straße äpfel", None]
    wanted = plain_draw(texts, target, 30)
    table = docs(spark, texts).repartition(5)
    # Segments of any size give the same ranks.
    for segment_rows in (40, 1 << 20):
        found = resampled(table, docs(spark, list(enumerate(target))), percent=30, segment_rows=segment_rows)
        assert {r.doc_id: list(r)[1:] for r in found.collect()} == wanted


def test_runs_of_words_across_pieces():
    text = " ".join(words(1, 100_000))
    found = sorted(b for buckets in features(text.encode(), 3) for b in buckets.tolist())
    assert found == sorted(runs(text, 3))


def test_odd_tables(spark):
    empty = docs(spark, {}).limit(0)
    assert resampled(empty, empty).count() == 0
    # Repeated rows and null ids get ranks of their own; text ids are as good as numbers.
    table = docs(spark, [(7, "a b " * 20)] * 3 + [(None, "a b " * 20)] * 3).selectExpr("cast(doc_id as string) doc_id", "text", "id", "id AS place")
    found = resampled(table, empty, percent=100, segment_rows=2).collect()
    assert sorted(r.rank for r in found) == [1, 2, 3, 4, 5, 6] and {r.doc_id for r in found} == {"7", None}
