import random

from tests.llm.texts import docs
from tidewise.llm.secrets import candidate_spans, candidates, dictionary_of, secrets

FINDING = "value string, before string, after string, path string, is_secret boolean"


def test_forest_tells_secrets_from_look_alikes(spark):
    # All values are random and made up for the test.
    rng = random.Random(5)
    rows = []
    for i in range(400):
        value = rng.randbytes(20).hex()
        rows.append((value, f'set {"token" if i % 2 else "commit"} = "', '" here', None, bool(i % 2)))
    labelled = spark.createDataFrame([*rows, (None, "a", "b", None, True), ("x", None, "b", None, None)], FINDING)
    value = rng.randbytes(20).hex()
    texts = [(1, f'é token = "{value}" here'), (2, f'set commit = "{value}" here'), (3, None), (4, ""), (5, "word " * 50_000)]
    found = secrets(docs(spark, texts, source=None), labelled).collect()
    assert [(r.doc_id, r.start, r.end) for r in found] == [(1, 11, 51)]
    assert candidates(docs(spark, {})).count() == 0


def test_dictionary_counts_all_texts(spark):
    letters = "abcdefghij"
    names = ["".join(letters[int(d)] for d in f"{i:05}") for i in range(12_000)]
    assert dictionary_of(docs(spark, dict(enumerate(names)))) == frozenset(names)


def test_assigned_values_need_no_quotes(spark):
    # All values are made up for the test.
    texts = {
        1: "password: Tr0ub4dor&3", 2: "secret: hunter2abc, then", 3: "API_KEY=abcdef0123456789abcdef", 4: "'pin' => 'a1b2c3d4'",
        5: "see: https://a.test/?token=0a1b2c3d4e",
    }
    found = {(r.id, r.value) for r in candidates(docs(spark, texts, source=None)).collect()}
    assert found >= {(1, "Tr0ub4dor&3"), (2, "hunter2abc"), (3, "abcdef0123456789abcdef"), (4, "a1b2c3d4"), (5, "0a1b2c3d4e")}
    assert not any(value.startswith("API_KEY") for _, value in found)


def test_values_of_any_length():
    # Random values made up for the test.
    rng = random.Random(6)
    token = ".".join(rng.randbytes(333).hex() for _ in range(3))
    for text, start in ((f'auth = "{token}" here', 8), (f"auth={token}, here", 5), (f"https://a.test/?auth={token}", 21)):
        assert (start, start + len(token)) in candidate_spans(text)
    assert len([s for s in candidate_spans(f'auth = "{token}" here')]) == 1
    # A chain of assignments costs in proportion to its length.
    chain = candidate_spans("key=value123&" * 50_000)
    assert len(chain) == 50_000 and sum(end - start for start, end in chain) < 2_000_000
