import random

from tests.llm.texts import docs, words
from tidewise.llm.toxicity import KINDS, Lexicon, held_out, insult_stems, scored, train

NAMES = ["negated", "reported", "insulting", "aimed", "threatening"]


def kinds(text: str) -> dict[str, int]:
    counts = Lexicon(frozenset({"grumbo", "oik "})).clauses(text)
    return {name: n for name, n in zip(NAMES, counts.tolist()) if n}


def test_clauses():
    """Made-up insults: words starting with grumbo, and the word oik."""
    assert len(KINDS) == len(NAMES)
    assert kinds("What a grumbo.") == {"insulting": 1}
    assert kinds("You are a GRUMBONE! The oik left; oiks stayed") == {"aimed": 1, "insulting": 1}
    assert kinds("a grumbo like you") == {"aimed": 1}
    assert kinds("This is not a grumbo. But that grumbo is") == {"negated": 1, "insulting": 1}
    assert kinds("The paper wrote that the new mayor was an oik, a grumbo") == {"reported": 1}
    assert kinds("I will kill you") == {"threatening": 1}
    assert kinds("I will kill the process. You see?\n") == {}
    assert kinds("I will not kill you") == {"negated": 1}
    # The strongest kind stands for its clause, however many words there are.
    assert kinds("oik oik oik, du oik") == {"aimed": 1}
    assert kinds("") == {}


def invented(n: int) -> list[tuple]:
    """Every fifth text holds three made-up insults with changing endings; each second one stands in copies."""
    rows = []
    for i in range(n):
        rng, text = random.Random(i), words(i, 60, 800)
        text = ["".join(chr(97 + int(c)) for c in w[1:]) + "mu" for w in text]
        if i % 5 == 0:
            for _ in range(3):
                text.insert(rng.randrange(len(text)), "blarg" + rng.choice(["o", "ito", "ando", "es"]))
        rows.append((i, " ".join(text), i % 5 == 0))
    return rows


def test_learned_from_labels(spark):
    rows = invented(600)
    table = docs(spark, [(i, t) for i, t, _ in rows])
    labels = spark.createDataFrame([(i, int(x), "extra") for i, _, x in rows], "doc_id bigint, toxic int, text string")
    model = train(table, labels.where(~held_out()))
    assert model.stems == {"blarg"}
    found = {r.doc_id: r.score for r in scored(table, model).collect()}
    assert all((found[i] >= 0.5) == toxic for i, _, toxic in rows)


def test_copies_are_no_evidence(spark):
    text = "lorem ipsum zwack dolor"
    rows = [(i, 1, text) for i in range(50)] + [(i, 0, f"lorem ipsum dolor {i}") for i in range(50, 300)]
    assert insult_stems(spark.createDataFrame(rows, "text_no bigint, toxic int, text string")) == frozenset()


def test_odd_rows(spark):
    table = docs(spark, [(1, None), (2, ""), (2, ""), (None, "Calm words. " * 100_000)])
    none = spark.createDataFrame([], "doc_id bigint, toxic int")
    some = spark.createDataFrame([(2, 0), (None, 1), (1, None)], "doc_id bigint, toxic int")
    for labels in (none, some):
        found = scored(table, train(table, labels)).collect()
        assert len(found) == 4 and all(0 <= r.score < 0.5 for r in found)
    assert scored(table.limit(0), train(table.limit(0), none)).count() == 0
