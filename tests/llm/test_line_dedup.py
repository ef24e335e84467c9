import random

from tests.llm.texts import docs, words
from tidewise.llm.line_dedup import without_repeated_lines


def brute_force(texts, needed=50):
    """Delete every line of a run of 50 words or more that occurs earlier."""
    places, lines = {}, {}
    for i in sorted(texts):
        lines[i] = [" ".join(x.lower().split(" ")).strip() for x in texts[i].split("\n")]
        for a in range(len(lines[i])):
            for b in range(a, len(lines[i])):
                run = tuple(x for x in lines[i][a : b + 1])
                if run[0] and run[-1] and sum(len(x.split()) for x in run) >= needed:
                    places.setdefault(tuple(x for x in run if x), []).append((i, a, b))
    gone = {i: set() for i in texts}
    for found in places.values():
        for i, a, b in found[1:]:
            gone[i] |= set(range(a, b + 1))
    return {i: "\n".join(x for n, x in enumerate(t.split("\n")) if n not in gone[i]) for i, t in texts.items()}


def test_deletes_what_brute_force_deletes(spark):
    lines = [" ".join(words(i, 12 + i)) for i in range(14)]
    texts = {
        1: "\n".join(lines[:8]),
        2: "\n".join(["own start", *lines[2:6], "own end"]),
        3: "\n".join([lines[0], "alone", lines[1]]),
        4: "\n".join([*lines[4:8], "", *lines[8:12]]),
        5: "\n".join([lines[9].upper(), " " + lines[10] + " ", lines[11], "tail"]),
        6: "\n".join(lines[12:] + ["between"] + lines[12:]),
        7: "",
    }
    found = {r.doc_id: r for r in without_repeated_lines(docs(spark, texts)).collect()}
    assert {i: r.text for i, r in found.items()} == brute_force(texts)
    assert found[2].removed_lines == 4 and found[3].removed_lines == 0 and found[5].text == "tail"
    assert found[1].key == "extra"


def test_odd_rows(spark):
    long = "\n".join(" ".join(words(i, 60)) for i in range(2000))
    rows = [(1, long), (1, long), (2, long), (None, None), (3, None), (4, "\n\n")]
    found = without_repeated_lines(docs(spark, rows)).collect()
    assert sorted((r.doc_id or 0, r.removed_lines) for r in found) == [(0, 0), (1, 0), (1, 0), (2, 2000), (3, 0), (4, 0)]
    assert without_repeated_lines(docs(spark, {})).count() == 0


def test_passages_may_start_and_end_inside_lines(spark):
    passage = words(1, 70)
    own = words(2, 40)
    texts = {
        1: " ".join(passage),
        # 20 whole-line words only, and the rest in the lines around them.
        2: "\n".join(
            [" ".join(own[:5] + passage[:20]), " ".join(passage[20:40]), "", " ".join(passage[40:60] + own[5:9]), "end"]
        ),
        3: " ".join(own[10:20] + passage[10:60] + own[20:30]),  # no whole line
        4: " ".join(own[30:35] + passage[10:59] + own[35:]),  # a word too short
    }
    found = {r.doc_id: r for r in without_repeated_lines(docs(spark, texts)).collect()}
    assert found[2].text == "\n".join([" ".join(own[:5]), " ".join(own[5:9]), "end"]) and found[2].removed_lines == 2
    assert found[3].text == " ".join(own[10:30]) and found[3].removed_lines == 0
    assert found[1].text == texts[1] and found[4].text == texts[4]


def test_no_long_passage_is_left_twice(spark):
    rng = random.Random(3)
    pool = words(5, 400)
    texts = {}
    for i in range(60):
        parts = []
        for _ in range(4):
            at = rng.randrange(300)
            parts += pool[at : at + rng.randrange(20, 100)] + [f"own{i}x{len(parts)}"]
        texts[i] = "".join(w + rng.choice(["\n", " ", " ", " "]) for w in parts)
    seen, left = set(), {}
    for i, text in texts.items():
        split = text.split()
        gone = set()
        for a in range(len(split) - 49):
            run = tuple(split[a : a + 50])
            if run in seen:
                gone |= set(range(a, a + 50))
            seen.add(run)
        left[i] = [w for n, w in enumerate(split) if n not in gone]
    assert {r.doc_id: r.text.split() for r in without_repeated_lines(docs(spark, texts)).collect()} == left
