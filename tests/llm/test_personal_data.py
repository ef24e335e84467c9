import re

from tests.llm.texts import docs
from tidewise.llm.personal_data import KINDS, personal_data

# All addresses and numbers here are made up for the test.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain(text):
    found = {}
    for kind, pattern in PATTERNS.items():
        spans = []
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            valid = {
                "email": True,
                "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                "card": 13 <= len(digits) <= 19 and luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }[kind]
            if valid:
                spans.append(m.span())
        found[kind] = spans
    return found


def test_equals_plain_patterns(spark):
    texts = {
        1: "é𝄞 mail a.b@c.example.org, a@b.c_d@e.f and a@b or x@@y.z",
        2: "1.2.3.4.5.6.7.8 and 10.0.0.256 then 010.000.0.1x",
        3: "4111 1111 1111 1111 or 4111-1111-1111-1112 or 4111111111111111 22",
        4: "+1 (017) 555-7713 +49 30 1 +123456789012345678 ++4912345678",
        5: "", 6: None, 7: "a" * 300_000, 8: "1" * 100_000, 9: "1 " * 20_000, 10: "a@b." * 500,
    }
    for r in personal_data(docs(spark, texts)).collect():
        assert {k: [tuple(s) for s in r[k]] for k in KINDS} == plain(texts[r.doc_id] or ""), r.doc_id


def test_context_gives_away_unknown_formats(spark):
    texts = {i: f"please call +1 555 {1000000 + i} today" for i in range(30)}
    texts |= {100: "please call 555.0199.77 today", 101: "order 555.0199.78 parts"}
    found = {r.doc_id: r.extra for r in personal_data(docs(spark, texts)).collect()}
    assert [tuple(s) for s in found[100]] == [("phone", 12, 23)]
    assert not any(found[i] for i in found if i != 100)
    assert personal_data(docs(spark, {})).count() == 0


def test_discovered_identifiers_make_new_patterns(spark):
    texts = {i: f"please call +1 555 {1000000 + i} today" for i in range(60)}
    texts |= {100 + i: f"please call 555.0100.{10 + i} today" for i in range(10)}
    texts |= {200 + i: f"or ring 555.0100.{10 + i} tonight" for i in range(10)}
    texts[300] = "or ring 555.0199.77 tonight"  # no identifier in a usual format has these neighbours
    found = {r.doc_id: r.extra for r in personal_data(docs(spark, texts)).collect()}
    assert [tuple(s) for s in found[300]] == [("phone", 8, 19)]


def test_discoveries_are_followed_to_the_end(spark):
    """Each wording stands beside the numbers that the one before gave away, and beside some new ones."""
    sizes = [2300, 500, 110, 24, 5, 1]
    numbers = [[f"+1 555 {1000000 + i}" for i in range(sizes[0])]]
    numbers += [[f"555.{step}.{1000 + i}" for i in range(n)] for step, n in enumerate(sizes[1:])]
    texts = [f"{'abcde'[step]} {number} {'abcde'[step]}" for step in range(5) for number in numbers[step] + numbers[step + 1]]
    found = personal_data(docs(spark, dict(enumerate(texts)))).collect()
    assert len(texts) - 1 == max(r.doc_id for r in found)
    assert all(r.phone or [tuple(s) for s in r.extra] == [("phone", 2, len(texts[r.doc_id]) - 2)] for r in found)


def test_many_numbers_in_one_text(spark):
    text = ", ".join(str(1_000_000 + i) for i in range(100_000)) + " 10.0.0.1"
    r = personal_data(docs(spark, {1: text})).first()
    assert [tuple(s) for s in r.ip] == [(len(text) - 8, len(text))] and r.phone == []
