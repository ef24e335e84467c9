from tests.llm.texts import docs, words
from tidewise.llm.decontamination import contaminated


def test_finds_passages_with_replaced_words_only(spark):
    items = {i: " ".join(words(100 + i, 15 + 5 * i)) for i in range(6)} | {6: "short item", 7: None}
    benchmark = spark.createDataFrame([*items.items(), (0, items[0])], "item_id bigint, text string")
    edited = items[5].split()
    edited[7] = edited[22] = "other"
    filler = " ".join(words(1, 50))
    texts = {
        1: f"{filler} {items[0]} {filler}",
        2: f"{filler}, {items[3].upper().replace(' ', ', ')}! {filler}",
        3: f"{filler} {' '.join(edited)}",
        4: filler,
        5: f"{filler} {' '.join(items[2].split()[:9])} {filler}",
        6: "short item",
        7: None,
        8: "",
    }
    found = contaminated(docs(spark, texts), benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 0), (2, 3), (3, 5)}


def test_no_rows(spark):
    benchmark = spark.createDataFrame([], "item_id bigint, text string")
    assert contaminated(docs(spark, {1: "a b c"}), benchmark).count() == 0
    assert contaminated(docs(spark, {}), benchmark).count() == 0


def test_short_items_and_scripts_without_spaces(spark):
    benchmark = [(1, "Which river crosses Vienna?"), (2, "yes it is"), (3, "維也納有哪一條河流經過這座城市")]
    filler = " ".join(words(1, 50))
    texts = {1: f"{filler} which river crosses Vienna now", 2: f"{filler}: Which river crosses vienna! {filler}", 3: "yes it is"}
    texts |= {4: "我想問維也納有哪一條河流經過這座城市呢", 5: "維也納是一座城市", 6: "which river runs across Vienna"}
    benchmark += [(4, "which river crosses Vienna now")]
    found = contaminated(docs(spark, texts), spark.createDataFrame(benchmark, "item_id bigint, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 4), (4, 3)}


def test_shared_instructions_link_nothing(spark):
    instruction = " ".join(words(5, 16))
    items = {i: f"{instruction} {' '.join(words(100 + i, 12))}" for i in range(50)}
    texts = {i: f"{' '.join(words(i, 30))} {instruction}" for i in range(20)} | {100: f"so {' '.join(words(107, 12))} it is"}
    benchmark = spark.createDataFrame([*items.items(), *[(100 + i, items[3]) for i in range(20)]], "item_id bigint, text string")
    found = contaminated(docs(spark, texts | {101: items[3]}), benchmark)
    # The instruction itself is reported with the first item that has it.
    instructed = {(i, 0) for i in [*range(20), 101]}
    assert {(r.doc_id, r.item_id) for r in found.collect()} == instructed | {(100, 7), (101, 3), *[(101, 100 + i) for i in range(20)]}


def test_shared_words_count_beside_own_ones(spark):
    opening = " ".join(words(5, 12))
    items = {i: f"{opening} {' '.join(words(100 + i, 12))}" for i in range(15)}
    # Twelve shared words are too few for a passage; the thirteenth is the item's own.
    texts = {1: f"{' '.join(words(1, 30))} {opening}", 2: f"{' '.join(words(2, 30))} {' '.join(items[9].split()[:13])}"}
    found = contaminated(docs(spark, texts), spark.createDataFrame([*items.items()], "item_id bigint, text string"))
    assert [tuple(r) for r in found.collect()] == [(2, 9, 13)]
