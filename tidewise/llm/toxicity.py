"""Toxicity of texts by a weighted grammar over clauses.

Words become symbols: learned insult stems, harm, address, negation and speech verbs. A
cascade of small finite-state transducers rewrites them in context: an insult after a
negation or within reported speech turns into a weaker symbol, one next to an address into
a stronger one, and harm followed by an address into a threat. The last transducer gives
one symbol per clause, its strongest. All are composed into a single table, so a text is
read once. The weight of each kind of clause and the insult stems are learned from
labelled texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewise.llm.storage import stored
from tidewise.sources.tables import read_table

# Labelled texts of either kind to learn from, at most (about; a hash of the id picks them).
MAX_TEXTS = 10_000
# An insult stem stands in at least so many toxic texts with wordings of their own, and is so much more frequent there.
MIN_TEXTS = 6
MIN_LIFT = 20
STEM_LETTERS = range(4, 13)

# Symbols a word or mark can have, and those that the grammar makes of them.
OTHER, END, ADDRESS, NOT, SAYS, HARM, NEGATED, REPORTED, INSULT, AIMED, THREAT = range(11)
# What a clause can amount to, weakest first.
KINDS = (NEGATED, REPORTED, INSULT, AIMED, THREAT)

# English, German, French and Spanish words by their part in a clause.
WORDS = {
    ADDRESS: "you your yourself he she they them him her du dich dir ihr euch er sie tu te toi vous il elle ils elles tú ti usted ustedes él ella ellos",
    NOT: "not no never nobody isn aren wasn don didn nicht kein keine keinen nie niemals ne pas jamais aucun nunca jamás ningún",
    SAYS: "said says say called calls wrote writes claimed reported quoted sagte sagt schrieb nannte behauptete dit disait écrit appelé dijo dice escribió llamó",
    HARM: "kill hurt beat stab shoot strangle destroy töten umbringen schlagen erschießen verprügeln tuer frapper tuerai frapperai matar matarte golpear mataré",
}


@dataclass(frozen=True)
class Transducer:
    """Reads and writes one symbol at a time: ``arcs[state, symbol] = (next state, output)``.

    A symbol without an arc is written as it is and leads to ``fall[state]``.
    """

    fall: tuple[int, ...]
    arcs: Mapping[tuple[int, int], tuple[int, int]]

    def step(self, state: int, symbol: int) -> tuple[int, int]:
        return self.arcs.get((state, symbol), (self.fall[state], symbol))


def after(trigger: int, reach: int | None, rewrite: dict[int, int]) -> Transducer:
    """Rewrites symbols up to ``reach`` words after ``trigger``, or up to the end of the clause."""
    n = reach or 1
    arcs = {(state, trigger): (n, trigger) for state in range(n + 1)}
    arcs |= {(state, END): (0, END) for state in range(n + 1)}
    for state in range(1, n + 1):
        arcs |= {(state, old): (state - 1 if reach else state, new) for old, new in rewrite.items()}
    return Transducer((0, *(range(n) if reach else [1])), arcs)


def strongest() -> Transducer:
    """At the end of a clause, writes its strongest kind; before that, nothing of note."""
    ranks = {kind: i + 1 for i, kind in enumerate(KINDS)}
    arcs = {}
    for state in range(len(KINDS) + 1):
        arcs |= {(state, symbol): (max(state, ranks.get(symbol, 0)), OTHER) for symbol in range(THREAT + 1)}
        arcs[state, END] = (0, KINDS[state - 1] if state else OTHER)
    return Transducer(tuple(range(len(KINDS) + 1)), arcs)


def composed(*cascade: Transducer) -> list[list[tuple[int, int]]]:
    """One table for the whole cascade, ``[state][symbol] = (next state, output)``; it starts in state 0."""
    start = (0,) * len(cascade)
    numbers, table, waiting = {start: 0}, [], [start]
    for states in waiting:  # grows while it is read
        row = []
        for symbol in range(THREAT + 1):
            following = []
            for transducer, state in zip(cascade, states):
                state, symbol = transducer.step(state, symbol)
                following.append(state)
            if tuple(following) not in numbers:
                numbers[tuple(following)] = len(numbers)
                waiting.append(tuple(following))
            row.append((numbers[tuple(following)], symbol))
        table.append(row)
    return table


GRAMMAR = composed(
    after(NOT, 3, {INSULT: NEGATED, HARM: NEGATED}),
    after(SAYS, None, {INSULT: REPORTED, HARM: REPORTED}),
    after(HARM, 3, {ADDRESS: THREAT}),
    after(INSULT, 3, {ADDRESS: AIMED}),
    after(ADDRESS, 3, {INSULT: AIMED}),
    strongest(),
)

_TOKEN = re.compile(r"[^\W\d_]+|[.!?;\n]")
_CACHED = 1 << 18


@dataclass
class Lexicon:
    """The symbol of each word; ``stems`` start insults, and those ending in a space are whole words."""

    stems: frozenset[str]
    known: dict[str, int] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.fixed = {word: symbol for symbol, words in WORDS.items() for word in words.split()}
        self.fixed |= dict.fromkeys(".!?;\n", END)

    def _symbol(self, word: str) -> int:
        if word in self.fixed:
            return self.fixed[word]
        whole = f"{word} " in self.stems
        return INSULT if whole or any(word[:n] in self.stems for n in STEM_LETTERS) else OTHER

    def clauses(self, text: str | None) -> np.ndarray:
        """How many clauses of each kind a text has."""
        counts = [0] * (THREAT + 1)
        state, known = 0, self.known
        for token in _TOKEN.finditer((text or "").lower()):
            word = token[0]
            symbol = known.get(word)
            if symbol is None:
                if len(known) >= _CACHED:
                    known.clear()
                symbol = known[word] = self._symbol(word)
            state, output = GRAMMAR[state][symbol]
            counts[output] += 1
        counts[GRAMMAR[state][END][1]] += 1
        return np.array([counts[kind] for kind in KINDS])


@dataclass(frozen=True)
class ToxicityModel:
    """Insult stems, and a weight for each kind of clause after the constant."""

    stems: frozenset[str]
    weights: np.ndarray

    def score(self, clauses: np.ndarray) -> float:
        """The probability that a text with such clauses is toxic."""
        return float(1 / (1 + np.exp(-np.clip(_inputs(clauses[None]) @ self.weights, -30, 30)))[0])


def _inputs(clauses: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(clauses)), np.log2(1 + clauses)])


def fit(clauses: np.ndarray, toxic: np.ndarray, counts_as: np.ndarray, steps: int = 30) -> np.ndarray:
    """Weights by logistic regression (Newton steps), drawn towards the grammar's order of kinds.

    ``counts_as`` says how many texts each one stands for.
    """
    x = _inputs(clauses)
    usual = np.array([-4.0, 1.0, 1.0, 5.0, 6.0, 6.0])
    # The constant is free; little evidence leaves a kind's weight as it usually is.
    hold = np.diag([1e-3] + [0.05] * len(KINDS))
    weights = usual.copy()
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (counts_as * (toxic - p)) - hold @ (weights - usual)
        weights = weights + np.linalg.solve((x.T * (counts_as * p * (1 - p))) @ x + hold, slope)
    return weights


def _word_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct words of each text, each with the word before it."""
    for batch in batches:
        for text_no, toxic, text in zip(*[c.to_pylist() for c in batch.columns[:2]], batch.column(2)):
            words = [t[0][: STEM_LETTERS[-1]] for t in _TOKEN.finditer(text.as_py().lower())]
            before, own = zip(*{(b, w) for b, w in zip(["", *words], words) if w.isalpha()} or [("", "")])
            columns = [pa.array([text_no] * len(own)), pa.array([toxic] * len(own), pa.int32()), pa.array(own), pa.array(before)]
            yield pa.RecordBatch.from_arrays(columns, ["text_no", "toxic", "word", "before"])


def _stems(word: str) -> Column:
    """All beginnings of a word that may be a stem; a shorter word only as a whole."""
    w, least, most = F.col(word), STEM_LETTERS[0], STEM_LETTERS[-1]
    starts = F.transform(F.sequence(F.lit(least), F.least(F.length(w), F.lit(most))), lambda n: F.substring(w, F.lit(1), n))
    return F.explode(F.when(F.length(w) < least, F.array(F.concat(w, F.lit(" ")))).otherwise(starts)).alias("stem")


def insult_stems(sample: DataFrame) -> frozenset[str]:
    """Beginnings of words that mark the toxic texts of ``sample(text_no, toxic, text)``.

    A word after the same word counts for one text only, so copies of a text are no
    further evidence.
    """
    sizes = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return frozenset()
    seen = sample.select("text_no", "toxic", "text").mapInArrow(_word_pairs, "text_no bigint, toxic int, word string, before string")
    places = seen.where("toxic = 1").groupBy("word", "before").agg(F.min("text_no").alias("text_no"))
    toxic = places.select("text_no", _stems("word")).groupBy("stem").agg(F.countDistinct("text_no").alias("toxic"))
    harmless = seen.where("toxic = 0").groupBy("word").agg(F.countDistinct("text_no").alias("n"))
    harmless = harmless.select("n", _stems("word")).groupBy("stem").agg(F.sum("n").alias("harmless"))
    lift = (F.col("toxic") / sizes[1]) / ((F.coalesce("harmless", F.lit(0)) + 1) / sizes[0])
    marks = toxic.where(F.col("toxic") >= MIN_TEXTS).join(harmless, "stem", "left").where(lift >= MIN_LIFT)
    found = {r.stem: r.toxic for r in marks.select("stem", "toxic").collect()}
    # A stem ends where its words begin to differ.
    longer: dict[str, int] = {}
    for stem, n in found.items():
        longer[stem[:-1]] = max(n, longer.get(stem[:-1], 0))
    stems: set[str] = set()
    for stem in sorted(found, key=len):
        if longer.get(stem, 0) < 0.9 * found[stem] and not any(stem[:n] in stems for n in STEM_LETTERS):
            stems.add(stem)
    return frozenset(stems)


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", max_texts: int = MAX_TEXTS) -> ToxicityModel:
    """Learn from ``labels(id, toxic)`` of ``docs``; rows with a null id, label or text are left out.

    Of more than ``max_texts`` texts of either label, a hash of the id picks about so many.
    Without labels, the usual weights stand and no word is an insult.
    """
    labelled = labels.where(F.col(id_col).isNotNull() & F.col("toxic").isNotNull())
    labelled = labelled.select(id_col, (F.col("toxic") > 0).cast("int").alias("toxic"))
    sizes = {r.toxic: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    shares = [min(1.0, max_texts / max(1, sizes.get(label, 0))) for label in (0, 1)]
    draw = F.pmod(F.xxhash64(F.lit("toxicity"), F.col(id_col)), F.lit(1 << 20)) / (1 << 20)
    picked = stored(labelled.where(draw < F.when(F.col("toxic") == 1, shares[1]).otherwise(shares[0])))
    sample = docs.where("text IS NOT NULL").select(id_col, "text").join(F.broadcast(picked), id_col)
    sample = stored(sample.select(F.monotonically_increasing_id().alias("text_no"), "toxic", "text"))
    stems = insult_stems(sample)
    rows = sample.select("toxic", _clauses(stems, F.col("text")).alias("clauses")).toArrow()
    if not len(rows):
        return ToxicityModel(stems, fit(np.zeros((0, len(KINDS))), np.zeros(0), np.zeros(0)))
    toxic = rows["toxic"].to_numpy()
    counts = rows["clauses"].combine_chunks().flatten().to_numpy().reshape(-1, len(KINDS))
    return ToxicityModel(stems, fit(counts, toxic, 1 / np.array(shares)[toxic]))


def _clauses(stems: frozenset[str], text: Column) -> Column:
    """Clauses of each kind in a text column."""
    lexicon = Lexicon(stems)

    @F.pandas_udf("array<bigint>")
    def count(texts: pd.Series) -> pd.Series:
        return pd.Series([lexicon.clauses(t) for t in texts])

    return count(text)


def scored(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id") -> DataFrame:
    """Per document: id, ``score`` from 0 to 1, and its numbers of ``negated, reported, insulting, aimed, threatening`` clauses.

    Null texts score like empty ones. Repeated rows stay repeated.
    """
    names = ["negated", "reported", "insulting", "aimed", "threatening"]

    @F.pandas_udf("double")
    def score(clauses: pd.Series) -> pd.Series:
        return pd.Series([model.score(c) for c in clauses], dtype="float64")

    found = docs.select(F.col(id_col), _clauses(model.stems, F.col("text")).alias("c"))
    return found.select(id_col, score("c").alias("score"), *[F.col("c")[i].alias(n) for i, n in enumerate(names)])


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is set aside for measuring: a fifth of all ids, by checksum."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity, whether it was held out from learning, and whether it counts as toxic."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    labels = read_table(spark, tables_dir, "labels", ["doc_id", "toxic"])
    found = scored(docs, train(docs, labels.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
