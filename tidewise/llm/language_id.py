"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewise.sources.tables import read_table

BUCKETS = 1 << 16
# Labelled texts that a language is learned from, at most (about; a hash of the id picks them).
MAX_TEXTS = 5_000
SMOOTHING = 0.5
UNKNOWN = "und"

_PIECE = 1 << 14


@cache
def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), dtype=bool)


def grams(text: str) -> Iterator[np.ndarray]:
    """Buckets of all runs of one, two and three characters, in pieces of bounded size.

    Whatever isn't a letter counts as one space, so numbers, marks and markup don't
    tell languages apart.
    """
    for at in range(0, len(text), _PIECE):
        piece = f" {text[at : at + _PIECE].lower()} "
        codes = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        letter = _letters()[codes]
        first = np.append(True, letter[:-1])  # of a run of other characters
        codes = np.where(letter, codes, 32)[letter | first].astype(np.uint64)
        one = codes * np.uint64(0x9E3779B97F4A7C15)
        two = one[:-1] * np.uint64(0xC2B2AE3D27D4EB4F) + one[1:]
        three = two[:-1] * np.uint64(0xC2B2AE3D27D4EB4F) + one[2:]
        yield (np.concatenate([one, two, three]) >> np.uint64(48)).astype(np.int64)


@dataclass(frozen=True)
class LanguageModel:
    """``log_probs[bucket, language]`` and the log share of each language among the labelled texts."""

    languages: tuple[str, ...]
    log_probs: np.ndarray
    log_priors: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """The most probable language and its probability; ``und`` and 0 for a text without a letter."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        total = self.log_priors.copy()
        for buckets in grams(text):
            total += np.ones(len(buckets), dtype=np.float32) @ self.log_probs.take(buckets, axis=0)
        odds = np.exp(total - total.max())
        best = int(total.argmax())
        return self.languages[best], float(odds[best] / odds.sum())


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of each bucket by language, added up over a task before anything is shuffled."""

    def rows(sums: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for lang, counts in sums.items():
            found = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(found), pa.string()), pa.array(found), pa.array(counts[found])],
                ["lang", "bucket", "n"],
            )

    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            if lang not in sums and len(sums) == 64:
                yield from rows(sums)
                sums = {}
            counts = sums.setdefault(lang, np.zeros(BUCKETS, dtype=np.int64))
            for buckets in grams(text.as_py()):
                counts += np.bincount(buckets, minlength=BUCKETS)
    yield from rows(sums)


def train(labelled: DataFrame, id_col: str = "doc_id", max_texts: int = MAX_TEXTS) -> LanguageModel:
    """Learn from ``lang`` and ``text``; rows where either is null are left out.

    A language with more than ``max_texts`` labelled texts is learned from about so
    many, which a hash of the id picks. Without any labelled text, the model calls
    every text ``und``.
    """
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel((), np.zeros((BUCKETS, 0), dtype=np.float32), np.zeros(0))
    languages = tuple(sorted(sizes))
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, max_texts / sizes[lang]))])
    draw = F.pmod(F.xxhash64(F.lit("language"), F.col(id_col)), F.lit(1 << 20)) / (1 << 20)
    sample = labelled.where(draw < share[F.col("lang")]).select("lang", "text")
    table = (
        sample.mapInArrow(_counts, "lang string, bucket bigint, n bigint")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.full((BUCKETS, len(languages)), SMOOTHING)
    column = {lang: i for i, lang in enumerate(languages)}
    counts[table["bucket"].to_numpy(), [column[x] for x in table["lang"].to_pylist()]] += table["n"].to_numpy()
    priors = np.array([sizes[lang] for lang in languages], dtype=np.float64)
    return LanguageModel(
        languages, np.log(counts / counts.sum(axis=0)).astype(np.float32), np.log(priors / priors.sum())
    )


def predicted(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """A struct of ``lang_pred`` and ``score`` for a text column; the model is broadcast once."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def score(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang_pred", "score"])

    return score(text)


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is set aside for measuring: a quarter of all ids, by checksum."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train_on_documents(docs: DataFrame) -> LanguageModel:
    """A model learned from the labelled documents that aren't held out. Null ids take no part."""
    return train(docs.where(F.col("doc_id").isNotNull() & ~held_out()))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, and whether it was held out from learning."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text", "lang"])
    found = predicted(spark, train_on_documents(docs), F.col("text"))
    return docs.select("doc_id", held_out().alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", "found.lang_pred", "found.score"
    )
