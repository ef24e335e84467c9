"""Text quality as an ordinal grade: cumulative-link regression over hashed words.

All grades share one weight per word bucket; ordered thresholds on the resulting score
part the grades. ``P(grade > j) = sigmoid(score - threshold[j])``, which gives the
expected grade and the probability of reaching a wanted grade.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewise.llm.storage import stored
from tidewise.llm.words import word_hashes
from tidewise.sources.tables import read_table

BUCKETS = 1 << 16
# Rated texts to learn from, at most (about; a hash of the id picks them).
MAX_TEXTS = 10_000
STEPS = 200
RATE = 0.05
PENALTY = 1e-4
MIN_PROBABILITY = 0.5

# Runs of ASCII marks are words of their own, as noise shows in them.
_MARKS = np.array([32 < b < 127 and not chr(b).isalnum() for b in range(256)])


def features(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets of a text's words and mark runs, with weights of unit length.

    The share of distinct words has a bucket as well, since noise repeats itself.
    """
    words = word_hashes(text or b"")
    marks = word_hashes(text or b"", _MARKS) + np.uint64(1)
    buckets, counts = np.unique(np.concatenate([words, marks]) >> np.uint64(48), return_counts=True)
    values = np.log1p(counts)
    norm = np.sqrt((values**2).sum()) or 1.0
    variety = int(10 * len(np.unique(words)) / len(words)) if len(words) else 11
    return (
        np.append(buckets.astype(np.int32), np.int32(BUCKETS + variety)),
        np.append(values / norm, 1.0).astype(np.float32),
    )


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass(frozen=True)
class GradeModel:
    """``grades`` in rising order, ``thresholds`` between them, and a weight per bucket."""

    grades: tuple[float, ...]
    thresholds: np.ndarray
    weights: np.ndarray

    def above(self, text: bytes | None) -> np.ndarray:
        """The probability of exceeding each grade but the last."""
        buckets, values = features(text)
        return _sigmoid(float(self.weights[buckets] @ values) - self.thresholds)

    def rate(self, text: bytes | None, wanted: float) -> tuple[float, float]:
        """The expected grade, and the probability of a grade of at least ``wanted``."""
        above = self.above(text)
        expected = self.grades[0] + float(above @ np.diff(self.grades))
        lower = sum(g < wanted for g in self.grades)
        tail = 1.0 if lower == 0 else 0.0 if lower == len(self.grades) else float(above[lower - 1])
        return expected, tail


def fit(grades: np.ndarray, buckets: list[np.ndarray], values: list[np.ndarray], steps: int = STEPS) -> GradeModel:
    """Fit weights and thresholds to rated texts by gradient steps on the likelihood (Adam)."""
    levels, target = np.unique(grades, return_inverse=True)
    n, n_cuts = len(grades), len(levels) - 1
    if n_cuts < 1:
        return GradeModel(tuple(float(g) for g in levels) or (0.0,), np.zeros(0), np.zeros(BUCKETS + 12))
    row = np.repeat(np.arange(n), [len(b) for b in buckets])
    column, value = np.concatenate(buckets), np.concatenate(values).astype(np.float64)
    share = np.array([(target > j).mean() for j in range(n_cuts)])
    cuts = np.log((1 - share) / share)
    # Steps between thresholds are kept as logarithms, so that they stay in order.
    x = np.concatenate([np.zeros(BUCKETS + 12), cuts[:1], np.log(np.maximum(np.diff(cuts), 1e-3))])
    first, second = np.zeros_like(x), np.zeros_like(x)
    own = np.arange(n)
    for step in range(1, steps + 1):
        weights, gaps = x[: BUCKETS + 12], np.exp(x[BUCKETS + 13 :])
        thresholds = x[BUCKETS + 12] + np.concatenate([[0], np.cumsum(gaps)])
        score = np.bincount(row, weights=weights[column] * value, minlength=n)
        above = np.ones((n, n_cuts + 2))
        above[:, 1:-1] = _sigmoid(score[:, None] - thresholds)
        above[:, -1] = 0
        slope = above * (1 - above)
        probability = np.maximum(above[own, target] - above[own, target + 1], 1e-12)
        by_score = -(slope[own, target] - slope[own, target + 1]) / probability / n
        by_cut = np.zeros((n, n_cuts + 2))
        by_cut[own, target] += slope[own, target] / probability / n
        by_cut[own, target + 1] -= slope[own, target + 1] / probability / n
        cut_sums = by_cut[:, 1:-1].sum(axis=0)
        later = np.cumsum(cut_sums[::-1])[::-1]
        gradient = np.concatenate(
            [
                np.bincount(column, weights=value * by_score[row], minlength=BUCKETS + 12) + PENALTY * weights,
                later[:1],
                later[1:] * gaps,
            ]
        )
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        x = x - RATE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    thresholds = x[BUCKETS + 12] + np.concatenate([[0], np.cumsum(np.exp(x[BUCKETS + 13 :]))])
    return GradeModel(tuple(float(g) for g in levels), thresholds, x[: BUCKETS + 12])


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [features(t.as_py()) for t in batch.column(1)]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array([b for b, _ in found], pa.list_(pa.int32())),
                pa.array([v for _, v in found], pa.list_(pa.float32())),
            ],
            ["grade", "buckets", "weights"],
        )


def train(docs: DataFrame, ratings: DataFrame, id_col: str = "doc_id", max_texts: int = MAX_TEXTS) -> GradeModel:
    """Learn from ``ratings(id, grade)`` of ``docs``; rows with a null id, grade or text are left out.

    From more than ``max_texts`` ratings, a hash of the id picks about so many, which
    bounds what is broadcast to find their texts and what reaches the driver: at most one
    pair of bucket and weight for each of 65,536 buckets and text. Without ratings, every
    text gets grade 0; with a single grade, that one.
    """
    rated = ratings.where(F.col(id_col).isNotNull() & F.col("grade").isNotNull())
    share = min(1.0, max_texts / max(1, rated.count()))
    draw = F.pmod(F.xxhash64(F.lit("quality"), F.col(id_col)), F.lit(1 << 20)) / (1 << 20)
    sample = stored(rated.where(draw < share).select(id_col, F.col("grade").cast("double").alias("grade")))
    texts = docs.where("text IS NOT NULL").select(id_col, F.col("text").cast("binary").alias("text"))
    joined = texts.join(F.broadcast(sample), id_col).select("grade", "text")
    table = joined.mapInArrow(_features, "grade double, buckets array<int>, weights array<float>").toArrow()
    if not len(table):
        return fit(np.empty(0), [], [])
    return fit(
        table["grade"].to_numpy(),
        [b.values.to_numpy() for b in table["buckets"]],
        [v.values.to_numpy() for v in table["weights"]],
    )


def rated(docs: DataFrame, model: GradeModel, wanted: float, id_col: str = "doc_id") -> DataFrame:
    """Per document: id, ``expected_grade``, ``tail_probability`` of at least ``wanted``, and ``selected``.

    A document is selected if it more likely reaches the wanted grade than not. Null
    texts are rated like empty ones. Repeated rows stay repeated.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("expected double, tail double")
    def rate(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.rate(t, wanted) for t in texts], columns=["expected", "tail"])

    found = docs.select(F.col(id_col), rate(F.col("text").cast("binary")).alias("r"))
    return found.select(
        id_col,
        F.col("r.expected").alias("expected_grade"),
        F.col("r.tail").alias("tail_probability"),
        (F.col("r.tail") >= MIN_PROBABILITY).alias("selected"),
    )


def combined_grade() -> Column:
    """0 to 2: a point for good quality, and one for a text that isn't toxic."""
    return F.col("quality") + 1 - F.col("toxic")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's expected grade, and whether it is worth selecting: more likely good and harmless than not."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    labels = read_table(spark, tables_dir, "labels")
    model = train(docs, labels.select("doc_id", combined_grade().alias("grade")))
    return rated(docs, model, wanted=2)
