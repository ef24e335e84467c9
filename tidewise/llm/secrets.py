"""Secrets in texts: a random forest tells real ones from look-alikes.

Candidates are values assigned to a name, and long unbroken strings with digits. Most of
them are harmless: checksums, identifiers, file names. A random forest, trained from
findings that people have labelled, sorts them out by the candidate itself (length,
character transitions, dictionary coverage), the path of its text and the words around.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewise.llm.storage import stored

DICTIONARY_WORDS = 20_000
CONTEXT_CHARS = 60
# Neighbouring words whose share of secrets is learned: the most frequent ones.
NEIGHBOURS = 10_000
PATH_SLOTS = 8
MIN_PROBABILITY = 0.5

_ASSIGNMENT = re.compile(r"""[A-Za-z_][\w.-]{0,40}["']?\s{0,3}(?::=|=>|[:=])\s{0,3}(?:["']([^\s"']{8,})["'])?""")
_UNQUOTED = re.compile(r"""[^\s"']+""")
_TRAILING = ",;.)]}"
_STRING = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])([A-Za-z0-9+/_=-]{16,})")
MIN_VALUE = 8
_RUNS = re.compile(r"[A-Za-z]+")
_CONTEXT_WORDS = re.compile(r"[^\W\d_]+")


def _kinds(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    return np.select(
        [(codes >= 97) & (codes <= 122), (codes >= 65) & (codes <= 90), (codes >= 48) & (codes <= 57)], [0, 1, 2], 3
    )


@dataclass(frozen=True)
class Words:
    """Ordinary words, and for words next to labelled findings the share of secrets there."""

    dictionary: frozenset[str]
    secret_share: dict[str, float]


def neighbours(before: str, after: str) -> list[str]:
    """The word before a candidate (often its name), then two more before it and the one after it."""
    left = _CONTEXT_WORDS.findall(before.lower())[-3:][::-1] or [""]
    return left + _CONTEXT_WORDS.findall(after.lower())[:1]


def features(value: str, before: str, after: str, path: str | None, known: Words) -> list[float]:
    """What the forest sees of a candidate."""
    kinds = _kinds(value)
    steps = np.bincount(kinds[:-1] * 4 + kinds[1:], minlength=16) / max(1, len(kinds) - 1)
    _, counts = np.unique(list(value), return_counts=True)
    share = counts / counts.sum()
    covered = 0
    for run in _RUNS.findall(value):
        parts = re.findall(r"[A-Z]?[a-z]+|[A-Z]+", run)
        covered += sum(len(p) for p in parts if len(p) > 2 and p.lower() in known.dictionary)
    name, *others = [known.secret_share.get(w, 0.5) for w in neighbours(before, after)]
    around = sum(others) / len(others) if others else 0.5
    place = np.zeros(PATH_SLOTS)
    for part in re.findall(r"[^\W_]+", (path or "").lower()):
        place[crc32(part.encode()) % PATH_SLOTS] = 1
    assigned = float(bool(re.search(r"[:=>]\s*[\"']?$", before)))
    entropy = float(-(share * np.log2(share)).sum())
    return [float(len(value)), entropy, covered / len(value), assigned, name, around, *steps, *place]


def dictionary_of(docs: DataFrame, size: int = DICTIONARY_WORDS) -> frozenset[str]:
    """The most frequent words of at least three letters in all texts, at most ``size``.

    Of words that are equally frequent, all or none are taken.
    """
    word = F.explode(F.regexp_extract_all(F.lower("text"), F.lit("[a-z]{3,32}"), F.lit(0))).alias("word")
    counts = stored(docs.select(word).groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    words, least = 0, None
    for n, of_n in sorted(counts.groupBy("n").count().collect(), reverse=True):
        words += of_n
        if words > size:
            break
        least = n
    return frozenset(r.word for r in counts.where(F.col("n") >= least).select("word").collect()) if least else frozenset()


def _secret_shares(labelled: DataFrame) -> dict[str, float]:
    """For the most frequent neighbouring words, the smoothed share of secrets among their findings."""
    near = F.explode(F.array_distinct(F.udf(neighbours, "array<string>", useArrow=False)("before", "after"))).alias("word")
    counts = labelled.select(near, F.col("is_secret").cast("int").alias("y")).groupBy("word")
    counts = counts.agg(F.count("y").alias("n"), F.sum("y").alias("secret")).orderBy(F.col("n").desc(), "word")
    return {r.word: (r.secret + 1) / (r.n + 2) for r in counts.limit(NEIGHBOURS).collect()}


def _features(spark: SparkSession, known: Words) -> Column:
    shared = spark.sparkContext.broadcast(known)

    @F.pandas_udf("array<double>")
    def extract(value: pd.Series, before: pd.Series, after: pd.Series, path: pd.Series) -> pd.Series:
        return pd.Series([features(*row, shared.value) for row in zip(value, before, after, path)])

    return extract("value", "before", "after", "path")


def train(
    labelled: DataFrame, dictionary: frozenset[str], trees: int = 40, depth: int = 8
) -> tuple[Words, RandomForestClassificationModel]:
    """The learned words and a forest from labelled findings ``(value, before, after, path, is_secret)``.

    ``before`` and ``after`` are the texts next to the value. Rows with a null or empty
    value, a null context or a null label are left out.
    """
    usable = labelled.where("length(value) > 0 AND before IS NOT NULL AND after IS NOT NULL AND is_secret IS NOT NULL")
    # A finding's own label must not reach its features, so the shares come from the other half.
    half = F.pmod(F.xxhash64("value", "before", "after"), F.lit(2))
    parts = []
    for own in (0, 1):
        known = Words(dictionary, _secret_shares(usable.where(half != own)))
        parts.append(usable.where(half == own).withColumn("features", array_to_vector(_features(labelled.sparkSession, known))))
    rows = stored(parts[0].unionByName(parts[1]).select("features", F.col("is_secret").cast("double").alias("label")))
    known = Words(dictionary, _secret_shares(usable))
    return known, RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=1).fit(rows)


def candidate_spans(text: str) -> list[tuple[int, int]]:
    """Where values assigned to names and long strings with digits start and end.

    Values may have any length. One without quotes reaches to the next space or quote; those
    of further assignments within it, such as a token in an address, each reach to the next
    assignment, so that a long chain of them stays as short as the text.
    """
    found, assigned = set(), []
    for match in _ASSIGNMENT.finditer(text):
        if match[1]:
            found.add(match.span(1))
        elif text[match.end() : match.end() + 1] not in ("", '"', "'"):
            assigned.append(match.span())
    run_end = 0
    for i, (_, start) in enumerate(assigned):
        if start < run_end:
            end = min(run_end, assigned[i + 1][0]) if i + 1 < len(assigned) else run_end
        else:
            run = _UNQUOTED.match(text, start)
            run_end = end = run.end() if run else start
        end -= len(text[start:end]) - len(text[start:end].rstrip(_TRAILING))
        if end - start >= MIN_VALUE:
            found.add((start, end))
    # Strings that are a value, or belong to its name, are no further candidates.
    covered = sorted(found | set(assigned))
    at, reach = 0, 0
    for match in _STRING.finditer(text):
        while at < len(covered) and covered[at][0] <= match.start():
            reach, at = max(reach, covered[at][1]), at + 1
        if match.start() >= reach:
            found.add(match.span())
    return sorted(found)


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows: list[tuple] = []
        for i, text in enumerate(batch.column(1).to_pylist()):
            for start, end in candidate_spans(text or ""):
                rows.append((i, start, end, text[start:end], text[max(0, start - CONTEXT_CHARS) : start], text[end : end + CONTEXT_CHARS]))
        if rows:
            at, start, end, value, before, after = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(at)),
                    batch.column(2).take(pa.array(at)),
                    pa.array(start, pa.int64()),
                    pa.array(end, pa.int64()),
                    pa.array(value, pa.string()),
                    pa.array(before, pa.string()),
                    pa.array(after, pa.string()),
                ],
                ["id", "path", "start", "end", "value", "before", "after"],
            )


def candidates(docs: DataFrame, id_col: str = "doc_id", path_col: str = "source") -> DataFrame:
    """Strings that may be secrets, with their place in code points and the text on both sides.

    One may lie within another, such as a token in an address.
    """
    texts = docs.select(F.col(id_col).alias("id"), "text", F.col(path_col).cast("string").alias("path"))
    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(
        _candidates, f"id {id_type}, path string, start bigint, end bigint, value string, before string, after string"
    )


def secrets(
    docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", path_col: str = "source", min_probability: float = MIN_PROBABILITY
) -> DataFrame:
    """Each likely secret: id, ``start``, ``end`` (exclusive, in code points) and ``probability``.

    Null and empty texts have none; a null path counts as unknown. Repeated rows give
    repeated findings. The secret itself isn't returned, so results can be shared.
    """
    known, forest = train(labelled, dictionary_of(docs))
    found = candidates(docs, id_col, path_col)
    rows = found.select("id", "start", "end", array_to_vector(_features(docs.sparkSession, known)).alias("features"))
    scored = forest.transform(rows).withColumn("p", vector_to_array("probability")[1])
    return scored.where(F.col("p") >= min_probability).select(
        F.col("id").alias(id_col), "start", "end", F.col("p").alias("probability")
    )
