"""Turn raw documents into a training mix: each stage filters or changes what the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewise.llm.decontamination import contaminated
from tidewise.llm.language_id import UNKNOWN, predicted, train_on_documents
from tidewise.llm.line_dedup import without_repeated_lines
from tidewise.llm.mixing import emitted, n_words
from tidewise.llm.near_duplicates import near_duplicates
from tidewise.llm.storage import stored
from tidewise.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
MIN_LANGUAGE_SCORE = 0.5
# A document with less than this share of its own words is a copy, and left whole for the search for near-duplicates.
MIN_OWN_WORDS = 0.25


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a known language, and fill in ``lang`` where it is missing.

    Texts that are null, hold no letter or are as likely in another language go.
    """
    model = train_on_documents(read_table(spark, sf_dir, "documents", ["doc_id", "text", "lang"]))
    found = docs.select(*COLUMNS, predicted(spark, model, F.col("text")).alias("found"))
    kept = found.where((F.col("found.lang_pred") != UNKNOWN) & (F.col("found.score") >= MIN_LANGUAGE_SCORE))
    return kept.select("doc_id", "text", F.coalesce("lang", "found.lang_pred").alias("lang"), "source", "n_chars")


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete runs of lines that occurred earlier; documents with nothing else go, and edited copies stay whole."""
    left = without_repeated_lines(docs.select(*COLUMNS), least=MIN_OWN_WORDS)
    left = left.where((F.col("removed_lines") == 0) | (n_words("text") > 0))
    return left.withColumn("n_chars", F.char_length("text").cast("bigint")).select(*COLUMNS)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the lowest id, and repeated rows once.

    Documents without an id are told apart by their texts, and come after all others.
    """
    key = F.struct(
        F.col("doc_id").isNull().alias("none"), F.coalesce("doc_id", F.lit(0)).alias("id"), F.xxhash64("text").alias("text")
    )
    keyed = docs.select(*COLUMNS, key.alias("key"))
    found = stored(near_duplicates(keyed.select("key", "text"), "key").groupBy("key", "kept").agg(F.count(F.lit(1)).alias("rows")))
    once = keyed.join(found.where("NOT kept OR rows > 1").select("key"), "key", "left_anti")
    repeated = keyed.join(found.where("kept AND rows > 1").select("key"), "key", "left_semi").dropDuplicates(["key"])
    return once.unionByName(repeated).select(*COLUMNS)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage of the benchmark."""
    # By text, so that documents without an id go as well.
    keyed = docs.select(*COLUMNS, F.xxhash64("text").alias("text_key"))
    leaks = contaminated(keyed.select("text_key", "text"), read_table(spark, sf_dir, "benchmark"), "text_key")
    return keyed.join(stored(leaks.select("text_key").distinct()), "text_key", "left_anti").select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out documents so that each source has its share of words."""
    return emitted(docs.select(*COLUMNS))


STAGES = [
    ("language ID", identify_languages),
    ("line dedup", remove_repeated_lines),
    ("near-duplicate removal", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each result stored before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
