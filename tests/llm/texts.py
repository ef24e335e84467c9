"""Invented texts for the tests of the corpus operators."""

import random

DOCS = "doc_id bigint, text string, lang string, source string, id string, key string"


def words(seed: int, n: int, vocabulary: int = 5000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def docs(spark, texts: dict[int | None, str | None] | list[tuple], source: str | None = "a"):
    """Documents with two extra columns whose names the operators use inside."""
    pairs = texts.items() if isinstance(texts, dict) else texts
    return spark.createDataFrame([(i, t, "xx", source, "extra", "extra") for i, t in pairs], DOCS)
