"""Documents that contain benchmark passages, found with spaced seeds.

A spaced seed is a fixed mask over ten neighbouring words that ignores some of
them, so a passage with replaced words still shares hashes with the benchmark item.
Hits of one document and item that lie on one diagonal (document position less item
position) are alignments without gaps. Each hit proves the equality of the words
that its mask looks at; the alignment counts if enough item words are proven equal.

Items too short for the masks are looked for as a whole. Seeds that many items have in
common come from instructions. A document with an instruction is reported with one of
these items, and not with each.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewise.llm.storage import stored
from tidewise.llm.words import sequence_hashes, word_hashes
from tidewise.sources.tables import read_table

# Word offsets that each mask compares. The first ignores every third word.
MASKS = ((0, 1, 3, 4, 6, 7, 9), (0, 1, 2, 4, 7, 8, 9), (0, 2, 3, 4, 5, 8, 9))
SPAN = 10
# Shorter items, from so many words on, must occur word by word.
MIN_WORDS = 5
ALL_MASKS = (*MASKS, *[tuple(range(n)) for n in range(MIN_WORDS, SPAN)])
# Passages that more different items share are looked for once, not once for each item.
MAX_SHARING = 10
OVERLAP_WORDS = 13
OVERLAP_SHARE = 0.8
# A fixed-size filter keeps document positions that can't match from leaving their task.
FILTER_BITS = 1 << 24

# ASCII punctuation and digits' neighbours split words; other scripts' bytes belong to words.
_LETTERS = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
# Scripts without spaces between words: each character is a word. Only texts with such leading bytes are looked at.
_MAY_LACK_SPACES = re.compile(rb"[\xe0-\xe9\xef\xf0]")
_WITHOUT_SPACES = re.compile("([\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff])")


def _words(text: bytes | None) -> np.ndarray:
    text = text or b""
    if _MAY_LACK_SPACES.search(text):
        text = _WITHOUT_SPACES.sub(r" \1 ", text.decode("utf-8", "replace")).encode()
    return word_hashes(text, _LETTERS)


def _seeds(words: np.ndarray, masks: Iterable[int]) -> Iterator[tuple[int, np.ndarray]]:
    for number in masks:
        # The mask's number is part of the hash, so masks never match each other.
        yield number, sequence_hashes(words + np.uint64(number), ALL_MASKS[number])


def _masks_for(n_words: int) -> Iterable[int]:
    """The masks that look for an item of so many words."""
    if n_words >= SPAN:
        return range(len(MASKS))
    return [len(MASKS) + n_words - MIN_WORDS] if n_words >= MIN_WORDS else []


def _slots(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return seeds % np.uint64(FILTER_BITS), (seeds >> np.uint64(32)) % np.uint64(FILTER_BITS)


def _item_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for item, text in zip(batch.column(0), batch.column(1)):
            words = _words(text.as_py())
            n_words = len(words)
            for number, seeds in _seeds(words, _masks_for(n_words)):
                n = len(seeds)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([item.as_py()] * n, batch.column(0).type),
                        pa.array(np.full(n, n_words, dtype=np.int32)),
                        pa.array(np.full(n, number, dtype=np.int32)),
                        pa.array(np.arange(n, dtype=np.int32)),
                        pa.array(seeds.view(np.int64)),
                        pa.array(np.full(n, words.sum(dtype=np.uint64).view(np.int64))),
                    ],
                    ["item", "item_words", "mask", "item_pos", "seed", "item_key"],
                )


def _filter_bits(seeds: DataFrame) -> np.ndarray:
    """The filter as bytes; at most ``FILTER_BITS / 64`` rows reach the driver."""
    both = F.explode(F.array(F.expr(f"seed & {FILTER_BITS - 1}"), F.expr(f"shiftrightunsigned(seed, 32) & {FILTER_BITS - 1}")))
    words = seeds.select(both.alias("slot")).groupBy(F.expr("slot div 64").alias("word"))
    table = words.agg(F.expr("bit_or(shiftleft(1L, cast(slot % 64 as int)))").alias("bits")).toArrow()
    out = np.zeros(FILTER_BITS // 64, dtype=np.int64)
    out[table["word"].to_numpy()] = table["bits"].to_numpy()
    return out.view(np.uint8)


def _proven() -> Column:
    """The item's word positions that a seed looks at."""
    masks = F.array(*[F.array(*[F.lit(o) for o in m]) for m in ALL_MASKS])
    return F.transform(masks[F.col("mask")], lambda o: o + F.col("item_pos"))


def _matched(which: Column | None = None) -> Column:
    """How many of the item's words the seeds prove, or those for which ``which`` holds."""
    # Bounded by the item's length and the number of masks.
    return F.size(F.array_distinct(F.flatten(F.collect_set(_proven() if which is None else F.when(which, _proven())))))


def _needed(words: str) -> Column:
    return F.least(F.lit(OVERLAP_WORDS), F.ceil(F.col(words) * OVERLAP_SHARE))


def _by_sharing(seeds: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``seeds`` to look for in all documents, and those that many different items share.

    The first hold each item's ``own`` seeds, and shared ones of one item for all that have the
    same ones in the same places. ``own_words`` counts the item's words outside shared passages.
    """
    many = seeds.groupBy("seed").agg(F.countDistinct("item_key").alias("items")).where(F.col("items") > MAX_SHARING)
    many = stored(many.select("seed"))
    own, shared = seeds.join(many, "seed", "left_anti"), stored(seeds.join(many, "seed", "left_semi"))

    def covered(part: DataFrame, name: str) -> DataFrame:
        return part.groupBy("item").agg(F.array_distinct(F.flatten(F.collect_set(_proven()))).alias(name))

    left = covered(own, "own").join(covered(shared, "cut"), "item").select("item", F.size(F.array_except("own", "cut")).alias("left"))
    own = own.join(left, "item", "left").withColumn("own_words", F.coalesce("left", "item_words")).drop("left")
    # Items whose shared words are too few for a match can't be found by them alone.
    places = F.sort_array(F.collect_set(F.struct("item_pos", "seed")))
    passages = shared.groupBy("item", "item_words").agg(places.alias("places"), _matched().alias("words")).where(F.col("words") >= _needed("item_words"))
    moved = F.transform("places", lambda p: F.struct((p["item_pos"] - F.col("places")[0]["item_pos"]).alias("at"), p["seed"].alias("seed")))
    first = passages.groupBy(moved.alias("passage"), _needed("item_words").alias("needed")).agg(F.min("item").alias("item"))
    once = shared.join(first.select("item").distinct(), "item", "left_semi").withColumn("own_words", F.col("item_words"))
    columns = ["item", "item_words", "own_words", "mask", "item_pos", "seed"]
    return own.select(*columns, F.lit(True).alias("own")).unionByName(once.select(*columns, F.lit(False).alias("own"))), shared


def contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", item_col: str = "item_id") -> DataFrame:
    """``(id, item, matched_words)`` for every document that contains a passage of a benchmark item.

    A passage counts from 13 equal words in place, or 80% of the item where that is
    less; words in between may be replaced. Items of five to nine words must occur as they
    are; shorter and null ones match nothing. A passage that more than ten different items
    share is reported with the first of them only, unless the document also has words of
    the others; 80% of an item's own words are enough. Case and punctuation don't matter. In
    scripts without spaces, each character is a word. Documents that
    share an id are judged together, and so are those with a null id. Repeated rows
    change nothing. Both tables have their text in ``text``; other columns are ignored.
    """
    items = benchmark.select(F.col(item_col).alias("item"), F.col("text").cast("binary").alias("text"))
    item_type = items.schema["item"].dataType.simpleString()
    seeds = stored(
        items.mapInArrow(
            _item_seeds, f"item {item_type}, item_words int, mask int, item_pos int, seed bigint, item_key bigint"
        ).distinct()
    )
    used = sorted(r.mask for r in seeds.select("mask").distinct().collect())
    filter_bits = docs.sparkSession.sparkContext.broadcast(_filter_bits(seeds))

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = filter_bits.value
        for batch in batches:
            rows, at, found = [], [], []
            for row, text in enumerate(batch.column(1)):
                for _, s in _seeds(_words(text.as_py()), used):
                    a, b = _slots(s)
                    maybe = (bits[a >> np.uint64(3)] >> (a & np.uint64(7)).astype(np.uint8)) & 1
                    keep = np.flatnonzero(maybe)
                    b = b[keep]
                    keep = keep[(bits[b >> np.uint64(3)] >> (b & np.uint64(7)).astype(np.uint8)) & 1 == 1]
                    rows.append(np.full(len(keep), row))
                    at.append(keep)
                    found.append(s[keep])
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(np.concatenate(rows))),
                        pa.array(np.concatenate(at).astype(np.int64)),
                        pa.array(np.concatenate(found).view(np.int64)),
                    ],
                    ["id", "pos", "seed"],
                )

    texts = docs.select(F.col(id_col).alias("id"), F.col("text").cast("binary").alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    hit = stored(texts.mapInArrow(hits, f"id {id_type}, pos bigint, seed bigint"))
    sought, shared = _by_sharing(seeds)
    diagonal = (F.col("pos") - F.col("item_pos")).alias("diagonal")
    columns = ["id", "item", "item_words", "own_words", "diagonal", "mask", "item_pos", "own"]
    found = stored(hit.join(stored(sought), "seed").select("*", diagonal).select(*columns))
    # Where a document has an item's own words, the shared ones beside them count as well.
    near = found.where("own").select("id", F.col("item").alias("near"), "item_words", "own_words", "diagonal").distinct()
    beside = near.join(shared.drop("item_words"), F.col("near").eqNullSafe(F.col("item"))).withColumn("own", F.lit(False)).alias("b")
    same = F.expr("b.id <=> h.id AND b.seed = h.seed AND b.diagonal + b.item_pos = h.pos")
    found = found.unionByName(beside.join(hit.alias("h"), same, "left_semi").select(*columns))
    aligned = found.groupBy("id", "item", "item_words", "own_words", "diagonal").agg(
        _matched().alias("matched"), _matched(F.col("own")).alias("own_matched")
    )
    return (
        aligned.where((F.col("matched") >= _needed("item_words")) | (F.col("own_matched") >= _needed("own_words")))
        .groupBy("id", "item")
        .agg(F.max("matched").alias("matched_words"))
        .select(F.col("id").alias(id_col), F.col("item").alias(item_col), "matched_words")
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with passages of benchmark items."""
    return contaminated(
        read_table(spark, tables_dir, "documents", ["doc_id", "text"]), read_table(spark, tables_dir, "benchmark")
    )
