"""Mixing sources to target weights by repeating or thinning out their documents.

Each source gets a target number of words from its weight. Its repetition rate is
the target over its own words. A document is taken ``floor(rate)`` times, and once
more if its seeded hash falls below the rest of the rate. The cut for that draw is
set on the source's own hash histogram, so that the words taken come close to the
target even where a few long documents hold much of a source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewise.llm.storage import stored
from tidewise.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
MAX_REPEATS = 3
DRAW_BINS = 4096


def n_words(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("bigint")


def _draw(id_col: str, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(DRAW_BINS)).cast("int")


def targets(sources: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``sources(source, source_size, weight)`` with ``target``: words to take from each.

    The targets share the total size by weight. None exceeds ``max_repeats`` times the
    source's size; what it leaves is shared by the others by weight. Sources in order of
    size over weight reach that limit one after another, so running sums find all
    targets without repetition. There is one row per source, so one task sorts them.
    """
    before = Window.orderBy(F.col("source_size") / F.col("weight"), "weight", "source").rowsBetween(
        Window.unboundedPreceding, -1
    )
    whole = Window.partitionBy()
    rest = F.sum("source_size").over(whole) - F.coalesce(F.sum("source_size").over(before), F.lit(0)) * max_repeats
    rest_weight = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    steps = sources.select("*", (rest / rest_weight).alias("unit"), (F.col("source_size") * max_repeats).alias("most"))
    full = F.col("unit") * F.col("weight") >= F.col("most")
    # All sources after the last full one share alike: by the first unit that fills no source.
    unit = F.min(F.when(~full, F.struct(F.col("source_size") / F.col("weight"), "weight", "source", "unit"))).over(whole)
    return steps.select(
        *sources.columns, F.when(full, F.col("most")).otherwise(unit["unit"] * F.col("weight")).cast("double").alias("target")
    )


def cyclic_weights(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Weights given in turn to sources in code point order, null last."""
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.array(*[F.lit(w) for w in weights])[order % len(weights)])


def mix_plan(docs: DataFrame, weigh=cyclic_weights, id_col: str = "doc_id", seed: int = 1) -> DataFrame:
    """Per source: ``source_size``, ``target``, whole ``repeats`` and the ``cut`` of the draw for one more.

    ``weigh`` adds a ``weight`` column to ``(source, source_size)`` rows.
    """
    bins = stored(
        docs.select("source", _draw(id_col, seed).alias("bin"), n_words("text").alias("size"))
        .groupBy("source", "bin")
        .agg(F.sum("size").alias("size"))
    )
    sources = weigh(bins.groupBy("source").agg(F.sum("size").alias("source_size")))
    rate = F.least(F.lit(float(MAX_REPEATS)), F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)))
    rates = targets(sources).withColumn("rate", rate).withColumn("repeats", F.floor("rate").cast("int"))
    # At most DRAW_BINS rows per source: find the bin edge with the words nearest to what is still missing.
    wanted = (F.col("rate") - F.col("repeats")) * F.col("source_size")
    so_far = F.sum("size").over(Window.partitionBy("b.source").orderBy("bin"))
    edges = (
        bins.alias("b")
        .join(rates.alias("r"), F.col("b.source").eqNullSafe(F.col("r.source")))
        .select("r.*", (F.col("bin") + 1).alias("edge"), F.abs(so_far - wanted).alias("miss"), wanted.alias("wanted"))
    )
    best = edges.groupBy("source", "source_size", "target", "repeats", "wanted").agg(
        F.min(F.struct("miss", "edge")).alias("best")
    )
    # Taking none may be nearest.
    cut = F.when(F.col("best.miss") < F.col("wanted"), F.col("best.edge")).otherwise(0)
    return best.select("source", "source_size", "target", "repeats", cut.alias("cut"))


def mixed(docs: DataFrame, weigh=cyclic_weights, id_col: str = "doc_id", seed: int = 1) -> DataFrame:
    """Per document: id, ``size`` in words, ``source_size``, ``target``, ``copies`` and ``taken`` words.

    The same rows and seed give the same mix. No document is taken more than three
    times. Null texts count no words; rows of a null source form a source of their own;
    rows that repeat an id are drawn together. Needs columns ``source`` and ``text``;
    others are ignored.
    """
    plan = stored(mix_plan(docs, weigh, id_col, seed))
    sized = docs.select(F.col(id_col), F.col("source").alias("s"), _draw(id_col, seed).alias("bin"), n_words("text").alias("size"))
    copies = F.col("repeats") + (F.col("bin") < F.col("cut")).cast("int")
    return sized.join(plan, F.col("s").eqNullSafe(F.col("source"))).select(
        id_col, "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken")
    )


def emitted(docs: DataFrame, weigh=cyclic_weights, id_col: str = "doc_id", seed: int = 1) -> DataFrame:
    """``docs`` with every row repeated as often as the mix takes it, and no further columns."""
    plan = stored(mix_plan(docs, weigh, id_col, seed)).select(F.struct("source", "repeats", "cut").alias("mix_plan"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), _draw(id_col, seed).alias("mix_bin"))
    copies = F.col("mix_plan.repeats") + (F.col("mix_bin") < F.col("mix_plan.cut")).cast("int")
    return (
        rows.join(plan, F.col("doc.source").eqNullSafe(F.col("mix_plan.source")))
        .select("doc", F.explode(F.array_repeat(F.lit(0), copies)).alias("copy"))
        .select("doc.*")
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of all documents: how often each is taken, and its source's target."""
    return mixed(read_table(spark, tables_dir, "documents", ["doc_id", "source", "text"]))
