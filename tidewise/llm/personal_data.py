"""Personal data in texts: fixed formats, and identifiers found by their context.

Email addresses, IP addresses, card and phone numbers in their usual formats are
seeds. The words next to seeds form lexical patterns. Patterns and the identifiers
beside them make up a graph that is scored in rounds: a pattern scores by the share of
its identifiers that are known, an unknown identifier by its best pattern. Patterns
with a high score then name identifiers in formats that no rule knows, such as a phone
number without its country code after the word that usually stands before one.

All steps are SQL functions and DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewise.llm.storage import stored
from tidewise.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")

# A match starts at the end of the one before it or at the start of a run, so a long run
# of letters or digits is read once instead of once from each position.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# Any word with a digit, and the groups of digits after it.
IDENTIFIER = r"\+[0-9][\x20().0-9-]+[0-9]|(?:\G|(?<!\S))[^\s0-9]*+[0-9]\S*+(?:[\x20-][0-9]++)*+"

# A pattern counts from so many known identifiers, and names new ones from this score on.
MIN_SEEDS = 5
MIN_SCORE = 0.8
MIN_DIGITS = 6

_BLOCK = 256


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _valid(kind: str, found: Column) -> Column:
    """Whether a match is kept: the rules that a pattern can't express."""
    if kind == "ip":
        part = F.split(found, r"\.")
        return F.forall(part, lambda p: F.coalesce(F.ltrim(p, F.lit("0")).try_cast("int") <= 255, F.ltrim(p, F.lit("0")) == ""))
    if kind == "card":
        digits = _digits(found)
        return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(_digits(found)).between(9, 15)
    return F.lit(True)


def _with_places(items: Column) -> Column:
    """``items`` of ``found`` and the text ``before`` it, each with its ``start`` and ``end`` in code points.

    Lengths are added up within blocks of items, then the blocks are moved to their places:
    growing one long array item by item would copy it each time.
    """

    def add(state: Column, item: Column) -> Column:
        start = state["at"] + F.char_length(item["before"])
        end = start + F.char_length(item["found"])
        return F.struct(end.alias("at"), F.concat(state["ends"], F.array(end)).alias("ends"))

    def block(items: Column, first: Column) -> Column:
        none = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<bigint>").alias("ends"))
        return F.aggregate(F.slice(items, first + 1, F.lit(_BLOCK)), none, add)

    def move(state: Column, block: Column) -> Column:
        ends = F.transform(block["ends"], lambda end: end + state["at"])
        return F.struct((state["at"] + block["at"]).alias("at"), F.concat(state["blocks"], F.array(ends)).alias("blocks"))

    def ends(items: Column) -> Column:
        firsts = F.sequence(F.lit(0), F.greatest(F.size(items) - 1, F.lit(0)), F.lit(_BLOCK))
        none = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<array<bigint>>").alias("blocks"))
        return F.flatten(F.aggregate(F.transform(firsts, lambda first: block(items, first)), none, move)["blocks"])

    def placed(items: Column) -> Column:
        return F.zip_with(
            items,
            ends(items),
            lambda item, end: F.struct((end - F.char_length(item["found"])).alias("start"), end.alias("end"), item.alias("item")),
        )

    # As the only element of an array, the items are found once and not once for each use.
    return F.get(F.transform(F.array(items), placed), F.lit(0))


def matches(text: Column, pattern: str) -> Column:
    """All leftmost matches: ``start`` and ``end`` in code points, and ``item`` with the text ``found`` and those on both sides."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    before = F.zip_with(found, between, lambda m, b: F.struct(m.alias("found"), b.alias("before")))
    after = F.slice(between, F.lit(2), F.greatest(F.size(between), F.lit(0)))
    items = F.zip_with(before, after, lambda m, a: F.struct(m["found"].alias("found"), m["before"].alias("before"), a.alias("after")))
    return _with_places(F.filter(items, lambda m: m["found"].isNotNull()))


def format_spans(text: Column, kind: str) -> Column:
    """``array<struct<start, end>>`` of the valid matches of one kind; ``end`` is exclusive."""
    pattern = {"email": EMAIL, "ip": IP, "card": CARD, "phone": PHONE}[kind]
    needed = {"email": text.contains("@"), "phone": text.contains("+")}.get(kind, text.rlike("[0-9]"))
    kept = F.filter(matches(text, pattern), lambda m: _valid(kind, m["item"]["found"]))
    places = F.transform(kept, lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end")))
    return F.when(needed, places).otherwise(F.array().cast("array<struct<start:bigint,end:bigint>>"))


def _known_kind(found: Column) -> Column:
    """The kind of an identifier in a usual format; ``none`` if it has that form but fails its rules."""
    email, ip, card, phone = (
        found.rlike(r"^[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++\W*$"),
        found.rlike(r"^[0-9]++(?:\.[0-9]++){3}\W*$"),
        found.rlike(r"^[0-9](?:[\x20-]?[0-9])++\W*$") & (F.length(_digits(found)) >= 13),
        found.rlike(r"^\+"),
    )
    bare = F.regexp_replace(found, r"\W+$", "")
    return (
        F.when(email, "email")
        .when(ip, F.when(_valid("ip", bare), "ip").otherwise("none"))
        .when(card, F.when(_valid("card", found), "card").otherwise("none"))
        .when(phone, F.when(_valid("phone", found), "phone").otherwise("none"))
    )


def identifiers(texts: DataFrame) -> DataFrame:
    """Every word with a digit in ``texts(id, text_key, text)``: its place, neighbouring words and known kind."""
    found = texts.where(F.col("text").rlike("[0-9]")).select(
        "id", "text_key", F.explode(matches(F.col("text"), IDENTIFIER)).alias("m")
    )
    word = F.lower(F.regexp_extract("m.item.before", r"(\S+)\s*$", 1))
    following = F.lower(F.regexp_extract("m.item.after", r"^\s*(\S+)", 1))
    trimmed = F.regexp_replace("m.item.found", r"[^0-9A-Za-z)]+$", "")
    return found.select(
        "id",
        "text_key",
        F.col("m.start").alias("start"),
        (F.col("m.start") + F.char_length(trimmed)).alias("end"),
        trimmed.alias("instance"),
        F.array(F.concat(F.lit("before "), word), F.concat(F.lit("after "), following)).alias("patterns"),
        _known_kind(F.col("m.item.found")).alias("known"),
    ).where(F.col("known").isNotNull() | (F.length(_digits(F.col("instance"))) >= MIN_DIGITS))


def discovered(found: DataFrame) -> DataFrame:
    """``(instance, kind, score)`` of identifiers of unknown format that their context gives away.

    Identifiers that a round is sure of count as known in the next one, so they can make
    patterns that no identifier in a usual format stands beside. Rounds go on until one is
    sure of no further identifier.
    """
    edges = found.select(F.explode("patterns").alias("pattern"), "instance", "known")
    # Each identifier counts once per pattern, so a copied text doesn't make a pattern.
    edges = stored(edges.where(~F.col("pattern").isin("before ", "after ")).distinct())
    totals = edges.groupBy("pattern").agg(
        F.count(F.lit(1)).alias("all"),
        *[F.count_if(F.col("known") == k).alias(k) for k in KINDS],
        F.count_if(F.col("known").isNull()).alias("unknown"),
    )
    # Others can't reach the needed number in any round.
    totals = stored(totals.where((F.col("all") >= MIN_SEEDS) & (F.col("unknown") > 0)))
    unknown = stored(edges.where("known IS NULL").join(totals.select("pattern", "all"), "pattern").drop("known"))
    kinds = F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("sure")) for k in KINDS])).alias("k")
    seeds = totals.select("pattern", "all", kinds).select("pattern", "all", "k.kind", "k.sure").where("sure > 0")
    seeds = seeds.withColumn("weight", F.col("sure").cast("double"))
    support, sure, before = seeds, 0, -1
    while True:
        patterns = support.where(F.col("sure") >= MIN_SEEDS).select("pattern", "kind", (F.col("weight") / F.col("all")).alias("score"))
        scored = unknown.join(patterns, "pattern")
        if sure == before:
            break
        instances = stored(scored.groupBy("instance", "kind").agg(F.max("score").alias("score")).where("score >= 0.5"))
        sure, before = instances.where(F.col("score") >= MIN_SCORE).count(), sure
        gained = unknown.join(instances, "instance").groupBy("pattern", "all", "kind").agg(
            F.count_if(F.col("score") >= MIN_SCORE).alias("sure"),
            F.sum(F.when(F.col("score") >= MIN_SCORE, 1.0).otherwise(F.col("score"))).alias("weight"),
        )
        support = seeds.unionByName(gained).groupBy("pattern", "all", "kind").agg(
            F.sum("sure").alias("sure"), F.sum("weight").alias("weight")
        )
    best = scored.groupBy("instance").agg(F.max(F.struct("score", "kind")).alias("best"))
    return best.where(F.col("best.score") >= MIN_SCORE).select("instance", "best.kind", "best.score")


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: id, spans of each kind in a usual format, and ``extra`` spans found by context.

    A span is ``(start, end)`` in code points, ``end`` exclusive. Matches of a kind don't
    overlap, and invalid ones (an IP part over 255, a wrong card checksum, too few or many
    digits) are dropped. Null texts count as empty. Repeated rows stay repeated. Other
    columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    found = stored(identifiers(texts))
    unknown = found.where("known IS NULL").join(discovered(found), "instance")
    extra = unknown.groupBy("id", "text_key").agg(F.collect_set(F.struct("kind", "start", "end")).alias("extra"))
    extra = stored(extra.withColumnRenamed("id", "extra_id").withColumnRenamed("text_key", "extra_key"))
    base = texts.select("id", "text_key", *[format_spans(F.col("text"), k).alias(k) for k in KINDS])
    same = F.col("id").eqNullSafe(F.col("extra_id")) & (F.col("text_key") == F.col("extra_key"))
    none = F.array().cast("array<struct<kind:string,start:bigint,end:bigint>>")
    return base.join(extra, same, "left").select(
        F.col("id").alias(id_col), *KINDS, F.coalesce("extra", none).alias("extra")
    )


def _written(spans: Column) -> Column:
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how much personal data of each kind it has, and where.

    ``base_sha256`` is a checksum over the places of the usual formats; ``spans`` also
    has those found by context. Both list ``kind:start:end`` by kind, then start.
    """
    found = personal_data(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))

    def of_kind(kind: str) -> Column:
        return F.transform(kind, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))

    def with_extra(kind: str) -> Column:
        # A span that overlaps one in a usual format is that one again.
        new = F.filter(
            "extra",
            lambda e: (e["kind"] == kind) & ~F.exists(F.col(kind), lambda s: (s["start"] < e["end"]) & (e["start"] < s["end"])),
        )
        return F.array_sort(F.concat(of_kind(kind), new))

    return found.select(
        "doc_id",
        *[F.size(k).cast("bigint").alias(f"n_{k}") for k in KINDS],
        F.sha2(_written(F.concat(*[of_kind(k) for k in KINDS])).cast("binary"), 256).alias("base_sha256"),
        _written(F.concat(*[with_extra(k) for k in KINDS])).alias("spans"),
    )
