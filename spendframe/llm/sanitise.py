"""Find personal data and the terms that give it away, in SQL functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendframe.llm.common import broadcast_if_small, staged

#: Kinds of personal data in the order of results, with what a text must hold and the pattern.
#: A match starts where the last one ended or at the start of a run, which any leftmost match does;
#: groups never give back what they took, so long runs of digits or letters cost linear time.
KINDS = {
    "email": ("@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    "ip": (".", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    "card": ("", r"[0-9]++(?:[\x20-][0-9]++)*+"),
    "phone": ("+", r"\+[0-9][\x20().0-9-]+[0-9]"),
}
SMALL_NUMBER = r"^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"
NOT_LETTERS = r"[^\p{L}]+"
#: Terms sent to every task at most; a longer list is joined by shuffling.
SMALL_TERMS = 1_000_000
#: One in so many texts is searched first for common terms.
COUNTED_FIRST = 16
#: Matches whose spans are put together at once.
CHUNK = 256
SPAN = "array<struct<start: bigint, end: bigint, value: string>>"


def matches(text: Column, pattern: Column, valid: Callable[[Column], Column]) -> Column:
    """(start, end, value) of valid matches from left to right, in code points, end exclusive.

    The spans of CHUNK matches at a time are put together first: each added
    span copies the list it is added to.
    """
    found, between = F.regexp_extract_all(text, pattern, F.lit(0)), F.split(text, pattern, -1)
    pairs = F.zip_with(found, F.slice(between, F.lit(1), F.size(found)), lambda v, g: F.struct(
        v.alias("value"), F.length(g).cast("bigint").alias("gap"), valid(v).alias("ok")))

    def step(s: Column, m: Column) -> Column:
        begin = s["at"] + m["gap"]
        end = begin + F.length(m["value"])
        span = F.struct(begin.alias("start"), end.alias("end"), m["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(m["ok"], F.concat(s["spans"], F.array(span))).otherwise(s["spans"]).alias("spans"))

    def chunk(s: Column, i: Column) -> Column:
        start = F.struct(s["at"].alias("at"), F.array().cast(SPAN).alias("spans"))
        done = F.aggregate(F.slice(s["pairs"], i * CHUNK + 1, F.lit(CHUNK)), start, step)
        return F.struct(done["at"].alias("at"), F.concat(s["chunks"], F.array(done["spans"])).alias("chunks"), s["pairs"].alias("pairs"))

    begin = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(f"array<{SPAN}>").alias("chunks"), pairs.alias("pairs"))
    return F.aggregate(F.sequence(F.lit(0), F.floor(F.size(found) / CHUNK).cast("int")), begin, chunk, lambda s: F.flatten(s["chunks"]))


def luhn(digits: Column) -> Column:
    """Whether a digit string passes the Luhn check."""
    back = F.reverse(digits)

    def worth(i: Column) -> Column:
        d = F.substring(back, i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, d).otherwise(F.when(d > 4, 2 * d - 9).otherwise(2 * d))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda n, i: n + worth(i)) % 10 == 0


def valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, r"[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda p: p.rlike(SMALL_NUMBER))
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), luhn(digits)).otherwise(False)
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def personal_data(text: Column, kind: str) -> Column:
    """Spans of one kind; matches that fail its check are dropped."""
    hint, pattern = KINDS[kind]
    there = F.contains(text, F.lit(hint)) if hint else text.rlike("[0-9]")
    found = matches(text, F.lit(pattern), lambda value: valid(kind, value))
    return F.when(there, found).otherwise(F.array().cast(SPAN))


def words(text: Column) -> Column:
    """The different words of a text; those inside e-mail addresses don't count."""
    hint, pattern = KINDS["email"]
    plain = F.when(F.contains(text, F.lit(hint)), F.regexp_replace(text, pattern, " ")).otherwise(text)
    return F.filter(F.array_distinct(F.split(plain, NOT_LETTERS)), lambda w: F.length(w) > 2)


def disclosing_terms(docs: DataFrame, base: DataFrame, support: int = 3, threshold: float = 0.5) -> DataFrame:
    """(doc_id, terms): words of each document that give a protected value away.

    A term is a word of three letters or more, anywhere in the text. It
    discloses a value if, of all texts with the term, a share of `threshold`
    or more hold the value, that is if knowing the term leaves at most
    log2(1 / threshold) bits open. `support` texts must hold both. Copies of a
    text count once. The same share must hold among the texts with protected
    values, which rules out common words before the corpus is searched.
    """
    held = base.select(F.xxhash64("text").alias("copy"), F.explode(F.concat(*KINDS)).alias("m"))
    held = staged(held.select("copy", F.xxhash64(F.lower("m.value")).alias("value")).distinct())
    often = held.groupBy("value").agg(F.count("*").alias("n")).where(F.col("n") >= support)
    held = held.join(often, "value").groupBy("copy").agg(F.collect_list(F.struct("value", "n")).alias("held"))
    texts = base.select(F.xxhash64("text").alias("copy"), "text").dropDuplicates(["copy"])
    texts = staged(texts.join(broadcast_if_small(staged(held)), "copy").withColumn("most", F.array_max(F.transform("held", lambda v: v["n"]))))
    near = texts.select("held", "most", F.explode(words(F.col("text"))).alias("term"))
    beside = near.groupBy("term").agg(F.count("*").alias("beside"), F.max("most").alias("most"))
    beside = beside.where((F.col("beside") >= support) & (F.col("most") >= threshold * F.col("beside"))).drop("most")
    pairs = near.drop("most").join(broadcast_if_small(staged(beside)), "term").select(
        "term", "beside", F.explode(F.filter("held", lambda v: v["n"] >= threshold * F.col("beside"))["value"]).alias("value")
    )
    together = pairs.groupBy("term", "value").agg(F.count("*").alias("together"), F.first("beside").alias("beside"))
    together = together.where((F.col("together") >= support) & (F.col("together") >= threshold * F.col("beside")))
    terms = staged(together.groupBy("term").agg(F.max("together").alias("together")))
    if terms.count() <= SMALL_TERMS:
        terms = F.broadcast(terms)
    said = docs.where("doc_id IS NOT NULL").select("doc_id", F.xxhash64("text").alias("copy"), F.explode(words(F.col("text"))).alias("term"))
    said = staged(said.join(terms, "term"))
    # a term that a part of the texts shows to be too common need not be counted in all of them
    part = said.where(F.col("copy") % COUNTED_FIRST == 0).select("term", "together", "copy").distinct()
    common = part.groupBy("term", "together").agg(F.count("copy").alias("documents"))
    common = staged(common.where(F.col("together") < threshold * F.col("documents")).select("term"))
    spread = said.join(broadcast_if_small(common), "term", "left_anti").select("term", "together", "copy").distinct().groupBy("term", "together").agg(F.count("copy").alias("documents"))
    telling = staged(spread.where(F.col("together") >= threshold * F.col("documents")).select("term"))
    return said.join(broadcast_if_small(telling), "term").groupBy("doc_id").agg(F.sort_array(F.collect_set("term")).alias("terms"))


def find_personal_data(docs: DataFrame, **thresholds) -> DataFrame:
    """docs' doc_id and text with a column of spans per kind, `term` for disclosing terms included.

    Spans have start, end (code points, end exclusive) and value. A null text
    is empty. A row without doc_id has no terms; rows that repeat a doc_id
    share theirs.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    base = rows.withColumns({kind: personal_data(F.col("text"), kind) for kind in KINDS})
    holders = staged(base.where(" OR ".join(f"size({kind}) > 0" for kind in KINDS)))
    terms = broadcast_if_small(staged(disclosing_terms(rows, holders, **thresholds)))
    pattern = F.concat(
        F.lit(r"(?<!\p{L})(?:"), F.array_join("terms", "|"), F.lit(r")(?!\p{L})")  # terms are letters only
    )
    found = F.when(F.col("terms").isNull(), F.array().cast(SPAN)).otherwise(
        matches(F.col("text"), pattern, lambda value: F.lit(True)))
    return base.join(terms, "doc_id", "left").withColumn("term", found).drop("terms")


def sanitised(found: DataFrame) -> Column:
    """The text with each span generalised to its kind in brackets; terms are removed."""

    def marked(kind: str) -> Column:
        put = F.lit("" if kind == "term" else f"[{kind}]").alias("put")
        return F.transform(kind, lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"), put))

    spans = F.concat(*map(marked, (*KINDS, "term")))
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("out"))

    def step(s: Column, m: Column) -> Column:
        gap = F.substring("text", (s["at"] + 1).cast("int"), (m["start"] - s["at"]).cast("int"))
        return F.when(m["start"] < s["at"], F.struct(F.greatest(s["at"], m["end"]).alias("at"), s["out"].alias("out"))).otherwise(
            F.struct(m["end"].alias("at"), F.concat(s["out"], gap, m["put"]).alias("out"))
        )

    return F.aggregate(F.sort_array(spans), start, step, lambda s: F.concat(s["out"], F.substring("text", (s["at"] + 1).cast("int"), F.length("text"))))


def span_report(found: DataFrame) -> DataFrame:
    """Counts per kind, all spans as text (kind:start:end), and the digest of those that aren't terms."""

    def listed(kinds: list[str]) -> Column:
        def each(kind: str) -> Column:
            return F.transform(kind, lambda m: F.concat(F.lit(f"{kind}:"), m["start"], F.lit(":"), m["end"]))

        return F.array_join(F.concat(*map(each, kinds)), ",")

    return found.select(
        "doc_id",
        *[F.size(k).cast("bigint").alias(f"n_{k}") for k in KINDS],
        F.sha2(listed(list(KINDS)).cast("binary"), 256).alias("base_sha256"),
        listed([*KINDS, "term"]).alias("spans"),
    )
