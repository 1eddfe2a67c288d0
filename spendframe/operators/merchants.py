"""One name per merchant, although banks add store numbers, order codes and towns to it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendframe.functions.text import upper_text
from spendframe.operators.analysis import MERCHANT_KEY
from spendframe.operators.reports import money_sum

LEAST_WORDS = 2


def word_set(text: Column | str) -> Column:
    """Distinct runs of letters of the upper-cased text, in binary order."""
    return F.array_sort(F.array_distinct(F.regexp_extract_all(upper_text(text), F.lit(r"\p{L}+"), F.lit(0))))


def merchant_texts(ledger: DataFrame) -> DataFrame:
    """One row per merchant text: its word set, ledger rows and spend."""
    texts = ledger.groupBy(MERCHANT_KEY).agg(F.count(F.lit(1)).alias("rows"), money_sum().alias("total_amount"))
    return texts.withColumn("words", word_set(MERCHANT_KEY))


def name_merchants(texts: DataFrame) -> DataFrame:
    """Add merchant to the rows of merchant_texts, which should come from a written table.

    A text belongs to the smallest word set of two or more words that lies
    within its own; of equally small ones to the most frequent, then to the
    first by name. Texts with fewer words keep their own.
    """
    named = texts.withColumn("own", F.array_join("words", " "))
    sets = named.filter(F.size("words") >= LEAST_WORDS).groupBy("own", "words").agg(F.sum("rows").alias("rows"))
    smallest = _smallest_within(sets)
    merchant = F.coalesce("smallest", F.when(F.col("own") != "", F.col("own")), MERCHANT_KEY)
    return named.join(smallest, "own", "left").select(MERCHANT_KEY, merchant.alias("merchant"), "rows", "total_amount")


def _smallest_within(sets: DataFrame) -> DataFrame:
    """(own, smallest): for each word set the smallest one that lies within it.

    Each set is looked up under its rarest word only. A word that most sets
    hold is the rarest of hardly any, so frequent words make few candidates.
    Words travel alone; whole sets meet only where a candidate was found.
    """
    words = sets.select("own", F.explode("words").alias("word"))
    held = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    rarest = words.join(held, "word").groupBy("own").agg(F.min(F.struct("n", "word"))["word"].alias("word"))
    parts = sets.join(rarest, "own").select("word", F.col("own").alias("part"), F.col("words").alias("part_words"),
                                            F.col("rows").alias("part_rows"))
    found = words.join(parts, "word").join(sets.select("own", "words"), "own") \
        .filter(F.size(F.array_except("part_words", "words")) == 0)
    best = F.min(F.struct(F.size("part_words"), -F.col("part_rows"), F.col("part")))
    return found.groupBy("own").agg(best["part"].alias("smallest"))
