"""What users' earlier labels teach: labels for known merchants, and words worth a keyword rule."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendframe.functions.rules import (
    DEFAULT_GROUPS, DEFAULT_RULES, UNCATEGORIZED, GroupMap, KeywordRules, group_of, keyword_match,
)
from spendframe.functions.text import collapse_ws, has_text, strip_ws, upper_text
from spendframe.operators.analysis import MERCHANT_KEY
from spendframe.operators.joins import join_spread
from spendframe.operators.lines import LINE_KEY


def merchant_key(text: Column | str) -> Column:
    """Merchant text without differences of case and spacing."""
    return upper_text(collapse_ws(text))


def _labelled(labelled: DataFrame) -> DataFrame:
    return labelled.filter(has_text("description_clean") & has_text("category")).select(
        "description_clean", strip_ws("category").alias("label"))


def merchant_labels(labelled: DataFrame) -> DataFrame:
    """(merchant, label): the label that users gave a merchant most often; ties go to the first by name.

    Rows that say 'Uncategorized' teach nothing. Rows are counted per merchant
    and label first, so a frequent merchant is combined inside each task.
    """
    told = _labelled(labelled).filter(F.upper("label") != UNCATEGORIZED.upper())
    counts = told.groupBy(merchant_key("description_clean").alias("merchant"), "label").agg(F.count(F.lit(1)).alias("n"))
    first = F.min(F.struct((-F.col("n")).alias("fewer"), "label"))
    return counts.groupBy("merchant").agg(first["label"].alias("label"))


def label_from_history(ledger: DataFrame, merchants: DataFrame, groups: GroupMap = DEFAULT_GROUPS) -> DataFrame:
    """Ledger rows with label_source; rows that no rule and no bank labelled take their merchant's label.

    label_source: rule, bank, history or none.
    """
    known = F.when(F.col("matched_category").isNotNull(), "rule").when(F.col("existing_category").isNotNull(), "bank")
    asked = ledger.withColumn("label_source", known).withColumn(
        "merchant", F.when(F.col("label_source").isNull(), merchant_key(MERCHANT_KEY)))
    found = join_spread(asked, merchants, "merchant", LINE_KEY)
    new = F.col("label").isNotNull()
    return found.withColumns({
        "label_source": F.coalesce("label_source", F.when(new, "history").otherwise("none")),
        "category": F.coalesce("label", "category"),
        "category_group": F.when(new, group_of("label", groups)).otherwise(F.col("category_group")),
    }).drop("merchant", "label")


def keyword_suggestions(labelled: DataFrame, rules: KeywordRules = DEFAULT_RULES, least_rows: int = 20,
                        least_share: int = 80) -> DataFrame:
    """Words of rows that no rule matches and that nearly always carry one label.

    A word is a run of three or more letters, upper-cased. share is the part of
    the word's rows with its most frequent label, least_share percent at least.
    """
    texts = _labelled(labelled).groupBy("description_clean", "label").agg(F.count(F.lit(1)).alias("n"))
    texts = texts.filter(keyword_match("description_clean", rules)["matched_category"].isNull())
    words = F.array_distinct(F.regexp_extract_all(upper_text("description_clean"), F.lit(r"\p{L}{3,}"), F.lit(0)))
    counts = texts.select(F.explode(words).alias("keyword"), "label", "n").groupBy("keyword", "label").agg(F.sum("n").alias("n"))
    top = F.min(F.struct((-F.col("n")).alias("fewer"), "label"))
    out = counts.groupBy("keyword").agg(F.sum("n").alias("rows"), top.alias("_top")).select(
        "keyword", F.col("_top.label").alias("category"), "rows", (-F.col("_top.fewer")).alias("_n"))
    kept = (F.col("rows") >= least_rows) & (100 * F.col("_n") >= least_share * F.col("rows")) & (F.col("category") != UNCATEGORIZED)
    return out.filter(kept).select("keyword", "category", "rows", (F.col("_n") / F.col("rows")).alias("share"))
