"""A merchant-text classifier learned from previously labelled rows.

Two layers, both plain aggregations and joins:

* texts seen in training take their most frequent label (ties: the label
  that sorts first), the maximum-likelihood answer for a known text;
* other texts are scored by multinomial naive Bayes over their word tokens
  with add-one smoothing, among the labels that share a token with them; a
  text with no known token gets the most frequent label overall.

Token statistics are (token, label) counts, so the model grows with the
vocabulary, not with the rows, and prediction is a join on tokens.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendframe.functions.text import has_text, upper_text

TEXT = "description_clean"
LABEL = "category"


@dataclass
class CategoryModel:
    by_text: DataFrame       # text -> most frequent label
    token_stats: DataFrame   # token, label, log weight of the token for the label
    label_stats: DataFrame   # label, log prior, log of its smoothing denominator
    fallback: str | None     # most frequent label overall


def tokens(c):
    """Word tokens of a text: upper-cased runs of letters and digits."""
    return F.array_distinct(F.filter(F.split(upper_text(c), r"[^\p{L}\p{N}]+"), lambda t: t != F.lit("")))


def train(labelled: DataFrame, text_col: str = TEXT, label_col: str = LABEL) -> CategoryModel:
    rows = labelled.select(F.col(text_col).alias("text"), F.col(label_col).alias("label")).filter(
        has_text("text") & has_text("label"))
    pair_counts = rows.groupBy("text", "label").agg(F.count(F.lit(1)).alias("n"))
    by_text = pair_counts.groupBy("text").agg(
        F.min_by("label", F.struct(-F.col("n"), "label")).alias("predicted_category"))

    token_rows = pair_counts.select("label", "n", F.explode(tokens("text")).alias("token"))
    tok = token_rows.groupBy("token", "label").agg(F.sum("n").alias("c"))
    vocab = tok.select("token").distinct().count()
    per_label = tok.groupBy("label").agg(F.sum("c").alias("t"))
    label_rows = rows.groupBy("label").agg(F.count(F.lit(1)).alias("docs"))
    total_docs = rows.count()
    label_stats = label_rows.join(per_label, "label", "left").select(
        "label",
        (F.log(F.col("docs")) - F.log(F.lit(max(total_docs, 1)))).alias("log_prior"),
        F.log(F.coalesce("t", F.lit(0)) + F.lit(vocab)).alias("log_denominator"),
    )
    token_stats = tok.select("token", "label", F.log(F.col("c") + 1).alias("log_weight"))
    top = label_rows.orderBy(F.desc("docs"), "label").limit(1).collect()
    return CategoryModel(by_text, token_stats, label_stats, top[0].label if top else None)


def predict(model: CategoryModel, texts: DataFrame, text_col: str = TEXT) -> DataFrame:
    """One row per distinct non-null text with predicted_category."""
    distinct = texts.select(F.col(text_col).alias("text")).filter(F.col("text").isNotNull()).distinct()
    known = distinct.join(model.by_text, "text", "left")
    unknown = known.filter(F.col("predicted_category").isNull()).select("text")
    toks = unknown.select("text", F.explode(tokens("text")).alias("token"))
    n_tok = unknown.select("text", F.size(tokens("text")).alias("n_tok"))
    hits = toks.join(model.token_stats, "token").groupBy("text", "label").agg(F.sum("log_weight").alias("w"))
    scored = hits.join(model.label_stats, "label").join(n_tok, "text").select(
        "text", "label",
        (F.col("log_prior") + F.col("w") - F.col("n_tok") * F.col("log_denominator")).alias("score"),
    )
    best = scored.groupBy("text").agg(
        F.min_by("label", F.struct(-F.col("score"), "label")).alias("nb_category"))
    out = known.join(best, "text", "left").select(
        F.col("text").alias(text_col),
        F.coalesce("predicted_category", "nb_category", F.lit(model.fallback)).alias("predicted_category"),
    )
    return out
