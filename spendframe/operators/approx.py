"""Sketch-based summaries: distinct merchants, spend quantiles, frequent merchants.

All of them aggregate mergeable sketches, so every task summarises its own
rows and only sketches cross the shuffle, however hot a group is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendframe.operators.analysis import MERCHANT_KEY

# HLL sketch size (log2 of buckets): about 0.8% relative standard error, and
# small groups stay in the sketch's exact list mode.
HLL_LG_K = 14

# Quantile sketch accuracy: rank error at most rows / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_merchants(ledger: DataFrame) -> DataFrame:
    """Approximate distinct merchant texts per group, from HLL sketches."""
    # the sketch leaves out empty texts, which are one merchant text of their own
    blank = F.coalesce(F.max((F.col(MERCHANT_KEY) == "").cast("int")), F.lit(0))
    est = F.hll_sketch_estimate(F.hll_sketch_agg(MERCHANT_KEY, HLL_LG_K)) + blank
    return ledger.groupBy("category_group").agg(F.round(est).cast("bigint").alias("approx_merchants")) \
        .orderBy(F.asc_nulls_last("category_group"))


def approx_spend_quantiles(ledger: DataFrame) -> DataFrame:
    """Exact row count and approximate median and 90th percentile of spend per category."""
    spend = (-F.col("signed_amount")).cast("decimal(18,4)")
    q = F.percentile_approx(spend, [0.5, 0.9], QUANTILE_ACCURACY)
    out = ledger.groupBy("category").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    return out.select(
        "category", "rows", F.col("_q")[0].cast("decimal(18,4)").alias("p50"),
        F.col("_q")[1].cast("decimal(18,4)").alias("p90"),
    ).orderBy(F.asc_nulls_last("category"))


def approx_top_merchants(ledger: DataFrame, share: float = 0.01) -> DataFrame:
    """Merchants making up at least `share` of all expense rows, with their counts.

    Per-merchant counts combine on the map side, so only one partial count
    per merchant and task is shuffled. The row total, one number, is added up
    from the same cached counts, so the ledger is read once.
    """
    per = ledger.groupBy(MERCHANT_KEY).agg(F.count(F.lit(1)).alias("approx_rows")).cache()
    total = per.agg(F.sum("approx_rows").alias("all_rows"))
    return per.crossJoin(F.broadcast(total)).filter(F.col("approx_rows") >= F.col("all_rows") * share) \
        .drop("all_rows").orderBy(F.desc("approx_rows"), MERCHANT_KEY)
