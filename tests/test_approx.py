"""Sketch-based summaries stay within their stated error bounds, checked by exact counting."""

import math

from pyspark.sql import functions as F

from spendframe.plans import batch


def test_sketches_within_bounds(spark, sf_mid):
    ledger = batch.expense_ledger(spark, sf_mid).cache()
    exact = {r.category_group: r.n for r in ledger.groupBy("category_group")
             .agg(F.count_distinct("description_clean").alias("n")).collect()}
    approx = {r.category_group: r.approx_merchants for r in batch.approx_distinct_merchants(spark, sf_mid).collect()}
    assert set(approx) == set(exact)
    for g, n in exact.items():
        assert approx[g] == n if n <= 100 else abs(approx[g] - n) <= math.ceil(0.05 * n), g

    spend = {}
    for r in ledger.select("category", (-F.col("signed_amount")).alias("s")).collect():
        spend.setdefault(r.category, []).append(r.s)
    for r in batch.approx_spend_quantiles(spark, sf_mid).collect():
        values = sorted(spend[r.category])
        n = len(values)
        assert r.rows == n
        tol = max(1, math.floor(0.01 * n))
        for p, v in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - math.ceil(p * n)) for k in ranks) <= tol, (r.category, p)

    n = ledger.count()
    counts = {r.description_clean: r.c for r in ledger.groupBy("description_clean")
              .agg(F.count(F.lit(1)).alias("c")).collect()}
    reported = {r.description_clean: r.approx_rows for r in batch.approx_top_merchants(spark, sf_mid).collect()}
    assert all(d in reported for d, c in counts.items() if c >= 0.01 * n)
    assert all(counts[d] >= 0.005 * n and abs(a - counts[d]) <= 0.001 * n for d, a in reported.items())
