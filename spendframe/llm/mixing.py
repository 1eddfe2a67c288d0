"""Mix sources to target weights by Poisson replication."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendframe.llm.common import broadcast_if_small, staged


def repetition_rates(docs: DataFrame, weights: Mapping[str, float] | None = None, temperature: float = 0.5) -> DataFrame:
    """(source, rate): how often a document of each source should appear on average.

    weights: each source's share of the mixed text, in any unit; sources it
    doesn't name get none. Without weights a source's share follows its
    number of characters to the power `temperature`: large sources shrink,
    small ones grow. The expected number of characters stays as it is. A
    null source is a source of its own; None names it in weights.
    """
    size = docs.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0)) + 1).cast("double").alias("size"))
    if weights is None:
        share = F.pow("size", F.lit(float(temperature)))
    else:
        share = F.lit(0.0)
        for name, w in weights.items():
            share = F.when(F.col("source").eqNullSafe(F.lit(name)), float(w)).otherwise(share)
    size = size.withColumn("share", share)
    total = size.agg(F.sum("size"), F.sum("share")).first()
    scale = total[0] / total[1] if total[1] else 0.0
    return size.select("source", (F.col("share") * scale / F.col("size")).alias("rate"))


def poisson_count(uniform, rate):
    """Column: the Poisson quantile of a uniform number in [0, 1) at a mean rate.

    Means above 16 are the sum of equal parts no larger, each drawn with a
    number of its own that is derived from the first.
    """
    parts = F.greatest(F.lit(1), F.ceil(rate / 16)).cast("int")
    mean = rate / parts
    cells = F.lit(2.0**32)

    def quantile(u):
        start = F.struct(F.lit(0).alias("n"), F.exp(-mean).alias("p"), F.exp(-mean).alias("cdf"))

        def step(s, k):
            p = s["p"] * mean / k
            return F.when(u < s["cdf"], s).otherwise(F.struct(k.alias("n"), p.alias("p"), (s["cdf"] + p).alias("cdf")))

        return F.aggregate(F.sequence(F.lit(1), F.ceil(mean * 3 + 24).cast("int")), start, step, lambda s: s["n"])

    def draw(i):
        again = F.pmod(F.xxhash64(uniform, i), cells.cast("bigint")) / cells
        return F.when(i == 1, uniform).otherwise(again)

    return F.aggregate(F.sequence(F.lit(1), parts), F.lit(0), lambda n, i: n + quantile(draw(i)))


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    temperature: float = 0.5,
    seed: int = 0,
    copy_column: str | None = "copy",
) -> DataFrame:
    """docs with each row repeated a Poisson number of times, in a global random order.

    The number is the Poisson quantile of a hash of seed, doc_id and text at
    the source's repetition rate, so a rerun repeats the same rows. Rows equal
    in both get equal numbers. copy_column counts a row's copies from 1, in
    place of a column of that name if docs has one; None leaves it out. Empty and null texts are mixed like any other. The order is
    that of a hash of row and copy: range partitions, each sorted.
    """
    rates = broadcast_if_small(staged(repetition_rates(docs, weights, temperature).select(
        F.col("source").alias("_source"), F.col("rate").alias("_rate")
    )))
    uniform = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) / F.lit(2.0**53)
    rows = docs.join(rates, docs["source"].eqNullSafe(F.col("_source"))).withColumn(
        "_n", F.when(F.col("_rate") > 0, poisson_count(uniform, F.col("_rate"))).otherwise(0)
    )
    rows = rows.where("_n > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), "_n")))
    order = F.xxhash64(F.lit(seed + 1), "doc_id", "_copy", F.length("text"))
    kept = [F.col(f"`{c}`") for c in docs.columns if not copy_column or c.lower() != copy_column.lower()]
    if copy_column:
        kept.append(F.col("_copy").alias(copy_column))
    return rows.withColumn("_order", order).orderBy("_order").select(*kept)
