"""Reports rebuilt from already labelled rows, and relabelling them.

Labelled exports carry their own fine label (category), group and label
before grouping. These operators summarise them as they are: no spending
filter, no relabelling, repeats counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendframe.functions.dates import parse_date
from spendframe.functions.money import parse_money
from spendframe.functions.rules import (
    DEFAULT_GROUPS, DEFAULT_RULES, GroupMap, KeywordRules, group_of, keyword_match, resolve_category,
)
from spendframe.functions.text import blank_to_null, group_slug as slug_of
from spendframe.operators.joins import join_side
from spendframe.operators.reports import (
    ALL, TOTAL, summary_with_total, group_category_summary, money_sum,
)


def scan_enriched(labelled: DataFrame) -> DataFrame:
    """Typed view of labelled rows: dates and money parsed, texts untouched."""
    return labelled.select(
        F.col("enriched_file").alias("source_file"),
        parse_date("posted_date").alias("posted_date"),
        "description", "description_clean",
        parse_money("signed_amount").alias("signed_amount"),
        "category", "category_group", "category_original",
    )


def ungrouped_rows(typed: DataFrame) -> DataFrame:
    """Rows of files whose group column is null on every row."""
    grouped_files = typed.groupBy("source_file").agg(
        F.max(F.col("category_group").isNotNull()).alias("_grouped")
    ).filter(~F.col("_grouped")).select("source_file")
    return join_side(typed, grouped_files, "source_file", "left_semi")


def enriched_summary(typed: DataFrame) -> DataFrame:
    """Count and spend per (group, fine label before grouping, merchant), plus a grand total."""
    keys = ["category_group", "category_original", "description_clean"]
    out = summary_with_total(typed, keys, "signed_amount")
    total = F.col("_is_total")
    out = out.select(
        F.when(total, F.lit(ALL)).otherwise(F.col("category_group")).alias("category_group"),
        F.when(total, F.lit(ALL)).otherwise(F.col("category_original")).alias("category"),
        F.when(total, F.lit(TOTAL)).otherwise(F.col("description_clean")).alias("description"),
        "count", "total_amount", "_is_total",
    )
    return out.orderBy(
        "_is_total", F.asc_nulls_last("category_group"), F.asc_nulls_last("category"), F.desc("total_amount"),
        F.asc_nulls_last("description"),
    ).drop("_is_total")


def enriched_group_summary(typed: DataFrame) -> DataFrame:
    """Per group: count and spend by label before grouping, then a subtotal row."""
    grouped = typed.filter(F.col("category_group").isNotNull())
    return group_category_summary(grouped, "category_group", "category_original")


def enriched_monthly_totals(typed: DataFrame) -> DataFrame:
    """Spend per (month of the posted date, group); undated rows are left out."""
    dated = typed.filter(F.col("posted_date").isNotNull())
    return dated.groupBy(F.date_format("posted_date", "yyyy-MM").alias("month"), "category_group").agg(
        money_sum().alias("total_amount")
    ).orderBy("month", F.desc(F.abs("total_amount")), F.asc_nulls_last("category_group"))


def relabel(labelled: DataFrame, rules: KeywordRules = DEFAULT_RULES,
            groups: GroupMap = DEFAULT_GROUPS) -> DataFrame:
    """Default-rule labels for each distinct (description, category) of a labelled table.

    Rows are counted per pair first, so the rules run once per distinct pair.
    """
    pairs = labelled.groupBy("description", "category").agg(F.count(F.lit(1)).alias("rows"))
    m = keyword_match("description", rules)
    out = pairs.withColumn("_m", m).withColumn("_existing", blank_to_null("category"))
    out = out.withColumns({
        "matched_category": F.col("_m.matched_category"),
        "matched_keyword": F.col("_m.matched_keyword"),
    })
    out = out.withColumn("new_category", resolve_category("matched_category", "_existing"))
    out = out.withColumn("new_group", group_of("new_category", groups))
    return out.select("description", "category", "rows", "matched_category", "matched_keyword",
                      "new_category", "new_group")


def group_slugs(labelled: DataFrame) -> DataFrame:
    """Each distinct group name with the slug that names its output folder."""
    groups = labelled.select("category_group").filter(F.col("category_group").isNotNull()).distinct()
    return groups.select("category_group", slug_of("category_group").alias("group_slug"))


def slug_collisions(slugs: DataFrame) -> DataFrame:
    """Slugs shared by two or more group names, with the names in binary order.

    Only names that share a slug are gathered, so each array holds just the
    colliding names.
    """
    out = slugs.groupBy("group_slug").agg(
        F.count(F.lit(1)).alias("_n"), F.array_sort(F.collect_list("category_group")).alias("groups")
    )
    return out.filter(F.col("_n") >= 2).select("group_slug", "groups").orderBy("group_slug")
