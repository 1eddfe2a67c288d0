"""Spending roll-ups over a labelled ledger.

Every roll-up is a grouped aggregation (partial on the map side, so a hot
merchant or source costs one combined row per task, not one row per
transaction). Totals and subtotals come from grouping sets in the same
aggregation as the detail rows, so each report reads the ledger once; an
empty ledger still gets its grand total of 0. Reports that take `by` are made
once per value of those columns (for example per run), in the same pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOTAL_TYPE = "decimal(28,4)"
ALL = "__ALL__"
TOTAL = "__TOTAL__"
GROUP_TOTAL = "__GROUP_TOTAL__"
GROUP_SUBTOTAL = "__GROUP_SUBTOTAL__"


def money_sum(c: Column | str = "signed_amount"):
    """Exact sum of a money column; 0 when there is nothing to add."""
    return F.coalesce(F.sum(c), F.lit(0)).cast(TOTAL_TYPE)


def _with_total(detail: DataFrame, total: DataFrame) -> DataFrame:
    return detail.withColumn("_is_total", F.lit(False)).unionByName(
        total.withColumn("_is_total", F.lit(True))
    )


def summary_with_total(rows: DataFrame, keys: list[str], amount_col: str) -> DataFrame:
    """Count and sum per key plus one grand-total row, in a single pass.

    Grouping sets (the keys, and nothing) aggregate the detail and the total
    together; a zero row is added to the total so an empty input still gets
    its total of 0, and a final aggregation over the (small) summary folds it in.
    """
    grouped = rows.groupingSets([[F.col(k) for k in keys], []], *keys).agg(
        F.count(F.lit(1)).alias("count"), F.sum(amount_col).alias("total_amount"),
        (F.grouping_id() != 0).alias("_is_total"),
    )
    zero = grouped.sparkSession.createDataFrame(
        [(True,)], "_is_total boolean").select(
        *[F.lit(None).cast(rows.schema[k].dataType).alias(k) for k in keys],
        F.lit(0).cast("bigint").alias("count"), F.lit(0).cast(TOTAL_TYPE).alias("total_amount"), "_is_total")
    both = grouped.select(*keys, "count", F.col("total_amount").cast(TOTAL_TYPE), "_is_total").unionByName(zero)
    # keys of the total row are null; detail rows keep null keys apart via _is_total
    return both.groupBy(*keys, "_is_total").agg(
        F.sum("count").cast("bigint").alias("count"), money_sum("total_amount").alias("total_amount"))


def spend_summary(ledger: DataFrame, group_col: str = "category_group",
                  category_col: str = "category", description_col: str = "description_clean",
                  amount_col: str = "signed_amount") -> DataFrame:
    """Count and spend per (group, category, merchant), with a grand total row last.

    Order: group, category, total descending (the smallest spend first, as
    totals are negative), description; null keys sort last.
    """
    out = summary_with_total(ledger, [group_col, category_col, description_col], amount_col)
    total = F.col("_is_total")
    out = out.select(
        F.when(total, F.lit(ALL)).otherwise(F.col(group_col)).alias("category_group"),
        F.when(total, F.lit(ALL)).otherwise(F.col(category_col)).alias("category"),
        F.when(total, F.lit(TOTAL)).otherwise(F.col(description_col)).alias("description"),
        "count", "total_amount", "_is_total",
    )
    return out.orderBy(
        "_is_total", F.asc_nulls_last("category_group"), F.asc_nulls_last("category"),
        F.desc("total_amount"), F.asc_nulls_last("description"),
    ).drop("_is_total")


def flat_summary(rows: DataFrame, category_col: str = "category",
                 description_col: str = "description_clean",
                 amount_col: str = "signed_amount") -> DataFrame:
    """Count and spend per (category, merchant) with a total row, for tables with no group."""
    out = summary_with_total(rows, [category_col, description_col], amount_col)
    total = F.col("_is_total")
    out = out.select(
        F.when(total, F.lit(ALL)).otherwise(F.col(category_col)).alias("category"),
        F.when(total, F.lit(TOTAL)).otherwise(F.col(description_col)).alias("description"),
        "count", "total_amount", "_is_total",
    )
    return out.orderBy(
        "_is_total", F.asc_nulls_last("category"), F.desc("total_amount"), F.asc_nulls_last("description"),
    ).drop("_is_total")


def group_detail(detail_rows: DataFrame, order_col: str | None = "row_index",
                 keep_order: bool = False, by=()) -> DataFrame:
    """Each group's rows, then a '__GROUP_TOTAL__' row with the group's sum.

    Input columns: category_group, file_id, line_no, description, category,
    signed_amount, and optionally order_col for the row order inside a group.
    keep_order leaves the columns _is_total and _order in, for a writer that sorts.
    """
    has_order = order_col is not None and order_col in detail_rows.columns
    cols = [*by, "category_group", "file_id", "line_no", "description", "category"]
    detail = detail_rows.select(
        *cols, F.col("signed_amount").cast(TOTAL_TYPE).alias("signed_amount"),
        (F.col(order_col) if has_order else F.lit(None).cast("bigint")).alias("_order"),
    )
    order_type = detail.schema["_order"].dataType
    totals = detail_rows.groupBy(*by, "category_group").agg(money_sum("signed_amount").alias("signed_amount")).select(
        *by, "category_group", F.lit(None).cast("bigint").alias("file_id"),
        F.lit(None).cast("bigint").alias("line_no"), F.lit(GROUP_TOTAL).alias("description"),
        F.lit(None).cast("string").alias("category"), "signed_amount",
        F.lit(None).cast(order_type).alias("_order"),
    )
    out = _with_total(detail, totals).orderBy(
        *by, F.asc_nulls_last("category_group"), "_is_total", "_order", "file_id", "line_no"
    )
    return out if keep_order else out.drop("_is_total", "_order")


def group_category_summary(ledger: DataFrame, group_col: str = "category_group",
                           category_col: str = "category",
                           amount_col: str = "signed_amount", by=()) -> DataFrame:
    """Count and spend per category within each group, then a subtotal row per group.

    One pass: grouping sets (group, category) and (group). Order within a
    group: total descending, ties by category, subtotal last.
    """
    outer = [F.col(c) for c in (*by, group_col)]
    out = ledger.groupingSets([[*outer, F.col(category_col)], outer], *by, group_col, category_col).agg(
        F.count(F.lit(1)).alias("count"), money_sum(amount_col).alias("total_amount"),
        (F.grouping_id() != 0).alias("_is_total"),
    )
    out = out.select(
        *by, F.col(group_col).alias("category_group"),
        F.when(F.col("_is_total"), F.lit(GROUP_SUBTOTAL)).otherwise(F.col(category_col)).alias("category"),
        "count", "total_amount", "_is_total",
    )
    return out.orderBy(
        *by, F.asc_nulls_last("category_group"), "_is_total", F.desc("total_amount"),
        F.asc_nulls_last("category"),
    ).drop("_is_total")


def month_of(date_col: str = "posted_date"):
    return F.date_format(F.col(date_col), "yyyy-MM")


def monthly_totals(ledger: DataFrame, date_col: str = "posted_date",
                   group_col: str = "category_group", amount_col: str = "signed_amount",
                   by=()) -> DataFrame:
    """Signed spend per (month, group) for rows with a date; empty months are absent."""
    dated = ledger.filter(F.col(date_col).isNotNull())
    out = dated.groupBy(*by, month_of(date_col).alias("month"), F.col(group_col).alias("category_group")).agg(
        money_sum(amount_col).alias("total_amount")
    )
    return out.orderBy(*by, "month", F.desc(F.abs("total_amount")), F.asc_nulls_last("category_group"))


def monthly_pivot(monthly: DataFrame, by=()) -> DataFrame:
    """Month by group matrix of absolute spend in long form, gaps as 0.

    The distinct months become one array; each group row is expanded over it
    and joined back to its totals, so the work is distributed by group.
    """
    monthly = monthly.cache()  # an aggregate: small, and read three times below
    months = monthly.groupBy(*by).agg(F.sort_array(F.collect_set("month")).alias("months"))
    groups = monthly.select(*by, "category_group").distinct()
    # without `by` the months are one row
    grid = groups.join(months, list(by)) if by else groups.crossJoin(F.broadcast(months))
    grid = grid.select(*by, "category_group", F.explode("months").alias("month"))
    totals = monthly.select(*by, "month", "category_group", F.abs("total_amount").alias("abs_total"))
    same = (grid.month == totals.month) & grid.category_group.eqNullSafe(totals.category_group)
    for key in by:
        same = same & (grid[key] == totals[key])
    return grid.join(totals, same, "left").select(
        *[grid[key] for key in by], grid.month, grid.category_group,
        F.coalesce(totals.abs_total, F.lit(0)).cast(TOTAL_TYPE).alias("abs_total"),
    ).orderBy(*by, "month", F.asc_nulls_last("category_group"))


def source_totals(ledger: DataFrame, by=()) -> DataFrame:
    """Expense rows and spend per source; order: directory, rows descending, file."""
    return ledger.groupBy(*by, "source_dir", "source_file").agg(
        F.count(F.lit(1)).alias("rows"), money_sum().alias("total_amount")
    ).orderBy(*by, "source_dir", F.desc("rows"), "source_file")


def owner_totals(owners: DataFrame, ledger: DataFrame) -> DataFrame:
    """Grand total row of every owner's report; owners with no spending get 0 and 0."""
    per_owner = ledger.groupBy("owner_id").agg(
        F.count(F.lit(1)).alias("count"), money_sum().alias("total_amount")
    )
    return owners.select("owner_id").distinct().join(per_owner, "owner_id", "left").select(
        "owner_id",
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        F.coalesce("total_amount", F.lit(0)).cast(TOTAL_TYPE).alias("total_amount"),
    )
