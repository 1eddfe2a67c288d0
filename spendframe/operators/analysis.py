"""Analyses over the expense ledger: rankings, trends, parse failures and checks.

Rankings use window functions over already aggregated rows; Spark inserts a
per-partition group limit ahead of the shuffle for row_number() <= k, so a
group with very many merchants is cut down before it moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendframe.functions.dates import parse_date
from spendframe.functions.money import parse_money
from spendframe.functions.rules import DEFAULT_GROUPS, GroupMap, group_of
from spendframe.functions.text import clean_description, has_text, strip_ws, upper_text
from spendframe.operators.lines import DATE_COLUMNS, SOURCE_KEY
from spendframe.operators.reports import TOTAL_TYPE, money_sum, month_of
from spendframe.operators.signs import refund

MERCHANT_KEY = "description_clean"


def top_merchants_by_group(ledger: DataFrame, k: int = 10) -> DataFrame:
    """The k merchants with the largest spend in each group (rank 1 is the largest)."""
    per = ledger.groupBy("category_group", MERCHANT_KEY).agg(
        F.count(F.lit(1)).alias("rows"), money_sum().alias("total_amount")
    )
    w = Window.partitionBy("category_group").orderBy(
        F.asc("total_amount"), F.desc("rows"), F.asc(MERCHANT_KEY)
    )
    ranked = per.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("category_group", F.col("rank").cast("int"), MERCHANT_KEY, "rows", "total_amount") \
        .orderBy(F.asc_nulls_last("category_group"), "rank")


def largest_expenses(ledger: DataFrame, k: int = 100) -> DataFrame:
    """The k largest single expense rows (most negative first), ranked 1..k."""
    top = ledger.orderBy(F.asc("signed_amount"), "file_id", "line_no").limit(k)
    # at most k rows remain, so one ordered window over them is cheap
    w = Window.orderBy(F.asc("signed_amount"), "file_id", "line_no")
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "file_id", "line_no", "source_dir",
        "source_file", MERCHANT_KEY, "category", "signed_amount",
    )


def _previous_month(month_col: str = "month"):
    return F.date_format(F.add_months(F.to_date(F.concat(F.col(month_col), F.lit("-01"))), -1), "yyyy-MM")


def month_over_month_change(monthly: DataFrame) -> DataFrame:
    """Each (month, group) next to the same group's total of the calendar month before."""
    in_group = Window.partitionBy("category_group").orderBy("month")
    # the row before is that of the month before, unless the group has a gap there
    prev = F.when(F.lag("month").over(in_group) == _previous_month(), F.lag("total_amount").over(in_group))
    return monthly.withColumn("prev_total", prev).select(
        "month", "category_group", "total_amount", "prev_total",
        (F.col("total_amount") - F.col("prev_total")).alias("change"),
    ).orderBy("month", F.asc_nulls_last("category_group"))


def cumulative_spend_by_group(monthly: DataFrame) -> DataFrame:
    """Year-to-date running spend per group, month by month."""
    w = Window.partitionBy("category_group", F.substring("month", 1, 4)).orderBy("month") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select(
        "month", "category_group", "total_amount",
        F.sum("total_amount").over(w).cast("decimal(38,4)").alias("ytd_total"),
    ).orderBy(F.asc_nulls_last("category_group"), "month")


def monthly_group_share(monthly: DataFrame) -> DataFrame:
    """Each group's share of its month's total spend; null when the month sums to 0."""
    month_total = F.sum("total_amount").over(Window.partitionBy("month"))
    return monthly.select(
        "month", "category_group", "total_amount",
        F.when(month_total == 0, F.lit(None))
        .otherwise(F.col("total_amount").cast("double") / month_total.cast("double"))
        .cast("double").alias("share"),
    ).orderBy("month", F.asc_nulls_last("category_group"))


def owner_monthly_spend(ledger: DataFrame) -> DataFrame:
    """Rows and spend per account holder, month and group."""
    dated = ledger.filter(F.col("posted_date").isNotNull())
    return dated.groupBy("owner_id", month_of().alias("month"), "category_group").agg(
        F.count(F.lit(1)).alias("rows"), money_sum().alias("total_amount")
    ).orderBy("owner_id", "month", F.asc_nulls_last("category_group"))


def source_convention_report(signed: DataFrame, conventions: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Per source: mode with its evidence, files and lines seen, and what it produced.

    signed: keys and signed amount of every line; conventions: sign_conventions
    output; totals: source_totals output where it is at hand, else taken from signed.
    """
    seen = [F.count_distinct("file_id").alias("files"), F.count(F.lit(1)).alias("lines")]
    spent = F.when(F.col("signed_amount") < 0, F.col("signed_amount"))
    if totals is None:
        made = signed.groupBy(*SOURCE_KEY).agg(
            *seen, F.count(spent).alias("expense_rows"), money_sum(spent).alias("total_amount"))
    else:
        made = signed.groupBy(*SOURCE_KEY).agg(*seen).join(totals, SOURCE_KEY, "left").select(
            *SOURCE_KEY, "files", "lines", F.coalesce("rows", F.lit(0)).cast("bigint").alias("expense_rows"),
            F.coalesce("total_amount", F.lit(0)).cast(TOTAL_TYPE).alias("total_amount"))
    return conventions.select(*SOURCE_KEY, "mode", "neg", "pos").join(made, SOURCE_KEY).orderBy(*SOURCE_KEY)


def _melt(df: DataFrame, name_col: str, value_col: str, columns, keep) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias(name_col), F.col(c).alias(value_col)) for c in columns])
    return df.select(*keep, F.inline(pairs))


def date_parse_failures(lines: DataFrame) -> DataFrame:
    """Per source and date column: cells with text that no known date form reads."""
    melted = _melt(lines, "column_name", "cell", DATE_COLUMNS, SOURCE_KEY)
    failed = melted.filter(has_text("cell") & parse_date("cell").isNull())
    return failed.groupBy(*SOURCE_KEY, "column_name").agg(
        F.count(F.lit(1)).alias("failures"), F.count_distinct(strip_ws("cell")).alias("distinct_values")
    ).orderBy(*SOURCE_KEY, "column_name")


def money_parse_failures(lines_with_roles: DataFrame) -> DataFrame:
    """Per source and money role: cells with text that does not parse as money."""
    melted = _melt(lines_with_roles, "role", "cell", ["raw_debit", "raw_credit", "raw_amount"], SOURCE_KEY)
    melted = melted.withColumn("role", F.regexp_replace("role", "^raw_", ""))
    failed = melted.filter(has_text("cell") & parse_money("cell").isNull())
    return failed.groupBy(*SOURCE_KEY, "role").agg(F.count(F.lit(1)).alias("failures")) \
        .orderBy(*SOURCE_KEY, "role")


def category_override_audit(ledger: DataFrame, groups: GroupMap = DEFAULT_GROUPS) -> DataFrame:
    """Where a keyword rule replaced the bank's own category, and whether the groups agree."""
    both = ledger.filter(F.col("existing_category").isNotNull() & F.col("matched_category").isNotNull())
    out = both.groupBy("existing_category", "matched_category").agg(
        F.count(F.lit(1)).alias("rows"), money_sum().alias("total_amount")
    )
    return out.withColumn(
        "same_group", group_of("existing_category", groups) == group_of("matched_category", groups)
    ).orderBy(F.desc("rows"), "existing_category", "matched_category")


def uncategorized_top_merchants(ledger: DataFrame, k: int = 100,
                                label: str = "Uncategorized") -> DataFrame:
    """The k most frequent merchants among rows nothing labelled."""
    per = ledger.filter(F.col("category") == label).groupBy(MERCHANT_KEY).agg(
        F.count(F.lit(1)).alias("rows"), money_sum().alias("total_amount")
    )
    top = per.orderBy(F.desc("rows"), F.asc("total_amount"), F.asc(MERCHANT_KEY)).limit(k)
    w = Window.orderBy(F.desc("rows"), F.asc("total_amount"), F.asc(MERCHANT_KEY))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), MERCHANT_KEY, "rows", "total_amount")


def merchant_case_variants(ledger: DataFrame) -> DataFrame:
    """Merchant texts that split into several report rows only by letter case."""
    per_text = ledger.groupBy(upper_text(MERCHANT_KEY).alias("upper_key"), MERCHANT_KEY).agg(
        F.count(F.lit(1)).alias("n"), F.sum("signed_amount").alias("s")
    )
    out = per_text.groupBy("upper_key").agg(
        F.count(F.lit(1)).alias("variants"), F.sum("n").alias("rows"),
        F.coalesce(F.sum("s"), F.lit(0)).cast(TOTAL_TYPE).alias("total_amount"),
    )
    return out.filter(F.col("variants") >= 2).orderBy(F.desc("rows"), "upper_key")


def duplicate_transaction_candidates(ledger: DataFrame) -> DataFrame:
    """The same holder's spending (date, merchant, amount) found in two or more files."""
    key = ["owner_id", "posted_date", MERCHANT_KEY, "signed_amount"]
    per_file = ledger.filter(F.col("posted_date").isNotNull()).groupBy(*key, "file_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    out = per_file.groupBy(*key).agg(F.count(F.lit(1)).alias("files"), F.sum("n").alias("rows"))
    return out.filter(F.col("files") >= 2).orderBy(*key)


def late_landing_files(staged: DataFrame, days: int = 90) -> DataFrame:
    """Files whose first landing came more than `days` after their newest parsed posted date."""
    per_file = staged.groupBy("file_id").agg(
        F.min("source_dir").alias("source_dir"), F.min("source_file").alias("source_file"),
        F.max(parse_date("posted_date")).alias("newest_posted"), F.min("landed_at").alias("landed"),
    )
    late = per_file.withColumn("days_late", F.datediff(F.to_date("landed"), F.col("newest_posted")).cast("bigint"))
    return late.filter(F.col("newest_posted").isNotNull() & (F.col("days_late") > days)).select(
        "file_id", "source_dir", "source_file", "newest_posted", "landed", "days_late"
    ).orderBy(F.desc("days_late"), "file_id")


def trend_alerts(owner_months: DataFrame, months: int = 6, least_months: int = 3) -> DataFrame:
    """Months in which a holder spends over twice or under half of the trailing average in a group.

    owner_months comes from owner_monthly_spend. The average runs over those of
    the preceding calendar months that have a row, least_months of them at
    least; a month without a row may lack its export, so it isn't taken as zero.
    """
    number = F.substring("month", 1, 4).cast("int") * 12 + F.substring("month", 6, 2).cast("int")
    before = Window.partitionBy("owner_id", "category_group").orderBy("_number").rangeBetween(-months, -1)
    rows = owner_months.select("owner_id", "month", "category_group", (-F.col("total_amount")).cast(TOTAL_TYPE).alias("spend"),
                               number.alias("_number"))
    rows = rows.withColumns({"_n": F.count(F.lit(1)).over(before), "_sum": F.sum("spend").over(before)})
    # products of exact amounts, as a rounded average would misjudge exact doubles and halves
    direction = F.when(F.col("spend") * F.col("_n") > 2 * F.col("_sum"), "up") \
        .when(2 * F.col("spend") * F.col("_n") < F.col("_sum"), "down")
    return rows.filter(F.col("_n") >= least_months).select(
        "owner_id", "month", "category_group", "spend",
        (F.col("_sum").cast("double") / F.col("_n")).alias("trailing_average"), direction.alias("direction"),
    ).filter(F.col("direction").isNotNull())


def merchant_refunds(signed: DataFrame) -> DataFrame:
    """Per holder and merchant with both: what was spent, what came back, and the difference.

    signed: lines with their source's mode, role cells and signed amount.
    """
    spending = F.when(F.col("signed_amount") < 0, -F.col("signed_amount"))
    lines = signed.select("owner_id", clean_description("raw_description").alias(MERCHANT_KEY),
                          spending.alias("spent"), refund().alias("refunded"))
    out = lines.filter(F.col(MERCHANT_KEY) != "").groupBy("owner_id", MERCHANT_KEY).agg(
        F.sum("spent").cast(TOTAL_TYPE).alias("spent"), F.sum("refunded").cast(TOTAL_TYPE).alias("refunded"))
    return out.dropna(subset=["spent", "refunded"]).withColumn("net", F.col("spent") - F.col("refunded"))


def restated_months(expenses: DataFrame) -> DataFrame:
    """Monthly group totals that changed after their first report because exports landed late.

    expenses are ledger rows with landed_at. A month is first reported when the
    calendar month after it has ended.
    """
    reported = F.add_months(F.trunc("posted_date", "month"), 2).cast("timestamp_ntz")
    late = F.col("landed_at") >= reported
    out = expenses.filter(F.col("posted_date").isNotNull()).withColumn("late", late).groupBy(
        month_of().alias("month"), "category_group").agg(
        money_sum(F.when(~F.col("late"), F.col("signed_amount"))).alias("first_total"),
        F.count_if("late").alias("late_rows"), F.count_distinct(F.when(F.col("late"), F.col("file_id"))).alias("late_files"),
        money_sum().alias("final_total"))
    return out.filter(F.col("late_rows") > 0)
