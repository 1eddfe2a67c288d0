"""Purchases of accounts that are exported again and again.

Such exports overlap, so one purchase can stand in several files, while two
equal purchases of one day stand twice in one file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendframe.functions.dates import parse_date
from spendframe.operators.analysis import MERCHANT_KEY
from spendframe.operators.joins import join_side
from spendframe.operators.lines import with_data_columns

# What makes lines of different files the same purchase.
PURCHASE_KEY = ["owner_id", "source_dir", "day", MERCHANT_KEY, "signed_amount"]


# Cells that with_day needs beside the posted date.
DAY_CELLS = ["transaction_date", "date"]


def with_day(expenses: DataFrame) -> DataFrame:
    """Add day, the first date that parses: posted, then transaction date, then date.

    expenses comes from ledger.expense_rows, whose posted_date is parsed already.
    """
    return expenses.withColumn("day", F.coalesce("posted_date", parse_date("transaction_date"), parse_date("date")))


def file_landings(staged: DataFrame) -> DataFrame:
    """When each file was first landed."""
    return staged.groupBy("file_id").agg(F.min("landed_at").alias("first_landed"))


def mark_counted(expenses: DataFrame, landings: DataFrame) -> DataFrame:
    """Add counted: whether a line counts when overlapping exports repeat purchases.

    Of equal purchases only one file's lines count: the file that holds most of
    them, then the one landed first. Lines without a day always count. One
    shuffle by purchase serves both windows.
    """
    lines = join_side(expenses, landings, "file_id").repartition(*PURCHASE_KEY)
    in_file = F.count(F.lit(1)).over(Window.partitionBy(*PURCHASE_KEY, "file_id"))
    lines = lines.withColumn("_rank", F.struct((-in_file).alias("fewer"), "first_landed", "file_id"))
    best = F.min("_rank").over(Window.partitionBy(*PURCHASE_KEY))
    return lines.withColumn("counted", F.col("day").isNull() | (best["file_id"] == F.col("file_id"))) \
        .drop("_rank", "first_landed")


def recurring_charges(expenses: DataFrame, least_months: int = 3) -> DataFrame:
    """Runs of consecutive calendar months in which a holder pays the same amount to the same merchant.

    expenses has a day. One row per longest unbroken run of at least
    least_months months; lines without a day or merchant text are left out.
    """
    charge = ["owner_id", MERCHANT_KEY, "signed_amount"]
    month = F.trunc("day", "month")
    paid = expenses.filter(F.col("day").isNotNull() & (F.col(MERCHANT_KEY) != "")) \
        .select(*charge, month.alias("month")).distinct()
    # within a run the month number grows as fast as the row number
    number = F.year("month") * 12 + F.month("month")
    paid = paid.withColumn("_run", number - F.row_number().over(Window.partitionBy(*charge).orderBy("month")))
    runs = paid.groupBy(*charge, "_run").agg(
        F.date_format(F.min("month"), "yyyy-MM").alias("first_month"),
        F.date_format(F.max("month"), "yyyy-MM").alias("last_month"), F.count(F.lit(1)).alias("months"))
    return runs.filter(F.col("months") >= least_months).drop("_run")


def missing_exports(staged: DataFrame) -> DataFrame:
    """Runs of calendar months that no export of an account covers, between months that one does.

    An account is a holder's source_dir. Every landed line with a day counts,
    spending or not. Lines are combined per account and month before the
    months are put in order, so an account has at most one row per month.
    """
    account = ["owner_id", "source_dir"]
    day = F.coalesce(*[parse_date(c) for c in ["posted_date", "transaction_date", "date"]])
    covered = with_data_columns(staged).select(*account, F.trunc(day, "month").alias("month")).dropna(subset=["month"]).distinct()
    following = F.lead("month").over(Window.partitionBy(*account).orderBy("month"))
    number = F.year("following") * 12 + F.month("following") - F.year("month") * 12 - F.month("month") - 1
    gaps = covered.withColumn("following", following).withColumn("months", number.cast("bigint"))
    return gaps.filter(F.col("months") > 0).select(
        *account, F.date_format(F.add_months("month", 1), "yyyy-MM").alias("first_month"),
        F.date_format(F.add_months("following", -1), "yyyy-MM").alias("last_month"), "months")
