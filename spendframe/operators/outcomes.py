"""What became of each landed line: an expense, or the reason why it is none."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendframe.functions.money import parse_money
from spendframe.functions.text import has_text
from spendframe.operators.lines import DATA_COLUMNS, LINE_KEY, SOURCE_KEY, blank_line, title_row
from spendframe.operators.signs import signed_amount

# Outcomes that can hide spending: their lines are kept aside with their cells.
QUARANTINED = ["no_description", "unreadable_amount"]


def outcome() -> Column:
    """Outcome of a line that has its file's role columns, role cells and source mode."""
    reads_debit = F.col("mode") == "debit"
    reads_amount = F.col("mode").isin("amount_negative", "amount_positive")
    column = F.when(reads_debit, F.col("debit_col")).when(reads_amount, F.col("amount_col"))
    cell = F.when(reads_debit, F.col("raw_debit")).when(reads_amount, F.col("raw_amount"))
    return (F.when(blank_line(), "blank")
            .when(title_row(), "title")
            .when(F.col("description_col").isNull(), "no_description")
            .when(signed_amount("mode") < 0, "expense")
            .when(F.col("mode") == "unknown", "no_amount")
            .when((reads_debit | reads_amount) & column.isNull(), "column_missing")
            .when(has_text(cell) & parse_money(cell).isNull(), "unreadable_amount")
            .otherwise("not_spending"))


def line_outcomes(lines: DataFrame) -> DataFrame:
    """One row per landed line: its key, source and outcome, and the cells of quarantined lines."""
    cells = F.when(F.col("outcome").isin(QUARANTINED), F.struct(*DATA_COLUMNS))
    return lines.withColumn("outcome", outcome()).select(*LINE_KEY, *SOURCE_KEY, "outcome", cells.alias("cells")).distinct()


def outcome_counts(outcomes: DataFrame) -> DataFrame:
    """Lines per source and outcome."""
    return outcomes.groupBy(*SOURCE_KEY, "outcome").agg(F.count(F.lit(1)).alias("lines"))
