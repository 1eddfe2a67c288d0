"""Per-source sign conventions and signed amounts (negative means spending).

Banks disagree on signs: checking exports split debit and credit, some card
exports show spending as negative amounts and others as positive ones. The
convention is decided once per source (directory and file name) from all of
its lines, so this is a two-pass job: aggregate per source, then apply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendframe.functions.money import MONEY_TYPE, parse_money
from spendframe.functions.text import built_once, has_text, is_blank
from spendframe.operators.lines import SOURCE_KEY

MODES = ["debit", "amount_negative", "amount_positive", "credit_only", "unknown"]

# The conventions under which a line can be spending at all.
SPENDING_MODES = ["debit", "amount_negative", "amount_positive"]

# An amount column is spending-negative when negatives reach this share of
# positives (at least one negative, and at least floor(pos / 5)).
POSITIVES_PER_NEGATIVE = 5


def source_evidence(lines: DataFrame, key=None) -> DataFrame:
    """Per source: which roles hold data, and how many amounts are negative or positive.

    Input: lines with raw_debit, raw_credit and raw_amount. A role 'has data'
    when any line has a non-blank cell in it, parseable or not.
    """
    amount = parse_money("raw_amount")
    return lines.groupBy(*(key or SOURCE_KEY)).agg(
        F.max(has_text("raw_debit")).alias("has_debit"),
        F.max(has_text("raw_amount")).alias("has_amount"),
        F.max(has_text("raw_credit")).alias("has_credit"),
        F.count_if(amount < 0).cast("bigint").alias("neg"),
        F.count_if(amount > 0).cast("bigint").alias("pos"),
    )


def merge_evidence(evidence: DataFrame, key=None) -> DataFrame:
    """Evidence gathered from separate sets of lines, as if gathered from all of them."""
    return evidence.groupBy(*(key or SOURCE_KEY)).agg(
        *[F.max(c).alias(c) for c in ["has_debit", "has_amount", "has_credit"]],
        *[F.sum(c).alias(c) for c in ["neg", "pos"]],
    )


def with_mode(evidence: DataFrame) -> DataFrame:
    """Add the sign convention that a source's evidence speaks for."""
    threshold = F.greatest(F.lit(1), F.floor(F.col("pos") / POSITIVES_PER_NEGATIVE))
    return evidence.withColumn(
        "mode",
        F.when(F.col("has_debit"), F.lit("debit"))
        .when(F.col("has_amount") & (F.col("neg") >= threshold), F.lit("amount_negative"))
        .when(F.col("has_amount"), F.lit("amount_positive"))
        .when(F.col("has_credit"), F.lit("credit_only"))
        .otherwise(F.lit("unknown")),
    )


def sign_conventions(lines: DataFrame, source_key=None) -> DataFrame:
    """One row per source: role evidence, negative/positive counts and the mode."""
    return with_mode(source_evidence(lines, source_key))


@built_once
def signed_amount(mode: Column | str = "mode") -> Column:
    """Signed amount of a line under its source's mode.

    debit: minus the debit (blank gives 0, unparseable gives null);
    amount_negative: the amount when below 0, else 0; amount_positive: minus
    the amount when above 0, else 0; credit_only: 0; unknown: null.
    """
    mode = F.col(mode) if isinstance(mode, str) else mode
    zero = F.lit(0).cast(MONEY_TYPE)
    debit = parse_money("raw_debit")
    amount = parse_money("raw_amount")
    value = (
        F.when(mode == "debit", F.when(is_blank("raw_debit"), zero).otherwise(-debit))
        .when(mode == "amount_negative", F.least(amount, zero))  # least() passes over nulls
        .when(mode == "amount_positive", F.least(-amount, zero))
        .when(mode == "credit_only", zero)
    )
    return value.cast(MONEY_TYPE)


def refund(mode: Column | str = "mode") -> Column:
    """What a line brings back under its source's mode; null when it is no refund.

    debit: the credit when above 0, else the size of a debit below 0;
    amount_negative: the amount when above 0; amount_positive: the size of an
    amount below 0.
    """
    mode = F.col(mode) if isinstance(mode, str) else mode
    debit, credit, amount = (parse_money(f"raw_{role}") for role in ("debit", "credit", "amount"))
    return (F.when(mode == "debit", F.when(credit > 0, credit).when(debit < 0, -debit))
            .when(mode == "amount_negative", F.when(amount > 0, amount))
            .when(mode == "amount_positive", F.when(amount < 0, -amount)))


def came_in(mode: Column | str = "mode") -> Column:
    """What a line brings into its account: its refund, or any credit of a source that lists only credits."""
    mode = F.col(mode) if isinstance(mode, str) else mode
    credit = parse_money("raw_credit")
    return F.when(mode == "credit_only", F.when(credit > 0, credit)).otherwise(refund(mode))
