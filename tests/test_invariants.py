"""Properties that tie the reports together over the shared tables."""

from decimal import Decimal

from pyspark.sql import functions as F

from spendframe.operators import audit as AU
from spendframe.operators import reports as R
from spendframe.plans import batch, ledger as LG
from spendframe.sources.tables import read_table


def test_matches_plus_misses_equal_ledger(spark, sf_small):
    ledger = batch.expense_ledger(spark, sf_small).cache()
    indexed = AU.index_expenses(ledger)
    n = ledger.count()
    assert AU.rule_matches(indexed).count() + AU.rule_misses(indexed).count() == n
    positions = sorted(r.row_index for r in indexed.select("row_index").collect())
    assert positions == list(range(n))


def test_totals_agree(spark, sf_small):
    ledger = batch.expense_ledger(spark, sf_small).cache()
    summary_total = R.spend_summary(ledger).filter(F.col("description") == "__TOTAL__").first().total_amount
    source_total = sum((r.total_amount for r in R.source_totals(ledger).collect()), Decimal(0))
    groups_total = sum((r.total_amount for r in R.group_category_summary(ledger)
                        .filter(F.col("category") == "__GROUP_SUBTOTAL__").collect()), Decimal(0))
    assert summary_total == source_total == groups_total
    assert all(r.signed_amount < 0 for r in ledger.select("signed_amount").collect())


def test_result_does_not_depend_on_partitioning(spark, sf_small):
    staged = read_table(spark, sf_small, "staged_rows")
    a = sorted(map(tuple, LG.expense_ledger(staged).collect()))
    b = sorted(map(tuple, LG.expense_ledger(staged.repartition(13, "line_no")).collect()))
    assert a == b


def test_monthly_pivot_is_full_grid(spark, sf_small):
    pivot = batch.monthly_pivot(spark, sf_small)
    months = pivot.select("month").distinct().count()
    groups = pivot.select("category_group").distinct().count()
    assert pivot.count() == months * groups
