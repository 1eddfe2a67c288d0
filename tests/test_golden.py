"""A ten-line card statement with hand-derived reports, row order included."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from spendframe.operators import audit as AU
from spendframe.operators import reports as R
from spendframe.plans import ledger as LG

from helpers import staged_rows

# Invented statement lines for the test (one card export, amounts negative for spending).
STATEMENT = [
    ("01/03/2024", "STARBUCKS #12", None, "-4.50"),
    ("01/09/2024", "STARBUCKS  #12", None, "-5.25"),
    ("01/12/2024", "WHOLE FOODS MKT", "Grocery", "-$82.10"),
    ("01/20/2024", "PAYROLL", "Income", "2,000.00"),
    ("01/28/2024", "SHELL OIL 441", None, "(40.00)"),
    ("02/02/2024", "Corner Shop", "Shopping", "-19.99"),
    ("02/11/2024", "CITY WATER", "Utilities", "-60.00"),
    ("02/15/2024", "DELTA AIRLINES", None, "($1,200.00)"),
    ("02/21/2024", "ZZZ LLC", None, "-7.00"),
    ("02/25/2024", "NETFLIX.COM", None, "pending"),
]


@pytest.fixture(scope="module")
def ledger(spark):
    lines = [{"posted_date": d, "description": t, "category": c, "amount": a} for d, t, c, a in STATEMENT]
    staged = staged_rows(spark, {(1, "/bank", "card.csv"): lines})
    return LG.expense_ledger(staged).cache()


def test_summary_in_report_order(ledger):
    rows = [tuple(r) for r in R.spend_summary(ledger).collect()]
    assert rows == [
        ("Household", "Coffee", "STARBUCKS #12", 2, Decimal("-9.7500")),
        ("Household", "Dining", "WHOLE FOODS MKT", 1, Decimal("-82.1000")),
        ("Other_Services", "Shopping", "Corner Shop", 1, Decimal("-19.9900")),
        ("Travel", "Airfare", "DELTA AIRLINES", 1, Decimal("-1200.0000")),
        ("Travel", "Gas/Automotive", "SHELL OIL 441", 1, Decimal("-40.0000")),
        ("Uncategorized", "Uncategorized", "ZZZ LLC", 1, Decimal("-7.0000")),
        ("Utilities", "Utilities", "CITY WATER", 1, Decimal("-60.0000")),
        ("__ALL__", "__ALL__", "__TOTAL__", 8, Decimal("-1418.8400")),
    ]


def test_group_category_summary_travel(ledger):
    rows = [tuple(r) for r in R.group_category_summary(ledger).filter(F.col("category_group") == "Travel").collect()]
    assert rows == [("Travel", "Gas/Automotive", 1, Decimal("-40.0000")),
                    ("Travel", "Airfare", 1, Decimal("-1200.0000")),
                    ("Travel", "__GROUP_SUBTOTAL__", 2, Decimal("-1240.0000"))]


def test_monthly_totals(ledger):
    rows = [tuple(r) for r in R.monthly_totals(ledger).collect()]
    assert rows == [
        ("2024-01", "Household", Decimal("-91.8500")), ("2024-01", "Travel", Decimal("-40.0000")),
        ("2024-02", "Travel", Decimal("-1200.0000")), ("2024-02", "Utilities", Decimal("-60.0000")),
        ("2024-02", "Other_Services", Decimal("-19.9900")), ("2024-02", "Uncategorized", Decimal("-7.0000")),
    ]


def test_rule_audit(ledger):
    indexed = AU.index_expenses(ledger)
    matches = AU.rule_matches(indexed).orderBy("row_index").collect()
    assert [(r.row_index, r.matched_keyword) for r in matches] == [
        (0, "STARBUCKS"), (1, "STARBUCKS"), (2, "FOODS"), (3, "SHELL"), (6, "DELTA")]
    misses = AU.rule_misses(indexed).orderBy("row_index").collect()
    assert [(r.row_index, r.reason) for r in misses] == [
        (4, "no_keyword_match"), (5, "no_keyword_match"), (7, "no_keyword_match")]
    coverage = AU.rule_coverage(ledger).collect()
    assert len(coverage) == 18
    hits = {r.category: r.rule_hits for r in coverage}
    assert hits["Coffee"] == 2 and hits["Dining"] == 1 and hits["Airfare"] == 1 and hits["Gas/Automotive"] == 1
    assert sum(hits.values()) == 5
    assert {(r.total_rows, r.rule_coverage_pct) for r in coverage} == {(8, 62.5)}


def test_empty_ledger_still_has_totals(spark, ledger):
    empty = ledger.limit(0)
    assert [tuple(r) for r in R.spend_summary(empty).collect()] == [("__ALL__", "__ALL__", "__TOTAL__", 0, Decimal("0E-4"))]
    coverage = AU.rule_coverage(empty).collect()
    assert len(coverage) == 18 and {(r.rule_hits, r.total_rows, r.rule_coverage_pct) for r in coverage} == {(0, 0, 0.0)}


SIGN_CASES = [(0, 0, "amount_positive"), (0, 5, "amount_positive"), (1, 9, "amount_negative"),
              (1, 10, "amount_positive"), (2, 14, "amount_negative"), (2, 15, "amount_positive")]


@pytest.mark.parametrize("neg,pos,mode", SIGN_CASES)
def test_sign_threshold(spark, neg, pos, mode):
    lines = [{"description": "x", "amount": "-1.00"}] * neg + [{"description": "x", "amount": "2.00"}] * pos
    lines = lines or [{"description": "x", "amount": "0"}]
    staged = staged_rows(spark, {(7, "/d", "f.csv"): lines})
    conventions = LG.conventions_of(LG.landed_lines(staged)).collect()
    assert [(r.neg, r.pos, r.mode) for r in conventions] == [(neg, pos, mode)]


def test_modes_and_signs(spark):
    staged = staged_rows(spark, {
        (1, "/a", "checking.csv"): [{"description": "A", "debit": "$5.00"}, {"description": "B", "debit": " "},
                                    {"description": "C", "debit": "abc", "credit": "1"},
                                    {"description": "D", "credit": "9.00"}],
        (2, "/a", "savings.csv"): [{"description": "E", "deposit": "3.00"}],
        (3, "/a", "notes.csv"): [{"description": "F"}],
        (4, "/b", "checking.csv"): [{"date": "1/1/2024", "amount": "3"}],
    })
    signed = {(r.file_id, r.line_no): (r.mode, r.signed_amount)
              for r in LG.signed_lines(LG.landed_lines(staged)).collect()}
    assert signed[(1, 1)] == ("debit", Decimal("-5.0000"))
    assert signed[(1, 2)] == ("debit", Decimal("0E-4"))
    assert signed[(1, 3)] == ("debit", None)
    assert signed[(2, 1)] == ("credit_only", Decimal("0E-4"))
    assert signed[(3, 1)] == ("unknown", None)
    assert (4, 1) not in signed  # no merchant column: the file is rejected


def test_blank_title_and_copies(spark):
    title = {"transaction_date": "Table 1"}
    staged = staged_rows(spark, {(1, "/a", "f.csv"): [
        title, {"description": "X", "amount": "-1"}, {"description": " \t"}, title,
        {"description": "X", "amount": "-1"}]})
    copies = staged.unionByName(staged.filter(F.col("line_no") == 2))
    ledger = LG.expense_ledger(copies)
    assert sorted((r.line_no, r.signed_amount) for r in ledger.collect()) == [
        (2, Decimal("-1.0000")), (5, Decimal("-1.0000"))]
    kept = {r.line_no for r in LG.landed_lines(copies).lines.collect()}
    assert kept == {2, 4, 5}  # the later title look-alike stays
