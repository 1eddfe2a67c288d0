"""Accounts exported again and again, on small statement lines made up for the tests."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from spendframe.operators import purchases
from spendframe.operators.roles import layout_drift
from spendframe.plans import jobs
from spendframe.plans import ledger as LG

from helpers import staged_rows

FEB, MARCH = dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1)


def line(posted, text, amount, **more):
    return {"posted_date": posted, "description": text, "amount": amount, **more}


@pytest.fixture(scope="module")
def overlapping(spark):
    """Two exports of one account that share some days."""
    return staged_rows(spark, {
        (5, "/a", "x.csv"): [line("2024-01-02", "Coffee", "-3", landed_at=MARCH), line("2024-01-02", "Coffee  ", "-3", landed_at=MARCH),
                             line("2024-01-03", "Rent", "-900", landed_at=MARCH), line("bad", "Rent", "-900", landed_at=MARCH)],
        (9, "/a", "x.csv"): [line("1/2/2024", "Coffee", "-3.00", landed_at=FEB), line("2024-01-03", "Rent", "-900", landed_at=FEB),
                             line("bad", "Rent", "-900", landed_at=FEB), line(None, "Bus", "-2", date="2024-02-01", landed_at=FEB)],
        (7, "/b", "x.csv"): [line("2024-01-03", "Rent", "-900")],
    })


def test_overlapping_exports_count_once(spark, overlapping, tmp_path):
    ledger = jobs.overlap_free_ledger_job(overlapping, str(tmp_path))
    # file 5 holds both coffees; file 9 landed first; undated lines and another account's rent stay
    assert {(r.file_id, r.line_no) for r in ledger.collect()} == {(5, 1), (5, 2), (9, 2), (5, 4), (9, 3), (9, 4), (7, 1)}
    dropped = spark.read.parquet(os.path.join(tmp_path, "lines", "part=dropped"))
    assert {(r.file_id, r.line_no) for r in dropped.collect()} == {(9, 1), (5, 3)}
    monthly = spark.read.csv(os.path.join(tmp_path, "monthly_categorygroup_totals_long"), header=True).collect()
    assert {r.month: r.total_amount for r in monthly if r.category_group == "Uncategorized"} == {"2024-01": "-1800.0000"}
    assert {(r.month, r.total_amount) for r in monthly if r.category_group == "Household"} == {("2024-01", "-6.0000")}
    summary = spark.read.csv(os.path.join(tmp_path, "summary_expenses"), header=True).collect()
    assert summary[-1]["count"] == "7" and summary[-1].total_amount == "-3608.0000"


def test_charges_recur_in_unbroken_runs(spark):
    months = ["2023-11-30", "2023-12-01", "2024-01-15", "2024-01-15", "2024-03-01", "2024-04-01", "2024-05-09", "2024-06-01"]
    gym = [line(m, "Gym", "-20") for m in months]
    other = [line("2024-02-02", "Gym", "-21"), *[line(f"2024-0{m}-01", "", "-5") for m in range(1, 6)], line("2024-07-01", "Gym", "-20", owner_id=2)]
    staged = staged_rows(spark, {(1, "/a", "x.csv"): gym + other, (2, "/a", "x.csv"): gym[:3]})
    found = purchases.recurring_charges(purchases.with_day(LG.expense_rows(staged))).collect()
    assert sorted(map(tuple, found)) == [(1, "Gym", Decimal("-20.0000"), "2023-11", "2024-01", 3), (1, "Gym", Decimal("-20.0000"), "2024-03", "2024-06", 4)]


def test_layout_drift(spark):
    amount, value = {"description": "a", "amount": "-1"}, {"description": "a", "value": "-1"}
    staged = staged_rows(spark, {
        (1, "/a", "x"): [amount] * 5, (2, "/a", "x"): [value], (3, "/a", "x"): [value], (4, "/a", "x"): [{"description": "b", "balance": "1"}],
        # two layouts as frequent as each other: that of the file landed first is usual
        (6, "/b", "x"): [value | {"landed_at": FEB}], (5, "/b", "x"): [amount],
    })
    rows = {r.file_id: (r.amount_col, r.usual_amount_col, r.usual_description_col) for r in layout_drift(staged).collect()}
    assert rows == {1: ("amount", "value", "description"), 4: (None, "value", "description"), 5: ("amount", "value", "description")}
