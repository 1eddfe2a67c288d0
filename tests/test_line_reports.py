"""Line-level jobs and data-quality reports over a small made-up landing, with results worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from spendframe.operators import enriched as EN
from spendframe.plans import batch

from helpers import staged_rows


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    """A card export with unreadable cells, and an export that landed a year late; every line landed twice."""
    staged = staged_rows(spark, {
        (1, "/a", "card.csv"): [
            {"posted_date": "1/5/2024", "transaction_date": "soon", "date": " ", "description": " STARBUCKS  12 ",
             "memo": "\u00a0m\t", "category": "Dining Out", "debit": " 4.00 "},
            {"posted_date": "never", "transaction_date": "soon ", "description": "ODD SHOP", "debit": "abc"}],
        (2, "/b", "old.csv"): [
            {"posted_date": "1/1/2023", "description": "SHELL", "amount": "-7", "category": "Shopping"},
            {"posted_date": "3/1/2023", "description": "SHELL", "amount": "-3", "category": "Shopping"}]})
    folder = tmp_path_factory.mktemp("landing")
    staged.unionByName(staged).write.parquet(str(folder / "staged_rows.parquet"))
    return str(folder)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_trim_strings(spark, landing):
    lines = {(r.file_id, r.line_no): r for r in batch.trim_strings(spark, landing).collect()}
    assert set(lines) == {(1, 1), (1, 2), (2, 1), (2, 2)}
    first = lines[1, 1]
    assert (first.description, first.memo, first.date, first.debit, first.amount) == ("STARBUCKS  12", "m", "", "4.00", None)
    assert lines[1, 2].transaction_date == "soon"


def test_select_detail(spark, landing):
    detail = batch.select_detail(spark, landing)
    assert not {"credit", "deposit", "inflow"} & set(detail.columns)
    found = {(r.file_id, r.line_no): r for r in detail.collect()}
    assert set(found) == {(1, 1), (2, 1), (2, 2)}
    first = found[1, 1]
    assert (first.posted_date, first.transaction_date, first.date) == (dt.date(2024, 1, 5), None, None)
    assert (first.description, first.memo, first.debit, first.amount) == ("STARBUCKS  12", "m", "4.00", None)
    assert (first.signed_amount, first.category) == (Decimal("-4.0000"), "Coffee")


def test_parse_failures(spark, landing):
    assert rows(batch.date_parse_failures(spark, landing)) == [
        ("/a", "card.csv", "posted_date", 1, 1), ("/a", "card.csv", "transaction_date", 2, 1)]
    assert rows(batch.money_parse_failures(spark, landing)) == [("/a", "card.csv", "debit", 1)]


def test_late_landing_files(spark, landing):
    assert [(r.file_id, r.newest_posted, r.days_late) for r in batch.late_landing_files(spark, landing).collect()] == [
        (2, dt.date(2023, 3, 1), 366)]


def test_category_override_audit(spark, landing):
    assert rows(batch.category_override_audit(spark, landing)) == [
        ("Shopping", "Gas/Automotive", 2, Decimal("-10.0000"), False),
        ("Dining Out", "Coffee", 1, Decimal("-4.0000"), True)]


def test_source_convention_report(spark, landing):
    assert rows(batch.source_convention_report(spark, landing)) == [
        ("/a", "card.csv", "debit", 0, 0, 1, 2, 1, Decimal("-4.0000")),
        ("/b", "old.csv", "amount_negative", 2, 0, 1, 2, 2, Decimal("-10.0000"))]


def test_row_positions(spark, landing):
    assert sorted(rows(batch.row_index(spark, landing))) == [(1, 1, 0), (2, 1, 1), (2, 2, 2)]
    assert sorted(r.row_index for r in batch.rule_matches(spark, landing).collect()) == [0, 1, 2]
    assert batch.rule_misses(spark, landing).collect() == []


def test_categorize_counts_each_text_once(spark):
    labelled = spark.createDataFrame(
        [("STARBUCKS 1", "x"), ("STARBUCKS 1", "x"), (None, " "), ("odd", " Dining ")], "description string, category string")
    assert sorted(rows(EN.relabel(labelled)), key=str) == sorted([
        ("STARBUCKS 1", "x", 2, "Coffee", "STARBUCKS", "Coffee", "Household"),
        (None, " ", 1, None, None, "Uncategorized", "Uncategorized"),
        ("odd", " Dining ", 1, None, None, "Dining", "Household")], key=str)
