"""Checks and suggestions on small rows made up for the tests, with results worked out by hand."""

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from spendframe.operators import analysis, enriched, history, lines
from spendframe.operators import reports as R
from spendframe.plans import jobs
from spendframe.plans import ledger as LG

from helpers import staged_rows


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_trend_alerts(spark):
    spend = {"2023-06": 100, "2023-07": 100, "2023-08": 100, "2023-09": 200, "2023-10": 251, "2023-12": 75, "2024-01": 60, "2024-09": 900}
    months = spark.createDataFrame([(1, m, "Food", -v) for m, v in spend.items()] + [(1, "2023-10", "food", -9)],
                                   "owner_id bigint, month string, category_group string, total_amount int")
    months = months.withColumn("total_amount", F.col("total_amount").cast("decimal(28,4)"))
    # September is exactly twice the average of 100, December exactly half of 150.2 only if rounded; the last month stands alone
    assert rows_of(analysis.trend_alerts(months)) == [
        (1, "2023-10", "Food", Decimal("251.0000"), 125.0, "up"), (1, "2023-12", "Food", Decimal("75.0000"), 150.2, "down"),
        (1, "2024-01", "Food", Decimal("60.0000"), 145.2, "down")]


def reconciled(spark):
    """Every outcome at least once."""
    return staged_rows(spark, {
        (1, "/a", "x"): [{"date": "Table 1"}, {"description": "A", "debit": "5"}, {"description": " "}, {"description": "B", "debit": "five"},
                         {"description": "C", "credit": "9"}, {"description": "D", "debit": "0"}],
        (2, "/a", "x"): [{"description": "E", "amount": "-3"}],
        (3, "/a", "x"): [{"date": "2024-01-01", "debit": "7"}],
        (4, "/b", "y"): [{"description": "F"}],
        (5, "/c", "z"): [{"date": "2024-01-01"}],
    })


def test_every_landed_line_has_an_outcome(spark, tmp_path):
    staged = reconciled(spark)
    counts = jobs.landing_reconciliation_job(staged.union(staged.where("file_id = 1")), str(tmp_path))
    assert {(r.source_dir, r.outcome): r.lines for r in counts.collect()} == {
        ("/a", "title"): 1, ("/a", "expense"): 1, ("/a", "blank"): 1, ("/a", "unreadable_amount"): 1, ("/a", "not_spending"): 2,
        ("/a", "column_missing"): 1, ("/a", "no_description"): 1, ("/b", "no_amount"): 1, ("/c", "no_description"): 1}
    kept = spark.read.parquet(os.path.join(tmp_path, "quarantine")).collect()
    assert {(r.file_id, r.line_no, r.outcome, r.debit) for r in kept} == {
        (1, 4, "unreadable_amount", "five"), (3, 1, "no_description", "7"), (5, 1, "no_description", None)}


def labelled(spark, rows):
    return spark.createDataFrame(rows, "description_clean string, category string")


def test_labels_from_history(spark, tmp_path, monkeypatch):
    told = labelled(spark, [("zeta  Shop", " Gifts "), ("ZETA SHOP", "Gifts"), ("Zeta Shop", "Toys"), ("Omega", "b"), ("Omega", "B"), ("Omega", " "),
                            ("Psi", "uncategorized"), (None, "Toys"), ("", "Toys"), ("Starbucks", "Toys"), ("Dotted", "coffee")])
    staged = staged_rows(spark, {(1, "/a", "x"): [
        {"description": d, "category": c, "amount": "-1"} for d, c in
        [("Zeta Shop", None), ("omega", None), ("Psi", None), ("", None), ("starbucks", None), ("Zeta shop", "Own"), ("DOTTED", None)]]})
    want = {1: ("history", "Gifts", "Gifts"), 2: ("history", "B", "B"), 3: ("none", "Uncategorized", "Uncategorized"),
            4: ("none", "Uncategorized", "Uncategorized"), 5: ("rule", "Coffee", "Household"), 6: ("bank", "Own", "Own"),
            7: ("history", "coffee", "Household")}
    got = jobs.label_from_history_job(staged, told, str(tmp_path))
    assert {r.line_no: (r.label_source, r.category, r.category_group) for r in got.collect()} == want
    summary = spark.read.csv(os.path.join(tmp_path, "summary_expenses"), header=True).collect()
    assert {r.category for r in summary if r.description == "Zeta Shop"} == {"Gifts"} and summary[-1]["count"] == "7"
    # a history too large to broadcast gives the same labels
    monkeypatch.setattr("spendframe.operators.joins.fits_broadcast", lambda *a, **k: False)
    spread = history.label_from_history(LG.expense_ledger(staged), history.merchant_labels(told))
    assert {r.line_no: (r.label_source, r.category, r.category_group) for r in spread.collect()} == want


def test_keyword_suggestions(spark):
    rows = [("Blüte-Garden garden 12", " Plants")] * 16 + [("garden4x4", "Tools")] * 4 + [("blüte", "Uncategorized")] * 90 + [("Starbucks garden", "Toys")] * 50
    assert rows_of(history.keyword_suggestions(labelled(spark, rows))) == [("GARDEN", "Plants", 20, 0.8)]


def test_refunds_by_sign_mode(spark):
    staged = staged_rows(spark, {
        (1, "/debit", "x"): [{"description": "Shop", "debit": "50"}, {"description": "Shop", "credit": "20"}, {"description": "Shop", "debit": "-5"},
                             {"description": "Pay", "credit": "99"}, {"description": "", "debit": "1"}, {"description": "", "credit": "1"}],
        (2, "/neg", "x"): [{"description": "Air", "amount": "-10"}, {"description": "Air", "amount": "15"}, {"description": "Bus", "amount": "-3"}],
        (3, "/pos", "x"): [{"description": "Hat", "amount": "8"}] * 10 + [{"description": "Hat", "amount": "-8"}],
    })
    got = analysis.merchant_refunds(LG.signed_lines(LG.landed_lines(staged)))
    money = lambda *v: tuple(Decimal(x).quantize(Decimal("0.0001")) for x in v)
    assert rows_of(got) == [(1, "Air", *money(10, 15, -5)), (1, "Hat", *money(80, 8, 72)), (1, "Shop", *money(50, 25, 25))]


RULES = "rule_set_id bigint, priority int, category string, keyword_no int, keyword string"


def listing(spark, files):
    rows = [(i, 1, p, len(c or b""), None if c is None else bytearray(c), dt.datetime(2024, 1, 1)) for i, (p, c) in enumerate(files)]
    return spark.createDataFrame(rows, "file_id bigint, owner_id bigint, path string, length bigint, content binary, modified_at timestamp")


def test_detail_columns_and_trimmed_cells(spark):
    staged = staged_rows(spark, {(1, "/a", "x"): [{"posted_date": "1/2/2024", "description": " Cafe \t", "payee": " P ", "credit": "1", "debit": " 5 ", "date": "no"}]})
    detail = LG.select_detail(LG.expense_rows(staged))
    assert "credit" not in detail.columns
    row = detail.first()
    assert (row.posted_date, row.description, row.payee, row.debit, row.date, row.memo) == (dt.date(2024, 1, 2), "Cafe", "P", "5", None, None)
    trimmed = lines.trim_strings(staged).first()
    assert (trimmed.description, trimmed.debit, trimmed.memo) == ("Cafe", "5", None)


def test_parse_failures_and_late_files(spark):
    cells = [{"description": "a", "posted_date": "2/30/2024", "debit": "12,x"}, {"description": "a", "posted_date": " 2/30/2024", "debit": " "},
             {"description": "a", "posted_date": "2023-11-01", "debit": "1", "credit": "5-"}, {"description": "a", "date": "soon"}]
    staged = staged_rows(spark, {(1, "/a", "x"): cells, (2, "/a", "y"): [{"description": "b", "posted_date": "2024-02-28"}]})
    assert rows_of(analysis.date_parse_failures(staged)) == [("/a", "x", "date", 1, 1), ("/a", "x", "posted_date", 2, 1)]
    assert rows_of(analysis.money_parse_failures(LG.landed_lines(staged).lines)) == [("/a", "x", "credit", 1), ("/a", "x", "debit", 1)]
    late = analysis.late_landing_files(staged).collect()
    assert [(r.file_id, r.newest_posted, r.days_late) for r in late] == [(1, dt.date(2023, 11, 1), 121)]


def test_overrides_and_conventions(spark):
    staged = staged_rows(spark, {
        (1, "/a", "x"): [{"description": "Starbucks", "category": "Dining", "amount": "-2"}, {"description": "Starbucks", "category": "Fees", "amount": "-3"},
                         {"description": "Zed", "category": "Fees", "amount": "-4"}, {"description": "Pay", "amount": "50"}],
        (2, "/b", "y"): [{"description": "Note"}]})
    audit = analysis.category_override_audit(LG.expense_ledger(staged))
    assert rows_of(audit) == [("Dining", "Coffee", 1, Decimal("-2.0000"), True), ("Fees", "Coffee", 1, Decimal("-3.0000"), False)]
    landed = LG.landed_lines(staged)
    signed = LG.signed_lines(landed)
    report = analysis.source_convention_report(signed, LG.conventions_of(landed), R.source_totals(signed.where("signed_amount < 0")))
    assert rows_of(report) == [("/a", "x", "amount_negative", 3, 1, 1, 4, 3, Decimal("-9.0000")), ("/b", "y", "unknown", 0, 0, 1, 1, 0, Decimal("0.0000"))]


def test_relabelled_rows(spark):
    rows = spark.createDataFrame([("Starbucks", "fees"), ("Starbucks", "fees"), ("Zed", " "), (None, "Coffee")], "description string, category string")
    assert rows_of(enriched.relabel(rows)) == [
        ("Starbucks", "fees", 2, "Coffee", "STARBUCKS", "Coffee", "Household"), ("Zed", " ", 1, None, None, "Uncategorized", "Uncategorized"),
        (None, "Coffee", 1, None, None, "Coffee", "Household")]
