"""Moves between own accounts, merchant names and months, on small statement lines made up for the tests."""

import datetime as dt
import os
import random
from decimal import Decimal

from spendframe.operators import analysis, merchants, purchases, transfers
from spendframe.plans import jobs
from spendframe.plans import ledger as LG

from helpers import staged_rows

LINES = ("owner_id bigint, source_dir string, source_file string, file_id bigint, line_no bigint, day date, "
         "signed_amount decimal(18,4), came_in decimal(18,4)")


def paired_one_by_one(lines, days=3):
    """The rule as it reads: outgoing lines in order, each with the first free incoming line that fits."""
    dated = sorted((line for line in lines if line[5] is not None), key=lambda line: (line[5], line[3], line[4]))
    taken, pairs = set(), set()
    for out in dated:
        for back in dated if out[6] is not None and out[6] < 0 else ():
            fits = out[0] == back[0] and out[1:3] != back[1:3] and -out[6] == back[7] and abs((out[5] - back[5]).days) <= days
            if fits and back[3:5] not in taken:
                taken.add(back[3:5])
                pairs.add((*out[3:5], *back[3:5]))
                break
    return pairs


def test_transfers_match_the_rule_applied_one_by_one(spark):
    dice = random.Random(7)
    lines = []
    for number in range(1500):
        size = Decimal(dice.choice([20, 20, 20, 35]))
        day = dt.date(2024, 1, 1) + dt.timedelta(days=dice.choice([dice.randrange(40), 100 + dice.randrange(400)]))
        out, back = dice.choice([(-size, None), (-size, None), (Decimal(0), size), (None, size), (-size, size)])
        source = dice.choice(["a", "b", "c"])
        lines.append((dice.randrange(3), "/" + source, "x.csv", ord(source), number, None if number % 50 == 0 else day, out, back))
    found = transfers.transfers(spark.createDataFrame(lines, LINES)).collect()
    assert len(found) > 300
    assert set(map(tuple, found)) == paired_one_by_one(lines) and len(set(found)) == len(found)


def test_transfers_of_no_lines(spark):
    assert transfers.transfers(spark.createDataFrame([], LINES)).collect() == []


def test_ledger_without_transfers(spark, tmp_path):
    staged = staged_rows(spark, {
        (1, "/checking", "x.csv"): [
            {"posted_date": "2024-01-30", "description": "Card payment", "debit": "50"},
            {"posted_date": "2024-01-30", "description": "Card payment", "debit": "50"},   # only one came in
            {"posted_date": "2024-01-31", "description": "Groceries", "debit": "8"},
            {"posted_date": "2024-01-31", "description": "Refund", "credit": "8"},         # own account: no transfer
            {"posted_date": "soon", "description": "Savings", "debit": "70"}],             # no day
        (2, "/card", "x.csv"): [
            {"posted_date": "2024-02-02", "description": "Thank you", "amount": "50"},
            {"posted_date": "2024-02-03", "description": "Thank you", "amount": "50"},     # four days later
            {"posted_date": "2024-02-03", "description": "Cinema", "amount": "-12"}],
        (3, "/savings", "x.csv"): [
            {"date": "2024-02-04", "details": "", "credit": "12"},
            {"date": "2024-01-30", "details": "From checking", "credit": "70"}],
    })
    lines = jobs.transfer_free_ledger_job(staged, str(tmp_path)).collect()
    taken = {(r.file_id, r.line_no): (r.in_file_id, r.in_line_no) for r in lines}
    assert taken == {(1, 1): (2, 1), (1, 2): (None, None), (1, 3): (None, None), (1, 5): (None, None), (2, 3): (3, 1)}
    ledger = spark.read.parquet(os.path.join(tmp_path, "lines", "part=ledger"))
    assert {(r.file_id, r.line_no) for r in ledger.collect()} == {(1, 2), (1, 3), (1, 5)}
    summary = spark.read.csv(os.path.join(tmp_path, "summary_expenses"), header=True).collect()
    assert summary[-1]["count"] == "3" and summary[-1].total_amount == "-128.0000"
    monthly = spark.read.csv(os.path.join(tmp_path, "monthly_categorygroup_totals_long"), header=True).collect()
    assert {r.month for r in monthly} == {"2024-01"} and sum(Decimal(r.total_amount) for r in monthly) == -58


def test_merchant_names(spark):
    rows = {"Blue Cafe": 3, "BLUE CAFE #12 Oslo": 1, "cafe blue": 1, "Oslo Blue Bar": 2, "Bar Oslo": 2, "Kiosk 7": 1, "KIOSK": 1,
            "24/7": 1, "": 1, "Straße Nord": 1, "STRASSE 5 nord": 1, "A B": 1, "B C": 1, "a b c": 1}
    ledger = spark.createDataFrame([(text, Decimal(-1)) for text, n in rows.items() for _ in range(n)],
                                   "description_clean string, signed_amount decimal(18,4)")
    named = merchants.name_merchants(merchants.merchant_texts(ledger)).collect()
    assert {r.description_clean: r.merchant for r in named} == {
        "Blue Cafe": "BLUE CAFE", "BLUE CAFE #12 Oslo": "BLUE CAFE", "cafe blue": "BLUE CAFE", "Oslo Blue Bar": "BAR OSLO",
        "Bar Oslo": "BAR OSLO", "Kiosk 7": "KIOSK", "KIOSK": "KIOSK", "24/7": "24/7", "": "",
        "Straße Nord": "NORD STRASSE", "STRASSE 5 nord": "NORD STRASSE", "A B": "A B", "B C": "B C", "a b c": "A B"}
    assert {r.description_clean: (r.rows, r.total_amount) for r in named}["Blue Cafe"] == (3, -3)


def test_summary_by_merchant(spark, tmp_path):
    texts = ["Blue Cafe", "BLUE CAFE 12", "Kiosk"]
    staged = staged_rows(spark, {(1, "/a", "x.csv"): [{"posted_date": "2024-01-02", "description": t, "amount": "-2"} for t in texts]})
    jobs.merchant_report_job(staged, str(tmp_path))
    summary = spark.read.csv(os.path.join(tmp_path, "summary_expenses"), header=True).collect()
    assert [(r.description, r["count"], r.total_amount) for r in summary if r.description != "KIOSK"] == [
        ("BLUE CAFE", "2", "-4.0000"), ("__TOTAL__", "3", "-6.0000")]


def test_months_without_export(spark):
    staged = staged_rows(spark, {
        (1, "/a", "x.csv"): [{"posted_date": "2023-10-31"}, {"posted_date": "never", "date": "1/1/2024"}, {"posted_date": "bad"}],
        (2, "/a", "y.csv"): [{"transaction_date": "2024-02-01", "balance": "1"}, {"date": "2024-04-30"}, {"date": "2024-04-30"}],
        (3, "/b", "x.csv"): [{"date": "2024-01-01"}], (4, "/a", "x.csv"): [{"date": "2023-11-01", "owner_id": 2}],
    })
    assert sorted(map(tuple, purchases.missing_exports(staged).collect())) == [
        (1, "/a", "2023-11", "2023-12", 2), (1, "/a", "2024-03", "2024-03", 1)]


def test_months_restated_by_late_files(spark):
    def bought(landed, amount):
        return {"posted_date": "2023-12-05", "description": "zzz", "amount": amount, "landed_at": landed}

    on_time, late = dt.datetime(2024, 1, 31, 23, 59, 59), dt.datetime(2024, 2, 1)
    again = {"posted_date": "2024-01-05", "description": "zzz", "amount": "-1", "landed_at": late}
    staged = staged_rows(spark, {(1, "/a", "x.csv"): [bought(on_time, "-5")], (2, "/a", "y.csv"): [bought(late, "-2"), bought(late, "-1"), again]})
    found = analysis.restated_months(LG.expense_rows(staged.union(staged), more_cells=["landed_at"])).collect()
    assert [tuple(r) for r in found] == [("2023-12", "Uncategorized", -5, 2, 1, -8)]
