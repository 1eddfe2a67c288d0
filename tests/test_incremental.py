"""Day-by-day, resumed and streaming builds end equal to the one-shot batch results."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from spendframe.operators import audit as AU
from spendframe.operators import reports as R
from spendframe.operators.lines import DATA_COLUMNS
from spendframe.plans import ledger as LG
from spendframe.streaming import jobs as ST

from helpers import STAGED_SCHEMA, staged_rows


def landed(spark):
    """Invented landings: a card source whose convention flips when a later file lands,
    a checking source, a file landed twice, and a row dated months before its landing."""
    def row(file_id, line_no, src, day, **cells):
        return (file_id, line_no, 1, "/land", src, dt.datetime(2024, 1, day, 9),
                *[cells.get(c) for c in DATA_COLUMNS])
    rows = [
        # day 1: card.csv looks positive-is-spending (two positives, no negatives)
        row(1, 1, "card.csv", 1, posted_date="2023-10-01", description="STARBUCKS", amount="4.00"),
        row(1, 2, "card.csv", 1, posted_date="2024-01-01", description="SHELL", amount="30.00"),
        row(2, 1, "checking.csv", 1, posted_date="2024-01-01", description="RENT SHILTS", debit="900"),
        # day 2: checking file landed twice (identical rows)
        row(3, 1, "checking.csv", 2, posted_date="2024-01-02", description="UBER TRIP", debit="12.50"),
        row(3, 1, "checking.csv", 2, posted_date="2024-01-02", description="UBER TRIP", debit="12.50"),
        # day 3: a card file with negatives flips card.csv to negative-is-spending
        row(4, 1, "card.csv", 3, posted_date="2024-01-03", description="TARGET", amount="-20.00"),
        row(4, 2, "card.csv", 3, posted_date="2024-01-04", description="NETFLIX", amount="-9.99"),
    ]
    return spark.createDataFrame(rows, STAGED_SCHEMA)


def rows_of(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


LEDGER_COLS = ["file_id", "line_no", "source_dir", "source_file", "signed_amount", "category", "category_group"]


def test_streams_equal_batch(spark):
    staged = landed(spark)
    ledger = LG.expense_ledger(staged)
    root = tempfile.mkdtemp(prefix="run-stream-")
    state = ST._streamed(staged, root, ("summary", "monthly", "sources", "rules"))
    assert rows_of(state.ledger(), LEDGER_COLS) == rows_of(ledger, LEDGER_COLS)
    summary_cols = ["category_group", "category", "description", "count", "total_amount"]
    assert rows_of(state.spend_summary(), summary_cols) == rows_of(R.spend_summary(ledger), summary_cols)
    assert rows_of(state.monthly_totals(), ["month", "category_group", "total_amount"]) == \
        rows_of(R.monthly_totals(ledger), ["month", "category_group", "total_amount"])
    assert rows_of(state.source_totals(), ["source_dir", "source_file", "rows", "total_amount"]) == \
        rows_of(R.source_totals(ledger), ["source_dir", "source_file", "rows", "total_amount"])
    cov_cols = ["category", "rule_hits", "total_rows", "rule_coverage_pct"]
    assert rows_of(state.rule_coverage(), cov_cols) == rows_of(AU.rule_coverage(ledger), cov_cols)


def test_streamed_summary_of_nothing_is_zero(spark):
    rows = ST.stream_spend_summary(landed(spark).limit(0), tempfile.mkdtemp(prefix="run-nothing-")).collect()
    assert [(r.description, r["count"], float(r.total_amount)) for r in rows] == [("__TOTAL__", 0, 0.0)]


def test_a_long_history_streams_in_few_batches(spark, monkeypatch):
    """A backlog must not cost a round of Spark jobs for every few landing days."""
    day = lambda n: dt.datetime(2023, 1, 1) + dt.timedelta(days=n)
    staged = staged_rows(spark, {(n, "/land", "card.csv"): [{"description": "SHELL", "amount": "5" if n < 90 else "-7", "landed_at": day(n)}]
                                 for n in range(200)})
    batches, apply = [], ST.IncrementalLedger.apply
    monkeypatch.setattr(ST.IncrementalLedger, "apply", lambda *a: (batches.append(a[1].agg(F.min("file_id"), F.max("file_id")).first()), apply(*a)))
    got = ST.stream_source_totals(staged, tempfile.mkdtemp(prefix="run-long-"))
    assert [tuple(b) for b in batches] == [(0, 49), (50, 99), (100, 149), (150, 199)]  # in landing order
    # the later negatives turn the source's convention, so the first 90 rows are no spending
    assert [(r.rows, float(r.total_amount)) for r in got.collect()] == [(110, -770.0)]
