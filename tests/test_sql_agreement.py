"""Every job that has a plain SQL statement agrees with it, run on DuckDB over the same tables."""

import os

import duckdb
import pytest

from spendframe.plans import batch, sql_statements

from helpers import assert_same_rows

TABLES = ["staged_rows", "export_files", "labelled_rows", "keyword_rules", "group_patterns", "run_requests"]


def duck(data_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con


# Jobs that replay the tables batch by batch are checked on small built
# landings in test_incremental.py; at this scale they take minutes each.
BATCH_BY_BATCH = {"resume_after_stop", "ledger_upsert_by_file", "monthly_totals_upsert", "ledger_upsert_by_file", "stream_expense_ledger",
                  "stream_spend_summary", "stream_monthly_totals", "stream_source_totals", "stream_rule_coverage"}


@pytest.mark.parametrize("name", [n for n in sql_statements.available() if n not in BATCH_BY_BATCH])
def test_job_matches_sql(spark, sf_mid, name):
    expected = duck(sf_mid).sql(sql_statements.statement(name)).to_arrow_table().to_pandas()
    assert_same_rows(getattr(batch, name)(spark, sf_mid), expected)
