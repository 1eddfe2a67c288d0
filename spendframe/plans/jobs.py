"""Whole jobs: landed rows or labelled rows in, every report written out.

Each job first writes its ledger as a parquet table under the output
folder and builds every report from that table, so the expensive ledger is
computed once, lineage is cut, and a lost executor only re-reads files.
Reruns overwrite every output and never read earlier outputs as input.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendframe.functions.rules import DEFAULT_GROUPS, DEFAULT_RULES, GroupMap, KeywordRules
from spendframe.functions.text import strip_ws
from spendframe.operators import audit as AU
from spendframe.operators import enriched as EN
from spendframe.operators import history as H
from spendframe.operators import merchants as M
from spendframe.operators import outcomes as O
from spendframe.operators import purchases as P
from spendframe.operators import reports as R
from spendframe.operators import transfers as T
from spendframe.operators.joins import join_side, join_spread
from spendframe.operators.lines import LINE_KEY, SOURCE_KEY, with_data_columns
from spendframe.operators.roles import file_facts, with_role_cells
from spendframe.operators.signs import came_in
from spendframe.plans import ledger as LG
from spendframe.sinks import reports as K

LEDGER_TABLE_COLUMNS = LG.LEDGER_COLUMNS + ["detail_description"]


def write_ledger(staged: DataFrame, out_dir: str, rules: KeywordRules = DEFAULT_RULES,
                 groups: GroupMap = DEFAULT_GROUPS) -> DataFrame:
    """Build the expense ledger, write it as a table and return the written table.

    Files with no merchant column are written beside it as rejects.
    """
    spark = staged.sparkSession
    K.write_report(LG.description_rejects(file_facts(with_data_columns(staged))).orderBy("file_id"),
                   os.path.join(out_dir, "rejects"))
    rows = LG.expense_rows(staged, rules, groups, cells=["description"])
    table = rows.withColumn("detail_description", strip_ws("description_cell")).select(*LEDGER_TABLE_COLUMNS)
    path = os.path.join(out_dir, "ledger")
    table.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def landed_report_job(staged: DataFrame, out_dir: str, rules: KeywordRules = DEFAULT_RULES,
                      groups: GroupMap = DEFAULT_GROUPS) -> DataFrame:
    """Ledger, then the summary, group tables, monthly totals and matrix, source
    totals and rule audits, all written under out_dir. Returns the summary."""
    ledger = write_ledger(staged, out_dir, rules, groups)

    summary = R.spend_summary(ledger)
    K.write_report(summary, os.path.join(out_dir, "summary_expenses"))

    detail = R.group_detail(ledger.select(
        "category_group", "file_id", "line_no", F.col("detail_description").alias("description"),
        "category", "signed_amount", AU.source_path().alias("_path"),
    ), order_col="_path", keep_order=True)
    cat_summary = R.group_category_summary(ledger)
    K.write_by_group(detail, cat_summary, os.path.join(out_dir, "grouped_tables"))

    monthly = R.monthly_totals(ledger)
    K.write_report(monthly, os.path.join(out_dir, "monthly_categorygroup_totals_long"))
    K.write_report(R.monthly_pivot(monthly), os.path.join(out_dir, "monthly_categorygroup_matrix"))
    K.write_report(R.source_totals(ledger), os.path.join(out_dir, "per_source_debug"))

    indexed = AU.index_expenses(ledger.select(*LG.LEDGER_COLUMNS))
    K.write_rows(AU.rule_matches(indexed).orderBy("row_index"), os.path.join(out_dir, "category_rule_matches"))
    K.write_rows(AU.rule_misses(indexed).orderBy("row_index"), os.path.join(out_dir, "category_rule_misses"))
    K.write_report(AU.rule_coverage(ledger, rules), os.path.join(out_dir, "category_rule_summary"))
    return summary


def enriched_report_job(labelled: DataFrame, out_dir: str) -> DataFrame:
    """Reports rebuilt from labelled rows as they are: no filter, no relabelling.

    Fails on an empty input rather than writing an empty report. Returns the
    summary by group, label before grouping and merchant, with its total row.
    """
    typed = EN.scan_enriched(labelled)
    if typed.limit(1).count() == 0:
        raise ValueError("no labelled rows to report on")
    table_path = os.path.join(out_dir, "labelled")
    typed.write.mode("overwrite").parquet(table_path)
    typed = labelled.sparkSession.read.parquet(table_path)

    summary = EN.enriched_summary(typed)
    K.write_report(summary, os.path.join(out_dir, "summary_expenses"))
    grouped = typed.filter(F.col("category_group").isNotNull())
    detail = R.group_detail(grouped.select(
        "category_group", F.lit(None).cast("bigint").alias("file_id"), F.lit(None).cast("bigint").alias("line_no"),
        "description", F.col("category_original").alias("category"), "signed_amount",
    ), order_col=None, keep_order=True)
    K.write_by_group(detail, EN.enriched_group_summary(typed), os.path.join(out_dir, "grouped_tables"))
    K.write_report(EN.enriched_monthly_totals(typed), os.path.join(out_dir, "monthly_categorygroup_totals_long"))
    return summary


def overlap_free_ledger_job(staged: DataFrame, out_dir: str, rules: KeywordRules = DEFAULT_RULES,
                            groups: GroupMap = DEFAULT_GROUPS) -> DataFrame:
    """Ledger and reports of exports that overlap, with each purchase counted once.

    Writes lines/ with the partitions part=ledger and part=dropped, the spend
    summary and the monthly totals, and returns the ledger.
    """
    expenses = P.with_day(LG.expense_rows(staged, rules, groups, cells=P.DAY_CELLS))
    marked = P.mark_counted(expenses.select(*LG.LEDGER_COLUMNS, "day"), P.file_landings(staged))
    path = os.path.join(out_dir, "lines")
    marked.withColumn("part", F.when(F.col("counted"), "ledger").otherwise("dropped")).drop("counted") \
        .write.mode("overwrite").partitionBy("part").parquet(path)
    schema = marked.drop("counted").withColumn("part", F.lit("")).schema
    ledger = staged.sparkSession.read.schema(schema).parquet(path).filter(F.col("part") == "ledger").drop("part")
    K.write_report(R.spend_summary(ledger), os.path.join(out_dir, "summary_expenses"))
    K.write_report(R.monthly_totals(ledger, date_col="day"), os.path.join(out_dir, "monthly_categorygroup_totals_long"))
    return ledger


def landing_reconciliation_job(staged: DataFrame, out_dir: str) -> DataFrame:
    """Lines per source and outcome, so that no spending is lost unseen.

    Writes lines/ (each line's outcome) and quarantine/ (the cells of lines that
    may be spending but can't be read), and returns the counts.
    """
    spark = staged.sparkSession
    staged = with_data_columns(staged)
    landed = LG.landed_lines(staged)
    modes = LG.conventions_of(landed).select(*SOURCE_KEY, "mode")
    lines = with_role_cells(join_side(staged, landed.facts, "file_id", small_is_bounded=landed.bounded))
    lines = join_side(lines, modes, SOURCE_KEY, "left", small_is_bounded=landed.bounded)
    outcomes = O.line_outcomes(lines)
    path = os.path.join(out_dir, "lines")
    outcomes.write.mode("overwrite").parquet(path)
    outcomes = spark.read.schema(outcomes.schema).parquet(path)
    outcomes.filter(F.col("cells").isNotNull()).select("file_id", "line_no", *SOURCE_KEY, "outcome", "cells.*") \
        .write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))
    return O.outcome_counts(outcomes)


def label_from_history_job(staged: DataFrame, labelled: DataFrame, out_dir: str, rules: KeywordRules = DEFAULT_RULES,
                           groups: GroupMap = DEFAULT_GROUPS) -> DataFrame:
    """Ledger whose unlabelled rows take the label that users gave their merchant before.

    Writes the relabelled ledger and the spend summary over it, and returns the ledger.
    """
    ledger = H.label_from_history(LG.expense_ledger(staged, rules, groups), H.merchant_labels(labelled), groups)
    path = os.path.join(out_dir, "ledger")
    ledger.write.mode("overwrite").parquet(path)
    ledger = staged.sparkSession.read.schema(ledger.schema).parquet(path)
    K.write_report(R.spend_summary(ledger), os.path.join(out_dir, "summary_expenses"))
    return ledger


def merchant_report_job(staged: DataFrame, out_dir: str, rules: KeywordRules = DEFAULT_RULES,
                        groups: GroupMap = DEFAULT_GROUPS) -> DataFrame:
    """Spend per merchant, whatever store numbers, codes and towns banks add to its name.

    Writes the ledger, the merchant of each text and the spend summary by
    merchant, and returns the merchants.
    """
    ledger = _written(LG.expense_ledger(staged, rules, groups), os.path.join(out_dir, "ledger"))
    texts = _written(M.merchant_texts(ledger), os.path.join(out_dir, "merchant_texts"))
    merchants = _written(M.name_merchants(texts), os.path.join(out_dir, "merchants"))
    named = join_spread(ledger, merchants.select(M.MERCHANT_KEY, "merchant"), M.MERCHANT_KEY, LINE_KEY)
    K.write_report(R.spend_summary(named, description_col="merchant"), os.path.join(out_dir, "summary_expenses"))
    return merchants


def transfer_free_ledger_job(staged: DataFrame, out_dir: str, rules: KeywordRules = DEFAULT_RULES,
                             groups: GroupMap = DEFAULT_GROUPS) -> DataFrame:
    """Ledger and reports without money that holders only moved between their own accounts.

    Writes moves/ (every line that spends or brings in), lines/ with the
    partitions part=ledger and part=transfer, the spend summary and the monthly
    totals over part=ledger. Returns all expense lines, each with the incoming
    line that it was paired with, if any.
    """
    landed = LG.with_cells(LG.landed_lines(staged), [*LG.LEDGER_CELLS, "raw_credit", *P.DAY_CELLS])
    signed = LG.signed_lines(landed).withColumn("came_in", came_in())
    moves = LG.label_lines(signed.filter((F.col("signed_amount") < 0) | (F.col("came_in") > 0)), rules, groups)
    moves = _written(P.with_day(moves).select(*LG.LEDGER_COLUMNS, "day", "came_in"), os.path.join(out_dir, "moves"))
    spent = moves.filter(F.col("signed_amount") < 0).drop("came_in")
    part = F.when(F.col("in_file_id").isNull(), "ledger").otherwise("transfer")
    lines = spent.join(T.transfers(moves), LINE_KEY, "left").withColumn("part", part)
    lines = _written(lines, os.path.join(out_dir, "lines"), "part")
    ledger = lines.filter(F.col("part") == "ledger")
    K.write_report(R.spend_summary(ledger), os.path.join(out_dir, "summary_expenses"))
    K.write_report(R.monthly_totals(ledger), os.path.join(out_dir, "monthly_categorygroup_totals_long"))
    return lines.drop("part")


def _written(table: DataFrame, path: str, *partitions: str) -> DataFrame:
    """Write a table and read it back, which cuts lineage; the last columns may be partitions."""
    table.write.mode("overwrite").partitionBy(*partitions).parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
