"""Batch jobs over a folder of landed tables, one function per job.

Every function takes (spark, data_dir), reads the tables it needs from
<data_dir>/<table>.parquet and returns the job's result as a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendframe.functions.dates import parse_date
from spendframe.functions.money import parse_money as money_of
from spendframe.functions.text import clean_description as clean_text, strip_ws
from spendframe.operators import lines as L
from spendframe.operators import reports as R
from spendframe.operators.labels import existing_category as existing_category_of
from spendframe.operators.roles import EXISTING_CATEGORY_ALIASES, align_roles, bind_roles as bind_roles_op, layout_drift
from spendframe.operators import analysis as AN
from spendframe.operators import approx as AP
from spendframe.operators import audit as AU
from spendframe.operators import enriched as EN
from spendframe.operators import history as HI
from spendframe.operators import purchases as PU
from spendframe.operators import rulesets as RS
from spendframe.operators.labels import with_labels
from spendframe.operators.roles import with_role_cells
from spendframe.operators import model as LM
from spendframe.plans import incremental as INC
from spendframe.plans import jobs as J
from spendframe.plans import runs as RN
from spendframe.sources import csv_files as CF
from spendframe.streaming import jobs as ST
from spendframe.plans import ledger as LG
from spendframe.sinks import reports as K
from spendframe.sources import listing as LS
from spendframe.sources.tables import read_table


def _staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.with_data_columns(read_table(spark, data_dir, "staged_rows"))


def _ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return LG.expense_ledger(_staged(spark, data_dir))


def _stored(table: DataFrame, path: str) -> DataFrame:
    """The table written and read back: its rows are labelled once, however often a job reads them."""
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


# ---------------------------------------------------------------- lines

def trim_strings(spark, data_dir):
    """Every data cell of every distinct line with outer white space removed."""
    lines = L.distinct_lines(_staged(spark, data_dir))
    return L.trim_strings(lines).select(*L.LINE_KEY, *L.DATA_COLUMNS)


def drop_blank_rows(spark, data_dir):
    """Keys of distinct lines that hold some non-blank data cell."""
    return L.drop_blank_rows(_staged(spark, data_dir)).select(*L.LINE_KEY).distinct()


def drop_title_rows(spark, data_dir):
    """Keys of distinct lines minus each file's leading title line."""
    staged = _staged(spark, data_dir)
    lines = LG.join_side(staged, L.first_lines(staged), "file_id")
    return L.drop_title_rows(lines).select(*L.LINE_KEY).distinct()


def bind_roles(spark, data_dir):
    """Per file, the column bound to the description, debit, credit and amount roles."""
    return bind_roles_op(_staged(spark, data_dir))


def union_sources(spark, data_dir):
    """Role-aligned raw cells of every distinct line of every layout."""
    staged = _staged(spark, data_dir)
    facts = LG.landed_lines(staged)  # file facts, size-checked and cached
    lines = LG.join_side(staged, facts.facts, "file_id", small_is_bounded=facts.bounded)
    return align_roles(lines).distinct()


# ---------------------------------------------------------------- signs

def sign_conventions(spark, data_dir):
    """Per source: which role holds data, negative/positive counts and the chosen mode."""
    return LG.conventions_of(LG.landed_lines(_staged(spark, data_dir)))


def signed_amounts(spark, data_dir):
    """Every kept line with its source's mode and signed amount."""
    signed = LG.signed_lines(LG.with_cells(LG.landed_lines(_staged(spark, data_dir)), LG.SIGN_CELLS))
    return signed.select("file_id", "line_no", "mode", "signed_amount")


def filter_expenses(spark, data_dir):
    """Lines whose signed amount is below zero."""
    signed = LG.signed_lines(LG.with_cells(LG.landed_lines(_staged(spark, data_dir)), LG.SIGN_CELLS))
    return signed.filter(F.col("signed_amount") < 0).select("file_id", "line_no", "signed_amount")


def expense_ledger(spark, data_dir):
    """The labelled expense ledger, written as a table beside the files left out of it."""
    ledger = J.write_ledger(_staged(spark, data_dir), K.scratch_dir(spark, "expense_ledger"))
    return ledger.select(*LG.LEDGER_COLUMNS)


# ---------------------------------------------------------------- reports

def spend_summary(spark, data_dir):
    """Spend by group, category and merchant with a grand total row."""
    return R.spend_summary(_ledger(spark, data_dir))


def group_category_summary(spark, data_dir):
    """Spend per category within each group with subtotal rows."""
    return R.group_category_summary(_ledger(spark, data_dir))


def monthly_totals(spark, data_dir):
    """Signed spend by month and group."""
    return R.monthly_totals(_ledger(spark, data_dir))


def monthly_pivot(spark, data_dir):
    """Month by group absolute spend, every pair present, gaps as zero."""
    return R.monthly_pivot(R.monthly_totals(_ledger(spark, data_dir)))


def source_totals(spark, data_dir):
    """Expense rows and spend per source."""
    return R.source_totals(_ledger(spark, data_dir))


def append_totals(spark, data_dir):
    """Grand total of every account holder's report, zero for holders with no spending."""
    staged = _staged(spark, data_dir)
    return R.owner_totals(staged, LG.expense_ledger(staged))


# ---------------------------------------------------------------- column-level steps

def _lines_with_roles(spark, data_dir) -> DataFrame:
    """Every line (copies included) with its file's role columns and raw role cells."""
    staged = _staged(spark, data_dir)
    landed = LG.landed_lines(staged)
    lines = LG.join_side(staged, landed.facts, "file_id", small_is_bounded=landed.bounded)
    return with_role_cells(lines)


def parse_money(spark, data_dir):
    """Debit, credit and amount role cells of every line as exact decimals."""
    lines = _lines_with_roles(spark, data_dir).select(
        "file_id", "line_no", "raw_debit", "raw_credit", "raw_amount").distinct()
    return lines.select("file_id", "line_no", money_of("raw_debit").alias("debit"),
                        money_of("raw_credit").alias("credit"), money_of("raw_amount").alias("amount"))


def normalize_dates(spark, data_dir):
    """The three date cells of every line parsed value by value."""
    lines = _staged(spark, data_dir).select(*L.LINE_KEY, *L.DATE_COLUMNS).distinct()
    return lines.select("file_id", "line_no", *[parse_date(c).alias(c) for c in L.DATE_COLUMNS])


def _described(spark, data_dir) -> DataFrame:
    """Distinct lines of files with a merchant column: keys, merchant cell, bank categories."""
    lines = _lines_with_roles(spark, data_dir).filter(F.col("description_col").isNotNull())
    return lines.select(*L.LINE_KEY, "raw_description", *EXISTING_CATEGORY_ALIASES).distinct()


def clean_description(spark, data_dir):
    """Report key of every merchant cell: trimmed, white space collapsed, case kept."""
    return _described(spark, data_dir).select(
        "file_id", "line_no", clean_text("raw_description").alias("description_clean"))


def existing_category(spark, data_dir):
    """The bank's own category of every line, as a fallback label."""
    lines = _staged(spark, data_dir).select(*L.LINE_KEY, *EXISTING_CATEGORY_ALIASES).distinct()
    return lines.select("file_id", "line_no", existing_category_of(
        [F.col(c) for c in EXISTING_CATEGORY_ALIASES]).alias("existing_category"))


def _labelled_lines(spark, data_dir) -> DataFrame:
    lines = _described(spark, data_dir)
    existing = existing_category_of([F.col(c) for c in EXISTING_CATEGORY_ALIASES])
    return with_labels(lines, "raw_description", existing)


def match_keywords(spark, data_dir):
    """Default-rule category and matched keyword text of every merchant cell."""
    return _labelled_lines(spark, data_dir).select("file_id", "line_no", "matched_category", "matched_keyword")


def resolve_category(spark, data_dir):
    """Fine label of every line: rule match, else bank category, else Uncategorized."""
    return _labelled_lines(spark, data_dir).select("file_id", "line_no", "category")


def group_category(spark, data_dir):
    """Fine label and its coarse group for every line."""
    return _labelled_lines(spark, data_dir).select("file_id", "line_no", "category", "category_group")


def month_bucket(spark, data_dir):
    """Calendar month of every dated expense row."""
    ledger = _ledger(spark, data_dir).filter(F.col("posted_date").isNotNull())
    return ledger.select("file_id", "line_no", R.month_of().alias("month"))


def select_detail(spark, data_dir):
    """Detail columns of every expense row, as per-group tables show them."""
    return LG.select_detail(LG.expense_rows(_staged(spark, data_dir)))


# ---------------------------------------------------------------- audits

def row_index(spark, data_dir):
    """Dense position of every expense row in file order, then line order."""
    return AU.expense_positions(_ledger(spark, data_dir)).select("file_id", "line_no", "row_index")


def _indexed(spark, data_dir, name: str) -> DataFrame:
    return AU.index_expenses(_stored(_ledger(spark, data_dir), K.scratch_dir(spark, name)))


def rule_matches(spark, data_dir):
    """Expense rows a keyword rule matched."""
    return AU.rule_matches(_indexed(spark, data_dir, "rule_matches"))


def rule_misses(spark, data_dir):
    """Expense rows no keyword rule matched, with the reason."""
    return AU.rule_misses(_indexed(spark, data_dir, "rule_misses"))


def rule_hits(spark, data_dir):
    """Hits per default rule category in rule order."""
    return AU.rule_hits(_ledger(spark, data_dir))


def rule_coverage(spark, data_dir):
    """Hits per default rule category with the overall keyword coverage."""
    return AU.rule_coverage(_ledger(spark, data_dir))


def group_detail(spark, data_dir):
    """Each group's detail rows followed by its total row, in file and line order."""
    rows = LG.expense_rows(_staged(spark, data_dir), cells=["description"])
    detail = rows.select(
        "category_group", "file_id", "line_no", strip_ws("description_cell").alias("description"),
        "category", "signed_amount", AU.source_path().alias("_path"),
    )
    return R.group_detail(_stored(detail, K.scratch_dir(spark, "group_detail")), order_col="_path")


# ---------------------------------------------------------------- analyses

def top_merchants_by_group(spark, data_dir):
    return AN.top_merchants_by_group(_ledger(spark, data_dir))


def largest_expenses(spark, data_dir):
    return AN.largest_expenses(_ledger(spark, data_dir))


def month_over_month_change(spark, data_dir):
    return AN.month_over_month_change(R.monthly_totals(_ledger(spark, data_dir)))


def cumulative_spend_by_group(spark, data_dir):
    return AN.cumulative_spend_by_group(R.monthly_totals(_ledger(spark, data_dir)))


def monthly_group_share(spark, data_dir):
    return AN.monthly_group_share(R.monthly_totals(_ledger(spark, data_dir)))


def owner_monthly_spend(spark, data_dir):
    return AN.owner_monthly_spend(_ledger(spark, data_dir))


def source_convention_report(spark, data_dir):
    staged = _staged(spark, data_dir)
    landed = LG.landed_lines(staged)
    return AN.source_convention_report(LG.signed_keys(landed), LG.conventions_of(landed))


def date_parse_failures(spark, data_dir):
    lines = _staged(spark, data_dir).select(*L.LINE_KEY, *L.SOURCE_KEY, *L.DATE_COLUMNS).distinct()
    return AN.date_parse_failures(lines)


def money_parse_failures(spark, data_dir):
    lines = _lines_with_roles(spark, data_dir).select(
        *L.LINE_KEY, *L.SOURCE_KEY, "raw_debit", "raw_credit", "raw_amount").distinct()
    return AN.money_parse_failures(lines)


def category_override_audit(spark, data_dir):
    return AN.category_override_audit(_ledger(spark, data_dir))


def uncategorized_top_merchants(spark, data_dir):
    return AN.uncategorized_top_merchants(_ledger(spark, data_dir))


def merchant_case_variants(spark, data_dir):
    return AN.merchant_case_variants(_ledger(spark, data_dir))


def duplicate_transaction_candidates(spark, data_dir):
    return AN.duplicate_transaction_candidates(_ledger(spark, data_dir))


def late_landing_files(spark, data_dir):
    return AN.late_landing_files(_staged(spark, data_dir))


def approx_distinct_merchants(spark, data_dir):
    return AP.approx_distinct_merchants(_ledger(spark, data_dir))


def approx_spend_quantiles(spark, data_dir):
    return AP.approx_spend_quantiles(_ledger(spark, data_dir))


def approx_top_merchants(spark, data_dir):
    return AP.approx_top_merchants(_ledger(spark, data_dir))


# ---------------------------------------------------------------- labelled rows

def _typed_labelled(spark, data_dir) -> DataFrame:
    return EN.scan_enriched(read_table(spark, data_dir, "labelled_rows"))


def scan_enriched(spark, data_dir):
    return _typed_labelled(spark, data_dir)


def flat_summary(spark, data_dir):
    return R.flat_summary(EN.ungrouped_rows(_typed_labelled(spark, data_dir)))


def enriched_monthly_totals(spark, data_dir):
    return EN.enriched_monthly_totals(_typed_labelled(spark, data_dir))


def enriched_group_summary(spark, data_dir):
    return EN.enriched_group_summary(_typed_labelled(spark, data_dir))


def categorize(spark, data_dir):
    return EN.relabel(read_table(spark, data_dir, "labelled_rows"))


def group_slug(spark, data_dir):
    return EN.group_slugs(read_table(spark, data_dir, "labelled_rows"))


def slug_collisions(spark, data_dir):
    return EN.slug_collisions(EN.group_slugs(read_table(spark, data_dir, "labelled_rows")))


# ---------------------------------------------------------------- rule sets

def categorize_with_rule_set(spark, data_dir):
    return RS.label_with_rule_sets(_ledger(spark, data_dir), read_table(spark, data_dir, "keyword_rules"),
                                   read_table(spark, data_dir, "group_patterns"))


def rule_set_coverage(spark, data_dir):
    rules = read_table(spark, data_dir, "keyword_rules")
    labelled = RS.label_with_rule_sets(_ledger(spark, data_dir), rules,
                                       read_table(spark, data_dir, "group_patterns"))
    return RS.rule_set_coverage(labelled, rules)


def shadowed_keywords(spark, data_dir):
    return RS.shadowed_keywords(read_table(spark, data_dir, "keyword_rules"))


# ---------------------------------------------------------------- file listings

def with_provenance(spark, data_dir):
    return LS.with_provenance(read_table(spark, data_dir, "export_files"))


def discover_files(spark, data_dir):
    return LS.discover_files(read_table(spark, data_dir, "run_requests"), read_table(spark, data_dir, "export_files"))


def load_with_rejects(spark, data_dir):
    """Paths that cannot be loaded, with the reason; runs left without input are recorded beside them."""
    return RN.load_with_rejects(_listing(spark, data_dir), read_table(spark, data_dir, "run_requests"),
                                K.scratch_dir(spark, "load_with_rejects"))


# ---------------------------------------------------------------- sinks and whole jobs

def write_report(spark, data_dir):
    """Write the spend summary as one headed CSV and read it back as text."""
    root = K.scratch_dir(spark, "write_report")
    out = os.path.join(root, "summary_expenses")
    summary = R.spend_summary(_stored(_ledger(spark, data_dir), os.path.join(root, "ledger")))
    K.write_report(summary, out)
    K.write_report(summary, out)  # a rerun replaces the earlier file
    # summary rows never hold nulls, so every empty field reads back as ''
    back = K.read_report(spark, out, ["category_group", "category", "description", "count", "total_amount"],
                         empty_is_null=False)
    return back.withColumn("count", F.col("count").cast("bigint"))


def write_by_group(spark, data_dir):
    """Write per-group detail and category summary tables; return per-group row counts."""
    out = K.scratch_dir(spark, "write_by_group")
    rows = LG.expense_rows(_staged(spark, data_dir), cells=["description"])
    ledger = _stored(rows.select(*LG.LEDGER_COLUMNS, strip_ws("description_cell").alias("detail_description")),
                     os.path.join(out, "ledger"))
    detail = R.group_detail(ledger.select(
        "category_group", "file_id", "line_no", F.col("detail_description").alias("description"),
        "category", "signed_amount", AU.source_path().alias("_path"),
    ), order_col="_path", keep_order=True)
    summary = R.group_category_summary(ledger)
    K.write_by_group(detail, summary, out)
    written_detail = K.read_report(spark, os.path.join(out, "detail"), [
        "category_group", "file_id", "line_no", "description", "category", "signed_amount"])
    written_summary = K.read_report(spark, os.path.join(out, "category_summary"), [
        "category_group", "category", "count", "total_amount"])
    return K.group_table_counts(written_detail, written_summary)


def landed_report_job(spark, data_dir):
    """Whole job over landed rows; returns the summary it wrote."""
    return J.landed_report_job(_staged(spark, data_dir), K.scratch_dir(spark, "landed_report_job"))


def enriched_report_job(spark, data_dir):
    """Reports rebuilt from labelled rows; returns the summary it wrote."""
    return J.enriched_report_job(read_table(spark, data_dir, "labelled_rows"),
                                 K.scratch_dir(spark, "enriched_report_job"))


def learned_category_model(spark, data_dir):
    """Fine label predicted for every distinct merchant text of the labelled rows."""
    labelled = read_table(spark, data_dir, "labelled_rows")
    model = LM.train(labelled)
    return LM.predict(model, labelled.select("description_clean"))


# ---------------------------------------------------------------- incremental and streaming

def ledger_upsert_by_file(spark, data_dir):
    """Raw ledger merged landing batch by landing batch, keyed by file and line."""
    return INC.ledger_upsert_by_file(_staged(spark, data_dir), K.scratch_dir(spark, "ledger_upsert_by_file"))


def resume_after_stop(spark, data_dir):
    """Ledger built in landing order, stopped halfway and resumed from its recorded progress."""
    staged = _staged(spark, data_dir)
    root = K.scratch_dir(spark, "resume_after_stop")
    days = len(INC.batch_keys(staged, INC.landing_day()))
    INC.resume_after_stop(staged, root, stop_after=days // 2)
    return INC.resumed_ledger_columns(INC.resume_after_stop(staged, root))


def monthly_totals_upsert(spark, data_dir):
    """Monthly group totals kept current batch by batch, changed months only."""
    return INC.monthly_totals_upsert(_staged(spark, data_dir), K.scratch_dir(spark, "monthly_totals_upsert"))


def stream_expense_ledger(spark, data_dir):
    return ST.stream_expense_ledger(_staged(spark, data_dir), K.scratch_dir(spark, "stream_expense_ledger"))


def stream_spend_summary(spark, data_dir):
    return ST.stream_spend_summary(_staged(spark, data_dir), K.scratch_dir(spark, "stream_spend_summary"))


def stream_monthly_totals(spark, data_dir):
    return ST.stream_monthly_totals(_staged(spark, data_dir), K.scratch_dir(spark, "stream_monthly_totals"))


def stream_source_totals(spark, data_dir):
    return ST.stream_source_totals(_staged(spark, data_dir), K.scratch_dir(spark, "stream_source_totals"))


def stream_rule_coverage(spark, data_dir):
    return ST.stream_rule_coverage(_staged(spark, data_dir), K.scratch_dir(spark, "stream_rule_coverage"))


# ---------------------------------------------------------------- export files

def _listing(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "export_files")


def profile_files(spark, data_dir):
    """Detected encoding, delimiter, quote and header of every loadable CSV file."""
    return CF.profile_files(_listing(spark, data_dir))


def scan_csv(spark, data_dir):
    """Rows of every loadable CSV file in its own dialect, shaped like landed rows."""
    return CF.scan_csv(_listing(spark, data_dir))


def scan_headerless(spark, data_dir):
    """Rows of files without a header, columns col_1..col_n."""
    return CF.scan_headerless(_listing(spark, data_dir))


def scan_ragged(spark, data_dir):
    """Rows shorter or longer than their header, padded or cut."""
    return CF.scan_ragged(_listing(spark, data_dir))


def normalize_headers(spark, data_dir):
    """Header cells of every file with their normalised names."""
    return CF.normalize_headers(_listing(spark, data_dir))


def expense_report_job(spark, data_dir):
    """Raw exported files in, every report and audit table out; returns the summary."""
    return RN.expense_report_job(_listing(spark, data_dir), read_table(spark, data_dir, "run_requests"),
                                 K.scratch_dir(spark, "expense_report_job"))


def run_request_job(spark, data_dir):
    """Every run request executed; returns each run's summary rows."""
    return RN.run_request_job(_listing(spark, data_dir), read_table(spark, data_dir, "run_requests"),
                              K.scratch_dir(spark, "run_request_job"))


def unbound_headers(spark, data_dir):
    """Header names of exported files that play no known role, to find missing aliases."""
    return CF.unbound_headers(_listing(spark, data_dir))


# ---------------------------------------------------------------- accounts exported again and again

def _feed(spark, data_dir) -> DataFrame:
    return L.with_data_columns(read_table(spark, data_dir, "feed_rows"))


def overlap_free_ledger_job(spark, data_dir):
    """Expense ledger in which a purchase found in several exports of an account counts once."""
    ledger = J.overlap_free_ledger_job(_feed(spark, data_dir), K.scratch_dir(spark, "overlap_free_ledger_job"))
    return ledger.select("file_id", "line_no", "owner_id", "source_dir", "day", "description_clean", "signed_amount",
                         "category", "category_group")


def recurring_charges(spark, data_dir):
    """Equal charges that an account holder pays month after month, such as subscriptions and rent."""
    return PU.recurring_charges(PU.with_day(LG.expense_rows(_feed(spark, data_dir), cells=PU.DAY_CELLS)))


def source_layout_drift(spark, data_dir):
    """Files that use other columns than their source usually does; such files can lose spending."""
    return layout_drift(_feed(spark, data_dir))


# ---------------------------------------------------------------- checks and suggestions

def category_trend_alerts(spark, data_dir):
    """Months in which a holder's spend in a group is far from its trailing average."""
    return AN.trend_alerts(AN.owner_monthly_spend(_ledger(spark, data_dir)))


def landing_reconciliation_job(spark, data_dir):
    """What became of every landed line, counted per source."""
    return J.landing_reconciliation_job(_staged(spark, data_dir), K.scratch_dir(spark, "landing_reconciliation_job"))


def label_from_history_job(spark, data_dir):
    """Expenses that nothing labelled get the label that users gave the same merchant before."""
    ledger = J.label_from_history_job(_staged(spark, data_dir), read_table(spark, data_dir, "labelled_rows"),
                                      K.scratch_dir(spark, "label_from_history_job"))
    return ledger.select("file_id", "line_no", "description_clean", "signed_amount", "label_source", "category", "category_group")


def keyword_suggestions(spark, data_dir):
    """Words that no rule knows yet and that nearly always go with one label."""
    return HI.keyword_suggestions(read_table(spark, data_dir, "labelled_rows"))


def merchant_refunds(spark, data_dir):
    """What each holder spent at a merchant next to what came back from it."""
    return AN.merchant_refunds(LG.signed_lines(LG.landed_lines(_staged(spark, data_dir))))


def rule_set_diff(spark, data_dir):
    """Expense rows that two custom rule sets label differently, to review a rule change."""
    return RS.rule_set_diff(_ledger(spark, data_dir), read_table(spark, data_dir, "keyword_rules"))


# ---------------------------------------------------------------- months, merchants and transfers

def missing_exports(spark, data_dir):
    """Months that no export of an account covers; they look like low spending in every report."""
    return PU.missing_exports(read_table(spark, data_dir, "staged_rows"))


def restated_months(spark, data_dir):
    """Monthly totals that exports landing late changed after their first report."""
    return AN.restated_months(LG.expense_rows(_staged(spark, data_dir), more_cells=["landed_at"], cells=()))


def merchant_report_job(spark, data_dir):
    """The merchant behind each text of the ledger, with its rows and spend."""
    return J.merchant_report_job(_staged(spark, data_dir), K.scratch_dir(spark, "merchant_report_job"))


def transfer_free_ledger_job(spark, data_dir):
    """Expense lines with the incoming line that shows them to be moves between a holder's own accounts."""
    lines = J.transfer_free_ledger_job(_staged(spark, data_dir), K.scratch_dir(spark, "transfer_free_ledger_job"))
    return lines.select("file_id", "line_no", "owner_id", "day", "signed_amount", "in_file_id", "in_line_no")
