"""The expense ledger: landed statement lines to labelled spending rows.

Plan shape, for any size of input:

1. file facts: one partial aggregation per file (first line, roles);
   cached, and broadcast when its size is within bounds.
2. blank and title lines go and files without a merchant column are
   rejected, row by row, before anything is shuffled.
3. one shuffle by line key and a hash distinct over the cells that a job
   needs drop re-landed copies.
4. sign conventions: one partial aggregation per source, broadcast back
   (sources never outnumber files, and the file bound covers them). They
   drop copies among the keys and money cells alone, so only the lines
   themselves are shuffled at full width.
5. the spending filter and the labels are projections after that shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendframe.functions.dates import parse_date
from spendframe.functions.text import strip_ws
from spendframe.functions.rules import DEFAULT_GROUPS, DEFAULT_RULES, GroupMap, KeywordRules
from spendframe.operators.joins import fits_broadcast, join_side
from spendframe.operators.labels import existing_category, with_labels
from spendframe.operators.lines import (
    LINE_KEY, SOURCE_KEY, distinct_lines, drop_blank_rows, drop_title_rows, with_data_columns, with_values,
)
from spendframe.operators.roles import EXISTING_CATEGORY_ALIASES, file_facts, with_role_cells
from spendframe.operators.signs import signed_amount, source_evidence, with_mode

LEDGER_COLUMNS = [
    "file_id", "line_no", "owner_id", "source_dir", "source_file", "posted_date",
    "signed_amount", "description", "description_clean", "existing_category",
    "matched_category", "matched_keyword", "category", "category_group",
]


# Cells a kept line carries past the de-duplicating shuffle.
LINE_CELLS = [
    "file_id", "line_no", "owner_id", "source_dir", "source_file",
    "transaction_date", "posted_date", "date", "description", "details", "payee", "memo",
    "category", "cat", "type", "debit", "amount",
    "raw_description", "raw_debit", "raw_credit", "raw_amount",
]

# Cells that signed amounts and those that whole ledger rows are made of.
SIGN_CELLS = ["raw_debit", "raw_amount"]
LEDGER_CELLS = ["owner_id", "posted_date", *EXISTING_CATEGORY_ALIASES, "raw_description", *SIGN_CELLS]


LEDGER_SCHEMA = (
    "file_id bigint, line_no bigint, owner_id bigint, source_dir string, source_file string, "
    "posted_date date, signed_amount decimal(18,4), description string, description_clean string, "
    "existing_category string, matched_category string, matched_keyword string, category string, "
    "category_group string"
)


@dataclass
class LandedLines:
    """Distinct role-bound lines of the files that have a merchant column,
    blank and title lines removed, narrowed to LINE_CELLS."""

    lines: DataFrame        # LINE_CELLS, one row per (file_id, line_no)
    copies: DataFrame       # the same lines before copies are dropped
    facts: DataFrame        # per file: first_line_no and <role>_col
    bounded: bool           # file facts (and so sources) are small enough to broadcast
    group_cols: tuple = ()  # extra key columns in front of every source and line key


def landed_lines(staged: DataFrame, group_cols=(), more_cells=()) -> LandedLines:
    """Landed lines of `staged`. group_cols are carried along (for example a
    run id when one table holds several runs' inputs), and so are more_cells,
    which must not differ between copies of a line. The file facts are cached; a job that handles many batches unpersists them after each."""
    staged = with_data_columns(staged)
    facts = file_facts(staged).cache()
    # counts source names too, so that the per-source table is covered
    bounded = fits_broadcast(facts, extra_bytes="source_bytes")
    # Per-row work that shrinks the data (role binding against the broadcast
    # file facts, blank and title checks) runs in the scan tasks; copies of
    # re-landed lines are identical, so they are dropped afterwards with one
    # hash distinct over just the cells that are needed.
    lines = join_side(staged, facts, "file_id", small_is_bounded=bounded)
    lines = drop_title_rows(drop_blank_rows(lines))
    lines = lines.filter(F.col("description_col").isNotNull())
    lines = with_role_cells(lines).select(*group_cols, *LINE_CELLS, *more_cells)
    return LandedLines(distinct_lines(lines), lines, facts, bounded, tuple(group_cols))


def with_cells(landed: LandedLines, cells) -> LandedLines:
    """The landed lines with their keys and the given cells alone, which makes most lines much shorter."""
    kept = dict.fromkeys([*landed.group_cols, *LINE_KEY, *SOURCE_KEY, *cells])
    return replace(landed, lines=distinct_lines(landed.copies.select(*kept)))


def description_rejects(facts: DataFrame) -> DataFrame:
    """Files that bind no column to the description role, with the reason."""
    return facts.filter(F.col("description_col").isNull()).select(
        "file_id", F.lit("no_description_column").alias("reason")
    )


def _money_cells(landed: LandedLines, key: list[str]) -> DataFrame:
    """Keys and money cells of the distinct lines, without the cells that make lines wide."""
    cells = dict.fromkeys([*key, *LINE_KEY, "raw_debit", "raw_credit", "raw_amount"])
    return distinct_lines(landed.copies.select(*cells))


def evidence_of(landed: LandedLines, source_key=None) -> DataFrame:
    """Sign evidence per source over the distinct lines (one partial
    aggregation per source, so a hot source is combined inside each task)."""
    key = [*landed.group_cols, *(SOURCE_KEY if source_key is None else source_key)]
    return source_evidence(_money_cells(landed, key), key)


def conventions_of(landed: LandedLines, source_key=None) -> DataFrame:
    """Sign convention per source."""
    return with_mode(evidence_of(landed, source_key))


def signed_lines(landed: LandedLines, source_key=None) -> DataFrame:
    """Every kept line with its source's mode and its signed amount.

    The per-source table is broadcast back to the lines when it is small.
    """
    key = [*landed.group_cols, *(SOURCE_KEY if source_key is None else source_key)]
    conventions = conventions_of(landed, source_key).select(*key, "mode")
    lines = join_side(landed.lines, conventions, key, small_is_bounded=landed.bounded)
    return with_values(lines, F.struct(signed_amount("mode").alias("signed_amount")))


def signed_keys(landed: LandedLines) -> DataFrame:
    """signed_lines with the keys, money cells, mode and signed amount alone."""
    key = [*landed.group_cols, *SOURCE_KEY]
    return signed_lines(replace(landed, lines=_money_cells(landed, key)))


def label_lines(lines: DataFrame, rules: KeywordRules = DEFAULT_RULES,
                groups: GroupMap = DEFAULT_GROUPS) -> DataFrame:
    existing = existing_category([F.col(c) for c in EXISTING_CATEGORY_ALIASES])
    labelled = with_labels(lines, "raw_description", existing, rules, groups)
    dated = labelled.withColumnRenamed("posted_date", "_posted")
    return with_values(dated, F.struct(parse_date("_posted").alias("posted_date"))).drop("_posted")


def expense_rows(staged: DataFrame, rules: KeywordRules = DEFAULT_RULES,
                 groups: GroupMap = DEFAULT_GROUPS, source_key=None, group_cols=(), more_cells=(),
                 cells=LINE_CELLS) -> DataFrame:
    """Labelled spending rows with the given landed cells kept beside the ledger's columns.

    The merchant cell of the 'description' column itself is kept as
    description_cell, since the label columns reuse the name description for
    the role-bound text.
    """
    landed = with_cells(landed_lines(staged, group_cols, more_cells), [*LEDGER_CELLS, *more_cells, *cells])
    spending = signed_lines(landed, source_key).filter(F.col("signed_amount") < 0)
    if "description" in cells:
        spending = spending.withColumn("description_cell", F.col("description"))
    return label_lines(spending, rules, groups)


def expense_ledger(staged: DataFrame, rules: KeywordRules = DEFAULT_RULES,
                   groups: GroupMap = DEFAULT_GROUPS, source_key=None) -> DataFrame:
    """Labelled spending rows, one per kept line with signed_amount < 0."""
    return expense_rows(staged, rules, groups, source_key, cells=()).select(*LEDGER_COLUMNS)


DETAIL_COLUMNS = [
    "file_id", "line_no", "posted_date", "transaction_date", "date", "description", "details",
    "payee", "memo", "debit", "amount", "signed_amount", "category", "source_file", "source_dir",
]


def select_detail(rows: DataFrame) -> DataFrame:
    """Detail columns of expense rows (from expense_rows); never a credit column."""
    return rows.select(
        "file_id", "line_no", "posted_date",
        parse_date("transaction_date").alias("transaction_date"), parse_date("date").alias("date"),
        strip_ws("description_cell").alias("description"),
        *[strip_ws(c).alias(c) for c in ["details", "payee", "memo", "debit", "amount"]],
        "signed_amount", "category", "source_file", "source_dir",
    )
