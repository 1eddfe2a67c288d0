"""Landed statement lines: de-duplication, trimming, blank and title lines.

Landed rows carry six provenance columns and 21 text cells named after the
normalised header of their export. A line is identified by (file_id,
line_no); a file landed twice repeats its lines exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendframe.functions.text import built_once, strip_ws

LINE_KEY = ["file_id", "line_no"]
SOURCE_KEY = ["source_dir", "source_file"]
PROVENANCE_COLUMNS = ["file_id", "line_no", "owner_id", "source_dir", "source_file", "landed_at"]

# The 21 data cells of a landed line, in table order.
DATA_COLUMNS = [
    "transaction_date", "posted_date", "date",
    "description", "details", "payee", "memo",
    "category", "cat", "type",
    "debit", "withdrawal", "outflow",
    "credit", "deposit", "inflow",
    "amount", "amt", "value",
    "balance", "check_number",
]

DATE_COLUMNS = ["transaction_date", "posted_date", "date"]


def with_data_columns(df: DataFrame) -> DataFrame:
    """Add any missing data column as a null string, so every layout has all 21."""
    missing = [c for c in DATA_COLUMNS if c not in df.columns]
    if not missing:
        return df
    return df.withColumns({c: F.lit(None).cast("string") for c in missing})


def with_values(df: DataFrame, values: Column) -> DataFrame:
    """Add the fields of a struct as columns that are worked out once per row.

    A filter on a plain computed column is moved towards the input together
    with the whole expression, which then runs again there, once per mention.
    A filter on these columns stays behind them.
    """
    row = df.withColumn("_values", values)
    return row.select(*df.columns, F.inline(F.array("_values")))


def distinct_lines(staged: DataFrame) -> DataFrame:
    """One row per (file_id, line_no); copies of a re-landed line collapse.

    Copies are identical rows, so a hash distinct over the row does it; it
    avoids the sort-based aggregation that keeping 'first' text cells per
    key would need. Copies are brought together by their key first: a scan task,
    which may read many millions of lines, then needs no table of all of them.
    """
    return staged.repartition(*LINE_KEY).distinct()


def trim_strings(df: DataFrame, columns=None) -> DataFrame:
    """Strip Unicode white space around every data cell; '   ' becomes ''."""
    columns = DATA_COLUMNS if columns is None else columns
    return df.withColumns({c: strip_ws(c) for c in columns if c in df.columns})


@built_once
def blank_line(columns=None):
    """True when every data cell is null or white space.

    The non-null cells are concatenated and trimmed once, which keeps the
    generated code small however many cells a line has.
    """
    columns = DATA_COLUMNS if columns is None else columns
    return strip_ws(F.concat_ws("", *[F.col(c) for c in columns])) == F.lit("")


def drop_blank_rows(df: DataFrame, columns=None) -> DataFrame:
    return df.filter(~blank_line(columns))


def first_lines(staged: DataFrame) -> DataFrame:
    """Lowest line_no of each file."""
    return staged.groupBy("file_id").agg(F.min("line_no").alias("first_line_no"))


def title_line(columns=None):
    """True for a line with exactly one non-blank cell that starts with 'table '.

    Combined with 'this is the file's first line' it marks a title row such
    as 'Table 1' that some exports put above the header.
    """
    columns = DATA_COLUMNS if columns is None else columns
    filled = F.filter(F.array(*[strip_ws(c) for c in columns]), lambda x: x != F.lit(""))
    # mentioned once: Spark works out what is mentioned twice for every line, not for first lines alone
    return F.exists(F.array(filled), lambda cells: (F.size(cells) == 1) & F.lower(F.element_at(cells, 1)).startswith("table "))


@built_once
def title_row(first_line_col: str = "first_line_no", columns=None):
    """True for a file's first line when it is a title line; later look-alikes are data.

    Needs the file's lowest line_no in first_line_col (see first_lines).
    """
    return F.coalesce((F.col("line_no") == F.col(first_line_col)) & title_line(columns), F.lit(False))


def drop_title_rows(df: DataFrame, first_line_col: str = "first_line_no", columns=None) -> DataFrame:
    return df.filter(~title_row(first_line_col, columns))
