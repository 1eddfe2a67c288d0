"""Bind columns to roles per file, and align all layouts on those roles.

Exports name the same thing differently ('details', 'payee', 'memo' for the
merchant text). Each file binds a role to the first alias it actually
fills, so files are bound independently and one layout never hides another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendframe.functions.text import built_once
from spendframe.operators.joins import join_side

# Role aliases in priority order.
ROLE_ALIASES = {
    "description": ["description", "details", "payee", "memo"],
    "debit": ["debit", "withdrawal", "outflow"],
    "credit": ["credit", "deposit", "inflow"],
    "amount": ["amount", "amt", "value"],
}

# Columns holding the bank's own category, first non-null per line wins.
EXISTING_CATEGORY_ALIASES = ["category", "cat", "type"]

ROLES = list(ROLE_ALIASES)


def _alias_columns() -> list[str]:
    return [c for aliases in ROLE_ALIASES.values() for c in aliases]


def file_facts(staged: DataFrame, *more: Column) -> DataFrame:
    """Per file: the column chosen for each role, its first line_no and its source's names.

    source_bytes is the length of the source's directory and file name. A column is present in a file when some row of it has a non-null cell.
    more: further aggregates per file.
    One partial aggregation over the raw rows, so copies of a line and skewed
    files cost nothing extra.
    """
    present = [F.max(F.col(c).isNotNull()).alias(f"has_{c}") for c in _alias_columns()]
    source = F.concat_ws("/", "source_dir", "source_file")
    agg = staged.groupBy("file_id").agg(
        F.min("line_no").alias("first_line_no"), F.max(F.octet_length(source)).alias("source_bytes"), *present, *more)
    added = [c for c in agg.columns if c not in ("file_id", "first_line_no", "source_bytes") and not c.startswith("has_")]
    chosen = {}
    for role, aliases in ROLE_ALIASES.items():
        expr = None
        for a in aliases:
            test = F.col(f"has_{a}")
            expr = F.when(test, F.lit(a)) if expr is None else expr.when(test, F.lit(a))
        chosen[f"{role}_col"] = expr
    return agg.select("file_id", "first_line_no", "source_bytes", *[v.alias(k) for k, v in chosen.items()], *added)


def bind_roles(staged: DataFrame) -> DataFrame:
    """file_id with the column bound to each role (null when none is present)."""
    return file_facts(staged).select("file_id", *[f"{r}_col" for r in ROLES])


@built_once
def role_cell(role: str) -> Column:
    """The untouched cell of the column bound to role, from the row's <role>_col."""
    expr = None
    for a in ROLE_ALIASES[role]:
        test = F.col(f"{role}_col") == F.lit(a)
        expr = F.when(test, F.col(a)) if expr is None else expr.when(test, F.col(a))
    return expr


def existing_category_cell() -> Column:
    """First non-null bank category cell of the line, untouched."""
    return F.coalesce(*[F.col(c) for c in EXISTING_CATEGORY_ALIASES])


def with_role_cells(lines: DataFrame) -> DataFrame:
    """Add raw_<role> for every role; needs the <role>_col columns of file_facts."""
    return lines.withColumns({f"raw_{r}": role_cell(r) for r in ROLES})


UNION_COLUMNS = [
    "file_id", "line_no", "source_dir", "source_file",
    "raw_description", "raw_debit", "raw_credit", "raw_amount",
    "raw_posted_date", "raw_existing_category",
]


def align_roles(lines_with_facts: DataFrame) -> DataFrame:
    """Role-aligned raw cells of every line (the union of all layouts)."""
    return with_role_cells(lines_with_facts).select(
        "file_id", "line_no", "source_dir", "source_file",
        "raw_description", "raw_debit", "raw_credit", "raw_amount",
        F.col("posted_date").alias("raw_posted_date"),
        existing_category_cell().alias("raw_existing_category"),
    )


def layout_drift(staged: DataFrame) -> DataFrame:
    """Files that bind other columns than most files of their source, with both layouts.

    Every file counts once. Of equally frequent layouts the one landed first is
    the usual one.
    """
    source, columns = ["source_dir", "source_file"], [f"{r}_col" for r in ROLES]
    files = file_facts(staged, *[F.min(c).alias(c) for c in (*source, "landed_at")]).select(
        "file_id", *source, "landed_at", F.struct(*columns).alias("layout"))
    layouts = files.groupBy(*source, "layout").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("landed_at", "file_id")).alias("first"))
    usual = F.min(F.struct((-F.col("n")).alias("fewer"), "first", "layout"))
    usual = layouts.groupBy(*source).agg(usual["layout"].alias("usual"))
    other = join_side(files, usual, source).filter(~F.col("layout").eqNullSafe(F.col("usual")))
    return other.select("file_id", *source, "layout.*", *[F.col(f"usual.{c}").alias(f"usual_{c}") for c in columns])
