"""Labelling: bank category fallback, keyword rules, fine label and group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendframe.functions.rules import (
    DEFAULT_GROUPS, DEFAULT_RULES, GroupMap, KeywordRules, group_of, keyword_match, match_text,
    resolve_category,
)
from spendframe.functions.text import blank_to_null, clean_description, col_of, strip_ws
from spendframe.operators.lines import with_values


def existing_category(cells: list[Column]) -> Column:
    """First non-null cell, trimmed, '' as null: a blank first cell hides later ones."""
    return blank_to_null(F.coalesce(*cells))


_LABEL_COLUMNS = {"description", "description_clean", "existing_category", "matched_category",
                  "matched_keyword", "category", "category_group"}


def with_labels(df: DataFrame, description: Column | str, existing: Column | str | None,
                rules: KeywordRules = DEFAULT_RULES, groups: GroupMap = DEFAULT_GROUPS) -> DataFrame:
    """Add description, description_clean, matched_category, matched_keyword,
    category and category_group.

    description is the trimmed text ('' for null); the rules look at it
    upper-cased with inner spacing kept, and description_clean collapses inner
    white space for reports. existing is the already cleaned bank category
    (or None when the table has none).
    """
    raw = col_of(description)
    existing_col = F.lit(None).cast("string") if existing is None else col_of(existing)
    # Three projections: the shared texts, then the rule match on the
    # upper-cased text (computed once per row, not once per keyword), then
    # the labels that depend on the match.
    keep = [c for c in df.columns if c not in _LABEL_COLUMNS]
    out = df.select(
        *keep,
        match_text(raw).alias("_text"),
        existing_col.alias("existing_category"),
        F.coalesce(strip_ws(raw), F.lit("")).alias("description"),
        clean_description(raw).alias("description_clean"),
    )
    out = with_values(out, keyword_match("_text", rules, prepared=True)).drop("_text")
    category = resolve_category("matched_category", "existing_category")
    return out.withColumn("category", category).withColumn("category_group", group_of("category", groups))
