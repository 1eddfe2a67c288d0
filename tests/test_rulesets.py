"""Custom rule sets checked against a direct reading of the rules."""

import re

import pytest
from pyspark.sql import functions as F

from spendframe.functions.rules import UNCATEGORIZED
from spendframe.plans import batch


def brute_label(text, existing, rules, groups):
    upper = (text or "").strip().upper()
    cat = kw = None
    if upper:
        for category, keywords in rules.categories:
            hits = [(upper.find(k.upper()), -len(k.upper()), k.upper()) for k in keywords if k.upper() in upper]
            if hits:
                cat, kw = category, min(hits)[2]
                break
    label = cat or existing or UNCATEGORIZED
    group = label
    for pattern, g in groups.patterns:
        ws = r"[\s\x1c-\x1f]"
        body = "[_\\s\\x1c-\\x1f]*".join(re.escape(p) for p in pattern.split("~"))
        if re.fullmatch(f"{ws}*{body}{ws}*", label, flags=re.IGNORECASE):
            group = g
            break
    return cat, kw, label, group


def test_rule_set_coverage_counts(spark, sf_small):
    cov = batch.rule_set_coverage(spark, sf_small).collect()
    labelled = batch.categorize_with_rule_set(spark, sf_small)
    for r in cov:
        hits = labelled.filter((F.col("rule_set_id") == r.rule_set_id) & (F.col("matched_category") == r.category)).count()
        assert hits == r.rule_hits
    assert len({(r.rule_set_id, r.total_rows) for r in cov}) == len({r.rule_set_id for r in cov})


RULES = "rule_set_id bigint, priority int, category string, keyword_no int, keyword string"
