"""Edge cases of the column functions: money, dates, keywords, groups, slugs."""

import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from spendframe.functions.dates import parse_date
from spendframe.functions.money import parse_money
from spendframe.functions.rules import DEFAULT_RULES, group_of, keyword_match, prepared_keywords
from spendframe.functions.text import clean_description, group_slug, strip_ws, upper_text


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


MONEY = [
    ("$100.50", Decimal("100.5")), ("1,000.50", Decimal("1000.5")), ("(100)", Decimal("-100")),
    ("($1,200.00)", Decimal("-1200")), ("-$5", Decimal("-5")), ("12,50", Decimal("1250")),
    ("  $1,234.56 ", Decimal("1234.56")), ("1e3", Decimal("1000")), ("1.23455", Decimal("1.2346")),
    ("(-5)", None), ("5-", None), ("€5", None), ("abc", None), ("", None), (None, None),
    ("nan", None), ("N/A", None), ("pending", None), ("1.2.3", None), ("$", None), ("--", None),
    ("99999999999999999.99", None),
]


def test_parse_money(spark):
    got = one_column(spark, [v for v, _ in MONEY], parse_money)
    for (text, want), value in zip(MONEY, got):
        assert (value is None and want is None) or value == want, (text, value, want)


DATES = [
    ("2024-01-05", "2024-01-05"), ("2024-01-05 13:45:00", "2024-01-05"), ("2024-01-05T01:02", "2024-01-05"),
    ("1/5/2024", "2024-01-05"), ("01/05/2024", "2024-01-05"), ("Jan 5, 2024", "2024-01-05"),
    ("jan 15, 2024", "2024-01-15"), ("5-Jan-2024", "2024-01-05"), ("05.01.2024", "2024-01-05"),
    ("1/5/24", "2024-01-05"), ("2024/1/5", "2024-01-05"), ("20240105", "2024-01-05"),
    ("1-5-2024", "2024-01-05"), (" 2/29/2024 ", "2024-02-29"),
    ("2/30/2024", None), ("13/13/2023", None), ("pending", None), ("", None), (None, None),
    ("Table 1", None), ("2023-02-29", None),
]


def test_parse_date(spark):
    got = one_column(spark, [v for v, _ in DATES], parse_date)
    for (text, want), value in zip(DATES, got):
        assert (str(value) if value else None) == want, (text, value, want)


KEYWORDS = [
    ("Starbucks Coffee", "Coffee", "STARBUCKS"),
    ("COFFEE AT STARBUCKS", "Coffee", "COFFEE"),
    ("AMERICAN AIRLINES", "Airfare", "AMERICAN AIRLINES"),
    ("AMAZON PRIME", "Entertainment", "PRIME"),
    ("WHOLE FOODS", "Dining", "FOODS"),
    ("METRO TRANSIT", "Groceries", "METRO"),
    ("ESPRESSO BAR", "Gas/Automotive", "ESSO"),
    ("UBER EATS", "Dining", "UBER EATS"),
    ("UBER  EATS", "Transit", "UBER"),
    ("ebay order", "Mobile Pay", "EBAY"),
    ("FLIGHT AA", None, None),
    ("   ", None, None),
    (None, None, None),
    ("st. vincent de paul thrift", "Thrifting", "ST. VINCENT DE PAUL"),
]


def brute_force_match(text):
    """Straightforward reading of the rule: first category with a hit, leftmost then longest."""
    if text is None or not text.strip():
        return None, None
    upper = text.strip().upper()
    for category, keywords in DEFAULT_RULES.categories:
        hits = [(upper.find(k.upper()), -len(k), k.upper()) for k in keywords if k.upper() in upper]
        if hits:
            return category, min(hits)[2]
    return None, None


def test_keyword_match_vectors(spark):
    got = one_column(spark, [t for t, _, _ in KEYWORDS], lambda c: keyword_match(c))
    for (text, cat, kw), m in zip(KEYWORDS, got):
        assert (m.matched_category, m.matched_keyword) == (cat, kw), text
        assert brute_force_match(text) == (cat, kw), text


def test_keyword_match_agrees_with_brute_force_on_real_descriptions(spark, sf_small):
    texts = [r[0] for r in spark.read.parquet(f"{sf_small}/staged_rows.parquet")
             .select(F.coalesce("description", "details", "payee", "memo")).distinct().collect()]
    got = one_column(spark, texts, lambda c: keyword_match(c))
    for text, m in zip(texts, got):
        assert (m.matched_category, m.matched_keyword) == brute_force_match(text), text


def test_prepared_keywords_longest_first():
    assert prepared_keywords(["AA ", "AMERICAN AIR", "AMERICAN AIRLINES", "aa "]) == [
        "AMERICAN AIRLINES", "AMERICAN AIR", "AA "]


GROUPS = [("DINING_OUT", "Household"), ("Gas / Fuel", "Travel"), ("Fine Dining", "Fine Dining"),
          ("Coffee", "Household"), ("  groceries ", "Household"), ("auto insurance", "Car Care"),
          ("Gas/Automotive", "Travel"), ("Other_Travel", "Travel"), ("Food & Dining", "Household"),
          ("Uncategorized", "Uncategorized"), ("business__ services", "Other_Services")]


def test_group_of(spark):
    got = one_column(spark, [g for g, _ in GROUPS], lambda c: group_of(c))
    assert got == [want for _, want in GROUPS]


SLUGS = [("Cash & ATM", "Cash___ATM"), ("Gas/Automotive", "Gas_Automotive"), ("***", "uncategorized"),
         ("Café Lunches", "Café_Lunches"), ("Food & Dining", "Food___Dining"), ("  a.b-c ", "a.b-c")]


def test_group_slug(spark):
    assert one_column(spark, [s for s, _ in SLUGS], group_slug) == [want for _, want in SLUGS]


def test_white_space_handling(spark):
    values = ["  STARBUCKS\t #12 \n", "a  b", "", None]
    assert one_column(spark, values, strip_ws) == ["STARBUCKS\t #12", "a  b", "", None]
    assert one_column(spark, values, clean_description) == ["STARBUCKS #12", "a b", "", ""]


def test_upper_text_matches_python(spark):
    values = ["straße", "café", "plain ascii 1", "ﬁne", None]
    assert one_column(spark, values, upper_text) == [v.upper() if v else None for v in values]
