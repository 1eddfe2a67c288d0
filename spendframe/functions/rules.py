"""Keyword rules and group maps as Spark expressions.

A rule set is an ordered list of categories, each with literal keywords; the
first category (in priority order) with any keyword inside the upper-cased
description wins, and within it the leftmost occurrence, the longest keyword
at that position, is reported. A group map is an ordered list of whole-label
patterns, each naming a coarse group; '~' in a pattern stands for any run,
possibly empty, of underscores and white space.

Rule sets are small configuration, so they are turned into expressions: the
keywords into one regex with a literal map of what each means, the group map
into one CASE.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendframe.functions.text import WHITESPACE_CLASS, built_once, col_of, strip_ws, upper_text

# Default keyword rules: category name, then its keywords, in priority order.
DEFAULT_KEYWORD_RULES = [
    ("Car Care", ["DON MILLER", "MERMAID CAR WASH", "CAR WASH"]),
    ("Coffee", ["STARBUCKS", "DUNKIN", "PEETS", "COFFEE", "BARRIQUES", "KAFE"]),
    ("Cash & ATM", ["WITHDRAWAL", "ATM"]),
    ("Dining", ["MCDONALD", "CHIPOTLE", "SUBWAY", "GRUBHUB", "UBER EATS", "DOORDASH", "HMONG", "FOODS"]),
    ("Entertainment", ["NETFLIX", "HULU", "SPOTIFY", "DISNEY", "YOUTUBE", "PRIME"]),
    ("Gas/Automotive", ["ESSO", "SPEEDWAY", "KWIK", "SHELL", "CHEVRON", "BP", "MOBIL", "TEXACO", "SUNOCO",
                        "CITGO", "OIL CHANGE", "CAR WASH", "REPAIR", "MAINTENANCE", "TIRE", "AUTO PARTS",
                        "JIFFY LUBE", "VALVOLINE"]),
    ("Groceries", ["SAFEWAY", "KROGER", "WHOLE FOODS", "TRADER JOE", "GROCERY", "WOODMAN", "METRO",
                   "SAMSCLUB", "SAMS CLUB", "METCALFE", "ORIENTAL FOOD MARKET", "ASIAN MARKET", "H MART"]),
    ("Health Care", ["DENTISTRY"]),
    ("Humanitarian", ["GOFUNDME", "DOCTORS W/O BORDER", "ACLU", "DOCTORSWITHOUTBORDERS"]),
    ("Lodging", ["LODGING", "HOTEL", "RESORT"]),
    ("Mobile Pay", ["VENMO", "PAYPAL", "eBAY", "ZELLE"]),
    ("Other_Travel", ["OTHER TRAVEL", "TRAVEL MISC"]),
    ("Recreation", ["SMOKE", "MARIJUANA"]),
    ("Rent", ["SHILTS"]),
    ("Merchandise", ["AMAZON", "TARGET", "WALMART", "BEST BUY"]),
    ("Thrifting", ["St. Vincent De Paul", "SVDP", "GOODWILL", "SUPERTHRIFT"]),
    ("Transit", ["UBER", "LYFT", "METRO", "TRANSIT", "PARKING", "TOLLS", "PRESTO", "TOLLWAY", "PAYGO",
                 "BADGER COACHES"]),
    ("Airfare", ["AIRLINE", "DELTA", "UNITED", "AA ", "AMERICAN AIRLINES", "SOUTHWEST", "TRAIN", "AMTRAK",
                 "BUS", "AMERICAN AIR"]),
]

# Default group map: whole-label pattern and its group, in order. Matching
# ignores case and surrounding white space; '~' is any run of '_' and white
# space, possibly empty.
DEFAULT_GROUP_PATTERNS = [
    ("AUTO~INSURANCE", "Car Care"),
    ("coffee", "Household"),
    ("dining~out", "Household"),
    ("dining", "Household"),
    ("grocery", "Household"),
    ("groceries", "Household"),
    ("Food & Dining", "Household"),
    ("shopping", "Other_Services"),
    ("pharmacy", "Other_Services"),
    ("merchandise", "Other_Services"),
    ("other", "Other_Services"),
    ("business~services", "Other_Services"),
    ("lodging", "Travel"),
    ("airfare", "Travel"),
    ("other~travel", "Travel"),
    ("Gas~/~Automotive", "Travel"),
    ("Gas~/~Fuel", "Travel"),
    ("vacation", "Travel"),
]

UNCATEGORIZED = "Uncategorized"

# Rule tables up to this size are collected to the driver to build expressions;
# larger keyword tables are joined (see operators.rulesets).
MAX_RULE_ROWS = 20_000


@dataclass(frozen=True)
class KeywordRules:
    """Categories in priority order, each with its keywords as given."""

    categories: tuple[tuple[str, tuple[str, ...]], ...]

    @staticmethod
    def of(pairs) -> "KeywordRules":
        return KeywordRules(tuple((c, tuple(kws)) for c, kws in pairs))

    def category_names(self) -> list[str]:
        return [c for c, _ in self.categories]


@dataclass(frozen=True)
class GroupMap:
    """Whole-label patterns in order, each with its group."""

    patterns: tuple[tuple[str, str], ...]

    @staticmethod
    def of(pairs) -> "GroupMap":
        return GroupMap(tuple((p, g) for p, g in pairs))


DEFAULT_RULES = KeywordRules.of(DEFAULT_KEYWORD_RULES)
DEFAULT_GROUPS = GroupMap.of(DEFAULT_GROUP_PATTERNS)

_REGEX_SPECIAL = re.compile(r"([\\.^$|?*+()\[\]{}])")


def regex_literal(text: str) -> str:
    """Escape text so Java and RE2 regexes match it literally."""
    return _REGEX_SPECIAL.sub(r"\\\1", text)


def prepared_keywords(keywords) -> list[str]:
    """Upper-case, drop repeats, longest first (ties keep their order)."""
    seen: dict[str, None] = {}
    for kw in keywords:
        seen.setdefault(kw.upper(), None)
    return sorted(seen, key=len, reverse=True)


@built_once
def match_text(description: Column | str) -> Column:
    """Text the keyword rules look at: trimmed, inner spacing kept, upper-cased."""
    return upper_text(strip_ws(col_of(description)))


_LABELS_TYPE = "map<string, struct<place: int, label: struct<matched_category: string, matched_keyword: string>>>"


def _keyword_finder(keywords) -> str:
    """Regex that finds the longest keyword at each position of a text.

    Keywords are tried by their first letter, and letters in sets of sets, so
    most positions are left after a few comparisons.
    """
    by_letter: dict[str, list[str]] = {}
    for kw in sorted(keywords, key=len, reverse=True):
        by_letter.setdefault(kw[:1], []).append(regex_literal(kw[1:]))
    parts = [(regex_literal(k), regex_literal(k) + "(?:" + "|".join(by_letter[k]) + ")") for k in sorted(by_letter) if k]
    while len(parts) > 4:
        sets = [parts[i:i + 4] for i in range(0, len(parts), 4)]
        parts = [("".join(k for k, _ in s), "(?=[" + "".join(k for k, _ in s) + "])(?:" + "|".join(p for _, p in s) + ")")
                 for s in sets]
    empty = [""] if "" in by_letter else []  # an empty keyword is found wherever no other is
    return "(?=(" + "|".join([p for _, p in parts] + empty) + "))"


def _keyword_labels(rules: KeywordRules) -> dict[str, tuple[int, str, str]]:
    """What finding a keyword means: its category's place, the category and the keyword to report.

    A text that holds a keyword also holds those that it starts with, and
    one of them may belong to an earlier category.
    """
    sets = [set(prepared_keywords(keywords)) for _, keywords in rules.categories]
    first: dict[str, int] = {}
    for place, keywords in enumerate(sets):
        for kw in keywords:
            first.setdefault(kw, place)
    labels = {}
    for kw in first:
        starts = [kw[:n] for n in range(len(kw), -1, -1) if kw[:n] in first]
        place = min(first[s] for s in starts)
        labels[kw] = (place, rules.categories[place][0], next(s for s in starts if s in sets[place]))
    return labels


@built_once
def keyword_match(description: Column | str, rules: KeywordRules = DEFAULT_RULES,
                  prepared: bool = False) -> Column:
    """struct<matched_category, matched_keyword> for a description, nulls on no hit.

    One pass over the text finds the keywords in it; of those of the first
    category, the leftmost is reported. With prepared=True the input
    already is match_text(...), typically a column computed once per row.
    """
    text = col_of(description) if prepared else match_text(description)
    empty = F.struct(
        F.lit(None).cast("string").alias("matched_category"),
        F.lit(None).cast("string").alias("matched_keyword"),
    )
    labels = _keyword_labels(rules)
    if not labels:
        return empty
    # one literal, as a column per keyword would make plans slow to build
    known = F.from_json(F.lit(json.dumps({
        kw: {"place": place, "label": {"matched_category": category, "matched_keyword": shown}}
        for kw, (place, category, shown) in labels.items()})), _LABELS_TYPE)
    found = F.regexp_extract_all(text, F.lit(_keyword_finder(labels)), F.lit(1))
    hits = F.transform(found, lambda kw, i: F.struct(
        known[kw]["place"].alias("place"), i.alias("position"), known[kw]["label"].alias("label")))
    return F.when(text != F.lit(""), F.coalesce(F.array_min(hits)["label"], empty)).otherwise(empty)


def label_pattern_regex(pattern: str) -> str:
    """Regex for a whole-label pattern: case-insensitive, outer white space ignored."""
    ws = WHITESPACE_CLASS
    body = ("[_" + ws[1:-1] + "]*").join(regex_literal(part) for part in pattern.split("~"))
    return r"(?iu)\A" + ws + "*" + body + ws + r"*\z"


@built_once
def group_of(label: Column | str, groups: GroupMap = DEFAULT_GROUPS) -> Column:
    """Group of the first pattern matching the whole label, else the label itself."""
    label = col_of(label)
    out = None
    for pattern, group in groups.patterns:
        test = label.rlike(label_pattern_regex(pattern))
        out = F.when(test, F.lit(group)) if out is None else out.when(test, F.lit(group))
    return label if out is None else out.otherwise(label)


def resolve_category(matched: Column | str, existing: Column | str) -> Column:
    """Fine label: the rule match, else the bank's category, else Uncategorized."""
    return F.coalesce(col_of(matched), col_of(existing), F.lit(UNCATEGORIZED))


def _collect_bounded(df: DataFrame, what: str) -> list:
    rows = df.limit(MAX_RULE_ROWS + 1).collect()
    if len(rows) > MAX_RULE_ROWS:
        raise ValueError(f"{what} holds more than {MAX_RULE_ROWS} rows; it is not a rule table")
    return rows


def keyword_rules_from_table(keyword_rules: DataFrame) -> dict[int, KeywordRules]:
    """Rule sets from a (rule_set_id, priority, category, keyword_no, keyword) table."""
    rows = _collect_bounded(
        keyword_rules.select("rule_set_id", "priority", "category", "keyword_no", "keyword").distinct(),
        "keyword_rules",
    )
    sets: dict[int, dict[tuple[int, str], list[tuple[int, str]]]] = {}
    for r in rows:
        sets.setdefault(r.rule_set_id, {}).setdefault((r.priority, r.category), []).append(
            (r.keyword_no, r.keyword)
        )
    out = {}
    for set_id, cats in sets.items():
        ordered = sorted(cats.items(), key=lambda kv: (kv[0][0], kv[0][1]))
        out[set_id] = KeywordRules.of(
            (cat, [kw for _, kw in sorted(kws)]) for (_, cat), kws in ordered
        )
    return out


def group_maps_from_table(group_patterns: DataFrame) -> dict[int, GroupMap]:
    """Group maps from a (rule_set_id, position, label_pattern, category_group) table."""
    rows = _collect_bounded(
        group_patterns.select("rule_set_id", "position", "label_pattern", "category_group").distinct(),
        "group_patterns",
    )
    maps: dict[int, list] = {}
    for r in rows:
        maps.setdefault(r.rule_set_id, []).append((r.position, r.label_pattern, r.category_group))
    return {k: GroupMap.of((p, g) for _, p, g in sorted(v)) for k, v in maps.items()}
