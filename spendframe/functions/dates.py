"""Date text in mixed bank formats to DateType, value by value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendframe.functions.text import built_once, col_of, strip_ws

# English month abbreviations, January first.
MONTH_ABBREVIATIONS = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN",
                       "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]

_TIME = r"[ T]\d{1,2}:\d{2}(:\d{2}([.,]\d+)?)?"

# Accepted forms, tried in this order; the first one that fully matches and
# names a real calendar date wins, so month-first beats day-first. Each entry
# is (regex, group of year, group of month, group of day, two-digit year,
# month given by name).
DATE_FORMS = [
    (r"\A(\d{4})-(\d{2})-(\d{2})(" + _TIME + r")?\z", 1, 2, 3, False, False),  # yyyy-MM-dd[ time]
    (r"\A(\d{4})/(\d{1,2})/(\d{1,2})\z", 1, 2, 3, False, False),              # yyyy/M/d
    (r"\A(\d{4})(\d{2})(\d{2})\z", 1, 2, 3, False, False),                    # yyyyMMdd
    (r"\A(\d{1,2})/(\d{1,2})/(\d{4})\z", 3, 1, 2, False, False),              # M/d/yyyy
    (r"\A(\d{1,2})/(\d{1,2})/(\d{2})\z", 3, 1, 2, True, False),               # M/d/yy, 20yy
    (r"\A(\d{1,2})-(\d{1,2})-(\d{4})\z", 3, 1, 2, False, False),              # M-d-yyyy
    (r"\A([A-Za-z]{3}) (\d{1,2}), (\d{4})\z", 3, 1, 2, False, True),          # MMM d, yyyy
    (r"\A(\d{1,2})-([A-Za-z]{3})-(\d{4})\z", 3, 2, 1, False, True),           # d-MMM-yyyy
    (r"\A(\d{1,2})\.(\d{1,2})\.(\d{4})\z", 3, 2, 1, False, False),            # d.M.yyyy
]


def _month_numbers() -> Column:
    return F.create_map(
        *[x for i, name in enumerate(MONTH_ABBREVIATIONS) for x in (F.lit(name), F.lit(i + 1))]
    )


def _form_date(text: Column, form) -> Column:
    regex, gy, gm, gd, two_digit_year, named_month = form
    year = "20$" if two_digit_year else "$"
    if named_month:
        month = F.try_element_at(_month_numbers(), F.upper(F.regexp_extract(text, regex, gm))).cast("string")
        iso = F.concat(F.regexp_extract(text, regex, gy), F.lit("-"), month, F.lit("-"), F.regexp_extract(text, regex, gd))
    else:  # months and days may keep their single digit
        iso = F.regexp_replace(text, regex, f"{year}{gy}-${gm}-${gd}")
    return F.when(text.rlike(regex), iso.try_cast("date"))


@built_once
def parse_date(c: Column | str, trimmed: bool = False) -> Column:
    """Parse one date cell; anything that is not a real date in a known form is null.

    trimmed=True skips the white-space trim for cells that are already trimmed.
    """
    text = col_of(c) if trimmed else strip_ws(col_of(c))
    return F.coalesce(*[_form_date(text, form) for form in DATE_FORMS])
