"""Money text to exact decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendframe.functions.text import built_once, col_of, strip_ws

MONEY_TYPE = "decimal(18,4)"

# An optional sign, digits with at most one '.', at least one digit, and an
# optional exponent.
_NUMBER = r"\A[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"
_PARENS = r"(?s)\A\((.*)\)\z"


@built_once
def parse_money(c: Column | str) -> Column:
    """Parse bank money text into decimal(18,4), or null when it is not money.

    Steps, in order: trim white space, delete every '$' and every ',', turn a
    whole-text '(x)' into '-x', then accept only a plain decimal number.
    Commas are always thousands separators, so '12,50' is 1250. Values beyond
    decimal(18,4) are null; extra decimals round half up.
    """
    # each step mentions the one before once, as Spark works out every mention anew
    text = F.translate(strip_ws(col_of(c)), "$,", "")
    signed = F.regexp_replace(text, _PARENS, "-$1")
    return F.regexp_extract(signed, _NUMBER, 0).try_cast(MONEY_TYPE)
