"""Text clean-up expressions shared by every stage.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation with no Python in the row path.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space: the Unicode white-space set as Python's
# str.isspace() defines it (ASCII controls \t \n \v \f \r, the file/group/
# record/unit separators \x1c-\x1f, space, NEL, no-break space, the Ogham
# space mark, the en quad .. hair space block, line and paragraph separators,
# narrow no-break space, medium mathematical space and ideographic space).
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(code) for code in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# The same set as a regex character class, written with \x{...} escapes that
# both Java regexes (Spark) and RE2 (DuckDB) accept.
WHITESPACE_CLASS = (
    r"[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def built_once(build):
    """Keep what a column function gives for column names and settings, and build it only once.

    Putting a long expression together takes Python longer than Spark takes to
    plan it, which adds up in jobs that work through many small batches.
    """
    kept = functools.cache(build)

    @functools.wraps(build)
    def column(*args, **settings):
        given = (*args, *settings.values())
        return build(*args, **settings) if any(isinstance(g, (Column, list)) for g in given) else kept(*args, **settings)

    return column


@built_once
def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; null stays null."""
    return F.btrim(col_of(c), F.lit(WHITESPACE_CHARS))


@built_once
def is_blank(c: Column | str) -> Column:
    """True when the cell is null or holds only white space."""
    c = col_of(c)
    return c.isNull() | (strip_ws(c) == F.lit(""))


@built_once
def has_text(c: Column | str) -> Column:
    """True when the cell holds something besides white space."""
    return ~is_blank(c)


def blank_to_null(c: Column | str) -> Column:
    """Trimmed cell, with '' turned into null."""
    return F.nullif(strip_ws(c), F.lit(""))


# Runs of white space other than one space. The tests in front leave printable ASCII after a
# comparison or two, as the white-space class itself takes long to rule a character out.
_UNEVEN_WS = f"(?=[^!-~])(?: (?=[^!-~])|(?=[^ ])){WHITESPACE_CLASS}+"


def collapse_ws(c: Column | str) -> Column:
    """Trim and turn each inner run of white space into one space; case kept."""
    return F.regexp_replace(strip_ws(c), _UNEVEN_WS, " ")


@built_once
def clean_description(c: Column | str) -> Column:
    """Report key of a description: null as '', trimmed, white space collapsed."""
    return collapse_ws(F.coalesce(col_of(c), F.lit("")))


def group_slug(c: Column | str) -> Column:
    """Folder-safe slug of a group name.

    Trim; every character that is not a Unicode letter or digit, '_', '.' or
    '-' becomes '_' (one per character); outer '_' are stripped; an empty
    result becomes 'uncategorized'. Case is kept, so different names may share
    a slug.
    """
    replaced = F.regexp_replace(strip_ws(c), r"[^\p{L}\p{N}_.\-]", "_")
    stripped = F.btrim(replaced, F.lit("_"))
    return F.when(col_of(c).isNull(), F.lit(None)).otherwise(
        F.when(stripped == F.lit(""), F.lit("uncategorized")).otherwise(stripped)
    )


def upper_text(c: Column | str) -> Column:
    """Full Unicode upper case ('straße' gives 'STRASSE')."""
    return F.upper(col_of(c))
