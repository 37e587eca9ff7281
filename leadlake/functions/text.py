"""Text column expressions shared by every job.

Spark's ``trim`` removes only the space character, and Java's ``\\s`` is
ASCII-only, so whitespace here is the Unicode White_Space property.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WS = r"\p{IsWhite_Space}"
# JavaScript's String.prototype.trim also removes the byte-order mark.
JS_WS = r"\p{IsWhite_Space}\x{FEFF}"

# The Unicode White_Space characters, for trimming by character set (no regex).
WHITE_SPACE_CHARS = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utrim(c: Column | str) -> Column:
    """Trim Unicode whitespace from both ends."""
    return F.btrim(col_of(c), F.lit(WHITE_SPACE_CHARS))


def js_trim(c: Column | str) -> Column:
    return F.btrim(col_of(c), F.lit(WHITE_SPACE_CHARS + "\ufeff"))


def js_rtrim(c: Column | str) -> Column:
    return F.rtrim(col_of(c), F.lit(WHITE_SPACE_CHARS + "\ufeff"))


def is_blank(c: Column | str) -> Column:
    """NULL or only whitespace."""
    c = col_of(c)
    return c.isNull() | (utrim(c) == "")


def blank_to_null(c: Column | str) -> Column:
    """The value as read, or NULL when it is blank."""
    c = col_of(c)
    return F.when(~is_blank(c), c)


# Tokens a spreadsheet-style reader treats as "no value", compared after trimming
# and lowercasing.
MISSING_TOKENS = ("n/a", "none", "null", "nan")


def is_missing(c: Column | str) -> Column:
    """Blank, or one of the textual missing-value tokens in any case."""
    c = col_of(c)
    return is_blank(c) | F.lower(utrim(c)).isin(*MISSING_TOKENS)


def html_escape(c: Column | str) -> Column:
    """Escape &, <, > and double quotes as HTML entities."""
    c = col_of(c)
    c = F.replace(c, F.lit("&"), F.lit("&amp;"))
    c = F.replace(c, F.lit("<"), F.lit("&lt;"))
    c = F.replace(c, F.lit(">"), F.lit("&gt;"))
    return F.replace(c, F.lit('"'), F.lit("&quot;"))


def regex_literal_replacement(s: str) -> str:
    """Quote a string for use as a Java regex replacement (``$`` and ``\\``)."""
    return s.replace("\\", "\\\\").replace("$", "\\$")


def regex_quote(s: str) -> str:
    """Quote a string to match literally inside a Java regex."""
    return r"\Q" + s.replace(r"\E", r"\E\\E\Q") + r"\E"


def empty_if_null(c: Column | str) -> Column:
    return F.coalesce(col_of(c), F.lit(""))
