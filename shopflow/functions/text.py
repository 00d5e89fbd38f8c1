"""Text column helpers: white space stripping, case folding and title cuts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.isspace() accepts: the Unicode White_Space
# characters plus the separators U+001C-U+001F. Stripping uses exactly this set.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0"
    "\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Width of the shortened titles the reports show, and the suffix of the
# ellipsis variant.
TITLE_WIDTH = 30
ELLIPSIS = "..."


def strip_space(col: Column | str) -> Column:
    """Remove leading and trailing white space; inner white space is kept."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(WHITESPACE))


def strip_lower(col: Column | str) -> Column:
    """Strip white space, then lower-case with full Unicode case mapping."""
    return F.lower(strip_space(col))


def lower_strip(col: Column | str) -> Column:
    """Lower-case with full Unicode case mapping, then strip white space."""
    c = F.col(col) if isinstance(col, str) else col
    return strip_space(F.lower(c))


def is_blank(col: Column | str) -> Column:
    """True when the text is null or holds only white space."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | (F.length(strip_space(c)) == 0)


def title_cut(col: Column | str, width: int = TITLE_WIDTH) -> Column:
    """The first ``width`` characters (code points) of a title."""
    c = F.col(col) if isinstance(col, str) else col
    return F.substring(c, 1, width)


def title_short(col: Column | str, width: int = TITLE_WIDTH, suffix: str = ELLIPSIS) -> Column:
    """The first ``width`` characters followed by the suffix, always appended."""
    return F.concat(title_cut(col, width), F.lit(suffix))
