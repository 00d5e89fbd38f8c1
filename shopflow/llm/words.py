"""Shared text expressions: words, letting a value be reused, stable row keys."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII white space; everything between it is a word.
SPACE_CLASS = r"[\x20\x09-\x0D]"
SPACES = " \t\n\x0b\f\r"
#: The same words for Python's ``re``.
WORD = r"[^\x20\x09-\x0D]+"


def whole_text(text: Column) -> Column:
    """The text, with null read as empty."""
    return F.coalesce(text.cast("string"), F.lit(""))


def split_words(text: Column) -> Column:
    """Array of the words of a text in order; empty for null or blank texts."""
    return F.array_remove(F.split(whole_text(text), SPACE_CLASS + "+"), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))
