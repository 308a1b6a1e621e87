"""Words and lines as column expressions.

A word is a maximal run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return.  No other character separates
words, so a no-break space is part of one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BLANKS = " \t\n\x0b\x0c\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words(text: Column) -> Column:
    """The words of ``text`` in order; an empty array for NULL."""
    found = F.regexp_extract_all(text, F.lit(WORD_PATTERN), F.lit(0))
    return F.coalesce(found, F.array().cast("array<string>"))


def count_words(text: Column) -> Column:
    """The number of words as a long; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character unchanged."""
    return F.translate(text, UPPER, UPPER.lower())


def lines(text: Column) -> Column:
    """``text`` split at line feeds; one empty line for NULL or empty text."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)
