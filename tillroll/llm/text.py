"""Small text expressions shared by the operators."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

#: What parts words: runs of ASCII white space.
BLANKS = r"[\x20\x09-\x0D]+"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is.

    ``lower`` would also change letters beyond ASCII, so only texts of single-byte
    characters take that faster way.
    """
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def words(text: Column, gaps: str = BLANKS) -> Column:
    """The words of ``text`` between matches of ``gaps``; an empty array for null."""
    # Splitting is several times faster than extracting all matches.
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), gaps), "")


def word_count(text: Column) -> Column:
    """Number of words in ``text``; 0 for null."""
    return F.size(words(text)).cast("long")
