"""Text keys for matching dirty spellings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold_key(text: Column) -> Column:
    """Outer blanks removed and lower-cased; null stays null."""
    return F.lower(F.trim(text))


def name_key(text: Column) -> Column:
    """Outer white space removed, inner runs of white space made one space, lower case.

    White space includes the non-breaking space, which ``trim`` alone keeps.
    """
    spaced = F.regexp_replace(text, r"[\s   ]+", " ")
    return F.lower(F.trim(spaced))
