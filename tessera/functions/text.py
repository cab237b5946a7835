"""Word tokenising and ASCII folding as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word characters: Unicode letters (L), numbers (N) and the underscore; anything else separates.
WORD_SEPARATOR = r"[^\p{L}\p{N}_]+"


def words(col: Column) -> Column:
    """Array of the lower-cased words of a text column; empty pieces are dropped."""
    return F.filter(F.split(F.lower(col), WORD_SEPARATOR), lambda w: w != F.lit(""))


def strip_non_ascii(col: Column) -> Column:
    """Deletes every character above U+007F; null stays null."""
    return F.regexp_replace(col, r"[^\x00-\x7F]", "")
