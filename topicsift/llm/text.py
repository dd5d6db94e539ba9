"""Words, white space and the held-out fold, shared by the operators.

Words are runs of characters other than the six ASCII white-space
characters: space, tab, line feed, vertical tab, form feed, carriage return.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
WORD = r"[^\x20\x09-\x0D]+"


def without_white_space(text: Column) -> Column:
    """``text`` with every white-space character deleted; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def word_count(text: Column) -> Column:
    """Number of words of ``text``; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def held_out(id_col: str) -> Column:
    """Whether a row is in the fifth of the ids whose labels are kept for evaluation."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0
