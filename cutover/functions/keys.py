"""Key expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-string match of one or more ASCII digits. \A and \z are used because
# Java's $ also matches before a final newline ('12\n').
ASCII_DIGITS = r"\A[0-9]+\z"


def as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_bigint(c) -> Column:
    """Text made only of ASCII digits, as a 64-bit integer; anything else NULL.

    Leading zeros are allowed ('007' is 7). Signs, spaces, newlines, letters,
    other Unicode digits, empty text and values beyond 64 bits give NULL.
    """
    c = as_col(c)
    return F.when(c.rlike(ASCII_DIGITS), c.try_cast("bigint"))
