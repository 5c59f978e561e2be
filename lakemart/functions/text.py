"""Text Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_name(first: Column, last: Column) -> Column:
    """``first``, one space, ``last``; null when either part is null (no trimming)."""
    return F.concat(first, F.lit(" "), last)


def code_points(text: Column) -> Column:
    """Length of ``text`` in Unicode code points, spaces included."""
    return F.char_length(text)


def diff_status(left: Column, right: Column, same: str = "SUCCESS", different: str = "CHECK_REQUIRED") -> Column:
    """``same`` when the two values are equal, else ``different``."""
    return F.when(left == right, F.lit(same)).otherwise(F.lit(different))
