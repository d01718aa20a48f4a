"""Number formatting and rounding that match the site's exported text.

Exported values use the pattern ``#.####``: at most four decimals, rounded
half-even on the exact binary value of the double, trailing zeros dropped.
``format_number`` with that pattern does exactly this; ``round``/``bround`` on
a double do not (``bround(0.00015, 4)`` is 0.0002, while the exact binary value
of 0.00015 lies below the tie and rounds to 0.0001).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def format4(col: str | Column) -> Column:
    """Text with at most four decimals (``#.####``), e.g. ``2.1235``, ``-0``."""
    return F.call_function("format_number", _c(col).cast("double"), F.lit("#.####"))


def round4(col: str | Column) -> Column:
    """The double nearest to the four-decimal text of ``col``; infinite values
    stay as they are."""
    value = _c(col).cast("double")
    return F.when(F.abs(value) == float("inf"), value).otherwise(format4(col).try_cast("double"))


def round_half_up_ratio(total: str | Column, count: str | Column) -> Column:
    """``total / count`` rounded half up to an integer, exactly, for total >= 0.

    Integer division has no quotient to round, however many there are.
    """
    total, count = _c(total).cast("bigint"), _c(count).cast("bigint")
    return F.when(count > 0, F.call_function("div", total * 2 + count, count * 2))


def double_text(col: str | Column) -> Column:
    """Shortest text that reads back as the same double (``1.0``, ``0.5``)."""
    return _c(col).cast("double").cast("string")
