"""Growth tiers.

Two rules are in use.  The standard rule puts both boundaries in the middle
tier; the export rule (used when writing class-labelled files) drops values at
exactly the low boundary and sends the high boundary up.  NaN and null growth
have no tier under either rule (Spark orders NaN above every number, so it is
tested explicitly).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOW = 0.002
HIGH = 0.01


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def clean_growth(col: str | Column) -> Column:
    """Null for NaN, the value otherwise."""
    col = _c(col)
    return F.when(~F.isnan(col), col)


def growth_tier(col: str | Column, low: float = LOW, high: float = HIGH) -> Column:
    """0 below ``low``, 1 from ``low`` to ``high`` inclusive, 2 above; int."""
    g = clean_growth(col)
    return (F.when(g < low, F.lit(0))
            .when(g <= high, F.lit(1))
            .when(g > high, F.lit(2))
            .cast("int"))


def export_label(col: str | Column, low: float = LOW, high: float = HIGH) -> Column:
    """Export rule: 0.0 below ``low``, 1.0 strictly between, 2.0 from ``high``.

    Null at exactly ``low`` (such rows are dropped) and for null or NaN.
    """
    g = clean_growth(col)
    return (F.when(g < low, F.lit(0.0))
            .when((g > low) & (g < high), F.lit(1.0))
            .when(g >= high, F.lit(2.0)))
