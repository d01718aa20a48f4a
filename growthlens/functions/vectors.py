"""Array arithmetic as higher-order SQL functions.

Vectors outside ML stages are ``array<double>`` columns; these helpers keep the
arithmetic inside the JVM (``zip_with`` and ``aggregate``) instead of a Python
UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def dot(a: str | Column, b: str | Column) -> Column:
    """Sum of element products; null when the lengths differ."""
    a, b = _c(a), _c(b)
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    total = F.aggregate(products, F.lit(0.0), lambda acc, v: acc + v)
    return F.when(F.size(a) == F.size(b), total)


def norm(a: str | Column) -> Column:
    """Euclidean norm."""
    a = _c(a)
    return F.sqrt(F.aggregate(a, F.lit(0.0), lambda acc, v: acc + v.cast("double") * v.cast("double")))


def cosine(a: str | Column, b: str | Column) -> Column:
    """``a.b / (|a| |b|)``, kept within [-1, 1] where rounding would leave it;
    null for a zero vector or unequal lengths."""
    na, nb = norm(a), norm(b)
    value = dot(a, b) / (na * nb)
    return F.when((na > 0) & (nb > 0) & value.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), value)))
