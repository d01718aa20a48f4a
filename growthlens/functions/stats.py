"""Chi-square upper-tail probability as a vectorized (Arrow) pandas UDF.

Spark has no chi-square distribution function in SQL.  The tail probability
``Q(dof / 2, stat / 2)`` is the regularized upper incomplete gamma function,
computed here by its power series below ``a + 1`` and by a continued fraction
(modified Lentz) above it.  It runs once per feature row, never per data row.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

_EPS = 1e-15
_TINY = 1e-300
_MAX_ITER = 1_000_000


def regularized_upper_gamma(a: float, x: float) -> float:
    """``Q(a, x) = Gamma(a, x) / Gamma(a)`` for ``a > 0``, ``x >= 0``."""
    if x <= 0.0:
        return 1.0
    log_front = -x + a * math.log(x) - math.lgamma(a)
    if x < a + 1.0:
        term = total = 1.0 / a
        ap = a
        for _ in range(_MAX_ITER):
            ap += 1.0
            term *= x / ap
            total += term
            if abs(term) < abs(total) * _EPS:
                break
        else:
            raise ArithmeticError(f"no convergence for a = {a}, x = {x}")
        return max(0.0, 1.0 - total * math.exp(log_front))
    b = x + 1.0 - a
    c = 1.0 / _TINY
    d = 1.0 / b
    h = d
    for i in range(1, _MAX_ITER):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = _TINY if abs(d) < _TINY else d
        c = b + an / c
        c = _TINY if abs(c) < _TINY else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < _EPS:
            break
    else:
        raise ArithmeticError(f"no convergence for a = {a}, x = {x}")
    return math.exp(log_front) * h


def chi2_upper_tail(stat: float, dof: float) -> float:
    """P(X >= stat) for X chi-square with ``dof`` degrees; 1 when dof is 0."""
    if stat is None or dof is None or np.isnan(stat):
        return float("nan")
    if dof <= 0:
        return 1.0
    return regularized_upper_gamma(dof / 2.0, max(stat, 0.0) / 2.0)


@F.pandas_udf(T.DoubleType())
def chi2_p_value(stat: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series([chi2_upper_tail(float(s), float(d)) for s, d in zip(stat, dof)],
                     dtype="float64")
