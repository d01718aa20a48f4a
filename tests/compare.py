"""Multiset comparison of a Spark result with reference rows."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits) + 0.0
    if isinstance(value, (list, tuple, np.ndarray)):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (np.integer,)):
        return int(value)
    if isinstance(value, (np.floating,)):
        return _norm(float(value), digits)
    if hasattr(value, "toArray"):
        return _norm(list(value.toArray()), digits)
    return value


def rows_of(records, digits: int = 9) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in records]
    return sorted(out, key=repr)


def assert_same_rows(spark_df, duck_rows, digits: int = 9, columns=None):
    got = rows_of([tuple(r) for r in spark_df.collect()], digits)
    want = rows_of(duck_rows, digits)
    if columns is not None:
        assert list(spark_df.columns) == list(columns)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    mismatched = [(g, w) for g, w in zip(got, want) if g != w]
    assert not mismatched, f"{len(mismatched)} rows differ, first: {mismatched[:3]}"
