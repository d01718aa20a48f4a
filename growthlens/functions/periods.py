"""Calendar periods taken from time stamps as they are written in the logs.

The logs keep time as raw text in two layouts: ``yyyy-MM-dd HH:mm:ss`` (posts,
reactions, social rows) and ``yyyyMMdd HH:mm:ss`` (page views).  Periods are
read from the written digits, so no time-zone conversion can move a row into
another day or month.  All of these are plain column expressions and stay in
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO = "iso"          # yyyy-MM-dd HH:mm:ss
COMPACT = "compact"  # yyyyMMdd HH:mm:ss

_PATTERNS = {
    ISO: r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$",
    COMPACT: r"^\d{8} \d{2}:\d{2}:\d{2}$",
}


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def written_year(ts: str | Column) -> Column:
    """The four-digit year at the start of the stamp (both layouts)."""
    return F.substring(_c(ts), 1, 4)


def written_month(ts: str | Column, layout: str = ISO) -> Column:
    """``yyyy-MM`` from the written stamp; null when ts is null."""
    ts = _c(ts)
    if layout == ISO:
        return F.substring(ts, 1, 7)
    return F.concat(F.substring(ts, 1, 4), F.lit("-"), F.substring(ts, 5, 2))


def written_day(ts: str | Column, layout: str = ISO) -> Column:
    """``yyyy-MM-dd`` from the written stamp; null when ts is null."""
    ts = _c(ts)
    if layout == ISO:
        return F.substring(ts, 1, 10)
    return F.concat(F.substring(ts, 1, 4), F.lit("-"), F.substring(ts, 5, 2),
                    F.lit("-"), F.substring(ts, 7, 2))


def month_number(month: str | Column) -> Column:
    """Month 1-12 of a ``yyyy-MM`` string."""
    return F.substring(_c(month), 6, 2).cast("int")


def parse_wall_clock(ts: str | Column, layout: str = ISO) -> Column:
    """Read the stamp as a ``timestamp_ntz``; null if null or not in the layout.

    The layout is checked first, then the fields are assembled with
    ``try_make_timestamp_ntz`` so impossible dates (30 February) give null
    instead of failing the job, independent of the session time zone.
    """
    ts = _c(ts)
    if layout == ISO:
        parts = [(1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2)]
    else:
        parts = [(1, 4), (5, 2), (7, 2), (10, 2), (13, 2), (16, 2)]
    fields = [F.substring(ts, pos, n).cast("int") for pos, n in parts]
    return F.when(ts.rlike(_PATTERNS[layout]) & (fields[5] < 60),
                  F.try_make_timestamp_ntz(*fields[:5], fields[5].cast("decimal(16,6)")))
