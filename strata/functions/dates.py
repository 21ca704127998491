"""Date and time expressions with the warehouse's boundary-counting semantics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def run_clock(as_of: str | dt.datetime | dt.date, kind: str = "timestamp_ntz") -> Column:
    """The run's clock as a literal, taken once per run instead of per row."""
    if isinstance(as_of, (dt.datetime, dt.date)):
        as_of = as_of.isoformat(sep=" ") if isinstance(as_of, dt.datetime) else as_of.isoformat()
    return F.lit(as_of).cast(kind)


def date_key(d: Column | str) -> Column:
    """A date as the integer yyyyMMdd."""
    return F.date_format(_col(d), "yyyyMMdd").cast("int")


def parse_us_date(s: Column | str) -> Column:
    """Text in month/day/year form (``01/31/2024``) as a DATE."""
    return F.to_date(_col(s), "MM/dd/yyyy")


def month_boundaries(start: Column | str, end: Column | str) -> Column:
    """Month boundaries crossed from ``start`` to ``end`` (Jan 31 to Feb 1 is 1)."""
    start, end = _col(start), _col(end)
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def year_boundaries(start: Column | str, end: Column | str) -> Column:
    """Year boundaries crossed from ``start`` to ``end`` (Dec 31 to Jan 1 is 1)."""
    return F.year(_col(end)) - F.year(_col(start))
