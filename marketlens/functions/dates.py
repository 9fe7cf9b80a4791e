"""Date bounds: strict parsing of ``YYYY-MM-DD`` text and range predicates.

A report range is a pair of inclusive calendar dates. Bars carry a
wall-clock session stamp, so "in range" means the stamp's calendar date
lies within the bounds whatever its time of day. The predicate is written
as a half-open stamp interval ``[start 00:00, end + 1 day 00:00)`` so that
Parquet and JDBC sources can evaluate it in the scan.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE = re.compile(r"^\d{4}-\d{2}-\d{2}$")
_ISO_DATE_SQL = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_date(text: str | dt.date) -> dt.date:
    """Parse a bound written ``YYYY-MM-DD`` (surrounding spaces allowed).

    Raises ``ValueError`` for anything else, including impossible days, so a
    malformed bound fails before any data is read.
    """
    if isinstance(text, dt.datetime):
        return text.date()
    if isinstance(text, dt.date):
        return text
    if not isinstance(text, str):
        raise ValueError(f"date bound must be text, got {text!r}")
    s = text.strip()
    if not _ISO_DATE.match(s):
        raise ValueError(f"date bound {text!r} is not written YYYY-MM-DD")
    return dt.date.fromisoformat(s)


def parse_range(start: str | dt.date, end: str | dt.date) -> tuple[dt.date, dt.date]:
    """Parse both bounds of an inclusive range; start after end is allowed
    and simply selects nothing."""
    return parse_date(start), parse_date(end)


def strict_date(text: Column) -> Column:
    """Column form of :func:`parse_date`: the date, or NULL when the trimmed
    text is not a real calendar date written ``YYYY-MM-DD``."""
    s = F.trim(text)
    return F.when(s.rlike(_ISO_DATE_SQL), F.try_to_date(s, "yyyy-MM-dd"))


def _midnight(d: dt.date) -> Column:
    return F.lit(dt.datetime(d.year, d.month, d.day)).cast("timestamp_ntz")


def session_in_range(
    start: str | dt.date, end: str | dt.date, ts: str = "trade_ts"
) -> Column:
    """Predicate: the calendar date of ``ts`` lies in ``[start, end]``.

    Expressed on the raw stamp so that the scan can skip row groups and
    partitions; start after end gives an always-false predicate.
    """
    lo, hi = parse_range(start, end)
    if lo > hi:
        return F.lit(False)
    return (F.col(ts) >= _midnight(lo)) & (F.col(ts) < _midnight(hi + dt.timedelta(days=1)))


def session_in_range_col(start: Column, end: Column, ts: str = "trade_ts") -> Column:
    """Predicate with per-row date bounds (for joins against request tables)."""
    d = F.to_date(F.col(ts))
    return (d >= start) & (d <= end)
