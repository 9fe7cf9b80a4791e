"""Column expressions for bar fields: dates, tickers, NaN handling, validity.

All helpers return Spark ``Column`` objects built from built-in functions,
so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlens.schema import PRICE_COLUMNS

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trade_date(ts: ColumnOrName = "trade_ts") -> Column:
    """Calendar date of a wall-clock session stamp.

    Session stamps are ``timestamp_ntz``, so the date is taken from the wall
    clock with no time-zone shift: 04:00 and 05:00 stamps stay on their day.
    """
    return F.to_date(_col(ts))


def utc_date(ts: ColumnOrName) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    days = F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int")
    return F.date_from_unix_date(days)


def ticker(quote: ColumnOrName = "quote") -> Column:
    """Ticker token as a directory key: spaces trimmed, upper-cased."""
    return F.upper(F.trim(_col(quote)))


def nan_to_null(c: ColumnOrName) -> Column:
    """NULL where a double is NaN, the value otherwise."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def is_missing(c: ColumnOrName) -> Column:
    """True when a double is NULL or NaN."""
    c = _col(c)
    return c.isNull() | F.isnan(c)


def price_missing(prefix: str = "") -> Column:
    """True when any of open, high, low, close is NULL or NaN."""
    cond = F.lit(False)
    for name in PRICE_COLUMNS:
        cond = cond | is_missing(prefix + name)
    return cond


def fractional_volume(volume: ColumnOrName = "volume") -> Column:
    """True when a present volume is not a whole number (infinity included)."""
    v = _col(volume)
    return v.isNotNull() & ~F.isnan(v) & ~((v % F.lit(1.0)) == F.lit(0.0))


def feed_reject_reason(prefix: str = "") -> Column:
    """Why a raw fetched row cannot become a bar, or NULL when it can."""
    return F.when(price_missing(prefix), F.lit("missing_price")).when(
        fractional_volume(prefix + "volume"), F.lit("fractional_volume")
    )


def feed_row_valid() -> Column:
    """A fetched row is valid when its four prices are present and its volume,
    if present, is a whole number."""
    return ~price_missing() & ~fractional_volume("volume")


def whole_volume(volume: ColumnOrName = "volume") -> Column:
    """Volume as bigint: NULL for NULL or NaN, the whole value otherwise.

    Call only on rows whose volume passed :func:`fractional_volume`; values
    beyond the bigint range become NULL instead of failing the task.
    """
    v = _col(volume)
    return F.when(~F.isnan(v), v).try_cast("bigint")
