"""Row filters of the drill hierarchy: date range, sector, sector and ticker.

Filters are plain ``where`` clauses on stored columns so that Catalyst
pushes them into the scan. When the history is stored partitioned by year
(see :func:`marketlens.sinks.files.write_history_by_year`), a year predicate
is added beside the stamp range so that only the needed folders are listed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.config import check_period
from marketlens.functions.bars import trade_date
from marketlens.functions.dates import parse_date, parse_range, session_in_range
from marketlens.functions.tickers import parse_ticker_list


def date_range_filter(
    bars: DataFrame, start: str | dt.date, end: str | dt.date, ts: str = "trade_ts"
) -> DataFrame:
    """Keep bars whose session date lies in ``[start, end]`` inclusive.

    Malformed bounds raise ``ValueError`` before any data is read; start after
    end keeps nothing.
    """
    lo, hi = parse_range(start, end)
    cond = session_in_range(lo, hi, ts)
    if "year" in bars.columns and lo <= hi:
        cond = cond & F.col("year").between(lo.year, hi.year)
    return bars.where(cond)


def sector_filter(bars: DataFrame, sector: str) -> DataFrame:
    """Keep bars whose stored sector equals ``sector`` exactly (case and
    spaces matter; NULL never matches)."""
    return bars.where(F.col("sector") == F.lit(sector))


def sectors_filter(bars: DataFrame, sectors: Iterable[str] | None) -> DataFrame:
    """Keep bars whose stored sector is one of ``sectors`` exactly, or with None any sector."""
    if sectors is None:
        return bars.where(F.col("sector").isNotNull())
    wanted = sorted({s for s in sectors if s is not None})
    return bars.where(F.col("sector").isin(wanted))


def sector_quote_filter(bars: DataFrame, sector: str, quote: str) -> DataFrame:
    """Keep bars matching both a sector and a ticker exactly."""
    return bars.where((F.col("sector") == F.lit(sector)) & (F.col("quote") == F.lit(quote)))


def quote_filter(bars: DataFrame, quote: str) -> DataFrame:
    """Keep one ticker's bars; the ticker is compared exactly as stored."""
    return bars.where(F.col("quote") == F.lit(quote))


def universe_filter(bars: DataFrame, tickers: str | Iterable[str]) -> DataFrame:
    """Keep bars of a ticker universe given as a typed comma-separated list
    or as an iterable of tickers. The list is parsed (trim, upper-case, drop
    empty and repeated entries) and matched exactly with an ``IN`` list,
    which Parquet evaluates in the scan."""
    universe = parse_ticker_list(tickers) if isinstance(tickers, str) else list(
        dict.fromkeys(tickers)
    )
    return bars.where(F.col("quote").isin(universe))


def period_slice(bars: DataFrame, period: str, as_of: str | dt.date) -> DataFrame:
    """Bars a ``max`` or ``1d`` load as of ``as_of`` would deliver.

    ``max`` keeps every bar with session date on or before ``as_of``;
    ``1d`` keeps, per ticker, all bars of its last session on or before
    ``as_of`` (a stale ticker gives its last bar). Any other period is an
    error raised before reading.

    The last session per ticker is a map-side combined aggregate (one row
    per ticker, so its size is bounded by the directory); the bars then
    meet it in an equi-join, so a heavily traded ticker is never gathered
    into one task the way a per-ticker window would.
    """
    check_period(period)
    day = parse_date(as_of)
    next_midnight = dt.datetime(day.year, day.month, day.day) + dt.timedelta(days=1)
    upto = bars.where(F.col("trade_ts") < F.lit(next_midnight).cast("timestamp_ntz"))
    if period == "max":
        return upto
    dated = upto.withColumn("_date", trade_date("trade_ts"))
    last = dated.groupBy("quote").agg(F.max("_date").alias("_date"))
    return dated.join(last, ["quote", "_date"], "left_semi").drop("_date")


def latest_sessions(history: DataFrame, sessions: DataFrame, as_of: str | dt.date) -> DataFrame:
    """What :func:`period_slice` gives for ``1d``, from a history stored by ``year``.

    ``sessions`` has each ticker's ``first_date`` in every ``year``. The last year that a
    ticker entered by ``as_of`` holds its last session, so only the folders of such years are
    read, and of them only the bars of tickers whose last session is there.
    """
    day = parse_date(as_of)
    last = sessions.where(F.col("first_date") <= F.lit(day)).groupBy("quote").agg(F.max("year").alias("year"))
    years = [row.year for row in last.select("year").distinct().collect()]  # calendar years
    bars = history.where(F.col("year").isin(years)).join(last, ["quote", "year"], "left_semi")
    return period_slice(bars, "1d", day)
