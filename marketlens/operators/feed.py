"""Raw fetched rows: conforming, rejecting, picking the latest version.

A fetched row is *valid* when its four prices are present and not NaN and
its volume, if present, is a whole number. Valid rows become bars: the
ticker is the typed quote trimmed and upper-cased, the session date is the
calendar date of the wall-clock stamp, NaN becomes NULL and volume becomes a
bigint. Invalid rows are kept aside with a reason.

The same (ticker, session) is fetched many times: every ``max`` history
fetch repeats the whole history and intraday polls revise the running bar.
The version that counts is the latest fetch, ties going to the greatest
request id, then the latest stamp, then the greatest quote as typed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.bars import (
    feed_reject_reason,
    nan_to_null,
    ticker,
    trade_date,
    whole_volume,
)
from marketlens.operators.latest import pick_by_order
from marketlens.schema import FEED_COLUMNS
from marketlens.session import checkpoint_root

# Order that decides which fetch of a (ticker, session) is the latest.
FETCH_ORDER = ["fetched_at", "request_id", "trade_ts", "quote"]

CONFORMED_COLUMNS = [
    "request_id",
    "fetched_at",
    "quote",
    "trade_ts",
    "open",
    "high",
    "low",
    "close",
    "adj_close",
    "volume",
    "dividends",
    "stock_splits",
]


def with_reject_reason(feed: DataFrame) -> DataFrame:
    """The feed with a ``reason`` column: NULL for valid rows."""
    return feed.select(*FEED_COLUMNS, feed_reject_reason().alias("reason"))


def conform(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw fetched rows into conformed bars and rejects.

    Columns are bound by name, so the input's column order does not matter.
    Returns ``(valid, rejects)``: valid rows keep the prices as given, turn
    NaN in adj_close, dividends and stock_splits into NULL and carry volume
    as a bigint; rejects carry request_id, fetched_at, quote, trade_ts and
    reason (``missing_price`` or ``fractional_volume``).
    """
    tagged = with_reject_reason(feed)
    valid = tagged.where(F.col("reason").isNull()).select(
        "request_id",
        "fetched_at",
        "quote",
        "trade_ts",
        "open",
        "high",
        "low",
        "close",
        nan_to_null("adj_close").alias("adj_close"),
        whole_volume("volume").alias("volume"),
        nan_to_null("dividends").alias("dividends"),
        nan_to_null("stock_splits").alias("stock_splits"),
    )
    rejects = tagged.where(F.col("reason").isNotNull()).select(
        "request_id", "fetched_at", "quote", "trade_ts", "reason"
    )
    return valid, rejects


def valid_bars(feed: DataFrame) -> DataFrame:
    """Conformed valid rows with ``ticker`` and ``date`` keys added."""
    valid, _ = conform(feed)
    return valid.withColumn("ticker", ticker("quote")).withColumn("date", trade_date("trade_ts"))


def feed_rejects(feed: DataFrame) -> DataFrame:
    """Raw rows that cannot become bars, each with its reason; repeats kept."""
    return conform(feed)[1]


def latest_versions(bars: DataFrame, payload: list[str]) -> DataFrame:
    """Latest fetched version per (ticker, date) of keyed valid bars."""
    return pick_by_order(bars, ["ticker", "date"], FETCH_ORDER, payload)


def latest_feed_bars(feed: DataFrame) -> DataFrame:
    """One bar per (ticker, session): the latest valid fetched version.

    Columns: quote (the ticker), date, fetched_at, request_id, the prices,
    volume as bigint, dividends and stock_splits.
    """
    payload = [
        "fetched_at",
        "request_id",
        "open",
        "high",
        "low",
        "close",
        "adj_close",
        "volume",
        "dividends",
        "stock_splits",
    ]
    picked = latest_versions(valid_bars(feed), payload)
    return picked.select(F.col("ticker").alias("quote"), "date", *payload)


def latest_bar_per_quote(feed: DataFrame) -> DataFrame:
    """Current board: per ticker, its latest session's latest valid fetch.

    One aggregation per ticker over (date, fetch order): the lexicographic
    maximum is the latest version of the latest session.
    """
    bars = valid_bars(feed)
    picked = pick_by_order(
        bars, ["ticker"], ["date", *FETCH_ORDER], ["date", "fetched_at", "close", "volume"]
    )
    return picked.select(F.col("ticker").alias("quote"), "date", "fetched_at", "close", "volume")


def feed_repeat_rows(feed: DataFrame) -> DataFrame:
    """Rows delivered more than once (equal in every column, NaN equal to
    NaN, NULL to NULL), with their number of copies."""
    counted = feed.groupBy(*FEED_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") >= 2).select(
        "request_id", "fetched_at", "quote", "trade_ts", "copies"
    )


def bar_revisions(feed: DataFrame) -> DataFrame:
    """How often each fetched bar was revised before its final version.

    Two aggregation levels instead of a distinct count: first per
    (ticker, date, version), then per (ticker, date). Both combine map-side,
    so hundreds of polls of one session shuffle as a handful of rows.
    Only ticker-days with more than one version are returned.
    """
    bars = valid_bars(feed)
    version = ["open", "high", "low", "close", "volume"]
    fetch_key = F.struct(*[F.col(c) for c in FETCH_ORDER], F.col("close"))
    per_version = bars.groupBy("ticker", "date", *version).agg(
        F.count(F.lit(1)).alias("fetches"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.max(fetch_key).alias("latest"),
    )
    per_day = per_version.groupBy("ticker", "date").agg(
        F.sum("fetches").alias("fetches"),
        F.count(F.lit(1)).alias("versions"),
        F.min("first_fetched_at").alias("first_fetched_at"),
        F.max("last_fetched_at").alias("last_fetched_at"),
        F.max("latest").alias("latest"),
    )
    return per_day.where(F.col("versions") > 1).select(
        F.col("ticker").alias("quote"),
        "date",
        "fetches",
        "versions",
        "first_fetched_at",
        "last_fetched_at",
        F.col("latest.close").alias("final_close"),
    )


def trade_dates(feed: DataFrame) -> DataFrame:
    """Each fetched row with the calendar date of its session stamp."""
    return feed.select("request_id", "quote", "trade_ts", "close", trade_date("trade_ts").alias("date"))


def stale_tickers(feed: DataFrame, securities: DataFrame) -> DataFrame:
    """Listed tickers whose valid fetched data stops before the latest
    session seen anywhere in the feed, with how many feed sessions behind.

    Sessions are numbered on the calendar of valid feed dates (one row per
    day at most), so "sessions behind" is a difference of indexes.

    The distinct valid (ticker, day) keys, bounded by tickers times days,
    are checkpointed to the session's shared checkpoint folder and read for
    both the last dates and the calendar, so the feed is scanned once.
    """
    from marketlens.operators.history import market_calendar

    checkpoint_root(feed.sparkSession)
    keys = valid_bars(feed).select("ticker", "date").distinct().checkpoint()
    last = keys.groupBy("ticker").agg(F.max("date").alias("last_date"))
    calendar = market_calendar(keys).withColumn(
        "n_sessions", F.max("idx").over(Window.partitionBy())
    )
    listed = securities.where(F.col("delisted_on").isNull()).select(F.col("quote").alias("ticker"))
    behind = listed.join(last, "ticker").join(
        F.broadcast(calendar.select(F.col("date").alias("last_date"), "idx", "n_sessions")),
        "last_date",
    )
    return behind.where(F.col("idx") < F.col("n_sessions")).select(
        F.col("ticker").alias("quote"),
        "last_date",
        (F.col("n_sessions") - F.col("idx")).cast("bigint").alias("sessions_behind"),
    )
