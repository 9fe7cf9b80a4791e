"""Loading fetched data into the stored history (no I/O here).

* full load: every valid ``max`` history fetch, latest version per
  (ticker, session), tagged with the directory sector;
* incremental load: ``1d`` fetches of sessions not yet stored;
* upsert: the latest valid fetch replaces the stored row of its session;
* panel load: wide downloads reshaped, conformed and tagged.

Requests are selected with a semi-join, so only fetched rows of matching
requests are read past the join, and every per-key choice is a map-side
combined aggregate (see :mod:`marketlens.operators.latest`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.config import check_period
from marketlens.functions.bars import (
    fractional_volume,
    nan_to_null,
    price_missing,
    whole_volume,
)
from marketlens.operators.feed import FETCH_ORDER, valid_bars
from marketlens.operators.filters import date_range_filter
from marketlens.operators.history import keyed, resolve_stored
from marketlens.operators.latest import pick_by_order
from marketlens.operators.panels import panel_elements
from marketlens.schema import LOADED_BAR_COLUMNS

VALUES = ["open", "high", "low", "close", "adj_close", "volume", "dividends", "stock_splits"]


def requests_of(load_requests: DataFrame, fetch_kind: str, period: str) -> DataFrame:
    """Load requests of one fetch kind whose period is exactly ``period``."""
    check_period(period)
    return load_requests.where(
        (F.col("fetch_kind") == F.lit(fetch_kind)) & (F.col("period") == F.lit(period))
    )


def fetched_rows(feed: DataFrame, requests: DataFrame) -> DataFrame:
    """Raw fetched rows belonging to the given requests."""
    return feed.join(requests.select("request_id"), "request_id", "left_semi")


def directory_sector(bars: DataFrame, securities: DataFrame, key: str = "quote") -> DataFrame:
    """Attach ``sector`` from the directory row whose quote equals ``key``
    exactly (NULL when there is none)."""
    directory = securities.select(F.col("quote").alias("_dir_quote"), F.col("sector"))
    joined = bars.join(directory, bars[key] == directory["_dir_quote"], "left")
    return joined.drop("_dir_quote")


def full_history_bars(feed_rows: DataFrame, securities: DataFrame) -> DataFrame:
    """One conformed bar per (ticker, session) from history fetches: the
    latest valid version, tagged with the directory sector."""
    picked = pick_by_order(valid_bars(feed_rows), ["ticker", "date"], FETCH_ORDER, ["trade_ts", *VALUES])
    bars = picked.withColumnRenamed("ticker", "quote")
    return directory_sector(bars, securities).select(*LOADED_BAR_COLUMNS, "trade_ts")


def incremental_bars(
    feed_rows: DataFrame, requests: DataFrame, history: DataFrame, securities: DataFrame
) -> DataFrame:
    """Latest-session bars not yet stored: valid rows whose (ticker, date)
    is absent from the history, one per (ticker, date) taken from the
    earliest request (requested_at, request_id), then the earliest fetch.

    The stored keys are read only over the date hull of the candidates, a
    literal range that reaches the history scan.
    """
    bars = valid_bars(feed_rows).join(
        requests.select("request_id", "requested_at"), "request_id"
    )
    lo, hi = bars.agg(F.min("date"), F.max("date")).first()
    if lo is None:
        return directory_sector(
            bars.select("request_id", "date", F.col("ticker").alias("quote"), *VALUES, "trade_ts"),
            securities,
        ).select("request_id", *LOADED_BAR_COLUMNS, "trade_ts")
    stored = keyed(date_range_filter(history, lo, hi), normalize=True).select("ticker", "date")
    new = bars.join(stored, ["ticker", "date"], "left_anti")
    order = ["requested_at", "request_id", "fetched_at", "trade_ts", "quote"]
    picked = pick_by_order(new, ["ticker", "date"], order, ["request_id", "trade_ts", *VALUES], largest=False)
    out = directory_sector(picked.withColumnRenamed("ticker", "quote"), securities)
    return out.select("request_id", *LOADED_BAR_COLUMNS, "trade_ts")


def upsert_bars(history: DataFrame, feed: DataFrame, securities: DataFrame) -> DataFrame:
    """Merge the raw feed into the stored history, one row per
    (ticker, session): the latest valid fetch if any (origin ``feed``),
    else the resolved stored row (origin ``history``).

    Both sides are reduced to one row per (ticker, date) first; the full
    outer join then runs on inputs already partitioned by that key.
    """
    fed = pick_by_order(valid_bars(feed), ["ticker", "date"], FETCH_ORDER, ["trade_ts", *VALUES])
    stored = resolve_stored(history, normalize=True).select("ticker", "date", "trade_ts", *VALUES)
    f = fed.select("ticker", "date", F.struct("trade_ts", *VALUES).alias("f"))
    s = stored.select("ticker", "date", F.struct("trade_ts", *VALUES).alias("s"))
    merged = f.join(s, ["ticker", "date"], "full_outer")
    has_feed = F.col("f").isNotNull()
    chosen = merged.select(
        "ticker",
        "date",
        F.when(has_feed, F.col("f")).otherwise(F.col("s")).alias("v"),
        F.when(has_feed, F.lit("feed")).otherwise(F.lit("history")).alias("origin"),
    ).select(F.col("ticker").alias("quote"), "date", "v.*", "origin")
    return directory_sector(chosen, securities).select(*LOADED_BAR_COLUMNS, "origin", "trade_ts")


def panel_bars(panels: DataFrame, requests: DataFrame, securities: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Long conformed bars from wide downloads of the given requests.

    Returns ``(accepted, rejects)``. Gap elements are no bar. A bar with a
    missing price or a fractional volume is rejected with its reason.
    Panels carry no dividends or splits, so both are NULL.
    """
    rows = panels.join(requests.select("request_id"), "request_id", "left_semi")
    elements = panel_elements(rows).where(~F.col("gap")).withColumn(
        "reason",
        F.when(price_missing(), F.lit("missing_price")).when(
            fractional_volume("volume"), F.lit("fractional_volume")
        ),
    )
    accepted = elements.where(F.col("reason").isNull()).select(
        "request_id",
        "date",
        "quote",
        "open",
        "high",
        "low",
        "close",
        nan_to_null("adj_close").alias("adj_close"),
        whole_volume("volume").alias("volume"),
        F.lit(None).cast("double").alias("dividends"),
        F.lit(None).cast("double").alias("stock_splits"),
    )
    accepted = directory_sector(accepted, securities).select("request_id", *LOADED_BAR_COLUMNS)
    rejects = elements.where(F.col("reason").isNotNull()).select(
        "request_id", "date", "quote", "open", "high", "low", "close", "adj_close", "volume", "reason"
    )
    return accepted, rejects


def as_history_rows(bars: DataFrame, ts: str | None = "trade_ts", also: tuple[str, ...] = ()) -> DataFrame:
    """Loaded bars in the stored history's column order, with the columns ``also`` behind.

    The session stamp is taken from ``ts`` when given, else midnight of the
    session date.
    """
    stamp = F.col(ts) if ts else F.col("date").cast("timestamp_ntz")
    return bars.select(
        "quote",
        stamp.cast("timestamp_ntz").alias("trade_ts"),
        "sector",
        "open",
        "high",
        "low",
        "close",
        "adj_close",
        F.col("volume").cast("bigint").alias("volume"),
        "dividends",
        "stock_splits",
        *also,
    )
