"""Versions of a bar over time, and the best bar from every kind of download."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.bars import feed_reject_reason, nan_to_null, ticker, trade_date, whole_volume
from marketlens.operators.feed import valid_bars
from marketlens.operators.latest import pick_by_order
from marketlens.operators.loads import VALUES, directory_sector
from marketlens.schema import LOADED_BAR_COLUMNS, PRICE_COLUMNS


def bar_versions(feed: DataFrame) -> DataFrame:
    """Every stretch of time in which a fetched bar kept its values.

    ``valid_from`` is the fetch that brought the values in, ``valid_to`` the one that
    replaced them, null for the version in force. Of rows fetched at the same moment, the
    greatest request, stamp and quote count. Values that return begin a new version,
    and repeated rows none. Rows are shuffled once, by ticker and date: a session's fetches
    meet in one task, and a ticker's sessions are spread.
    """
    sessions = feed.repartition(ticker("quote"), trade_date("trade_ts"))  # serves the grouping and both windows
    moments = pick_by_order(
        valid_bars(sessions), ["ticker", "date", "fetched_at"], ["request_id", "trade_ts", "quote"], VALUES)
    in_turn = Window.partitionBy("ticker", "date").orderBy("fetched_at")
    values = F.struct(*VALUES)
    before = F.lag(values).over(in_turn)
    changed = moments.withColumn("changed", before.isNull() | ~values.eqNullSafe(before)).where("changed")
    return changed.select(
        F.col("ticker").alias("quote"), "date", F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(in_turn).alias("valid_to"), *VALUES)


def downloaded_rows(feed: DataFrame, panels: DataFrame, load_requests: DataFrame) -> DataFrame:
    """Rows of single-ticker and wide downloads in one shape, each with its ``source``.

    ``known_at`` is the time of the fetch, or for wide downloads that of their request.
    ``reason`` tells why a row can't become a bar. Gaps of wide downloads are no rows.
    """
    fetched = feed.select(
        F.lit("feed").alias("source"), F.col("fetched_at").alias("known_at"), "request_id", "trade_ts", "quote", *VALUES)
    asked = load_requests.select("request_id", F.col("requested_at").alias("known_at"))
    wide = panels.select("request_id", F.col("row_ts").alias("trade_ts"), F.inline("tickers")).where(F.col("quote").isNotNull())
    measured = F.coalesce(*[nan_to_null(c) for c in (*PRICE_COLUMNS, "adj_close", "volume")]).isNotNull()
    events = {c: F.lit(None).cast("double") for c in ("dividends", "stock_splits")}
    elements = wide.where(measured).join(asked, "request_id", "left").withColumns({"source": F.lit("panel"), **events})
    return fetched.unionByName(elements.select(fetched.columns)).withColumn("reason", feed_reject_reason())


def best_bars(rows: DataFrame, securities: DataFrame) -> DataFrame:
    """One bar per ticker and session from :func:`downloaded_rows`.

    Prices and volume are those of the latest version. Dividends and splits are the
    latest known ones, since wide downloads have none. The sector is the directory's.
    """
    bars = rows.where(F.col("reason").isNull()).select(
        "source", "known_at", "request_id", "trade_ts", "quote", *PRICE_COLUMNS,
        *[nan_to_null(c).alias(c) for c in ("adj_close", "dividends", "stock_splits")], whole_volume("volume").alias("volume"))
    order = ["known_at", "request_id", "trade_ts", "quote", *PRICE_COLUMNS, "adj_close", "volume"]
    latest_known = lambda c: F.max(F.when(F.col(c).isNotNull(), F.struct(*order, c)))[c]
    keyed = bars.withColumns({"ticker": ticker("quote"), "date": trade_date("trade_ts")})
    picked = pick_by_order(
        keyed, ["ticker", "date"], order, ["trade_ts", *PRICE_COLUMNS, "adj_close", "volume", "source"],
        extra_aggs={c: latest_known(c) for c in ("dividends", "stock_splits")})
    return directory_sector(picked.withColumnRenamed("ticker", "quote"), securities).select(*LOADED_BAR_COLUMNS, "source", "trade_ts")
