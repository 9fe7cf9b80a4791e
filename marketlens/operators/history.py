"""Stored history: resolving repeated rows, events, coverage and audits.

Reruns append the same day ranges again, and some days were appended again
with a revised volume, so a (ticker, session) may be stored several times.
Where stored rows of one ticker-day differ, the resolved row is the one with
the greatest volume (NULLs lowest), then the latest stamp, then the greatest
remaining values; exact repeats collapse.

Every per-ticker step here first reduces rows to one per (quote, date), so
a ticker holding a large share of all rows is split over its sessions and
any window runs over at most one row per calendar day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.bars import ticker, trade_date
from marketlens.operators.joins import attach_small
from marketlens.operators.latest import pick_by_order
from marketlens.schema import HISTORY_COLUMNS

# Tie-break order among differing stored rows of one ticker-day.
STORED_ORDER = ["volume", "trade_ts", "close", "adj_close", "dividends", "stock_splits", "sector"]
# Tie-break order used when compacting history.
DEDUP_ORDER = ["volume", "trade_ts", "dividends", "stock_splits", "adj_close", "sector"]

BAR_VALUES = ["open", "high", "low", "close", "adj_close", "volume", "dividends", "stock_splits"]


def keyed(history: DataFrame, normalize: bool = False) -> DataFrame:
    """History with ``date`` and a ``ticker`` key (the stored quote, or the
    quote trimmed and upper-cased when ``normalize``)."""
    key = ticker("quote") if normalize else F.col("quote")
    return history.withColumn("ticker", key).withColumn("date", trade_date("trade_ts"))


def resolve_stored(history: DataFrame, normalize: bool = False, values: list[str] | None = None) -> DataFrame:
    """One stored row per (ticker, date) by :data:`STORED_ORDER`.

    Returns ticker, date and ``values`` (trade_ts, sector and all bar values by
    default). Open, high and low only break ties among themselves, so they are
    read and shuffled where they are wanted.
    """
    values = values or ["trade_ts", "sector", *BAR_VALUES]
    order = STORED_ORDER + [c for c in ("open", "high", "low") if c in values]
    return pick_by_order(keyed(history, normalize), ["ticker", "date"], order, values)


def history_dedup(history: DataFrame) -> DataFrame:
    """Compact history to one row per (ticker, session) with its copy count."""
    payload = ["sector", *BAR_VALUES]
    picked = pick_by_order(
        keyed(history, normalize=True),
        ["ticker", "date"],
        DEDUP_ORDER + ["close", "open", "high", "low"],
        payload,
        extra_aggs={"copies": F.count(F.lit(1))},
    )
    return picked.select(
        "date",
        F.col("ticker").alias("quote"),
        "sector",
        "open",
        "high",
        "low",
        "close",
        "adj_close",
        "volume",
        "dividends",
        "stock_splits",
        "copies",
    )


def history_key_conflicts(history: DataFrame) -> DataFrame:
    """Stored (quote, date) pairs held more than once: plain repeats versus
    conflicting versions. Distinct rows are counted by grouping on all
    eleven columns first (NULLs equal), then per (quote, date)."""
    per_row = keyed(history).groupBy("quote", "date", *HISTORY_COLUMNS[1:]).agg(
        F.count(F.lit(1)).alias("n")
    )
    per_key = per_row.groupBy("quote", "date").agg(
        F.sum("n").alias("copies"), F.count(F.lit(1)).alias("versions")
    )
    return per_key.where(F.col("copies") >= 2).select(
        "quote", "date", "copies", "versions", (F.col("versions") > 1).alias("conflict")
    )


def quote_coverage(history: DataFrame) -> DataFrame:
    """Span and density of each ticker's stored history."""
    null_events = F.col("dividends").isNull() | F.col("stock_splits").isNull()
    per_day = keyed(history).groupBy("quote", "date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(null_events, F.lit(1))).alias("null_event_rows"),
    )
    return per_day.groupBy("quote").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("sessions"),
        F.sum("rows").alias("rows"),
        F.sum("null_event_rows").alias("null_event_rows"),
    )


def dividend_events(history: DataFrame) -> DataFrame:
    """Every dividend payment once per (quote, date): the largest amount and
    the greatest stored sector among rows carrying it (NULLs lowest)."""
    paid = keyed(history).where(F.col("dividends") > 0)
    picked = paid.groupBy("quote", "date").agg(
        F.max(F.struct("dividends", "sector")).alias("p")
    )
    return picked.select("quote", "date", F.col("p.dividends").alias("dividend"), F.col("p.sector").alias("sector"))


def split_events(history: DataFrame) -> DataFrame:
    """Every stock split once per (quote, date) with its ratio; a ratio
    below 1 is a reverse split."""
    splits = keyed(history).where(F.col("stock_splits") > 0)
    out = splits.groupBy("quote", "date").agg(F.max("stock_splits").alias("ratio"))
    return out.select("quote", "date", "ratio", (F.col("ratio") < 1).alias("reverse"))


def daily_sector_volume(history: DataFrame) -> DataFrame:
    """Total volume per sector and session, each ticker-day counted once
    with its resolved row."""
    resolved = resolve_stored(history, values=["sector", "volume"])
    return resolved.groupBy("sector", "date").agg(
        F.sum("volume").alias("volume"), F.count(F.lit(1)).alias("quotes")
    )


def top_volume_days(history: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` heaviest-volume ticker-days of each sector.

    A ticker-day counts once with its largest volume. Ranking runs in two
    stages: each ticker keeps its own top ``k`` days (at most one row per
    calendar day per ticker), then each sector ranks only those candidates,
    so a dominant sector never ranks all of its rows in one task.
    """
    days = (
        keyed(history)
        .where(F.col("volume").isNotNull())
        .groupBy("sector", "quote", "date")
        .agg(F.max("volume").alias("volume"))
    )
    order = [F.col("volume").desc(), F.col("quote").asc(), F.col("date").asc()]
    per_quote = Window.partitionBy("sector", "quote").orderBy(*order)
    candidates = days.withColumn("_r", F.row_number().over(per_quote)).where(F.col("_r") <= k)
    per_sector = Window.partitionBy("sector").orderBy(*order)
    ranked = candidates.withColumn("rank", F.row_number().over(per_sector)).where(F.col("rank") <= k)
    return ranked.select("sector", "rank", "quote", "date", "volume")


def sector_drift(history: DataFrame, securities: DataFrame) -> DataFrame:
    """Stored rows tagged with a sector other than the directory's current
    sector for the ticker (exact, NULL-safe comparison)."""
    per_tag = keyed(history).groupBy("quote", F.col("sector").alias("hist_sector")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    directory = securities.select("quote", F.col("sector").alias("dir_sector"))
    joined = attach_small(per_tag, directory, "quote")
    return joined.where(~F.col("hist_sector").eqNullSafe(F.col("dir_sector"))).select(
        "quote", "hist_sector", "dir_sector", "rows", "first_date", "last_date"
    )


def market_calendar(dates: DataFrame) -> DataFrame:
    """Distinct session dates with a dense 1-based index.

    The calendar holds at most one row per calendar day, so it is small
    whatever the data volume; the index window runs over that bound.
    """
    distinct = dates.select("date").distinct()
    return distinct.withColumn("idx", F.row_number().over(Window.orderBy("date")))


def calendar_gaps(history: DataFrame) -> DataFrame:
    """Sessions of the market calendar missing from a ticker's history
    between its first and last stored day.

    The calendar is every date stored for any ticker. Each ticker's dates
    are numbered on the calendar; a gap between consecutive stored dates
    ``a < b`` misses ``idx(b) - idx(a) - 1`` sessions, the first being the
    session after ``a``.
    """
    quote_days = keyed(history).select("quote", "date").distinct()
    calendar = market_calendar(quote_days)
    numbered = attach_small(quote_days, calendar, "date", "inner", bounded=True)
    w = Window.partitionBy("quote").orderBy("idx")
    steps = numbered.withColumn("_prev", F.lag("idx").over(w)).where(
        F.col("idx") - F.col("_prev") > 1
    )
    gaps = steps.groupBy("quote").agg(
        F.sum(F.col("idx") - F.col("_prev") - 1).alias("missing"),
        F.min(F.col("_prev") + 1).alias("_first_idx"),
    )
    first = attach_small(
        gaps,
        calendar.select(F.col("idx").alias("_first_idx"), F.col("date").alias("first_missing")),
        "_first_idx",
        bounded=True,
    )
    return first.select("quote", F.col("missing").cast("bigint").alias("missing"), "first_missing")


def sector_lookup(history: DataFrame, securities: DataFrame) -> DataFrame:
    """Every stored bar with the directory sector of its ticker attached."""
    directory = securities.select(F.col("quote").alias("_key"), F.col("sector").alias("dir_sector"))
    bars = history.withColumn("_key", ticker("quote"))
    return attach_small(bars, directory, "_key").select(*HISTORY_COLUMNS, "dir_sector")


def feed_history_reconcile(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Stored bars whose close or volume disagrees (NULL-safe) with the
    latest valid fetched version of the same ticker-day.

    Both sides are first reduced to one row per (ticker, date); the join
    then runs on inputs already partitioned by that key.
    """
    from marketlens.operators.feed import latest_versions, valid_bars

    fed = latest_versions(valid_bars(feed), ["close", "volume"]).select(
        "ticker", "date", F.col("close").alias("feed_close"),
        F.col("volume").alias("feed_volume"),
    )
    stored = resolve_stored(history, normalize=True, values=["close", "volume"]).select(
        "ticker", "date", F.col("close").alias("hist_close"), F.col("volume").alias("hist_volume")
    )
    both = stored.join(fed, ["ticker", "date"])
    differs = ~F.col("hist_close").eqNullSafe(F.col("feed_close")) | ~F.col(
        "hist_volume"
    ).eqNullSafe(F.col("feed_volume"))
    return both.where(differs).select(
        F.col("ticker").alias("quote"), "date", "hist_close", "feed_close", "hist_volume", "feed_volume"
    )


def split_adjusted_history(history: DataFrame) -> DataFrame:
    """Each ticker's resolved daily closes, as adjusted for splits and as traded.

    Stored closes and volumes are already adjusted for later splits. The split
    factor of a session is the product of the split ratios of all later
    sessions; it gives the price and volume of the day itself back. The window
    holds at most one row per calendar day and runs newest first with a frame
    that ends one row before the current one, so Spark extends one running
    product instead of multiplying the whole tail again for every row.
    """
    days = resolve_stored(history, normalize=True, values=["close", "volume", "stock_splits"])
    ratio = F.when(F.col("stock_splits") > 0, F.col("stock_splits"))
    later = Window.partitionBy("ticker").orderBy(F.col("date").desc()).rowsBetween(Window.unboundedPreceding, -1)
    factor = F.coalesce(F.product(ratio).over(later), F.lit(1.0))
    adjusted = days.withColumn("split_factor", factor)
    return adjusted.select(
        F.col("ticker").alias("quote"),
        "date",
        "close",
        "split_factor",
        (F.col("close") * F.col("split_factor")).alias("traded_close"),
        (F.col("volume") / F.col("split_factor")).alias("traded_volume"),
    )


def monthly_bars(history: DataFrame) -> DataFrame:
    """Each ticker's resolved daily bars resampled to calendar months.

    Per (ticker, month): the first and last session, the number of
    sessions, the open of the first session, the highest high, the lowest
    low, the close of the last session, total volume and dividends, and the
    month's split factor (the product of its split ratios, 1 without one).

    Days are resolved first (one row per ticker and session), so repeated
    appends count once. The first open and last close are ``min_by`` and
    ``max_by`` on the session date (dates are distinct within a month once
    resolved): fixed-width buffers that, like the sums, combine map-side in
    a hash aggregate, so a ticker holding most rows shuffles a handful of
    partial rows per month and no window runs over its history.
    """
    days = resolve_stored(history, normalize=True)
    ratio = F.when(F.col("stock_splits") > 0, F.col("stock_splits"))
    months = days.groupBy("ticker", F.trunc("date", "month").alias("month")).agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("sessions"),
        F.min_by("open", "date").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "date").alias("close"),
        F.sum("volume").alias("volume"),
        F.sum("dividends").alias("dividends"),
        F.coalesce(F.product(ratio), F.lit(1.0)).alias("split_factor"),
    )
    return months.select(
        F.col("ticker").alias("quote"),
        "month",
        "first_date",
        "last_date",
        "sessions",
        "open",
        "high",
        "low",
        "close",
        "volume",
        "dividends",
        "split_factor",
    )
