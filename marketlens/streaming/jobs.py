"""Streaming jobs over landed feed and history files.

* latest-bar table: the upserted latest valid version of every
  (ticker, session), with rejects quarantined;
* session close: each ticker's final intraday poll per session, late polls
  dropped;
* request audit: rows landed and rejected per load request;
* sector summary: the six sector measures over a history stream;
* session-close board: a watermarked event-time aggregation in append mode
  that emits each closed session once.

The first four are :func:`~marketlens.streaming.merge_table.run_merge_stream`
jobs with a partial reducer per output table and a merge that reads it back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.bars import ticker, utc_date
from marketlens.functions.measures import measure_parts, measures_from_parts, merged_parts
from marketlens.operators.feed import FETCH_ORDER, conform, valid_bars, with_reject_reason
from marketlens.plans.audits import FEED_VALID_SQL, VALID_FEED_SQL, sql_nan_to_null
from marketlens.schema import FEED_SCHEMA, HISTORY_SCHEMA
from marketlens.session import work_dir
from marketlens.sources.tables import BarTables
from marketlens.streaming.merge_table import (
    DEFAULT_COMPACT_EVERY,
    read_landed_stream,
    read_merged,
    read_partials,
    run_merge_stream,
)

# Files per micro-batch when not given: bounds the rows one batch persists
# while a large backlog of landed files is worked through.
DEFAULT_FILES_PER_TRIGGER = 1000

LATEST_BAR_COLUMNS = [
    "quote",
    "date",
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
_BAR_PAYLOAD = LATEST_BAR_COLUMNS[2:]
_TIE_ORDER = ["fetched_at", "request_id", "trade_ts", "typed"]


def merge_latest_bars(parts: DataFrame) -> DataFrame:
    """Reduce keyed bars or batch partials to the latest fetch per
    (quote, date). Rows carry the ticker as ``quote`` and the quote as typed
    as ``typed``, so merging partials breaks ties exactly as one pass over
    all rows would."""
    fields = [F.col(c).alias("_o" + c) for c in _TIE_ORDER]
    fields += [F.col(c).alias("_" + c) for c in _BAR_PAYLOAD]
    picked = parts.groupBy("quote", "date").agg(F.max(F.struct(*fields)).alias("p"))
    return picked.select(
        "quote",
        "date",
        F.col("p._otyped").alias("typed"),
        F.col("p._otrade_ts").alias("trade_ts"),
        *[F.col("p._" + c).alias(c) for c in _BAR_PAYLOAD],
    )


def latest_bar_partial(batch: DataFrame) -> DataFrame:
    """Batch partial of the latest-bar table: latest valid row per key."""
    bars = valid_bars(batch).select(
        F.col("ticker").alias("quote"), "date", F.col("quote").alias("typed"), "trade_ts", *_BAR_PAYLOAD
    )
    return merge_latest_bars(bars)


def rejects_partial(batch: DataFrame) -> DataFrame:
    """Batch partial of the quarantine: the batch's invalid rows."""
    return conform(batch)[1]


def start_latest_bar_table(
    spark: SparkSession,
    source: str,
    table: str,
    quarantine: str,
    checkpoint: str,
    *,
    max_files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER,
    available_now: bool = True,
    compact_every: int = DEFAULT_COMPACT_EVERY,
):
    """Start the stream that keeps the latest-bar table of landed feed files.
    The table is layered (see :mod:`marketlens.streaming.merge_table`); the
    quarantine keeps every batch's rejects."""
    stream = read_landed_stream(spark, source, FEED_SCHEMA, max_files_per_trigger)
    return run_merge_stream(
        stream,
        {
            "table": (table, latest_bar_partial, merge_latest_bars),
            "quarantine": (quarantine, rejects_partial),
        },
        checkpoint,
        available_now=available_now,
        compact_every=compact_every,
    )


def read_latest_bar_table(spark: SparkSession, table: str) -> DataFrame:
    """The latest-bar table: one row per (ticker, session)."""
    return read_merged(spark, table, merge_latest_bars).select(*LATEST_BAR_COLUMNS)


def feed_stream_ingest_job(spark, root) -> DataFrame:
    """Stream the deployment's feed into a fresh latest-bar table."""
    base = work_dir(spark, "feed_stream_ingest")
    query = start_latest_bar_table(
        spark,
        os.path.join(root, "bar_feed.parquet"),
        os.path.join(base, "latest_bars"),
        os.path.join(base, "quarantine"),
        os.path.join(base, "checkpoint"),
    )
    query.awaitTermination()
    return read_latest_bar_table(spark, os.path.join(base, "latest_bars"))


# ---------------------------------------------------------------- session close

_CLOSE_PAYLOAD = ["open", "high", "low", "close", "volume"]


def on_time_polls(batch: DataFrame, poll_requests: DataFrame) -> DataFrame:
    """Valid poll rows fetched on their session's own UTC calendar date."""
    polls = batch.join(poll_requests.select("request_id"), "request_id", "left_semi")
    bars = valid_bars(polls)
    return bars.where(utc_date("fetched_at") == F.col("date"))


def session_close_partial(poll_requests: DataFrame):
    """Batch partial reducer of the session-close table."""

    def reduce(batch: DataFrame) -> DataFrame:
        bars = on_time_polls(batch, poll_requests)
        order = [F.col(c).alias("_o" + c) for c in FETCH_ORDER]
        fields = order + [F.col(c).alias("_" + c) for c in _CLOSE_PAYLOAD]
        agg = bars.groupBy(F.col("ticker").alias("quote"), "date").agg(
            F.max(F.struct(*fields)).alias("p"), F.count(F.lit(1)).alias("polls")
        )
        return agg

    return reduce


def combine_session_close(parts: DataFrame) -> DataFrame:
    """Fold session-close partials into one partial of the same shape."""
    return parts.groupBy("quote", "date").agg(F.max("p").alias("p"), F.sum("polls").alias("polls"))


def merge_session_close(parts: DataFrame) -> DataFrame:
    """Merge session-close partials: latest poll per session, polls summed."""
    agg = combine_session_close(parts)
    return agg.select(
        "quote", "date", *[F.col("p._" + c).alias(c) for c in _CLOSE_PAYLOAD], "polls"
    )


def read_session_close(spark: SparkSession, table: str, *, closed_only: bool = False) -> DataFrame:
    """Each ticker's final bar per session. With ``closed_only``, only the
    sessions whose day has passed in event time (a later UTC fetch date has
    been seen) are returned."""
    merged = merge_session_close(read_partials(spark, table))
    if not closed_only:
        return merged
    (last,) = merged.agg(F.max("date")).first()
    if last is None:
        return merged
    return merged.where(F.col("date") < F.lit(last))


def start_session_close(
    spark: SparkSession,
    source: str,
    load_requests: DataFrame,
    table: str,
    checkpoint: str,
    *,
    max_files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER,
    compact_every: int = DEFAULT_COMPACT_EVERY,
):
    """Start the session-close stream over landed feed files."""
    polls = load_requests.where(F.col("fetch_kind") == "poll").select("request_id")
    stream = read_landed_stream(spark, source, FEED_SCHEMA, max_files_per_trigger)
    return run_merge_stream(
        stream,
        {"table": (table, session_close_partial(polls), combine_session_close)},
        checkpoint,
        compact_every=compact_every,
    )


def read_closed_sessions(spark: SparkSession, table: str, lateness_hours: int = 1) -> DataFrame:
    """Final bars of the sessions whose day ended ``lateness_hours`` before the
    latest fetch seen. How files were split into batches, and in which order they
    arrived, makes no difference."""
    parts = combine_session_close(read_partials(spark, table))
    latest = F.max("p._ofetched_at") - F.make_interval(hours=F.lit(lateness_hours))
    (day,) = parts.agg(utc_date(latest)).first()
    closed = merge_session_close(parts)
    return closed.where(F.col("date") < F.lit(day)) if day else closed.limit(0)


def stream_session_close_job(spark, root) -> DataFrame:
    """Session-close table of the deployment's polls, streamed afresh."""
    base = work_dir(spark, "stream_session_close")
    query = start_session_close(
        spark,
        os.path.join(root, "bar_feed.parquet"),
        BarTables(spark, root).load_requests,
        os.path.join(base, "session_close"),
        os.path.join(base, "checkpoint"),
    )
    query.awaitTermination()
    return read_session_close(spark, os.path.join(base, "session_close"))


def session_close_board_job(spark, root) -> DataFrame:
    """Closed sessions of the deployment's polls, one row for each ticker and day."""
    base = work_dir(spark, "session_close_board")
    query = start_session_close(
        spark,
        os.path.join(root, "bar_feed.parquet"),
        BarTables(spark, root).load_requests,
        os.path.join(base, "session_close"),
        os.path.join(base, "checkpoint"),
    )
    query.awaitTermination()
    return read_closed_sessions(spark, os.path.join(base, "session_close"))


# ---------------------------------------------------------------- request audit


def request_audit_partial(batch: DataFrame) -> DataFrame:
    """Batch partial of the request audit, per (request, ticker)."""
    tagged = with_reject_reason(batch)
    return tagged.groupBy("request_id", ticker("quote").alias("ticker")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.col("reason")).alias("rejected"),
        F.max("fetched_at").alias("last_fetched_at"),
    )


def combine_request_audit(parts: DataFrame) -> DataFrame:
    """Fold request-audit partials into one partial of the same shape."""
    return parts.groupBy("request_id", "ticker").agg(
        F.sum("rows").alias("rows"),
        F.sum("rejected").alias("rejected"),
        F.max("last_fetched_at").alias("last_fetched_at"),
    )


def merge_request_audit(parts: DataFrame) -> DataFrame:
    """Merge request-audit partials into one row per request."""
    per_ticker = combine_request_audit(parts)
    return per_ticker.groupBy("request_id").agg(
        F.sum("rows").alias("rows"),
        F.sum("rejected").alias("rejected"),
        F.count("ticker").alias("tickers"),
        F.max("last_fetched_at").alias("last_fetched_at"),
    )


def stream_request_audit_job(spark, root) -> DataFrame:
    """Request audit of the deployment's feed, streamed afresh."""
    base = work_dir(spark, "stream_request_audit")
    table = os.path.join(base, "audit")
    stream = read_landed_stream(
        spark, os.path.join(root, "bar_feed.parquet"), FEED_SCHEMA, DEFAULT_FILES_PER_TRIGGER
    )
    run_merge_stream(
        stream, {"audit": (table, request_audit_partial, combine_request_audit)}, os.path.join(base, "checkpoint")
    ).awaitTermination()
    return merge_request_audit(read_partials(spark, table))


# ---------------------------------------------------------------- sector summary


def sector_parts_partial(batch: DataFrame) -> DataFrame:
    """Batch partial of the sector summary: counts, sums, minima, maxima."""
    return batch.groupBy("sector").agg(*measure_parts())


def combine_sector_parts(parts: DataFrame) -> DataFrame:
    """Fold sector-summary partials into one partial of the same shape."""
    return parts.groupBy("sector").agg(*merged_parts())


def merge_sector_summary(parts: DataFrame) -> DataFrame:
    """Six measures per sector from any number of batch partials."""
    return combine_sector_parts(parts).select("sector", *measures_from_parts())


def stream_sector_summary_job(spark, root) -> DataFrame:
    """Sector summary of the deployment's history read as a stream."""
    base = work_dir(spark, "stream_sector_summary")
    table = os.path.join(base, "sector_parts")
    stream = read_landed_stream(
        spark, os.path.join(root, "bar_history.parquet"), HISTORY_SCHEMA, DEFAULT_FILES_PER_TRIGGER
    )
    run_merge_stream(
        stream, {"parts": (table, sector_parts_partial, combine_sector_parts)}, os.path.join(base, "checkpoint")
    ).awaitTermination()
    return merge_sector_summary(read_partials(spark, table))


# ---------------------------------------------------------------- the same results in SQL

_LATEST_FETCH = "fetched_at DESC, request_id DESC, trade_ts DESC, quote DESC"

FEED_STREAM_INGEST_SQL = f"""
WITH f AS ({VALID_FEED_SQL}),
l AS (SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY {_LATEST_FETCH}) AS rn FROM f)
SELECT ticker AS quote, date, fetched_at, request_id, open, high, low, close,
       {sql_nan_to_null("adj_close")} AS adj_close, vol AS volume,
       {sql_nan_to_null("dividends")} AS dividends, {sql_nan_to_null("stock_splits")} AS stock_splits
FROM l WHERE rn = 1
"""

STREAM_SESSION_CLOSE_SQL = f"""
WITH f AS (SELECT * FROM ({VALID_FEED_SQL})
           WHERE request_id IN (SELECT request_id FROM load_requests WHERE fetch_kind = 'poll')
             AND CAST(timezone('UTC', fetched_at) AS DATE) = date),
l AS (SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY {_LATEST_FETCH}) AS rn,
             count(*) OVER (PARTITION BY ticker, date) AS polls
      FROM f)
SELECT ticker AS quote, date, open, high, low, close, vol AS volume, polls FROM l WHERE rn = 1
"""

STREAM_REQUEST_AUDIT_SQL = f"""
SELECT request_id, count(*) AS "rows", count(*) FILTER (WHERE NOT ({FEED_VALID_SQL})) AS rejected,
       count(DISTINCT upper(trim(quote))) AS tickers, max(fetched_at) AS last_fetched_at
FROM bar_feed GROUP BY request_id
"""

STREAM_SECTOR_SUMMARY_SQL = """
SELECT sector, avg(stock_splits) AS avg_stock_splits, max(volume) AS max_volume,
       max(dividends) AS max_dividends, max(stock_splits) AS max_stock_split,
       min(volume) AS min_volume, min(dividends) AS min_dividends
FROM bar_history GROUP BY sector
"""

SESSION_CLOSE_BOARD_SQL = f"""
WITH f AS (SELECT * FROM ({VALID_FEED_SQL})
           WHERE request_id IN (SELECT request_id FROM load_requests WHERE fetch_kind = 'poll')
             AND CAST(timezone('UTC', fetched_at) AS DATE) = date),
l AS (SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY {_LATEST_FETCH}) AS rn,
             count(*) OVER (PARTITION BY ticker, date) AS polls
      FROM f)
SELECT ticker AS quote, date, open, high, low, close, vol AS volume, polls FROM l
WHERE rn = 1
  AND CAST(date + INTERVAL 1 DAY AS TIMESTAMP)
      <= (SELECT max(timezone('UTC', fetched_at)) FROM f) - INTERVAL 1 HOUR
"""
