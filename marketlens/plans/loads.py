"""Loader runs: full history, daily increment, upsert, compaction, panels.

Each run reads the deployment folder, writes its batch once to a staging
table under the run's output folder (which cuts the lineage, so every later
step reads the written batch instead of recomputing it), appends or rewrites
the stored history from that batch, quarantines rejects, and returns the
batch read back. Output folders come from the caller or from the session's
shared checkpoint folder; inputs are never modified.
"""

from __future__ import annotations

import os
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marketlens.config import VALID_PERIODS
from marketlens.functions.bars import trade_date
from marketlens.operators import loads as L
from marketlens.operators.feed import conform, with_reject_reason
from marketlens.operators.history import history_dedup
from marketlens.plans.audits import (
    FEED_VALID_SQL,
    PANEL_ELEMENTS_SQL,
    PRICE_MISSING_SQL,
    RESOLVED_ORDER_SQL,
    VALID_FEED_SQL,
    sql_is_nan,
    sql_nan_to_null,
)
from marketlens.schema import LOADED_BAR_COLUMNS
from marketlens.session import work_dir
from marketlens.sinks.files import append_table, folder_exists, snapshot_path, write_csv_snapshot, write_table
from marketlens.sources.tables import BarTables


HistoryAppender = Callable[[DataFrame], None]

# What can become of a fetched row.
OUTCOMES = ("accepted", "missing_price", "fractional_volume")


def _stage(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    write_table(df, path)
    return spark.read.parquet(path)


def _appender(out: str, store: HistoryAppender | None) -> HistoryAppender:
    """Where loaded bars are appended: ``out/bar_history`` as Parquet by
    default, or e.g. a relational table through
    :func:`marketlens.sinks.jdbc.append_rows`."""
    if store is not None:
        return store
    return lambda df: append_table(df, os.path.join(out, "bar_history"))


def fetched_once(rows: DataFrame, out: str) -> DataFrame:
    """Store fetched rows in ``out/fetched``, so that the feed is scanned once, and return them.

    How many are accepted, and how many rejected for each reason, is counted by the pass that
    writes them and added to ``out/row_counts``.
    """
    spark, seen = rows.sparkSession, Observation()
    reason = F.coalesce("reason", F.lit("accepted"))
    counted = with_reject_reason(rows).observe(seen, *[F.count_if(reason == o).alias(o) for o in OUTCOMES])
    stored = _stage(spark, counted, os.path.join(out, "fetched"))
    counts = [(outcome, seen.get[outcome]) for outcome in OUTCOMES]
    append_table(spark.createDataFrame(counts, "outcome string, n_rows bigint").coalesce(1), os.path.join(out, "row_counts"))
    return stored


def run_full_history_load(
    spark: SparkSession, root: str, out: str, store: HistoryAppender | None = None
) -> DataFrame:
    """Load every valid ``max`` history fetch into ``out/bar_history``.

    Rejected fetched rows go to ``out/quarantine`` with their reason, and counts of
    accepted and rejected ones to ``out/row_counts``. Returns the loaded bars (one per
    ticker and session).
    """
    t = BarTables(spark, root)
    rows = fetched_once(L.fetched_rows(t.feed, L.requests_of(t.load_requests, "history", "max")), out)
    append_table(conform(rows)[1], os.path.join(out, "quarantine"))
    batch = _stage(spark, L.full_history_bars(rows, t.securities), os.path.join(out, "batch"))
    _appender(out, store)(L.as_history_rows(batch))
    return batch.select(*LOADED_BAR_COLUMNS)


def full_history_load_job(spark, root) -> DataFrame:
    """Full load of all ``max`` history fetches, into a fresh output folder."""
    return run_full_history_load(spark, root, work_dir(spark, "full_history_load"))


def load_outcomes_job(spark, root) -> DataFrame:
    """How many fetched rows a full load accepts, and how many it rejects for each reason."""
    out = work_dir(spark, "load_outcomes")
    run_full_history_load(spark, root, out)
    return spark.read.parquet(os.path.join(out, "row_counts"))


def run_incremental_daily_load(
    spark: SparkSession,
    root: str,
    out: str,
    history: DataFrame | None = None,
    store: HistoryAppender | None = None,
) -> DataFrame:
    """Append the latest-session bars of valid ``1d`` history fetches that
    are not yet stored to ``out/bar_history`` and return them.

    ``history`` is the stored history to check against (the deployment's
    by default). What earlier runs appended to ``out`` counts as stored too,
    so a rerun appends nothing.
    """
    t = BarTables(spark, root)
    requests = L.requests_of(t.load_requests, "history", "1d")
    rows = fetched_once(L.fetched_rows(t.feed, requests), out)
    stored = (t.history if history is None else history).select("quote", "trade_ts")
    appended = os.path.join(out, "bar_history")
    if folder_exists(spark, appended):
        stored = stored.unionByName(spark.read.parquet(appended).select("quote", "trade_ts"))
    bars = L.incremental_bars(rows, requests, stored, t.securities)
    batch = _stage(spark, bars, os.path.join(out, "batch"))
    _appender(out, store)(L.as_history_rows(batch))
    return batch.select("request_id", *LOADED_BAR_COLUMNS)


def incremental_daily_load_job(spark, root) -> DataFrame:
    """Daily incremental load into a fresh output folder."""
    return run_incremental_daily_load(spark, root, work_dir(spark, "incremental_daily_load"))


def run_history_upsert(
    spark: SparkSession, root: str, out: str, history: DataFrame | None = None
) -> DataFrame:
    """Merge the raw feed into the stored history and write the merged
    history to ``out/bar_history`` (a new folder, since the input is being
    read). Returns the merged rows with their origin."""
    t = BarTables(spark, root)
    stored = t.history if history is None else history
    merged = L.as_history_rows(L.upsert_bars(stored, t.feed, t.securities), also=("origin",))
    written = _stage(spark, merged, os.path.join(out, "bar_history"))
    return written.withColumn("date", trade_date("trade_ts")).select(*LOADED_BAR_COLUMNS, "origin")


def history_upsert_job(spark, root) -> DataFrame:
    """Feed-into-history merge, written to a fresh output folder."""
    return run_history_upsert(spark, root, work_dir(spark, "history_upsert"))


def run_history_dedup(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Compact the stored history to one row per ticker and session and
    write it to ``out/bar_history``; returns the compacted rows with their
    copy counts."""
    t = BarTables(spark, root)
    compact = L.as_history_rows(history_dedup(t.history), ts=None, also=("copies",))
    written = _stage(spark, compact, os.path.join(out, "bar_history"))
    return written.withColumn("date", trade_date("trade_ts")).select(*LOADED_BAR_COLUMNS, "copies")


def history_dedup_job(spark, root) -> DataFrame:
    """History compaction into a fresh output folder."""
    return run_history_dedup(spark, root, work_dir(spark, "history_dedup"))


def run_ingest_load(
    spark: SparkSession,
    root: str,
    out: str,
    run_time: float | None = None,
    store: HistoryAppender | None = None,
) -> DataFrame:
    """Loader run over wide downloads.

    Panel requests with an invalid period are dropped before any bar is
    read. Accepted bars are appended to ``out/bar_history``, rejects to
    ``out/quarantine``, and each request gets a headerless CSV snapshot at
    ``out/<snapshot_prefix><run time>/request_id=<id>``. Returns the
    accepted bars.
    """
    run_time = time.time() if run_time is None else run_time
    t = BarTables(spark, root)
    requests = t.load_requests.where(
        (F.col("fetch_kind") == "panel") & F.col("period").isin(list(VALID_PERIODS))
    )
    prefixes = [
        r[0]
        for r in requests.where(F.col("snapshot_prefix").isNotNull())
        .select("snapshot_prefix")
        .distinct()
        .collect()
    ]
    taken = [p for p in prefixes if folder_exists(spark, snapshot_path(os.path.join(out, p), run_time))]
    if taken:  # before anything is written, so that a refused run changes nothing
        raise FileExistsError(f"snapshots of this run time exist already: {', '.join(sorted(taken))}")
    accepted, rejects = L.panel_bars(t.panels, requests, t.securities)
    batch = _stage(spark, accepted, os.path.join(out, "batch"))
    _appender(out, store)(L.as_history_rows(batch, ts=None))
    append_table(rejects, os.path.join(out, "quarantine"))
    for prefix in prefixes:
        ids = requests.where(F.col("snapshot_prefix") == prefix).select("request_id")
        rows = batch.join(ids, "request_id", "left_semi")
        write_csv_snapshot(
            rows.select(*LOADED_BAR_COLUMNS, "request_id"),
            os.path.join(out, prefix),
            run_time,
            partition_by="request_id",
        )
    return batch


def ingest_load_run_job(spark, root) -> DataFrame:
    """Panel loader run into a fresh output folder; returns accepted bars."""
    return run_ingest_load(spark, root, work_dir(spark, "ingest_load_run"))


# ---------------------------------------------------------------- the same results in SQL

_LATEST_FETCH = "fetched_at DESC, request_id DESC, trade_ts DESC, quote DESC"

FULL_HISTORY_LOAD_SQL = f"""
WITH f AS (SELECT * FROM ({VALID_FEED_SQL})
           WHERE request_id IN (SELECT request_id FROM load_requests
                                WHERE fetch_kind = 'history' AND period = 'max')),
l AS (SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY {_LATEST_FETCH}) AS rn FROM f)
SELECT l.date, l.ticker AS quote, s.sector, l.open, l.high, l.low, l.close,
       {sql_nan_to_null("l.adj_close")} AS adj_close, l.vol AS volume,
       {sql_nan_to_null("l.dividends")} AS dividends, {sql_nan_to_null("l.stock_splits")} AS stock_splits
FROM l LEFT JOIN securities s ON s.quote = l.ticker
WHERE l.rn = 1
"""

LOAD_OUTCOMES_SQL = f"""
WITH f AS (SELECT CASE WHEN {PRICE_MISSING_SQL} THEN 'missing_price' WHEN {FEED_VALID_SQL} THEN 'accepted'
                       ELSE 'fractional_volume' END AS outcome
           FROM bar_feed WHERE request_id IN (SELECT request_id FROM load_requests
                                              WHERE fetch_kind = 'history' AND period = 'max'))
SELECT o.outcome, count(f.outcome) AS n_rows
FROM (VALUES ('accepted'), ('missing_price'), ('fractional_volume')) o(outcome) LEFT JOIN f ON f.outcome = o.outcome
GROUP BY o.outcome
"""

INCREMENTAL_DAILY_LOAD_SQL = f"""
WITH r AS (SELECT request_id, requested_at FROM load_requests
           WHERE fetch_kind = 'history' AND period = '1d'),
f AS (SELECT v.*, r.requested_at FROM ({VALID_FEED_SQL}) v JOIN r ON r.request_id = v.request_id),
n AS (SELECT * FROM f WHERE NOT EXISTS (
        SELECT 1 FROM bar_history h
        WHERE upper(trim(h.quote)) = f.ticker AND CAST(h.trade_ts AS DATE) = f.date)),
p AS (SELECT *, row_number() OVER (PARTITION BY ticker, date
                                   ORDER BY requested_at, request_id, fetched_at, trade_ts, quote) AS rn
      FROM n)
SELECT p.request_id, p.date, p.ticker AS quote, s.sector, p.open, p.high, p.low, p.close,
       {sql_nan_to_null("p.adj_close")} AS adj_close, p.vol AS volume,
       {sql_nan_to_null("p.dividends")} AS dividends, {sql_nan_to_null("p.stock_splits")} AS stock_splits
FROM p LEFT JOIN securities s ON s.quote = p.ticker
WHERE p.rn = 1
"""

HISTORY_UPSERT_SQL = f"""
WITH f AS ({VALID_FEED_SQL}),
fl AS (SELECT ticker, date, open, high, low, close, {sql_nan_to_null("adj_close")} AS adj_close,
              vol AS volume, {sql_nan_to_null("dividends")} AS dividends,
              {sql_nan_to_null("stock_splits")} AS stock_splits,
              row_number() OVER (PARTITION BY ticker, date ORDER BY {_LATEST_FETCH}) AS rn
       FROM f),
h AS (SELECT *, upper(trim(quote)) AS ticker, CAST(trade_ts AS DATE) AS date FROM bar_history),
hl AS (SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY {RESOLVED_ORDER_SQL}) AS rn FROM h),
m AS (SELECT coalesce(a.ticker, b.ticker) AS ticker, coalesce(a.date, b.date) AS date,
             a.ticker IS NOT NULL AS fed,
             a.open AS fo, a.high AS fh, a.low AS fl_, a.close AS fc, a.adj_close AS fa,
             a.volume AS fv, a.dividends AS fd, a.stock_splits AS fs,
             b.open AS ho, b.high AS hh, b.low AS hl_, b.close AS hc, b.adj_close AS ha,
             b.volume AS hv, b.dividends AS hd, b.stock_splits AS hs
      FROM (SELECT * FROM fl WHERE rn = 1) a
      FULL OUTER JOIN (SELECT * FROM hl WHERE rn = 1) b ON a.ticker = b.ticker AND a.date = b.date)
SELECT m.date, m.ticker AS quote, s.sector,
       CASE WHEN fed THEN fo ELSE ho END AS open, CASE WHEN fed THEN fh ELSE hh END AS high,
       CASE WHEN fed THEN fl_ ELSE hl_ END AS low, CASE WHEN fed THEN fc ELSE hc END AS close,
       CASE WHEN fed THEN fa ELSE ha END AS adj_close, CASE WHEN fed THEN fv ELSE hv END AS volume,
       CASE WHEN fed THEN fd ELSE hd END AS dividends, CASE WHEN fed THEN fs ELSE hs END AS stock_splits,
       CASE WHEN fed THEN 'feed' ELSE 'history' END AS origin
FROM m LEFT JOIN securities s ON s.quote = m.ticker
"""

HISTORY_DEDUP_SQL = """
WITH h AS (SELECT *, upper(trim(quote)) AS ticker, CAST(trade_ts AS DATE) AS date FROM bar_history),
r AS (SELECT *,
             row_number() OVER (PARTITION BY ticker, date ORDER BY volume DESC NULLS LAST,
                                trade_ts DESC, dividends DESC NULLS LAST, stock_splits DESC NULLS LAST,
                                adj_close DESC NULLS LAST, sector DESC NULLS LAST, close DESC NULLS LAST,
                                open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST) AS rn,
             count(*) OVER (PARTITION BY ticker, date) AS copies
      FROM h)
SELECT date, ticker AS quote, sector, open, high, low, close, adj_close, volume, dividends,
       stock_splits, copies
FROM r WHERE rn = 1
"""

INGEST_LOAD_RUN_SQL = f"""
WITH e AS (SELECT * FROM ({PANEL_ELEMENTS_SQL})
           WHERE request_id IN (SELECT request_id FROM load_requests
                                WHERE fetch_kind = 'panel' AND period IN ('max', '1d'))),
a AS (SELECT * FROM e WHERE NOT gap AND NOT ({PRICE_MISSING_SQL})
        AND (volume IS NULL OR {sql_is_nan("volume")} OR volume % 1 = 0))
SELECT a.request_id, a.date, a.quote, s.sector, a.open, a.high, a.low, a.close,
       {sql_nan_to_null("a.adj_close")} AS adj_close,
       CAST({sql_nan_to_null("a.volume")} AS BIGINT) AS volume,
       CAST(NULL AS DOUBLE) AS dividends, CAST(NULL AS DOUBLE) AS stock_splits
FROM a LEFT JOIN securities s ON s.quote = a.quote
"""
