"""Keeping the stored history: merging, rebuilding, laying out, and reading past states.

Each ``*_job(spark, root)`` reads the deployment folder ``root``, writes to a fresh
folder and returns what it wrote or did. The ``*_SQL`` constants state the same
results in SQL.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.bars import nan_to_null, trade_date
from marketlens.operators.feed import FETCH_ORDER, conform, valid_bars
from marketlens.operators.filters import latest_sessions
from marketlens.operators.history import keyed
from marketlens.operators.latest import pick_by_order
from marketlens.operators.loads import VALUES
from marketlens.operators.sectors import with_sector_as_of
from marketlens.operators.versions import bar_versions, best_bars, downloaded_rows
from marketlens.plans.audits import FEED_VALID_SQL, VALID_FEED_SQL, sql_nan_to_null
from marketlens.schema import HISTORY_COLUMNS, LOADED_BAR_COLUMNS
from marketlens.session import work_dir
from marketlens.sinks.files import (
    folder_exists,
    write_history_by_year,
    write_session_index,
    write_table,
    write_two_way_layout,
)
from marketlens.sources.files import read_history_by_year
from marketlens.sources.landed import LandedFeed
from marketlens.sources.tables import BarTables, table_path


def sector_as_of_job(spark, root) -> DataFrame:
    """Every fetched bar with the sector that its ticker had on its date."""
    t = BarTables(spark, root)
    return with_sector_as_of(t.feed, t.history)


def stored_once(history: DataFrame) -> DataFrame:
    """One stored bar per ticker and session, the one with the greatest volume and values."""
    doubles = [c for c in VALUES if c != "volume"]
    clean = keyed(history, normalize=True).withColumns({c: nan_to_null(c) for c in doubles})
    picked = pick_by_order(clean, ["ticker", "date"], ["volume", *doubles], ["trade_ts", "sector", *VALUES])
    return picked.withColumnRenamed("ticker", "quote").select(*HISTORY_COLUMNS)


def changed_bars(stored: DataFrame, feed: DataFrame, history: DataFrame) -> DataFrame:
    """Latest fetched bars that ``stored`` lacks or holds with other values.

    ``added`` tells which. The sector is the one that ``history`` has for the date.
    """
    fetched = pick_by_order(valid_bars(feed), ["ticker", "date"], FETCH_ORDER, ["trade_ts", *VALUES])
    held = stored.select(F.col("quote").alias("ticker"), trade_date("trade_ts").alias("date"), F.struct(*VALUES).alias("held"))
    differs = F.col("held").isNull() | ~F.struct(*VALUES).eqNullSafe(F.col("held"))
    found = fetched.join(held, ["ticker", "date"], "left").where(differs).withColumnRenamed("ticker", "quote")
    return with_sector_as_of(found, history).select(
        *HISTORY_COLUMNS, F.col("held").isNull().alias("added"), F.year("date").cast("int").alias("year"))


def run_changed_years_load(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Merge the downloads into the history stored by year in ``out/bar_history``.

    The first run stores the deployment's history there. Only years with a new or
    changed bar are written; files of other years stay as they are, so a second run
    writes nothing. ``out/sessions`` keeps each ticker's first and last session of every year,
    which :func:`run_latest_day_load` reads. Invalid fetched rows replace ``out/quarantine``, each with its reason.
    Returns each year's ``bars`` and how many of them were ``added`` and ``revised``.
    """
    t, path = BarTables(spark, root), os.path.join(out, "bar_history")
    if not folder_exists(spark, path):
        write_history_by_year(stored_once(t.history), path)
        write_session_index(read_history_by_year(spark, path), os.path.join(out, "sessions"))
    write_table(conform(t.feed)[1], os.path.join(out, "quarantine"))
    stored = read_history_by_year(spark, path)
    staged = os.path.join(work_dir(spark, "changed_years_load"), "changes")
    changes = spark.read.parquet(write_table(changed_bars(stored, t.feed, t.history), staged))
    per_year = changes.groupBy("year").agg(F.count_if("added").alias("added"), F.count_if(~F.col("added")).alias("revised"))
    years = [row.year for row in per_year.select("year").collect()]  # one row per calendar year
    if years:
        day = lambda bars: bars.withColumn("date", trade_date("trade_ts"))
        kept = day(stored.where(F.col("year").isin(years))).join(day(changes).select("quote", "date"), ["quote", "date"], "left_anti")
        merged = kept.select(HISTORY_COLUMNS).unionByName(changes.select(HISTORY_COLUMNS))
        write_history_by_year(merged, path, only_years_given=True)
        stored = read_history_by_year(spark, path)
        write_session_index(stored.where(F.col("year").isin(years)), os.path.join(out, "sessions"))
    bars = stored.groupBy("year").agg(F.count("*").alias("bars"))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return bars.join(per_year, "year", "left").select(
        "year", "bars", count("added"), count("revised"), F.col("added").isNotNull().alias("rewritten"))


def changed_years_load_job(spark, root) -> DataFrame:
    """Merge all downloads into a history by year; bars, added and revised per year."""
    return run_changed_years_load(spark, root, work_dir(spark, "changed_years"))


def run_latest_day_load(spark: SparkSession, out: str, as_of: str) -> DataFrame:
    """Each ticker's bars of its last session by ``as_of``, from a history that :func:`run_changed_years_load` keeps."""
    history = read_history_by_year(spark, os.path.join(out, "bar_history"))
    return latest_sessions(history, spark.read.parquet(os.path.join(out, "sessions")), as_of).select(*HISTORY_COLUMNS)


def latest_day_load_job(spark, root, as_of: str = "2023-06-30") -> DataFrame:
    """The last bars by a date from the history merged with all downloads, read from the years that hold them."""
    out = work_dir(spark, "latest_day_load")
    run_changed_years_load(spark, root, out)
    return run_latest_day_load(spark, out, as_of)


def run_history_rebuild(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Rebuild the history from every download kept and replace ``out/bar_history`` whole.

    Rejected rows replace ``out/quarantine``. A repeated rebuild gives the same history.
    """
    t = BarTables(spark, root)
    rows = downloaded_rows(t.feed, t.panels, t.load_requests)
    write_table(rows.where(F.col("reason").isNotNull()), os.path.join(out, "quarantine"))
    path = write_history_by_year(best_bars(rows, t.securities).drop("date"), os.path.join(out, "bar_history"))
    stored = spark.read.parquet(path).withColumn("date", trade_date("trade_ts"))
    return stored.select(*LOADED_BAR_COLUMNS, "source")


def history_rebuild_job(spark, root) -> DataFrame:
    """The history rebuilt from single-ticker and wide downloads."""
    return run_history_rebuild(spark, root, work_dir(spark, "history_rebuild"))


def bar_versions_job(spark, root) -> DataFrame:
    """Every distinct version of each fetched bar, with the time it was in force."""
    versions = bar_versions(BarTables(spark, root).feed)
    return spark.read.parquet(write_table(versions, os.path.join(work_dir(spark, "bar_versions"), "bar_versions")))


def history_two_way_layout_job(spark, root) -> DataFrame:
    """The history stored so that ticker and date searches skip most files, with each row's file."""
    path = os.path.join(work_dir(spark, "two_way_layout"), "bar_history")
    stored = spark.read.parquet(write_two_way_layout(BarTables(spark, root).history.select(*HISTORY_COLUMNS), path))
    return stored.select(*HISTORY_COLUMNS, F.col("_metadata.file_name").alias("file"))


def feed_source_job(spark, root) -> DataFrame:
    """Landed downloads of every directory ticker, read as a stream into a table."""
    out = work_dir(spark, "feed_source")
    feed = LandedFeed(spark, table_path(root, "bar_feed"), BarTables(spark, root).securities)
    feed.follow(os.path.join(out, "rows"), os.path.join(out, "checkpoint")).awaitTermination()
    return spark.read.parquet(os.path.join(out, "rows"))


# ---------------------------------------------------------------- the same results in SQL

_VALUES_SQL = f"""open, high, low, close, {sql_nan_to_null("adj_close")} AS adj_close, vol AS volume,
       {sql_nan_to_null("dividends")} AS dividends, {sql_nan_to_null("stock_splits")} AS stock_splits"""
_LATEST_SQL = "fetched_at DESC, request_id DESC, trade_ts DESC, quote DESC"

SECTOR_AS_OF_SQL = """
WITH d AS (SELECT upper(trim(quote)) AS ticker, CAST(trade_ts AS DATE) AS date, max(sector) AS sector
           FROM bar_history WHERE sector IS NOT NULL GROUP BY ALL),
c AS (SELECT *, lag(sector) OVER (PARTITION BY ticker ORDER BY date) AS before FROM d),
s AS (SELECT ticker, date AS since, sector, lead(date) OVER (PARTITION BY ticker ORDER BY date) AS until
      FROM c WHERE before IS NULL OR before <> sector)
SELECT f.*, s.sector, s.since AS sector_since
FROM bar_feed f LEFT JOIN s ON s.ticker = upper(trim(f.quote)) AND CAST(f.trade_ts AS DATE) >= s.since
  AND (s.until IS NULL OR CAST(f.trade_ts AS DATE) < s.until)
"""

CHANGED_YEARS_LOAD_SQL = f"""
WITH h AS (SELECT upper(trim(quote)) AS ticker, CAST(trade_ts AS DATE) AS date,
                  {", ".join(f"{sql_nan_to_null(c)} AS {c}" for c in VALUES if c != "volume")}, volume
           FROM bar_history),
s AS (SELECT ticker, date, (open, high, low, close, adj_close, volume, dividends, stock_splits) AS v,
             row_number() OVER (PARTITION BY ticker, date ORDER BY volume DESC NULLS LAST, open DESC NULLS LAST,
               high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST, adj_close DESC NULLS LAST,
               dividends DESC NULLS LAST, stock_splits DESC NULLS LAST) AS rn FROM h),
l AS (SELECT ticker, date, {_VALUES_SQL}, row_number() OVER (PARTITION BY ticker, date ORDER BY {_LATEST_SQL}) AS rn
      FROM ({VALID_FEED_SQL})),
f AS (SELECT ticker, date, (open, high, low, close, adj_close, volume, dividends, stock_splits) AS v FROM l WHERE rn = 1),
m AS (SELECT year(coalesce(s.date, f.date)) AS year, s.date IS NULL AS added,
             s.date IS NOT NULL AND f.date IS NOT NULL AND s.v IS DISTINCT FROM f.v AS revised
      FROM (SELECT * FROM s WHERE rn = 1) s FULL JOIN f ON f.ticker = s.ticker AND f.date = s.date)
SELECT CAST(year AS INTEGER) AS year, count(*) AS bars, count(*) FILTER (WHERE added) AS added,
       count(*) FILTER (WHERE revised) AS revised, bool_or(added OR revised) AS rewritten
FROM m GROUP BY year
"""

HISTORY_REBUILD_SQL = f"""
WITH e AS (SELECT p.request_id, p.row_ts AS trade_ts, unnest(p.tickers) AS e FROM panel_rows p),
v AS (SELECT 'feed' AS source, fetched_at AS known_at, request_id, trade_ts, quote, open, high, low, close, adj_close,
             volume, dividends, stock_splits FROM bar_feed
      UNION ALL
      SELECT 'panel', r.requested_at, e.request_id, e.trade_ts, e.e.quote, e.e.open, e.e.high, e.e.low, e.e.close,
             e.e.adj_close, e.e.volume, NULL, NULL
      FROM e LEFT JOIN load_requests r ON r.request_id = e.request_id WHERE e.e.quote IS NOT NULL),
c AS (SELECT source, known_at, request_id, trade_ts, quote, upper(trim(quote)) AS ticker, CAST(trade_ts AS DATE) AS date,
             open, high, low, close, {sql_nan_to_null("adj_close")} AS adj_close,
             CAST({sql_nan_to_null("volume")} AS BIGINT) AS volume,
             {sql_nan_to_null("dividends")} AS dividends, {sql_nan_to_null("stock_splits")} AS stock_splits
      FROM v WHERE {FEED_VALID_SQL}),
n AS (SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY known_at DESC NULLS LAST, request_id DESC,
               trade_ts DESC, quote DESC, open DESC, high DESC, low DESC, close DESC, adj_close DESC NULLS LAST,
               volume DESC NULLS LAST) AS rn FROM c),
g AS (SELECT ticker, date, first(dividends ORDER BY rn) FILTER (WHERE dividends IS NOT NULL) AS dividends,
             first(stock_splits ORDER BY rn) FILTER (WHERE stock_splits IS NOT NULL) AS stock_splits
      FROM n GROUP BY ticker, date)
SELECT n.date, n.ticker AS quote, s.sector, n.open, n.high, n.low, n.close, n.adj_close, n.volume,
       g.dividends, g.stock_splits, n.source
FROM n JOIN g ON g.ticker = n.ticker AND g.date = n.date LEFT JOIN securities s ON s.quote = n.ticker
WHERE n.rn = 1
"""

BAR_VERSIONS_SQL = f"""
WITH m AS (SELECT ticker, date, fetched_at, {_VALUES_SQL},
                  row_number() OVER (PARTITION BY ticker, date, fetched_at
                                     ORDER BY request_id DESC, trade_ts DESC, quote DESC) AS rn
           FROM ({VALID_FEED_SQL})),
c AS (SELECT *, (open, high, low, close, adj_close, volume, dividends, stock_splits) AS v FROM m WHERE rn = 1),
d AS (SELECT *, row_number() OVER w = 1 OR v IS DISTINCT FROM lag(v) OVER w AS changed
      FROM c WINDOW w AS (PARTITION BY ticker, date ORDER BY fetched_at))
SELECT ticker AS quote, date, fetched_at AS valid_from,
       lead(fetched_at) OVER (PARTITION BY ticker, date ORDER BY fetched_at) AS valid_to,
       open, high, low, close, adj_close, volume, dividends, stock_splits
FROM d WHERE changed
"""

FEED_SOURCE_SQL = """
SELECT request_id, fetched_at, upper(trim(quote)) AS quote, trade_ts, open, high, low, close, adj_close, volume,
       dividends, stock_splits
FROM bar_feed WHERE upper(trim(quote)) IN (SELECT upper(trim(quote)) FROM securities)
"""
