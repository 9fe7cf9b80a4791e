"""Data-quality and coverage jobs over the stored history and the raw feed.

Each ``*_job(spark, root)`` reads the deployment folder ``root``. The
``*_SQL`` constants state the same results in plain SQL over tables named
like the deployment's; the test suite checks the jobs against them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import approx, feed, history, load_audit, panels, requests, sector_guess
from marketlens.session import work_dir
from marketlens.sinks.files import append_table
from marketlens.sources.tables import BarTables


def _t(spark: SparkSession, root: str) -> BarTables:
    return BarTables(spark, root)


def latest_bar_per_quote_job(spark, root) -> DataFrame:
    """Each ticker's most recent session bar as last fetched."""
    return feed.latest_bar_per_quote(_t(spark, root).feed)


def bar_revisions_job(spark, root) -> DataFrame:
    """Revision counts of fetched ticker-days with more than one version."""
    return feed.bar_revisions(_t(spark, root).feed)


def feed_rejects_job(spark, root) -> DataFrame:
    """Raw fetched rows that cannot become bars, with the reason."""
    return feed.feed_rejects(_t(spark, root).feed)


def feed_repeat_rows_job(spark, root) -> DataFrame:
    """Raw fetched rows delivered more than once."""
    return feed.feed_repeat_rows(_t(spark, root).feed)


def conform_schema_job(spark, root) -> DataFrame:
    """Raw fetched rows bound to the conformed bar schema.

    Rejected rows are stored with their reason under ``conform_schema`` in the
    shared checkpoint folder.
    """
    valid, rejects = feed.conform(_t(spark, root).feed)
    append_table(rejects, os.path.join(work_dir(spark, "conform_schema"), "quarantine"))
    return valid


def trade_date_job(spark, root) -> DataFrame:
    """Each fetched row with the calendar date of its session stamp."""
    return feed.trade_dates(_t(spark, root).feed)


def stale_tickers_job(spark, root) -> DataFrame:
    """Listed tickers whose fetched data stops before the feed's latest session."""
    t = _t(spark, root)
    return feed.stale_tickers(t.feed, t.securities)


def approx_distinct_quotes_job(spark, root) -> DataFrame:
    """Estimated distinct tickers fetched per session date."""
    return approx.approx_distinct_quotes(_t(spark, root).feed)


def approx_volume_quantiles_job(spark, root) -> DataFrame:
    """Approximate median and 99th percentile of volume per sector."""
    return approx.approx_volume_quantiles(_t(spark, root).history)


def quote_coverage_job(spark, root) -> DataFrame:
    """Span and density of each ticker's stored history."""
    return history.quote_coverage(_t(spark, root).history)


def dividend_events_job(spark, root) -> DataFrame:
    """Every stored dividend once per ticker and day."""
    return history.dividend_events(_t(spark, root).history)


def split_events_job(spark, root) -> DataFrame:
    """Every stored split once per ticker and day, with its ratio."""
    return history.split_events(_t(spark, root).history)


def daily_sector_volume_job(spark, root) -> DataFrame:
    """Total volume per sector and session, each ticker-day counted once."""
    return history.daily_sector_volume(_t(spark, root).history)


def top_volume_days_job(spark, root) -> DataFrame:
    """The five heaviest-volume ticker-days of each sector."""
    return history.top_volume_days(_t(spark, root).history, 5)


def feed_history_reconcile_job(spark, root) -> DataFrame:
    """Stored bars that disagree with the latest fetched version."""
    t = _t(spark, root)
    return history.feed_history_reconcile(t.history, t.feed)


def history_key_conflicts_job(spark, root) -> DataFrame:
    """Stored ticker-days held more than once, repeats versus conflicts."""
    return history.history_key_conflicts(_t(spark, root).history)


def sector_drift_job(spark, root) -> DataFrame:
    """Stored rows tagged with a sector other than the directory's."""
    t = _t(spark, root)
    return history.sector_drift(t.history, t.securities)


def calendar_gaps_job(spark, root) -> DataFrame:
    """Sessions missing inside each ticker's stored span."""
    return history.calendar_gaps(_t(spark, root).history)


def sector_lookup_job(spark, root) -> DataFrame:
    """Every stored bar with its ticker's directory sector."""
    t = _t(spark, root)
    return history.sector_lookup(t.history, t.securities)


def panel_gaps_job(spark, root) -> DataFrame:
    """Traded and missing days of every ticker group in every download."""
    return panels.panel_gaps(_t(spark, root).panels)


def panel_to_long_job(spark, root) -> DataFrame:
    """Wide downloads reshaped to one bar per request, ticker and date."""
    return panels.panel_to_long(_t(spark, root).panels)


def ticker_list_parse_job(spark, root) -> DataFrame:
    """Each load request's clean ticker universe with directory flags."""
    t = _t(spark, root)
    return requests.ticker_list_parse(t.load_requests, t.securities)


def load_request_check_job(spark, root) -> DataFrame:
    """Validation status of every load request."""
    t = _t(spark, root)
    return requests.load_request_check(t.load_requests, t.securities)


def unknown_tickers_job(spark, root) -> DataFrame:
    """Requested tickers the directory does not know."""
    t = _t(spark, root)
    return requests.unknown_tickers(t.load_requests, t.securities)


def report_request_check_job(spark, root) -> DataFrame:
    """Validation status of every report request."""
    t = _t(spark, root)
    return requests.report_request_check(t.report_requests, t.securities)


def report_request_batch_job(spark, root) -> DataFrame:
    """Six measures per valid report request and requested sector.

    Invalid requests are stored with their reason under ``report_request_batch``
    in the shared checkpoint folder.
    """
    t = _t(spark, root)
    invalid = requests.invalid_report_requests(t.report_requests)
    append_table(invalid, os.path.join(work_dir(spark, "report_request_batch"), "invalid_requests"))
    return requests.report_request_batch(t.report_requests, t.history)


def report_request_drill_job(spark, root) -> DataFrame:
    """Six measures of each valid request's drill ticker."""
    t = _t(spark, root)
    return requests.report_request_drill(t.report_requests, t.history)


def report_request_rejects_job(spark, root) -> DataFrame:
    """Report requests that cannot run, with the reason."""
    return requests.invalid_report_requests(_t(spark, root).report_requests)


def split_adjusted_history_job(spark, root) -> DataFrame:
    """Resolved daily closes and volumes back-adjusted for later splits."""
    return history.split_adjusted_history(_t(spark, root).history)


def monthly_bars_job(spark, root) -> DataFrame:
    """Resolved daily bars of every ticker resampled to calendar months."""
    return history.monthly_bars(_t(spark, root).history)


def load_run_audit_job(spark, root) -> DataFrame:
    """Per loader run: rows delivered, accepted and rejected, and new sessions."""
    t = _t(spark, root)
    return load_audit.load_run_audit(t.load_requests, t.feed, t.panels, t.history)


def missing_sector_guess_job(spark, root) -> DataFrame:
    """Proposed sectors for tickers stored or fetched without one."""
    t = _t(spark, root)
    return sector_guess.missing_sector_guess(t.securities, t.history, t.feed)


# ---------------------------------------------------------------- the same results in SQL


def sql_is_nan(x: str) -> str:
    """SQL test for NaN through the value's text form, which also holds for
    NaN payloads that a native NaN test can miss."""
    return f"(CAST({x} AS VARCHAR) IN ('nan', '-nan'))"


def sql_is_missing(x: str) -> str:
    return f"({x} IS NULL OR {sql_is_nan(x)})"


def sql_nan_to_null(x: str) -> str:
    return f"CASE WHEN {sql_is_nan(x)} THEN NULL ELSE {x} END"


PRICE_MISSING_SQL = " OR ".join(sql_is_missing(c) for c in ("open", "high", "low", "close"))
FEED_VALID_SQL = f"""NOT ({PRICE_MISSING_SQL})
  AND (volume IS NULL OR {sql_is_nan("volume")} OR volume % 1 = 0)"""

# Raw fetched rows that can become bars, with their ticker and session date.
VALID_FEED_SQL = f"""
SELECT *, upper(trim(quote)) AS ticker, CAST(trade_ts AS DATE) AS date,
       CAST({sql_nan_to_null("volume")} AS BIGINT) AS vol
FROM bar_feed
WHERE {FEED_VALID_SQL}
"""

LATEST_BAR_PER_QUOTE_SQL = f"""
WITH f AS ({VALID_FEED_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date DESC, fetched_at DESC,
                                   request_id DESC, trade_ts DESC, quote DESC) AS rn FROM f)
SELECT ticker AS quote, date, fetched_at, close, vol AS volume FROM r WHERE rn = 1
"""

BAR_REVISIONS_SQL = f"""
WITH f AS ({VALID_FEED_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC,
                                   request_id DESC, trade_ts DESC, quote DESC) AS rn FROM f),
g AS (SELECT ticker, date, count(*) AS fetches,
             count(DISTINCT (open, high, low, close, vol)) AS versions,
             min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
             max(CASE WHEN rn = 1 THEN close END) AS final_close
      FROM r GROUP BY ticker, date)
SELECT ticker AS quote, date, fetches, versions, first_fetched_at, last_fetched_at, final_close
FROM g WHERE versions > 1
"""

FEED_REJECTS_SQL = f"""
SELECT request_id, fetched_at, quote, trade_ts,
       CASE WHEN {PRICE_MISSING_SQL} THEN 'missing_price' ELSE 'fractional_volume' END AS reason
FROM bar_feed
WHERE NOT ({FEED_VALID_SQL})
"""

FEED_REPEAT_ROWS_SQL = """
SELECT request_id, fetched_at, quote, trade_ts, count(*) AS copies
FROM bar_feed
GROUP BY request_id, fetched_at, quote, trade_ts, open, high, low, close, adj_close,
         volume, dividends, stock_splits
HAVING count(*) >= 2
"""

CONFORM_SCHEMA_SQL = f"""
SELECT request_id, fetched_at, quote, trade_ts, open, high, low, close,
       {sql_nan_to_null("adj_close")} AS adj_close, vol AS volume,
       {sql_nan_to_null("dividends")} AS dividends, {sql_nan_to_null("stock_splits")} AS stock_splits
FROM ({VALID_FEED_SQL})
"""

TRADE_DATE_SQL = """
SELECT request_id, quote, trade_ts, close, CAST(trade_ts AS DATE) AS date FROM bar_feed
"""

STALE_TICKERS_SQL = f"""
WITH f AS ({VALID_FEED_SQL}),
d AS (SELECT DISTINCT date FROM f),
l AS (SELECT ticker, max(date) AS last_date FROM f GROUP BY ticker)
SELECT s.quote, l.last_date,
       (SELECT count(*) FROM d WHERE d.date > l.last_date) AS sessions_behind
FROM securities s JOIN l ON l.ticker = s.quote
WHERE s.delisted_on IS NULL AND l.last_date < (SELECT max(date) FROM d)
"""

QUOTE_COVERAGE_SQL = """
SELECT quote, min(CAST(trade_ts AS DATE)) AS first_date, max(CAST(trade_ts AS DATE)) AS last_date,
       count(DISTINCT CAST(trade_ts AS DATE)) AS sessions, count(*) AS "rows",
       count(*) FILTER (WHERE dividends IS NULL OR stock_splits IS NULL) AS null_event_rows
FROM bar_history GROUP BY quote
"""

DIVIDEND_EVENTS_SQL = """
WITH d AS (SELECT quote, CAST(trade_ts AS DATE) AS date, dividends, sector
           FROM bar_history WHERE dividends > 0),
r AS (SELECT *, row_number() OVER (PARTITION BY quote, date
                                   ORDER BY dividends DESC, sector DESC NULLS LAST) AS rn FROM d)
SELECT quote, date, dividends AS dividend, sector FROM r WHERE rn = 1
"""

SPLIT_EVENTS_SQL = """
SELECT quote, CAST(trade_ts AS DATE) AS date, max(stock_splits) AS ratio,
       max(stock_splits) < 1 AS reverse
FROM bar_history WHERE stock_splits > 0
GROUP BY quote, CAST(trade_ts AS DATE)
"""

# Stored rows resolved to one per (key, date): greatest volume, then latest
# stamp, then greatest remaining values, NULLs lowest.
RESOLVED_ORDER_SQL = """volume DESC NULLS LAST, trade_ts DESC, close DESC NULLS LAST,
    adj_close DESC NULLS LAST, dividends DESC NULLS LAST, stock_splits DESC NULLS LAST,
    sector DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST"""

DAILY_SECTOR_VOLUME_SQL = f"""
WITH h AS (SELECT *, CAST(trade_ts AS DATE) AS date FROM bar_history),
r AS (SELECT *, row_number() OVER (PARTITION BY quote, date ORDER BY {RESOLVED_ORDER_SQL}) AS rn FROM h)
SELECT sector, date, CAST(sum(volume) AS BIGINT) AS volume, count(*) AS quotes
FROM r WHERE rn = 1 GROUP BY sector, date
"""

TOP_VOLUME_DAYS_SQL = """
WITH d AS (SELECT sector, quote, CAST(trade_ts AS DATE) AS date, max(volume) AS volume
           FROM bar_history WHERE volume IS NOT NULL
           GROUP BY sector, quote, CAST(trade_ts AS DATE)),
r AS (SELECT *, row_number() OVER (PARTITION BY sector ORDER BY volume DESC, quote, date) AS rk FROM d)
SELECT sector, CAST(rk AS INTEGER) AS rank, quote, date, volume FROM r WHERE rk <= 5
"""

HISTORY_KEY_CONFLICTS_SQL = """
WITH g AS (SELECT quote, CAST(trade_ts AS DATE) AS date, count(*) AS copies,
                  count(DISTINCT (trade_ts, sector, open, high, low, close, adj_close, volume,
                                  dividends, stock_splits)) AS versions
           FROM bar_history GROUP BY quote, CAST(trade_ts AS DATE))
SELECT quote, date, copies, versions, versions > 1 AS conflict FROM g WHERE copies >= 2
"""

SECTOR_DRIFT_SQL = """
SELECT h.quote, h.sector AS hist_sector, s.sector AS dir_sector, count(*) AS "rows",
       min(CAST(h.trade_ts AS DATE)) AS first_date, max(CAST(h.trade_ts AS DATE)) AS last_date
FROM bar_history h LEFT JOIN securities s ON s.quote = h.quote
WHERE h.sector IS DISTINCT FROM s.sector
GROUP BY h.quote, h.sector, s.sector
"""

CALENDAR_GAPS_SQL = """
WITH qd AS (SELECT DISTINCT quote, CAST(trade_ts AS DATE) AS date FROM bar_history),
cal AS (SELECT DISTINCT date FROM qd),
span AS (SELECT quote, min(date) AS lo, max(date) AS hi FROM qd GROUP BY quote),
miss AS (SELECT span.quote, cal.date FROM span JOIN cal ON cal.date BETWEEN span.lo AND span.hi
         WHERE NOT EXISTS (SELECT 1 FROM qd WHERE qd.quote = span.quote AND qd.date = cal.date))
SELECT quote, count(*) AS missing, min(date) AS first_missing FROM miss GROUP BY quote
"""

SECTOR_LOOKUP_SQL = """
SELECT h.*, s.sector AS dir_sector
FROM bar_history h LEFT JOIN securities s ON s.quote = upper(trim(h.quote))
"""

PANEL_ELEMENTS_SQL = f"""
SELECT request_id, CAST(row_ts AS DATE) AS date, t.quote AS quote, t.open AS open, t.high AS high,
       t.low AS low, t.close AS close, t.adj_close AS adj_close, t.volume AS volume,
       {" AND ".join(sql_is_missing("t." + c) for c in ("open", "high", "low", "close", "adj_close", "volume"))}
         AS gap
FROM (SELECT request_id, row_ts, unnest(tickers) AS t FROM panel_rows)
"""

PANEL_GAPS_SQL = f"""
SELECT request_id, quote, count(*) FILTER (WHERE NOT gap) AS bar_days,
       count(*) FILTER (WHERE gap) AS gap_days, min(date) FILTER (WHERE NOT gap) AS first_bar_date
FROM ({PANEL_ELEMENTS_SQL}) GROUP BY request_id, quote
"""

PANEL_TO_LONG_SQL = f"""
SELECT request_id, date, quote,
       {sql_nan_to_null("open")} AS open, {sql_nan_to_null("high")} AS high, {sql_nan_to_null("low")} AS low,
       {sql_nan_to_null("close")} AS close, {sql_nan_to_null("adj_close")} AS adj_close,
       {sql_nan_to_null("volume")} AS volume
FROM ({PANEL_ELEMENTS_SQL}) WHERE NOT gap
"""

# Load-request ticker entries: trimmed, upper-cased, empty pieces dropped.
_ENTRIES = """list_filter(list_transform(string_split(tickers_text, ','), lambda x: upper(trim(x))),
                      lambda x: x <> '')"""

TICKER_LIST_PARSE_SQL = f"""
WITH e AS (SELECT request_id, {_ENTRIES} AS e FROM load_requests),
p AS (SELECT request_id, unnest(e) AS ticker, generate_subscripts(e, 1) AS pos FROM e)
SELECT request_id, ticker, CAST(min(pos) AS INTEGER) AS position,
       ticker IN (SELECT quote FROM securities) AS known
FROM p GROUP BY request_id, ticker
"""

LOAD_REQUEST_CHECK_SQL = f"""
WITH r AS (SELECT request_id, fetch_kind, period, {_ENTRIES} AS e FROM load_requests),
t AS (SELECT DISTINCT request_id, x FROM (SELECT request_id, unnest(e) AS x FROM r)),
u AS (SELECT request_id, count(*) AS n FROM t
      WHERE x NOT IN (SELECT quote FROM securities) GROUP BY request_id),
c AS (SELECT r.request_id, r.fetch_kind, coalesce(r.period IN ('max', '1d'), false) AS period_ok,
             CAST(len(list_distinct(e)) AS INTEGER) AS n_tickers,
             CAST(len(e) - len(list_distinct(e)) AS INTEGER) AS n_repeats,
             CAST(coalesce(u.n, 0) AS INTEGER) AS n_unknown
      FROM r LEFT JOIN u ON u.request_id = r.request_id)
SELECT *, CASE WHEN NOT period_ok THEN 'bad_period' WHEN n_tickers = 0 THEN 'no_tickers'
               WHEN n_unknown > 0 THEN 'unknown_ticker' ELSE 'ok' END AS status
FROM c
"""

UNKNOWN_TICKERS_SQL = f"""
WITH r AS (SELECT request_id, requested_at, {_ENTRIES} AS e FROM load_requests),
t AS (SELECT DISTINCT request_id, requested_at, x FROM (SELECT request_id, requested_at, unnest(e) AS x FROM r))
SELECT x AS ticker, count(*) AS requests, min(requested_at) AS first_requested_at
FROM t WHERE x NOT IN (SELECT quote FROM securities) GROUP BY x
"""

# Report requests with strictly parsed YYYY-MM-DD bounds and a status.
PARSED_REPORT_REQUESTS_SQL = """
SELECT *, CASE WHEN start_date IS NULL THEN 'bad_start' WHEN end_date IS NULL THEN 'bad_end'
               WHEN start_date > end_date THEN 'start_after_end' ELSE 'ok' END AS status
FROM (SELECT *,
        CASE WHEN regexp_full_match(trim(start_text), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN TRY_CAST(trim(start_text) AS DATE) END AS start_date,
        CASE WHEN regexp_full_match(trim(end_text), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN TRY_CAST(trim(end_text) AS DATE) END AS end_date
      FROM report_requests)
"""

REPORT_REQUEST_CHECK_SQL = f"""
WITH p AS ({PARSED_REPORT_REQUESTS_SQL}),
s AS (SELECT DISTINCT report_id, x FROM (SELECT report_id, unnest(sectors) AS x FROM report_requests)
      WHERE x IS NOT NULL),
n AS (SELECT report_id, count(*) AS n FROM s GROUP BY report_id),
u AS (SELECT report_id, count(*) AS n FROM s
      WHERE x NOT IN (SELECT sector FROM securities WHERE sector IS NOT NULL) GROUP BY report_id)
SELECT p.report_id, p.start_date, p.end_date, p.status,
       CAST(coalesce(n.n, 0) AS INTEGER) AS n_sectors,
       CAST(coalesce(u.n, 0) AS INTEGER) AS n_unknown_sectors
FROM p LEFT JOIN n ON n.report_id = p.report_id LEFT JOIN u ON u.report_id = p.report_id
"""

_SIX_H = """avg(h.stock_splits) AS avg_stock_splits, max(h.volume) AS max_volume,
       max(h.dividends) AS max_dividends, max(h.stock_splits) AS max_stock_split,
       min(h.volume) AS min_volume, min(h.dividends) AS min_dividends"""

REPORT_REQUEST_BATCH_SQL = f"""
WITH p AS ({PARSED_REPORT_REQUESTS_SQL}),
s AS (SELECT DISTINCT report_id, start_date, end_date, x AS sector
      FROM (SELECT report_id, start_date, end_date, unnest(sectors) AS x FROM p WHERE status = 'ok')
      WHERE x IS NOT NULL)
SELECT s.report_id, s.sector, {_SIX_H}
FROM s JOIN bar_history h
  ON h.sector = s.sector AND CAST(h.trade_ts AS DATE) BETWEEN s.start_date AND s.end_date
GROUP BY s.report_id, s.sector
"""

REPORT_REQUEST_DRILL_SQL = f"""
WITH p AS ({PARSED_REPORT_REQUESTS_SQL})
SELECT p.report_id, p.drill_quote AS quote, {_SIX_H}
FROM p JOIN bar_history h
  ON h.sector = p.drill_sector AND h.quote = p.drill_quote
 AND CAST(h.trade_ts AS DATE) BETWEEN p.start_date AND p.end_date
WHERE p.status = 'ok'
GROUP BY p.report_id, p.drill_quote
"""

REPORT_REQUEST_REJECTS_SQL = f"""
SELECT report_id, status AS reason FROM ({PARSED_REPORT_REQUESTS_SQL}) WHERE status <> 'ok'
"""

FEED_HISTORY_RECONCILE_SQL = f"""
WITH f AS ({VALID_FEED_SQL}),
fl AS (SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC,
                                    request_id DESC, trade_ts DESC, quote DESC) AS rn FROM f),
h AS (SELECT *, upper(trim(quote)) AS ticker, CAST(trade_ts AS DATE) AS date FROM bar_history),
hl AS (SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY {RESOLVED_ORDER_SQL}) AS rn FROM h)
SELECT hl.ticker AS quote, hl.date, hl.close AS hist_close, fl.close AS feed_close,
       hl.volume AS hist_volume, fl.vol AS feed_volume
FROM hl JOIN fl ON fl.ticker = hl.ticker AND fl.date = hl.date
WHERE hl.rn = 1 AND fl.rn = 1
  AND (hl.close IS DISTINCT FROM fl.close OR hl.volume IS DISTINCT FROM fl.vol)
"""

SPLIT_ADJUSTED_HISTORY_SQL = f"""
WITH h AS (SELECT *, upper(trim(quote)) AS ticker, CAST(trade_ts AS DATE) AS date FROM bar_history),
r AS (SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY {RESOLVED_ORDER_SQL}) AS rn FROM h),
f AS (SELECT ticker, date, close, volume,
             coalesce(product(CASE WHEN stock_splits > 0 THEN stock_splits END)
                   OVER (PARTITION BY ticker ORDER BY date
                         ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 1) AS split_factor
      FROM r WHERE rn = 1)
SELECT ticker AS quote, date, close, split_factor, close * split_factor AS traded_close,
       volume / split_factor AS traded_volume
FROM f
"""

MONTHLY_BARS_SQL = f"""
WITH h AS (SELECT *, upper(trim(quote)) AS ticker, CAST(trade_ts AS DATE) AS date FROM bar_history),
r AS (SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY {RESOLVED_ORDER_SQL}) AS rn FROM h)
SELECT ticker AS quote, CAST(date_trunc('month', date) AS DATE) AS month,
       min(date) AS first_date, max(date) AS last_date, count(*) AS sessions,
       arg_min(open, date) AS open, max(high) AS high, min(low) AS low, arg_max(close, date) AS close,
       CAST(sum(volume) AS BIGINT) AS volume, sum(dividends) AS dividends,
       coalesce(product(CASE WHEN stock_splits > 0 THEN stock_splits END), 1) AS split_factor
FROM r WHERE rn = 1
GROUP BY ticker, date_trunc('month', date)
"""

LOAD_RUN_AUDIT_SQL = f"""
WITH d AS (SELECT request_id, upper(trim(quote)) AS ticker, CAST(trade_ts AS DATE) AS date,
                  {FEED_VALID_SQL} AS ok
           FROM bar_feed
           UNION ALL
           SELECT request_id, upper(trim(quote)), date, {FEED_VALID_SQL}
           FROM ({PANEL_ELEMENTS_SQL}) WHERE NOT gap),
s AS (SELECT DISTINCT upper(trim(quote)) AS ticker, CAST(trade_ts AS DATE) AS date FROM bar_history),
k AS (SELECT request_id, ticker, date, count(*) AS received, count(*) FILTER (WHERE ok) AS accepted
      FROM d GROUP BY request_id, ticker, date),
r AS (SELECT k.request_id, sum(received) AS received, sum(accepted) AS accepted,
             count(*) FILTER (WHERE accepted > 0) AS sessions,
             count(*) FILTER (WHERE accepted > 0 AND s.ticker IS NULL) AS new_sessions,
             min(k.date) FILTER (WHERE accepted > 0) AS first_date,
             max(k.date) FILTER (WHERE accepted > 0) AS last_date
      FROM k LEFT JOIN s ON s.ticker = k.ticker AND s.date = k.date
      GROUP BY k.request_id)
SELECT l.request_id, l.fetch_kind, coalesce(l.period IN ('max', '1d'), false) AS period_ok,
       CAST(coalesce(r.received, 0) AS BIGINT) AS rows_received,
       CAST(coalesce(r.accepted, 0) AS BIGINT) AS rows_accepted,
       CAST(coalesce(r.received, 0) - coalesce(r.accepted, 0) AS BIGINT) AS rows_rejected,
       coalesce(r.sessions, 0) AS sessions, coalesce(r.new_sessions, 0) AS new_sessions,
       r.first_date, r.last_date
FROM load_requests l LEFT JOIN r ON r.request_id = l.request_id
"""
