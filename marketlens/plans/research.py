"""Research jobs: price trends, returns, old reports as they read, and fetch planning.

Each ``*_job(spark, root)`` reads the deployment folder ``root``. The ``*_SQL``
constants state the same results in SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketlens.operators import refetch, requests, returns, trends
from marketlens.plans.audits import PARSED_REPORT_REQUESTS_SQL, PRICE_MISSING_SQL, VALID_FEED_SQL, sql_is_nan, sql_nan_to_null
from marketlens.sources.tables import BarTables


def moving_averages_job(spark, root) -> DataFrame:
    """50- and 200-session average closes and 20-session volatility of every ticker."""
    return returns.moving_averages(BarTables(spark, root).history)


def sector_monthly_returns_job(spark, root) -> DataFrame:
    """Mean total return of each sector's tickers, month by month."""
    t = BarTables(spark, root)
    return returns.sector_monthly_returns(t.history, t.securities)


def return_correlation_job(spark, root) -> DataFrame:
    """Correlation of daily total returns for every pair of tickers of a sector."""
    t = BarTables(spark, root)
    return returns.return_correlation(t.history, t.securities)


def crossover_backtest_job(spark, root) -> DataFrame:
    """Growth of holding each ticker only while its short average price is above its long one."""
    return trends.crossover_backtest(BarTables(spark, root).history)


def drawdowns_job(spark, root) -> DataFrame:
    """Each ticker's deepest fall from an earlier peak, and when it recovered."""
    return trends.drawdowns(BarTables(spark, root).history)


def dividend_yield_job(spark, root) -> DataFrame:
    """Each ticker's dividends of the past twelve months relative to its price, by month."""
    return trends.dividend_yield(BarTables(spark, root).history)


def refetch_plan_job(spark, root) -> DataFrame:
    """Runs of sessions that neither the history nor any download holds, per ticker."""
    t = BarTables(spark, root)
    return refetch.refetch_plan(t.securities, t.history, t.feed, t.panels)


def reports_as_known_job(spark, root) -> DataFrame:
    """Every stored report request from the bars fetched by its time."""
    t = BarTables(spark, root)
    return requests.reports_as_known(t.report_requests, t.feed, t.history, t.securities)


# ---------------------------------------------------------------- the same results in SQL


def _daily_prices_sql(price: str) -> str:
    return f"""
SELECT quote, date, price FROM (
  SELECT quote, CAST(trade_ts AS DATE) AS date, {price} AS price,
         row_number() OVER (PARTITION BY quote, CAST(trade_ts AS DATE)
                            ORDER BY volume DESC NULLS LAST, {price} DESC) AS rn
  FROM bar_history WHERE {price} > 0 AND {price} < 'inf')
WHERE rn = 1"""


_CHANGES_SQL = "price / lag(price) OVER (PARTITION BY quote ORDER BY date) - 1 AS change"

MOVING_AVERAGES_SQL = f"""
WITH d AS (SELECT *, {_CHANGES_SQL}, row_number() OVER (PARTITION BY quote ORDER BY date) AS n
           FROM ({_daily_prices_sql("close")}))
SELECT quote, date, price AS close,
       CASE WHEN n >= 50 THEN avg(price) OVER (PARTITION BY quote ORDER BY date ROWS 49 PRECEDING) END AS avg_50,
       CASE WHEN n >= 200 THEN avg(price) OVER (PARTITION BY quote ORDER BY date ROWS 199 PRECEDING) END AS avg_200,
       CASE WHEN n >= 21 THEN stddev_samp(change) OVER (PARTITION BY quote ORDER BY date ROWS 19 PRECEDING) END
         AS volatility_20
FROM d
"""

SECTOR_MONTHLY_RETURNS_SQL = f"""
WITH m AS (SELECT quote, date_trunc('month', date)::DATE AS month, arg_max(price, date) AS price
           FROM ({_daily_prices_sql("adj_close")}) GROUP BY ALL),
r AS (SELECT b.quote, b.month, b.price / a.price - 1 AS change
      FROM m a JOIN m b ON a.quote = b.quote AND b.month = a.month + INTERVAL 1 MONTH)
SELECT s.sector, r.month, avg(r.change) AS avg_return, count(*) AS tickers
FROM r LEFT JOIN securities s ON s.quote = r.quote GROUP BY s.sector, r.month
"""

RETURN_CORRELATION_SQL = f"""
WITH c AS (SELECT quote, date, {_CHANGES_SQL} FROM ({_daily_prices_sql("adj_close")})),
r AS (SELECT c.*, s.sector FROM c LEFT JOIN securities s ON s.quote = c.quote WHERE change IS NOT NULL)
SELECT a.sector, a.quote AS quote_a, b.quote AS quote_b, count(*) AS days,
       CASE WHEN min(a.change) < max(a.change) AND min(b.change) < max(b.change)
            THEN corr(a.change, b.change) END AS correlation
FROM r a JOIN r b ON a.date = b.date AND a.quote < b.quote AND a.sector IS NOT DISTINCT FROM b.sector
GROUP BY a.sector, a.quote, b.quote
"""

REFETCH_PLAN_SQL = f"""
WITH held AS (
  SELECT upper(trim(quote)) AS ticker, CAST(trade_ts AS DATE) AS date FROM bar_history
  UNION SELECT ticker, date FROM ({VALID_FEED_SQL})
  UNION SELECT upper(trim(quote)), date
        FROM (SELECT CAST(row_ts AS DATE) AS date, unnest(tickers, recursive := true) FROM panel_rows)
        WHERE NOT ({PRICE_MISSING_SQL}) AND (volume IS NULL OR {sql_is_nan("volume")} OR volume % 1 = 0)),
sessions AS (SELECT date, row_number() OVER (ORDER BY date) AS idx FROM (SELECT DISTINCT date FROM held)),
first AS (SELECT ticker, min(date) AS date FROM held GROUP BY ticker),
expected AS (
  SELECT s.quote, c.date, c.idx
  FROM securities s LEFT JOIN first f ON f.ticker = s.quote
  JOIN sessions c ON c.date >= coalesce(s.listed_on, f.date)
                 AND c.date <= coalesce(s.delisted_on, (SELECT max(date) FROM sessions))),
missing AS (
  SELECT e.*, idx - row_number() OVER (PARTITION BY quote ORDER BY idx) AS run
  FROM expected e WHERE NOT EXISTS (SELECT 1 FROM held h WHERE h.ticker = e.quote AND h.date = e.date))
SELECT quote, min(date) AS first_missing, max(date) AS last_missing, count(*) AS sessions
FROM missing GROUP BY quote, run
"""

REPORTS_AS_KNOWN_SQL = f"""
WITH w AS (SELECT DISTINCT report_id, requested_at, start_date, end_date, sector
           FROM (SELECT report_id, requested_at, start_date, end_date, unnest(sectors) AS sector
                 FROM ({PARSED_REPORT_REQUESTS_SQL}) WHERE status = 'ok')
           WHERE sector IS NOT NULL),
t AS (SELECT w.*, s.quote AS ticker FROM w JOIN securities s ON s.sector = w.sector),
f AS (SELECT t.report_id, t.sector, f.ticker, f.date, f.vol AS volume,
             {sql_nan_to_null("f.dividends")} AS dividends, {sql_nan_to_null("f.stock_splits")} AS stock_splits,
             row_number() OVER (PARTITION BY t.report_id, t.sector, f.ticker, f.date
                                ORDER BY fetched_at DESC, request_id DESC, trade_ts DESC, f.quote DESC) AS rn
      FROM ({VALID_FEED_SQL}) f
      JOIN t ON t.ticker = f.ticker AND f.date BETWEEN t.start_date AND t.end_date AND f.fetched_at <= t.requested_at),
h AS (SELECT t.report_id, t.sector, t.ticker, CAST(trade_ts AS DATE) AS date, volume, dividends, stock_splits,
             row_number() OVER (PARTITION BY t.report_id, t.sector, t.ticker, CAST(trade_ts AS DATE)
                                ORDER BY volume DESC NULLS LAST, dividends DESC NULLS LAST,
                                         stock_splits DESC NULLS LAST) AS rn
      FROM bar_history b
      JOIN t ON t.ticker = upper(trim(b.quote)) AND CAST(trade_ts AS DATE) BETWEEN t.start_date AND t.end_date),
seen AS (
  SELECT * FROM f WHERE rn = 1
  UNION ALL
  SELECT * FROM h WHERE rn = 1 AND NOT EXISTS (
    SELECT 1 FROM f WHERE f.report_id = h.report_id AND f.sector = h.sector AND f.ticker = h.ticker AND f.date = h.date))
SELECT report_id, sector, avg(stock_splits) AS avg_stock_splits, max(volume) AS max_volume,
       max(dividends) AS max_dividends, max(stock_splits) AS max_stock_split,
       min(volume) AS min_volume, min(dividends) AS min_dividends
FROM seen GROUP BY report_id, sector
"""

_ADJUSTED_SQL = _daily_prices_sql("adj_close")

CROSSOVER_BACKTEST_SQL = f"""
WITH d AS (SELECT *, row_number() OVER w AS n, lead(price) OVER w AS next_price,
                  {", ".join(f"avg(price) OVER (w ROWS {n - 1} PRECEDING) AS mean_{n}" for n in (10, 20, 50, 100, 200))}
           FROM ({_ADJUSTED_SQL}) WINDOW w AS (PARTITION BY quote ORDER BY date)),
r AS ({" UNION ALL ".join(
    f"SELECT quote, date, price, next_price, {a} AS short_days, {b} AS long_days, mean_{a} > 1.000000001 * mean_{b} AS held "
    f"FROM d WHERE n >= {b} AND next_price IS NOT NULL" for a in (10, 20, 50) for b in (100, 200))})
SELECT quote, CAST(short_days AS INTEGER) AS short_days, CAST(long_days AS INTEGER) AS long_days, count(*) AS test_days,
       count(*) FILTER (WHERE held) AS held_days, product(CASE WHEN held THEN next_price / price ELSE 1 END) AS rule_growth,
       arg_max(next_price, date) / arg_min(price, date) AS hold_growth
FROM r GROUP BY ALL
"""

DRAWDOWNS_SQL = f"""
WITH d AS (SELECT *, max(price) OVER (PARTITION BY quote ORDER BY date) AS peak FROM ({_ADJUSTED_SQL})),
f AS (SELECT *, price / peak - 1 AS fall FROM d),
t AS (SELECT *, row_number() OVER (PARTITION BY quote ORDER BY fall, date) AS rn FROM f),
p AS (SELECT t.quote, t.fall, t.date AS trough_date, t.peak,
             (SELECT max(d.date) FROM d WHERE d.quote = t.quote AND d.date < t.date AND d.price = t.peak) AS peak_date,
             (SELECT min(d.date) FROM d WHERE d.quote = t.quote AND d.date > t.date AND d.price >= t.peak) AS recovered_on
      FROM t WHERE rn = 1)
SELECT quote, fall AS max_drawdown, CASE WHEN fall < 0 THEN peak_date END AS peak_date,
       CASE WHEN fall < 0 THEN trough_date END AS trough_date, CASE WHEN fall < 0 THEN recovered_on END AS recovered_on,
       (SELECT arg_max(f.fall, f.date) FROM f WHERE f.quote = p.quote) AS current_drawdown
FROM p
"""

DIVIDEND_YIELD_SQL = f"""
WITH h AS (SELECT quote, CAST(trade_ts AS DATE) AS date, volume, {sql_nan_to_null("close")} AS close,
                  {sql_nan_to_null("dividends")} AS dividends FROM bar_history),
d AS (SELECT quote, date, first(close ORDER BY volume DESC NULLS LAST, close DESC NULLS LAST) AS close, max(dividends) AS dividend
      FROM h GROUP BY quote, date),
m AS (SELECT quote, max(date) AS date FROM d GROUP BY quote, date_trunc('month', date)),
w AS (SELECT m.quote, m.date, sum(d.dividend) AS dividends_12m, count(*) AS sessions, count(*) - count(d.dividend) AS unknown_days
      FROM m JOIN d ON d.quote = m.quote AND d.date <= m.date AND d.date > m.date - INTERVAL 1 YEAR GROUP BY ALL)
SELECT w.quote, CAST(date_trunc('month', w.date) AS DATE) AS month, w.date, d.close, w.dividends_12m, w.sessions, w.unknown_days,
       CASE WHEN d.close > 0 THEN w.dividends_12m / d.close END AS yield_12m
FROM w JOIN d ON d.quote = w.quote AND d.date = w.date
"""
