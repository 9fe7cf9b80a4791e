"""Report jobs over the stored history: summary, drills, one-ticker detail.

Each ``*_job(spark, root, settings)`` reads the deployment folder ``root``
and returns the report as a DataFrame. The ``*_SQL`` constants state the
same reports in plain SQL over tables named like the deployment's; the
test suite checks the jobs against them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

import os
from collections.abc import Callable

from pyspark.sql import functions as F

from marketlens.config import AdhocSettings, ReportSettings
from marketlens.functions.bars import nan_to_null, ticker, trade_date
from marketlens.functions.dates import parse_range
from marketlens.functions.measures import MEASURE_COLUMNS
from marketlens.operators import reports as R
from marketlens.operators.feed import FETCH_ORDER
from marketlens.operators.filters import date_range_filter, sector_filter, sector_quote_filter, sectors_filter
from marketlens.operators.latest import pick_by_order
from marketlens.session import work_dir
from marketlens.sinks.files import write_table
from marketlens.sources.tables import BarTables

DEFAULT_REPORT = ReportSettings()


def report_slice(spark: SparkSession, root: str, settings: ReportSettings = DEFAULT_REPORT) -> DataFrame:
    """Stored bars whose session date lies in the report range."""
    parse_range(settings.start, settings.end)
    return date_range_filter(BarTables(spark, root).history, settings.start, settings.end)


def sector_summary_job(spark, root, settings: ReportSettings = DEFAULT_REPORT) -> DataFrame:
    """Six measures per sector over the report range (the flagship report)."""
    return R.sector_summary(report_slice(spark, root, settings))


def sector_drill_job(spark, root, settings: ReportSettings = DEFAULT_REPORT) -> DataFrame:
    """Six measures per ticker of the first requested sector."""
    return R.sector_drill(report_slice(spark, root, settings), settings.drill_sector)


def _single(measure: str):
    def job(spark, root, settings: ReportSettings = DEFAULT_REPORT) -> DataFrame:
        return R.single_measure_drill(
            report_slice(spark, root, settings), settings.drill_sector, measure
        )

    job.__doc__ = f"``{measure}`` per ticker of the drill sector over the report range."
    return job


sector_avg_splits_job = _single("avg_stock_splits")
sector_max_volume_job = _single("max_volume")
sector_max_dividends_job = _single("max_dividends")
sector_max_splits_job = _single("max_stock_split")
sector_min_volume_job = _single("min_volume")
sector_min_dividends_job = _single("min_dividends")


def quote_summary_job(spark, root, settings: ReportSettings = DEFAULT_REPORT) -> DataFrame:
    """Six measures for the drill ticker within the drill sector."""
    return R.quote_summary(
        report_slice(spark, root, settings), settings.drill_sector, settings.drill_quote
    )


def quote_detail_job(spark, root, settings: ReportSettings = DEFAULT_REPORT) -> DataFrame:
    """Per-row splits, volume and dividends of the drill ticker."""
    return R.quote_detail(
        report_slice(spark, root, settings), settings.drill_sector, settings.drill_quote
    )


def all_sector_drill_job(spark, root, settings: ReportSettings = DEFAULT_REPORT) -> DataFrame:
    """Six measures per (sector, quote) for every requested sector."""
    return R.all_sector_drill(report_slice(spark, root, settings), settings.sectors)


def sector_rollup_job(spark, root, settings: ReportSettings = DEFAULT_REPORT) -> DataFrame:
    """Quote, sector and overall levels of the six measures in one table."""
    return R.sector_rollup(report_slice(spark, root, settings))


def sector_daily_summary_job(spark, root, start: str = "2021-01-01", end: str = "2021-12-31") -> DataFrame:
    """Six measures per sector and session date over a range: the flagship
    report as a daily time series."""
    parse_range(start, end)
    bars = date_range_filter(BarTables(spark, root).history, start, end)
    return R.summarize(bars.withColumn("date", trade_date("trade_ts")), ["sector", "date"])


def sector_quote_measures_job(spark, root) -> DataFrame:
    """Lifetime per-(sector, quote) partial aggregate of the whole history."""
    return R.quote_measure_parts(BarTables(spark, root).history)


def date_range_filter_job(spark, root, start: str = "2020-01-01", end: str = "2020-02-01") -> DataFrame:
    """Stored bars with session dates in an inclusive range."""
    parse_range(start, end)
    return date_range_filter(BarTables(spark, root).history, start, end)


def sector_filter_job(spark, root, settings: ReportSettings = DEFAULT_REPORT) -> DataFrame:
    """In-range stored bars of the drill sector."""
    return sector_filter(report_slice(spark, root, settings), settings.drill_sector)


def sector_quote_filter_job(spark, root, settings: ReportSettings = DEFAULT_REPORT) -> DataFrame:
    """In-range stored bars of the drill sector and ticker."""
    return sector_quote_filter(
        report_slice(spark, root, settings), settings.drill_sector, settings.drill_quote
    )


# Report tables written by a report run, with the measure(s) each keeps.
REPORT_TABLES = {
    "sector_drill": MEASURE_COLUMNS,
    "sector_avg_split_drill": ["avg_stock_splits"],
    "sector_max_volume_drill": ["max_volume"],
    "sector_max_dividends_drill": ["max_dividends"],
    "sector_max_splits_drill": ["max_stock_split"],
    "sector_min_volume_drill": ["min_volume"],
    "sector_min_dividends_drill": ["min_dividends"],
}


TableWriter = Callable[[DataFrame, str], None]


def parquet_tables(folder: str) -> TableWriter:
    """A report-table writer that replaces ``folder/<table>`` as Parquet."""

    def publish(df: DataFrame, table: str) -> None:
        write_table(df, os.path.join(folder, table))

    return publish


def run_report(
    spark: SparkSession,
    root: str,
    out: str,
    settings: ReportSettings = DEFAULT_REPORT,
    *,
    publish: TableWriter | None = None,
    show_summary: bool = True,
    history: DataFrame | None = None,
) -> DataFrame:
    """Report run over one date range of ``history``, by default the deployment's.

    The range is scanned once into per-(sector, quote) partial aggregates,
    staged under ``out/_parts``; the per-sector summary (printed) and the
    nine report tables are small rollups and projections of that table.
    ``publish(df, table)`` replaces each table whole: Parquet folders under
    ``out`` by default, or e.g. relational tables through
    :func:`marketlens.sinks.jdbc.replace_table`. Every table holds all
    requested sectors, so no sector overwrites another: ``sector_drill`` and
    the six single-measure drills (with a sector column),
    ``sector_quote_summary`` and ``sector_quote_det`` for the drill ticker.
    Returns the sector drill table as staged.
    """
    parse_range(settings.start, settings.end)
    publish = publish or parquet_tables(out)
    bars = date_range_filter(BarTables(spark, root).history if history is None else history, settings.start, settings.end)
    parts_path = write_table(R.quote_measure_parts(bars), os.path.join(out, "_parts"))
    parts = spark.read.parquet(parts_path)
    if show_summary:
        R.rollup_measures(parts, ["sector"]).orderBy("sector").show(truncate=False)
    wanted = sectors_filter(parts, settings.sectors)
    drill_path = write_table(R.rollup_measures(wanted, ["sector", "quote"]), os.path.join(out, "_drill"))
    drill = spark.read.parquet(drill_path)
    for table, measures in REPORT_TABLES.items():
        publish(drill.select("sector", "quote", *measures), table)
    one = parts.where(
        (F.col("sector") == settings.drill_sector) & (F.col("quote") == settings.drill_quote)
    )
    publish(R.rollup_measures(one, ["quote"]), "sector_quote_summary")
    publish(R.quote_detail(bars, settings.drill_sector, settings.drill_quote), "sector_quote_det")
    return drill.select("sector", "quote", *MEASURE_COLUMNS)


def read_report_tables(spark: SparkSession, folder: str, settings: ReportSettings) -> DataFrame:
    """The nine tables of a report run in one, named by ``report_table``.

    Every row has its sector and quote; columns that a table lacks are null.
    """
    one = {"sector": F.lit(settings.drill_sector), "quote": F.lit(settings.drill_quote)}
    found = None
    for name in [*REPORT_TABLES, "sector_quote_summary", "sector_quote_det"]:
        rows = spark.read.parquet(os.path.join(folder, name)).withColumn("report_table", F.lit(name))
        rows = rows if name in REPORT_TABLES else rows.withColumns(one)
        found = rows if found is None else found.unionByName(rows, allowMissingColumns=True)
    return found.select("report_table", "sector", "quote", *MEASURE_COLUMNS, "stock_splits", "volume", "dividends")


def report_run_job(spark, root, settings: ReportSettings = DEFAULT_REPORT) -> DataFrame:
    """Configured report run into a fresh output folder."""
    return run_report(spark, root, work_dir(spark, "report_run"), settings)


def adhoc_report(
    feed: DataFrame, securities: DataFrame, settings: AdhocSettings = AdhocSettings()
) -> DataFrame:
    """Per-sector summary straight from fetched histories of a sector
    universe, storing nothing.

    The universe is the directory tickers of the requested sectors, tagged
    with their sector. Each ticker's history is its fetched rows; per
    session the latest fetch counts and NaN counts as NULL. Fetched rows are
    cut to the range and the universe before the per-session choice, so the
    shuffle carries only rows that can count.
    """
    universe = securities.where(F.col("sector").isin(list(settings.sectors))).select(
        F.col("quote").alias("ticker"), "sector"
    )
    rows = date_range_filter(feed, settings.start, settings.end).withColumn(
        "ticker", ticker("quote")
    ).withColumn("date", trade_date("trade_ts"))
    rows = rows.join(universe, "ticker")
    values = ["volume", "dividends", "stock_splits"]
    picked = pick_by_order(rows, ["sector", "ticker", "date"], FETCH_ORDER, values)
    clean = picked.select(
        "sector",
        nan_to_null("volume").alias("volume"),
        nan_to_null("dividends").alias("dividends"),
        nan_to_null("stock_splits").alias("stock_splits"),
    )
    out = R.summarize(clean, ["sector"])
    return out.select(
        "sector",
        "avg_stock_splits",
        F.col("max_volume").cast("bigint").alias("max_volume"),
        "max_dividends",
        "max_stock_split",
        F.col("min_volume").cast("bigint").alias("min_volume"),
        "min_dividends",
    )


def adhoc_report_job(spark, root) -> DataFrame:
    """Ad-hoc sector summary for the configured universe and range."""
    t = BarTables(spark, root)
    return adhoc_report(t.feed, t.securities)


# ---------------------------------------------------------------- the same results in SQL

_IN_REPORT_RANGE = "CAST(trade_ts AS DATE) BETWEEN DATE '2021-03-03' AND DATE '2021-03-05'"
_SIX = """avg(stock_splits) AS avg_stock_splits, max(volume) AS max_volume,
       max(dividends) AS max_dividends, max(stock_splits) AS max_stock_split,
       min(volume) AS min_volume, min(dividends) AS min_dividends"""

SECTOR_SUMMARY_SQL = f"""
SELECT sector, {_SIX}
FROM bar_history WHERE {_IN_REPORT_RANGE}
GROUP BY sector
"""

SECTOR_DRILL_SQL = f"""
SELECT quote, {_SIX}
FROM bar_history WHERE {_IN_REPORT_RANGE} AND sector = 'Technology'
GROUP BY quote
"""

SECTOR_AVG_SPLITS_SQL = f"""
SELECT quote, avg(stock_splits) AS avg_stock_splits
FROM bar_history WHERE {_IN_REPORT_RANGE} AND sector = 'Technology'
GROUP BY quote
"""

SECTOR_MAX_VOLUME_SQL = f"""
SELECT quote, max(volume) AS max_volume
FROM bar_history WHERE {_IN_REPORT_RANGE} AND sector = 'Technology'
GROUP BY quote
"""

SECTOR_MAX_DIVIDENDS_SQL = f"""
SELECT quote, max(dividends) AS max_dividends
FROM bar_history WHERE {_IN_REPORT_RANGE} AND sector = 'Technology'
GROUP BY quote
"""

SECTOR_MAX_SPLITS_SQL = f"""
SELECT quote, max(stock_splits) AS max_stock_split
FROM bar_history WHERE {_IN_REPORT_RANGE} AND sector = 'Technology'
GROUP BY quote
"""

SECTOR_MIN_VOLUME_SQL = f"""
SELECT quote, min(volume) AS min_volume
FROM bar_history WHERE {_IN_REPORT_RANGE} AND sector = 'Technology'
GROUP BY quote
"""

SECTOR_MIN_DIVIDENDS_SQL = f"""
SELECT quote, min(dividends) AS min_dividends
FROM bar_history WHERE {_IN_REPORT_RANGE} AND sector = 'Technology'
GROUP BY quote
"""

QUOTE_SUMMARY_SQL = f"""
SELECT quote, {_SIX}
FROM bar_history
WHERE {_IN_REPORT_RANGE} AND sector = 'Technology' AND quote = 'FYYB'
GROUP BY quote
"""

QUOTE_DETAIL_SQL = f"""
SELECT stock_splits, volume, dividends
FROM bar_history
WHERE {_IN_REPORT_RANGE} AND sector = 'Technology' AND quote = 'FYYB'
"""

ALL_SECTOR_DRILL_SQL = f"""
SELECT sector, quote, {_SIX}
FROM bar_history
WHERE {_IN_REPORT_RANGE} AND sector IN ('Technology', 'Healthcare')
GROUP BY sector, quote
"""

SECTOR_ROLLUP_SQL = f"""
SELECT 'quote' AS level, sector, quote, {_SIX}
FROM bar_history WHERE {_IN_REPORT_RANGE} GROUP BY sector, quote
UNION ALL
SELECT 'sector' AS level, sector, NULL AS quote, {_SIX}
FROM bar_history WHERE {_IN_REPORT_RANGE} GROUP BY sector
UNION ALL
SELECT 'all' AS level, NULL AS sector, NULL AS quote, {_SIX}
FROM bar_history WHERE {_IN_REPORT_RANGE}
HAVING count(*) > 0
"""

SECTOR_QUOTE_MEASURES_SQL = """
SELECT sector, quote, count(*) AS n_rows, count(stock_splits) AS n_split_values,
       sum(stock_splits) AS sum_stock_splits, max(volume) AS max_volume,
       min(volume) AS min_volume, max(dividends) AS max_dividends,
       min(dividends) AS min_dividends, max(stock_splits) AS max_stock_split
FROM bar_history
GROUP BY sector, quote
"""

DATE_RANGE_FILTER_SQL = """
SELECT * FROM bar_history
WHERE CAST(trade_ts AS DATE) BETWEEN DATE '2020-01-01' AND DATE '2020-02-01'
"""

SECTOR_FILTER_SQL = f"""
SELECT * FROM bar_history WHERE {_IN_REPORT_RANGE} AND sector = 'Technology'
"""

SECTOR_QUOTE_FILTER_SQL = f"""
SELECT * FROM bar_history
WHERE {_IN_REPORT_RANGE} AND sector = 'Technology' AND quote = 'FYYB'
"""

REPORT_RUN_SQL = ALL_SECTOR_DRILL_SQL

ADHOC_REPORT_SQL = """
WITH u AS (SELECT quote AS ticker, sector FROM securities WHERE sector IN ('Technology', 'Healthcare')),
f AS (SELECT f.*, u.sector, upper(trim(f.quote)) AS ticker, CAST(f.trade_ts AS DATE) AS date
      FROM bar_feed f JOIN u ON u.ticker = upper(trim(f.quote))
      WHERE CAST(f.trade_ts AS DATE) BETWEEN DATE '2020-01-01' AND DATE '2020-02-01'),
r AS (SELECT *, row_number() OVER (PARTITION BY sector, ticker, date ORDER BY fetched_at DESC,
                                   request_id DESC, trade_ts DESC, quote DESC) AS rn FROM f),
c AS (SELECT sector,
             CASE WHEN CAST(volume AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE volume END AS volume,
             CASE WHEN CAST(dividends AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE dividends END AS dividends,
             CASE WHEN CAST(stock_splits AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE stock_splits END
               AS stock_splits
      FROM r WHERE rn = 1)
SELECT sector, avg(stock_splits) AS avg_stock_splits, CAST(max(volume) AS BIGINT) AS max_volume,
       max(dividends) AS max_dividends, max(stock_splits) AS max_stock_split,
       CAST(min(volume) AS BIGINT) AS min_volume, min(dividends) AS min_dividends
FROM c GROUP BY sector
"""

SECTOR_DAILY_SUMMARY_SQL = f"""
SELECT sector, CAST(trade_ts AS DATE) AS date, {_SIX}
FROM bar_history
WHERE CAST(trade_ts AS DATE) BETWEEN DATE '2021-01-01' AND DATE '2021-12-31'
GROUP BY sector, CAST(trade_ts AS DATE)
"""
