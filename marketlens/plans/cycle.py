"""One configured run from fetched data to a report.

The properties file names the tickers, the period, the snapshot folder and the
report dates. The loaded bars are appended to a history stored by year, and the
report reads that history, so only the folders of its years.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.config import LoadSettings, read_properties
from marketlens.functions.bars import ticker
from marketlens.operators import loads as L
from marketlens.operators.filters import date_range_filter
from marketlens.operators.joins import attach_small
from marketlens.operators.reports import sector_summary
from marketlens.plans.audits import VALID_FEED_SQL, sql_nan_to_null
from marketlens.plans.reports import REPORT_TABLES, read_report_tables, run_report
from marketlens.schema import LOADED_BAR_COLUMNS
from marketlens.session import work_dir
from marketlens.sinks.files import folder_exists, snapshot_path, write_csv_snapshot, write_history_by_year, write_table
from marketlens.sources.tables import BarTables


def configured_bars(feed: DataFrame, securities: DataFrame, load: LoadSettings) -> DataFrame:
    """The latest valid version of each session of the configured tickers.

    Period ``1d`` keeps each ticker's latest session only.
    """
    asked = feed.sparkSession.createDataFrame([(t,) for t in load.tickers], "_ticker string")
    rows = attach_small(feed.withColumn("_ticker", ticker("quote")), asked, "_ticker", "left_semi").drop("_ticker")
    bars = L.full_history_bars(rows, securities)
    if load.period == "max":
        return bars
    last = L.valid_bars(rows).groupBy(F.col("ticker").alias("quote")).agg(F.max("date").alias("date"))
    return bars.join(last, ["quote", "date"], "left_semi")


def load_configured(spark: SparkSession, root: str, load: LoadSettings, out: str, run_time: float | None = None) -> DataFrame:
    """Load what the settings name, append it to ``out/bar_history`` by year, and read that history.

    The snapshot is a CSV folder in ``out`` named by the configured prefix and the run
    time in seconds; an existing one is an error before any bar is read.
    """
    run_time = time.time() if run_time is None else run_time
    prefix = os.path.join(out, load.snapshot_prefix) if load.snapshot_prefix else None
    if prefix and folder_exists(spark, snapshot_path(prefix, run_time)):
        raise FileExistsError(snapshot_path(prefix, run_time))
    t = BarTables(spark, root)
    staged = write_table(configured_bars(t.feed, t.securities, load), os.path.join(work_dir(spark, "configured_cycle"), "batch"))
    batch = spark.read.parquet(staged)
    stored = write_history_by_year(L.as_history_rows(batch), os.path.join(out, "bar_history"), mode="append")
    if prefix:
        write_csv_snapshot(batch.select(*LOADED_BAR_COLUMNS), prefix, run_time)
    return spark.read.parquet(stored)


def run_configured_cycle(
    spark: SparkSession, root: str, config: str, out: str, run_time: float | None = None
) -> DataFrame:
    """Load, store and report as the properties file ``config`` says.

    Invalid settings and an existing snapshot are errors before any bar is read; see
    :func:`load_configured`. Prints and returns the six measures per sector over the
    report range.
    """
    load, report = read_properties(config)
    stored = load_configured(spark, root, load, out, run_time)
    summary = sector_summary(date_range_filter(stored, report.start, report.end))
    summary.orderBy("sector").show(truncate=False)
    return summary


def run_configured_report_tables(
    spark: SparkSession, root: str, config: str, out: str, run_time: float | None = None
) -> DataFrame:
    """Load and store as ``config`` says, then write all nine report tables from that history.

    The tables replace those in ``out/reports``. Prints the sector summary and returns
    the tables' rows as :func:`marketlens.plans.reports.read_report_tables` joins them.
    """
    load, report = read_properties(config)
    stored = load_configured(spark, root, load, out, run_time)
    folder = os.path.join(out, "reports")
    run_report(spark, root, folder, report, history=stored)
    return read_report_tables(spark, folder, report)


def configured_report_tables_job(spark, root, config: str) -> DataFrame:
    """Load, store and write all nine report tables from one properties file."""
    return run_configured_report_tables(spark, root, config, work_dir(spark, "configured_report_tables"))


def configured_cycle_job(spark, root, config: str) -> DataFrame:
    """Load, store and report from one properties file, into a fresh output folder."""
    return run_configured_cycle(spark, root, config, work_dir(spark, "configured_cycle"))


# The report over a history that holds every directory ticker, in SQL.
CONFIGURED_CYCLE_SQL = f"""
WITH l AS (SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC, request_id DESC,
                                        trade_ts DESC, quote DESC) AS rn
           FROM ({VALID_FEED_SQL}) WHERE date BETWEEN DATE '2021-03-03' AND DATE '2021-03-05'),
b AS (SELECT s.sector, l.vol AS volume, {sql_nan_to_null("l.dividends")} AS dividends,
             {sql_nan_to_null("l.stock_splits")} AS stock_splits
      FROM l JOIN securities s ON s.quote = l.ticker WHERE l.rn = 1)
SELECT sector, avg(stock_splits) AS avg_stock_splits, max(volume) AS max_volume, max(dividends) AS max_dividends,
       max(stock_splits) AS max_stock_split, min(volume) AS min_volume, min(dividends) AS min_dividends
FROM b GROUP BY sector
"""

# The nine report tables over such a history, for one ticker of the Energy sector, in SQL.
_MEASURES_SQL = {
    "avg_stock_splits": "avg(stock_splits)", "max_volume": "max(volume)", "max_dividends": "max(dividends)",
    "max_stock_split": "max(stock_splits)", "min_volume": "min(volume)", "min_dividends": "min(dividends)",
}


def _table_sql(name: str, measures: list[str], where: str = "true") -> str:
    columns = ", ".join(f"{sql if m in measures else 'NULL'} AS {m}" for m, sql in _MEASURES_SQL.items())
    return f"""SELECT '{name}' AS report_table, sector, quote, {columns},
       NULL AS stock_splits, NULL AS volume, NULL AS dividends FROM b WHERE {where} GROUP BY sector, quote"""


CONFIGURED_REPORT_TABLES_SQL = f"""
WITH l AS (SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC, request_id DESC,
                                        trade_ts DESC, quote DESC) AS rn
           FROM ({VALID_FEED_SQL}) WHERE date BETWEEN DATE '2021-03-03' AND DATE '2021-03-05'),
b AS (SELECT s.sector, s.quote, l.vol AS volume, {sql_nan_to_null("l.dividends")} AS dividends,
             {sql_nan_to_null("l.stock_splits")} AS stock_splits
      FROM l JOIN securities s ON s.quote = l.ticker WHERE l.rn = 1 AND s.sector IS NOT NULL)
{" UNION ALL ".join(_table_sql(name, measures) for name, measures in REPORT_TABLES.items())}
UNION ALL {_table_sql("sector_quote_summary", [*_MEASURES_SQL], "quote = 'HIBU'")}
UNION ALL SELECT 'sector_quote_det', sector, quote, NULL, NULL, NULL, NULL, NULL, NULL, stock_splits, volume, dividends
FROM b WHERE quote = 'HIBU'
"""
