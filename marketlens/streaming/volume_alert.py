"""Alerts while polls stream in: volume so far above a ticker's usual daily volume.

The stream carries only valid polls, with the columns that alerts need. Each micro-batch
keeps, per ticker and session, the earliest poll above the usual volume; merging keeps
the earliest of these. Batches, order and replays therefore make no difference to the
table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.operators.feed import valid_bars
from marketlens.operators.history import keyed
from marketlens.schema import FEED_SCHEMA
from marketlens.session import work_dir
from marketlens.sinks.files import write_table
from marketlens.sources.tables import BarTables
from marketlens.streaming.jobs import DEFAULT_FILES_PER_TRIGGER
from marketlens.streaming.merge_table import read_landed_stream, read_partials, run_merge_stream


def usual_volumes(history: DataFrame, days: int = 20) -> DataFrame:
    """``usual_volume`` per (``ticker``, ``date``): the mean volume of the latest
    ``days`` stored dates up to and including this one."""
    daily = keyed(history, normalize=True).where(F.col("volume").isNotNull()).groupBy("ticker", "date").agg(
        F.max("volume").alias("volume"))
    latest = Window.partitionBy("ticker").orderBy("date").rowsBetween(1 - days, 0)
    return daily.select("ticker", "date", F.avg("volume").over(latest).alias("usual_volume"))


def usual_before(sessions: DataFrame, usual: DataFrame) -> DataFrame:
    """``sessions`` (``ticker``, ``date``) with the usual volume of the latest
    earlier stored date; sessions without one are left out."""
    stored = usual.join(sessions.select("ticker").distinct(), "ticker", "left_semi").withColumn("stored", F.lit(1))
    asked = sessions.distinct().withColumns({"usual_volume": F.lit(None).cast("double"), "stored": F.lit(0)})
    so_far = Window.partitionBy("ticker").orderBy("date", "stored")  # a session comes before its own stored bar
    found = stored.unionByName(asked).withColumn("usual_volume", F.last("usual_volume", ignorenulls=True).over(so_far))
    return found.where((F.col("stored") == 0) & F.col("usual_volume").isNotNull()).drop("stored")


def first_alerts(parts: DataFrame) -> DataFrame:
    """The earliest alert of each session; of several at once, the greatest volume."""
    return parts.groupBy("ticker", "date").agg(F.min("alert").alias("alert"), F.first("usual_volume").alias("usual_volume"))


def polled_volumes(feed: DataFrame, poll_requests: DataFrame) -> DataFrame:
    """``ticker``, ``date``, ``fetched_at`` and ``volume`` of the fetched rows that are valid polls with a volume."""
    polls = valid_bars(feed.join(poll_requests, "request_id", "left_semi")).where(F.col("volume").isNotNull())
    return polls.select("ticker", "date", "fetched_at", "volume")


def alerts_partial(usual: DataFrame):
    """Reducer of a cached batch of :func:`polled_volumes` to its first alerts."""

    def reduce(polls: DataFrame) -> DataFrame:
        polls.count()  # fills the cache: the stages below start together, and each would read the files itself
        above = polls.join(usual_before(polls.select("ticker", "date"), usual), ["ticker", "date"]).where("volume > usual_volume")
        alert = F.struct("fetched_at", (-F.col("volume")).alias("minus_volume")).alias("alert")
        return first_alerts(above.select("ticker", "date", alert, "usual_volume"))

    return reduce


def start_volume_alerts(
    spark: SparkSession, source: str, load_requests: DataFrame, usual: DataFrame, table: str, checkpoint: str,
    *, max_files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER,
):
    """Start the alert stream over landed feed files; it resumes from ``checkpoint``."""
    polls = load_requests.where(F.col("fetch_kind") == "poll").select("request_id")
    stream = polled_volumes(read_landed_stream(spark, source, FEED_SCHEMA, max_files_per_trigger), polls)
    return run_merge_stream(stream, {"alerts": (table, alerts_partial(usual), first_alerts)}, checkpoint)


def read_volume_alerts(spark: SparkSession, table: str) -> DataFrame:
    """One row per ticker and session whose volume passed its usual volume."""
    return first_alerts(read_partials(spark, table)).select(
        F.col("ticker").alias("quote"),
        "date",
        F.col("alert.fetched_at").alias("alerted_at"),
        (-F.col("alert.minus_volume")).alias("volume"),
        "usual_volume",
    )


def stream_volume_alert_job(spark, root) -> DataFrame:
    """Volume alerts of the deployment's polls, streamed afresh."""
    base = work_dir(spark, "stream_volume_alert")
    t = BarTables(spark, root)
    usual = spark.read.parquet(write_table(usual_volumes(t.history), os.path.join(base, "usual_volumes")))
    table = os.path.join(base, "alerts")
    start_volume_alerts(
        spark, os.path.join(root, "bar_feed.parquet"), t.load_requests, usual, table, os.path.join(base, "checkpoint")
    ).awaitTermination()
    return read_volume_alerts(spark, table)


# The same result in SQL.
STREAM_VOLUME_ALERT_SQL = """
WITH d AS (SELECT upper(trim(quote)) AS ticker, CAST(trade_ts AS DATE) AS date, max(volume) AS volume
           FROM bar_history WHERE volume IS NOT NULL GROUP BY ALL),
p AS (SELECT upper(trim(quote)) AS ticker, CAST(trade_ts AS DATE) AS date, fetched_at, CAST(volume AS BIGINT) AS volume
      FROM bar_feed
      WHERE request_id IN (SELECT request_id FROM load_requests WHERE fetch_kind = 'poll')
        AND open < 'inf' AND high < 'inf' AND low < 'inf' AND close < 'inf' AND volume < 'inf' AND volume % 1 = 0),
k AS (SELECT DISTINCT ticker, date FROM p),
r AS (SELECT k.ticker, k.date, d.volume, row_number() OVER (PARTITION BY k.ticker, k.date ORDER BY d.date DESC) AS rn
      FROM k JOIN d ON d.ticker = k.ticker AND d.date < k.date),
u AS (SELECT ticker, date, avg(volume) AS usual_volume FROM r WHERE rn <= 20 GROUP BY ticker, date),
a AS (SELECT p.*, u.usual_volume, row_number() OVER (PARTITION BY p.ticker, p.date ORDER BY fetched_at, p.volume DESC) AS rn
      FROM p JOIN u ON u.ticker = p.ticker AND u.date = p.date WHERE p.volume > u.usual_volume)
SELECT ticker AS quote, date, fetched_at AS alerted_at, volume, usual_volume FROM a WHERE rn = 1
"""
