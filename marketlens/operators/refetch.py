"""Planning the next fetches: sessions that no stored or downloaded bar covers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.bars import feed_row_valid, ticker, trade_date
from marketlens.operators.joins import attach_small
from marketlens.session import checkpoint_root


def held_sessions(history: DataFrame, feed: DataFrame, panels: DataFrame) -> DataFrame:
    """Distinct (``ticker``, ``date``) with a bar: all stored rows, and the valid
    rows of fetches and wide downloads."""
    key = [ticker("quote").alias("ticker"), trade_date("trade_ts").alias("date")]
    elements = panels.select(F.col("row_ts").alias("trade_ts"), F.inline("tickers"))
    parts = [df.select(*key).distinct() for df in (history, feed.where(feed_row_valid()), elements.where(feed_row_valid()))]
    return parts[0].union(parts[1]).union(parts[2]).distinct()


def refetch_plan(securities: DataFrame, history: DataFrame, feed: DataFrame, panels: DataFrame) -> DataFrame:
    """Unbroken runs of sessions that a directory ticker lacks.

    A session is a day on which any ticker has a bar. A ticker expects every
    session from its listing (or its first bar) to its delisting (or the last
    session). Sessions are numbered, so a run is a step of more than one between
    neighbouring held sessions, the bounds of the expected range counting as held.
    The large tables are reduced to distinct (ticker, day) keys once and
    checkpointed; the windows run over these.
    """
    checkpoint_root(history.sparkSession)
    held = held_sessions(history, feed, panels).checkpoint()
    sessions = held.select("date").distinct()
    in_order = Window.orderBy("date")  # one row per calendar day
    calendar = sessions.select("date", F.row_number().over(in_order).alias("idx"), F.lead("date").over(in_order).alias("next"))
    # The number of the last session on or before each day, for every day of the calendar.
    until = F.coalesce(F.date_sub("next", 1), F.col("date"))
    numbered = calendar.select(F.explode(F.sequence("date", until)).alias("day"), "idx")
    (last,) = sessions.agg(F.max("date")).first()
    last = F.lit(last).cast("date")

    def number(df: DataFrame, day: Column, name: str) -> DataFrame:
        """Add the number of the last session on or before ``day``; 0 before the first."""
        found = numbered.select(F.col("day").alias("_day"), F.col("idx").alias(name))
        joined = attach_small(df.withColumn("_day", F.least(day, last)), found, "_day", bounded=True)
        return joined.withColumn(name, F.coalesce(name, F.lit(0))).drop("_day")

    first_held = held.groupBy(F.col("ticker").alias("quote")).agg(F.min("date").alias("first_held"))
    listed = attach_small(securities.select("quote", "listed_on", "delisted_on"), first_held, "quote")
    listed = listed.withColumn("start", F.coalesce("listed_on", "first_held")).where(F.col("start").isNotNull())
    expected = number(listed, F.date_sub("start", 1), "before")
    expected = number(expected, F.coalesce("delisted_on", last), "through").where(F.col("through") > F.col("before"))

    bars = attach_small(held.withColumnRenamed("ticker", "quote"), calendar.select("date", "idx"), "date", "inner", bounded=True)
    inside = bars.join(expected.select("quote", "before", "through"), "quote").where("idx > before AND idx <= through")
    marks = inside.select("quote", "idx").union(expected.select("quote", "before")).union(
        expected.select("quote", F.col("through") + 1))
    steps = marks.withColumn("held", F.lag("idx").over(Window.partitionBy("quote").orderBy("idx")))
    runs = steps.where(F.col("idx") - F.col("held") > 1).select(
        "quote", (F.col("held") + 1).alias("_from"), (F.col("idx") - 1).alias("_to"))
    for bound, name in (("_from", "first_missing"), ("_to", "last_missing")):
        runs = attach_small(runs, calendar.select(F.col("idx").alias(bound), F.col("date").alias(name)), bound, bounded=True)
    return runs.select("quote", "first_missing", "last_missing", (F.col("_to") - F.col("_from") + 1).cast("bigint").alias("sessions"))
