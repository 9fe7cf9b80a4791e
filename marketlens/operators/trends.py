"""Trend rules, drawdowns and dividend yields of every ticker.

Prices are adjusted closes, one per ticker and day, as
:func:`marketlens.operators.returns.daily_prices` chooses them. Windows run over one row
per ticker and day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.bars import nan_to_null, trade_date
from marketlens.operators.returns import daily_prices


def crossover_backtest(
    history: DataFrame, short: Sequence[int] = (10, 20, 50), long: Sequence[int] = (100, 200), margin: float = 1e-9
) -> DataFrame:
    """What holding a ticker only while its short average is above its long one earned.

    One row per ticker and pair of lengths with at least one test date: a date with a
    full long average and a next date. ``rule_growth`` multiplies the price changes from
    held dates to the next, ``hold_growth`` those of all test dates. An average counts as
    above only beyond ``margin``, so that rounding decides nothing.
    """
    by_date = Window.partitionBy("quote").orderBy("date")
    mean = lambda n: F.avg("price").over(by_date.rowsBetween(1 - n, 0))
    days = daily_prices(history, "adj_close").select(
        "quote", "date", "price", F.row_number().over(by_date).alias("day"), F.lead("price").over(by_date).alias("next"),
        *[mean(n).alias(f"mean_{n}") for n in sorted({*short, *long})])
    rules = F.array(*[
        F.struct(F.lit(a).alias("short_days"), F.lit(b).alias("long_days"),
                 (F.col(f"mean_{a}") > (1 + margin) * F.col(f"mean_{b}")).alias("held"))
        for a in short for b in long])
    tests = days.where(F.col("next").isNotNull() & (F.col("day") >= min(long))).select(
        "quote", "date", "price", "next", "day", F.inline(rules)).where("day >= long_days")
    growth = F.log(F.col("next") / F.col("price"))
    return tests.groupBy("quote", "short_days", "long_days").agg(
        F.count("*").alias("test_days"),
        F.count_if("held").alias("held_days"),
        F.exp(F.coalesce(F.sum(F.when(F.col("held"), growth)), F.lit(0.0))).alias("rule_growth"),
        (F.max_by("next", "date") / F.min_by("price", "date")).alias("hold_growth"))


def drawdowns(history: DataFrame) -> DataFrame:
    """Each ticker's deepest fall from an earlier peak, and when it recovered.

    ``peak_date`` is the last date with the peak's price before ``trough_date``, the first
    with the deepest fall. A ticker that never fell has 0 and no dates.
    """
    by_date = Window.partitionBy("quote").orderBy("date")
    peaks = daily_prices(history, "adj_close").withColumn("peak", F.max("price").over(by_date))
    newest_first = Window.partitionBy("quote").orderBy(F.desc("date"))
    at_peak = F.when(F.col("price") == F.col("peak"), F.col("date"))
    days = peaks.select(
        "quote", "date", "price", "peak", (F.col("price") / F.col("peak") - 1).alias("fall"),
        F.last(at_peak, ignorenulls=True).over(by_date).alias("peak_date"),
        # The next date at or above this peak is the next one at its own peak. Newest first, the frame only grows.
        F.min(at_peak).over(newest_first.rowsBetween(Window.unboundedPreceding, -1)).alias("recovered_on"))
    deepest = F.min(F.struct("fall", F.col("date").alias("trough_date"), "peak_date", "recovered_on"))
    found = days.groupBy("quote").agg(deepest.alias("d"), F.max_by("fall", "date").alias("current_drawdown"))
    fell = F.col("d.fall") < 0
    return found.select(
        "quote", F.col("d.fall").alias("max_drawdown"),
        *[F.when(fell, F.col(f"d.{c}")).alias(c) for c in ("peak_date", "trough_date", "recovered_on")], "current_drawdown")


def dividend_yield(history: DataFrame) -> DataFrame:
    """Dividends of the past twelve months relative to the last price, by month.

    The window reaches back to the day after the same day of the year before. A day
    without a known dividend counts in ``unknown_days``.
    """
    close = F.max(F.struct("volume", "close"))["close"]
    daily = history.select(
        "quote", trade_date("trade_ts").alias("date"), "volume", nan_to_null("close").alias("close"),
        nan_to_null("dividends").alias("dividend"),
    ).groupBy("quote", "date").agg(close.alias("close"), F.max("dividend").alias("dividend"))
    # Days are numbered so that a date and the same day of the year before lie 372 apart, leap day or not.
    number = F.year("date") * 372 + F.month("date") * 31 + F.dayofmonth("date")
    numbered = daily.select("*", number.alias("number"))
    by_day = Window.partitionBy("quote").orderBy("number")
    past_year = by_day.rangeBetween(-371, 0)
    month = F.trunc("date", "month").cast("date")
    last = F.coalesce(F.trunc(F.lead("date").over(by_day), "month") != month, F.lit(True))
    days = numbered.select(
        "quote", month.alias("month"), "date", "close", last.alias("last"),
        F.sum("dividend").over(past_year).alias("dividends_12m"), F.count("*").over(past_year).alias("sessions"),
        F.count_if(F.col("dividend").isNull()).over(past_year).alias("unknown_days"))
    return days.where("last").select(
        "quote", "month", "date", "close", "dividends_12m", "sessions", "unknown_days",
        F.when(F.col("close") > 0, F.col("dividends_12m") / F.col("close")).alias("yield_12m"))
