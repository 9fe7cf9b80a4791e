"""Approximate statistics with bounded error and mergeable sketches.

Both aggregates keep a fixed-size sketch per group and merge sketches
map-side, so a group holding a third of all rows costs one sketch per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.bars import ticker, trade_date
from marketlens.operators.feed import with_reject_reason

# percentile_approx accuracy: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10000
# HLL sketch size (log2 of buckets): about 0.8% relative standard error;
# small groups are held as exact coupon lists.
HLL_LG_K = 14


def approx_volume_quantiles(history: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 99th percentile of daily volume per sector,
    with the exact count of rows that have a volume."""
    rows = history.where(F.col("volume").isNotNull())
    agg = rows.groupBy("sector").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("volume", [0.5, 0.99], accuracy).alias("q"),
    )
    return agg.select(
        "sector",
        "n",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p99"),
    )


def approx_distinct_quotes(feed: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated number of distinct tickers fetched per session date, with
    the exact number of valid rows."""
    valid = with_reject_reason(feed).where(F.col("reason").isNull())
    keyed = valid.select(ticker("quote").alias("ticker"), trade_date("trade_ts").alias("date"))
    agg = keyed.groupBy("date").agg(
        F.hll_sketch_agg("ticker", lg_k).alias("sketch"), F.count(F.lit(1)).alias("rows")
    )
    return agg.select("date", F.hll_sketch_estimate("sketch").alias("tickers"), "rows")
