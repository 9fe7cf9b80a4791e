"""Wide multi-ticker downloads: reshaping to long bars and gap counting.

A download row holds one element per requested ticker; a ticker that did not
trade that day (not yet listed, delisted, halted, unknown) has NaN in all
six values. Reshaping uses ``inline`` over the element array, which keeps
each element's own fields and never invents values for gaps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.bars import is_missing, nan_to_null, trade_date

PANEL_VALUES = ["open", "high", "low", "close", "adj_close", "volume"]


def _is_gap() -> Column:
    cond = F.lit(True)
    for c in PANEL_VALUES:
        cond = cond & is_missing(c)
    return cond


def panel_elements(panels: DataFrame) -> DataFrame:
    """One row per (download row, element) with ``date`` and ``gap`` flags."""
    return panels.select(
        "request_id", trade_date("row_ts").alias("date"), F.inline("tickers")
    ).withColumn("gap", _is_gap())


def panel_to_long(panels: DataFrame) -> DataFrame:
    """One bar per request, ticker and date; gap elements give no row and
    NaN values become NULL. Volume stays as delivered (a double)."""
    return panel_elements(panels).where(~F.col("gap")).select(
        "request_id", "date", "quote", *[nan_to_null(c).alias(c) for c in PANEL_VALUES]
    )


def panel_gaps(panels: DataFrame) -> DataFrame:
    """Traded and missing days of every ticker group in every download."""
    elements = panel_elements(panels)
    return elements.groupBy("request_id", "quote").agg(
        F.count(F.when(~F.col("gap"), F.lit(1))).alias("bar_days"),
        F.count(F.when(F.col("gap"), F.lit(1))).alias("gap_days"),
        F.min(F.when(~F.col("gap"), F.col("date"))).alias("first_bar_date"),
    )
