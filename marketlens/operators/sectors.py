"""The sector that a ticker had on a date, learned from the stored history.

Every stored day says under which sector its ticker was filed. Days in a row with the
same sector make one stretch, so a ticker has as many stretches as it had
reclassifications, plus one. They travel as one list per ticker: a bar finds its
ticker's list with one equality join and its stretch within the list, and dates never
meet intervals in the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.bars import ticker, trade_date
from marketlens.operators.history import keyed
from marketlens.operators.joins import attach_small


def sector_stretches(history: DataFrame) -> DataFrame:
    """``ticker``, ``since`` and ``sector``: where each stretch of one sector starts.

    Of several sectors stored for one day, the greatest counts. Days without a sector
    are skipped, so they end no stretch. A sector that returns begins a new one.
    """
    known = keyed(history, normalize=True).where(F.col("sector").isNotNull())
    days = known.groupBy("ticker", "date").agg(F.max("sector").alias("sector"))
    before = F.lag("sector").over(Window.partitionBy("ticker").orderBy("date"))
    changed = days.withColumn("changed", F.coalesce(F.col("sector") != before, F.lit(True)))
    return changed.where("changed").select("ticker", F.col("date").alias("since"), "sector")


def with_sector_as_of(bars: DataFrame, history: DataFrame) -> DataFrame:
    """``bars`` with the ``sector`` valid on each session date, and ``sector_since``.

    Both are null before the ticker's first known sector. Columns of these names in
    ``bars`` give way; its rows and other columns stay as they are.
    """
    stretches = sector_stretches(history).groupBy(F.col("ticker").alias("_ticker")).agg(
        F.collect_list(F.struct("since", "sector")).alias("_stretches"))
    kept = [c for c in bars.columns if c not in ("sector", "sector_since")]
    dated = bars.select(*kept, ticker("quote").alias("_ticker"), trade_date("trade_ts").alias("_date"))
    begun = F.filter("_stretches", lambda s: s["since"] <= F.col("_date"))
    found = attach_small(dated, stretches, "_ticker").select(*kept, F.array_max(begun).alias("_valid"))
    return found.select(*kept, F.col("_valid.sector").alias("sector"), F.col("_valid.since").alias("sector_since"))
