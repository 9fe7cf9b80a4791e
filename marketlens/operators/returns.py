"""Price series of the stored history: trends, risk, sector returns and co-movement.

Only rows with a finite price above 0 count. Where a (quote, date) is stored
several times, the row with the greatest volume counts (NULLs lowest), then the
one with the greatest price. Every window runs over one row per ticker and day
or month, so its size is bounded by the calendar.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.bars import trade_date
from marketlens.operators.joins import attach_small


def _priced(history: DataFrame, price: str) -> DataFrame:
    """``quote``, ``date``, ``volume`` and ``price`` of the rows that have a price."""
    usable = (F.col(price) > 0) & (F.col(price) < F.lit(math.inf))  # NaN sorts above infinity
    return history.where(usable).select("quote", trade_date("trade_ts").alias("date"), "volume", F.col(price).alias("price"))


def daily_prices(history: DataFrame, price: str) -> DataFrame:
    """One ``price`` per (quote, date)."""
    best = F.max(F.struct("volume", "price"))["price"]
    return _priced(history, price).groupBy("quote", "date").agg(best.alias("price"))


def _change() -> Column:
    """Change of the price against the ticker's previous day."""
    return F.col("price") / F.lag("price").over(Window.partitionBy("quote").orderBy("date")) - 1


def moving_averages(history: DataFrame, short: int = 50, long: int = 200, risk_days: int = 20) -> DataFrame:
    """Average closes over the latest ``short`` and ``long`` stored sessions of each
    ticker, and the standard deviation of its latest ``risk_days`` daily returns.

    A measure is null until the ticker has enough sessions for it.
    """
    days = daily_prices(history, "close").withColumn("change", _change())

    def latest(measure, column: str, n: int) -> Column:
        frame = Window.partitionBy("quote").orderBy("date").rowsBetween(1 - n, 0)
        return F.when(F.count(column).over(frame) == n, measure(column).over(frame))

    return days.select(
        "quote",
        "date",
        F.col("price").alias("close"),
        latest(F.avg, "price", short).alias(f"avg_{short}"),
        latest(F.avg, "price", long).alias(f"avg_{long}"),
        latest(F.stddev_samp, "change", risk_days).alias(f"volatility_{risk_days}"),
    )


def _with_sector(rows: DataFrame, securities: DataFrame) -> DataFrame:
    return attach_small(rows, securities.select("quote", "sector"), "quote")


def sector_monthly_returns(history: DataFrame, securities: DataFrame) -> DataFrame:
    """Mean total return of each sector's tickers per calendar month.

    A ticker's return compares its last adjusted close of the month with that of
    the month directly before; without the latter it has none. Tickers weigh the same.
    """
    last = F.max(F.struct("date", "volume", "price"))["price"]
    months = _priced(history, "adj_close").groupBy("quote", F.trunc("date", "month").alias("month")).agg(last.alias("price"))
    by_month = Window.partitionBy("quote").orderBy("month")
    follows = F.lag("month").over(by_month) == F.add_months("month", -1)
    changes = months.withColumn("change", F.when(follows, F.col("price") / F.lag("price").over(by_month) - 1))
    return (
        _with_sector(changes.where(F.col("change").isNotNull()), securities)
        .groupBy("sector", "month")
        .agg(F.avg("change").alias("avg_return"), F.count(F.lit(1)).alias("tickers"))
    )


def _days(tickers: pa.StructArray) -> np.ndarray:
    return tickers.field("series").flatten().field("date").cast(pa.int32()).to_numpy()


def _grid(tickers: pa.StructArray, days: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Returns by ticker and day, the same less the ticker's mean, and 1 where there is a return."""
    series = tickers.field("series")
    rows = np.repeat(np.arange(len(tickers)), series.value_lengths())
    change = series.flatten().field("change").to_numpy()
    raw, centred, held = np.zeros((3, len(tickers), len(days)))
    at = rows, np.searchsorted(days, _days(tickers))
    raw[at], held[at] = change, 1
    centred[at] = change - (np.bincount(rows, change) / np.bincount(rows))[rows]
    return raw, centred, held


def _exact(x: np.ndarray, y: np.ndarray) -> float | None:
    """Correlation of two series, null if one of them is constant."""
    if x.min() == x.max() or y.min() == y.max():
        return None
    x, y = x - x.mean(), y - y.mean()
    return float((x * y).sum() / np.sqrt((x * x).sum()) / np.sqrt((y * y).sum()))


def _correlated(pairs: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums over shared days of all tickers of two blocks at once, as products of matrices."""
    for batch in pairs:
        for sector, same, a, b in zip(batch["sector"], batch["same"].to_pylist(), batch["a"], batch["b"]):
            a, b = a.values, b.values
            days = np.union1d(_days(a), _days(b))
            names_a, names_b = (np.array(t.field("quote").to_pylist(), object) for t in (a, b))
            with np.errstate(all="ignore"):
                (raw_x, x, in_x), (raw_y, y, in_y) = _grid(a, days), _grid(b, days)
                n, sum_x, sum_y = in_x @ in_y.T, x @ in_y.T, in_x @ y.T
                square_x, square_y = n * ((x * x) @ in_y.T), n * (in_x @ (y * y).T)
                var_x, var_y = square_x - sum_x**2, square_y - sum_y**2
                found = (n * (x @ y.T) - sum_x * sum_y) / np.sqrt(var_x) / np.sqrt(var_y)
                # Where little is left of the squares, the returns may be equal and rounding would count.
                sure = (var_x > 1e-6 * square_x) & (var_y > 1e-6 * square_y) & np.isfinite(found)
                i, j = np.nonzero((n > 0) & (names_a[:, None] < names_b if same else names_a[:, None] != names_b))
                values, null = found[i, j], n[i, j] == 1
                for at in np.flatnonzero(~sure[i, j] & ~null):
                    shared = (in_x[i[at]] * in_y[j[at]]) > 0
                    exact = _exact(raw_x[i[at], shared], raw_y[j[at], shared])
                    values[at], null[at] = (0, True) if exact is None else (exact, False)
            one, other = names_a[i], names_b[j]
            yield pa.record_batch({
                "sector": pa.repeat(sector, len(i)), "quote_a": pa.array(np.where(one < other, one, other), pa.string()),
                "quote_b": pa.array(np.where(one < other, other, one), pa.string()),
                "days": n[i, j].astype(np.int64), "correlation": pa.array(values, mask=null)})


def return_correlation(history: DataFrame, securities: DataFrame, block: int = 128) -> DataFrame:
    """Correlation of daily total returns for every pair of tickers of a sector.

    Each ticker's returns are one row, and about ``block`` tickers of a sector make a
    block. Pairs of blocks are spread over the tasks and give the moments of all their
    pairs by products of matrices, so no row is made for a pair and day. The correlation
    is null for one shared day or where a ticker's returns are all equal.
    """
    changes = daily_prices(history, "adj_close").withColumn("change", _change()).where(F.col("change").isNotNull())
    one = _with_sector(changes.select("quote", "date", "change"), securities)
    series = one.groupBy("sector", "quote").agg(F.collect_list(F.struct("date", "change")).alias("series")).checkpoint()
    largest = series.groupBy("sector").count().agg(F.max("count")).first()[0] or 0
    place = F.pmod(F.xxhash64("quote"), F.lit(max(1, -(-largest // block))))
    blocks = series.groupBy("sector", place.alias("place")).agg(F.collect_list(F.struct("quote", "series")).alias("a")).coalesce(16)
    others = blocks.toDF("_sector", "_place", "b")
    met = F.col("sector").eqNullSafe(F.col("_sector")) & (F.col("place") <= F.col("_place"))
    # This join reads the shuffled blocks again for each pair and copies none.
    pairs = blocks.hint("shuffle_replicate_nl").join(others, met).select("sector", (F.col("place") == F.col("_place")).alias("same"), "a", "b")
    return pairs.mapInArrow(_correlated, "sector string, quote_a string, quote_b string, days long, correlation double")
