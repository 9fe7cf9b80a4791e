"""Report aggregates of the drill hierarchy: all sectors, one sector, one ticker.

One measure set (see :mod:`marketlens.functions.measures`) and one
``summarize`` cover every report. The drill reports that a report run needs
together are derived from a single per-(sector, quote) partial aggregate,
so the bars are scanned once and each further table is a small rollup.

Aggregation is partial then final (map-side combine), so a sector holding a
third of all rows still sends only one partial row per map task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.measures import (
    MEASURE_COLUMNS,
    measure_parts,
    measures_from_parts,
    merged_parts,
    six_measures,
)
from marketlens.operators.filters import (
    sector_filter,
    sector_quote_filter,
    sectors_filter,
)

# Single-measure drills: report name -> the one measure it keeps.
SINGLE_MEASURE_DRILLS = {
    "sector_avg_splits": "avg_stock_splits",
    "sector_max_volume": "max_volume",
    "sector_max_dividends": "max_dividends",
    "sector_max_splits": "max_stock_split",
    "sector_min_volume": "min_volume",
    "sector_min_dividends": "min_dividends",
}


def summarize(bars: DataFrame, by: Sequence[str]) -> DataFrame:
    """The six measures per group of ``by`` columns, over every row."""
    return bars.groupBy(*by).agg(*six_measures()).select(*by, *MEASURE_COLUMNS)


def sector_summary(bars: DataFrame) -> DataFrame:
    """Six measures per stored sector; a NULL sector is its own group."""
    return summarize(bars, ["sector"])


def sector_drill(bars: DataFrame, sector: str) -> DataFrame:
    """Six measures per ticker within one sector (no sector column)."""
    return summarize(sector_filter(bars, sector), ["quote"])


def single_measure_drill(bars: DataFrame, sector: str, measure: str) -> DataFrame:
    """One measure per ticker within one sector: ``quote`` and ``measure``."""
    if measure not in MEASURE_COLUMNS:
        raise ValueError(f"unknown measure {measure!r}; expected one of {MEASURE_COLUMNS}")
    return sector_drill(bars, sector).select("quote", measure)


def quote_summary(bars: DataFrame, sector: str, quote: str) -> DataFrame:
    """Six measures for one ticker filed under one sector; zero rows or one."""
    return summarize(sector_quote_filter(bars, sector, quote), ["quote"])


def quote_detail(bars: DataFrame, sector: str, quote: str) -> DataFrame:
    """Per-row splits, volume and dividends of one ticker in one sector."""
    return sector_quote_filter(bars, sector, quote).select(
        "stock_splits", "volume", "dividends"
    )


def all_sector_drill(bars: DataFrame, sectors: Iterable[str]) -> DataFrame:
    """Six measures per (sector, quote) for several sectors in one table."""
    return summarize(sectors_filter(bars, sectors), ["sector", "quote"])


def quote_measure_parts(bars: DataFrame) -> DataFrame:
    """Per-(sector, quote) partial aggregate: counts, sums, minima, maxima.

    Coarser reports merge these rows exactly; the average split of any
    rollup is ``sum(sum_stock_splits) / sum(n_split_values)``.
    """
    return bars.groupBy("sector", "quote").agg(*measure_parts())


def rollup_measures(parts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Six measures per ``by`` group from per-(sector, quote) partial rows."""
    merged = parts.groupBy(*by).agg(*merged_parts())
    return merged.select(*by, *measures_from_parts())


def sector_rollup(bars: DataFrame) -> DataFrame:
    """Drill hierarchy in one result: levels ``quote``, ``sector`` and ``all``.

    The bars are reduced once to per-(sector, quote) partial rows; the
    grouping-sets rollup then runs over that small table, so the row
    expansion of ``rollup`` never touches the raw bars. ``grouping()`` tells
    a NULL stored sector apart from a subtotal row.
    """
    agg = quote_measure_parts(bars).rollup("sector", "quote").agg(
        *merged_parts(),
        F.grouping("sector").alias("_gs"),
        F.grouping("quote").alias("_gq"),
    )
    level = (
        F.when(F.col("_gs") == 1, F.lit("all"))
        .when(F.col("_gq") == 1, F.lit("sector"))
        .otherwise(F.lit("quote"))
    )
    return agg.select(level.alias("level"), "sector", "quote", *measures_from_parts())
