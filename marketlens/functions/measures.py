"""The six report measures and their mergeable partial form.

Every report draws on the same six measures, in this order:

    avg_stock_splits  mean of non-NULL stock_splits (zero days included)
    max_volume        largest volume
    max_dividends     largest dividends
    max_stock_split   largest stock_splits
    min_volume        smallest volume
    min_dividends     smallest dividends

NULLs are ignored and an all-NULL group gives NULL. The average is carried as
a sum and a count in the partial form, so per-ticker results roll up to
sector and overall results exactly instead of averaging averages.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MEASURE_COLUMNS = [
    "avg_stock_splits",
    "max_volume",
    "max_dividends",
    "max_stock_split",
    "min_volume",
    "min_dividends",
]

PART_COLUMNS = [
    "n_rows",
    "n_split_values",
    "sum_stock_splits",
    "max_volume",
    "min_volume",
    "max_dividends",
    "min_dividends",
    "max_stock_split",
]


def six_measures() -> list[Column]:
    """Aggregate expressions for the six measures over bar rows."""
    return [
        F.avg("stock_splits").alias("avg_stock_splits"),
        F.max("volume").alias("max_volume"),
        F.max("dividends").alias("max_dividends"),
        F.max("stock_splits").alias("max_stock_split"),
        F.min("volume").alias("min_volume"),
        F.min("dividends").alias("min_dividends"),
    ]


def measure_parts() -> list[Column]:
    """Aggregate expressions for the mergeable partial form over bar rows."""
    return [
        F.count(F.lit(1)).alias("n_rows"),
        F.count("stock_splits").alias("n_split_values"),
        F.sum("stock_splits").alias("sum_stock_splits"),
        F.max("volume").alias("max_volume"),
        F.min("volume").alias("min_volume"),
        F.max("dividends").alias("max_dividends"),
        F.min("dividends").alias("min_dividends"),
        F.max("stock_splits").alias("max_stock_split"),
    ]


def merged_parts() -> list[Column]:
    """Aggregate expressions that merge partial-form rows into coarser ones."""
    return [
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_split_values").alias("n_split_values"),
        F.sum("sum_stock_splits").alias("sum_stock_splits"),
        F.max("max_volume").alias("max_volume"),
        F.min("min_volume").alias("min_volume"),
        F.max("max_dividends").alias("max_dividends"),
        F.min("min_dividends").alias("min_dividends"),
        F.max("max_stock_split").alias("max_stock_split"),
    ]


def measures_from_parts() -> list[Column]:
    """The six measures, in report order, computed from partial-form columns."""
    avg = F.when(
        F.col("n_split_values") > 0, F.col("sum_stock_splits") / F.col("n_split_values")
    ).cast("double")
    return [
        avg.alias("avg_stock_splits"),
        F.col("max_volume"),
        F.col("max_dividends"),
        F.col("max_stock_split"),
        F.col("min_volume"),
        F.col("min_dividends"),
    ]
