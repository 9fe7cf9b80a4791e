"""Combining and labelling histories.

Columns are always matched by name: a history whose columns arrive in
another order, or without some of them, is never silently shifted into the
wrong column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.schema import HISTORY_SCHEMA


def union_histories(*histories: DataFrame) -> DataFrame:
    """UNION ALL of several histories by column name, keeping every row.

    Missing columns become NULL; the result has the stored history's
    columns and types, in its order.
    """
    if not histories:
        raise ValueError("union_histories needs at least one history")
    combined = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), histories)
    return combined.select(
        *[
            (F.col(f.name) if f.name in combined.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in HISTORY_SCHEMA.fields
        ]
    )


def tag_quote(bars: DataFrame, quote: str) -> DataFrame:
    """Label every row of one ticker's history with its ticker."""
    return bars.withColumn("quote", F.lit(quote))
