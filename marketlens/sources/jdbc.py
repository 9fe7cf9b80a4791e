"""Relational sources: the stored history kept in a database table.

The date range is applied as a typed predicate on the session stamp, which
Spark pushes into the database's WHERE clause; no SQL text is assembled
from settings. With ``num_partitions``, the range is split on the stamp
column into parallel reads instead of one connection reading everything.
Connection settings (URL, user, password, driver) come from the caller.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from marketlens.functions.dates import parse_range
from marketlens.operators.filters import date_range_filter


def read_history_range(
    spark: SparkSession,
    url: str,
    table: str,
    start: str | dt.date,
    end: str | dt.date,
    *,
    properties: dict[str, str] | None = None,
    num_partitions: int | None = None,
    ts_column: str = "trade_ts",
) -> DataFrame:
    """All columns of ``table`` whose session date lies in ``[start, end]``.

    Malformed bounds raise ``ValueError`` before any connection is made.
    """
    lo, hi = parse_range(start, end)
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if num_partitions and lo <= hi:
        reader = (
            reader.option("partitionColumn", ts_column)
            .option("lowerBound", f"{lo.isoformat()} 00:00:00")
            .option("upperBound", f"{(hi + dt.timedelta(days=1)).isoformat()} 00:00:00")
            .option("numPartitions", str(num_partitions))
        )
    return date_range_filter(reader.load(), lo, hi, ts_column)
