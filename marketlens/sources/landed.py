"""Landed downloads as one source for batch and stream reads.

Asked for tickers and a period, it returns the rows that a download of them would: the
same rows whether the files are read at once or as they land.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.config import check_period
from marketlens.functions.bars import ticker, trade_date
from marketlens.operators.joins import attach_small
from marketlens.schema import FEED_COLUMNS, FEED_SCHEMA
from marketlens.streaming.merge_table import read_landed_stream


@dataclass(frozen=True)
class LandedFeed:
    """Rows of some tickers among the downloads that land under ``path``.

    ``tickers`` is a list, or a table with a ``quote`` column. Case, spaces around
    a ticker, repeats and order make no difference; a ticker without rows is no error.
    Period ``max`` gives every session and ``1d`` each ticker's latest one. Any other
    period is refused when the source is made. Rows carry the ticker as ``quote`` and are
    otherwise as they landed, repeats included.
    """

    spark: SparkSession
    path: str
    tickers: Iterable[str] | DataFrame
    period: str = "max"

    def __post_init__(self):
        check_period(self.period)

    def _asked(self, rows: DataFrame) -> DataFrame:
        listed = self.tickers
        if not isinstance(listed, DataFrame):
            listed = self.spark.createDataFrame([(t,) for t in listed], "quote string")
        wanted = listed.select(ticker("quote").alias("quote")).distinct()
        return attach_small(rows.withColumn("quote", ticker("quote")), wanted, "quote", "left_semi").select(*FEED_COLUMNS)

    def read(self) -> DataFrame:
        """The rows of all files that have landed."""
        rows = self._asked(self.spark.read.schema(FEED_SCHEMA).parquet(self.path))
        if self.period == "max":
            return rows
        dated = rows.withColumn("_date", trade_date("trade_ts"))
        last = dated.groupBy("quote").agg(F.max("_date").alias("_date"))
        return attach_small(dated, last, ["quote", "_date"], "left_semi").select(*FEED_COLUMNS)

    def read_stream(self, max_files_per_trigger: int | None = None) -> DataFrame:
        """The same rows as a stream. The latest session is known only once all files
        are read, so period ``1d`` has no stream."""
        if self.period != "max":
            raise ValueError("a stream returns every session; use period 'max'")
        return self._asked(read_landed_stream(self.spark, self.path, FEED_SCHEMA, max_files_per_trigger))

    def follow(self, table: str, checkpoint: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
        """Append what has landed to ``table`` and stop.

        ``checkpoint`` records which files are done, and the table which of its files are
        complete, so a later or restarted run neither loses nor repeats a row.
        """
        stream = self.read_stream(max_files_per_trigger).writeStream.format("parquet")
        return stream.option("checkpointLocation", checkpoint).trigger(availableNow=True).start(table)
