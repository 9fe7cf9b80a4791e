"""Access to the stored tables of a deployment, by folder.

A deployment keeps its tables as Parquet under one folder:
``<root>/<name>.parquet``. Reads are lazy; Catalyst prunes the columns a
query does not use and pushes its filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "securities",
    "bar_history",
    "load_requests",
    "bar_feed",
    "panel_rows",
    "report_requests",
)


def table_path(root: str, name: str) -> str:
    """Location of a named table under a deployment folder."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one named Parquet table of a deployment folder."""
    return spark.read.parquet(table_path(root, name))


class BarTables:
    """The six tables of a deployment folder, read on demand."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def securities(self) -> DataFrame:
        """Ticker directory: one row per quote with its provider sector."""
        return self._read("securities")

    @property
    def history(self) -> DataFrame:
        """Stored bar history, as appended by earlier loads."""
        return self._read("bar_history")

    @property
    def load_requests(self) -> DataFrame:
        """One row per loader run: fetch kind, ticker list, period."""
        return self._read("load_requests")

    @property
    def feed(self) -> DataFrame:
        """Raw history fetches and intraday polls, one row per fetched bar."""
        return self._read("bar_feed")

    @property
    def panels(self) -> DataFrame:
        """Wide multi-ticker downloads, one row per request and date."""
        return self._read("panel_rows")

    @property
    def report_requests(self) -> DataFrame:
        """Stored report parameter sets."""
        return self._read("report_requests")
