"""File sinks: Parquet tables, year-partitioned history, CSV snapshots.

Writers never remove anything they did not create: report tables are
replaced whole with Spark's overwrite of the target folder, snapshots refuse
an existing folder, and appends add files next to existing ones.
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.bars import trade_date

# CSV options that keep text exactly: no trimming of surrounding spaces on
# write or read, quotes escaped by doubling, and NULL written as ``\N`` so
# that it stays distinct from the empty string.
CSV_TEXT_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
    "nullValue": "\\N",
}


def snapshot_path(prefix: str, run_time: float | None = None) -> str:
    """Snapshot folder: ``prefix`` followed by the run time in whole epoch
    seconds (the current time when not given)."""
    seconds = int(time.time() if run_time is None else run_time)
    return f"{prefix}{seconds}"


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder is there, in any store that Spark reads."""
    try:
        spark.read.format("binaryFile").load(path)
    except AnalysisException:
        return False
    return True


def write_csv_snapshot(
    bars: DataFrame,
    prefix: str,
    run_time: float | None = None,
    *,
    header: bool = False,
    single_file: bool = False,
    partition_by: str | None = None,
) -> str:
    """Write ``bars`` as a CSV snapshot folder and return its path.

    No header unless asked. An existing folder is an error and is left
    intact. Tasks write in parallel; ``single_file`` shuffles into one task
    (upstream work stays parallel) when one part file is wanted.
    ``partition_by`` writes one sub-folder per value of that column.
    """
    path = snapshot_path(prefix, run_time)
    out = bars.repartition(1) if single_file else bars
    writer = out.write.mode("errorifexists").options(**CSV_TEXT_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.option("header", str(header).lower()).csv(path)
    return path


def write_table(df: DataFrame, path: str) -> str:
    """Replace a Parquet table folder whole with ``df``."""
    df.write.mode("overwrite").parquet(path)
    return path


def append_table(df: DataFrame, path: str) -> str:
    """Append ``df`` to a Parquet table folder, creating it if absent."""
    df.write.mode("append").parquet(path)
    return path


def write_history_by_year(
    history: DataFrame,
    path: str,
    *,
    num_partitions: int | None = None,
    max_records_per_file: int = 5_000_000,
    mode: str = "overwrite",
    only_years_given: bool = False,
) -> str:
    """Store bars partitioned by ``year`` of the session date, replacing
    any earlier copy of the folder whole (no stale year survives), or adding
    to it with ``mode="append"``. With ``only_years_given``, the files of years
    without a row in ``history`` stay untouched.

    Rows are range-partitioned on (year, quote, stamp) first, so each task
    writes one contiguous slice of one or two years instead of a small file
    in every year folder, files are clustered by ticker for row-group
    skipping, and a heavily traded ticker is split across tasks by date.
    ``num_partitions`` sets the number of slices (the session's shuffle
    partitions by default).
    """
    with_year = history.withColumn("year", F.year(trade_date("trade_ts")).cast("int"))
    keys = ["year", "quote", "trade_ts"]
    ranged = (
        with_year.repartitionByRange(num_partitions, *keys)
        if num_partitions
        else with_year.repartitionByRange(*keys)
    )
    (
        ranged.sortWithinPartitions(*keys)
        .write.mode(mode)
        .option("maxRecordsPerFile", max_records_per_file)
        .option("partitionOverwriteMode", "dynamic" if only_years_given else "static")
        .option("parquet.bloom.filter.enabled#quote", "true")  # a search for an absent ticker reads no rows
        .partitionBy("year")
        .parquet(path)
    )
    return path


def write_session_index(history: DataFrame, path: str) -> str:
    """Store each ticker's first and last session of every year for :func:`latest_sessions`.

    ``history`` has ``year``. Entries of years without a row in it stay as they are.
    """
    day = trade_date("trade_ts")
    sessions = history.groupBy("year", "quote").agg(F.min(day).alias("first_date"), F.max(day).alias("last_date"))
    sessions.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year").parquet(path)
    return path


def write_two_way_layout(history: DataFrame, path: str, files: int = 64, least_rows: int = 16) -> str:
    """Replace a table by ``files`` files, each with some tickers and some of their time.

    A search for one ticker and a search for one date range then both skip most files by
    their least and greatest values. Tickers are dealt to about the square root of
    ``files`` groups of neighbours, and each group gets as many files as its share of the
    rows, cut by stamp. A ticker with most of the rows is so spread over most of the files.
    Files have about the same number of rows; a table with few rows has fewer files.

    Only counts per ticker and a few stamps per group are gathered before writing.
    """
    counts = history.groupBy("quote").agg(F.count("*").alias("n"))  # one row per ticker
    so_far = F.sum("n").over(Window.orderBy("quote"))
    everything = F.sum("n").over(Window.partitionBy())
    total = F.least(F.lit(files), F.ceil(everything / least_rows))
    group = F.floor((so_far - F.col("n") / 2) / everything * F.ceil(F.sqrt(total))).cast("int")
    groups = counts.select("quote", group.alias("group"), total.alias("total"), (F.col("n") / everything).alias("share"))
    dealt = groups.withColumn("slices", F.greatest(F.lit(1), F.round(
        F.sum("share").over(Window.partitionBy("group")) * F.col("total"))).cast("int")).select("quote", "group", "slices")

    bars = history.join(dealt, history["quote"].eqNullSafe(dealt["quote"])).drop(dealt["quote"])
    stamp = F.unix_micros(F.col("trade_ts").cast("timestamp"))
    cuts = bars.groupBy("group", "slices").agg(
        F.percentile_approx(stamp, [i / files for i in range(1, files)], 10_000).alias("stamps")).collect()  # few groups
    first, cells = 0, []
    for cut in sorted(cuts, key=lambda c: c["group"]):
        ends = [cut["stamps"][round(i * files / cut["slices"]) - 1] for i in range(1, cut["slices"])] if cut["stamps"] else []
        cells.append((cut["group"], first, ends))
        first += cut["slices"]
    if not cells:
        return write_table(history, path)
    placed = bars.join(F.broadcast(history.sparkSession.createDataFrame(cells, "group int, first int, ends array<bigint>")), "group")
    file = F.col("first") + F.size(F.filter("ends", lambda end: F.coalesce(end < stamp, F.lit(False))))
    ordered = placed.repartitionById(first, file).sortWithinPartitions("quote", "trade_ts")
    return write_table(ordered.select(history.columns), path)
