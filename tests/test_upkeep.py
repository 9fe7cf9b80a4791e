"""Merging, rebuilding and laying out the history; past sectors and versions; the landed feed."""

import os
import re

import pytest
from pyspark.sql import functions as F
from table_checks import assert_same_rows, check_against_sql, tables_dir

from marketlens.operators.filters import latest_sessions
from marketlens.operators.reshape import union_histories
from marketlens.operators.sectors import with_sector_as_of
from marketlens.operators.versions import bar_versions
from marketlens.plans import upkeep as U
from marketlens.schema import HISTORY_COLUMNS
from marketlens.sinks.files import write_history_by_year, write_session_index, write_two_way_layout
from marketlens.sources.landed import LandedFeed
from marketlens.sources.tables import read_table

CASES = [
    (U.sector_as_of_job, U.SECTOR_AS_OF_SQL),
    (U.changed_years_load_job, U.CHANGED_YEARS_LOAD_SQL),
    (U.history_rebuild_job, U.HISTORY_REBUILD_SQL),
    (U.bar_versions_job, U.BAR_VERSIONS_SQL),
    (U.feed_source_job, U.FEED_SOURCE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    root = tables_dir(folder)
    check_against_sql(job(spark, root), sql, root)


def test_reclassified_tickers_keep_old_sectors_in_old_bars(spark):
    day = "make_timestamp_ntz(2020, 1, day, 5, 0, 0) AS trade_ts"
    stored = spark.createDataFrame(
        [("A", 2, "Energy"), ("A", 3, None), ("A", 4, "Energy"), ("A", 5, "Utilities"), ("A", 5, "Materials"), ("A", 7, "Energy")],
        "quote string, day int, sector string").selectExpr("quote", day, "sector")
    bars = spark.createDataFrame([(" a", d) for d in range(1, 9)] + [("B", 3), (None, 3)], "quote string, day int").selectExpr("quote", day, "day")
    found = {(r.quote, r.day): (r.sector, r.sector_since and r.sector_since.day) for r in with_sector_as_of(bars, stored).collect()}
    assert found[" a", 1] == found["B", 3] == found[None, 3] == (None, None)
    assert [found[" a", d] for d in (2, 4, 5, 6, 7, 8)] == [
        ("Energy", 2), ("Energy", 2), ("Utilities", 5), ("Utilities", 5), ("Energy", 7), ("Energy", 7)]


def test_versions_take_one_shuffle_and_keep_rows_without_a_ticker(spark):
    # Made up for the test: values that return, one fetch twice, two requests at one moment, and no quote.
    rows = [(" a", 1, 9, 5.0), ("A", 2, 10, 5.0), ("A", 3, 11, 6.0), ("A", 3, 11, 6.0), ("a", 4, 12, 7.0), ("A", 5, 12, 5.0),
            ("A", 6, 13, None), (None, 7, 9, 5.0), (None, 8, 10, 5.0)]
    feed = spark.createDataFrame(rows, "quote string, request_id bigint, hour int, close double").selectExpr(
        "request_id", "make_timestamp(2020, 1, 2, hour, 0, 0) AS fetched_at", "quote", "make_timestamp_ntz(2020, 1, 2, hour, 0, 0) AS trade_ts",
        "1D AS open", "9D AS high", "1D AS low", "close", "close AS adj_close", "double('NaN') AS volume", "0D AS dividends", "0D AS stock_splits")
    versions = bar_versions(feed)
    assert versions._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    found = {(r.quote, r.valid_from.hour, r.valid_to and r.valid_to.hour, r.close, r.volume) for r in versions.collect()}
    assert found == {("A", 9, 11, 5.0, None), ("A", 11, 12, 6.0, None), ("A", 12, None, 5.0, None), (None, 9, None, 5.0, None)}


def files_below(folder):
    return {os.path.join(at, f) for at, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_only_changed_years_are_rewritten(spark, scratch_dir):
    root, out = os.path.join(scratch_dir, "tables"), os.path.join(scratch_dir, "out")
    for name in ("bar_history", "bar_feed"):
        read_table(spark, tables_dir("sf0.001"), name).write.parquet(os.path.join(root, f"{name}.parquet"))
    U.run_changed_years_load(spark, root, out)
    stored = os.path.join(out, "bar_history")
    before, rows = files_below(stored), spark.read.parquet(stored).count()
    again = U.run_changed_years_load(spark, root, out)
    assert again.where("rewritten").isEmpty() and files_below(stored) == before

    new = spark.createDataFrame([(1, "NEW", 5.0)], "request_id bigint, quote string, close double").selectExpr(
        "request_id", "timestamp'2030-01-01' AS fetched_at", "quote", "timestamp_ntz'2012-05-05' AS trade_ts",
        "close AS open", "close AS high", "close AS low", "close", "close AS adj_close", "1.0D AS volume",
        "0.0D AS dividends", "0.0D AS stock_splits")
    new.write.mode("append").parquet(os.path.join(root, "bar_feed.parquet"))
    changed = U.run_changed_years_load(spark, root, out).where("rewritten").collect()
    assert [(r.year, r.added, r.revised) for r in changed] == [(2012, 1, 0)]
    assert all("year=2012" in f for f in files_below(stored) ^ before)
    assert spark.read.parquet(stored).count() == rows + 1


def test_rebuilding_twice_gives_the_same_history(spark, scratch_dir):
    first = [tuple(r) for r in U.run_history_rebuild(spark, tables_dir("odd"), scratch_dir).collect()]
    second = U.run_history_rebuild(spark, tables_dir("odd"), scratch_dir)
    assert_same_rows(second.columns, [tuple(r) for r in second.collect()], second.columns, first)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_ticker_and_year_searches_skip_half_of_the_files(spark, folder):
    history = read_table(spark, tables_dir(folder), "bar_history").select(*HISTORY_COLUMNS)
    stored = U.history_two_way_layout_job(spark, tables_dir(folder)).cache()
    assert stored.drop("file").exceptAll(history).isEmpty() and stored.count() == history.count()
    files = stored.groupBy("file").agg(
        F.count("*").alias("n"), F.min("quote").alias("a"), F.max("quote").alias("b"),
        F.year(F.min("trade_ts")).alias("y"), F.year(F.max("trade_ts")).alias("z")).collect()
    assert 48 <= len(files) <= 80 and max(f.n for f in files) <= 4 * history.count() / len(files)
    opened = lambda keys, low, high: sum(f[low] <= k <= f[high] for k in keys for f in files) / len(keys)
    assert opened([r[0] for r in history.select("quote").distinct().collect()], "a", "b") <= len(files) / 2
    assert opened([r[0] for r in history.select(F.year("trade_ts")).distinct().collect()], "y", "z") <= len(files) / 2


def test_small_and_empty_histories_have_few_files(spark, scratch_dir):
    history = read_table(spark, tables_dir("sf0.001"), "bar_history").select(*HISTORY_COLUMNS)
    for n, most in ((100, 10), (1, 1), (0, 1)):
        few = spark.createDataFrame(history.take(n), history.schema)
        path = write_two_way_layout(few, os.path.join(scratch_dir, "layout"))
        assert spark.read.parquet(path).count() == n and len(files_below(path)) <= most


def test_batch_and_stream_of_the_feed_agree_across_restarts(spark, scratch_dir):
    landed = os.path.join(scratch_dir, "landed")
    rows = read_table(spark, tables_dir("sf0.001"), "bar_feed")
    parts = rows.repartition(6).randomSplit([0.5, 0.5], seed=1)
    asked = [" hibu", "HIBU", "no such ticker", None]
    feed = LandedFeed(spark, landed, asked)
    for part in parts:  # the second part lands while the stream is stopped
        part.write.mode("append").parquet(landed)
        feed.follow(os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "checkpoint"), 2).awaitTermination()
    streamed, read = spark.read.parquet(os.path.join(scratch_dir, "table")), feed.read()
    assert read.count() == rows.where("upper(trim(quote)) = 'HIBU'").count() > 0
    assert_same_rows(streamed.columns, [tuple(r) for r in streamed.collect()], read.columns, [tuple(r) for r in read.collect()])
    latest = LandedFeed(spark, landed, asked, "1d").read().select(F.to_date("trade_ts")).distinct().collect()
    assert latest == [read.select(F.max(F.to_date("trade_ts"))).first()]


def test_the_feed_refuses_an_invalid_period_before_reading(spark):
    with pytest.raises(ValueError, match="period"):
        LandedFeed(spark, "no such folder", ["A"], "5d")
    with pytest.raises(ValueError, match="max"):
        LandedFeed(spark, "no such folder", ["A"], "1d").read_stream()


def test_latest_day_load_leaves_out_other_years(spark, scratch_dir):
    rows = [("OLD", 2001), ("NEW", 2001), ("NEW", 2002), ("NEW", 2003), ("NEW", 2004)]
    bars = spark.createDataFrame(rows, "quote string, y int").selectExpr("quote", "make_timestamp_ntz(y, 5, 5, 0, 0, 0) AS trade_ts", "y AS year")
    sessions = spark.read.parquet(write_session_index(bars, os.path.join(scratch_dir, "sessions")))
    bars.write.partitionBy("year").parquet(os.path.join(scratch_dir, "bars"))
    found = latest_sessions(spark.read.parquet(os.path.join(scratch_dir, "bars")), sessions, "2003-12-31")
    assert {(r.quote, r.year) for r in found.collect()} == {("OLD", 2001), ("NEW", 2003)}
    filters = re.findall(r"PartitionFilters: \[[^\]]*\]", found._jdf.queryExecution().toString())
    assert any("IN (2001,2003)" in f or "IN (2003,2001)" in f for f in filters)


def test_a_search_for_an_absent_ticker_reads_no_rows(spark, scratch_dir):
    path = os.path.join(scratch_dir, "bars")
    bars = spark.range(200_000).selectExpr("concat('T', id * 2) AS quote", "timestamp_ntz'2020-01-02' AS trade_ts")
    write_history_by_year(bars, path, num_partitions=1)

    def rows_read(ticker):
        found = spark.read.parquet(path).where(F.col("quote") == ticker)
        plan = found._jdf.queryExecution().executedPlan()
        plan.executeCollect()
        return plan.collectLeaves().head().metrics().get("numOutputRows").get().value()

    assert rows_read("T1000") > 0 and rows_read("T1001") == 0
