"""Results worked out by hand on a few rows made up for the tests."""

import datetime as dt

from marketlens.operators import feed as F
from marketlens.operators import history as H
from marketlens.schema import FEED_SCHEMA, HISTORY_SCHEMA

DAY = dt.date(2020, 1, 2)


def stored(spark, *rows):
    """History rows from (quote, day of January 2020, sector, close, volume)."""
    return spark.createDataFrame(
        [(q, dt.datetime(2020, 1, d), s, c, c, c, c, c, v, None, None) for q, d, s, c, v in rows], HISTORY_SCHEMA)


def fetched(spark, *rows):
    """Feed rows from (request, minute of fetch, quote, hour of the stamp, close, volume), all of one session."""
    made = [
        dict(request_id=r, fetched_at=dt.datetime(2020, 1, 2, 15, m), quote=q, trade_ts=dt.datetime(2020, 1, 2, h),
             open=1.0, high=1.0, low=1.0, close=c, adj_close=c, volume=v, dividends=0.0, stock_splits=0.0)
        for r, m, q, h, c, v in rows
    ]
    return spark.createDataFrame([tuple(row[f.name] for f in FEED_SCHEMA) for row in made], FEED_SCHEMA)


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_latest_bar_takes_fetch_then_request_then_stamp(spark):
    nan = float("nan")
    feed = fetched(
        spark, (9, 1, "A", 5, 1.0, 1.0), (1, 2, " a", 5, 2.0, 2.0), (2, 2, "a", 0, 3.0, 3.0), (2, 2, "A", 4, 4.0, nan),
        (3, 3, "A", 4, nan, 9.0), (3, 3, "A", 4, 9.0, 1.5))
    assert [(r.quote, r.date, r.close, r.volume) for r in F.latest_bar_per_quote(feed).collect()] == [("A", DAY, 4.0, None)]


def test_revisions_count_versions_not_repeats(spark):
    feed = fetched(spark, (1, 1, "A", 0, 1.0, 1.0), (1, 1, "A", 0, 1.0, 1.0), (2, 5, "a", 4, 2.0, 1.0), (2, 5, "B", 0, 1.0, 1.0))
    (row,) = F.bar_revisions(feed).collect()
    assert (row.quote, row.fetches, row.versions, row.final_close) == ("A", 3, 2, 2.0)


def test_repeat_rows_are_equal_in_every_column_with_nan_equal(spark):
    nan = float("nan")
    feed = fetched(spark, *[(1, 1, "A", 0, nan, None)] * 3, (1, 1, "A", 4, nan, None), (1, 1, "a", 0, nan, None))
    assert [(r.quote, r.trade_ts.hour, r.copies) for r in F.feed_repeat_rows(feed).collect()] == [("A", 0, 3)]


def test_sector_volume_counts_the_greatest_volume_of_a_day_once(spark):
    bars = stored(spark, ("A", 2, "X", 1.0, 5), ("A", 2, "Y", 1.0, 7), ("A", 2, "X", 1.0, None), ("B", 2, "Y", 1.0, 1), ("C", 2, None, 1.0, None))
    assert {tuple(r) for r in H.daily_sector_volume(bars).collect()} == {("Y", DAY, 8, 2), (None, DAY, None, 1)}


def test_coverage_counts_days_and_rows(spark):
    (row,) = H.quote_coverage(stored(spark, ("A", 2, "X", 1.0, 5), ("A", 2, "X", 1.0, 5), ("A", 6, "X", 1.0, 5))).collect()
    assert tuple(row) == ("A", DAY, dt.date(2020, 1, 6), 2, 3, 3)


def test_sectors_are_compared_exactly_and_as_null(spark):
    bars = stored(spark, ("A", 2, "X ", 1.0, 1), ("A", 3, "X", 1.0, 1), ("B", 2, None, 1.0, 1), ("a", 2, "X", 1.0, 1))
    directory = spark.createDataFrame([("A", "X"), ("B", None)], "quote string, sector string")
    assert rows_of(H.sector_drift(bars, directory)) == [("A", "X ", "X", 1, DAY, DAY), ("a", "X", None, 1, DAY, DAY)]
    assert [r.dir_sector for r in H.sector_lookup(bars, directory).orderBy("quote", "trade_ts").collect()] == ["X", "X", None, "X"]


def test_reconcile_compares_close_and_volume_with_nulls(spark):
    bars = stored(spark, ("A", 2, "X", 1.0, 5), ("B", 2, "X", 1.0, None), ("C", 2, "X", 1.0, None))
    feed = fetched(spark, (1, 1, "a", 4, 1.0, 5.0), (1, 1, "B", 0, 1.0, None), (1, 1, "C", 0, 1.0, 2.0))
    assert rows_of(H.feed_history_reconcile(bars, feed)) == [("C", DAY, 1.0, 1.0, None, 2)]


def test_sector_volume_reads_no_more_columns_than_it_needs(spark, scratch_dir):
    path = f"{scratch_dir}/bars"
    stored(spark, ("A", 2, "X", 1.0, 5)).write.parquet(path)
    plan = H.daily_sector_volume(spark.read.parquet(path))._jdf.queryExecution().executedPlan().toString()
    assert "open" not in plan and "high" not in plan
