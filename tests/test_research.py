"""Price series, fetch planning, old reports, volume alerts and the configured cycle."""

import os
import random

import numpy as np
import pytest
from table_checks import check_against_sql, joined_rows, tables_dir
from marketlens.operators.returns import moving_averages, return_correlation
from marketlens.operators.trends import crossover_backtest, drawdowns
from marketlens.plans import research as R
from marketlens.plans.cycle import (
    CONFIGURED_CYCLE_SQL,
    CONFIGURED_REPORT_TABLES_SQL,
    run_configured_cycle,
    run_configured_report_tables,
)
from marketlens.sources.tables import read_table
from marketlens.streaming import volume_alert as V

CASES = [
    (R.moving_averages_job, R.MOVING_AVERAGES_SQL),
    (R.sector_monthly_returns_job, R.SECTOR_MONTHLY_RETURNS_SQL),
    (R.return_correlation_job, R.RETURN_CORRELATION_SQL),
    (R.crossover_backtest_job, R.CROSSOVER_BACKTEST_SQL),
    (R.drawdowns_job, R.DRAWDOWNS_SQL),
    (R.dividend_yield_job, R.DIVIDEND_YIELD_SQL),
    (R.refetch_plan_job, R.REFETCH_PLAN_SQL),
    (R.reports_as_known_job, R.REPORTS_AS_KNOWN_SQL),
    (V.stream_volume_alert_job, V.STREAM_VOLUME_ALERT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    root = tables_dir(folder)
    check_against_sql(job(spark, root), sql, root)


def prices(spark, *rows):
    """History rows (quote, day of January 2020, price, volume), made up for the test."""
    return spark.createDataFrame(rows, "quote string, day int, close double, volume bigint").selectExpr(
        "quote", "make_timestamp_ntz(2020, 1, day, 5, 0, 0) AS trade_ts", "close", "close AS adj_close", "volume")


def test_averages_wait_for_enough_sessions_and_take_the_greatest_volume(spark):
    nan, inf = float("nan"), float("inf")
    bars = prices(spark, ("A", 1, 1.0, 5), ("A", 1, 9.0, None), ("A", 2, 3.0, 1), ("A", 2, nan, 9), ("A", 3, inf, 1), ("A", 6, 6.0, 1))
    rows = moving_averages(bars, 2, 3, 2).orderBy("date").collect()
    assert [(r.close, r.avg_2, r.avg_3) for r in rows] == [(1.0, None, None), (3.0, 2.0, None), (6.0, 4.5, 10 / 3)]
    assert [r.volatility_2 for r in rows][:2] == [None, None]
    assert rows[2].volatility_2 == pytest.approx(0.5**0.5)  # returns of 2 and 1


def test_a_constant_return_has_no_correlation(spark):
    bars = prices(spark, *[("A", d, 2.0**d, 1) for d in (1, 2, 3)], *[("B", d, p, 1) for d, p in ((1, 1.0), (2, 3.0), (3, 4.0))])
    directory = spark.createDataFrame([], "quote string, sector string")
    (row,) = return_correlation(bars, directory).collect()
    assert tuple(row) == (None, "A", "B", 2, None)


def test_pairs_are_correlated_in_blocks_and_not_day_by_day(spark):
    draw = random.Random(3)
    close = {f"T{i:02}": [draw.uniform(1, 9) for _ in range(30)] for i in range(20)}
    bars = prices(spark, *[(q, d, p, 1) for q, days in close.items() for d, p in enumerate(days, 1)])
    directory = spark.createDataFrame([(q, "Energy") for q in close], "quote string, sector string")
    found = return_correlation(bars, directory, block=6)
    rows = found.collect()
    assert len(rows) == len({(r.quote_a, r.quote_b) for r in rows}) == 190
    change = {q: np.diff(p) / p[:-1] for q, p in close.items()}
    for r in rows:
        assert r.quote_a < r.quote_b and r.days == 29
        assert r.correlation == pytest.approx(np.corrcoef(change[r.quote_a], change[r.quote_b])[0, 1])
    assert joined_rows(found) < 190  # of blocks; pairs and days would be 5,510


def test_alerts_do_not_depend_on_batches(spark, scratch_dir):
    root, landed, table = tables_dir(), os.path.join(scratch_dir, "landed"), os.path.join(scratch_dir, "alerts")
    read_table(spark, root, "bar_feed").repartition(5).write.parquet(landed)
    usual = V.usual_volumes(read_table(spark, root, "bar_history"))
    for _ in range(2):  # the second run finds nothing new
        V.start_volume_alerts(
            spark, landed, read_table(spark, root, "load_requests"), usual, table,
            os.path.join(scratch_dir, "checkpoint"), max_files_per_trigger=1,
        ).awaitTermination()
    check_against_sql(V.read_volume_alerts(spark, table), V.STREAM_VOLUME_ALERT_SQL, root)


def test_only_polls_are_cached_and_files_read_before_the_alerts(spark):
    # Made up for the test: request 1 is a poll and 2 is none; one row twice, one without quote and two without volume.
    nan = float("nan")
    rows = [(1, " a", 9, 5.0), (1, "A", 10, 20.0), (1, "A", 10, 20.0), (1, "A", 10, 30.0), (1, "A", 11, 90.0),
            (1, None, 9, 99.0), (1, "A", 9, None), (1, "A", 9, nan), (2, "A", 9, 99.0)]
    feed = spark.createDataFrame(rows, "request_id bigint, quote string, hour int, volume double").selectExpr(
        "request_id", "make_timestamp(2020, 1, 3, hour, 0, 0) AS fetched_at", "quote", "timestamp_ntz'2020-01-03' AS trade_ts",
        *[f"1D AS {c}" for c in ("open", "high", "low", "close", "adj_close")], "volume", "0D AS dividends", "0D AS stock_splits")
    usual = V.usual_volumes(prices(spark, ("A", 1, 1.0, 10), ("A", 3, 1.0, 1000)))
    polls = V.polled_volumes(feed, spark.createDataFrame([(1,)], "request_id bigint")).persist()
    try:
        alerts = V.alerts_partial(usual)(polls)
        cached = polls._jdf.queryExecution().withCachedData()
        assert cached.cacheBuilder().isCachedColumnBuffersLoaded()
        assert polls.columns == ["ticker", "date", "fetched_at", "volume"] and polls.count() == 6
        (found,) = alerts.collect()
        assert (found.ticker, found.alert.fetched_at.hour, found.alert.minus_volume, found.usual_volume) == ("A", 10, -30, 10.0)
    finally:
        polls.unpersist()


def settings_file(spark, folder, period="max"):
    quotes = [r.quote for r in read_table(spark, tables_dir(), "securities").collect()]
    path = os.path.join(folder, "stock.properties")
    with open(path, "w") as out:
        out.write(f"[quotes]\nql = {', '.join(quotes)}\nperiod = {period}\nstock_daily = daily_\n")
        out.write("[report]\nstart_date = 2021-03-03\nend_date = 2021-03-05\n")
        out.write("sectors = *\ndrill_sector = Energy\ndrill_quote = HIBU\n")
    return path


def test_cycle_reports_from_the_history_it_wrote(spark, scratch_dir, capfd):
    config = settings_file(spark, scratch_dir)
    summary = run_configured_cycle(spark, tables_dir(), config, scratch_dir, run_time=7.9)
    check_against_sql(summary, CONFIGURED_CYCLE_SQL, tables_dir())
    assert "avg_stock_splits" in capfd.readouterr().out
    stored = os.path.join(scratch_dir, "bar_history")
    n = spark.read.parquet(stored).count()
    assert spark.read.csv(os.path.join(scratch_dir, "daily_7")).count() == n
    assert "year" in summary._jdf.queryExecution().executedPlan().toString().split("PartitionFilters", 1)[1][:60]
    with pytest.raises(FileExistsError):
        run_configured_cycle(spark, tables_dir(), config, scratch_dir, run_time=7.1)
    assert spark.read.parquet(stored).count() == n


def test_report_tables_come_from_the_history_just_loaded(spark, scratch_dir, capfd):
    tables = run_configured_report_tables(spark, tables_dir(), settings_file(spark, scratch_dir), scratch_dir)
    check_against_sql(tables, CONFIGURED_REPORT_TABLES_SQL, tables_dir())
    assert tables.select("report_table").distinct().count() == 9
    assert "avg_stock_splits" in capfd.readouterr().out


def test_a_fall_ends_where_the_peak_is_reached_again(spark):
    bars = prices(spark, *[("A", d, p, 1) for d, p in enumerate((4.0, 8.0, 8.0, 2.0, 2.0, 8.0, 6.0), 1)], ("B", 1, 1.0, 1), ("B", 2, 2.0, 1))
    a, b = drawdowns(bars).orderBy("quote").collect()
    assert (a.max_drawdown, a.peak_date.day, a.trough_date.day, a.recovered_on.day, a.current_drawdown) == (-0.75, 3, 4, 6, -0.25)
    assert tuple(b) == ("B", 0.0, None, None, None, 0.0)


def test_a_trend_rule_earns_what_its_held_days_do(spark):
    bars = prices(spark, *[("A", d, p, 1) for d, p in enumerate((1.0, 2.0, 4.0, 2.0, 1.0, 3.0), 1)])
    (row,) = crossover_backtest(bars, short=[1], long=[2]).collect()
    # Tests on days 2 to 5; held on days 2 and 3, where the price is above the mean of two days.
    assert tuple(row)[:5] == ("A", 1, 2, 4, 2) and row.rule_growth == pytest.approx(4 / 2 * 2 / 4) and row.hold_growth == 1.5


def test_cycle_refuses_an_invalid_period_before_reading(spark, scratch_dir):
    with pytest.raises(ValueError, match="period"):
        run_configured_cycle(spark, "no such folder", settings_file(spark, scratch_dir, "5d"), scratch_dir)
