"""Hand-computed results on small rows built here, odd rows included.

All tickers, stamps, prices and requests below are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlens.functions.dates import parse_date
from marketlens.operators import feed as FD
from marketlens.operators import history as H
from marketlens.operators.filters import date_range_filter, period_slice
from marketlens.schema import FEED_SCHEMA, HISTORY_SCHEMA

UTC = dt.timezone.utc
NAN = float("nan")


def _history(spark, rows):
    return spark.createDataFrame(rows, HISTORY_SCHEMA)


def _bar(quote, ts, sector="Technology", volume=100, dividends=0.0, splits=0.0, close=10.0):
    return (quote, ts, sector, 10.0, 11.0, 9.0, close, close, volume, dividends, splits)


def _fetch(request, fetched, quote, ts, close=10.0, volume=100.0, price=10.0):
    return (request, fetched, quote, ts, price, price, price, close, close, volume, 0.0, 0.0)


def test_range_keeps_early_morning_stamps_on_the_last_day(spark):
    rows = [
        _bar("A", dt.datetime(2020, 2, 1, 5, 0)),
        _bar("A", dt.datetime(2020, 2, 2, 0, 0)),
        _bar("A", dt.datetime(2019, 12, 31, 23, 59)),
        _bar("A", dt.datetime(2020, 1, 1, 4, 0)),
    ]
    kept = date_range_filter(_history(spark, rows), "2020-01-01", "2020-02-01").collect()
    assert sorted(r["trade_ts"].day for r in kept) == [1, 1]


def test_start_after_end_keeps_nothing_and_bad_bounds_raise(spark):
    bars = _history(spark, [_bar("A", dt.datetime(2020, 1, 5))])
    assert date_range_filter(bars, "2020-02-01", "2020-01-01").count() == 0
    for bad in ["2011-13-04", "03/05/2021", "2021-02-30", "2021-3-5", None]:
        with pytest.raises(ValueError):
            parse_date(bad)
    assert parse_date(" 2021-03-05 ") == dt.date(2021, 3, 5)


def test_feed_validity_and_volume_conversion(spark):
    t = dt.datetime(2024, 1, 2)
    f = dt.datetime(2024, 1, 2, 15, tzinfo=UTC)
    rows = [
        _fetch(1, f, "A", t, volume=100.0),
        _fetch(1, f, "B", t, volume=1234.5),
        _fetch(1, f, "C", t, volume=NAN),
        _fetch(1, f, "D", t, volume=None),
        _fetch(1, f, "E", t, price=NAN),
        _fetch(1, f, "F", t, close=None),
        _fetch(1, f, "G", t, volume=0.0),
    ]
    valid, rejects = FD.conform(spark.createDataFrame(rows, FEED_SCHEMA))
    assert {r["quote"]: r["volume"] for r in valid.collect()} == {"A": 100, "C": None, "D": None, "G": 0}
    assert {r["quote"]: r["reason"] for r in rejects.collect()} == {
        "B": "fractional_volume",
        "E": "missing_price",
        "F": "missing_price",
    }


def test_latest_fetch_breaks_ties_by_request_then_stamp_then_typed_quote(spark):
    f = dt.datetime(2024, 1, 2, 15, tzinfo=UTC)
    day = dt.datetime(2024, 1, 2)
    rows = [
        _fetch(1, f, "aa", day, close=1.0),
        _fetch(2, f, "AA ", day, close=2.0),
        _fetch(2, f, " AA", day, close=3.0),
        _fetch(2, f, "AA", day.replace(hour=4), close=4.0),
        _fetch(3, f - dt.timedelta(hours=1), "AA", day, close=5.0),
    ]
    (row,) = FD.latest_feed_bars(spark.createDataFrame(rows, FEED_SCHEMA)).collect()
    assert (row["quote"], row["close"], row["request_id"]) == ("AA", 4.0, 2)


def test_stored_rows_resolve_by_volume_nulls_lowest_then_stamp(spark):
    day = dt.datetime(2021, 3, 3)
    rows = [
        _bar("A", day, volume=None, close=1.0),
        _bar("A", day, volume=5, close=2.0),
        _bar("A", day.replace(hour=5), volume=5, close=3.0),
        _bar("A", day, volume=5, close=2.0),
    ]
    out = H.history_dedup(_history(spark, rows)).collect()
    assert [(r["close"], r["copies"]) for r in out] == [(3.0, 4)]
    conflicts = H.history_key_conflicts(_history(spark, rows)).collect()
    assert [(r["copies"], r["versions"], r["conflict"]) for r in conflicts] == [(4, 3, True)]


def test_events_count_once_per_day_and_flag_reverse_splits(spark):
    day = dt.datetime(2021, 3, 3)
    rows = [
        _bar("A", day, dividends=0.5, sector=None),
        _bar("A", day, dividends=0.5, sector="Tech"),
        _bar("A", day, dividends=0.2, sector="Zed"),
        _bar("B", day, splits=0.1),
        _bar("B", day, splits=0.1),
        _bar("C", day, splits=2.0),
    ]
    bars = _history(spark, rows)
    (div,) = H.dividend_events(bars).collect()
    assert (div["dividend"], div["sector"]) == (0.5, "Tech")
    splits = {r["quote"]: (r["ratio"], r["reverse"]) for r in H.split_events(bars).collect()}
    assert splits == {"B": (0.1, True), "C": (2.0, False)}


def test_top_days_rank_ties_by_quote_then_date(spark):
    rows = [_bar(q, dt.datetime(2021, 3, d), volume=v) for q, d, v in
            [("B", 1, 9), ("A", 2, 9), ("A", 1, 9), ("C", 1, 1), ("C", 2, None)]]
    got = [(r["rank"], r["quote"], r["date"].day) for r in H.top_volume_days(_history(spark, rows), 3).orderBy("rank").collect()]
    assert got == [(1, "A", 1), (2, "A", 2), (3, "B", 1)]


def test_calendar_gaps_count_sessions_missing_inside_a_span(spark):
    days = [1, 2, 3, 4, 5, 8]
    rows = [_bar("A", dt.datetime(2021, 3, d)) for d in days]
    rows += [_bar("B", dt.datetime(2021, 3, d)) for d in [2, 5, 8]]
    (gap,) = H.calendar_gaps(_history(spark, rows)).collect()
    assert (gap["quote"], gap["missing"], gap["first_missing"].day) == ("B", 2, 3)


def test_one_day_load_takes_each_tickers_last_session_on_or_before(spark):
    rows = [
        _bar("A", dt.datetime(2023, 6, 29)),
        _bar("A", dt.datetime(2023, 6, 30, 5)),
        _bar("A", dt.datetime(2023, 6, 30, 5)),
        _bar("A", dt.datetime(2023, 7, 3)),
        _bar("S", dt.datetime(2023, 5, 1)),
        _bar("N", dt.datetime(2023, 7, 5)),
    ]
    out = period_slice(_history(spark, rows), "1d", "2023-06-30").collect()
    assert sorted((r["quote"], r["trade_ts"].day) for r in out) == [("A", 30), ("A", 30), ("S", 1)]
    with pytest.raises(ValueError):
        period_slice(_history(spark, rows), "5d", "2023-06-30")


def test_late_polls_are_those_fetched_on_a_later_utc_day(spark):
    from marketlens.streaming.jobs import on_time_polls

    day = dt.datetime(2024, 1, 2)
    rows = [
        _fetch(9, dt.datetime(2024, 1, 2, 23, 59, tzinfo=UTC), "A", day),
        _fetch(9, dt.datetime(2024, 1, 3, 0, 1, tzinfo=UTC), "A", day),
        _fetch(8, dt.datetime(2024, 1, 2, 12, tzinfo=UTC), "A", day),
    ]
    polls = spark.createDataFrame([(9,)], "request_id bigint")
    feed = spark.createDataFrame(rows, FEED_SCHEMA)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        kept = on_time_polls(feed, polls).select(F.unix_seconds("fetched_at").alias("s")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [r["s"] for r in kept] == [int(dt.datetime(2024, 1, 2, 23, 59, tzinfo=UTC).timestamp())]


def test_split_factors_multiply_later_splits_only(spark):
    rows = [
        _bar("A", dt.datetime(2021, 3, 1), volume=100, close=40.0),
        _bar("A", dt.datetime(2021, 3, 2), volume=100, close=40.0, splits=2.0),
        _bar("A", dt.datetime(2021, 3, 3), volume=200, close=20.0, splits=0.0),
        _bar("A", dt.datetime(2021, 3, 4), volume=200, close=20.0, splits=0.5),
        _bar("A", dt.datetime(2021, 3, 5), volume=100, close=40.0),
    ]
    got = {r["date"].day: (r["split_factor"], r["traded_close"], r["traded_volume"])
           for r in H.split_adjusted_history(_history(spark, rows)).collect()}
    assert got[1] == pytest.approx((1.0, 40.0, 100.0))
    assert got[2] == pytest.approx((0.5, 20.0, 200.0))
    assert got[3] == pytest.approx((0.5, 10.0, 400.0))
    assert got[5] == pytest.approx((1.0, 40.0, 100.0))


def test_load_run_audit_counts_deliveries_rejects_and_new_sessions(spark):
    from marketlens.operators.load_audit import load_run_audit
    from marketlens.schema import PANEL_SCHEMA

    at = dt.datetime(2024, 1, 5, 12, tzinfo=UTC)
    d1, d2, d3 = (dt.datetime(2024, 1, d) for d in (2, 3, 4))
    requests = spark.createDataFrame(
        [
            (1, at, "history", "AA, bb", "max", None),
            (2, at, "panel", "AA,CC", "1d", "snap_"),
            (3, at, "poll", "AA", "1d", None),
            (4, at, "history", "AA", "5d", None),
        ],
        "request_id bigint, requested_at timestamp, fetch_kind string, tickers_text string, "
        "period string, snapshot_prefix string",
    )
    feed = spark.createDataFrame(
        [
            _fetch(1, at, " aa", d1),
            _fetch(1, at, "AA", d1),
            _fetch(1, at, "AA", d2),
            _fetch(1, at, "AA", d3, price=NAN),
            _fetch(1, at, "bb", d2, volume=12.5),
        ],
        FEED_SCHEMA,
    )
    panels = spark.createDataFrame(
        [
            (2, d2, [("AA", 1.0, 1.0, 1.0, 1.0, 1.0, 10.0), ("CC", NAN, NAN, NAN, NAN, NAN, NAN)]),
            (2, d3, [("AA", 1.0, 1.0, 1.0, 1.0, 1.0, 10.0), ("CC", None, 1.0, 1.0, 1.0, 1.0, 5.0)]),
        ],
        PANEL_SCHEMA,
    )
    history = _history(spark, [_bar("aa ", dt.datetime(2024, 1, 2, 5, 0))])
    got = {r["request_id"]: r.asDict() for r in load_run_audit(requests, feed, panels, history).collect()}
    assert {k: (v["rows_received"], v["rows_accepted"], v["rows_rejected"]) for k, v in got.items()} == {
        1: (5, 3, 2),
        2: (3, 2, 1),
        3: (0, 0, 0),
        4: (0, 0, 0),
    }
    assert (got[1]["sessions"], got[1]["new_sessions"]) == (2, 1)
    assert (got[1]["first_date"], got[1]["last_date"]) == (d1.date(), d2.date())
    assert (got[2]["sessions"], got[2]["new_sessions"]) == (2, 2)
    assert (got[2]["first_date"], got[2]["last_date"]) == (d2.date(), d3.date())
    assert got[3]["first_date"] is None and got[3]["period_ok"] is True
    assert got[4]["period_ok"] is False


def test_monthly_bars_resample_resolved_days(spark):
    def day(quote, ts, o, h, lo, c, v, div=0.0, split=0.0):
        return (quote, ts, "Technology", o, h, lo, c, c, v, div, split)

    rows = [
        day("A", dt.datetime(2021, 1, 29), 10.0, 12.0, 9.0, 11.0, 100),
        # A revised copy of the same session with a lower volume loses.
        day("A", dt.datetime(2021, 1, 29), 10.0, 50.0, 1.0, 99.0, 90),
        day("A", dt.datetime(2021, 1, 28), 8.0, 9.0, 7.0, 8.5, 50, div=0.5, split=2.0),
        day("A", dt.datetime(2021, 1, 28), 8.0, 9.0, 7.0, 8.5, 50, div=0.5, split=2.0),
        day("A", dt.datetime(2021, 2, 1), 11.0, 13.0, 10.0, 12.0, None),
        day("A", dt.datetime(2021, 2, 2), 12.0, 12.5, 11.0, 12.2, 70, split=0.5),
        day(" a ", dt.datetime(2021, 2, 3), 12.2, 14.0, 12.0, 13.0, 30),
    ]
    got = {
        r["month"]: r
        for r in H.monthly_bars(_history(spark, rows)).collect()
    }
    assert set(got) == {dt.date(2021, 1, 1), dt.date(2021, 2, 1)}
    jan, feb = got[dt.date(2021, 1, 1)], got[dt.date(2021, 2, 1)]
    assert (jan["quote"], jan["first_date"], jan["last_date"], jan["sessions"]) == (
        "A", dt.date(2021, 1, 28), dt.date(2021, 1, 29), 2
    )
    assert (jan["open"], jan["high"], jan["low"], jan["close"], jan["volume"]) == (8.0, 12.0, 7.0, 11.0, 150)
    assert jan["dividends"] == pytest.approx(0.5)
    assert jan["split_factor"] == pytest.approx(2.0)
    assert (feb["first_date"], feb["last_date"], feb["sessions"]) == (
        dt.date(2021, 2, 1), dt.date(2021, 2, 3), 3
    )
    assert (feb["open"], feb["high"], feb["low"], feb["close"], feb["volume"]) == (11.0, 14.0, 10.0, 13.0, 100)
    assert feb["split_factor"] == pytest.approx(0.5)
