"""Properties checked against plain-Python brute force on generated rows."""

import datetime as dt
import math
import random
from collections import defaultdict

from table_checks import assert_same_rows, tables_dir
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketlens.operators.feed import conform, latest_feed_bars
from marketlens.operators.history import monthly_bars
from marketlens.operators.latest import pick_by_order
from marketlens.operators.panels import panel_to_long
from marketlens.operators.reports import quote_summary, sector_drill, sector_rollup, sector_summary
from marketlens.schema import FEED_SCHEMA, HISTORY_SCHEMA, PANEL_SCHEMA
from marketlens.sources.tables import BarTables

# Tickers, sectors, stamps and values generated below are made up for the tests.
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))

maybe_float = st.one_of(st.none(), st.sampled_from([0.0, 0.5, 1.0, 2.0, 0.1]))
maybe_long = st.one_of(st.none(), st.integers(min_value=0, max_value=10**12))
history_row = st.tuples(
    st.sampled_from(["AA", "BB", "CC"]),
    st.sampled_from(["Technology", "Technology ", "Energy", None]),
    maybe_long,
    maybe_float,
    maybe_float,
)


def _bars(spark, rows):
    data = [
        (q, None, s, 1.0, 1.0, 1.0, 1.0, None, v, d, k) for q, s, v, d, k in rows
    ]
    return spark.createDataFrame(data, HISTORY_SCHEMA)


def _six(rows):
    splits = [r[4] for r in rows if r[4] is not None]
    vols = [r[2] for r in rows if r[2] is not None]
    divs = [r[3] for r in rows if r[3] is not None]
    return (
        sum(splits) / len(splits) if splits else None,
        max(vols) if vols else None,
        max(divs) if divs else None,
        max(splits) if splits else None,
        min(vols) if vols else None,
        min(divs) if divs else None,
    )


@SETTINGS
@given(st.lists(history_row, max_size=25))
def test_sector_summary_equals_brute_force(spark, rows):
    groups = defaultdict(list)
    for r in rows:
        groups[r[1]].append(r)
    want = [(s, *_six(g)) for s, g in groups.items()]
    got = sector_summary(_bars(spark, rows))
    assert_same_rows(got.columns, [tuple(r) for r in got.collect()], got.columns, want)


@SETTINGS
@given(st.lists(history_row, max_size=25))
def test_rollup_levels_equal_their_own_summaries(spark, rows):
    bars = _bars(spark, rows)
    out = sector_rollup(bars)
    per_sector = out.where(F.col("level") == "sector").drop("level", "quote")
    want = sector_summary(bars)
    assert_same_rows(per_sector.columns, [tuple(r) for r in per_sector.collect()],
                     want.columns, [tuple(r) for r in want.collect()])
    total = out.where(F.col("level") == "all").collect()
    assert len(total) == (1 if rows else 0)
    if rows:
        assert_same_rows(["x"], [tuple(total[0])[3:]], ["x"], [_six(rows)])


fetch_row = st.tuples(
    st.sampled_from([" aa", "AA", "bb ", "BB"]),
    st.integers(min_value=1, max_value=4),
    st.integers(min_value=1, max_value=3),
    st.sampled_from([1.0, 2.0, float("nan"), None]),
    st.sampled_from([100.0, 100.5, float("nan"), None]),
)


def _feed(spark, rows):
    import datetime as dt

    data = []
    for quote, fetch, request, close, volume in rows:
        data.append((
            request, dt.datetime(2024, 1, fetch, tzinfo=dt.timezone.utc), quote,
            dt.datetime(2024, 1, 2), close, close, close, close, close, volume, 0.0, 0.0,
        ))
    return spark.createDataFrame(data, FEED_SCHEMA)


def _valid(r):
    close, volume = r[3], r[4]
    if close is None or math.isnan(close):
        return False
    return volume is None or math.isnan(volume) or volume == int(volume)


@SETTINGS
@given(st.lists(fetch_row, max_size=20))
def test_latest_fetch_equals_brute_force(spark, rows):
    best = {}
    for r in rows:
        if not _valid(r):
            continue
        key = r[0].strip().upper()
        order = (r[1], r[2], r[0])
        if key not in best or order > best[key][0]:
            best[key] = (order, r)
    want = []
    for key, (_, r) in best.items():
        vol = None if r[4] is None or math.isnan(r[4]) else int(r[4])
        want.append((key, r[2], r[3], vol))
    got = latest_feed_bars(_feed(spark, rows)).select("quote", "request_id", "close", "volume")
    assert_same_rows(got.columns, [tuple(r) for r in got.collect()], got.columns, want)


def test_pick_by_order_takes_least_with_largest_false(spark):
    df = spark.createDataFrame([("k", 3, "c"), ("k", 1, "a"), ("k", 2, "b")], "key string, o int, v string")
    (row,) = pick_by_order(df, ["key"], ["o"], ["v"], largest=False).collect()
    assert row["v"] == "a"


def test_conform_does_not_depend_on_column_order(spark):
    feed = BarTables(spark, tables_dir("odd")).feed
    cols = list(feed.columns)
    random.Random(7).shuffle(cols)
    a = conform(feed)[0]
    b = conform(feed.select(*cols))[0]
    assert_same_rows(a.columns, [tuple(r) for r in a.collect()], b.columns, [tuple(r) for r in b.collect()])


def test_partition_count_does_not_change_the_summary(spark):
    bars = BarTables(spark, tables_dir("odd")).history
    a = sector_summary(bars)
    b = sector_summary(bars.repartition(13, "quote"))
    assert_same_rows(a.columns, [tuple(r) for r in a.collect()], b.columns, [tuple(r) for r in b.collect()])


def test_quote_summary_is_one_row_of_the_drill(spark):
    bars = BarTables(spark, tables_dir("odd")).history
    drill = {r["quote"]: tuple(r) for r in sector_drill(bars, "Technology").collect()}
    (row,) = quote_summary(bars, "Technology", "FYYB").collect()
    assert_same_rows(["x"], [tuple(row)], ["x"], [drill["FYYB"]])


def test_reshaping_undoes_pivoting(spark):
    bars = panel_to_long(BarTables(spark, tables_dir("odd")).panels)
    grouped = bars.groupBy("request_id", "date").agg(
        F.collect_list(F.struct("quote", "open", "high", "low", "close", "adj_close", "volume")).alias("tickers")
    )
    wide = grouped.select(
        "request_id",
        F.col("date").cast("timestamp_ntz").alias("row_ts"),
        F.col("tickers").cast(PANEL_SCHEMA["tickers"].dataType).alias("tickers"),
    )
    back = panel_to_long(wide)
    assert_same_rows(bars.columns, [tuple(r) for r in bars.collect()], back.columns, [tuple(r) for r in back.collect()])


price = st.sampled_from([1.0, 2.5, 10.0, 10.25, 99.0])
day_row = st.tuples(
    st.sampled_from(["AA", "BB"]),
    st.integers(min_value=0, max_value=70),
    price,
    price,
    price,
    price,
    maybe_long,
    maybe_float,
    maybe_float,
)


@SETTINGS
@given(
    st.lists(day_row, max_size=25, unique_by=lambda r: (r[0], r[1])),
    st.lists(st.integers(min_value=0, max_value=24), max_size=6),
)
def test_monthly_bars_equal_brute_force(spark, days, copies):
    start = dt.date(2021, 1, 20)
    data = [
        (q, dt.datetime.combine(start + dt.timedelta(days=d), dt.time(16)), "Technology",
         o, h, lo, c, c, v, div, split)
        for q, d, o, h, lo, c, v, div, split in days
    ]
    data += [data[i] for i in copies if i < len(data)]
    groups = defaultdict(list)
    for q, d, *values in days:
        day = start + dt.timedelta(days=d)
        groups[(q, day.replace(day=1))].append((day, *values))
    want = []
    for (q, month), rows in groups.items():
        rows.sort()
        vols = [r[5] for r in rows if r[5] is not None]
        divs = [r[6] for r in rows if r[6] is not None]
        factor = math.prod(r[7] for r in rows if r[7] is not None and r[7] > 0)
        want.append((
            q, month, rows[0][0], rows[-1][0], len(rows), rows[0][1],
            max(r[2] for r in rows), min(r[3] for r in rows), rows[-1][4],
            sum(vols) if vols else None, sum(divs) if divs else None, float(factor),
        ))
    got = monthly_bars(spark.createDataFrame(data, HISTORY_SCHEMA))
    cols = ["quote", "month", "first_date", "last_date", "sessions", "open", "high", "low",
            "close", "volume", "dividends", "split_factor"]
    assert_same_rows(got.columns, [tuple(r) for r in got.collect()], cols, want)


request_bar = st.tuples(
    st.sampled_from(["AA", "BB"]),
    st.sampled_from(["Tech", "Energy", None]),
    st.integers(min_value=0, max_value=9),
    maybe_long,
    maybe_float,
    maybe_float,
)
report_request = st.tuples(
    st.integers(min_value=0, max_value=9),
    st.integers(min_value=0, max_value=9),
    st.lists(st.sampled_from(["Tech", "Energy", "Mining", None]), max_size=4),
    st.sampled_from(["Tech", "Energy", None]),
    st.sampled_from(["AA", "BB", None]),
)
