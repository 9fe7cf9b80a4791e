"""Report jobs against the same results stated in SQL, plus the laws between reports."""

import pytest
from table_checks import check_against_sql, tables_dir

from marketlens.functions.measures import MEASURE_COLUMNS
from marketlens.operators import reports as R
from marketlens.plans import reports as P

CASES = [
    (P.sector_summary_job, P.SECTOR_SUMMARY_SQL),
    (P.sector_drill_job, P.SECTOR_DRILL_SQL),
    (P.sector_avg_splits_job, P.SECTOR_AVG_SPLITS_SQL),
    (P.sector_max_volume_job, P.SECTOR_MAX_VOLUME_SQL),
    (P.sector_max_dividends_job, P.SECTOR_MAX_DIVIDENDS_SQL),
    (P.sector_max_splits_job, P.SECTOR_MAX_SPLITS_SQL),
    (P.sector_min_volume_job, P.SECTOR_MIN_VOLUME_SQL),
    (P.sector_min_dividends_job, P.SECTOR_MIN_DIVIDENDS_SQL),
    (P.quote_summary_job, P.QUOTE_SUMMARY_SQL),
    (P.quote_detail_job, P.QUOTE_DETAIL_SQL),
    (P.all_sector_drill_job, P.ALL_SECTOR_DRILL_SQL),
    (P.sector_rollup_job, P.SECTOR_ROLLUP_SQL),
    (P.sector_quote_measures_job, P.SECTOR_QUOTE_MEASURES_SQL),
    (P.date_range_filter_job, P.DATE_RANGE_FILTER_SQL),
    (P.sector_filter_job, P.SECTOR_FILTER_SQL),
    (P.sector_quote_filter_job, P.SECTOR_QUOTE_FILTER_SQL),
    (P.sector_daily_summary_job, P.SECTOR_DAILY_SUMMARY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, folder, job, sql):
    root = tables_dir(folder)
    check_against_sql(job(spark, root), sql, root)


def test_single_measure_drills_equal_the_six_measure_drill(spark):
    root = tables_dir("odd")
    bars = P.report_slice(spark, root)
    full = {r["quote"]: r for r in R.sector_drill(bars, "Technology").collect()}
    for measure in MEASURE_COLUMNS:
        one = R.single_measure_drill(bars, "Technology", measure).collect()
        assert {r["quote"]: r[measure] for r in one} == {q: r[measure] for q, r in full.items()}


def test_rollup_average_is_not_an_average_of_averages(spark):
    # Made-up bars for the test: one ticker with three zero-split days, one with a split.
    rows = [
        ("A", "Tech", 0.0), ("A", "Tech", 0.0), ("A", "Tech", 0.0), ("B", "Tech", 2.0),
    ]
    bars = spark.createDataFrame(rows, "quote string, sector string, stock_splits double")
    bars = bars.selectExpr("*", "CAST(1 AS BIGINT) AS volume", "0.0D AS dividends")
    out = {(r["level"], r["quote"]): r["avg_stock_splits"] for r in R.sector_rollup(bars).collect()}
    assert out[("sector", None)] == pytest.approx(0.5)
    assert out[("all", None)] == pytest.approx(0.5)
    assert out[("quote", "B")] == pytest.approx(2.0)


def test_wrong_case_sector_gives_no_rows(spark):
    bars = P.report_slice(spark, tables_dir("odd"))
    assert R.sector_drill(bars, "technology").count() == 0


def test_malformed_bound_fails_before_reading(spark):
    with pytest.raises(ValueError):
        P.date_range_filter_job(spark, "/nonexistent", "2021-13-04", "2021-03-05")


def test_range_filter_reaches_the_scan(spark):
    plan = P.sector_summary_job(spark, tables_dir())._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(trade_ts), GreaterThanOrEqual(trade_ts" in plan
    assert "ReadSchema: struct<trade_ts:timestamp_ntz,sector:string,volume:bigint,dividends:double,stock_splits:double>" in plan
