"""Feed, history and request audits against the same results stated in SQL."""

import os

import pytest
from table_checks import check_against_sql, tables_dir

from marketlens.plans import audits as A

CASES = [
    (A.latest_bar_per_quote_job, A.LATEST_BAR_PER_QUOTE_SQL),
    (A.bar_revisions_job, A.BAR_REVISIONS_SQL),
    (A.feed_rejects_job, A.FEED_REJECTS_SQL),
    (A.feed_repeat_rows_job, A.FEED_REPEAT_ROWS_SQL),
    (A.conform_schema_job, A.CONFORM_SCHEMA_SQL),
    (A.trade_date_job, A.TRADE_DATE_SQL),
    (A.stale_tickers_job, A.STALE_TICKERS_SQL),
    (A.quote_coverage_job, A.QUOTE_COVERAGE_SQL),
    (A.dividend_events_job, A.DIVIDEND_EVENTS_SQL),
    (A.split_events_job, A.SPLIT_EVENTS_SQL),
    (A.daily_sector_volume_job, A.DAILY_SECTOR_VOLUME_SQL),
    (A.top_volume_days_job, A.TOP_VOLUME_DAYS_SQL),
    (A.history_key_conflicts_job, A.HISTORY_KEY_CONFLICTS_SQL),
    (A.sector_drift_job, A.SECTOR_DRIFT_SQL),
    (A.calendar_gaps_job, A.CALENDAR_GAPS_SQL),
    (A.sector_lookup_job, A.SECTOR_LOOKUP_SQL),
    (A.panel_gaps_job, A.PANEL_GAPS_SQL),
    (A.panel_to_long_job, A.PANEL_TO_LONG_SQL),
    (A.ticker_list_parse_job, A.TICKER_LIST_PARSE_SQL),
    (A.load_request_check_job, A.LOAD_REQUEST_CHECK_SQL),
    (A.unknown_tickers_job, A.UNKNOWN_TICKERS_SQL),
    (A.report_request_check_job, A.REPORT_REQUEST_CHECK_SQL),
    (A.report_request_batch_job, A.REPORT_REQUEST_BATCH_SQL),
    (A.report_request_drill_job, A.REPORT_REQUEST_DRILL_SQL),
    (A.report_request_rejects_job, A.REPORT_REQUEST_REJECTS_SQL),
    (A.feed_history_reconcile_job, A.FEED_HISTORY_RECONCILE_SQL),
    (A.split_adjusted_history_job, A.SPLIT_ADJUSTED_HISTORY_SQL),
    (A.monthly_bars_job, A.MONTHLY_BARS_SQL),
    (A.load_run_audit_job, A.LOAD_RUN_AUDIT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_audit_matches_sql(spark, folder, job, sql):
    root = tables_dir(folder)
    check_against_sql(job(spark, root), sql, root)


def test_report_batch_stores_invalid_requests_with_their_reason(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(A, "work_dir", lambda spark, purpose: scratch_dir)
    root = tables_dir("odd")
    A.report_request_batch_job(spark, root)
    stored = {tuple(r) for r in spark.read.parquet(os.path.join(scratch_dir, "invalid_requests")).collect()}
    assert stored == {tuple(r) for r in A.report_request_rejects_job(spark, root).collect()} != set()
