"""Loader runs against the same results stated in SQL, plus rerun and side-effect checks."""

import os

import pytest
from table_checks import assert_same_rows, check_against_sql, tables_dir

from marketlens.plans import loads as P
from marketlens.plans import reports as R
from marketlens.sources.tables import BarTables, read_table

CASES = [
    (P.full_history_load_job, P.FULL_HISTORY_LOAD_SQL),
    (P.load_outcomes_job, P.LOAD_OUTCOMES_SQL),
    (P.incremental_daily_load_job, P.INCREMENTAL_DAILY_LOAD_SQL),
    (P.history_upsert_job, P.HISTORY_UPSERT_SQL),
    (P.history_dedup_job, P.HISTORY_DEDUP_SQL),
    (P.ingest_load_run_job, P.INGEST_LOAD_RUN_SQL),
    (R.report_run_job, R.REPORT_RUN_SQL),
    (R.adhoc_report_job, R.ADHOC_REPORT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_load_matches_sql(spark, folder, job, sql):
    root = tables_dir(folder)
    check_against_sql(job(spark, root), sql, root)


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_incremental_rerun_adds_nothing(spark, scratch_dir):
    root = tables_dir("odd")
    first = P.run_incremental_daily_load(spark, root, os.path.join(scratch_dir, "a"))
    assert first.count() > 0
    updated = BarTables(spark, root).history.unionByName(
        spark.read.parquet(os.path.join(scratch_dir, "a", "bar_history"))
    )
    again = P.run_incremental_daily_load(spark, root, os.path.join(scratch_dir, "b"), updated)
    assert again.count() == 0


def test_upsert_rerun_is_a_no_op(spark, scratch_dir):
    root = tables_dir("odd")
    first = P.run_history_upsert(spark, root, os.path.join(scratch_dir, "a"))
    merged = spark.read.parquet(os.path.join(scratch_dir, "a", "bar_history"))
    second = P.run_history_upsert(spark, root, os.path.join(scratch_dir, "b"), merged)
    assert_same_rows(first.columns, _rows(first), second.columns, _rows(second))


def test_full_load_quarantines_rejects_and_appends(spark, scratch_dir):
    root = tables_dir("odd")
    loaded = P.run_full_history_load(spark, root, scratch_dir)
    stored = spark.read.parquet(os.path.join(scratch_dir, "bar_history"))
    assert stored.count() == loaded.count()
    reasons = {r[0] for r in spark.read.parquet(os.path.join(scratch_dir, "quarantine")).select("reason").distinct().collect()}
    assert reasons <= {"missing_price", "fractional_volume"} and reasons


def test_ingest_writes_snapshots_and_refuses_an_existing_one(spark, scratch_dir):
    root = tables_dir("sf0.01")
    accepted = P.run_ingest_load(spark, root, scratch_dir, run_time=1614902400)
    snap = os.path.join(scratch_dir, "landing/daily/bars_1614902400")
    assert os.path.isdir(snap)
    parts = [d for d in os.listdir(snap) if d.startswith("request_id=")]
    assert len(parts) == accepted.select("request_id").distinct().count()
    before = sorted(os.listdir(snap))
    with pytest.raises(Exception):
        P.run_ingest_load(spark, root, scratch_dir, run_time=1614902400)
    assert sorted(os.listdir(snap)) == before


def test_report_run_writes_nine_tables_each_with_all_sectors(spark, scratch_dir):
    root = tables_dir("odd")
    drill = R.run_report(spark, root, scratch_dir, show_summary=False)
    tables = set(R.REPORT_TABLES) | {"sector_quote_summary", "sector_quote_det"}
    assert tables <= set(os.listdir(scratch_dir))
    sectors = {r[0] for r in drill.select("sector").distinct().collect()}
    for name in R.REPORT_TABLES:
        got = {r[0] for r in spark.read.parquet(os.path.join(scratch_dir, name)).select("sector").distinct().collect()}
        assert got == sectors
    check_against_sql(
        spark.read.parquet(os.path.join(scratch_dir, "sector_quote_summary")), R.QUOTE_SUMMARY_SQL, root
    )
    check_against_sql(
        spark.read.parquet(os.path.join(scratch_dir, "sector_quote_det")), R.QUOTE_DETAIL_SQL, root
    )


def test_report_tables_and_history_go_to_the_given_writers(spark, scratch_dir):
    root = tables_dir("odd")
    published = {}
    R.run_report(
        spark, root, scratch_dir, publish=lambda df, name: published.setdefault(name, df.count()),
        show_summary=False,
    )
    assert set(published) == set(R.REPORT_TABLES) | {"sector_quote_summary", "sector_quote_det"}
    stored = []
    loaded = P.run_full_history_load(spark, root, os.path.join(scratch_dir, "l"), store=lambda df: stored.append(df.count()))
    assert stored == [loaded.count()]


def test_second_daily_load_into_the_same_folder_adds_nothing(spark, scratch_dir):
    root = tables_dir("odd")
    first = P.run_incremental_daily_load(spark, root, scratch_dir).count()
    stored = spark.read.parquet(os.path.join(scratch_dir, "bar_history"))
    assert first == stored.count() > 0
    assert P.run_incremental_daily_load(spark, root, scratch_dir).count() == 0
    assert spark.read.parquet(os.path.join(scratch_dir, "bar_history")).count() == first


def test_refused_snapshot_changes_nothing(spark, scratch_dir):
    root = tables_dir("odd")
    P.run_ingest_load(spark, root, scratch_dir, run_time=1000)
    before = spark.read.parquet(os.path.join(scratch_dir, "bar_history")).count()
    with pytest.raises(FileExistsError):
        P.run_ingest_load(spark, root, scratch_dir, run_time=1000)
    assert spark.read.parquet(os.path.join(scratch_dir, "bar_history")).count() == before > 0


def test_a_load_without_fetched_rows_counts_none(spark, scratch_dir):
    root = os.path.join(scratch_dir, "tables")
    for name in ("bar_feed", "load_requests", "securities"):
        rows = read_table(spark, tables_dir("sf0.001"), name)
        (rows.limit(0) if name == "bar_feed" else rows).write.parquet(os.path.join(root, f"{name}.parquet"))
    assert P.run_full_history_load(spark, root, os.path.join(scratch_dir, "out")).count() == 0
    counts = spark.read.parquet(os.path.join(scratch_dir, "out", "row_counts")).collect()
    assert sorted(tuple(r) for r in counts) == [(o, 0) for o in sorted(P.OUTCOMES)]
