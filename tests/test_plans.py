"""Plan properties that matter at scale, checked on the executed plans."""

import re

import pytest
from table_checks import tables_dir

from marketlens.operators.feed import latest_feed_bars
from marketlens.operators.reports import sector_summary
from marketlens.plans import audits
from marketlens.sources.tables import BarTables


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_version_combines_before_the_shuffle(spark):
    plan = plan_of(latest_feed_bars(BarTables(spark, tables_dir()).feed))
    exchange = plan.index("Exchange hashpartitioning")
    assert "partial_max(" in plan[exchange:]


def test_summary_aggregates_partially_and_prunes_columns(spark):
    bars = BarTables(spark, tables_dir()).history
    plan = plan_of(sector_summary(bars))
    exchange = plan.index("Exchange hashpartitioning")
    assert "partial_avg(" in plan[exchange:]
    assert "ReadSchema: struct<sector:string,volume:bigint,dividends:double,stock_splits:double>" in plan


def test_directory_lookup_is_broadcast(spark):
    plan = plan_of(audits.sector_lookup_job(spark, tables_dir()))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize(
    "job",
    [audits.report_request_batch_job, audits.report_request_drill_job],
    ids=["batch", "drill"],
)
def test_request_reports_reduce_bars_before_the_join(spark, job):
    plan = plan_of(job(spark, tables_dir("sf0.01")))
    join = re.search(r"\w*Join \[", plan)
    assert join is not None
    below = plan[join.start():]
    # Bars reach the join as partial measures per key and session date.
    assert "partial_count(stock_splits" in below
    assert "partial_avg(" not in plan
