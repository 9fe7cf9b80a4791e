"""The command line runs jobs by name, with settings from a properties file."""

import os

from table_checks import check_against_sql, tables_dir

from marketlens.cli import available_jobs, main
from marketlens.plans.reports import SECTOR_SUMMARY_SQL


def test_every_job_is_listed(capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out
    assert "sector_summary" in listed and "feed_stream_ingest" in listed
    assert len(available_jobs()) >= 60


def test_run_writes_the_result(spark, scratch_dir):
    out = os.path.join(scratch_dir, "summary")
    assert main(["run", "sector_summary", tables_dir(), "--out", out]) == 0
    check_against_sql(spark.read.parquet(out), SECTOR_SUMMARY_SQL, tables_dir())


def test_properties_file_sets_the_report_range(spark, scratch_dir):
    config = os.path.join(scratch_dir, "report.properties")
    with open(config, "w") as f:
        f.write("[report]\nstart_date = 2020-01-01\nend_date = 2020-02-01\n")
    out = os.path.join(scratch_dir, "summary")
    assert main(["run", "sector_summary", tables_dir(), "--config", config, "--out", out]) == 0
    sql = SECTOR_SUMMARY_SQL.replace("2021-03-03", "2020-01-01").replace("2021-03-05", "2020-02-01")
    check_against_sql(spark.read.parquet(out), sql, tables_dir())
