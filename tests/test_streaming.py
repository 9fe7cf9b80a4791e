"""Streaming jobs: final tables against the same results stated in SQL, restart, replay and
arrival order."""

import os
import shutil

import pytest
from table_checks import assert_same_rows, check_against_sql, tables_dir

from marketlens.operators.feed import latest_feed_bars
from marketlens.streaming import jobs as J
from marketlens.streaming.merge_table import write_batch

CASES = [
    (J.feed_stream_ingest_job, J.FEED_STREAM_INGEST_SQL),
    (J.stream_session_close_job, J.STREAM_SESSION_CLOSE_SQL),
    (J.stream_request_audit_job, J.STREAM_REQUEST_AUDIT_SQL),
    (J.stream_sector_summary_job, J.STREAM_SECTOR_SUMMARY_SQL),
    (J.session_close_board_job, J.SESSION_CLOSE_BOARD_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_matches_sql(spark, folder, job, sql):
    root = tables_dir(folder)
    check_against_sql(job(spark, root), sql, root)


def _rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture
def landed_feed(spark, scratch_dir):
    """The odd feed split into six landed files, returned in name order."""
    src = os.path.join(scratch_dir, "src")
    feed = spark.read.parquet(os.path.join(tables_dir("odd"), "bar_feed.parquet"))
    feed.repartition(6).write.parquet(src)
    files = sorted(f for f in os.listdir(src) if f.endswith(".parquet"))
    return feed, src, files


def _land(src, files, landing):
    """Copy files into a landing folder with strictly increasing modification
    times, so the file source picks them up in the given order."""
    os.makedirs(landing, exist_ok=True)
    start = 1_600_000_000 + len(os.listdir(landing))
    for i, f in enumerate(files):
        target = os.path.join(landing, f)
        shutil.copy(os.path.join(src, f), target)
        os.utime(target, (start + i, start + i))


def test_restart_loses_and_doubles_nothing(spark, scratch_dir, landed_feed):
    feed, src, files = landed_feed
    landing, table = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "table")
    quarantine, cp = os.path.join(scratch_dir, "q"), os.path.join(scratch_dir, "cp")
    _land(src, files[:2], landing)
    J.start_latest_bar_table(spark, landing, table, quarantine, cp, max_files_per_trigger=1).awaitTermination()
    _land(src, files[2:], landing)
    J.start_latest_bar_table(spark, landing, table, quarantine, cp, max_files_per_trigger=1).awaitTermination()
    got = J.read_latest_bar_table(spark, table)
    want = latest_feed_bars(feed)
    assert_same_rows(got.columns, _rows(got), want.columns, _rows(want))
    rejects = spark.read.parquet(quarantine).drop("batch_id")
    assert rejects.count() == J.rejects_partial(feed).count()


def test_replayed_batch_replaces_its_earlier_write(spark, scratch_dir, landed_feed):
    feed, _, _ = landed_feed
    table = os.path.join(scratch_dir, "table")
    part = J.latest_bar_partial(feed)
    write_batch(part, table, 0)
    before = _rows(J.read_latest_bar_table(spark, table))
    write_batch(part, table, 0)
    after = J.read_latest_bar_table(spark, table)
    assert_same_rows(after.columns, _rows(after), after.columns, before)


def test_arrival_order_does_not_matter(spark, scratch_dir, landed_feed):
    feed, src, files = landed_feed
    results = []
    for name, order in [("fwd", files), ("rev", list(reversed(files)))]:
        landing = os.path.join(scratch_dir, name)
        _land(src, order, landing)
        table = os.path.join(scratch_dir, name + "_audit")
        stream = J.read_landed_stream(spark, landing, J.FEED_SCHEMA, 1)
        J.run_merge_stream(
            stream, {"audit": (table, J.request_audit_partial)}, os.path.join(scratch_dir, name + "_cp")
        ).awaitTermination()
        results.append(J.merge_request_audit(J.read_partials(spark, table)))
    a, b = results
    assert_same_rows(a.columns, _rows(a), b.columns, _rows(b))


def test_board_is_the_same_for_any_batches_and_order(spark, scratch_dir):
    root = tables_dir("odd")
    from marketlens.sources.tables import BarTables

    src = os.path.join(scratch_dir, "src")
    feed = spark.read.parquet(os.path.join(root, "bar_feed.parquet"))
    feed.repartitionByRange(6, "fetched_at").sortWithinPartitions("fetched_at").write.parquet(src)
    newest_first = sorted((f for f in os.listdir(src) if f.endswith(".parquet")), reverse=True)
    landing = os.path.join(scratch_dir, "polls")
    _land(src, newest_first, landing)
    boards = []
    for files in (1, 1000):
        table = os.path.join(scratch_dir, f"board{files}")
        J.start_session_close(
            spark, landing, BarTables(spark, root).load_requests, table, os.path.join(scratch_dir, f"cp{files}"),
            max_files_per_trigger=files,
        ).awaitTermination()
        boards.append(J.read_closed_sessions(spark, table))
    assert boards[0].count() > 0
    assert_same_rows(boards[0].columns, _rows(boards[0]), boards[1].columns, _rows(boards[1]))
    check_against_sql(boards[0], J.SESSION_CLOSE_BOARD_SQL, root)


def test_closed_only_keeps_sessions_before_the_last_one(spark):
    root = tables_dir("odd")
    import tempfile

    base = tempfile.mkdtemp(prefix="marketlens-close-")
    from marketlens.sources.tables import BarTables

    J.start_session_close(
        spark, os.path.join(root, "bar_feed.parquet"), BarTables(spark, root).load_requests,
        os.path.join(base, "t"), os.path.join(base, "cp"),
    ).awaitTermination()
    every = J.read_session_close(spark, os.path.join(base, "t"))
    closed = J.read_session_close(spark, os.path.join(base, "t"), closed_only=True)
    last = max(r["date"] for r in every.collect())
    assert closed.count() == every.where(every["date"] < last).count() > 0


def test_layered_table_reads_the_same_and_stays_bounded(spark, scratch_dir, landed_feed):
    from marketlens.streaming.merge_table import latest_layer

    feed, src, files = landed_feed
    landing, table = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "table")
    quarantine, cp = os.path.join(scratch_dir, "q"), os.path.join(scratch_dir, "cp")
    for chunk in (files[:3], files[3:]):
        _land(src, chunk, landing)
        J.start_latest_bar_table(
            spark, landing, table, quarantine, cp, max_files_per_trigger=1, compact_every=2
        ).awaitTermination()
    assert latest_layer(spark, table) == 4
    assert sorted(os.listdir(os.path.join(table, "base=4"))) == ["batch_id=4", "batch_id=5"]
    got = J.read_latest_bar_table(spark, table)
    want = latest_feed_bars(feed)
    assert_same_rows(got.columns, _rows(got), want.columns, _rows(want))


@pytest.mark.parametrize("files_per_batch,every,shuffles", [(1000, 100, 0), (1, 1, 0), (1, 100, 1)])
def test_a_single_partial_is_not_merged_again(spark, scratch_dir, landed_feed, files_per_batch, every, shuffles):
    feed, src, files = landed_feed
    landing, table = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "table")
    _land(src, files, landing)
    J.start_latest_bar_table(
        spark, landing, table, os.path.join(scratch_dir, "q"), os.path.join(scratch_dir, "cp"),
        max_files_per_trigger=files_per_batch, compact_every=every,
    ).awaitTermination()
    got = J.read_latest_bar_table(spark, table)
    assert got._jdf.queryExecution().executedPlan().toString().count("Exchange") == shuffles
    want = latest_feed_bars(feed)
    assert_same_rows(got.columns, _rows(got), want.columns, _rows(want))


def test_layered_counts_are_not_doubled(spark, scratch_dir, landed_feed):
    feed, src, files = landed_feed
    landing = os.path.join(scratch_dir, "landing")
    _land(src, files, landing)
    table = os.path.join(scratch_dir, "audit")
    stream = J.read_landed_stream(spark, landing, J.FEED_SCHEMA, 1)
    J.run_merge_stream(
        stream,
        {"audit": (table, J.request_audit_partial, J.combine_request_audit)},
        os.path.join(scratch_dir, "cp"),
        compact_every=3,
    ).awaitTermination()
    got = J.merge_request_audit(J.read_partials(spark, table))
    want = J.merge_request_audit(J.request_audit_partial(feed))
    assert_same_rows(got.columns, _rows(got), want.columns, _rows(want))


def test_table_keeps_its_layers_without_success_markers(spark, scratch_dir, landed_feed):
    feed, src, files = landed_feed
    landing, table, cp = (os.path.join(scratch_dir, n) for n in ("landing", "audit", "cp"))
    marks = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    spark.conf.set(marks, "false")
    try:
        for chunk, every in ((files[:3], 2), (files[3:], 5)):
            _land(src, chunk, landing)
            J.run_merge_stream(
                J.read_landed_stream(spark, landing, J.FEED_SCHEMA, 1),
                {"audit": (table, J.request_audit_partial, J.combine_request_audit)}, cp, compact_every=every,
            ).awaitTermination()
    finally:
        spark.conf.unset(marks)
    assert not [f for _, _, names in os.walk(table) for f in names if f == "_SUCCESS"]
    got = J.merge_request_audit(J.read_partials(spark, table))
    want = J.merge_request_audit(J.request_audit_partial(feed))
    assert_same_rows(got.columns, _rows(got), want.columns, _rows(want))
