"""Shared fixtures: one local Spark session and the test table folders.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from marketlens.sources.tables import TABLE_NAMES, table_path


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str = "sf0.01") -> str:
    return os.path.join(data_dir(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="marketlens-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("marketlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="marketlens-")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with the deployment tables registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(root, name)}')")
    return con


def _plain(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _plain(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_plain(x) for x in v)
    return v


def _is_null(v) -> bool:
    return v is None or (isinstance(v, float) and math.isnan(v))


def _key(v):
    if _is_null(v):
        return (0, 0, 0, "")
    if isinstance(v, bool):
        return (1, 0, int(v), "")
    if isinstance(v, (int, float)):
        return (1, 0, v, "")
    return (1, 1, 0, str(v))


def _sorted(rows) -> list[tuple]:
    rows = [tuple(_plain(v) for v in r) for r in rows]
    return sorted(rows, key=lambda r: tuple(_key(v) for v in r))


def _same(a, b) -> bool:
    if _is_null(a) or _is_null(b):
        return _is_null(a) and _is_null(b)
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
        except (TypeError, ValueError):
            return False
    return a == b


def assert_same_rows(actual_cols, actual_rows, expected_cols, expected_rows):
    """Compare two result sets as multisets of rows (column names and order
    must agree; doubles are compared with a small relative tolerance)."""
    assert list(actual_cols) == list(expected_cols)
    a = _sorted(actual_rows)
    e = _sorted(expected_rows)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for ra, re_ in zip(a, e):
        assert all(_same(x, y) for x, y in zip(ra, re_)), f"{ra} != {re_}"


def sql_rows(root: str, sql: str):
    cur = duck(root).execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def check_against_sql(spark_df, sql: str, root: str):
    """Run ``sql`` in DuckDB over ``root`` and compare with ``spark_df``."""
    cols, rows = sql_rows(root, sql)
    assert_same_rows(spark_df.columns, [tuple(r) for r in spark_df.collect()], cols, rows)


def counted_rows(plan, kinds: tuple[str, ...], metric: str) -> int:
    """Sum of a metric over the steps of these kinds in a plan that has run."""
    name = plan.nodeName()
    if name == "AdaptiveSparkPlan":
        return counted_rows(plan.executedPlan(), kinds, metric)
    if name.endswith("QueryStage"):
        return counted_rows(plan.plan(), kinds, metric)
    drops = "LeftSemi" in plan.simpleString(1000)  # such a join copies no row
    own = plan.metrics().apply(metric).value() if name in kinds and not drops else 0
    return own + sum(counted_rows(plan.children().apply(i), kinds, metric) for i in range(plan.children().size()))


def joined_rows(df) -> int:
    """Rows that the joins of a collected table made."""
    joins = ("BroadcastHashJoin", "SortMergeJoin", "ShuffledHashJoin", "BroadcastNestedLoopJoin", "CartesianProduct")
    return counted_rows(df._jdf.queryExecution().executedPlan(), joins, "numOutputRows")
