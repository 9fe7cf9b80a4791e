"""Approximate statistics against exact brute-force answers."""

import pytest
from table_checks import tables_dir, duck

from marketlens.plans import audits as A


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_volume_quantiles_are_within_one_percent_of_rank(spark, folder):
    root = tables_dir(folder)
    got = {r["sector"]: r for r in A.approx_volume_quantiles_job(spark, root).collect()}
    con = duck(root)
    groups = con.execute(
        "SELECT sector, list(volume ORDER BY volume) FROM bar_history WHERE volume IS NOT NULL GROUP BY sector"
    ).fetchall()
    assert set(got) == {g[0] for g in groups}
    for sector, values in groups:
        n = len(values)
        row = got[sector]
        assert row["n"] == n
        for q, v in ((0.5, row["p50"]), (0.99, row["p99"])):
            assert v in values
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            target = q * n
            slack = 0.01 * n + 1
            assert lo - slack <= target <= hi + slack, (sector, q, v, lo, hi, n)


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_distinct_quotes_within_five_percent_and_exact_when_small(spark, folder):
    root = tables_dir(folder)
    got = {r["date"]: (r["tickers"], r["rows"]) for r in A.approx_distinct_quotes_job(spark, root).collect()}
    exact = duck(root).execute(
        f"SELECT date, count(DISTINCT ticker), count(*) FROM ({A.VALID_FEED_SQL}) GROUP BY date"
    ).fetchall()
    assert len(got) == len(exact)
    for date, n, rows in exact:
        est, got_rows = got[date]
        assert got_rows == rows
        if n <= 100:
            assert est == n
        else:
            assert abs(est - n) <= 0.05 * n


def test_distinct_estimate_on_large_made_up_groups(spark):
    # Made-up tickers for the test: 100k distinct names on one date.
    df = spark.range(100_000).selectExpr(
        "CAST(1 AS BIGINT) AS request_id", "current_timestamp() AS fetched_at",
        "concat('T', CAST(id AS STRING)) AS quote", "TIMESTAMP_NTZ'2024-01-02 00:00:00' AS trade_ts",
        "1.0D AS open", "1.0D AS high", "1.0D AS low", "1.0D AS close", "1.0D AS adj_close",
        "1.0D AS volume", "0.0D AS dividends", "0.0D AS stock_splits",
    )
    from marketlens.operators.approx import approx_distinct_quotes

    (row,) = approx_distinct_quotes(df).collect()
    assert abs(row["tickers"] - 100_000) <= 0.05 * 100_000
    assert row["rows"] == 100_000
