"""What each loader run delivered, and how much of it was new.

A loader run is one ``load_requests`` row. History fetches and intraday polls
deliver rows to the raw feed; wide downloads deliver ticker elements in panel
rows (a gap element, all six values missing, is no delivery). A delivered
row is accepted when it can become a bar: four prices present and not NaN,
volume absent, NaN or whole. A session is new when the stored history holds
no row for its (ticker, date), tickers compared trimmed and upper-cased.

Plan: feed rows and panel elements are reduced to one row per
(request, ticker, session) with map-side combining, so repeated fetches and
the hundreds of polls of a hot ticker collapse before any join. The stored
keys are reduced to distinct (ticker, session) pairs, and one equi-join
marks the sessions already stored. A last aggregate per request gives the
counts. Neither side is broadcast; adaptive execution decides from measured
sizes and splits skewed join keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.config import VALID_PERIODS
from marketlens.functions.bars import feed_row_valid, ticker, trade_date
from marketlens.operators.history import keyed
from marketlens.operators.panels import panel_elements


def _deliveries(feed: DataFrame, panels: DataFrame) -> DataFrame:
    """Every delivered row as (request_id, ticker, date, ok)."""
    fetched = feed.select(
        "request_id",
        ticker("quote").alias("ticker"),
        trade_date("trade_ts").alias("date"),
        feed_row_valid().alias("ok"),
    )
    downloaded = panel_elements(panels).where(~F.col("gap")).select(
        "request_id",
        ticker("quote").alias("ticker"),
        "date",
        feed_row_valid().alias("ok"),
    )
    return fetched.unionByName(downloaded)


def load_run_audit(
    load_requests: DataFrame, feed: DataFrame, panels: DataFrame, history: DataFrame
) -> DataFrame:
    """One row per load request: whether its period is valid, rows
    delivered, accepted and rejected, distinct sessions accepted, sessions
    the stored history did not hold yet, and the first and last accepted
    session date. Requests that delivered nothing count zero."""
    per_session = _deliveries(feed, panels).groupBy("request_id", "ticker", "date").agg(
        F.count(F.lit(1)).alias("received"),
        F.count(F.when(F.col("ok"), F.lit(1))).alias("accepted"),
    )
    stored = keyed(history, normalize=True).select("ticker", "date").distinct().withColumn(
        "stored", F.lit(True)
    )
    marked = per_session.join(stored, ["ticker", "date"], "left")
    took = F.col("accepted") > 0
    per_request = marked.groupBy("request_id").agg(
        F.sum("received").alias("rows_received"),
        F.sum("accepted").alias("rows_accepted"),
        F.count(F.when(took, F.lit(1))).alias("sessions"),
        F.count(F.when(took & F.col("stored").isNull(), F.lit(1))).alias("new_sessions"),
        F.min(F.when(took, F.col("date"))).alias("first_date"),
        F.max(F.when(took, F.col("date"))).alias("last_date"),
    )
    runs = load_requests.select(
        "request_id",
        "fetch_kind",
        F.coalesce(F.col("period").isin(list(VALID_PERIODS)), F.lit(False)).alias("period_ok"),
    )
    zero = F.lit(0).cast("bigint")
    out = runs.join(per_request, "request_id", "left")
    return out.select(
        "request_id",
        "fetch_kind",
        "period_ok",
        F.coalesce("rows_received", zero).alias("rows_received"),
        F.coalesce("rows_accepted", zero).alias("rows_accepted"),
        (F.coalesce("rows_received", zero) - F.coalesce("rows_accepted", zero)).alias("rows_rejected"),
        F.coalesce("sessions", zero).alias("sessions"),
        F.coalesce("new_sessions", zero).alias("new_sessions"),
        "first_date",
        "last_date",
    )
