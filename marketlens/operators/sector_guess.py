"""Propose a sector for tickers stored or fetched without one.

Candidates are tickers with stored rows whose sector is NULL, and fetched
tickers the directory gives no sector. Evidence is used in order of
strength, each step learned from tickers whose sector is known:

1. ``directory``: the directory has a sector for the ticker (spelling
   normalised: ``technology`` and ``Technology `` become ``Technology``);
2. ``history``: the ticker's own stored rows carry a sector;
3. ``industry``: the directory names the ticker's industry, and labelled
   tickers of that industry agree on a sector (confidence = their share).

A ticker without any of these gets no proposal: funds, for one, have no sector.

Every step is an aggregation or an equi-join. The label tables hold one row
per sector spelling; Spark's size checks decide whether to broadcast them.
Stored rows per (ticker, sector spelling), a small table, are checkpointed to
the session's shared checkpoint folder, so the stored bars are scanned once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.bars import ticker
from marketlens.session import checkpoint_root


def stored_sector_counts(history: DataFrame) -> DataFrame:
    """Stored rows per (ticker, sector spelling), NULL sector included.

    One scan of the history combined map-side; the result has one row per
    ticker and spelling, so every later step reads this small table instead
    of the bars.
    """
    return history.groupBy(ticker("quote").alias("ticker"), "sector").agg(
        F.count(F.lit(1)).alias("n")
    )


def sector_labels(securities: DataFrame, history: DataFrame) -> DataFrame:
    """Map every seen sector spelling to one canonical label.

    Spellings that agree after trimming and lower-casing share the label;
    the label is the most common clean spelling (no surrounding spaces,
    not all lower case).
    """
    return _labels_from_counts(securities, stored_sector_counts(history))


def _labels_from_counts(securities: DataFrame, stored: DataFrame) -> DataFrame:
    seen = securities.select("sector", F.lit(1).cast("bigint").alias("n")).unionByName(
        stored.select("sector", "n")
    ).where(F.col("sector").isNotNull())
    counted = seen.groupBy("sector").agg(F.sum("n").alias("n"))
    clean = (F.col("sector") == F.trim("sector")) & (F.col("sector") != F.lower("sector"))
    keyed = counted.withColumn("key", F.lower(F.trim("sector")))
    best = keyed.groupBy("key").agg(F.max(F.struct(clean.alias("c"), "n", "sector")).alias("b"))
    labels = best.select("key", F.col("b.sector").alias("label"))
    return keyed.join(labels, "key").select("sector", "label")


def _labelled(df: DataFrame, labels: DataFrame, column: str = "sector") -> DataFrame:
    mapping = labels.select(F.col("sector").alias("_spelling"), "label")
    return df.join(mapping, df[column] == mapping["_spelling"], "left").drop("_spelling")


def missing_sector_guess(securities: DataFrame, history: DataFrame, feed: DataFrame) -> DataFrame:
    """One row per ticker stored or fetched without a sector: its directory
    quote type (funds carry no provider sector), the proposed sector, the
    evidence used and a confidence in [0, 1]; all three are null without evidence."""
    # Sector spellings per stored ticker, read by the label, candidate and
    # history steps: written once under the shared checkpoint folder, so the
    # bars are scanned once for all of them.
    checkpoint_root(history.sparkSession)
    stored = stored_sector_counts(history).checkpoint()
    labels = _labels_from_counts(securities, stored)
    directory = _labelled(
        securities.select(ticker("quote").alias("ticker"), "sector", "industry", "quote_type"), labels
    ).select("ticker", F.col("label").alias("dir_label"), "industry", "quote_type")

    stored_null = stored.where(F.col("sector").isNull()).select("ticker").distinct()
    fetched = feed.select(ticker("quote").alias("ticker")).distinct()
    fetched_unlabelled = fetched.join(
        directory.where(F.col("dir_label").isNotNull()).select("ticker"), "ticker", "left_anti"
    )
    candidates = stored_null.unionByName(fetched_unlabelled).distinct()

    hist_label = (
        _labelled(stored.where(F.col("sector").isNotNull()), labels)
        .groupBy("ticker", "label")
        .agg(F.sum("n").alias("n"))
        .groupBy("ticker")
        .agg(F.max(F.struct("n", "label")).alias("b"), F.sum("n").alias("total"))
        .select("ticker", F.col("b.label").alias("hist_label"), (F.col("b.n") / F.col("total")).alias("hist_conf"))
    )
    known = directory.where(F.col("dir_label").isNotNull())
    by_industry = (
        known.where(F.col("industry").isNotNull())
        .groupBy("industry", "dir_label")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("industry")
        .agg(F.max(F.struct("n", "dir_label")).alias("b"), F.sum("n").alias("total"))
        .select("industry", F.col("b.dir_label").alias("ind_label"), (F.col("b.n") / F.col("total")).alias("ind_conf"))
    )
    joined = (
        candidates.join(directory, "ticker", "left")
        .join(hist_label, "ticker", "left")
        .join(by_industry, "industry", "left")
    )
    method = (
        F.when(F.col("dir_label").isNotNull(), F.lit("directory"))
        .when(F.col("hist_label").isNotNull(), F.lit("history"))
        .when(F.col("ind_label").isNotNull(), F.lit("industry"))
    )
    proposed = F.coalesce("dir_label", "hist_label", "ind_label")
    confidence = F.coalesce(
        F.when(F.col("dir_label").isNotNull(), F.lit(1.0)),
        F.col("hist_conf"),
        F.col("ind_conf"),
    )
    return joined.select(
        F.col("ticker").alias("quote"),
        "quote_type",
        proposed.alias("proposed_sector"),
        method.alias("method"),
        confidence.cast("double").alias("confidence"),
    )
