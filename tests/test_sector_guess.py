"""Sector proposals: held-out accuracy and candidate coverage."""

from table_checks import tables_dir
from pyspark.sql import functions as F

from marketlens.operators.sector_guess import missing_sector_guess, sector_labels
from marketlens.sources.tables import BarTables


def test_spellings_share_one_label(spark):
    # Made-up directory rows for the test.
    sec = spark.createDataFrame(
        [("A", "Technology"), ("B", "Technology"), ("C", "technology"), ("D", "Technology ")],
        "quote string, sector string",
    )
    hist = spark.createDataFrame([("A", "Technology ")], "quote string, sector string")
    got = {r["sector"]: r["label"] for r in sector_labels(sec, hist).collect()}
    assert set(got.values()) == {"Technology"} and len(got) == 3


def test_held_out_sectors_are_recovered_from_industry(spark):
    t = BarTables(spark, tables_dir("sf0.1"))
    sec = t.securities
    shared = (
        sec.where(F.col("sector").isNotNull() & F.col("industry").isNotNull())
        .groupBy("industry").count().where("count > 1").select("industry")
    )
    first = sec.join(shared, "industry").groupBy("industry").agg(F.min("quote").alias("quote"))
    held = [r["quote"] for r in first.collect()]
    assert held
    truth = {r["quote"]: r["sector"].strip() for r in sec.where(F.col("quote").isin(held)).collect()}
    hide = F.col("quote").isin(held)
    masked_sec = sec.withColumn("sector", F.when(hide, None).otherwise(F.col("sector")))
    masked_hist = t.history.withColumn("sector", F.when(hide, None).otherwise(F.col("sector")))
    out = {r["quote"]: r for r in missing_sector_guess(masked_sec, masked_hist, t.feed).collect()}
    assert set(held) <= set(out)
    right = sum(out[q]["proposed_sector"].lower() == truth[q].lower() for q in held)
    assert right / len(held) >= 0.8
    assert all(out[q]["method"] == "industry" for q in held)


def test_every_candidate_gets_one_row(spark):
    t = BarTables(spark, tables_dir("odd"))
    out = missing_sector_guess(t.securities, t.history, t.feed)
    assert out.count() == out.select("quote").distinct().count()
    nulls = t.history.where(F.col("sector").isNull()).select(F.upper(F.trim("quote"))).distinct().count()
    assert out.count() >= nulls


def test_no_evidence_gives_no_proposal(spark):
    # Made-up fund for the test: it has neither sector nor industry anywhere.
    sec = spark.createDataFrame(
        [("FUND", None, None, "ETF"), ("A", "Energy", "Oil", "EQUITY")],
        "quote string, sector string, industry string, quote_type string",
    )
    hist = spark.createDataFrame([("FUND", None), ("A", "Energy")], "quote string, sector string")
    rows = missing_sector_guess(sec, hist, hist.select("quote")).collect()
    assert [tuple(r) for r in rows] == [("FUND", "ETF", None, None, None)]
