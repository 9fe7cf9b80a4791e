"""Documents to training data: filter, deduplicate, redact, mix and encode.

Every stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is
written and read back as the next stage's documents. All stages but the last
return the columns that they were given. The mixed order is that of the files by
name and of the rows in them; Spark reads files in another order, so the last
stage returns each document's ``place``, by which the result can be sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import mixing, near_duplicates, pieces, private_data, quality
from marketlens.llm.queries import held_out, tokenizer_file
from marketlens.llm.staging import removing_leftovers, staged, written_place
from marketlens.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality.fit(docs, read_table(spark, folder, "labels").where(~held_out()))
    return quality.with_scores(docs, model).where("predicted = 1").select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def redacted_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    found = private_data.find_private_data(docs)
    text = private_data.redacted(F.col("text"), F.col("spans"))
    return found.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in an order that mixes their sources to the target weights."""
    return mixing.in_mixed_order(mixing.mix_sources(docs)).select(docs.columns)


def encoded_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The SentencePiece ids of each document, and its place in the order that was written."""
    encoded = pieces.encode_pieces(docs.withColumn("place", written_place()), tokenizer_file("piece_bpe_32k.model"))
    return encoded.select("place", "doc_id", "source", "lang", "piece_ids")


STAGES = removing_leftovers([
    ("quality", good_documents),
    ("near_duplicates", distinct_documents),
    ("private_data", redacted_documents),
    ("mixing", mixed_documents),
    ("sentencepiece", encoded_documents),
])


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs
