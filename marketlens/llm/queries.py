"""Jobs over the tables of a folder, one for each operation on training data.

Each takes ``(spark, folder)`` and returns a digest of what the operation made.
Tokenizer files are read from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import byte_pairs, mixing, near_duplicates, pieces, private_data, quality, search, sharding, token_counts, vectors, warc
from marketlens.llm.staging import whole_text
from marketlens.sources.tables import read_table, table_path


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in a mix of its sources, weighted by the root of their sizes."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    return mixing.mix_sources(docs).drop("text")


def private_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts, and the places of all spans."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = private_data.find_private_data(docs, keep_text=False)
    count = lambda kind: F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, private_data.KINDS),
        F.sha2(private_data.listed(F.col("base_spans")).cast("binary"), 256).alias("base_sha256"),
        private_data.listed(F.col("spans")).alias("spans"),
    )


def held_out(doc_id: str = "doc_id"):
    """Whether a document's label is kept from learning: about one in five."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(5)) == 0


def scored_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labels that are not held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(~held_out())
    scored = quality.with_scores(docs, quality.fit(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def counted_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 2048."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    counted = token_counts.with_token_counts(docs, tokenizer_file("word_bpe_49k.json"))
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def encoded_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text."""
    model = tokenizer_file("piece_bpe_32k.model")
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    both = pieces.decode_pieces(pieces.encode_pieces(docs, model), model)
    return both.select(
        "doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"),
        (F.col("decoded") == F.replace(whole_text(), F.lit(pieces.MARK), F.lit(" "))).alias("round_trip"),
    )


def byte_pair_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the bytes that they decode to."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    both = byte_pairs.decode_bytes(byte_pairs.encode_bytes(docs, ranks), ranks)
    listed = F.replace(F.btrim(F.to_json("token_ids"), F.lit("[]")), F.lit(","), F.lit(" "))
    return both.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(listed.cast("binary"), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicates_of(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to."""
    return near_duplicates.near_duplicate_classes(read_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to web archives and read back through their index."""
    index = warc.write_archives(read_table(spark, folder, "pages"))
    records = warc.read_records(index)
    body = F.col("payload")
    return records.select(
        "page_id", "payload_bytes",
        F.when(body.isNull(), F.col("payload_digest")).otherwise(F.sha1(body)).alias("payload_digest"),
        "record_type", "refers_to",
    )


def uniform_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 24 uniformly shuffled shards of equal row counts."""
    placed = sharding.shuffle_table(spark, table_path(folder, "documents"), shards=24)
    text = whole_text()
    return placed.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    table = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    return vectors.nearest_neighbours(table, table.where("vec_id % 20 = 0"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 best BM25 matches of every document whose id is divisible by 100."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return search.bm25_top_k(docs, docs.where("doc_id % 100 = 0"))
