"""The order of documents through the stages that mix and encode them."""

import corpus_pipeline
from marketlens.llm import mixing
from marketlens.llm.staging import staged


def test_encoded_documents_keep_the_mixed_order(spark, monkeypatch):
    # Later files are larger, and Spark reads large files first.
    rows = [(i, "word " * (1 + i), "en", "a", 0) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    in_order = lambda mixed: mixed.repartitionByRange(4, "doc_id").sortWithinPartitions("doc_id")
    monkeypatch.setattr(mixing, "in_mixed_order", in_order)
    monkeypatch.setattr(corpus_pipeline.pieces, "encode_pieces", lambda docs, model: docs.selectExpr("*", "array(1) piece_ids"))
    monkeypatch.setenv("TOKENIZER_DIR", "")
    mixed = staged(corpus_pipeline.mixed_documents(spark, docs, ""), "mixed")
    assert [r.doc_id for r in mixed.collect()] != list(range(400))
    encoded = staged(corpus_pipeline.encoded_documents(spark, mixed, ""), "encoded")
    assert [r.doc_id for r in encoded.orderBy("place").collect()] == list(range(400))
