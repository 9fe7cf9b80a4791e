"""Held-out accuracy of the quality classifier, and the whole pipeline."""

import os

import pytest
from pyspark.sql import functions as F
from table_checks import tables_dir

import corpus_pipeline
from marketlens.llm import quality
from marketlens.llm.queries import scored_quality
from marketlens.sources.tables import read_table


def test_held_out_accuracy(spark):
    root = tables_dir("sf0.1")
    labels = read_table(spark, root, "labels")
    scored = scored_quality(spark, root).where("held_out").join(labels, "doc_id").toPandas()
    assert (scored.predicted == scored.quality).mean() > 0.93
    assert scored.predicted[scored.quality == 1].mean() > 0.97


def test_null_and_empty_texts_get_a_score(spark):
    docs = spark.createDataFrame([(i, f"plain words number {i}", "x") for i in range(40)] + [(40, None, "x"), (41, "", "x")],
                                 "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)] + [(None, 1), (41, None)], "doc_id long, quality int")
    rows = quality.with_scores(docs, quality.fit(docs, labels, hashes=64, steps=5)).where("doc_id >= 40").collect()
    assert len(rows) == 2 and rows[0].score == rows[1].score and 0 <= rows[0].score <= 1


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
def test_pipeline_keeps_columns_until_the_last_stage(spark):
    root = tables_dir("odd")
    docs = read_table(spark, root, "documents")
    first = corpus_pipeline.good_documents(spark, docs, root)
    assert first.columns == docs.columns and 0.7 * docs.count() < first.count() < docs.count()
    done = corpus_pipeline.run(spark, root)
    assert done.columns == ["place", "doc_id", "source", "lang", "piece_ids"]
    assert done.where(F.size("piece_ids") < 0).count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
def test_pipeline_of_an_empty_table(spark, scratch_dir):
    root = tables_dir("odd")
    read_table(spark, root, "documents").limit(0).write.parquet(f"{scratch_dir}/documents.parquet")
    read_table(spark, root, "labels").write.parquet(f"{scratch_dir}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
