"""Operations give back extra columns as they were, whatever their names."""

import re
from pathlib import Path

from pyspark.sql import functions as F

from marketlens import llm
from marketlens.llm import mixing, near_duplicates, private_data, quality, sharding


def test_columns_named_like_working_ones_come_back_unchanged(spark, scratch_dir):
    code = "".join(p.read_text() for p in Path(llm.__file__).parent.glob("*.py"))
    working = sorted(set(re.findall(r'"(_[a-z][a-z_]*)"', code)) - {"_metadata"}) + ["_kept0", "_kept1", "__order", "a.b"]
    assert {"_size", "_part", "_of", "_before", "_row", "_places", "_order", "_start", "_features"} <= set(working)
    rows = [(i, f"text number {i} by user{i}@mail.example " + "word " * (i % 9), "ab"[i % 2]) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").select(
        "*", *[F.concat(F.lit(f"{name} "), "doc_id").alias(name) for name in working])
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    docs.write.parquet(f"{scratch_dir}/t")

    results = {
        "mixed": mixing.mix_sources(docs, block_bytes=300),
        "scored": quality.with_scores(docs, quality.fit(docs, labels, steps=2, hashes=64)),
        "searched": private_data.find_private_data(docs),
        "distinct": near_duplicates.without_near_duplicates(docs),
        "sharded": sharding.shuffle_table(spark, f"{scratch_dir}/t", 3),
    }
    for name, result in results.items():
        assert set(docs.columns) <= set(result.columns), name
        found = result.select(*[F.col(f"`{c}`") for c in docs.columns]).collect()
        assert len(found) == 60, name
        assert all(r[c] == f"{c} {r.doc_id}" for r in found for c in working), name
