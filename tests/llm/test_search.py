"""Word and vector search against brute force on rows built here."""

import math
import random
import tracemalloc
from collections import Counter

import numpy as np
from table_checks import counted_rows

from marketlens.llm import search, vectors


def test_bm25_equals_brute_force(spark):
    draw = random.Random(5)
    texts = {i: " ".join(f"w{int(draw.paretovariate(0.6)) % 400}" for _ in range(draw.randrange(1, 60))) for i in range(400)}
    texts |= {400: None, 401: "", 402: texts[0], 403: "unique"}
    texts |= {i: texts[i % 50] for i in range(500, 700)}  # copies tie, also across shards
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = search.bm25_top_k(docs, docs.where("doc_id % 20 = 0 or doc_id = 403"), k=5, shard_rows=90, query_rows=7, block=8).toPandas()
    words = {i: Counter(t.split()) for i, t in texts.items() if t}
    seen = Counter(w for c in words.values() for w in c)
    n, mean = len(words), sum(sum(c.values()) for c in words.values()) / len(words)
    idf = {w: math.log1p((n - m + 0.5) / (m + 0.5)) for w, m in seen.items()}
    for q in [i for i in words if i % 20 == 0]:
        scores = {i: sum(idf[w] * c[w] * 2.2 / (c[w] + 1.2 * (0.25 + 0.75 * sum(c.values()) / mean)) for w in words[q] if w in c)
                  for i, c in words.items() if i != q}
        best = sorted((-round(s, 9), i) for i, s in scores.items() if s > 0)[:5]
        got = found[found.query_id == q].sort_values("rank")
        assert list(got.doc_id) == [i for _, i in best] and np.allclose(got.score, [-s for s, _ in best])
    assert not (found.query_id == 403).any()


def test_tables_are_shuffled_once_however_many_parts_meet(spark):
    docs = spark.range(300).selectExpr("id AS doc_id", "concat_ws(' ', 'all', 'w' || id % 7, 'v' || id % 11) AS text")
    found = search.bm25_top_k(docs, docs.where("doc_id % 3 = 0"), k=2, shard_rows=100, query_rows=10)
    assert len(found.collect()) == 200
    # Ten parts of the queries meet three shards; copies for each would be 3,000 documents and 300 queries.
    assert counted_rows(found._jdf.queryExecution().executedPlan(), ("Exchange",), "shuffleRecordsWritten") < 1200


def test_building_an_index_needs_little_memory_besides_it():
    draw = np.random.default_rng(3)
    hashes = draw.integers(-(2**63), 2**63 - 1, 50_000)
    words = hashes[(50_000 * draw.random(400_000) ** 3).astype(int)]
    tracemalloc.start()
    try:
        index = search.BlockIndex(np.arange(1000), np.full(1000, 400), words, 400.0, 1.2, 0.75, 64)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert list(index.words) == sorted(set(words.tolist()))
    assert peak < 48 * len(words)


def test_vector_search_finds_nearly_all_neighbours(spark):
    draw = np.random.default_rng(2)
    points = draw.normal(size=(3000, 8)) * draw.uniform(0.5, 2, (3000, 1))
    points[100:400] = points[100]  # many copies of one vector
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(9000, None), (9001, [0.0] * 8), (9002, [float("nan")] * 8), (9003, [None] * 8), (9004, []), (None, [1.0] * 8)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = vectors.nearest_neighbours(table, table.where("vec_id % 20 = 0"), k=10, list_rows=100).toPandas()
    hits = 0
    for q in range(0, 3000, 20):
        scores = (points * points[q]).sum(axis=1)
        scores[q] = -np.inf
        got = found[found.query_id == q].sort_values("rank")
        assert list(got["rank"]) == list(range(1, 11)) and np.allclose(got.score, scores[got.vec_id])
        hits += (got.score >= np.sort(scores)[-10] - 1e-9).sum()
    assert hits >= 0.9 * 1500
    copies = found[found.query_id == 200].sort_values("rank")
    if copies.score.nunique() == 1:
        assert list(copies.vec_id) == list(range(100, 110))
    assert vectors.nearest_neighbours(table.where("vec_id > 8999"), table).count() == 0


def test_recall_holds_with_over_a_thousand_lists(spark):
    points = np.random.default_rng(4).normal(size=(10_000, 32)).astype(np.float32)
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<float>")
    found = vectors.nearest_neighbours(table, table.where("vec_id % 400 = 0"), k=10, list_rows=9).toPandas()
    hits = 0
    for q, got in found.groupby("query_id"):
        scores = points.astype(float) @ points[q]
        scores[q] = -np.inf
        hits += (got.score >= np.sort(scores)[-10] - 1e-4).sum()
    assert hits >= 0.97 * 250


def test_ties_between_different_vectors_go_to_the_smaller_ids(spark):
    bits = np.array([[i >> b & 1 for b in range(10)] for i in range(1, 1024)], float)[::-1]
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(bits)], "vec_id long, embedding array<double>")
    found = vectors.nearest_neighbours(table, table.where("vec_id % 100 = 7"), k=10, list_rows=2000)
    for q, got in found.toPandas().groupby("query_id"):
        scores = bits @ bits[q]
        best = [i for i in np.lexsort((np.arange(len(bits)), -scores)) if i != q][:10]
        assert list(got.sort_values("rank").vec_id) == best
