"""Mixing, sharding and web archives on small tables built here."""

import hashlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from marketlens.llm import mixing, sharding, warc


def test_every_prefix_is_within_one_block_of_the_exact_shares():
    shares, supply = {"a": 60, "b": 30, None: 10}, {"a": 60, "b": 30, None: 10}
    placed, done = mixing.schedule(shares, supply), Counter()
    assert sorted(p[4] for p in placed) == list(range(100))
    for source, _, release, deadline, slot in placed:
        assert release <= slot < deadline
        done[source] += 1
        assert all(abs(done[s] - n * (slot + 1) / 100) < 1 for s, n in shares.items())


def test_long_orders_keep_to_the_exact_weights(spark):
    weights, supply = {"a": 2.0, "b": 1.0, "c": 0.0007}, {"a": 20_000, "b": 10_000, "c": 7}
    placed = mixing.scheduled(spark, mixing.whole_shares(weights), supply, 1000).toPandas().sort_values("mix_slot")
    assert list(placed.mix_slot) == list(range(30_007))
    for source, weight in weights.items():
        done = (placed._s == source).cumsum().to_numpy()
        assert abs(done - weight / sum(weights.values()) * np.arange(1, 30_008)).max() < 1


def test_mix_places_every_row_once(spark):
    rows = [(i, "x" * (i % 50), ["a", "b", None][min(i % 5, 2)], i) for i in range(2000)] + [(None, None, None, 0), (1, "x", "b", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, mix_slot long")
    mixed = mixing.mix_sources(docs, {"a": 3.0, "b": 1.0}, block_bytes=200, cycle=20, part_rows=100)
    found = mixed.toPandas()
    assert len(found) == len(rows) and (found.mix_slot < found.mix_deadline).all() and (found.mix_slot >= found.mix_release).all()
    assert found.groupby("mix_slot").source.nunique(dropna=False).max() == 1
    assert [r.mix_slot for r in mixing.in_mixed_order(mixed, 7).collect()] == sorted(found.mix_slot)
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_hypergeometric_draws_have_the_right_mean_and_spread():
    rng = np.random.default_rng(0)
    drawn = [sharding.hypergeometric(rng, 30, 70, 20) for _ in range(20_000)]
    assert abs(np.mean(drawn) - 6) < 0.05 and abs(np.var(drawn) - 20 * 0.3 * 0.7 * 80 / 99) < 0.1
    assert 0 <= sharding.hypergeometric(rng, 10**11, 10**12, 10**6) <= 10**6


def test_shards_are_exact_and_gapless(spark, scratch_dir):
    rows = [(i % 90, None if i % 7 == 0 else "t", "x") for i in range(1003)]
    spark.createDataFrame(rows, "doc_id long, text string, shard string").repartition(5).write.parquet(f"{scratch_dir}/t")
    found = sharding.shuffle_table(spark, f"{scratch_dir}/t", 4, block_rows=100).toPandas()
    assert sorted(found.groupby("shard").size()) == [250, 251, 251, 251]
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in found.groupby("shard"))
    assert Counter(found.doc_id) == Counter(r[0] for r in rows)


def test_archives_round_trip(spark):
    long = "é<p>" * 500
    rows = [(1, "http://a/\r\nX: y", long), (2, None, long), (3, "http://c", "short"), (4, "http://d", "short"), (5, "http://e", None), (None, "u", "z")]
    pages = spark.createDataFrame([(*r, 0) for r in rows], "page_id long, url string, html string, payload_bytes int")
    index = warc.write_archives(pages)
    found = {r.page_id: r for r in warc.read_records(index).collect()}
    assert len(found) == 6 and found[1].record_type == "revisit" and found[1].refers_to == 2 and found[1].payload is None
    assert found[1].url == "http://a/%0D%0AX: y" and found[2].url is None
    for page_id, _, html in rows:
        body = (html or "").encode()
        assert found[page_id].payload_digest == hashlib.sha1(body).hexdigest() and found[page_id].payload_bytes == len(body)
        assert page_id == 1 or bytes(found[page_id].payload) == body
    assert [r.page_id for r in warc.read_records(index.where("page_id = 3")).collect()] == [3]
    assert warc.read_records(index.where(F.lit(False))).count() == 0


def test_neighbouring_ranges_share_a_read():
    assert list(warc.ranges([(0, 10), (10, 10), (50, 5), (56, 100)], gap=5, most=60)) == [
        (0, 20, [0, 1]), (50, 55, [2]), (56, 156, [3])]
