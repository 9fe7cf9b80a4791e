"""Exact BM25 search with block-max WAND over an index in shards.

Each shard of documents has an inverted index whose postings are cut into blocks
of neighbouring documents; a block keeps the largest weight of each word. A query's
words are taken from rare to frequent. What the words still to come can add at most to a
block tells whether any of its documents can reach the k-th score; blocks that can't are
passed over, and a shard is left when none remains. That threshold rises while scoring, and
the first shards hand theirs on to the others. Word frequencies come from the whole
table, so the shards' results merge exactly.

Every part of the queries meets every shard. Both are shuffled once and then read by all
tasks that need them, so disk grows with the tables and not with the number of such pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.near_duplicates import word_hashes
from marketlens.llm.staging import staged


class BlockIndex:
    """Postings of one shard, by word and then by block of documents."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, words: np.ndarray, mean_words: float, k1: float, b: float, block: int):
        """``ids`` ascend; ``words`` has the words of all documents in turn, ``lengths`` of each.

        Words are hashes, so their first four bits cut them into slices of about one size.
        Sorting one slice at a time keeps what is needed besides the index small.
        """
        self.ids, self.block = ids, block
        doc_of = np.repeat(np.arange(len(ids), dtype=np.int32), lengths)
        norm = k1 * (1 - b + b * lengths / mean_words)
        slice_of = np.right_shift(words, 60, out=np.empty(len(words), np.int8), casting="unsafe")
        slices, postings, blocks = [], 0, 0
        for number in range(-8, 8):
            at = np.flatnonzero(slice_of == number)
            if not len(at):
                continue
            at = at[np.argsort(words[at], kind="stable")]  # documents stay in order within a word
            word, doc = words[at], doc_of[at]
            once = np.flatnonzero(np.r_[True, (word[1:] != word[:-1]) | (doc[1:] != doc[:-1])])
            times = np.diff(np.r_[once, len(word)])
            word, doc = word[once], doc[once]
            weight = times * (k1 + 1) / (times + norm[doc])
            place = doc // block
            new = np.flatnonzero(np.r_[True, (word[1:] != word[:-1]) | (place[1:] != place[:-1])])
            known, first = np.unique(word[new], return_index=True)
            slices.append((doc, weight, (new + postings).astype(np.int32), place[new], np.maximum.reduceat(weight, new), known, first + blocks))
            postings, blocks = postings + len(doc), blocks + len(new)
        del doc_of, slice_of
        columns = list(zip(*slices))
        del slices, doc, weight
        joined = lambda *end: np.concatenate([*columns.pop(0), *end])  # the slices of a column go when it is joined
        self.doc, self.weight = joined(), joined()
        bounds = joined(np.array([postings], np.int32))
        self.starts, self.ends = bounds[:-1], bounds[1:]
        self.places, self.most, self.words = joined(), joined(), joined()
        bounds = joined([blocks])
        self.first, self.last = bounds[:-1], bounds[1:]
        self.edges = np.arange(0, len(ids), block)
        self.full = {}  # weights of very frequent words in all documents, which are quicker to add
        for w in np.flatnonzero(self.ends[self.last - 1] - self.starts[self.first] > len(ids) / 8):
            held = slice(self.starts[self.first[w]], self.ends[self.last[w] - 1])
            self.full[w] = np.zeros(len(ids))
            self.full[w][self.doc[held]] = self.weight[held]

    @staticmethod
    def spread(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All positions of several ranges, and the range that each comes from."""
        sizes = ends - starts
        of = np.repeat(np.arange(len(starts)), sizes)
        return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes), of

    def search(self, words: np.ndarray, weights: np.ndarray, k: int, own, least: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best documents but ``own``, ties by id.

        ``words`` go from rare to frequent. Documents that score below ``least`` may be left out.
        Every score is summed in the order of the words, so equal texts score the same in all shards.
        """
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        known = self.words[at] == words
        at, weights = at[known], weights[known]
        starts, ends = self.starts[self.first[at]], self.ends[self.last[at] - 1]
        frequent = np.flatnonzero(ends - starts > len(self.ids) / 64)
        pivot = frequent[0] if len(frequent) else len(at)
        postings, of = self.spread(starts[:pivot], ends[:pivot])
        scores = np.zeros(len(self.ids))
        np.add.at(scores, self.doc[postings], self.weight[postings] * weights[of])
        scores[np.searchsorted(self.ids, own) : np.searchsorted(self.ids, own, "right")] = -np.inf

        # What the words from each one on can add to the documents of a block.
        blocks, of = self.spread(self.first[at[pivot:]], self.last[at[pivot:]])
        most = np.zeros((len(at) - pivot + 1, len(self.edges)))
        most[of, self.places[blocks]] = self.most[blocks] * weights[pivot:][of]
        most = np.cumsum(most[::-1], axis=0)[::-1]
        done, step = 0, 8
        while pivot + done < len(at):
            above = scores[scores > least]
            if len(above) >= k:
                least = np.partition(above, -k)[-k]
            # Bounds are sums in another order, hence the small allowance.
            live = (np.maximum.reduceat(scores, self.edges) + most[done]) * (1 + 1e-9) >= least
            if live.mean() < 0.25:
                use = live[self.places[blocks]] & (of >= done)
                postings, part = self.spread(self.starts[blocks[use]], self.ends[blocks[use]])
                np.add.at(scores, self.doc[postings], self.weight[postings] * weights[pivot:][of[use]][part])
                scores[~np.repeat(live, self.block)[: len(scores)]] = 0
                break
            for i in range(pivot + done, min(pivot + done + step, len(at))):
                if at[i] in self.full:
                    scores += self.full[at[i]] * weights[i]
                else:
                    scores[self.doc[starts[i] : ends[i]]] += self.weight[starts[i] : ends[i]] * weights[i]
            done, step = done + step, 2 * step
        found = np.flatnonzero((scores > 0) & (scores * (1 + 1e-9) >= least))
        best = found[np.lexsort((self.ids[found], -scores[found]))[:k]]
        return self.ids[best], scores[best]


def bm25_top_k(
    docs: DataFrame, queries: DataFrame, k: int = 10, k1: float = 1.2, b: float = 0.75,
    shard_rows: int = 8_000, query_rows: int = 4_000, block: int = 64, held_words: int = 8_000_000,
) -> DataFrame:
    """The ``k`` best documents for each query: ``query_id``, ``rank``, ``doc_id``, ``score``.

    Both tables have ``doc_id`` and ``text``; whole texts are indexed and every
    distinct word of a query counts once. A query doesn't find its own id. Ties go to
    the smaller doc_id. Rows with a null id take no part; null and empty texts
    find nothing and are never found. A query without a match has no rows.
    A shard or a part of the queries has about ``held_words`` words at most.
    """
    # Spark would hash all words twice to drop rows by their number of words.
    words = lambda df: df.where(F.col("doc_id").isNotNull() & F.col("text").rlike(r"\S")).select(
        "doc_id", word_hashes(F.col("text")).alias("words"))
    stored = words(docs)
    terms = staged(words(queries).select(F.col("doc_id").alias("query_id"), F.explode(F.array_distinct("words")).alias("word")), "query-words")
    # The null word stands for the document itself: its counts are those of all documents and words.
    marked = stored.select(F.size("words").alias("size"), F.explode(F.concat(F.array_distinct("words"), F.array(F.lit(None).cast("long")))).alias("word"))
    known = staged(marked.groupBy("word").agg(F.count("*").alias("n"), F.sum(F.when(F.col("word").isNull(), F.col("size"))).alias("size")), "word-counts")
    total, size = known.where("word is null").select("n", "size").first() or (0, 0)
    mean, shards = size / max(total, 1), max(1, -(-total // shard_rows), -(-size // held_words))
    idf = F.log1p((F.lit(total) - F.col("n") + 0.5) / (F.col("n") + 0.5))
    weighed = staged(
        terms.join(known, "word").groupBy("query_id").agg(F.sort_array(F.collect_list(F.struct("n", "word", idf.alias("weight")))).alias("q"))
        .select("query_id", "q.word", "q.weight"), "queries")

    asking, asked_words = weighed.agg(F.count("*"), F.coalesce(F.sum(F.size("word")), F.lit(0))).first()
    parts = max(1, -(-asking // query_rows), -(-asked_words // held_words))
    part = lambda key, n: F.pmod(F.xxhash64(key), F.lit(n)).cast("int")

    def search(pairs: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pairs:
            for asked, held in zip(batch["asked"], batch["held"]):
                texts, asked = held.values.field("words"), asked.values
                index = BlockIndex(
                    held.values.field("doc_id").to_numpy(), texts.value_lengths().to_numpy(), texts.flatten().to_numpy(), mean, k1, b, block)
                ids = asked.field("query_id").to_numpy()
                ends = np.cumsum(asked.field("word").value_lengths().to_numpy())[:-1]
                words, weights = (np.split(asked.field(c).flatten().to_numpy(), ends) for c in ("word", "weight"))
                found = [index.search(w, by, k, q, least) for q, w, by, least in zip(ids, words, weights, asked.field("least").to_numpy())]
                yield pa.record_batch({
                    "query_id": np.repeat(ids, [len(best) for best, _ in found]),
                    "doc_id": np.concatenate([best for best, _ in found]), "score": np.concatenate([scores for _, scores in found])})

    def in_shards(asked: DataFrame, first: int, end: int) -> DataFrame:
        # A partition has one part or shard, so a task gets one pair and not several in one batch.
        left = asked.withColumn("part", part("query_id", parts)).repartitionById(parts, "part").groupBy("part").agg(
            F.collect_list(F.struct("query_id", "word", "weight", "least")).alias("asked"))
        shard = part("doc_id", shards)
        right = stored.where(shard.between(first, end - 1)).withColumn("shard", shard).repartitionById(end - first, "shard").groupBy("shard").agg(
            F.sort_array(F.collect_list(F.struct("doc_id", "words"))).alias("held"))
        # This join reads the shuffled partitions of both sides again for each pair and copies none.
        pairs = left.select("asked").hint("shuffle_replicate_nl").crossJoin(right.select("held"))
        return pairs.mapInArrow(search, "query_id long, doc_id long, score double")

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    ends = [shards]
    while ends[0] > 4:
        ends.insert(0, -(-ends[0] // 8))
    asked, best = weighed.withColumn("least", F.lit(0.0)), None
    for first, end in zip([0, *ends], ends):
        found = in_shards(asked, first, end)
        found = found if best is None else best.unionByName(found)
        best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")
        if end < shards:
            best = staged(best, "best-so-far")
            reached = best.where(F.col("rank") == k).select("query_id", F.col("score").alias("least"))
            asked, best = weighed.join(reached, "query_id", "left").fillna(0.0, "least"), best.drop("rank")
    return best
