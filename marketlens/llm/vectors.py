"""Approximate nearest neighbours from balanced posting lists.

A bounded sample is halved again and again, which gives lists of equal size and
their centroids. A graph over the centroids, searched in memory, finds the lists
near a vector. A vector near a boundary is put into every list that is almost as
near as its nearest; a query reads every list within a distance ratio of its
nearest, however many there are. Vectors get one more component that makes their lengths equal, so that
the nearest by distance has the largest inner product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.staging import staged


def lengthened(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with one more component, all of length ``longest``."""
    rest = np.maximum(longest**2 - (vectors**2).sum(axis=1), 0) ** 0.5
    return np.column_stack([vectors, rest])


def balanced_centroids(sample: np.ndarray, lists: int, seed: int) -> np.ndarray:
    """Centroids of about ``lists`` parts of equal size, each the half of another."""
    rng, parts = np.random.default_rng(seed), [sample]
    while len(parts) < lists and min(map(len, parts)) >= 2:
        halves = []
        for part in parts:
            ends = part[rng.choice(len(part), 2, replace=False)]
            for _ in range(5):
                near = ((part - ends[0]) ** 2).sum(axis=1) < ((part - ends[1]) ** 2).sum(axis=1)
                if near.all() or not near.any():
                    break
                ends = np.stack([part[near].mean(axis=0), part[~near].mean(axis=0)])
            order = np.argsort(part @ (ends[0] - ends[1]), kind="stable")
            halves += [part[order[: len(part) // 2]], part[order[len(part) // 2 :]]]
        parts = halves
    return np.stack([p.mean(axis=0) for p in parts])


class CentroidGraph:
    """Centroids linked to their nearest ones and to a few at random."""

    def __init__(self, centroids: np.ndarray, near: int = 16, far: int = 4, seed: int = 0):
        self.centroids, n = centroids, len(centroids)
        distances = (centroids**2).sum(axis=1) - 2 * centroids @ centroids.T
        nearest = np.argsort(distances, axis=1)[:, 1 : near + 1]
        self.links = np.column_stack([nearest, np.random.default_rng(seed).integers(0, n, (n, far))])

    def search(self, vectors: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` nearest centroids found for each vector, and their distances.

        All vectors walk at once: each follows the links of the nearest centroid
        that it has not yet followed, until its best ones are all followed.
        """
        rows, width = np.arange(len(vectors)), min(width, len(self.centroids))
        away = lambda ids: ((self.centroids[ids] - vectors[:, None]) ** 2).sum(axis=2)
        held = np.full((len(vectors), width), -1)
        far = np.full((len(vectors), width), np.inf)
        held[:, 0], far[:, :1] = 0, away(np.zeros((len(vectors), 1), int))
        followed = held < 0
        while not followed.all():
            at = np.where(followed, np.inf, far).argmin(axis=1)
            followed[rows, at] = True
            ids = self.links[np.maximum(held[rows, at], 0)]
            distance = away(ids)
            distance[(ids[:, :, None] == held[:, None, :]).any(axis=2)] = np.inf
            ids_sorted = np.argsort(ids, axis=1, kind="stable")
            again = np.zeros(ids.shape, bool)
            in_order = np.take_along_axis(ids, ids_sorted, 1)
            np.put_along_axis(again, ids_sorted[:, 1:], in_order[:, 1:] == in_order[:, :-1], 1)
            distance[again] = np.inf
            every, known = np.column_stack([held, ids]), np.column_stack([far, distance])
            done = np.column_stack([followed, np.zeros(ids.shape, bool)]) | np.isinf(known)
            best = np.argsort(known, axis=1, kind="stable")[:, :width]
            held, far, followed = (np.take_along_axis(x, best, 1) for x in (every, known, done))
        return held, np.sqrt(far)

    def within(self, vectors: np.ndarray, ratio: float) -> list[np.ndarray]:
        """All centroids at most ``ratio`` times as far from each vector as its nearest."""
        squares = (vectors**2).sum(axis=1, keepdims=True) + (self.centroids**2).sum(axis=1)
        far = np.maximum(squares - 2 * vectors @ self.centroids.T, 0)
        return [np.flatnonzero(row <= ratio**2 * row.min()) for row in far]


def _lists(graph, longest: float, ratio: float, width: int | None = None):
    """Lists whose distance is at most ``ratio`` times that of the nearest.

    For entries, the graph finds the ``width`` nearest; for queries, without a width, all are compared.
    """
    @F.pandas_udf("array<int>")
    def near(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            out = []
            for i in range(0, len(batch), 1000):
                vectors = np.stack(batch.iloc[i : i + 1000]).astype(np.float64)
                if width is None:  # only the direction of a query matters
                    vectors *= longest / np.sqrt((vectors**2).sum(axis=1, keepdims=True))
                    out += [ids.astype(np.int32) for ids in graph.value.within(lengthened(vectors, longest), ratio)]
                    continue
                ids, far = graph.value.search(lengthened(vectors, longest), width)
                out += [row[d <= ratio * d[0]].astype(np.int32) for row, d in zip(ids, far)]
            yield pd.Series(out)
    return near


def _members(lists: pd.Series) -> dict[int, np.ndarray]:
    """The rows that belong to each list."""
    sizes = lists.map(len).to_numpy()
    which, row = np.concatenate(lists.tolist()), np.repeat(np.arange(len(lists)), sizes)
    order = np.argsort(which, kind="stable")
    names, starts = np.unique(which[order], return_index=True)
    return dict(zip(names.tolist(), np.split(row[order], starts[1:])))


def _best(most: int):
    """Compare queries with the entries of the lists that they read, and merge the lists' results.

    Of entries that tie with the last of the ``most`` best, those with the smallest ids stay.
    """
    def merged(found: list[tuple[np.ndarray, ...]], first_ids: np.ndarray) -> tuple[np.ndarray, ...]:
        at, of, score = map(np.concatenate, zip(*found))
        order = np.lexsort((first_ids[of], -score, at))
        at, of, score = at[order], of[order], score[order]
        once = np.r_[True, (at[1:] != at[:-1]) | (of[1:] != of[:-1])]  # an entry can be in several lists
        at, of, score = at[once], of[once], score[once]
        rank = np.arange(len(at)) - np.searchsorted(at, at)
        return at[rank < most], of[rank < most], score[rank < most]

    def compare(queries: pd.DataFrame, entries: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(entries):
            return pd.DataFrame({"query_id": [], "score": [], "ids": []})
        entries = entries.iloc[np.argsort([ids[0] for ids in entries.ids])]
        first_ids = np.array([ids[0] for ids in entries.ids])
        every_q, every_v = (np.stack(x).astype(np.float64) for x in (queries.embedding, entries.embedding))
        asked, posted = _members(queries.lists), _members(entries.lists)
        found, held = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))], 0
        for name in asked.keys() & posted.keys():
            q, v = every_q[asked[name]], every_v[posted[name]]
            near, n = q @ v.T, min(most, len(v))
            last = np.partition(near, -n, axis=1)[:, -n, None]
            slack = 1e-12 * np.sqrt((q**2).sum(axis=1, keepdims=True) * (v**2).sum(axis=1).max())  # for rounding
            above = near > last + slack
            level = (near >= last - slack) & ~above
            at, of = np.nonzero(above | (level & (level.cumsum(axis=1, dtype=np.int32) <= most)))
            # Summed alike for every pair, so that a score doesn't depend on its neighbours.
            found.append((asked[name][at], posted[name][of], (q[at] * v[of]).sum(axis=1)))
            held += len(at)
            if held > 1_000_000:
                found, held = [merged(found, first_ids)], 0
        at, of, score = merged(found, first_ids)
        return pd.DataFrame({"query_id": queries.query_id.to_numpy()[at], "score": score, "ids": entries.ids.to_numpy()[of]})
    return compare


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, sample_rows: int = 20_000, list_rows: int = 500,
    replica_ratio: float = 1.02, query_ratio: float = 1.4, width: int = 16, group_lists: int = 128,
    part_entries: int = 50_000, part_queries: int = 1_000, seed: int = 0,
) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query.

    Both tables have ``vec_id`` and ``embedding``; a query never finds the row
    with its own id. Returns ``query_id``, ``rank``, ``vec_id`` and ``score``;
    ties go to the smaller vec_id. Rows take no part whose id or vector is null,
    or whose vector is empty, zero or has a null or non-finite component.

    Equal vectors are one entry with their ``k + 1`` smallest ids, which is all
    that a result can hold, so copies make no list long. A task compares up to
    ``part_queries`` queries with up to ``part_entries`` entries of ``group_lists``
    neighbouring lists, and returns the best over all these lists. Centroids are fitted on at
    most ``sample_rows`` vectors and every vector is indexed, in at most ``width`` lists.
    Only ``query_ratio`` decides which lists a query reads. Where vectors hardly form
    clusters, nearly all lists are about as near as the nearest and have to be read.
    """
    spark = vectors.sparkSession
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    valid = F.col("vec_id").isNotNull() & F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0)
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    entries = staged(
        vectors.where(valid).select("vec_id", "embedding").withColumn("_n", F.row_number().over(copies))
        .where(F.col("_n") <= k + 1).groupBy("embedding").agg(F.sort_array(F.collect_set("vec_id")).alias("ids")), "vector-entries")
    asked = queries.where(valid).select(F.col("vec_id").alias("query_id"), "embedding")

    square = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    count, longest = entries.agg(F.count("*"), F.sqrt(F.max(square))).first()
    schema = "query_id long, rank int, vec_id long, score double"
    if not count:
        return spark.createDataFrame([], schema)
    sample = entries.orderBy(F.xxhash64(F.lit(seed), "embedding")).limit(sample_rows).select("embedding").toPandas()
    points = lengthened(np.stack(sample.embedding).astype(np.float64), longest)
    centroids = balanced_centroids(points, min(count // list_rows, len(points) // 8) or 1, seed)
    graph = spark.sparkContext.broadcast(CentroidGraph(centroids, seed=seed))

    def grouped(rows: DataFrame, name: str) -> DataFrame:
        """A row for each group of lists that it belongs to, with its lists in that group."""
        of = lambda row: F.floor(row / group_lists).cast("int")
        groups = rows.withColumn("group", F.explode(F.array_distinct(F.transform("lists", of))))
        return staged(groups.withColumn("lists", F.filter("lists", lambda row: of(row) == F.col("group"))), name)

    posted = grouped(entries.withColumn("lists", _lists(graph, longest, replica_ratio, width)("embedding")), "posting-lists")
    sought = grouped(asked.withColumn("lists", _lists(graph, longest, query_ratio)("embedding")), "sought-lists")
    parts = lambda df, rows, name: df.groupBy("group").agg(F.ceil(F.count("*") / rows).cast("int").alias(name))
    grid = parts(posted, part_entries, "_v").join(parts(sought, part_queries, "_q"), "group")
    grid = F.broadcast(staged(grid, "list-groups"))  # a row for each group of lists

    part = lambda key, n: F.pmod(F.xxhash64(key), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = sought.join(grid, "group").withColumn("q", part("query_id", "_q")).withColumn("v", every("_v"))
    right = posted.join(grid, "group").withColumn("v", part("embedding", "_v")).withColumn("q", every("_q"))
    compared = (
        left.select("group", "v", "q", "lists", "query_id", "embedding").groupBy("group", "v", "q")
        .cogroup(right.select("group", "v", "q", "lists", "ids", "embedding").groupBy("group", "v", "q"))
        .applyInPandas(lambda a, b: _best(k + 1)(a, b), "query_id long, score double, ids array<long>")
    )
    found = (
        compared.select("query_id", "score", F.explode("ids").alias("vec_id")).where("query_id != vec_id")
        .groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
