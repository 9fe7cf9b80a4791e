"""Groups of near-duplicate texts by ProbMinHash.

Texts are sets of five-word shingles. Each shingle sends points at the same
rate to random registers, however often it is repeated; a register keeps the earliest, and
points later than every register end the work early. Two signatures agree in a
register with the probability Jaccard similarity of their texts. Texts that
agree in a whole band of registers share a bucket and are then compared by their
true shingle sets.

Equal texts count as one. In a bucket everything is first compared with a leader
and, where that fails, with a second one. The leader is the text that shares most
places in buckets, which in a group of edited copies is the original. Pairs that
these links already connect need no comparison. Distances obey the triangle
inequality, so of the other pairs only those whose distances to the leaders
differ by little can still be similar, and only if counts of their shingles by class
leave room for enough in common; those are compared too. No pair that shares a bucket is
lost. Many copies cost one comparison each, and so do copies edited too much to be similar.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.staging import keeping_columns, staged, whole_text

STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` words; a shorter text is one shingle."""
    words = np.asarray(words).astype(np.int64).view(np.uint64)
    if not len(words):
        return words
    padded = np.concatenate([words, np.zeros(max(0, width - len(words)), np.uint64)])
    out = np.zeros(len(padded) - width + 1, np.uint64)
    for i in range(width):
        out = mix(out + STEP + padded[i : i + len(out)])
    return out


def signature(items: np.ndarray, weights: np.ndarray, registers: int) -> np.ndarray:
    """The item that each register keeps, for distinct items with weights."""
    first, owner = np.full(registers, np.inf), np.zeros(registers, np.uint64)
    clock, turn, points = np.zeros(len(items)), 0, 1 + 5 * registers // len(items)
    while len(items):
        steps = np.arange(turn + 1, turn + points + 1, dtype=np.uint64) * STEP
        bits = mix(items[:, None] + steps)
        waits = -np.log(((bits >> np.uint64(11)) + 0.5) * 2.0**-53) / weights[:, None]
        times = clock[:, None] + np.cumsum(waits, axis=1)
        places = (mix(bits + STEP) % np.uint64(registers)).astype(np.int64).ravel()
        latest_first = np.argsort(-times, axis=None, kind="stable")
        now, by = np.full(registers, np.inf), np.zeros(registers, np.uint64)
        now[places[latest_first]] = times.ravel()[latest_first]
        by[places[latest_first]] = items[latest_first // points]
        owner, first = np.where(now < first, by, owner), np.minimum(now, first)
        clock, turn = times[:, -1], turn + points
        going = clock < first.max()
        items, weights, clock = items[going], weights[going], clock[going]
    return owner


def word_hashes(text: Column) -> Column:
    """Hashes of the lower-case words of the whole text."""
    return F.transform(F.filter(F.split(F.lower(text), r"\s+"), lambda w: w != ""), lambda w: F.xxhash64(w))


def _signed(width: int, bands: int, rows: int):
    """Bucket keys of a text, one for each band of registers."""
    @F.pandas_udf("array<long>")
    def signed(texts: pd.Series) -> pd.Series:
        keys = []
        for words in texts:
            items = np.unique(shingles(words, width))
            if not len(items):
                keys.append(np.empty(0, np.int64))
                continue
            kept = signature(items, np.ones(len(items)), bands * rows)  # weighted as the sets that are compared
            key = np.arange(bands, dtype=np.uint64)
            for row in kept.reshape(bands, rows).T:
                key = mix(key + STEP + row)
            keys.append(key.view(np.int64))
        return pd.Series(keys)

    return signed


def _sets(width: int):
    @F.pandas_udf("array<long>")
    def sets(texts: pd.Series) -> pd.Series:
        return pd.Series([np.unique(shingles(words, width)).view(np.int64) for words in texts])

    return sets


def _profiles(classes: int = 256):
    """How many of a text's shingles, less those that it has alone, fall into each class."""
    @F.pandas_udf("array<int>")
    def profiles(items: pd.Series, alone: pd.Series) -> pd.Series:
        count = lambda found: np.bincount(np.asarray(found, np.int64) % classes, minlength=classes)
        return pd.Series([count(i) - (0 if a is None else count(a)) for i, a in zip(items, alone)])

    return profiles


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``label`` (the smallest node reached) for links ``a``, ``b``."""
    both = staged(links.union(links.select("b", "a")).distinct(), "links")
    labels = staged(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("label")), "labels")
    while True:
        near = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("label").alias("near"))
        jump = labels.select(F.col("node").alias("_n"), F.col("label").alias("_l"))
        least = labels.join(near, labels.node == near.a).select("node", F.least("label", "near").alias("label"), F.col("label").alias("was"))
        after = least.join(jump, least.label == jump._n).select("node", F.least("label", "_l").alias("label"), "was")
        after = staged(after, "labels")
        changed = after.where("label != was").limit(1).count()
        labels = after.drop("was")
        if not changed:
            return labels


def similar_pairs(members: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Links ``a``, ``b`` between the texts that share a bucket of ``members``.

    ``members`` has ``bucket``, ``node`` and ``shared``, the places that a node's
    buckets have in all; ``sets`` has the bucket ``keys`` and distinct ``items`` of each node.
    """
    def distances(pairs: DataFrame) -> DataFrame:
        one = sets.select(F.col("node").alias("a"), F.col("items").alias("x"))
        other = sets.select(F.col("node").alias("b"), F.col("items").alias("y"))
        both = F.size(F.array_intersect("x", "y"))
        return staged(
            pairs.distinct().join(one, "a").join(other, "b")
            .select("a", "b", (1 - both / (F.size("x") + F.size("y") - both)).alias("d")), "compared")

    most, open_, found = 1 - threshold + 1e-9, members, []
    for turn in ("d1", "d2"):
        first = F.max_by("node", F.struct("shared", "node")).alias("leader")
        leaders = open_.groupBy("bucket").agg(first, F.count("*").alias("n")).where("n > 1").drop("n")
        led = open_.join(leaders, "bucket")
        compared = distances(led.where("node != leader").select(F.col("node").alias("a"), F.col("leader").alias("b")))
        found.append(compared.where(F.col("d") <= most).select("a", "b"))
        led = staged(
            led.join(compared, (led.node == compared.a) & (led.leader == compared.b), "left")
            .select("bucket", "node", "shared", F.coalesce("d", F.lit(0.0)).alias(turn)), "led")
        members = members.join(led.drop("shared"), ["bucket", "node"], "left")
        open_ = led.where(F.col(turn) > most).drop(turn)
    groups = connected(reduce(DataFrame.union, found))
    members = staged(members.join(groups, "node", "left").join(sets.select("node", "keys", F.size("items").alias("size")), "node").withColumn("label", F.coalesce("label", "node")), "led-twice")

    # A text is open if some leader was not similar to it. Shingles that it shares with no
    # other open text count for no pair. The rest are counted in classes: what two texts have
    # in common is at most the sum of the smaller counts.
    members = members.join(members.where(F.col("d1") > most).select("bucket").distinct(), "bucket", "left_semi")
    open_sets = sets.join(members.select("node").distinct(), "node").select("node", "items")
    alone = (
        open_sets.select("node", F.explode("items").alias("item"))
        .groupBy("item").agg(F.first("node").alias("node"), F.count("*").alias("n")).where("n = 1")
        .groupBy("node").agg(F.collect_list("item").alias("alone")))
    profiles = open_sets.join(alone, "node", "left").select("node", _profiles()("items", "alone").alias("profile"))
    members = staged(
        members.join(profiles, "node").withColumn("common", F.aggregate("profile", F.lit(0), lambda n, i: n + i)),
        "open-buckets")

    rest = members.where(F.col("d1") > most).alias("x")
    fits = lambda d: F.coalesce(F.abs(F.col(f"x.{d}") - F.col(f"y.{d}")) <= most, F.lit(True))
    needed = threshold / (1 + threshold) * (F.col("x.size") + F.col("y.size")) - 1e-6  # shingles in both
    shared = F.aggregate(F.zip_with("x.profile", "y.profile", lambda a, b: F.least(a, b)), F.lit(0), lambda n, i: n + i)
    # A pair is taken once: from one side, and in the first of the buckets that it shares.
    one_side = (F.col("y.d1") <= most) | (F.col("x.node") < F.col("y.node"))
    first = F.array_min(F.array_intersect("x.keys", "y.keys")) == F.col("x.bucket")
    pairs = rest.join(members.alias("y"), (F.col("x.bucket") == F.col("y.bucket")) & (F.col("x.label") != F.col("y.label"))
                      & (F.col("y.d1") > 0) & one_side & (F.least("x.common", "y.common") >= needed) & fits("d1") & fits("d2")
                      & (shared >= needed) & first)
    compared = distances(pairs.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")))
    found.append(compared.where(F.col("d") <= most).select("a", "b"))
    return reduce(DataFrame.union, found)


def near_duplicate_classes(
    docs: DataFrame, threshold: float = 0.8, width: int = 5, bands: int = 24, rows: int = 5
) -> DataFrame:
    """``doc_id`` and ``class_id`` of every row of ``docs`` (``doc_id``, ``text``).

    The class id is the smallest doc_id of all texts linked to the row's own by
    similarities of ``threshold`` or more. Words are compared in lower case. Null
    and empty texts are equal to each other and form one class. Rows with a null
    or repeated doc_id are returned as often as they occur; a class that has null
    ids only has a null class_id. Two texts of similarity 0.8 share none of the
    24 bands of 5 with a probability below 1 in 10,000.
    """
    text = whole_text()
    signed = staged(
        docs.select("doc_id", F.md5(text.cast("binary")).alias("node"), _signed(width, bands, rows)(word_hashes(text)).alias("keys")),
        "signatures")
    buckets = signed.groupBy("node").agg(F.first("keys").alias("keys")).select("node", F.explode("keys").alias("bucket"))
    sizes = buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    full = staged(buckets.join(sizes, "bucket"), "buckets")
    members = full.select("bucket", "node").join(full.groupBy("node").agg(F.sum("n").alias("shared")), "node")

    wanted = full.select("node").distinct()
    kept = signed.join(wanted, "node").groupBy("node").agg(
        F.min("doc_id").alias("_kept"), F.first("keys").alias("keys")).withColumnRenamed("node", "_node")
    texts = docs.select("doc_id", text.alias("text")).withColumn("node", F.md5(F.col("text").cast("binary")))
    alike = F.col("doc_id").eqNullSafe(F.col("_kept")) & (F.col("node") == F.col("_node"))
    sets = staged(
        texts.join(kept, alike).select("node", "keys", _sets(width)(word_hashes(F.col("text"))).alias("items"))
        .dropDuplicates(["node"]), "shingle-sets")

    labels = connected(similar_pairs(members, sets, threshold))
    classed = signed.select("doc_id", "node").join(labels, "node", "left").select(
        "doc_id", F.coalesce("label", "node").alias("label"))
    least = classed.groupBy("label").agg(F.min("doc_id").alias("class_id"))
    return classed.join(least, "label").select("doc_id", "class_id")


@keeping_columns("doc_id", "text")
def without_near_duplicates(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` with one row of each class: the one with the smallest doc_id.

    A null doc_id comes after all others. Of rows with equal ids in a class one stays.
    """
    rows = staged(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-rows")
    own = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row").alias("doc_id")
    kept = near_duplicate_classes(rows.select(own, "text"), **settings).select("class_id._row").distinct()
    return rows.join(kept, "_row", "left_semi").select(docs.columns)
