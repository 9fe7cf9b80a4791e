"""Spelling variants: words one edit apart, joined on pivotal grams.

A word's grams are its pairs of neighbouring letters, ordered from rare to frequent.
Its prefix is the three rarest grams and all that equal the last of them. Two
disjoint grams of the prefix, chosen by dynamic programming to be as rare as
possible, are its pivots. One edit can't change both, so of two near words, the one
whose prefix ends with the rarer gram has a pivot that is in the other's prefix. The
place there is limited too: either nothing changed up to the end of the left pivot, or
nothing changed from the start of the right one. The edit is then in one half of the
other part, so the other half is unchanged as well. Words meet only where all that is
unchanged and the length agree, and a distance check decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.staging import staged, whole_text

LETTERS = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PREFIX = 3
GRAMS = "struct<last: int, prefix: array<struct<place: int, pivot: int>>>"
LEFT, RIGHT = 1, 2


def word_counts(docs: DataFrame, least_letters: int = 7, least_times: int = 2) -> DataFrame:
    """``word`` and ``n``, how often it occurs in all ``text`` of ``docs``.

    Words are whole runs of Latin letters, A to Z in lower case. Words that are shorter or
    rarer than asked for are left out; null and empty texts have none.
    """
    found = docs.select(F.explode(F.regexp_extract_all(whole_text(), F.lit(LETTERS), F.lit(0))).alias("word"))
    long_enough = found.where(F.length("word") >= least_letters)
    counted = long_enough.groupBy(F.translate("word", UPPER, LOWER).alias("word")).agg(F.count("*").alias("n"))
    return counted.where(F.col("n") >= least_times)


def rarest_disjoint(prefix: list[tuple[int, int]]) -> tuple[int, int]:
    """Places of two grams without a common letter whose ranks have the least sum.

    ``prefix`` lists place and rank by place. The best single gram that ends before
    each place is carried along, so one pass is enough.
    """
    best, pair, free, waiting = None, (0, 0), None, []
    for place, rank in prefix:
        while waiting and waiting[0][1] <= place - 2:
            free = min(free or waiting[0], waiting[0])
            waiting.pop(0)
        if free and (best is None or free[0] + rank < best):
            best, pair = free[0] + rank, (free[1], place)
        waiting.append((rank, place))
    return pair


def pivotal_grams(word: str, ranks: dict[str, int]) -> tuple[int, list[tuple[int, int]]]:
    """Last rank of the prefix, and the prefix as places, each with the pivot it is, or 0.

    A gram of lower rank is rarer.
    """
    grams = [(i, ranks[word[i : i + 2]]) for i in range(len(word) - 1)]
    last = sorted(rank for _, rank in grams)[PREFIX - 1]
    prefix = [(place, rank) for place, rank in grams if rank <= last]
    pivots = rarest_disjoint(prefix)
    return last, [(place, pivots.index(place) + 1 if place in pivots else 0) for place, _ in prefix]


def unchanged_parts(side: int, longer: int = 0) -> list[Column]:
    """Hashes of what one edit leaves of a word, with a gram at ``place``.

    Up to the end of the gram nothing changed; ``side`` tells whether words are read from
    the left or from the right. The edit is in one half of the rest. The halves are those of the
    near word, which is ``longer`` by -1, 0 or 1.
    """
    read = F.col("word") if side == LEFT else F.reverse("word")
    size = F.length("word")
    end = F.col("place") + 2 if side == LEFT else size - F.col("place")
    half = end + F.floor((size + longer - end) / 2).cast("int")
    rest = F.substr(read, half - longer + 1)
    return [
        F.xxhash64(F.lit(side), size + longer, F.substr(read, F.lit(1), half)),
        F.xxhash64(F.lit(-side), size + longer, F.substr(read, F.lit(1), end), rest),
    ]


def near_words(words: DataFrame) -> DataFrame:
    """Every pair of near words, both ways: ``word``, ``near`` and ``near_n``.

    ``words`` has distinct words of at least four letters and their ``n``. Words are near
    if one inserted, deleted or replaced letter makes them equal.
    """
    gram = F.explode(F.expr("transform(sequence(1, length(word) - 1), i -> substr(word, i, 2))")).alias("gram")
    counts = words.select(gram).groupBy("gram").count()
    # At most the square of the alphabet of 90 letters, whatever the number of words.
    ranks = {row.gram: i for i, row in enumerate(counts.orderBy("count", "gram").collect())}

    place = pa.struct([("place", pa.int32()), ("pivot", pa.int32())])
    fields = [("last", pa.int32()), ("prefix", pa.list_(place))]

    @F.arrow_udf(GRAMS)
    def grams(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [pivotal_grams(w, ranks) for w in batch.to_pylist()]
            yield pa.StructArray.from_arrays(
                [pa.array(column, kind) for column, (_, kind) in zip(zip(*found) if found else ([], []), fields)],
                [name for name, _ in fields])

    chosen = words.select("word", "n", grams("word").alias("g")).select("word", "n", "g.last", F.inline("g.prefix"))
    chosen = staged(chosen, "word-grams")
    held = chosen.select(
        F.explode(F.array(*unchanged_parts(LEFT), *unchanged_parts(RIGHT))).alias("key"),
        F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("last").alias("near_last"))
    parts = lambda side: F.array(*[part for longer in (-1, 0, 1) for part in unchanged_parts(side, longer)])
    asked = chosen.where("pivot > 0").select(
        F.explode(F.when(F.col("pivot") == LEFT, parts(LEFT)).otherwise(parts(RIGHT))).alias("key"), "word", "n", "last")
    found = asked.join(held, "key").where("last <= near_last and word != near and levenshtein(word, near, 1) = 1")
    way = lambda *names: F.struct(*[F.col(c).alias(name) for c, name in zip(names, ("word", "near", "near_n"))])
    return found.select(F.inline(F.array(way("word", "near", "near_n"), way("near", "word", "n")))).distinct()


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of the chain that starts with its ``form``.

    Each step doubles the part of a chain that is followed, so the few steps of a
    chain take even fewer rounds.
    """
    reached = forms.select("word", F.col("form").alias("root"))
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        if reached.join(further, "root", "left_semi").isEmpty():
            return reached
        reached = staged(
            reached.join(further, "root", "left").select("word", F.coalesce("beyond", "root").alias("root")), "word-roots")


def spelling_forms(docs: DataFrame, ratio: int = 10) -> DataFrame:
    """The usual spelling of every word of all texts.

    Returns ``word``; its ``form``, the near word that occurs most often, if at least
    ``ratio`` times as often as the word (ties: the first in code-point order), else
    null; ``root``, reached from the word by following forms to the last; the counts ``n``,
    ``n_near`` of near words and ``form_n``. Words are as :func:`word_counts` gives
    them; without any, there are no rows.
    """
    words = staged(word_counts(docs), "word-counts")
    none = [F.lit(None).cast(t).alias(c) for c, t in (("near", "string"), ("near_n", "bigint"))]
    pairs = near_words(words).select("word", F.lit(None).cast("bigint").alias("n"), "near", "near_n")
    most = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("less"), "near")))
    met = words.select("word", "n", *none).unionByName(pairs).groupBy("word").agg(
        F.max("n").alias("n"), F.count("near").alias("n_near"), most.alias("most"))
    usual = -F.col("most.less") >= ratio * F.col("n")
    formed = staged(met.select(
        "word", F.when(usual, F.col("most.near")).alias("form"), "n", "n_near",
        F.when(usual, -F.col("most.less")).alias("form_n")), "word-forms")
    roots = last_forms(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
