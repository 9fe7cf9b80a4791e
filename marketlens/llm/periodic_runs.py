"""Periodic runs of words, found by matching blocks of a text within the text.

A run repeats its first ``period`` words at least once. Texts are covered with
aligned blocks of 2, 4, 8, ... words. A run with a period of about twice to four
times a block's length holds such a block and the same words one period later, so
each block asks where it occurs again in the two windows at that distance. A
suffix array lists each block's occurrences together, and a wavelet tree over it
gives the first ones in a window. All occurrences in a window lie at equal steps,
and their distances from the block are the candidate periods. Extending a candidate
to both sides, again by dyadic blocks, shows whether it is a run, and where it ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.byte_pairs import in_parts, spread
from marketlens.llm.staging import whole_text, without

LEAST_WORDS = 12
SLICE = 1 << 21  # bytes of text searched at once
FOUND = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string, n_words: bigint>"


def ranked(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of ``keys``, and for each the place where its equals start in it."""
    order = np.argsort(keys, kind="stable")
    sorted_keys = keys[order]
    new = np.r_[True, sorted_keys[1:] != sorted_keys[:-1]][: len(keys)]
    rank = np.empty(len(keys), np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))
    return order, rank


class Blocks:
    """Names for all blocks of 1, 2, 4, ... words: equal blocks have the same name.

    ``suffixes`` lists the positions whose first two words occur again, ordered by
    what follows; a block's occurrences are neighbours there. Names of other positions
    are their own.
    """

    def __init__(self, words: np.ndarray):
        n = len(words)
        self.n, self.names = n, [ranked(words)[1].astype(np.int64)]
        pairs = self.names[0] * (n + 1) + np.r_[self.names[0][1:], n]
        order, rank = ranked(pairs)
        size = np.bincount(rank, minlength=n)
        self.suffixes = order[size[rank[order]] > 1]
        first = np.cumsum(size * (size > 1)) - size  # where equals start among the suffixes kept
        name = np.where(size[rank] > 1, first[rank], n + np.arange(n))
        self.names.append(name)
        length, open_ = 2, self.suffixes
        while len(open_):
            # Only blocks that have equals can differ in their second half.
            second = np.where(open_ + length < n, name[np.minimum(open_ + length, n - 1)], 3 * n)
            order = np.lexsort((second, name[open_]))
            open_, second = open_[order], second[order]
            old = name[open_]
            group = np.r_[True, old[1:] != old[:-1]]
            new = group | np.r_[True, second[1:] != second[:-1]]
            at = np.arange(len(open_))
            start = np.maximum.accumulate(np.where(new, at, 0))
            within = start - np.maximum.accumulate(np.where(group, at, 0))
            place = old + at - np.maximum.accumulate(np.where(group, at, 0))
            self.suffixes[place] = open_
            name = name.copy()
            name[open_] = old + within
            self.names.append(name)
            alone = new & np.r_[new[1:], True]
            open_, length = open_[~alone], 2 * length

    def extent(self, a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
        """How many words from ``a`` and ``b`` on are equal; before them, if ``step`` is -1."""
        equal = np.zeros(len(a), np.int64)
        for level in reversed(range(len(self.names))):
            size, name = 1 << level, self.names[level]
            x, y = (p + equal if step > 0 else p - equal - size for p in (a, b))
            inside = (np.minimum(x, y) >= 0) & (np.maximum(x, y) + size <= self.n)
            same = inside & (name[np.where(inside, x, 0)] == name[np.where(inside, y, 0)])
            equal += size * same
        return equal


class WaveletTree:
    """Answers for ranges of an array: how many values are smaller, and which is the k-th."""

    def __init__(self, values: np.ndarray, below: int):
        self.levels = []
        for bit in reversed(range(max(1, below.bit_length()))):
            ones = (values >> bit & 1).astype(bool)
            before = np.r_[0, np.cumsum(ones)]
            self.levels.append((bit, before, len(values) - before[-1]))
            values = np.concatenate([values[~ones], values[ones]])

    def smaller(self, low: np.ndarray, high: np.ndarray, than: np.ndarray) -> np.ndarray:
        """How many values from ``low`` to ``high`` are below ``than``."""
        count = np.zeros(len(low), np.int64)
        for bit, ones, zeros in self.levels:
            one, a, b = (than >> bit & 1).astype(bool), ones[low], ones[high]
            count += np.where(one, high - low - (b - a), 0)
            low, high = np.where(one, zeros + a, low - a), np.where(one, zeros + b, high - b)
        return count

    def smallest(self, low: np.ndarray, high: np.ndarray, k: np.ndarray) -> np.ndarray:
        """The value with ``k`` smaller ones from ``low`` to ``high``."""
        value = np.zeros(len(low), np.int64)
        for bit, ones, zeros in self.levels:
            a, b = ones[low], ones[high]
            left = high - low - (b - a)
            one = k >= left
            value |= one.astype(np.int64) << bit
            k = np.where(one, k - left, k)
            low, high = np.where(one, zeros + a, low - a), np.where(one, zeros + b, high - b)
        return value


def find_runs(words: np.ndarray, least: int = LEAST_WORDS) -> np.ndarray:
    """All runs in an array of numbers: rows of start, length and smallest period.

    A run has at least ``least`` words and two periods, and no neighbour extends it.
    """
    n = len(words)
    blocks = Blocks(words)
    runs = [np.empty((0, 3), np.int64)]
    tree = WaveletTree(blocks.suffixes, 8 * n) if len(blocks.suffixes) else None
    for level in range(1, len(blocks.names) if tree else 0):
        size, name = 1 << level, blocks.names[level]
        at = np.arange(0, n - size + 1, size)
        at = at[name[at] < len(blocks.suffixes)]
        equals = np.bincount(name[blocks.suffixes], minlength=2 * n)[name[at]]
        at, equals = at[equals > 1], equals[equals > 1]
        low, high = name[at], name[at] + equals
        for near in ([1] if level == 1 else []) + [2 * size - 1, 3 * size - 1]:
            start = tree.smaller(low, high, at + near)
            count = tree.smaller(low, high, at + near + size) - start
            hit = np.flatnonzero(count)
            block, count, lowest, highest, start = at[hit], count[hit], low[hit], high[hit], start[hit]
            first = tree.smallest(lowest, highest, start)
            step = tree.smallest(lowest, highest, start + (count > 1)) - first
            # Where the block repeats at the same step up to here, the distances are multiples of a period.
            within = (near > 1) & (step > 0) & (block + step + blocks.extent(block, block + step, 1) >= first + size)
            block, first, step, count = (x[~within] for x in (block, first, step, count))
            a = np.repeat(block, count)
            b = np.repeat(first, count) + np.repeat(step, count) * spread(np.zeros_like(count), count)
            before, period = blocks.extent(a, b, -1), b - a
            length = before + blocks.extent(a, b, 1) + period
            keep = length >= np.maximum(least, 2 * period)
            runs.append(np.unique(np.stack([(a - before)[keep], length[keep], period[keep]], axis=1), axis=0))
    found = np.unique(np.concatenate(runs), axis=0)
    # The same stretch can also be found with multiples of its period.
    return found[np.r_[True, (found[1:, :2] != found[:-1, :2]).any(axis=1)][: len(found)]]


def search_texts(texts: pa.Array, least: int) -> pa.Array:
    """Runs, text without repeats and word count of each text, as ``FOUND`` names them."""
    split = pc.ascii_split_whitespace(texts)
    doc, word = split.value_parent_indices().to_numpy(), split.flatten()
    filled = pc.not_equal(word, "").to_numpy(zero_copy_only=False)  # white space at an end leaves an empty word
    doc, word = doc[filled], word.filter(pa.array(filled))
    code = word.dictionary_encode()
    n_words = np.bincount(doc, minlength=len(texts))
    first = np.cumsum(n_words) - n_words
    runs = np.empty((0, 3), np.int64)
    if len(word):
        runs = find_runs(doc * np.int64(len(code.dictionary)) + code.indices.to_numpy(), least)
    start, length, period = runs.T
    owner = doc[start] if len(runs) else start

    repeated = np.zeros(len(word) + 1, np.int64)
    np.add.at(repeated, start + period, 1)
    np.add.at(repeated, start + length, -1)
    kept = np.cumsum(repeated[:-1]) == 0
    ends = lambda of: pa.array(np.r_[0, np.cumsum(np.bincount(of, minlength=len(texts)))].astype(np.int32))
    left = pa.ListArray.from_arrays(ends(doc[kept]), word.filter(pa.array(kept)))
    order = np.lexsort((period, start))
    columns = [pa.array(c[order]) for c in (start - first[owner], length, period)]
    listed = pa.ListArray.from_arrays(ends(owner), pa.StructArray.from_arrays(columns, ["start", "length", "period"]))
    return pa.StructArray.from_arrays(
        [listed, pc.binary_join(left, " "), pa.array(n_words)], ["runs", "collapsed", "n_words"])


def with_periodic_runs(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """Add ``runs``, ``collapsed`` and ``n_words`` for the whole ``text``.

    Words are what ASCII white space separates, numbered from 0. ``runs`` lists the
    start, length and smallest period of every stretch of at least ``least`` words
    and two periods that its neighbours don't extend. ``collapsed`` is the text less
    all but the first period of each run, its words joined by one space. A null or
    empty text has no words and no runs. Input columns of these names give way.
    """

    @F.arrow_udf(FOUND)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in in_parts(batches, pc.binary_length, SLICE):
            yield search_texts(texts, least)

    names = ("runs", "collapsed", "n_words")
    found = without(docs, *names).select("*", search(whole_text()).alias("_found"))
    return found.select(*[c for c in found.columns if c != "_found"], "_found.*")
