"""Byte-level BPE encoding and decoding with a two-tier lookup.

Texts are split into words (the pre-tokens of the vocabulary's pattern), and most
words are tokens themselves. The first tier finds these: a minimal perfect hash
gives each word the one token it could be, and the bytes of both are compared.
Other words go to the second tier, which merges their bytes: the bytes form a
linked list, and a heap yields the pair of neighbours with the lowest rank.

Splitting, hashing and comparing work on whole slices of text at once.
"""

from __future__ import annotations

import base64
import heapq
import io
import re
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.staging import whole_text, without

LETTER, NUMBER, SPACE, OTHER, BREAK = range(5)
KINDS = ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\s"))
ENDINGS = {1: ("s", "t", "m", "d"), 2: ("re", "ve", "ll")}  # split off after an apostrophe
SLICE = 1 << 19  # characters worked on at once
PLACES = (1 << 32) - 1
SEED = np.uint64(0x9E3779B97F4A7C15)


def character_kinds() -> np.ndarray:
    """The kind of every code point; the one past the last stands for the end of a text."""
    points = np.arange(0x110000)
    valid = points[(points < 0xD800) | (points > 0xDFFF)].astype("<u4").tobytes().decode("utf-32-le")
    kinds = np.full(0x110001, OTHER, np.int8)
    for kind, pattern in KINDS:
        found = "".join(regex.findall(pattern, valid)).encode("utf-32-le")
        kinds[np.frombuffer(found, "<u4")] = kind
    kinds[-1] = BREAK
    return kinds


def word_starts(points: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Where words start in code points that end with a break.

    A word is a run of letters, of numbers or of other signs, each with one space
    that stands before it, or a run of white space less such a space. ``'s`` and the
    like are words if the apostrophe stands alone.
    """
    kind = kinds[points]
    new = np.r_[True, kind[1:] != kind[:-1]]
    last = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] < BREAK) & (kind[1:] != SPACE))
    new[last] = True  # the last white space before a word stands apart ...
    new[last[points[last] == ord(" ")] + 1] = False  # ... or belongs to the word, if it is a space
    quote = np.flatnonzero((points[:-1] == ord("'")) & new[:-1] & (kind[1:] == LETTER))
    for size, endings in ENDINGS.items():
        for ending in endings:
            at = quote[quote + size < len(points)]
            for i, letter in enumerate(ending, 1):
                at = at[points[at + i] == ord(letter)]
            new[at + 1] = False
            new[at + 1 + size] = True
    return np.flatnonzero(new)


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of several ranges, one range after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def mixed(hashes: np.ndarray, level: int) -> np.ndarray:
    """Hashes whose bits all depend on each other, another set for each level."""
    x = (hashes + np.uint64(level)) * SEED
    x = (x ^ (x >> np.uint64(32))) * SEED
    return x ^ (x >> np.uint64(29))


class PerfectHash:
    """Gives each of n keys its own number below n, and other keys any number or -1.

    Keys that are alone in their place of a level's table are settled there; the others
    go on to the next, smaller level. A key's number is the rank of its place.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[np.ndarray] = []
        while len(keys):
            size = 2 * len(keys)
            place = (mixed(keys, len(self.levels)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(place, minlength=size) == 1
            self.levels.append(alone)
            keys = keys[~alone[place]]
        taken = np.concatenate([np.zeros(1, bool), *self.levels])
        self.rank = np.cumsum(taken) - 1

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        found, left, before = np.full(len(keys), -1), np.arange(len(keys)), 1
        for level, taken in enumerate(self.levels):
            place = (mixed(keys[left], level) % np.uint64(len(taken))).astype(np.int64)
            here = taken[place]
            found[left[here]] = self.rank[before + place[here]]
            left, before = left[~here], before + len(taken)
        return found


class Vocabulary:
    """Tokens and ranks of one byte-level model, from lines of base64 and rank."""

    def __init__(self, source: bytes, held_words: int = 350_000):
        self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, io.BytesIO(source))}
        size = 1 + max(self.ranks.values())
        self.spelled = [b""] * size
        for token, rank in self.ranks.items():
            self.spelled[rank] = token
        self.sizes = np.array([*map(len, self.spelled)])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.letters = np.frombuffer(b"".join(self.spelled), np.uint8)
        self.kinds = character_kinds()
        self.powers = self.inverse = np.ones(1, np.uint64)
        ids = np.array(sorted(self.ranks.values()))
        keys = self.hashes(self.letters, self.starts[ids], self.sizes[ids])
        if len(np.unique(keys)) < len(keys):
            raise ValueError("two tokens have the same hash")
        self.number = PerfectHash(keys)
        self.token = np.empty(len(ids), np.int64)
        self.token[self.number(keys)] = ids
        self.words: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        self.held_words = held_words

    def hashes(self, letters: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """A hash of each range of bytes, from running sums of a polynomial."""
        if len(self.powers) <= len(letters):
            base, n = 0x2545F4914F6CDD1D, len(letters) + SLICE
            power = lambda b: np.cumprod(np.r_[np.uint64(1), np.full(n, b, np.uint64)])
            self.powers, self.inverse = power(base), power(pow(base, -1, 1 << 64))
        sums = np.r_[np.uint64(0), np.cumsum((letters + np.uint64(1)) * self.powers[: len(letters)])]
        return (sums[starts + sizes] - sums[starts]) * self.inverse[starts]

    def merge(self, word: bytes) -> bytes:
        """Ids of a word whose bytes are merged by rank, the first pair first among equals.

        A pair of neighbours is held as its rank and its place in one number.
        """
        n, rank_of, push, pop = len(word), self.ranks.get, heapq.heappush, heapq.heappop
        end = [*range(1, n + 1), n]  # where the part that starts here ends
        before = [*range(-1, n)]  # where the part before it starts
        pairs = [-1 if (rank := rank_of(word[i : i + 2])) is None else rank << 32 | i for i in range(n - 1)]
        pairs.append(-1)
        heap = [pair for pair in pairs if pair >= 0]
        heapq.heapify(heap)
        while heap:
            pair = pop(heap)
            start = pair & PLACES
            if pairs[start] != pair:  # a part of it was merged since
                continue
            middle = end[start]
            end[start] = stop = end[middle]
            pairs[middle] = pairs[start] = -1
            if stop < n:
                before[stop] = start
                rank = rank_of(word[start : end[stop]])
                if rank is not None:
                    pairs[start] = pair = rank << 32 | start
                    push(heap, pair)
            if start:
                first = before[start]
                rank = rank_of(word[first:stop])
                if rank is None:
                    pairs[first] = -1
                else:
                    pairs[first] = pair = rank << 32 | first
                    push(heap, pair)
        ids, at = [], 0
        while at < n:
            ids.append(self.ranks[word[at : end[at]]])
            at = end[at]
        return array("i", ids).tobytes()

    def merged(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word. Short words are held until ``held_words`` newer ones were seen."""
        found = [*map(self.words.get, words)]
        for i, ids in enumerate(found):
            if ids is None:
                word = words[i]
                found[i] = ids = self.words.get(word) or self.older.get(word) or self.merge(word)
                if len(word) <= 64:
                    if len(self.words) >= self.held_words:
                        self.words, self.older = {}, self.words
                    self.words[word] = ids
        return found

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and how many belong to each."""
        lengths = np.array([*map(len, texts)], np.int64)
        ends = np.cumsum(lengths + 1)
        points = np.full(ends[-1] if len(texts) else 0, 0x110000, np.uint32)
        whole = "".join(texts)
        points[spread(ends - 1 - lengths, lengths)] = np.frombuffer(whole.encode("utf-32-le"), "<u4")
        if not len(whole):
            return np.empty(0, np.int32), np.zeros(len(texts), np.int64)

        first = word_starts(points, self.kinds)
        width = 1 + (points > 0x7F).astype(np.int8) + (points > 0x7FF) + (points > 0xFFFF)
        width[points == 0x110000] = 0
        place = np.r_[0, np.cumsum(width)]
        letters = np.frombuffer(whole.encode(), np.uint8)
        starts, sizes = place[first], np.diff(np.r_[place[first], len(letters)])
        text = np.searchsorted(ends, first, side="right")[sizes > 0]
        starts, sizes = starts[sizes > 0], sizes[sizes > 0]

        number = self.number(self.hashes(letters, starts, sizes))
        ids = np.where(number < 0, -1, self.token[number])
        ids[self.sizes[ids] != sizes] = -1
        known = np.flatnonzero(ids >= 0)
        other = self.letters[spread(self.starts[ids[known]], sizes[known])] != letters[np.repeat(ids >= 0, sizes)]
        wrong = np.logical_or.reduceat(other, np.cumsum(sizes[known]) - sizes[known]) if len(known) else []
        ids[known[wrong]] = -1

        missed = np.flatnonzero(ids < 0)
        raw = letters.tobytes()
        parts = self.merged([raw[a:b] for a, b in zip(starts[missed].tolist(), (starts + sizes)[missed].tolist())])
        counts = np.ones(len(ids), np.int64)
        counts[missed] = np.array([*map(len, parts)], np.int64) // 4
        out = np.repeat(ids.astype(np.int32), counts)
        if parts:
            out[spread((np.cumsum(counts) - counts)[missed], counts[missed])] = np.frombuffer(b"".join(parts), np.int32)
        return out, np.bincount(text, counts, minlength=len(texts)).astype(np.int64)

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that ids spell."""
        return self.letters[spread(self.starts[ids], self.sizes[ids])]


def slices(texts: list[str], most: int) -> Iterator[tuple[list[str], list[int]]]:
    """Texts in groups of about ``most`` characters, and the row of each.

    Longer texts are cut before a space between two words, where a new word starts.
    """
    group, rows, held = [], [], 0
    for row, text in enumerate(texts):
        start = 0
        while True:
            cut = re.compile(r"(?<=\S) (?=\S)").search(text, start + most) if len(text) - start > most else None
            end = cut.start() if cut else len(text)
            group.append(text[start:end])
            rows.append(row)
            held, start = held + end - start, end
            if held >= most:
                yield group, rows
                group, rows, held = [], [], 0
            if not cut:
                break
    if group:
        yield group, rows


def in_parts(batches: Iterator[pa.Array], size: Callable[[pa.Array], pa.Array], most: int = SLICE) -> Iterator[pa.Array]:
    """The same rows in parts of about ``most`` units, so that long texts need no more memory."""
    for rows in batches:
        part = np.cumsum(size(rows).fill_null(0).to_numpy(zero_copy_only=False)) // most
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(rows)]
        for start, end in zip(cuts, cuts[1:]):
            yield rows[start:end]


_vocabularies: dict[int, Vocabulary] = {}


def _compiled(source) -> Vocabulary:
    """The vocabulary of a broadcast rank file, compiled once per worker."""
    key = hash(source.value)
    if key not in _vocabularies:
        _vocabularies[key] = Vocabulary(source.value)
    return _vocabularies[key]


def _sent(docs: DataFrame, ranks_file: str):
    with open(ranks_file, "rb") as source:
        return docs.sparkSession.sparkContext.broadcast(source.read())


def encode_bytes(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Add ``token_ids``, the ids of the whole ``text`` without special tokens.

    A null or empty text has no ids; equal texts have equal ids. An input column of
    this name gives way. A table without rows gives none.
    """
    source = _sent(docs, ranks_file)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = _compiled(source)
        for texts in in_parts(batches, pc.binary_length):
            counts, ids = np.zeros(len(texts), np.int64), [np.empty(0, np.int32)]
            for group, rows in slices(texts.to_pylist(), SLICE):
                found, sizes = vocabulary.encode(group)
                ids.append(found)
                np.add.at(counts, rows, sizes)
            ends = np.r_[0, np.cumsum(counts)].astype(np.int32)
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))

    return without(docs, "token_ids").withColumn("token_ids", encode(whole_text()))


def decode_bytes(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """Add ``decoded``, the bytes that ``token_ids`` spell.

    Null ids and ids without a token spell nothing. Decoding an encoded text gives its
    UTF-8 bytes back.
    """
    source = _sent(encoded, ranks_file)

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = _compiled(source)
        for lists in in_parts(batches, pc.list_value_length):
            row = lists.value_parent_indices().to_numpy()
            ids = lists.flatten().fill_null(-1).to_numpy(zero_copy_only=False)
            known = (ids >= 0) & (ids < len(vocabulary.sizes))
            row, ids = row[known], ids[known]
            sizes = np.bincount(row, vocabulary.sizes[ids], minlength=len(lists))
            ends = np.r_[0, np.cumsum(sizes)].astype(np.int32)
            spelled = vocabulary.decode(ids)
            yield pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(ends), pa.py_buffer(spelled)])

    return without(encoded, "decoded").withColumn("decoded", decode("token_ids"))
