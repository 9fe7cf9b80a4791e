"""Exact token counts of whole texts, however long.

Texts of ordinary length are counted word by word: the tokenizer splits at
white space before it merges, so a word has the same tokens in every text, and
each distinct word is encoded once per worker. Huge texts are encoded as
overlapping chunks with offsets. Neighbouring chunks are spliced at a stretch
of the overlap that starts and ends with white space and that both encoded
alike; if there is none, the overlap is widened, at last to the whole text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlens.llm.staging import whole_text, without

SPACES = " \n\t\r"


def encode_chunk(tokenizer: Tokenizer, text: str, start: int, end: int) -> list[tuple[int, int, int]]:
    """(start, end, id) of the tokens of ``text[start:end]``, placed in the whole text."""
    encoded = tokenizer.encode(text[start:end], add_special_tokens=False)
    return [(a + start, b + start, i) for (a, b), i in zip(encoded.offsets, encoded.ids)]


def common_boundary(text: str, left: list, right: list, start: int, end: int) -> int | None:
    """A position in ``text[start:end]`` where two encodings may be spliced.

    It is the first white space followed by at least one whole token and by
    more white space, with the same tokens on both sides in between.
    """
    marks = [p for p in range(start, end) if text[p] in SPACES]
    for p, q in zip(marks, marks[1:]):
        between = [t for t in left if p <= t[0] < q]
        if between and between == [t for t in right if p <= t[0] < q]:
            return p
    return None


def count_by_chunks(tokenizer: Tokenizer, text: str, chunk: int, overlap: int) -> int:
    """Tokens of a text that is encoded as overlapping chunks."""
    start, end, total = 0, min(chunk, len(text)), 0
    tokens = encode_chunk(tokenizer, text, start, end)
    while end < len(text):
        width, splice = overlap, None
        while splice is None and end - width > start:
            begin, until = end - width, min(end - width + chunk, len(text))
            if until <= end:
                until = min(end + chunk, len(text))
            following = encode_chunk(tokenizer, text, begin, until)
            splice = common_boundary(
                text, [t for t in tokens if t[0] >= begin], [t for t in following if t[0] < end], begin, end
            )
            width *= 4
        if splice is None:  # no stable boundary in the chunk at all: make it longer
            end = min(start + 2 * (end - start), len(text))
            tokens = encode_chunk(tokenizer, text, start, end)
            continue
        total += sum(t[0] < splice for t in tokens)
        tokens = [t for t in following if t[0] >= splice]
        start, end = splice, until
    return total + len(tokens)


@lru_cache(maxsize=2)
def _loaded(model: str) -> tuple[Tokenizer, dict[bytes, int]]:
    """The tokenizer and its word counts so far, kept while the worker lives."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer, {}


def count_texts(model: str, texts: list[str], chunk: int, overlap: int, held_words: int) -> list[int]:
    """Tokens of each text; ``held_words`` bounds the words remembered between calls."""
    tokenizer, known = _loaded(model)
    huge = [len(t) > chunk for t in texts]
    # bytes.split() splits at ASCII white space only, all of which the tokenizer drops.
    words = [[] if long else t.encode().split() for t, long in zip(texts, huge)]
    new = list(set().union(*words).difference(known))
    if len(known) + len(new) > held_words:
        known.clear()
        new = list(set().union(*words))
    for i in range(0, len(new), 10_000):
        part = new[i : i + 10_000]
        encoded = tokenizer.encode_batch_fast([w.decode() for w in part], add_special_tokens=False)
        known.update(zip(part, map(len, encoded)))
    return [
        count_by_chunks(tokenizer, t, chunk, overlap) if long else sum(map(known.__getitem__, w))
        for t, long, w in zip(texts, huge, words)
    ]


def with_token_counts(
    docs: DataFrame, tokenizer_file: str, limit: int = 2048,
    chunk: int = 32_768, overlap: int = 256, held_words: int = 1_000_000,
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    The counts are those of the tokenizers library for the whole text, without
    begin, end or padding tokens; special tokens written in a text count as one.
    A null text counts as empty. Input columns named like the new ones give way.
    ``tokenizer_file`` must split at white space before merging; it is read
    once and sent to the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as source:
        model = docs.sparkSession.sparkContext.broadcast(source.read())

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            out: list[int] = []
            for i in range(0, len(texts), 500):
                out += count_texts(model.value, texts.iloc[i : i + 500].tolist(), chunk, overlap, held_words)
            yield pd.Series(out, dtype="int64")

    return without(docs, "n_bytes", "n_tokens", "over_limit").withColumns({
        "n_bytes": F.octet_length(whole_text()).cast("long"), "n_tokens": count(whole_text()),
    }).withColumn("over_limit", F.col("n_tokens") > limit)
