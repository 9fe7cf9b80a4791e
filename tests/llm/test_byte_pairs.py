"""Byte-level BPE ids against the library, and the bytes that they decode to."""

import base64
import hashlib
import os
import random

import pytest
import tiktoken

from marketlens.llm import byte_pairs, queries

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SIGNS = ["'", "s", "t", "re", "ll", "ve", " ", "  ", "\n", "\t", "a", "B", "1", "٣", "é", "日", "!", "😀", "Ⅷ", "_", "\x1c", "\x00"]
ODD = [None, "", " ", "it's we'll 'x ''s 's", " a\n\n b  ", "ab" * 5000, " word" * 3000, "<|endoftext|>", "x" * 70 + "é"]


@pytest.fixture(scope="module")
def library():
    with open(queries.tokenizer_file("byte_bpe_50k.tiktoken"), "rb") as source:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, source)}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def vocabulary():
    with open(queries.tokenizer_file("byte_bpe_50k.tiktoken"), "rb") as source:
        return byte_pairs.Vocabulary(source.read(), held_words=50)


def test_ids_equal_the_library_for_any_mix_of_signs(library, vocabulary):
    draw = random.Random(1)
    texts = ["".join(draw.choices(SIGNS, k=draw.randrange(12))) for _ in range(5000)]
    ids, counts = vocabulary.encode(texts)
    ids, at = ids.tolist(), 0
    for text, count in zip(texts, counts.tolist()):
        assert ids[at : at + count] == library.encode_ordinary(text), text
        at += count


def test_long_texts_are_cut_where_words_start(library, vocabulary):
    text = "It's one, two;  three \n" * 200
    for most in (7, 50, 1000):
        parts = [part for group, rows in byte_pairs.slices([text, ""], most) for part in group]
        assert "".join(parts) == text
        assert vocabulary.encode(parts)[0].tolist() == library.encode_ordinary(text)


def test_every_token_has_its_own_number(vocabulary):
    tokens = [t for t in vocabulary.spelled if t]
    ids, counts = vocabulary.encode([t.decode() for t in tokens if t.isascii() and t.isalpha()])
    assert set(counts.tolist()) == {1} and len(set(ids.tolist())) == len(ids)
    assert sorted(vocabulary.token.tolist()) == sorted(vocabulary.ranks.values())


def test_digests_of_ids_and_decoded_bytes(spark, library, scratch_dir):
    rows = [(i, t, "kept") for i, t in enumerate([*ODD, ODD[3]])]
    spark.createDataFrame(rows, "doc_id long, text string, token_ids string").write.parquet(f"{scratch_dir}/documents.parquet")
    found = {r.doc_id: r for r in queries.byte_pair_ids(spark, scratch_dir).collect()}
    digest = lambda data: hashlib.sha256(data).hexdigest()
    for i, text, _ in rows:
        ids = library.encode_ordinary(text or "")
        assert tuple(found[i]) == (i, len(ids), digest(" ".join(map(str, ids)).encode()), digest((text or "").encode()))


def test_unknown_and_null_ids_spell_nothing(spark):
    rows = spark.createDataFrame([(None,), ([],), ([None, -1, 10**6, 64],)], "token_ids array<int>")
    assert [bytes(r.decoded) for r in byte_pairs.decode_bytes(rows, queries.tokenizer_file("byte_bpe_50k.tiktoken")).collect()] == [b"", b"", b"a"]
