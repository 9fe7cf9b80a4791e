"""Token counts and SentencePiece ids against the libraries themselves."""

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from marketlens.llm import pieces, token_counts
from marketlens.llm.queries import tokenizer_file

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
ODD = [
    None, "", " ", "  a  b ", "\n\n x", "naïve 😀 ▁a ▁▁", "日本語 テスト", "a" * 300, "é ́x", "ΑΣ ΟΣ", "tab\tx\x1cy z",
    "<|endoftext|> hi<|startoftext|>", "<0x41> <s>", " " * 40 + "x", "one, two; three. " * 400,
]


def test_token_counts_equal_the_library(spark):
    library = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(ODD)], "doc_id long, text string, n_tokens string")
    counted = token_counts.with_token_counts(docs, tokenizer_file("word_bpe_49k.json"), chunk=1000, overlap=20, held_words=3)
    for row in counted.collect():
        text = ODD[row.doc_id] or ""
        assert row.n_tokens == len(library.encode(text, add_special_tokens=False)), text[:40]
        assert row.n_bytes == len(text.encode()) and row.over_limit == (row.n_tokens > 2048)


def test_any_chunk_size_gives_the_same_count():
    library = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    draw = random.Random(1)
    for _ in range(200):
        text = " ".join(draw.choices([t for t in ODD if t], k=4))[: draw.randrange(1, 900)]
        text = text.replace(" ", "") if draw.random() < 0.2 else text
        chunk = draw.randrange(5, 60)
        counted = token_counts.count_by_chunks(library, text, chunk, draw.randrange(1, chunk))
        assert counted == len(library.encode(text, add_special_tokens=False)), (text, chunk)


def test_pieces_equal_the_model_and_decode(spark):
    model = tokenizer_file("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=model)
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")
    both = pieces.decode_pieces(pieces.encode_pieces(docs, model), model)
    # Each such node keeps a Python worker for every running task.
    assert both._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    for row in both.collect():
        text = ODD[row.doc_id] or ""
        assert row.piece_ids == library.encode(text), text[:40]
        assert row.decoded == text.replace("▁", " ")
