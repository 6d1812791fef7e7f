"""Token operators against the tokenizer libraries themselves."""

import os
import random

import numpy as np
import pytest

from tablewright.llm import byte_pairs, token_counts
from tests.llm import brute

PIECES = ["a", "b", " ", "  ", "\n", "'s", "'re", "'", "l", "1", "23", "!", "?!", "é", "你好", "，", "\t", "'ll", " ", "́", "😀", "\r\n", "e"]


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.read_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_joined_tokens_equal_those_of_the_whole_text(ranks, monkeypatch):
    coder, rng = byte_pairs.BytePairs(ranks), random.Random(1)
    monkeypatch.setattr(byte_pairs, "LEAF", 6)
    for _ in range(1500):
        text = "".join(rng.choice(PIECES) for _ in range(rng.randint(0, 70)))
        tokens = coder.encode(text)
        assert tokens.tolist() == coder.split.encode_ordinary(text)
        assert coder.decode(tokens) == text.encode()


def test_very_long_runs_round_trip(ranks):
    coder = byte_pairs.BytePairs(ranks)
    for text in (" " * 200_000 + "x", "a" * 50_000, "\n" * 50_000):
        assert coder.decode(coder.encode(text)) == text.encode()


def test_encode_and_decode_tables(spark, ranks):
    texts = brute.made_up_texts()
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, tokens string")
    coded = byte_pairs.encode_texts(docs, ranks)
    assert coded.columns == ["doc_id", "tokens"]
    coder = byte_pairs.BytePairs(ranks)
    for row in byte_pairs.decode_tokens(coded, ranks).collect():
        assert bytes(row.decoded) == (texts[row.doc_id] or "").encode()
        assert np.array_equal(row.tokens, coder.split.encode_ordinary(texts[row.doc_id] or ""))
    assert byte_pairs.encode_texts(docs.limit(0), ranks).count() == 0


@pytest.fixture(scope="module")
def pieces():
    return byte_pairs.read_file(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_spliced_counts_equal_those_of_the_whole_text(pieces):
    counter, rng = token_counts.PieceCounter(pieces), random.Random(2)
    for _ in range(800):
        text = "".join(rng.choice([*PIECES, "▁", "<s>", "word ", " the "]) for _ in range(rng.randint(0, 150)))
        assert counter.count(text, chunk=20, overlap=5) == len(counter.model.encode(text))
    for text in ("a" * 3000, " " * 3000, "好" * 500):
        assert counter.count(text, chunk=100, overlap=10) == len(counter.model.encode(text))


def test_token_counts_of_a_table(spark, pieces):
    texts = [*brute.made_up_texts(), "many words " * 9000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    counter = token_counts.PieceCounter(pieces)
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, pieces).collect()}
    assert got == {i: (len((t or "").encode()), len(counter.model.encode(t or ""))) for i, t in enumerate(texts)}
    assert token_counts.count_tokens(docs.limit(0), pieces).count() == 0
