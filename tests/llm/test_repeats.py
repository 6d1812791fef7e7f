"""Repeated passages against a scan of every string, and the run-length index against bytes.find."""

import random

import numpy as np
import pytest

from tablewright.llm.repeats import drop_repeated_passages
from tablewright.llm.suffixes import RunLengthIndex
from tests.llm import brute


def test_index_finds_earlier_starts():
    rng = random.Random(3)
    for _ in range(400):
        text = bytes(rng.choice(b"ab\xffc") for _ in range(rng.randint(0, 60)))
        text += text[: rng.randint(0, len(text))]
        for width in (1, 3, 9):
            got = RunLengthIndex(np.frombuffer(text, np.uint8)).repeated(width)
            assert all(got[i] == (text.find(text[i : i + width]) < i) for i in range(len(text) - width + 1))


def plain(texts, width):
    """id to (bytes, removed, spans, rest)."""
    seen, out = set(), {}
    for doc in sorted(texts):
        data = (texts[doc] or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - width + 1):
            if data[i : i + width] in seen:
                gone[i : i + width] = b"\1" * width
            seen.add(data[i : i + width])
        spans = sum(1 for i, x in enumerate(gone) if x and not (i and gone[i - 1]))
        out[doc] = len(data), sum(gone), spans, bytes(b for b, x in zip(data, gone) if not x)
    return out


@pytest.mark.parametrize("most", [3, 5000])
def test_passages(spark, most):
    rng = random.Random(most)
    texts = [t for t in brute.made_up_texts(120, 7) if t is None or len(t) < 2500]
    for _ in range(60):  # passages taken from one text and set into another
        a, b = (rng.choice([t for t in texts if t]) for _ in range(2))
        at, place = rng.randrange(len(a)), rng.randrange(len(b))
        texts.append(b[:place] + a[at : at + rng.randint(50, 300)] + b[place:])
    texts += ["a" * 400, "ab" * 200, "é" * 150, "x" * 99, "x" * 100, "x" * 101]
    rng.shuffle(texts)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, spans string").repartition(5)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in drop_repeated_passages(docs, most=most).collect()}
    expected = plain(dict(enumerate(texts)), 100)
    assert got == expected
    assert sum(x[1] for x in expected.values()) > 1000


def test_repeated_and_missing_ids_take_part(spark):
    passage = "some words that are long enough to be found again in another document of this small table, surely so"
    other = passage[::-1]
    rows = [(None, passage), (1, passage), (2, passage), (2, passage + "!"), (3, passage), (4, other), (4, other), (5, other), (None, other)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    out = sorted(((r.doc_id or 0, r.n_removed) for r in drop_repeated_passages(docs).collect()))
    n = len(passage)
    assert out == [(0, n), (0, n), (1, 0), (2, n), (2, n), (3, n), (4, 0), (4, n), (5, n)]
    assert drop_repeated_passages(docs.limit(0)).count() == 0


def test_table_loaded_twice_loses_the_second_load(spark):
    texts = [t for t in brute.made_up_texts(60, 11) if t is None or len(t) < 2500]
    rows = [(i, t) for i, t in enumerate(texts)]
    once, twice = ([(r.doc_id, r.n_removed, bytes(r.kept)) for r in drop_repeated_passages(spark.createDataFrame(x, "doc_id long, text string")).collect()] for x in (rows, rows + rows))
    rest = list(twice)
    for row in once:
        rest.remove(row)
    assert len(rest) == len(rows) and all(len(kept) < 100 for _, _, kept in rest)


@pytest.mark.parametrize("width", [32, 542, 543, 700])
def test_other_widths(spark, width):
    rng = random.Random(width)
    texts = ["".join(rng.choices("abcdefgh ", k=3000)) for _ in range(8)]
    for n in (width - 1, width, width + 1, 2 * width):
        a, b = rng.sample(texts, 2)
        texts.append(b[:500] + a[300 : 300 + n] + b[500:])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in drop_repeated_passages(docs, width).collect()}
    assert got == plain(dict(enumerate(texts)), width)


def test_width_below_an_anchor(spark):
    with pytest.raises(ValueError, match="32"):
        drop_repeated_passages(spark.createDataFrame([], "doc_id long, text string"), 31)
