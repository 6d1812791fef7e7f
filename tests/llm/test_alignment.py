"""Tokens of two tokenizers laid over each other, against byte ranges compared one by one."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import sentencepiece
import tokenizers

from tablewright.llm.alignment import align_tokenizers, aligned
from tablewright.llm.byte_pairs import read_file
from tablewright.llm.queries import BYTE_RANKS, PIECE_MODEL, vocabulary
from tests.llm import brute


def test_groups_end_where_both_end():
    rng = random.Random(1)
    for _ in range(300):
        n = rng.randint(0, 60)
        cuts = [sorted({*rng.sample(range(1, n + 1), rng.randint(0, n)), n} - {0}) for _ in range(2)]
        a, b = (list(zip([0, *c], c)) for c in cuts)
        links = [(i, j) for i, x in enumerate(a) for j, y in enumerate(b) if x[0] < y[1] and y[0] < x[1]]
        common = sorted({*cuts[0]} & {*cuts[1]})
        got = aligned(*(np.array([e - s for s, e in x], np.int64) for x in (a, b)))
        assert list(zip(got[0].tolist(), got[1].tolist())) == sorted(links)
        for tokens, groups in ((a, got[2]), (b, got[3])):
            assert groups.tolist() == [sum(c < e for c in common) for _, e in tokens]


def byte_alphabet():
    """The characters by which byte-level vocabularies write bytes: printable ones stand for themselves, the others follow from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}


def plain(texts):
    """Per text: columns of the operator, from the tokenizers' own libraries."""
    one = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    one.encode_special_tokens = True
    two = sentencepiece.SentencePieceProcessor(model_file=vocabulary(PIECE_MODEL))
    alphabet = byte_alphabet()
    found, counts = [], Counter()
    for text in texts:
        whole = b" " + (text or "").encode()
        a = [(i, bytes(alphabet[c] for c in one.id_to_token(i))) for i in one.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:5], 16)]) if two.is_byte(i) else p.replace("▁", " ").encode()) for i in two.encode(text or "") for p in [two.id_to_piece(i)]]
        if not text or any(b"".join(p for _, p in x) != whole for x in (a, b)):
            a, b = [], []
        spans = []
        for tokens in (a, b):
            ends = np.cumsum([len(p) for _, p in tokens]).tolist()
            spans.append(list(zip([0, *ends], ends, [i for i, _ in tokens])))
        links = [(x[2], y[2]) for x in spans[0] for y in spans[1] if x[0] < y[1] and y[0] < x[1]]
        counts.update(links)
        groups, low = [], 0
        for end in sorted({x[1] for x in spans[0]} & {y[1] for y in spans[1]}):
            groups.append("|".join(",".join(str(i) for s, _, i in side if low <= s < end) for side in spans))
            low = end
        found.append((len(a), len(b), groups, links))
    most = Counter()
    for (_, second), n in counts.items():
        most[second] = max(most[second], n)
    digest = lambda groups: hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
    return [(n_a, n_b, len(g), len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links), digest(g)) for n_a, n_b, g, links in found]


def test_against_the_libraries(spark):
    texts = [t for t in brute.made_up_texts(60, 12) if t is None or len(t) < 1500]
    texts += ["Hello  world's\t\ttabs ", "<|endoftext|><s></s><0x41>", "漢字かな 🙂 é", "a mark ▁ is lost", "\x00 zero", " \n \n", "don't stop", "12345 67", "Hello  world's\t\ttabs ", " 　wide ﬁ"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "no id", "y")], "doc_id int, text string, links string").repartition(4)
    expected = plain([*texts, "no id"])
    columns = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    for block in (4_000_000, 300):
        out = align_tokenizers(docs, read_file(vocabulary(BYTE_RANKS)), read_file(vocabulary(PIECE_MODEL)), block=block)
        got = {r.doc_id: tuple(r[c] for c in columns) for r in out.collect()}
        assert got == dict(zip([*range(len(texts)), None], expected))
    assert sum(x[0] == 0 for x in expected) >= 3
    assert align_tokenizers(docs.limit(0), read_file(vocabulary(BYTE_RANKS)), read_file(vocabulary(PIECE_MODEL))).count() == 0
