"""Quality rules, shared lines, near copies and benchmark passages against plain Python versions."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tablewright.llm import decontaminate, line_dedup, quality_rules, simhash
from tablewright.llm.components import smallest_reachable
from tests.llm import brute

SCHEMA = "doc_id long, text string, n_lines string, items int"


def table(spark, texts):
    """Extra columns carry names that the operators use themselves."""
    return spark.createDataFrame([(i, t, "kept", None) for i, t in enumerate(texts)], SCHEMA).repartition(3)


def test_quality_counts_and_verdicts(spark):
    texts = brute.made_up_texts()
    docs = table(spark, texts)
    got = {r.doc_id: r for r in quality_rules.judge_quality(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        row, expected = got[i], brute.quality_counts(text)
        assert tuple(row[c] for c in quality_rules.BASE_COLUMNS) == expected
        assert row.base_failed == (expected[0] < 10 or 100 * expected[4] > 20 * expected[0])
        assert not (row.base_failed and row.kept)
    kept = quality_rules.keep_good(docs)
    assert kept.schema == docs.schema
    assert {r.doc_id for r in kept.collect()} == {i for i, r in got.items() if r.kept}


def test_rule_order_does_not_change_verdicts():
    rng = random.Random(3)
    texts = quality_rules.Texts(*quality_rules.bt.flat(pa.array(brute.made_up_texts(200, 9), pa.string())))
    rules = list(quality_rules.RULES.values())
    expected = quality_rules.cascade(texts, rules)
    for _ in range(5):
        rng.shuffle(rules)
        assert np.array_equal(quality_rules.cascade(texts, rules), expected)


def test_rules_reject_junk_and_keep_prose():
    prose = "The old mill by the river was sold last spring. Its new owner wants to grind flour there again, as people did for two hundred years."
    junk = ["BUY NOW!! CHEAP OFFER ENDS TODAY FOR ALL OF OUR BEST CUSTOMERS WORLDWIDE!!", "a | b | c | d | e | f | g | h | i | j | k | l", "1 2 3 4 5 6 7 8 9 10 11 12 13 14"]
    texts = quality_rules.Texts(*quality_rules.bt.flat(pa.array([prose, *junk])))
    assert quality_rules.cascade(texts, list(quality_rules.RULES.values())).tolist() == [True, False, False, False]


def test_shared_lines(spark):
    texts = brute.made_up_texts(90, 6)
    docs = table(spark, texts)
    out = line_dedup.drop_shared_lines(docs, min_docs=5, min_chars=12)
    assert out.columns == ["doc_id", "text", "items", "n_lines", "n_dropped"]
    expected = brute.without_shared_lines(dict(enumerate(texts)), 5, 12)
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.text or "") for r in out.collect()}
    assert got == expected
    assert any(dropped for _, dropped, _ in expected.values())


def test_shared_lines_odd_rows(spark):
    line = "a line that is long enough to count for something"
    rows = [(None, line), (1, line), (1, line), (2, line), (3, line + "\nother")]
    out = line_dedup.drop_shared_lines(spark.createDataFrame(rows, "doc_id long, text string"), min_docs=3)
    assert sorted(((r.doc_id or 0, r.text) for r in out.collect())) == [(0, line), (1, ""), (1, ""), (2, ""), (3, line + "\nother")]


def test_hashes_match_the_library():
    rng = random.Random(1)
    spans = [bytes(rng.randrange(256) for _ in range(n)) for n in range(70)]
    ends = np.cumsum([len(s) for s in spans])
    starts = ends - [len(s) for s in spans]
    got = simhash.xxh64(np.frombuffer(b"".join(spans), np.uint8), starts, ends)
    assert got.tolist() == [xxhash.xxh64_intdigest(s, 42) for s in spans]


def plain_fingerprint(text, shingle=3):
    words = brute.re.findall(brute.WORD, brute.lower(text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + shingle]).encode(), 42) for i in range(max(1, len(words) - shingle + 1))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies(spark):
    texts = brute.made_up_texts(120, 8)
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    links = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 3]
    expected = brute.groups(links, prints)
    docs = table(spark, texts)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_copies(docs).collect()}
    assert got == {i: (f"{prints[i]:016x}", expected[i]) for i in prints}
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(expected.values())


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    a, b, c = "the old mill by the river", "seven ships left the harbour", "nobody has an id for this text"
    rows = [(1, a), (2, a), (2, b), (3, b), (3, b), (None, a), (None, c), (None, c)]
    kept = simhash.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert sorted(((r.doc_id or 0, r.text) for r in kept.collect())) == [(0, c), (1, a), (2, b)]


@pytest.mark.parametrize("piece", [3, 1000])
def test_close_pairs_connect_like_all_pairs(spark, piece):
    rng = random.Random(2)
    values = {0, (1 << 64) - 1}
    for _ in range(12):
        value = rng.getrandbits(64)
        for _ in range(12):
            values.add(value)
            value ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    found = simhash.close_pairs(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), piece=piece).collect()
    links = [(r.a % (1 << 64), r.b % (1 << 64)) for r in found]
    close = [(a, b) for a, b in combinations(values, 2) if (a ^ b).bit_count() <= 3]
    assert all((a ^ b).bit_count() <= 3 for a, b in links)
    assert brute.groups(links, values) == brute.groups(close, values)


def test_components(spark):
    rng = random.Random(4)
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(200, 260)]
    loose = [(rng.randrange(300, 340), rng.randrange(300, 340)) for _ in range(25)]
    links = [*chain, *star, *loose]
    nodes = {n for a, b in links if a != b for n in (a, b)}
    got = {r.node: r.component for r in smallest_reachable(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {n: c for n, c in brute.groups(links, {n for link in links for n in link}).items() if n in nodes}


ITEMS = [(1, "a b c"), (2, None), (3, ""), (4, "one two three four five six seven eight nine ten ELEVEN"), (5, "A, b; c"), (None, "é ß é")]


@pytest.mark.parametrize("most", [5, 1 << 20])
def test_benchmark_passages(spark, most):
    texts = brute.made_up_texts(40, 3) + ["x a b c! a b c", "0 one two three four five six seven eight nine ten eleven", "é\nß é", "a b"]
    items = [*ITEMS, (6, " ".join(brute.benchmark_words(texts[20])[3:20]))]
    docs = table(spark, texts)
    out = decontaminate.benchmark_overlap(docs, spark.createDataFrame(items, "item_id int, text string"), most=most)
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in out.collect()}
    named = [("" if i is None else i, t) for i, t in items]
    assert got == {i: brute.passages(t, named) for i, t in enumerate(texts)}


@pytest.mark.parametrize("most", [5, 1 << 20])
def test_decontamination_goes_by_text(spark, most):
    rows = [(None, "x a b c"), (None, "clean"), (1, "a b c"), (1, "also clean"), (2, "é ß é"), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = decontaminate.remove_contaminated(docs, spark.createDataFrame(ITEMS, "item_id int, text string"), most=most)
    assert left.schema == docs.schema
    assert {tuple(r) for r in left.collect()} == {(None, "clean"), (1, "also clean"), (3, None)}


def test_decontamination_without_items(spark):
    docs = table(spark, ["a b c", None])
    empty = spark.createDataFrame([], "item_id int, text string")
    assert decontaminate.remove_contaminated(docs, empty).count() == 2


def test_empty_tables(spark):
    docs = table(spark, ["x"]).limit(0)
    items = spark.createDataFrame(ITEMS, "item_id int, text string")
    for out in (quality_rules.judge_quality(docs), quality_rules.keep_good(docs), line_dedup.drop_shared_lines(docs), simhash.near_copies(docs), decontaminate.benchmark_overlap(docs, items)):
        assert out.count() == 0
