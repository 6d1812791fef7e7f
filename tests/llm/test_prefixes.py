"""Shared beginnings of conversations against a plain tree, and the slot table by its laws."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from tablewright.llm.prefixes import SlotTable, prefix_nodes

SCHEMA = "conv_id long, turn long, role string, text string, depth string, k1 int"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def test_every_key_has_a_slot_of_its_own():
    rng = np.random.default_rng(4)
    for n in (0, 1, 2, 500, 20_000):
        keys = np.unique(rng.integers(0, 1 << 63, n).astype(np.uint64))
        table = SlotTable(keys)
        assert sorted(table.find(keys).tolist()) == list(range(len(keys)))
        assert (table.find(keys + np.uint64(1 << 63)) == -1).all()


def plain(paths):
    """paths: conversation to its turns. One tuple for each node."""
    members, below = defaultdict(list), defaultdict(set)
    for conv, turns in paths.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv)
            if d:
                below[turns[: d - 1]].add(turns[:d])
    out = []

    def visit(node):
        leaves, saved = 0, (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        for child in below[node]:
            more = visit(child)
            leaves, saved = leaves + more[0], saved + more[1]
        ends = ",".join(str(c) for c in sorted(members[node]) if len(paths[c]) == len(node))
        leaves = leaves or 1
        parent = min(members[node[:-1]]) if node else None
        out.append((min(members[node]), len(node), parent, len(members[node]), len(below[node]), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
        return leaves, saved

    if paths:
        visit(())
    return sorted(out, key=str)


@pytest.mark.parametrize("stretch", [4, 4096])
def test_nodes(spark, stretch):
    """Invented chat turns; many conversations begin alike, some are copies, one is long."""
    rng = random.Random(stretch)
    starts = [[(rng.choice(["user", "assistant", None]), rng.choice(["hi", "é 漢", "", None, "a longer question"])) for _ in range(12)] for _ in range(4)]
    rows = []
    for conv in range(-3, 700):
        turns = rng.choice(starts)[: rng.choice([1, 2, 5, 12])] + [("user", rng.choice("xyz"))] * rng.choice([0, 0, 1, 9])
        turns = starts[0] * 3 if conv == 5 else turns
        rows += [(conv, n or None, *turn, "x", 0) for n, turn in enumerate(turns)]
    paths = defaultdict(tuple)
    for conv, _, role, text, *_ in rows:
        paths[conv] += ((role or "", text or ""),)
    paths |= {1000: (), 1001: ()}
    rng.shuffle(rows)
    rows.append((None, 1, "user", "no conversation", "x", 0))
    ids = spark.createDataFrame([(1000,), (1001,), (5,), (None,)], "conv_id long")
    out = prefix_nodes(spark.createDataFrame(rows, SCHEMA).repartition(5), ids, stretch)
    assert out.columns == COLUMNS
    assert sorted(map(tuple, out.collect()), key=str) == plain(paths)


def test_repeated_rows_and_empty_table(spark):
    rows = [(1, 1, "user", "hi", "x", 0)] * 3 + [(2, None, "user", "hi", "x", 0)]
    got = sorted(map(tuple, prefix_nodes(spark.createDataFrame(rows, SCHEMA)).collect()), key=str)
    assert got == plain({1: (("user", "hi"),) * 3, 2: (("user", "hi"),)})
    assert prefix_nodes(spark.createDataFrame([], SCHEMA)).count() == 0
