"""The most similar sets against a count over all pairs, also where one member is in very many sets."""

import random
from collections import defaultdict

import pytest

from tablewright.operators.similar_sets import candidate_pairs, most_similar_sets, placed_members
from tablewright.plans import carts
from tests.oracle import compare


def plain(rows, k):
    sets = defaultdict(set)
    for name, member in rows:
        if name is not None and member is not None:
            sets[name].add(member)
    out = set()
    for a, x in sets.items():
        found = sorted((-len(x & y) / len(x | y), b, len(x & y)) for b, y in sets.items() if a != b and x & y)[:k]
        out |= {(a, rank, b, shared, -s) for rank, (s, b, shared) in enumerate(found, 1)}
    return out


@pytest.mark.parametrize("seed", range(3))
def test_against_all_pairs(spark, seed):
    rng = random.Random(seed)
    rows = [(rng.randint(0, 60), min(int(rng.paretovariate(0.7)), 40)) for _ in range(700)]
    rows += [(s, 1000) for s in range(0, 90)] + [(s, 1001) for s in range(30, 90)] + [(None, 1), (1, None)]
    got = most_similar_sets(spark.createDataFrame(rows, "set long, member long").repartition(4), 3 + seed)
    assert {tuple(r) for r in got.collect()} == plain(rows, 3 + seed)


def test_a_common_member_forms_few_pairs(spark):
    n, k = 3000, 10
    rows = [(s, -1) for s in range(n)] + [(s, s // 4) for s in range(n)]
    placed = placed_members(spark.createDataFrame(rows, "set long, member long"))
    assert candidate_pairs(placed, k).count() <= 2 * n * (k + 4)


def test_carted_together(spark, root):
    compare(carts.carted_together_job(spark, root), root, carts.CARTED_TOGETHER_SQL)
