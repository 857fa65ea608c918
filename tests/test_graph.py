"""Component labels against a plain union-find."""

from __future__ import annotations

import random

from roadmart.operators.graph import component_labels


def union_find(pairs):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {x: root(x) for x in parent}


def labels(spark, pairs):
    return {r.node: r.component for r in component_labels(spark.createDataFrame(pairs, "a long, b long")).collect()}


def test_long_chain_hub_and_random_links(spark):
    rng = random.Random(5)
    chain = [(i, i + 1) for i in range(100, 160)]
    rng.shuffle(chain)
    hub = [(1000, 1001 + i) for i in range(40)]
    loose = [(rng.randrange(2000, 2100), rng.randrange(2000, 2100)) for _ in range(60)]
    pairs = [(a, b) for a, b in chain + hub + loose + hub[:3] if a != b]
    assert labels(spark, pairs) == union_find(pairs)


def test_nulls_self_links_and_no_links(spark):
    assert labels(spark, [(1, 1), (None, 2), (3, None)]) == {}
    assert labels(spark, [(5, 4), (4, 4)]) == {4: 4, 5: 4}
