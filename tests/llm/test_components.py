"""Connected components against a plain union-find."""

from __future__ import annotations

import random

from larder.llm.components import connected_components


def _expected(links):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        if a is not None and b is not None and a != b:
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    return sorted((x, root(x)) for x in parent)


def test_components_of_random_links_chains_and_odd_rows(spark, tmp_path):
    rng = random.Random(3)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    links += [(1000 + i, 1001 + i) for i in range(40)]
    links += [(5, 5), (None, 3), (7, None), (2000, 2001), (2001, 2000)]
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint"), str(tmp_path / "groups"))
    assert sorted(map(tuple, found.collect())) == _expected(links)


def test_no_links_give_no_components(spark, tmp_path):
    none = spark.createDataFrame([], "a bigint, b bigint")
    assert connected_components(none, str(tmp_path / "groups")).collect() == []
