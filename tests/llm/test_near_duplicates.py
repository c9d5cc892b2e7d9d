"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import importlib
from math import comb

import numpy as np
from texts import groups_by_all_pairs, made_texts

from larder.llm import near_duplicates, shingles
from larder.llm.components import connected_components
from larder.llm.near_duplicates import COORDINATES, near_duplicate_groups, needed_matches
from larder.session import new_run_dir

DOCS = "doc_id long, text string, row long, component_id string"


def docstrings():
    """English texts at hand on any machine: what Python's own functions say of themselves."""
    found = {}
    for name in ("os", "re", "json", "random", "logging", "argparse", "datetime", "decimal", "statistics", "tarfile", "zipfile", "socket", "subprocess", "typing", "unittest", "email.message", "http.client", "numpy", "numpy.ma", "pandas"):
        module = importlib.import_module(name)
        for thing in [module, *vars(module).values()]:
            for part in [thing, *(vars(thing).values() if isinstance(thing, type) else ())]:
                text = getattr(part, "__doc__", None)
                if isinstance(text, str) and len(text) > 200:
                    found[text] = None
    return sorted(found)


def test_no_more_pairs_are_compared_than_signatures_allow(table, monkeypatch):
    texts, compared = docstrings()[:3000], []

    def counted(pairs, *rest):
        links = shingles.confirmed_links(pairs, *rest)
        compared.append(pairs.sparkSession.read.parquet(f"{rest[-1]}/pairs").count())
        return links

    monkeypatch.setattr(near_duplicates, "confirmed_links", counted)
    near_duplicate_groups(table([(i, t, 0, "") for i, t in enumerate(texts)], DOCS), 3, 85).count()
    rows = table(list(enumerate(texts)), "id long, text string").selectExpr("id", "text", "id as text_key")
    signatures = np.array([r.signature for r in near_duplicates._sketch(rows, 3).select("signature").collect()], dtype=np.int32)
    alike = sum(int((np.count_nonzero(signatures[k + 1 :] == row, axis=1) >= needed_matches(85)).sum()) for k, row in enumerate(signatures))
    assert len(texts) > 1000 and 0 < sum(compared) <= 2 * alike


def test_groups_equal_a_comparison_of_all_pairs(table):
    rows = made_texts()
    for size, percent in ((3, 85), (5, 80)):
        want = groups_by_all_pairs(rows, size, percent)
        got = near_duplicate_groups(table([(i, t, 5, "x") for i, t in rows], DOCS), size, percent).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want
        assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_repeated_and_missing_ids_keep_one_row_of_a_group(table):
    rows = [(None, "x y z", 1, ""), (4, "x y z", 1, ""), (4, "x y z", 1, ""), (None, None, 1, ""), (None, None, 1, "")]
    got = near_duplicate_groups(table(rows, DOCS)).collect()
    assert sorted((str(r.doc_id), str(r.component_id), r.kept) for r in got) == [
        ("4", "4", False), ("4", "4", True), ("None", "4", False), ("None", "None", True), ("None", "None", True),
    ]
    assert near_duplicate_groups(table(rows, DOCS).limit(0)).count() == 0


def test_components_of_chains_stars_and_odd_links(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 60)] + [(3, 3), (None, 2), (8, 7), (300, 200)]
    got = connected_components(spark.createDataFrame(links, "a long, b long"), new_run_dir(spark, "components"))
    rows = {r.node: r.component for r in got.collect()}
    assert rows == {i: 100 for i in range(100, 141)} | {i: 7 for i in range(7, 60)} | {200: 200, 300: 200}


def test_pairs_at_any_threshold_are_hardly_ever_missed():
    for percent in range(40, 101):
        chance = [comb(COORDINATES, n) * (percent / 100) ** n * (1 - percent / 100) ** (COORDINATES - n) for n in range(needed_matches(percent))]
        assert sum(chance) < 1e-6, percent
    assert needed_matches(85) == 16
