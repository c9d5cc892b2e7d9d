"""The n-gram join against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from texts import groups_by_all_pairs, made_texts, stock_phrase_texts

from larder.llm import postings
from larder.llm.ngram_join import document_ngram_groups, prefix_length, similar_text_groups

DOCS = "doc_id long, text string, row long, component long"


@pytest.mark.parametrize("block, words, percent", [(4096, 3, 90), (3, 1, 70)])
def test_groups_equal_a_comparison_of_all_pairs(table, monkeypatch, block, words, percent):
    monkeypatch.setattr(postings, "BLOCK_ROWS", block)
    for rows in (made_texts(), stock_phrase_texts()):
        got = similar_text_groups(table([(i, t, 5, 5) for i, t in rows], DOCS), words, percent).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == groups_by_all_pairs(rows, words, percent)
        assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_odd_rows_and_an_empty_table(spark, table, scratch):
    long = " ".join(f"w{i}" for i in range(60))
    rows = [(None, long, 1, 1), (4, long.upper(), 1, 1), (4, long, 1, 1), (9, long + " end", 1, 1), (None, None, 1, 1), (2, " \n", 1, 1)]
    got = similar_text_groups(table(rows, DOCS)).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id), r.kept) for r in got if r.n_shingles) == [
        ("4", 58, "4", False), ("4", 58, "4", True), ("9", 59, "4", False), ("None", 58, "4", False),
    ]
    table(rows, DOCS).limit(0).write.parquet(f"{scratch}/documents.parquet")
    empty = document_ngram_groups(spark, scratch)
    assert empty.columns == ["doc_id", "n_shingles", "component_id"] and empty.count() == 0


def test_similar_sets_always_share_a_prefix():
    for percent in (50, 70, 90, 100):
        sizes = np.arange(1, 400)
        assert all(n - length + 1 == -(-percent * n // 100) for n, length in zip(sizes, prefix_length(sizes, percent)))
