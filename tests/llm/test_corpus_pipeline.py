"""The pipeline on small documents with odd rows."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline as cp

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def test_every_stage_takes_effect_and_clean_documents_stay(spark, table, scratch):
    rng = random.Random(4)
    draw = lambda n, letters: " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(n))
    clean = [draw(80, "abcde" if i % 2 else "vwxyz") for i in range(60)]
    passage = draw(20, "klmno")
    rows = [(i, t, "aa" if i % 2 else "vv", "s", len(t)) for i, t in enumerate(clean)]
    rows += [
        (100, None, None, None, None),
        (101, "", "aa", "s", 0),
        (102, "12 34 !!", "aa", "s", 8),
        (103, clean[3] + " end", "aa", "s", 1),
        (104, passage + " " + draw(10, "abcde"), "aa", "s", 1),
        (105, draw(60, "abcde") + " +1 212 555 0100", "aa", "s", 1),  # made-up phone number
        (5, clean[5], "aa", "s", len(clean[5])),
        (None, draw(60, "abcde"), None, None, None),
        (None, "", None, None, None),
        (None, clean[7], None, None, None),
        (None, passage, None, None, None),
    ]
    table([(1, passage), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    table(rows, DOCS).write.parquet(f"{scratch}/documents.parquet")
    docs, left = spark.read.parquet(f"{scratch}/documents.parquet"), {}
    for name, stage in cp.STAGES:
        out = stage(spark, docs, scratch)
        out.write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        left[name] = Counter(r.doc_id for r in docs.select("doc_id").collect())
        if name != "tokens":
            assert docs.schema == spark.read.parquet(f"{scratch}/documents.parquet").schema.add("row_key", "long")
            assert docs.select("row_key").distinct().count() == docs.count()
    # Rows are counted: one that repeats an id, or has none, is judged by itself.
    kept = Counter([*range(60), None, None, 104, 105])
    assert left["language"] == kept + Counter([5, 103, None])
    assert left["near_duplicates"] == kept
    assert left["benchmarks"] == left["personal_data"] == left["tokens"] == kept - Counter([104, None])
    named = {r.text: r.lang for r in spark.read.parquet(f"{scratch}/language").where("doc_id is null").collect()}
    assert named[clean[7]] == "aa" and None not in named.values()
    masked = spark.read.parquet(f"{scratch}/personal_data").where("doc_id = 105").first()
    assert masked.text.endswith(" <phone>") and masked.n_chars == len(masked.text)
    assert cp.run(spark, scratch).count() == docs.count()


def test_texts_without_letters_go_even_if_no_language_is_given(spark, table, scratch):
    texts = [None, "", "12 34 !!", "a plain text", "жзи", "12 é"]
    out = cp.known_language(spark, table([(i, t, None, "s", 1) for i, t in enumerate(texts)], DOCS), scratch)
    assert sorted((r.doc_id, r.lang) for r in out.collect()) == [(3, None), (4, None), (5, None)]


def test_language_decides_what_stays_and_reaches_the_tokens(spark, table, scratch):
    rng = random.Random(9)
    draw = lambda letters: " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(60))
    alphabets = {"aa": "abcde", "ff": "fghij", "kk": "klmno", "pp": "pqrst"}
    rows = []
    for lang, letters in alphabets.items():
        rows += [(len(rows) + i, draw(letters), lang, "s", 1) for i in range(40)]
    rows += [(1000, draw("abcde"), None, "s", 1), (1001, "жзик лмно " * 20, None, "s", 1)]
    table([(1, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    table(rows, DOCS).write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: r.lang for r in cp.run(spark, scratch).select("doc_id", "lang").collect()}
    assert found == {i: lang or "aa" for i, _, lang, _, _ in rows if i != 1001}
