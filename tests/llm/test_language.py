"""Language identification on made-up languages, judged on texts held out of training."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from larder.llm.language import _sample, fit_languages, identify_language

DOCS = "doc_id long, text string, lang string, score string"


def test_held_out_accuracy_and_odd_rows(table):
    rng = random.Random(8)
    letters = {"aa": "abcdelmn", "bb": "eimnopst", "cc": "жзийклмн"}
    text = lambda lang: " ".join("".join(rng.choice(letters[lang]) for _ in range(rng.randrange(2, 8))) for _ in range(rng.randrange(5, 80)))
    rows = [(i, text(lang), lang, "") for i, lang in enumerate(rng.choice(list(letters)) for _ in range(500))]
    model = fit_languages(table(rows[:350] + [(1000, None, "aa", ""), (1001, "x", None, "")], DOCS))
    odd = [(600, None, "aa", ""), (601, "12 .. 3", "aa", ""), (602, "", None, ""), (None, "жзи " * 50_000, "cc", "")]
    got = identify_language(table(rows[350:] + odd, DOCS), model).collect()
    found = {r.doc_id: (r.lang_pred, r.score) for r in got}
    assert found[600] == found[601] == found[602] == ("und", 0.0) and found[None][0] == "cc"
    right = [found[i][0] == lang for i, _, lang, _ in rows[350:]]
    assert sum(right) > 0.95 * len(right) and all(0 <= s <= 1 for _, s in found.values())
    none = fit_languages(table(rows, DOCS).limit(0))
    assert {r.lang_pred for r in identify_language(table(rows, DOCS), none).collect()} == {"und"}


def test_drawing_the_sample_moves_no_text(table):
    rows = table([(i, "a b", "aa" if i % 9 else "bb", "") for i in range(900)], DOCS).select("text", "lang", F.col("doc_id").cast("string").alias("id"))
    sample = _sample(rows, 100)
    plan = sample._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    drawn = [r.lang for r in sample.collect()]
    assert 25 < drawn.count("aa") < 85 and 25 < drawn.count("bb") < 85


def test_all_columns_stay_next_to_the_language(table):
    rows = [(i, "abc bca cab" if i % 2 else "xyz zyx yzx", "aa" if i % 2 else "xx", "s", i) for i in range(200)] + [(None, None, None, None, None)]
    docs = table(rows, "doc_id long, text string, lang string, source string, n_chars long")
    found = identify_language(docs, fit_languages(docs), id_col=None)
    assert found.columns == [*docs.columns, "lang_pred", "score"]
    assert sorted(map(str, found.select(docs.columns).collect())) == sorted(map(str, docs.collect()))
    assert all(r.lang_pred == (r.lang or "und") for r in found.collect())
