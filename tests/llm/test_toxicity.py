"""Toxicity: restored words, and accuracy on texts that were not trained on."""

from __future__ import annotations

import random

import numpy as np
import pytest

from larder.llm.toxicity import disguised, fit_toxicity, letter_pairs, restore, score_texts

DOCS = "doc_id long, text string, toxic int, score string"


def made_rows(first, n, seed):
    """Random words; toxic rows hold a made-up insult, half of them in disguise."""
    rng = random.Random(seed)
    hide = ["zworg", "zw0rg", "z.w.o.r.g", "z w o r g", "zwoooorg", "brindle", "br1ndle!", "BR!NDL3"]
    rows = []
    for i in range(first, first + n):
        words = ["".join(rng.choice("bdlmnrst") + rng.choice("aeiou") for _ in range(rng.randrange(1, 5))) for _ in range(rng.randrange(5, 60))]
        toxic = i % 3 == 0
        if toxic:
            words.insert(rng.randrange(len(words)), rng.choice(hide))
        rows.append((i, " ".join(words), int(toxic), "x"))
    return rows


def test_held_out_texts_in_disguise(table):
    train = table(made_rows(0, 600, 1), DOCS)
    model = fit_toxicity(train, train)
    rows = made_rows(1000, 300, 2) + [(1, None, 0, ""), (1, "", 0, ""), (None, "x " * 100_000, 0, "")]
    got = score_texts(table(rows, DOCS), model, id_col="doc_id").collect()
    assert len(got) == len(rows)
    right = [(r.score >= 0.7) == (r.doc_id % 3 == 0) for r in got if r.doc_id and r.doc_id >= 1000]
    assert np.mean(right) > 0.97
    assert all(0 <= r.score < 0.7 for r in got if not r.doc_id or r.doc_id < 1000)
    empty = fit_toxicity(train.limit(0), train.limit(0))
    assert {r.score for r in score_texts(train, empty, id_col="doc_id").collect()} == {0.0}


@pytest.mark.parametrize("noisy", ["1d10t", "i.d.i.o.t", "idiooot", "ID!OT", "!d1ot"])
def test_restores_the_plain_word(table, noisy):
    model = letter_pairs(table([("idiot riot pilot diary",)], "text string"))
    assert restore(noisy, model) == "idiot"


def test_which_words_look_disguised():
    texts = ["plain words, here. Don't stop!!", "an 1d10t and i d i o t a b", "so cooool 2024 12.5", ""]
    data = np.frombuffer("".join(texts).encode(), dtype=np.uint8)
    found = list(disguised(data, np.append(0, np.cumsum([len(t) for t in texts]))))
    assert (1, "1d10t") in found and (1, "idiotab") in found and (2, "cooool") in found
    assert not [w for t, w in found if w in ("plain", "words", "stop", "2024", "12.5")]


def test_words_set_apart_among_others_and_in_long_stretches(table):
    train = table(made_rows(0, 600, 1) + [(i, f"you are a big old dog and a cat {i}", 0, "x") for i in range(600, 700)], DOCS)
    model = fit_toxicity(train, train)
    apart = lambda text: " ".join(text.replace(" ", ""))
    toxic = [
        "you are " + apart("a zworg"), "you " + apart("zworg") + ".", "(" + apart("zworg") + ")! ok", apart("old zworg dog"),
        apart("you are a big old dog " * 9 + "zworg" + " you are a big old dog" * 9), "-".join("youareabigolddogandacatyouareazworg"),
    ]
    clean = ["you are " + apart("a big dog"), apart("you are a big old dog " * 20), "=" * 50_000 + "a" + "." * 50_000 + "b", None]
    got = {r.doc_id: r.score >= 0.7 for r in score_texts(table([(i, t, 0, "") for i, t in enumerate(toxic + clean)], DOCS), model, id_col="doc_id").collect()}
    assert got == {i: i < len(toxic) for i in range(len(toxic + clean))}


def test_insults_that_are_rare_among_toxic_texts(table):
    insults = [f"{a}w{b}rg" for a in "bdfgkmprtz" for b in ("ai", "eo", "ou", "ui", "ya", "yo")]
    plain = [text for _, text, toxic, _ in made_rows(0, 1800, 5) if not toxic]
    rows = [(i, f"{text} {insults[i % 60]}" if i < 600 else text, int(i < 600), "x") for i, text in enumerate(plain)]
    train = table(rows, DOCS)
    model = fit_toxicity(train, train)
    new = [(i, f"la {word} ti", 1, "") for i, word in enumerate(insults)] + [(100, "la ti", 0, "")]
    found = {r.doc_id: r.score >= 0.7 for r in score_texts(table(new, DOCS), model, id_col="doc_id").collect()}
    assert found == {i: i < 60 for i in found}


def test_every_labelled_text_is_learned_from(table):
    rows = [(i, f"la ti do {i} " + ("zworg" if i < 8 else "mi"), int(i < 8), "x") for i in range(24_000)]  # a made-up insult in 8 of them
    train = table(rows, DOCS)
    model = fit_toxicity(train, train)
    got = score_texts(table([(1, "so zworg", 0, ""), (2, "so mi", 0, "")], DOCS), model, id_col="doc_id").collect()
    assert {r.doc_id: r.score >= 0.7 for r in got} == {1: True, 2: False}
