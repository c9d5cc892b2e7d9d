"""Repetition measures against a plain count over every word."""

from __future__ import annotations

import random
import re

import pytest

from larder.llm.repetition import GRAM_LIMITS, repetition_coverage

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def covered(words, n):
    grams = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
    hit = set()
    for i, gram in enumerate(grams):
        if grams.count(gram) > 1:
            hit.update(range(i, i + n))
    return hit


def expected(text):
    words = WORD.findall(text or "")
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    dup = [x for i, x in enumerate(lines) if x in lines[:i]]
    chars = sum(map(len, words))
    out = {
        "n_words": len(words),
        "word_chars": chars,
        "n_symbols": sum(c in "#*$%&|<>" for c in text or ""),
        "n_dup_lines": len(dup),
        "n_repeat_words": len(covered(words, 3)),
        "dup_line_share": len(dup) / max(1, len(lines)),
        "dup_line_char_share": sum(map(len, dup)) / max(1, sum(map(len, lines))),
    }
    for n in GRAM_LIMITS:
        out[f"dup_{n}gram_share"] = sum(len(words[i]) for i in covered(words, n)) / max(1, chars)
    return out


def texts():
    rng = random.Random(5)
    out = [None, "", " \n\n", "a", "a b a b a b", "x\ny\nx\n x\nx", "é|ü é|ü é|ü", "same line here\n" * 40, "w " * 3000]
    for _ in range(60):
        size = rng.choice([3, 20, 200])
        out.append("".join(rng.choice(["ab", "cdé", "e", "f#"]) + rng.choice([" ", "  ", "\n", "\t"]) for _ in range(size)))
    return out


def test_measures_equal_a_plain_count(table):
    rows = [(i, t, "x") for i, t in enumerate(texts())]
    got = repetition_coverage(table(rows, "doc_id long, text string, n_words string")).collect()
    assert len(got) == len(rows)
    for row in got:
        for name, value in expected(rows[row.doc_id][1]).items():
            assert row[name] == pytest.approx(value), (row.doc_id, name)


def test_verdict_and_empty_table(table):
    plain = " ".join(f"w{i}" for i in range(200))
    rows = [(1, plain), (2, plain + " " + plain), (None, plain), (None, plain)]
    got = repetition_coverage(table(rows, "doc_id long, text string"))
    assert sorted((str(r.doc_id), r.repetitive) for r in got.collect()) == [("1", False), ("2", True), ("None", False), ("None", False)]
    assert repetition_coverage(table(rows, "doc_id long, text string").limit(0)).count() == 0


def test_a_repeated_heading_stays_and_a_repeated_passage_goes(table):
    words = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    heading, passage = words("h", 12), words("p", 150)
    rows = [(1, f"{heading} {words('a', 60)} {heading}"), (2, f"{passage} {words('a', 700)} {passage}"), (3, f"{heading} {words('a', 976)} {heading}")]
    got = repetition_coverage(table(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.repetitive for r in got} == {1: False, 2: True, 3: False}
