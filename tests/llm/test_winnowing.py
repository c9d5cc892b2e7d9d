"""Shared passages against a plain search for every window."""

from __future__ import annotations

import hashlib
import random
import re

from larder.llm.winnowing import contamination, shared_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DOCS = "doc_id long, text string, items string, n_words long"


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def expected(text, tests, window=13):
    ours, hit, items = words(text), set(), set()
    for item, other in tests:
        theirs = words(other)
        size = min(window, len(theirs))
        runs = {tuple(theirs[i : i + size]) for i in range(len(theirs) - size + 1)} if size else set()
        for i in range(len(ours) - size + 1):
            if tuple(ours[i : i + size]) in runs:
                hit.update(range(i, i + size))
                items.add(str(item))
    return len(ours), len(hit), len(items), hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()


def made_tables():
    """Random word rows with passages of 10 to 16 words copied from the test items."""
    rng = random.Random(11)
    draw = lambda n, k: [f"w{rng.randrange(k)}" for _ in range(n)]
    tests = [(i, " ".join(draw(rng.choice([2, 7, 12, 13, 40]), 500))) for i in range(25)]
    tests += [(25, tests[4][1]), (26, None), (27, ""), (28, "a a a a a a a a a a a a a a"), (10, "Solo")]
    docs = [(0, None), (1, ""), (2, "a " * 50), (3, "x solo. X"), (4, "Größe, " + tests[3][1].upper() + "!")]
    for i in range(5, 150):
        text = draw(rng.choice([5, 60, 300]), 500)
        for _ in range(rng.randrange(3)):
            source = tests[rng.randrange(25)][1].split()
            at = rng.randrange(len(source))
            spot = rng.randrange(len(text))
            text[spot:spot] = source[at : at + rng.randrange(10, 17)]
        docs.append((i, rng.choice([" ", ", ", "-"]).join(text)))
    return docs, tests


def test_overlap_equals_a_plain_search(table):
    docs, tests = made_tables()
    got = contamination(table([(i, t, "x", 1) for i, t in docs], DOCS), table(tests, "item_id long, text string"))
    rows = {r.doc_id: r for r in got.collect()}
    assert len(rows) == len(docs)
    for i, text in docs:
        want = expected(text, tests)
        assert tuple(rows[i])[1:5] == want, i
        assert rows[i].contaminated == (want[1] > 0 and 20 * want[1] >= want[0])


def test_a_full_filter_loses_nothing_and_repeats_stay_apart(table):
    docs, tests = made_tables()
    rows = [(7, t, "x", 1) for _, t in docs]
    got = shared_passages(table(rows, DOCS), table(tests, "item_id long, text string"), filter_bits=64)
    hits = sorted((r.n_words, sum(s.stop - s.begin for s in r.spans), len(r["items"])) for r in got.collect())
    assert hits == sorted(expected(t, tests)[:3] for _, t in docs)


def test_empty_tables(table):
    docs, tests = made_tables()
    docs, tests = table([(i, t, "x", 1) for i, t in docs], DOCS), table(tests, "item_id long, text string")
    assert contamination(docs.limit(0), tests).count() == 0
    assert contamination(docs, tests.limit(0)).where("n_hit > 0 or contaminated").count() == 0
