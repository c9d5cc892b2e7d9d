"""Made-up texts in families of near copies, and groups found by comparing all pairs."""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text, size):
    words = WORD.findall((text or "").translate(LOWER))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def groups_by_all_pairs(rows, size, percent):
    """For each id, the size of its set and the smallest id of its group."""
    sets = [shingles(t, size) for _, t in rows]
    group = list(range(len(rows)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                x, y = root(i), root(j)
                group[max(x, y)] = min(x, y)
    least = {}
    for i, (doc, _) in enumerate(rows):
        least[root(i)] = min(doc, least.get(root(i), doc))
    return {doc: (len(sets[i]), least[root(i)]) for i, (doc, _) in enumerate(rows)}


def made_texts():
    """Random texts in families: copies, light edits of a base, edits of edits, shared first lines."""
    rng = random.Random(3)
    draw = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    line, texts = draw(30), [None, "", "a", "A", "a b", "b a", "a  B\n", " \t"]
    for _ in range(30):
        base = (line if rng.random() < 0.5 else []) + draw(rng.choice([20, 80, 300]))
        for _ in range(rng.choice([1, 2, 12])):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 2, 4])):
                copy[rng.randrange(len(copy))] = "edit%d" % rng.randrange(10**6)
            texts.append(" ".join(copy))
            if rng.random() < 0.3:
                base = copy
    for size in (620, 900, 2600):  # long ones, edited until about the threshold is reached
        base = draw(size)
        for edits in (0, size // 60, size // 57, size // 40, size // 25):
            copy = list(base)
            for at in rng.sample(range(size), edits):
                copy[at] = "edit%d" % rng.randrange(10**6)
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    return list(enumerate(texts))


def stock_phrase_texts():
    """Texts put together from a few phrases that many share, some with words of their own or one phrase more."""
    rng = random.Random(5)
    phrases = [" ".join(f"p{k}w{i}" for i in range(rng.choice([4, 9, 25]))) for k in range(14)]
    texts = []
    for _ in range(160):
        some = rng.sample(phrases, rng.choice([2, 6, 11, 12]))
        if rng.random() < 0.7:
            some.sort()
        if rng.random() < 0.3:
            some.append("own%d" % rng.randrange(10**6))
        texts.append(" ".join(some))
    return list(enumerate(texts))
