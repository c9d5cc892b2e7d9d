"""Filter interactions against applying the filters one after another."""

from __future__ import annotations

import re
from itertools import permutations

from larder.llm.filter_audit import FILTERS, audit_filters, document_filter_audit, filter_failures

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, source string, A string, kept long"


def plain_failures(rows):
    """The filters each row fails, by its place in ``rows``."""
    out = []
    for doc, text, *_ in rows:
        text = text or ""
        words = WORD.findall(text)
        earlier = any((t or "") == text and d is not None and (doc is None or d < doc) for d, t, *_ in rows)
        tests = (
            len(words) < 200,
            100 * len(set(words)) < 50 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            bool(re.search("[#$%&*|]", text)),
            earlier,
        )
        out.append({f for f, t in zip("ABCDE", tests) if t})
    return out


def plain_audit(rows, labels):
    failures, out = plain_failures(rows), {}
    for part in {r[2] or "" for r in rows}:
        docs = [(r[0], f) for r, f in zip(rows, failures) if (r[2] or "") == part]
        removed_by = {f: 0 for f in "ABCDE"}
        for order in permutations("ABCDE"):
            left = docs
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d[1]]
                before = len([d for d in docs if f in d[1]]) - len(gone)
                left = [d for d in left if f not in d[1]]
                removed_by[f] += len(gone)
                lost = [sum(labels.get(d[0], (0, 0))[k] == 1 for d in gone) for k in (0, 1)]
                out[part, "".join(order), step] = [len(left), len(gone), before, sum(d[1] == {f} for d in docs), *lost]
        for (p, order, step), found in out.items():
            if p == part:
                found.append(removed_by[order[step - 1]])
    return {k: tuple(v) for k, v in out.items()}


def made_rows():
    long = " ".join(f"word{i}" for i in range(220))
    texts = [
        None, "", " \t\n", "a", long, long, long, long + " |", long.title(), long.upper(), "same " * 250, "Same " * 250 + "#",
        "é" * 50 + " B", "Ab" + "é" * 98, "AB" + "é" * 97, " ".join(f"w{i % 100}" for i in range(200)), " ".join(f"w{i % 99}" for i in range(200)),
    ]
    rows = [(i, t, f"s{i % 3}" if i % 5 else None, "x", i) for i, t in enumerate(texts)]
    return rows + [(40, long, "", "x", 1), (2, long, "s1", "x", 1), (None, long, "s1", "x", 1), (None, "alone", "s1", "x", 1), (None, "alone", "s2", "x", 1)]


def test_failures_equal_a_plain_check(table):
    rows = made_rows()
    got = filter_failures(table(rows, DOCS), keep=["kept", "source"]).collect()
    want = [(str(r[0]), r[4], str(r[2]), "".join(sorted(f))) for r, f in zip(rows, plain_failures(rows))]
    assert sorted((str(r.doc_id), r.kept, str(r.source), "".join(f for f in FILTERS if r[f])) for r in got) == sorted(want)


def test_audit_equals_applying_the_filters_in_turn(spark, scratch):
    rows = [r for r in made_rows() if r[0] is not None and r[4] != 1 or r[0] == 1]
    labels = {4: (1, 0), 5: (1, 1), 7: (0, 1), 8: (1, None), 10: (None, 1), 99: (1, 1)}
    spark.createDataFrame(rows, DOCS).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    got = document_filter_audit(spark, scratch)
    assert got.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert {(r.part, r.filter_order, r.step): tuple(r[3:]) for r in got.collect()} == plain_audit(rows, labels)


def test_two_filters_and_an_empty_table(table):
    rows = [("x", True, None), ("x", True, True), ("x", False, True), ("x", False, False)]
    judged = table(rows, "part string, short boolean, rude boolean")
    got = {(r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.shapley) for r in audit_filters(judged, ["short", "rude"]).collect()}
    assert got == {("shortrude", 1): (2, 2, 0, 3), ("shortrude", 2): (1, 1, 1, 3), ("rudeshort", 1): (2, 2, 0, 3), ("rudeshort", 2): (1, 1, 1, 3)}
    assert audit_filters(judged.limit(0), ["short", "rude"]).count() == 0
