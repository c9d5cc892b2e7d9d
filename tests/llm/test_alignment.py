"""Token alignment against a plain count over the libraries' own tokens."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from larder.llm.alignment import BYTE_FILE, PIECE_FILE, ByteTokens, PairNumbers, align_texts, document_alignment, link_strengths, read_tokenizers
from larder.session import new_run_dir

FOLDER = os.environ["TOKENIZER_DIR"]
DOCS = "doc_id long, text string, links long, row string"
COLUMNS = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


def byte_letters():
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}


def expected(rows):
    """Per row: tokens, groups and links, then the counts over all rows."""
    a_lib = Tokenizer.from_file(f"{FOLDER}/{BYTE_FILE}")
    a_lib.encode_special_tokens = True
    b_lib = sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/{PIECE_FILE}")
    letters, out, counts = byte_letters(), [], Counter()
    for doc, text, *_ in rows:
        tokens = []
        if text:
            a = a_lib.encode(" " + text, add_special_tokens=False)
            b = b_lib.encode(text)
            pieces = [b_lib.id_to_piece(i) for i in b]
            tokens = [
                [(i, bytes(letters[c] for c in t)) for i, t in zip(a.ids, a.tokens)],
                [(i, bytes([int(p[3:5], 16)]) if b_lib.is_byte(i) else p.replace("▁", " ").encode()) for i, p in zip(b, pieces)],
            ]
            if any(b"".join(x for _, x in side) != (" " + text).encode() for side in tokens):
                tokens = []
        groups, links = [], []
        if tokens:
            (a, b), end_a, end_b, group = map(list, tokens), 0, 0, ([], [])
            while a or b:
                side = 0 if end_a <= end_b and a else 1
                number, piece = (a, b)[side].pop(0)
                group[side].append(number)
                end_a, end_b = (end_a + len(piece), end_b) if side == 0 else (end_a, end_b + len(piece))
                if end_a == end_b:
                    groups.append("|".join(",".join(map(str, g)) for g in group))
                    links.append((group[0][-1], group[1][-1]))
                    group = ([], [])
        counts.update(links)
        out.append([doc, *(len(t) for t in tokens or ([], [])), ";".join(groups), links])
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [
        (doc, n_a, n_b, len(links), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), groups)
        for doc, n_a, n_b, groups, links in out
    ]


def made_rows():
    rng = random.Random(2)
    words = ["the", "Ähre", "straße", "don't", "x" * 60, "12345", "日本", "👩‍👩‍👧", "ﬁ", "́", "<s>", "</s>", "<|endoftext|>", "<0x41>", "▁", "\x00", " ", "…", "à"]
    gaps = [" ", " ", " ", "  ", "\n", "\t", "   \n", ""]
    texts = [None, "", " ", "\n", "a", *words, *["".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.choice([3, 30, 400]))) for _ in range(60)]]
    return [(i if i % 9 else 7, t, 3, "x") for i, t in enumerate(texts)]


def test_documents_equal_a_plain_alignment(spark, table, scratch):
    rows = made_rows()
    table(rows, DOCS).write.parquet(f"{scratch}/documents.parquet")
    got = document_alignment(spark, scratch)
    assert got.columns == COLUMNS
    want = [(*r[:-1], hashlib.sha256(r[-1].encode()).hexdigest() if r[-1] else "") for r in expected(rows)]
    assert sorted(map(tuple, got.collect())) == sorted(want)
    table(rows, DOCS).limit(0).write.parquet(f"{scratch}/empty/documents.parquet")
    assert document_alignment(spark, f"{scratch}/empty").count() == 0


def test_joined_counts_equal_those_sent_to_every_task(spark, table):
    rows = made_rows()
    folder = new_run_dir(spark, "alignment-test")
    align_texts(table(rows, DOCS), read_tokenizers()).write.parquet(f"{folder}/aligned")
    aligned = spark.read.parquet(f"{folder}/aligned")
    found = link_strengths(aligned, f"{folder}/joined", 32000, most_pairs=5)
    got = found.select("doc_id", "n_a", "n_b", "n_links", "n_links", "n_best", "count_sum", "groups").collect()
    assert sorted(map(tuple, got)) == sorted(expected(rows))


def test_pair_numbers_are_minimal_and_perfect():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 31, 50_000))
    numbers = PairNumbers(keys[::2])
    assert np.array_equal(np.sort(numbers.look_up(keys[::2])), np.arange(len(keys[::2])))
    assert (numbers.look_up(keys[1::2]) == -1).all()
    assert len(PairNumbers(keys[:0]).look_up(keys[:0])) == 0


def test_quick_encoder_equals_the_library():
    coder = ByteTokens(read_tokenizers()[0])
    rng = random.Random(4)
    ranges = [(0, 0x2FF), (0x400, 0x482), (0x48A, 0x4FF), (0x2010, 0x2027), (0x2030, 0x205E), (0x3041, 0x3094), (0x4E00, 0x4FFF), (0, 127), (0, 127)]
    texts = ["".join(chr(rng.randint(*rng.choice(ranges))) for _ in range(rng.choice([2, 9, 60]))) for _ in range(4000)]
    assert [coder.quick.encode_ordinary(" " + t) for t in texts] == [coder.library.encode(" " + t, add_special_tokens=False).ids for t in texts]
