"""Encoding and decoding against the tokenizers library."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from larder.llm.bpe import SETTLED, TOKENIZER_FILE, WordBpe, decode_tokens, encode_texts, read_tokenizer


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def odd_texts():
    rng = random.Random(2)
    texts = ["", " \n", "Hello, World's end!!", "ΑΣ ΣΑΣ İstanbul ǅ ß", "é Å 한국어 日本語 🎉🎉 ½ ²", "<|endoftext|> a<|startoftext|>B <|x|>"]
    texts += ["a" * 3000, "ab" * 500 + "!" * 300, "it's we've I'LL 2024 3.14", " x y\x1cz\x85᠎​"]
    for low, high in ((0x20, 0x7F), (0x20, 0x250), (0x20, 0x3000), (0x61, 0x7B)):
        texts += ["".join(chr(rng.randrange(low, high)) for _ in range(rng.randrange(1, 60))) for _ in range(400)]
    syllables = ["th", "er", "ing", "tion", "ble", "é", "sch", "keit", "ou", "n", " "]
    return texts + ["".join(rng.choice(syllables) for _ in range(200)) for _ in range(50)]


def test_ids_and_decoded_text_equal_the_library(library):
    bpe = WordBpe(read_tokenizer())
    for text in odd_texts():
        want = library.encode(text, add_special_tokens=False).ids
        assert bpe.encode(text).tolist() == want, repr(text)
        assert bpe.decode(bpe.encode(text)).decode() == library.decode(want, skip_special_tokens=False)


def test_every_character_that_skips_the_library(library):
    bpe = WordBpe(read_tokenizer())
    for code in range(0xD7A4):
        text = f"a{chr(code)}b"
        if SETTLED.fullmatch(text) and not 0x4F00 < code < 0x9F00 and not 0xAD00 < code < 0xD700:
            assert bpe.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids, hex(code)


def test_tables_with_nulls_repeats_and_clashing_names(table, library):
    rows = [(1, None, "x"), (1, "Big words", "y"), (None, "Big words", None), (2, "", "z")]
    docs = table(rows, "doc_id long, text string, tokens string")
    definition = read_tokenizer()
    got = decode_tokens(encode_texts(docs, definition), definition).collect()
    ids = library.encode("Big words").ids
    assert sorted((str(r.doc_id), r.tokens, r.decoded) for r in got) == [
        ("1", [], ""), ("1", ids, "big</w> words</w>"), ("2", [], ""), ("None", ids, "big</w> words</w>")
    ]
    assert encode_texts(docs.limit(0), definition).count() == 0
