"""Byte-pair encoding of whole texts by longest matches, and decoding.

A word's merges have one outcome, and in it every two neighbouring tokens are
compatible: merging just the two of them leaves them as they are. The encoder
uses this. An Aho-Corasick automaton finds all tokens that start at each place
of a word; the longest is taken if the pair table allows it after the token
before, else a shorter one, else the encoder steps back. Places from which no
way leads on are never tried again, so the time grows with the word's length.
Decoding gathers the tokens' bytes from one buffer through a table of offsets.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from larder.llm import textscan as ts
from larder.sources.tables import read_source

TOKENIZER_FILE = "word_bpe_49k.json"
WORD_END = "</w>"
#: Words and token pairs remembered by a worker before it starts anew.
REMEMBERED = 200_000

#: Latin, Cyrillic, Hangul and common East Asian characters and punctuation, whose normal form
#: and character class are the same in all versions of Unicode.
SETTLED = re.compile("[\0-\u02ff\u0400-\u0482\u048a-\u04ff\u2010-\u2027\u2030-\u205e\u3041-\u3094\u30a1-\u30fa\u4e00-\u9fa5\uac00-\ud7a3]*")


def _byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(rest)}


class WordBpe:
    """Encoder and decoder for a word-end BPE vocabulary in the tokenizers JSON format.

    Inside, a token is a string of symbols: one character per byte, moved up by
    ``LAST`` for the last byte of a word.
    """

    LAST = 0x1000

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        vocab, model = dict(spec["model"]["vocab"]), spec["model"]
        assert model["end_of_word_suffix"] == WORD_END and model["type"] == "BPE", "not a word-end BPE vocabulary"
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.library = Tokenizer.from_str(definition)  # for rare characters' normal forms and classes only
        self.words = regex.compile(next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"))
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.ranks = {(self._symbols(a), self._symbols(b)): k for k, (a, b) in enumerate(pairs)}
        self.ids = {self._symbols(t): i for t, i in vocab.items() if t not in self.special}
        self.letters = str.maketrans(_byte_letters())
        self.automaton = ahocorasick.Automaton()
        whole = {t for t in self.ids if len(self._merge(t)) == 1}  # others never come out of the merges
        for token in whole:
            self.automaton.add_word(token, token)
        #: The longest token that each token begins with, besides itself.
        self.shorter = {t: next((t[:k] for k in range(len(t) - 1, 0, -1) if t[:k] in whole), "") for t in whole}
        self.automaton.make_automaton()
        self.pairs: dict[tuple[str, str], bool] = {}
        self.known: dict[str, bytes] = {}
        names = dict(sorted([(i, t) for t, i in vocab.items()] + [(i, t) for t, i in self.special.items()]))
        pieces = [(names.get(i, "") + " ").encode() for i in range(max(names) + 1)]
        self.offsets = np.append(0, np.cumsum([len(p) for p in pieces]))
        self.buffer = np.frombuffer(b"".join(pieces), dtype=np.uint8)

    def _symbols(self, token: str) -> str:
        if not token.endswith(WORD_END) or token == WORD_END:
            return token
        token = token[: -len(WORD_END)]
        return token[:-1] + chr(ord(token[-1]) + self.LAST)

    def _merge(self, symbols: str) -> list[str]:
        """Apply the merges in order of rank: the definition that the pair table is filled from."""
        parts = list(symbols)
        while len(parts) > 1:
            rank, at = min((self.ranks.get(p, len(self.ranks)), k) for k, p in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _compatible(self, left: str, right: str) -> bool:
        found = self.pairs.get((left, right))
        if found is None:
            if len(self.pairs) >= REMEMBERED:
                self.pairs.clear()
            found = self.pairs[left, right] = self._merge(left + right) == [left, right]
        return found

    def encode_word(self, symbols: str) -> list[int]:
        """Token ids of one word, given as byte letters."""
        symbols = symbols[:-1] + chr(ord(symbols[-1]) + self.LAST)
        at, tokens, dead = 0, [], set()
        token = next(self.automaton.iter_long(symbols))[1]
        while True:
            while token and (at + len(token) in dead or (tokens and not self._compatible(tokens[-1], token))):
                token = self.shorter[token]
            if token:
                tokens.append(token)
                at += len(token)
                if at == len(symbols):
                    break
                token = next(self.automaton.iter_long(symbols, at))[1]
            else:
                dead.add(at)
                token = tokens.pop()
                at -= len(token)
                token = self.shorter[token]
        return [self.ids[t] for t in tokens]

    def _remember(self, word: str, symbols: str) -> bytes:
        if len(self.known) >= REMEMBERED:
            self.known.clear()
        ids = np.array(self.encode_word(symbols), dtype=np.int32).tobytes()
        if len(word) < 100:
            self.known[word] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text; the names of special tokens in it become those tokens."""
        out, known = [], self.known
        parts = self.split_special.split(text) if self.split_special and any(s in text for s in self.special) else [text]
        for part in parts:
            if part in self.special:
                out.append(np.int32(self.special[part]).tobytes())
            elif SETTLED.fullmatch(part):
                words = self.words.findall(part.lower())
                out += [known.get(w) or self._remember(w, w.encode().decode("latin-1").translate(self.letters)) for w in words]
            else:
                words = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(part))
                out += [known.get(" " + w) or self._remember(" " + w, w) for w, _ in words]
        return np.frombuffer(b"".join(out), dtype=np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        """Token names in UTF-8, with a space between them."""
        begins = self.offsets[ids]
        sizes = self.offsets[ids + 1] - begins
        ends = np.cumsum(sizes)
        spots = np.repeat(begins - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)
        return self.buffer[spots].tobytes()[:-1]


_loaded: dict[str, WordBpe] = {}


def _tokenizer(definition: str) -> WordBpe:
    """One tokenizer per worker process."""
    key = hashlib.sha1(definition.encode()).hexdigest()
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = WordBpe(definition)
    return _loaded[key]


def read_tokenizer(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """The tokenizer's definition, read once by the driver; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encode_texts(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids (``tokens``, array of int) of every whole text, one row per input row.

    Null and empty texts have no tokens. No special tokens are added.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _tokenizer(shared.value)
        for batch in batches:
            for low, high, data, bounds in ts.slices(batch.column("text")):
                raw = data.tobytes()
                found = [bpe.encode(raw[a:b].decode("utf-8", "replace")) for a, b in zip(bounds[:-1], bounds[1:])]
                offsets = np.append(0, np.cumsum([len(f) for f in found])).astype(np.int32)
                tokens = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(found)))
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(low, high - low), tokens], ["id", "tokens"])

    return rows.mapInArrow(run, f"id {id_type}, tokens array<int>").withColumnRenamed("id", id_col)


def decode_tokens(encoded: DataFrame, definition: str, tokens_col: str = "tokens") -> DataFrame:
    """Add ``decoded``, the text that the tokens stand for, to the encoder's two columns.

    Null tokens decode to an empty text.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(definition)
    schema = f"{encoded._jdf.schema().toDDL()}, decoded string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _tokenizer(shared.value)
        for batch in batches:
            lists = batch.column(tokens_col)
            for low in range(0, len(batch), 256):
                some = lists.slice(low, 256)
                decoded = [bpe.decode(t.values.to_numpy(zero_copy_only=False)) if t.is_valid else b"" for t in some]
                yield pa.RecordBatch.from_arrays([*batch.slice(low, 256).columns, pa.array(decoded, pa.binary()).cast(pa.string())], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(run, schema)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of every document, and digests of its tokens and of what they decode to."""
    definition = read_tokenizer()
    found = decode_tokens(encode_texts(read_source(spark, tables_dir, "documents"), definition), definition)
    return found.select(
        "doc_id",
        F.size("tokens").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
