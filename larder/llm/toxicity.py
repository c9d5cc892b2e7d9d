"""Toxicity of texts, seen through disguises.

A disguised word is taken as the noisy form of a plain one: letters may have
become digits or signs (``1d10t``), been set apart (``i d i o t``, ``i.d.i.o.t``)
or been repeated (``idiooot``). Each way to read its characters is a path
through a lattice, and Viterbi picks the path that a character language model,
counted over all texts, finds likeliest. A second lattice places breaks where
several words were run together (``a m o r o n``), by how common the words are.
Restored and plain words are then looked up in a table of words that labelled
texts show to be toxic.

Plain words are compared by hash in numpy; only words that look disguised are
restored, each once per task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import textscan as ts
from larder.llm.shingles import texts_of_keys
from larder.session import new_run_dir
from larder.sources.tables import read_source

#: Letters that digits and signs stand for in disguised words.
READINGS = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
APART = ".-_*'~"
#: A word is known if one text in so many holds it, and two at least; such words are few however many texts there are.
KNOWN_IN = 4000
THRESHOLD = 0.7
#: A word is judged as if it had also been seen in so many texts without a toxic one among them.
DOUBT = 6
#: Longest word between two breaks.
WORD_LETTERS = 32
#: Longer disguised stretches are read in pieces of this size, each beginning in the middle of the one before.
PIECE = 3 * WORD_LETTERS

_ALPHABET = " abcdefghijklmnopqrstuvwxyz"
_CODES = np.zeros(256, dtype=np.int64)
_CODES[0x61:0x7B] = np.arange(1, 27)
_LETTERS = ts.byte_table((0x41, 0x5A), (0x61, 0x7A))
_WORDS = _LETTERS | ts.byte_table((0x80, 0xFF))
_READ_AS = np.zeros(256, dtype=bool)
_READ_AS[[ord(c) for c in READINGS]] = True
_APART = np.zeros(256, dtype=bool)
_APART[[ord(c) for c in APART]] = True
_CORE = _LETTERS | ts.byte_table((0x30, 0x39), (0x40, 0x40), (0x24, 0x24))
_REPEAT = re.compile(r"(.)\1\1")


def letter_pairs(texts: DataFrame) -> np.ndarray:
    """How often each letter, or a word's edge, follows another, over all texts."""
    size = len(_ALPHABET)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size, dtype=np.int64)
        for batch in batches:
            for _, _, data, _ in ts.slices(batch.column("text")):
                codes = np.concatenate([[0], _CODES[ts.lowered(data)], [0]])
                total += np.bincount(codes[:-1] * size + codes[1:], minlength=size * size)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total)], ["pair", "n"])

    counts = np.zeros(size * size, dtype=np.int64)
    for pair, n in texts.mapInArrow(run, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n")).collect():
        counts[pair] = n
    counts = counts.reshape(size, size) + 1.0
    return np.log(counts / counts.sum(axis=1, keepdims=True))


def restore(word: str, model: np.ndarray, repeats: int = 1) -> str:
    """The likeliest plain reading of a disguised word.

    Runs of a letter are cut to ``repeats``, signs that set letters apart are
    dropped, and the readings of all other characters form the lattice.
    """
    options: list[str] = []
    for c in word.lower():
        reading = c if c in _ALPHABET[1:] else READINGS.get(c, "")
        if reading and options[-repeats:] != [reading] * repeats:
            options.append(reading)
    paths = {" ": (0.0, "")}
    for reading in options:
        ahead = {}
        for letter in reading:
            to = _ALPHABET.index(letter)
            ahead[letter] = max((score + model[_ALPHABET.index(last), to], text + letter) for last, (score, text) in paths.items())
        paths = ahead
    return max((score + model[_ALPHABET.index(last), 0], text) for last, (score, text) in paths.items())[1]


@dataclass
class KnownWords:
    """Sorted hashes of plain words, and the logarithm of how common each is."""

    hashes: np.ndarray
    scores: np.ndarray

    @cached_property
    def rarest(self) -> float:
        return float(self.scores.min())


@lru_cache(maxsize=PIECE)
def _spans(n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin and end of every span of up to ``WORD_LETTERS`` of ``n`` letters, and its place in a table with a row per end."""
    ends = np.repeat(np.arange(1, n + 1), WORD_LETTERS)
    starts = ends - np.tile(np.arange(WORD_LETTERS, 0, -1), n)
    real = np.flatnonzero(starts >= 0)
    return starts[real], ends[real], real


def split_words(letters: str, model: np.ndarray, known: KnownWords) -> list[tuple[int, int]]:
    """Where the words in a row of letters most likely begin and end.

    A known word scores by how common it is; any other is rarer than all known
    ones and scores by its letters.
    """
    n = len(letters)
    data = np.frombuffer(letters.encode(), dtype=np.uint8)
    codes = _CODES[data]
    inner = np.append(0, np.cumsum(model[codes[:-1], codes[1:]]))
    begin, end, real = _spans(n)
    scores = np.full(n * WORD_LETTERS, -np.inf)
    found = model[0, codes[begin]] + inner[end - 1] - inner[begin] + model[codes[end - 1], 0]
    if len(known.hashes):
        hashes = ts.span_hashes(data, begin, end)
        at = np.minimum(np.searchsorted(known.hashes, hashes), len(known.hashes) - 1)
        found = np.where(known.hashes[at] == hashes, known.scores[at], found + known.rarest)
    scores[real] = found
    scores = scores.reshape(n, WORD_LETTERS)
    # best[k + WORD_LETTERS] is the score of the first k letters.
    best, came = np.full(n + 1 + WORD_LETTERS, -np.inf), np.zeros(n + 1, dtype=np.int64)
    best[WORD_LETTERS] = 0.0
    for k in range(1, n + 1):
        ways = best[k : k + WORD_LETTERS] + scores[k - 1]
        way = int(ways.argmax())
        best[k + WORD_LETTERS], came[k] = ways[way], k - WORD_LETTERS + way
    spans = []
    while n:
        spans.append((int(came[n]), n))
        n = int(came[n])
    return spans[::-1]


def readings(word: str, model: np.ndarray, known: KnownWords) -> set[str]:
    """All words that a disguised one may stand for: itself in plain letters, and the words it splits into.

    Of a piece of a longer stretch, words at a cut edge are left to the next piece.
    """
    found = set()
    for low in range(0, max(1, len(word) - PIECE // 2), PIECE // 2):
        first, last = low == 0, low + PIECE >= len(word)
        for plain in {restore(word[low : low + PIECE], model, repeats) for repeats in (1, 2)} - {""}:
            if first and last:
                found.add(plain)
            spans = split_words(plain, model, known)
            found.update(plain[a:b] for a, b in spans if (a or first) and (b < len(plain) or last))
    return found


def disguised(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, str]]:
    """(text number, word) for each word that looks disguised; letters set apart by spaces come as one."""
    spaced = ts.find_words(data, bounds, ts.SPACED_WORDS)
    if not len(spaced.starts):
        return
    letter, size = _LETTERS[data], spaced.ends - spaced.starts
    letters = np.append(0, np.cumsum(letter))
    hidden = np.zeros(len(data) + 1, dtype=np.int64)
    sign = _READ_AS[data] | _APART[data]
    odd = np.zeros(len(data), dtype=bool)
    odd[:-1] = sign[:-1] & (letter[1:] | _READ_AS[data[1:]])
    thrice = np.zeros(len(data), dtype=bool)
    thrice[2:] = (data[2:] == data[1:-1]) & (data[2:] == data[:-2])
    odd |= letter & thrice
    np.cumsum(odd, out=hidden[1:])
    of = lambda sums: sums[spaced.ends] - sums[spaced.starts]
    text = spaced.text_of_word
    maybe = np.flatnonzero((of(hidden) > 0) & (of(letters) > 0))
    before, places = np.append(0, np.cumsum(_CORE[data])), np.flatnonzero(_CORE[data])
    low, high = places[before[spaced.starts[maybe]]], places[before[spaced.ends[maybe]] - 1] + 1
    # Most have signs around plain letters only.
    repeats = np.append(0, np.cumsum(thrice))
    strange = (letters[high] - letters[low] < high - low) | (repeats[high] > repeats[np.minimum(low + 2, high)])
    for k, a, b in zip(maybe[strange], low[strange], high[strange]):
        core = data[a:b].tobytes().decode("utf-8", "replace")
        if not core.isalpha() or _REPEAT.search(core):
            yield int(text[k]), core
    # Four or more single letters in a row, whatever punctuation is attached to them.
    solid = _CORE[data] | (data >= 0x80)
    before, places = np.append(0, np.cumsum(solid)), np.append(np.flatnonzero(solid), 0)
    at = np.where(size == 1, spaced.starts, places[before[spaced.starts]])
    single = ((size == 1) | (of(before) == 1)) & (letter | _READ_AS[data])[at]
    run = np.where(single, text + 1, 0)
    edge = np.flatnonzero(np.diff(np.concatenate([[0], run, [0]])))
    for k in np.flatnonzero((np.diff(edge) >= 4) & (run[edge[:-1]] > 0)):
        yield int(text[edge[k]]), bytes(data[at[edge[k] : edge[k + 1]]]).decode()


def _hash_of(words: list[str]) -> np.ndarray:
    data = np.frombuffer("\n".join(words).encode() + b"\n", dtype=np.uint8)
    found = ts.find_words(data, np.array([0, len(data)]), ts.SPACED_WORDS)
    return ts.word_hashes(found)


def text_words(data: np.ndarray, bounds: np.ndarray, model: np.ndarray, known: KnownWords | None, memory: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(text number, word hash) pairs of plain words or, if ``known`` is given, of plain and restored ones.

    The latter leave out single letters: those are mostly what a word set apart consists of.
    """
    words = ts.find_words(data, bounds, _WORDS, lower=True)
    full = words.ends - words.starts > (1 if known else 0)
    texts, hashes = [words.text_of_word[full]], [ts.word_hashes(words)[full]]
    for text, word in disguised(data, bounds) if known else ():
        found = memory.get(word)
        if found is None:
            if len(memory) > 100_000:
                memory.clear()
            read = sorted(r for r in readings(word, model, known) if len(r) > 1)
            found = _hash_of(read) if read else np.zeros(0, dtype=np.uint64)
            if len(word) <= PIECE:
                memory[word] = found
        texts.append(np.full(len(found), text))
        hashes.append(found)
    text, found = np.concatenate(texts), np.concatenate(hashes)
    return text, found


@dataclass
class ToxicityModel:
    """Letter model, known words, hashes of toxic words with the chance that a text holding one is toxic, and the chance without."""

    letters: np.ndarray
    known: KnownWords
    words: np.ndarray
    chances: np.ndarray
    otherwise: float


def fit_toxicity(docs: DataFrame, labels: DataFrame, text_col: str = "text", label_col: str = "toxic", id_col: str = "doc_id") -> ToxicityModel:
    """Learn the letter model from all ``docs`` and toxic words from all of those with ``labels``.

    ``labels`` has the documents' ids and a label, 1 for toxic. Equal texts
    count once, as toxic if any of them is labelled so. A word is toxic if
    texts that hold it are mostly labelled so, however rare it is among toxic
    texts. Rows without text or label are left out; with none left every text
    scores 0.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "labelled-texts")
    texts = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).cast("string").alias("text"))
    letters = letter_pairs(texts.select("text"))
    texts = texts.dropna().withColumn("text_key", F.xxhash64("text"))
    labels = labels.select(F.col(id_col).cast("string").alias("id"), (F.col(label_col) == 1).alias("toxic")).dropna()
    # Labels meet the keys of texts first, so only labelled texts are moved.
    texts.select("id", "text_key").join(labels, "id").groupBy("text_key").agg(F.max("toxic").alias("toxic")).write.parquet(f"{folder}/keys")
    texts_of_keys(texts.select("text", "text_key"), spark.read.parquet(f"{folder}/keys")).write.parquet(f"{folder}/texts")
    rows = spark.read.parquet(f"{folder}/texts")

    def words_of_texts(known: KnownWords | None) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            memory: dict[str, np.ndarray] = {}
            for batch in batches:
                toxic, key = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("toxic", "text_key"))
                for low, _, data, bounds in ts.slices(batch.column("text")):
                    pairs = np.unique(np.rec.fromarrays(text_words(data, bounds, letters, known, memory)))
                    at = low + pairs["f0"]
                    yield pa.RecordBatch.from_arrays([pa.array(key[at]), pa.array(pairs["f1"].view(np.int64).copy()), pa.array(toxic[at])], ["text_key", "word", "toxic"])

        return rows.mapInArrow(run, "text_key bigint, word bigint, toxic boolean")

    total = rows.agg(F.count("*").alias("n"), F.count_if("toxic").alias("bad")).first()
    common = words_of_texts(None).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= max(2, total.n / KNOWN_IN)).toArrow()
    hashes, texts_with = common.column("word").to_numpy().view(np.uint64), common.column("n").to_numpy().astype(np.float64)
    order = np.argsort(hashes)
    known = KnownWords(hashes[order], np.log(texts_with / max(1.0, texts_with.sum()))[order])

    words_of_texts(known).write.parquet(f"{folder}/words")
    pairs = spark.read.parquet(f"{folder}/words")
    counts = pairs.groupBy("word").agg(F.count_if("toxic").alias("bad"), F.count("*").alias("n"))
    counts.where(2 * F.col("bad") > F.col("n") + DOUBT).write.parquet(f"{folder}/toxic-words")
    marked = spark.read.parquet(f"{folder}/toxic-words")
    found = marked.toArrow()
    words, chances = found.column("word").to_numpy().view(np.uint64), found.column("bad").to_numpy() / (found.column("n").to_numpy() + 1)
    order = np.argsort(words)
    hit = pairs.join(marked, "word", "left_semi").select("text_key", "toxic").distinct().agg(F.count("*").alias("n"), F.count_if("toxic").alias("bad")).first()
    otherwise = min(0.5, (total.bad - hit.bad) / (total.n - hit.n + 1))
    return ToxicityModel(letters, known, words[order], chances[order], otherwise)


def score_texts(docs: DataFrame, model: ToxicityModel, id_col: str = "id", text_col: str = "text") -> DataFrame:
    """``score``, the chance that a text is toxic, next to its id; one row per input row.

    Each toxic word of a text adds to its chance, once. Null and empty texts
    score as texts without toxic words do.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    spare = np.log1p(-np.minimum(model.chances, 0.999))
    marked = np.zeros(1 << 16, dtype=bool)
    marked[(model.words & np.uint64(0xFFFF)).astype(np.int64)] = True

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory: dict[str, np.ndarray] = {}
        for batch in batches:
            for low, high, data, bounds in ts.slices(batch.column("text")):
                text, word = text_words(data, bounds, model.letters, model.known, memory)
                maybe = marked[(word & np.uint64(0xFFFF)).astype(np.int64)]
                text, word = text[maybe], word[maybe]
                at = np.minimum(np.searchsorted(model.words, word), max(0, len(model.words) - 1))
                hit = model.words[at] == word if len(model.words) else np.zeros(0, dtype=bool)
                pairs = np.unique(text[hit] * (len(spare) + 1) + at[hit])
                clean = np.bincount(pairs // (len(spare) + 1), weights=spare[pairs % (len(spare) + 1)], minlength=high - low)
                score = np.where(clean < 0, 1 - np.exp(clean) * (1 - model.otherwise), model.otherwise)
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(low, high - low), pa.array(score)], ["id", "score"])

    return rows.mapInArrow(run, f"id {id_type}, score double").withColumnRenamed("id", id_col)


def held_out(id_col: str = "doc_id") -> F.Column:
    """A third of the documents, chosen by id, whose labels training never sees."""
    return F.crc32(F.col(id_col).cast("string")) % 3 == 1


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of two thirds of the labelled ones."""
    docs = read_source(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_source(spark, tables_dir, "labels").select("doc_id", "toxic")
    model = fit_toxicity(docs, labels.where(~held_out()))
    found = score_texts(docs, model, id_col="doc_id")
    return found.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
