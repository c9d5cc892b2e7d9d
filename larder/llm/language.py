"""Language identification by a sparse multinomial logistic regression.

Features are TF-IDF weights of character n-grams (one to three characters, A-Z
in lower case), hashed into ``BUCKETS``. Document frequencies are counted over
all training texts in Spark. The weights are fitted on a bounded sample of
labelled rows with the follow-the-regularised-leader update and elastic-net
penalties, which leave most of them at zero; a temperature fitted on held-back
rows of the sample then calibrates the probabilities. Prediction reads every
text whole, in numpy batches, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.llm import textscan as ts
from larder.session import new_run_dir
from larder.sources.tables import read_source

BUCKETS = 1 << 14
GRAMS = (1, 2, 3)
#: Labelled rows the weights are fitted on, about as many of each language.
SAMPLE_ROWS = 3000
#: Features of one text sum to this.
SCALE = 30.0
UNKNOWN = "und"
MOST_LANGUAGES = 10_000

_CHAR_STARTS = ~ts.byte_table((0x80, 0xBF))
_LETTERS = ts.byte_table((0x41, 0x5A), (0x61, 0x7A))
_SPREAD = np.uint64(0x9FB21C651E98DF25)


@dataclass
class LanguageModel:
    """What prediction needs; ``weights`` has a row per bucket and a column per language."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float


def _gram_buckets(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length: the bucket at each character, and each text's first character.

    Characters too near the end of their text get the bucket ``BUCKETS``.
    """
    data = ts.lowered(data)
    starts = np.flatnonzero(_CHAR_STARTS[data])
    chars = ts.Words(data, bounds, starts, np.append(starts[1:], len(data)), np.searchsorted(starts, bounds))
    edges = np.append(starts, len(data))
    for n in GRAMS:
        whole = ts.whole_grams(chars, n)
        buckets = np.full(len(starts), BUCKETS, dtype=np.int64)
        hashes = ts.span_sums(data, edges[: len(whole)], edges[n : n + len(whole)])
        buckets[: len(whole)] = np.where(whole, ((hashes + np.uint64(n)) * _SPREAD >> np.uint64(50)).astype(np.int64), BUCKETS)
        yield buckets, chars.first


def _document_frequencies(texts: DataFrame) -> np.ndarray:
    """In how many texts each bucket occurs; the last entry counts the texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS + 1, dtype=np.int64)
        for batch in batches:
            for _, _, data, bounds in ts.slices(batch.column("text")):
                grams = list(_gram_buckets(data, bounds))
                for low in range(0, len(bounds) - 1, 256):
                    high = min(low + 256, len(bounds) - 1)
                    seen = np.zeros((high - low, BUCKETS + 1), dtype=bool)
                    for buckets, first in grams:
                        text = np.repeat(np.arange(high - low), np.diff(first[low : high + 1]))
                        seen[text, buckets[first[low] : first[high]]] = True
                    seen[:, BUCKETS] = True
                    total += seen.sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS + 1)), pa.array(total)], ["bucket", "n"])

    counts = np.zeros(BUCKETS + 1, dtype=np.int64)
    for bucket, n in texts.mapInArrow(run, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def _features(sample: DataFrame, idf: np.ndarray) -> list[tuple[str, np.ndarray, np.ndarray]]:
    """Language, buckets and scaled TF-IDF weights of each sampled text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, _, data, bounds in ts.slices(batch.column("text")):
                grams = list(_gram_buckets(data, bounds))
                for i in range(len(bounds) - 1):
                    tf = sum(np.bincount(b[f[i] : f[i + 1]], minlength=BUCKETS + 1)[:BUCKETS] for b, f in grams) * idf
                    at = np.flatnonzero(tf)
                    if len(at):
                        values = (tf[at] * (SCALE / tf.sum())).astype(np.float32)
                        columns = [batch.column("lang").slice(low + i, 1), pa.array([at.astype(np.int32).tobytes()]), pa.array([values.tobytes()])]
                        yield pa.RecordBatch.from_arrays(columns, ["lang", "at", "weight"])

    rows = sample.mapInArrow(run, "lang string, at binary, weight binary").collect()
    return [(r.lang, np.frombuffer(r["at"], np.int32), np.frombuffer(r["weight"], np.float32)) for r in rows]


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit_weights(
    rows: list[tuple[int, np.ndarray, np.ndarray]], classes: int, epochs: int = 4, rate: float = 0.5, l1: float = 0.02, l2: float = 0.1, seed: int = 1
) -> np.ndarray:
    """Follow the regularised leader: one pass over the rows per epoch.

    ``z`` sums the gradients corrected for past steps and ``n`` their squares;
    a weight is zero until its sum outgrows the ``l1`` penalty.
    """
    z, n = np.zeros((BUCKETS, classes)), np.zeros((BUCKETS, classes))

    def weights(at):
        return np.where(np.abs(z[at]) <= l1, 0.0, (np.sign(z[at]) * l1 - z[at]) / ((1 + np.sqrt(n[at])) / rate + l2))

    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        for k in rng.permutation(len(rows)):
            label, at, x = rows[k]
            w = weights(at)
            error = _softmax(x @ w)
            error[label] -= 1
            gradient = x[:, None] * error
            squares = n[at] + gradient**2
            z[at] += gradient - (np.sqrt(squares) - np.sqrt(n[at])) / rate * w
            n[at] = squares
    return weights(slice(None))


def _sample(rows: DataFrame, sample_rows: int) -> DataFrame:
    """About as many rows of each language, chosen by a hash of the id, without moving any text.

    The number of rows per language is sent to every task. Beyond
    ``MOST_LANGUAGES`` that table might not be small, so Spark chooses the join.
    """
    folder = new_run_dir(rows.sparkSession, "language-sizes")
    rows.groupBy("lang").agg(F.count("*").alias("rows")).write.parquet(folder)
    sizes = rows.sparkSession.read.parquet(folder)
    languages = sizes.count()
    share = sample_rows / F.greatest(F.lit(1), F.lit(languages)) / F.col("rows")
    sizes = F.broadcast(sizes) if languages <= MOST_LANGUAGES else sizes
    return rows.join(sizes, "lang").where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < 1_000_000 * share)


def fit_languages(training: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Fit a model to labelled texts.

    Rows without a text or label are left out. Document frequencies cover all
    other rows, the weights a sample of about ``sample_rows``, drawn by a hash
    of the id. Without any labelled row the model knows no language.
    """
    rows = training.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang"))
    rows = rows.dropna(subset=["text", "lang"])
    counts = _document_frequencies(rows.select("text"))
    idf = np.log((1 + counts[BUCKETS]) / (1 + counts[:BUCKETS])) + 1
    sample = _sample(rows, sample_rows)
    found = sorted(_features(sample.select("text", "lang"), idf), key=lambda r: (r[0], r[1].tobytes(), r[2].tobytes()))
    languages = sorted({r[0] for r in found})
    coded = [(languages.index(lang), at, x) for lang, at, x in found]
    held = coded[::5]
    weights = fit_weights([r for k, r in enumerate(coded) if k % 5], len(languages)) if len(languages) > 1 else np.zeros((BUCKETS, len(languages)))
    loss = lambda t: -sum(np.log(_softmax(x @ weights[at] / t)[label] + 1e-12) for label, at, x in held)
    temperature = min((float(t) for t in np.geomspace(0.1, 10, 41)), key=loss) if held else 1.0
    return LanguageModel(languages, idf, weights, temperature)


def _has_letter(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """True for each text with a letter of any script."""
    total = np.append(0, np.cumsum(_LETTERS[data]))
    found = total[bounds[1:]] > total[bounds[:-1]]
    for i in np.flatnonzero(~found & (np.diff(bounds) > 0)):
        found[i] = any(map(str.isalpha, data[bounds[i] : bounds[i + 1]].tobytes().decode("utf-8", "replace")))
    return found


def identify_language(docs: DataFrame, model: LanguageModel, id_col: str | None = "doc_id", text_col: str = "text") -> DataFrame:
    """Predict the language of every text.

    Adds ``lang_pred`` and ``score``, its calibrated probability, to the id or,
    if ``id_col`` is None, to all columns; one row per input row. A text that is
    null or has no letter, and any text when the model knows no language, gets
    ``und`` with a score of 0.
    """
    rows = docs.withColumn(text_col, F.col(text_col).cast("string"))
    rows = rows.select(id_col, text_col) if id_col else rows
    kept = [id_col] if id_col else rows.columns
    schema = T.StructType([rows.schema[c] for c in kept]).add("lang_pred", "string").add("score", "double")
    names = np.array([*model.languages, UNKNOWN], dtype=object)
    known = len(model.languages)
    table = np.zeros((BUCKETS + 1, known + 1), dtype=np.float32)
    table[:BUCKETS] = np.column_stack([model.weights * model.idf[:, None], model.idf])
    temperature = model.temperature

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, bounds in ts.slices(batch.column(text_col), ts.SLICE_BYTES // (1 + known // 8)):
                n = high - low
                sums = np.zeros((n, known + 1))
                for buckets, first in _gram_buckets(data, bounds):
                    filled = first[1:] > first[:-1]
                    if filled.any():
                        sums[filled] += np.add.reduceat(table[buckets], first[:-1][filled], axis=0, dtype=np.float64)
                best, score = np.full(n, known), np.zeros(n)
                if known:
                    odds = _softmax(sums[:, :known] * (SCALE / temperature) / np.maximum(sums[:, known:], 1e-9))
                    sure = _has_letter(data, bounds)
                    best = np.where(sure, odds.argmax(axis=1), known)
                    score = np.where(sure, odds.max(axis=1), 0.0)
                columns = [batch.column(c).slice(low, n) for c in kept]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(names[best], pa.string()), pa.array(score)], [*kept, "lang_pred", "score"])

    return rows.mapInArrow(run, schema)


def held_out(id_col: str = "doc_id") -> F.Column:
    """A fifth of the documents, chosen by id, that training never sees."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of four fifths of them."""
    docs = read_source(spark, tables_dir, "documents")
    found = identify_language(docs, fit_languages(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
