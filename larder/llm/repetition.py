"""Repetition rules: how much of a text lies in duplicated n-grams and lines.

Each text is read once, whole. Word hashes are rolled into n-gram hashes of
several lengths in numpy; a word counts as repeated for a length when any
n-gram over it occurs at least twice in the same text. What is measured is the
share of the text's word characters in such words, so overlapping repeats are
never counted twice. Lines are measured the same way. The work is a single
pass without a shuffle: no text needs another one.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import textscan as ts
from larder.sources.tables import read_source

#: Largest share of characters that may lie in duplicated n-grams, by n.
GRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: Words in duplicated n-grams that any text may have on top, about a heading and its repeat.
FREE_WORDS = 30
#: Largest share of lines, and of characters, that may lie in duplicated lines.
LINE_LIMIT = 0.35
LINE_CHARS_LIMIT = 0.35

MIN_WORDS = 50
SYMBOLS = "#*$%&|<>"

_SYMBOL_BYTES = ts.byte_table(*((ord(c), ord(c)) for c in SYMBOLS))
_CHAR_STARTS = ~ts.byte_table((0x80, 0xBF))
_SHORT_GRAM = 3


def _char_counts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Code points in each byte span."""
    total = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum(_CHAR_STARTS[data], out=total[1:])
    return total[ends] - total[starts]


def _in_repeated_grams(sums: np.ndarray, whole: np.ndarray, salt: np.ndarray, n: int, total: int) -> np.ndarray:
    """True for each word covered by an n-gram found twice or more in its text."""
    at = np.flatnonzero(whole)
    twice = at[ts.equal_to_another(ts.mix(sums[at] ^ salt[at]))]
    edges = np.zeros(total + 1, dtype=np.int64)
    edges[twice] += 1
    edges[twice + n] -= 1
    return np.cumsum(edges[:-1]) > 0


def _lines(data: np.ndarray, bounds: np.ndarray, words: ts.Words) -> tuple[np.ndarray, ...]:
    """Lines that hold a word: start, end, text number and whether an earlier equal line exists."""
    breaks = np.flatnonzero(data == 0x0A)
    starts = np.unique(np.concatenate([bounds[:-1], breaks + 1]))
    starts = starts[starts < len(data)]
    ends = np.append(starts[1:], len(data))
    ends = ends - ((ends > starts) & (data[np.maximum(ends - 1, 0)] == 0x0A))
    filled = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[filled], ends[filled]
    text = np.searchsorted(bounds, starts, side="right") - 1
    keys = ts.mix(ts.span_hashes(data, starts, ends) ^ ts.mix(text.astype(np.uint64)))
    order = np.argsort(keys, kind="stable")
    later = np.zeros(len(keys), dtype=bool)
    later[order[1:]] = keys[order[1:]] == keys[order[:-1]]
    return starts, ends, text, later


def measure(data: np.ndarray, bounds: np.ndarray, lengths: tuple[int, ...]) -> dict[str, np.ndarray]:
    """Counts and repeated shares for each text of one slice."""
    n_texts = len(bounds) - 1
    words = ts.find_words(data, bounds, ts.SPACED_WORDS)
    hashes = ts.word_hashes(words)
    chars = _char_counts(data, words.starts, words.ends)
    word_chars = ts.sums_by_text(chars, words.first)
    salt = ts.mix(words.text_of_word.astype(np.uint64) + np.uint64(1))
    share = lambda part, whole: part / np.maximum(whole, 1)
    out = {"n_words": words.counts.astype(np.int64), "word_chars": word_chars}

    symbols = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum(_SYMBOL_BYTES[data], out=symbols[1:])
    out["n_symbols"] = symbols[bounds[1:]] - symbols[bounds[:-1]]

    starts, ends, text, later = _lines(data, bounds, words)
    line_chars = _char_counts(data, starts, ends)
    out["n_dup_lines"] = np.bincount(text[later], minlength=n_texts).astype(np.int64)
    out["dup_line_share"] = share(out["n_dup_lines"], np.bincount(text, minlength=n_texts))
    all_line_chars = np.bincount(text, weights=line_chars, minlength=n_texts)
    out["dup_line_char_share"] = share(np.bincount(text[later], weights=line_chars[later], minlength=n_texts), all_line_chars)

    for n in (_SHORT_GRAM, *lengths):
        sums = ts.gram_sums(hashes, n)
        covered = _in_repeated_grams(sums, ts.whole_grams(words, n), salt, n, len(hashes))
        if n == _SHORT_GRAM:
            out["n_repeat_words"] = ts.sums_by_text(covered, words.first)
        if n in lengths:
            out[f"dup_{n}gram_share"] = share(ts.sums_by_text(np.where(covered, chars, 0), words.first), word_chars)
            out[f"dup_{n}gram_words"] = ts.sums_by_text(covered, words.first)
    return out


def repetition_coverage(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    gram_limits: Mapping[int, float] = GRAM_LIMITS,
    line_limit: float = LINE_LIMIT,
    line_chars_limit: float = LINE_CHARS_LIMIT,
    free_words: int = FREE_WORDS,
) -> DataFrame:
    """Measure repetition in every text and say whether it stays within the limits.

    Returns one row per input row: the id, word and symbol counts, the share of
    characters in duplicated n-grams of each length and in duplicated lines,
    and ``repetitive``. The n-gram limits hold for what repeats beyond the first
    ``free_words`` words, so a short text may repeat its heading. Words are cut at ASCII white space. A null or empty
    text has counts of 0 and is not repetitive. Repeated rows each get their
    own result; other columns are ignored, whatever their names.
    """
    lengths = tuple(sorted(gram_limits))
    longs = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    shares = ["dup_line_share", "dup_line_char_share", *(f"dup_{n}gram_share" for n in lengths)]
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, " + ", ".join([f"{c} bigint" for c in longs] + [f"{c} double" for c in shares]) + ", repetitive boolean"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, bounds in ts.slices(batch.column("text")):
                found = measure(data, bounds, lengths)
                over = (found["dup_line_share"] > line_limit) | (found["dup_line_char_share"] > line_chars_limit)
                for n in lengths:
                    repeated = found[f"dup_{n}gram_words"]
                    beyond = np.maximum(repeated - free_words, 0) / np.maximum(repeated, 1)
                    over |= found[f"dup_{n}gram_share"] * beyond > gram_limits[n]
                arrays = [*(pa.array(found[c]) for c in longs + shares), pa.array(over)]
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(low, high - low), *arrays], ["id", *longs, *shares, "repetitive"])

    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Basic counts and the repetition verdict for every document.

    ``base_failed`` marks texts of under 50 words and texts with over half of
    their words in repeated three-word windows; ``kept`` also asks that no
    repetition limit is passed.
    """
    found = repetition_coverage(read_source(spark, tables_dir, "documents"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    shares = [c for c in found.columns if c.endswith("_share")]
    return found.withColumn("base_failed", failed).select(
        *first, "base_failed", (~F.col("base_failed") & ~F.col("repetitive")).alias("kept"), *shares
    )
