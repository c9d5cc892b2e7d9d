"""Word-shingle sets of whole texts, and exact checks of pairs of texts by them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm import textscan as ts

FILTER_BITS = 1 << 23


def shingle_sets(data: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes (48 bits) of every text, and where each text's begin.

    A text with words, but fewer than ``size``, has one shingle: all its words.
    """
    words = ts.find_words(data, bounds, ts.SPACED_WORDS, lower=True)
    hashes = ts.word_hashes(words)
    grams = np.zeros(len(hashes), dtype=np.uint64)
    used = np.zeros(len(hashes), dtype=bool)
    for n in range(1, size + 1):
        whole = ts.whole_grams(words, n)
        if n < size:
            alone = words.first[:-1][words.counts == n]
            whole = np.zeros(len(whole), dtype=bool)
            whole[alone] = True
        if whole.any():
            at = np.flatnonzero(whole)
            grams[at] = ts.mix(ts.gram_sums(hashes, n)[at] + np.uint64(n))
            used[at] = True
    text = words.text_of_word[used].astype(np.uint64)
    shift = np.uint64(16)
    keys = np.sort((text << np.uint64(48)) | (grams[used] >> shift))
    if len(keys):
        keys = keys[np.append(True, keys[1:] != keys[:-1])]
    first = np.searchsorted(keys, np.arange(len(bounds), dtype=np.uint64) << np.uint64(48))
    first[-1] = len(keys)
    return keys & np.uint64((1 << 48) - 1), first


def by_text(op: np.ufunc, values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Reduce the values of each text that has any; others get 0."""
    out = np.zeros(len(first) - 1, dtype=np.uint64)
    filled = first[1:] > first[:-1]
    if filled.any():
        out[filled] = op.reduceat(values, first[:-1][filled])
    return out


def set_identity(shingles: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit sums for each text, the same for equal sets only."""
    spread = ts.mix(shingles)
    return by_text(np.add, spread, first).view(np.int64), by_text(np.add, ts.mix(spread + np.uint64(1)), first).view(np.int64)


def parities(shingles: np.ndarray, text: np.ndarray, n: int, words: int) -> np.ndarray:
    """For each of ``n`` texts, whether an odd number of its shingles falls on each bit.

    ``words`` words of 64 bits, a power of two, come as a row each. Two sets
    differ in at least as many shingles as in bits.
    """
    spot = ts.mix(shingles + np.uint64(3))
    word = text * words + (spot >> np.uint64(6) & np.uint64(words - 1)).astype(np.int64)
    order = np.argsort(word, kind="stable")
    word, bit = word[order], (np.uint64(1) << (spot & np.uint64(63)))[order]
    begins = np.flatnonzero(np.append(True, word[1:] != word[:-1])[: len(word)])
    out = np.zeros(n * words, dtype=np.uint64)
    if len(begins):
        out[word[begins]] = np.bitwise_xor.reduceat(bit, begins)
    return np.ascontiguousarray(out.reshape(n, words).T).view(np.int64)


def _similar(pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs whose full shingle sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, bounds in ts.slices(batch.column("text_a")):
                a, first_a = shingle_sets(data, bounds, size)
                b, first_b = (np.zeros(0, dtype=np.uint64), np.zeros(1, dtype=np.int64))
                for _, _, data, bounds in ts.slices(batch.column("text_b").slice(low, high - low), 1 << 40):
                    b, first_b = shingle_sets(data, bounds, size)
                count_a, count_b = np.diff(first_a), np.diff(first_b)
                pair = np.concatenate([np.repeat(np.arange(high - low), count_a), np.repeat(np.arange(high - low), count_b)])
                keys = np.sort((pair.astype(np.uint64) << np.uint64(48)) | np.concatenate([a, b]))
                common = np.bincount((keys[1:][keys[1:] == keys[:-1]] >> np.uint64(48)).astype(np.int64), minlength=high - low)
                good = pa.array((100 * common >= percent * (count_a + count_b - common)) & (common > 0))
                yield pa.RecordBatch.from_arrays([batch.column(c).slice(low, high - low).filter(good) for c in ("a", "b")], ["a", "b"])

    return pairs.mapInArrow(run, "a bigint, b bigint")


def texts_of_keys(texts: DataFrame, keys: DataFrame) -> DataFrame:
    """Each text that one of the distinct ``keys`` names, once, with the columns of ``keys``.

    Both have ``text_key``. A bitmap of fixed size keeps most other texts out
    of the shuffle, and each task passes on only one copy of a text.
    """
    cell = F.shiftright(F.col("text_key").bitwiseAND(FILTER_BITS - 1), 6).cast("int")
    bit = F.expr("shiftleft(1L, cast(text_key & 63 as int))")
    bitmap = keys.select(cell.alias("cell"), bit.alias("bit")).groupBy("cell").agg(F.bit_or("bit").alias("bits"))
    near = texts.withColumn("cell", cell).join(F.broadcast(bitmap), "cell").where(F.col("bits").bitwiseAND(bit) != 0)
    return near.groupBy("text_key").agg(F.first("text").alias("text")).join(keys, "text_key")


def confirmed_links(pairs: DataFrame, texts: DataFrame, size: int, percent: int, folder: str) -> DataFrame:
    """Those of the pairs whose whole texts are similar enough, as ``a`` and ``b``.

    ``pairs`` has ``a``, ``b`` and the keys of their texts, ``key_a`` and
    ``key_b``; ``texts`` has ``text`` and ``text_key``. Only the texts that pairs
    need are read into the join. Tables are written below ``folder``.
    """
    spark = pairs.sparkSession
    pairs.write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    texts_of_keys(texts, pairs.select(F.explode(F.array("key_a", "key_b")).alias("text_key")).distinct()).write.parquet(f"{folder}/texts")
    found = spark.read.parquet(f"{folder}/texts")
    text_of = lambda c: found.select(F.col("text_key").alias(f"key_{c}"), F.col("text").alias(f"text_{c}"))
    both = pairs.join(text_of("a"), "key_a").join(text_of("b"), "key_b").select("a", "b", "text_a", "text_b")
    _similar(both, size, percent).write.parquet(f"{folder}/links")
    return spark.read.parquet(f"{folder}/links")


_SET = ["n_shingles", "set_a", "set_b"]


def one_of_each_set(sketches: DataFrame) -> DataFrame:
    """The smallest row (``class``) of all rows with the same shingle set; rows without shingles have none."""
    return sketches.where("n_shingles > 0").groupBy(*_SET).agg(F.min("row").alias("class"))


def grouped_rows(sketches: DataFrame, classes: DataFrame, groups: DataFrame) -> DataFrame:
    """Give every row its group: ``id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``groups`` names the component of every class that has links. The
    ``component_id`` is the smallest id of the group, and ``kept`` is true for
    one row of each group, one with that id.
    """
    members = sketches.join(classes, _SET, "left").select("row", "id", "n_shingles", F.coalesce("class", "row").alias("class"))
    members = members.join(groups, F.col("class") == F.col("node"), "left").select("row", "id", "n_shingles", F.coalesce("component", "class").alias("component"))
    first = members.groupBy("component").agg(F.min(F.struct(F.col("id").isNull().alias("none"), "id", "row")).alias("head"))
    return members.join(first, "component").select(
        "id", "n_shingles", F.col("head.id").alias("component_id"), (F.col("row") == F.col("head.row")).alias("kept")
    )
