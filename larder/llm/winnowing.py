"""Benchmark decontamination: find test passages inside training texts.

Both sides are fingerprinted by winnowing. Every run of ``window`` words holds
``window - gram + 1`` word k-grams; the smallest of their hashes is kept. Two
texts that share a run of ``window`` words keep the same hash inside it, so
joining the kept fingerprints finds every shared run, although only about a
quarter of the positions are kept. Each match is then extended word by word to
both sides, and counts only if the shared run reaches the full window.

Scale: training texts are read once. A bitmap of fixed size, made from the
test fingerprints, drops nearly all training fingerprints before anything is
shuffled; the fuller it gets the less it drops, but it never loses a match.
Equal test passages are joined once, however many test items hold them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import textscan as ts
from larder.session import new_run_dir
from larder.sources.tables import read_source

WINDOW = 13
FILTER_BITS = 1 << 23

_FOUND = "array<struct<window:int,print:bigint,at:bigint,around:binary>>"


def gram_length(window: int) -> int:
    """Words in a fingerprinted k-gram for runs of ``window`` words."""
    return window // 2 + 1


def _sliding(op, values: np.ndarray, width: int) -> np.ndarray:
    """``op`` over every ``width`` consecutive values, by doubling."""
    n, size, out = len(values) - width + 1, 1, values
    while 2 * size <= width:
        out = op(out[:-size], out[size:])
        size *= 2
    return op(out[:n], out[width - size : width - size + n])


def fingerprints(words: ts.Words, hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the k-grams that winnowing keeps."""
    gram = gram_length(window)
    width = window - gram + 1
    whole = ts.whole_grams(words, window)
    if not whole.any():
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    grams = ts.mix(ts.gram_sums(hashes, gram)) | np.uint64(1)
    least = np.where(whole, _sliding(np.minimum, grams, width), np.uint64(0))
    edge = np.zeros(width - 1, dtype=np.uint64)
    kept = np.flatnonzero(_sliding(np.maximum, np.concatenate([edge, least, edge]), width) == grams)
    return kept, grams[kept]


def _around(words: ts.Words, hashes: np.ndarray, at: np.ndarray, window: int, filler: int) -> np.ndarray:
    """Word hashes of all runs over each k-gram; ``filler`` beyond the text's ends."""
    reach = window - gram_length(window)
    spots = at[:, None] + np.arange(-reach, window)
    text = np.searchsorted(words.first, at, side="right") - 1
    inside = (spots >= words.first[text][:, None]) & (spots < words.first[text + 1][:, None])
    return np.where(inside, hashes[np.clip(spots, 0, len(hashes) - 1)], np.uint64(filler))


def _scan(rows: DataFrame, windows: list[int], longest: int, packed: np.ndarray | None) -> DataFrame:
    """One row per text: a row number, its id, its word count and its fingerprints.

    With a bitmap the texts are training texts, searched for every window
    length; without one they are test items, each with the one window length
    that fits it.
    """
    id_type = rows.schema["id"].dataType.simpleString()
    binary_of = lambda m: pa.Array.from_buffers(
        pa.binary(), len(m), [None, pa.py_buffer((np.arange(len(m) + 1) * m.shape[1] * 8).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(m))]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = None if packed is None else np.unpackbits(packed.view(np.uint8), bitorder="little").view(bool)
        number = TaskContext.get().partitionId() << 40
        for batch in batches:
            for low, high, data, bounds in ts.slices(batch.column("text")):
                words = ts.find_words(data, bounds, ts.ALNUM_WORDS, lower=True)
                hashes = ts.word_hashes(words)
                texts, parts = [np.zeros(0, dtype=np.int64)], []
                for window in windows:
                    at, prints = fingerprints(words, hashes, window)
                    if bitmap is not None:
                        passed = bitmap[(prints >> np.uint64(1)).astype(np.int64) & (len(bitmap) - 1)]
                    else:
                        size = words.counts[np.searchsorted(words.first, at, side="right") - 1]
                        passed = np.minimum(size, longest) == window
                    at, prints = at[passed], prints[passed]
                    if len(at):
                        text = np.searchsorted(words.first, at, side="right") - 1
                        around = _around(words, hashes, at, window, filler=int(bitmap is None))
                        texts.append(text)
                        parts.append(
                            pa.StructArray.from_arrays(
                                [pa.array(np.full(len(at), window, dtype=np.int32)), pa.array(prints.view(np.int64)), pa.array(at - words.first[text]), binary_of(around)],
                                ["window", "print", "at", "around"],
                            )
                        )
                text = np.concatenate(texts)
                n = high - low
                offsets = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=n))]).astype(np.int32)
                if parts:
                    values = pa.concat_arrays(parts).take(pa.array(np.argsort(text, kind="stable")))
                else:
                    values = pa.array([], pa.struct([("window", pa.int32()), ("print", pa.int64()), ("at", pa.int64()), ("around", pa.binary())]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(number, number + n)), batch.column("id").slice(low, n), pa.array(words.counts.astype(np.int64)), pa.ListArray.from_arrays(pa.array(offsets), values)],
                    ["row", "id", "n_words", "found"],
                )
                number += n

    return rows.mapInArrow(run, f"row bigint, id {id_type}, n_words bigint, found {_FOUND}")


def _extend(matches: DataFrame) -> DataFrame:
    """Keep matches whose shared run of words reaches the window; give its word span."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            windows = batch.column("window").to_numpy()
            for window in np.unique(windows):
                some = batch.filter(pa.array(windows == window))
                reach, gram = int(window) - gram_length(int(window)), gram_length(int(window))
                ours, theirs = (np.frombuffer(b"".join(some.column(c).to_pylist()), dtype=np.int64).reshape(len(some), -1) for c in ("ours", "theirs"))
                same = ours == theirs
                back = np.logical_and.accumulate(same[:, :reach][:, ::-1], axis=1).sum(axis=1)
                ahead = np.logical_and.accumulate(same[:, reach + gram :], axis=1).sum(axis=1)
                good = same[:, reach : reach + gram].all(axis=1) & (back + gram + ahead >= window)
                at = some.column("at").to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [some.column("row").filter(pa.array(good)), pa.array((at - back)[good]), pa.array((at + gram + ahead)[good]), some.column("passage").filter(pa.array(good))],
                    ["row", "begin", "stop", "passage"],
                )

    return matches.mapInArrow(run, "row bigint, begin bigint, stop bigint, passage bigint")


def _merge_spans(hits: DataFrame) -> DataFrame:
    """Join overlapping and touching word spans of each text, given in order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            merged = []
            for spans in batch.column("spans"):
                begins, stops = (spans.values.field(c).to_numpy() for c in ("begin", "stop"))
                reached = np.maximum.accumulate(stops)
                fresh = begins[1:] > reached[:-1]
                merged.append([{"begin": b, "stop": s} for b, s in zip(begins[np.append(True, fresh)].tolist(), reached[np.append(fresh, True)].tolist())])
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(merged, pa.list_(pa.struct([("begin", pa.int64()), ("stop", pa.int64())]))), batch.column("passages")],
                ["row", "spans", "passages"],
            )

    return hits.mapInArrow(run, "row bigint, spans array<struct<begin:bigint,stop:bigint>>, passages array<bigint>")


def shared_passages(
    docs: DataFrame,
    tests: DataFrame,
    window: int = WINDOW,
    id_col: str = "doc_id",
    text_col: str = "text",
    test_id_col: str = "item_id",
    test_text_col: str = "text",
    filter_bits: int = FILTER_BITS,
) -> DataFrame:
    """Find every run of ``window`` words that a text shares with a test item.

    Words are runs of letters, digits and characters outside ASCII, compared
    with A-Z in lower case. A test item shorter than the window, but not empty,
    is searched for as a whole. Returns one row per input text: its id,
    ``n_words``, ``spans`` (word ranges inside shared runs, merged, end
    exclusive) and ``items`` (ids of the test items found, each once). Null and
    empty texts have no words and share nothing; null test texts and null test
    ids are never reported. Repeated rows each get their own result.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "decontamination")
    items = tests.select(F.col(test_id_col).alias("id"), F.col(test_text_col).cast("string").alias("text"))
    _scan(items, list(range(1, window + 1)), window, None).write.parquet(f"{folder}/tests")
    prints = spark.read.parquet(f"{folder}/tests").select(F.col("id").alias("item"), F.explode("found").alias("f")).select("item", "f.*")
    prints = prints.withColumn("passage", F.xxhash64("window", "print", "around")).drop("at")

    # At most one window length per word count up to the window, and filter_bits / 64 bitmap words.
    windows = sorted(r[0] for r in prints.select("window").distinct().collect())
    slot = F.shiftrightunsigned("print", 1).bitwiseAND(filter_bits - 1)
    cells = prints.select((slot / 64).cast("int").alias("cell"), F.expr(f"shiftleft(1L, cast((shiftrightunsigned(print, 1) & {filter_bits - 1}) % 64 as int))").alias("bit"))
    packed = np.zeros(filter_bits // 64, dtype=np.int64)
    for cell, bits in cells.groupBy("cell").agg(F.bit_or("bit")).collect():
        packed[cell] = bits

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    _scan(texts, windows, window, packed).write.parquet(f"{folder}/texts")
    scanned = spark.read.parquet(f"{folder}/texts")

    ours = scanned.select("row", F.explode("found").alias("f")).select("row", "f.window", "f.print", "f.at", F.col("f.around").alias("ours"))
    theirs = prints.select("window", "print", "passage", F.col("around").alias("theirs")).distinct()
    spans = _extend(ours.join(theirs, ["window", "print"]).select("row", "window", "at", "ours", "theirs", "passage"))
    hits = spans.groupBy("row").agg(
        F.array_sort(F.collect_set(F.struct("begin", "stop"))).alias("spans"), F.array_sort(F.collect_set("passage")).alias("passages")
    )
    hits = _merge_spans(hits)
    # Texts with the same passages hold the same items: look those up once.
    groups = hits.select("passages").distinct().select("passages", F.explode("passages").alias("passage"))
    groups = groups.join(prints.select("passage", "item").distinct(), "passage").groupBy("passages").agg(F.collect_set("item").alias("items"))
    hits = hits.join(groups, "passages", "left").drop("passages")
    none = lambda c: F.coalesce(c, F.array().cast(hits.schema[c].dataType))
    out = scanned.drop("found").join(hits, "row", "left").select("id", "n_words", none("spans").alias("spans"), none("items").alias("items"))
    return out.withColumnRenamed("id", id_col)


def contamination(docs: DataFrame, tests: DataFrame, share: int = 20) -> DataFrame:
    """Word counts and verdict per document: contaminated from one shared word in ``share``."""
    found = shared_passages(docs, tests)
    n_hit = F.expr("aggregate(spans, 0L, (n, x) -> n + x.stop - x.begin)")
    items = F.array_sort(F.transform("items", lambda x: x.cast("string")))
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
    ).withColumn("contaminated", (F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words")))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold benchmark passages, and how many of their words lie in them."""
    return contamination(read_source(spark, tables_dir, "documents"), read_source(spark, tables_dir, "benchmark"))
