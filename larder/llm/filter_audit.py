"""How document filters overlap: what each one removes in every order.

Filters that drop documents one after another hide each other's work: what the
first removes, the second never sees. This module judges every document by all
filters at once and then works out, for every order of them, which filter
removes it. Documents are counted by part and by the set of filters they fail,
so that only a few counts per part are left. For these, a mask matrix (0 where
a set fails a filter, else infinite) and a position matrix (each filter's place
in each order: the inverse permutation) are combined by the smallest sum. That
is the step at which an order removes the set. Counts are then scattered to
their steps, weighted by what is lost.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import textscan as ts
from larder.session import new_run_dir
from larder.sources.tables import read_source

#: The filters of :func:`filter_failures`.
FILTERS = ("A", "B", "C", "D", "E")
MOST_FILTERS = 7
PARTS_AT_ONCE = 256

_CAPITALS = ts.byte_table((0x41, 0x5A))
_SYMBOLS = ts.byte_table(*((ord(c), ord(c)) for c in "#$%&*|"))
_CODE_POINTS = ~ts.byte_table((0x80, 0xBF))


def distinct_words(words: ts.Words) -> np.ndarray:
    """Number of different words of each text; two words are told apart by 48 bits of their hashes."""
    text = words.text_of_word.astype(np.uint64)
    keys = np.sort((text << np.uint64(48)) | (ts.word_hashes(words) >> np.uint64(16)))
    fresh = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
    return np.bincount((keys[fresh] >> np.uint64(48)).astype(np.int64), minlength=len(words.counts))


def filter_failures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: Sequence[str] = ()) -> DataFrame:
    """Judge every document by five filters; a column is true where the document fails.

    * ``A``: fewer than 200 words (maximal runs without ASCII white space).
    * ``B``: fewer than half of the words differ from each other.
    * ``C``: more than 2 per cent of the characters are capitals A-Z.
    * ``D``: holds any of ``#$%&*|``.
    * ``E``: the whole text is also that of a document with a smaller id.

    Returns the id, the columns of ``keep`` and the five. A null text counts as
    empty. Rows that repeat an id are judged one by one; rows without an id
    count as later than all others, and as equals among themselves.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    kept = F.struct(*[F.col(c).alias(f"k{i}") for i, c in enumerate(keep)], F.lit(0).alias("none"))
    rows = docs.select(F.col(id_col).alias("id"), kept.alias("kept"), F.xxhash64(text).alias("key_a"), F.xxhash64(F.lit(1), text).alias("key_b"), text.alias("text"))
    carried = rows.drop("text").columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, bounds in ts.slices(batch.column("text")):
                words = ts.find_words(data, bounds, ts.SPACED_WORDS)
                capitals, symbols, points = (ts.sums_by_text(rule[data], bounds) for rule in (_CAPITALS, _SYMBOLS, _CODE_POINTS))
                failed = [words.counts < 200, 100 * distinct_words(words) < 50 * words.counts, 100 * capitals > 2 * points, symbols > 0]
                yield pa.RecordBatch.from_arrays([*(batch.column(c).slice(low, high - low) for c in carried), *map(pa.array, failed)], [*carried, *FILTERS[:4]])

    folder = new_run_dir(docs.sparkSession, "filter-failures")
    schema = f"{rows.drop('text')._jdf.schema().toDDL()}, " + ", ".join(f"{f} boolean" for f in FILTERS[:4])
    rows.mapInArrow(run, schema).write.parquet(folder)
    judged = docs.sparkSession.read.parquet(folder)
    # A text's first document is found by text and id together, so a text with very many copies is spread over all tasks.
    first = judged.groupBy("key_a", "key_b").agg(F.min("id").alias("id")).withColumn("first", F.lit(True)).alias("f")
    same = F.expr("j.key_a = f.key_a and j.key_b = f.key_b and j.id <=> f.id")
    return judged.alias("j").join(first, same, "left").select(
        F.col("j.id").alias(id_col), *[F.col(f"j.kept.k{i}").alias(c) for i, c in enumerate(keep)], *[f"j.{f}" for f in FILTERS[:4]], F.col("f.first").isNull().alias("E")
    )


def removal_steps(n_filters: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every set of failed filters and every order, the step (from 1) that removes it.

    Returns which filters each set holds, each filter's position in each order,
    and the steps; a set that passes all filters has a step after the last.
    """
    orders = np.array(list(permutations(range(n_filters))))
    position = np.argsort(orders, axis=1) + 1
    fails = (np.arange(1 << n_filters)[:, None] >> np.arange(n_filters)) & 1 == 1
    cost = np.where(fails, 0, n_filters + 1)
    step = np.min(cost[:, None, :] + position[None, :, :], axis=2)
    return fails, position, np.minimum(step, n_filters + 1)


def _interactions(weights: np.ndarray, n_filters: int) -> dict[str, np.ndarray]:
    """Counts by part, order and step. ``weights`` has documents, then each kind of loss, by part and set of failed filters."""
    fails, position, step = removal_steps(n_filters)
    kinds, parts, _ = weights.shape
    every = np.arange(len(position))
    removed = np.zeros((kinds, parts, len(position), n_filters + 2), dtype=np.int64)
    redundant = np.zeros(removed.shape[1:], dtype=np.int64)
    for failed in range(len(fails)):
        removed[:, :, every, step[failed]] += weights[:, :, failed, None]
        for at in position.T[fails[failed]]:
            late = at > step[failed]
            redundant[:, every[late], at[late]] += weights[0, :, failed, None]
    removed, redundant = removed[..., 1 : n_filters + 1], redundant[..., 1 : n_filters + 1]
    filter_at = np.argsort(position, axis=1)
    value = np.stack([removed[0][:, every, position[:, f] - 1].sum(axis=1) for f in range(n_filters)], axis=1)
    return {
        "kept": weights[0].sum(axis=1)[:, None, None] - removed[0].cumsum(axis=2),
        "removed": removed[0],
        "redundant": redundant,
        "unique_fails": weights[0][:, 1 << np.arange(n_filters)][:, filter_at],
        "lost": removed[1:],
        "shapley": value[:, filter_at],
    }


def audit_filters(judged: DataFrame, filters: Sequence[str] = FILTERS, part_col: str = "part", losses: Mapping[str, str] | None = None) -> DataFrame:
    """Count what each filter removes in every order of the filters.

    ``judged`` has one row per document and a boolean column per filter, true
    where the document fails (null: passes). ``losses`` names further counts,
    each with the boolean column that marks the documents it counts. There is
    one row per part, order (the filters' names in a row) and step:

    * ``kept`` and ``removed``: documents left after the step, and removed by it.
    * ``redundant``: documents that fail the step's filter but were removed before.
    * ``unique_fails``: documents that fail this filter alone.
    * a column per loss: marked documents removed by the step.
    * ``shapley``: documents the filter removes, summed over all orders.

    A null part counts as an empty name; a table without rows has no parts.
    """
    filters, losses = list(filters), dict(losses or {})
    if not 0 < len(filters) <= MOST_FILTERS:
        raise ValueError(f"between 1 and {MOST_FILTERS} filters can be audited, not {len(filters)}")
    failed = sum((F.when(F.col(f), 1 << i).otherwise(0) for i, f in enumerate(filters)), F.lit(0))
    marks = [F.col(c).alias(f"m{i}") for i, c in enumerate(losses.values())]
    rows = judged.select(F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"), failed.alias("failed"), *marks)
    sums = [F.count("*").alias("n"), *[F.count_if(f"m{i}").alias(f"n{i}") for i in range(len(losses))]]
    counts = rows.groupBy("part", "failed").agg(*sums)
    # At most one entry for each set of filters, so a part's list is short however many documents it has.
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("failed", F.array("n", *[f"n{i}" for i in range(len(losses))]).alias("n"))).alias("sets"))
    names = ["".join(filters[i] for i in order) for order in permutations(range(len(filters)))]
    columns = ["kept", "removed", "redundant", "unique_fails", *losses, "shapley"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), PARTS_AT_ONCE):
                some = batch.slice(low, PARTS_AT_ONCE)
                weights = np.zeros((1 + len(losses), len(some), 1 << len(filters)), dtype=np.int64)
                for part, sets in enumerate(some.column("sets").to_pylist()):
                    for one in sets:
                        weights[:, part, one["failed"]] = one["n"]
                found = _interactions(weights, len(filters))
                found |= dict(zip(losses, found.pop("lost")))
                steps = len(names) * len(filters)
                part = some.column("part").take(pa.array(np.repeat(np.arange(len(some)), steps)))
                order = pa.array(names).take(pa.array(np.tile(np.repeat(np.arange(len(names)), len(filters)), len(some))))
                step = pa.array(np.tile(np.arange(1, len(filters) + 1, dtype=np.int32), len(some) * len(names)))
                yield pa.RecordBatch.from_arrays([part, order, step, *(pa.array(found[c].ravel()) for c in columns)], ["part", "filter_order", "step", *columns])

    return parts.mapInArrow(run, "part string, filter_order string, step int, " + ", ".join(f"`{c}` bigint" for c in columns))


def document_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How five common filters interact on all documents, by source, and what they cost in good and toxic documents."""
    judged = filter_failures(read_source(spark, tables_dir, "documents"), keep=["source"])
    marks = read_source(spark, tables_dir, "labels").groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return audit_filters(judged.join(marks, "doc_id", "left"), part_col="source", losses={"good_lost": "good", "toxic_lost": "toxic"})
