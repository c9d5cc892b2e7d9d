"""Exact similarity join of texts by their word n-grams, with grouped prefixes.

Two sets can only be very similar if they share one of the rarest n-grams of
each, its *prefix*. So sets are listed under the n-grams of their prefixes, and
only sets that meet there are compared:

1. N-grams are ordered by how often they occur. Counts are kept in a table of
   fixed size, where some n-grams share a cell; any common order gives right
   results, and counts that are close enough keep frequent n-grams out of
   prefixes.
2. Texts with the same set are one. Sets with the same size and the same prefix
   form one group, and only groups are listed and paired.
3. Pairs of groups are left out if their sizes, the places where they meet or
   the parities of their n-grams show that no two members can be similar.
4. The groups left are expanded, and pairs of members are verified on the whole
   texts.

Most lists hold two sets that meet by chance; these are settled by sums over the
list. In a longer one, each group first meets only the one with the most frequent
prefix, typically the original of many edited copies. What this joins is not
compared again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import textscan as ts
from larder.llm.components import connected_components
from larder.llm.postings import Columns, crossing_pairs
from larder.llm.shingles import confirmed_links, grouped_rows, one_of_each_set, parities, set_identity, shingle_sets
from larder.session import new_run_dir
from larder.sources.tables import read_source

#: Cells of the table of n-gram counts.
COUNT_CELLS = 1 << 18
#: Words of 64 bits that hold the parities of a set's n-grams.
PARITY_WORDS = 4
ALL_BITS = [f"all_{k}" for k in range(PARITY_WORDS)]
ANY_BITS = [f"any_{k}" for k in range(PARITY_WORDS)]
PAYLOAD = ["size", "place", *ALL_BITS, *ANY_BITS]
#: Longer sets differ in more n-grams than those bits can tell; they also get a bit for every two n-grams or fewer.
FINE_FROM = 600


def _cell(shingles: np.ndarray) -> np.ndarray:
    return (ts.mix(shingles) & np.uint64(COUNT_CELLS - 1)).astype(np.int64)


def count_levels(texts: DataFrame, words: int) -> np.ndarray:
    """How frequent the n-grams of each cell are in all texts, in steps of a quarter octave."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNT_CELLS, dtype=np.int64)
        for batch in batches:
            for _, _, data, bounds in ts.slices(batch.column("text")):
                counts += np.bincount(_cell(shingle_sets(data, bounds, words)[0]), minlength=COUNT_CELLS)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["cell", "n"])

    found = texts.select("text").mapInArrow(run, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(COUNT_CELLS)
    total[found.column("cell").to_numpy()] = found.column("n").to_numpy()
    return np.floor(4 * np.log2(1 + total)).astype(np.uint8)


def prefix_length(sizes: np.ndarray, percent: int) -> np.ndarray:
    """So many of a set's first n-grams that every similar set holds one of them."""
    return np.where(sizes > 0, sizes - -(-percent * sizes // 100) + 1, 0)


def fine_parities(shingles: np.ndarray, first: np.ndarray) -> list[np.ndarray | None]:
    """Parities of each set of over ``FINE_FROM`` n-grams, in as many words as its size asks for, a power of two."""
    out: list[np.ndarray | None] = [None] * (len(first) - 1)
    for k in np.flatnonzero(np.diff(first) > FINE_FROM):
        spot = ts.mix(shingles[first[k] : first[k + 1]] + np.uint64(5))
        bits = 64 << int(len(spot) // 128).bit_length()
        odd = np.bincount((spot & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
        out[k] = np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64)
    return out


#: Whether two sets can be similar by their fine parities. The longer list is folded to the length of the shorter.
_FINE_SQL = """
p.fine is null or q.fine is null or size(p.fine) > 2 * size(q.fine) or size(q.fine) > 2 * size(p.fine) or
100 * (p.size + q.size - {differ}) >= {percent} * (p.size + q.size + {differ})
"""
_FOLDED = "if(size({0}.fine) > size({1}.fine), zip_with(slice({0}.fine, 1, size({1}.fine)), slice({0}.fine, size({1}.fine) + 1, size({1}.fine)), (x, y) -> x ^ y), {0}.fine)"
_DIFFER = f"aggregate(zip_with({_FOLDED.format('p', 'q')}, {_FOLDED.format('q', 'p')}, (x, y) -> bit_count(x ^ y)), 0, (sum, x) -> sum + x)"


def _sketch(rows: DataFrame, words: int, percent: int, levels: np.ndarray) -> DataFrame:
    """Row number, id, key of the text, size and identity of its set, parities, and prefix in order."""
    id_type = rows.schema["id"].dataType.simpleString()
    shared = rows.sparkSession.sparkContext.broadcast(levels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 40
        for batch in batches:
            for low, high, data, bounds in ts.slices(batch.column("text")):
                n = high - low
                shingles, first = shingle_sets(data, bounds, words)
                sizes = np.diff(first)
                text = np.repeat(np.arange(n, dtype=np.uint64), sizes)
                level = shared.value[_cell(shingles)].astype(np.uint64)
                ordered = np.sort((text << np.uint64(48)) | (level << np.uint64(40)) | (shingles >> np.uint64(8)))
                place = np.arange(len(ordered)) - np.repeat(first[:-1], sizes)
                lengths = prefix_length(sizes, percent)
                prefix = (ordered & np.uint64((1 << 48) - 1))[place < np.repeat(lengths, sizes)].view(np.int64)
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lengths)).astype(np.int32)), pa.array(prefix))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(number, number + n)), batch.column("id").slice(low, n), batch.column("text_key").slice(low, n), pa.array(sizes), *map(pa.array, set_identity(shingles, first)), *map(pa.array, parities(shingles, text.astype(np.int64), n, PARITY_WORDS)), pa.array(fine_parities(shingles, first), pa.list_(pa.int64())), lists],
                    ["row", "id", "text_key", "n_shingles", "set_a", "set_b", *ALL_BITS, "fine", "prefix"],
                )
                number += n

    bits = ", ".join(f"{c} bigint" for c in ALL_BITS)
    return rows.mapInArrow(run, f"row bigint, id {id_type}, text_key bigint, n_shingles bigint, set_a bigint, set_b bigint, {bits}, fine array<bigint>, prefix array<bigint>")


def _may_be_similar(percent: int):
    """Whether any members of two groups can be similar, by all that is known of the groups.

    If the n-gram under which they meet is the first they share, what stands
    before it in either is not shared. Bits that are set in all members of one
    group and in none of the other count n-grams that differ.
    """

    def matches(a: Columns, b: Columns) -> np.ndarray:
        both = a["size"] + b["size"]
        common = np.minimum(a["size"] - a["place"], b["size"] - b["place"])
        differ = np.zeros(len(both), dtype=np.int64)
        for every, some in zip(ALL_BITS, ANY_BITS):
            differ += np.bitwise_count(((a[every] & ~b[some]) | (b[every] & ~a[some])).view(np.uint64))
        return (100 * common >= percent * (both - common)) & (100 * (both - differ) >= percent * (both + differ))

    return matches


def _may_be_similar_sql(percent: int) -> str:
    """The same check for the structs ``p`` and ``q`` of a joined row."""
    both, common = "(p.size + q.size)", "least(p.size - p.place, q.size - q.place)"
    differ = " + ".join(f"bit_count((p.{x} & ~q.{y}) | (q.{x} & ~p.{y}))" for x, y in zip(ALL_BITS, ANY_BITS))
    return f"100 * {common} >= {percent} * ({both} - {common}) and 100 * ({both} - ({differ})) >= {percent} * ({both} + ({differ}))"


def similar_text_groups(
    docs: DataFrame, words: int = 3, percent: int = 90, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group texts that are linked by similar sets of n-grams, directly or through others.

    A text's set holds its distinct runs of ``words`` words (A-Z in lower case,
    words cut at ASCII white space); a shorter text has one, all its words. Two
    texts are linked when their sets have a Jaccard similarity of at least
    ``percent`` per cent; no link is missed. Returns one row per input row: the
    id, ``n_shingles`` (size of the set), ``component_id`` (smallest id of the
    group) and ``kept``, true for one row of each group. Null and empty texts
    have no n-grams and are linked with nothing; rows that repeat an id or have
    none count as separate texts.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "ngram-join")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(text).alias("text_key"))
    weight = F.expr("aggregate(prefix, 0L, (sum, x) -> sum + shiftright(x, 40)) / greatest(size(prefix), 1)")
    sketches = _sketch(rows, words, percent, count_levels(rows, words))
    sketches = written(sketches.select("*", F.xxhash64("prefix").alias("prefix_key"), weight.alias("weight")), "sketches")
    classes = one_of_each_set(sketches)

    # A set so small that one n-gram more or less is too much difference has no partner but its copies.
    roomy = sketches.where(f"100 * n_shingles >= {percent} * (n_shingles + 1)").drop("id", "set_a", "set_b", "prefix").withColumnRenamed("n_shingles", "size")
    heads = written(roomy.join(classes.select(F.col("class").alias("row")), "row"), "heads")
    bits = [*[F.bit_and(a).alias(a) for a in ALL_BITS], *[F.bit_or(a).alias(b) for a, b in zip(ALL_BITS, ANY_BITS)]]
    groups = heads.groupBy("size", "prefix_key").agg(F.min("row").alias("group"), F.count("*").alias("members"), F.max("weight").alias("weight"), *bits)
    groups = written(groups, "prefix-groups")
    members = heads.join(groups.select("size", "prefix_key", "group"), ["size", "prefix_key"])
    own_bits = [F.col(a).alias(b) for a, b in zip(ALL_BITS, ANY_BITS)]
    members = written(members.select("row", "group", "text_key", "fine", "size", F.lit(0).cast("bigint").alias("place"), *ALL_BITS, *own_bits), "members")
    keys, texts = members.select("row", "text_key", F.struct("size", "fine")), rows.select("text", "text_key")

    def linked(pairs: DataFrame, name: str) -> DataFrame:
        pairs = pairs.join(keys.toDF("a", "key_a", "p"), "a").join(keys.toDF("b", "key_b", "q"), "b")
        pairs = pairs.where(_FINE_SQL.format(differ=_DIFFER, percent=percent)).drop("p", "q")
        return confirmed_links(pairs, texts, words, percent, f"{folder}/{name}")

    listed = sketches.select(F.col("row").alias("group"), F.col("n_shingles").alias("size"), "prefix").join(groups.select("group"), "group")
    listed = written(listed.select("group", "size", F.posexplode("prefix").alias("place", "posting")), "listed")
    facts = [F.count("*").alias("n"), F.min("group").alias("a"), F.max("group").alias("b"), F.min("size").alias("low"), F.max("size").alias("high"), F.min(F.col("size") - F.col("place")).alias("common")]
    lists = written(listed.groupBy("posting").agg(*facts).where("n > 1"), "lists")

    # A list of two is a pair by itself: its sums tell whether the two can be similar.
    two = lists.where(f"n = 2 and 100 * low >= {percent} * high and 100 * common >= {percent} * (low + high - common)").select("a", "b").distinct()
    side = lambda name, key: groups.select(F.col("group").alias(key), F.struct("size", F.lit(0).alias("place"), "members", *ALL_BITS, *ANY_BITS).alias(name))
    two = two.join(side("p", "a"), "a").join(side("q", "b"), "b").where(_may_be_similar_sql(percent))
    two = written(two.select("a", "b", F.expr("p.members + q.members > 2").alias("has_more")), "lists-of-two")

    # In longer lists, all first meet the group with the most frequent prefix: it holds the least that is its own.
    listed = listed.withColumn("place", F.col("place").cast("bigint")).drop("size").join(lists.where("n > 2").select("posting"), "posting")
    listed = written(listed.join(groups.drop("prefix_key", "members"), "group").select("posting", "group", "weight", *PAYLOAD), "longer-lists")
    centres = listed.groupBy("posting").agg(F.max(F.struct("weight", "group", *PAYLOAD)).alias("q"))
    near = listed.select("posting", F.struct("group", *PAYLOAD).alias("p")).join(centres, "posting").where("p.group != q.group").where(_may_be_similar_sql(percent))
    near = near.select(F.least("p.group", "q.group").alias("a"), F.greatest("p.group", "q.group").alias("b"))
    links = linked(near.union(two.select("a", "b")).union(members.where("row != group").select("group", "row")).distinct(), "central")
    known = connected_components(links, f"{folder}/components-1")

    # What is not joined yet: first pairs of groups, then pairs of their members.
    members = members.join(known, F.col("row") == F.col("node"), "left").withColumn("component", F.coalesce("component", "row")).drop("node", "text_key", "fine")
    members = written(members, "labelled-members")
    whole = F.expr("if(min(component) = max(component), min(component), -1 - group)").alias("component")
    state = written(members.groupBy("group").agg(whole), "labelled-groups")
    pairs = crossing_pairs(written(listed.drop("weight").join(state, "group").withColumnRenamed("group", "row"), "labelled"), _may_be_similar(percent))
    pairs = pairs.union(two.where("has_more").select("a", "b")).union(state.where("component < 0").select("group", "group"))
    pairs = pairs.select(F.xxhash64("a", "b").alias("posting"), F.explode(F.array_distinct(F.array("a", "b"))).alias("group")).distinct()
    pairs = crossing_pairs(written(pairs.join(members, "group").drop("group"), "expanded"), _may_be_similar(percent))
    links = links.union(linked(pairs, "crossing"))
    return grouped_rows(sketches, classes, connected_components(links, f"{folder}/components-2")).withColumnRenamed("id", id_col)


def document_ngram_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents linked by three-word shingles that are 90 per cent alike."""
    return similar_text_groups(read_source(spark, tables_dir, "documents")).drop("kept")
