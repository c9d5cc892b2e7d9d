"""Near-duplicate groups by a join on the coordinates of MinHash signatures.

A text becomes the set of its word shingles, and the set a signature: for each
of ``COORDINATES`` hash functions the smallest hash of any shingle. Two sets
agree in a coordinate with a probability equal to their similarity, so similar
texts agree in many. Texts are posted under each coordinate-value pair, and
collisions are counted as in an inverted index:

* **Prefix:** two texts that agree in enough coordinates also meet under
  one of their rarest postings, so each text is joined only under those.
  Values that very many texts share (stock phrases, licence lines) are skipped.
* **Skip merging:** texts are first compared with the most central text of each
  posting. Pairs that this joins are skipped from then on. For all others that
  meet under a posting, the agreeing coordinates are counted inside the tasks,
  and only pairs above the match threshold go on to be compared as texts, unless
  parities of their shingles already show that they differ too much.

Every link is confirmed on the full shingle sets. Exact copies of a set are
folded into one before any comparison, so a set copied a million times costs as
much as one. How many coordinates have to agree follows from the threshold: the
chance that a pair at it agrees in too few is below one in a million.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import textscan as ts
from larder.llm.components import connected_components
from larder.llm.postings import Columns, crossing_pairs
from larder.llm.shingles import by_text, confirmed_links, grouped_rows, one_of_each_set, parities, set_identity, shingle_sets
from larder.session import new_run_dir
from larder.sources.tables import read_source

COORDINATES = 32
#: A pair at the threshold is missed with a chance below this.
MISSED = 1e-6
#: Words of 64 bits that hold the parities of a set's shingles.
PARITY_WORDS = 16

_STEPS = np.random.default_rng(7).integers(1, 1 << 63, COORDINATES, dtype=np.uint64) | np.uint64(1)


def needed_matches(percent: int) -> int:
    """The most coordinates that can be asked to agree without missing more pairs than ``MISSED``; one at least."""
    alike, fewer = percent / 100, 0.0
    for n in range(COORDINATES):
        fewer += comb(COORDINATES, n) * alike**n * (1 - alike) ** (COORDINATES - n)
        if fewer >= MISSED:
            return max(1, n)
    return COORDINATES


def _sketch(rows: DataFrame, size: int) -> DataFrame:
    """Row number, id, key of the text, number of shingles, identity of the set, signature."""
    id_type = rows.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 40
        for batch in batches:
            for low, high, data, bounds in ts.slices(batch.column("text")):
                n = high - low
                shingles, first = shingle_sets(data, bounds, size)
                spread = ts.mix(shingles)
                signature = np.stack([by_text(np.minimum, spread * step, first) >> np.uint64(32) for step in _STEPS], axis=1)
                signature = signature.astype(np.uint32).view(np.int32).ravel()
                set_a, set_b = set_identity(shingles, first)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * COORDINATES), pa.array(signature))
                bits = parities(shingles, np.repeat(np.arange(n), np.diff(first)), n, PARITY_WORDS).T.ravel()
                bits = pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * PARITY_WORDS), pa.array(bits))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(number, number + n)), batch.column("id").slice(low, n), batch.column("text_key").slice(low, n), pa.array(np.diff(first)), pa.array(set_a), pa.array(set_b), lists, bits],
                    ["row", "id", "text_key", "n_shingles", "set_a", "set_b", "signature", "parity"],
                )
                number += n

    return rows.mapInArrow(run, f"row bigint, id {id_type}, text_key bigint, n_shingles bigint, set_a bigint, set_b bigint, signature array<int>, parity array<bigint>")


def _alike(pairs: DataFrame, keys: DataFrame, percent: int, matches: int) -> DataFrame:
    """Pairs that sizes and signatures allow to be similar, with the keys of their texts."""
    key_of = lambda c: keys.select(*[F.col(x).alias(y) for x, y in (("row", c), ("text_key", f"key_{c}"), ("n_shingles", f"n_{c}"), ("signature", f"s_{c}"))])
    agree = F.expr("aggregate(zip_with(s_a, s_b, (x, y) -> if(x = y, 1, 0)), 0, (n, x) -> n + x)")
    alike = (100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")) & (agree >= matches)
    return pairs.join(key_of("a"), "a").join(key_of("b"), "b").where(alike).select("a", "b", "key_a", "key_b")


def _agreeing(matches: int, percent: int) -> Callable[[Columns, Columns], np.ndarray]:
    """Whether two signatures agree in enough coordinates, and the parities don't show that the sets differ too much."""

    def check(a: Columns, b: Columns) -> np.ndarray:
        good = np.count_nonzero(a["signature"] == b["signature"], axis=1) >= matches
        differ = np.bitwise_count((a["parity"][good] ^ b["parity"][good]).view(np.uint64)).sum(axis=1, dtype=np.int64)
        both = (a["n_shingles"] + b["n_shingles"])[good]
        good[good] = 100 * (both - differ) >= percent * (both + differ)
        return good

    return check


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group texts whose shingle sets are similar, directly or through others.

    Two texts are linked when their sets of ``shingle_words``-word shingles
    (A-Z in lower case, words cut at ASCII white space) have a Jaccard
    similarity of at least ``percent`` per cent. Returns one row per input row:
    the id, ``n_shingles``, ``component_id`` (smallest id of the group) and
    ``kept``, true for one row of each group. Null and empty texts have no
    shingles and form groups of their own; rows that repeat an id or have none
    count as separate texts.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "near-duplicates")
    matches = needed_matches(percent)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(text).alias("text_key"))
    _sketch(rows, shingle_words).write.parquet(f"{folder}/sketches")
    sketches = spark.read.parquet(f"{folder}/sketches")
    classes = one_of_each_set(sketches)
    heads = sketches.join(classes.select(F.col("class").alias("row")), "row")

    posted = heads.select("row", F.posexplode("signature").alias("at", "value"))
    posted = posted.select("row", F.expr("shiftleft(cast(at as bigint), 32) | (cast(value as bigint) & 4294967295)").alias("posting"))
    shared = posted.groupBy("posting").agg(F.count("*").alias("texts")).where("texts > 1")
    # Postings that no other text shares come first in any prefix, so only what is left of it is joined.
    prefix = posted.join(shared, "posting").groupBy("row").agg(F.sum("texts").alias("weight"), F.array_sort(F.collect_list(F.struct("texts", "posting"))).alias("by_rarity"))
    prefix = prefix.where(F.size("by_rarity") >= matches)
    prefix = prefix.select("row", "weight", F.explode(F.expr(f"slice(by_rarity, 1, size(by_rarity) - {matches - 1})")).alias("p"))
    prefix.select("row", "weight", "p.posting").write.parquet(f"{folder}/prefixes")
    prefix = spark.read.parquet(f"{folder}/prefixes")

    texts, keys = rows.select("text", "text_key"), heads.select("row", "text_key", "n_shingles", "signature")
    centres = prefix.groupBy("posting").agg(F.max(F.struct("weight", "row")).alias("c"), F.count("*").alias("n")).where("n > 1")
    pairs = prefix.join(centres.select("posting", F.col("c.row").alias("b")), "posting").where("row != b")
    pairs = _alike(pairs.select(F.least("row", "b").alias("a"), F.greatest("row", "b").alias("b")).distinct(), keys, percent, matches)
    links = confirmed_links(pairs, texts, shingle_words, percent, f"{folder}/central")
    groups = connected_components(links, f"{folder}/groups-1")

    # Only postings whose texts are not all in one group yet can hold further links.
    labelled = prefix.join(groups, F.col("row") == F.col("node"), "left").select("posting", "row", F.coalesce("component", "row").alias("component"))
    labelled.write.parquet(f"{folder}/labelled")
    labelled = spark.read.parquet(f"{folder}/labelled")
    mixed = labelled.groupBy("posting").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    labelled.join(mixed.select("posting"), "posting").join(heads.select("row", "n_shingles", "signature", "parity"), "row").write.parquet(f"{folder}/mixed")
    pairs = crossing_pairs(spark.read.parquet(f"{folder}/mixed"), _agreeing(matches, percent))
    links = links.union(confirmed_links(_alike(pairs, keys, percent, matches), texts, shingle_words, percent, f"{folder}/crossing"))
    groups = connected_components(links, f"{folder}/groups-2")

    return grouped_rows(sketches, classes, groups).withColumnRenamed("id", id_col)


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, 85 per cent alike."""
    return near_duplicate_groups(read_source(spark, tables_dir, "documents"), shingle_words=3, percent=85)
