"""Which tokens of two tokenizers stand for each other, counted over all texts.

Two tokenizers cut the same bytes in different places. Where a token of each
ends at the same byte, the two are linked, and these places cut both sequences
into groups that stand for the same bytes. How often a pair of ids is linked in
all texts tells which pairs belong together.

The counts are held in dense vectors. A minimal perfect hash gives each of the
n distinct pairs a number of its own below n, so tasks can add up their links
in plain arrays, which are summed as a tree. Looking a pair up takes its number
and a comparison with the key kept there. The texts are encoded once; the
second pass over them takes up the links where the first one left them.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from larder.llm import textscan as ts
from larder.llm.bpe import SETTLED
from larder.session import new_run_dir
from larder.sources.tables import read_source

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Split pattern of byte-level vocabularies.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: With more distinct pairs than this, counts are joined instead of being sent to every task.
MOST_PAIRS = 1 << 24
LINKS_AT_ONCE = 1 << 19
COUNT_BLOCK = 1 << 16
TREE_WIDTH = 16
_SEPARATORS = ",|;"


def _bytes_of_letters() -> dict[str, int]:
    """The byte that each printable character of a byte-level vocabulary stands for."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class ByteTokens:
    """A byte-level BPE vocabulary in the tokenizers JSON format, for texts with a space before them."""

    def __init__(self, definition: bytes) -> None:
        spec = json.loads(definition)
        vocab, special = spec["model"]["vocab"], {t["content"] for t in spec["added_tokens"]}
        byte = _bytes_of_letters()
        self.library = Tokenizer.from_str(definition.decode())
        self.library.encode_special_tokens = True
        self.names = [b""] * (1 + max([*vocab.values(), *(t["id"] for t in spec["added_tokens"])]))
        for token, number in vocab.items():
            self.names[number] = token.encode() if token in special else bytes(byte[c] for c in token)
        ranks = {self.names[i]: i for t, i in vocab.items() if t not in special}
        self.quick = tiktoken.Encoding("pairs", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[list[int]]:
        # The libraries may class rare characters by different versions of Unicode; theirs is the one asked for.
        return [self.quick.encode_ordinary(" " + t) if SETTLED.fullmatch(t) else self.library.encode(" " + t, add_special_tokens=False).ids for t in texts]


class PieceTokens:
    """A sentencepiece vocabulary, which puts a space before texts by itself."""

    def __init__(self, definition: bytes) -> None:
        self.library = sentencepiece.SentencePieceProcessor(model_proto=definition)
        pieces = [self.library.id_to_piece(i) for i in range(self.library.vocab_size())]
        self.names = [bytes([int(p[3:5], 16)]) if self.library.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.library.encode(texts, num_threads=1)


class _Strings:
    """Many short byte strings in one buffer, to be put together by their numbers."""

    def __init__(self, strings: list[bytes]) -> None:
        self.sizes = np.array([len(s) for s in strings])
        self.begins = np.append(0, np.cumsum(self.sizes))[:-1]
        self.buffer = np.frombuffer(b"".join(strings), dtype=np.uint8)

    def join(self, numbers: np.ndarray) -> np.ndarray:
        sizes = self.sizes[numbers]
        ends = np.cumsum(sizes)
        return self.buffer[np.repeat(self.begins[numbers] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


class Aligner:
    """Encodes texts with both tokenizers and links tokens that end together."""

    def __init__(self, byte_definition: bytes, piece_definition: bytes) -> None:
        self.coders = ByteTokens(byte_definition), PieceTokens(piece_definition)
        self.names = [_Strings(c.names) for c in self.coders]
        self.width = len(self.coders[1].names)
        most = max(len(c.names) for c in self.coders)
        self.numbers = _Strings([f"{i}{s}".encode() for i in range(most) for s in _SEPARATORS])

    def _encode(self, texts: list[bytes]) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
        """Which texts both tokenizers give back unchanged, and for those the ids and the number of tokens of each text."""
        strings = [t.decode("utf-8", "replace") for t in texts]
        found = [c.encode(strings) for c in self.coders]
        good = np.array([len(t) > 0 for t in texts], dtype=bool)
        counts = [np.array([len(ids) for ids in f], dtype=np.int64) for f in found]
        joined = [np.fromiter(chain.from_iterable(f), np.int64, n.sum()) for f, n in zip(found, counts)]
        for names, ids, n in zip(self.names, joined, counts):
            made, first = names.join(ids).tobytes(), np.append(0, np.cumsum(n))
            ends = np.append(0, np.cumsum(names.sizes[ids]))[first]
            good &= [made[a:b] == b" " + t for a, b, t in zip(ends[:-1], ends[1:], texts)]
        return good, [(ids[np.repeat(good, n)], n * good) for ids, n in zip(joined, counts)]

    def align(self, texts: list[bytes], digest: bool) -> dict[str, np.ndarray | list]:
        """Numbers of tokens, the groups as text (or its SHA-256) and the links' pairs, for each text."""
        good, ((a, n_a), (b, n_b)) = self._encode(texts)
        end_a, end_b = (np.cumsum(names.sizes[ids]) for names, ids in zip(self.names, (a, b)))
        at = np.full(end_a[-1] + 1 if len(a) else 1, -1, dtype=np.int64)
        at[end_a] = np.arange(len(a))
        last_b = np.flatnonzero(at[end_b] >= 0)
        last_a = at[end_b[last_b]]
        # Groups in order: the tokens of one tokenizer, then those of the other.
        group_a, group_b = np.searchsorted(last_a, np.arange(len(a))), np.searchsorted(last_b, np.arange(len(b)))
        order = np.zeros(len(a) + len(b), dtype=np.int64)
        order[np.arange(len(a)) + np.append(0, last_b + 1)[group_a]] = 3 * a + (last_a[group_a] == np.arange(len(a)))
        order[np.arange(len(b)) + last_a[group_b] + 1] = 3 * b + 2 * (last_b[group_b] == np.arange(len(b)))
        written = self.numbers.join(order).tobytes()
        ends = np.append(0, np.cumsum(self.numbers.sizes[order]))[np.append(0, np.cumsum(n_a + n_b))]
        groups = [written[x : y - 1] if y > x else b"" for x, y in zip(ends[:-1], ends[1:])]
        text_of_a = np.repeat(np.arange(len(texts)), n_a)
        return {
            "n_a": n_a,
            "n_b": n_b,
            "groups": [hashlib.sha256(g).hexdigest() if g else "" for g in groups] if digest else [g.decode() for g in groups],
            "links": a[last_a] * self.width + b[last_b],
            "n_links": np.bincount(text_of_a[last_a], minlength=len(texts)),
        }


_loaded: dict[str, Aligner] = {}


def _aligner(definitions: tuple[bytes, bytes]) -> Aligner:
    """One pair of tokenizers per worker process."""
    key = hashlib.sha1(b"".join(definitions)).hexdigest()
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = Aligner(*definitions)
    return _loaded[key]


def read_tokenizers(folder: str | None = None) -> tuple[bytes, bytes]:
    """The definitions of both tokenizers, read once by the driver; ``folder`` defaults to TOKENIZER_DIR."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    out = []
    for name in (BYTE_FILE, PIECE_FILE):
        with open(os.path.join(folder, name), "rb") as file:
            out.append(file.read())
    return out[0], out[1]


@dataclass
class PairNumbers:
    """A minimal perfect hash: a number from 0 to n - 1 for each of n distinct keys.

    On every level each key left hashes to a bit. Bits that one key alone hits
    stay set and number it; keys that share a bit go on to the next level.
    """

    keys: np.ndarray
    levels: list[np.ndarray] = field(default_factory=list)
    ranks: list[np.ndarray] = field(default_factory=list)

    def __post_init__(self) -> None:
        left, numbered = self.keys, 0
        while len(left):
            spot = self._spots(left, len(self.levels), 2 * len(left) + 1)
            alone = np.bincount(spot, minlength=2 * len(left) + 1) == 1
            self.levels.append(alone)
            self.ranks.append((numbered + np.cumsum(alone) - 1).astype(np.int32))
            numbered += int(alone.sum())
            left = left[~alone[spot]]
        ordered = np.empty_like(self.keys)
        ordered[self._numbers(self.keys)] = self.keys
        self.keys = ordered

    @staticmethod
    def _spots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (ts.mix(keys.astype(np.uint64) + np.uint64((level + 1) << 40)) % np.uint64(size)).astype(np.int64)

    def _numbers(self, keys: np.ndarray) -> np.ndarray:
        out = np.full(len(keys), -1, dtype=np.int64)
        open_keys = np.arange(len(keys))
        for level, (alone, ranks) in enumerate(zip(self.levels, self.ranks)):
            spot = self._spots(keys[open_keys], level, len(alone))
            found = alone[spot]
            out[open_keys[found]] = ranks[spot[found]]
            open_keys = open_keys[~found]
        return out

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, -1 for keys that are not among them."""
        out = self._numbers(keys)
        if len(self.keys):
            out[self.keys[out] != keys] = -1
        return out


def align_texts(docs: DataFrame, definitions: tuple[bytes, bytes], id_col: str = "doc_id", text_col: str = "text", digest: bool = False) -> DataFrame:
    """Encode every whole text with both tokenizers and link tokens that end at the same byte.

    Returns the id, a ``row`` number, the numbers of tokens ``n_a`` and ``n_b``,
    ``groups`` and ``links``. Groups are written as ids, those of a group in
    order, like ``a1,a2|b1;a3|b2,b3``; with ``digest`` only their SHA-256 is
    kept. Each link is a pair of ids, as ``a * (size of b's vocabulary) + b``.
    Null and empty texts, and those that either tokenizer doesn't give back
    byte by byte, have no tokens and no links.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(definitions)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 40
        for batch in batches:
            aligner = _aligner(shared.value)
            for low, high, data, bounds in ts.slices(batch.column("text")):
                raw = data.tobytes()
                found = aligner.align([raw[a:b] for a, b in zip(bounds[:-1], bounds[1:])], digest)
                offsets = np.append(0, np.cumsum(found["n_links"])).astype(np.int32)
                links = pa.ListArray.from_arrays(pa.array(offsets), pa.array(found["links"].astype(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(low, high - low), pa.array(np.arange(number, number + high - low)), pa.array(found["n_a"]), pa.array(found["n_b"]), pa.array(found["groups"], pa.string()), links],
                    ["id", "row", "n_a", "n_b", "groups", "links"],
                )
                number += high - low

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {id_type}, row bigint, n_a bigint, n_b bigint, groups string, links array<int>").withColumnRenamed("id", id_col)


def _with_links(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Runs of rows with about ``LINKS_AT_ONCE`` links, the links, and how many each row has."""
    for batch in batches:
        ends, low = batch.column("links").offsets.to_numpy(), 0
        while low < len(batch):
            high = max(low + 1, int(np.searchsorted(ends, ends[low] + LINKS_AT_ONCE, side="right")) - 1)
            some = batch.slice(low, high - low)
            yield some.drop_columns(["links"]), some.column("links").flatten().to_numpy(zero_copy_only=False), np.diff(ends[low : high + 1])
            low = high


def _tallies(aligned: DataFrame) -> DataFrame:
    """Pairs and how often they are linked, summed within each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts = np.zeros(0, dtype=np.int32), np.zeros(0, dtype=np.int64)
        waiting: list[np.ndarray] = []

        def merged() -> tuple[np.ndarray, np.ndarray]:
            some, n = np.unique(np.concatenate([np.zeros(0, dtype=np.int32), *waiting]), return_counts=True)
            every, at = np.unique(np.concatenate([pairs, some]), return_inverse=True)
            return every, np.bincount(at, np.concatenate([counts, n]), len(every)).astype(np.int64)

        for _, links, _ in _with_links(batches):
            waiting.append(links)
            if sum(map(len, waiting)) > 4 * LINKS_AT_ONCE:
                pairs, counts = merged()
                waiting = []
        pairs, counts = merged()
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "n"])

    return aligned.select("links").mapInArrow(run, "pair int, n bigint")


def _dense_counts(tallies: DataFrame, numbers: PairNumbers, n_tallies: int) -> np.ndarray:
    """Add up the tallies in vectors with one place per pair, then the vectors as a tree."""
    size, spark = len(numbers.keys), tallies.sparkSession
    shared = spark.sparkContext.broadcast(numbers)
    parts = max(1, n_tallies // (2 * size))  # so that the vectors never take more room than the tallies

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = np.zeros(size, dtype=np.int64)
        for batch in batches:
            np.add.at(vector, shared.value.look_up(batch.column("pair").to_numpy()), batch.column("n").to_numpy())
        part = TaskContext.get().partitionId()
        for block, low in enumerate(range(0, size, COUNT_BLOCK)):
            yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([part]), pa.array([vector[low : low + COUNT_BLOCK].tobytes()])], ["block", "part", "counts"])

    def add(vectors: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(v.as_py(), dtype=np.int64) for v in vectors.column("counts"))
        return pa.table({"block": vectors.column("block")[:1], "part": vectors.column("part")[:1], "counts": pa.array([total.tobytes()])})

    schema = "block bigint, part bigint, counts binary"
    vectors = tallies.coalesce(parts).mapInArrow(count, schema)
    while parts > 1:
        parts = -(-parts // TREE_WIDTH)
        vectors = vectors.withColumn("part", F.pmod("part", F.lit(parts))).groupBy("block", "part").applyInArrow(add, schema)
    blocks = vectors.orderBy("block").select("counts").toArrow().column("counts")
    return np.frombuffer(b"".join(b.as_py() for b in blocks), dtype=np.int64)


def link_strengths(aligned: DataFrame, tables: str, width: int, most_pairs: int = MOST_PAIRS) -> DataFrame:
    """Weigh the links of every text by how often their pairs are linked in all texts.

    ``aligned`` is what :func:`align_texts` returns, as a written table, and
    ``width`` the size of the second vocabulary. Adds ``n_links``, ``n_best``
    (links whose pair is linked most often of all pairs with that second id,
    ties included) and ``count_sum`` (the links' counts, added up) in place of
    ``links``. Up to ``most_pairs`` distinct pairs, all tasks get the counts;
    with more, links and counts are joined.
    """
    spark = aligned.sparkSession
    _tallies(aligned).write.parquet(f"{tables}/tallies")
    tallies = spark.read.parquet(f"{tables}/tallies")
    tallies.select("pair").distinct().write.parquet(f"{tables}/pairs")
    distinct = spark.read.parquet(f"{tables}/pairs")
    if distinct.count() > most_pairs:
        return _joined_strengths(aligned, tallies, width)
    numbers = PairNumbers(distinct.toArrow().column("pair").to_numpy().astype(np.int64))
    counts = _dense_counts(tallies, numbers, tallies.count()) if len(numbers.keys) else np.zeros(0, dtype=np.int64)
    best = np.zeros(width, dtype=np.int64)
    np.maximum.at(best, numbers.keys % width, counts)
    shared = spark.sparkContext.broadcast((numbers, counts, best))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, counts, best = shared.value
        for rows, pairs, n in _with_links(batches):
            found = counts[numbers.look_up(pairs)]
            first = np.append(0, np.cumsum(n))
            sums = (ts.sums_by_text(v, first) for v in (found == best[pairs % width], found))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(n.astype(np.int64)), *map(pa.array, sums)], [*rows.schema.names, "n_links", "n_best", "count_sum"])

    kept = aligned.drop("links")._jdf.schema().toDDL()
    return aligned.mapInArrow(run, f"{kept}, n_links bigint, n_best bigint, count_sum bigint")


def _joined_strengths(aligned: DataFrame, tallies: DataFrame, width: int) -> DataFrame:
    """The same by joins, for more pairs than a task should hold."""
    counts = tallies.groupBy("pair").agg(F.sum("n").alias("n"))
    best = counts.groupBy((F.col("pair") % width).alias("b")).agg(F.max("n").alias("best"))
    counts = counts.withColumn("b", F.col("pair") % width).join(best, "b").select("pair", "n", (F.col("n") == F.col("best")).cast("bigint").alias("is_best"))
    links = aligned.select("row", F.explode("links").alias("pair")).groupBy("row", "pair").agg(F.count("*").alias("links")).join(counts, "pair")
    sums = links.groupBy("row").agg(*[F.sum(x).alias(y) for x, y in (("links", "n_links"), (F.col("links") * F.col("is_best"), "n_best"), (F.col("links") * F.col("n"), "count_sum"))])
    zero = {c: 0 for c in ("n_links", "n_best", "count_sum")}
    return aligned.drop("links").join(sums, "row", "left").fillna(zero)


def document_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How a byte-level and a piece tokenizer line up on every document, weighed by all documents."""
    definitions = read_tokenizers()
    tables = new_run_dir(spark, "alignment")
    align_texts(read_source(spark, tables_dir, "documents"), definitions, digest=True).write.parquet(f"{tables}/aligned")
    width = sentencepiece.SentencePieceProcessor(model_proto=definitions[1]).vocab_size()
    found = link_strengths(spark.read.parquet(f"{tables}/aligned"), tables, width)
    # A token of each ends wherever a group does, so there are as many groups as links.
    return found.select("doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))
