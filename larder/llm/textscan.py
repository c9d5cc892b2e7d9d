"""Vectorised scanning of whole text columns inside Spark tasks.

A text column arrives in a task as Arrow batches. The functions here work on
the UTF-8 bytes of many texts at once: they find the words of every text, give
each word a 64-bit hash and roll word hashes into n-gram hashes, all as numpy
operations without a Python step per word. Batches are cut into slices of about
``SLICE_BYTES`` so that memory stays bounded; only a single text longer than
that makes a longer slice.

Word rules are given as tables over the 256 byte values. Every byte of a
character outside ASCII is 0x80 or above, so a rule that treats all such
characters alike can be applied bytewise.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18
SLICE_TEXTS = 1 << 16

_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_GRAM = np.uint64(0xD6E8FEB86659FD93)
_BYTE_VALUES = np.random.default_rng(20240101).integers(1, 1 << 63, 256, dtype=np.uint64)


def byte_table(*ranges: tuple[int, int]) -> np.ndarray:
    """True for every byte value inside one of the inclusive ranges."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Words cut at ASCII white space only.
SPACED_WORDS = ~byte_table((0x09, 0x0D), (0x20, 0x20))
#: Letters, digits and everything outside ASCII; punctuation and space cut words.
ALNUM_WORDS = byte_table((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that near inputs get unrelated outputs."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


class _Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, SLICE_BYTES + 1)
            for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self.up[:n], self.down[:n]


_powers = _Powers()


@dataclass
class Words:
    """The words of one slice of texts.

    ``starts`` and ``ends`` are byte positions in ``data`` (end exclusive);
    ``first[i]:first[i + 1]`` are the words of text ``i``.
    """

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of texts of about ``size`` bytes, ``SLICE_TEXTS`` at most.

    Yields (first text, last text exclusive, bytes, byte bounds of each text);
    a null text counts as empty.
    """
    column = pc.fill_null(column, "")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, values = column.buffers()
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(offsets, dtype=width)[column.offset : column.offset + n + 1].astype(np.int64)
    data = np.frombuffer(values, dtype=np.uint8) if values is not None else np.zeros(0, dtype=np.uint8)
    low = 0
    while low < n:
        high = int(np.searchsorted(offsets, offsets[low] + size, side="right")) - 1
        high = min(n, max(high, low + 1), low + SLICE_TEXTS)
        yield low, high, data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]
        low = high


def find_words(data: np.ndarray, bounds: np.ndarray, rule: np.ndarray, lower: bool = False) -> Words:
    """Words are maximal runs of bytes for which ``rule`` holds, within one text."""
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = rule[data]
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    stops = inside[:-1] & ~inside[1:]
    cuts = bounds[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    begins[cuts] = inside[cuts]
    stops[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(begins)
    ends = np.flatnonzero(stops) + 1
    return Words(_LOWER[data] if lower else data, bounds, starts, ends, np.searchsorted(starts, bounds))


def lowered(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return _LOWER[data]


def span_sums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A polynomial of the bytes of each span, equal for equal bytes wherever they stand."""
    up, down = _powers.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:-1], out=sums[1:])
    return (sums[ends] - sums[starts]) * down[starts]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of each byte span."""
    return mix(span_sums(data, starts, ends) + (ends - starts).astype(np.uint64))


def word_hashes(words: Words) -> np.ndarray:
    return span_hashes(words.data, words.starts, words.ends)


def gram_sums(hashes: np.ndarray, n: int) -> np.ndarray:
    """Rolling hash of every n consecutive words, by the position of the first.

    Windows that cross from one text into the next are included; use
    :func:`whole_grams` to leave them out.
    """
    count = max(0, len(hashes) - n + 1)
    rolled = hashes[:count].copy()
    for step in range(1, n):
        rolled *= _GRAM
        rolled += hashes[step : step + count]
    return rolled


def whole_grams(words: Words, n: int) -> np.ndarray:
    """True where the n words from a position all belong to one text."""
    total = len(words.starts)
    count = max(0, total - n + 1)
    whole = np.ones(total, dtype=bool)
    for back in range(1, n):
        cut = words.first[1:] - back
        whole[cut[(cut >= words.first[:-1])]] = False
    return whole[:count]


def equal_to_another(keys: np.ndarray) -> np.ndarray:
    """True for every value that occurs more than once."""
    ordered = np.sort(keys)
    twins = ordered[1:][ordered[1:] == ordered[:-1]]
    marked = np.zeros(len(keys), dtype=bool)
    if len(twins):
        seen = np.zeros(1 << 16, dtype=bool)
        seen[(twins & np.uint64(0xFFFF)).astype(np.int64)] = True
        maybe = np.flatnonzero(seen[(keys & np.uint64(0xFFFF)).astype(np.int64)])
        at = np.searchsorted(twins, keys[maybe])
        marked[maybe] = twins[np.minimum(at, len(twins) - 1)] == keys[maybe]
    return marked


def sums_by_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of the words' values for each text."""
    total = np.zeros(len(values) + 1, dtype=np.int64)
    np.cumsum(values, out=total[1:])
    return total[first[1:]] - total[first[:-1]]
