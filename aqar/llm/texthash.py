"""Hashes of words, shingles and byte windows of many texts at once, as NumPy array operations.

Texts are handled in chunks of a few MB, so a task's memory doesn't depend on
how many rows Arrow puts in a batch. A chunk's texts lie in one byte buffer with
a line feed after each. A prefix sum of ``value(byte) * BASE**position`` modulo
2**64 gives the hash of any stretch by one subtraction, whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

U = np.uint64
CHUNK_BYTES = 1 << 20
BASE = U(0x9E3779B97F4A7C15)
BASE_INVERSE = U(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
SPACE = np.zeros(256, bool)  # the white space that separates words: \x20 and \x09-\x0D
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)  # A-Z to a-z, every other byte as it is
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (one-to-one)."""
    x = (x ^ (x >> U(32))) * U(0xD6E8FEB86659FD93)
    x = (x ^ (x >> U(32))) * U(0xD6E8FEB86659FD93)
    return x ^ (x >> U(32))


BYTE_VALUES = mix(np.arange(1, 257, dtype=U) * U(0xA0761D6478BD642F))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (BASE, BASE_INVERSE):
        p = np.full(size, base, U)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


class Chunk:
    """Some texts in one buffer: ``data``, and ``start`` and ``end`` of each text in it."""

    def __init__(self, texts: list[bytes]):
        self.data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
        size = np.fromiter(map(len, texts), np.int64, len(texts))
        self.end = np.cumsum(size + 1) - 1
        self.start = self.end - size

    def sums(self, lower: bool = False) -> np.ndarray:
        """Prefix sums of the buffer, for ``stretch``."""
        data = LOWER[self.data] if lower else self.data
        power, _ = _powers(1 << max(21, int(len(data)).bit_length()))
        out = np.zeros(len(data) + 1, U)
        np.cumsum(BYTE_VALUES[data] * power[:len(data)], out=out[1:])
        return out

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every word, and the number of the first word of each text (one more at the end)."""
        gap = np.empty(len(self.data) + 1, bool)
        gap[0], gap[1:] = True, SPACE[self.data]
        edge = np.flatnonzero(gap[1:] != gap[:-1])
        begin, end = edge[::2], edge[1::2]
        return begin, end, np.append(np.searchsorted(begin, self.start), len(begin))


def stretch(sums: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the bytes from begin up to end, the same wherever they stand."""
    _, inverse = _powers(1 << max(21, int(len(sums) - 1).bit_length()))
    return mix((sums[end] - sums[begin]) * inverse[begin] + (end - begin).astype(U))


def stretches(sums: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes from each place on, as ``stretch`` gives it."""
    _, inverse = _powers(1 << max(21, int(len(sums) - 1).bit_length()))
    return mix((sums[size:] - sums[:-size]) * inverse[:max(0, len(sums) - size)] + U(size))


def windows(names: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive names; shorter by size - 1 than the input."""
    if len(names) < size:
        return np.zeros(0, U)
    power, inverse = _powers(1 << max(21, int(len(names)).bit_length()))
    sums = np.zeros(len(names) + 1, U)
    np.cumsum(names * power[:len(names)], out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * inverse[:len(names) - size + 1])


NO_ID = -(1 << 63)


def with_whole_ids(rows: DataFrame) -> DataFrame:
    """NULL ids as NO_ID: pandas turns a column with missing numbers into floats, which alter large ids."""
    return rows.withColumn("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)))


def with_missing_ids(rows: DataFrame) -> DataFrame:
    """NO_ID as NULL again."""
    return rows.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def chunks(texts, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, Chunk]]:
    """Consecutive texts (None as empty) by about ``limit`` bytes: first and last position, and their chunk."""
    part: list[bytes] = []
    first = size = 0
    for i, t in enumerate(texts):
        part.append(t.encode("utf-8", "surrogatepass") if isinstance(t, str) else bytes(t or b""))
        size += len(part[-1]) + 1
        if size >= limit:
            yield first, i + 1, Chunk(part)
            part, first, size = [], i + 1, 0
    if part:
        yield first, first + len(part), Chunk(part)
