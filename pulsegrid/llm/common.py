"""Helpers shared by the text operators: tables, checkpoints and byte-level views of texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pulsegrid.session import shared_root
from pulsegrid.sources.tables import table_path

# A batch handed to Python holds at most this many bytes, so that long texts
# never gather into one oversized batch.
ARROW_BATCH_BYTES = 4 << 20

# Rows are worked on together up to this many bytes of text; a longer text is
# worked on alone.
CHUNK_BYTES = 1 << 17

MULTIPLIER = 0x9E3779B97F4A7C15
MASK = (1 << 64) - 1


def read_documents(spark: SparkSession, root: str, name: str = "documents") -> DataFrame:
    """A table of texts, with the session ready for Python batches and checkpoints."""
    prepare(spark)
    return spark.read.parquet(table_path(root, name))


def prepare(spark: SparkSession) -> None:
    """Bound the batches sent to Python and make sure checkpoints have a shared folder."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(ARROW_BATCH_BYTES))
    shared_root(spark)


def struct_of(**types: str) -> StructType:
    """A struct type from names and simple type names, without needing a session."""
    out = StructType()
    for name, kind in types.items():
        out.add(name, kind)
    return out


def utf8_chunks(texts: pa.Array, most: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of rows as ``(first row, bytes, offsets)``; a null text counts as empty.

    ``offsets`` has one entry more than the run has rows and starts at 0.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + most, "right")) - 1)
        yield first, raw[ends[first] : ends[last]], ends[first : last + 1] - ends[first]
        first = last


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2^64 for i below n."""
    out = np.ones(max(n, 1), np.uint64)
    done = 1
    while done < n:
        step = np.uint64(pow(base, done, 1 << 64))
        out[done : 2 * done] = out[: min(done, n - done)] * step
        done *= 2
    return out


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (an invertible finaliser)."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class SpanHash:
    """Hashes of any byte spans of one buffer, from prefix sums of a polynomial."""

    _up = powers(MULTIPLIER, 1)
    _down = powers(pow(MULTIPLIER, -1, 1 << 64), 1)

    def __init__(self, data: np.ndarray):
        n = len(data) + 1
        if len(SpanHash._up) < n:
            SpanHash._up = powers(MULTIPLIER, n)
            SpanHash._down = powers(pow(MULTIPLIER, -1, 1 << 64), n)
        codes = mixed(np.arange(1, 257, dtype=np.uint64))
        self.sums = np.zeros(n, np.uint64)
        np.cumsum(codes[data] * SpanHash._up[: n - 1], out=self.sums[1:])

    def __call__(self, start, end) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * SpanHash._down[start])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` in each row's part; 0 for empty rows."""
    out = np.zeros(len(offsets) - 1, values.dtype if values.dtype.kind == "f" else np.int64)
    full = np.flatnonzero(np.diff(offsets))
    if len(full):
        out[full] = np.add.reduceat(values, offsets[full], dtype=out.dtype)
    return out


def word_hashes(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and, per row, where its words start in them.

    ``letters`` maps each byte to 0 if it separates words, else to the byte that
    it counts as. Words never cross rows.
    """
    codes = letters[data]
    inside = codes != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    row_starts = offsets[:-1][np.diff(offsets) > 0]
    begins[row_starts] = inside[row_starts]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    if len(SpanHash._up) < len(data) + 1:
        SpanHash(data)
    place = np.arange(len(data)) - np.repeat(starts, np.diff(np.r_[starts, len(data)])) if starts[0] == 0 else None
    if place is None:
        place = np.r_[np.zeros(starts[0], np.int64), np.arange(starts[0], len(data)) - np.repeat(starts, np.diff(np.r_[starts, len(data)]))]
    spread = np.r_[np.uint64(0), mixed(np.arange(1, 256, dtype=np.uint64))]
    return mixed(np.add.reduceat(spread[codes] * SpanHash._up[place], starts)), np.searchsorted(starts, offsets)


def gram_hashes(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words within a row, and the place of its first word."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.full(n, size, np.uint64)
    for i in range(size):
        total = total * np.uint64(MULTIPLIER) + words[i : i + n]
    row_ends = np.repeat(offsets[1:], np.diff(offsets))[:n]
    at = np.flatnonzero(row_ends - np.arange(n) >= size)
    return mixed(total)[at], at


def code_points(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points of UTF-8 bytes, and where each row's start in them. Broken sequences give some code point."""
    leads = (data & 0xC0) != 0x80
    ahead = np.r_[data, np.zeros(3, np.uint8)].astype(np.uint32)
    at = np.flatnonzero(leads)
    points = ahead[at]
    for least, size, bits in ((0xC0, 2, 0x1F), (0xE0, 3, 0x0F), (0xF0, 4, 0x07)):
        wide = np.flatnonzero(ahead[at] >= least)
        value = ahead[at[wide]] & bits
        for i in range(1, size):
            value = value << 6 | ahead[at[wide] + i] & 0x3F
        points[wide] = value
    return points, np.searchsorted(at, offsets)


def lower_table() -> np.ndarray:
    """Lower-case form of each code point below 2^16, where that is a single code point."""
    lower = (chr(i).lower() for i in range(1 << 16))
    return np.array([ord(c) if len(c) == 1 else i for i, c in enumerate(lower)], np.uint32)
