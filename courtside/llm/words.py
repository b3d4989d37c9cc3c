"""Words and word shingles of text columns, as numpy arrays of 64-bit hashes.

Texts are never split into Python strings. Word bounds come from a byte lookup
table, and a word's hash from running sums over the bytes, so the cost per byte
is a few nanoseconds and the same word has the same hash in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Texts are worked on in runs of about this many bytes; a longer text is a run of its own.
RUN_BYTES = 1 << 20

_BYTE = np.arange(256)
# Words are runs of bytes other than space, tab, newline, vertical tab, form feed and carriage return.
NOT_SPACE = ~np.isin(_BYTE, [32, 9, 10, 11, 12, 13])
# Words are runs of letters, digits and non-ASCII characters.
ALPHANUMERIC = (_BYTE >= 128) | np.isin(_BYTE, list(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"))

_BASE = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _CODES[np.where((_BYTE >= 65) & (_BYTE <= 90), _BYTE + 32, _BYTE)]


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(n, base, dtype=np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=np.uint64))
    return out[0], out[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread differences over all 64 bits (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


@dataclass
class Texts:
    """Consecutive texts of a column: ``bounds[i]:bounds[i + 1]`` are the bytes of text ``first + i``."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


def text_runs(column: pa.Array, run_bytes: int = RUN_BYTES) -> Iterator[Texts]:
    """The texts of a string column in runs of bounded size; null is the empty text."""
    column = column.fill_null("").cast(pa.large_binary())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    i = 0
    while i < len(column):
        j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + run_bytes, side="right")) - 1)
        j = min(j, len(column))
        yield Texts(i, data[bounds[i] : bounds[j]], bounds[i : j + 1] - bounds[i])
        i = j


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray = _CODES) -> np.ndarray:
    """A hash of each byte span ``data[start:end]``."""
    n = len(data)
    powers, inverse = _powers(1 << max(20, (n - 1).bit_length()))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(codes[data] * powers[:n], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


@dataclass
class Words:
    """Words of a run of texts; text ``i`` has words ``first[i]:first[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def words(texts: Texts, is_word: np.ndarray = NOT_SPACE, fold: bool = True, bounds: np.ndarray | None = None) -> Words:
    """Find and hash the words; ``fold`` treats A-Z as a-z. ``bounds`` may cut finer units than whole texts, such as lines."""
    data, bounds = texts.data, texts.bounds if bounds is None else bounds
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64))
    inside = is_word[data]
    before = np.zeros(n + 1, bool)
    before[1:] = inside
    after = before[1:].copy()
    before[bounds] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    after[:-1] = inside[1:]
    after[-1] = False
    after[bounds[bounds > 0] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    hashes = span_hashes(data, starts, ends, _FOLDED if fold else _CODES)
    return Words(starts, ends, hashes, np.searchsorted(starts, bounds))


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a text, and where each text's begin.

    A text with fewer words has its whole word sequence as its one shingle; a text
    without words has none.
    """
    h, counts = found.hashes, np.diff(found.first)
    step = np.uint64(_BASE)
    many = np.maximum(counts - size + 1, 0)
    first = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(np.where(counts == 0, 0, np.maximum(many, 1)), out=first[1:])
    out = np.zeros(first[-1], np.uint64)
    at = np.repeat(found.first[:-1] - first[:-1], np.diff(first)) + np.arange(first[-1])
    whole = np.repeat(counts >= size, np.diff(first))
    total = np.zeros(int(whole.sum()), np.uint64)
    for k in range(size):
        total = total * step + h[at[whole] + k]
    out[whole] = total
    for length in range(1, size):
        short = np.flatnonzero(counts == length)
        total = np.full(len(short), length, np.uint64)
        for k in range(length):
            total = total * step + h[found.first[short] + k]
        out[first[short]] = total
    return mix(out), first


def sorted_sets(values: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's values sorted and without repeats, and where each text's begin."""
    out = values.copy()
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a > 1:
            out[a:b].sort()
    keep = np.ones(len(out), bool)
    keep[1:] = out[1:] != out[:-1]
    keep[first[:-1][np.diff(first) > 0]] = True
    run = np.zeros(len(out) + 1, np.int64)
    np.cumsum(keep, out=run[1:])
    return out[keep], run[first]


def set_hashes(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One hash for each text's set of values; texts without values get 0."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(mix(values ^ np.uint64(0x5851F42D4C957F2D)), out=sums[1:])
    return mix(sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(np.uint64))


def list_array(values: np.ndarray, first: np.ndarray, kind: pa.DataType) -> pa.Array:
    """An Arrow list column from flat values and the start of each row's."""
    return pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(values, kind))


def with_fields(df: DataFrame, columns: list[str], added: str) -> StructType:
    """The schema of some columns of ``df`` followed by the ``added`` fields, given as in SQL."""
    return StructType([df.schema[c] for c in columns] + StructType.fromDDL(added).fields)
