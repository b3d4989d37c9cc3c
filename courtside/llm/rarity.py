"""How common hashed tokens are in a corpus, in a table of fixed size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BUCKETS = 1 << 20
_PARTS = 64


def bucket_counts(rows: DataFrame, tokens: Callable[[pa.RecordBatch], Iterator[np.ndarray]]) -> np.ndarray:
    """Occurrences over all rows of the tokens in each of ``BUCKETS`` hash buckets.

    Counts of distinct tokens that share a bucket add up, so a token is never
    counted as rarer than it is. Tasks send one table each, whatever their input;
    the sum of all tables is the only thing that reaches the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for hashes in tokens(batch):
                total += np.bincount((hashes & np.uint64(BUCKETS - 1)).astype(np.int64), minlength=BUCKETS)
        if total.any():
            parts = [p.astype(np.uint32 if total.max() < 1 << 32 else np.uint64).tobytes() for p in np.split(total, _PARTS)]
            yield pa.RecordBatch.from_arrays([pa.array(range(_PARTS), pa.int32()), pa.array(parts, pa.binary())], ["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, part = np.zeros(BUCKETS // _PARTS, np.uint64), None
        for batch in batches:
            part = batch.column("part")[0].as_py() if batch.num_rows else part
            for counts in batch.column("counts"):
                data = counts.as_buffer()
                total += np.frombuffer(data, np.uint32 if data.size == 4 * len(total) else np.uint64)
        yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([total.tobytes()], pa.binary())], ["part", "counts"])

    schema = "part int, counts binary"
    out = np.zeros((_PARTS, BUCKETS // _PARTS), np.uint64)
    for part, counts in rows.mapInArrow(count, schema).groupBy("part").applyInArrow(add, schema).collect():  # fixed size
        out[part] = np.frombuffer(counts, np.uint64)
    return out.reshape(-1)


def rarest_first(tokens: np.ndarray, first: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each group's distinct tokens by rarity, in an order that is the same in all groups, and where each group's begin."""
    rarity = np.log2(counts[tokens & np.uint64(BUCKETS - 1)].astype(np.float32) + 1) * 4
    group = np.repeat(np.arange(len(first) - 1, dtype=np.uint64), np.diff(first))
    order = np.argsort((group << np.uint64(40)) | (rarity.astype(np.uint64) << np.uint64(32)) | (tokens >> np.uint64(32)))
    out, group = tokens[order], group[order]
    keep = np.ones(len(out), bool)
    keep[1:] = (out[1:] != out[:-1]) | (group[1:] != group[:-1])
    return out[keep], np.concatenate([[0], np.cumsum(keep)])[first]


def prefixes(tokens: np.ndarray, first: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The start of each rarity-ordered set, by which sets of this Jaccard similarity must meet.

    Returns the tokens, where each set's begin, and how many tokens of its set lie
    from a token on. Similar sets of sizes ``m`` and ``n`` share ``s / (1 + s) * (m + n)``
    tokens at least. The first one that they share has all the others after it, so in
    both sets at least that many tokens lie from it on.
    """
    sizes, percent = np.diff(first), round(similarity * 100)
    keep = np.where(sizes > 0, sizes - -(-percent * sizes // 100) + 1, 0)
    begin = np.concatenate([[0], np.cumsum(keep)])
    rank = np.arange(begin[-1]) - np.repeat(begin[:-1], keep)
    return tokens[np.repeat(first[:-1], keep) + rank], begin, np.repeat(sizes, keep) - rank
