"""Whiten embeddings: project them on the leading principal components, each scaled to variance one.

The covariance matrix is never formed. The eigenpair solver asks for its products with a
few vectors at a time, and each product is one pass over the stored vectors, in which every
task centres its vectors before it multiplies. Only sums of fixed size reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.eigenpairs import EPSILON, leading_eigenpairs
from courtside.llm.words import with_fields
from courtside.session import written

_PACK_VALUES = 1 << 19


@dataclass
class Whitening:
    """What the fit found: mean, unit components as columns with their variances, the total variance and the number of vectors.

    ``identity_error`` is the largest absolute entry of the whitened vectors' covariance minus the identity.
    """

    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    n: int
    identity_error: float

    @property
    def projection(self) -> np.ndarray:
        return self.components / np.sqrt(self.variances)


def _matrix(column: pa.Array) -> np.ndarray:
    """A list column without nulls, whose lists are equally long, as one row per list."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def finite_vectors(rows: DataFrame) -> DataFrame:
    """The rows of ``rows(id, vector)`` whose vector is not null or empty, has only finite entries and has the most common length."""
    whole = F.forall("vector", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    good = rows.filter(F.coalesce(whole & (F.size("vector") > 0), F.lit(False)))
    common = good.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return good.filter(F.size("vector") == (common.length if common else 0))


def _summed(blocks: DataFrame, part: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The sum over all stored vectors of what ``part`` returns for a block of them: ``size`` numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            for width, block in zip(batch.column(0).to_pylist(), batch.column(1)):
                total += part(np.frombuffer(block.as_buffer()).reshape(-1, width)).reshape(-1)
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array(total)], ["slot", "value"])

    out = np.zeros(size)
    for slot, value in blocks.mapInArrow(run, "slot int, value double").groupBy("slot").agg(F.sum("value")).collect():  # fixed size
        out[slot] = value
    return out


def fit(vectors: DataFrame, count: int = 8) -> Whitening:
    """Fit ``count`` components on all of ``vectors(vector)``, equally long finite vectors.

    Fewer come back if the vectors have fewer dimensions, or vary in fewer: a component whose variance is zero
    but for rounding has no whitened values. An empty table gives none.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                matrix = _matrix(batch.column(0)).astype(float)
                rows = max(1, _PACK_VALUES // matrix.shape[1])
                blocks = [matrix[i : i + rows].tobytes() for i in range(0, len(matrix), rows)]
                yield pa.RecordBatch.from_arrays([pa.array([matrix.shape[1]] * len(blocks), pa.int32()), pa.array(blocks, pa.binary())], ["width", "block"])

    blocks = written(vectors.select("vector").mapInArrow(pack, "width int, block binary"), "vectors")
    first = blocks.select("width").first()
    if first is None:
        return Whitening(np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0, 0, 0.0)
    size = first.width
    sums = _summed(blocks, lambda x: np.append(x.sum(axis=0), len(x)), size + 1)
    n, mean = int(sums[-1]), sums[:-1] / sums[-1]
    mean = mean + _summed(blocks, lambda x: (x - mean).sum(axis=0), size) / n  # what rounding took from the first sums
    total = float(_summed(blocks, lambda x: np.square(x - mean).sum(), 1)[0]) / n

    def product(q: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ q)

        return _summed(blocks, part, q.size).reshape(q.shape) / n

    variances, components = leading_eigenpairs(product, size, count)
    some = variances > 64 * size * EPSILON * max(total, EPSILON * float(np.abs(mean).max()) ** 2)
    out = Whitening(mean, components[:, some], variances[some], total, n, 0.0)
    if some.any():
        out.identity_error = float(np.abs(out.projection.T @ product(out.projection) - np.eye(some.sum())).max())
    return out


def whitened(rows: DataFrame, found: Whitening) -> DataFrame:
    """``(id, whitened)`` for ``rows(id, vector)``: each vector's coordinates on the components, one after the other."""
    mean, projection = found.mean, found.projection

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                out = (_matrix(batch.column(1)) - mean) @ projection
                offsets = pa.array(np.arange(len(out) + 1, dtype=np.int32) * out.shape[1])
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(offsets, out.reshape(-1))], ["id", "whitened"])

    return rows.select("id", "vector").mapInArrow(run, with_fields(rows, ["id"], "whitened array<double>"))
