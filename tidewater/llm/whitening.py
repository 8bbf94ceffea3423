"""Whitening of embeddings along their leading principal components.

The covariance matrix is never built. Each pass over the vectors multiplies it
with a thin block of directions, inside the tasks. A Chebyshev polynomial of the
covariance, applied by recurrence, damps the components that are not wanted;
an orthonormal basis of what remains and a small eigenproblem in it (Rayleigh-Ritz)
give the components. This is repeated until the residuals certify them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.shared import stored

TOLERANCE = 1e-13               # largest residual of a component, relative to the largest variance
DEGREE = 8                      # of the polynomial between two Rayleigh-Ritz steps
SPARE = 4                       # directions in the block for each wanted one
PATIENCE = 10                   # polynomials after which a block that isn't certified is doubled
TO_DRIVER = 64 << 20            # bytes of partial sums that the driver adds up itself


class Whitening(NamedTuple):
    """A fitted transform: counts, exact ``sums`` per dimension (of whole numbers), unit
    ``components`` as rows, their ``variances`` and the ``total_variance`` of all dimensions."""
    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def apply(self, rows: np.ndarray) -> np.ndarray:
        return _centred(rows, self.sums, self.n) @ (self.components.T / np.sqrt(self.variances))


def usable(vector: str) -> Column:
    """Whether a vector is there, not empty, and holds only finite numbers."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: F.coalesce(
        ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")), F.lit(False))), F.lit(False))


def _rows(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _centred(rows: np.ndarray, sums: np.ndarray, n: int) -> np.ndarray:
    """Rows less their mean, whose whole part is taken off first so that large offsets cost no digits."""
    whole = sums // n
    return (rows - whole) - (sums - n * whole) / n


def _total(df: DataFrame, part: Callable[[pa.Array], np.ndarray], like: np.ndarray) -> np.ndarray:
    """The sum over all batches of ``part`` of the first column, an array shaped like ``like``."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros_like(like)
        for batch in batches:
            if batch.num_rows:
                total += part(batch.column(0))
        yield pa.RecordBatch.from_pydict({"total": [total.tobytes()]})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros_like(like)
        for batch in batches:
            for one in batch.column(0).to_pylist():
                total += np.frombuffer(one, like.dtype).reshape(like.shape)
        yield pa.RecordBatch.from_pydict({"total": [total.tobytes()]})

    sums = df.mapInArrow(add, "total binary")
    tasks = df.rdd.getNumPartitions() if like.nbytes > 1 << 16 else 1
    if tasks * like.nbytes > TO_DRIVER:
        sums = sums.repartition(isqrt(tasks)).mapInArrow(merge, "total binary")
    total = np.zeros_like(like)
    for row in sums.toLocalIterator():
        total += np.frombuffer(row[0], like.dtype).reshape(like.shape)
    return total


def _blocks(vectors: DataFrame, sums: np.ndarray, n: int) -> DataFrame:
    """The centred vectors as binary blocks of doubles, kept for all passes."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_pydict({"block": [_centred(_rows(batch.column(0), len(sums)), sums, n).astype("<f8").tobytes()]})
    return stored(vectors.mapInArrow(pack, "block binary"), "centred-vectors")


def fit_whitening(vectors: DataFrame, vector: str = "vector", components: int = 8) -> Whitening:
    """Fit the transform to all vectors of a table.

    Vectors that are NULL, empty, or hold NULL or non-finite numbers don't count, nor
    do those of another length than most have. Sums of whole numbers are exact.
    Directions without variance are left out, so a constant or empty table has no components.
    """
    vectors = vectors.filter(usable(vector)).select(vector)
    common = vectors.groupBy(F.size(vector).alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    if common is None:
        return Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    size, n = common
    vectors = vectors.filter(F.size(vector) == size)
    whole = vectors.schema[0].dataType.elementType.typeName() in ("byte", "short", "integer", "long")
    sums = _total(vectors, lambda c: _rows(c, size).sum(axis=0, dtype="i8" if whole else "f8"), np.zeros(size, "i8" if whole else "f8"))
    blocks = _blocks(vectors, sums, n)

    def times(directions: np.ndarray) -> np.ndarray:
        """The covariance matrix times some directions, and the total variance: one pass."""
        def part(column: pa.Array) -> np.ndarray:
            total = np.zeros((size + 1, directions.shape[1]))
            for block in column:
                rows = np.frombuffer(block.as_buffer(), "<f8").reshape(-1, size)
                total[:size] += rows.T @ (rows @ directions)
                total[size] += np.einsum("ij,ij->", rows, rows)
            return total
        return _total(blocks, part, np.zeros((size + 1, directions.shape[1]))) / n

    rng = np.random.default_rng(0)
    width, tries = min(size, SPARE * components), 0
    block = np.linalg.qr(rng.standard_normal((size, width)))[0]
    while True:
        *image, trace = times(block)
        image = np.array(image)
        values, turn = np.linalg.eigh(block.T @ image)
        values, block, image = values[::-1], block @ turn[:, ::-1], image @ turn[:, ::-1]
        wanted = slice(0, components)
        residual = np.linalg.norm(image[:, wanted] - block[:, wanted] * values[wanted], axis=0).max()
        if residual <= TOLERANCE * values[0] or width == size:
            kept = np.flatnonzero(values[wanted] > TOLERANCE * max(values[0], 0))
            return Whitening(n, sums, block.T[kept], values[kept], float(trace[0]))
        tries += 1
        if tries % PATIENCE == 0:
            width = min(size, 2 * width)
            block = np.linalg.qr(np.hstack([block, rng.standard_normal((size, width - block.shape[1]))]))[0]
            continue
        half = max(values[-1], TOLERANCE * values[0]) / 2                # damp variances from 0 to that of the last direction
        before, block = block, (image - half * block) / half
        for _ in range(DEGREE - 1):
            before, block = block, 2 * (times(block)[:size] - half * block) / half - before
        block = np.linalg.qr(block)[0]


def whitened(model: Whitening, vector: str = "vector") -> Column:
    """The vector's coordinates along the components, each with variance one over the fitted vectors.

    NULL for vectors that the fit would not have counted, and without components.
    """
    if not len(model.variances):
        return F.lit(None).cast("array<double>")

    @F.arrow_udf("array<double>")
    def coordinates(column: pa.Array) -> pa.Array:
        known = column.is_valid()
        rows = model.apply(_rows(column.filter(known), len(model.sums)))
        bounds = np.append(0, np.cumsum(known)) * rows.shape[1]
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(rows.ravel()), mask=column.is_null())

    fits = usable(vector) & (F.size(vector) == len(model.sums))
    return coordinates(F.when(fits, F.col(vector)))


def identity_error(vectors: DataFrame, model: Whitening, vector: str = "vector") -> float:
    """How far the covariance of the whitened vectors is from the identity: its largest absolute difference."""
    size = len(model.variances)
    if not size:
        return 0.0

    def part(column: pa.Array) -> np.ndarray:
        rows = np.hstack([_rows(column, size), np.ones((len(column), 1))])
        return rows.T @ rows
    coordinates = vectors.select(whitened(model, vector).alias("w")).filter("w is not null")
    total = _total(coordinates, part, np.zeros((size + 1, size + 1)))
    n, mean = total[-1, -1], total[-1, :-1] / total[-1, -1]
    return float(np.abs(total[:-1, :-1] / n - np.outer(mean, mean) - np.eye(size)).max())
