"""Whiten embeddings along their leading principal components.

The covariance is summed over all vectors in tasks; only that matrix, whose
size depends on the vectors' length alone, reaches the driver. There its
leading eigenvalues are found one by one by spectrum slicing: the signs of an
LDLᵀ factorisation of the matrix less a shift count the eigenvalues above that
shift, so halving an interval isolates the k-th one. Rayleigh quotient
iteration then sharpens it to double precision, and two more counts prove that
it is the k-th.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType


class UnequalVectors(ValueError):
    """The vectors differ in length."""


def is_finite_vector(column: str) -> Column:
    """True for a vector without null, infinite or undefined entries."""
    finite = F.forall(column, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    return F.coalesce(finite, F.lit(False))


def matrix_of(column: pa.Array) -> np.ndarray:
    """Rows of an Arrow list column as a matrix; nulls must have been removed."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = np.diff(column.offsets.to_numpy())
    if len(sizes) and (sizes != sizes[0]).any():
        raise UnequalVectors("all vectors must have the same length")
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def sum_over_rows(vectors: DataFrame, column: str, compute: Callable[[np.ndarray], np.ndarray]) -> np.ndarray | None:
    """Sum of ``compute`` over all batches of vectors: a matrix, or None without vectors.

    Every task sends one partial matrix, row by row, and each of its rows is
    summed by the task it is dealt to.
    """
    row_type = StructType([StructField("at", LongType()), StructField("sums", ArrayType(DoubleType()))])

    def emit(total: dict[int, np.ndarray]) -> pa.RecordBatch:
        sums = pa.array([row.tolist() for row in total.values()], pa.list_(pa.float64()))
        return pa.RecordBatch.from_arrays([pa.array(list(total), pa.int64()), sums], names=row_type.names)

    def add(total: dict[int, np.ndarray], rows: Iterable[tuple[int, np.ndarray]]) -> None:
        for at, row in rows:
            if at in total and len(total[at]) != len(row):
                raise UnequalVectors("all vectors must have the same length")
            total[at] = total[at] + row if at in total else row

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            if batch.num_rows:
                add(total, enumerate(compute(matrix_of(batch.column(0)))))
        if total:
            yield emit(total)

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            add(total, zip(batch.column(0).to_pylist(), rows_of(batch.column(1))))
        if total:
            yield emit(total)

    parts = vectors.select(column).mapInArrow(partial, row_type)
    rows = parts.repartition("at").mapInArrow(combine, row_type).collect()
    return np.array([row.sums for row in sorted(rows, key=lambda row: row.at)]) if rows else None


def rows_of(column: pa.Array) -> Iterator[np.ndarray]:
    """Each list of an Arrow column as a vector."""
    values, offsets = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
    return (values[start:end] for start, end in zip(offsets, offsets[1:]))


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix are greater than ``shift``.

    ``matrix - shift`` is factorised as LDLᵀ with complete pivoting by blocks
    of one or two rows (Bunch and Parlett); D has as many positive eigenvalues
    as the shifted matrix.
    """
    rest = matrix - shift * np.eye(len(matrix))
    threshold, positive = (1 + np.sqrt(17)) / 8, 0
    while len(rest):
        magnitude = np.abs(rest)
        i = int(np.argmax(np.diagonal(magnitude)))
        r, s = np.unravel_index(np.argmax(magnitude), rest.shape)
        if magnitude[r, s] == 0:
            break
        if magnitude[i, i] >= threshold * magnitude[r, s]:
            chosen = [i]
            positive += int(rest[i, i] > 0)
        else:
            # Such a block has one positive and one negative eigenvalue.
            chosen = [int(r), int(s)]
            positive += 1
        others = np.delete(np.arange(len(rest)), chosen)
        across = rest[np.ix_(others, chosen)]
        rest = rest[np.ix_(others, others)] - across @ np.linalg.solve(rest[np.ix_(chosen, chosen)], across.T)
        rest = (rest + rest.T) / 2
    return positive


def _refine(matrix: np.ndarray, shift: float, found: np.ndarray, start: np.ndarray, scale: float) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from ``shift``, kept at right angles to the vectors already found."""

    def normed(vector: np.ndarray) -> np.ndarray:
        for _ in range(2):
            vector = vector - found.T @ (found @ vector)
        return vector / np.linalg.norm(vector)

    identity, vector, value = np.eye(len(matrix)), normed(start), shift
    for step in range(60):
        try:
            solved = np.linalg.solve(matrix - value * identity, vector)
        except np.linalg.LinAlgError:
            solved = np.linalg.solve(matrix - (value + scale * 1e-15) * identity, vector)
        vector = normed(solved)
        # Two steps with the fixed shift turn the vector towards the nearest eigenvalue.
        if step >= 2:
            value = float(vector @ matrix @ vector)
            if np.linalg.norm(matrix @ vector - value * vector) <= scale * 1e-14:
                break
    return value, vector


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as rows."""
    size = len(matrix)
    scale = float(np.abs(matrix).sum(axis=1).max()) or 1.0
    least = scale * 1e-13
    values, vectors = np.empty(0), np.empty((0, size))
    starts = np.random.default_rng(7).normal(size=(size, size))
    for k in range(1, min(count, size) + 1):
        low, high = -scale * (1 + 1e-9) - least, scale * (1 + 1e-9) + least
        above_low, above_high = size, 0
        while True:
            middle = (low + high) / 2
            above = count_above(matrix, middle)
            if above >= k:
                low, above_low = middle, above
            else:
                high, above_high = middle, above
            alone = above_low == k and above_high == k - 1
            # Eigenvalues nearer to each other than rounding stay together; their vectors are kept apart instead.
            if not alone and high - low > least:
                continue
            value, vector = _refine(matrix, (low + high) / 2, vectors, starts[k - 1], scale)
            certain = count_above(matrix, value - least) >= k > count_above(matrix, value + least)
            if certain or high - low <= least:
                break
        values, vectors = np.append(values, value), np.vstack([vectors, vector])
    return values, vectors


@dataclass
class Whitening:
    """A fitted whitening: ``n`` vectors with sums ``sums``, and the components that vary."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    variance: float

    @property
    def explained(self) -> np.ndarray:
        """Each component's share of the total variance."""
        return self.values / self.variance

    def apply(self, matrix: np.ndarray) -> np.ndarray:
        return (matrix - self.sums / self.n) @ self.vectors.T / np.sqrt(self.values)


def fit_whitening(vectors: DataFrame, column: str, components: int = 8) -> Whitening | None:
    """Find the leading components of all vectors of ``column``; None without vectors.

    The vectors may not hold nulls and must be of one length. They are centred
    before they are multiplied, so a large common offset costs no precision.
    Components without variance are left out.
    """
    totals = sum_over_rows(vectors, column, lambda m: np.append(m.sum(axis=0), len(m))[None, :])
    if totals is None:
        return None
    n, sums = int(totals[0, -1]), totals[0, :-1]
    mean = sums / n

    def scatter(matrix: np.ndarray) -> np.ndarray:
        centred = matrix - mean
        return centred.T @ centred

    covariance = sum_over_rows(vectors, column, scatter)
    if covariance is None or not covariance.size:
        return None
    covariance = (covariance + covariance.T) / (2 * n)
    values, found = leading_eigenpairs(covariance, components)
    variance = float(np.trace(covariance))
    varied = values > variance * 1e-12
    return Whitening(n, sums, values[varied], found[varied], variance)


def whiten(vectors: DataFrame, column: str, model: Whitening, whitened: str = "whitened") -> DataFrame:
    """Append each vector's whitened coordinates, one for each component; every row is kept.

    A column already named like the new one is replaced.
    """
    kept = [field for field in vectors.schema.fields if field.name.lower() != whitened.lower()]
    names = [field.name for field in kept]
    out = StructType([*kept, StructField(whitened, ArrayType(DoubleType()))])
    shared = vectors.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                result = shared.value.apply(matrix_of(batch.column(0)))
                lists = pa.array(result.tolist(), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([*batch.columns[1:], lists], names=out.names)

    return vectors.select(F.col(column).alias("_vector"), *names).mapInArrow(run, out)


def identity_error(whitened: DataFrame, column: str = "whitened") -> float | None:
    """How far the covariance of whitened vectors is from the identity: the largest difference of an entry."""
    totals = sum_over_rows(whitened, column, lambda m: np.append(m.sum(axis=0), len(m))[None, :])
    if totals is None:
        return None
    n, mean = totals[0, -1], totals[0, :-1] / totals[0, -1]
    covariance = sum_over_rows(whitened, column, lambda m: (m - mean).T @ (m - mean)) / n
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0.0))
