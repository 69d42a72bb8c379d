"""Whitening of embeddings: uncorrelated components of equal variance, widest first.

The covariance is added up from centred vectors on the executors.  On the driver, that
one matrix is made tridiagonal by Householder reflections; the leading eigenvalues are
enclosed by bisection, counting signs in Sturm sequences; inverse iteration gives their
vectors.  Every vector is then projected on them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

#: Eigenvalues closer than this share of the matrix's norm get vectors made orthogonal to each other.
CLUSTER_GAP = 1e-3
INVERSE_ITERATIONS = 4


class Whitening(NamedTuple):
    """What was fitted; ``components`` has one column for each eigenvalue."""

    count: int
    sums: list  # exact for integers
    mean: np.ndarray
    eigenvalues: np.ndarray
    components: np.ndarray
    trace: float


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, off-diagonal and Householder vectors of a symmetric matrix's tridiagonal form."""
    rest, off, reflectors = matrix.astype(float), [], []
    diagonal = [rest[0, 0]]
    while len(rest) > 1:
        column, rest = rest[1:, 0].copy(), rest[1:, 1:]
        below = -math.copysign(np.linalg.norm(column), column[0]) if len(column) > 1 else column[0]
        column[0] -= below
        size = np.linalg.norm(column)
        v = column / size if size else column
        w = 2 * (rest @ v)
        w -= (v @ w) * v
        rest = rest - np.outer(v, w) - np.outer(w, v)
        off.append(below)
        reflectors.append(v)
        diagonal.append(rest[0, 0])
    return np.array(diagonal), np.array(off), reflectors


def _smaller(diagonal: np.ndarray, off: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie below each limit: the negative terms of its Sturm sequence."""
    least = np.finfo(float).tiny / np.finfo(float).eps
    term = diagonal[0] - limits
    found = (term < 0).astype(int)
    for a, b in zip(diagonal[1:], off):
        term = np.where(np.abs(term) < least, -least, term)
        term = a - limits - b * (b / term)
        found += term < 0
    return found


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, most: int) -> np.ndarray:
    """The largest eigenvalues of a tridiagonal matrix, each narrowed down to one double."""
    reach = np.zeros(len(diagonal))
    reach[:-1] += np.abs(off)
    reach[1:] += np.abs(off)
    place = len(diagonal) - 1 - np.arange(min(most, len(diagonal)))
    low, high = (np.full(len(place), x) for x in ((diagonal - reach).min(), (diagonal + reach).max()))
    while True:
        middle = low + (high - low) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        above = _smaller(diagonal, off, middle) <= place
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def _solve(diagonal: np.ndarray, off: np.ndarray, right: np.ndarray, least: float) -> np.ndarray:
    """Solve a tridiagonal system by elimination with row exchanges; tiny pivots count as ``least``."""
    n = len(diagonal)
    first = [diagonal[0], off[0] if n > 1 else 0.0, 0.0]
    rows, x = [], right.copy()
    for k in range(1, n):
        second = [off[k - 1], diagonal[k], off[k] if k < n - 1 else 0.0]
        if abs(second[0]) > abs(first[0]):
            first, second = second, first
            x[k - 1], x[k] = x[k], x[k - 1]
        pivot = first[0] if abs(first[0]) > least else least
        factor = second[0] / pivot
        rows.append((pivot, first[1], first[2]))
        x[k] -= factor * x[k - 1]
        first = [second[1] - factor * first[1], second[2] - factor * first[2], 0.0]
    rows.append((first[0] if abs(first[0]) > least else least, 0.0, 0.0))
    for k in reversed(range(n)):
        pivot, one, two = rows[k]
        x[k] = (x[k] - (one * x[k + 1] if k + 1 < n else 0.0) - (two * x[k + 2] if k + 2 < n else 0.0)) / pivot
    return x


def eigenvectors(diagonal: np.ndarray, off: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors of a tridiagonal matrix for some of its eigenvalues, which fall, as columns."""
    norm = float(np.abs(diagonal).max() + 2 * np.abs(off).max(initial=0.0))
    least = norm * np.finfo(float).eps
    drawn = np.random.default_rng(1)
    found: list[np.ndarray] = []
    cluster = 0  # where the eigenvalues close to this one begin
    for k, value in enumerate(values):
        if k and values[k - 1] - value > CLUSTER_GAP * norm:
            cluster = k
        vector = drawn.normal(size=len(diagonal))
        for _ in range(INVERSE_ITERATIONS):
            vector = _solve(diagonal - value, off, vector / np.linalg.norm(vector), least)
            vector /= np.linalg.norm(vector)
            for _ in range(2):  # the second time removes what rounding left
                for other in found[cluster:]:
                    vector = vector - (other @ vector) * other
            vector /= np.linalg.norm(vector)
        found.append(vector)
    return np.stack(found, axis=1) if found else np.zeros((len(diagonal), 0))


def leading_components(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Largest eigenvalues above rounding errors, falling, and their unit vectors as columns."""
    diagonal, off, reflectors = tridiagonal(matrix)
    values = leading_eigenvalues(diagonal, off, most)
    values = values[values > len(matrix) * np.finfo(float).eps * max(values.max(initial=0.0), 0.0)]
    vectors = eigenvectors(diagonal, off, values)
    for k, v in reversed(list(enumerate(reflectors, 1))):
        vectors[k:] -= 2 * np.outer(v, v @ vectors[k:])
    return values, vectors / np.linalg.norm(vectors, axis=0)


def _whole(vector: str, size: int) -> Column:
    """Whether a vector has ``size`` finite entries and no null."""

    def finite(x: Column) -> Column:
        return x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))  # NaN is the greatest number of all

    return F.coalesce((F.size(vector) == size) & F.forall(vector, finite), F.lit(False))


def _matrix(vectors: pa.Array) -> np.ndarray:
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), -1)


def _total(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: type = np.float64) -> np.ndarray:
    """Sum of ``part`` over all rows, a matrix.  Its lines are added up on different executors."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own = part(_matrix(batch.column(0)))
                total = own if total is None else total + own
        if total is not None:
            lines = pa.array([line.tobytes() for line in total])
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), lines], ["line", "part"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for line, own in zip(*(c.to_pylist() for c in batch.columns)):
                values = np.frombuffer(own, kind)
                total[line] = total[line] + values if line in total else values
        if total:
            lines = pa.array([values.tobytes() for values in total.values()])
            yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), lines], ["line", "part"])

    schema = "line int, part binary"
    added = vectors.mapInArrow(partial, schema).repartition("line").mapInArrow(add, schema)
    return np.stack([np.frombuffer(row.part, kind) for row in sorted(added.collect())])


def fit_whitening(rows: DataFrame, most: int = 8, vector_column: str = "embedding") -> Whitening | None:
    """Leading components of all whole vectors, or None without any.

    A vector is whole if it and its entries are neither null, NaN nor infinite and it has
    the most common number of entries.  Components without variance are left out.
    """
    numbers = F.forall(vector_column, lambda x: x.isNotNull())
    sizes = rows.where((F.size(vector_column) > 0) & numbers).groupBy(F.size(vector_column).alias("size")).count()
    common = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    if common is None:
        return None
    exact = isinstance(rows.schema[vector_column].dataType.elementType, IntegralType)
    whole = rows.where(_whole(vector_column, common["size"])).select(
        F.col(vector_column).cast("array<long>" if exact else "array<double>")
    )
    count = whole.count()
    if not count:
        return None
    sums = _total(whole, lambda x: x.sum(axis=0, keepdims=True), np.int64 if exact else np.float64)[0].tolist()
    mean = np.array([total / count for total in sums])

    def products(x: np.ndarray) -> np.ndarray:
        centred = x - mean
        return centred.T @ centred

    covariance = _total(whole, products) / count
    values, components = leading_components((covariance + covariance.T) / 2, most)
    return Whitening(count, sums, mean, values, components, float(np.trace(covariance)))


def whiten(rows: DataFrame, fitted: Whitening, vector_column: str = "embedding", result_column: str = "whitened") -> DataFrame:
    """``rows`` with the vector's whitened components, null unless it is whole.

    A column named like the result is replaced.
    """
    shared = rows.sparkSession.sparkContext.broadcast((fitted.mean, fitted.components / np.sqrt(fitted.eigenvalues)))

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        mean, components = shared.value
        held = vectors.is_valid().to_numpy(zero_copy_only=False)
        out = np.zeros((len(vectors), components.shape[1]))
        if held.any():
            out[held] = (_matrix(vectors.drop_null()) - mean) @ components
        ends = np.arange(len(out) + 1, dtype=np.int32) * out.shape[1]
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(out.ravel()), mask=pa.array(~held))

    whole = F.when(_whole(vector_column, len(fitted.mean)), F.col(vector_column).cast("array<double>"))
    return rows.withColumn(result_column, project(whole))


def identity_error(whitened: DataFrame, result_column: str = "whitened") -> float:
    """Largest difference between the covariance of whitened vectors and the identity."""
    vectors = whitened.where(F.col(result_column).isNotNull()).select(result_column)

    def moments(x: np.ndarray) -> np.ndarray:
        wide = np.hstack([np.ones((len(x), 1)), x])
        return wide.T @ wide

    total = _total(vectors, moments)
    mean = total[0, 1:] / total[0, 0]
    return float(np.abs(total[1:, 1:] / total[0, 0] - np.outer(mean, mean) - np.eye(len(mean))).max(initial=0.0))
