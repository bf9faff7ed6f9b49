"""Whitening of embedding vectors: uncorrelated components of unit variance.

1. The mean and the centred covariance of all vectors are sums over partitions.
   Only the covariance, whose size depends on the dimensions alone, comes to the
   driver.
2. Householder reflections bring it to tridiagonal form. Sturm counts tell how
   many eigenvalues lie below a number, and bisection by them finds the leading
   ones; inverse iteration finds their components, those of close eigenvalues
   being made orthogonal to each other.
3. The few components are broadcast, and every vector is projected on them.

The mean is kept in two parts, the vector ``shift`` and the small rest, so that
a large common offset takes no digits away from the result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Eigenvalues closer than this share of the largest form a cluster.
CLUSTER = 1e-3

# Components with less than this share of the variance are rounding errors.
LEAST_SHARE = 1e-12


@dataclass(frozen=True)
class Moments:
    """Size, sums and covariance of a set of vectors."""

    n: int
    shift: np.ndarray
    excess: np.ndarray  # sums of the vectors less ``shift``
    covariance: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (x - self.shift) - self.excess / self.n

    def sums(self) -> list[int]:
        """Sum of each dimension, exact for vectors of whole numbers."""
        return [self.n * int(a) + int(b) for a, b in zip(self.shift, self.excess)]


@dataclass(frozen=True)
class Whitening:
    """What turns a vector into its whitened components."""

    moments: Moments
    eigenvalues: np.ndarray  # falling
    components: np.ndarray  # one per row, of unit length


def usable_vectors(rows: DataFrame, vector: str = "embedding") -> DataFrame:
    """Rows whose vector has entries, and neither null nor non-finite ones."""
    entries = F.col(vector).cast("array<double>")
    bad = F.exists(entries, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == F.lit(float("inf"))))
    return rows.where(F.coalesce((F.size(entries) > 0) & ~bad, F.lit(False)))


def _matrices(batches: Iterable[pa.RecordBatch], dimensions: int) -> Iterator[np.ndarray]:
    for batch in batches:
        yield batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def _summed(rows: DataFrame, function, dimensions: int) -> np.ndarray:
    """Sum over all vectors of a matrix that ``function`` makes of a block of them."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(function, _matrices(batches, dimensions)), 0)
        if np.ndim(total):
            yield pa.RecordBatch.from_pydict({"line": pa.array(range(len(total)), pa.int32()), "entries": pa.array(list(total))})

    def add(lines: pa.Table) -> pa.Table:
        total = np.sum(lines["entries"].combine_chunks().flatten().to_numpy().reshape(len(lines), -1), axis=0)
        return pa.table({"line": lines["line"][:1], "entries": pa.array([total])})

    schema = "line int, entries array<double>"
    # A partition sends one row per line of its matrix; they meet by line.
    found = rows.mapInArrow(partial, schema).groupBy("line").applyInArrow(add, schema).collect()
    return np.array([r["entries"] for r in sorted(found, key=lambda r: r["line"])])


def moments(rows: DataFrame, vector: str = "embedding") -> Moments | None:
    """Moments of all vectors, which must be usable and of one length; None without vectors."""
    vectors = rows.select(F.col(vector).cast("array<double>"))
    first = vectors.first()
    if first is None:
        return None
    shift = np.array(first[0])
    sums = _summed(vectors, lambda x: np.append((x - shift).sum(axis=0), len(x))[None, :], len(shift))[0]
    n, excess = int(sums[-1]), sums[:-1]
    rest = excess / n

    def products(x: np.ndarray) -> np.ndarray:
        centred = (x - shift) - rest
        return centred.T @ centred

    return Moments(n, shift, excess, _summed(vectors, products, len(shift)) / n)


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, side diagonal and orthogonal Q of a symmetric matrix Q T Q', by Householder reflections."""
    a, d = matrix.copy(), len(matrix)
    q = np.eye(d)
    for k in range(d - 2):
        mirror = a[k + 1 :, k].copy()
        length = np.linalg.norm(mirror)
        side = -np.copysign(length, mirror[0])
        mirror[0] -= side
        if length and (norm := np.linalg.norm(mirror)):
            mirror /= norm
            image = a[k + 1 :, k + 1 :] @ mirror
            image -= (mirror @ image) * mirror
            a[k + 1 :, k + 1 :] -= 2 * (np.outer(mirror, image) + np.outer(image, mirror))
            q[:, k + 1 :] -= 2 * np.outer(q[:, k + 1 :] @ mirror, mirror)
            a[k + 1, k] = side
    return np.diag(a).copy(), np.diag(a, -1).copy(), q


def count_below(diagonal: np.ndarray, side: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Sturm count: how many eigenvalues lie below each number."""
    tiny = np.finfo(float).tiny / np.finfo(float).eps
    squares = np.concatenate([[0.0], side**2])
    pivot, below = np.ones_like(x), np.zeros(len(x), int)
    for centre, square in zip(diagonal, squares):
        pivot = centre - x - square / pivot
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        below += pivot < 0
    return below


def leading_eigenvalues(diagonal: np.ndarray, side: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues, falling, each by bisection to the last digit."""
    reach = np.abs(np.concatenate([side, [0]])) + np.abs(np.concatenate([[0], side]))
    low = np.full(k, (diagonal - reach).min())
    high = np.full(k, (diagonal + reach).max())
    wanted = len(diagonal) - np.arange(k)  # eigenvalue i is the largest number with fewer than wanted[i] below it
    while True:
        middle = low + (high - low) / 2
        if np.all((middle <= low) | (middle >= high) | (high - low <= np.finfo(float).eps * np.abs(high).max() / 4)):
            return middle
        above = count_below(diagonal, side, middle) < wanted
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def _solve(diagonal: np.ndarray, side: np.ndarray, value: float, right: np.ndarray) -> np.ndarray:
    """Solution of (T - value) y = right, by elimination with row exchanges."""
    d = len(diagonal)
    least = np.finfo(float).eps * max(np.abs(diagonal).max(), np.abs(side).max(initial=0), np.finfo(float).tiny)
    rows = [[diagonal[i] - value, side[i] if i + 1 < d else 0.0, 0.0] for i in range(d)]
    y = right.tolist()
    for i in range(d - 1):
        if abs(side[i]) > abs(rows[i][0]):
            below = [side[i], rows[i + 1][0], rows[i + 1][1]]
            rows[i + 1] = [rows[i][1], rows[i][2], 0.0]
            factor = rows[i][0] / below[0]
            rows[i], y[i], y[i + 1] = below, y[i + 1], y[i]
            rows[i + 1] = [rows[i + 1][0] - factor * below[1], rows[i + 1][1] - factor * below[2], 0.0]
        else:
            factor = side[i] / (rows[i][0] or least)
            rows[i + 1][0] -= factor * rows[i][1]
            rows[i + 1][1] -= factor * rows[i][2]
        y[i + 1] -= factor * y[i]
    for i in reversed(range(d)):
        known = sum(rows[i][j] * y[i + j] for j in (1, 2) if i + j < d)
        pivot = rows[i][0]
        y[i] = (y[i] - known) / (pivot if abs(pivot) > least else least)
    return np.array(y)


def eigenvectors(diagonal: np.ndarray, side: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors (rows) of falling eigenvalues, by inverse iteration."""
    d = len(diagonal)
    found = np.zeros((len(values), d))
    start = np.random.default_rng(0).standard_normal((len(values), d))
    first = 0  # of the cluster
    for k, value in enumerate(values):
        if k and values[k - 1] - value > CLUSTER * abs(values[0]):
            first = k
        y = start[k]
        for _ in range(5):
            y = y / np.abs(y).max()
            y = _solve(diagonal, side, value, y)
            y /= np.abs(y).max()
            for _ in range(2):
                y -= found[first:k].T @ (found[first:k] @ y)
            y /= np.linalg.norm(y)
        found[k] = y
    return found


def fit_whitening(rows: DataFrame, k: int = 32, vector: str = "embedding") -> Whitening | None:
    """Learn the ``k`` leading components from all vectors; None without vectors.

    Fewer components come back where the vectors vary in fewer directions.
    """
    found = moments(rows, vector)
    if found is None:
        return None
    diagonal, side, q = tridiagonal(found.covariance)
    values = leading_eigenvalues(diagonal, side, min(k, len(diagonal)))
    values = values[values > LEAST_SHARE * np.trace(found.covariance)]
    return Whitening(found, values, eigenvectors(diagonal, side, values) @ q.T)


def whiten(rows: DataFrame, model: Whitening, vector: str = "embedding", output: str = "whitened") -> DataFrame:
    """Add the whitened components of usable vectors, leading one first; a column named ``output`` is replaced."""
    shared = rows.sparkSession.sparkContext.broadcast(model)  # its size depends on the dimensions alone

    def project(vectors: pa.Array) -> pa.Array:
        own = shared.value
        (x,) = _matrices([pa.record_batch([vectors], ["x"])], len(own.moments.shift))
        projected = own.moments.centred(x) @ own.components.T / np.sqrt(own.eigenvalues)
        starts = np.arange(len(x) + 1, dtype=np.int32) * projected.shape[1]
        return pa.ListArray.from_arrays(pa.array(starts), pa.array(projected.ravel()))

    return rows.withColumn(output, F.arrow_udf(project, "array<double>")(F.col(vector).cast("array<double>")))


def identity_error(whitened: DataFrame, column: str = "whitened") -> float | None:
    """Largest difference between the covariance of whitened vectors and the identity; None without vectors."""
    found = moments(whitened, column)
    return None if found is None else float(np.abs(found.covariance - np.eye(len(found.shift))).max(initial=0))
