"""Whitening of embedding vectors: leading principal components, each scaled to unit variance.

Executors add up the covariance of the centred vectors, a matrix as wide as the vectors
are long. The driver finds its leading eigenvectors: Householder reflections make it
tridiagonal, bisection on Sturm counts finds the largest eigenvalues, and inverse
iteration their vectors, made orthogonal again where eigenvalues lie close together.
The projection then goes to every executor.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COMPONENTS = 8
_EPS = np.finfo(float).eps
_CLOSE = 1e-3  # eigenvalues this close, as a share of the largest, form a cluster


def usable(vector: Column) -> Column:
    """Whether a vector is there, has entries, and all of them are finite numbers."""
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, off-diagonal and reflections of a symmetric matrix's tridiagonal form."""
    a, mirrors = matrix.copy(), []
    for k in range(len(a) - 2):
        mirror = a[k + 1:, k].copy()
        length = np.copysign(np.linalg.norm(mirror), mirror[0])
        mirror[0] += length
        size = np.linalg.norm(mirror)
        if size:
            mirror /= size
            rest = a[k + 1:, k + 1:]
            image = rest @ mirror
            image -= mirror * (mirror @ image)
            rest -= 2 * (np.outer(mirror, image) + np.outer(image, mirror))
            a[k + 1, k] = -length
        mirrors.append(mirror)
    return np.diag(a).copy(), np.diag(a, -1).copy(), mirrors


def largest_eigenvalues(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues of a tridiagonal matrix, in falling order.

    The signs of the pivots of ``T - x`` tell how many eigenvalues lie below x, so each
    eigenvalue is closed in from both sides until no number lies between.
    """
    size = len(diagonal)
    reach = np.abs(diagonal) + np.append(np.abs(off), 0) + np.append(0, np.abs(off))
    bound = reach.max() * (1 + 4 * _EPS) + np.finfo(float).tiny
    wanted = np.arange(size - 1, size - 1 - count, -1)
    low, high = np.full(count, -bound), np.full(count, bound)
    least = max(_EPS ** 2 * bound, np.finfo(float).tiny)
    while True:
        middle = low + (high - low) / 2
        if ((middle <= low) | (middle >= high) | (high - low <= _EPS * bound / 4)).all():
            return middle
        below, pivot = np.zeros(count, int), np.ones(count)
        for at in range(size):
            pivot = diagonal[at] - middle - (off[at - 1] ** 2 / pivot if at else 0)
            pivot = np.where(np.abs(pivot) < least, -least, pivot)
            below += pivot < 0
        high = np.where(below > wanted, middle, high)
        low = np.where(below > wanted, low, middle)


def _solve(diagonal: np.ndarray, off: np.ndarray, shift: float, right: np.ndarray) -> np.ndarray:
    """x with ``(T - shift) x = right``, by elimination with row exchanges; a zero pivot counts as tiny."""
    size, tiny = len(diagonal), _EPS * (np.abs(diagonal).max() + (np.abs(off).max() if len(off) else 0)) or 1.0
    rows = np.zeros((size, 3))  # the pivot and the two entries right of it
    b = right.copy()
    current = [diagonal[0] - shift, off[0] if size > 1 else 0.0, 0.0]
    for at in range(size - 1):
        following = [off[at], diagonal[at + 1] - shift, off[at + 1] if at + 2 < size else 0.0]
        if abs(following[0]) > abs(current[0]):
            current, following = following, current
            b[at], b[at + 1] = b[at + 1], b[at]
        current[0] = current[0] or tiny
        ratio = following[0] / current[0]
        rows[at] = current
        b[at + 1] -= ratio * b[at]
        current = [following[1] - ratio * current[1], following[2] - ratio * current[2], 0.0]
    rows[-1] = [current[0] if abs(current[0]) > tiny * _EPS else tiny * _EPS, 0.0, 0.0]
    found = np.zeros(size + 2)
    for at in range(size - 1, -1, -1):
        found[at] = (b[at] - rows[at, 1] * found[at + 1] - rows[at, 2] * found[at + 2]) / rows[at, 0]
    return found[:size]


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, falling, and unit eigenvectors as rows."""
    scale = np.abs(matrix).max()
    if not scale:
        return np.zeros(count), np.eye(count, len(matrix))
    diagonal, off, mirrors = tridiagonal(matrix / scale)
    values = largest_eigenvalues(diagonal, off, count)
    largest, shift = np.abs(values).max(), np.inf
    draw, vectors, cluster = np.random.default_rng(0), [], []
    for at, value in enumerate(values):
        if at and values[at - 1] - value > _CLOSE * largest:
            cluster = []
        shift = min(value, shift - 10 * _EPS * largest)  # equal eigenvalues need shifts of their own
        vector = draw.standard_normal(len(matrix))
        for _ in range(5):
            for _ in range(2):
                for other in cluster:
                    vector -= (other @ vector) * other
            vector = _solve(diagonal, off, shift, vector / np.linalg.norm(vector))
            vector /= np.linalg.norm(vector)
        for _ in range(2):
            for other in cluster:
                vector -= (other @ vector) * other
            vector /= np.linalg.norm(vector)
        cluster.append(vector)
        vectors.append(vector.copy())
    for vector in vectors:
        for at in range(len(mirrors) - 1, -1, -1):
            vector[at + 1:] -= 2 * (mirrors[at] @ vector[at + 1:]) * mirrors[at]
    return values * scale, np.array(vectors).reshape(count, len(matrix))


def _rows(vectors: pa.Array, size: int) -> np.ndarray:
    """The vectors of a batch as a matrix of doubles; they all have ``size`` entries."""
    return pc.list_flatten(vectors).to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)


def _sums(df: DataFrame, vector_col: str, size: int, summed) -> np.ndarray:
    """Sum over all vectors of what ``summed`` (batch of vectors -> matrix) gives.

    Each task adds up its own batches. Spark adds the tasks' matrices entry by entry, so
    the driver gets one matrix however many tasks there are.
    """
    def partial(batches):
        total = 0.0
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                total = total + summed(_rows(batch.column(0).slice(at, 4096), size))
        if np.ndim(total):
            yield pa.record_batch({"row": pa.array(range(len(total)), pa.int32()),
                                   "entries": pa.array(total.tolist(), pa.list_(pa.float64()))})

    entries = (df.select(vector_col).mapInArrow(partial, "row int, entries array<double>")
               .select("row", F.posexplode("entries").alias("column", "entry"))
               .groupBy("row", "column").agg(F.sum("entry").alias("entry")).collect())
    total = np.zeros((max((e["row"] for e in entries), default=-1) + 1, max((e["column"] for e in entries), default=-1) + 1))
    for e in entries:
        total[e["row"], e["column"]] = e["entry"]
    return total


@dataclass
class Whitening:
    """A fitted whitening of vectors of ``size`` entries.

    ``count`` vectors have the entry sums ``sums``. ``variances`` are the leading
    eigenvalues of their covariance, falling, ``components`` the unit eigenvectors as
    rows, and ``total_variance`` is the sum of all eigenvalues.
    """

    size: int
    count: int
    sums: np.ndarray
    variances: np.ndarray
    components: np.ndarray
    total_variance: float

    @cached_property
    def explained(self) -> list[float]:
        """Each component's share of the total variance."""
        return (self.variances / self.total_variance).tolist()

    def whiten(self, df: DataFrame, vector_col: str, into: str = "whitened") -> DataFrame:
        """The rows of ``df`` whose vector can be whitened, with its projections in ``into``.

        That leaves out vectors that are missing, hold a null or an infinite entry, or have
        another length. Projections have mean 0 and covariance 1 over the fitted vectors.
        """
        size, whole = self.size, np.rint(self.sums / max(self.count, 1))
        rest = (self.sums - self.count * whole) / max(self.count, 1)  # the mean is whole + rest
        projection = (self.components / np.sqrt(self.variances)[:, None]).T

        @F.arrow_udf("array<double>")
        def project(vectors: pa.Array) -> pa.Array:
            found = (_rows(vectors, size) - whole - rest) @ projection
            ends = np.arange(0, found.size + 1, found.shape[1] or 1, dtype=np.int32) if found.shape[1] else np.zeros(
                len(found) + 1, np.int32)
            return pa.ListArray.from_arrays(ends, found.ravel())

        return _of_size(df, vector_col, size).withColumn(into, project(F.col(vector_col)))

    def identity_error(self, whitened: DataFrame, column: str = "whitened") -> float:
        """Largest difference between the covariance of whitened vectors and the identity matrix."""
        width = len(self.variances)
        if not width:
            return 0.0
        mean = _sums(whitened, column, width, lambda v: v.sum(axis=0, keepdims=True)) / self.count
        spread = _sums(whitened, column, width, lambda v: (v - mean).T @ (v - mean)) / self.count
        return float(np.abs(spread - np.eye(width)).max())


def _of_size(df: DataFrame, vector_col: str, size: int) -> DataFrame:
    return df.where(usable(F.col(vector_col)) & (F.size(vector_col) == size))


def fit_whitening(df: DataFrame, vector_col: str, components: int = COMPONENTS) -> Whitening:
    """Fit a whitening to all usable vectors of ``df``; see :func:`usable`.

    Repeated vectors count as often as they occur. Where lengths differ, the most
    frequent one is fitted (of equally frequent ones the longest). Sums of whole numbers
    are exact. There are at most ``components`` components, fewer if the vectors vary in
    fewer directions, and none for an empty table or equal vectors.
    """
    sizes = df.where(usable(F.col(vector_col))).groupBy(F.size(vector_col).alias("size")).count()
    found = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    if found is None:
        return Whitening(0, 0, np.zeros(0), np.zeros(0), np.zeros((0, 0)), 0.0)
    size, count, fitted = found["size"], found["count"], _of_size(df, vector_col, found["size"])
    sums = _sums(fitted, vector_col, size, lambda v: v.sum(axis=0, keepdims=True))[0]
    # centred on whole numbers where those are near the mean, so that whole numbers stay whole
    centre = np.where(np.abs(sums) > 1000.0 * count, np.rint(sums / count), sums / count)
    rest = (sums - count * centre) / count
    covariance = _sums(fitted, vector_col, size, lambda v: (v - centre).T @ (v - centre)) / count - np.outer(rest, rest)
    values, vectors = leading_eigenpairs(covariance, min(components, size))
    varied = values > max(values[0], 0) * size * 4 * _EPS
    return Whitening(size, count, sums, values[varied], vectors[varied], float(np.trace(covariance)))
