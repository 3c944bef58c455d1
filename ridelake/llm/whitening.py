"""Whitening embeddings: uncorrelated components of variance one.

Each task sums the products of its centred vectors, and Spark adds the sums
up, so only the covariance matrix reaches the driver.  Its leading eigenpairs
are found there: Householder reflections make the matrix tridiagonal, counts
of sign changes narrow each eigenvalue down by bisection, and inverse
iteration gives its vector.  The few component vectors go back to the tasks,
which project all rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.tables import stored

COMPONENTS = 8
#: Eigenvalues closer than this share of the largest count as one cluster.
CLUSTER = 1e-3


def usable_vectors(rows: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector is there, not empty, and holds finite numbers only."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return rows.filter(F.col(vector).isNotNull() & (F.size(vector) > 0)).filter(~bad)


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and q, with ``matrix`` = q t q.T, by Householder reflections."""
    a, n = matrix.astype(float), len(matrix)
    q = np.eye(n)
    for k in range(n - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        if length:
            v /= length
            a[k + 1 :] -= 2 * np.outer(v, v @ a[k + 1 :])
            a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ v, v)
            q[:, k + 1 :] -= 2 * np.outer(q[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), q


def count_below(diagonal: np.ndarray, off: np.ndarray, x: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix lie below each of ``x``, by a Sturm sequence."""
    tiny = np.finfo(float).tiny ** 0.5
    last = diagonal[0] - x
    below = (last < 0).astype(int)
    for d, e in zip(diagonal[1:], off, strict=True):
        last = d - x - e * e / np.where(np.abs(last) < tiny, -tiny, last)
        below += last < 0
    return below


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues of a tridiagonal matrix, largest first, by bisection."""
    n = len(diagonal)
    reach = np.abs(np.concatenate(([0], off))) + np.abs(np.concatenate((off, [0])))
    low, high = np.full(count, (diagonal - reach).min()), np.full(count, (diagonal + reach).max())
    wanted = n - np.arange(count)  # eigenvalues below anything above the one looked for
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        above = count_below(diagonal, off, middle) >= wanted
        low, high = np.where(above, low, middle), np.where(above, middle, high)


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, largest first, and their unit vectors as rows.

    A vector's largest entry is positive.  Vectors of a cluster are kept at
    right angles to each other in every step of the iteration.
    """
    diagonal, off, q = tridiagonal(matrix)
    values = leading_eigenvalues(diagonal, off, min(count, len(matrix)))
    t = np.diag(diagonal) + np.diag(off, 1) + np.diag(off, -1)
    size = max(np.abs(t).sum(axis=1).max(), np.finfo(float).tiny)
    random = np.random.default_rng(0)
    found = np.zeros((0, len(matrix)))
    for i, value in enumerate(values):
        near = found[values[:i] - value < CLUSTER * size]
        shifted = t - (value + size * np.finfo(float).eps * (i + 1)) * np.eye(len(t))
        v = random.standard_normal(len(t))
        for _ in range(5):
            v = np.linalg.solve(shifted, v / np.linalg.norm(v))
            for _ in range(2):
                v -= near.T @ (near @ v)
        found = np.vstack((found, v / np.linalg.norm(v)))
    vectors = found @ q.T
    largest = np.abs(vectors).argmax(axis=1)
    return values, vectors * np.sign(vectors[np.arange(len(vectors)), largest])[:, None]


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, width)


def vector_sums(rows: DataFrame, vector: str, width: int) -> tuple[int, np.ndarray]:
    """Number and sum of the vectors; exact for whole numbers while a sum stays below 2**53."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, np.zeros(width)
        for batch in batches:
            n, total = n + len(batch), total + _matrix(batch.column(0), width).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width + 1)), pa.array(np.append(total, n))], ["i", "value"])

    parts = rows.select(vector).mapInArrow(partial, "i long, value double")
    sums = {r["i"]: r["value"] for r in parts.groupBy("i").agg(F.sum("value").alias("value")).collect()}
    return int(sums.get(width, 0)), np.array([sums.get(i, 0.0) for i in range(width)])


def covariance(rows: DataFrame, vector: str, mean: np.ndarray, count: int) -> np.ndarray:
    """Covariance of the vectors about ``mean``; they are centred before they are multiplied."""
    width = len(mean)
    low = np.tril_indices(width)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            centred = _matrix(batch.column(0), width) - mean
            total += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (*low, total[low])], ["i", "j", "value"])

    parts = rows.select(vector).mapInArrow(partial, "i long, j long, value double")
    found = np.zeros((width, width))
    for r in parts.groupBy("i", "j").agg(F.sum("value").alias("value")).collect():
        found[r["i"], r["j"]] = found[r["j"], r["i"]] = r["value"] / count
    return found


@dataclass(frozen=True)
class Whitening:
    """What was learned from ``count`` vectors: their sums, and the eigenpairs of their covariance."""

    count: int
    sums: np.ndarray
    variances: np.ndarray
    components: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """Each component's share of the total variance."""
        return self.variances / self.total_variance


def learn_whitening(rows: DataFrame, vector: str, components: int = COMPONENTS) -> Whitening | None:
    """Learn from all ``rows``, whose vectors have one length; None without rows.

    There are fewer components than asked for if the vectors vary in fewer
    directions, and none if they are all equal.
    """
    first = rows.select(F.size(vector).alias("width")).first()
    if first is None:
        return None
    count, sums = vector_sums(rows, vector, first["width"])
    matrix = covariance(rows, vector, sums / count, count)
    values, vectors = leading_eigenpairs(matrix, components)
    # below this, rounding in the products decides
    real = values > len(matrix) * np.finfo(float).eps * max(values[0], np.abs(sums / count).max())
    return Whitening(count, sums, values[real], vectors[real], float(np.trace(matrix)))


def whiten(rows: DataFrame, vector: str, model: Whitening) -> DataFrame:
    """``rows`` with ``whitened``, an array of the vector's components scaled to variance one."""
    scaled = rows.sparkSession.sparkContext.broadcast((model.sums / model.count, model.components / np.sqrt(model.variances)[:, None]))
    names, place = rows.columns, rows.columns.index(vector)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mean, by = scaled.value
        for batch in batches:
            found = (_matrix(batch.column(place), len(mean)) - mean) @ by.T
            ends = pa.array(np.arange(len(found) + 1, dtype=np.int32) * len(by))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, pa.array(found.ravel()))], [*names, "whitened"])

    return rows.mapInArrow(project, rows.withColumn("whitened", F.array(F.lit(0.0))).schema)


def identity_error(whitened: DataFrame, width: int) -> float:
    """The largest entry of the whitened vectors' covariance less the identity."""
    count, sums = vector_sums(whitened, "whitened", width)
    return float(np.abs(covariance(whitened, "whitened", sums / count, count) - np.eye(width)).max())


def whitened_components(rows: DataFrame, vector: str, components: int = COMPONENTS) -> tuple[DataFrame, Whitening | None]:
    """A row for each usable row and component, and the model.

    Added to the columns of ``rows`` are component (from 1), whitened,
    explained and identity_error, a check of the result that is the same in
    all rows.  Vectors that are missing, empty or not finite are left out, and
    so are those of another length than most.  Repeated rows count one by one.
    Without variance there is no component and so no row.
    """
    usable = stored(usable_vectors(rows, vector), "whitening-vectors")
    widths = usable.groupBy(F.size(vector).alias("width")).agg(F.count(F.lit(1)).alias("n"))
    common = widths.orderBy(F.desc("n"), F.desc("width")).first()
    usable = usable.filter(F.size(vector) == (common["width"] if common else 0))
    model = learn_whitening(usable, vector, components)
    names = ("component", "whitened")
    if model is None or not len(model.variances):
        none = usable.limit(0).select("*", F.posexplode(F.array(F.lit(0.0))).alias(*names))
        return none.withColumns({"explained": F.lit(0.0), "identity_error": F.lit(0.0)}), model
    found = stored(whiten(usable, vector, model), "whitened")
    error = identity_error(found, len(model.variances))
    found = found.select(*rows.columns, F.posexplode("whitened").alias(*names))
    shares = F.array(*map(F.lit, model.explained.tolist()))
    return found.select(
        *rows.columns, (F.col("component") + 1).alias("component"), "whitened",
        F.get(shares, F.col("component")).alias("explained"), F.lit(error).alias("identity_error"),
    ), model
