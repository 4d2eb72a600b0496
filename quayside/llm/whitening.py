"""Whitening of embeddings: their principal components at unit variance.

Vectors are turned into whole numbers first, so counts and sums over them are exact. Tasks
add up the products of centred vectors; the driver receives one matrix as wide as a vector.
It is factored by Cholesky with pivoting, which also finds its rank, and rotated by one-sided
Jacobi: plane rotations make the columns of the triangular factor orthogonal. Their squared
norms are then the eigenvalues of the covariance, and the columns themselves, at length one,
its components. The covariance is never diagonalised itself, so small eigenvalues stay accurate.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 64
SHIFT = 1_000_000
LARGEST = 2.0**40
PARTIAL_SUMS = 64


class Whitening(NamedTuple):
    """A fitted whitening. ``components`` has a column for each; eigenvalues fall."""

    n: int
    sums: np.ndarray  # int64, per dimension
    components: np.ndarray
    eigenvalues: np.ndarray
    trace: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``x - sums / n``; the numerator is exact."""
        return (self.n * x - self.sums) / self.n

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ (self.components / np.sqrt(self.eigenvalues))


def whole_numbers(vectors: pa.Array, length: int | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length of vector, or only the one given: the rows that count, and ``floor(64 * c) + 1000000`` of their entries.

    Vectors that are NULL, empty, or hold NULL or non-finite entries don't count. Entries
    beyond 2**40 are taken at that bound, so that the result fits.
    """
    lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy()
    for size in [length] if length else np.unique(lengths[lengths > 0]).tolist():
        rows = np.flatnonzero(lengths == size)
        values = vectors.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)
        fine = np.isfinite(values).all(axis=1)
        yield rows[fine], np.floor(SCALE * values[fine].clip(-LARGEST, LARGEST)).astype(np.int64) + SHIFT


def _totals(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """Number and exact sums of the vectors of the most frequent length."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, x in whole_numbers(batch.column(0)):
                if len(rows):
                    yield pa.RecordBatch.from_arrays([pa.array([x.shape[1]]), pa.array([len(rows)]), pa.array([x.sum(axis=0)])], names=["length", "n", "sums"])

    parts = vectors.mapInArrow(add, "length long, n long, sums array<long>")
    parts = parts.select("length", "n", F.posexplode("sums").alias("at", "total"))
    sums = parts.groupBy("length", "at").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).checkpoint()
    best = sums.where("at = 0").orderBy(F.desc("n"), F.desc("length")).first()
    if best is None:
        return 0, np.zeros(0, np.int64)
    return best["n"], np.array([r["total"] for r in sums.where(F.col("length") == best["length"]).orderBy("at").collect()], np.int64)


def _products(vectors: DataFrame, length: int, rows_of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all vectors of the outer product of ``rows_of`` with itself.

    Each task returns one matrix, row by row; rows are summed in two steps, so that no task
    holds the rows of all others.
    """

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for _, x in whole_numbers(batch.column(0), length):
                y = rows_of(x)
                total = y.T @ y if total is None else total + y.T @ y
        if total is not None:
            part = TaskContext.get().partitionId() % PARTIAL_SUMS
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int64()), pa.array([part] * len(total), pa.int64()), pa.array(list(total))], names=["at", "part", "row"])

    def summed(rows: pd.DataFrame) -> pd.DataFrame:
        return rows.head(1).assign(row=[np.sum(rows["row"].tolist(), axis=0)])

    schema = "at long, part long, row array<double>"
    parts = vectors.mapInArrow(multiply, schema).groupBy("at", "part").applyInPandas(summed, schema)
    return np.array([r["row"] for r in parts.groupBy("at").applyInPandas(summed, schema).orderBy("at").collect()])


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """``f`` with ``f @ f.T`` equal to ``matrix``, and as many columns as its rank.

    The largest remaining variance is the next pivot; rows keep the order of ``matrix``, so
    ``f`` is triangular once they are put in the order of the pivots.
    """
    size = len(matrix)
    factor, left = np.zeros((size, size)), np.diag(matrix).copy()
    least = left.max(initial=0.0) * size * np.finfo(float).eps
    rank = 0
    while rank < size and left.max() > least:
        pivot = int(left.argmax())
        column = matrix[:, pivot] - factor[:, :rank] @ factor[pivot, :rank]
        factor[:, rank] = column / np.sqrt(column[pivot])
        left -= factor[:, rank] ** 2
        left[pivot] = 0.0
        rank += 1
    return factor[:, :rank]


def rotated(factor: np.ndarray, tolerance: float = 1e-15, sweeps: int = 60) -> np.ndarray:
    """``factor`` with its columns turned against each other until all are orthogonal, longest first."""
    columns = factor.T.copy()
    for _ in range(sweeps):
        turned = False
        for i in range(len(columns) - 1):
            for j in range(i + 1, len(columns)):
                a, b = columns[i], columns[j]
                aa, bb, ab = a @ a, b @ b, a @ b
                if abs(ab) <= tolerance * len(a) * np.sqrt(aa * bb):
                    continue
                turned = True
                t = (bb - aa) / (2 * ab)
                t = (1.0 if t >= 0 else -1.0) / (abs(t) + np.hypot(1.0, t))
                c = 1 / np.hypot(1.0, t)
                columns[i], columns[j] = c * a - c * t * b, c * t * a + c * b
        if not turned:
            break
    return columns[np.argsort(-(columns**2).sum(axis=1), kind="stable")].T


def fit_whitening(vectors: DataFrame, column: str = "embedding", components: int = 32) -> Whitening | None:
    """Fit on all vectors of ``column``; None if none counts. A matrix as wide as a vector reaches the driver.

    Where vectors differ in length, those of the most frequent length count. There are fewer
    ``components`` if the vectors span fewer dimensions, and none if all are equal.
    """
    vectors = vectors.select(column)
    n, sums = _totals(vectors)
    if not n:
        return None
    start = Whitening(n, sums, np.zeros((len(sums), 0)), np.zeros(0), 0.0)
    covariance = _products(vectors, len(sums), start.centred) / n
    axes = rotated(pivoted_cholesky(covariance))
    norms = np.sqrt((axes**2).sum(axis=0))
    return start._replace(components=(axes / norms)[:, :components], eigenvalues=norms[:components] ** 2, trace=float(np.trace(covariance)))


def whiten(vectors: DataFrame, fit: Whitening, identity: str = "vec_id", column: str = "embedding") -> DataFrame:
    """``identity``, ``deviation`` and ``whitened`` (an array, a value per component) of every vector that counts.

    ``deviation`` is the sum over dimensions of ``(n * x - sums) ** 2``: exact, or NULL where
    it is too large for a long.
    """
    kind = vectors.schema[identity].dataType.simpleString()

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, x in whole_numbers(batch.column(1), len(fit.sums)):
                away = fit.n * x - fit.sums
                too_large = (away.astype(float) ** 2).sum(axis=1) > 9.2e18
                values = fit.whitened(x)
                offsets = np.arange(len(rows) + 1, dtype=np.int32) * values.shape[1]
                whitened = pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel()))
                columns = [batch.column(0).take(pa.array(rows)), pa.array((away**2).sum(axis=1), mask=too_large), whitened]
                yield pa.RecordBatch.from_arrays(columns, names=[identity, "deviation", "whitened"])

    return vectors.select(identity, column).mapInArrow(apply, f"`{identity}` {kind}, deviation long, whitened array<double>")


def identity_error(vectors: DataFrame, fit: Whitening, column: str = "embedding") -> float:
    """The largest entry by which the covariance of the whitened vectors departs from the identity.

    Whitened vectors are centred already, as projections of centred ones.
    """
    if not len(fit.eigenvalues):
        return 0.0
    covariance = _products(vectors.select(column), len(fit.sums), fit.whitened) / fit.n
    return float(np.abs(covariance - np.eye(len(covariance))).max())


def whitened_components(vectors: DataFrame) -> DataFrame:
    """One row per vector and component up to 32, with the figures that show how good the fit is.

    Only ``vec_id`` and ``embedding`` are read. Repeated rows are vectors of their own. A
    table without vectors that count, or with equal ones only, gives an empty result.
    """
    fit = fit_whitening(vectors)
    if fit is None or not len(fit.eigenvalues):
        schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
        return vectors.sparkSession.createDataFrame([], schema)
    explained = F.array(*(F.lit(float(e / fit.trace)) for e in fit.eigenvalues))
    rows = whiten(vectors, fit).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(identity_error(vectors, fit)).alias("identity_error"),
    )
