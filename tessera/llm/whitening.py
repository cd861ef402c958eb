"""Whitens embedding vectors along the strongest directions of their distinct values.

Spark gathers the moments: the distinct vectors are written once, and each task
reduces its share to one matrix. What reaches the driver is as large as the
covariance, whatever the number of vectors.

The eigenvectors come from spectral divide and conquer. The orthogonal polar
factor of the covariance, shifted by some value, has eigenvalue 1 where the
covariance lies above the shift and -1 where it lies below. It therefore gives the
projector on the upper eigenvectors, and an orthonormal basis of both sides splits
the matrix in two, until every part is a single number. The polar factor itself
comes from dynamically weighted Halley steps, each one QR factorisation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.sources.tables import Workspace

COMPONENTS = 16
_EPS = float(np.finfo(np.float64).eps)
# A shift that hits an eigenvalue gives no clean projector; it is then moved by these shares of the spread.
_NUDGES = (0.0, 0.037, -0.041, 0.13, -0.17, 0.29, -0.31)


@dataclass(frozen=True)
class Whitening:
    """What whitening needs to know of the distinct vectors it was fitted on.

    ``centre`` is the mean rounded to whole numbers and ``rest`` what it lacks.
    ``directions`` holds one unit eigenvector per column, by falling ``variances``.
    """

    n: int
    sums: np.ndarray
    centre: np.ndarray
    rest: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    trace: float
    identity_error: float

    @property
    def projection(self) -> np.ndarray:
        return self.directions / np.sqrt(self.variances)

    @property
    def explained(self) -> np.ndarray:
        """Each component's share of the total variance."""
        return self.variances / self.trace if len(self.variances) else np.zeros(0)


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix: the same eigenvectors, every eigenvalue turned into its sign."""
    size = len(matrix)
    x = matrix / max(float(np.linalg.norm(matrix)), np.finfo(np.float64).tiny)
    # No eigenvalue is taken to be closer to zero than rounding could tell.
    low = _EPS / size
    while low < 1 - 8 * _EPS:
        square = low * low
        d = np.cbrt(4 * (1 - square) / square**2)
        a = np.sqrt(1 + d) + 0.5 * np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * np.sqrt(1 + d)))
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(size)]))
        x = (b / c) * x + ((a - b / c) / np.sqrt(c)) * (q[:size] @ q[size:].T)
        x = (x + x.T) / 2
        low *= (a + b * square) / (1 + c * square)
    return x


def _invariant_halves(block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormal bases of the eigenvectors above and below some value inside the spectrum."""
    size = len(block)
    diagonal = np.sort(np.diag(block))
    gap = int(np.argmax(np.diff(diagonal)))
    middle = (diagonal[gap] + diagonal[gap + 1]) / 2
    spread = float(np.linalg.norm(block - middle * np.eye(size)))
    start = np.random.default_rng(size).standard_normal((size, size))
    best = None
    for nudge in _NUDGES:
        projector = (polar_factor(block - (middle + nudge * spread) * np.eye(size)) + np.eye(size)) / 2
        rank = round(float(np.trace(projector)))
        if not 0 < rank < size:
            continue
        upper, _ = np.linalg.qr(projector @ start[:, :rank])
        basis, _ = np.linalg.qr(projector @ upper, mode="complete")
        upper, lower = basis[:, :rank], basis[:, rank:]
        mixed = float(np.linalg.norm(lower.T @ block @ upper))
        if best is None or mixed < best[0]:
            best = (mixed, upper, lower)
        if mixed <= 8 * size * _EPS * spread:
            break
    if best is None:
        raise ArithmeticError("no shift splits the spectrum")
    return best[1], best[2]


def spectral_components(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and its unit eigenvectors as columns."""
    scale = float(np.linalg.norm(matrix))
    pending, values, vectors = [(np.eye(len(matrix)), matrix)], [], []
    while pending:
        basis, block = pending.pop()
        even = np.trace(block) / len(block)
        if np.linalg.norm(block - even * np.eye(len(block))) <= _EPS * scale:
            values += np.diag(block).tolist()
            vectors.append(basis)
            continue
        for half in _invariant_halves(block):
            part = half.T @ block @ half
            pending.append((basis @ half, (part + part.T) / 2))
    order = np.argsort(-np.array(values), kind="stable")
    return np.array(values)[order], np.hstack(vectors)[:, order]


def _matrix(column: pa.Array) -> np.ndarray:
    """An Arrow column of equally long lists as a matrix, one vector per row."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def _added_rows(table: pa.Table) -> pa.Table:
    total = _matrix(table.column("entries").combine_chunks()).sum(axis=0)
    return pa.table({"place": table.column("place").slice(0, 1), "entries": pa.array([total], pa.list_(pa.float64()))})


def _scatter(vectors: DataFrame, size: int, move: Callable[[np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sums and sums of products of ``move(vectors)``, which has ``size`` columns; tasks send one matrix each."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size))
        for batch in batches:
            if batch.num_rows:
                moved = move(_matrix(batch.column(0)))
                total[:size] += moved.T @ moved
                total[size] += moved.sum(axis=0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(size + 1), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))], names=["place", "entries"]
        )

    schema = "place int, entries array<double>"
    rows = vectors.mapInArrow(products, schema).groupBy("place").applyInArrow(_added_rows, schema).collect()
    total = np.zeros((size + 1, size))
    for row in rows:
        total[row.place] = row.entries
    return total[size], total[:size]


def _column_sums(vectors: DataFrame) -> DataFrame:
    """Number and sums of the vectors of each length: one row per length and dimension."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, tuple[int, np.ndarray]] = {}
        for batch in batches:
            sizes = batch.column(0).value_lengths()
            for size in sizes.unique().to_pylist():
                part = _matrix(batch.column(0).filter(pc.equal(sizes, size)))
                n, total = found.get(size, (0, np.zeros(size, dtype=np.int64)))
                found[size] = (n + len(part), total + part.sum(axis=0))
        for size, (n, total) in found.items():
            columns = [np.full(size, size), np.arange(size), np.full(size, n), total]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["size", "place", "n", "total"])

    sums = vectors.mapInArrow(add, "size bigint, place bigint, n bigint, total bigint")
    return sums.groupBy("size", "place").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))


def fit_whitening(vectors: DataFrame, column: str, workspace: Workspace, components: int = COMPONENTS) -> Whitening:
    """Learns the whitening of whole-number vectors, each distinct vector counting once.

    ``column`` holds arrays of whole numbers (scale and round others first). NULL
    arrays and arrays with a NULL are left out. Should lengths differ, the most
    frequent one is fitted, the longer one of two. Directions without variance are
    no components, so an empty table, or one with equal vectors only, has none.
    """
    path = workspace.path("whitening", "distinct_vectors")
    usable = vectors.select(F.col(column).cast("array<bigint>").alias("x")).filter(
        "x IS NOT NULL AND size(x) > 0 AND NOT exists(x, c -> c IS NULL)"
    )
    usable.distinct().write.parquet(path)
    distinct = vectors.sparkSession.read.parquet(path)
    sums = _column_sums(distinct).collect()
    none = np.zeros(0, dtype=np.int64)
    if not sums:
        return Whitening(0, none, none, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0, 0.0)
    n, size = max((row.n, row["size"]) for row in sums)
    chosen = sorted((row.place, row.total) for row in sums if row["size"] == size)
    total = np.array([value for _, value in chosen], dtype=np.int64)
    centre = np.array([(2 * int(value) + n) // (2 * n) for value in total], dtype=np.int64)
    rest = np.array([(int(value) - n * int(middle)) / n for value, middle in zip(total, centre)])
    fitted = distinct.filter(F.size("x") == size)
    # Distances from a whole centre multiply without rounding; the rest of the mean is under one half.
    _, products = _scatter(fitted, size, lambda x: (x - centre).astype(np.float64))
    covariance = products / n - np.outer(rest, rest)
    values, directions = spectral_components(covariance)
    real = values[:components] > size * _EPS * max(values[0], 0.0)
    values, directions = values[:components][real], directions[:, :components][:, real]
    error = 0.0
    if len(values):
        projection = directions / np.sqrt(values)
        first, second = _scatter(fitted, len(values), lambda x: ((x - centre) - rest) @ projection)
        error = float(np.abs(second / n - np.outer(first / n, first / n) - np.eye(len(values))).max())
    return Whitening(n, total, centre, rest, directions, values, float(np.trace(covariance)), error)


def whiten(vectors: DataFrame, column: str, model: Whitening, out: str = "whitened") -> DataFrame:
    """``vectors`` with an array column of whitened components, strongest first.

    The new column is NULL for a vector that is NULL, holds a NULL or has another
    length than the fitted ones. All rows and columns stay; repeated rows get
    equal components. The projection sent to the tasks has one entry per
    dimension and component.
    """
    if out in vectors.columns:
        raise ValueError(f"column already there: {out}")
    schema = T.StructType([*vectors.schema.fields, T.StructField(out, T.ArrayType(T.DoubleType()))])
    place = vectors.columns.index(column)
    centre, rest, projection, size = model.centre, model.rest, model.projection, len(model.centre)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(place)
            usable = np.zeros(len(x), dtype=bool)
            if size:
                holes = pc.is_null(x.flatten()).to_numpy(zero_copy_only=False)
                lengths = x.value_lengths().fill_null(0).to_numpy()
                ends = np.cumsum(lengths)
                missing = np.concatenate([[0], np.cumsum(holes)])
                usable = (lengths == size) & (missing[ends] == missing[ends - lengths])
            rows = np.flatnonzero(usable)
            results = np.full(len(x), -1)
            results[rows] = np.arange(len(rows))
            values = ((_matrix(x.take(pa.array(rows))) - centre) - rest) @ projection if len(rows) else np.zeros((0, 0))
            listed = pa.array(list(values), pa.list_(pa.float64()))
            column_out = listed.take(pa.array(results, mask=results < 0))
            yield pa.RecordBatch.from_arrays([*batch.columns, column_out], names=schema.names)

    return vectors.mapInArrow(project, schema)
