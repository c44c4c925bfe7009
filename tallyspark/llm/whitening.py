"""Whitening of vectors by an incremental eigendecomposition.

Whitened vectors have mean 0, and their components are uncorrelated and of equal
variance.  For this the principal axes of all vectors are needed.

Each partition keeps the mean and the eigenvalues and axes of the scatter around it.
A block of vectors is centred and reduced to at most as many rows as it has dimensions,
with the same scatter; each of these rows, and the shift of the mean, is a rank-one
update.  An update solves the secular equation for the new eigenvalues; axes that the
row does not touch, and turns within equal eigenvalues, are taken out first (deflation).
Spectra of partitions are combined in the same way, axis by axis, in groups.

The axes found are then refined by the Rayleigh-Ritz method: all vectors are projected
onto them, and the small covariance of the projections gives the last turn.  A further
pass measures how far the whitened vectors are from being uncorrelated.

Vectors that are NULL, empty or hold a NULL or non-finite entry take no part, neither do
those whose length is not the most frequent one (the smaller of two).  Axes without
variance are left out, so equal vectors, or a single one, have none.  Other columns
are kept.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 4096
#: Tasks that combine the spectra of all partitions, before one task combines theirs.
COMBINING_TASKS = 32
#: Eigenvalues below this share of the largest are rounding errors.
NO_VARIANCE = 1e-12
_SPECTRUM = "part long, n long, mean array<double>, energy array<double>, axes array<double>"


def _secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The roots of ``1 + sum(weights / (poles - x)) = 0``, one above each of the rising
    poles, as the index of the nearer pole and the distance from it."""
    gaps = np.append(np.diff(poles), weights.sum())
    middle = poles + gaps / 2
    at_middle = 1 + (weights / (poles - middle[:, None])).sum(axis=1)
    nearest = np.arange(len(poles)) + (at_middle < 0)
    nearest[-1] = len(poles) - 1
    apart = poles - poles[nearest][:, None]
    low = np.where(nearest == np.arange(len(poles)), 0.0, -gaps / 2)
    high = low + gaps / 2
    low[-1], high[-1] = 0.0, gaps[-1]
    for _ in range(60):
        guess = (low + high) / 2
        with np.errstate(divide="ignore", invalid="ignore"):
            above = 1 + (weights / (apart - guess[:, None])).sum(axis=1) > 0
        high, low = np.where(above, guess, high), np.where(above, low, guess)
    return nearest, (low + high) / 2


def rank_one_update(energy: np.ndarray, axes: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (rising) and axes (columns) of ``axes * energy * axes' + row * row'``."""
    part = axes.T @ row
    scale = max(energy[-1], part @ part)
    if scale <= 0:
        return energy, axes
    axes, tiny = axes.copy(), 1e-15 * scale
    # within equal eigenvalues one axis takes the whole row
    for at in range(len(energy) - 1):
        if part[at] and energy[at + 1] - energy[at] <= tiny:
            length = np.hypot(part[at], part[at + 1])
            c, s = part[at + 1] / length, part[at] / length
            axes[:, [at, at + 1]] = axes[:, [at, at + 1]] @ np.array([[c, s], [-s, c]])
            part[at], part[at + 1] = 0.0, length
    touched = np.flatnonzero(part**2 > 1e-32 * scale)
    if not len(touched):
        return energy, axes
    poles = energy[touched]
    nearest, offset = _secular_roots(poles, part[touched] ** 2)
    # poles[k] - root[i], without cancellation
    apart = (poles - poles[nearest][:, None]) - offset[:, None]
    apart[apart == 0] = 1e-300
    # the row that has exactly these roots, which keeps the new axes orthogonal
    between = poles[:, None] - poles
    np.fill_diagonal(between, 1.0)
    ratio = np.abs(apart / between.T)
    np.fill_diagonal(ratio, 1.0)
    exact = np.sqrt(np.abs(np.diag(apart)) * ratio.prod(axis=0)) * np.sign(part[touched])
    turned = (exact / apart).T
    turned /= np.linalg.norm(turned, axis=0)
    energy = energy.copy()
    energy[touched] = poles[nearest] + offset
    axes[:, touched] = axes[:, touched] @ turned
    order = np.argsort(energy, kind="stable")
    return np.maximum(energy[order], 0), axes[:, order]


class Spectrum:
    """Mean of some vectors, and eigenvalues and axes of their scatter around it."""

    def __init__(self, dimensions: int):
        self.n = 0
        self.mean = np.zeros(dimensions)
        self.energy = np.zeros(dimensions)
        self.axes = np.eye(dimensions)

    def _add(self, n: int, mean: np.ndarray, rows: Iterable[np.ndarray]) -> None:
        """Add ``n`` vectors whose scatter is that of ``rows``."""
        total = self.n + n
        shift = mean - self.mean
        if self.n:
            rows = [*rows, shift * np.sqrt(self.n * n / total)]
        for row in rows:
            self.energy, self.axes = rank_one_update(self.energy, self.axes, row)
        self.mean = self.mean + shift * (n / total)
        self.n = total

    def add_vectors(self, vectors: np.ndarray) -> None:
        mean = vectors.mean(axis=0)
        apart = vectors - mean
        self._add(len(vectors), mean, np.linalg.qr(apart, "r") if len(apart) > apart.shape[1] else apart)

    def combine(self, other: Spectrum) -> None:
        kept = other.energy > 0
        self._add(other.n, other.mean, (other.axes[:, kept] * np.sqrt(other.energy[kept])).T)

    def as_batch(self, part: int) -> pa.RecordBatch:
        arrays = [pa.array([a.ravel()], pa.list_(pa.float64())) for a in (self.mean, self.energy, self.axes)]
        return pa.RecordBatch.from_arrays(
            [pa.array([part]), pa.array([self.n]), *arrays], ["part", "n", "mean", "energy", "axes"]
        )

    @staticmethod
    def from_rows(table: pa.Table) -> Iterator[Spectrum]:
        for row in range(table.num_rows):
            found = Spectrum(0)
            found.n = table["n"][row].as_py()
            found.mean, found.energy, axes = (
                table[name][row].values.to_numpy() for name in ("mean", "energy", "axes")
            )
            found.axes = axes.reshape(len(found.mean), -1)
            yield found


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK_ROWS):
            yield _matrix(batch.slice(at, BLOCK_ROWS).column(0))


def _partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    spectrum = None
    for block in _blocks(batches):
        spectrum = spectrum or Spectrum(block.shape[1])
        spectrum.add_vectors(block)
    if spectrum:
        yield spectrum.as_batch(TaskContext.get().partitionId())


def _combined(table: pa.Table) -> pa.Table:
    total = None
    for spectrum in Spectrum.from_rows(table.sort_by([("part", "ascending"), ("n", "ascending")])):
        if total is None:
            total = spectrum
        else:
            total.combine(spectrum)
    return pa.Table.from_batches([total.as_batch(table["part"][0].as_py())])


@dataclass(frozen=True)
class Whitening:
    """Axes of unit length (columns) by falling variance.  ``explained`` is each one's
    share of the total variance.  ``identity_error`` is the largest entry by which the
    covariance of the whitened vectors differs from the identity."""

    mean: np.ndarray
    axes: np.ndarray
    variance: np.ndarray
    explained: np.ndarray
    identity_error: float

    def transform(self, df: DataFrame, vector: str = "vector", into: str = "whitened") -> DataFrame:
        """Add the whitened vectors as the column ``into``; rows whose vector takes no
        part are dropped."""
        rows = _usable(df, vector, len(self.mean)).withColumn(into, F.lit(None).cast("array<double>"))
        place, turn = rows.columns.index(into), self.axes / np.sqrt(self.variance)

        def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, batch.num_rows, BLOCK_ROWS):
                    part = batch.slice(at, BLOCK_ROWS)
                    found = (_matrix(part.column(vector)) - self.mean) @ turn
                    ends = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
                    yield part.set_column(place, into, pa.ListArray.from_arrays(ends, found.ravel()))

        return rows.mapInArrow(project, rows.schema)


def _finite(vector: str) -> Column:
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.forall(F.col(vector).cast("array<double>"), number)


def _usable(df: DataFrame, vector: str, dimensions: int) -> DataFrame:
    return df.where(F.col(vector).isNotNull() & (F.size(vector) == dimensions) & _finite(vector))


def _covariance(vectors: DataFrame, mean: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean and covariance of all vectors along the given axes, measured from ``mean``."""
    size = axes.shape[1]

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, first, second = 0, np.zeros(size), np.zeros((size, size))
        for block in _blocks(batches):
            along = (block - mean) @ axes
            n, first, second = n + len(block), first + along.sum(axis=0), second + along.T @ along
        sums = np.concatenate([[n], first, second.ravel()])
        yield pa.RecordBatch.from_arrays([pa.array([sums], pa.list_(pa.float64()))], ["sums"])

    sums = vectors.mapInArrow(products, "sums array<double>").select(F.posexplode("sums"))
    rows = sums.groupBy("pos").agg(F.sum("col").alias("total")).orderBy("pos").toPandas()
    total = rows["total"].to_numpy()
    middle = total[1 : size + 1] / total[0]
    return middle, total[size + 1 :].reshape(size, size) / total[0] - np.outer(middle, middle)


def fit_whitening(df: DataFrame, vector: str = "vector", components: int = 32) -> Whitening | None:
    """Find the first ``components`` axes of all vectors; None if no vector takes part."""
    sizes = (
        df.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & _finite(vector))
        .groupBy(F.size(vector).alias("size"))
        .count()
    )
    common = sizes.orderBy(F.desc("count"), "size").first()
    if common is None:
        return None
    vectors = _usable(df, vector, common["size"]).select(F.col(vector).cast("array<double>").alias("vector"))
    spectra = vectors.mapInArrow(_partial, _SPECTRUM)
    for tasks in (COMBINING_TASKS, 1):
        spectra = spectra.groupBy(F.pmod("part", F.lit(tasks))).applyInArrow(_combined, _SPECTRUM)
    spectrum = next(Spectrum.from_rows(spectra.toArrow()))
    mean, axes = spectrum.mean, spectrum.axes

    shift, small = _covariance(vectors, mean, axes)
    variance, turn = np.linalg.eigh(small)
    mean, axes = mean + axes @ shift, axes @ turn
    total = variance.sum()
    varied = variance > max(variance[-1] * NO_VARIANCE, 0)
    chosen = [at for at in range(len(variance) - 1, -1, -1) if varied[at]][:components]
    axes, variance = axes[:, chosen], variance[chosen]
    error = 0.0
    if chosen:
        _, small = _covariance(vectors, mean, axes / np.sqrt(variance))
        error = float(np.abs(small - np.eye(len(chosen))).max())
    return Whitening(mean, axes, variance, variance / total if total else variance, error)
