"""Whitening embeddings: directions of equal variance, in order of importance.

Every task keeps the eigenvalues and eigenvectors of its vectors' scatter matrix and
updates them vector by vector. A new vector, centred on the mean so far, changes the matrix
by one rank. The new eigenvalues are the roots of the secular equation; directions that the
vector leaves as they are drop out of it (deflation). Tasks are joined the same way: one
task's directions are added to another's, one by one.

A last pass over all vectors measures their covariance in the directions found and turns
these to its eigenvectors (Rayleigh-Ritz), so no rounding from the updates remains.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railprice.llm.common import python_stage
from railprice.session import materialize

SCALE, OFFSET = 64, 1_000_000
HALVINGS = 42
JOINED_AT_ONCE = 16
LONGEST = 2 ** 63 - 1
SPECTRUM = "n LONG, sums ARRAY<LONG>, values ARRAY<DOUBLE>, vectors ARRAY<DOUBLE>"
OUTPUT = ("vec_id LONG, component INT, n LONG, deviation LONG, whitened DOUBLE, explained DOUBLE, "
          "identity_error DOUBLE")


def add_rank_one(values: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, ascending, and eigenvectors of ``diag(values) + z z^T``. ``values`` must
    be ascending."""
    values, z, turn = values.copy(), z.copy(), np.eye(len(values))
    length = z @ z
    slack = 8 * np.finfo(float).eps * max(values[-1], length)
    # Of two equal values, one direction can be turned away from z.
    for i in np.flatnonzero(np.diff(values) <= slack):
        both = np.hypot(z[i], z[i + 1])
        if both > 0:
            cos, sin = z[i + 1] / both, z[i] / both
            turn[:, i:i + 2] = turn[:, i:i + 2] @ np.array([[cos, sin], [-sin, cos]])
            z[i:i + 2] = 0, both
    active = np.flatnonzero(np.abs(z) * np.sqrt(length) > slack)
    if not len(active):
        return values, turn
    d, z = values[active], z[active]
    # One root lies behind each value, before the next. It is measured from the nearer one.
    gap = np.append(np.diff(d), z @ z)
    square = z * z
    far = square @ (1 / (d[:, None] - d - gap / 2)) < -1
    far[-1] = False
    origin = np.where(far, np.append(d[1:], 0), d)
    low, high = np.where(far, -gap / 2, 0), np.where(far, 0, gap / 2)
    high[-1] = gap[-1]
    apart = d[:, None] - origin
    poles = np.empty_like(apart)
    for _ in range(HALVINGS):
        middle = (low + high) / 2
        np.reciprocal(np.subtract(apart, middle, out=poles), out=poles)
        beyond = square @ poles > -1
        high, low = np.where(beyond, middle, high), np.where(beyond, low, middle)
    root = (low + high) / 2
    poles = apart - root
    # The z for which these roots are exact keeps the eigenvectors at right angles.
    between = d - d[:, None]
    np.fill_diagonal(between, 1)
    z = np.sqrt(np.abs(np.prod(poles / between, axis=1))) * np.sign(z)
    vectors = z[:, None] / poles
    turn[:, active] = turn[:, active] @ (vectors / np.linalg.norm(vectors, axis=0))
    values[active] = origin + root
    order = np.argsort(values, kind="stable")
    return values[order], turn[:, order]


class Spectrum:
    """Count, exact sums and the eigendecomposition of the scatter matrix of some vectors."""

    def __init__(self, n: int, sums: np.ndarray, values: np.ndarray, vectors: np.ndarray):
        self.n, self.sums, self.values, self.vectors = n, sums, values, vectors

    @classmethod
    def of(cls, x: np.ndarray) -> Spectrum:
        return cls(1, x.copy(), np.zeros(len(x)), np.eye(len(x)))

    def _grow(self, direction: np.ndarray) -> None:
        self.values, turn = add_rank_one(self.values, direction @ self.vectors)
        self.vectors = self.vectors @ turn

    def add(self, other: Spectrum) -> None:
        """Take in the vectors of ``other``."""
        for value, vector in zip(other.values, other.vectors.T):
            if value > 0:
                self._grow(np.sqrt(value) * vector)
        both = self.n + other.n
        self._grow((other.sums / other.n - self.sums / self.n) * np.sqrt(self.n * other.n / both))
        self.n, self.sums = both, self.sums + other.sums

    def add_vector(self, x: np.ndarray) -> None:
        self._grow((self.n * x - self.sums) / np.sqrt(self.n * (self.n + 1.0)))
        self.n, self.sums = self.n + 1, self.sums + x

    def row(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"n": [self.n], "sums": [self.sums], "values": [self.values],
                                           "vectors": [self.vectors.ravel()]})


def whole_numbers(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The rows of a batch without null or non-finite entries, and their vectors as whole numbers."""
    flat = batch.column("embedding").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    vectors = flat.reshape(batch.num_rows, -1)
    usable = np.flatnonzero(np.isfinite(vectors).all(axis=1))
    return usable, np.floor(SCALE * vectors[usable]).astype(np.int64) + OFFSET


def _fit(batches):
    spectrum = None
    for batch in batches:
        for x in whole_numbers(batch)[1] if batch.num_rows else ():
            if spectrum is None:
                spectrum = Spectrum.of(x)
            else:
                spectrum.add_vector(x)
    if spectrum is not None:
        yield spectrum.row()


def _join(table: pa.Table) -> pa.Table:
    rows = [Spectrum(n, *(table.column(name)[i].values.to_numpy() for name in ("sums", "values", "vectors")))
            for i, n in enumerate(table.column("n").to_pylist())]
    for row in rows:
        row.vectors = row.vectors.reshape(len(row.values), -1)
    for other in rows[1:]:
        rows[0].add(other)
    return pa.Table.from_batches([rows[0].row()])


def fit_spectrum(rows: DataFrame) -> Spectrum | None:
    """The spectrum of all vectors, joined in rounds of a few tasks' results at a time."""
    spectra = materialize(python_stage(rows, _fit, SPECTRUM), "spectra")
    while (count := spectra.count()) > 1:
        group = F.pmod(F.xxhash64("n", "sums"), F.lit(-(-count // JOINED_AT_ONCE)))
        spectra = materialize(spectra.groupBy(group).applyInArrow(_join, SPECTRUM), "spectra")
    found = spectra.toArrow()
    if not found.num_rows:
        return None
    n, sums, values, vectors = (found.column(i)[0] for i in range(4))
    sums, values, vectors = (column.values.to_numpy() for column in (sums, values, vectors))
    return Spectrum(n.as_py(), sums, values, vectors.reshape(len(values), -1))


def covariance_along(rows: DataFrame, n: int, sums: np.ndarray, basis: np.ndarray) -> tuple[np.ndarray, float]:
    """The vectors' covariance in the directions of ``basis``, and their whole variance."""
    shared = rows.sparkSession.sparkContext.broadcast((n, sums, basis))

    def measure(batches):
        n, sums, basis = shared.value
        products, variance = np.zeros((basis.shape[1],) * 2), 0.0
        for batch in batches:
            if batch.num_rows:
                centred = (n * whole_numbers(batch)[1] - sums) / n
                along = centred @ basis
                products += along.T @ along
                variance += np.square(centred).sum()
        every = np.append(products.ravel(), variance)
        yield pa.RecordBatch.from_pydict({"place": np.arange(len(every)), "value": every})

    measured = python_stage(rows, measure, "place LONG, value DOUBLE").groupBy("place").agg(F.sum("value").alias("value"))
    every = measured.orderBy("place").toPandas()["value"].to_numpy() / n
    return every[:-1].reshape((basis.shape[1],) * 2), every[-1]


def _deviations(apart: np.ndarray) -> list:
    """Exact sums of squares of each row; null beyond the range of LONG."""
    if np.square(apart.astype(float)).sum(axis=1).max(initial=0) < LONGEST / 2:
        return np.square(apart).sum(axis=1).tolist()
    exact = [sum(v * v for v in row) for row in apart.tolist()]
    return [v if v <= LONGEST else None for v in exact]


def whiten(embeddings: DataFrame, components: int = 32) -> DataFrame:
    """One row per vector and component: ``vec_id``, ``component`` (from 1), ``n`` (vectors
    fitted on), ``deviation``, ``whitened``, ``explained`` and ``identity_error``.

    Entries are first cut to whole numbers, 64 steps to one. ``whitened`` is the centred
    vector along the component, over the component's standard deviation; ``explained`` is the
    component's share of the whole variance. ``deviation`` is the exact squared distance from
    the mean, times ``n`` squared, and null where LONG cannot hold it. ``identity_error`` is
    measured on the result: how far the covariance of all whitened vectors is from the identity.

    Vectors that are null, empty or hold null or non-finite entries are left out, as are those
    of another length than most. Directions without variance are no components, so vectors
    that are all equal, or a single one, give no rows. Repeated rows and null ids are kept.
    """
    spark = embeddings.sparkSession
    rows = embeddings.select(F.col("vec_id").cast("long"), "embedding").where("size(embedding) > 0")
    common = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    rows = rows.where(F.size("embedding") == common["size"]) if common else rows
    found = fit_spectrum(rows) if common else None
    if found is None:
        return spark.createDataFrame([], OUTPUT)
    basis = found.vectors[:, ::-1][:, :2 * components]
    covariance, variance = covariance_along(rows, found.n, found.sums, basis)
    values, turn = np.linalg.eigh(covariance)
    values, turn = values[::-1][:components], turn[:, ::-1][:, :components]
    real = values > 1e-12 * max(values[0], 1e-12)
    values, to_white = values[real], (basis @ turn[:, real]) / np.sqrt(values[real])
    if not len(values):
        return spark.createDataFrame([], OUTPUT)
    check, _ = covariance_along(rows, found.n, found.sums, to_white)
    error = float(np.abs(check - np.eye(len(values))).max())
    shared = spark.sparkContext.broadcast((found.n, found.sums, to_white, values / variance))

    def project(batches):
        n, sums, to_white, explained = shared.value
        count = len(explained)
        for batch in batches:
            if not batch.num_rows:
                continue
            usable, x = whole_numbers(batch)
            apart = n * x - sums
            size = len(usable)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(np.repeat(usable, count))),
                 pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), size)),
                 pa.array(np.full(size * count, n)),
                 pa.array(_deviations(apart), pa.int64()).take(pa.array(np.repeat(np.arange(size), count))),
                 pa.array(((apart / n) @ to_white).ravel()), pa.array(np.tile(explained, size)),
                 pa.array(np.full(size * count, error))],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return python_stage(rows, project, OUTPUT)
