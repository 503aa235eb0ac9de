"""Whitening of embeddings: projections on the leading principal components,
scaled to unit variance.

Vectors are taken in fixed point, and the components are fitted on every
distinct vector once, so that copies do not bend them.  The centred vectors are
never multiplied into a covariance matrix, which would square the rounding
errors.  Each task reduces its share to a small triangle by QR blocks, the
triangles are reduced in the same way, and the last one gives the components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from fleetpay.llm.bidiagonal import leading_directions
from fleetpay.llm.storage import stored

SCALE = 256
# Tasks that merge the triangles of all others, before one merges theirs.
MERGERS = 32


@dataclass(frozen=True)
class Whitening:
    n: int                    # distinct vectors
    sums: np.ndarray          # of each dimension over them, 64-bit
    components: np.ndarray    # unit vectors as columns
    variances: np.ndarray     # along the components, falling
    total_variance: float
    identity_error: float     # largest deviation of the whitened covariance from the identity

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (self.n * x - self.sums) / self.n

    def project(self, x: np.ndarray) -> np.ndarray:
        """Whitened values; NaN along a component without variance."""
        scale = np.sqrt(np.where(self.variances > 0.0, self.variances, np.nan))
        return self.centred(x) @ self.components / scale


def fixed_point(vectors: DataFrame) -> DataFrame:
    """``vec_id, x``: each entry of ``embedding`` as floor(256 * entry).

    Left out are null and empty vectors, those with a null or non-finite entry,
    and those of another length than most have (of two equally frequent
    lengths the greater counts)."""
    finite = F.forall("embedding", lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    whole = vectors.select("vec_id", "embedding").where((F.size("embedding") > 0) & finite)
    usual = whole.groupBy(F.size("embedding").alias("d")).count().agg(F.max_by("d", F.struct("count", "d"))).first()[0]
    return whole.where(F.size("embedding") == F.lit(usual or 0)).select(
        "vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * SCALE)).alias("x"))


def _matrix(column: pa.Array) -> np.ndarray:
    """Rows of an array column of equal lengths as a matrix."""
    return np.asarray(column.flatten()).reshape(len(column), -1)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            yield pa.RecordBatch.from_pydict({"n": [batch.num_rows], "sums": [_matrix(batch.column("x")).sum(axis=0)]})


def _triangle(batches: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Rows of the triangular factor of all rows in ``batches``."""
    r = None
    for rows in batches:
        if len(rows):
            r = np.linalg.qr(rows if r is None else np.vstack((r, rows)), "r")
    if r is not None:
        yield pa.RecordBatch.from_pydict({"r": list(r)})


def fit(x: DataFrame, components: int = 4) -> Whitening:
    """Components of the distinct vectors in column ``x``.  There are fewer than
    ``components`` where the vectors are shorter, and none without vectors."""
    distinct = stored(x.select("x").distinct(), "distinct-vectors")
    partial = distinct.mapInArrow(_sums, "n bigint, sums array<bigint>")
    sums = partial.select("n", F.posexplode("sums")).groupBy("pos").agg(F.sum("n"), F.sum("col")).orderBy("pos").collect()
    if not sums:
        return Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), 0.0, 0.0)
    unfitted = Whitening(sums[0][1], np.array([row[2] for row in sums], np.int64), np.zeros((len(sums), 0)), np.zeros(0), 0.0, 0.0)

    def reduce_vectors(batches):
        return _triangle(unfitted.centred(_matrix(batch.column("x"))) for batch in batches)

    def merge(batches):
        return _triangle(_matrix(batch.column("r")) for batch in batches)

    triangles = distinct.mapInArrow(reduce_vectors, "r array<double>")
    for tasks in (MERGERS, 1):
        triangles = triangles.repartition(tasks).mapInArrow(merge, "r array<double>")
    r = np.zeros((len(sums), len(sums)))
    rows = [row[0] for row in triangles.collect()]
    r[:len(rows)] = rows
    squares, directions = leading_directions(r, components)
    total = float((r ** 2).sum())
    squares[squares <= np.finfo(float).eps * total] = 0.0
    fitted = Whitening(unfitted.n, unfitted.sums, directions, squares / unfitted.n, total / unfitted.n, 0.0)
    return Whitening(fitted.n, fitted.sums, fitted.components, fitted.variances, fitted.total_variance,
                     _identity_error(distinct, fitted))


def _identity_error(distinct: DataFrame, model: Whitening) -> float:
    """Largest entry of the whitened covariance less the identity, over the
    components that have variance."""
    used = np.flatnonzero(model.variances > 0.0)
    if not used.size:
        return 0.0

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            w = np.column_stack((model.project(_matrix(batch.column("x")))[:, used], np.ones(batch.num_rows)))
            yield pa.RecordBatch.from_pydict({"products": [(w.T @ w).ravel()]})

    partial = distinct.mapInArrow(products, "products array<double>").select(F.posexplode("products"))
    summed = partial.groupBy("pos").agg(F.sum("col")).orderBy("pos").collect()
    moments = np.array([row[1] for row in summed]).reshape(used.size + 1, -1) / model.n
    covariance = moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])
    return float(np.abs(covariance - np.eye(used.size)).max())


def whiten(x: DataFrame, model: Whitening) -> DataFrame:
    """``vec_id, deviation, whitened`` for every row of ``x`` (see
    :func:`fixed_point`).

    ``deviation`` is the squared distance from the mean times n squared, as an
    exact integer (null where 64 bits do not hold it).  ``whitened`` has one value
    for each component; it is null along a component without variance."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch.column("x")) if batch.num_rows else np.zeros((0, model.sums.size), np.int64)
            apart = model.n * rows - model.sums
            # Integer sums wrap around, so a result that fits is right whatever happened on the way.
            deviation = pa.array((apart * apart).sum(axis=1), mask=(apart.astype(float) ** 2).sum(axis=1) >= 2.0 ** 63)
            whitened = model.project(rows)
            flat = pa.array(whitened.ravel(), mask=np.isnan(whitened.ravel()))
            ends = np.arange(len(rows) + 1, dtype=np.int32) * whitened.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), deviation, pa.ListArray.from_arrays(pa.array(ends), flat)],
                names=["vec_id", "deviation", "whitened"])

    vec_id = x.schema["vec_id"].dataType.simpleString()
    return x.select("vec_id", "x").mapInArrow(build, f"vec_id {vec_id}, deviation bigint, whitened array<double>")
