"""Whitening of embeddings: their principal components, each scaled to variance 1.

Vectors are taken in fixed point, so that sums are exact however the rows are spread. Spark sums the
covariance; only this matrix, whose size is the vectors' length squared, comes to the driver. Its
components are found by spectral divide and conquer: the polar factor of the covariance minus a shift
tells the components above the shift from those below, and each half is split again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm.common import written
from ferry.llm.vectors import matrix, read_vectors, usable

#: Steps that a fixed-point entry has to the unit, and what is added so that usual entries are positive.
STEPS = 64
OFFSET = 1_000_000
COMPONENTS = 16
_EPS = float(np.finfo(float).eps)


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix, by dynamically weighted Halley steps (QDWH).

    Each step is a QR decomposition, with weights that fit the smallest singular value still expected.
    """
    n = len(a)
    x, low = a / np.linalg.norm(a), _EPS
    while 1 - low > 4 * _EPS:
        square = low * low
        d = np.cbrt(4 * (1 - square) / square**2)
        root = np.sqrt(1 + d)
        wa = root + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * root)) / 2
        wb = (wa - 1) ** 2 / 4
        wc = wa + wb - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(wc) * x, np.eye(n)]))
        x = wb / wc * x + (wa - wb / wc) / np.sqrt(wc) * q[:n] @ q[n:].T
        x = (x + x.T) / 2
        low = min(1.0, low * (wa + wb * square) / (1 + wc * square))
    return x


def _halves(a: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Bases of two invariant subspaces, larger eigenvalues first; None when all eigenvalues are alike."""
    n = len(a)
    mean = np.trace(a) / n
    spread = np.linalg.norm(a - mean * np.eye(n)) / np.sqrt(n)
    rng = np.random.default_rng(n)
    # The mean lies between the eigenvalues. Only where it hits one is another shift needed.
    for part in (0, 0.11, -0.13, 0.23, -0.29, 0.41, -0.47, 0.61, -0.71):
        projector = (np.eye(n) + polar_factor(a - (mean + part * spread) * np.eye(n))) / 2
        upper = round(np.trace(projector))
        if not 0 < upper < n:
            continue
        bases = []
        for p, size in ((projector, upper), (np.eye(n) - projector, n - upper)):
            basis, _ = np.linalg.qr(p @ rng.standard_normal((n, size)))
            bases.append(np.linalg.qr(p @ basis)[0])
        if np.linalg.norm(bases[0].T @ a @ bases[1]) <= 100 * n * _EPS * np.linalg.norm(a):
            return bases[0], bases[1]
    return None


def components(a: np.ndarray, least: float | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix in falling order, and its unit eigenvectors as columns."""
    least = _EPS * np.linalg.norm(a) if least is None else least
    rest = a - np.diag(np.diag(a))
    halves = _halves(a) if np.linalg.norm(rest) > least else None
    if halves is None:
        order = np.argsort(-np.diag(a), kind="stable")
        return np.diag(a)[order], np.eye(len(a))[:, order]
    values, vectors = [], []
    for basis in halves:
        inner = basis.T @ a @ basis
        found, turned = components((inner + inner.T) / 2, least)
        values.append(found)
        vectors.append(basis @ turned)
    values, vectors = np.concatenate(values), np.hstack(vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def fixed_point(vector: Column) -> Column:
    return F.transform(vector, lambda c: F.floor(c * STEPS) + OFFSET)


def _summed(rows: DataFrame, take: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Add up what ``take`` makes of each batch of vectors, entry by entry, over all tasks."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own = take(matrix(batch.column("x"))).ravel()
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

    sums = rows.select("x").mapInArrow(add, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    return np.array([r.value for r in sums.orderBy("place").collect()])


def whiten(rows: DataFrame, most: int = COMPONENTS, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Whiten every vector on the first ``most`` principal components of all different vectors.

    Returns one row per vector with only finite entries: ``vec_id``, ``n`` (different vectors, which alone
    set mean and covariance), ``deviation`` (sum of ``(n * x - sum of x) ** 2``, exact), ``whitened`` and
    ``explained`` (one entry per component) and ``identity_error`` (how far the covariance of the
    whitened vectors is from the identity, measured on them). A component without variance cannot be
    scaled and is left out. Repeated rows stay and are equal; null ids stay; a table without a usable
    vector gives no row. Extra columns are ignored.
    """
    fixed = usable(rows.withColumnRenamed(id_col, "vec_id"), vector_col, "vec_id").select("vec_id", fixed_point(F.col("vector")).alias("x"))
    fit = written(fixed.select("x").distinct(), "different-vectors")
    kind = fixed.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {kind}, n long, deviation decimal(38,0), whitened array<double>, explained array<double>, identity_error double"
    sums = _summed(fit, lambda x: np.append(x.sum(axis=0), len(x)), "long")
    if not len(sums):
        return rows.sparkSession.createDataFrame([], schema)
    sums, n = sums[:-1], int(sums[-1])
    near = sums // n
    rest = (sums - near * n) / n

    def centred(x: np.ndarray) -> np.ndarray:
        return (x - near) - rest

    size = len(sums)
    covariance = _summed(fit, lambda x: centred(x).T @ centred(x), "double").reshape(size, size) / n
    values, vectors = components((covariance + covariance.T) / 2)
    kept = int((values[:most] > size * _EPS * max(values[0], 0)).sum())
    scale = vectors[:, :kept] / np.sqrt(values[:kept])
    spread = _summed(fit, lambda x: (centred(x) @ scale).T @ (centred(x) @ scale), "double") / n if kept else np.zeros(0)
    error = float(np.abs(spread - np.eye(kept).ravel()).max(initial=0))
    explained = (values[:kept] / values.sum()).tolist() if kept else []

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = matrix(batch.column("x"))
            gaps = n * x - sums
            if float(np.abs(gaps).max()) ** 2 * size < 2.0**62:
                deviation = pa.array((gaps * gaps).sum(axis=1)).cast(pa.decimal128(38, 0))
            else:
                deviation = pa.array([Decimal(sum(g * g for g in row)) for row in gaps.tolist()], pa.decimal128(38, 0))
            white = centred(x) @ scale
            ends = pa.array(np.arange(len(x) + 1, dtype=np.int32) * kept)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(np.full(len(x), n)), deviation, pa.ListArray.from_arrays(ends, pa.array(white.ravel())),
                 pa.array([explained] * len(x), pa.list_(pa.float64())), pa.array(np.full(len(x), error))],
                ["vec_id", "n", "deviation", "whitened", "explained", "identity_error"])

    return fixed.mapInArrow(project, schema)


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's whitened value on each component; a deviation beyond a long is null."""
    found = whiten(read_vectors(spark, folder)).withColumn("deviation", F.expr("try_cast(deviation as long)"))
    return found.select("vec_id", "n", "deviation", "identity_error", F.posexplode(F.arrays_zip("whitened", "explained"))).select(
        "vec_id", (F.col("pos") + 1).alias("component"), "n", "deviation", "col.whitened", "col.explained", "identity_error")
