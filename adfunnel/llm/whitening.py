"""Whitening embeddings: projection on their leading principal components, each scaled to variance 1.

Vectors are rounded to whole steps, so that sums over any number of them are exact.  Spark adds
up the mean and the centred covariance, whose size depends on the number of dimensions only.
Its leading eigenvalues come from the tridiagonal form by counting sign changes, their vectors
by inverse iteration, and every vector is projected where it lies.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.llm.tables import read
from adfunnel.sources.workspace import ensure_checkpoint_dir

STEPS = 256
EPS = np.finfo(float).eps


class Model(NamedTuple):
    """Exact mean ``sums / n``, eigenvalues in falling order, unit eigenvectors as columns."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    trace: float


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and basis Q of a symmetric matrix: Q' A Q is tridiagonal (Householder)."""
    a, d = matrix.astype(float), len(matrix)
    q = np.eye(d)
    for k in range(d - 2):
        x = a[k + 1 :, k].copy()
        x[0] += np.copysign(np.linalg.norm(x), x[0])
        norm = np.linalg.norm(x)
        if norm == 0:
            continue
        v = x / norm
        a[k + 1 :] -= 2 * np.outer(v, v @ a[k + 1 :])
        a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ v, v)
        q[:, k + 1 :] -= 2 * np.outer(q[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), q


def count_below(diagonal: np.ndarray, off: np.ndarray, x: float) -> int:
    """Eigenvalues below ``x``: the negative terms of the Sturm sequence."""
    count, term = 0, 1.0
    tiny = np.finfo(float).tiny / EPS
    for i, a in enumerate(diagonal):
        term = a - x - (off[i - 1] ** 2 / term if i else 0.0)
        if abs(term) < tiny:
            term = -tiny
        count += term < 0
    return count


def leading(matrix: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix, and their unit vectors as columns."""
    diagonal, off, basis = tridiagonal(matrix)
    d = len(diagonal)
    reach = np.abs(np.r_[off, 0]) + np.abs(np.r_[0, off])
    low, high = float(np.min(diagonal - reach)), float(np.max(diagonal + reach))
    size = max(abs(low), abs(high))
    values = []
    for rank in range(min(components, d)):
        a, b = low - size * EPS, high + size * EPS
        while (middle := (a + b) / 2) not in (a, b):
            if count_below(diagonal, off, middle) <= d - rank - 1:
                a = middle
            else:
                b = middle
        values.append((a + b) / 2)
    dense = np.diag(diagonal) + np.diag(off, 1) + np.diag(off, -1)
    vectors = np.zeros((d, len(values)))
    for k, value in enumerate(values):
        # Vectors of close eigenvalues would come out alike; each is kept at right angles to the others.
        close = vectors[:, [j for j in range(k) if abs(values[j] - value) <= 1e-3 * size]]
        shifted = dense - np.eye(d) * (value + (k + 1) * 2 * EPS * (size or 1))
        x = np.random.default_rng(k).normal(size=d)
        for _ in range(6):
            x = np.linalg.solve(shifted, x)
            for _ in range(2):
                x -= close @ (close.T @ x)
                x /= np.linalg.norm(x)
        vectors[:, k] = x
    return np.array(values), basis @ vectors


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``x`` minus the mean; whole parts are taken off exactly, before any rounding."""
    return (x - sums // n) - (sums % n) / n


def _matrix(batch: pa.RecordBatch, column: int, d: int) -> np.ndarray:
    return batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(-1, d)


def _covariance(fit: DataFrame, n: int, d: int, transform: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Covariance of the transformed, centred vectors: one partial matrix for each task, added up by Spark."""

    def partial(batches):
        total = 0.0
        for batch in batches:
            if batch.num_rows:
                y = transform(_matrix(batch, 0, d))
                total = total + y.T @ y
        if isinstance(total, np.ndarray):
            i, j = np.tril_indices(len(total))
            yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])], ["i", "j", "value"])

    cells = fit.mapInArrow(partial, "i long, j long, value double").groupBy("i", "j").agg(F.sum("value").alias("value")).toPandas()
    out = np.zeros((cells.i.max() + 1, cells.i.max() + 1))
    out[cells.i, cells.j] = out[cells.j, cells.i] = cells.value / n
    return out


def rounded(rows: DataFrame, column: str) -> DataFrame:
    """``rows`` with ``_x``, the vector in whole steps; rows without a finite vector are left out.

    Vectors shorter than the longest one count as having zeros in the other dimensions.
    """
    usable = rows.where(F.col(column).isNotNull() & F.forall(column, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf"))))
    return usable.withColumn("_x", F.transform(column, lambda c: F.floor(c.cast("double") * STEPS).cast("long")))


def fit(vectors: DataFrame, d: int, components: int) -> tuple[DataFrame, Model | None]:
    """The distinct vectors of column ``_x`` and their model; None where no component has variance."""
    distinct = vectors.select("_x").distinct().checkpoint()

    def partial(batches):
        total, n = np.zeros(d, np.int64), 0
        for batch in batches:
            total, n = total + _matrix(batch, 0, d).sum(axis=0), n + batch.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, d)), pa.array(np.r_[n, total])], ["i", "total"])

    totals = distinct.mapInArrow(partial, "i long, total long").groupBy("i").agg(F.sum("total").alias("total")).toPandas().sort_values("i")
    n, sums = int(totals.total.iloc[0]) if len(totals) else 0, totals.total.to_numpy()[1:]
    if n < 2:
        return distinct, None
    covariance = _covariance(distinct, n, d, lambda x: _centred(x, n, sums))
    values, vectors_ = leading(covariance, components)
    real = values > d * EPS * values[0]
    return distinct, Model(n, sums, values[real], vectors_[:, real], float(np.trace(covariance))) if real.any() else None


def deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[int]:
    """Exact sum of (n * x - sums)^2 for each row."""
    bound = (n * int(np.abs(x).max(initial=0)) + int(np.abs(sums).max(initial=0))) ** 2 * len(sums)
    off = n * x.astype(np.int64 if bound < 2**63 else object) - sums
    return (off * off).sum(axis=1).tolist()


def whiten(rows: DataFrame, id_column: str, column: str, components: int = 4) -> DataFrame:
    """One row for each usable vector and component: its whitened coordinate, and how good the fit is.

    Columns: the id, ``component`` from 1 by falling variance, ``n`` distinct vectors fitted,
    ``deviation`` (the exact squared distance of n * vector from the sum of all), ``whitened``,
    ``explained`` (the component's share of all variance) and ``identity_error`` (how far the
    covariance of the whitened vectors is from the identity, at most).

    Null vectors and those with null or non-finite entries are left out, as are components
    without variance; without any, the result is empty.  Repeated rows count once in the fit and
    get a result each.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    exact = rounded(rows.select(F.col(id_column).alias("_id"), F.col(column).alias("_v")), "_v").select("_id", "_x")
    d = exact.agg(F.max(F.size("_x"))).first()[0] or 0
    exact = exact.withColumn("_x", F.when(F.size("_x") < d, F.concat("_x", F.array_repeat(F.lit(0).cast("long"), F.lit(d) - F.size("_x")))).otherwise(F.col("_x")))
    distinct, model = fit(exact, d, components) if d else (exact, None)
    names = [id_column, "component", "n", "deviation", "whitened", "explained", "identity_error"]
    key = exact.schema["_id"].dataType.simpleString()
    schema = f"`{id_column}` {key}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if model is None:
        return rows.sparkSession.createDataFrame([], schema)
    n, sums, values, vectors, trace = model
    scaled = vectors / np.sqrt(values)
    k = len(values)
    error = float(np.abs(_covariance(distinct, n, d, lambda x: _centred(x, n, sums) @ scaled) - np.eye(k)).max())

    def project(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch, 1, d)
            size = len(x) * k
            columns = [
                batch.column(0).take(pa.array(np.repeat(np.arange(len(x)), k))),
                pa.array(np.tile(np.arange(1, k + 1), len(x)), pa.int32()),
                pa.array(np.full(size, n)),
                pa.array(np.repeat(np.array(deviations(x, n, sums), object), k).tolist(), pa.decimal128(38, 0)),
                pa.array((_centred(x, n, sums) @ scaled).ravel()),
                pa.array(np.tile(values / trace, len(x))),
                pa.array(np.full(size, error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names)

    return exact.mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the four leading components."""
    return whiten(read(spark, folder, "embeddings"), "vec_id", "embedding").withColumn("deviation", F.col("deviation").cast("long"))
