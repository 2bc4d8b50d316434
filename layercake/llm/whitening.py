"""Whitening of embeddings by an eigendecomposition that grows with the data.

Each task keeps the spectrum of its vectors: how many, their mean, and the
eigenvalues and eigenvectors of their scatter. New vectors change it by
rank-one updates, each of which finds the new eigenvalues as roots of a secular
equation, after deflation has set aside those that don't move. The vectors of a
block are centred on the block's mean and first turned by QR into
as many rows as they have dimensions, which have the same scatter: the
updates are then as few for a million vectors as for a hundred. Spectra of
different tasks are combined the same way, one eigenvector after the other, in a tree of
tasks. A last pass over all vectors projects them, centred by
their exact mean, on these eigenvectors (Rayleigh-Ritz), which gives the
eigenpairs to double precision whatever error the updates have left.

Entries are compared in steps of 1/``scale``: ``x = floor(scale * entry)``. The model is fitted to each
distinct ``x`` once. Rows are left out whose vector is NULL, empty, has a NULL or non-finite entry, or has
another number of entries than most. Repeated rows each get their result. Without any variance along a component its
``whitened`` is NULL. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layercake.llm import shared

BLOCK = 4096
FAN_IN = 32
TINY = np.finfo(float).eps
RESULT = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double"


def secular_roots(d: np.ndarray, z2: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The roots of ``1 + sum(z2 / (d - root)) = 0`` for rising ``d``, each as the nearer ``d`` and the distance from it.

    There is one root above each ``d`` and below the next; halving finds it.
    """
    k = np.arange(len(d))
    gaps = np.append(np.diff(d), z2.sum())
    at = lambda apart, x: 1 + (1 / (apart - x[:, None])) @ z2
    upper = (at(d - d[:, None], gaps / 2) < 0) & (k < len(d) - 1)
    origin = k + upper
    apart = d - d[origin, None]
    low, high = np.where(upper, -gaps / 2, 0), np.where(upper, 0, np.where(k < len(d) - 1, gaps / 2, gaps))
    for _ in range(80):
        middle = (low + high) / 2
        right = at(apart, middle) < 0
        low, high = np.where(right, middle, low), np.where(right, high, middle)
    # The end away from the origin, so that no root falls on it.
    return origin, np.where(upper, low, high)


def updated(values: np.ndarray, vectors: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, rising, and eigenvectors of ``vectors diag(values) vectors' + row row'``."""
    z = row @ vectors
    limit = 8 * TINY * max(abs(values).max(), z @ z)
    values, vectors = values.copy(), vectors.copy()
    # Of equal eigenvalues all but one are set aside, once their eigenvectors are turned so that only that one meets the row.
    last = None
    for k in np.flatnonzero(z * z > limit * TINY):
        if last is not None and values[k] - values[last] <= limit:
            length = np.hypot(z[last], z[k])
            c, s = z[k] / length, z[last] / length
            vectors[:, [last, k]] = vectors[:, [last, k]] @ np.array([[c, s], [-s, c]])
            z[last], z[k] = 0, length
        last = k
    moved = np.flatnonzero(z * z > limit * TINY)
    if not len(moved):
        return values, vectors
    d, z2 = values[moved], z[moved] ** 2
    origin, distance = secular_roots(d, z2)
    apart = (d[:, None] - d[origin]) - distance
    # The row that has exactly these roots, so that the new eigenvectors are orthogonal.
    among = d[:, None] - d
    np.fill_diagonal(among, 1)
    exact = np.sqrt(np.abs(np.prod(apart / np.where(np.eye(len(d), dtype=bool), -1, among), axis=1)))
    turn = np.copysign(exact, z[moved])[:, None] / apart
    vectors[:, moved] = vectors[:, moved] @ (turn / np.linalg.norm(turn, axis=0))
    values[moved] = d[origin] + distance
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


@dataclass
class Spectrum:
    """Number, exact sums, and eigenpairs of the scatter of some vectors."""

    n: int
    sums: list[int]
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, [0] * size, np.zeros(size), np.eye(size))

    def add(self, n: int, sums: list[int], rows: np.ndarray) -> None:
        """Takes in ``n`` vectors with these sums, whose scatter is that of ``rows``."""
        if self.n:
            between = np.array([(a * n - b * self.n) / (self.n * n) for a, b in zip(self.sums, sums)])
            rows = np.vstack([rows, between * np.sqrt(self.n / (self.n + n) * n)])
        for row in rows:
            if row.any():
                self.values, self.vectors = updated(self.values, self.vectors, row)
        self.n, self.sums = self.n + n, [a + b for a, b in zip(self.sums, sums)]

    def add_vectors(self, x: np.ndarray) -> None:
        sums = exact_sums(x)
        centred = x - np.array([s / len(x) for s in sums])
        self.add(len(x), sums, np.linalg.qr(centred, mode="r") if len(x) > x.shape[1] else centred)

    def row(self) -> dict:
        return {"n": self.n, "sums": list(map(str, self.sums)), "eigenvalues": self.values, "vectors": self.vectors.ravel()}

    @classmethod
    def of_row(cls, row) -> Spectrum:
        size = len(row["sums"])
        return cls(int(row["n"]), list(map(int, row["sums"])), np.array(row["eigenvalues"]), np.array(row["vectors"]).reshape(size, size))


SPECTRUM = "n long, sums array<string>, eigenvalues array<double>, vectors array<double>"


def exact_sums(x: np.ndarray) -> list[int]:
    """Sums by dimension, as halves of the numbers, so that none overflows."""
    high, low = x >> 32, x & 0xFFFFFFFF
    return [(int(a) << 32) + int(b) for a, b in zip(high.sum(axis=0), low.sum(axis=0))]


def matrix(column: pa.Array) -> np.ndarray:
    """Vectors stored as bytes, one in each row."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.int64).reshape(len(column), -1)


def as_steps(embeddings: DataFrame, vector: str, scale: int) -> DataFrame:
    """vec_id and ``x`` as bytes of 64-bit integers, for every row that has a usable vector."""
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("v"))
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    rows = rows.where((F.size("v") > 0) & F.forall("v", finite))
    usual = rows.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    rows = rows.where(F.size("v") == (usual["size"] if usual else 0))

    def stepped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                v = batch["v"].flatten().to_numpy().reshape(batch.num_rows, -1)
                x = np.floor(v * scale).astype(np.int64)
                yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array([r.tobytes() for r in x], pa.binary())], names=["vec_id", "x"])

    return rows.mapInArrow(stepped, "vec_id long, x binary")


def spectrum(fit: DataFrame) -> Spectrum | None:
    """The spectrum of all vectors in ``fit``, None if there are none."""

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = None
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                x = matrix(batch["x"].slice(at, BLOCK))
                found = found or Spectrum.empty(x.shape[1])
                found.add_vectors(x)
        if found:
            yield pa.RecordBatch.from_pylist([found.row()])

    def combined(rows: pd.DataFrame) -> pd.DataFrame:
        first, *others = (Spectrum.of_row(row) for _, row in rows.iterrows())
        for other in others:
            first.add(other.n, other.sums, (other.vectors * np.sqrt(np.maximum(other.values, 0))).T)
        return pd.DataFrame([first.row()])

    parts = fit.mapInArrow(own, SPECTRUM).withColumn("task", F.spark_partition_id())
    for groups in (FAN_IN ** 2, FAN_IN, 1):
        parts = parts.groupBy((F.col("task") % groups).alias("task")).applyInPandas(
            lambda key, rows: combined(rows).assign(task=key[0]), f"{SPECTRUM}, task int")
    last = parts.drop("task").first()
    return last and Spectrum.of_row(last)


def summed_products(fit: DataFrame, n: int, sums: list[int], onto: np.ndarray) -> np.ndarray:
    """The covariance, over ``fit``, of its vectors projected on the columns of ``onto``."""
    mean, size = np.array([s / n for s in sums]), onto.shape[1]
    upper = np.triu_indices(size)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                y = (matrix(batch["x"].slice(at, BLOCK)) - mean) @ onto
                total += y.T @ y
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(upper[0]))), pa.array(total[upper])], names=["cell", "value"])

    cells = fit.mapInArrow(products, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    out = np.zeros((size, size))
    at = cells["cell"].to_numpy()
    out[upper[0][at], upper[1][at]] = out[upper[1][at], upper[0][at]] = cells["value"].to_numpy() / n
    return out


def squared_deviations(x: np.ndarray, n: int, sums: list[int]) -> pa.Array:
    """``sum((n * x - sums)^2)`` of each row, exactly."""
    largest = n * int(np.abs(x).max(initial=0)) + max(map(abs, sums))
    if x.shape[1] * largest ** 2 < 1 << 63:
        return pa.array(((n * x - np.array(sums)) ** 2).sum(axis=1)).cast(pa.decimal128(38, 0))
    deviations = ((n * x.astype(object) - np.array(sums, dtype=object)) ** 2).sum(axis=1)
    return pa.array(list(map(str, deviations))).cast(pa.decimal128(38, 0))


def whiten(embeddings: DataFrame, vector: str = "embedding", components: int = 4, scale: int = 256) -> DataFrame:
    """Each usable row of ``embeddings`` (vec_id and ``vector``) on the first ``components`` components, from 1 by falling variance.

    ``n`` is the number of distinct vectors, ``deviation`` the squared distance from their mean times n^2,
    ``explained`` the component's part of all variance, and ``identity_error`` how far the covariance of
    the distinct vectors' ``whitened`` is from the identity.
    """
    spark = embeddings.sparkSession
    rows = shared.checkpointed(as_steps(embeddings, vector, scale))
    fit = shared.checkpointed(rows.select("x").distinct())
    found = spectrum(fit)
    if not found:
        return spark.createDataFrame([], f"{RESULT}, identity_error double")
    n, sums = found.n, found.sums
    basis = np.linalg.qr(found.vectors)[0]
    variances, turn = np.linalg.eigh(summed_products(fit, n, sums, basis))
    total = variances.sum()
    largest = np.argsort(-variances, kind="stable")[:components]
    variances, axes = variances[largest], (basis @ turn)[:, largest]
    axes *= np.sign(axes[np.abs(axes).argmax(axis=0), range(len(largest))])
    positive = variances > max(total, 0) * len(sums) * TINY
    onto = np.where(positive, axes / np.sqrt(np.where(positive, variances, 1)), np.nan)
    error = np.abs(summed_products(fit, n, sums, onto[:, positive]) - np.eye(positive.sum())).max() if positive.any() else None
    mean = np.array([s / n for s in sums])
    explained = variances / total if total > 0 else np.full(len(largest), np.nan)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x, k = matrix(batch["x"]), len(largest)
                each = np.repeat(np.arange(batch.num_rows), k)
                yield pa.RecordBatch.from_arrays([
                    batch["vec_id"].take(each), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(each), n)), squared_deviations(x, n, sums).take(each),
                    pa.array(((x - mean) @ onto).ravel(), from_pandas=True),
                    pa.array(np.tile(explained, len(x)), from_pandas=True)],
                    names=["vec_id", "component", "n", "deviation", "whitened", "explained"])

    return rows.mapInArrow(project, RESULT).withColumn("identity_error", F.lit(error).cast("double"))
