"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The centred vectors form a tall matrix X. Starting from any direction v, the
products X v and X' u are taken in turn; each new direction is made orthogonal
to all before. That turns X into a small bidiagonal matrix, whose singular
values are those of X: its decomposition gives the principal components and
the deviations along them, without ever forming the covariance matrix.

Every step is one pass over the vectors. A left direction u has an entry for
every vector, but u is always X a for some short a, so only a is kept and no
task has to store or send entries of u.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoincidents.llm.storage import stored
from geoincidents.sources.tables import read_table

SCALE = 1024.0
OFFSET = 100_000
COMPONENTS = 8
LOST = 1e-11
"""A direction whose length falls below this share of the largest one holds rounding errors only."""
LARGEST = 2 ** 63 - 1


@dataclass(frozen=True)
class Whitening:
    """Size and exact sums of the fitted vectors, unit components as rows, variances along them, and the total variance."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total: float

    def whiten(self, centred: np.ndarray) -> np.ndarray:
        return centred @ (self.components / np.sqrt(self.variances)[:, None]).T


def whole_vectors(vectors: DataFrame, scale: float = SCALE, offset: int = OFFSET,
                  id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``id`` and ``x``, the components as ``floor(scale * c) + offset``.

    Vectors that are null or hold null or non-finite components are left out.
    """
    vector = F.col(vector_column).cast("array<double>")
    finite = F.forall("v", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return (vectors.select(F.col(id_column).cast("long").alias("id"), vector.alias("v"))
            .where(F.col("v").isNotNull() & finite)
            .select("id", F.transform("v", lambda c: F.floor(c * scale).cast("long") + offset).alias("x")))


def _offsets(batch: pa.RecordBatch, n: int, sums: np.ndarray, offset: int) -> np.ndarray:
    """For each row ``n * x - sums``, exactly. Components that a vector lacks count as 0."""
    lengths = pc.list_value_length(batch["x"]).to_numpy(zero_copy_only=False)
    rows = np.full((batch.num_rows, len(sums)), offset, np.int64)
    rows[np.arange(len(sums)) < lengths[:, None]] = batch["x"].flatten().to_numpy(zero_copy_only=False)
    fits = n * max(abs(int(rows.max(initial=0))), abs(int(rows.min(initial=0)))) < 2 ** 62
    return rows * n - sums.astype(np.int64) if fits else rows.astype(object) * n - sums


def _pass(x: DataFrame, n: int, sums: np.ndarray, offset: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all rows of ``part``, which takes a block of centred vectors and returns a short array."""
    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = part(_offsets(batch, n, sums, offset).astype(np.float64) / n)
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

    found = x.select("x").mapInArrow(parts, "place long, value double").groupBy("place").agg(F.sum("value")).collect()
    return np.array([value for _, value in sorted(found)])


def _orthogonal(vector: np.ndarray, to: list[np.ndarray]) -> np.ndarray:
    """The part of ``vector`` at right angles to the given unit vectors. A second round removes what rounding left."""
    for _ in range(2 if to else 0):
        vector = vector - np.array(to).T @ (np.array(to) @ vector)
    return vector


def fit_whitening(x: DataFrame, components: int = COMPONENTS, steps: int | None = None, offset: int = OFFSET,
                  seed: int = 3) -> Whitening:
    """Fit on all rows of ``x`` (see ``whole_vectors``), which is read once a step: store it first.

    ``steps`` bounds the number of steps. By default it is the number of
    dimensions, which leaves nothing out, so that equal deviations are all
    found; for long vectors a few times ``components`` give the leading ones
    closely. Only directions in which the vectors differ become components.
    """
    found = x.select(F.posexplode("x").alias("place", "value")).groupBy("place").agg(
        F.sum(F.col("value").cast("decimal(38,0)") - offset)).collect()
    n = x.count()
    sums = np.array([int(total) + n * offset for _, total in sorted(found)], dtype=object)
    d, draw = len(sums), np.random.default_rng(seed)
    steps = min(steps or d, d)
    right: list[np.ndarray] = []  # v, unit vectors
    left = np.zeros((d, 0))  # a for each u = X a
    seen = np.zeros((d, 0))  # X' u for each u
    matrix = np.zeros((steps, steps))
    v, beta, largest, total = draw.normal(size=d), 0.0, 0.0, 0.0
    for step in range(steps):
        v = _orthogonal(v, right)
        v /= np.linalg.norm(v)
        right.append(v)
        # w = X v - beta u, its length, and its products with X and with all u before it, in one pass.
        way = v - (beta * left[:, -1] if step else 0.0)

        def part(rows: np.ndarray, way=way, left=left) -> np.ndarray:
            w = rows @ way
            return np.r_[w @ w, rows.T @ w, (rows @ left).T @ w, np.square(rows).sum()]

        sums_of = _pass(x, n, sums, offset, part)
        if not len(sums_of):
            break
        total, shared = float(sums_of[-1]), sums_of[1 + d:-1]
        length = np.sqrt(max(0.0, sums_of[0] - shared @ shared))
        largest = max(largest, length)
        if length <= LOST * max(largest, np.sqrt(total)):
            # X v lies within the directions known: v adds no new u.
            matrix[:left.shape[1], step] = shared
            if step:
                matrix[left.shape[1] - 1, step] += beta
            v, beta = draw.normal(size=d), 0.0
            left, seen = np.c_[left, np.zeros(d)], np.c_[seen, np.zeros(d)]
            continue
        left = np.c_[left, (way - left @ shared) / length]
        seen = np.c_[seen, (sums_of[1:1 + d] - seen @ shared) / length]
        matrix[step, step] = length
        if step:
            matrix[:step, step] = shared
            matrix[step - 1, step] += beta
        v = _orthogonal(seen[:, -1] - length * v, right)
        beta = float(np.linalg.norm(v))
        if beta <= LOST * largest:
            v, beta = draw.normal(size=d), 0.0  # this part of the space is complete
    _, deviations, turned = np.linalg.svd(matrix[:len(right), :len(right)])
    used = min(components, int((deviations > 1e-9 * deviations.max(initial=0.0)).sum()))
    axes = turned[:used] @ np.array(right).reshape(len(right), d)
    return Whitening(n, sums, axes, deviations[:used] ** 2 / max(n, 1), total / max(n, 1))


def _whiten(fitted: Whitening, offset: int):
    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = _offsets(batch, fitted.n, fitted.sums, offset)
            if away.size and float(np.abs(away).max()) ** 2 * away.shape[1] >= 2.0 ** 62:
                away = away.astype(object)
            squares = np.minimum((away * away).sum(axis=1), LARGEST).astype(np.int64)
            whitened = fitted.whiten(away.astype(np.float64) / fitted.n)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(squares), pa.array(list(whitened), pa.list_(pa.float64()))],
                                             ["id", "deviation", "whitened"])
    return whiten


def whiten_vectors(x: DataFrame, fitted: Whitening, offset: int = OFFSET) -> DataFrame:
    """``id``, ``deviation`` and ``whitened`` (array) for rows of ``whole_vectors``.

    ``deviation`` is the sum over the dimensions of ``(n * x - sum)**2``; one
    beyond the range of a long is cut to its largest value. Null ids and
    repeated rows are kept.
    """
    return x.mapInArrow(_whiten(fitted, offset), "id long, deviation long, whitened array<double>")


def identity_error(x: DataFrame, fitted: Whitening, offset: int = OFFSET) -> float:
    """The largest absolute entry of the whitened vectors' covariance matrix minus the identity."""
    k = len(fitted.components)

    def part(rows: np.ndarray) -> np.ndarray:
        whitened = fitted.whiten(rows)
        return np.r_[whitened.sum(axis=0), (whitened.T @ whitened).ravel()]

    found = _pass(x, fitted.n, fitted.sums, offset, part) / max(fitted.n, 1)
    mean, squares = found[:k], found[k:].reshape(k, k)
    return float(np.abs(squares - np.outer(mean, mean) - np.eye(k)).max(initial=0.0))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the eight leading components, one row each. An empty table gives none."""
    x = stored(whole_vectors(read_table(spark, data_dir, "embeddings")), "whole-vectors")
    fitted = fit_whitening(x)
    shares = [float(share) for share in fitted.variances / fitted.total] if len(fitted.variances) else []
    explained = F.array(*map(F.lit, shares)).cast("array<double>")
    return (whiten_vectors(x, fitted)
            .select("id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select(F.col("id").alias("vec_id"), (F.col("place") + 1).cast("int").alias("component"),
                    F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(explained, F.col("place")).alias("explained"),
                    F.lit(identity_error(x, fitted)).alias("identity_error")))
