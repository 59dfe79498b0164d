"""Whiten embeddings: project them on their principal directions, scaled to unit variance.

The centred vectors are rows of a tall matrix X.  Golub-Kahan-Lanczos
bidiagonalisation alternates the products X v and X'u.  Every left vector u is
X w for a short vector w, so only short vectors are kept, and one pass over the
table does both products of a step.  Each new vector is made orthogonal to all
earlier ones.  The singular values of the small bidiagonal matrix give the
deviations, its singular vectors the components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.runtime import materialize

#: A direction holding less than this share of the largest deviation counts as constant.
NEGLIGIBLE = 1e-10
#: Entries become whole numbers: floor(GRID * entry) + SHIFT.
GRID, SHIFT = 64, 1_000_000


@dataclass
class Whitening:
    n: int
    sums: np.ndarray          # per dimension, whole numbers
    components: np.ndarray    # one column each
    deviations: np.ndarray    # standard deviation along each component
    total_variance: float
    identity_error: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        return _centred(x, self.n, self.sums)


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Whole numbers are subtracted first, so nothing is lost to rounding."""
    near = sums // n
    return (x - near).astype(float) - (sums - near * n) / n


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _total(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """Sum of ``part(rows)`` over the table: one short vector per task is shuffled."""
    width = pa.float64() if kind == "double" else pa.int64()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                found = part(_matrix(batch.column(0)))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total, width)], names=["at", "value"])

    rows = vectors.select("x").mapInArrow(add, f"at bigint, value {kind}").groupBy("at").agg(F.sum("value").alias("value"))
    return np.array([r["value"] for r in sorted(rows.collect())])


def _orthogonal(vector: np.ndarray, basis: list[np.ndarray]) -> np.ndarray:
    for _ in range(2):
        for b in basis:
            vector = vector - b * (b @ vector)
    return vector


def bidiagonalise(vectors: DataFrame, n: int, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Singular values and right singular vectors (columns) of the centred rows, largest first."""
    d, draw = len(sums), np.random.default_rng(11)
    right: list[np.ndarray] = []      # v
    short: list[np.ndarray] = []      # w, where u = X w
    back: list[np.ndarray] = []       # X'u
    small = np.zeros((d, d))
    largest, v = 0.0, _orthogonal(draw.normal(size=d), [])
    v /= np.linalg.norm(v)
    for step in range(d):
        right.append(v)
        p = v.copy()
        if step:
            small[step - 1, step] = back[-1] @ v
            p = p - small[step - 1, step] * short[-1]
        lefts = np.array(short).T if short else np.zeros((d, 0))

        def products(x, p=p, lefts=lefts):
            rows = _centred(x, n, sums)
            y = rows @ p
            return np.concatenate([rows.T @ y, [y @ y], (rows @ lefts).T @ y])

        found = _total(vectors, products)
        z, squares, shared = found[:d], found[d], found[d + 1 :]
        for c, w, b in zip(shared, short, back):
            p, z = p - c * w, z - c * b
        length = np.sqrt(max(0.0, squares - shared @ shared))
        largest = max(largest, length)
        if length > NEGLIGIBLE * largest:
            small[step, step] = length
            short.append(p / length)
            back.append(z / length)
        else:
            short.append(np.zeros(d))
            back.append(np.zeros(d))
        v = _orthogonal(back[-1], right)
        if step + 1 < d and np.linalg.norm(v) <= NEGLIGIBLE * max(largest, 1e-300):
            v = _orthogonal(draw.normal(size=d), right)   # this part is complete: go on beside it
        v = _orthogonal(v / (np.linalg.norm(v) or 1.0), right)
        v /= np.linalg.norm(v) or 1.0
    _, values, turned = np.linalg.svd(small)
    return values, np.array(right).T @ turned.T


def grid_vectors(embeddings: DataFrame, vector_col: str = "embedding") -> DataFrame:
    """Adds ``x``, the vector in whole numbers, to the rows that have one.

    Left out are null and empty vectors, those with a null, non-finite or
    enormous entry (beyond 1e16), and those whose length is not the usual one.
    """
    bad = F.exists(vector_col, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) > 1e16))
    usable = embeddings.where(F.col(vector_col).isNotNull() & (F.size(vector_col) > 0)).where(~bad)
    sizes = usable.groupBy(F.size(vector_col).alias("size")).count().orderBy(F.col("count").desc(), "size").first()
    whole = F.transform(vector_col, lambda c: F.floor(c.cast("double") * GRID).cast("bigint") + SHIFT)
    return usable.where(F.size(vector_col) == (sizes["size"] if sizes else 0)).withColumn("x", whole)


def fit_whitening(rows: DataFrame, components: int = 16) -> Whitening | None:
    """Fit on the distinct vectors ``x``; None without rows.

    Directions without variance get no component, so there may be fewer than asked for.
    """
    vectors = materialize(rows.select("x").distinct(), "distinct-vectors")
    n = vectors.count()
    if not n:
        return None
    sums = np.array([int(s) for s in _total(vectors, lambda x: x.sum(axis=0), "bigint")], dtype=np.int64)
    values, directions = bidiagonalise(vectors, n, sums)
    kept = int(np.sum(values[:components] > NEGLIGIBLE * max(values[0], 1e-300)))
    chosen, deviations = directions[:, :kept], values[:kept] / np.sqrt(n)
    scaled = chosen / deviations

    def moments(x):
        white = _centred(x, n, sums) @ scaled
        return np.concatenate([white.sum(axis=0), (white.T @ white).ravel()])

    error = 0.0
    if kept:
        found = _total(vectors, moments) / n
        mean, products = found[:kept], found[kept:].reshape(kept, kept)
        error = float(np.abs(products - np.outer(mean, mean) - np.eye(kept)).max())
    return Whitening(n, sums, chosen, deviations, float(values @ values / n), error)


def whiten(rows: DataFrame, fit: Whitening, id_col: str = "vec_id") -> DataFrame:
    """``<id_col>, deviation, whitened`` (array, one entry per component) of every row with ``x``.

    ``deviation`` is the exact sum of (n * x - sum)^2 over the dimensions, null
    where it exceeds a long integer.
    """
    scaled = fit.components / fit.deviations

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = _matrix(batch.column(1))
                apart = fit.n * x - fit.sums
                too_large = ((fit.n * fit.centred(x)) ** 2).sum(axis=1) >= 2.0**63
                white = fit.centred(x) @ scaled
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array((apart * apart).sum(axis=1), mask=too_large),
                     pa.array(list(white), pa.list_(pa.float64()))], names=[id_col, "deviation", "whitened"])

    chosen = rows.select(id_col, "x")
    kind = chosen.schema[0].dataType.simpleString()
    return chosen.mapInArrow(project, f"`{id_col}` {kind}, deviation bigint, whitened array<double>")


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Every embedding on the sixteen strongest components, one row each."""
    rows = grid_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))
    fit = fit_whitening(rows)
    if fit is None:
        return spark.createDataFrame([], "vec_id bigint, component int, n bigint, deviation bigint, whitened double, "
                                         "explained double, identity_error double")
    shares = F.array(*[F.lit(float(s * s / fit.total_variance)) for s in fit.deviations]).cast("array<double>")
    return whiten(rows, fit).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(fit.n).cast("bigint").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(fit.identity_error).alias("identity_error"))
