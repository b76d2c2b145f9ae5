"""Whitening of embeddings: uncorrelated components of variance one.

Tasks add up the covariance in double precision. Its eigenvectors are first found in single
precision, then corrected by matrix products in double precision (Ogita and Aishima), which
doubles the number of right digits with each step. Where eigenvalues lie too close together
for that correction, the vectors of the cluster are told apart by a small problem of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from volumewatch.llm.tables import read_table

COMPONENTS = 32
SCALE = 64
_LARGEST = 2.0**52  # beyond it a double no longer holds every whole number
_FLAT = 1e-10  # a share of the largest variance that rounding alone can make
_STEPS = 8


@dataclass
class Whitening:
    """What whitening needs to know of the vectors it was fitted to."""

    n: int
    sums: list[int]  # of the scaled components, one for each dimension
    variances: np.ndarray  # eigenvalues, falling
    projection: np.ndarray  # eigenvectors over the roots of their eigenvalues, as columns
    explained: np.ndarray  # share of each component in the whole variance
    identity_error: float = 0.0

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums]) if self.n else np.zeros(len(self.sums))


def scaled_rows(column: pa.ListArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The rows that can be used, and their components times 64, rounded down.

    Unusable are NULL vectors and vectors with a component that is NULL, not finite or too
    large for exact sums. Vectors shorter than ``width`` are filled up with zeros.
    """
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    values = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(column)), lengths)
    place = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    with np.errstate(invalid="ignore", over="ignore"):
        whole = np.floor(values * SCALE)
        fits = np.abs(whole) < _LARGEST
    usable = column.is_valid().to_numpy(zero_copy_only=False)
    usable[row[~fits]] = False
    kept = usable[row]
    rows = np.zeros((len(column), width))
    rows[row[kept], place[kept]] = whole[kept]
    return usable, rows[usable]


def _vectors(embeddings: DataFrame) -> DataFrame:
    return embeddings.select("embedding")


def count_and_sum(embeddings: DataFrame) -> tuple[int, list[int]]:
    """How many vectors can be used, and the exact sum of their scaled components by dimension."""
    width = embeddings.agg(F.max(F.size("embedding"))).first()[0] or 0

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, rows = scaled_rows(batch.column(0), max(width, 0))
            sums = [len(rows), *(sum(map(int, c)) for c in rows.T)] if np.abs(rows).sum() >= _LARGEST else None
            sums = sums or [len(rows), *rows.sum(axis=0).astype(np.int64).tolist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(sums)), pa.int32()), pa.array(sums, pa.decimal128(38, 0))], names=["place", "total"]
            )

    parts = _vectors(embeddings).mapInArrow(add, "place int, total decimal(38,0)")
    totals = {r["place"]: int(r["total"]) for r in parts.groupBy("place").agg(F.sum("total").alias("total")).collect()}
    return totals.get(0, 0), [totals.get(i, 0) for i in range(1, max(width, 0) + 1)]


def covariance(embeddings: DataFrame, n: int, width: int, transform: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The covariance, with divisor ``n``, of what ``transform`` makes of the scaled vectors.

    ``transform`` centres them. Each task keeps one matrix; matrices are added up between
    executors, and only the last one reaches the driver.
    """

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            rows = transform(scaled_rows(batch.column(0), width)[1])
            rows = np.hstack([rows, np.ones((len(rows), 1))])
            total = total + rows.T @ rows
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], names=["product"])

    products = _vectors(embeddings).mapInArrow(multiply, "product binary").rdd.map(lambda r: np.frombuffer(r[0]))
    whole = products.treeAggregate(np.zeros(1), np.add, np.add)
    size = int(np.sqrt(len(whole)))
    whole = whole.reshape(size, size) / n
    # What is left of the mean after centring is a rounding error; it is taken off too.
    return whole[:-1, :-1] - np.outer(whole[-1, :-1], whole[-1, :-1])


def clusters(values: np.ndarray, distance: float) -> list[np.ndarray]:
    """Places of eigenvalues that form a chain of steps no wider than ``distance``."""
    order = np.argsort(values)
    cuts = np.flatnonzero(np.diff(values[order]) > distance) + 1
    return [part for part in np.split(order, cuts) if len(part) > 1]


def refine_eigenvectors(matrix: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and vectors of a symmetric matrix, from approximate vectors."""
    vectors = vectors.astype(np.float64)
    for _ in range(_STEPS):
        missing = np.eye(len(matrix)) - vectors.T @ vectors
        turned = vectors.T @ matrix @ vectors
        turned = (turned + turned.T) / 2  # uneven rounding would turn close vectors out of square
        values = np.diag(turned) / (1 - np.diag(missing))
        off = np.linalg.norm(turned - np.diag(values), 2)
        close = 2 * (off + np.abs(values).max() * np.linalg.norm(missing, 2))
        gaps = values[None, :] - values[:, None]
        apart = np.abs(gaps) > close
        change = np.where(apart, (turned + values * missing) / np.where(apart, gaps, 1), missing / 2)
        vectors = vectors + vectors @ change
        for group in clusters(values, close):
            own = vectors[:, group]
            centre = values[group].mean()
            _, turn = np.linalg.eigh(own.T @ (matrix @ own - centre * own))
            vectors[:, group] = own @ turn
        if close <= len(matrix) * np.finfo(np.float64).eps * np.abs(values).max():
            break  # what is left is rounding
    vectors = vectors / np.linalg.norm(vectors, axis=0)
    values = np.einsum("ij,ij->j", vectors, matrix @ vectors)
    order = np.argsort(-values)
    return values[order], vectors[:, order]


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors: single precision first, then refined."""
    size = np.abs(matrix).max(initial=0)
    if not size:
        return np.zeros(len(matrix)), np.eye(len(matrix))
    return refine_eigenvectors(matrix, np.linalg.eigh((matrix / size).astype(np.float32))[1])


def fit_whitening(embeddings: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Fit to all vectors of the column ``embedding``.

    Components that no vector varies in are left out, so there may be fewer than asked for.
    """
    n, sums = count_and_sum(embeddings)
    width = len(sums)
    model = Whitening(n, sums, np.zeros(0), np.zeros((width, 0)), np.zeros(0))
    if not n or not width:
        return model
    mean = model.mean
    matrix = covariance(embeddings, n, width, lambda rows: rows - mean)
    values, vectors = eigenvectors(matrix)
    kept = np.flatnonzero(values > _FLAT * values[0])[:components]
    if not len(kept):
        return model
    model.variances = values[kept]
    model.projection = projection = vectors[:, kept] / np.sqrt(values[kept])
    model.explained = values[kept] / np.trace(matrix)
    whitened = covariance(embeddings, n, width, lambda rows: (rows - mean) @ projection)
    model.identity_error = float(np.abs(whitened - np.eye(len(kept))).max())
    return model


def deviations(rows: np.ndarray, n: int, sums: list[int]) -> list[int]:
    """Each row's squared distance from the mean times the square of ``n``, exact."""
    largest = n * np.abs(rows).max(initial=0) + max(map(abs, sums), default=0)
    if largest**2 * max(1, len(sums)) < 2.0**62:
        return ((rows.astype(np.int64) * n - np.array(sums, np.int64)) ** 2).sum(axis=1).tolist()
    return [sum((n * int(x) - s) ** 2 for x, s in zip(row, sums, strict=True)) for row in rows]


def whiten(embeddings: DataFrame, model: Whitening) -> DataFrame:
    """``embeddings`` with ``deviation`` and ``whitened``, an array of a number for each component.

    Rows whose vector cannot be used (see ``scaled_rows``) are left out; repeated rows stay.
    ``deviation`` is exact, or NULL where it has more than 38 digits. Columns of these names
    are replaced, all others stay.
    """
    others = embeddings.drop("deviation", "whitened")
    names = others.columns
    place = names.index("embedding")
    sums, n, mean, projection = model.sums, model.n, model.mean, model.projection

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            usable, rows = scaled_rows(batch.column(place), len(sums))
            far = [d if d < 10**38 else None for d in deviations(rows, n, sums)]
            values = (rows - mean) @ projection
            ends = np.arange(len(rows) + 1, dtype=np.int32) * projection.shape[1]
            kept = batch.filter(pa.array(usable))
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(far, pa.decimal128(38, 0)), pa.ListArray.from_arrays(ends, values.reshape(-1))],
                names=[*names, "deviation", "whitened"],
            )

    added = [T.StructField("deviation", T.DecimalType(38, 0)), T.StructField("whitened", T.ArrayType(T.DoubleType()))]
    return others.mapInArrow(apply, T.StructType([*others.schema, *added]))


def whitened_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """The first 32 whitened components of every embedding, one row for each."""
    embeddings = read_table(spark, location, "embeddings").select("vec_id", "embedding")
    model = fit_whitening(embeddings)
    shares = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    return (
        whiten(embeddings, model)
        .select("vec_id", F.col("deviation").try_cast("bigint").alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
        .select(
            "vec_id",
            (F.col("place") + 1).alias("component"),
            F.lit(model.n).cast("bigint").alias("n"),
            "deviation",
            "whitened",
            F.get(shares, F.col("place")).alias("explained"),
            F.lit(model.identity_error).alias("identity_error"),
        )
    )
