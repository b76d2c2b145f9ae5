"""Exact top-k search by inner product with a vector-approximation file.

Every vector is stored once more as cell numbers, one byte for each component. A scan of the
cells bounds the scores of all vectors; exact vectors are then read in the order of their
bounds: first as many as results are wanted, then those whose bound still reaches the worst
of these. Most vectors are never read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from volumewatch.llm.bloom import membership
from volumewatch.llm.tables import read_table, settle

RESULTS = 20
SCALE = 64
QUERY_STEP = 20
CELLS = 256
QUERIES_PER_BLOCK = 1024
ROWS_PER_BLOCK = 8192


def scaled_vectors(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id, vector``: components times ``scale``, rounded down; unusable vectors left out."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return embeddings.where(F.col("embedding").isNotNull() & usable & F.col("vec_id").isNotNull()).select(
        "vec_id", whole.alias("vector")
    )


class Grid:
    """Equally wide cells between the least and the greatest value of each component."""

    def __init__(self, low: np.ndarray, high: np.ndarray):
        self.low = low
        self.step = np.maximum((high - low) / CELLS, 1e-9)

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        return np.clip((vectors - self.low) / self.step, 0, CELLS - 1).astype(np.uint8)

    def upper_bounds(self, queries: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A bound that no score exceeds, for each query and cell, and how far below it a score can lie."""
        scaled = queries * self.step
        reach = np.abs(scaled).sum(axis=1) * (1 + 1e-6) + 1e-6  # with room for rounding
        fixed = queries @ self.low + np.maximum(scaled, 0).sum(axis=1) + 1e-6 * reach
        return scaled @ codes.T.astype(np.float64) + fixed[:, None], reach


def fit_grid(vectors: DataFrame) -> Grid:
    """The grid over all vectors; only two numbers for each component reach the driver."""
    width = max(vectors.agg(F.max(F.size("vector"))).first()[0] or 1, 1)

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                held = _matrix(batch["vector"], width)
                columns = [pa.array(range(width), pa.int32()), pa.array(held.min(axis=0)), pa.array(held.max(axis=0))]
                yield pa.RecordBatch.from_arrays(columns, names=["place", "low", "high"])

    found = vectors.select("vector").mapInArrow(ends, "place int, low double, high double")
    rows = sorted(found.groupBy("place").agg(F.min("low"), F.max("high")).collect())
    low, high = np.array([r[1:] for r in rows]).reshape(-1, 2).T if rows else np.zeros((2, width))
    return Grid(low, high)


def scan_cells(numbered: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query_id, row, vec_id, upper, place``: the vectors that can be among a query's best ``k``.

    ``upper`` bounds the score, and ``place`` counts a query's vectors by it. Queries and
    cells meet in blocks, each pair of blocks in one row; a block passes on what its own best
    ``k`` don't rule out, and so do all blocks together.
    """
    groups = max(1, -(-queries.count() // QUERIES_PER_BLOCK))
    grid = fit_grid(numbered)
    width = len(grid.low)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_PER_BLOCK):
                part = batch.slice(start, ROWS_PER_BLOCK)
                columns = [[part[c].to_pylist()] for c in ("row", "vec_id")]
                columns.append([grid.codes(_matrix(part["vector"], width)).tobytes()])
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["rows", "ids", "codes"])

    cells = settle(numbered.mapInArrow(encode, "rows array<bigint>, ids array<bigint>, codes binary"))
    asked = (
        queries.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int").alias("block"))
        .agg(F.collect_list(F.struct("vec_id", "vector")).alias("asked"))
        .select("block", F.col("asked.vec_id").alias("query_ids"), F.col("asked.vector").alias("queries"))
    )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number in range(batch.num_rows):
                rows, ids, query_ids = (batch[c][number].values.to_numpy() for c in ("rows", "ids", "query_ids"))
                codes = np.frombuffer(batch["codes"][number].as_py(), np.uint8).reshape(len(ids), width)
                wanted = _matrix(batch["queries"][number].values, width)
                for start in range(0, len(wanted), 128):
                    upper, reach = grid.upper_bounds(wanted[start : start + 128], codes)
                    asking = query_ids[start : start + 128]
                    upper[asking[:, None] == ids[None, :]] = -np.inf
                    best = np.partition(upper, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(upper), -np.inf)
                    query, found = np.nonzero((upper >= (best - reach)[:, None]) & (upper > -np.inf))
                    columns = [asking[query], rows[found], ids[found], upper[query, found], reach[query]]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c) for c in columns], names=["query_id", "row", "vec_id", "upper", "reach"]
                    )

    met = cells.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))).join(asked, "block").drop("block")
    bounded = met.mapInArrow(scan, "query_id bigint, row bigint, vec_id bigint, upper double, reach double")
    of_query = Window.partitionBy("query_id")
    placed = bounded.withColumn("place", F.row_number().over(of_query.orderBy(F.desc("upper"), "row")))
    last = F.max(F.when(F.col("place") == k, F.col("upper"))).over(of_query)
    return (
        placed.withColumn("last", last)
        .where(F.col("last").isNull() | (F.col("upper") >= F.col("last") - F.col("reach")))
        .drop("last", "reach")
    )


def read_scores(candidates: DataFrame, numbered: DataFrame, queries: DataFrame) -> DataFrame:
    """``query_id, vec_id, score`` of the candidates, from their exact vectors.

    Vectors that are surely no candidates stay where they are."""

    @F.pandas_udf("bigint")
    def product(ones: pd.Series, others: pd.Series) -> pd.Series:
        pairs = ((a[: len(b)], b[: len(a)]) for a, b in zip(ones, others, strict=True))
        return pd.Series([int(a @ b) for a, b in pairs], dtype="int64")

    chosen = numbered.where(membership(candidates.select("row"))(F.col("row"))).select("row", "vector")
    asked = queries.select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"))
    read = candidates.join(chosen, "row").join(asked, "query_id")
    return read.select("query_id", "vec_id", product("vector", "query").alias("score"))


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = RESULTS) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` best vectors other than its own.

    Both tables have ``vec_id, vector`` with whole-numbered components; scores are exact
    while they stay below 2**53. Ties go to the smaller vec_id; a query with fewer
    candidates gets them all. Of vectors of unequal length the shorter one counts as
    filled up with zeros. Rows that repeat a vec_id are vectors of their own.
    """
    numbered = settle(vectors.select("vec_id", "vector")).withColumn("row", F.monotonically_increasing_id())
    candidates = settle(scan_cells(numbered, queries, k))
    first = settle(read_scores(candidates.where(F.col("place") <= k), numbered, queries))
    # With k scores known, only bounds that reach the least of them can still change the result.
    worst = first.groupBy("query_id").agg(F.min("score").alias("worst"))
    open_still = candidates.where(F.col("place") > k).join(worst, "query_id").where("upper >= worst").drop("worst")
    scored = first.unionByName(read_scores(open_still, numbered, queries))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        scored.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    lengths = np.diff(vectors.offsets.to_numpy())
    whole = np.zeros((len(vectors), max(width, 1)))
    whole[np.arange(whole.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return whole


def nearest_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """The 20 best matches, among all embeddings, of every embedding whose id is divisible by 20."""
    vectors = scaled_vectors(read_table(spark, location, "embeddings"))
    return top_inner_products(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))
