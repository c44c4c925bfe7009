"""Nearest neighbours by inner product, with randomly rotated one-bit codes.

Each vector, taken from the mean of its block and rotated at random, is reduced to
the signs of its components: one bit per dimension.  Two scalars go with the code:
the vector's length, and its inner product with the unit vector of its signs.  They
turn the product of a query with the packed signs into an estimate of the true inner
product, with an error that is bounded with high probability.  Only vectors that
the bound leaves among the nearest are compared exactly.

Queries and vectors are dealt into blocks by a hash of their ids, and every pair of
blocks is one task of bounded size; no task sees a whole table.  Tasks return their
best, of which the overall best are chosen.

Vectors that are NULL, zero, or hold a NULL or non-finite component take no part,
neither do those without an id.  Only vectors of equal length are compared.  Equal
products rank by smaller id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

QUERY_BLOCK = 4096
VECTOR_BLOCK = 4096
#: Standard deviations of the estimate's error that the bound allows for.
CONFIDENCE = 3.0
_BATCH = 256

FOUND = "query_id long, vec_id long, score double"


def rotation(dimensions: int, seed: int = 7) -> np.ndarray:
    """A random orthogonal matrix, the same for every task."""
    gauss = np.random.default_rng(seed).standard_normal((dimensions, dimensions))
    q, r = np.linalg.qr(gauss)
    return q * np.sign(np.diag(r))


class OneBitCodes:
    """Packed signs and correction scalars of a block of vectors."""

    def __init__(self, vectors: np.ndarray):
        self.dimensions = vectors.shape[1]
        self.turn = rotation(self.dimensions)
        self.centre = vectors.mean(axis=0)
        apart = vectors - self.centre
        self.length = np.linalg.norm(apart, axis=1)
        unit = apart @ self.turn / np.where(self.length > 0, self.length, 1)[:, None]
        self.codes = np.packbits(unit > 0, axis=1)
        # a vector at the centre has length 0, which makes any correction harmless
        self.fit = np.maximum(np.abs(unit).sum(axis=1) / np.sqrt(self.dimensions), 1e-3)
        spread = np.sqrt(np.maximum(0, 1 - self.fit**2) / max(1, self.dimensions - 1))
        self.error = CONFIDENCE * self.length * spread / self.fit

    def estimate(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Estimated inner products, queries by vectors, and their error bounds."""
        turned = queries @ self.turn / np.sqrt(self.dimensions)
        padded = np.zeros((len(queries), self.codes.shape[1] * 8))
        padded[:, : self.dimensions] = turned
        signs = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) * 2.0 - 1
        products = np.zeros((len(queries), len(self.codes)), np.float32)
        for byte in range(self.codes.shape[1]):
            # the share of this byte's eight dimensions, for all its 256 values
            table = (padded[:, byte * 8 : byte * 8 + 8] @ signs.T).astype(np.float32)
            products += table[:, self.codes[:, byte]]
        scale = self.length / self.fit
        norms = np.linalg.norm(queries, axis=1)
        return products * scale + (queries @ self.centre)[:, None], norms[:, None] * self.error


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(values), -1)


def _search_block(k: int):
    def search(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if queries.num_rows and vectors.num_rows:
            query_ids = queries["vec_id"].to_numpy()
            ids = vectors["vec_id"].to_numpy()
            points, all_queries = _matrix(vectors["vector"]), _matrix(queries["vector"])
            codes = OneBitCodes(points)
            for at in range(0, len(query_ids), _BATCH):
                batch = all_queries[at : at + _BATCH]
                own = query_ids[at : at + _BATCH, None] == ids
                estimate, error = codes.estimate(batch)
                lower = np.where(own, -np.inf, estimate - error)
                place = max(0, len(ids) - k - 1)
                bar = np.partition(lower, place, axis=1)[:, place : place + 2].min(axis=1)
                chosen = (estimate + error >= bar[:, None]) & ~own
                columns = np.flatnonzero(chosen.any(axis=0))
                exact = np.where(chosen[:, columns], batch @ points[columns].T, -np.inf)
                for row, scores in enumerate(exact):
                    if len(scores) > k:
                        near = np.flatnonzero(scores >= np.partition(scores, -k)[-k] - 1e-9)
                    else:
                        near = np.arange(len(scores))
                    near = columns[near[scores[near] > -np.inf]]
                    # summed alike for every pair, so that equal vectors tie exactly
                    score = (points[near] * batch[row]).sum(axis=1)
                    best = np.lexsort((ids[near], -score))[:k]
                    found.append((np.full(len(best), query_ids[at + row]), ids[near[best]], score[best]))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [[], [], []]
        types = (pa.int64(), pa.int64(), pa.float64())
        return pa.table(
            [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
            names=["query_id", "vec_id", "score"],
        )

    return search


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query its ``k`` nearest vectors
    other than itself.  Both frames have ``vec_id`` and ``embedding``."""

    def usable(df: DataFrame) -> DataFrame:
        finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
        return (
            df.select(
                F.col("vec_id").cast("long").alias("vec_id"),
                F.col("embedding").cast("array<double>").alias("vector"),
                F.size("embedding").alias("dimensions"),
            )
            .where("vec_id IS NOT NULL AND vector IS NOT NULL")
            .where(F.forall("vector", finite) & F.exists("vector", lambda x: x != 0))
        )

    def blocks(df: DataFrame, rows: int) -> int:
        return df.count() // rows + 1

    def dealt(df: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n_own))).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)).cast("array<long>"))
        )

    asked, n_vectors, n_queries = usable(queries), blocks(vectors, VECTOR_BLOCK), blocks(queries, QUERY_BLOCK)
    keys = ["dimensions", "query_block", "vector_block"]
    found = (
        dealt(asked, "query_block", n_queries, "vector_block", n_vectors)
        .groupBy(*keys)
        .cogroup(
            dealt(usable(vectors), "vector_block", n_vectors, "query_block", n_queries).groupBy(*keys)
        )
        .applyInArrow(_search_block(k), FOUND)
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
