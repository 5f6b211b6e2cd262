"""Nearest neighbours by inner product, with randomly rotated one-bit codes.

Each vector is rotated at random and only the signs of its coordinates are kept,
one bit each, with two scalars that correct what the signs lose. Inner products
with a query are estimated from the codes, with a bound on the error. A query's
best estimates are computed exactly first; then every vector whose estimate could
still beat the last of them is. Nothing else touches the original vectors.

Vectors and queries are dealt out in blocks, and each task searches one block of
vectors for one block of queries.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.lake import read_table

BLOCK_ROWS = 16_384
QUERY_ROWS = 128            # queries whose estimates are held in memory at once
ERROR_WIDTH = 3.0           # standard deviations of the estimate's error that the bound spans
# Relative error of estimates in single precision.
ROUNDING = 1e-6
SEED = 7


def rotation(dim: int, seed: int = SEED) -> np.ndarray:
    """A random rotation, the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng([seed, dim]).standard_normal((dim, dim)))
    return q * np.sign(np.diag(r))


class OneBitCodes:
    """The signs of rotated vectors, around their mean, as packed bits with scalars."""

    def __init__(self, vectors: np.ndarray, seed: int = SEED):
        self.dim = vectors.shape[1]
        self.turn = rotation(self.dim, seed)
        self.centre = vectors.mean(axis=0)
        turned = (vectors - self.centre) @ self.turn
        self.bits = np.packbits(turned > 0, axis=1)
        norms = np.linalg.norm(turned, axis=1)
        # Cosine between a vector and its code; the estimate is divided by it.
        fit = np.abs(turned).sum(axis=1) / np.sqrt(self.dim) / np.where(norms > 0, norms, 1)
        fit = np.where(norms > 0, fit, 1.0)
        self.scale = norms / fit / np.sqrt(self.dim)
        self.error = norms * np.sqrt(np.maximum(1 - fit**2, 0)) / fit / np.sqrt(max(self.dim - 1, 1))
        self.error += ROUNDING * (norms + np.linalg.norm(self.centre))

    def estimate(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Inner products of each query (row) with each vector, and the bounds of their errors."""
        turned = (queries @ self.turn).astype(np.float32)
        signs = np.unpackbits(self.bits, axis=1, count=self.dim).astype(np.float32) * 2 - 1
        products = turned @ signs.T * self.scale.astype(np.float32) + (queries @ self.centre)[:, None]
        return products, ERROR_WIDTH * np.linalg.norm(queries, axis=1)[:, None] * self.error


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                 k: int) -> pd.DataFrame:
    """The ``k`` nearest of ``vectors`` for each query but itself, ties to smaller ids."""
    codes = OneBitCodes(vectors)
    found = []
    for at in range(0, len(queries), QUERY_ROWS):
        estimates, errors = codes.estimate(queries[at:at + QUERY_ROWS])
        for q, guess, error in zip(range(at, len(queries)), estimates, errors):
            guess[ids == query_ids[q]] = -np.inf

            def exact(rows: np.ndarray, query: np.ndarray = queries[q]) -> np.ndarray:
                return np.einsum("ij,j->i", vectors[rows], query)

            if len(ids) > 4 * k:
                first = np.argpartition(-guess, 4 * k)[:4 * k]
                first = first[guess[first] > -np.inf]
                least = np.sort(exact(first))[-k:][0]
                rows = np.union1d(np.flatnonzero(guess + error >= least), first)
            else:
                rows = np.flatnonzero(guess > -np.inf)
            scores = exact(rows)
            best = np.lexsort((ids[rows], -scores))[:k]
            found.append((np.full(len(best), query_ids[q]), ids[rows[best]], scores[best]))
    columns = [np.concatenate(x) for x in zip(*found)] if found else [[], [], []]
    return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns)))


def _usable(vector: Column) -> Column:
    """Neither null nor zero, and all components finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, vec_id: str = "vec_id",
                       embedding: str = "embedding", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest found for the rows where ``is_query`` holds.

    ``score`` is the exact inner product in double precision. Vectors that are
    null or zero, or hold a null or non-finite component, and rows without an id
    take no part, and only vectors of equal length are compared. Rows equal in id
    and vector count once. A query with fewer candidates gets all of them.
    """
    rows = (vectors.select(F.col(vec_id).cast("long").alias("vec_id"),
                           F.col(embedding).cast("array<double>").alias("vector"), is_query.alias("asks"))
            .where(F.col("vec_id").isNotNull() & _usable(F.col("vector")))
            .dropDuplicates(["vec_id", "vector"]).withColumn("dim", F.size("vector")))
    n = rows.agg(F.count(F.lit(1)).alias("rows"), F.count_if("asks").alias("queries")).first()
    blocks, sets = n["rows"] // block_rows + 1, n["queries"] // block_rows + 1
    places = {"block": F.pmod(F.xxhash64("vec_id", "vector"), F.lit(blocks)),
              "set": F.pmod(F.xxhash64("vector", "vec_id"), F.lit(sets))}

    def every(name: str, count: int) -> dict[str, Column]:
        return places | {name: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))}

    def search(near: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        if not len(near) or not len(asking):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return search_block(near["vec_id"].to_numpy(), np.stack(near["vector"]),
                            asking["vec_id"].to_numpy(), np.stack(asking["vector"]), k)

    key = ["dim", "block", "set"]
    found = (rows.withColumns(every("set", sets)).select(*key, "vec_id", "vector").groupBy(*key)
             .cogroup(rows.where("asks").withColumns(every("block", blocks)).select(*key, "vec_id", "vector")
                      .groupBy(*key))
             .applyInPandas(search, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth id."""
    return nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
