"""Connected components of an edge table, as iterated DataFrame joins.

The alternating large-star / small-star method (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014) rewrites the edge set until
every component is a star around its smallest node, in O(log^2 n) rounds.
Each round is a few partial aggregates and joins over the edge table; no node's
neighbourhood is ever gathered in one task, so a node of very high degree costs
only its edges. Lineage is cut after every round by writing the edges to the
cluster's shared checkpoint folder, so a lost executor recomputes at most one
round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import scratch_path


def _undirected(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of u to the smallest node of u's neighbourhood."""
    both = _undirected(edges)
    m = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    out = (both.join(m, "u").where(F.col("v") > F.col("u"))
               .select(F.col("v").alias("u"), F.col("m").alias("v")))
    return out.where(F.col("u") != F.col("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect u and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    m = down.groupBy("u").agg(F.min("v").alias("m"))
    moved = down.join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    out = moved.unionByName(m.select("u", F.col("m").alias("v")))
    return (out.where(F.col("u") != F.col("v"))
               .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
               .distinct())


def _is_stars(edges: DataFrame) -> bool:
    """True when every component is a star: each leaf has one edge and no centre is a leaf."""
    roles = (edges.select(F.col("u").alias("node"), F.lit(1).alias("leaf"), F.lit(0).alias("centre"))
                  .unionByName(edges.select(F.col("v").alias("node"), F.lit(0).alias("leaf"),
                                            F.lit(1).alias("centre"))))
    bad = (roles.groupBy("node").agg(F.sum("leaf").alias("leaf"), F.max("centre").alias("centre"))
                .where((F.col("leaf") > F.lit(1)) | ((F.col("leaf") >= F.lit(1))
                                                      & (F.col("centre") == F.lit(1)))))
    return bad.limit(1).count() == 0


def _cut(df: DataFrame) -> DataFrame:
    """``df`` written to a new folder of the shared one and read back, in as few parts as its size needs."""
    path = scratch_path(df.sparkSession, "edges")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, component)`` for every node of an edge, component = smallest node.

    Nodes are compared in their natural order (strings by code point). Nodes
    without edges are not returned; callers add them as their own components.
    The loop ends when the edge set is a set of stars around their smallest
    nodes, checked by one aggregate per round.
    """
    e = _cut(edges.select(F.col(src).alias("u"), F.col(dst).alias("v"))
                  .where(F.col("u").isNotNull() & F.col("v").isNotNull()
                         & (F.col("u") != F.col("v")))
                  .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                  .distinct())
    while not _is_stars(e):
        e = _cut(_small_star(_large_star(e)))
    return e.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        e.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
