"""Ranking operators: per-group top-k, arg-max, ordered lists and best-other pairing.

A ``row_number() <= k`` filter placed directly on the window lets Spark insert a
partial ``WindowGroupLimit`` before the shuffle, so each task ships at most k
rows per group and a group holding a large share of the rows never reaches a
single task whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BROADCAST_BYTES = 64 << 20


def top_k_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int,
             pos: str = "pos") -> DataFrame:
    """At most k rows per group in ``order``, numbered from 1; ties never add rows."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn(pos, F.row_number().over(w))
              .where(F.col(pos) <= F.lit(k))
              .withColumn(pos, F.col(pos).cast("long")))


def first_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The one row per group that comes first in ``order`` (an arg-max/arg-min)."""
    return top_k_by(df, keys, order, 1, pos="_pos").drop("_pos")


def collect_ranked(ranked: DataFrame, keys: Sequence[str], pos: str, fields: Sequence[str],
                   name: str) -> DataFrame:
    """One row per group with its rows as a list of structs in ``pos`` order.

    ``collect_list`` promises no order, so the list is sorted by position and
    the position then dropped. Lists are bounded by the ranking's k.
    """
    items = F.sort_array(F.collect_list(F.struct(F.col(pos).alias("_pos"),
                                                 *[F.col(f) for f in fields])))
    return (ranked.groupBy(*keys)
                  .agg(items.alias("_items"))
                  .select(*keys, F.transform("_items", lambda e: F.struct(
                      *[e[f].alias(f) for f in fields])).alias(name)))


def broadcast_if_small(groups: DataFrame, most_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``groups`` computed once and measured, and marked for broadcast if it takes ``most_bytes`` at most.

    For tables of one row per group that are joined back to all rows: a small one
    saves the shuffle of those rows, and a larger one is joined as Spark sees fit.
    """
    groups = groups.persist()
    size = groups.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(groups) if size <= most_bytes else groups


def best_other_in_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                        id_col: str, fields: Sequence[str], prefix: str = "rec_") -> DataFrame:
    """Pair every row with the best other row of its group.

    The group's leader is paired with the runner-up and every other row with
    the leader; a group of one gives no row. Only the top two rows per group
    are ranked (with a partial group limit before the shuffle); they are then
    joined back to every row on the group key, without a shuffle of the rows if
    the per-group table is measured small.
    """
    carry = [id_col] + [f for f in fields if f != id_col]
    top2 = top_k_by(df.select(*keys, *carry), keys, order, 2, pos="_pos")
    leaders = (top2.groupBy(*keys)
                   .agg(F.max(F.when(F.col("_pos") == 1, F.struct(*carry))).alias("_first"),
                        F.max(F.when(F.col("_pos") == 2, F.struct(*carry))).alias("_second"))
                   .where(F.col("_second").isNotNull()))
    joined = df.join(broadcast_if_small(leaders), list(keys), "inner")
    partner = F.when(F.col(id_col) == F.col(f"_first.{id_col}"), F.col("_second")).otherwise(
        F.col("_first"))
    return (joined.withColumn("_partner", partner)
                  .select(*df.columns, *[F.col(f"_partner.{f}").alias(prefix + f) for f in carry])
                  )
