"""Exact and approximate order statistics per group.

The exact lower median never gathers a group's rows: rows are first counted
per (group, value) in a partial aggregate, so a group holding a third of all
rows shrinks to its distinct values before any window runs over it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def lower_median(df: DataFrame, keys: Sequence[str], value: str, name: str = "median") -> DataFrame:
    """Per group, the value at position ceil(n / 2) of its n non-null values sorted ascending."""
    counts = (df.where(F.col(value).isNotNull())
                .groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n")))
    running = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*keys)
    ranked = (counts.withColumn("_upto", F.sum("_n").over(running))
                    .withColumn("_total", F.sum("_n").over(whole)))
    hit = ranked.where((F.col("_upto") >= F.ceil(F.col("_total") / F.lit(2)))
                       & (F.col("_upto") - F.col("_n") < F.ceil(F.col("_total") / F.lit(2))))
    return hit.select(*keys, F.col(value).alias(name))


def approx_quantiles(df: DataFrame, keys: Sequence[str], value: str,
                     quantiles: Sequence[float], names: Sequence[str],
                     accuracy: int = 10000) -> DataFrame:
    """Per group, approximate quantiles from a bounded-size sketch plus the exact count.

    ``percentile_approx`` merges fixed-size summaries in a partial aggregate;
    with ``accuracy`` a the rank error is at most n / a.
    """
    q = F.percentile_approx(value, list(quantiles), accuracy)
    agg = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_count"), q.alias("_q"))
    return agg.select(*keys, "_count", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
