"""Table access for a lake folder holding ``<table>.parquet`` tables.

Readers select only the columns a job needs right after the scan, so the
Parquet scan reads just those columns and filters are pushed into it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ..session import table_path

CATALOG = "title_catalog"
BASICS = "title_basics"
RATINGS = "title_ratings"


def read_table(spark: SparkSession, root: str, table: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(root, table))
    return df.select(*columns) if columns else df


def read_catalog(spark: SparkSession, root: str, columns: Sequence[str] | None = None) -> DataFrame:
    return read_table(spark, root, CATALOG, columns)


def read_basics(spark: SparkSession, root: str, columns: Sequence[str] | None = None) -> DataFrame:
    return read_table(spark, root, BASICS, columns)


def read_ratings(spark: SparkSession, root: str, columns: Sequence[str] | None = None) -> DataFrame:
    return read_table(spark, root, RATINGS, columns)
