"""Sinks: Parquet under a declared schema, JSON lines, text reports, partitioned folders.

Every sink fails when its output folder already exists.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _required(c: Column, name: str, dtype: T.DataType) -> Column:
    """The value, failing the job on null; the result type is not nullable."""
    checked = F.when(c.isNull(), F.raise_error(F.lit(f"null in required field {name}"))).otherwise(c)
    if isinstance(dtype, T.ArrayType):
        filler = F.array_repeat(F.lit(None).cast(dtype.elementType), F.lit(0))
    elif isinstance(dtype, T.StructType):
        return checked
    else:
        filler = F.lit(None).cast(dtype)
        filler = {T.StringType: F.lit(""), T.LongType: F.lit(0).cast("long"),
                  T.IntegerType: F.lit(0), T.DoubleType: F.lit(0.0),
                  T.BooleanType: F.lit(False), T.DateType: F.lit("1970-01-01").cast("date")
                  }.get(type(dtype), filler)
    return F.coalesce(checked, filler)


def _conform(c: Column, name: str, dtype: T.DataType, nullable: bool) -> Column:
    if isinstance(dtype, T.StructType):
        record = F.struct(*[_conform(c[f.name], f.name, f.dataType, f.nullable).alias(f.name)
                            for f in dtype.fields])
        c = F.when(c.isNotNull(), record) if nullable else record
    elif isinstance(dtype, T.ArrayType):
        elem = dtype.elementType
        c = F.transform(c, lambda e: _conform(e, f"{name} element", elem, dtype.containsNull))
    else:
        c = c.cast(dtype)
    return c if nullable else _required(c, name, dtype)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns, cast, and make required fields non-nullable.

    A null in a required field fails the job instead of being written.
    """
    return df.select(*[_conform(F.col(f.name), f.name, f.dataType, f.nullable).alias(f.name)
                       for f in schema.fields])


def write_parquet(df: DataFrame, path: str, schema: T.StructType | None = None,
                  sort_within: Sequence[str] = (), order_by: Sequence[str] = (),
                  legacy_lists: bool = False) -> None:
    """Write a table as Parquet; required fields of ``schema`` are written as required.

    ``order_by`` sorts the whole result (a range shuffle: meant for small results
    such as one row per year); ``sort_within`` sorts each output file only, which
    keeps large tables free of an extra shuffle while still giving files ordered
    by key for row-group pruning. ``legacy_lists`` writes lists in the older
    two-level layout that some old Parquet readers need.
    """
    out = conform(df, schema) if schema is not None else df
    if order_by:
        out = out.orderBy(*order_by)
    elif sort_within:
        out = out.sortWithinPartitions(*sort_within)
    if not legacy_lists:
        out.write.mode("errorifexists").parquet(path)
        return
    spark = df.sparkSession
    key = "spark.sql.parquet.writeLegacyFormat"
    before = spark.conf.get(key, "false")
    spark.conf.set(key, "true")
    try:
        out.write.mode("errorifexists").parquet(path)
    finally:
        spark.conf.set(key, before)


def write_lines(df: DataFrame, path: str, column: str = "value") -> None:
    """Write one text line per row of a string column."""
    df.select(F.col(column).alias("value")).write.mode("errorifexists").text(path)


def write_text_report(df: DataFrame, path: str, key: str, value: str) -> None:
    """Key, a tab, then value on each line."""
    write_lines(df.select(F.concat_ws("\t", F.col(key), F.col(value)).alias("value")), path)


def write_by_folder(df: DataFrame, path: str, column: str) -> None:
    """One folder per distinct value of ``column``; rows keep all columns.

    Folders are named by a copy of the value with a letter before it, since Spark
    would read an empty text back as null and a number-like one as a number; null
    has the default folder. Adaptive execution deals the rows out by folder and
    splits a large one over several writers.
    """
    folder = f"{column}_folder"
    (df.withColumn(folder, F.concat(F.lit("v"), F.col(column).cast("string")))
       .hint("rebalance", folder)
       .write.mode("errorifexists")
       .partitionBy(folder)
       .parquet(path))


def read_by_folder(spark, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder-partitioned table back with its declared schema and column order."""
    df = (spark.read
          .option("basePath", path)
          .schema(schema)
          .parquet(path))
    return df.select(*[f.name for f in schema.fields])
