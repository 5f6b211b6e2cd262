"""Exports of the catalog and the job results: JSON lines, text reports and file layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.render import plain_json, recommendation_line, tagged_json
from ..schemas import CATALOG_SCHEMA, TOP_RATED_SCHEMA
from ..session import scratch_path
from ..sources import lake
from ..sources.sinks import read_by_folder, write_by_folder, write_lines, write_parquet
from .movies import genre_recommendations, movies, top_rated_per_year
from ..functions.parsing import first_element


def catalog_to_json(catalog: DataFrame) -> DataFrame:
    """The catalog as tagged JSON lines under its declared schema (``tconst`` required)."""
    return tagged_json(catalog.select(*CATALOG_SCHEMA.fieldNames()), CATALOG_SCHEMA)


def catalog_plain_json(catalog: DataFrame) -> DataFrame:
    """The catalog as plain JSON lines: bare values, explicit nulls, catalog column order."""
    return plain_json(catalog.select(*CATALOG_SCHEMA.fieldNames()))


def parquet_to_json(spark: SparkSession, src: str, dst: str, schema=None, tagged: bool = True) -> None:
    """Export any Parquet table as JSON lines: one narrow stage, no shuffle."""
    df = spark.read.parquet(src)
    write_lines(tagged_json(df, schema) if tagged else plain_json(df), dst)


def recommendation_report(recs: DataFrame) -> DataFrame:
    """Report lines of genre recommendations, with the columns that lay them out."""
    return recs.select("genre", "rating", "movie_id",
                       recommendation_line("genre", "primaryTitle", "rating", "rec_title",
                                           "rec_rating").alias("value"))


def genre_recommendation_report(catalog: DataFrame) -> DataFrame:
    """The genre recommendations as text lines, one per movie."""
    return recommendation_report(genre_recommendations(catalog)).select("value")


def write_grouped_by_genre(df: DataFrame, path: str, order, fmt: str = "text",
                           columns=None) -> None:
    """Write rows so that each genre lies in one file, contiguously, genres ascending.

    A hash shuffle on the genre places every genre in one task (and one file,
    with no per-file row cap); each task then sorts its rows by genre and the
    given order.
    """
    laid = df.repartition("genre").sortWithinPartitions("genre", *order)
    out = laid.select(*(columns or df.columns))
    (out.write.mode("errorifexists").format(fmt)
        .option("maxRecordsPerFile", 0)
        .save(path))


def write_recommendation_report(catalog: DataFrame, path: str) -> None:
    """Write the report: one line per movie, each genre in one file, best-rated first."""
    write_grouped_by_genre(recommendation_report(genre_recommendations(catalog)), path,
                           [F.col("rating").desc(), F.col("movie_id").asc()], "text", ["value"])


def genre_sorted_rows(catalog: DataFrame) -> DataFrame:
    """Rated movies with a genre: ``(genre, movie_id, rating)``."""
    m = (movies(catalog.select("tconst", "titleType", "genres", "averageRating"))
         .where((F.size("genres") > F.lit(0)) & F.col("averageRating").isNotNull()))
    return m.select(first_element("genres").alias("genre"), F.col("tconst").alias("movie_id"),
                    F.col("averageRating").alias("rating"))


def write_genre_sorted(catalog: DataFrame, path: str) -> None:
    """Write rated movies as Parquet, each genre in one file, rating descending then id."""
    write_grouped_by_genre(genre_sorted_rows(catalog), path,
                           [F.col("rating").desc(), F.col("movie_id").asc()], "parquet")


def write_catalog_by_year(catalog: DataFrame, path: str) -> None:
    """Write the catalog with one folder per verbatim ``startYear`` value."""
    write_by_folder(catalog.select(*CATALOG_SCHEMA.fieldNames()), path, "startYear")


def read_catalog_by_year(spark: SparkSession, path: str) -> DataFrame:
    return read_by_folder(spark, path, CATALOG_SCHEMA)


def write_top_rated(catalog: DataFrame, path: str, k: int = 10) -> None:
    """Write the per-year ranking as Parquet with its declared nested schema."""
    write_parquet(top_rated_per_year(catalog, k), path, TOP_RATED_SCHEMA, order_by=["year"])


def top_rated_json_from(spark: SparkSession, ranking_path: str) -> DataFrame:
    """Tagged JSON lines of a stored ranking, encoded under its declared schema."""
    return tagged_json(spark.read.parquet(ranking_path), TOP_RATED_SCHEMA)


def catalog_to_json_job(spark: SparkSession, root: str) -> DataFrame:
    return catalog_to_json(lake.read_catalog(spark, root))


def catalog_plain_json_job(spark: SparkSession, root: str) -> DataFrame:
    return catalog_plain_json(lake.read_catalog(spark, root))


def genre_recommendation_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Writes the report to a new folder under the shared folder and returns its lines."""
    path = scratch_path(spark, "recommendation-report")
    write_recommendation_report(lake.read_catalog(spark, root), path)
    return spark.read.text(path)


def genre_sorted_export_job(spark: SparkSession, root: str) -> DataFrame:
    """Writes the genre-sorted files to a new folder and returns the rows read back."""
    path = scratch_path(spark, "genre-sorted")
    write_genre_sorted(lake.read_catalog(spark, root), path)
    return spark.read.parquet(path)


def catalog_by_year_folders_job(spark: SparkSession, root: str) -> DataFrame:
    """Writes the catalog into year folders under the shared folder and reads it back."""
    path = scratch_path(spark, "catalog-by-year")
    write_catalog_by_year(lake.read_catalog(spark, root), path)
    return read_catalog_by_year(spark, path)


def top_rated_to_json_job(spark: SparkSession, root: str) -> DataFrame:
    """Writes the nested ranking as Parquet, reads it back and writes tagged JSON lines."""
    ranking = scratch_path(spark, "top-rated")
    write_top_rated(lake.read_catalog(spark, root), ranking)
    out = scratch_path(spark, "top-rated-json")
    write_lines(top_rated_json_from(spark, ranking), out)
    return spark.read.text(out)
