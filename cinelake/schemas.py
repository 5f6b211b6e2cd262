"""Declared schemas of the catalog, the dump feeds and the result tables.

Schemas are fixed: nothing is inferred from values.
"""

from pyspark.sql import types as T

BASICS_FIELDS = ["titleType", "primaryTitle", "originalTitle", "isAdult", "startYear",
                 "endYear", "runtimeMinutes", "genres"]
"""Positional fields 1-8 of a basics dump line, after tconst."""

RATINGS_FIELDS = ["averageRating", "numVotes"]
"""Positional fields 1-2 of a ratings dump line, after tconst."""

FILE_COLUMNS = ["dump_date", "src_file", "line_no", "loaded_at"]
"""Columns that describe where a dump line came from, not its content."""

CATALOG_SCHEMA = T.StructType([
    T.StructField("tconst", T.StringType(), False),
    T.StructField("titleType", T.StringType(), True),
    T.StructField("primaryTitle", T.StringType(), True),
    T.StructField("originalTitle", T.StringType(), True),
    T.StructField("isAdult", T.BooleanType(), True),
    T.StructField("startYear", T.StringType(), True),
    T.StructField("endYear", T.StringType(), True),
    T.StructField("runtimeMinutes", T.LongType(), True),
    T.StructField("genres", T.ArrayType(T.StringType(), False), True),
    T.StructField("averageRating", T.DoubleType(), True),
    T.StructField("numVotes", T.LongType(), True),
])
CATALOG_COLUMNS = [f.name for f in CATALOG_SCHEMA.fields]

MOVIES_PER_YEAR_SCHEMA = T.StructType([
    T.StructField("year", T.LongType(), False),
    T.StructField("movieCount", T.LongType(), False),
])

MOST_VOTED_SCHEMA = T.StructType([
    T.StructField("year", T.LongType(), False),
    T.StructField("movie_id", T.StringType(), False),
    T.StructField("primaryTitle", T.StringType(), True),
    T.StructField("numVotes", T.LongType(), False),
])

RANKING_ENTRY = T.StructType([
    T.StructField("movie_id", T.StringType(), False),
    T.StructField("primaryTitle", T.StringType(), True),
    T.StructField("rating", T.DoubleType(), False),
])

TOP_RATED_SCHEMA = T.StructType([
    T.StructField("year", T.LongType(), False),
    T.StructField("ranking", T.ArrayType(RANKING_ENTRY, False), False),
])

EPISODE_ENTRY = T.StructType([
    T.StructField("episode", T.LongType(), True),
    T.StructField("episode_id", T.StringType(), False),
    T.StructField("title", T.StringType(), True),
    T.StructField("rating", T.StructType([
        T.StructField("averageRating", T.DoubleType(), True),
        T.StructField("numVotes", T.LongType(), True),
    ]), True),
])

SEASON_ENTRY = T.StructType([
    T.StructField("season", T.LongType(), True),
    T.StructField("episodes", T.ArrayType(EPISODE_ENTRY, False), False),
])

SERIES_GUIDE_SCHEMA = T.StructType([
    T.StructField("series_id", T.StringType(), False),
    T.StructField("title", T.StringType(), True),
    T.StructField("seasons", T.ArrayType(SEASON_ENTRY, False), False),
])
