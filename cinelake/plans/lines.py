"""Dump-line jobs: clean data lines, typed lines and the validation quarantine.

A data line is any line but line 1 of its file (a header, or in dumps without
a header a data line that the feed's convention still skips) that is not
blank. Copies of one delivered line share ``(src_file, line_no)`` and count
once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parsing import (DIGITS_TEXT, FOUR_DIGITS, NULL_MARKER, TITLE_ID, decode_null,
                                 parse_double, parse_flag, parse_int32, split_genres)
from ..schemas import BASICS_FIELDS, RATINGS_FIELDS
from ..sources import dumps, lake
from ..sources.sinks import write_parquet


def basics_data_lines(basics: DataFrame) -> DataFrame:
    """One row per delivered basics data line, null markers decoded, text otherwise verbatim."""
    lines = dumps.distinct_lines(dumps.data_lines(basics, BASICS_FIELDS))
    return (dumps.decode_fields(lines, BASICS_FIELDS)
            .select("src_file", "line_no", "tconst", *BASICS_FIELDS))


def basics_lines_typed(basics: DataFrame) -> DataFrame:
    """Flag, runtime and genres of every basics data line, typed as in the catalog."""
    d = basics_data_lines(basics)
    return d.select("src_file", "line_no", "tconst",
                    parse_flag("isAdult").alias("isAdult"),
                    parse_int32("runtimeMinutes").alias("runtimeMinutes"),
                    split_genres("genres").alias("genres"))


def ratings_lines_typed(ratings: DataFrame) -> DataFrame:
    """Rating and vote count of every ratings data line, typed as in the catalog."""
    lines = dumps.distinct_lines(dumps.data_lines(ratings, RATINGS_FIELDS))
    return lines.select("src_file", "line_no", "tconst",
                        parse_double(decode_null("averageRating")).alias("averageRating"),
                        parse_int32(decode_null("numVotes")).alias("numVotes"))


def _marker_or(c: str, ok: Column) -> Column:
    """The field is the null marker or satisfies ``ok``."""
    return (F.col(c) == F.lit(NULL_MARKER)) | ok


def _first_reason(rules: list[tuple[str, Column]]) -> Column:
    """Name of the first broken rule, or null when the line breaks none."""
    return reduce(lambda acc, r: acc.when(r[1], F.lit(r[0])),
                  rules[1:], F.when(rules[0][1], F.lit(rules[0][0])))


def basics_rules() -> list[tuple[str, Column]]:
    """Validation rules of basics lines, in the order they are checked."""
    space_edge = F.col("titleType").rlike(r"^[\t\n\x0B\f\r ]|[\t\n\x0B\f\r ]\z")
    return [
        ("blank", dumps.is_blank(BASICS_FIELDS)),
        ("short", dumps.is_short(BASICS_FIELDS)),
        ("bad_id", ~F.col("tconst").rlike(TITLE_ID)),
        ("bad_type", (F.col("titleType") == F.lit(NULL_MARKER)) | space_edge),
        ("bad_adult", ~F.col("isAdult").isin("0", "1", NULL_MARKER)),
        ("bad_year", ~(_marker_or("startYear", F.col("startYear").rlike(FOUR_DIGITS))
                       & _marker_or("endYear", F.col("endYear").rlike(FOUR_DIGITS)))),
        ("bad_runtime", ~_marker_or("runtimeMinutes", F.col("runtimeMinutes").rlike(DIGITS_TEXT))),
        ("bad_genres", ~_marker_or("genres", F.col("genres").rlike(r"^[^,]+(,[^,]+){0,2}\z"))),
    ]


def ratings_rules() -> list[tuple[str, Column]]:
    """Validation rules of ratings lines, in the order they are checked."""
    rating = F.col("averageRating")
    rating_ok = rating.rlike(r"^[0-9]{1,2}\.[0-9]\z") & rating.try_cast("double").between(1.0, 10.0)
    votes = F.col("numVotes")
    votes_ok = votes.rlike(DIGITS_TEXT) & (votes.try_cast("decimal(38,0)") <= F.lit(2147483647))
    return [
        ("blank", dumps.is_blank(RATINGS_FIELDS)),
        ("short", dumps.is_short(RATINGS_FIELDS)),
        ("bad_id", ~F.col("tconst").rlike(TITLE_ID)),
        ("bad_rating", ~_marker_or("averageRating", rating_ok)),
        ("bad_votes", ~_marker_or("numVotes", F.coalesce(votes_ok, F.lit(False)))),
    ]


def with_reason(lines: DataFrame, rules: list[tuple[str, Column]]) -> DataFrame:
    """Delivered lines other than line 1, each with the first rule it breaks (or null)."""
    distinct = dumps.distinct_lines(lines.where(F.col("line_no") != F.lit(1)))
    return distinct.withColumn("reason", _first_reason(rules))


def quarantine(lines: DataFrame, rules: list[tuple[str, Column]]) -> tuple[DataFrame, DataFrame]:
    """Split lines into (valid lines, quarantined ``src_file, line_no, tconst, reason``)."""
    checked = with_reason(lines, rules)
    valid = checked.where(F.col("reason").isNull()).drop("reason")
    bad = checked.where(F.col("reason").isNotNull()).select("src_file", "line_no", "tconst", "reason")
    return valid, bad


def basics_quarantine(basics: DataFrame) -> DataFrame:
    return quarantine(basics, basics_rules())[1]


def ratings_quarantine(ratings: DataFrame) -> DataFrame:
    return quarantine(ratings, ratings_rules())[1]


def write_validated(lines: DataFrame, rules: list[tuple[str, Column]], valid_path: str,
                    quarantine_path: str) -> None:
    """Write valid lines and quarantined lines with reasons to their own tables.

    The checked lines are computed once and written twice, so the reason is
    evaluated in one pass over the input per table.
    """
    checked = with_reason(lines, rules).persist()
    try:
        write_parquet(checked.where(F.col("reason").isNotNull())
                      .select("src_file", "line_no", "tconst", "reason"), quarantine_path)
        write_parquet(checked.where(F.col("reason").isNull()).drop("reason"), valid_path)
    finally:
        checked.unpersist()


def basics_data_lines_job(spark: SparkSession, root: str) -> DataFrame:
    return basics_data_lines(lake.read_basics(spark, root))


def basics_lines_typed_job(spark: SparkSession, root: str) -> DataFrame:
    return basics_lines_typed(lake.read_basics(spark, root))


def ratings_lines_typed_job(spark: SparkSession, root: str) -> DataFrame:
    return ratings_lines_typed(lake.read_ratings(spark, root))


def basics_quarantine_job(spark: SparkSession, root: str) -> DataFrame:
    return basics_quarantine(lake.read_basics(spark, root))


def ratings_quarantine_job(spark: SparkSession, root: str) -> DataFrame:
    return ratings_quarantine(lake.read_ratings(spark, root))


_BASICS_DATA = r"""
  SELECT DISTINCT ON (src_file, line_no) * FROM title_basics
  WHERE line_no <> 1 AND NOT (tconst = '' AND titleType IS NULL AND primaryTitle IS NULL
    AND originalTitle IS NULL AND isAdult IS NULL AND startYear IS NULL AND endYear IS NULL
    AND runtimeMinutes IS NULL AND genres IS NULL)
"""

BASICS_DATA_LINES_SQL = r"""
SELECT src_file, line_no, tconst, nullif(titleType, '\N') AS titleType,
  nullif(primaryTitle, '\N') AS primaryTitle, nullif(originalTitle, '\N') AS originalTitle,
  nullif(isAdult, '\N') AS isAdult, nullif(startYear, '\N') AS startYear,
  nullif(endYear, '\N') AS endYear, nullif(runtimeMinutes, '\N') AS runtimeMinutes,
  nullif(genres, '\N') AS genres
FROM (""" + _BASICS_DATA + ")"

BASICS_LINES_TYPED_SQL = r"""
WITH d AS (SELECT src_file, line_no, tconst, nullif(isAdult, '\N') AS a,
                  nullif(runtimeMinutes, '\N') AS rt, nullif(genres, '\N') AS g
           FROM (""" + _BASICS_DATA + r"""))
SELECT src_file, line_no, tconst, CASE WHEN a IS NULL THEN NULL ELSE a <> '0' END AS isAdult,
  CASE WHEN regexp_full_match(rt, '[+-]?[0-9]+') THEN CAST(TRY_CAST(rt AS INTEGER) AS BIGINT) END
    AS runtimeMinutes,
  CASE WHEN g IS NULL OR regexp_replace(g, ',+$', '') = '' THEN []
       ELSE string_split(regexp_replace(g, ',+$', ''), ',') END AS genres
FROM d
"""

RATINGS_LINES_TYPED_SQL = r"""
WITH d AS (
  SELECT DISTINCT ON (src_file, line_no) src_file, line_no, tconst,
    nullif(averageRating, '\N') AS r, nullif(numVotes, '\N') AS v
  FROM title_ratings
  WHERE line_no <> 1 AND NOT (tconst = '' AND averageRating IS NULL AND numVotes IS NULL))
SELECT src_file, line_no, tconst,
  CASE WHEN regexp_full_match(r,
         '[\t\n\x0B\f\r ]*[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)[\t\n\x0B\f\r ]*')
       THEN TRY_CAST(trim(r, E' \t\n\x0B\f\r') AS DOUBLE) END AS averageRating,
  CASE WHEN regexp_full_match(v, '[+-]?[0-9]+') THEN CAST(TRY_CAST(v AS INTEGER) AS BIGINT) END
    AS numVotes
FROM d
"""

BASICS_QUARANTINE_SQL = r"""
WITH l AS (SELECT DISTINCT ON (src_file, line_no) * FROM title_basics WHERE line_no <> 1),
c AS (
  SELECT src_file, line_no, tconst, CASE
    WHEN tconst = '' AND titleType IS NULL AND primaryTitle IS NULL AND originalTitle IS NULL
      AND isAdult IS NULL AND startYear IS NULL AND endYear IS NULL AND runtimeMinutes IS NULL
      AND genres IS NULL THEN 'blank'
    WHEN titleType IS NULL OR primaryTitle IS NULL OR originalTitle IS NULL OR isAdult IS NULL
      OR startYear IS NULL OR endYear IS NULL OR runtimeMinutes IS NULL OR genres IS NULL
      THEN 'short'
    WHEN NOT regexp_full_match(tconst, 'tt[0-9]{7,}') THEN 'bad_id'
    WHEN titleType = '\N' OR regexp_matches(titleType, '^[\t\n\x0B\f\r ]|[\t\n\x0B\f\r ]$')
      THEN 'bad_type'
    WHEN isAdult NOT IN ('0', '1', '\N') THEN 'bad_adult'
    WHEN NOT ((startYear = '\N' OR regexp_full_match(startYear, '[0-9]{4}'))
          AND (endYear = '\N' OR regexp_full_match(endYear, '[0-9]{4}'))) THEN 'bad_year'
    WHEN NOT (runtimeMinutes = '\N' OR regexp_full_match(runtimeMinutes, '[0-9]+'))
      THEN 'bad_runtime'
    WHEN NOT (genres = '\N' OR regexp_full_match(genres, '[^,]+(,[^,]+){0,2}')) THEN 'bad_genres'
  END AS reason FROM l)
SELECT * FROM c WHERE reason IS NOT NULL
"""

RATINGS_QUARANTINE_SQL = r"""
WITH l AS (SELECT DISTINCT ON (src_file, line_no) * FROM title_ratings WHERE line_no <> 1),
c AS (
  SELECT src_file, line_no, tconst, CASE
    WHEN tconst = '' AND averageRating IS NULL AND numVotes IS NULL THEN 'blank'
    WHEN averageRating IS NULL OR numVotes IS NULL THEN 'short'
    WHEN NOT regexp_full_match(tconst, 'tt[0-9]{7,}') THEN 'bad_id'
    WHEN NOT (averageRating = '\N' OR (regexp_full_match(averageRating, '[0-9]{1,2}\.[0-9]')
          AND TRY_CAST(averageRating AS DOUBLE) BETWEEN 1.0 AND 10.0)) THEN 'bad_rating'
    WHEN NOT (numVotes = '\N' OR (regexp_full_match(numVotes, '[0-9]+')
          AND TRY_CAST(numVotes AS HUGEINT) <= 2147483647)) THEN 'bad_votes'
  END AS reason FROM l)
SELECT * FROM c WHERE reason IS NOT NULL
"""
