"""Catalog analytics beyond the core jobs: counts, shares, statistics and rankings
per year, decade, genre and title type.

Years here are read leniently: a ``startYear`` that is not a sign and ASCII
digits is skipped instead of failing the job. Every grouping is a partial
aggregate; every per-group ranking keeps its ``row_number() <= k`` filter on
the window so Spark limits each group before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.parsing import (FOUR_DIGITS, INT_TEXT, TITLE_ID, distinct_non_empty,
                                 first_element, is_movie, year_or_null)
from ..operators.ranking import best_other_in_group, broadcast_if_small, first_by, top_k_by
from ..operators.stats import approx_quantiles, lower_median
from ..sources import lake


def _movies(catalog: DataFrame, *cols: str) -> DataFrame:
    return catalog.select(*dict.fromkeys(("titleType",) + cols)).where(is_movie("titleType"))


def _with_year(df: DataFrame) -> DataFrame:
    return df.withColumn("year", year_or_null("startYear")).where(F.col("year").isNotNull())


def _with_genre(df: DataFrame) -> DataFrame:
    return (df.where(F.size("genres") > F.lit(0))
              .withColumn("genre", first_element("genres")))


def titles_per_type(catalog: DataFrame) -> DataFrame:
    """Catalog rows per title type as written; null is a group of its own."""
    return catalog.groupBy("titleType").agg(F.count(F.lit(1)).alias("titles"))


def movies_per_primary_genre(catalog: DataFrame) -> DataFrame:
    """Movies per first listed genre; movies without genres count nowhere."""
    m = _with_genre(_movies(catalog, "genres"))
    return m.groupBy("genre").agg(F.count(F.lit(1)).alias("movies"))


def movies_per_genre_year(catalog: DataFrame) -> DataFrame:
    """Movies per (first genre, year)."""
    m = _with_genre(_with_year(_movies(catalog, "startYear", "genres")))
    return m.groupBy("genre", "year").agg(F.count(F.lit(1)).alias("movies"))


def movies_per_genre(catalog: DataFrame) -> DataFrame:
    """Movies under every distinct non-empty genre they list."""
    m = _movies(catalog, "genres").select(F.explode(distinct_non_empty("genres")).alias("genre"))
    return m.groupBy("genre").agg(F.count(F.lit(1)).alias("movies"))


def genre_pair_counts(catalog: DataFrame) -> DataFrame:
    """Titles (any type) listing each unordered pair of distinct genres.

    Rows are first counted per distinct genre set, so pairs are expanded once
    per set rather than once per title.
    """
    sets = (catalog.select(F.array_sort(distinct_non_empty("genres")).alias("s"))
                   .where(F.size("s") >= F.lit(2))
                   .groupBy("s").agg(F.count(F.lit(1)).alias("n")))
    pairs = F.flatten(F.transform("s", lambda x, i: F.transform(
        F.slice("s", i + 2, F.greatest(F.size("s") - i - 1, F.lit(0))),
        lambda y: F.struct(x.alias("genre_a"), y.alias("genre_b")))))
    exploded = sets.select(F.explode(pairs).alias("p"), "n")
    return (exploded.groupBy(F.col("p.genre_a").alias("genre_a"), F.col("p.genre_b").alias("genre_b"))
                    .agg(F.sum("n").alias("titles")))


def longest_movie_per_year(catalog: DataFrame) -> DataFrame:
    """Per year the movie with the longest runtime; ties go to the smaller id."""
    m = _with_year(_movies(catalog, "tconst", "primaryTitle", "startYear", "runtimeMinutes"))
    m = m.where(F.col("runtimeMinutes").isNotNull())
    best = first_by(m, ["year"], [F.col("runtimeMinutes").desc(), F.col("tconst").asc()])
    return best.select("year", F.col("tconst").alias("movie_id"), "primaryTitle", "runtimeMinutes")


def top_voted_per_genre(catalog: DataFrame, k: int = 10) -> DataFrame:
    """Per first genre the k most-voted movies, ranked; ties to the smaller id."""
    m = _with_genre(_movies(catalog, "tconst", "genres", "numVotes")).where(
        F.col("numVotes").isNotNull())
    r = top_k_by(m, ["genre"], [F.col("numVotes").desc(), F.col("tconst").asc()], k)
    return r.select("genre", "pos", F.col("tconst").alias("movie_id"), "numVotes")


def best_other_same_year(catalog: DataFrame) -> DataFrame:
    """Pair each rated movie with the best-rated other movie of its year."""
    m = _with_year(_movies(catalog, "tconst", "startYear", "averageRating")).where(
        F.col("averageRating").isNotNull())
    p = best_other_in_group(m.select("year", "tconst", "averageRating"), ["year"],
                            [F.col("averageRating").desc(), F.col("tconst").asc()],
                            "tconst", ["averageRating"])
    return p.select("year", F.col("tconst").alias("movie_id"), F.col("averageRating").alias("rating"),
                    F.col("rec_tconst").alias("rec_movie_id"),
                    F.col("rec_averageRating").alias("rec_rating"))


def genre_share_per_year(catalog: DataFrame) -> DataFrame:
    """Each first genre's share of the year's movies (with a year and a genre)."""
    m = _with_genre(_with_year(_movies(catalog, "startYear", "genres")))
    counts = m.groupBy("year", "genre").agg(F.count(F.lit(1)).alias("movies"))
    total = F.sum("movies").over(Window.partitionBy("year"))
    return counts.withColumn("share", F.col("movies") / total)


def movies_per_year_growth(catalog: DataFrame) -> DataFrame:
    """Movies per year and the change from the previous year that has movies.

    The window runs over the per-year counts, one row per distinct year.
    """
    m = _with_year(_movies(catalog, "startYear"))
    counts = m.groupBy("year").agg(F.count(F.lit(1)).alias("movieCount"))
    w = Window.orderBy("year")
    return (counts.withColumn("prev_year", F.lag("year").over(w))
                  .withColumn("prev_count", F.lag("movieCount").over(w))
                  .withColumn("change", F.col("movieCount") - F.col("prev_count")))


def runtime_outliers_per_genre(catalog: DataFrame, factor: int = 3) -> DataFrame:
    """Movies at least ``factor`` times longer than their first genre's lower median runtime."""
    m = _with_genre(_movies(catalog, "tconst", "genres", "runtimeMinutes")).where(
        F.col("runtimeMinutes") > F.lit(0))
    med = lower_median(m, ["genre"], "runtimeMinutes", "genre_median")
    return (m.join(broadcast_if_small(med), "genre")
             .where(F.col("runtimeMinutes") >= F.lit(factor) * F.col("genre_median"))
             .select("genre", F.col("tconst").alias("movie_id"), "runtimeMinutes", "genre_median"))


def rating_stats_per_genre(catalog: DataFrame) -> DataFrame:
    """Count, mean, min, max and vote-weighted mean rating of movies per first genre."""
    m = _with_genre(_movies(catalog, "genres", "averageRating", "numVotes")).where(
        F.col("averageRating").isNotNull() & ~F.isnan("averageRating"))
    voted = F.col("numVotes") > F.lit(0)
    return m.groupBy("genre").agg(
        F.count(F.lit(1)).alias("movies"),
        F.avg("averageRating").alias("mean_rating"),
        F.min("averageRating").alias("min_rating"),
        F.max("averageRating").alias("max_rating"),
        (F.sum(F.when(voted, F.col("averageRating") * F.col("numVotes")))
         / F.sum(F.when(voted, F.col("numVotes")))).alias("weighted_rating"))


def weighted_rating_top_per_genre(catalog: DataFrame, k: int = 10, m_votes: int = 1000) -> DataFrame:
    """Per first genre the k best movies by a vote-damped rating.

    score = (v * R + m * C) / (v + m), with C the mean rating of all
    candidates. C is one number, computed by its own small aggregate job and
    then used as a literal.
    """
    c = _with_genre(_movies(catalog, "tconst", "genres", "averageRating", "numVotes")).where(
        F.col("averageRating").isNotNull() & ~F.isnan("averageRating")
        & (F.col("numVotes") >= F.lit(0)))
    mean = c.agg(F.avg("averageRating")).first()[0]
    if mean is None:
        mean = 0.0
    v, r = F.col("numVotes"), F.col("averageRating")
    scored = c.withColumn("score", (v * r + F.lit(m_votes) * F.lit(mean)) / (v + F.lit(m_votes)))
    top = top_k_by(scored, ["genre"], [F.col("score").desc(), F.col("tconst").asc()], k)
    return top.select("genre", "pos", F.col("tconst").alias("movie_id"), "score")


def adult_share_per_year(catalog: DataFrame) -> DataFrame:
    """Share of titles (all types) flagged adult per year; a null flag is not adult."""
    t = _with_year(catalog.select("startYear", "isAdult"))
    return (t.groupBy("year")
             .agg(F.count(F.lit(1)).alias("titles"),
                  F.count(F.when(F.col("isAdult"), F.lit(1))).alias("adult_titles"))
             .withColumn("adult_share", F.col("adult_titles") / F.col("titles")))


def runtime_stats_per_type(catalog: DataFrame) -> DataFrame:
    """Runtime count, min, max, mean and lower median per title type as written."""
    t = catalog.select("titleType", "runtimeMinutes").where(F.col("runtimeMinutes").isNotNull())
    stats = t.groupBy("titleType").agg(
        F.count(F.lit(1)).alias("titles"),
        F.min("runtimeMinutes").alias("min_runtime"),
        F.max("runtimeMinutes").alias("max_runtime"),
        F.avg("runtimeMinutes").alias("mean_runtime"))
    med = lower_median(t, ["titleType"], "runtimeMinutes", "median_runtime")
    return stats.join(med, stats["titleType"].eqNullSafe(med["titleType"])).select(
        stats["titleType"], "titles", "min_runtime", "max_runtime", "mean_runtime", "median_runtime")


def namesake_movies(catalog: DataFrame) -> DataFrame:
    """Titles held by two or more movies, with their ids sorted ascending."""
    m = _movies(catalog, "tconst", "primaryTitle").where(F.col("primaryTitle").isNotNull())
    g = m.groupBy("primaryTitle").agg(F.count(F.lit(1)).alias("movies"),
                                      F.array_sort(F.collect_list("tconst")).alias("movie_ids"))
    return g.where(F.col("movies") >= F.lit(2))


def decade_top_rated(catalog: DataFrame, k: int = 10, min_votes: int = 1000) -> DataFrame:
    """The k best-rated movies with at least ``min_votes`` votes per decade."""
    m = _with_year(_movies(catalog, "tconst", "startYear", "averageRating", "numVotes")).where(
        F.col("averageRating").isNotNull() & (F.col("numVotes") >= F.lit(min_votes)))
    m = m.withColumn("decade", (F.floor(F.col("year") / F.lit(10)) * F.lit(10)).cast("long"))
    top = top_k_by(m, ["decade"], [F.col("averageRating").desc(), F.col("tconst").desc()], k)
    return top.select("decade", "pos", F.col("tconst").alias("movie_id"),
                      F.col("averageRating").alias("rating"), "numVotes")


def rated_share_per_year(catalog: DataFrame) -> DataFrame:
    """Per year: movies, rated movies (NaN counts as rated) and their non-negative votes."""
    m = _with_year(_movies(catalog, "startYear", "averageRating", "numVotes"))
    return m.groupBy("year").agg(
        F.count(F.lit(1)).alias("movies"),
        F.count("averageRating").alias("rated"),
        F.coalesce(F.sum(F.when(F.col("numVotes") >= F.lit(0), F.col("numVotes"))),
                   F.lit(0).cast("long")).alias("votes"))


def rating_histogram(catalog: DataFrame) -> DataFrame:
    """Movies and their non-negative votes per whole-point rating bucket."""
    r = F.col("averageRating")
    m = _movies(catalog, "averageRating", "numVotes").where(
        r.isNotNull() & ~F.isnan(r) & (F.abs(r) != F.lit(float("inf"))))
    return (m.withColumn("bucket", F.floor(r).cast("long"))
             .groupBy("bucket")
             .agg(F.count(F.lit(1)).alias("movies"),
                  F.coalesce(F.sum(F.when(F.col("numVotes") >= F.lit(0), F.col("numVotes"))),
                             F.lit(0).cast("long")).alias("votes")))


def series_ended_per_year(catalog: DataFrame) -> DataFrame:
    """Series ended per end year, with their mean run length in years."""
    s = (catalog.select("titleType", "startYear", "endYear")
                .where(F.col("titleType").isin("tvSeries", "tvMiniSeries")
                       & F.col("endYear").rlike(FOUR_DIGITS)))
    run = F.when(F.col("startYear").rlike(FOUR_DIGITS),
                 F.col("endYear").cast("long") - F.col("startYear").cast("long"))
    return (s.groupBy(F.col("endYear").cast("long").alias("end_year"))
             .agg(F.count(F.lit(1)).alias("series"), F.avg(run).alias("mean_run_years")))


def title_type_mix_per_year(catalog: DataFrame) -> DataFrame:
    """Per start year and title type as written: titles and their share of the year's titles."""
    t = _with_year(catalog.select("startYear", "titleType"))
    counts = t.groupBy("year", "titleType").agg(F.count(F.lit(1)).alias("titles"))
    return counts.withColumn("share", F.col("titles") / F.sum("titles").over(Window.partitionBy("year")))


def longest_running_series(catalog: DataFrame, k: int = 10) -> DataFrame:
    """The k series with the longest run (end year minus start year), ties to the smaller id.

    Series are ``tvSeries`` and ``tvMiniSeries`` exactly, with both years of four
    digits. The global top-k keeps k rows per task before merging them.
    """
    s = (catalog.select("tconst", "titleType", "primaryTitle", "startYear", "endYear")
                .where(F.col("titleType").isin("tvSeries", "tvMiniSeries")
                       & F.col("startYear").rlike(FOUR_DIGITS) & F.col("endYear").rlike(FOUR_DIGITS))
                .withColumn("run_years", F.col("endYear").cast("long") - F.col("startYear").cast("long")))
    top = s.orderBy(F.col("run_years").desc(), F.col("tconst").asc()).limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.col("run_years").desc(), F.col("tconst")))
                      .cast("long").alias("pos"), "tconst", "primaryTitle", "startYear", "endYear",
                      "run_years")


def movie_year_check(catalog: DataFrame) -> DataFrame:
    """Movies whose non-null startYear is not an integer (they fail the strict yearly jobs)."""
    return (_movies(catalog, "tconst", "startYear")
            .where(F.col("startYear").isNotNull() & ~F.col("startYear").rlike(INT_TEXT))
            .select("tconst", "startYear"))


def catalog_validation(catalog: DataFrame) -> DataFrame:
    """Every (title, rule) violation of the catalog's domain rules."""
    def four(c: str):
        return F.col(c).rlike(FOUR_DIGITS)

    rating = F.col("averageRating")
    rules = [
        ("bad_id", ~F.col("tconst").rlike(TITLE_ID)),
        ("bad_year", (F.col("startYear").isNotNull() & ~four("startYear"))
         | (F.col("endYear").isNotNull() & ~four("endYear"))),
        ("end_before_start", four("startYear") & four("endYear")
         & (F.col("endYear").cast("int") < F.col("startYear").cast("int"))),
        ("bad_votes", F.col("numVotes") < F.lit(0)),
        ("bad_rating", F.isnan(rating) | (rating < F.lit(1.0)) | (rating > F.lit(10.0))),
        ("bad_runtime", F.col("runtimeMinutes") < F.lit(1)),
        ("no_basics", F.col("titleType").isNull() & F.col("primaryTitle").isNull()
         & F.col("genres").isNull()),
    ]
    broken = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]),
                      lambda x: x.isNotNull())
    return catalog.select("tconst", F.explode(broken).alias("rule"))


def approx_vote_quantiles_per_genre(catalog: DataFrame) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile vote counts of movies per first genre."""
    m = _with_genre(_movies(catalog, "genres", "numVotes")).where(F.col("numVotes") >= F.lit(0))
    q = approx_quantiles(m, ["genre"], "numVotes", [0.5, 0.9, 0.99], ["p50", "p90", "p99"])
    return q.select("genre", F.col("_count").alias("movies"), "p50", "p90", "p99")


def approx_median_rating_per_year(catalog: DataFrame) -> DataFrame:
    """Approximate median rating of movies per year (NaN ratings left out)."""
    m = _with_year(_movies(catalog, "startYear", "averageRating")).where(
        F.col("averageRating").isNotNull() & ~F.isnan("averageRating"))
    q = approx_quantiles(m, ["year"], "averageRating", [0.5], ["median_rating"])
    return q.select("year", F.col("_count").alias("movies"), "median_rating")


def movie_sample_per_year(catalog: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A Bernoulli sample of rated movies, independently per movie, stratified by year.

    The draw hashes the title id with the seed, so it does not depend on how
    the data is partitioned, survives task retries unchanged, and a seed
    repeats it exactly. Each year's members are drawn with the same
    probability, so every year is represented in proportion.
    """
    m = _with_year(_movies(catalog, "tconst", "startYear", "averageRating")).where(
        F.col("averageRating").isNotNull())
    u = (F.xxhash64(F.lit(seed).cast("long"), F.col("tconst")).bitwiseAND(
        F.lit((1 << 53) - 1))).cast("double") / F.lit(float(1 << 53))
    return m.where(u < F.lit(fraction)).select("tconst", "year", "averageRating")


_MOVIES = "(SELECT * FROM title_catalog WHERE lower(titleType) = 'movie')"
_YEAR = ("CASE WHEN regexp_full_match(startYear, '[+-]?[0-9]+') "
         "THEN TRY_CAST(startYear AS BIGINT) END")
_YEARED = f"(SELECT *, {_YEAR} AS year FROM {_MOVIES} WHERE {_YEAR} IS NOT NULL)"
_GENRED = "(SELECT *, genres[1] AS genre FROM {src} WHERE len(genres) > 0)"

TITLES_PER_TYPE_SQL = "SELECT titleType, count(*) AS titles FROM title_catalog GROUP BY 1"

MOVIES_PER_PRIMARY_GENRE_SQL = (
    f"SELECT genre, count(*) AS movies FROM {_GENRED.format(src=_MOVIES)} GROUP BY 1")

MOVIES_PER_GENRE_YEAR_SQL = (
    f"SELECT genre, year, count(*) AS movies FROM {_GENRED.format(src=_YEARED)} GROUP BY 1, 2")

MOVIES_PER_GENRE_SQL = f"""
SELECT genre, count(*) AS movies FROM (
  SELECT DISTINCT tconst, unnest(genres) AS genre FROM {_MOVIES})
WHERE genre <> '' GROUP BY 1
"""

GENRE_PAIR_COUNTS_SQL = """
WITH g AS (SELECT DISTINCT tconst, unnest(genres) AS genre FROM title_catalog)
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS titles
FROM g a JOIN g b ON a.tconst = b.tconst AND a.genre < b.genre
WHERE a.genre <> '' AND b.genre <> ''
GROUP BY 1, 2
"""

LONGEST_MOVIE_PER_YEAR_SQL = f"""
SELECT year, tconst AS movie_id, primaryTitle, runtimeMinutes FROM {_YEARED}
WHERE runtimeMinutes IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY year ORDER BY runtimeMinutes DESC, tconst) = 1
"""

TOP_VOTED_PER_GENRE_SQL = f"""
SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY numVotes DESC, tconst) AS pos,
       tconst AS movie_id, numVotes
FROM {_GENRED.format(src=_MOVIES)} WHERE numVotes IS NOT NULL
QUALIFY pos <= 10
"""

BEST_OTHER_SAME_YEAR_SQL = f"""
WITH r AS (
  SELECT year, tconst, averageRating,
         row_number() OVER (PARTITION BY year ORDER BY averageRating DESC, tconst) AS pos
  FROM {_YEARED} WHERE averageRating IS NOT NULL)
SELECT m.year, m.tconst AS movie_id, m.averageRating AS rating,
       o.tconst AS rec_movie_id, o.averageRating AS rec_rating
FROM r m JOIN r o ON m.year = o.year AND o.pos = CASE WHEN m.pos = 1 THEN 2 ELSE 1 END
"""

GENRE_SHARE_PER_YEAR_SQL = f"""
SELECT year, genre, count(*) AS movies,
       count(*) / sum(count(*)) OVER (PARTITION BY year) AS share
FROM {_GENRED.format(src=_YEARED)} GROUP BY 1, 2
"""

MOVIES_PER_YEAR_GROWTH_SQL = f"""
WITH c AS (SELECT year, count(*) AS movieCount FROM {_YEARED} GROUP BY 1)
SELECT year, movieCount, lag(year) OVER (ORDER BY year) AS prev_year,
       lag(movieCount) OVER (ORDER BY year) AS prev_count,
       movieCount - lag(movieCount) OVER (ORDER BY year) AS change
FROM c
"""

RUNTIME_OUTLIERS_PER_GENRE_SQL = f"""
WITH m AS (SELECT * FROM {_GENRED.format(src=_MOVIES)} WHERE runtimeMinutes > 0),
med AS (
  SELECT genre, runtimeMinutes AS genre_median FROM (
    SELECT genre, runtimeMinutes,
           row_number() OVER (PARTITION BY genre ORDER BY runtimeMinutes) AS r,
           count(*) OVER (PARTITION BY genre) AS n FROM m)
  WHERE r = CAST(ceil(n / 2) AS BIGINT))
SELECT m.genre, tconst AS movie_id, runtimeMinutes, genre_median
FROM m JOIN med ON m.genre = med.genre WHERE runtimeMinutes >= 3 * genre_median
"""

RATING_STATS_PER_GENRE_SQL = f"""
SELECT genre, count(*) AS movies, avg(averageRating) AS mean_rating,
       min(averageRating) AS min_rating, max(averageRating) AS max_rating,
       sum(CASE WHEN numVotes > 0 THEN averageRating * numVotes END)
         / sum(CASE WHEN numVotes > 0 THEN numVotes END) AS weighted_rating
FROM {_GENRED.format(src=_MOVIES)}
WHERE averageRating IS NOT NULL AND NOT isnan(averageRating)
GROUP BY 1
"""

WEIGHTED_RATING_TOP_PER_GENRE_SQL = f"""
WITH c AS (SELECT * FROM {_GENRED.format(src=_MOVIES)}
           WHERE averageRating IS NOT NULL AND NOT isnan(averageRating) AND numVotes >= 0),
s AS (SELECT genre, tconst,
             (numVotes * averageRating + 1000 * (SELECT avg(averageRating) FROM c))
               / (numVotes + 1000) AS score FROM c)
SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY score DESC, tconst) AS pos,
       tconst AS movie_id, score
FROM s QUALIFY pos <= 10
"""

ADULT_SHARE_PER_YEAR_SQL = f"""
SELECT year, count(*) AS titles, count(*) FILTER (WHERE isAdult) AS adult_titles,
       count(*) FILTER (WHERE isAdult) / count(*) AS adult_share
FROM (SELECT *, {_YEAR} AS year FROM title_catalog) WHERE year IS NOT NULL GROUP BY 1
"""

RUNTIME_STATS_PER_TYPE_SQL = """
WITH t AS (SELECT titleType, runtimeMinutes,
                  row_number() OVER (PARTITION BY titleType ORDER BY runtimeMinutes) AS r,
                  count(*) OVER (PARTITION BY titleType) AS n
           FROM title_catalog WHERE runtimeMinutes IS NOT NULL)
SELECT titleType, count(*) AS titles, min(runtimeMinutes) AS min_runtime,
       max(runtimeMinutes) AS max_runtime, avg(runtimeMinutes) AS mean_runtime,
       max(CASE WHEN r = CAST(ceil(n / 2) AS BIGINT) THEN runtimeMinutes END) AS median_runtime
FROM t GROUP BY 1
"""

NAMESAKE_MOVIES_SQL = f"""
SELECT primaryTitle, count(*) AS movies, list_sort(list(tconst)) AS movie_ids
FROM {_MOVIES} WHERE primaryTitle IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""

DECADE_TOP_RATED_SQL = f"""
SELECT CAST(floor(year / 10) * 10 AS BIGINT) AS decade,
       row_number() OVER (PARTITION BY CAST(floor(year / 10) * 10 AS BIGINT)
                          ORDER BY averageRating DESC, tconst DESC) AS pos,
       tconst AS movie_id, averageRating AS rating, numVotes
FROM {_YEARED} WHERE averageRating IS NOT NULL AND numVotes >= 1000
QUALIFY pos <= 10
"""

RATED_SHARE_PER_YEAR_SQL = f"""
SELECT year, count(*) AS movies, count(averageRating) AS rated,
       CAST(coalesce(sum(CASE WHEN numVotes >= 0 THEN numVotes END), 0) AS BIGINT) AS votes
FROM {_YEARED} GROUP BY 1
"""

RATING_HISTOGRAM_SQL = f"""
SELECT CAST(floor(averageRating) AS BIGINT) AS bucket, count(*) AS movies,
       CAST(coalesce(sum(CASE WHEN numVotes >= 0 THEN numVotes END), 0) AS BIGINT) AS votes
FROM {_MOVIES}
WHERE averageRating IS NOT NULL AND NOT isnan(averageRating) AND NOT isinf(averageRating)
GROUP BY 1
"""

SERIES_ENDED_PER_YEAR_SQL = """
SELECT CAST(endYear AS BIGINT) AS end_year, count(*) AS series,
       avg(CASE WHEN regexp_full_match(startYear, '[0-9]{4}')
                THEN CAST(endYear AS BIGINT) - CAST(startYear AS BIGINT) END) AS mean_run_years
FROM title_catalog
WHERE titleType IN ('tvSeries', 'tvMiniSeries') AND regexp_full_match(endYear, '[0-9]{4}')
GROUP BY 1
"""

TITLE_TYPE_MIX_PER_YEAR_SQL = f"""
SELECT year, titleType, count(*) AS titles,
       count(*) / sum(count(*)) OVER (PARTITION BY year) AS share
FROM (SELECT *, {_YEAR} AS year FROM title_catalog) WHERE year IS NOT NULL GROUP BY 1, 2
"""

LONGEST_RUNNING_SERIES_SQL = """
SELECT row_number() OVER (ORDER BY run_years DESC, tconst) AS pos, tconst, primaryTitle,
       startYear, endYear, run_years
FROM (SELECT *, CAST(endYear AS BIGINT) - CAST(startYear AS BIGINT) AS run_years
      FROM title_catalog
      WHERE titleType IN ('tvSeries', 'tvMiniSeries') AND regexp_full_match(startYear, '[0-9]{4}')
        AND regexp_full_match(endYear, '[0-9]{4}'))
QUALIFY pos <= 10
"""

MOVIE_YEAR_CHECK_SQL = f"""
SELECT tconst, startYear FROM {_MOVIES}
WHERE startYear IS NOT NULL AND NOT regexp_full_match(startYear, '[+-]?[0-9]+')
"""

CATALOG_VALIDATION_SQL = """
SELECT tconst, rule FROM (
  SELECT tconst, unnest([
    CASE WHEN NOT regexp_full_match(tconst, 'tt[0-9]{7,}') THEN 'bad_id' END,
    CASE WHEN (startYear IS NOT NULL AND NOT regexp_full_match(startYear, '[0-9]{4}'))
           OR (endYear IS NOT NULL AND NOT regexp_full_match(endYear, '[0-9]{4}'))
         THEN 'bad_year' END,
    CASE WHEN regexp_full_match(startYear, '[0-9]{4}') AND regexp_full_match(endYear, '[0-9]{4}')
           AND CAST(endYear AS INT) < CAST(startYear AS INT) THEN 'end_before_start' END,
    CASE WHEN numVotes < 0 THEN 'bad_votes' END,
    CASE WHEN isnan(averageRating) OR averageRating < 1.0 OR averageRating > 10.0
         THEN 'bad_rating' END,
    CASE WHEN runtimeMinutes < 1 THEN 'bad_runtime' END,
    CASE WHEN titleType IS NULL AND primaryTitle IS NULL AND genres IS NULL
         THEN 'no_basics' END]) AS rule
  FROM title_catalog)
WHERE rule IS NOT NULL
"""


def _job(fn):
    def run(spark: SparkSession, root: str) -> DataFrame:
        return fn(lake.read_catalog(spark, root))
    run.__name__ = f"{fn.__name__}_job"
    run.__doc__ = f"{fn.__name__} over the catalog table of a lake folder."
    return run


titles_per_type_job = _job(titles_per_type)
movies_per_primary_genre_job = _job(movies_per_primary_genre)
movies_per_genre_year_job = _job(movies_per_genre_year)
movies_per_genre_job = _job(movies_per_genre)
genre_pair_counts_job = _job(genre_pair_counts)
longest_movie_per_year_job = _job(longest_movie_per_year)
top_voted_per_genre_job = _job(top_voted_per_genre)
best_other_same_year_job = _job(best_other_same_year)
genre_share_per_year_job = _job(genre_share_per_year)
movies_per_year_growth_job = _job(movies_per_year_growth)
runtime_outliers_per_genre_job = _job(runtime_outliers_per_genre)
rating_stats_per_genre_job = _job(rating_stats_per_genre)
weighted_rating_top_per_genre_job = _job(weighted_rating_top_per_genre)
adult_share_per_year_job = _job(adult_share_per_year)
runtime_stats_per_type_job = _job(runtime_stats_per_type)
namesake_movies_job = _job(namesake_movies)
decade_top_rated_job = _job(decade_top_rated)
rated_share_per_year_job = _job(rated_share_per_year)
rating_histogram_job = _job(rating_histogram)
series_ended_per_year_job = _job(series_ended_per_year)
movie_year_check_job = _job(movie_year_check)
title_type_mix_per_year_job = _job(title_type_mix_per_year)
longest_running_series_job = _job(longest_running_series)
catalog_validation_job = _job(catalog_validation)
approx_vote_quantiles_per_genre_job = _job(approx_vote_quantiles_per_genre)
approx_median_rating_per_year_job = _job(approx_median_rating_per_year)
movie_sample_per_year_job = _job(movie_sample_per_year)
