"""Summaries of the whole catalog: counts at every level, series on air, genre rules and vote quantiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.parsing import FOUR_DIGITS, distinct_non_empty, first_element, is_movie, year_or_null
from ..session import scratch_path
from ..sources import lake

LEVELS = ["title_type", "decade", "genre"]


def catalog_counts_by_level(catalog: DataFrame) -> DataFrame:
    """Titles, rated titles and votes by type, decade and first genre, by any two or one of them, and in total.

    ``by_type``, ``by_decade`` and ``by_genre`` tell a level's own null values from traits
    that it adds up. The catalog is counted once, by all three; the levels add those counts.
    """
    year, rating, votes = year_or_null("startYear"), F.col("averageRating"), F.col("numVotes")
    finest = (catalog.select(F.col("titleType").alias("title_type"),
                             F.try_subtract(year, F.pmod(year, F.lit(10))).alias("decade"),
                             first_element("genres").alias("genre"),
                             (rating.isNotNull() & ~F.isnan(rating)).cast("long").alias("rated"),
                             F.when(votes >= 0, votes).otherwise(0).alias("votes"))
              .groupBy(*LEVELS).agg(F.count(F.lit(1)).alias("titles"), F.sum("rated").alias("rated"), F.sum("votes").alias("votes")))
    counts = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("titles", "rated", "votes")]
    flags = [(F.grouping(c) == 0).alias(f"by_{c.removeprefix('title_')}") for c in LEVELS]
    return (finest.cube(*LEVELS).agg(*flags, *counts).where(F.col("titles") > 0)
            .select("by_type", "by_decade", "by_genre", *LEVELS, "titles", "rated", "votes"))


CATALOG_COUNTS_BY_LEVEL_SQL = """
WITH c AS (SELECT titleType AS title_type, genres[1] AS genre,
                  CASE WHEN regexp_full_match(startYear, '[+-]?[0-9]+')
                       THEN CAST(floor(TRY_CAST(startYear AS BIGINT) / 10.0) * 10 AS BIGINT) END AS decade,
                  averageRating IS NOT NULL AND NOT isnan(averageRating) AS ok, greatest(coalesce(numVotes, 0), 0) AS v
           FROM title_catalog)
SELECT grouping(title_type) = 0 AS by_type, grouping(decade) = 0 AS by_decade, grouping(genre) = 0 AS by_genre,
       title_type, decade, genre, count(*) AS titles, count_if(ok) AS rated, CAST(sum(v) AS BIGINT) AS votes
FROM c GROUP BY CUBE (title_type, decade, genre) HAVING count(*) > 0
"""


def series_running_per_year(catalog: DataFrame) -> DataFrame:
    """Per year the series on air, and those that started and ended in it; years without any are included.

    Each series is a start and an end, and the running number adds these up. Years have
    four digits, so the running sum covers 10,000 rows at most.
    """
    start, end = F.col("startYear"), F.col("endYear")
    series = (catalog.where(F.col("titleType").isin("tvSeries", "tvMiniSeries") & start.rlike(FOUR_DIGITS)
                            & (end.isNull() | (end.rlike(FOUR_DIGITS) & (end >= start))))
              .select(start.cast("long").alias("start"), end.cast("long").alias("end")))

    def event(year: str, started: int) -> Column:
        return F.struct(F.col(year).alias("year"), F.lit(started).alias("started"), F.lit(1 - started).alias("ended"))

    events = (series.select(F.inline(F.array(event("start", 1), event("end", 0)))).where(F.col("year").isNotNull())
              .groupBy("year").agg(F.sum("started").alias("started"), F.sum("ended").alias("ended")))
    years = (events.agg(F.min("year").alias("first"), F.max("year").alias("last")).where(F.col("first").isNotNull())
             .select(F.explode(F.sequence("first", "last")).alias("year")))
    filled = years.join(events, "year", "left").na.fill(0)
    upto = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    return filled.select("year", (F.sum(F.col("started") - F.col("ended")).over(upto) + F.col("ended")).alias("running"),
                         "started", "ended")


SERIES_RUNNING_PER_YEAR_SQL = """
WITH s AS (SELECT CAST(startYear AS BIGINT) AS a, CAST(endYear AS BIGINT) AS b FROM title_catalog
           WHERE titleType IN ('tvSeries', 'tvMiniSeries') AND regexp_full_match(startYear, '[0-9]{4}')
             AND (endYear IS NULL OR (regexp_full_match(endYear, '[0-9]{4}') AND endYear >= startYear))),
y AS (SELECT unnest(range((SELECT min(a) FROM s), (SELECT greatest(max(a), coalesce(max(b), 0)) + 1 FROM s))) AS year)
SELECT year, count_if(a <= year AND (b IS NULL OR b >= year)) AS running, count_if(a = year) AS started,
       count_if(b = year) AS ended
FROM y, s GROUP BY year
"""


def genre_rules(catalog: DataFrame, least_share: float = 0.001, least_confidence: float = 0.2) -> DataFrame:
    """Rules from a set of genres to another genre that titles with all of them often list too.

    ``given, implied, titles, confidence, lift``, for rules that hold for ``least_share`` of
    all titles with genres and ``least_confidence`` of those with the given ones, bounds
    included. Frequent sets come from FP-growth, which never lists a title's subsets.
    """
    sets = catalog.select(distinct_non_empty("genres").alias("items")).where(F.size("items") > 0)
    n = sets.count()
    # A little lower, so that rounding can't lose a set that is just frequent enough.
    model = FPGrowth(itemsCol="items", minSupport=least_share * (1 - 1e-9), minConfidence=1.0).fit(sets)
    frequent = model.freqItemsets.select(F.array_sort("items").alias("items"), "freq").where(F.col("freq") >= least_share * n * (1 - 1e-12))
    frequent = frequent.persist()
    rules = (frequent.where(F.size("items") > 1).select("items", "freq", F.explode("items").alias("implied"))
             .select(F.array_remove("items", F.col("implied")).alias("given"), "implied", F.col("freq").alias("titles")))
    single = frequent.where(F.size("items") == 1).select(F.col("items")[0].alias("implied"), F.col("freq").alias("all"))
    return (rules.join(frequent.select(F.col("items").alias("given"), "freq"), "given").join(single, "implied")
            .withColumn("confidence", F.col("titles") / F.col("freq"))
            .where(F.col("confidence") >= least_confidence)
            .select("given", "implied", "titles", "confidence", (F.col("confidence") * n / F.col("all")).alias("lift")))


GENRE_RULES_SQL = """
WITH t AS (SELECT row_number() OVER () AS id, list_sort(list_distinct(list_filter(genres, lambda g: g <> ''))) AS s FROM title_catalog),
n AS (SELECT count(*) AS n FROM t WHERE len(s) > 0),
subsets AS (SELECT id, list_filter(s, lambda g, i: (mask >> (i - 1)) & 1 = 1) AS items
            FROM (SELECT id, s, unnest(range(1, 1 << len(s))) AS mask FROM t WHERE len(s) > 0)),
f AS (SELECT items, count(*) AS freq FROM subsets GROUP BY items),
r AS (SELECT list_filter(items, lambda g: g <> implied) AS given, implied, freq
      FROM (SELECT items, freq, unnest(items) AS implied FROM f WHERE len(items) > 1))
SELECT r.given, r.implied, r.freq AS titles, r.freq / g.freq AS confidence, r.freq / g.freq * n / i.freq AS lift
FROM r JOIN f g ON g.items = r.given JOIN f i ON i.items = [r.implied], n
WHERE r.freq * 1000 >= n AND r.freq * 5 >= g.freq
"""

YEAR_RANGES = ((1894, 2027), (1950, 1979), (2001, 2001), (2015, 2027))
POINTS = 200
"""Vote counts that a year's summary keeps. Each stands for as many movies, so ranks are off by 1 in 400 at most."""


def write_vote_summaries(catalog: DataFrame, path: str) -> None:
    """Write one row for each release year: its movies, and their vote counts at evenly spaced ranks."""
    middles = [(i + 0.5) / POINTS for i in range(POINTS)]
    (catalog.where(is_movie() & (F.col("numVotes") >= 0)).select(year_or_null("startYear").alias("year"), "numVotes")
     .where(F.col("year").isNotNull())
     .groupBy("year").agg(F.count(F.lit(1)).alias("movies"), F.percentile_approx("numVotes", middles, 10_000).alias("votes"))
     .write.parquet(path))


def vote_quantiles(spark: SparkSession, summaries: str, ranges: Sequence[tuple[int, int]] = YEAR_RANGES) -> DataFrame:
    """``from_year, to_year, movies, p50, p90, p99`` for each range of years that holds a movie.

    Answered from the summaries alone. Errors are shares of each year's movies, so they
    add up to the same share of a range's, however many years it has.
    """
    asked = spark.createDataFrame(list(dict.fromkeys(ranges)), "from_year long, to_year long")
    years = (spark.read.parquet(summaries)
             .join(F.broadcast(asked), F.col("year").between(F.col("from_year"), F.col("to_year"))))
    points = (years.select("from_year", "to_year", F.explode("votes").alias("value"), (F.col("movies") / POINTS).alias("weight"))
              .groupBy("from_year", "to_year", "value").agg(F.sum("weight").alias("weight")))
    key = Window.partitionBy("from_year", "to_year")
    upto = F.sum("weight").over(key.orderBy("value")) / F.sum("weight").over(key)

    def quantile(q: float, name: str) -> Column:
        # Sums of shares may miss a whole number of movies by a rounding error.
        return F.min(F.when(F.col("upto") >= q - 1e-9, F.col("value"))).alias(name)

    found = points.withColumn("upto", upto).groupBy("from_year", "to_year").agg(
        quantile(0.5, "p50"), quantile(0.9, "p90"), quantile(0.99, "p99"))
    return (years.groupBy("from_year", "to_year").agg(F.sum("movies").alias("movies"))
            .join(found, ["from_year", "to_year"]))


def catalog_counts_by_level_job(spark: SparkSession, root: str) -> DataFrame:
    return catalog_counts_by_level(lake.read_catalog(
        spark, root, ["titleType", "startYear", "genres", "averageRating", "numVotes"]))


def series_running_per_year_job(spark: SparkSession, root: str) -> DataFrame:
    return series_running_per_year(lake.read_catalog(spark, root, ["titleType", "startYear", "endYear"]))


def genre_rules_job(spark: SparkSession, root: str) -> DataFrame:
    return genre_rules(lake.read_catalog(spark, root, ["genres"]))


def vote_quantiles_for_years_job(spark: SparkSession, root: str,
                                 ranges: Sequence[tuple[int, int]] = YEAR_RANGES) -> DataFrame:
    """Writes a summary of each release year under the shared folder and answers ranges of years from them."""
    path = scratch_path(spark, "vote-summaries")
    write_vote_summaries(lake.read_catalog(spark, root, ["titleType", "startYear", "numVotes"]), path)
    return vote_quantiles(spark, path, ranges)
