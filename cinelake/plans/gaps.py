"""Missing ratings and genres, estimated from the track record of each title's people.

A person's record is how far the ratings of their titles lie from the mean, and the
share of their titles in each genre. A title is rated by the joint record of its
people and gets the genre that they lean to most. What a title itself is rated or
listed under never counts towards its own estimate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parsing import distinct_non_empty
from ..session import scratch_path
from ..sources import lake
from .people import CREDITS

MEAN_WEIGHT = 1.0
"""Ratings' worth of trust in the overall mean, beside the ratings of the people's titles."""
GENRE_WEIGHT = 3.0
"""Titles added to each person's number of titles, so that short records say less about genres."""
WHOLE = ""
"""Stands among a title's genres for the title itself; no genre is empty."""


def held_out(tconst: Column) -> Column:
    """True for the titles that nothing is learned from: a tenth, by the last digit of the id."""
    return tconst.endswith("7")


def _credited_titles(credits: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalog titles with credits: ``tconst, learned, rating, genre_set, gap, people``; junk ratings are null.

    Written once and read back, as every later step starts from them.
    """
    rating = F.col("averageRating")
    no_genres = F.coalesce(F.size("genres") <= 0, F.lit(True))
    casts = credits.repartition("tconst").groupBy("tconst").agg(F.collect_set("nconst").alias("people"))
    titles = catalog.join(casts, "tconst").select(
        "tconst", (~held_out(F.col("tconst"))).alias("learned"),
        F.when(rating.between(1.0, 10.0), rating).alias("rating"),
        F.coalesce(distinct_non_empty("genres"), F.array().cast("array<string>")).alias("genre_set"),
        (held_out(F.col("tconst")) | rating.isNull() | F.isnan(rating) | no_genres).alias("gap"), "people")
    path = scratch_path(credits.sparkSession, "credited-titles")
    titles.write.parquet(path)
    return credits.sparkSession.read.schema(titles.schema).parquet(path)


def _baselines(titles: DataFrame) -> tuple[float | None, str | None]:
    """The mean rating and the commonest genre (ties to the smaller) of the titles learned from."""
    learned = titles.where("learned")
    genre = (learned.select(F.explode("genre_set").alias("genre")).groupBy("genre").count()
             .orderBy(F.desc("count"), "genre").first())
    return learned.agg(F.avg("rating")).first()[0], genre and genre["genre"]


def _records(titles: DataFrame, mean: float | None) -> DataFrame:
    """Each person's record, one row however many titles they have: ``nconst, whole, counts``.

    ``whole`` counts the titles with a rating and with genres, and sums how far the ratings lie
    above the mean; ``counts`` has the number of titles of each genre.
    """
    genre = F.col("genre")
    credited = (titles.where("learned").select(F.explode("people").alias("nconst"), "rating", "genre_set")
                .repartition("nconst"))
    per_genre = (credited.select("nconst", (F.col("rating") - F.lit(mean)).alias("above"),
                                 (F.size("genre_set") > 0).alias("has_genres"),
                                 F.explode(F.concat(F.array(F.lit(WHOLE)), "genre_set")).alias("genre"))
                 .groupBy("nconst", "genre")
                 .agg(F.count(F.lit(1)).alias("n"), F.count("above").alias("rated"), F.sum("above").alias("above"),
                      F.count_if("has_genres").alias("listed")))
    return per_genre.groupBy("nconst").agg(
        F.max(F.when(genre == WHOLE, F.struct("rated", "above", "listed"))).alias("whole"),
        F.map_from_entries(F.collect_list(F.when(genre != WHOLE, F.struct("genre", "n")))).alias("counts"))


def _estimates(titles: DataFrame, mean: float | None, commonest: str | None) -> DataFrame:
    own_rating, own_genres = F.when(F.col("learned"), F.col("rating")), F.when(F.col("learned"), F.col("genre_set"))
    cast = titles.where("gap").select("tconst", own_rating.alias("own_rating"), own_genres.alias("own_genres"),
                                      F.explode_outer("people").alias("nconst"))
    own_title = F.coalesce(F.size("own_genres") > 0, F.lit(False))
    counts = F.transform_values("counts", lambda g, n: n - F.coalesce(F.array_contains("own_genres", g), F.lit(False)).cast("long"))
    # One row for each credit goes from people to titles. As JSON its record takes less than half of a map's room.
    others = cast.join(_records(titles, mean), "nconst", "left").select(
        "tconst", (F.col("whole.rated") - F.col("own_rating").isNotNull().cast("long")).alias("rated"),
        (F.col("whole.above") - F.coalesce(F.col("own_rating") - F.lit(mean), F.lit(0.0))).alias("above"),
        (F.col("whole.listed") - own_title.cast("long")).alias("listed"),
        F.to_json(F.map_filter(counts, lambda g, n: n > 0)).alias("counts")).repartition("tconst")

    whole = F.create_map(F.lit(WHOLE), F.lit(0).cast("long"))
    record = F.map_concat(whole, F.from_json("counts", "map<string, long>"))
    scores = (others.select("tconst", "rated", "above", "listed",
                            F.explode(F.coalesce(record, whole)).alias("genre", "n"))
              .groupBy("tconst", "genre")
              .agg(F.round(F.sum(F.col("n") / (F.col("listed") + GENRE_WEIGHT)), 9).alias("score"),
                   (F.sum("above") / (F.sum("rated") + MEAN_WEIGHT)).alias("lean")))
    estimates = scores.groupBy("tconst").agg(
        (F.lit(mean) + F.coalesce(F.max(F.when(F.col("genre") == WHOLE, F.col("lean"))), F.lit(0.0))).alias("rating"),
        F.min(F.when(F.col("score") > 0, F.struct(-F.col("score"), "genre")))["genre"].alias("genre"))
    bounded = F.greatest(F.least("rating", F.lit(10.0)), F.lit(1.0))
    return estimates.select("tconst", F.when(F.col("rating").isNotNull(), F.round(bounded, 6)).alias("rating"),
                            F.coalesce("genre", F.lit(commonest)).alias("genre"))


def fill_catalog_gaps(credits: DataFrame, catalog: DataFrame) -> DataFrame:
    """``tconst, rating, genre`` of every credited title that is held out or lacks a rating or genres.

    People without a record add nothing; a title with only such people gets the mean
    rating and the commonest genre. Both are null only if no title has any to learn from.
    Repeated credits change nothing.
    """
    titles = _credited_titles(credits, catalog)
    return _estimates(titles, *_baselines(titles))


def gap_report(filled: DataFrame, credits: DataFrame, catalog: DataFrame) -> DataFrame:
    """How good ``filled`` is on held-out titles: ``measure, titles, people, baseline``, two rows.

    ``mean rating error`` compares with always answering the mean, ``genre hits`` (the share of
    titles that list the genre) with always answering the commonest genre.
    """
    titles = _credited_titles(credits, catalog)
    return _report(filled, titles, *_baselines(titles))


def _report(filled: DataFrame, titles: DataFrame, mean: float | None, commonest: str | None) -> DataFrame:
    known = titles.where("NOT learned").select("tconst", F.col("rating").alias("truth"), "genre_set").join(filled.where(held_out(F.col("tconst"))), "tconst")
    listed = F.size("genre_set") > 0

    def hits(genre: Column) -> Column:
        return F.avg(F.when(listed, F.array_contains("genre_set", genre).cast("double")))

    figures = known.agg(
        F.struct(F.lit("mean rating error").alias("measure"), F.count("truth").alias("titles"),
                 F.avg(F.abs(F.col("rating") - F.col("truth"))).alias("people"),
                 F.avg(F.abs(F.lit(mean) - F.col("truth"))).alias("baseline")).alias("ratings"),
        F.struct(F.lit("genre hits").alias("measure"), F.count_if(listed).alias("titles"),
                 hits(F.col("genre")).alias("people"), hits(F.lit(commonest)).alias("baseline")).alias("genres"))
    return figures.select(F.inline(F.array("ratings", "genres")))


def fill_catalog_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    """Writes the estimates and, beside them, the report on held-out titles; returns the estimates."""
    credits = lake.read_table(spark, root, CREDITS, ["tconst", "nconst"])
    catalog = lake.read_catalog(spark, root, ["tconst", "genres", "averageRating"])
    path = scratch_path(spark, "catalog-gaps")
    titles = _credited_titles(credits, catalog)
    mean, commonest = _baselines(titles)
    _estimates(titles, mean, commonest).write.parquet(f"{path}/estimates")
    filled = spark.read.parquet(f"{path}/estimates")
    _report(filled, titles, mean, commonest).coalesce(1).write.json(f"{path}/report")
    return filled
