"""Movies with alike genre sets: the nearest neighbours of each movie by Jaccard similarity.

Movies are never paired with each other. Movies sharing a genre set are
interchangeable except for their rating and id, so the work runs on distinct
genre sets: each set keeps its k + 1 best movies, sets are paired only with
sets that share a genre, and each set gets one ranked list of k + 1
candidates. A movie's neighbours are its set's list without itself, cut to k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parsing import distinct_non_empty, is_movie
from ..operators.ranking import collect_ranked, top_k_by
from ..sources import lake


def similar_movies_by_genres(catalog: DataFrame, k: int = 5) -> DataFrame:
    """For each rated movie the k other movies with the most alike genre sets.

    Order: similarity (intersection over union of distinct non-empty genres)
    descending, then rating descending, then id ascending. Only movies with a
    similarity above 0 qualify.
    """
    r = F.col("averageRating")
    cands = (catalog.select("tconst", "titleType", "genres", "averageRating")
                    .where(is_movie("titleType") & r.isNotNull() & ~F.isnan(r))
                    .select("tconst", "averageRating",
                            F.array_sort(distinct_non_empty("genres")).alias("s"))
                    .where(F.size("s") > F.lit(0)))
    order = [F.col("averageRating").desc(), F.col("tconst").asc()]
    tops = top_k_by(cands, ["s"], order, k + 1, pos="_p").drop("_p")
    sets = cands.select("s").distinct()
    by_genre = sets.select("s", F.explode("s").alias("g"))
    pairs = (by_genre.join(by_genre.select(F.col("s").alias("t"), "g"), "g")
                     .select("s", "t").distinct()
                     .withColumn("similarity", F.size(F.array_intersect("s", "t"))
                                 / F.size(F.array_union("s", "t"))))
    offered = pairs.join(tops.withColumnRenamed("s", "t"), "t")
    best = top_k_by(offered, ["s"], [F.col("similarity").desc()] + order, k + 1, pos="_p")
    lists = collect_ranked(best, ["s"], "_p", ["tconst", "similarity"], "near")
    per_movie = cands.select("tconst", "s").join(lists, "s")
    others = F.slice(F.filter("near", lambda x: x["tconst"] != F.col("tconst")), 1, k)
    return (per_movie.select(F.col("tconst").alias("movie_id"), F.posexplode(others).alias("p", "x"))
                     .select("movie_id", (F.col("p") + 1).cast("long").alias("pos"),
                             F.col("x.tconst").alias("similar_id"),
                             F.col("x.similarity").alias("similarity")))


SIMILAR_MOVIES_BY_GENRES_SQL = """
WITH c AS (
  SELECT tconst, averageRating AS r,
         list_sort(list_distinct(list_filter(genres, lambda g: g <> ''))) AS s
  FROM title_catalog
  WHERE lower(titleType) = 'movie' AND averageRating IS NOT NULL AND NOT isnan(averageRating)
    AND len(list_filter(genres, lambda g: g <> '')) > 0),
p AS (
  SELECT a.tconst AS movie_id, b.tconst AS similar_id, b.r,
         len(list_intersect(a.s, b.s)) / len(list_distinct(list_concat(a.s, b.s))) AS similarity
  FROM c a JOIN c b ON a.tconst <> b.tconst AND len(list_intersect(a.s, b.s)) > 0)
SELECT movie_id,
       row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, r DESC, similar_id) AS pos,
       similar_id, similarity
FROM p QUALIFY pos <= 5
"""


def similar_movies_by_genres_job(spark: SparkSession, root: str) -> DataFrame:
    return similar_movies_by_genres(lake.read_catalog(spark, root))
