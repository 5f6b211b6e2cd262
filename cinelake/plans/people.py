"""The people of the catalog: their pages, and how far apart they are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parsing import year_or_null
from ..session import scratch_path
from ..sources import lake
from ..sources.sinks import write_parquet

CREDITS = "title_credits"


def person_profiles(credits: DataFrame, catalog: DataFrame) -> DataFrame:
    """One record per person: career span, and all titles by year with the person's roles.

    Titles without a year come last. Titles that the catalog lacks count too, without
    year, name or rating. Repeated credits change nothing.
    """
    roles = credits.groupBy("nconst", "tconst").agg(F.array_sort(F.collect_set("category")).alias("roles"))
    titles = catalog.select("tconst", year_or_null("startYear").alias("year"), F.col("primaryTitle").alias("title"),
                            F.col("averageRating").alias("rating"))
    fields = ["year", "tconst", "title", "rating", "roles"]
    # Ids are unique among a person's titles, so the order is decided before title and rating.
    listed = F.array_sort(F.collect_list(F.struct(F.col("year").isNull().alias("undated"), *fields)))
    return (roles.join(titles, "tconst", "left").groupBy(F.col("nconst").alias("person_id"))
            .agg(F.count(F.lit(1)).alias("titles"), F.min("year").alias("first_year"), F.max("year").alias("last_year"),
                 listed.alias("listed"))
            .select("person_id", "titles", "first_year", "last_year",
                    F.transform("listed", lambda x: F.struct(*[x[f].alias(f) for f in fields])).alias("filmography")))


def write_person_profiles(credits: DataFrame, catalog: DataFrame, path: str) -> None:
    write_parquet(person_profiles(credits, catalog), path)


PERSON_PROFILES_SQL = """
WITH r AS (SELECT nconst, tconst, coalesce(list_sort(list(DISTINCT category) FILTER (category IS NOT NULL)), []) AS roles
           FROM title_credits GROUP BY nconst, tconst),
t AS (SELECT nconst, tconst, roles, primaryTitle AS title, averageRating AS rating,
             CASE WHEN regexp_full_match(startYear, '[+-]?[0-9]+') THEN TRY_CAST(startYear AS BIGINT) END AS year
      FROM r LEFT JOIN title_catalog USING (tconst))
SELECT nconst AS person_id, count(*) AS titles, min(year) AS first_year, max(year) AS last_year,
       list({year: year, tconst: tconst, title: title, rating: rating, roles: roles} ORDER BY year NULLS LAST, tconst) AS filmography
FROM t GROUP BY nconst
"""


def most_credited(credits: DataFrame) -> str | None:
    """The person with the most titles, ties to the smallest id."""
    counts = credits.select("nconst", "tconst").distinct().groupBy("nconst").agg(F.count(F.lit(1)).alias("n"))
    first = counts.orderBy(F.desc("n"), "nconst").first()
    return first and first["nconst"]


def degrees_of_separation(credits: DataFrame, start: str) -> DataFrame:
    """``person_id, degree``: the fewest shared titles that lead from ``start`` to each person in reach.

    People are reached through titles and never paired with each other. Each step goes
    on from the people and titles found in the step before and leaves out those of earlier
    ones; both are written to the shared folder, so a lost executor costs one step at most.
    """
    spark = credits.sparkSession
    path = scratch_path(spark, "degrees")
    edges = f"{path}/edges"
    credits.select("nconst", "tconst").distinct().write.parquet(edges)
    credited = spark.read.parquet(edges)

    def step(degree: int, of: str, found: DataFrame) -> DataFrame:
        """Store and return what is in ``found`` and was not found before."""
        if degree:
            old = spark.read.schema(f"{of} string, degree int").option("basePath", f"{path}/{of}").parquet(
                *(f"{path}/{of}/degree={n}" for n in range(degree)))
            found = found.join(old, of, "left_anti")
        found.write.parquet(f"{path}/{of}/degree={degree}")
        return spark.read.schema(f"{of} string").parquet(f"{path}/{of}/degree={degree}")

    people, degree = step(0, "nconst", credited.where(F.col("nconst") == start).select("nconst").distinct()), 0
    while not people.isEmpty():
        titles = step(degree, "tconst", credited.join(people, "nconst", "left_semi").select("tconst").distinct())
        degree += 1
        people = step(degree, "nconst", credited.join(titles, "tconst", "left_semi").select("nconst").distinct())
    return (spark.read.schema("nconst string, degree long").parquet(f"{path}/nconst")
            .select(F.col("nconst").alias("person_id"), "degree"))


def person_profiles_job(spark: SparkSession, root: str) -> DataFrame:
    """Writes all profiles as nested Parquet under the shared folder and reads them back."""
    path = scratch_path(spark, "profiles")
    write_person_profiles(lake.read_table(spark, root, CREDITS),
                          lake.read_catalog(spark, root, ["tconst", "startYear", "primaryTitle", "averageRating"]), path)
    return spark.read.parquet(path)


def degrees_of_separation_job(spark: SparkSession, root: str, start: str | None = None) -> DataFrame:
    """Degrees from ``start``, by default the person with the most titles."""
    credits = lake.read_table(spark, root, CREDITS, ["nconst", "tconst"])
    return degrees_of_separation(credits, start or most_credited(credits) or "")
