"""Graph jobs over the catalog: genre co-listing components and duplicate-title clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parsing import FOUR_DIGITS, distinct_non_empty
from ..operators.graph import connected_components
from ..sources import lake


def genre_components(catalog: DataFrame) -> DataFrame:
    """Each genre and the smallest genre of its component in the co-listing graph.

    Titles are first reduced to their distinct genre sets; each set links its
    genres to its smallest genre (a star per set rather than every pair).
    """
    sets = (catalog.select(F.array_sort(distinct_non_empty("genres")).alias("s"))
                   .where(F.size("s") >= F.lit(1)).distinct())
    nodes = sets.select(F.explode("s").alias("genre")).distinct()
    edges = sets.where(F.size("s") >= F.lit(2)).select(
        F.explode(F.slice("s", 2, F.size("s"))).alias("src"), F.col("s")[0].alias("dst"))
    comp = connected_components(edges)
    return (nodes.join(comp, nodes["genre"] == comp["node"], "left")
                 .select("genre", F.coalesce("component", "genre").alias("component")))


_WHITE = "\t\n\v\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200b))) + "\u2028\u2029\u202f\u205f\u3000"


def name_form(c: str):
    """A name compared ignoring surrounding white space and letter case.

    Letters are lower-cased one code point at a time (Unicode simple case
    mapping): capital sigma and dotted capital I are mapped first, so the
    context-dependent final-sigma rule and the two-code-point lower case of
    dotted I never apply. An empty form is null.
    """
    trimmed = F.btrim(F.col(c), F.lit(_WHITE))
    lowered = F.lower(F.translate(trimmed, "Σİ", "σi"))
    return F.when(lowered != F.lit(""), lowered)


def title_duplicate_clusters(catalog: DataFrame) -> DataFrame:
    """Titles probably entered under several ids, clustered transitively.

    Two rows of one start year are linked when their primary-title forms are
    equal, or one's original-title form equals the other's primary-title form.
    Rows with the same year and primary-title form are one group, however many they
    are. Only groups that an original title leads to another one are linked by
    ``connected_components``, so its rounds never see the titles themselves.
    """
    rows = (catalog.select("tconst", "startYear", "primaryTitle", "originalTitle")
                   .where(F.col("primaryTitle").isNotNull() & F.col("startYear").rlike(FOUR_DIGITS))
                   .select("tconst", "startYear", name_form("primaryTitle").alias("p"),
                           name_form("originalTitle").alias("o")))

    def key(form):
        return F.concat(F.lit("1"), F.col("startYear"), F.lit("\u0000"), form)

    # A title whose primary title is blank is a group of its own.
    titles = rows.select("tconst", F.coalesce(key(F.col("p")), F.concat(F.lit("0"), "tconst")).alias("group"),
                         F.when(~F.col("o").eqNullSafe(F.col("p")), key(F.col("o"))).alias("other"))
    groups = titles.groupBy("group").agg(F.min("tconst").alias("first"), F.count(F.lit(1)).alias("n"))
    links = (titles.where(F.col("other").isNotNull()).select("group", "other").distinct()
                   .join(titles.select(F.col("group").alias("other")).hint("merge"), "other", "left_semi"))
    comp = connected_components(links, "group", "other").withColumnRenamed("node", "group")
    linked = groups.join(comp, "group", "left").withColumn("component", F.coalesce("component", "group"))
    sizes = (linked.groupBy("component").agg(F.min("first").alias("cluster_id"), F.sum("n").alias("cluster_size"))
                   .where(F.col("cluster_size") >= F.lit(2)))
    clusters = linked.select("group", "component").join(sizes, "component")
    return titles.join(clusters, "group").select("tconst", "cluster_id", "cluster_size")


def genre_components_job(spark: SparkSession, root: str) -> DataFrame:
    return genre_components(lake.read_catalog(spark, root, ["genres"]))


def title_duplicate_clusters_job(spark: SparkSession, root: str) -> DataFrame:
    return title_duplicate_clusters(lake.read_catalog(spark, root))
