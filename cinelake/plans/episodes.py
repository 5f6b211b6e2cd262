"""Episodes and their series: a guide of seasons, statistics, and links that are broken or taken twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parsing import decode_null, parse_int32
from ..functions.render import tagged_json
from ..schemas import SERIES_GUIDE_SCHEMA
from ..session import scratch_path
from ..sources import dumps, lake
from ..sources.sinks import write_lines, write_parquet

EPISODE_FIELDS = ["parentTconst", "seasonNumber", "episodeNumber"]
SERIES_TYPES = ["tvSeries", "tvMiniSeries"]


def newest_episodes(lines: DataFrame) -> DataFrame:
    """Each episode's winning line, typed: ``tconst, parent, season, episode``.

    The latest dump wins, then the greatest raw line. A missing parent is null.
    """
    kept = dumps.greatest_line(dumps.data_lines(lines, EPISODE_FIELDS), ["tconst"], ["dump_date", *EPISODE_FIELDS])
    return kept.select("tconst", decode_null("parentTconst").alias("parent"),
                       parse_int32("seasonNumber").alias("season"), parse_int32("episodeNumber").alias("episode"))


def series_episode_stats(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per series its episodes, distinct season numbers, rated episodes and their mean rating."""
    rated = catalog.where(F.col("averageRating").isNotNull() & ~F.isnan("averageRating")).select("tconst", "averageRating")
    return (newest_episodes(lines).where(F.col("parent").isNotNull()).join(rated, "tconst", "left")
            .groupBy(F.col("parent").alias("series_id"))
            .agg(F.count(F.lit(1)).alias("episodes"), F.count_distinct("season").alias("seasons"),
                 F.count("averageRating").alias("rated_episodes"), F.avg("averageRating").alias("mean_rating")))


def series_guide(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """One nested row per series: its seasons in order, and their episodes in order.

    Missing numbers come last, and episodes of one number by id. ``rating`` is null
    for an episode that the catalog has neither a rating nor votes for.
    """
    rated = F.col("averageRating").isNotNull() | F.col("numVotes").isNotNull()
    known = catalog.select("tconst", F.col("primaryTitle").alias("title"),
                           F.when(rated, F.struct("averageRating", "numVotes")).alias("rating"))
    episode = F.struct(F.col("episode").isNull().alias("unnumbered"), "episode", F.col("tconst").alias("episode_id"),
                       "title", "rating")
    seasons = (newest_episodes(lines).where(F.col("parent").isNotNull()).join(known, "tconst", "left")
               .groupBy("parent", "season").agg(F.sort_array(F.collect_list(episode)).alias("episodes")))
    season = F.struct(F.col("season").isNull().alias("unnumbered"), "season",
                      F.transform("episodes", lambda e: e.dropFields("unnumbered")).alias("episodes"))
    series = seasons.groupBy("parent").agg(F.sort_array(F.collect_list(season)).alias("seasons"))
    titles = catalog.select(F.col("tconst").alias("parent"), F.col("primaryTitle").alias("title"))
    return series.join(titles, "parent", "left").select(
        F.col("parent").alias("series_id"), "title",
        F.transform("seasons", lambda s: s.dropFields("unnumbered")).alias("seasons"))


def write_series_guide(lines: DataFrame, catalog: DataFrame, path: str) -> None:
    """Write the guide as nested Parquet; a null rating record stays null."""
    write_parquet(series_guide(lines, catalog), path, SERIES_GUIDE_SCHEMA)


def episode_link_check(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row for each episode and rule that its link to a series breaks.

    Rules: ``no_parent``, ``unknown_parent``, ``parent_not_series``,
    ``unknown_episode`` and ``same_place``, an episode number given twice.
    """
    kept = newest_episodes(lines)
    place = ["parent", "season", "episode"]
    taken = kept.groupBy(*place).count().where(F.col("count") > 1).select(*place, F.lit(True).alias("twice"))
    parents = catalog.select(F.col("tconst").alias("parent"), F.col("titleType").isin(SERIES_TYPES).alias("series"),
                             F.lit(True).alias("parent_known"))
    known = catalog.select("tconst", F.lit(True).alias("known"))
    linked = F.col("parent").isNotNull()
    rules = {"no_parent": ~linked,
             "unknown_parent": linked & F.col("parent_known").isNull(),
             "parent_not_series": F.col("parent_known").isNotNull() & ~F.coalesce("series", F.lit(False)),
             "unknown_episode": F.col("known").isNull(),
             "same_place": F.col("twice").isNotNull()}
    broken = F.array(*(F.when(broken, F.lit(rule)) for rule, broken in rules.items()))
    return (kept.join(parents, "parent", "left").join(known, "tconst", "left").join(taken, place, "left")
            .select("tconst", F.explode(F.array_compact(broken)).alias("rule"), F.col("parent").alias("parent_id")))


_INT = "CASE WHEN regexp_full_match({0}, '[+-]?[0-9]+') THEN TRY_CAST({0} AS INTEGER) END"
_KEPT = f"""
kept AS (
  SELECT tconst, nullif(parentTconst, '\\N') AS parent, {_INT.format('seasonNumber')} AS season,
         {_INT.format('episodeNumber')} AS episode
  FROM title_episode
  WHERE line_no <> 1 AND NOT (tconst = '' AND parentTconst IS NULL AND seasonNumber IS NULL AND episodeNumber IS NULL)
  QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY dump_date DESC, parentTconst DESC NULLS LAST,
                             seasonNumber DESC NULLS LAST, episodeNumber DESC NULLS LAST) = 1)"""

SERIES_EPISODE_STATS_SQL = f"""
WITH {_KEPT}
SELECT parent AS series_id, count(*) AS episodes, count(DISTINCT season) AS seasons,
       count(r.averageRating) AS rated_episodes, avg(r.averageRating) AS mean_rating
FROM kept k LEFT JOIN (SELECT * FROM title_catalog WHERE NOT isnan(averageRating)) r ON k.tconst = r.tconst
WHERE parent IS NOT NULL GROUP BY parent
"""

SERIES_GUIDE_SQL = f"""
WITH {_KEPT},
e AS (
  SELECT parent, season, list({{'episode': episode, 'episode_id': k.tconst, 'title': primaryTitle, 'rating':
      CASE WHEN averageRating IS NOT NULL OR numVotes IS NOT NULL
           THEN {{'averageRating': averageRating, 'numVotes': numVotes}} END}}
    ORDER BY episode NULLS LAST, k.tconst) AS episodes
  FROM kept k LEFT JOIN title_catalog c ON k.tconst = c.tconst WHERE parent IS NOT NULL GROUP BY ALL),
s AS (SELECT parent, list({{'season': season, 'episodes': episodes}} ORDER BY season NULLS LAST) AS seasons
      FROM e GROUP BY parent)
SELECT parent AS series_id, primaryTitle AS title, seasons FROM s LEFT JOIN title_catalog c ON parent = c.tconst
"""

EPISODE_LINK_CHECK_SQL = f"""
WITH {_KEPT}
SELECT tconst, 'no_parent' AS rule, parent AS parent_id FROM kept WHERE parent IS NULL
UNION ALL SELECT tconst, 'unknown_parent', parent FROM kept
  WHERE parent IS NOT NULL AND parent NOT IN (SELECT tconst FROM title_catalog)
UNION ALL SELECT k.tconst, 'parent_not_series', parent FROM kept k JOIN title_catalog c ON parent = c.tconst
  WHERE titleType IS NULL OR titleType NOT IN ('tvSeries', 'tvMiniSeries')
UNION ALL SELECT tconst, 'unknown_episode', parent FROM kept WHERE tconst NOT IN (SELECT tconst FROM title_catalog)
UNION ALL SELECT a.tconst, 'same_place', a.parent FROM kept a
  WHERE EXISTS (SELECT 1 FROM kept b WHERE a.tconst <> b.tconst AND a.parent = b.parent
                AND a.season = b.season AND a.episode = b.episode)
"""


def series_episode_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return series_episode_stats(lake.read_table(spark, root, "title_episode"),
                                lake.read_catalog(spark, root, ["tconst", "averageRating"]))


def episode_link_check_job(spark: SparkSession, root: str) -> DataFrame:
    return episode_link_check(lake.read_table(spark, root, "title_episode"),
                              lake.read_catalog(spark, root, ["tconst", "titleType"]))


def _guide_written(spark: SparkSession, root: str) -> str:
    path = scratch_path(spark, "series-guide")
    write_series_guide(lake.read_table(spark, root, "title_episode"),
                       lake.read_catalog(spark, root, ["tconst", "primaryTitle", "averageRating", "numVotes"]), path)
    return path


def build_series_guide_job(spark: SparkSession, root: str) -> DataFrame:
    """Writes the guide to a new folder under the shared folder and reads it back."""
    return spark.read.parquet(_guide_written(spark, root))


def series_guide_to_json_job(spark: SparkSession, root: str) -> DataFrame:
    """Writes the guide as Parquet, reads it back and writes tagged JSON lines."""
    out = scratch_path(spark, "series-guide-json")
    write_lines(tagged_json(build_series_guide_job(spark, root), SERIES_GUIDE_SCHEMA), out)
    return spark.read.text(out)
