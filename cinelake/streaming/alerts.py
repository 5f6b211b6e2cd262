"""Alerts for titles that are rated but that the basics feed fails to list in time.

A streaming aggregate keeps when each title was first rated and first listed. Titles
that still wait are a small table of their own, so a batch of files costs what landed
and who waits, not all titles. A wait ends when both feeds have passed its deadline.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..schemas import BASICS_FIELDS, RATINGS_FIELDS
from ..sources.dumps import is_blank
from ..sources.versioned import VersionedTable
from .ingest import line_schema

ALERT_SCHEMA = "tconst string, rated_at timestamp"
WAIT = timedelta(days=7)


def _landings(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """A feed's lines as a stream: ``tconst``, ``<feed>_at`` where they hold data, and ``<feed>_upto``."""
    lines = spark.readStream.schema(line_schema(feed)).parquet(path)
    data = (F.col("line_no") != 1) & ~is_blank(BASICS_FIELDS if feed == "basics" else RATINGS_FIELDS)
    return lines.select("tconst", F.when(data, F.col("loaded_at")).alias(f"{feed}_at"),
                        F.col("loaded_at").alias(f"{feed}_upto"))


def alert_stream(spark: SparkSession, landing: dict[str, str], checkpoint: str, alerts: str,
                 wait: timedelta = WAIT, available_now: bool = True) -> StreamingQuery:
    """Raise an alert once for each title not listed within ``wait`` of its first rating.

    Dump-line files of both feeds land in ``landing``, each feed's in the order of
    ``loaded_at``. A title is overdue once both feeds hold a line that landed after its
    deadline. Every batch commits its own alerts, the titles that wait and how far the
    feeds have come, so a restart or a repeated batch raises no alert twice.
    """
    both = (_landings(spark, landing["ratings"], "ratings")
            .unionByName(_landings(spark, landing["basics"], "basics"), allowMissingColumns=True)
            .groupBy("tconst").agg(*[F.min(f"{feed}_at").alias(f"{feed}_at") for feed in ("ratings", "basics")],
                                   *[F.max(f"{feed}_upto").alias(f"{feed}_upto") for feed in ("ratings", "basics")]))
    raised, waiting, progress = (VersionedTable(spark, f"{alerts}/{name}") for name in ("raised", "waiting", "progress"))
    deadline = F.col("rated_at") + F.lit(wait)

    def on_batch(changed: DataFrame, batch_id: int) -> None:
        changed = changed.persist()
        before = progress.read(before=batch_id)
        old = before.first() if before else {"ratings_upto": None, "basics_upto": None}
        new = changed.agg(F.max("ratings_upto").alias("ratings_upto"), F.max("basics_upto").alias("basics_upto"))
        now = {feed: max(filter(None, (old[feed], upto)), default=None) for feed, upto in new.first().asDict().items()}

        def passed(upto: Row | dict) -> Column:
            """Whether both feeds have passed a deadline."""
            return F.lit(False) if None in (upto["ratings_upto"], upto["basics_upto"]) else (
                deadline < F.lit(min(upto["ratings_upto"], upto["basics_upto"])))

        # Deadlines that had passed before this batch are settled, whatever lands for their titles.
        open_now = (changed.select("tconst", F.col("ratings_at").alias("rated_at"), "basics_at")
                    .where(F.col("rated_at").isNotNull() & ~passed(old)
                           & (F.col("basics_at").isNull() | (F.col("basics_at") > deadline))).drop("basics_at"))
        still = waiting.read(before=batch_id)
        if still:
            open_now = open_now.unionByName(still.join(changed, "tconst", "left_anti"))
        raised.commit(open_now.where(passed(now)), batch_id)
        waiting.commit(open_now.where(~passed(now)), batch_id)
        progress.commit(spark.createDataFrame([(now["ratings_upto"], now["basics_upto"])],
                                              "ratings_upto timestamp, basics_upto timestamp"), batch_id)
        changed.unpersist()

    writer = (both.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .queryName("unlisted_titles").foreachBatch(on_batch))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def raised_alerts(spark: SparkSession, alerts: str) -> DataFrame:
    """``tconst, rated_at`` of all alerts so far."""
    folders = VersionedTable(spark, f"{alerts}/raised").folders().values()
    return spark.read.schema(ALERT_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], ALERT_SCHEMA)


UNLISTED_TITLES_SQL = """
WITH r AS (SELECT tconst, min(loaded_at) AS rated_at FROM title_ratings
           WHERE line_no <> 1 AND NOT (tconst = '' AND averageRating IS NULL AND numVotes IS NULL) GROUP BY tconst),
b AS (SELECT tconst, min(loaded_at) AS listed_at FROM title_basics
      WHERE line_no <> 1 AND NOT (tconst = '' AND coalesce(titleType, primaryTitle, originalTitle, isAdult, startYear, endYear,
                                                            runtimeMinutes, genres) IS NULL) GROUP BY tconst)
SELECT tconst, rated_at FROM r LEFT JOIN b USING (tconst)
WHERE (listed_at IS NULL OR listed_at > rated_at + INTERVAL 7 DAY)
  AND rated_at + INTERVAL 7 DAY < least((SELECT max(loaded_at) FROM title_basics), (SELECT max(loaded_at) FROM title_ratings))
"""
