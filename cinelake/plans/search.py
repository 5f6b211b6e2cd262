"""Finding titles by their words or by how they begin, each with a stored index.

The word index has two tables: ``words``, one row for each title and word, and
``titles``, one row for each title. Both are ordered by their key, so that a search
reads little more than the rows it needs.

The suggestion index has ``titles`` in the order of their names, so that the titles
with one beginning lie together, and ``short``, the most voted titles of every short
beginning, since those have too many titles to look through while someone types.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ranking import top_k_by
from ..session import scratch_path
from ..sources import lake

WORD = r"[\p{L}\p{M}\p{Nd}]+"
"""Unicode letters, combining marks and decimal digits; anything else separates words."""

SEARCHES = ("part two", "ΩMEGA", "été", "東風", "vol. 2")


def words_of(text: Column) -> Column:
    """The distinct words of a text regardless of letter case; none for null."""
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))
    return F.array_distinct(F.transform(found, lambda w: F.lower(F.upper(w))))


def write_word_index(catalog: DataFrame, path: str) -> None:
    """Write the index of all primary and original titles. A common word spreads over many files."""
    words = F.array_union(words_of(F.col("primaryTitle")), words_of(F.col("originalTitle")))
    (catalog.select(F.explode(words).alias("word"), "tconst", "numVotes")
     .repartitionByRange("word", "tconst").sortWithinPartitions("word", "tconst").write.parquet(f"{path}/words"))
    (catalog.select("tconst", "primaryTitle")
     .repartitionByRange("tconst").sortWithinPartitions("tconst").write.parquet(f"{path}/titles"))


def search_titles(spark: SparkSession, index: str, searches: Sequence[str], k: int = 10) -> DataFrame:
    """``query, pos, tconst, primaryTitle``: the ``k`` most voted titles that have all words of each search.

    Ties go to the smaller id and titles without votes come last. A search without
    words finds nothing, and one given twice is answered once.
    """
    asked = (spark.createDataFrame([(s,) for s in dict.fromkeys(searches)], "query string")
             .select("query", words_of(F.col("query")).alias("words"))
             .select("query", F.size("words").alias("n_words"), F.explode("words").alias("word")))
    terms = [r["word"] for r in asked.select("word").distinct().collect()]
    postings = spark.read.parquet(f"{index}/words").where(F.col("word").isin(terms))
    matches = (postings.join(F.broadcast(asked), "word").groupBy("query", "n_words", "tconst")
               .agg(F.count(F.lit(1)).alias("found"), F.max("numVotes").alias("numVotes"))
               .where(F.col("found") == F.col("n_words")))
    best = top_k_by(matches.select("query", "tconst", "numVotes"), ["query"],
                    [F.desc_nulls_last("numVotes"), F.asc("tconst")], k)
    # At most k rows for each search.
    return (spark.read.parquet(f"{index}/titles").join(F.broadcast(best), "tconst")
            .select("query", "pos", "tconst", "primaryTitle"))


TITLE_SEARCH_SQL = r"""
WITH q AS (SELECT unnest(['part two', 'ΩMEGA', 'été', '東風', 'vol. 2']) AS query),
c AS (SELECT tconst, primaryTitle, numVotes, regexp_extract_all(lower(concat_ws(' ', primaryTitle, originalTitle)),
                                                                '[\p{L}\p{M}\p{Nd}]+') AS words FROM title_catalog)
SELECT query, row_number() OVER (PARTITION BY query ORDER BY numVotes DESC NULLS LAST, tconst) AS pos, tconst, primaryTitle
FROM q JOIN c ON list_has_all(words, regexp_extract_all(lower(query), '[\p{L}\p{M}\p{Nd}]+')) QUALIFY pos <= 10
"""


def title_search_job(spark: SparkSession, root: str, searches: Sequence[str] = SEARCHES, k: int = 10) -> DataFrame:
    """Writes a word index of the whole catalog under the shared folder and answers a batch of searches from it."""
    index = scratch_path(spark, "title-words")
    write_word_index(lake.read_catalog(spark, root, ["tconst", "primaryTitle", "originalTitle", "numVotes"]), index)
    return search_titles(spark, index, searches, k)


TYPED = ("ka", "SOL", "ω", "東", '"', "vol. 2 ")
SHORT = 3
"""Beginnings of up to so many characters have their own lists, of ``KEPT`` titles each."""
KEPT = 100


def letters(text: Column) -> Column:
    """A text regardless of letter case; that of its beginning is a beginning of it."""
    return F.upper(F.lower(text))


def _most_voted(titles: DataFrame, key: str, k: int) -> DataFrame:
    return top_k_by(titles, [key], [F.desc_nulls_last("numVotes"), F.asc("tconst")], k)


def write_suggestion_index(catalog: DataFrame, path: str) -> None:
    """Write the index of all primary titles. Names that many titles share spread over many files."""
    titles = (catalog.where(F.col("primaryTitle").isNotNull())
              .select(letters(F.col("primaryTitle")).alias("name"), "tconst", "primaryTitle", "numVotes"))
    titles.repartitionByRange("name", "tconst").sortWithinPartitions("name", "tconst").write.parquet(f"{path}/titles")
    lengths = F.sequence(F.lit(0), F.least(F.length("name"), F.lit(SHORT)))
    short = titles.select(F.explode(F.transform(lengths, lambda n: F.substring("name", F.lit(1), n))).alias("start"),
                          "tconst", "primaryTitle", "numVotes")
    _most_voted(short, "start", KEPT).drop("pos").write.parquet(f"{path}/short")


def suggest_titles(spark: SparkSession, index: str, typed: Sequence[str], k: int = 10) -> DataFrame:
    """``query, pos, tconst, primaryTitle``: the ``k`` most voted titles that begin with each typed text.

    Letter case makes no difference; accents, quotes and white space do. Ties go to the
    smaller id and titles without votes come last. A text given twice is answered once.
    """
    asked = (spark.createDataFrame([(t,) for t in dict.fromkeys(typed)], "query string")
             .withColumn("start", letters(F.col("query"))))
    starts = {r["query"]: r["start"] for r in asked.collect()}
    listed = [q for q, start in starts.items() if len(start) <= SHORT and k <= KEPT]
    found = (spark.read.parquet(f"{index}/short").where(F.col("start").isin([starts[q] for q in listed]))
             .join(F.broadcast(asked.where(F.col("query").isin(listed))), "start"))
    columns = ["query", "tconst", "primaryTitle", "numVotes"]
    found = found.select(*columns)
    for query in starts.keys() - set(listed):   # A filter each, which picks the files and row groups to read.
        found = found.unionByName(spark.read.parquet(f"{index}/titles").where(F.col("name").startswith(starts[query]))
                                  .withColumn("query", F.lit(query)).select(*columns))
    return _most_voted(found, "query", k).select("query", "pos", "tconst", "primaryTitle")


TITLE_SUGGESTIONS_SQL = """
WITH q AS (SELECT unnest(['ka', 'SOL', 'ω', '東', '"', 'vol. 2 ']) AS query)
SELECT query, row_number() OVER (PARTITION BY query ORDER BY numVotes DESC NULLS LAST, tconst) AS pos, tconst, primaryTitle
FROM q JOIN title_catalog ON starts_with(upper(lower(primaryTitle)), upper(lower(query))) QUALIFY pos <= 10
"""


def title_suggestions_job(spark: SparkSession, root: str, typed: Sequence[str] = TYPED, k: int = 10) -> DataFrame:
    """Writes a suggestion index of the whole catalog under the shared folder and answers typed texts from it."""
    index = scratch_path(spark, "title-suggestions")
    write_suggestion_index(lake.read_catalog(spark, root, ["tconst", "primaryTitle", "numVotes"]), index)
    return suggest_titles(spark, index, typed, k)
