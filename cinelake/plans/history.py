"""Jobs over the dump history: what each dump and file holds and how titles change.

Both feeds keep every landed dump, so a title appears once per dump (and
sometimes more). Per-(title, dump) winners are found with partial aggregates;
windows then run per title over at most one row per dump.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.parsing import parse_double, parse_int32, year_or_null, decode_null
from ..schemas import BASICS_FIELDS, CATALOG_COLUMNS, CATALOG_SCHEMA, RATINGS_FIELDS
from ..session import scratch_path
from ..sources import dumps, lake
from ..sources.sinks import conform, write_parquet
from ..sources.versioned import VersionedTable
from .catalog import join_typed, typed_basics_columns, typed_ratings_columns


def _feed_lines(basics: DataFrame, ratings: DataFrame) -> DataFrame:
    """Data lines of both feeds as ``(feed, dump_date, src_file, line_no, tconst, content)``."""
    def one(df: DataFrame, feed: str, fields) -> DataFrame:
        return dumps.data_lines(df, fields).select(
            F.lit(feed).alias("feed"), "dump_date", "src_file", "line_no", "tconst",
            F.to_json(F.array(*[F.col(f) for f in fields])).alias("content"))
    return one(basics, "basics", BASICS_FIELDS).unionByName(one(ratings, "ratings", RATINGS_FIELDS))


def _feed_ids(basics: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every data line as ``feed, dump_date, tconst``.

    Only lines with an empty id are read with all their fields, to leave out blank
    ones; the scan of all others reads the columns it returns.
    """
    parts = []
    for lines, feed, fields in ((basics, "basics", BASICS_FIELDS), (ratings, "ratings", RATINGS_FIELDS)):
        named = lines.where((F.col("tconst") != F.lit("")) & (F.col("line_no") != F.lit(1)))
        unnamed = dumps.data_lines(lines.where(F.col("tconst") == F.lit("")), fields)
        parts += [part.select(F.lit(feed).alias("feed"), "dump_date", "tconst") for part in (named, unnamed)]
    return reduce(DataFrame.unionByName, parts)


def unmatched_titles(basics: DataFrame, ratings: DataFrame) -> DataFrame:
    """Ids with data lines in only one feed, and the feed that lacks them.

    One aggregate over the union of both feeds' ids, instead of a join.
    """
    ids = _feed_ids(basics, ratings).select("tconst", "feed")
    seen = ids.groupBy("tconst").agg(
        F.max(F.col("feed") == F.lit("basics")).alias("b"),
        F.max(F.col("feed") == F.lit("ratings")).alias("r"))
    return (seen.where(~(F.col("b") & F.col("r")))
                .select("tconst", F.when(F.col("b"), F.lit("ratings")).otherwise(F.lit("basics"))
                        .alias("missing_side")))


def conflicting_duplicate_lines(basics: DataFrame, ratings: DataFrame) -> DataFrame:
    """Ids listed more than once inside one file with different contents."""
    lines = dumps.distinct_lines(_feed_lines(basics, ratings))
    per_id = lines.groupBy("feed", "src_file", "tconst").agg(
        F.count_distinct("content").alias("versions"),
        F.count(F.lit(1)).alias("lines"))
    return per_id.where(F.col("versions") >= F.lit(2))


def _per_dump(lines: DataFrame) -> DataFrame:
    """One line per (tconst, dump_date): the greatest by raw fields, null lowest."""
    fields = dumps.content_fields(lines)
    return dumps.greatest_line(dumps.data_lines(lines, fields), ["tconst", "dump_date"], fields)


def _with_previous(per_dump: DataFrame, cols: list[str]) -> DataFrame:
    w = Window.partitionBy("tconst").orderBy("dump_date")
    out = per_dump.withColumn("prev_dump_date", F.lag("dump_date").over(w))
    for c in cols:
        out = out.withColumn(f"prev_{c}", F.lag(c).over(w))
    return out.where(F.col("prev_dump_date").isNotNull())


def title_changes_between_dumps(basics: DataFrame) -> DataFrame:
    """Which raw basics fields changed for a title from one dump to the next listing it."""
    pairs = _with_previous(_per_dump(basics), BASICS_FIELDS)
    changed = F.filter(
        F.array(*[F.when(~F.col(f).eqNullSafe(F.col(f"prev_{f}")), F.lit(f)) for f in BASICS_FIELDS]),
        lambda x: x.isNotNull())
    return (pairs.select("tconst", "dump_date", "prev_dump_date", changed.alias("changed_fields"))
                 .where(F.size("changed_fields") > F.lit(0)))


def vote_growth_between_dumps(ratings: DataFrame) -> DataFrame:
    """Change in votes and rating of a title between consecutive dumps rating it."""
    typed = _per_dump(ratings).select(
        "tconst", "dump_date",
        parse_int32(decode_null("numVotes")).alias("votes"),
        parse_double(decode_null("averageRating")).alias("rating"))
    pairs = _with_previous(typed, ["votes", "rating"])
    return pairs.select("tconst", "dump_date", "prev_dump_date", "votes", "prev_votes",
                        (F.col("votes") - F.col("prev_votes")).alias("vote_change"),
                        (F.col("rating") - F.col("prev_rating")).alias("rating_change"))


def vote_jumps(ratings: DataFrame, least_votes: int = 100, times: int = 5) -> DataFrame:
    """Dumps in which a title's votes grew at least ``times`` as fast as they had before.

    A title's usual pace is its growth from its first count to the one before, so at
    least three counts are needed, and earlier jumps stay part of it. Jumps of fewer
    than ``least_votes`` new votes don't count.
    """
    votes = _per_dump(ratings).select("tconst", "dump_date", parse_int32(decode_null("numVotes")).alias("votes")).where("votes >= 0")
    w = Window.partitionBy("tconst").orderBy("dump_date")
    before = {f"{name}_{c}": f(c).over(w) for name, f in (("first", F.first), ("last", F.lag)) for c in ("votes", "dump_date")}
    steps = votes.withColumns(before).where(F.col("first_dump_date") < F.col("last_dump_date"))
    days, usual_days = F.date_diff("dump_date", "last_dump_date"), F.date_diff("last_dump_date", "first_dump_date")
    new, usual = F.col("votes") - F.col("last_votes"), F.col("last_votes") - F.col("first_votes")
    # Compared as whole numbers, so that a pace of exactly so many times counts.
    return (steps.where((new >= least_votes) & (new * usual_days >= times * usual * days))
            .select("tconst", "dump_date", new.alias("new_votes"), (new / days).alias("votes_per_day"),
                    (usual / usual_days).alias("usual_per_day")))


def rating_drift_per_year(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Mean rating change of each release year's titles from one dump to the next.

    Changes are summed in whole tenths of a point, the precision of the feed, so
    that changes which cancel give exactly 0.
    """
    change = F.col("rating_change")
    tenths = vote_growth_between_dumps(ratings).where(change.isNotNull() & ~F.isnan(change)).select(
        "tconst", "dump_date", F.round(change * 10).cast("long").alias("tenths"))
    years = catalog.select("tconst", year_or_null("startYear").alias("year")).where(F.col("year").isNotNull())
    return (tenths.join(years, "tconst").groupBy("year", "dump_date")
            .agg(F.count(F.lit(1)).alias("titles"), F.sum("tenths").alias("tenths"))
            .select("year", "dump_date", "titles", (F.col("tenths") / (F.col("titles") * 10)).alias("mean_change")))


def new_ids_per_dump(basics: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per feed and dump: ids seen for the first time, and ids listed again."""
    seen = _feed_ids(basics, ratings).select("feed", "tconst", "dump_date").distinct()
    first = seen.withColumn("first", F.min("dump_date").over(Window.partitionBy("feed", "tconst")))
    return first.groupBy("feed", "dump_date").agg(
        F.count(F.when(F.col("first") == F.col("dump_date"), F.lit(1))).alias("new_ids"),
        F.count(F.when(F.col("first") < F.col("dump_date"), F.lit(1))).alias("relisted_ids"))


def _file_lines(df: DataFrame, feed: str) -> DataFrame:
    """One row per delivered line of each file, with its number of copies."""
    fields = dumps.content_fields(df)
    line = df.groupBy("src_file", "line_no").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(F.struct("dump_date", "loaded_at", "tconst", *fields)).alias("l"))
    flat = line.select("src_file", "line_no", "copies", "l.*")
    return flat.select(F.lit(feed).alias("feed"), "src_file", "line_no", "copies", "dump_date",
                       "loaded_at", "tconst", dumps.is_blank(fields).alias("blank"),
                       dumps.is_short(fields).alias("short"))


def dump_file_summary(basics: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per landed file: lines, copies, header, blank and short lines, and distinct ids."""
    lines = _file_lines(basics, "basics").unionByName(_file_lines(ratings, "ratings"))
    landed = F.min("loaded_at")
    first = F.col("line_no") == F.lit(1)
    data = ~first & ~F.col("blank")
    header = first & (F.regexp_replace("tconst", "^\ufeff", "") == F.lit("tconst"))
    stats = lines.groupBy("feed", "src_file").agg(
        F.min("dump_date").alias("dump_date"),
        landed.alias("landed_at"),
        F.count(F.lit(1)).alias("lines"),
        (F.sum("copies") - F.count(F.lit(1))).alias("repeated_lines"),
        F.coalesce(F.max(header), F.lit(False)).alias("has_header"),
        F.count(F.when(~first & F.col("blank"), F.lit(1))).alias("blank_lines"),
        F.count(F.when(data & F.col("short"), F.lit(1))).alias("short_lines"))
    ids = (lines.where(data).select("src_file", "tconst").distinct()
                .groupBy("src_file").agg(F.count(F.lit(1)).alias("data_ids")))
    return (stats.join(ids, "src_file", "left")
                 .select("feed", "src_file", "dump_date", "landed_at", "lines", "repeated_lines",
                         "has_header", "blank_lines", "short_lines",
                         F.coalesce("data_ids", F.lit(0).cast("long")).alias("data_ids")))


def titles_missing_from_latest_dump(basics: DataFrame, ratings: DataFrame) -> DataFrame:
    """Ids a feed listed in some dump but not in its newest dump, with the last dump listing them.

    The newest dump per feed is one row per feed, so joining it back is a
    join against a table bounded by the number of feeds.
    """
    seen = (_feed_ids(basics, ratings).groupBy("feed", "tconst")
            .agg(F.max("dump_date").alias("last_dump_date")))
    newest = seen.groupBy("feed").agg(F.max("last_dump_date").alias("_newest"))
    return (seen.join(F.broadcast(newest), "feed")
                .where(F.col("last_dump_date") < F.col("_newest"))
                .select("feed", "tconst", "last_dump_date"))


def votes_per_dump(ratings: DataFrame) -> DataFrame:
    """Per ratings dump: titles rated, titles with votes, total votes and mean rating.

    Each title counts once per dump, by its greatest line in that dump; vote
    counts below 0 and NaN ratings are left out of the sums and the mean.
    """
    per = _per_dump(ratings).select(
        "dump_date",
        parse_int32(decode_null("numVotes")).alias("votes"),
        parse_double(decode_null("averageRating")).alias("rating"))
    ok_votes = F.col("votes") >= F.lit(0)
    ok_rating = F.col("rating").isNotNull() & ~F.isnan("rating")
    return per.groupBy("dump_date").agg(
        F.count(F.lit(1)).alias("titles"),
        F.count(F.when(ok_votes, F.lit(1))).alias("voted_titles"),
        F.coalesce(F.sum(F.when(ok_votes, F.col("votes"))), F.lit(0).cast("long")).alias("total_votes"),
        F.avg(F.when(ok_rating, F.col("rating"))).alias("mean_rating"))


def _files(df: DataFrame, feed: str) -> DataFrame:
    return df.groupBy("src_file").agg(F.min("dump_date").alias("dump_date"),
                                      F.min("loaded_at").alias("landed_at")).select(
        F.lit(feed).alias("feed"), "src_file", "dump_date", "landed_at")


def late_dump_files(basics: DataFrame, ratings: DataFrame) -> DataFrame:
    """Files that landed after a file of a newer dump of the same feed, with how many did.

    Files are one row each. A file is late when some newer dump's earliest
    landing precedes it, found from one row per dump. Each late file is then
    ranked, as a probe, among the files of every newer dump in landing order;
    the probe's rank in a dump is the number of that dump's files that landed
    before it. Windows run per (feed, dump), so no file is paired with
    another and no window holds more than one dump's files and probes.
    """
    files = _files(basics, "basics").unionByName(_files(ratings, "ratings"))
    per_dump = files.groupBy("feed", "dump_date").agg(F.min("landed_at").alias("first_landed"))
    newer = (Window.partitionBy("feed").orderBy(F.col("dump_date").desc())
                   .rowsBetween(Window.unboundedPreceding, -1))
    earliest_newer = per_dump.withColumn("newer_first", F.min("first_landed").over(newer))
    late = (files.join(earliest_newer.select("feed", "dump_date", "newer_first"),
                       ["feed", "dump_date"])
                 .where(F.col("newer_first") < F.col("landed_at"))
                 .drop("newer_first"))
    targets = per_dump.select("feed", F.col("dump_date").alias("target"))
    probes = (late.join(targets, "feed").where(F.col("target") > F.col("dump_date"))
                  .select("feed", "target", "landed_at", F.lit(0).alias("kind"), "src_file"))
    events = probes.unionByName(files.select(
        "feed", F.col("dump_date").alias("target"), "landed_at", F.lit(1).alias("kind"),
        F.lit(None).cast("string").alias("src_file")))
    in_order = (Window.partitionBy("feed", "target").orderBy("landed_at", "kind")
                      .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = (events.withColumn("before", F.sum("kind").over(in_order))
                    .where(F.col("kind") == F.lit(0)))
    counts = ranked.groupBy("feed", "src_file").agg(F.sum("before").alias("newer_landed_before"))
    return (late.join(counts, ["feed", "src_file"])
                .where(F.col("newer_landed_before") > F.lit(0))
                .select("feed", "src_file", "dump_date", "landed_at",
                        F.col("newer_landed_before").cast("long").alias("newer_landed_before")))


def approx_distinct_titles_per_year(basics: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Distinct title ids per raw start year, estimated by a sketch of ``2 ** sketch_bits`` registers.

    One partial aggregate of bounded memory. A sketch counts small years exactly
    and errs by less than one per cent on large ones.
    """
    lines = dumps.data_lines(basics.select("line_no", "tconst", *BASICS_FIELDS), BASICS_FIELDS)
    return (lines.where(F.col("startYear").isNotNull() & (F.col("startYear") != F.lit("\\N")))
                 .groupBy(F.col("startYear").alias("start_year"))
                 .agg(F.hll_sketch_estimate(F.hll_sketch_agg("tconst", F.lit(sketch_bits)))
                      .cast("double").alias("titles")))


def newest_lines(lines: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Each title's winning raw line: latest dump first, then the greatest raw line."""
    if as_of is not None:
        lines = lines.where(F.col("dump_date") <= F.lit(as_of).cast("date"))
    return dumps.one_line_per_title(lines, latest_dump=True)


def catalog_as_of(basics: DataFrame, ratings: DataFrame, as_of: dt.date | str) -> DataFrame:
    """The catalog as it stood on ``as_of``, from the dumps up to that date."""
    return join_typed(newest_lines(basics, as_of).drop("dump_date"),
                      newest_lines(ratings, as_of).drop("dump_date"))


def _typed_records(rows: DataFrame) -> DataFrame:
    """``rows`` with their raw records ``b`` (basics) and ``r`` (ratings) typed as catalog columns; null stays null."""
    for record, fields, typed in (("b", BASICS_FIELDS, typed_basics_columns()),
                                  ("r", RATINGS_FIELDS, typed_ratings_columns())):
        others = [c for c in rows.columns if c != record]
        raw = [F.col(record)[f].alias(f) for f in fields]
        rows = rows.select(*others, F.col(record).isNotNull().alias("_has"), *raw).select(
            *others, F.when(F.col("_has"), F.struct(*[v.alias(k) for k, v in typed.items()])).alias(record))
    return rows


def _raw_records(basics: DataFrame, ratings: DataFrame) -> DataFrame:
    """Data lines of both feeds as ``tconst, dump_date`` and a record ``b`` or ``r`` that starts with the dump's date."""
    b, r = (dumps.data_lines(lines, fields).select("tconst", "dump_date", F.struct("dump_date", *fields).alias(name))
            for lines, fields, name in ((basics, BASICS_FIELDS, "b"), (ratings, RATINGS_FIELDS, "r")))
    return b.unionByName(r, allowMissingColumns=True)


def _stored_and_newest(catalog: DataFrame, basics: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row per id: its stored row ``c`` and its newest typed lines ``b`` and ``r``, null where it has none.

    One aggregate over all three inputs, so each row is shuffled once.
    """
    stored = catalog.select("tconst", F.struct(*CATALOG_COLUMNS[1:]).alias("c"))
    rows = _raw_records(basics, ratings).drop("dump_date").unionByName(stored, allowMissingColumns=True)
    return _typed_records(rows.groupBy("tconst").agg(*[F.max(x).alias(x) for x in ("b", "r", "c")]))


def refresh_catalog(catalog: DataFrame, basics: DataFrame, ratings: DataFrame,
                    changes: Observation | None = None) -> DataFrame:
    """Upsert the newest dump lines of both feeds into a catalog, giving its next version.

    Basics columns come from the winning basics line, else from the stored
    row; ratings columns likewise. Applying the same dumps twice gives the
    same catalog. ``changes`` counts, as ``titles``, those that are added or changed.
    """
    rows = _stored_and_newest(catalog, basics, ratings)
    if changes is not None:
        differs = reduce(Column.__or__, [
            F.col(feed).isNotNull() & ~F.col(feed)[c].eqNullSafe(F.col("c")[c])
            for feed, columns in (("b", typed_basics_columns()), ("r", typed_ratings_columns())) for c in columns])
        rows = rows.observe(changes, F.count_if(F.col("c").isNull() | differs).alias("titles"))
    return rows.select("tconst", *[
        F.when(F.col(feed).isNotNull(), F.col(feed)[c]).otherwise(F.col("c")[c]).alias(c)
        for feed, columns in (("b", typed_basics_columns()), ("r", typed_ratings_columns())) for c in columns])


def catalog_diff(catalog: DataFrame, basics: DataFrame, ratings: DataFrame) -> DataFrame:
    """Titles the newest dumps would add to the catalog or change, column by column."""
    changed = F.array_compact(F.array(*[
        F.when(F.col(feed).isNotNull() & ~F.col(feed)[c].eqNullSafe(F.col("c")[c]), F.lit(c))
        for feed, columns in (("b", typed_basics_columns()), ("r", typed_ratings_columns())) for c in columns]))
    added = F.col("c").isNull()
    return _stored_and_newest(catalog, basics, ratings).select(
        "tconst", F.when(added, F.lit("added")).otherwise(F.lit("changed")).alias("change"),
        F.when(added, F.array().cast("array<string>")).otherwise(changed).alias("changed_columns")
    ).where((F.col("change") == F.lit("added")) | (F.size("changed_columns") > F.lit(0)))


def catalog_history(basics: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every state of each title's catalog row, with the dump dates from which and to which it held.

    ``valid_to`` is null for the current row. Dumps that leave the typed row as it
    was start no new period, so the rows valid on a date are the catalog as of then.
    """
    dated = _typed_records(_raw_records(basics, ratings).groupBy("tconst", "dump_date")
                           .agg(F.max("b").alias("b"), F.max("r").alias("r")))
    by_date = Window.partitionBy("tconst").orderBy("dump_date")
    held = dated.select("tconst", "dump_date", F.struct(
        F.last("b", ignorenulls=True).over(by_date).alias("b"),
        F.last("r", ignorenulls=True).over(by_date).alias("r")).alias("state"))
    row = held.select("tconst", F.col("dump_date").alias("valid_from"), F.struct(
        *[F.col("state")[feed][c].alias(c) for feed, columns in (("b", typed_basics_columns()), ("r", typed_ratings_columns()))
          for c in columns]).alias("row"))
    from_date = Window.partitionBy("tconst").orderBy("valid_from")
    changes = row.withColumn("before", F.lag("row").over(from_date)).where(~F.col("row").eqNullSafe(F.col("before")))
    return changes.select("tconst", "valid_from", F.lead("valid_from").over(from_date).alias("valid_to"), "row.*")


def _as_text(column: Column, dtype: T.DataType) -> Column:
    return F.array_join(column, ",") if isinstance(dtype, T.ArrayType) else column.cast("string")


def snapshot_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Each catalog column whose value differs between two versions, with both values as text.

    A title that a version lacks has every column null there, its id included.
    """
    sides = [df.select(F.col("tconst").alias("id"), F.struct(*CATALOG_COLUMNS).alias(side))
             for df, side in ((old, "o"), (new, "n"))]
    both = sides[0].join(sides[1], "id", "full")
    o, n = F.col("o"), F.col("n")
    differing = F.array_compact(F.array(*[
        F.when(~o[f.name].eqNullSafe(n[f.name]), F.struct(
            F.lit(f.name).alias("column_name"), _as_text(o[f.name], f.dataType).alias("old_value"),
            _as_text(n[f.name], f.dataType).alias("new_value"))) for f in CATALOG_SCHEMA.fields]))
    return both.select(F.col("id").alias("tconst"), F.explode(differing).alias("d")).select("tconst", "d.*")


def stored_snapshot_diff(spark: SparkSession, store: str, old: int, new: int) -> DataFrame:
    """``snapshot_diff`` of two versions of a catalog store, by their numbers."""
    table = VersionedTable(spark, store)
    return snapshot_diff(table.read(old), table.read(new))


def refresh_catalog_store(spark: SparkSession, store: str, basics: DataFrame, ratings: DataFrame,
                          initial: DataFrame | None = None) -> int:
    """Merge the newest dump lines into a versioned catalog store; returns the new version.

    The store keeps every version (see ``VersionedTable``): readers see the
    old or the new catalog, never a partial one, and the previous version
    stays readable. Dumps that change nothing commit nothing; that shows only once
    the next version is written, so the dumps are merged just once. If another refresh
    commits first, this one fails and can be run again.
    """
    table = VersionedTable(spark, store)
    current = table.latest_version()
    base = table.read(current) if current is not None else initial
    if base is None:
        base = spark.createDataFrame([], CATALOG_SCHEMA)
    nxt, changes = 0 if current is None else current + 1, Observation()
    folder = table.write(conform(refresh_catalog(base, basics, ratings, changes), CATALOG_SCHEMA), nxt)
    if current is not None and not changes.get["titles"]:
        return current
    if not table.mark(nxt, folder):
        raise RuntimeError(f"another refresh has committed version {nxt} of {store}")
    return nxt


DEFAULT_AS_OF = "2026-09-15"

_B = ["titleType", "primaryTitle", "originalTitle", "isAdult", "startYear", "endYear",
      "runtimeMinutes", "genres"]
_R = ["averageRating", "numVotes"]
_BASICS_DATA = ("(SELECT * FROM title_basics WHERE line_no <> 1 AND NOT (tconst = '' AND "
                + " AND ".join(f"{f} IS NULL" for f in _B) + "))")
_RATINGS_DATA = ("(SELECT * FROM title_ratings WHERE line_no <> 1 AND NOT (tconst = '' AND "
                 + " AND ".join(f"{f} IS NULL" for f in _R) + "))")


def _winner(data: str, fields: list[str], by: str, latest_first: bool, where: str = "") -> str:
    order = (["dump_date DESC"] if latest_first else []) + [f"{f} DESC NULLS LAST" for f in fields]
    return (f"(SELECT * FROM {data} {where} QUALIFY row_number() OVER "
            f"(PARTITION BY {by} ORDER BY {', '.join(order)}) = 1)")


_TYPED_B = r"""tconst, nullif(titleType, '\N') AS titleType,
  nullif(primaryTitle, '\N') AS primaryTitle, nullif(originalTitle, '\N') AS originalTitle,
  CASE WHEN nullif(isAdult, '\N') IS NULL THEN NULL ELSE isAdult <> '0' END AS isAdult,
  nullif(startYear, '\N') AS startYear, nullif(endYear, '\N') AS endYear,
  CASE WHEN regexp_full_match(runtimeMinutes, '[+-]?[0-9]+')
       THEN CAST(TRY_CAST(runtimeMinutes AS INTEGER) AS BIGINT) END AS runtimeMinutes,
  CASE WHEN nullif(genres, '\N') IS NULL OR regexp_replace(genres, ',+$', '') = '' THEN []
       ELSE string_split(regexp_replace(genres, ',+$', ''), ',') END AS genres"""

_TYPED_R = r"""tconst,
  CASE WHEN regexp_full_match(averageRating,
         '[\t\n\x0B\f\r ]*[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)[\t\n\x0B\f\r ]*')
       THEN TRY_CAST(trim(averageRating, E' \t\n\x0B\f\r') AS DOUBLE) END AS averageRating,
  CASE WHEN regexp_full_match(numVotes, '[+-]?[0-9]+')
       THEN CAST(TRY_CAST(numVotes AS INTEGER) AS BIGINT) END AS numVotes"""


def _newest_typed_sql(where: str = "") -> str:
    nb = _winner(_BASICS_DATA, _B, "tconst", True, where)
    nr = _winner(_RATINGS_DATA, _R, "tconst", True, where)
    return f"nb AS (SELECT {_TYPED_B} FROM {nb}), nr AS (SELECT {_TYPED_R} FROM {nr})"


UNMATCHED_TITLES_SQL = f"""
WITH b AS (SELECT DISTINCT tconst FROM {_BASICS_DATA}),
     r AS (SELECT DISTINCT tconst FROM {_RATINGS_DATA})
SELECT coalesce(b.tconst, r.tconst) AS tconst,
       CASE WHEN r.tconst IS NULL THEN 'ratings' ELSE 'basics' END AS missing_side
FROM b FULL JOIN r ON b.tconst = r.tconst WHERE b.tconst IS NULL OR r.tconst IS NULL
"""

CONFLICTING_DUPLICATE_LINES_SQL = f"""
WITH l AS (
  SELECT DISTINCT ON (src_file, line_no) 'basics' AS feed, src_file, line_no, tconst,
    to_json([{', '.join(_B)}]) AS content FROM {_BASICS_DATA}
  UNION ALL
  SELECT DISTINCT ON (src_file, line_no) 'ratings', src_file, line_no, tconst,
    to_json([{', '.join(_R)}]) FROM {_RATINGS_DATA})
SELECT feed, src_file, tconst, count(DISTINCT content) AS versions, count(*) AS lines
FROM l GROUP BY 1, 2, 3 HAVING count(DISTINCT content) >= 2
"""

TITLE_CHANGES_BETWEEN_DUMPS_SQL = f"""
WITH d AS {_winner(_BASICS_DATA, _B, "tconst, dump_date", False)},
p AS (SELECT *, lag(dump_date) OVER w AS prev_dump_date,
             {', '.join(f"lag({f}) OVER w AS p_{f}" for f in _B)}
      FROM d WINDOW w AS (PARTITION BY tconst ORDER BY dump_date)),
c AS (SELECT tconst, dump_date, prev_dump_date,
             list_filter([{', '.join(f"CASE WHEN {f} IS DISTINCT FROM p_{f} THEN '{f}' END"
                                      for f in _B)}], lambda x: x IS NOT NULL) AS changed_fields
      FROM p WHERE prev_dump_date IS NOT NULL)
SELECT * FROM c WHERE len(changed_fields) > 0
"""

VOTE_GROWTH_BETWEEN_DUMPS_SQL = f"""
WITH d AS (SELECT dump_date, {_TYPED_R}
           FROM {_winner(_RATINGS_DATA, _R, "tconst, dump_date", False)}),
p AS (SELECT *, lag(dump_date) OVER w AS prev_dump_date, lag(numVotes) OVER w AS prev_votes,
             lag(averageRating) OVER w AS prev_rating
      FROM d WINDOW w AS (PARTITION BY tconst ORDER BY dump_date))
SELECT tconst, dump_date, prev_dump_date, numVotes AS votes, prev_votes,
       numVotes - prev_votes AS vote_change, averageRating - prev_rating AS rating_change
FROM p WHERE prev_dump_date IS NOT NULL
"""

RATING_DRIFT_PER_YEAR_SQL = f"""
WITH g AS ({VOTE_GROWTH_BETWEEN_DUMPS_SQL}),
y AS (SELECT tconst, CASE WHEN regexp_full_match(startYear, '[+-]?[0-9]+') THEN TRY_CAST(startYear AS BIGINT) END AS year
      FROM title_catalog)
SELECT year, dump_date, count(*) AS titles, sum(round(10 * rating_change)) / (10 * count(*)) AS mean_change
FROM g JOIN y USING (tconst) WHERE isfinite(rating_change) AND year IS NOT NULL GROUP BY ALL
"""

NEW_IDS_PER_DUMP_SQL = f"""
WITH s AS (SELECT DISTINCT 'basics' AS feed, tconst, dump_date FROM {_BASICS_DATA}
           UNION SELECT DISTINCT 'ratings', tconst, dump_date FROM {_RATINGS_DATA}),
f AS (SELECT *, min(dump_date) OVER (PARTITION BY feed, tconst) AS first FROM s)
SELECT feed, dump_date, count(*) FILTER (WHERE first = dump_date) AS new_ids,
       count(*) FILTER (WHERE first < dump_date) AS relisted_ids
FROM f GROUP BY 1, 2
"""

DUMP_FILE_SUMMARY_SQL = f"""
WITH a AS (
  SELECT 'basics' AS feed, src_file, dump_date, loaded_at, line_no, tconst,
    (tconst = '' AND {' AND '.join(f"{f} IS NULL" for f in _B)}) AS blank,
    ({' OR '.join(f"{f} IS NULL" for f in _B)}) AS short FROM title_basics
  UNION ALL
  SELECT 'ratings', src_file, dump_date, loaded_at, line_no, tconst,
    (tconst = '' AND {' AND '.join(f"{f} IS NULL" for f in _R)}),
    ({' OR '.join(f"{f} IS NULL" for f in _R)}) FROM title_ratings)
SELECT feed, src_file, min(dump_date) AS dump_date, CAST(min(loaded_at) AS TIMESTAMP) AS landed_at,
  count(DISTINCT line_no) AS lines, count(*) - count(DISTINCT line_no) AS repeated_lines,
  coalesce(bool_or(line_no = 1 AND (CASE WHEN starts_with(tconst, chr(65279))
    THEN substr(tconst, 2) ELSE tconst END) = 'tconst'), false) AS has_header,
  count(DISTINCT line_no) FILTER (WHERE line_no <> 1 AND blank) AS blank_lines,
  count(DISTINCT line_no) FILTER (WHERE line_no <> 1 AND NOT blank AND short) AS short_lines,
  count(DISTINCT tconst) FILTER (WHERE line_no <> 1 AND NOT blank) AS data_ids
FROM a GROUP BY 1, 2
"""

LATE_DUMP_FILES_SQL = """
WITH f AS (
  SELECT 'basics' AS feed, src_file, min(dump_date) AS d, min(loaded_at) AS l
  FROM title_basics GROUP BY 2
  UNION ALL
  SELECT 'ratings', src_file, min(dump_date), min(loaded_at) FROM title_ratings GROUP BY 2)
SELECT f.feed, f.src_file, f.d AS dump_date, CAST(f.l AS TIMESTAMP) AS landed_at,
       count(*) AS newer_landed_before
FROM f JOIN f AS g ON f.feed = g.feed AND g.d > f.d AND g.l < f.l
GROUP BY 1, 2, 3, 4
"""

TITLES_MISSING_FROM_LATEST_DUMP_SQL = f"""
WITH s AS (SELECT 'basics' AS feed, tconst, max(dump_date) AS last_dump_date
           FROM {_BASICS_DATA} GROUP BY 2
           UNION ALL
           SELECT 'ratings', tconst, max(dump_date) FROM {_RATINGS_DATA} GROUP BY 2),
n AS (SELECT feed, max(last_dump_date) AS newest FROM s GROUP BY 1)
SELECT s.feed, s.tconst, s.last_dump_date FROM s JOIN n ON s.feed = n.feed
WHERE s.last_dump_date < n.newest
"""

VOTES_PER_DUMP_SQL = f"""
WITH d AS (SELECT dump_date, {_TYPED_R}
           FROM {_winner(_RATINGS_DATA, _R, "tconst, dump_date", False)})
SELECT dump_date, count(*) AS titles, count(*) FILTER (WHERE numVotes >= 0) AS voted_titles,
       CAST(coalesce(sum(numVotes) FILTER (WHERE numVotes >= 0), 0) AS BIGINT) AS total_votes,
       avg(averageRating) FILTER (WHERE averageRating IS NOT NULL AND NOT isnan(averageRating))
         AS mean_rating
FROM d GROUP BY 1
"""

CATALOG_AS_OF_SQL = f"""
WITH {_newest_typed_sql(f"WHERE dump_date <= DATE '{DEFAULT_AS_OF}'")}
SELECT coalesce(nb.tconst, nr.tconst) AS tconst, {', '.join(f"nb.{c}" for c in _B[:-1])},
  CASE WHEN nb.tconst IS NULL THEN NULL ELSE nb.genres END AS genres,
  nr.averageRating, nr.numVotes
FROM nb FULL JOIN nr ON nb.tconst = nr.tconst
"""

CATALOG_REFRESH_SQL = f"""
WITH {_newest_typed_sql()}
SELECT coalesce(c.tconst, nb.tconst, nr.tconst) AS tconst,
  {', '.join(f"CASE WHEN nb.tconst IS NOT NULL THEN nb.{f} ELSE c.{f} END AS {f}" for f in _B)},
  {', '.join(f"CASE WHEN nr.tconst IS NOT NULL THEN nr.{f} ELSE c.{f} END AS {f}" for f in _R)}
FROM title_catalog c FULL JOIN nb ON c.tconst = nb.tconst
FULL JOIN nr ON coalesce(c.tconst, nb.tconst) = nr.tconst
"""

CATALOG_DIFF_SQL = f"""
WITH {_newest_typed_sql()},
v AS (SELECT coalesce(nb.tconst, nr.tconst) AS tconst, nb.tconst IS NOT NULL AS hb,
             nr.tconst IS NOT NULL AS hr,
             {', '.join(f"nb.{f} AS {f}" for f in _B)}, {', '.join(f"nr.{f} AS {f}" for f in _R)}
      FROM nb FULL JOIN nr ON nb.tconst = nr.tconst),
d AS (SELECT v.tconst, CASE WHEN c.tconst IS NULL THEN 'added' ELSE 'changed' END AS change,
        CASE WHEN c.tconst IS NULL THEN []::VARCHAR[] ELSE list_filter([
          {', '.join(f"CASE WHEN hb AND v.{f} IS DISTINCT FROM c.{f} THEN '{f}' END" for f in _B)},
          {', '.join(f"CASE WHEN hr AND v.{f} IS DISTINCT FROM c.{f} THEN '{f}' END" for f in _R)}
        ], lambda x: x IS NOT NULL) END AS changed_columns
      FROM v LEFT JOIN title_catalog c ON v.tconst = c.tconst)
SELECT * FROM d WHERE change = 'added' OR len(changed_columns) > 0
"""

_OLD = f"WHERE dump_date <= DATE '{DEFAULT_AS_OF}'"
_VERSIONS = ", ".join(f"""
{name} AS (
  WITH {_newest_typed_sql(where)} {CATALOG_REFRESH_SQL.split(_newest_typed_sql())[1]})""" for name, where in (("o", _OLD), ("n", "")))
_TEXT_SQL = {"genres": "array_to_string({}, ',')", "averageRating": "replace(CAST({} AS VARCHAR), 'nan', 'NaN')"}
CATALOG_SNAPSHOT_DIFF_SQL = f"WITH {_VERSIONS}" + " UNION ALL ".join(f"""
SELECT coalesce(o.tconst, n.tconst) AS tconst, '{c}' AS column_name, {text.format(f"o.{c}")} AS old_value,
  {text.format(f"n.{c}")} AS new_value
FROM o FULL JOIN n ON o.tconst = n.tconst WHERE o.{c} IS DISTINCT FROM n.{c}"""
    for c, text in ((c, _TEXT_SQL.get(c, "CAST({} AS VARCHAR)")) for c in CATALOG_COLUMNS))


def _feeds_job(fn):
    def run(spark: SparkSession, root: str) -> DataFrame:
        return fn(lake.read_basics(spark, root), lake.read_ratings(spark, root))
    run.__name__ = f"{fn.__name__}_job"
    run.__doc__ = f"{fn.__name__} over the two dump tables of a lake folder."
    return run


unmatched_titles_job = _feeds_job(unmatched_titles)
titles_missing_from_latest_dump_job = _feeds_job(titles_missing_from_latest_dump)
conflicting_duplicate_lines_job = _feeds_job(conflicting_duplicate_lines)
new_ids_per_dump_job = _feeds_job(new_ids_per_dump)
dump_file_summary_job = _feeds_job(dump_file_summary)
late_dump_files_job = _feeds_job(late_dump_files)


def title_changes_between_dumps_job(spark: SparkSession, root: str) -> DataFrame:
    return title_changes_between_dumps(lake.read_basics(spark, root))


def vote_growth_between_dumps_job(spark: SparkSession, root: str) -> DataFrame:
    return vote_growth_between_dumps(lake.read_ratings(spark, root))


VOTE_JUMPS_SQL = r"""
WITH lines AS (SELECT DISTINCT src_file, line_no, dump_date, tconst, averageRating AS r, numVotes AS v FROM title_ratings
               WHERE line_no <> 1 AND NOT (tconst = '' AND averageRating IS NULL AND numVotes IS NULL)),
best AS (SELECT tconst, dump_date, v FROM lines
         QUALIFY row_number() OVER (PARTITION BY tconst, dump_date ORDER BY r DESC NULLS LAST, v DESC NULLS LAST) = 1),
votes AS (SELECT tconst, dump_date, CAST(TRY_CAST(v AS INTEGER) AS BIGINT) AS v FROM best
          WHERE regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS INTEGER) >= 0),
steps AS (SELECT *, first(v) OVER w AS fv, first(dump_date) OVER w AS fd, lag(v) OVER w AS lv, lag(dump_date) OVER w AS ld
          FROM votes WINDOW w AS (PARTITION BY tconst ORDER BY dump_date))
SELECT tconst, dump_date, v - lv AS new_votes, (v - lv) / (dump_date - ld) AS votes_per_day,
  (lv - fv) / (ld - fd) AS usual_per_day FROM steps
WHERE ld > fd AND v - lv >= 100 AND (v - lv) * (ld - fd) >= 5 * (lv - fv) * (dump_date - ld)
"""


def vote_jumps_job(spark: SparkSession, root: str) -> DataFrame:
    return vote_jumps(lake.read_ratings(spark, root))


def rating_drift_per_year_job(spark: SparkSession, root: str) -> DataFrame:
    return rating_drift_per_year(lake.read_ratings(spark, root), lake.read_catalog(spark, root, ["tconst", "startYear"]))


def votes_per_dump_job(spark: SparkSession, root: str) -> DataFrame:
    return votes_per_dump(lake.read_ratings(spark, root))


def approx_distinct_titles_per_year_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_titles_per_year(lake.read_basics(spark, root))


def catalog_as_of_job(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return catalog_as_of(lake.read_basics(spark, root), lake.read_ratings(spark, root), as_of)


def catalog_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    """Next version of the stored catalog after merging the newest dump lines."""
    return refresh_catalog(lake.read_catalog(spark, root), lake.read_basics(spark, root),
                           lake.read_ratings(spark, root))


def catalog_diff_job(spark: SparkSession, root: str) -> DataFrame:
    return catalog_diff(lake.read_catalog(spark, root), lake.read_basics(spark, root),
                        lake.read_ratings(spark, root))


def catalog_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Writes the catalog's history to a new folder under the shared folder and reads it back."""
    path = scratch_path(spark, "catalog-history")
    write_parquet(catalog_history(lake.read_basics(spark, root), lake.read_ratings(spark, root)), path)
    return spark.read.parquet(path)


def catalog_snapshot_diff_job(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """What all dumps change in the stored catalog as refreshed with the dumps up to ``as_of``."""
    store = scratch_path(spark, "catalog-versions")
    feeds = [lake.read_basics(spark, root), lake.read_ratings(spark, root)]
    until = F.col("dump_date") <= F.lit(as_of).cast("date")
    old = refresh_catalog_store(spark, store, *(f.where(until) for f in feeds), lake.read_catalog(spark, root))
    return stored_snapshot_diff(spark, store, old, refresh_catalog_store(spark, store, *feeds))
