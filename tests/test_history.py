"""Dump-history jobs against SQL statements of what they return."""

import pytest
from pyspark.sql import functions as F

from cinelake.plans import history as hi
from cinelake.sources import lake

from .conftest import assert_same_rows, duck, rows_of_spark

CASES = [
    (hi.unmatched_titles_job, hi.UNMATCHED_TITLES_SQL),
    (hi.conflicting_duplicate_lines_job, hi.CONFLICTING_DUPLICATE_LINES_SQL),
    (hi.title_changes_between_dumps_job, hi.TITLE_CHANGES_BETWEEN_DUMPS_SQL),
    (hi.vote_growth_between_dumps_job, hi.VOTE_GROWTH_BETWEEN_DUMPS_SQL),
    (hi.new_ids_per_dump_job, hi.NEW_IDS_PER_DUMP_SQL),
    (hi.dump_file_summary_job, hi.DUMP_FILE_SUMMARY_SQL),
    (hi.late_dump_files_job, hi.LATE_DUMP_FILES_SQL),
    (hi.catalog_as_of_job, hi.CATALOG_AS_OF_SQL),
    (hi.catalog_refresh_job, hi.CATALOG_REFRESH_SQL),
    (hi.catalog_diff_job, hi.CATALOG_DIFF_SQL),
    (hi.catalog_snapshot_diff_job, hi.CATALOG_SNAPSHOT_DIFF_SQL),
    (hi.titles_missing_from_latest_dump_job, hi.TITLES_MISSING_FROM_LATEST_DUMP_SQL),
    (hi.votes_per_dump_job, hi.VOTES_PER_DUMP_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same_rows(job(spark, root), duck(root), sql)


@pytest.mark.parametrize("folder", ["sf0001", "sf001", "odd"])
def test_approx_distinct_titles_within_five_percent(spark, request, folder):
    sf001 = request.getfixturevalue(folder)
    exact = dict(duck(sf001).execute(
        "SELECT startYear, count(DISTINCT tconst) FROM title_basics WHERE line_no <> 1 "
        "AND startYear IS NOT NULL AND startYear <> '\\N' GROUP BY 1").fetchall())
    got = {r.start_year: r.titles for r in hi.approx_distinct_titles_per_year_job(spark, sf001).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


def test_late_files_counted_against_brute_force(spark):
    """Many files per dump landing out of order; the rows are made up for the test."""
    import datetime as dt
    import random

    rnd = random.Random(5)
    rows = []
    for d in range(6):
        dump = dt.date(2026, 1 + d, 1)
        for f in range(5):
            landed = dt.datetime(2026, 1 + d, 2) + dt.timedelta(days=rnd.randint(-40, 40),
                                                                minutes=rnd.randint(0, 999))
            rows.append((dump, f"b/{d}/{f}", 1, "tt0000001", None, None, None, None, None, None,
                         None, None, landed))
    schema = ("dump_date date, src_file string, line_no bigint, tconst string, titleType string, "
              "primaryTitle string, originalTitle string, isAdult string, startYear string, "
              "endYear string, runtimeMinutes string, genres string, loaded_at timestamp")
    basics = spark.createDataFrame(rows, schema)
    ratings = spark.createDataFrame([], "dump_date date, src_file string, line_no bigint, "
                                        "tconst string, averageRating string, numVotes string, "
                                        "loaded_at timestamp")
    want = {}
    for fd, fs, *_, fl in rows:
        n = sum(1 for gd, gs, *_, gl in rows if gd > fd and gl < fl)
        if n:
            want[fs] = n
    got = {r.src_file: r.newer_landed_before for r in hi.late_dump_files(basics, ratings).collect()}
    assert got == want and want


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_history_gives_the_catalog_of_every_date(spark, request, folder):
    root = request.getfixturevalue(folder)
    history = hi.catalog_history_job(spark, root).cache()
    dates = [r[0] for r in lake.read_basics(spark, root, ["dump_date"]).distinct().collect()]
    for day in dates:
        valid = history.where((F.col("valid_from") <= F.lit(day)) & F.coalesce(F.col("valid_to") > F.lit(day), F.lit(True)))
        assert rows_of_spark(valid.drop("valid_from", "valid_to")) == rows_of_spark(hi.catalog_as_of_job(spark, root, day))
    periods = {}
    for r in history.orderBy("tconst", "valid_from").collect():
        periods.setdefault(r.tconst, []).append(r)
    for rows in periods.values():
        assert rows[-1].valid_to is None
        for a, b in zip(rows, rows[1:]):
            assert a.valid_to == b.valid_from and repr(a[3:]) != repr(b[3:])


def test_swapped_versions_swap_the_values(spark, sf0001):
    catalog = lake.read_catalog(spark, sf0001)
    newer = hi.catalog_refresh_job(spark, sf0001)
    there, back = hi.snapshot_diff(catalog, newer), hi.snapshot_diff(newer, catalog)
    assert rows_of_spark(there) == rows_of_spark(back.select("tconst", "column_name", "new_value", "old_value"))
    assert hi.snapshot_diff(newer, newer).isEmpty() and not there.isEmpty()
