"""Summaries of the catalog against their SQL, and vote quantiles against exact ranks."""

import pytest

from cinelake.plans import overview
from cinelake.sources import lake

from .conftest import assert_same_rows, duck

CASES = [(overview.catalog_counts_by_level_job, overview.CATALOG_COUNTS_BY_LEVEL_SQL),
         (overview.series_running_per_year_job, overview.SERIES_RUNNING_PER_YEAR_SQL),
         (overview.genre_rules_job, overview.GENRE_RULES_SQL)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same_rows(job(spark, root), duck(root), sql)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_vote_quantiles_are_near_the_exact_ranks(spark, request, folder):
    root = request.getfixturevalue(folder)
    ranges = [*overview.YEAR_RANGES, (3000, 3001), (2001, 2001)]
    rows = overview.vote_quantiles_for_years_job(spark, root, ranges).collect()
    for r in rows:
        votes = sorted(v for v, in duck(root).execute(
            "SELECT numVotes FROM title_catalog WHERE lower(titleType) = 'movie' AND numVotes >= 0 AND "
            f"regexp_full_match(startYear, '[+-]?[0-9]+') AND TRY_CAST(startYear AS BIGINT) BETWEEN {r.from_year} AND {r.to_year}"
        ).fetchall())
        assert r.movies == len(votes)
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            first, last = votes.index(value) + 1, len(votes) - votes[::-1].index(value)
            assert first - 0.01 * len(votes) - 1 <= q * len(votes) <= last + 0.01 * len(votes) + 1
    assert {(r.from_year, r.to_year) for r in rows} == set(overview.YEAR_RANGES)


def test_empty_catalog(spark, sf0001):
    none = lake.read_catalog(spark, sf0001).limit(0)
    assert [f(none).count() for f in (overview.catalog_counts_by_level, overview.series_running_per_year,
                                      overview.genre_rules)] == [0, 0, 0]
