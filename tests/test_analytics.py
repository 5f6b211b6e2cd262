"""Catalog analytics against SQL statements of what they return."""

import math

import pytest

from cinelake.plans import analytics as an
from cinelake.sources import lake

from .conftest import assert_same_rows, duck

CASES = [
    (an.titles_per_type_job, an.TITLES_PER_TYPE_SQL),
    (an.movies_per_primary_genre_job, an.MOVIES_PER_PRIMARY_GENRE_SQL),
    (an.movies_per_genre_year_job, an.MOVIES_PER_GENRE_YEAR_SQL),
    (an.movies_per_genre_job, an.MOVIES_PER_GENRE_SQL),
    (an.genre_pair_counts_job, an.GENRE_PAIR_COUNTS_SQL),
    (an.longest_movie_per_year_job, an.LONGEST_MOVIE_PER_YEAR_SQL),
    (an.top_voted_per_genre_job, an.TOP_VOTED_PER_GENRE_SQL),
    (an.best_other_same_year_job, an.BEST_OTHER_SAME_YEAR_SQL),
    (an.genre_share_per_year_job, an.GENRE_SHARE_PER_YEAR_SQL),
    (an.movies_per_year_growth_job, an.MOVIES_PER_YEAR_GROWTH_SQL),
    (an.runtime_outliers_per_genre_job, an.RUNTIME_OUTLIERS_PER_GENRE_SQL),
    (an.rating_stats_per_genre_job, an.RATING_STATS_PER_GENRE_SQL),
    (an.weighted_rating_top_per_genre_job, an.WEIGHTED_RATING_TOP_PER_GENRE_SQL),
    (an.adult_share_per_year_job, an.ADULT_SHARE_PER_YEAR_SQL),
    (an.runtime_stats_per_type_job, an.RUNTIME_STATS_PER_TYPE_SQL),
    (an.namesake_movies_job, an.NAMESAKE_MOVIES_SQL),
    (an.decade_top_rated_job, an.DECADE_TOP_RATED_SQL),
    (an.rated_share_per_year_job, an.RATED_SHARE_PER_YEAR_SQL),
    (an.rating_histogram_job, an.RATING_HISTOGRAM_SQL),
    (an.series_ended_per_year_job, an.SERIES_ENDED_PER_YEAR_SQL),
    (an.movie_year_check_job, an.MOVIE_YEAR_CHECK_SQL),
    (an.catalog_validation_job, an.CATALOG_VALIDATION_SQL),
    (an.title_type_mix_per_year_job, an.TITLE_TYPE_MIX_PER_YEAR_SQL),
    (an.longest_running_series_job, an.LONGEST_RUNNING_SERIES_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same_rows(job(spark, root), duck(root), sql)


def _exact_ranks(values, v):
    s = sorted(values)
    return [i + 1 for i, x in enumerate(s) if x == v]


def test_approx_vote_quantiles_within_rank_bound(spark, sf001):
    con = duck(sf001)
    exact = {}
    for genre, votes in con.execute(
            "SELECT genres[1], numVotes FROM title_catalog WHERE lower(titleType) = 'movie' "
            "AND len(genres) > 0 AND numVotes >= 0").fetchall():
        exact.setdefault(genre, []).append(votes)
    got = an.approx_vote_quantiles_per_genre_job(spark, sf001).collect()
    assert {r.genre for r in got} == set(exact)
    for r in got:
        vals = exact[r.genre]
        n = len(vals)
        assert r.movies == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert any(abs(rank - q * n) <= 0.01 * n + 1 for rank in _exact_ranks(vals, v))


def test_approx_median_rating_within_rank_bound(spark, sf001):
    con = duck(sf001)
    exact = {}
    for year, rating in con.execute(
            "SELECT CAST(startYear AS BIGINT), averageRating FROM title_catalog "
            "WHERE lower(titleType) = 'movie' AND regexp_full_match(startYear, '[+-]?[0-9]+') "
            "AND averageRating IS NOT NULL AND NOT isnan(averageRating)").fetchall():
        exact.setdefault(year, []).append(rating)
    got = an.approx_median_rating_per_year_job(spark, sf001).collect()
    assert {r.year for r in got} == set(exact)
    for r in got:
        vals = exact[r.year]
        n = len(vals)
        assert r.movies == n
        assert any(abs(rank - n / 2) <= 0.01 * n + 1 for rank in _exact_ranks(vals, r.median_rating))


def test_movie_sample_is_repeatable_and_proportional(spark, sf001):
    catalog = lake.read_catalog(spark, sf001)
    a = an.movie_sample_per_year(catalog, seed=11)
    b = an.movie_sample_per_year(catalog.repartition(7), seed=11)
    rows = a.collect()
    assert sorted(rows) == sorted(b.collect())
    assert len({r.tconst for r in rows}) == len(rows)
    con = duck(sf001)
    sizes = dict(con.execute(
        "SELECT CAST(startYear AS BIGINT), count(*) FROM title_catalog "
        "WHERE lower(titleType) = 'movie' AND regexp_full_match(startYear, '[+-]?[0-9]+') "
        "AND averageRating IS NOT NULL GROUP BY 1").fetchall())
    drawn = {}
    for r in rows:
        drawn[r.year] = drawn.get(r.year, 0) + 1
    for year, n in sizes.items():
        assert abs(drawn.get(year, 0) - 0.01 * n) <= 3 * math.sqrt(0.01 * n) + 1
