"""Genre-set neighbours against a brute-force pairing of every two movies."""

import pytest

from cinelake.plans import similar as si

from .conftest import assert_same_rows, duck


@pytest.mark.parametrize("folder", ["sf0001", "sf001", "odd"])
def test_similar_movies_by_genres(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same_rows(si.similar_movies_by_genres_job(spark, root), duck(root),
                     si.SIMILAR_MOVIES_BY_GENRES_SQL)
