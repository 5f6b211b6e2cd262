"""Estimates from people's records: against a plain version, and better than constant guesses."""

from collections import Counter, defaultdict

import pytest

from cinelake.plans import gaps
from cinelake.sources import lake

from .conftest import duck


def plain(credits, catalog):
    """Estimates title by title, leaving each title out of its people's records."""
    cast, titles = defaultdict(set), defaultdict(set)
    for title, person in credits:
        cast[title].add(person)
        titles[person].add(title)
    rows = {t: (r if r is not None and 1 <= r <= 10 else None, {g for g in genres or [] if g}, r, genres)
            for t, genres, r in catalog if t in cast}
    learned = {t for t in rows if not t.endswith("7")}
    known = [rows[t][0] for t in learned if rows[t][0] is not None]
    mean = sum(known) / len(known)
    common = Counter(g for t in learned for g in rows[t][1])
    commonest = min(common, key=lambda g: (-common[g], g))
    out = {}
    for t, (_, _, rating, genres) in rows.items():
        if t in learned and rating is not None and rating == rating and genres:
            continue
        above, n, scores = 0.0, 0, Counter()
        for person in cast[t]:
            others = [rows[o] for o in titles[person] if o != t and o in learned]
            ratings = [r[0] - mean for r in others if r[0] is not None]
            above, n = above + sum(ratings), n + len(ratings)
            lists = [r[1] for r in others if r[1]]
            for g, k in Counter(g for x in lists for g in x).items():
                scores[g] += k / (len(lists) + gaps.GENRE_WEIGHT)
        best = min(scores, key=lambda g: (-round(scores[g], 9), g)) if scores else commonest
        out[t] = (min(max(mean + above / (n + gaps.MEAN_WEIGHT), 1.0), 10.0), best)
    return out


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_estimates_equal_the_plain_version(spark, request, folder):
    root = request.getfixturevalue(folder)
    con = duck(root)
    want = plain(con.execute("SELECT tconst, nconst FROM title_credits").fetchall(),
                 con.execute("SELECT tconst, genres, averageRating FROM title_catalog").fetchall())
    rows = gaps.fill_catalog_gaps_job(spark, root).collect()
    assert len(rows) == len(want)
    for r in rows:
        rating, genre = want[r["tconst"]]
        assert r["rating"] == pytest.approx(rating, abs=1e-5) and r["genre"] == genre, (r, want[r["tconst"]])


def test_people_say_more_than_constant_guesses(spark, sf001):
    credits, catalog = lake.read_table(spark, sf001, "title_credits"), lake.read_catalog(spark, sf001)
    ratings, genres = gaps.gap_report(gaps.fill_catalog_gaps(credits, catalog), credits, catalog).collect()
    assert ratings["titles"] > 500 and ratings["people"] < 0.85 * ratings["baseline"]
    assert genres["titles"] > 500 and genres["people"] > 2 * genres["baseline"]


def test_nothing_to_learn_from(spark):
    credits = spark.createDataFrame([("tt1", "nm1"), ("tt9", "nm1")], "tconst string, nconst string")
    catalog = spark.createDataFrame([("tt1", None, None), ("tt2", None, 5.0)],
                                    "tconst string, genres array<string>, averageRating double")
    assert [tuple(r) for r in gaps.fill_catalog_gaps(credits, catalog).collect()] == [("tt1", None, None)]
    assert gaps.fill_catalog_gaps(credits.limit(0), catalog).count() == 0


def test_rows_move_once_to_people_and_once_back(spark, sf0001, capsys):
    credits, catalog = lake.read_table(spark, sf0001, "title_credits"), lake.read_catalog(spark, sf0001)
    gaps.fill_catalog_gaps(credits, catalog).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") <= 3  # records, credits, and both to titles
