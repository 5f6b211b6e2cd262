"""Profiles against their SQL, and degrees against a breadth-first search."""

from collections import defaultdict

import pytest

from cinelake.plans import people

from .conftest import assert_same_rows, duck


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_person_profiles(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same_rows(people.person_profiles_job(spark, root), duck(root), people.PERSON_PROFILES_SQL)


def reached(credits, start):
    cast, titles = defaultdict(set), defaultdict(set)
    for person, title in credits:
        cast[title].add(person)
        titles[person].add(title)
    degrees, last = {start: 0}, [start]
    while last:
        last = sorted({p for x in last for t in titles[x] for p in cast[t]} - degrees.keys())
        degrees |= dict.fromkeys(last, max(degrees.values()) + 1)
    return degrees


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_degrees_from_the_most_credited(spark, request, folder):
    root = request.getfixturevalue(folder)
    credits = duck(root).execute("SELECT nconst, tconst FROM title_credits").fetchall()
    start, = duck(root).execute("SELECT nconst FROM title_credits GROUP BY nconst "
                                "ORDER BY count(DISTINCT tconst) DESC, nconst LIMIT 1").fetchone()
    assert dict(map(tuple, people.degrees_of_separation_job(spark, root).collect())) == reached(credits, start)


def test_long_chains_and_unreachable_people(spark):
    credits = [(f"nm{i + j:03}", f"tt{i}") for i in range(12) for j in (0, 1)] + [("nm900", "tt900"), ("nm901", "tt900")]
    rows = spark.createDataFrame(credits, "nconst string, tconst string")
    assert dict(map(tuple, people.degrees_of_separation(rows, "nm000").collect())) == {f"nm{i:03}": i for i in range(13)}
    assert people.degrees_of_separation(rows, "nobody").count() == 0
