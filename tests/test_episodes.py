"""Episode and search jobs against their SQL."""

import json

import pytest

from cinelake.plans import episodes, history, search

from .conftest import assert_same_rows, duck

CASES = [(episodes.series_episode_stats_job, episodes.SERIES_EPISODE_STATS_SQL),
         (episodes.build_series_guide_job, episodes.SERIES_GUIDE_SQL),
         (search.title_search_job, search.TITLE_SEARCH_SQL),
         (search.title_suggestions_job, search.TITLE_SUGGESTIONS_SQL),
         (history.vote_jumps_job, history.VOTE_JUMPS_SQL),
         (episodes.episode_link_check_job, episodes.EPISODE_LINK_CHECK_SQL),
         (history.rating_drift_per_year_job, history.RATING_DRIFT_PER_YEAR_SQL)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same_rows(job(spark, root), duck(root), sql)


def test_guide_as_json_keeps_order_and_null_records(spark, sf0001):
    def optional(value, tag):
        return None if value is None else {tag: "NaN" if value != value else value}

    def rating(r):
        return r and {"rating": {"averageRating": optional(r.averageRating, "double"), "numVotes": optional(r.numVotes, "long")}}

    want = {row.series_id: {"series_id": row.series_id, "title": optional(row.title, "string"), "seasons": [
        {"season": optional(s.season, "long"), "episodes": [
            {"episode": optional(e.episode, "long"), "episode_id": e.episode_id, "title": optional(e.title, "string"),
             "rating": rating(e.rating)} for e in s.episodes]} for s in row.seasons]}
        for row in episodes.build_series_guide_job(spark, sf0001).collect()}
    lines = [r.value for r in episodes.series_guide_to_json_job(spark, sf0001).collect()]
    got = {d["series_id"]: d for d in map(json.loads, lines)}
    assert len(got) == len(lines) and json.dumps(got, sort_keys=False) == json.dumps({k: want[k] for k in got})
    assert got.keys() == want.keys() and any('"rating":null' in x for x in lines)


def test_searches_match_whole_words_in_any_case(spark, tmp_path):
    # Titles made up for the test.
    rows = [("t1", "Été, part TWO", None, 5), ("t2", "Ete part two", None, 9), ("t3", None, "two", None),
            ("t4", "Part", "Two two", 5), ("t5", "Parts two", None, 99), ("t6", "ΟΔΟΣ", "", 1)]
    index = str(tmp_path / "index")
    search.write_word_index(spark.createDataFrame(rows, "tconst string, primaryTitle string, originalTitle string, "
                                                        "numVotes long"), index)
    asked = ["two PART two", "été", "...", "two", "οδος", "two"]
    got = {}
    for r in search.search_titles(spark, index, asked, 4).orderBy("query", "pos").collect():
        got.setdefault(r.query, []).append(r.tconst)
    assert got == {"two PART two": ["t2", "t1", "t4"], "été": ["t1"], "two": ["t5", "t2", "t1", "t4"], "οδος": ["t6"]}


def test_suggestions_for_texts_of_any_length(spark, tmp_path):
    # Titles made up for the test.
    rows = [("t1", "ΟΔΟΣ α", 5), ("t2", "οδος", 9), ("t3", " lead", None), ("t4", None, 7), ("t5", "Oδος", 3), ("t6", "\"Q\"", 1)]
    catalog = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "tconst string, primaryTitle string, numVotes long, x int")
    search.write_suggestion_index(catalog, str(tmp_path / "index"))
    typed = ["", " ", "οδος", "ΟΔΟΣ ", "\"q", "lead", "ΟΔ", "οδος"]
    got = {}
    for r in search.suggest_titles(spark, str(tmp_path / "index"), typed, 4).orderBy("query", "pos").collect():
        got.setdefault(r["query"], []).append(r["tconst"])
    assert got == {"": ["t2", "t1", "t5", "t6"], " ": ["t3"], "οδος": ["t2", "t1"], "ΟΔΟΣ ": ["t1"], "\"q": ["t6"], "ΟΔ": ["t2", "t1"]}
