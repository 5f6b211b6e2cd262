"""Exports: JSON encodings, the text report and written file layouts."""

import glob
import json
import math
import os

import pyarrow.parquet as pq

from cinelake.plans import exports as ex
from cinelake.session import scratch_path
from cinelake.sources import lake
from cinelake.schemas import CATALOG_COLUMNS

from .conftest import duck


def _ordered(line):
    return json.loads(line, object_pairs_hook=lambda pairs: pairs)


def _bare(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


TAGS = {"titleType": "string", "primaryTitle": "string", "originalTitle": "string",
        "isAdult": "boolean", "startYear": "string", "endYear": "string",
        "runtimeMinutes": "long", "genres": "array", "averageRating": "double",
        "numVotes": "long"}


def _expected_tagged(row):
    out = [("tconst", row[0])]
    for name, v in zip(CATALOG_COLUMNS[1:], row[1:]):
        out.append((name, None if v is None else [(TAGS[name], _bare(v))]))
    return out


def _canon(x):
    return json.dumps(x, sort_keys=False, ensure_ascii=False)


def test_catalog_to_json_is_tagged(spark, odd):
    got = sorted(_canon(_ordered(r.value)) for r in ex.catalog_to_json_job(spark, odd).collect())
    rows = duck(odd).execute(f"SELECT {', '.join(CATALOG_COLUMNS)} FROM title_catalog").fetchall()
    want = sorted(_canon(_expected_tagged(r)) for r in rows)
    assert got == want


def test_catalog_plain_json(spark, odd):
    got = sorted(_canon(_ordered(r.value)) for r in ex.catalog_plain_json_job(spark, odd).collect())
    rows = duck(odd).execute(f"SELECT {', '.join(CATALOG_COLUMNS)} FROM title_catalog").fetchall()
    want = sorted(_canon([(n, _bare(v)) for n, v in zip(CATALOG_COLUMNS, r)]) for r in rows)
    assert got == want


def _files_in_order(path, pattern):
    files = sorted(glob.glob(os.path.join(path, pattern)))
    assert files
    return files


def test_genre_sorted_export_layout(spark, sf001):
    path = scratch_path(spark, "genre-sorted-test")
    ex.write_genre_sorted(lake.read_catalog(spark, sf001), path)
    seen = set()
    total = 0
    for f in _files_in_order(path, "part-*.parquet"):
        t = pq.read_table(f).to_pylist()
        total += len(t)
        keys = [(r["genre"], -r["rating"] if not math.isnan(r["rating"]) else -math.inf,
                 r["movie_id"]) for r in t]
        assert keys == sorted(keys)
        genres = {r["genre"] for r in t}
        assert not (genres & seen)
        seen |= genres
    n = duck(sf001).execute(
        "SELECT count(*) FROM title_catalog WHERE lower(titleType) = 'movie' AND len(genres) > 0 "
        "AND averageRating IS NOT NULL").fetchone()[0]
    assert total == n


def test_catalog_by_year_folders_round_trip(spark, odd):
    back = ex.catalog_by_year_folders_job(spark, odd)
    assert back.columns == CATALOG_COLUMNS
    cat = lake.read_catalog(spark, odd)
    assert back.count() == cat.count()
    assert back.exceptAll(cat).count() == 0 and cat.exceptAll(back).count() == 0
    years = {r.startYear for r in cat.select("startYear").distinct().collect()}
    assert None in years and "19xx" in years


def test_text_report_sink_writes_key_tab_value(spark, tmp_path):
    from cinelake.sources.sinks import write_text_report
    df = spark.createDataFrame([("Drama ::: A :: 8.0", "--->\tB :: 7.5"), ("k", "v")], "k string, v string")
    path = str(tmp_path / "report")
    write_text_report(df, path, "k", "v")
    lines = sorted(line for f in os.listdir(path) if f.startswith("part-")
                   for line in open(os.path.join(path, f), encoding="utf-8").read().splitlines())
    assert lines == ["Drama ::: A :: 8.0\t--->\tB :: 7.5", "k\tv"]
