"""The command line: outputs written, and a failing exit status when a step fails."""

import os
import subprocess
import sys

import pyarrow.parquet as pq

from cinelake.plans import lines
from cinelake.sources import lake

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def _run(*args):
    env = dict(os.environ, PYTHONPATH=REPO)
    return subprocess.run([sys.executable, "-m", "cinelake", "--master", "local[2]", *args],
                          cwd=REPO, env=env, capture_output=True, text=True, timeout=600)


def test_build_then_count_and_fail_on_existing_output(sf0001, tmp_path):
    out = str(tmp_path / "catalog")
    args = ["build-catalog", "--format", "parquet",
            "--basics", os.path.join(sf0001, "title_basics.parquet"),
            "--ratings", os.path.join(sf0001, "title_ratings.parquet"), "--output", out]
    assert _run(*args).returncode == 0
    again = _run(*args)
    assert again.returncode != 0
    counts = str(tmp_path / "counts")
    assert _run("movies-per-year", "--input", out, "--output", counts).returncode == 0
    schema = pq.read_schema(next(os.path.join(counts, f) for f in os.listdir(counts)
                                 if f.endswith(".parquet")))
    assert [f.name for f in schema] == ["year", "movieCount"]
    assert not any(f.nullable for f in schema)


def test_missing_input_fails(tmp_path):
    r = _run("movies-per-year", "--input", str(tmp_path / "nothing"), "--output", str(tmp_path / "o"))
    assert r.returncode != 0


def test_quarantine_writes_valid_and_bad_lines(spark, sf0001, tmp_path):
    basics = lake.read_basics(spark, sf0001)
    valid, bad = str(tmp_path / "valid"), str(tmp_path / "bad")
    lines.write_validated(basics, lines.basics_rules(), valid, bad)
    v, b = spark.read.parquet(valid), spark.read.parquet(bad)
    expected_bad = lines.basics_quarantine(basics)
    assert b.exceptAll(expected_bad).count() == 0 and expected_bad.exceptAll(b).count() == 0
    distinct = basics.where("line_no <> 1").dropDuplicates(["src_file", "line_no"]).count()
    assert v.count() + b.count() == distinct
    assert v.join(b, ["src_file", "line_no"]).count() == 0
