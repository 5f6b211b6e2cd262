"""Odd input that must come through whole: raw dump lines, null records, folders, stored versions."""

import json

import pytest

from cinelake.functions.render import tagged_json
from cinelake.schemas import CATALOG_SCHEMA
from cinelake.sources.sinks import read_by_folder, write_by_folder, write_parquet

# The lines, titles and votes below are made up for these tests.


def test_null_records_stay_null(spark, tmp_path):
    rows = [(1, None, [None, ("a",)]), (2, ("b",), None)]
    df = spark.createDataFrame(rows, "id int, one struct<x:string>, many array<struct<x:string>>")
    write_parquet(df, str(tmp_path / "t"), df.schema)
    back = spark.read.parquet(str(tmp_path / "t"))
    assert sorted(back.collect()) == sorted(df.collect())
    first, second = (json.loads(r.value) for r in tagged_json(back.orderBy("id")).collect())
    assert first["one"] is None and first["many"] == {"array": [None, {"x": {"string": "a"}}]}
    assert second["one"] == {"one": {"x": {"string": "b"}}} and second["many"] is None


def test_folder_values_come_back_unchanged(spark, tmp_path):
    years = ["", None, " 2001", "19xx", "2001", "a/b=c"]
    df = spark.createDataFrame([(i, y) for i, y in enumerate(years)], "id int, startYear string")
    write_by_folder(df, str(tmp_path / "t"), "startYear")
    assert sorted(map(tuple, read_by_folder(spark, str(tmp_path / "t"), df.schema).collect())) == list(enumerate(years))
    assert len([p for p in (tmp_path / "t").iterdir() if p.is_dir()]) == len(years)
