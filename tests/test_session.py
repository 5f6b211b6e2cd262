"""Shared-folder helpers: scratch output goes under the session's checkpoint folder."""

import os

from cinelake.session import scratch_path, shared_dir, table_path


def test_scratch_paths_live_under_the_checkpoint_folder(spark):
    base = spark.conf.get("spark.checkpoint.dir")
    assert shared_dir(spark) == base
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert a != b and a.startswith(base.rstrip("/")) and not os.path.exists(a)


def test_table_paths():
    assert table_path("/lake", "title_catalog") == "/lake/title_catalog.parquet"
    assert table_path("s3a://bucket/lake/", "title_basics") == "s3a://bucket/lake/title_basics.parquet"
