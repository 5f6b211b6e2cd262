"""Physical plans: pruned scans, partial limits before shuffles, no Python in batch jobs."""

import contextlib
import io

import pytest

from cinelake.plans import analytics, history
from cinelake.sources import lake


def _formatted(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def _plan(df) -> str:
    return _formatted(df, "extended")


@pytest.mark.parametrize("job", [
                                 history.catalog_refresh_job, analytics.genre_pair_counts_job,
                                 history.dump_file_summary_job])
def test_no_python_evaluation(spark, sf001, job):
    text = _plan(job(spark, sf001))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_a_refresh_merges_the_dumps_once(spark, sf0001, tmp_path, monkeypatch):
    merges, merge = [], history._stored_and_newest
    monkeypatch.setattr(history, "_stored_and_newest", lambda *tables: merges.append(1) or merge(*tables))
    feeds = [lake.read_basics(spark, sf0001), lake.read_ratings(spark, sf0001)]
    early = [f.where("dump_date <= '2026-09-15'") for f in feeds]
    for refresh, (version, tables) in enumerate([(0, early), (0, early), (1, feeds), (1, feeds)], 1):
        assert history.refresh_catalog_store(spark, str(tmp_path / "store"), *tables) == version
        assert len(merges) == refresh


def test_refresh_and_diff_shuffle_each_row_once(spark, sf001):
    for job in (history.catalog_refresh_job, history.catalog_diff_job):
        assert _formatted(job(spark, sf001), "simple").count("Exchange") == 1


def test_id_reports_read_whole_lines_only_where_the_id_is_empty(spark, sf001):
    text = _formatted(history.unmatched_titles_job(spark, sf001))
    assert text.count("ReadSchema: struct<line_no:bigint,tconst:string>") == 2
