"""Each stage of the corpus pipeline: what it takes out, and that it leaves clean documents alone."""

import random

import pytest

import corpus_pipeline as pipeline

from .test_language import made_up

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def clean():
    """Texts of invented words in two made-up languages, by id."""
    rng = random.Random(11)
    return {i: made_up(rng, ("xx", "yy")[i % 2], 80) for i in range(120)}


def after(spark, stage, texts):
    rows = [(i, t, ("xx", "yy")[i % 2] if i < 120 else None, "a.example", None if t is None else len(t)) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, SCHEMA)
    out = stage(spark, docs, "")
    assert out.schema.simpleString() == docs.schema.simpleString()
    kept = out.collect()
    assert all(r["n_chars"] == len(r["text"]) for r in kept if r["text"] is not None)
    assert len({r["doc_id"] for r in kept}) == len(kept)
    return {r["doc_id"]: r["text"] for r in kept}


def test_bad_documents_go(spark, clean):
    junk = {500: "too short", 501: "again and again the same " * 40, 502: "", 503: None}
    assert after(spark, pipeline.keep_good, clean | junk) == clean


def test_unknown_languages_go(spark, clean):
    assert after(spark, pipeline.keep_known_languages, clean | {500: "жжж ыыы ддд " * 30, 501: "12 !?", 502: None}) == clean


def test_later_places_of_a_passage_are_cut(spark, clean):
    passage = "\n".join(clean[i][:90] for i in (101, 102, 103))
    texts = {i: t for i, t in clean.items() if i < 100}
    out = after(spark, pipeline.cut_shared_passages, texts | {4: f"{clean[4]}\n{passage}", 5: f"{clean[5]}\n{passage}"})
    assert out.pop(4) == f"{clean[4]}\n{passage}"
    assert out.pop(5).strip() == clean[5]
    assert out == {i: t for i, t in texts.items() if i not in (4, 5)}


def test_one_of_each_group_of_copies_stays(spark, clean):
    assert after(spark, pipeline.keep_one_of_near_copies, clean | {500: clean[3], 501: clean[3], 502: clean[8]}) == clean


def test_every_document_is_packed(spark, clean):
    docs = spark.createDataFrame([(i, t, None, None, len(t)) for i, t in clean.items()], SCHEMA)
    rows = pipeline.pack_sequences(spark, docs, "").collect()
    assert {r["doc_id"] for r in rows} == set(clean)
    assert all(r["position"] + r["piece_tokens"] <= r["sequence_length"] for r in rows)
