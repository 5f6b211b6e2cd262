"""Language models: probabilities that sum to one, and accuracy on held-out texts."""

import random

import numpy as np
from pyspark.sql import functions as F

from cinelake.llm.language import CharacterModel, _codes, _runs, fit, held_out, labelled_sample, with_language

SYLLABLES = {"xx": "tha ing er the tion ou", "yy": "sch ein ung keit ä der", "zz": "ción ado ña los mente qu"}


def made_up(rng, lang, words=40):
    parts = SYLLABLES[lang].split()
    return " ".join("".join(rng.choices(parts, k=rng.randrange(1, 4))) for _ in range(words)).capitalize() + "."


def test_probabilities_after_a_context_sum_to_one():
    rng = random.Random(1)
    text = made_up(rng, "xx", 300)
    model = CharacterModel.fitted([text])
    letters = sorted(set(text.lower().replace(".", "").replace(" ", "")) | {" "})
    for context in (" th", "ing", "qqq", "xer"):
        grams, contexts = [], []
        for letter in letters:
            codes, _ = _codes([context + letter + ("a" if letter == " " else "")])
            at = len(_codes([context])[0]) - 1
            runs = _runs(codes)
            grams.append([r[at] for r in runs])
            contexts.append([r[at - 1] for r in runs[:-1]])
        total = model.probability([np.array(g) for g in zip(*grams)], [np.array(c) for c in zip(*contexts)]).sum()
        # What is missing is kept for characters that the text never had.
        assert total < 1.0001 and total + model.weights[0][0] > 0.9999, (context, total)


def test_held_out_texts_get_their_language(spark):
    rng = random.Random(7)
    rows = [(i, made_up(rng, lang := rng.choice(list(SYLLABLES))), lang, "x") for i in range(400)]
    odd = [(900, None, "xx", ""), (901, "", None, ""), (902, "12 !?", "yy", ""), (903, "жжж ыыы ддд " * 20, None, ""), (None, rows[0][1], None, "")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, language_ string")
    models = fit(docs.where(~held_out(F.col("doc_id"))), docs_per_language=60)
    out = {r["doc_id"]: r["language"] for r in with_language(docs, models).collect()}
    truth = {r[0]: r[2] for r in rows}
    assert np.mean([out[i]["lang"] == lang for i, lang in truth.items()]) > 0.99
    assert np.mean([out[i]["accepted"] for i in truth]) > 0.99
    assert [out[i]["lang"] for i in (900, 901, 902)] == ["und"] * 3 and out[902]["score"] == 0
    assert out[903]["lang"] in SYLLABLES and not out[903]["accepted"]
    assert out[None]["lang"] == rows[0][2]


def test_without_labels_nothing_is_accepted(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert with_language(docs, fit(docs)).select("language.*").first()[:2] == ("und", 0.0)
    assert with_language(docs.limit(0), fit(docs)).count() == 0


def test_sample_is_bounded_and_repeated_rows_count_once(spark):
    rows = [(i, f"text {i}", "xx") for i in range(3000)] + [(1, "the same", "yy")] * 3000 + [(i, f"few {i}", "yy") for i in range(20)]
    docs = spark.createDataFrame(rows + [(5, None, "zz"), (6, "", "zz")], "doc_id long, text string, lang string")
    sample = labelled_sample(docs, "doc_id", "text", "lang", 200).collect()
    sizes = {half: sum(r["of"] == "xx" and r["calibrates"] == half for r in sample) for half in (False, True)}
    assert 140 < sizes[False] < 260 and 60 < sizes[True] < 140, sizes
    assert sorted(r["text"] for r in sample if r["of"] != "xx") == sorted(["the same"] + [f"few {i}" for i in range(20)])
