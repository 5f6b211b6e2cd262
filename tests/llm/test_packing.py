"""Packing: every token is placed once, nothing overflows, and little room is lost."""

import os
import random

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cinelake.llm.packing import LENGTHS, count_words, pack, pack_documents, pack_texts, sequence_cost


def test_bins_hold_their_pieces():
    rng = random.Random(5)
    sizes = [min(4096, int(rng.paretovariate(0.8) * 40)) for _ in range(4000)]
    bins, positions, lengths = pack(sizes)
    spans = {}
    for size, b, at in zip(sizes, bins, positions):
        spans.setdefault(b, []).append((at, at + size))
    assert sorted(spans) == list(range(len(lengths)))
    for b, own in spans.items():
        own.sort()
        assert own[0][0] == 0 and all(x[1] == y[0] for x, y in zip(own, own[1:]))
        held = own[-1][1]
        assert lengths[b] == min(n for n in LENGTHS if n >= held)
    assert sum(sizes) / sum(lengths) > 0.98
    alone = sum(sequence_cost(min(n for n in LENGTHS if n >= s)) for s in sizes)
    assert sum(map(sequence_cost, lengths)) < 0.6 * alone


def test_pack_of_nothing():
    assert pack([]) == ([], [], [])


def test_every_token_of_every_document_is_placed(spark):
    texts = ["a " * n for n in (1, 5000, 8192, 300, 300)] + ["", None]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)] + [(None, "a b", 7), (3, "a " * 300, 7)],
                                 "doc_id long, text string, piece int")
    rows = pack_documents(count_words(docs), task_tokens=5000).collect()
    assert len(rows) == 11
    placed = {}
    for r in rows:
        if r["sequence_id"] is None:
            assert r["n_tokens"] == 0 and r["doc_id"] in (5, 6)
            continue
        assert r["position"] + r["piece_tokens"] <= r["sequence_length"]
        for k in range(r["position"], r["position"] + r["piece_tokens"]):
            assert placed.setdefault((r["sequence_id"], k), r) is r
    assert len(placed) == 1 + 5000 + 8192 + 900 + 2
    assert sorted((r["piece"], r["piece_start"], r["piece_tokens"]) for r in rows if r["doc_id"] == 1) == [
        (0, 0, 4096), (1, 4096, 904)]


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, n_tokens int")).count() == 0


def test_many_empty_documents_are_spread_over_tasks(spark):
    docs = spark.range(1000).selectExpr("id AS doc_id", "0 AS n_tokens")
    packed = pack_documents(docs, task_docs=100)
    per_task = [r["count"] for r in packed.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == 1000 and max(per_task) <= 150


def test_texts_are_measured_in_tokens(spark):
    texts = ["Unbelievably overcomplicated antidisestablishmentarianism!", "\u4e00\u4e8c\u4e09" * 2000, "a <|endoftext|> b", "", None]
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want = {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}
    rows = pack_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["n_tokens"] for r in rows} == want
    assert want[1] > 4096 and sum(r["piece_tokens"] for r in rows) == sum(want.values())
