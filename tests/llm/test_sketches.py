"""Fingerprints against the texts' whole sets of shingles."""

import random

from pyspark.sql import functions as F

from cinelake.llm.sketches import (containment, distinct_shingles, merged, resemblance, sketch, union,
                                   with_fingerprints)


def shingles(text):
    words = text.lower().split() if text else []
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def text_of(n, seed):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(n))


def compared(spark, pairs):
    rows = spark.createDataFrame([(i, a, b, "kept") for i, (a, b) in enumerate(pairs)], "i int, a string, b string, found string")
    a, b = F.col("fa"), F.col("fb")
    return (with_fingerprints(rows, {"fa": "a", "fb": "b"})
            .select("i", "found", "fa", "fb", resemblance(a, b).alias("near"), containment(a, b).alias("within"),
                    distinct_shingles(union(a, b)).alias("n")).orderBy("i").collect())


def test_estimates(spark):
    long = [text_of(n, n) for n in (3000, 4000, 60_000)]
    pairs = [(long[0], long[0] + " " + long[1]), (long[1], long[0]), (long[2], " ".join(long[2].split()[:30_000])),
             (long[2], long[2])]
    for (a, b), r in zip(pairs, compared(spark, pairs)):
        x, y = shingles(a), shingles(b)
        assert abs(r["near"] - len(x & y) / len(x | y)) < 0.15
        assert abs(r["within"] - len(x & y) / len(x)) < 0.3
        assert abs(r["n"] / len(x | y) - 1) < 0.3


def test_short_and_odd_texts_are_exact(spark):
    pairs = [(None, ""), ("", "a"), ("A b c d e f", "a b  c\td e g"), ("a b", "a b"), ("a b", "b a"), ("x " * 500, "X " * 9)]
    for (a, b), r in zip(pairs, compared(spark, pairs)):
        x, y = shingles(a), shingles(b)
        assert r["near"] == (len(x & y) / len(x | y) if x | y else 1.0)
        assert r["within"] == (len(x & y) / len(x) if x else 1.0)
        assert (r["n"], r["found"]) == (len(x | y), "kept")


def test_parts_merge_to_the_whole(spark):
    texts = [text_of(300, i) for i in range(20)]
    rows = spark.createDataFrame([(i % 2, t) for i, t in enumerate(texts)] + [(2, None), (2, "")], "source int, text string")
    got = {r["source"]: r["fingerprint"] for r in merged(with_fingerprints(rows, {"fingerprint": "text"}), ["source"]).collect()}
    for source in (0, 1):
        parts = [sketch(t) for t in texts[source::2]]
        assert got[source] == sorted({int(h) for p in parts for h in p})[:128]
    assert got[2] == []


def test_empty_table(spark):
    rows = with_fingerprints(spark.createDataFrame([], "text string, fingerprint int"), {"fingerprint": "text"})
    assert rows.collect() == [] and merged(rows, ["text"]).collect() == []
