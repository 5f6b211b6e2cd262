"""Vector search against all exact inner products."""

import math

import numpy as np
from pyspark.sql import functions as F

from cinelake.llm.vectors import OneBitCodes, nearest_neighbours, search_block

SCHEMA = "vec_id long, embedding array<float>, score string, rank string"


def exact(rows, k):
    """All inner products in double precision, best first."""
    usable = {(i, tuple(v)) for i, v, *_ in rows if i is not None and v
              and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    out = {}
    for q, a in usable:
        if q % 20 == 0:
            found = [(-float(np.dot(np.float32(a).astype(float), np.float32(b).astype(float))), i)
                     for i, b in usable if i != q and len(a) == len(b)]
            out[q] = [(i, -s) for s, i in sorted(found)[:k]]
    return out


def searched(spark, rows, k, **options):
    found = {}
    for r in nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0, k, **options).collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    return {q: [x[n] for n in range(1, len(x) + 1)] for q, x in found.items()}


def test_finds_nearly_all_neighbours(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.standard_normal(48).tolist(), "", "") for i in range(2000)]
    want = exact(rows, 10)
    got = searched(spark, rows, 10, block_rows=600)
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert got.keys() == want.keys() and hits >= 0.99 * 10 * len(want)
    for q, found in got.items():
        exact_scores = dict(exact([r for r in rows if r[0] in {q, *(i for i, _ in found)}], 99)[q])
        assert all(abs(exact_scores[i] - s) < 1e-12 for i, s in found)


def test_odd_vectors_ties_and_repeats(spark):
    rows = [(0, [1.0, 0.0], "x", ""), (3, [2.0, 0.0], None, ""), (2, [2.0, 0.0], "", None), (2, [2.0, 0.0], "", None),
            (4, None, "", ""), (5, [0.0, 0.0], "", ""), (6, [math.nan, 1.0], "", ""), (7, [math.inf, 1.0], "", ""),
            (8, [None, 1.0], "", ""), (None, [9.0, 9.0], "", ""), (9, [1.0], "", ""), (10, [], "", ""),
            (20, [-1.0, 0.0], "", "")]
    assert searched(spark, rows, 5) == {0: [(2, 2.0), (3, 2.0), (20, -1.0)], 20: [(0, -1.0), (2, -2.0), (3, -2.0)]}


def test_empty_table(spark):
    assert searched(spark, [], 5) == {}


def test_estimates_stay_within_their_bounds():
    rng = np.random.default_rng(3)
    vectors, queries = rng.standard_normal((500, 64)), rng.standard_normal((20, 64))
    estimates, errors = OneBitCodes(vectors).estimate(queries)
    assert (np.abs(estimates - queries @ vectors.T) <= errors).mean() > 0.99


def test_equal_vectors_are_all_candidates():
    rng = np.random.default_rng(4)
    for _ in range(30):
        one, queries = (rng.normal(size=(n, 64)).astype(np.float32).astype(float) for n in (1, 20))
        found = search_block(np.arange(200), np.repeat(one, 200, axis=0), np.arange(1000, 1020), queries, 20)
        assert len(found) == 20 * 20
