"""Hard negatives against a comparison of all rows."""

import math

import numpy as np
from pyspark.sql import functions as F

from cinelake.llm.negatives import MultiIndex, hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def exact(rows, positives=5, negatives=5):
    rows = list({(i, tuple(v), c) for i, v, c, _ in rows if i is not None and c is not None and v
                 and all(x is not None and math.isfinite(x) for x in v)})
    out = []
    for a, v, c in rows:
        if a % 10:
            continue
        scored = sorted((-float(np.dot(v, w)), i, d) for i, w, d in rows if i != a and len(v) == len(w))
        for s, p, _ in [x for x in scored if x[2] == c][:positives]:
            fit = [x for x in scored if x[2] != c and 80 * -s <= 100 * -x[0] <= 100 * -s][:negatives]
            out += [(a, p, n + 1, i, -s, -t) for n, (t, i, _) in enumerate(fit)]
    return sorted(out)


def found(spark, rows, **options):
    return sorted(map(tuple, hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0, **options).collect()))


def test_same_as_comparing_all(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 9)) * 9
    rows = [(i, np.round(centres[i % 12] + rng.normal(size=9) * 4).tolist(), i % 5, "") for i in range(1500)]
    assert found(spark, rows, block_rows=400) == exact(rows)


def test_many_equal_vectors(spark):
    rows = [(i, [3.0, 4.0], int(i % 3 == 0), None) for i in range(600)]
    assert found(spark, rows) == exact(rows)


def test_odd_rows(spark):
    rows = [(0, [1.0, 0.0], 1, "x"), (1, [5.0, 0.0], 1, None), (1, [5.0, 0.0], 1, None), (2, [4.0, 9.0], 2, ""),
            (3, [5.0, 1.0], 2, ""), (4, [6.0, 0.0], 2, ""), (5, [3.9, 0.0], 2, ""), (6, None, 2, ""), (7, [5.0, None], 2, ""),
            (8, [math.nan, 0.0], 2, ""), (9, [5.0, 0.0], None, ""), (None, [5.0, 0.0], 2, ""), (11, [5.0], 2, ""),
            (12, [], 2, ""), (10, [-1.0, 0.0], 2, ""), (20, [0.0, 0.0], 1, "")]
    assert found(spark, rows) == exact(rows)
    assert (0, 1, 1, 3, 5.0, 5.0) in exact(rows) and found(spark, []) == []


def test_bounds_hold_for_all_rows_not_yet_seen():
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(3000, 8)) * rng.choice([1, 5], size=(3000, 1))
    index = MultiIndex(vectors)
    for query in rng.normal(size=(20, 8)):
        left, seen = set(range(3000)), 0
        for rows, most in index.visit(query):
            left -= set(rows.tolist())
            seen += len(rows)
            assert not left or (vectors[list(left)] @ query).max() <= most
        assert not left and seen == 3000
