"""The reusable operators on small invented tables, against direct computations."""

import random

from pyspark.sql import functions as F

from cinelake.operators.ranking import best_other_in_group, collect_ranked, first_by, top_k_by
from cinelake.operators.stats import approx_quantiles, lower_median


def _table(spark, n=400, groups=7, seed=3):
    rnd = random.Random(seed)
    rows = [(f"g{rnd.randrange(groups)}", f"id{i:04d}", float(rnd.randrange(20)), rnd.randrange(50))
            for i in range(n)]
    rows.append(("solo", "id9999", 1.0, 1))
    return rows, spark.createDataFrame(rows, "g string, id string, score double, v long")


def _sorted_groups(rows, key):
    out = {}
    for r in rows:
        out.setdefault(r[0], []).append(r)
    return {g: sorted(rs, key=key) for g, rs in out.items()}


def test_top_k_breaks_ties_and_never_grows(spark):
    rows, df = _table(spark)
    got = top_k_by(df, ["g"], [F.col("score").desc(), F.col("id").asc()], 3).collect()
    want = {g: [r[1] for r in rs[:3]]
            for g, rs in _sorted_groups(rows, lambda r: (-r[2], r[1])).items()}
    by = {}
    for r in sorted(got, key=lambda r: r.pos):
        by.setdefault(r.g, []).append(r.id)
    assert by == want


def test_first_by_is_one_row_per_group(spark):
    rows, df = _table(spark)
    got = {r.g: r.id for r in first_by(df, ["g"], [F.col("v").desc(), F.col("id").asc()]).collect()}
    want = {g: rs[0][1] for g, rs in _sorted_groups(rows, lambda r: (-r[3], r[1])).items()}
    assert got == want


def test_collect_ranked_keeps_rank_order(spark):
    rows, df = _table(spark)
    ranked = top_k_by(df, ["g"], [F.col("score").desc(), F.col("id").desc()], 5)
    lists = {r.g: [e.id for e in r.items]
             for r in collect_ranked(ranked.repartition(5), ["g"], "pos", ["id", "score"], "items").collect()}
    want = {g: [r[1] for r in rs[:5]]
            for g, rs in _sorted_groups(rows, lambda r: (-r[2], tuple(-ord(c) for c in r[1]))).items()}
    assert lists == want


def test_best_other_pairs_leader_with_runner_up(spark):
    rows, df = _table(spark)
    got = {r.id: r.rec_id for r in best_other_in_group(
        df, ["g"], [F.col("score").desc(), F.col("id").asc()], "id", ["score"]).collect()}
    want = {}
    for g, rs in _sorted_groups(rows, lambda r: (-r[2], r[1])).items():
        if len(rs) < 2:
            continue
        for i, r in enumerate(rs):
            want[r[1]] = rs[1][1] if i == 0 else rs[0][1]
    assert got == want and "id9999" not in got


def test_lower_median_is_the_ceil_half_position(spark):
    rows, df = _table(spark)
    got = {r.g: r.median for r in lower_median(df, ["g"], "v").collect()}
    want = {}
    for g, rs in _sorted_groups(rows, lambda r: r[3]).items():
        n = len(rs)
        want[g] = rs[(n + 1) // 2 - 1][3]
    assert got == want


def test_approx_quantiles_are_exact_on_small_groups(spark):
    rows, df = _table(spark)
    got = {r.g: (r._count, r.p50) for r in
           approx_quantiles(df, ["g"], "v", [0.5], ["p50"]).collect()}
    for g, rs in _sorted_groups(rows, lambda r: r[3]).items():
        n = len(rs)
        count, p50 = got[g]
        assert count == n
        ranks = [i + 1 for i, r in enumerate(rs) if r[3] == p50]
        assert any(abs(k - 0.5 * n) <= 0.01 * n + 1 for k in ranks)
