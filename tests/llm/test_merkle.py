"""Manifests against trees built node by node, and proofs against changed rows."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from cinelake.llm import merkle


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def root_of(nodes):
    while len(nodes) > 1:
        nodes = [digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0]


def table(spark, rows):
    return spark.createDataFrame([(i, g, digest(f"{i} {x}"), x) for i, g, x in rows],
                                 "id long, `group` string, leaf string, x string")


@pytest.mark.parametrize("levels", [1, 2, 12])
def test_roots_and_proofs(spark, levels):
    rows = [(i * 7 % 101, "big", "") for i in range(53)] + [(5, None, "x"), (6, "é", "x"), (4, "é", "y"), (1, "", "")]
    got = merkle.with_proofs(table(spark, rows), "leaf", "group", ["id"], levels).withColumns({
        "same": merkle.folded(F.col("leaf"), F.col("proof")), "other": merkle.folded(F.sha2("leaf", 256), F.col("proof"))})
    groups = {}
    for i, g, x in sorted(rows, key=lambda r: r[0]):
        groups.setdefault(g, []).append(digest(f"{i} {x}"))
    roots = {g: root_of(nodes) for g, nodes in groups.items()}
    root = root_of([roots[g] for g in (None, "", "big", "é")])
    found = got.collect()
    assert sorted((r["id"], r["x"]) for r in found) == sorted((i, x) for i, _, x in rows)
    for r in found:
        assert (r["subroot"], r["root"], r["same"]) == (roots[r["group"]], root, root)
        assert r["other"] != root


def test_repeated_rows_null_ids_and_one_row(spark):
    rows = [(None, "a", ""), (1, "a", "x"), (1, "a", "x"), (1, "a", "b")]
    got = merkle.with_proofs(table(spark, rows), "leaf", "group", ["id"]).collect()
    nodes = [digest("None "), *sorted([digest("1 x"), digest("1 x"), digest("1 b")])]
    assert [r["root"] for r in got] == [root_of(nodes)] * 4
    alone = merkle.with_proofs(table(spark, rows[:1]), "leaf", "group", ["id"]).first()
    assert (alone["leaf"], alone["leaf"], []) == (alone["root"], alone["subroot"], alone["proof"])


def test_empty_table(spark):
    assert merkle.with_proofs(table(spark, []), "leaf", "group", ["id"]).collect() == []


def test_digest_tells_fields_apart(spark):
    rows = spark.createDataFrame([("a", "b", 1), ("ab", "", 1), ("ab", None, 1), ("é", "b", None)], "a string, b string, n int")
    got = {r[0] for r in rows.select(merkle.joined_digest(*map(F.col, rows.columns))).collect()}
    assert got == {digest("1:a1:b1:1"), digest("2:ab0:1:1"), digest("2:ab-1:1"), digest("2:é1:b-")}
