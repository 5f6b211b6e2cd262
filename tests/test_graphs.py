"""Graph jobs against brute-force union-find over the same rows."""

import re

from cinelake.operators.graph import connected_components
from cinelake.plans import graphs as gr

from .conftest import duck


class UnionFind:
    def __init__(self):
        self.parent = {}

    def find(self, x):
        self.parent.setdefault(x, x)
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x

    def union(self, a, b):
        ra, rb = self.find(a), self.find(b)
        if ra != rb:
            self.parent[max(ra, rb)] = min(ra, rb)


def _components(uf, nodes):
    groups = {}
    for n in nodes:
        groups.setdefault(uf.find(n), []).append(n)
    return {n: min(members) for members in groups.values() for n in members}


def test_connected_components_chain_and_star(spark):
    edges = [(str(i), str(i + 1)) for i in range(0, 40)] + [("x", f"y{i}") for i in range(30)]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    uf = UnionFind()
    for a, b in edges:
        uf.union(a, b)
    assert got == _components(uf, {n for e in edges for n in e})


def test_genre_components(spark, odd):
    rows = duck(odd).execute("SELECT genres FROM title_catalog WHERE genres IS NOT NULL").fetchall()
    uf = UnionFind()
    nodes = set()
    for (genres,) in rows:
        s = sorted({g for g in genres if g != ""})
        nodes |= set(s)
        for g in s[1:]:
            uf.union(s[0], g)
    want = _components(uf, nodes)
    got = {r.genre: r.component for r in gr.genre_components_job(spark, odd).collect()}
    assert got == want


def _form(s):
    if s is None:
        return None
    s = re.sub(r"^\s+|\s+$", "", s)
    s = "".join("i" if ch == "İ" else ch.lower() for ch in s)
    return s or None


def test_title_duplicate_clusters(spark, sf001):
    rows = duck(sf001).execute(
        "SELECT tconst, startYear, primaryTitle, originalTitle FROM title_catalog "
        "WHERE primaryTitle IS NOT NULL AND regexp_full_match(startYear, '[0-9]{4}')").fetchall()
    by_p = {}
    for t, y, p, o in rows:
        if _form(p):
            by_p.setdefault((y, _form(p)), []).append(t)
    uf = UnionFind()
    for members in by_p.values():
        for m in members[1:]:
            uf.union(members[0], m)
    for t, y, p, o in rows:
        for other in by_p.get((y, _form(o)), []) if _form(o) else []:
            uf.union(t, other)
    comp = _components(uf, [r[0] for r in rows])
    sizes = {}
    for c in comp.values():
        sizes[c] = sizes.get(c, 0) + 1
    want = {t: (c, sizes[c]) for t, c in comp.items() if sizes[c] >= 2}
    got = {r.tconst: (r.cluster_id, r.cluster_size)
           for r in gr.title_duplicate_clusters_job(spark, sf001).collect()}
    assert got == want
    assert want, "the table has duplicate titles to cluster"


def test_only_groups_that_another_title_names_are_linked(spark, monkeypatch):
    """Equal names need no edges, however many titles have them."""
    linked = []
    monkeypatch.setattr(gr, "connected_components", lambda e, *names: linked.append(e.count()) or connected_components(e, *names))
    rows = [(f"tt{i}", "2001", "\u2003Same NAME\x85", "same name") for i in range(50)]
    rows += [("tt50", "2001", "Other", " SAME name"), ("tt51", "2001", " ", "other"), ("tt52", "2001", "Alone", "Nobody's"),
             ("tt53", "2002", "same name", None), ("tt54", "2001", "\x1fother", None), ("tt55", "2001", " ", None)]
    catalog = spark.createDataFrame(rows, "tconst string, startYear string, primaryTitle string, originalTitle string")
    got = sorted(map(tuple, gr.title_duplicate_clusters(catalog).collect()))
    assert got == sorted((f"tt{i}", "tt0", 52) for i in range(52))
    assert linked == [2]
