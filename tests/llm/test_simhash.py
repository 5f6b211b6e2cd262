"""Fingerprints and their groups, against a comparison of all pairs."""

import random
import re

import xxhash

from cinelake.llm.simhash import fingerprint_links, near_duplicates, one_of_each_group


def plain_fingerprint(text, n=4):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(ids, prints, bits):
    """The smallest id that each one reaches, by comparing all pairs."""
    group = list(ids)
    changed = True
    while changed:
        changed = False
        for i in range(len(ids)):
            for j in range(len(ids)):
                if (ids[i] == ids[j] or (prints[i] ^ prints[j]).bit_count() <= bits) and group[j] < group[i]:
                    group[i], changed = group[j], True
    return group


def test_groups_match_a_comparison_of_all_pairs(spark):
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(500)]
    texts = []
    for _ in range(30):
        words = rng.choices(vocabulary, k=rng.choice((3, 40, 300)))
        for _ in range(rng.choice((1, 2, 5))):
            texts.append(" ".join(words))
            words[rng.randrange(len(words))] = "Änd"
    texts += ["", None, " \t\n", "One", "two WORDS", "two words", "a b c d", "A b c\vd e"]
    ids = rng.sample(range(1000), len(texts) - 1)
    ids.append(ids[0])
    docs = spark.createDataFrame([(i, t, "x") for i, t in zip(ids, texts)], "doc_id long, text string, print string")
    rows = near_duplicates(docs).collect()
    prints = [plain_fingerprint(t) for t in texts]
    want = sorted(zip(ids, (f"{p:016x}" for p in prints), groups_of(ids, prints, 4)))
    assert sorted(tuple(r) for r in rows) == want
    kept = one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({g for _, _, g in want})


def test_links_of_close_fingerprints_are_complete_but_few(spark, monkeypatch):
    monkeypatch.setattr("cinelake.llm.simhash.PART_ROWS", 50)
    monkeypatch.setattr("cinelake.llm.simhash.LEAF_PAIRS", 4)
    rng = random.Random(4)
    base = rng.getrandbits(64)
    prints = {base}
    while len(prints) < 300:
        p = base
        for b in rng.sample(range(64), rng.choice((1, 2, 3, 9))):
            p ^= 1 << b
        prints.add(p)
    prints |= {rng.getrandbits(64) for _ in range(200)}
    prints = sorted(prints)
    rows = [(i, p - (p >> 63 << 64)) for i, p in enumerate(prints)]
    links = [tuple(r) for r in fingerprint_links(spark.createDataFrame(rows, "node long, print long")).collect()]
    group = list(range(len(prints)))
    while True:
        before = list(group)
        for a, b in links:
            assert (a != b)
            group[a] = group[b] = min(group[a], group[b])
        if group == before:
            break
    assert group == groups_of(list(range(len(prints))), prints, 4)


def test_missing_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "lone text here"), (None, "a b c"), (4, "a b c")], "doc_id long, text string")
    assert sorted(((r[0] or -1, r[2]) for r in near_duplicates(docs).collect()), key=str) == [(-1, 4), (-1, None), (4, 4)]
    assert one_of_each_group(docs).count() == 3
    assert near_duplicates(docs.limit(0)).count() == 0
