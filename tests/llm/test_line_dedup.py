"""Removal of shared passages, against a plain search for repeated windows."""

import random

from cinelake.llm.line_dedup import without_repeated_lines


def plain(rows):
    """``{row: text}`` with every window of three full lines but its first occurrence cut."""
    keys = sorted({(i is not None, i or 0, t) for i, t in rows if t is not None}, key=lambda k: k[:2])
    seen, cut = {}, {}
    for key in keys:
        lines = key[2].split("\n")
        full = [n for n, line in enumerate(lines) if line.strip(" \t\n\v\f\r")]
        for k in range(len(full) - 2):
            window = tuple(lines[n] for n in full[k:k + 3])
            if window in seen:
                cut.setdefault(key, set()).update(full[k:k + 3])
            seen.setdefault(window, key)
    return [None if t is None else "\n".join(
        line for n, line in enumerate(t.split("\n")) if n not in cut.get((i is not None, i or 0, t), ())) for i, t in rows]


def deduped(spark, rows):
    docs = spark.createDataFrame([(n, *r, "x") for n, r in enumerate(rows)],
                                 "n int, doc_id long, text string, cut_lines string")
    out = without_repeated_lines(docs).orderBy("n")
    assert out.columns == [*docs.columns, "removed_lines"]
    return [r["text"] for r in out.collect()]


def test_matches_a_plain_search(spark):
    rng = random.Random(3)
    passages = [[f"line {rng.randrange(10**6)}" for _ in range(rng.choice((3, 4, 7)))] for _ in range(4)]
    rows = []
    for i in range(60):
        lines = [f"own {rng.randrange(10**6)}" for _ in range(rng.randrange(6))]
        for p in rng.sample(passages, rng.randrange(3)):
            lines += p + rng.choice(([], [""], ["  "], ["own"]))
        rows.append((i, "\n".join(lines)))
    assert deduped(spark, rows) == plain(rows)
    assert sum(map(len, plain(rows)[1:])) < sum(len(t) for _, t in rows[1:])


def test_repeats_within_a_text_and_odd_rows(spark):
    a = "1\n2\n3"
    rows = [(5, "x\n" * 6), (6, None), (7, ""), (8, a), (8, a), (9, a + "\n"), (10, "1\n2"), (None, "q\nr\ns"), (11, "q\nr\ns")]
    got = deduped(spark, rows)
    assert got == ["x\n", None, "", a, a, "", "1\n2", "q\nr\ns", ""]


def test_empty_table(spark):
    assert deduped(spark, []) == []


def test_long_passages_of_one_or_two_lines_go(spark):
    def words(name, n):
        return " ".join(f"{name}{i}" for i in range(n)) + "."

    a, b, c = words("a", 30), words("b", 30), words("c", 60)
    chinese = "".join(chr(0x4E00 + i) for i in range(60)) + "。"
    rows = [(1, f"Own one. {a} {b} Mr. J. K. Row."), (2, f"Own two. {a} {b} Rest."), (3, f"{a}\n{b}\nlast"), (4, a),
            (5, c), (6, c), (7, f"top\n\n{c}\nMr. J. K. Row."), (8, chinese), (9, f"{chinese}own")]
    got = deduped(spark, rows)
    assert got == [rows[0][1], "Own two. Rest.", "last", a, c, "", "top\n\nMr. J. K. Row.", chinese, "own"]
