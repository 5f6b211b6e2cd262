"""Text measures against plain counts, and verdicts on hosts."""

import random
import re

from cinelake.llm.quality import measure, with_quality


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(line in lines[:i] for i, line in enumerate(lines)), len(repeated), len(lines))


def test_measures_match_plain_counts():
    rng = random.Random(1)
    texts = [None, "", " \n\t", "a b c d e", "a b c d e a b c d e", "é a|b #\n#\n #\n#", "x " * 30, "\u00a0 a\u2003b \x0b c\x1fd"]
    texts += ["".join(rng.choice(["a ", "b ", "c\n", "dé ", "# "]) for _ in range(n)) for n in range(0, 120, 3)]
    for text in texts:
        assert measure(text) == plain_measures(text), repr(text)


def test_bad_hosts_take_their_documents_along(spark):
    rng = random.Random(2)
    good = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(40)) for _ in range(300)]
    rows = [(i, t, f"site{i % 10}", "x") for i, t in enumerate(good)]
    rows += [(1000 + i, "buy now " * 30, "farm", "x") for i in range(100)] + [(2000, good[0], "farm", "x")]
    rows += [(3000, "too short", "tiny", "x"), (3001, good[1], "tiny", "x"), (3002, good[2], None, "x"), (None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, judged_host string")
    out = with_quality(docs)
    assert out.columns == [*docs.columns, "quality"]
    kept = {r["doc_id"]: r["quality"]["kept"] for r in out.collect()}
    assert len(kept) == len(rows)
    assert all(kept[i] for i in (*range(300), 3001, 3002))
    assert not any(kept[i] for i in (*range(1000, 1100), 2000, 3000, None))


def test_repeated_lines_count_against_the_host(spark):
    rows = [(" ".join(f"w{i}x{k}" for k in range(20)), "good") for i in range(50)]
    rows += [("\n".join(f"own{i} w{k} x{k} y{k}\nsame" for k in range(20)), "repeats") for i in range(50)]
    out = with_quality(spark.createDataFrame(rows, "text string, source string")).select("source", "quality.host_fail_rate")
    rates = {r["source"]: r["host_fail_rate"] for r in out.collect()}
    assert rates["good"] < 0.5 < rates["repeats"]


def test_empty_table(spark):
    assert with_quality(spark.createDataFrame([], "text string, source string")).count() == 0
