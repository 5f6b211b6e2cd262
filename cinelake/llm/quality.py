"""Quality rules for documents, with a verdict on each host.

Every text is measured once, and a host (a site or feed) is judged by the share
of its documents that break a rule. Hosts differ in size by orders of magnitude,
so the raw share is shrunk towards the share usual among hosts: a beta prior is
fitted to all hosts' shares by their mean and variance, and a host of two bad
documents is not condemned like one of two million.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.lake import read_table
from .common import free_name, stored

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\v\f\r"
WINDOW_WORDS = 5

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MAX_SYMBOL_PERCENT = 10
MAX_DUP_LINE_PERCENT = 30
MAX_HOST_RATE = 0.5


def repeated_words(words: list[bytes]) -> int:
    """How many words stand in a five-word window that the text holds twice or more."""
    n = len(words) - WINDOW_WORDS + 1
    if n < 2:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    windows = [joined[a:b] for a, b in zip(starts.tolist(), ends[WINDOW_WORDS - 1:].tolist())]
    if len(set(windows)) == n:
        return 0
    counts = Counter(windows)
    found = np.fromiter((counts[w] > 1 for w in windows), np.int64, n)
    covered = np.zeros(len(words) + 1, np.int64)
    covered[:n] += found
    covered[WINDOW_WORDS:] -= found[:len(words) + 1 - WINDOW_WORDS]
    return int((np.cumsum(covered[:-1]) > 0).sum())


def measure(text: str | None) -> tuple[int, int, int, int, int, int]:
    """Words, code points in words, symbols, repeated lines, repeated words and lines of one text."""
    if not text:
        return 0, 0, 0, 0, 0, 0
    words = text.encode("utf-8", "surrogatepass").split()
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return (len(words), len(text) - sum(map(text.count, WHITE_SPACE)),
            sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated_words(words), len(lines))


def text_measures(text: Column) -> Column:
    """The measures of a text column as a struct. All are zero for null."""
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]

    @F.pandas_udf(", ".join(f"{n} long" for n in names))
    def measured(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([measure(t) for t in texts], columns=names)

    return measured(text)


def _base_failed(m: Column) -> Column:
    return ((m["n_words"] < F.lit(MIN_WORDS))
            | (m["n_repeat_words"] * 100 > m["n_words"] * MAX_REPEAT_PERCENT))


def _any_failed(m: Column) -> Column:
    return (_base_failed(m) | (m["n_symbols"] * 100 > m["n_words"] * MAX_SYMBOL_PERCENT)
            | (m["n_dup_lines"] * 100 > m["n_lines"] * MAX_DUP_LINE_PERCENT))


def host_verdicts(failures: DataFrame, max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """``host, n_docs, n_failed, fail_rate, host_failed`` from rows of ``host, failed``.

    ``fail_rate`` is the share of failed rows shrunk by the fitted beta prior.
    Rows without a host take no part.
    """
    hosts = stored(failures.where(F.col("host").isNotNull()).groupBy("host").agg(
        F.count(F.lit(1)).alias("n_docs"), F.sum(F.col("failed").cast("long")).alias("n_failed")), "hosts")
    rate = F.col("n_failed") / F.col("n_docs")
    fit = hosts.agg(F.avg(rate).alias("mean"), F.var_pop(rate).alias("var")).first()
    mean = min(max(fit["mean"] or 0.0, 0.001), 0.999)
    strength = min(max(mean * (1 - mean) / max(fit["var"] or 0.0, 1e-6) - 1, 2.0), 1000.0)
    shrunk = (F.col("n_failed") + F.lit(mean * strength)) / (F.col("n_docs") + F.lit(strength))
    return hosts.withColumn("fail_rate", shrunk).withColumn("host_failed", shrunk > F.lit(max_rate))


def with_quality(docs: DataFrame, text: str = "text", host: str = "source",
                 out: str = "quality", max_host_rate: float = MAX_HOST_RATE) -> DataFrame:
    """``docs`` and one struct column ``out`` with measures and verdicts, a row for every row.

    Fields: ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, host_fail_rate, kept``. A null or empty text has no words and
    fails; a row without a host is judged by its own text alone; repeated rows
    count as often as they occur. ``out`` must not be a column of ``docs``.
    """
    failures = docs.select(F.col(host).alias("host"), text_measures(F.col(text)).alias("m")) \
                   .select("host", _any_failed(F.col("m")).alias("failed"))
    key, rate, bad = (free_name(docs, n) for n in ("judged_host", "judged_rate", "judged_bad"))
    hosts = host_verdicts(failures, max_host_rate).select(
        F.col("host").alias(key), F.col("fail_rate").alias(rate), F.col("host_failed").alias(bad))
    m = F.col(out)
    judged = docs.withColumn(out, text_measures(F.col(text))).join(hosts, F.col(host) == F.col(key), "left")
    return judged.withColumn(out, F.struct(
        *(m[n].alias(n) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        _base_failed(m).alias("base_failed"), F.col(rate).alias("host_fail_rate"),
        (~_base_failed(m) & ~F.coalesce(F.col(bad), F.lit(False))).alias("kept"))).drop(key, rate, bad)


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text", "source"])
    return with_quality(docs).select("doc_id", "quality.*")
