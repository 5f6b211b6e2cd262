"""Document fingerprints that estimate how alike texts are, and merge across parts.

A fingerprint is the bottom-k sketch of a text: the ``size`` smallest hashes of its
distinct word shingles, ascending. The sketch of a union is made from the sketches of
its parts, so sources, shards or days are compared without their texts. Where a text
has fewer shingles than that, all estimates are exact.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.ranking import top_k_by
from .common import free_name

SIZE = 128
SHINGLE_WORDS = 5
HASHES = float(1 << 63)     # hashes are below this
#: Odd factors that make a shingle's hash depend on the order of its words.
FACTORS = np.random.default_rng(11).integers(1 << 63, size=64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def sketch(text: str | None, size: int = SIZE, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """The fingerprint of one text. Words end at white space, and letter case makes no difference.

    A text of fewer words is one shingle; one without words has an empty fingerprint.
    """
    words = text.lower().split() if text else []
    if not words:
        return np.empty(0, np.int64)
    digests = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    n = max(len(words) - shingle_words + 1, 1)
    mixed = np.zeros(n, np.uint64)
    for at in range(min(shingle_words, len(words))):
        mixed += digests[at:at + n] * FACTORS[at]
    mixed ^= mixed >> np.uint64(31)
    mixed *= FACTORS[-1]
    mixed ^= mixed >> np.uint64(29)
    if n > 8 * size:    # Repeated shingles take places too, so this may leave too few.
        least = np.partition(mixed, 4 * size)[:4 * size]
        found = np.unique(least >> np.uint64(1))
        if len(found) >= size:
            return found[:size].view(np.int64)
    return np.unique(mixed >> np.uint64(1))[:size].view(np.int64)


def with_fingerprints(docs: DataFrame, columns: Mapping[str, str], size: int = SIZE,
                      shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` and, for each ``{out: text}`` of ``columns``, the text's fingerprint as an array of longs.

    A null text has an empty fingerprint. A column named like an ``out`` is replaced; all
    others stay as they are. A text that the row before had too is not read again.
    """

    @F.pandas_udf("array<array<long>>")
    def sketches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        recent = lru_cache(2 * len(columns))(lambda text: sketch(text, size, shingle_words))
        for rows in batches:
            yield pd.Series([[recent(text) for text in row] for row in rows], dtype="object")

    found = free_name(docs, "found")
    return (docs.withColumn(found, sketches(F.array(*map(F.col, columns.values()))))
            .withColumns({out: F.col(found)[n] for n, out in enumerate(columns)}).drop(found))


def union(a: Column, b: Column, size: int = SIZE) -> Column:
    """The fingerprint of two texts together."""
    return F.slice(F.array_sort(F.array_union(a, b)), 1, size)


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """About how many distinct shingles there are."""
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) * HASHES / F.array_max(a))


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """About the share of all shingles of two texts that both have; 1 if neither has any."""
    both = F.size(F.array_intersect(union(a, b, size), F.array_intersect(a, b)))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(both / F.size(union(a, b, size)))


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """About the share of the first text's shingles that the second has too; 1 if it has none."""
    shared = resemblance(a, b, size) * distinct_shingles(union(a, b, size), size)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(shared / distinct_shingles(a, size), F.lit(1.0)))


def merged(fingerprints: DataFrame, keys: Sequence[str], fingerprint: str = "fingerprint",
           size: int = SIZE) -> DataFrame:
    """One fingerprint for each value of ``keys``, of all its texts together.

    Tasks pass on only the smallest hashes of each key, so a key that most
    documents share takes no more room than another.
    """
    hashes = fingerprints.select(*keys, F.explode_outer(fingerprint).alias("_hash")).distinct()
    least = top_k_by(hashes, keys, [F.asc_nulls_last("_hash")], size, "_pos")
    return least.groupBy(*keys).agg(F.sort_array(F.collect_list("_hash")).alias(fingerprint))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as hex digits, 16 for each hash."""
    return F.array_join(F.transform(fingerprint, lambda h: F.lpad(F.hex(h), 16, "0")), "")
