"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint takes the majority of each bit over the hashes of its
word shingles, so texts that share most shingles differ in few bits. Documents
whose fingerprints differ in at most ``max_bits`` bits are linked, and linked
documents form groups.

Links are found by a self-join of binary tries over the distinct fingerprints:
two nodes are visited together, the bits in which their paths differ add up, and
a pair of nodes is left as soon as they exceed ``max_bits``. To spread the tries
over a cluster, the bits are cut into ``max_bits + 1`` bands. Two linked
fingerprints agree in at least one whole band, so a trie is built for each value
of each band, and no link is lost. A crowded value is dealt out over several
tasks, each of which joins two parts of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from ..sources.lake import read_table
from .common import free_name, stored

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42

PART_ROWS = 20_000      # most fingerprints of one band value that a task joins with as many others
TASK_ROWS = 200_000     # fingerprints that a task takes of small band values
LEAF_PAIRS = 1024       # node pairs of up to so many fingerprint pairs are compared at once
CHUNK_PAIRS = 4_000_000


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit fingerprint of a UTF-8 text; zero for a text without words."""
    words = text.lower().split() if text else []
    if not words:
        return 0
    n = max(len(words) - shingle_words + 1, 1)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[:n].tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 100_000):
        upto = ends[min(shingle_words, len(words)) - 1:][at:at + 100_000].tolist()
        hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in zip(starts[at:at + 100_000], upto)),
                             np.uint64, len(upto))
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def with_fingerprint(docs: DataFrame, text: str = "text", out: str = "fingerprint",
                     shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` and the text's fingerprint as a signed long. A null text counts as empty."""

    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.withColumn(out, fingerprints(F.col(text).cast("binary")))


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers ``starts[i] .. starts[i] + sizes[i] - 1`` for every i, joined."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def _leaf_pairs(prints: np.ndarray, pairs: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Linked positions below node pairs (rows of a_from, a_to, b_from, b_to), chunk by chunk."""
    sizes = (pairs[:, 1] - pairs[:, 0]) * (pairs[:, 3] - pairs[:, 2])
    cuts = np.searchsorted(np.cumsum(sizes), np.arange(CHUNK_PAIRS, sizes.sum(), CHUNK_PAIRS))
    for p in np.split(pairs, np.unique(cuts)):
        wide = p[:, 3] - p[:, 2]
        left = _ranges(p[:, 0], p[:, 1] - p[:, 0])
        each = np.repeat(np.arange(len(p)), p[:, 1] - p[:, 0])
        a, b = np.repeat(left, wide[each]), _ranges(p[each, 2], wide[each])
        near = np.bitwise_count(prints[a] ^ prints[b]) <= max_bits
        yield a[near], b[near]


def _join_tries(prints: np.ndarray, roots: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Linked positions of ``prints`` below each pair of root nodes.

    A node is a range of positions whose fingerprints share their upper bits;
    within a root's range the fingerprints are sorted.
    """
    nodes = np.column_stack([roots, np.zeros(len(roots), np.int64)])
    for bit in range(63, -2, -1):
        nodes = nodes[(nodes[:, 1] > nodes[:, 0]) & (nodes[:, 3] > nodes[:, 2]) & (nodes[:, 4] <= max_bits)]
        small = (nodes[:, 1] - nodes[:, 0]) * (nodes[:, 3] - nodes[:, 2]) <= LEAF_PAIRS
        small |= bit < 0
        if small.any():
            yield from _leaf_pairs(prints, nodes[small, :4], max_bits)
        nodes = nodes[~small]
        if not len(nodes):
            return
        ones = np.concatenate(([0], np.cumsum((prints >> np.uint64(bit)) & np.uint64(1)).astype(np.int64)))
        a0, a1, b0, b1, bits = nodes.T
        am, bm = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])
        other = a0 != b0
        nodes = np.concatenate([np.column_stack(x) for x in (
            (a0, am, b0, bm, bits), (am, a1, bm, b1, bits), (a0, am, bm, b1, bits + 1),
            (am[other], a1[other], b0[other], bm[other], bits[other] + 1))])


def _roots_of(parent: np.ndarray) -> np.ndarray:
    while (parent != (up := parent[parent])).any():
        parent = up
    return parent


def _forest(n: int, links: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of n positions the smallest one that links reach from it."""
    parent = np.arange(n)
    for a, b in links:
        while True:
            ra, rb = parent[a], parent[b]
            apart = ra != rb
            if not apart.any():
                break
            a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
            parent[np.maximum(ra, rb)] = np.minimum(ra, rb)
            parent = _roots_of(parent)
    return parent


def _links(max_bits: int):
    def links(rows: pd.DataFrame) -> pd.DataFrame:
        """A spanning forest of the links among one task's fingerprints."""
        rows = rows.assign(bits=rows["print"].to_numpy().view(np.uint64))
        rows = rows.sort_values(["band", "value", "low", "high", "part", "bits"], ignore_index=True)
        key = rows[["band", "value", "low", "high", "part"]].to_numpy()
        starts = np.flatnonzero(np.concatenate(([True], (key[1:] != key[:-1]).any(axis=1))))
        ends = np.append(starts[1:], len(rows))
        key = key[starts]
        alone = key[:, 2] == key[:, 3]
        first = np.flatnonzero(~alone[:-1] & (key[:-1, :4] == key[1:, :4]).all(axis=1))
        own = np.flatnonzero(alone)
        roots = np.column_stack([np.concatenate(x) for x in (
            (starts[own], starts[first]), (ends[own], ends[first]),
            (starts[own], starts[first + 1]), (ends[own], ends[first + 1]))])
        parent = _forest(len(rows), _join_tries(rows["bits"].to_numpy(), roots, max_bits))
        ids = rows["node"].to_numpy()
        moved = parent != np.arange(len(rows))
        return pd.DataFrame({"src": ids[moved], "dst": ids[parent[moved]]})

    return links


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``src, dst``: edges that connect all ``node``s whose ``print``s differ in few bits.

    ``prints`` has distinct fingerprints. The edges span the same groups as all
    links do, but are fewer than ``max_bits + 1`` for each fingerprint and task,
    however many copies lie close together.
    """
    edges = np.linspace(0, 64, max_bits + 2).astype(int).tolist()
    bands = F.array(*(F.struct(F.lit(k).cast("long").alias("band"),
                               F.shiftrightunsigned("print", a).bitwiseAND(F.lit((1 << (b - a)) - 1)).alias("value"))
                      for k, (a, b) in enumerate(zip(edges, edges[1:]))))
    banded = prints.select("node", "print", F.explode(bands).alias("b")).select("node", "print", "b.*")
    crowded = (banded.groupBy("band", "value").count().where(F.col("count") > PART_ROWS)
               .select("band", "value", F.ceil(F.col("count") / PART_ROWS).alias("parts")))
    parts = F.coalesce("parts", F.lit(1).cast("long"))
    dealt = (banded.join(crowded, ["band", "value"], "left")
             .withColumn("part", F.pmod(F.xxhash64("print"), parts))
             .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
             .withColumn("low", F.least("part", "with")).withColumn("high", F.greatest("part", "with"))
             .drop("with", "parts"))
    tasks = prints.count() * (max_bits + 1) // TASK_ROWS + 1
    spread = F.when(F.col("low") == F.col("high"), F.pmod(F.xxhash64("band", "value", "low"), F.lit(tasks)))
    return (dealt.withColumn("task", F.coalesce(spread, F.xxhash64("band", "value", "low", "high")))
            .groupBy("task").applyInPandas(_links(max_bits), "src long, dst long"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id``: a row for every row of ``docs``.

    ``component_id`` is the smallest id that links reach. Texts without words
    share fingerprint zero and are linked like any others. Rows that repeat an id
    each keep their own fingerprint and are linked; rows without an id are never a
    group's smallest, and have no group if only such rows have their fingerprint.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    each = stored(with_fingerprint(docs, out="print", shingle_words=shingle_words).select("doc_id", "print"),
                  "fingerprints")
    prints = stored(each.groupBy("print").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    # A repeated id may stand for several fingerprints, which its rows then link.
    groups = connected_components(fingerprint_links(prints.where(F.col("node").isNotNull()), max_bits))
    known = (prints.join(groups, "node", "left")
             .select("print", F.coalesce("component", "node").alias("component_id")))
    return each.join(known, "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of their group, with all columns.

    Of rows that repeat one id, one stays. Rows without an id all stay.
    """
    groups = near_duplicates(docs, doc_id, text, shingle_words, max_bits)
    key = free_name(docs, "kept_id")
    heads = groups.select(F.col("component_id").alias(key)).where(F.col(key).isNotNull()).distinct()
    named = docs.join(heads, F.col(doc_id) == F.col(key), "left_semi").dropDuplicates([doc_id])
    return named.unionByName(docs.where(F.col(doc_id).isNull()))


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, folder, "documents", ["doc_id", "text"]))
