"""A manifest of a table as a Merkle tree, with a proof for every row.

Rows are leaves of one tree for each group, and the groups' roots are the leaves
of a last tree, whose root stands for the whole table. A proof holds the digests
that lead from a leaf to that root, so one row can be checked without the others.

The trees are built by time-forward processing. Nodes are labelled level by level,
and a priority queue ordered by label carries each digest forward to the parent,
which is complete when its label comes up. A sweep back in reverse order then
hands each node's proof to its children. A task does this for a block of leaves;
the blocks' digests are the leaves of the next round. Between rounds the shuffle
is the queue: it sorts the digests by label and spills to disk.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from hashlib import sha256
from heapq import heapify, heappop, heappush

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import stored

BLOCK_LEVELS = 12       # levels that one task builds, over 4096 leaves

#: A step of a proof: the sibling's side and digest, or nothing where a node is the only child.
LEFT, RIGHT, ALONE = "<", ">", ""


def joined_digest(*fields: Column) -> Column:
    """SHA-256, in hex, of all fields, each with its length in bytes, so that no two rows read alike."""
    def marked(field: Column) -> Column:
        value = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(marked, fields)), 256)


def parents(digests: Sequence[str], levels: int) -> tuple[str, dict[int, list]]:
    """The top of a tree of ``levels`` levels over the leaves, and each node's children by label.

    A label is a node's level followed by its place in the level, in ``levels`` bits.
    """
    if not levels:
        return digests[0], {}
    # Messages: the label of the node they are for, that of the sender, and its digest.
    queue = [(1 << levels | place >> 1, place, digest) for place, digest in enumerate(digests)]
    heapify(queue)
    children = {}
    while True:
        node = queue[0][0]
        got = children[node] = []
        while queue and queue[0][0] == node:
            got.append(heappop(queue)[1:])
        digest = sha256("".join(d for _, d in got).encode()).hexdigest()
        level, place = node >> levels, node & (1 << levels) - 1
        if level == levels:
            return digest, children
        heappush(queue, (level + 1 << levels | place >> 1, node, digest))


def proofs(children: dict[int, list], above: Sequence[str]) -> dict[int, tuple[str, ...]]:
    """Each leaf's proof, from its sibling up, where ``above`` is the top's."""
    if not children:
        return {0: tuple(above)}
    found = {max(children): tuple(above)}
    for node in reversed(children):
        rest, got = found.pop(node), children[node]
        for child, _ in got:
            others = [(LEFT if sender < child else RIGHT) + digest for sender, digest in got if sender != child]
            found[child] = (others[0] if others else ALONE, *rest)
    return found


def _placed(leaves: DataFrame, order: Sequence[str]) -> DataFrame:
    """``leaves`` with ``place``, their place in their tree from 0, and the tree's ``height``.

    The rows are sorted in ranges, counted in each, and numbered from the counts, so
    a tree with most of the rows is numbered by many tasks.
    """
    ranged = stored(leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                    .withColumns({"range": F.spark_partition_id(), "row": F.monotonically_increasing_id()}), "leaves")
    tree = Window.partitionBy("tree")
    before = tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    counts = (ranged.groupBy("tree", "range").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
              .withColumns({"offset": F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first"),
                            "height": F.length(F.regexp_replace(F.bin(F.sum("n").over(tree) - 1), "^0", ""))}))
    return (ranged.join(counts.select("tree", "range", "offset", "height"), ["tree", "range"])
            .withColumn("place", F.col("row") + F.col("offset")).drop("range", "row", "offset"))


def _in_order(block: pa.Table, done: int, most: int) -> tuple[pa.Table, int]:
    """The rows of a block by place, and the number of levels to build over them."""
    return block.sort_by("place"), max(min(block["height"][0].as_py() - done, most), 0)


def _rounds(leaves: DataFrame, size: int) -> list[DataFrame]:
    """The leaves, then the tops of their blocks, and so on until each tree has one node."""
    def top(done: int) -> Callable[[pa.Table], pa.Table]:
        def build(block: pa.Table) -> pa.Table:
            rows, levels = _in_order(block, done, size)
            digest, _ = parents(rows["digest"].to_pylist(), levels)
            return pa.table({"tree": rows["tree"][:1], "place": pc.shift_right(rows["place"][:1], size),
                             "digest": [digest], "height": rows["height"][:1]})

        return build

    height = leaves.agg(F.max("height")).first()[0] or 0
    rounds = [leaves]
    for done in range(0, height, size):
        nodes = rounds[-1].select("tree", "place", "digest", "height")
        rounds.append(stored(nodes.groupBy("tree", F.shiftright("place", size))
                             .applyInArrow(top(done), "tree string, place long, digest string, height int"), "nodes"))
    return rounds


def _proved(rounds: list[DataFrame], tops: DataFrame, size: int) -> DataFrame:
    """The rows of the first round with ``proof`` and the other columns of their tree's row in ``tops``.

    ``tops`` has ``tree``, ``place`` (0) and ``proof``, which leads on from the tree's root.
    """
    passed = [c for c in tops.columns if c not in ("tree", "place", "proof")]

    def hand_down(names: list[str], done: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
        def prove(block: pa.Table, above: pa.Table) -> pa.Table:
            rows, levels = _in_order(block, done, size)
            _, children = parents(rows["digest"].to_pylist(), levels)
            found = proofs(children, above["proof"][0].as_py())
            out = rows.select(names).append_column(
                "proof", pa.array([found[i] for i in range(len(rows))], pa.list_(pa.string())))
            for c in passed:
                out = out.append_column(c, pa.array([above[c][0].as_py()] * len(rows), above[c].type))
            return out

        return prove

    for n in reversed(range(len(rounds) - 1)):
        rows = rounds[n]
        names = [c for c in rows.columns if n == 0 or c in ("tree", "place")]
        schema = T.StructType([*rows.select(*names).schema, T.StructField("proof", T.ArrayType(T.StringType())),
                               *tops.select(*passed).schema])
        tops = (rows.groupBy("tree", F.shiftright("place", size))
                .cogroup(tops.groupBy("tree", "place")).applyInArrow(hand_down(names, n * size), schema))
    return tops if len(rounds) > 1 else rounds[0].join(tops.drop("place"), "tree")


def with_proofs(leaves: DataFrame, digest: str, group: str, order: Sequence[str],
                block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """``leaves`` with ``subroot``, ``root`` and ``proof``, which ``folded`` follows to the root.

    ``digest`` names the column with each leaf's digest in hex. The rows of each ``group``
    form a tree, in ``order`` with nulls first; the roots follow each other by group, null
    first, then by bytes. Two neighbours become the digest of both texts, and a last one
    without a neighbour becomes its own digest's digest. A group of one row has that row's
    digest as its root. Rows equal in ``order`` follow by digest; repeated rows are leaves
    of their own. An empty table gives none. ``leaves`` may have any other columns, but
    none with the names of the three new ones.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))
    rows = leaves.select(tree.alias("tree"), F.col(digest).alias("digest"), F.struct("*").alias("leaf"))
    trees = _rounds(_placed(rows, [*(f"leaf.`{c}`" for c in order), "digest"]), block_levels)
    subroots = trees[-1].select(F.lit("").alias("tree"), F.col("tree").alias("of"), "digest")
    last = _rounds(_placed(subroots, ["of"]), block_levels)
    root = last[-1].select("tree", F.lit(0).cast("long").alias("place"), F.array().cast("array<string>").alias("proof"),
                           F.col("digest").alias("root"))
    tops = _proved(last, root, block_levels).select(
        F.col("of").alias("tree"), F.lit(0).cast("long").alias("place"), "proof", "root", F.col("digest").alias("subroot"))
    return _proved(trees, stored(tops, "roots"), block_levels).select("leaf.*", "subroot", "root", "proof")


def siblings(proof: Column) -> Column:
    """The digests of a proof, without their sides and joined, from the leaf's sibling up."""
    return F.array_join(F.transform(proof, lambda step: F.substring(step, 2, 64)), "")


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest and its proof lead to. An unchanged leaf leads to the manifest's."""
    def up(digest: Column, step: Column) -> Column:
        other = F.substring(step, 2, 64)
        return F.sha2(F.when(step.startswith(LEFT), F.concat(other, digest)).otherwise(F.concat(digest, other)), 256)

    return F.aggregate(proof, leaf, up)
