"""Hard negatives for contrastive training: near rows of another label.

For an anchor and each of its nearest rows of the same label, the positives, the
nearest rows of other labels count whose score is close below the positive's.

Rows are dealt out in blocks, and each block has an inverted multi-index: the two
halves of the vectors have a codebook each, and a pair of codes is a cell. A search
visits the cells with a heap, in the order of the highest score that a row of the
cell can have: the halves' scores with the codes, plus what the codes' radii allow.
It ends when no cell left can change the answer, so the rows found are exactly
those that a comparison with all rows would find.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.ranking import top_k_by
from .common import stored

BLOCK_ROWS = 16_384
ANCHOR_ROWS = 16_384    # anchors that a task searches for at most
CODES = 16              # codes of each half
FIT_ROUNDS = 6
FIRST_ROWS = 256        # rows compared at once at first; twice as many each time after
#: Relative error of sums in double precision.
ROUNDING = 1e-9


def _codebook(half: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Centres of the rows by k-means, each row's centre, and how far the farthest row of each lies."""
    centres = half[np.linspace(0, len(half) - 1, min(CODES, len(half))).astype(int)]
    for _ in range(FIT_ROUNDS):
        nearest = np.argmax(half @ centres.T - (centres**2).sum(axis=1) / 2, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, half)
        counts = np.bincount(nearest, minlength=len(centres))[:, None]
        centres = np.where(counts > 0, sums / np.maximum(counts, 1), centres)
    nearest = np.argmax(half @ centres.T - (centres**2).sum(axis=1) / 2, axis=1)
    radii = np.zeros(len(centres))
    np.maximum.at(radii, nearest, np.linalg.norm(half - centres[nearest], axis=1))
    return centres, nearest, radii


class MultiIndex:
    """The cells of a block of vectors."""

    def __init__(self, vectors: np.ndarray):
        self.cut = vectors.shape[1] // 2
        self.halves = [_codebook(half) for half in (vectors[:, :self.cut], vectors[:, self.cut:])]
        (first, a, _), (second, b, _) = self.halves
        cells = a * len(second) + b
        self.rows = np.argsort(cells, kind="stable")
        self.starts = np.searchsorted(cells[self.rows], np.arange(len(first) * len(second) + 1))
        self.reach = ROUNDING * np.linalg.norm(vectors, axis=1).max()

    def visit(self, query: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
        """Rows, cell by cell, and the highest score that any row after them can have."""
        orders, bounds = [], []
        for part, (centres, _, radii) in zip((query[:self.cut], query[self.cut:]), self.halves):
            bound = centres @ part + np.linalg.norm(part) * radii
            orders.append(np.argsort(-bound))
            bounds.append(bound[orders[-1]].tolist())
        (first, second), slack = bounds, self.reach * np.linalg.norm(query)
        starts = self.starts.tolist()
        heap, found, n, enough = [(-first[0] - second[0], 0, 0)], [], 0, FIRST_ROWS
        while heap:
            _, i, j = heappop(heap)
            cell = orders[0][i] * len(second) + orders[1][j]
            if starts[cell] < starts[cell + 1]:
                found.append(self.rows[starts[cell]:starts[cell + 1]])
                n += len(found[-1])
            if i + 1 < len(first):
                heappush(heap, (-first[i + 1] - second[j], i + 1, j))
            if i == 0 and j + 1 < len(second):
                heappush(heap, (-first[0] - second[j + 1], 0, j + 1))
            if found and (n >= enough or not heap):
                yield np.concatenate(found), slack - heap[0][0] if heap else -np.inf
                found, n, enough = [], 0, 2 * enough


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Where the ``k`` highest scores are, ties to smaller ids, with all rows of an equal id."""
    if len(scores) > 8 * k:
        near = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        return near[np.lexsort((ids[near], -scores[near]))[:k]]
    return np.lexsort((ids, -scores))[:k]


def nearest_in_windows(index: MultiIndex, vectors: np.ndarray, ids: np.ndarray, fits: np.ndarray, query: np.ndarray,
                       windows: list[tuple[float, float]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each window ``(least, most)``, the ids and scores of the ``k`` best rows within it where ``fits`` holds."""
    best = [(np.empty(0, ids.dtype), np.empty(0))] * len(windows)
    for rows, most_left in index.visit(query):
        rows = rows[fits[rows]]
        scores = vectors[rows] @ query
        certain = True
        for w, (least, most) in enumerate(windows):
            inside = (scores >= least) & (scores <= most)
            if inside.any():
                got = np.concatenate((best[w][0], ids[rows[inside]])), np.concatenate((best[w][1], scores[inside]))
                kept = _best(*got, k)
                best[w] = got[0][kept], got[1][kept]
            worst = best[w][1][-1] if len(best[w][1]) == k else -np.inf
            certain &= most_left < max(least, worst)
        if certain:
            break
    return best


def _usable(vector: Column) -> Column:
    """Not null or empty, and all components finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & (F.size(vector) > 0), F.lit(False))


def _searched(rows: DataFrame, anchors: DataFrame, sizes: tuple[int, int],
              search: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``search`` on every block of rows with every set of anchors."""
    blocks, sets = sizes
    places = {"block": F.pmod(F.xxhash64("vec_id", "vector"), F.lit(blocks)),
              "set": F.pmod(F.xxhash64("vector", "vec_id"), F.lit(sets))}

    def every(name: str, count: int) -> dict[str, Column]:
        return places | {name: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))}

    key = ["dim", "block", "set"]
    # Both sides come from one table. Under new aliases, Spark tells their columns apart.
    anchors = anchors.select(*(F.col(c).alias(c) for c in anchors.columns))
    return (rows.withColumns(every("set", sets)).groupBy(*key)
            .cogroup(anchors.withColumns(every("block", blocks)).groupBy(*key)).applyInArrow(search, schema))


def _matrix(table: pa.Table) -> np.ndarray:
    vectors = table["vector"].combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(table), -1)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   least_percent: int = 80, most_percent: int = 100, vec_id: str = "vec_id",
                   embedding: str = "embedding", label: str = "label", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    The score is the inner product in double precision; ties go to smaller ids. An
    anchor's positives are the nearest rows of its label. A positive's negatives are
    the nearest rows of other labels whose score is from ``least_percent`` to
    ``most_percent`` of the positive's, both included. Where fewer rows qualify, all
    of them are returned; a positive without any gives no row.

    Rows without an id or label, and vectors that are null, empty or hold a null or
    non-finite component, take no part. Only vectors of equal length are compared.
    Rows equal in id, label and vector count once; of rows that share only an id, each
    counts, and none is the other's positive or negative.
    """
    rows = stored(vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(label).alias("label"),
                                 F.col(embedding).cast("array<double>").alias("vector"), is_anchor.alias("asks"))
                  .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & _usable(F.col("vector")))
                  .dropDuplicates(["vec_id", "label", "vector"])
                  .withColumns({"dim": F.size("vector"), "row": F.xxhash64("label", "vector")}), "vectors")
    n = rows.agg(F.count(F.lit(1)).alias("rows"), F.count_if("asks").alias("anchors")).first()
    sizes = n["rows"] // block_rows + 1, n["anchors"] // ANCHOR_ROWS + 1
    anchors = rows.where("asks")
    others = rows.drop("asks", "row")

    def searcher(k: int, same_label: bool) -> Callable[[pa.Table, pa.Table], pa.Table]:
        def search(block: pa.Table, asking: pa.Table) -> pa.Table:
            found = []
            if len(block) and len(asking):
                data, ids = _matrix(block), block["vec_id"].to_numpy()
                labels, codes = np.unique(block["label"].to_numpy(zero_copy_only=False), return_inverse=True)
                index, places = MultiIndex(data), {x: i for i, x in enumerate(labels.tolist())}
                given = (asking["positives"].to_pylist() if "positives" in asking.column_names
                         else [[{"id": None, "score": None}]] * len(asking))
                for anchor, row, name, query, near in zip(asking["vec_id"].to_pylist(), asking["row"].to_pylist(),
                                                          asking["label"].to_pylist(), _matrix(asking), given):
                    fits = ((codes == places.get(name, -1)) == same_label) & (ids != anchor)
                    windows = [(-np.inf, np.inf) if p["score"] is None else
                               (least_percent * p["score"] / 100, most_percent * p["score"] / 100) for p in near]
                    for p, (got, scores) in zip(near, nearest_in_windows(index, data, ids, fits, query, windows, k)):
                        found += [(anchor, row, p["id"], p["score"], i, s) for i, s in zip(got.tolist(), scores.tolist())]
            columns = list(zip(*found)) or [[]] * 6
            return pa.table(dict(zip(FOUND, map(pa.array, columns, FOUND.values()))))

        return search

    schema = "anchor_id long, row long, positive_id long, positive_score double, vec_id long, score double"
    order = [F.desc("score"), F.asc("vec_id")]
    near = top_k_by(_searched(others, anchors, sizes, searcher(positives, True), schema), ["anchor_id", "row"],
                    order, positives)
    known = stored(near.groupBy(F.col("anchor_id").alias("vec_id"), "row")
                   .agg(F.collect_list(F.struct(F.col("vec_id").alias("id"), "score")).alias("positives")), "positives")
    hard = _searched(others, anchors.join(known, ["vec_id", "row"]), sizes, searcher(negatives, False), schema)
    return (top_k_by(hard, ["anchor_id", "row", "positive_id", "positive_score"], order, negatives, "rank")
            .select("anchor_id", "positive_id", F.col("rank").cast("int"), F.col("vec_id").alias("negative_id"),
                    "positive_score", F.col("score").alias("negative_score")))


FOUND = {"anchor_id": pa.int64(), "row": pa.int64(), "positive_id": pa.int64(), "positive_score": pa.float64(),
         "vec_id": pa.int64(), "score": pa.float64()}
