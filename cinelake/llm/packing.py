"""Best-fit packing of documents into training sequences of several lengths.

Documents, longest first, go into the open sequence that they fill best. Where
none has room, a new one is opened in the permitted length that costs least for
each token it can expect to hold. At the end every sequence is cut down to the
cheapest permitted length that holds its contents. A document longer than the
longest sequence fills as many of those as it can; its rest is packed like others.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.lake import read_table
from .common import stored
from .tokens import read_tokenizer, with_token_counts

LENGTHS = (512, 1024, 2048, 4096)
TASK_TOKENS = 20_000_000
TASK_DOCS = 500_000

RESULT = ("doc_id long, n_tokens long, piece int, piece_start long, piece_tokens int, "
          "sequence_id long, sequence_length int, position int")


def sequence_cost(length: int) -> float:
    """Work of training on a padded sequence: linear layers, attention and a fixed share."""
    return length * (1 + length / 32768) + 64


def pack(sizes: Sequence[int], lengths: Sequence[int] = LENGTHS,
         cost: Callable[[int], float] = sequence_cost) -> tuple[list[int], list[int], list[int]]:
    """Bin and position of each piece, and the length of each bin.

    ``sizes`` are positive and at most ``max(lengths)``. Equal pieces are taken
    in their order, so equal input gives an equal packing.
    """
    lengths = sorted(set(lengths))
    costs = [cost(n) for n in lengths]
    by_room: list[list[int]] = [[] for _ in range(lengths[-1] + 1)]
    rooms = 0  # bit r is set while a bin has room r
    bins, positions, filled = [0] * len(sizes), [0] * len(sizes), []
    left = sum(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size = sizes[i]
        if fits := rooms >> size:
            room = size + (fits & -fits).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            k = min(range(bisect_left(lengths, size), len(lengths)), key=lambda k: costs[k] / min(lengths[k], left))
            room, b = lengths[k], len(filled)
            filled.append(0)
        bins[i], positions[i] = b, filled[b]
        filled[b] += size
        left -= size
        if room > size:
            by_room[room - size].append(b)
            rooms |= 1 << (room - size)
    cheapest = [min(range(k, len(lengths)), key=costs.__getitem__) for k in range(len(lengths))]
    return bins, positions, [lengths[cheapest[bisect_left(lengths, n)]] for n in filled]


def pack_documents(docs: DataFrame, doc_id: str = "doc_id", n_tokens: str = "n_tokens",
                   lengths: Sequence[int] = LENGTHS, task_tokens: int = TASK_TOKENS,
                   task_docs: int = TASK_DOCS) -> DataFrame:
    """One row for each piece of each document: its sequence and its place in it.

    Columns: ``doc_id, n_tokens, piece, piece_start, piece_tokens, sequence_id,
    sequence_length, position``. Documents are dealt out evenly, whatever their
    ids, and each task packs about ``task_tokens`` tokens or ``task_docs`` documents,
    whichever is less, so at most a few sequences of each task are left half empty. A document without tokens (null
    counts as none) has one piece without a sequence. Repeated rows are packed each.
    """
    longest = max(lengths)
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"),
                       F.greatest(F.coalesce(F.col(n_tokens).cast("long"), F.lit(0)), F.lit(0)).alias("n_tokens"))
    tokens, documents = rows.agg(F.coalesce(F.sum("n_tokens"), F.lit(0)), F.count(F.lit(1))).first()

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"doc_id": [], "n_tokens": []}, dtype="Int64"), *batches])
        pieces = [(d, n, k, k * longest, min(longest, n - k * longest))
                  for d, n in zip(rows["doc_id"].tolist(), rows["n_tokens"].tolist())
                  for k in range(max(1, -(-n // longest)))]
        full = [p for p in pieces if p[4]]
        bins, positions, sizes = pack([p[4] for p in full], lengths)
        base = TaskContext.get().partitionId() << 32
        out = [(*p, base + b, sizes[b], at) for p, b, at in zip(full, bins, positions)]
        out += [(*p, None, None, None) for p in pieces if not p[4]]
        names = [x.split()[0] for x in RESULT.split(", ")]
        yield pd.DataFrame(out, columns=names).astype({n: "Int64" for n in names})

    return rows.repartition(max(tokens // task_tokens, documents // task_docs) + 1).mapInPandas(packed, RESULT)


def count_words(docs: DataFrame, text: str = "text", out: str = "n_tokens") -> DataFrame:
    """``docs`` and the number of words that white space separates in ``text``."""
    return docs.withColumn(out, F.regexp_count(F.col(text), F.lit(r"\S+")))


def pack_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", tokenizer_file: str | None = None) -> DataFrame:
    """``pack_documents`` by the tokens of each text, which are counted once."""
    counted = with_token_counts(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")),
                                read_tokenizer(tokenizer_file)).select("doc_id", "n_tokens")
    return pack_documents(stored(counted, "token-counts"))


def packing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document packed into sequences, measured in tokens."""
    return pack_texts(read_table(spark, folder, "documents", ["doc_id", "text"]))
