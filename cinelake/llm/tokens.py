"""Byte-pair encoding with a compiled lexicon.

The whole words of a tokenizer's vocabulary are the ones that were frequent in
the text it was made from. They are compiled, with the ids they are encoded to,
into a minimal acyclic automaton in which words share both their beginnings and
their endings. Its arrays go to every executor as one file that all workers of a
machine map into memory. Words that it doesn't have are merged pair by pair.

The tokenizer is read from a ``tokenizers`` JSON file of the kind that lower-cases
text, drops white space and marks the last piece of each word.
"""

from __future__ import annotations

import atexit
import heapq
import json
import os
import pickle
import re
import shutil
import tempfile
import unicodedata
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..sources.lake import read_table

CHUNK_CHARS = 1_000_000
CACHED_WORDS = 500_000
LONG_WORD = 100
DECODED_ROWS = 500

_RARE = re.compile("[^\x00-\u052f]")


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in own else next(others)) for b in range(256)]


def compiled_pattern(pattern: str) -> re.Pattern:
    """A word pattern with its Unicode properties spelt out as ranges, which ``re`` matches faster than ``regex``.

    Characters above U+FFFF are in no property.
    """
    plane = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x10000))))

    def ranges(name: re.Match) -> str:
        return "".join(f"{re.escape(run[0])}-{re.escape(run[-1])}" for run in regex.findall(name[0] + "+", plane))

    def spelt_out(part: re.Match) -> str:
        return re.sub(r"\\p\{\w+\}", ranges, part[0] if part[0][0] == "[" else f"[{part[0]}]")

    return re.compile(re.sub(r"\[[^]]*\]|\\p\{\w+\}", spelt_out, pattern))


class WordSizes(dict):
    """How many ids each word has. The library merges a word when it is first asked for."""

    def __init__(self, model: bytes):
        super().__init__()
        self.model = pickle.loads(model)
        self.letters = dict(enumerate(byte_letters()))

    def __missing__(self, word: str) -> int:
        letters = word.encode("utf-8", "surrogatepass").decode("latin-1").translate(self.letters)
        size = self[word] = len(self.model.tokenize(letters))
        return size


class Lexicon:
    """A minimal acyclic automaton from words (UTF-8) to lists of ids, as flat arrays.

    A transition's key is its state times 256 plus its byte. Each one knows how many
    words come before those behind it; their sum along a word's path is the word's
    number, by which its ids are stored.
    """

    def __init__(self, arrays: list[np.ndarray]):
        self.keys, self.targets, self.skips, self.final, self.starts, self.ids = arrays

    @classmethod
    def compiled(cls, words: dict[bytes, list[int]]) -> Lexicon:
        ordered = sorted(words)
        known: dict[tuple, int] = {}
        states: list[tuple[bool, tuple[tuple[int, int], ...]]] = []
        path: list[tuple[bool, dict[int, int]]] = [(False, {})]

        def close(depth: int, word: bytes) -> None:
            """Fix the states of ``word`` below ``depth``, reusing equal ones."""
            while len(path) > depth + 1:
                final, edges = path.pop()
                state = (final, tuple(edges.items()))
                if state not in known:
                    known[state] = len(states)
                    states.append(state)
                path[-1][1][word[len(path) - 1]] = known[state]

        last = b""
        for word in ordered:
            shared = len(os.path.commonprefix([last, word]))
            close(shared, last)
            path += [(False, {}) for _ in range(len(word) - shared)]
            path[-1] = (True, path[-1][1])
            last = word
        close(0, last)
        states.append((path[0][0], tuple(path[0][1].items())))
        counts: list[int] = []
        rows = []
        for number, (final, edges) in enumerate(states):  # targets come before the states that lead to them
            before = int(final)
            for byte, target in edges:
                rows.append((number * 256 + byte, target, before))
                before += counts[target]
            counts.append(before)
        keys, targets, skips = np.array(rows or [(0, 0, 0)], np.uint32).T
        ids = [words[w] for w in ordered]
        return cls([keys, targets, skips, np.array([f for f, _ in states], np.uint32),
                    np.cumsum([0, *map(len, ids)]).astype(np.uint32), np.fromiter(chain(*ids), np.uint32)])

    def save(self, path: str) -> None:
        arrays = [self.keys, self.targets, self.skips, self.final, self.starts, self.ids]
        with open(path, "wb") as file:
            np.save(file, np.concatenate([np.array([len(a) for a in arrays], np.uint32), *arrays]))

    @classmethod
    def mapped(cls, path: str) -> Lexicon:
        flat = np.load(path, mmap_mode="r")
        return cls(np.split(flat[6:], np.cumsum(flat[:5])))

    def find(self, words: list[bytes]) -> list[tuple[int, ...] | None]:
        """The ids of each word, or None for one that isn't in the lexicon. All words step together."""
        text = np.frombuffer(b"".join(words), np.uint8)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.cumsum(sizes) - sizes
        state = np.full(len(words), len(self.final) - 1, np.int64)
        number = np.zeros(len(words), np.int64)
        live = np.arange(len(words))
        depth = 0
        while len(live := live[sizes[live] > depth]):
            key = (state[live] * 256 + text[starts[live] + depth]).astype(np.uint32)
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            found = self.keys[at] == key
            state[live[~found]] = -1
            live, at = live[found], at[found]
            state[live] = self.targets[at]
            number[live] += self.skips[at]
            depth += 1
        hit = (state >= 0) & (self.final[state] == 1)
        return [tuple(self.ids[self.starts[n]:self.starts[n + 1]].tolist()) if h else None
                for n, h in zip(number.tolist(), hit.tolist())]


class WordTokenizer:
    """Exact encoding and decoding; pickles small, as the lexicon's file travels by itself."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        library = Tokenizer.from_file(path)
        self.normalizer, self.splitter = library.normalizer, library.pre_tokenizer
        self.model = pickle.dumps(library.model)  # only workers that count tokens unpack it
        self.pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"].replace("\\s", "\\p{White_Space}")
        self.tokens = {i: t for t, i in (vocab | self.special).items()}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        pairs = list(pairs)
        self.ranks = {(vocab[a], vocab[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.joined = [vocab[a + b] for a, b in pairs]
        letters = byte_letters()
        self.inner = [vocab[x] for x in letters]
        self.last = [vocab[x + end] for x in letters]
        self._start()
        self.codes = {x: b for b, x in enumerate(letters)}
        whole = (bytes(map(self.codes.__getitem__, t.removesuffix(end))) for t in vocab if t.endswith(end) and t != end)
        self.lexicon: Lexicon | None = Lexicon.compiled({w: self.merge(w) for w in whole})
        self.file = ""

    def _start(self) -> None:
        self._split = compiled_pattern(self.pattern)
        self._marks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self._cache: dict[str, tuple[int, ...]] = {}
        self._sizes: WordSizes | None = None

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k[0] != "_" and k != "lexicon"}

    def __setstate__(self, state):
        self.__dict__.update(state, lexicon=None)
        self._start()

    def share(self, spark: SparkSession) -> None:
        """Send the lexicon's file to all executors."""
        self.file = f"lexicon-{uuid.uuid4().hex}.npy"
        folder = os.path.realpath(tempfile.mkdtemp(prefix="lexicon-"))
        atexit.register(shutil.rmtree, folder, ignore_errors=True)  # Spark serves the file from here until then
        path = os.path.join(folder, self.file)
        self.lexicon.save(path)
        spark.sparkContext.addFile(path)

    def merge(self, word: bytes) -> list[int]:
        """The ids of one word: of all neighbours, the pair learned first is joined first."""
        ids = [self.inner[b] for b in word[:-1]] + [self.last[word[-1]]]
        if len(ids) > LONG_WORD:
            return self._merge_long(ids)
        rank, never = self.ranks.get, len(self.joined)
        order = [rank(pair, never) for pair in zip(ids, ids[1:])]
        while order and (first := min(order)) < never:
            i = order.index(first)
            ids[i:i + 2] = [self.joined[first]]
            del order[i]
            if i:
                order[i - 1] = rank((ids[i - 1], ids[i]), never)
            if i < len(order):
                order[i] = rank((ids[i], ids[i + 1]), never)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same with a queue, whose cost grows little faster than the word."""
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        queue: list[tuple[int, int, int, int]] = []

        def offer(i: int, j: int) -> None:
            if i >= 0 and j < len(ids) and (rank := self.ranks.get((ids[i], ids[j]))) is not None:
                heapq.heappush(queue, (rank, i, ids[i], ids[j]))

        for i in range(len(ids) - 1):
            offer(i, i + 1)
        while queue:
            rank, i, left, right = heapq.heappop(queue)
            j = after[i]
            if ids[i] != left or j >= len(ids) or ids[j] != right:
                continue
            ids[i], ids[j] = self.joined[rank], -1
            after[i] = after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            offer(i, after[i])
            offer(before[i], i)
        return [x for x in ids if x >= 0]

    def _words(self, text: str) -> list[str]:
        if not text.isascii() and _RARE.search(text):
            # Which rare characters are letters depends on the version of Unicode: the library decides.
            pieces = self.splitter.pre_tokenize_str(self.normalizer.normalize_str(text))
            return [bytes(map(self.codes.__getitem__, piece)).decode("utf-8") for piece, _ in pieces]
        # Lower case goes letter by letter, so a sigma at a word's end is like any other.
        return self._split.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def _learn(self, words: set[str]) -> None:
        if len(self._cache) > CACHED_WORDS:
            self._cache = {}
        new = [w for w in words if w not in self._cache]
        if self.lexicon is None:
            self.lexicon = Lexicon.mapped(SparkFiles.get(self.file))
        raw = [w.encode("utf-8", "surrogatepass") for w in new]
        for word, code, ids in zip(new, raw, self.lexicon.find(raw)):
            self._cache[word] = tuple(self.merge(code)) if ids is None else ids

    def encode(self, texts: list[str | None]) -> Iterator[list[np.ndarray]]:
        """The ids of each text, in lists of some texts at a time; none for null."""
        for parts in self._split_texts(texts):
            yield [np.fromiter(chain.from_iterable(chain.from_iterable(
                map(self._cache.__getitem__, own) if i % 2 == 0 else [(self.special[own[0]],)]
                for i, own in enumerate(p))), np.int32) for p in parts]

    def count(self, texts: list[str | None]) -> list[int]:
        """How many ids each text has; none for null."""
        counts = []
        for text in texts:
            if self._sizes is None:
                self._sizes = WordSizes(self.model)
            elif len(self._sizes) > CACHED_WORDS:
                self._sizes.clear()
            parts = self._parts(text)
            counts.append(len(parts) // 2 + sum(sum(map(self._sizes.__getitem__, self._words(x))) for x in parts[::2]))
        return counts

    def _parts(self, text: str | None) -> list[str]:
        """``text`` cut at special tokens, which are every second part."""
        return self._marks.split(text) if self._marks and text and "<" in text else [text or ""]

    def _split_texts(self, texts: list[str | None]) -> Iterator[list[list[list[str]]]]:
        """The words of some texts at a time, all of them learned; every second list of a text is a special token."""
        sizes = np.cumsum([len(t or "") for t in texts])
        cuts = np.searchsorted(sizes, np.arange(CHUNK_CHARS, sizes[-1] if len(sizes) else 0, CHUNK_CHARS))
        for a, b in zip([0, *np.unique(cuts).tolist()], [*np.unique(cuts).tolist(), len(texts)]):
            words = [[[x] if i % 2 else self._words(x) for i, x in enumerate(self._parts(t))] for t in texts[a:b]]
            self._learn({w for p in words for own in p[::2] for w in own})
            yield words

    def decode(self, ids: Iterable[int]) -> str:
        return " ".join(map(self.tokens.__getitem__, ids))


def with_token_ids(docs: DataFrame, tokenizer: WordTokenizer, text: str = "text", out: str = "ids") -> DataFrame:
    """``docs`` and the ids of each text, a row for every row; a null or empty text has none.

    The strings of special tokens in a text become their ids.
    """
    if not tokenizer.file:
        tokenizer.share(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    @F.pandas_udf("array<int>")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            for part in shared.value.encode(texts.tolist()):
                yield pd.Series(part, dtype=object)

    return docs.withColumn(out, encoded(F.col(text)))


def with_token_counts(docs: DataFrame, tokenizer: WordTokenizer, text: str = "text", out: str = "n_tokens") -> DataFrame:
    """``docs`` and the number of ids of each text, a row for every row; a null or empty text has none."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(shared.value.count(texts.tolist()), dtype="int64")

    return docs.withColumn(out, counted(F.col(text)))


def with_decoded(docs: DataFrame, tokenizer: WordTokenizer, ids: str = "ids", out: str = "decoded") -> DataFrame:
    """``docs`` and the text that each list of ids stands for; empty for none or null."""
    tokens = docs.sparkSession.sparkContext.broadcast(tokenizer.tokens)

    @F.pandas_udf("string")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for lists in batches:
            for at in range(0, len(lists), DECODED_ROWS):
                yield pd.Series([" ".join(map(tokens.value.__getitem__, x.tolist())) if x is not None else ""
                                 for x in lists[at:at + DECODED_ROWS]], dtype=object)

    return docs.withColumn(out, decoded(F.col(ids)))


def read_tokenizer(path: str | None = None) -> WordTokenizer:
    """The tokenizer of a file, by default ``word_bpe_49k.json`` of the folder in ``TOKENIZER_DIR``."""
    return WordTokenizer(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def token_digest_job(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document.

    ``tokenizer_file`` is ``word_bpe_49k.json`` of the folder in ``TOKENIZER_DIR`` unless given.
    """
    tokenizer = read_tokenizer(tokenizer_file)
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    coded = with_token_ids(docs, tokenizer).select("doc_id", "ids")
    return with_decoded(coded, tokenizer).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
