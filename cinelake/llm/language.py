"""Language identification by character models.

For each language of a labelled sample, an interpolated Kneser-Ney model of
characters is fitted: the probability of a letter after the three characters
before it, mixed with those after fewer. The models are sorted arrays of hashed
character runs with a column of probabilities for each language. A text gets the
language whose model needs the fewest nats for each character, and is rejected
if even that one needs far more than texts of its language do.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.lake import read_table
from .common import free_name

ORDER = 4
DOCS_PER_LANGUAGE = 1000    # about as many labelled documents fit a model, and half as many calibrate it
UNSEEN = math.log(1e-6)
SHARPNESS = 8.0             # letters' worth of evidence behind a score
SLACK = 1.5                 # times the usual cross-entropy at which a text is rejected

CHUNK_CHARS = 500_000
CACHED_COSTS = 8_000_000
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SPACE = 32

_letters: np.ndarray | None = None


def _codes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters of all texts with single spaces between words, and each one's text number.

    Every text starts with a space, and one without letters has nothing else.
    """
    global _letters
    if _letters is None:
        _letters = np.array([chr(c).isalpha() for c in range(0x110000)])
    lowered = [" " + t.lower() + " " for t in texts]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    owner = np.repeat(np.arange(len(texts)), np.fromiter(map(len, lowered), np.int64, len(texts)))
    codes = np.where(_letters[codes], codes, _SPACE)
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] != _SPACE) | (codes[:-1] != _SPACE) | (owner[1:] != owner[:-1])
    return codes[keep].astype(np.uint64), owner[keep]


def _parts(texts: list[str]) -> list[np.ndarray]:
    """Numbers of all texts, in groups of about ``CHUNK_CHARS`` characters."""
    sizes = np.cumsum([len(t) for t in texts])
    cuts = np.searchsorted(sizes, np.arange(CHUNK_CHARS, sizes[-1] if len(sizes) else 0, CHUNK_CHARS))
    return [part for part in np.split(np.arange(len(texts)), np.unique(cuts)) if len(part)]


def _runs(codes: np.ndarray) -> list[np.ndarray]:
    """Hashes of the runs of 0, 1, ... ORDER characters that end at each place."""
    runs = [np.zeros(len(codes), np.uint64)]
    for _ in range(ORDER):
        before = np.concatenate((np.zeros(1, np.uint64), runs[-1][:-1]))
        run = (before + codes + np.uint64(1)) * _STEP
        runs.append(run ^ (run >> np.uint64(29)))
    return runs


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table, keys), max(len(table) - 1, 0))
    return at, table[at] == keys if len(table) else np.zeros(len(keys), bool)


@dataclass
class CharacterModel:
    """One language: for each run length, sorted hashes of runs with their probability,
    and of contexts with the weight of the shorter run's probability."""

    grams: list[np.ndarray]
    probs: list[np.ndarray]
    contexts: list[np.ndarray]
    weights: list[np.ndarray]

    @classmethod
    def fitted(cls, texts: list[str]) -> CharacterModel:
        found = []
        for part in _parts(texts):
            runs = _runs(_codes([texts[i] for i in part])[0])
            _, at, counts = np.unique(runs[ORDER][ORDER:], return_index=True, return_counts=True)
            places = at + ORDER
            found.append((np.stack([r[places] for r in runs]), np.stack([r[places - 1] for r in runs[:-1]]), counts))
        runs, before, counts = (np.concatenate(x, axis=-1) for x in zip(*found))
        model = cls([], [], [], [])
        # Distinct longest runs; shorter ones count in how many different longer ones they occur.
        _, places, owner = np.unique(runs[ORDER], return_index=True, return_inverse=True)
        counts = np.bincount(owner, counts, len(places))
        levels = []
        for k in range(ORDER, 0, -1):
            levels.append((k, places, counts))
            _, at, counts = np.unique(runs[k - 1][places], return_index=True, return_counts=True)
            places = places[at]
        for k, places, counts in reversed(levels):
            once, twice = (counts == 1).sum(), (counts == 2).sum()
            discount = once / (once + 2 * twice) if once and twice else 0.5
            contexts, owner = np.unique(before[k - 1][places], return_inverse=True)
            total = np.bincount(owner, counts)
            weights = discount * np.bincount(owner) / total
            lower = model.probability([r[places] for r in runs[:k]], [r[places] for r in before[:k - 1]])
            model.grams.append(runs[k][places])
            model.probs.append((counts - discount) / total[owner] + weights[owner] * lower)
            model.contexts.append(contexts)
            model.weights.append(weights)
        return model

    def probability(self, grams: list[np.ndarray], contexts: list[np.ndarray]) -> np.ndarray:
        """Probability of each run's last character; ``grams[k]`` and ``contexts[k]`` have length k."""
        result = np.full(len(grams[0]), math.exp(UNSEEN))
        for k in range(1, len(grams)):
            at, seen = _find(self.contexts[k - 1], contexts[k - 1])
            result = np.where(seen, self.weights[k - 1][at] * result, result)
            at, seen = _find(self.grams[k - 1], grams[k])
            result[seen] = self.probs[k - 1][at[seen]]
        return result


class LanguageModels:
    """The models of all languages and the cross-entropy at which each one's texts are rejected."""

    def __init__(self, models: dict[str, CharacterModel]):
        self.languages = sorted(models)
        self.models = [models[x] for x in self.languages]
        self.limits = np.full(len(models), np.inf)
        self._known = np.zeros(0, np.uint64)
        self._costs = np.zeros((0, len(models)), np.float32)

    def __getstate__(self):
        return self.__dict__ | {"_known": self._known[:0], "_costs": self._costs[:0]}

    def _run_costs(self, codes: np.ndarray) -> np.ndarray:
        """Nats of each place for each language. Costs of runs met before are kept."""
        runs = _runs(codes)
        last = runs[ORDER]
        at, seen = _find(self._known, last)
        if not seen.all():
            if self._costs.size > CACHED_COSTS:
                self._known, self._costs = self._known[:0], self._costs[:0]
                seen[:] = False
            new, first = np.unique(last[~seen], return_index=True)
            places = np.flatnonzero(~seen)[first]
            grams = [r[places] for r in runs]
            contexts = [np.where(places > 0, r[places - 1], np.uint64(0)) for r in runs[:ORDER]]
            costs = np.column_stack([-np.log(m.probability(grams, contexts)) for m in self.models])
            known = np.concatenate((self._known, new))
            order = np.argsort(known, kind="stable")  # merges two sorted parts in one pass
            self._known = known[order]
            self._costs = np.concatenate((self._costs, costs.astype(np.float32)))[order]
            at = np.searchsorted(self._known, last)
        return self._costs[at]

    def cross_entropy(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Nats for each character in each language, and the letters of each text."""
        nats = np.zeros((len(texts), len(self.models)))
        chars, letters = np.zeros(len(texts)), np.zeros(len(texts), np.int64)
        for part in _parts(texts):
            codes, owner = _codes([texts[i] for i in part])
            starts = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
            nats[part] = np.add.reduceat(self._run_costs(codes), starts, axis=0, dtype=np.float64)
            chars[part] = np.diff(np.append(starts, len(codes)))
            letters[part] = np.add.reduceat((codes != _SPACE).astype(np.int64), starts)
        return nats / np.maximum(chars, 1)[:, None], letters

    def predict(self, texts: list[str | None]) -> pd.DataFrame:
        if not self.models:
            return pd.DataFrame({"lang": "und", "score": 0.0, "cross_entropy": np.nan, "accepted": False},
                                index=range(len(texts)))
        nats, letters = self.cross_entropy([t or "" for t in texts])
        best = nats.argmin(axis=1)
        least = nats[np.arange(len(best)), best]
        score = 1 / np.exp(np.minimum(SHARPNESS * (least[:, None] - nats), 0)).sum(axis=1)
        known = letters > 0
        return pd.DataFrame({"lang": np.where(known, np.array(self.languages, object)[best], "und"),
                             "score": np.where(known, score, 0.0),
                             "cross_entropy": np.where(known, least, np.nan),
                             "accepted": known & (least <= self.limits[best])})


def labelled_sample(docs: DataFrame, doc_id: str, text: str, lang: str, docs_per_language: int) -> DataFrame:
    """``of, calibrates, text``: about ``docs_per_language`` documents of each language to
    learn from and half as many others to calibrate with, all if there are fewer.

    Each row is drawn or not by a hash of its id and text, so no language is ranked in one
    task. Rows equal in both count once. Rows without a label or a text take no part.
    """
    draw = F.xxhash64(doc_id, text)
    labelled = docs.where(F.col(lang).isNotNull() & (F.length(text) > 0)).select(
        F.col(lang).alias("of"), (F.pmod(draw, F.lit(3)) == 0).alias("calibrates"), draw.alias("draw"),
        F.col(text).alias("text"))
    wanted = F.when(F.col("calibrates"), docs_per_language / 2).otherwise(docs_per_language)
    shares = labelled.groupBy("of", "calibrates").agg((wanted / F.approx_count_distinct("draw")).alias("share"))
    # One row for each language and half; every language has a model in each task later on.
    drawn = labelled.join(F.broadcast(shares), ["of", "calibrates"]).where(
        F.pmod(F.xxhash64(F.lit("sample"), "draw"), F.lit(1_000_000)) < F.col("share") * 1_000_000)
    return drawn.groupBy("of", "calibrates", "draw").agg(F.first("text").alias("text")).drop("draw")


def fit(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
        docs_per_language: int = DOCS_PER_LANGUAGE) -> LanguageModels:
    """Models of every language that ``docs`` have labels for, learned from a
    ``labelled_sample``, whose other half sets the limit of rejection."""
    sample = labelled_sample(docs, doc_id, text, lang, docs_per_language)

    def fitted(rows: pd.DataFrame) -> pd.DataFrame:
        language = rows["of"].iloc[0]
        held = rows["calibrates"].to_numpy() & (len(rows) > 20 and not rows["calibrates"].all())
        model = LanguageModels({language: CharacterModel.fitted(rows["text"][~held].tolist())})
        nats, letters = model.cross_entropy(rows["text"][held if held.any() else ~held].tolist())
        usual = nats[letters > 0, 0]
        limit = SLACK * float(np.quantile(usual, 0.99)) if len(usual) else math.inf
        return pd.DataFrame({"lang": [language], "model": [pickle.dumps(model.models[0])], "usual": [limit]})

    rows = sample.groupBy("of").applyInPandas(fitted, "lang string, model binary, usual double").collect()
    models = LanguageModels({r["lang"]: pickle.loads(r["model"]) for r in rows})
    limits = {r["lang"]: r["usual"] for r in rows}
    models.limits = np.array([limits[x] for x in models.languages])
    return models


def with_language(docs: DataFrame, models: LanguageModels, text: str = "text", out: str = "language") -> DataFrame:
    """``docs`` and a struct ``out`` of ``lang, score, cross_entropy, accepted``, a row for every row.

    A text that is null or has no letter gets ``und``, score zero and is not
    accepted, as is every text if no language was learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    @F.pandas_udf("lang string, score double, cross_entropy double, accepted boolean")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield shared.value.predict(texts.tolist())

    return docs.withColumn(out, predicted(F.col(text)))


def held_out(doc_id: Column) -> Column:
    """True for the quarter of ids that nothing is learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def language_job(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text", "lang"])
    models = fit(docs.where(~held_out(F.col("doc_id"))))
    found = with_language(docs.select("doc_id", "text"), models)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("language.lang").alias("lang_pred"),
                        "language.score", "language.cross_entropy", "language.accepted")
