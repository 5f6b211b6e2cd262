"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)`` with the rows that the stage before
kept, and all stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm import language, line_dedup, packing, quality, simhash
from cinelake.llm.common import free_name, stored
from cinelake.sources.lake import read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    verdict = free_name(docs, "quality")
    return quality.with_quality(docs, out=verdict).where(F.col(verdict)["kept"]).drop(verdict)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the labelled documents teach."""
    found = free_name(docs, "language")
    model = language.fit(docs)
    return language.with_language(docs, model, out=found).where(F.col(found)["accepted"]).drop(found)


def cut_shared_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without passages that an earlier one has."""
    cut = free_name(docs, "removed_lines")
    return (line_dedup.without_repeated_lines(docs, out=cut).drop(cut)
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.one_of_each_group(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' places in training sequences."""
    return packing.pack_texts(docs)


STAGES = [
    ("quality rules", keep_good),
    ("language", keep_known_languages),
    ("shared passages", cut_shared_passages),
    ("near copies", keep_one_of_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``, each one's result written before the next reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
