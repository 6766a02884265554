"""From raw documents to a training mix, in five stages.

Each stage reads what the one before it kept: documents of low quality go, repeated lines are cut, one
document of each near-duplicate group stays, documents with benchmark passages
go, and the rest is mixed to the sources' target weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from advertflow.llm import line_dedup, mixing, quality, shingle_join, tiling
from advertflow.llm.store import stored
from advertflow.sources.tables import scan


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents scored 0.5 or more by a model learned from ``labels``."""
    model = quality.learn_quality(docs, scan(spark, sf_dir, "labels"))
    return docs.where(quality.quality_score(F.col("text"), model) >= 0.5)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that repeat earlier ones."""
    return line_dedup.without_repeated_lines(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group, that with the smallest id."""
    return shingle_join.without_near_duplicates(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that hold no item of ``benchmark``."""
    return tiling.without_leaks(docs, scan(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: a row for each time a document is read, with its ``epoch`` and ``words``."""
    return mixing.mixed_texts(mixing.mix_sources(docs))


STAGES = [
    ("quality", keep_good),
    ("line_dedup", cut_repeated_lines),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_leaks),
    ("mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``sf_dir``, each result stored before the next stage reads it."""
    docs = scan(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
