"""Jobs on the corpus tables: each reads its whole tables under a folder and returns a digest by row."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from advertflow.llm import language, mixing, outliers, permutation_index, quality, shingle_join, tiling, token_counts, warc
from advertflow.llm import line_dedup as lines
from advertflow.llm.store import shared_folder
from advertflow.sources.tables import scan


def _fold(folds: int, number: int) -> Column:
    """Whether a document belongs to fold ``number``, by a checksum of its id; rows without id belong to none."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == number, F.lit(False))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shingle set size and near-duplicate component of every document."""
    return shingle_join.near_duplicates(scan(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document from a model that has not seen the held-out third of the labels."""
    docs = scan(spark, data_dir, "documents")
    model = quality.learn_quality(docs, scan(spark, data_dir, "labels").where(~_fold(3, 1)))
    scored = docs.select("doc_id", _fold(3, 1).alias("held_out"), quality.quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the weighted mix of all sources takes."""
    return mixing.mix_sources(scan(spark, data_dir, "documents")).select("doc_id", "source", "size", "source_size", "target", "taken")


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, by the model file in the folder ``TOKENIZER_DIR``."""
    return token_counts.count_tokens(scan(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all pages to web archives without repeated payloads and lists the records read back."""
    path = shared_folder(spark, "archive")
    warc.write_archive(scan(spark, data_dir, "pages"), path)
    return warc.read_archive(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth embedding."""
    vectors = scan(spark, data_dir, "embeddings")
    return permutation_index.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the share of the item they cover."""
    return tiling.leaked_items(scan(spark, data_dir, "documents"), scan(spark, data_dir, "benchmark"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that repeat earlier ones."""
    return lines.without_repeated_lines(scan(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document from a model that has not seen the held-out fifth."""
    docs = scan(spark, data_dir, "documents")
    found = language.identify_languages(docs, language.learn_languages(docs.where(~_fold(5, 0))))
    return found.select("doc_id", _fold(5, 0).alias("held_out"), "lang_pred", "score", "ambiguous")


def document_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of every document, and whether it is kept as one like the others of its language and source."""
    found = outliers.judge_documents(scan(spark, data_dir, "documents"))
    return found.select("doc_id", *outliers.COUNTS, "base_failed", "kept", "distance")
