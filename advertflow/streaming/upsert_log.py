"""Keyed results of streaming aggregations, kept as an append-only change log.

A streaming aggregation in update mode emits, per micro-batch, the new value
of every key the batch touched.  ``append_changes`` appends those rows,
tagged with the batch id, to a Parquet folder; ``current`` resolves the
folder to one row per key, the one from the latest batch.  Appends never
rewrite earlier files, so a batch replayed after a failure only adds rows
identical to the ones it wrote before, and resolution is unaffected: the
log gives exactly-once results on top of Spark's at-least-once batch replay.

Resolution is one aggregation by key (partial on every mapper), so it works
the same for a few keys or billions; compacting the log means writing
``current`` to a new folder and starting a new log from it.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "__batch_id"


def append_changes(changes: DataFrame, batch_id: int, path: str) -> None:
    """Appends one micro-batch's changed keys to the log at ``path``."""
    changes.withColumn(BATCH, F.lit(batch_id).cast("bigint")).write.mode("append").parquet(path)


def current(spark: SparkSession, path: str, key: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row per key: its value from the latest batch in the log."""
    log = spark.read.parquet(path)
    latest = F.max_by(F.struct(*[F.col(c) for c in columns]), F.col(BATCH))
    return log.groupBy(*key).agg(latest.alias("__row")).select(*[F.col("__row")[c].alias(c) for c in columns])


def compact(spark: SparkSession, path: str, target: str, key: Sequence[str], columns: Sequence[str]) -> None:
    """Writes the resolved log at ``path`` as a new log at ``target`` (which must not exist).

    The compacted rows keep the latest batch id of the log, so a stream that
    goes on appending its later batches to ``target`` resolves exactly as
    before.  Run it while the stream is stopped, then restart the stream with
    ``target`` as its log; the old log is left in place.
    """
    log = spark.read.parquet(path)
    latest = F.max_by(F.struct(*[F.col(c) for c in columns]), F.col(BATCH))
    resolved = log.groupBy(*key).agg(latest.alias("__row"), F.max(BATCH).alias(BATCH))
    resolved.select(*[F.col("__row")[c].alias(c) for c in columns], BATCH).write.mode("errorifexists").parquet(target)


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the session's checkpoint directory.

    The checkpoint directory is the shared, fault-tolerant location the
    cluster names in ``spark.checkpoint.dir``.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError("spark.checkpoint.dir is not set; streaming jobs need a shared checkpoint location")
    return os.path.join(base, "advertflow", job, uuid.uuid4().hex)
