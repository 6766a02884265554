"""Intermediate tables in the folder that the cluster shares.

A stored table cuts the lineage, survives lost executors, is computed once
although several later steps read it, and has a known size, from which Spark
decides by itself whether a join may broadcast it.  Its shuffle files go as soon as it
is written, and a table that only served a later one can go with ``settled``.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Folders written since the innermost ``settled`` began.
_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder for ``name`` under ``spark.checkpoint.dir``.

    Only where the session names no such folder (a local session), one is made
    in the machine's temporary folder and kept for the session.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        base = tempfile.mkdtemp(prefix="advertflow-")
        spark.sparkContext.setCheckpointDir(base)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a Parquet table to the shared folder and read back."""
    spark = df.sparkSession
    path = shared_folder(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    if (made := _made.get()) is not None:
        made.append(path)
    return spark.read.schema(df.schema).parquet(path)


def settled(work: Callable[[], DataFrame], name: str) -> DataFrame:
    """The result of ``work()`` as a stored table; tables that ``work`` stored on the way are removed.

    ``work`` must hand out none of them but through its result.
    """
    made: list[str] = []
    outer = _made.set(made)
    try:
        result = work()
    finally:
        _made.reset(outer)
    table = stored(result, name)
    for folder in made:
        path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(path, True)
    return table
