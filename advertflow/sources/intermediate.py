"""Intermediate tables of jobs that read a result several times.

They lie under the shared folder named by ``spark.checkpoint.dir``, so they
survive lost executors, are computed once, and have a size from which Spark
decides whether a join may broadcast them.  They stay until you clear that folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from advertflow.streaming.upsert_log import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a new shared folder and read back."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
