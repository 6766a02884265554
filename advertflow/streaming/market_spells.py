"""Periods in which each advert was online, followed while scrapes stream in.

The stream only writes down when each id was seen.  A scrape may arrive years late and
join two periods, so no watermark could close one; the periods are worked
out from the log whenever they are read, in one pass over narrow rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from advertflow.streaming import upsert_log

#: Scrapes at most 720 hours apart belong to one period; a session ends before its gap is over, hence the microsecond.
GAP = "720 hours 1 microsecond"


def sightings(raw: DataFrame) -> DataFrame:
    """``id`` and instant ``seen`` of every scrape."""
    return raw.select("id", F.col("updatedAt").try_cast("timestamp").alias("seen"))


def market_spells(seen: DataFrame) -> DataFrame:
    """One row per id and period: its first and last scrape and the number of its distinct instants."""
    period = F.session_window("seen", GAP)
    found = seen.distinct().groupBy("id", period).agg(F.min("seen").alias("first_seen"), F.max("seen").alias("last_seen"), F.count("*").alias("scrapes"))
    return found.select("id", "first_seen", "last_seen", "scrapes")


def start_market_spells(raw: DataFrame, checkpoint: str, log: str, trigger: dict | None = None) -> StreamingQuery:
    """Starts following the scrapes of the stream ``raw``; a batch repeated after a failure changes nothing."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        upsert_log.append_changes(batch.distinct(), batch_id, log)

    writer = sightings(raw).writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def current_market_spells(spark: SparkSession, log: str) -> DataFrame:
    """The periods as of the latest batch in the log."""
    return market_spells(spark.read.parquet(log).select("id", "seen"))
