"""Streaming versions of the advert jobs: scrapes arrive as appended Parquet files.

Three jobs, all Structured Streaming queries with a checkpoint, so a stopped
job restarts where it left off without losing or repeating rows:

* ``daily_new_listings``: usable adverts per posting day and region.  A
  streaming count in update mode; a late row updates its own day's count.
  No watermark: a scrape may arrive years after posting and must still
  count.  The state holds one counter per (day, region), which the calendar
  bounds, whatever the data volume.
* ``clean_listings``: the cleaned advert table, kept current.  Every cleaning
  step after deduplication is a function of the advert's own fields, so each
  arriving row is cleaned on arrival; deduplication is a streaming ``min`` over
  the composite key with an ordering that puts the newest advert (ties by id,
  then content) first.  ``min`` is order-independent, so any batching and any
  arrival order give the batch job's result; a later-arriving advert with a
  newer date replaces the key's survivor and an older one is ignored.
* ``merge_rescrapes``: the latest scraped version of every advert id, a
  streaming ``max`` over the scrape time.

Results are appended per batch to a change log (``upsert_log``) and read back
as one row per key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from advertflow.config import DEFAULT_RULES, CleaningRules
from advertflow.operators.dedup import LISTING_TIEBREAK, latest_by_aggregate, listing_key
from advertflow.plans import listings as L
from advertflow.plans.raw import RAW_COLUMNS
from advertflow.schemas import LISTING_ITEMS
from advertflow.sources.tables import replace_table
from advertflow.streaming import upsert_log


def raw_stream(
    spark: SparkSession,
    source_dir: str,
    max_files_per_trigger: int | None = None,
    file_glob: str = "listing_items*.parquet",
) -> DataFrame:
    """Raw advert rows as a stream of the Parquet files (matching ``file_glob``) appended to ``source_dir``."""
    reader = spark.readStream.schema(LISTING_ITEMS).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _start(
    changes: DataFrame,
    checkpoint: str,
    log: str,
    trigger: dict | None,
    publish: Callable[[], None] | None = None,
) -> StreamingQuery:
    """Starts ``changes`` in update mode, appending every micro-batch to the change log.

    After each batch, ``publish`` (if given) refreshes the readable result.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        upsert_log.append_changes(batch, batch_id, log)
        if publish is not None:
            publish()

    writer = (
        changes.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
    )
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


# --- daily counts ---------------------------------------------------------------


def daily_counts(raw: DataFrame, region_rules: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Adverts of the first table per posting day and region (a batch or streaming frame)."""
    listings = L.build_listings(raw, region_rules, rules)
    return listings.groupBy("Date", "Region").agg(F.count(F.lit(1)).alias("listings"))


def start_daily_new_listings(
    raw: DataFrame, region_rules: DataFrame, checkpoint: str, log: str, trigger: dict | None = None
) -> StreamingQuery:
    """Starts the streaming daily count of new adverts."""
    return _start(daily_counts(raw, region_rules), checkpoint, log, trigger)


def current_daily_new_listings(spark: SparkSession, log: str) -> DataFrame:
    """The daily counts as of the latest batch in the log."""
    return upsert_log.current(spark, log, ["Date", "Region"], ["Date", "Region", "listings"])


# --- cleaned adverts -------------------------------------------------------------


def survivors(traced: DataFrame, key: str = L.KEY) -> DataFrame:
    """One row per key: the newest advert, as an order-independent ``min`` aggregation."""
    return latest_by_aggregate(traced, key, rest=LISTING_TIEBREAK)


def traced_stream(raw: DataFrame, region_rules: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Arriving raw rows as first-table adverts with their key and cleaning trace."""
    listings = L.build_listings(raw, region_rules, rules)
    return L.add_cleaning_trace(listings.withColumn(L.KEY, listing_key()), rules)


def start_clean_listings(
    raw: DataFrame,
    region_rules: DataFrame,
    checkpoint: str,
    log: str,
    trigger: dict | None = None,
    rules: CleaningRules = DEFAULT_RULES,
    table: str | None = "main_table",
) -> StreamingQuery:
    """Starts the streaming cleaning job.

    After every batch the catalog's ``table`` is replaced by the cleaned table
    as of that batch.  This writes the table anew, so on a large table let the
    ``trigger`` gather scrapes for hours, or pass None and read the log.
    """

    def publish() -> None:
        # in the caller's session: the stream runs in a copy of it, whose table changes the caller's cache would miss
        replace_table(current_clean_listings(raw.sparkSession, log), table)

    changes = survivors(traced_stream(raw, region_rules, rules))
    return _start(changes, checkpoint, log, trigger, publish if table else None)


def current_clean_listings(spark: SparkSession, log: str) -> DataFrame:
    """The cleaned advert table as of the latest batch in the log."""
    columns = [c for c in spark.read.parquet(log).columns if c != upsert_log.BATCH]
    latest = upsert_log.current(spark, log, [L.KEY], columns)
    return L.stage(latest, "drop_rent_outliers")


# --- latest scrape per id ---------------------------------------------------------------


def latest_scrapes(raw: DataFrame) -> DataFrame:
    """One row per id: the row with the latest scrape time (compared as instants)."""
    scraped = F.col("updatedAt").try_cast("timestamp")
    best = F.max(F.struct(scraped.alias("__ts"), *[F.col(c) for c in RAW_COLUMNS]))
    payload = [c for c in RAW_COLUMNS if c != "id"]
    return raw.groupBy("id").agg(best.alias("__best")).select("id", *[F.col("__best")[c].alias(c) for c in payload])


def start_merge_rescrapes(raw: DataFrame, checkpoint: str, log: str, trigger: dict | None = None) -> StreamingQuery:
    """Starts the streaming upsert of the latest scrape per advert id."""
    return _start(latest_scrapes(raw), checkpoint, log, trigger)


def current_rescrapes(spark: SparkSession, log: str) -> DataFrame:
    """The latest scraped row of every advert id as of the latest batch."""
    return upsert_log.current(spark, log, ["id"], list(RAW_COLUMNS))
