"""The dated history of every advert, kept current as it is scraped again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from advertflow.schemas import LISTING_ITEMS

CONTENT = [f.name for f in LISTING_ITEMS.fields if f.name not in ("id", "updatedAt")]


def scrapes(raw: DataFrame) -> DataFrame:
    """Raw rows as scrapes: ``id``, the instant ``at`` and the ``content`` columns."""
    return raw.select("id", F.col("updatedAt").try_cast("timestamp").alias("at"), *CONTENT)


def versions(scraped: DataFrame) -> DataFrame:
    """Runs of successive scrapes of an id with the same content, with the instants of their ``scrapes``.

    Of several rows with equal id and instant the first by content counts, text by code point
    and NULL last.  ``valid_to`` is the start of the id's next version, NULL for its latest.
    Rows are shuffled once, by id, and copies are dropped before.
    """
    nulls_last = [part for c in CONTENT for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]
    at_once = scraped.groupBy("id", "at").agg(F.min(F.struct(*nulls_last)).alias("content"))
    by_time = Window.partitionBy("id").orderBy("at")
    changed = ~F.col("content").eqNullSafe(F.lag("content").over(by_time)) | (F.row_number().over(by_time) == 1)
    numbered = at_once.withColumn("changed", changed).withColumn("run", F.count_if("changed").over(by_time))
    runs = numbered.groupBy("id", "run").agg(F.first("content").alias("content"), F.sort_array(F.collect_list("at")).alias("scrapes"))
    valid_from = F.col("scrapes")[0]
    valid_to = F.lead(valid_from).over(Window.partitionBy("id").orderBy("run"))
    return runs.select("id", valid_from.alias("valid_from"), valid_to.alias("valid_to"), *[F.col("content")[c].alias(c) for c in CONTENT], "scrapes")


def merged(history: DataFrame, raw: DataFrame) -> DataFrame:
    """``history`` with newly scraped ``raw`` rows merged in, late ones and repeats included.

    The history knows the instants of all scrapes, so a late scrape can split or join versions,
    and a repeated merge changes nothing.  Only ids among the new rows are worked out anew.
    """
    new = scrapes(raw)
    ids = new.select("id").distinct()
    known = history.join(ids, "id", "left_semi").select("id", F.explode("scrapes").alias("at"), *CONTENT)
    return history.join(ids, "id", "left_anti").unionByName(versions(known.unionByName(new)))
