"""Adverts of the same property, linked across reposts and portals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advertflow.operators.linking import linked_groups, similar_sets
from advertflow.sources.intermediate import stored

# Adverts of one property agree in these columns.
SAME = ("offerType", "propertyType", "Region", "livingArea")


def advert_properties(listings: DataFrame) -> DataFrame:
    """``property_id`` of every advert ``Id`` in ``listings``, the smallest Id of the property.

    Rows belong together if they share an Id, or agree in ``SAME`` (NULL equals
    NULL) and have descriptions with 0.8 or more of their distinct words in common; letter
    case is ignored.  Any chain of such rows is one property.

    Equal descriptions are compared once, as one word set.  Similar word sets are linked, and the
    word sets of an advert scraped with several; what is linked with nothing takes no part in following
    the links.  Neither copies nor hot blocks of them are ever paired row by row.
    """
    words = F.array_except(F.array_distinct(F.split(F.lower("Description"), r"(?U)\s+")), F.array(F.lit("")))
    block = F.md5(F.to_json(F.struct(*SAME)))
    rows = listings.select("Id", block.alias("block"), F.sort_array(F.coalesce(words, F.array())).alias("words"))
    text = F.concat(F.lit("t"), F.md5(F.concat("block", F.array_join("words", " "))))
    # A text without words stands for its advert alone.
    rows = rows.withColumn("set_id", F.when(F.size("words") > 0, text).otherwise(F.concat(F.lit("i"), "Id")))
    rows = stored(rows, "described-adverts")
    sets = stored(rows.where(F.size("words") > 0).groupBy("set_id", "block").agg(F.first("words").alias("words")), "descriptions")
    texts = stored(rows.where("Id is not null").select("Id", F.col("set_id").alias("node")).distinct(), "texts-of-adverts")
    several = texts.groupBy("Id").agg(F.min("node").alias("a"), F.max("node").alias("last")).where("a != last")
    same_advert = texts.join(several, "Id").where("node != a").select("a", F.col("node").alias("b"))
    groups = linked_groups(same_advert.unionByName(similar_sets(sets, spanning=True)))
    grouped = texts.join(groups, "node", "left").select("Id", F.coalesce("leader", "node").alias("leader")).distinct()
    return grouped.join(grouped.groupBy("leader").agg(F.min("Id").alias("property_id")), "leader").select("Id", "property_id")


def property_histories(listings: DataFrame, properties: DataFrame) -> DataFrame:
    """One row per property: its adverts and portals, its dates, and the first and last price asked.

    ``listings`` are scraped rows, ``properties`` their ``advert_properties``.
    Of several prices at the same instant the smallest counts.  Rows are summed up by advert first, then by
    property, so a property with very many rows is no burden to one task.
    """
    earliest = F.min(F.struct("Scraped", "Price"))
    latest = F.min(F.struct((-F.unix_micros("Scraped")).alias("at"), F.col("Price")))
    source = F.when(F.col("Source") != "", F.col("Source"))
    adverts = listings.groupBy("Id").agg(
        F.min("Date").alias("first_date"),
        F.max("Date").alias("last_date"),
        earliest.alias("earliest"),
        latest.alias("latest"),
        F.collect_set(source).alias("sources"),
    )
    return (
        adverts.join(properties, "Id")
        .groupBy("property_id")
        .agg(
            F.count("*").alias("adverts"),
            F.size(F.array_distinct(F.flatten(F.collect_set("sources")))).cast("bigint").alias("portals"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.min("earliest")["Price"].alias("first_price"),
            F.min("latest")["Price"].alias("last_price"),
        )
    )
