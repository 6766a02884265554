"""Profiles and validations of the raw advert rows.

All of them are aggregations that Spark runs partially on every mapper before
any shuffle, so an id, a district or a group of identical rows holding a
large share of the table collapses map-side instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advertflow.config import DEFAULT_RULES, NOT_RECOGNIZED, CleaningRules
from advertflow.functions.columns import blank_to_fallback, parse_whole_number, posting_date
from advertflow.operators.regions import classify_region
from advertflow.plans.listings import usable_raw_adverts
from advertflow.plans.raw import RAW_COLUMNS


def _tagged_raw(raw: DataFrame, region_rules: DataFrame, only: F.Column | None = None) -> DataFrame:
    """Raw rows with ``__district`` and ``__region``; with ``only``, other rows get no region work."""
    district = blank_to_fallback("data_district", "data_city")
    address = F.col("data_address")
    if only is not None:
        district, address = F.when(only, district), F.when(only, address)
    with_district = raw.withColumns({"__district": district, "__address": address})
    return classify_region(with_district, region_rules, district="__district", address="__address", out="__region")


def row_counts(raw: DataFrame, region_rules: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """One row: all raw rows, rows posted since the cut-off, rows of the first advert table.

    A single scan and a single aggregation: the first-table test is the same
    predicate ``build_listings`` filters on, and only the rows passing its
    cheaper raw-row filters have their region rules evaluated.
    """
    usable = F.coalesce(usable_raw_adverts(raw, rules), F.lit(False))
    tagged = _tagged_raw(raw.withColumn("__usable", usable), region_rules, only=F.col("__usable"))
    is_listing = (
        F.col("__usable")
        & (F.col("__district") != "")
        & (F.col("data_city") != "")
        & (F.col("__region") != NOT_RECOGNIZED)
    )
    return tagged.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("createdAt") >= F.lit(rules.since)).alias("rows_since_2019"),
        F.count_if(F.coalesce(is_listing, F.lit(False))).alias("listings_rows"),
    )


def unreadable_values(raw: DataFrame) -> DataFrame:
    """Per parsed column: NULL values, blank values ('' or only spaces), other unreadable values."""
    parsers = {
        "createdAt": posting_date,
        "data_priceTotal": parse_whole_number,
        "data_livingArea": parse_whole_number,
    }
    aggs = []
    for name, parse in parsers.items():
        c = F.col(name)
        blank = F.trim(c) == ""
        aggs += [
            F.count_if(c.isNull()).alias(f"{name}__null"),
            F.count_if(c.isNotNull() & blank).alias(f"{name}__blank"),
            F.count_if(c.isNotNull() & ~blank & parse(c).isNull()).alias(f"{name}__unreadable"),
        ]
    counts = raw.agg(*aggs)
    stacked = ", ".join(
        f"'{n}', `{n}__null`, `{n}__blank`, `{n}__unreadable`" for n in parsers
    )
    return counts.selectExpr(
        f"stack({len(parsers)}, {stacked}) AS (column, null_rows, blank_rows, unreadable_rows)"
    )


def _row_digest() -> F.Column:
    """128 bits that stand for a whole raw row, so that long texts are read but not shuffled; NULL is told apart from ''."""
    return F.md5(F.to_json(F.struct(*[F.col(c) for c in RAW_COLUMNS])))


def repeated_ids(raw: DataFrame) -> DataFrame:
    """Ids found on two or more rows, with row and distinct-version counts and scrape range."""
    return (
        raw.groupBy("id", _row_digest().alias("version"))
        .agg(F.count(F.lit(1)).alias("n"), F.min("updatedAt").alias("scraped"))
        .groupBy("id")
        .agg(
            F.sum("n").alias("n_rows"),
            F.count(F.lit(1)).alias("n_versions"),
            F.min("scraped").alias("first_scraped"),
            F.max("scraped").alias("last_scraped"),
        )
        .where(F.col("n_rows") >= 2)
    )


def exact_copies(raw: DataFrame) -> DataFrame:
    """One row: all rows, distinct rows (all columns, NULL equal to NULL), copies."""
    versions = raw.groupBy(_row_digest().alias("version")).agg(F.count(F.lit(1)).alias("n"))
    counts = versions.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("total_rows"), F.count(F.lit(1)).alias("distinct_rows"))
    return counts.withColumn("copy_rows", F.col("total_rows") - F.col("distinct_rows"))


def unrecognized_districts(raw: DataFrame, region_rules: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """District values of otherwise usable adverts that no region rule recognises, with row counts."""
    usable = raw.where(usable_raw_adverts(raw, rules))
    tagged = _tagged_raw(usable, region_rules)
    return (
        tagged.where(F.col("__region") == NOT_RECOGNIZED)
        .groupBy(F.col("__district").alias("District"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def price_changes(raw: DataFrame) -> DataFrame:
    """Per advert id scraped with a readable price at two or more times: the first and
    last scraped price (by scrape instant) and the change between them.

    Exact copies of a row are one scrape.  The aggregation by id and scrape
    instant is partial on every mapper, so copies collapse map-side.  Scrapes at the same instant are ordered by price,
    then by the scrape-time text; scrape times are reported as scraped.
    """
    price = parse_whole_number("data_priceTotal")
    scraped = F.col("updatedAt").try_cast("timestamp")
    priced = raw.select("id", scraped.alias("__ts"), price.alias("__p"), F.col("updatedAt").alias("__u")).where(
        F.col("__ts").isNotNull() & F.col("__p").isNotNull()
    )
    ordered = F.struct(F.col("__ts"), F.col("__p"), F.col("__u"))
    per_id = (
        priced.groupBy("id")
        .agg(F.count_distinct("__ts").alias("scrapes"), F.min(ordered).alias("__first"), F.max(ordered).alias("__last"))
        .where(F.col("scrapes") >= 2)
    )
    first, last = F.col("__first.__p"), F.col("__last.__p")
    return per_id.select(
        "id",
        "scrapes",
        F.col("__first.__u").alias("first_scraped"),
        F.col("__last.__u").alias("last_scraped"),
        first.alias("first_price"),
        last.alias("last_price"),
        (last - first).alias("price_change"),
        (last.cast("double") / F.nullif(first, F.lit(0)).cast("double") - F.lit(1.0)).alias("price_change_share"),
    )
