"""Analyses over the cleaned advert table and the side tables.

Aggregations use partial (map-side) aggregation, so a region or a portal
holding a large share of the adverts is pre-aggregated on every mapper; the
exact median uses a discrete percentile, whose buffer grows with the number of
distinct prices per m², not with the number of rows.  Spark broadcasts the small side tables where their size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from advertflow.functions.columns import NUMERAL_DECIMAL, posting_date
from advertflow.operators.dedup import LISTING_TIEBREAK, newest_first_fields
from advertflow.operators.medians import lower_medians


def region_month_price_summary(clean: DataFrame) -> DataFrame:
    """Price per m² by region, offer type, property type and posting month."""
    return clean.groupBy(
        "Region", "offerType", "propertyType", F.trunc("Date", "month").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("listings"),
        F.min("PricePerM2").alias("min_ppm2"),
        F.max("PricePerM2").alias("max_ppm2"),
        F.avg("PricePerM2").alias("avg_ppm2"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY PricePerM2)").cast("bigint").alias("median_ppm2"),
    )


def real_price_per_m2(clean: DataFrame, inflation: DataFrame) -> DataFrame:
    """Each advert's price per m² deflated by the price index of its posting month."""
    index = (
        inflation.select(
            F.col("Year").alias("__y"), F.col("Month").alias("__m"), F.col("InflationIndex")
        )
    )
    joined = clean.join(
        index, (F.year("Date") == F.col("__y")) & (F.month("Date") == F.col("__m")), "left"
    )
    return joined.select(
        "Id",
        "Date",
        "Region",
        "offerType",
        "propertyType",
        "PricePerM2",
        "InflationIndex",
        (F.col("PricePerM2") / F.col("InflationIndex")).alias("real_price_per_m2"),
    )


def average_wages(salaries: DataFrame) -> DataFrame:
    """Mean readable wage (``__region``, ``__year`` as text, ``avg_wage``) over the distinct wage rows."""
    wage = F.col("AvrSalary")
    return (
        salaries.distinct()
        .select(
            F.col("Region").alias("__region"),
            F.col("Year").alias("__year"),
            F.when(wage.rlike(NUMERAL_DECIMAL), wage.try_cast("double")).alias("__wage"),
        )
        .groupBy("__region", "__year")
        .agg(F.avg("__wage").alias("avg_wage"))
    )


def rent_to_wage(clean: DataFrame, salaries: DataFrame) -> DataFrame:
    """Average apartment rent against the average monthly wage, per region and year."""
    rents = (
        clean.where((F.col("offerType") == "rent") & (F.col("propertyType") == "apartment"))
        .groupBy("Region", F.year("Date").alias("year"))
        .agg(F.count(F.lit(1)).alias("rent_listings"), F.avg(F.col("Price").cast("double")).alias("avg_rent"))
    )
    joined = rents.join(
        average_wages(salaries),
        (F.col("Region") == F.col("__region")) & (F.lpad(F.col("year").cast("string"), 4, "0") == F.col("__year")),
        "left",
    )
    return joined.select(
        "Region",
        "year",
        "rent_listings",
        "avg_rent",
        "avg_wage",
        (F.col("avg_rent") / F.col("avg_wage")).alias("rent_to_wage"),
    )


def duplicate_rate_by_source(keyed_listings: DataFrame, key: str = "calculated") -> DataFrame:
    """Per portal: first-table adverts, how many deduplication removes, and the share.

    Every row but its key's survivor is removed, so no full ranking is needed.
    One scan, and only narrow rows are shuffled:

    1. per (key, portal): the row count and the portal's best row in
       deduplication order (a map-side combined aggregation);
    2. per key (a window over at most one row per portal): which portal holds
       the key's survivor;
    3. per portal: rows, minus one for every key whose survivor it holds.
    """
    first = F.min(F.struct(*newest_first_fields("Date", "Id", LISTING_TIEBREAK)))
    per_source = keyed_listings.groupBy(key, "Source").agg(
        F.count(F.lit(1)).alias("__n"), first.alias("__first")
    )
    in_key = Window.partitionBy(key)
    survivor = F.min(F.struct(F.col("__first"), F.col("Source").isNull(), F.col("Source"))).over(in_key)
    holds = survivor["__first"].eqNullSafe(F.col("__first")) & survivor["Source"].eqNullSafe(F.col("Source"))
    marked = per_source.withColumn("__kept", F.when(holds, 1).otherwise(0))
    counts = marked.groupBy("Source").agg(F.sum("__n").alias("listings"), F.sum("__kept").alias("__kept"))
    removed = F.col("listings") - F.col("__kept")
    return counts.select(
        "Source", "listings", removed.alias("removed"), (removed / F.col("listings")).alias("removed_share")
    )


def approx_distinct_keys(keyed_listings: DataFrame, key: str = "calculated", rsd: float = 0.01) -> DataFrame:
    """Per region, a HyperLogLog++ estimate of the distinct composite keys (relative std. error ``rsd``)."""
    return keyed_listings.groupBy("Region").agg(
        F.approx_count_distinct(key, rsd=rsd).cast("double").alias("approx_keys")
    )


def approx_price_per_m2_quantiles(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per region and offer type, approximate quartiles of apartment price per m².

    ``percentile_approx`` keeps a bounded summary per group; its rank error is
    at most n / accuracy.
    """
    q = F.percentile_approx("PricePerM2", [0.25, 0.5, 0.75], accuracy)
    return (
        clean.where(F.col("propertyType") == "apartment")
        .groupBy("Region", "offerType")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
        .select(
            "Region",
            "offerType",
            "n",
            F.col("__q")[0].cast("bigint").alias("q25"),
            F.col("__q")[1].cast("bigint").alias("q50"),
            F.col("__q")[2].cast("bigint").alias("q75"),
        )
    )


def rental_yield(clean: DataFrame) -> DataFrame:
    """Per region and posting month: lower-median apartment rent and sale price per m², and
    the gross rental yield, twelve months of the median rent over the median sale price.

    NULL yield when the month has no rents or no sales in the region.
    """
    apartments = clean.where((F.col("propertyType") == "apartment") & F.col("offerType").isin("rent", "sale"))
    median = "percentile_disc(0.5) WITHIN GROUP (ORDER BY PricePerM2)"
    rent, sale = F.col("offerType") == "rent", F.col("offerType") == "sale"
    grouped = apartments.groupBy("Region", F.trunc("Date", "month").alias("month")).agg(
        F.count_if(rent).alias("rent_listings"),
        F.count_if(sale).alias("sale_listings"),
        F.expr(f"{median} FILTER (WHERE offerType = 'rent')").cast("bigint").alias("median_rent_ppm2"),
        F.expr(f"{median} FILTER (WHERE offerType = 'sale')").cast("bigint").alias("median_sale_ppm2"),
    )
    gross = F.lit(12.0) * F.col("median_rent_ppm2") / F.nullif(F.col("median_sale_ppm2"), F.lit(0))
    return grouped.withColumn("gross_yield", gross)


def description_premiums(clean: DataFrame) -> DataFrame:
    """Words of apartment descriptions with the lower median of how their adverts' prices compare with the usual.

    An advert's price per m² is compared with the lower median of its region, offer
    type and year.  Words are runs of letters in lower case and count once
    per advert.  An advert is reduced to its ratio before its words are spread out, and equal
    ratios of a word are counted before they are shuffled.
    """
    usual = ["Region", "offerType", "year"]
    rows = clean.where(F.col("propertyType") == "apartment").withColumn("year", F.year("Date"))
    medians = lower_medians(rows, usual, "PricePerM2").select(*[F.col(c).alias(f"__{c}") for c in usual], "median")
    same = [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in usual]
    ratio = F.col("PricePerM2") / F.nullif(F.col("median"), F.lit(0))
    words = F.array_distinct(F.regexp_extract_all(F.lower("Description"), F.lit(r"\p{L}+"), F.lit(0)))
    spread = rows.join(medians, same).select("offerType", ratio.alias("ratio"), F.explode(words).alias("word"))
    found = lower_medians(spread, ["offerType", "word"], "ratio")
    return found.withColumnsRenamed({"n": "listings", "median": "median_ratio"})


def time_on_market(clean: DataFrame, raw: DataFrame) -> DataFrame:
    """Days on market of the cleaned adverts, by region, offer type, property type and posting month.

    An advert's days on market run from its posting date to the date written in
    the last scrape of its id (the latest scrape instant; scrape times carry a
    UTC offset, so the written date needs no time-zone conversion).  The last
    scrape per id is a map-side combined aggregation over the raw rows, joined
    to the cleaned adverts on the id (a shuffle join; adaptive execution splits
    a skewed id).  The median is the lower median.
    """
    latest = F.max(F.struct(F.col("updatedAt").try_cast("timestamp").alias("ts"), F.col("updatedAt").alias("text")))
    last_seen = raw.groupBy(F.col("id").alias("__id")).agg(latest.alias("__last"))
    days = F.datediff(posting_date(F.col("__last.text")), F.col("Date"))
    joined = clean.join(last_seen, F.col("Id") == F.col("__id")).withColumn("__days", days)
    return joined.groupBy(
        "Region", "offerType", "propertyType", F.trunc("Date", "month").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("listings"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY __days)").cast("int").alias("median_days"),
        F.max("__days").alias("max_days"),
    )


def real_rent_to_wage(clean: DataFrame, salaries: DataFrame, inflation: DataFrame) -> DataFrame:
    """Apartment rents against wages per region and year, both in prices of the index base month.

    Each rent is divided by the price index of its posting month; the year's
    average wage is divided by the mean index of that year's months.  Rents
    posted in a month without an index are left out of the real average
    (``real_rent_listings`` counts the rest).
    """
    index = (
        inflation.select(F.col("Year").alias("__y"), F.col("Month").alias("__m"), F.col("InflationIndex"))
    )
    year_index = (
        inflation.groupBy(F.col("Year").alias("__iy")).agg(F.avg("InflationIndex").alias("year_index"))
    )
    rents = clean.where((F.col("offerType") == "rent") & (F.col("propertyType") == "apartment"))
    real = rents.join(index, (F.year("Date") == F.col("__y")) & (F.month("Date") == F.col("__m")), "left")
    real_rent = F.col("Price").cast("double") / F.col("InflationIndex")
    per_year = real.groupBy("Region", F.year("Date").alias("year")).agg(
        F.count(real_rent).alias("real_rent_listings"), F.avg(real_rent).alias("avg_real_rent")
    )
    wages = average_wages(salaries)
    with_wage = per_year.join(
        wages,
        (F.col("Region") == F.col("__region")) & (F.lpad(F.col("year").cast("string"), 4, "0") == F.col("__year")),
        "left",
    )
    joined = with_wage.join(year_index, F.col("year") == F.col("__iy"), "left")
    real_wage = F.col("avg_wage") / F.col("year_index")
    return joined.select(
        "Region",
        "year",
        "real_rent_listings",
        "avg_real_rent",
        "year_index",
        real_wage.alias("avg_real_wage"),
        (F.col("avg_real_rent") / real_wage).alias("real_rent_to_wage"),
    )


def price_drop_rate(price_changes: DataFrame, listings: DataFrame) -> DataFrame:
    """Per region and month of first scrape: re-scraped adverts, how many were cut in price, and the share.

    ``price_changes`` holds one row per re-scraped id; an id's region is the
    region of its newest first-table row (ties by region name), from a
    map-side combined aggregation.  Ids outside the first table are left out.
    """
    newest = F.max(F.struct(F.col("Date").isNotNull(), F.col("Date"), F.col("Region")))
    region_of = listings.groupBy(F.col("Id").alias("__id")).agg(newest["Region"].alias("Region"))
    joined = price_changes.join(region_of, F.col("id") == F.col("__id"))
    month = F.trunc(posting_date(F.col("first_scraped")), "month")
    cut = F.col("last_price") < F.col("first_price")
    return joined.groupBy("Region", month.alias("month")).agg(
        F.count(F.lit(1)).alias("rescraped"),
        F.count_if(cut).alias("price_cuts"),
        (F.count_if(cut) / F.count(F.lit(1))).alias("cut_share"),
    )
