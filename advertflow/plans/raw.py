"""Jobs over the raw advert rows: parsed columns, row filters and profiles.

Each job reads every raw row (repeats included) and is a narrow projection
or filter, except the profiles, which are single partial-then-final
aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advertflow.config import DEFAULT_RULES, NOT_RECOGNIZED, CleaningRules
from advertflow.functions.columns import (
    blank_to_fallback,
    contains_any,
    parse_whole_number,
    posting_date,
    url_source,
    whole_number_or_zero,
)
from advertflow.operators import relational as R
from advertflow.operators.regions import classify_region
from advertflow.schemas import LISTING_ITEMS

# Columns of the raw advert table, in order.
RAW_COLUMNS = tuple(f.name for f in LISTING_ITEMS.fields)


def parsed_numbers(raw: DataFrame) -> DataFrame:
    """id, price and area read as whole numbers (NULL when unreadable)."""
    return raw.select(
        "id",
        parse_whole_number("data_priceTotal").alias("price"),
        parse_whole_number("data_livingArea").alias("area"),
    )


def price_or_zero(raw: DataFrame) -> DataFrame:
    """id and the price defaulted to 0 when missing or unreadable."""
    return raw.select("id", whole_number_or_zero("data_priceTotal").alias("price_or_zero"))


def date_parts(raw: DataFrame) -> DataFrame:
    """id, posting date and its year."""
    d = posting_date("createdAt")
    return raw.select("id", d.alias("Date"), F.year(d).alias("Year"))


def sources(raw: DataFrame) -> DataFrame:
    """id and the portal named in the advert URL."""
    return raw.select("id", url_source("data_url").alias("Source"))


def districts(raw: DataFrame) -> DataFrame:
    """id and the district, falling back to the town when blank."""
    return raw.select("id", blank_to_fallback("data_district", "data_city").alias("District"))


def regions(raw: DataFrame, region_rules: DataFrame) -> DataFrame:
    """id, district and region for every raw row."""
    with_district = raw.select("id", "data_address", blank_to_fallback("data_district", "data_city").alias("District"))
    return classify_region(with_district, region_rules, address="data_address").select("id", "District", "Region")


def posted_since(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Raw rows posted on or after the cut-off date (text comparison)."""
    return R.since(raw, "createdAt", rules.since)


def above_price_floor(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Raw rows whose defaulted price reaches the floor of their offer type."""
    return R.minimum_by_category(raw, "data_offerType", whole_number_or_zero("data_priceTotal"), rules.price_floors)


def wanted_categories(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Raw rows that are neither excluded offer types nor excluded property types."""
    kept = R.exclude_values(raw, "data_offerType", rules.excluded_offer_types)
    return R.exclude_values(kept, "data_type", rules.excluded_property_types)


def without_room_rentals(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Raw rows whose description names no room rental (letter case ignored)."""
    desc = F.col("data_description")
    return raw.where(desc.isNotNull() & ~contains_any(desc, rules.room_rental_patterns, ignore_case=True))


def located_raw(raw: DataFrame, region_rules: DataFrame) -> DataFrame:
    """Raw rows with a district, a town and a recognised region."""
    with_district = raw.select(
        "id", "data_city", "data_address", blank_to_fallback("data_district", "data_city").alias("District")
    )
    tagged = classify_region(with_district, region_rules, address="data_address")
    return tagged.where(
        (F.col("District") != "") & (F.col("data_city") != "") & (F.col("Region") != NOT_RECOGNIZED)
    ).select("id", "data_city", "District", "Region")
