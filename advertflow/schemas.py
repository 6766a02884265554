"""Declared schemas of the input tables and the advert tables the job builds."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
D = T.DoubleType()

LISTING_ITEMS = T.StructType(
    [
        T.StructField("id", S, False),
        T.StructField("createdAt", S),
        T.StructField("updatedAt", S, False),
        T.StructField("data_title", S),
        T.StructField("data_description", S),
        T.StructField("data_arrangement", S),
        T.StructField("data_offerType", S),
        T.StructField("data_type", S),
        T.StructField("data_priceTotal", S),
        T.StructField("data_priceCurrency", S),
        T.StructField("data_livingArea", S),
        T.StructField("data_url", S),
        T.StructField("googleGeometry_location_coordinates_0", D),
        T.StructField("googleGeometry_location_coordinates_1", D),
        T.StructField("data_address", S),
        T.StructField("data_city", S),
        T.StructField("data_district", S),
    ]
)

REGION_RULES = T.StructType(
    [
        T.StructField("rule_id", T.LongType(), False),
        T.StructField("rule_order", T.IntegerType(), False),
        T.StructField("region", S, False),
        T.StructField("match_kind", S, False),
        T.StructField("match_value", S, False),
    ]
)

WAGE_STATS = T.StructType(
    [
        T.StructField("Kraj", S, False),
        T.StructField("sledovane_obdobi_mesicni_mzda", S),
        T.StructField("rok", S, False),
    ]
)

INFLATION_RATES = T.StructType(
    [
        T.StructField("Date", S, False),
        T.StructField("Year", T.IntegerType(), False),
        T.StructField("Month", T.IntegerType(), False),
        T.StructField("Inflation", D, False),
        T.StructField("InflationIndex", D, False),
    ]
)

# Whole numbers parsed from text keep the widest exact decimal type.
WHOLE = T.DecimalType(38, 0)

# Columns of the advert table, in order (the cleaned table adds PricePerM2).
LISTING_COLUMNS = (
    "Id",
    "Date",
    "Title",
    "Description",
    "Arrangement",
    "offerType",
    "propertyType",
    "Price",
    "Currency",
    "livingArea",
    "Source",
    "Longitude",
    "Latitude",
    "Address",
    "City",
    "District",
    "Region",
)
CLEAN_COLUMNS = LISTING_COLUMNS + ("PricePerM2",)

INFLATION_TABLE = T.StructType(
    [
        T.StructField("Date", T.DateType()),
        T.StructField("Year", T.IntegerType()),
        T.StructField("Month", T.IntegerType()),
        T.StructField("Inflation", D),
        T.StructField("InflationIndex", D),
    ]
)
