"""The advert cleaning job: raw scraped adverts to the cleaned advert table.

Stages, in order:

1. ``build_listings``: filter usable rent and sale adverts posted since 2019,
   type and rename the columns, tag a region and keep the located ones.
2. Deduplicate: keep the newest advert of each composite key.
3. Replace no-break spaces in title and description.
4. Fill a missing floor area from the title, then from the description, and
   delete adverts still without one.
5. Repair implausible apartment areas (huge, small, large) from the description.
6. Delete tiny areas and oversized apartments, add the price per m² and
   delete apartments with implausible prices.

Every step after deduplication is a function of the advert's own fields, so
``cleaning_trace`` computes all of them for each row in the scan stage (text
extraction included) and records, per row, the area after every step and
whether each delete rule fires.  Deduplication then picks survivors in the
job's only shuffle, and the deletes become one filter on the survivors'
recorded flags.  This keeps the plan small (Catalyst would otherwise push the
delete filters through the chain of updates by substituting it into them),
evaluates every regular expression once per row, and lets each intermediate
table, review report and audit count be a cheap projection of the same trace.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from advertflow.config import DEFAULT_RULES, NOT_RECOGNIZED, CleaningRules
from advertflow.functions.columns import (
    blank_to_fallback,
    contains_any,
    extract_number,
    parse_whole_number,
    posting_date,
    replace_nbsp,
    round_whole,
    rounded_ratio,
    url_source,
    whole_number_or_zero,
)
from advertflow.operators.dedup import LISTING_TIEBREAK, keep_latest, listing_key
from advertflow.operators.regions import classify_region
from advertflow.schemas import LISTING_COLUMNS


# ---------------------------------------------------------------------------
# Stage 1: the first version of the advert table.
# ---------------------------------------------------------------------------


def usable_raw_adverts(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> Column:
    """Predicate of the raw-row filters: since, price floor, categories, keywords.

    Cheap tests come first; the posting-time test is on the raw text column,
    so Spark pushes it into the Parquet scan.
    """
    offer, ptype, desc = F.col("data_offerType"), F.col("data_type"), F.col("data_description")
    price = whole_number_or_zero("data_priceTotal")
    floor = None
    for cat, minimum in rules.price_floors:
        c = (offer == F.lit(cat)) & (price >= F.lit(minimum))
        floor = c if floor is None else floor | c
    return (
        (F.col("createdAt") >= F.lit(rules.since))
        & offer.isNotNull()
        & ~offer.isin(list(rules.excluded_offer_types))
        & ptype.isNotNull()
        & ~ptype.isin(list(rules.excluded_property_types))
        & floor
        & desc.isNotNull()
        & ~contains_any(desc, rules.room_rental_patterns, ignore_case=True)
    )


def typed_listing_columns() -> list[Column]:
    """The raw columns typed and renamed, without the region."""
    return [
        F.col("id").alias("Id"),
        posting_date("createdAt").alias("Date"),
        F.col("data_title").alias("Title"),
        F.col("data_description").alias("Description"),
        F.col("data_arrangement").alias("Arrangement"),
        F.col("data_offerType").alias("offerType"),
        F.col("data_type").alias("propertyType"),
        whole_number_or_zero("data_priceTotal").alias("Price"),
        F.col("data_priceCurrency").alias("Currency"),
        parse_whole_number("data_livingArea").alias("livingArea"),
        url_source("data_url").alias("Source"),
        F.col("googleGeometry_location_coordinates_0").alias("Longitude"),
        F.col("googleGeometry_location_coordinates_1").alias("Latitude"),
        F.col("data_address").alias("Address"),
        F.col("data_city").alias("City"),
        blank_to_fallback("data_district", "data_city").alias("District"),
    ]


def located(df: DataFrame) -> DataFrame:
    """Rows with a district, a town and a recognised region (NULL fails)."""
    return df.where(
        (F.col("District") != "") & (F.col("City") != "") & (F.col("Region") != F.lit(NOT_RECOGNIZED))
    )


def build_listings(raw: DataFrame, region_rules: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """First version of the advert table: 17 typed columns, usable and located rows only.

    A narrow plan: filter, project, classify, filter; no shuffle.
    """
    typed = raw.where(usable_raw_adverts(raw, rules)).select(*typed_listing_columns())
    return located(classify_region(typed, region_rules)).select(*LISTING_COLUMNS)


def scraped_listings(raw: DataFrame, region_rules: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """The rows of ``build_listings`` with the instant they were ``Scraped``."""
    scraped = F.col("updatedAt").try_cast("timestamp").alias("Scraped")
    typed = raw.where(usable_raw_adverts(raw, rules)).select(*typed_listing_columns(), scraped)
    return located(classify_region(typed, region_rules)).select(*LISTING_COLUMNS, "Scraped")


# ---------------------------------------------------------------------------
# Stages 2-6: per-row trace of every cleaning step, then deduplication.
# ---------------------------------------------------------------------------

# Trace columns: the extracted areas, the area after each step, the delete flags.
T_AREA, D_AREA, N_AREA = "__t", "__d", "__n"
AREA_STORED, AREA_TITLE, AREA_DESC = "__a0", "__a1", "__a2"
AREA_HUGE, AREA_SMALL, AREA_LARGE = "__a3", "__a4", "__a5"
HIT_HUGE, HIT_SMALL, HIT_LARGE = "__hit_huge", "__hit_small", "__hit_large"
DEL_MISSING, DEL_TINY, DEL_OVERSIZED = "__del_missing", "__del_tiny", "__del_oversized"
DEL_SALE, DEL_RENT = "__del_sale", "__del_rent"
PPM2 = "__ppm2"
KEY = "calculated"


def _is_missing(c: Column) -> Column:
    return c.isNull() | (c == 0)


def _true(c: Column) -> Column:
    """A predicate as a definite boolean: NULL counts as FALSE (update/delete semantics)."""
    return F.coalesce(c, F.lit(False))


def add_cleaning_trace(listings: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Per-row outcome of every cleaning step after deduplication.

    Each area column is the area as the previous step left it, so the steps
    keep their order; comparisons use the unrounded extracted areas and stored
    areas are rounded half away from zero.  Title and Description stay raw
    here (the key needs them raw); text extraction reads them with no-break
    spaces replaced.

    Reading areas from long free text is the costliest work of the job, so an
    area is only extracted from the rows whose steps can use it: the title area
    where the stored area is missing, the description area where the area is
    still missing or is an apartment area outside the plausible band that no
    repair touches, and the first description area for small-repair candidates.
    Elsewhere the trace holds NULL for them; every step's result is the same.
    """
    apartment = F.col("propertyType") == F.lit(rules.apartment)
    a0 = F.col("livingArea")
    df = listings.withColumn(AREA_STORED, a0)
    t_area = extract_number(replace_nbsp("Title"), rules.title_area_pattern)
    df = df.withColumn(T_AREA, F.when(_is_missing(a0), t_area))
    df = df.withColumn(AREA_TITLE, F.when(_is_missing(a0), round_whole(F.col(T_AREA))).otherwise(a0))
    a1 = F.col(AREA_TITLE)

    # Areas in (small_area_at_most, min(huge, large)] pass every repair unchanged.
    plain = (a1 > rules.small_area_at_most) & (a1 <= min(rules.huge_area_above, rules.large_area_above))
    needs_d = _is_missing(a1) | (apartment & ~F.coalesce(plain, F.lit(False)))
    d_area = extract_number(replace_nbsp("Description"), rules.description_area_pattern)
    df = df.withColumn(D_AREA, F.when(needs_d, d_area))
    d = F.col(D_AREA)
    df = df.withColumn(AREA_DESC, F.when(_is_missing(a1), round_whole(d)).otherwise(a1))
    a2 = F.col(AREA_DESC)
    df = df.withColumn(DEL_MISSING, _is_missing(a2))

    huge = _true(apartment & (a2 > rules.huge_area_above) & d.isNotNull() & (d < a2))
    df = df.withColumn(HIT_HUGE, huge)
    df = df.withColumn(AREA_HUGE, F.when(F.col(HIT_HUGE), round_whole(d)).otherwise(a2))
    a3 = F.col(AREA_HUGE)

    needs_n = _true(apartment & (a3 <= rules.small_area_at_most) & (d > a3))
    n_area = extract_number(replace_nbsp("Description"), rules.first_area_pattern)
    df = df.withColumn(N_AREA, F.when(needs_n, n_area))
    n = F.col(N_AREA)

    small = apartment & (a3 <= rules.small_area_at_most) & (d > a3) & n.isNotNull() & (n != a3) & round_whole(d).isNotNull()
    if rules.small_repair_exempt_ids:
        small = small & ~F.col("Id").isin(list(rules.small_repair_exempt_ids))
    df = df.withColumn(HIT_SMALL, _true(small))
    df = df.withColumn(AREA_SMALL, F.when(F.col(HIT_SMALL), round_whole(d)).otherwise(a3))
    a4 = F.col(AREA_SMALL)

    title = F.col("Title")
    marked = contains_any(title, rules.large_layout_markers)
    large = (
        apartment
        & (a4 > rules.large_area_above)
        & (d < a4)
        & title.isNotNull()
        & ((marked & (d > rules.large_layout_min_area)) | ~marked)
    )
    if rules.large_repair_exempt_ids:
        large = large & ~F.col("Id").isin(list(rules.large_repair_exempt_ids))
    df = df.withColumn(HIT_LARGE, _true(large))
    df = df.withColumn(AREA_LARGE, F.when(F.col(HIT_LARGE), round_whole(d)).otherwise(a4))
    a5 = F.col(AREA_LARGE)

    price = F.col("Price")
    offer = F.col("offerType")
    return df.withColumns(
        {
            DEL_TINY: _true(a5 < rules.min_area),
            DEL_OVERSIZED: _true(apartment & (a5 > rules.max_apartment_area)),
            PPM2: rounded_ratio(price, a5),
            DEL_SALE: _true(
                (offer == "sale")
                & apartment
                & (price > rules.sale_price_soft_cap)
                & ((a5 < rules.outlier_min_area) | (price > rules.sale_price_hard_cap))
            ),
            DEL_RENT: _true(
                (offer == "rent")
                & apartment
                & (price > rules.rent_price_soft_cap)
                & ((a5 < rules.outlier_min_area) | (price > rules.rent_price_hard_cap))
            ),
        }
    )


def cleaning_trace(listings: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Deduplicated adverts with the full per-step trace (see ``add_cleaning_trace``).

    One row per composite key: the newest advert, ties by smallest id, then by
    the remaining columns so reruns keep the same row.  Spark plans the
    ``row_number() = 1`` filter as a top-1 before and after the shuffle.
    """
    keyed = listings.withColumn(KEY, listing_key())
    return keep_latest(add_cleaning_trace(keyed, rules), KEY, rest=LISTING_TIEBREAK)


def normalized_text(df: DataFrame) -> DataFrame:
    """Title and Description with no-break spaces replaced."""
    return df.withColumns({"Title": replace_nbsp("Title"), "Description": replace_nbsp("Description")})


# The steps after the first table, in order: the area column each leaves, and
# the delete flag a deleting step applies.
STEPS = (
    ("dedup_keep_latest", AREA_STORED, None),
    ("normalize_nbsp", AREA_STORED, None),
    ("fill_area_title", AREA_TITLE, None),
    ("fill_area_description", AREA_DESC, None),
    ("drop_missing_area", AREA_DESC, DEL_MISSING),
    ("repair_area_huge", AREA_HUGE, None),
    ("repair_area_small", AREA_SMALL, None),
    ("repair_area_large", AREA_LARGE, None),
    ("drop_tiny_area", AREA_LARGE, DEL_TINY),
    ("drop_oversized_apartments", AREA_LARGE, DEL_OVERSIZED),
    ("price_per_m2", AREA_LARGE, None),
    ("drop_sale_outliers", AREA_LARGE, DEL_SALE),
    ("drop_rent_outliers", AREA_LARGE, DEL_RENT),
)
STEP_NAMES = tuple(name for name, _, _ in STEPS)


def stage(trace: DataFrame, name: str) -> DataFrame:
    """The advert table as it stands after step ``name`` (one of ``STEP_NAMES``), from the trace.

    A projection of the trace: the deletes of the steps so far as one filter,
    the area column that step left, normalised text from ``normalize_nbsp`` on,
    and the price per m² from ``price_per_m2`` on.
    """
    upto = STEP_NAMES.index(name)
    done = STEPS[: upto + 1]
    df = trace
    for _, _, flag in done:
        if flag is not None:
            df = df.where(~F.col(flag))
    if upto >= STEP_NAMES.index("normalize_nbsp"):
        df = normalized_text(df)
    df = df.withColumn("livingArea", F.col(done[-1][1]))
    columns = [F.col(c) for c in LISTING_COLUMNS]
    if upto >= STEP_NAMES.index("price_per_m2"):
        columns.append(F.col(PPM2).alias("PricePerM2"))
    return df.select(*columns)


def clean_listings(raw: DataFrame, region_rules: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """The cleaned advert table (18 columns): every stage above, in order."""
    return stage(cleaning_trace(build_listings(raw, region_rules, rules), rules), "drop_rent_outliers")

