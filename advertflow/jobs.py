"""Runnable jobs: one function per job, each taking ``(spark, data_dir)``.

``data_dir`` is a folder holding the input tables as ``<name>.parquet``
(``listing_items``, ``region_rules``, ``wage_stats``, ``inflation_rates``).
Every function reads what it needs from there and returns a DataFrame; the
jobs that produce stored tables also write them to the session catalog
(``main_table``, ``salary_table``, ``InflationRate_Table``).
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from advertflow.config import DEFAULT_RULES, CleaningRules
from advertflow.functions.columns import contains_any, extract_number, replace_nbsp
from advertflow.operators import dedup as DD
from advertflow.operators import relational as R
from advertflow.plans import analytics as A
from advertflow.plans import listings as L
from advertflow.plans import market as MK
from advertflow.plans import models as M
from advertflow.plans import neighbourhood as N
from advertflow.plans import profiles as P
from advertflow.plans import properties as PR
from advertflow.plans import raw as RAW
from advertflow.plans import rejects as RJ
from advertflow.plans import reviews as V
from advertflow.plans import side_tables as S
from advertflow.plans import versions as VS
from advertflow.schemas import LISTING_COLUMNS
from advertflow.sources import tables as TB
from advertflow.sources.intermediate import stored
from advertflow.streaming import listings_stream as ST
from advertflow.streaming import market_spells as SP
from advertflow.streaming import upsert_log

MAIN_TABLE = "main_table"
SALARY_TABLE = "salary_table"
SCRAPES_TABLE = "latest_scrapes"
INFLATION_TABLE = "InflationRate_Table"
PROPERTY_TABLE = "advert_properties"
REJECTS_TABLE = "rejected_listings"
VERSIONS_TABLE = "listing_versions"


# --- inputs ----------------------------------------------------------------


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return TB.listing_items(spark, data_dir)


def _listings(spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    return L.build_listings(_raw(spark, data_dir), TB.region_rules(spark, data_dir), rules)


def _scraped(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.scraped_listings(_raw(spark, data_dir), TB.region_rules(spark, data_dir))


def traced_adverts(spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Deduplicated adverts with every cleaning step's outcome recorded per row."""
    return L.cleaning_trace(_listings(spark, data_dir, rules), rules)


def cleaned_adverts(spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """The cleaned advert table, computed without storing it."""
    return L.stage(traced_adverts(spark, data_dir, rules), "drop_rent_outliers")


def keyed_adverts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first advert table with each row's composite key."""
    return _listings(spark, data_dir).withColumn(L.KEY, DD.listing_key())


# --- raw rows ----------------------------------------------------------------


def scan_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw advert row and column, read with the declared schema."""
    return _raw(spark, data_dir)


def parse_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw price and floor-area text read as whole numbers, NULL when unreadable."""
    return RAW.parsed_numbers(_raw(spark, data_dir))


def default_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw price as a whole number, 0 when missing or unreadable."""
    return RAW.price_or_zero(_raw(spark, data_dir))


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posting date and year from the raw posting time (no time-zone conversion)."""
    return RAW.date_parts(_raw(spark, data_dir))


def url_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Portal of each advert: the second dot-separated label of its URL's host."""
    return RAW.sources(_raw(spark, data_dir))


def fallback_blank(spark: SparkSession, data_dir: str) -> DataFrame:
    """District of each advert, falling back to the town when blank."""
    return RAW.districts(_raw(spark, data_dir))


def classify_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """District and region (or 'Not recognized') of every raw advert."""
    return RAW.regions(_raw(spark, data_dir), TB.region_rules(spark, data_dir))


def filter_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw adverts posted on or after 2019-01-01."""
    return RAW.posted_since(_raw(spark, data_dir))


def filter_price_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw adverts whose price reaches their offer type's floor."""
    return RAW.above_price_floor(_raw(spark, data_dir))


def filter_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw adverts that are not auctions nor commercial, land or other property."""
    return RAW.wanted_categories(_raw(spark, data_dir))


def filter_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw adverts whose description does not mention a room (room rentals)."""
    return RAW.without_room_rentals(_raw(spark, data_dir))


def filter_located(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw adverts with a district, a town and a recognised region."""
    return RAW.located_raw(_raw(spark, data_dir), TB.region_rules(spark, data_dir))


def count_since_2019(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile: all raw rows, rows posted since 2019, rows of the first advert table."""
    return P.row_counts(_raw(spark, data_dir), TB.region_rules(spark, data_dir))


def unreadable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation: NULL, blank and unreadable values of the parsed raw columns."""
    return P.unreadable_values(_raw(spark, data_dir))


def repeated_advert_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation: advert ids found on more than one raw row."""
    return P.repeated_ids(_raw(spark, data_dir))


def exact_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation: raw rows that are exact copies of another row."""
    return P.exact_copies(_raw(spark, data_dir))


def unrecognized_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """District values that leave otherwise usable adverts without a region."""
    return P.unrecognized_districts(_raw(spark, data_dir), TB.region_rules(spark, data_dir))


# --- the advert table ---------------------------------------------------------


def build_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first advert table, stored as ``main_table``."""
    return TB.replace_table(_listings(spark, data_dir), MAIN_TABLE)


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned advert table, stored as ``main_table``, with its audit counts
    (``main_table_audit``) recorded while the table is written."""
    built, traced = Observation("built"), Observation("traced")
    listings = _listings(spark, data_dir).observe(built, F.count(F.lit(1)).alias("build_listings"))
    trace = L.cleaning_trace(listings).observe(traced, *V.survivor_step_counts())
    stored = TB.replace_table(L.stage(trace, "drop_rent_outliers"), MAIN_TABLE)
    counts = {**built.get, **traced.get}
    counts["dedup_keep_latest"] = counts["build_listings"] - counts["normalize_nbsp"]
    TB.replace_table(V.audit_table(spark, counts), MAIN_TABLE + "_audit")
    return stored


def composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text key identifying the same advert across reposts, per first-table row."""
    return keyed_adverts(spark, data_dir).select("Id", L.KEY)


def rank_within_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position of every first-table advert within its key, newest first."""
    # Rows tied in key, date and id are alike in these columns, so only they are ranked.
    keyed = keyed_adverts(spark, data_dir).select("Id", L.KEY, "Date")
    return DD.rank_latest(keyed, L.KEY).select("Id", L.KEY, "Date", F.col("cc").cast("int"))


def list_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adverts deduplication removes, with key and rank, by key then newest first."""
    adverts = keyed_adverts(spark, data_dir)
    digest = F.md5("Description")
    dups = DD.duplicates(adverts.withColumn("Description", digest), L.KEY, rest=DD.LISTING_TIEBREAK)
    # Only the texts of ranked-out adverts are fetched, each once.
    texts = adverts.select(digest.alias("digest"), F.col("Description").alias("text")).join(dups, F.col("digest") == F.col("Description"), "left_semi")
    dups = dups.join(texts.groupBy("digest").agg(F.first("text").alias("text")), F.col("Description") == F.col("digest"))
    dups = dups.withColumn("Description", F.col("text")).select(L.KEY, F.col("cc").cast("int"), *LISTING_COLUMNS)
    return R.sort(dups, [(L.KEY, "asc"), ("Date", "desc")])


def dedup_keep_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest advert of every composite key."""
    return L.stage(traced_adverts(spark, data_dir), "dedup_keep_latest")


def delete_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplication in its delete-by-id form: every advert whose id was ranked out goes."""
    keyed = keyed_adverts(spark, data_dir)
    ranked_out = DD.ranked_out_ids(keyed, L.KEY)
    return R.delete_by_keys(keyed, ranked_out, "Id").select(*LISTING_COLUMNS)


def add_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated adverts with the typed, empty price-per-m² column."""
    return R.add_column(dedup_keep_latest(spark, data_dir), "PricePerM2", "bigint")


def normalize_nbsp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated adverts with no-break spaces replaced in title and description."""
    return L.stage(traced_adverts(spark, data_dir), "normalize_nbsp")


def _extracted(spark: SparkSession, data_dir: str, text: str, pattern: str, out: str) -> DataFrame:
    # read before deduplication, so the text is not shuffled
    rows = keyed_adverts(spark, data_dir).withColumn(out, extract_number(replace_nbsp(text), pattern))
    return DD.keep_latest(rows, L.KEY, rest=DD.LISTING_TIEBREAK).select("Id", out)


def extract_area_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Floor area written in each advert title."""
    return _extracted(spark, data_dir, "Title", DEFAULT_RULES.title_area_pattern, "T")


def extract_area_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """First floor area of two or more digits in each description."""
    return _extracted(spark, data_dir, "Description", DEFAULT_RULES.description_area_pattern, "D")


def extract_area_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """First floor area of any length in each description."""
    return _extracted(spark, data_dir, "Description", DEFAULT_RULES.first_area_pattern, "N")


def filter_missing_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated adverts whose floor area is missing or 0."""
    return dedup_keep_latest(spark, data_dir).where(R.missing("livingArea"))


def filter_id_exceptions(spark: SparkSession, data_dir: str, ids: tuple[str, ...] = ()) -> DataFrame:
    """Deduplicated adverts minus the exempt ids (none by default)."""
    return R.except_ids(dedup_keep_latest(spark, data_dir), "Id", ids)


def filter_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adverts whose title names a large layout (guard of the large-area repair)."""
    rows = normalize_nbsp(spark, data_dir)
    return rows.where(contains_any("Title", DEFAULT_RULES.large_layout_markers)).select("Id", "Title")


def fill_area_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adverts after filling a missing area from the title."""
    return L.stage(traced_adverts(spark, data_dir), "fill_area_title")


def fill_area_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adverts after filling a still missing area from the description."""
    return L.stage(traced_adverts(spark, data_dir), "fill_area_description")


def drop_missing_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adverts after deleting those whose area could not be recovered."""
    return L.stage(traced_adverts(spark, data_dir), "drop_missing_area")


def repair_area_huge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adverts after replacing apartment areas over 350 m² from the description."""
    return L.stage(traced_adverts(spark, data_dir), "repair_area_huge")


def repair_area_small(spark: SparkSession, data_dir: str, exempt_ids: tuple[str, ...] = ()) -> DataFrame:
    """Adverts after replacing apartment areas of at most 15 m² from the description; those of ``exempt_ids`` stay as they are."""
    rules = replace(DEFAULT_RULES, small_repair_exempt_ids=exempt_ids)
    return L.stage(traced_adverts(spark, data_dir, rules), "repair_area_small")


def repair_area_large(spark: SparkSession, data_dir: str, exempt_ids: tuple[str, ...] = ()) -> DataFrame:
    """Adverts after replacing apartment areas over 200 m² unless a large layout is named; those of ``exempt_ids`` stay as they are."""
    rules = replace(DEFAULT_RULES, large_repair_exempt_ids=exempt_ids)
    return L.stage(traced_adverts(spark, data_dir, rules), "repair_area_large")


def drop_tiny_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adverts after deleting areas under 9 m²."""
    return L.stage(traced_adverts(spark, data_dir), "drop_tiny_area")


def drop_oversized_apartments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adverts after deleting apartments over 370 m²."""
    return L.stage(traced_adverts(spark, data_dir), "drop_oversized_apartments")


def price_per_m2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adverts with the price per m² added."""
    return L.stage(traced_adverts(spark, data_dir), "price_per_m2")


def drop_sale_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adverts after deleting apartments for sale with implausible prices."""
    return L.stage(traced_adverts(spark, data_dir), "drop_sale_outliers")


def drop_rent_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adverts after deleting apartments for rent with implausible rents: the cleaned table."""
    return L.stage(traced_adverts(spark, data_dir), "drop_rent_outliers")


def filter_on_date(spark: SparkSession, data_dir: str, day: str = "2021-02-10") -> DataFrame:
    """Spot check: cleaned apartment adverts posted on one day (2021-02-10 by default)."""
    return R.on_date(cleaned_adverts(spark, data_dir), "Date", day, F.col("propertyType") == "apartment")


def area_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every cleaned advert, the step that set its final floor area."""
    return V.area_origin(traced_adverts(spark, data_dir))


def audit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows each cleaning step touched, in step order."""
    return V.audit_counts(_listings(spark, data_dir))


# --- review reports ------------------------------------------------------------


def review_missing_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review: apartments still without an area after both fills."""
    return V.missing_area(traced_adverts(spark, data_dir))


def review_area_huge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review: apartment areas over 350 m² the huge-area repair replaces."""
    return V.area_huge(traced_adverts(spark, data_dir))


def review_area_small(spark: SparkSession, data_dir: str, exempt_ids: tuple[str, ...] = ()) -> DataFrame:
    """Review: apartment areas of at most 15 m² the small-area repair replaces, without ``exempt_ids``."""
    rules = replace(DEFAULT_RULES, small_repair_exempt_ids=exempt_ids)
    return V.area_small(traced_adverts(spark, data_dir, rules))


def review_area_large(spark: SparkSession, data_dir: str, exempt_ids: tuple[str, ...] = ()) -> DataFrame:
    """Review: apartment areas over 200 m² the large-area repair replaces, without ``exempt_ids``."""
    rules = replace(DEFAULT_RULES, large_repair_exempt_ids=exempt_ids)
    return V.area_large(traced_adverts(spark, data_dir, rules))


def review_area_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review: adverts the two area bounds delete."""
    return V.area_outliers(traced_adverts(spark, data_dir))


def review_price_per_m2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review: apartments by price per m², cheapest first."""
    return V.price_per_m2(traced_adverts(spark, data_dir))


def review_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review: apartments the two price bounds delete."""
    return V.price_outliers(traced_adverts(spark, data_dir))


# --- side tables ------------------------------------------------------------------


def clean_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wage rows with readable region names and the year cut from the period text."""
    return S.readable_wage_labels(TB.wage_stats(spark, data_dir))


def filter_allowlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wage rows of the 14 regions."""
    return S.regional_wage_rows(TB.wage_stats(spark, data_dir))


def salary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The regional wage table, stored as ``salary_table``."""
    return TB.replace_table(S.salary_table(TB.wage_stats(spark, data_dir)), SALARY_TABLE)


def inflation_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly inflation table, recreated as ``InflationRate_Table`` and listed by date."""
    return S.load_inflation_table(spark, TB.inflation_rates(spark, data_dir), INFLATION_TABLE)


# --- analyses -------------------------------------------------------------------------


def region_month_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price per m² by region, offer type, property type and posting month."""
    return A.region_month_price_summary(cleaned_adverts(spark, data_dir))


def real_price_per_m2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned advert's price per m² deflated by its posting month's price index."""
    rates = S.inflation_rows(TB.inflation_rates(spark, data_dir))
    return A.real_price_per_m2(cleaned_adverts(spark, data_dir), rates)


def rent_to_wage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average apartment rent against the average monthly wage per region and year."""
    salaries = S.salary_table(TB.wage_stats(spark, data_dir))
    return A.rent_to_wage(cleaned_adverts(spark, data_dir), salaries)


def real_rent_to_wage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apartment rents against wages per region and year, both deflated by the price index."""
    rates = S.inflation_rows(TB.inflation_rates(spark, data_dir))
    salaries = S.salary_table(TB.wage_stats(spark, data_dir))
    return A.real_rent_to_wage(cleaned_adverts(spark, data_dir), salaries, rates)


def duplicate_rate_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per portal: first-table adverts and the share deduplication removes."""
    return A.duplicate_rate_by_source(keyed_adverts(spark, data_dir), L.KEY)


def approx_distinct_listing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region: estimated distinct composite keys before deduplication."""
    return A.approx_distinct_keys(keyed_adverts(spark, data_dir), L.KEY)


def approx_price_per_m2_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region and offer type: estimated quartiles of apartment price per m²."""
    return A.approx_price_per_m2_quantiles(cleaned_adverts(spark, data_dir))


def rental_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region and month: median rent and sale price per m² and the gross rental yield."""
    return A.rental_yield(cleaned_adverts(spark, data_dir))


def price_drop_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region and month of first scrape: the share of re-scraped adverts whose price was cut."""
    return A.price_drop_rate(P.price_changes(_raw(spark, data_dir)), _listings(spark, data_dir))


def time_on_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from posting to the last scrape of the cleaned adverts, by region, types and month."""
    return A.time_on_market(cleaned_adverts(spark, data_dir), _raw(spark, data_dir))


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per re-scraped advert id: first and last scraped price and the change."""
    return P.price_changes(_raw(spark, data_dir))


def region_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly price index per region, net of property type, layout and area."""
    return MK.region_price_index(cleaned_adverts(spark, data_dir))


def comparable_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned advert's price per m² against that of similar recent adverts within 2 km."""
    return N.comparable_prices(cleaned_adverts(spark, data_dir))


def description_premiums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of apartment descriptions with how their adverts' prices compare with the usual."""
    return A.description_premiums(cleaned_adverts(spark, data_dir))


# --- adverts over time ----------------------------------------------------------------


def property_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adverts of the same property with their first and last price; stores each advert's property as ``advert_properties``."""
    listings = _scraped(spark, data_dir)
    properties = TB.replace_table(PR.advert_properties(listings), PROPERTY_TABLE)
    return PR.property_histories(listings, properties)


def market_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adverts on the market at each month end with their median price then."""
    return MK.market_stock(_scraped(spark, data_dir))


def selling_time_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of adverts still on the market after each number of days."""
    return MK.selling_time_curve(_scraped(spark, data_dir))


def listing_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dated history of every advert, stored as ``listing_versions``."""
    return TB.replace_table(VS.versions(VS.scrapes(_raw(spark, data_dir))), VERSIONS_TABLE).drop("scrapes")


def merge_listing_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored ``listing_versions`` after merging the scrapes in ``data_dir`` into it, late and repeated ones included."""
    return TB.replace_table(VS.merged(spark.table(VERSIONS_TABLE), _raw(spark, data_dir)), VERSIONS_TABLE).drop("scrapes")


# --- rows and regions to check ----------------------------------------------------------


def rejected_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row missing from the cleaned table, with the step that dropped it; stored as ``rejected_listings``."""
    return TB.replace_table(RJ.rejected_listings(_raw(spark, data_dir), TB.region_rules(spark, data_dir)), REJECTS_TABLE)


def region_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adverts that an address fragment puts into another region than their district's own."""
    return RJ.region_conflicts(_listings(spark, data_dir), TB.region_rules(spark, data_dir))


def recover_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable adverts without a recognised region, with the region of the adverts around them."""
    return N.recover_regions(_raw(spark, data_dir), TB.region_rules(spark, data_dir))


# --- streaming --------------------------------------------------------------------------
# Each run processes every file available and returns the result.  Its checkpoint and
# change log lie in ``state_dir``, from which a later run goes on; without one, a run starts
# afresh in a new folder under the session's checkpoint directory.


def _advert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw adverts as a stream: the file ``listing_items.parquet`` of ``data_dir``, or the files in a folder of that name."""
    # A stream reads a single file only by a pattern; this one matches no other name.
    return ST.raw_stream(spark, TB.table_path(data_dir, "{listing_items}"), file_glob="*.parquet")


def daily_new_listings_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Streaming: usable new adverts per posting day and region, late rows included."""
    run = state_dir or upsert_log.run_folder(spark, "daily_new_listings_stream")
    query = ST.start_daily_new_listings(
        _advert_stream(spark, data_dir), TB.region_rules(spark, data_dir), f"{run}/checkpoint", f"{run}/log"
    )
    query.awaitTermination()
    return ST.current_daily_new_listings(spark, f"{run}/log")


def clean_listings_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Streaming: the cleaned advert table, kept current as ``main_table`` while scrapes arrive."""
    run = state_dir or upsert_log.run_folder(spark, "clean_listings_stream")
    query = ST.start_clean_listings(
        _advert_stream(spark, data_dir), TB.region_rules(spark, data_dir), f"{run}/checkpoint", f"{run}/log"
    )
    query.awaitTermination()
    return ST.current_clean_listings(spark, f"{run}/log")


def merge_rescrapes(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Streaming upsert: the latest scraped version of every advert id, stored as ``latest_scrapes``."""
    run = state_dir or upsert_log.run_folder(spark, "merge_rescrapes")
    query = ST.start_merge_rescrapes(_advert_stream(spark, data_dir), f"{run}/checkpoint", f"{run}/log")
    query.awaitTermination()
    return TB.replace_table(ST.current_rescrapes(spark, f"{run}/log"), SCRAPES_TABLE)


def market_spells(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Streaming: the periods in which each advert was online."""
    run = state_dir or upsert_log.run_folder(spark, "market_spells")
    SP.start_market_spells(_advert_stream(spark, data_dir), f"{run}/checkpoint", f"{run}/log").awaitTermination()
    return SP.current_market_spells(spark, f"{run}/log")


# --- models -------------------------------------------------------------------------------


def price_per_m2_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned advert scored by a price-per-m² model trained on four fifths of them."""
    clean = stored(cleaned_adverts(spark, data_dir).drop("Description"), "cleaned-adverts")
    return M.score_price_per_m2(clean, M.fit_price_per_m2(clean))


def missing_area_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adverts the cleaning job deletes for want of an area, with an area predicted from the rest."""
    trace = traced_adverts(spark, data_dir)
    clean = L.stage(trace, "drop_rent_outliers")
    return M.predict_missing_area(trace, M.fit_missing_area(clean))
