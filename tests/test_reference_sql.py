"""Every job with a reference SQL statement returns the same rows as DuckDB.

Runs at scale 0.01 and on the odd sample (NULLs, repeated rows and keys).
"""

from __future__ import annotations

import os

import pytest

from advertflow import jobs
from advertflow.plans import analytics_sql as A
from advertflow.plans import listings_sql as L
from advertflow.plans import market_sql as M
from advertflow.plans import raw_sql as R
from advertflow.plans import side_tables_sql as S

from compare import assert_same

CASES = {
    "scan_listings": R.SCAN_LISTINGS_SQL,
    "parse_decimal": R.PARSE_DECIMAL_SQL,
    "default_price": R.DEFAULT_PRICE_SQL,
    "date_parts": R.DATE_PARTS_SQL,
    "url_source": R.URL_SOURCE_SQL,
    "fallback_blank": R.FALLBACK_BLANK_SQL,
    "classify_region": R.CLASSIFY_REGION_SQL,
    "filter_since": R.FILTER_SINCE_SQL,
    "filter_price_floor": R.FILTER_PRICE_FLOOR_SQL,
    "filter_categories": R.FILTER_CATEGORIES_SQL,
    "filter_keywords": R.FILTER_KEYWORDS_SQL,
    "filter_located": R.FILTER_LOCATED_SQL,
    "count_since_2019": R.COUNT_SINCE_2019_SQL,
    "unreadable_values": R.UNREADABLE_VALUES_SQL,
    "repeated_advert_ids": R.REPEATED_ADVERT_IDS_SQL,
    "exact_duplicate_rows": R.EXACT_DUPLICATE_ROWS_SQL,
    "unrecognized_districts": R.UNRECOGNIZED_DISTRICTS_SQL,
    "build_listings": L.BUILD_LISTINGS_SQL,
    "clean_listings": L.CLEAN_LISTINGS_SQL,
    "composite_key": L.COMPOSITE_KEY_SQL,
    "rank_within_key": L.RANK_WITHIN_KEY_SQL,
    "list_duplicates": L.LIST_DUPLICATES_SQL,
    "delete_by_keys": L.DELETE_BY_KEYS_SQL,
    "add_column": L.ADD_COLUMN_SQL,
    "extract_area_title": L.EXTRACT_AREA_TITLE_SQL,
    "extract_area_description": L.EXTRACT_AREA_DESCRIPTION_SQL,
    "extract_area_first": L.EXTRACT_AREA_FIRST_SQL,
    "filter_missing_area": L.FILTER_MISSING_AREA_SQL,
    "filter_id_exceptions": L.FILTER_ID_EXCEPTIONS_SQL,
    "filter_layout": L.FILTER_LAYOUT_SQL,
    "filter_on_date": L.FILTER_ON_DATE_SQL,
    "area_origin": L.AREA_ORIGIN_SQL,
    "audit_counts": L.AUDIT_COUNTS_SQL,
    "review_missing_area": L.REVIEW_MISSING_AREA_SQL,
    "review_area_huge": L.REVIEW_AREA_HUGE_SQL,
    "review_area_small": L.REVIEW_AREA_SMALL_SQL,
    "review_area_large": L.REVIEW_AREA_LARGE_SQL,
    "review_area_outliers": L.REVIEW_AREA_OUTLIERS_SQL,
    "review_price_per_m2": L.REVIEW_PRICE_PER_M2_SQL,
    "review_price_outliers": L.REVIEW_PRICE_OUTLIERS_SQL,
    "duplicate_rate_by_source": L.DUPLICATE_RATE_BY_SOURCE_SQL,
    "clean_labels": S.CLEAN_LABELS_SQL,
    "filter_allowlist": S.FILTER_ALLOWLIST_SQL,
    "salary_table": S.SALARY_TABLE_SQL,
    "inflation_table": S.INFLATION_TABLE_SQL,
    "region_month_price_summary": A.REGION_MONTH_PRICE_SUMMARY_SQL,
    "real_price_per_m2": A.REAL_PRICE_PER_M2_SQL,
    "rent_to_wage": A.RENT_TO_WAGE_SQL,
    "rental_yield": A.RENTAL_YIELD_SQL,
    "price_changes": R.PRICE_CHANGES_SQL,
    "time_on_market": A.TIME_ON_MARKET_SQL,
    "real_rent_to_wage": A.REAL_RENT_TO_WAGE_SQL,
    "price_drop_rate": A.PRICE_DROP_RATE_SQL,
    "daily_new_listings_stream": L.DAILY_NEW_LISTINGS_STREAM_SQL,
    "clean_listings_stream": L.CLEAN_LISTINGS_STREAM_SQL,
    "merge_rescrapes": R.MERGE_RESCRAPES_SQL,
    "property_histories": M.PROPERTY_HISTORIES_SQL,
    "comparable_prices": M.COMPARABLE_PRICES_SQL,
    "market_stock": M.MARKET_STOCK_SQL,
    "selling_time_curve": M.SELLING_TIME_CURVE_SQL,
    "rejected_listings": M.REJECTED_LISTINGS_SQL,
    "region_conflicts": M.REGION_CONFLICTS_SQL,
    "recover_regions": M.RECOVER_REGIONS_SQL,
    "listing_versions": M.LISTING_VERSIONS_SQL,
    "market_spells": M.MARKET_SPELLS_SQL,
    "description_premiums": M.DESCRIPTION_PREMIUMS_SQL,
}
CASES.update({f"{name}": sql for name, sql in L.STAGE_SQL.items()})


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    assert_same(getattr(jobs, name)(spark, sf001), sf001, CASES[name])


# Every job with reference SQL, on the odd sample as well.
ODD_CASES = sorted(CASES)


@pytest.mark.parametrize("name", ODD_CASES)
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    assert_same(getattr(jobs, name)(spark, odd), odd, CASES[name])


SPLIT_CASES = [
    "clean_listings",
    "rank_within_key",
    "list_duplicates",
    "delete_by_keys",
    "duplicate_rate_by_source",
    "audit_counts",
    "repeated_advert_ids",
    "exact_duplicate_rows",
    "daily_new_listings_stream",
    "merge_rescrapes",
    "property_histories",
    "rejected_listings",
    "listing_versions",
    "market_spells",
]


@pytest.fixture(scope="module")
def split_tables(sf001):
    """The scale-0.01 tables with the adverts spread over many files (many input partitions)."""
    import shutil
    import tempfile

    import pyarrow.parquet as pq

    folder = tempfile.mkdtemp(prefix="advertflow-split-")
    for name in ("region_rules", "wage_stats", "inflation_rates"):
        shutil.copy(f"{sf001}/{name}.parquet", f"{folder}/{name}.parquet")
    table = pq.read_table(f"{sf001}/listing_items.parquet")
    os.makedirs(f"{folder}/listing_items.parquet")
    # Scrape order, sliced into files so copies and reposts land in different files.
    table = table.sort_by([("updatedAt", "ascending")])
    size = -(-table.num_rows // 9)
    for i in range(9):
        pq.write_table(table.slice(i * size, size), f"{folder}/listing_items.parquet/part-{i:03d}.parquet")
    return folder


@pytest.mark.parametrize("name", SPLIT_CASES)
def test_matches_reference_sql_over_many_input_files(spark, split_tables, sf001, name):
    assert_same(getattr(jobs, name)(spark, split_tables), sf001, CASES[name])
