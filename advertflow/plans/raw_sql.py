"""Reference SQL (DuckDB dialect) for the jobs over raw advert rows and their profiles.

Same conventions as ``listings_sql``: input tables are views under their own
names, and the tests compare these statements with the Spark jobs.
"""

from __future__ import annotations

from advertflow.plans.listings_sql import (
    BUILD_LISTINGS_CTE,
    DISTRICT,
    POSTING_DATE,
    PRICE_OR_ZERO,
    RAW_FILTER,
    REGION_OF,
    ROOM_RENTAL_TEST,
    SOURCE,
    _parse,
)

SCAN_LISTINGS_SQL = "SELECT * FROM listing_items"
PARSE_DECIMAL_SQL = (
    f"SELECT id, {_parse('data_priceTotal')} AS price, {_parse('data_livingArea')} AS area FROM listing_items"
)
DEFAULT_PRICE_SQL = f"SELECT id, {PRICE_OR_ZERO} AS price_or_zero FROM listing_items"
DATE_PARTS_SQL = (
    f"SELECT id, {POSTING_DATE} AS Date, CAST(year({POSTING_DATE}) AS INTEGER) AS Year FROM listing_items"
)
URL_SOURCE_SQL = f"SELECT id, {SOURCE} AS Source FROM listing_items"
FALLBACK_BLANK_SQL = f"SELECT id, {DISTRICT} AS District FROM listing_items"
CLASSIFY_REGION_SQL = f"""WITH d AS (SELECT id, data_address, {DISTRICT} AS District FROM listing_items)
SELECT id, District, {REGION_OF.format(district='District', address='data_address')} AS Region FROM d"""
FILTER_SINCE_SQL = "SELECT * FROM listing_items WHERE createdAt >= '2019-01-01'"
FILTER_PRICE_FLOOR_SQL = f"""SELECT * FROM listing_items
WHERE (data_offerType = 'rent' AND {PRICE_OR_ZERO} >= 4000) OR (data_offerType = 'sale' AND {PRICE_OR_ZERO} >= 2000000)"""
FILTER_CATEGORIES_SQL = """SELECT * FROM listing_items
WHERE data_offerType IS NOT NULL AND data_offerType <> 'auction'
  AND data_type IS NOT NULL AND data_type NOT IN ('commercial', 'land', 'other')"""
FILTER_KEYWORDS_SQL = f"SELECT * FROM listing_items WHERE data_description IS NOT NULL AND {ROOM_RENTAL_TEST}"
FILTER_LOCATED_SQL = f"""WITH d AS (SELECT id, data_city, data_address, {DISTRICT} AS District FROM listing_items),
r AS (SELECT *, {REGION_OF.format(district='District', address='data_address')} AS Region FROM d)
SELECT id, data_city, District, Region FROM r
WHERE District <> '' AND data_city <> '' AND Region <> 'Not recognized'"""

COUNT_SINCE_2019_SQL = f"""WITH {BUILD_LISTINGS_CTE}
SELECT (SELECT count(*) FROM listing_items) AS total_rows,
    (SELECT count(*) FROM listing_items WHERE createdAt >= '2019-01-01') AS rows_since_2019,
    (SELECT count(*) FROM listings) AS listings_rows"""


def _unreadable(col: str, parsed: str) -> str:
    return f"""SELECT '{col}' AS "column",
    count(*) FILTER (WHERE {col} IS NULL) AS null_rows,
    count(*) FILTER (WHERE {col} IS NOT NULL AND trim({col}, ' ') = '') AS blank_rows,
    count(*) FILTER (WHERE {col} IS NOT NULL AND trim({col}, ' ') <> '' AND {parsed} IS NULL) AS unreadable_rows
FROM listing_items"""


UNREADABLE_VALUES_SQL = " UNION ALL ".join(
    [
        _unreadable("createdAt", POSTING_DATE),
        _unreadable("data_priceTotal", _parse("data_priceTotal")),
        _unreadable("data_livingArea", _parse("data_livingArea")),
    ]
)

REPEATED_ADVERT_IDS_SQL = """WITH v AS (
    SELECT id, count(*) AS c, min(updatedAt) AS lo, max(updatedAt) AS hi
    FROM listing_items
    GROUP BY id, createdAt, updatedAt, data_title, data_description, data_arrangement, data_offerType,
        data_type, data_priceTotal, data_priceCurrency, data_livingArea, data_url,
        googleGeometry_location_coordinates_0, googleGeometry_location_coordinates_1,
        data_address, data_city, data_district)
SELECT id, CAST(sum(c) AS BIGINT) AS n_rows, count(*) AS n_versions, min(lo) AS first_scraped,
    max(hi) AS last_scraped
FROM v GROUP BY id HAVING sum(c) >= 2"""

EXACT_DUPLICATE_ROWS_SQL = """SELECT t AS total_rows, d AS distinct_rows, t - d AS copy_rows FROM (
    SELECT (SELECT count(*) FROM listing_items) AS t,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM listing_items)) AS d)"""

UNRECOGNIZED_DISTRICTS_SQL = f"""WITH d AS (
    SELECT data_address, {DISTRICT} AS District FROM listing_items WHERE {RAW_FILTER}),
r AS (SELECT *, {REGION_OF.format(district='District', address='data_address')} AS Region FROM d)
SELECT District, count(*) AS rows FROM r WHERE Region = 'Not recognized' GROUP BY District"""

MERGE_RESCRAPES_SQL = """SELECT * EXCLUDE (ts, rn) FROM (
    SELECT *, TRY_CAST(updatedAt AS TIMESTAMPTZ) AS ts,
        row_number() OVER (PARTITION BY id ORDER BY TRY_CAST(updatedAt AS TIMESTAMPTZ) DESC NULLS LAST,
            createdAt DESC NULLS LAST, updatedAt DESC NULLS LAST, data_title DESC NULLS LAST,
            data_description DESC NULLS LAST, data_arrangement DESC NULLS LAST, data_offerType DESC NULLS LAST,
            data_type DESC NULLS LAST, data_priceTotal DESC NULLS LAST, data_priceCurrency DESC NULLS LAST,
            data_livingArea DESC NULLS LAST, data_url DESC NULLS LAST,
            googleGeometry_location_coordinates_0 DESC NULLS LAST, googleGeometry_location_coordinates_1 DESC NULLS LAST,
            data_address DESC NULLS LAST, data_city DESC NULLS LAST, data_district DESC NULLS LAST) AS rn
    FROM listing_items) WHERE rn = 1"""

PRICE_CHANGES_SQL = f"""WITH p AS (
    SELECT id, updatedAt, TRY_CAST(updatedAt AS TIMESTAMPTZ) AS ts, {_parse('data_priceTotal')} AS price
    FROM listing_items),
q AS (SELECT * FROM p WHERE ts IS NOT NULL AND price IS NOT NULL),
g AS (SELECT id, count(DISTINCT ts) AS scrapes,
        arg_min(price, (ts, price, updatedAt)) AS first_price, arg_min(updatedAt, (ts, price, updatedAt)) AS first_scraped,
        arg_max(price, (ts, price, updatedAt)) AS last_price, arg_max(updatedAt, (ts, price, updatedAt)) AS last_scraped
      FROM q GROUP BY id HAVING count(DISTINCT ts) >= 2)
SELECT id, scrapes, first_scraped, last_scraped, first_price, last_price, last_price - first_price AS price_change,
    CAST(last_price AS DOUBLE) / CAST(nullif(first_price, 0) AS DOUBLE) - 1.0 AS price_change_share
FROM g"""
