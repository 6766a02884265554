"""Reference SQL (DuckDB dialect) for the advert cleaning job.

Each constant states what one job returns, over the input tables registered
as views under their own names (``listing_items``, ``region_rules``,
``wage_stats``, ``inflation_rates``).  The tests run them in DuckDB and
compare with the Spark jobs; they are a second, independent statement of the
same rules, not the way the jobs run.
"""

from __future__ import annotations

from advertflow.config import (
    DESCRIPTION_AREA_PATTERN,
    FIRST_AREA_PATTERN,
    LARGE_LAYOUT_MARKERS,
    ROOM_RENTAL_PATTERNS,
    TITLE_AREA_PATTERN,
)

NUMERAL = "'[+-]?[0-9]+([.][0-9]+)?'"


def _parse(c: str) -> str:
    return f"(CASE WHEN regexp_full_match({c}, {NUMERAL}) THEN TRY_CAST({c} AS DECIMAL(38,0)) END)"


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _extract(text: str, pattern: str) -> str:
    return (
        f"TRY_CAST(replace(replace(regexp_extract(trim(replace({text}, chr(160), ' '), ' '), "
        f"{_q('(?i)' + pattern)}, 1), ' ', ''), ',', '.') AS DOUBLE)"
    )


PRICE_OR_ZERO = f"CAST(coalesce({_parse('data_priceTotal')}, 0) AS DECIMAL(38,0))"
POSTING_DATE = (
    "(CASE WHEN regexp_full_match(substr(createdAt, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN TRY_CAST(substr(createdAt, 1, 10) AS DATE) END)"
)
DISTRICT = "coalesce(nullif(trim(data_district, ' '), ''), data_city)"
SOURCE = "split_part(split_part(data_url, '/', 3), '.', 2)"

ROOM_RENTAL_TEST = " AND ".join(
    f"NOT contains(lower(data_description), lower({_q(p)}))" for p in ROOM_RENTAL_PATTERNS
)

# Region of the first matching rule for a District / Address pair.
REGION_OF = """coalesce((
    SELECT r.region FROM region_rules r
    WHERE r.match_value <> '' AND (
        (r.match_kind = 'district' AND r.match_value = {district})
        OR (r.match_kind = 'address' AND contains(lower({address}), lower(r.match_value))))
    ORDER BY r.rule_order, r.region LIMIT 1), 'Not recognized')"""

RAW_FILTER = f"""createdAt >= '2019-01-01'
    AND ((data_offerType = 'rent' AND {PRICE_OR_ZERO} >= 4000)
         OR (data_offerType = 'sale' AND {PRICE_OR_ZERO} >= 2000000))
    AND data_offerType <> 'auction'
    AND data_type NOT IN ('commercial', 'land', 'other')
    AND data_description IS NOT NULL AND {ROOM_RENTAL_TEST}"""

LISTING_SELECT = """Id, Date, Title, Description, Arrangement, offerType, propertyType, Price, Currency,
    livingArea, Source, Longitude, Latitude, Address, City, District, Region"""

# build_listings: typed, filtered, region-tagged adverts.
BUILD_LISTINGS_CTE = f"""typed AS (
    SELECT id AS Id, {POSTING_DATE} AS Date, data_title AS Title, data_description AS Description,
        data_arrangement AS Arrangement, data_offerType AS offerType, data_type AS propertyType,
        {PRICE_OR_ZERO} AS Price, data_priceCurrency AS Currency,
        {_parse('data_livingArea')} AS livingArea, {SOURCE} AS Source,
        googleGeometry_location_coordinates_0 AS Longitude,
        googleGeometry_location_coordinates_1 AS Latitude,
        data_address AS Address, data_city AS City, {DISTRICT} AS District
    FROM listing_items
    WHERE {RAW_FILTER}
),
tagged AS (
    SELECT *, {REGION_OF.format(district='District', address='Address')} AS Region FROM typed
),
listings AS (
    SELECT {LISTING_SELECT} FROM tagged
    WHERE District <> '' AND City <> '' AND Region <> 'Not recognized'
)"""

BUILD_LISTINGS_SQL = f"WITH {BUILD_LISTINGS_CTE} SELECT * FROM listings"

KEY = (
    "coalesce(propertyType, '') || '-' || coalesce(offerType, '') || '-' || "
    "coalesce(CAST(livingArea AS VARCHAR), '') || '-' || coalesce(CAST(Price AS VARCHAR), '') || '-' || "
    "coalesce(CAST(year(Date) AS VARCHAR), '') || '-' || coalesce(City, '') || '-' || "
    "coalesce(District, '') || '-' || coalesce(Region, '') || '-' || coalesce(Title, '')"
)
LATEST_FIRST = (
    "Date DESC NULLS FIRST, Id ASC NULLS LAST, md5(Description) ASC NULLS FIRST, Arrangement ASC NULLS FIRST, "
    "Currency ASC NULLS FIRST, Source ASC NULLS FIRST, Longitude ASC NULLS FIRST, "
    "Latitude ASC NULLS FIRST, Address ASC NULLS FIRST"
)

MARKED = "(" + " OR ".join(f"contains(Title, {_q(m)})" for m in LARGE_LAYOUT_MARKERS) + ")"


def _round(x: str) -> str:
    return f"TRY_CAST(round({x}) AS DECIMAL(38,0))"


def _ratio(p: str, a: str) -> str:
    hp, ha = f"CAST({p} AS HUGEINT)", f"CAST(nullif({a}, 0) AS HUGEINT)"
    r = f"({hp} % {ha})"
    return (
        f"TRY_CAST((({hp} - {r}) // {ha}) + CASE WHEN abs({r}) >= abs({ha}) - abs({r}) "
        f"THEN sign({hp}) * sign({ha}) ELSE 0 END AS BIGINT)"
    )


# Per-step trace after deduplication; the area after every step and the delete flags.
TRACE_CTE = f"""{BUILD_LISTINGS_CTE},
keyed AS (SELECT *, {KEY} AS calculated FROM listings),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY calculated ORDER BY {LATEST_FIRST}) AS cc FROM keyed
),
deduped AS (SELECT {LISTING_SELECT}, calculated FROM ranked WHERE cc = 1),
t0 AS (
    SELECT *, {_extract('Title', TITLE_AREA_PATTERN)} AS T,
        {_extract('Description', DESCRIPTION_AREA_PATTERN)} AS D,
        {_extract('Description', FIRST_AREA_PATTERN)} AS N,
        livingArea AS a0,
        propertyType = 'apartment' AS apt
    FROM deduped
),
t1 AS (SELECT *, CASE WHEN a0 IS NULL OR a0 = 0 THEN {_round('T')} ELSE a0 END AS a1 FROM t0),
t2 AS (SELECT *, CASE WHEN a1 IS NULL OR a1 = 0 THEN {_round('D')} ELSE a1 END AS a2 FROM t1),
t3 AS (SELECT *, coalesce(a2 IS NULL OR a2 = 0, false) AS del_missing,
    coalesce(apt AND a2 > 350 AND D IS NOT NULL AND D < a2, false) AS hit_huge FROM t2),
t4 AS (SELECT *, CASE WHEN hit_huge THEN {_round('D')} ELSE a2 END AS a3 FROM t3),
t5 AS (SELECT *, coalesce(apt AND a3 <= 15 AND D > a3 AND N IS NOT NULL AND N <> a3, false) AS hit_small FROM t4),
t6 AS (SELECT *, CASE WHEN hit_small THEN {_round('D')} ELSE a3 END AS a4 FROM t5),
t7 AS (SELECT *, coalesce(apt AND a4 > 200 AND D < a4 AND Title IS NOT NULL
    AND (({MARKED} AND D > 70) OR NOT {MARKED}), false) AS hit_large FROM t6),
t8 AS (SELECT *, CASE WHEN hit_large THEN {_round('D')} ELSE a4 END AS a5 FROM t7),
trace AS (
    SELECT *,
        coalesce(a5 < 9, false) AS del_tiny,
        coalesce(apt AND a5 > 370, false) AS del_oversized,
        {_ratio('Price', 'a5')} AS ppm2,
        coalesce(offerType = 'sale' AND apt AND Price > 40000000 AND (a5 < 120 OR Price > 85000000), false)
            AS del_sale,
        coalesce(offerType = 'rent' AND apt AND Price > 150000 AND (a5 < 120 OR Price > 250000), false)
            AS del_rent
    FROM t8
)"""

NORMALIZED = "replace(Title, chr(160), ' ') AS Title, replace(Description, chr(160), ' ') AS Description"


def _stage_select(area: str, ppm2: bool = False, normalized: bool = True) -> str:
    text = NORMALIZED if normalized else "Title, Description"
    cols = (
        f"Id, Date, {text}, Arrangement, offerType, propertyType, Price, Currency, "
        f"{area} AS livingArea, Source, Longitude, Latitude, Address, City, District, Region"
    )
    return cols + (", ppm2 AS PricePerM2" if ppm2 else "")


CLEAN_WHERE = "NOT del_missing AND NOT del_tiny AND NOT del_oversized AND NOT del_sale AND NOT del_rent"
CLEAN_LISTINGS_CTE = f"""{TRACE_CTE},
clean AS (SELECT {_stage_select('a5', ppm2=True)} FROM trace WHERE {CLEAN_WHERE})"""
CLEAN_LISTINGS_SQL = f"WITH {CLEAN_LISTINGS_CTE} SELECT * FROM clean"

STAGE_SQL = {
    "dedup_keep_latest": f"WITH {TRACE_CTE} SELECT {_stage_select('a0', normalized=False)} FROM trace",
    "normalize_nbsp": f"WITH {TRACE_CTE} SELECT {_stage_select('a0')} FROM trace",
    "fill_area_title": f"WITH {TRACE_CTE} SELECT {_stage_select('a1')} FROM trace",
    "fill_area_description": f"WITH {TRACE_CTE} SELECT {_stage_select('a2')} FROM trace",
    "drop_missing_area": f"WITH {TRACE_CTE} SELECT {_stage_select('a2')} FROM trace WHERE NOT del_missing",
    "repair_area_huge": f"WITH {TRACE_CTE} SELECT {_stage_select('a3')} FROM trace WHERE NOT del_missing",
    "repair_area_small": f"WITH {TRACE_CTE} SELECT {_stage_select('a4')} FROM trace WHERE NOT del_missing",
    "repair_area_large": f"WITH {TRACE_CTE} SELECT {_stage_select('a5')} FROM trace WHERE NOT del_missing",
    "drop_tiny_area": f"WITH {TRACE_CTE} SELECT {_stage_select('a5')} FROM trace "
    "WHERE NOT del_missing AND NOT del_tiny",
    "drop_oversized_apartments": f"WITH {TRACE_CTE} SELECT {_stage_select('a5')} FROM trace "
    "WHERE NOT del_missing AND NOT del_tiny AND NOT del_oversized",
    "price_per_m2": f"WITH {TRACE_CTE} SELECT {_stage_select('a5', ppm2=True)} FROM trace "
    "WHERE NOT del_missing AND NOT del_tiny AND NOT del_oversized",
    "drop_sale_outliers": f"WITH {TRACE_CTE} SELECT {_stage_select('a5', ppm2=True)} FROM trace "
    "WHERE NOT del_missing AND NOT del_tiny AND NOT del_oversized AND NOT del_sale",
    "drop_rent_outliers": CLEAN_LISTINGS_SQL,
}


KEYED_SQL = f"WITH {BUILD_LISTINGS_CTE}, keyed AS (SELECT *, {KEY} AS calculated FROM listings)"
RANKED_SQL = (
    f"{KEYED_SQL}, ranked AS (SELECT *, row_number() OVER (PARTITION BY calculated ORDER BY {LATEST_FIRST}) AS cc "
    "FROM keyed)"
)

COMPOSITE_KEY_SQL = f"{KEYED_SQL} SELECT Id, calculated FROM keyed"
RANK_WITHIN_KEY_SQL = f"{RANKED_SQL} SELECT Id, calculated, Date, CAST(cc AS INTEGER) AS cc FROM ranked"
LIST_DUPLICATES_SQL = (
    f"{RANKED_SQL} SELECT calculated, CAST(cc AS INTEGER) AS cc, {LISTING_SELECT} FROM ranked WHERE cc > 1 "
    "ORDER BY calculated, Date DESC NULLS FIRST"
)
DELETE_BY_KEYS_SQL = (
    f"{RANKED_SQL} SELECT {LISTING_SELECT} FROM keyed WHERE Id NOT IN (SELECT Id FROM ranked WHERE cc > 1)"
)
ADD_COLUMN_SQL = (
    f"WITH {TRACE_CTE} SELECT {_stage_select('a0', normalized=False)}, CAST(NULL AS BIGINT) AS PricePerM2 FROM trace"
)
EXTRACT_AREA_TITLE_SQL = f"WITH {TRACE_CTE} SELECT Id, T FROM trace"
EXTRACT_AREA_DESCRIPTION_SQL = f"WITH {TRACE_CTE} SELECT Id, D FROM trace"
EXTRACT_AREA_FIRST_SQL = f"WITH {TRACE_CTE} SELECT Id, N FROM trace"
FILTER_MISSING_AREA_SQL = (
    f"WITH {TRACE_CTE} SELECT {_stage_select('a0', normalized=False)} FROM trace WHERE a0 IS NULL OR a0 = 0"
)
FILTER_ID_EXCEPTIONS_SQL = STAGE_SQL["dedup_keep_latest"]
FILTER_LAYOUT_SQL = (
    f"WITH {TRACE_CTE}, n AS (SELECT Id, replace(Title, chr(160), ' ') AS Title FROM trace) "
    f"SELECT Id, Title FROM n WHERE {MARKED}"
)
FILTER_ON_DATE_SQL = (
    f"WITH {CLEAN_LISTINGS_CTE} SELECT * FROM clean WHERE Date = DATE '2021-02-10' AND propertyType = 'apartment'"
)
AREA_ORIGIN_SQL = f"""WITH {TRACE_CTE}
SELECT Id, a5 AS livingArea,
    CASE WHEN hit_large THEN 'large' WHEN hit_small THEN 'small' WHEN hit_huge THEN 'huge'
         WHEN (a0 IS NULL OR a0 = 0) AND (a1 IS NULL OR a1 = 0) THEN 'description'
         WHEN a0 IS NULL OR a0 = 0 THEN 'title' ELSE 'stored' END AS origin
FROM trace WHERE {CLEAN_WHERE}"""

REVIEW_MISSING_AREA_SQL = f"""WITH {TRACE_CTE}
SELECT Id, replace(Title, chr(160), ' ') AS Title, a2 AS livingArea, replace(Description, chr(160), ' ') AS Description,
    propertyType, T AS extracted_area, D AS extracted_area_d
FROM trace WHERE apt AND (a2 IS NULL OR a2 = 0) ORDER BY extracted_area NULLS LAST"""
REVIEW_AREA_HUGE_SQL = f"""WITH {TRACE_CTE}
SELECT Id, replace(Title, chr(160), ' ') AS Title, a2 AS livingArea, D AS extracted_area_d,
    replace(Description, chr(160), ' ') AS Description, propertyType
FROM trace WHERE NOT del_missing AND hit_huge ORDER BY livingArea"""
REVIEW_AREA_SMALL_SQL = f"""WITH {TRACE_CTE}
SELECT Id, replace(Title, chr(160), ' ') AS Title, a3 AS livingArea, N AS extracted_area_first, D AS extracted_area_d,
    replace(Description, chr(160), ' ') AS Description, propertyType
FROM trace WHERE NOT del_missing AND hit_small ORDER BY livingArea"""
REVIEW_AREA_LARGE_SQL = f"""WITH {TRACE_CTE}
SELECT Id, replace(Title, chr(160), ' ') AS Title, a4 AS livingArea, D AS extracted_area_d,
    replace(Description, chr(160), ' ') AS Description, propertyType
FROM trace WHERE NOT del_missing AND hit_large ORDER BY livingArea"""
REVIEW_AREA_OUTLIERS_SQL = f"""WITH {TRACE_CTE}
SELECT rule, * EXCLUDE (rule, part) FROM (
    SELECT 'tiny' AS rule, 0 AS part, {_stage_select('a5')} FROM trace WHERE NOT del_missing AND del_tiny
    UNION ALL
    SELECT 'oversized', 1, {_stage_select('a5')} FROM trace WHERE NOT del_missing AND NOT del_tiny AND del_oversized
) ORDER BY part, livingArea"""
REVIEW_PRICE_PER_M2_SQL = f"""WITH {TRACE_CTE}
SELECT {_stage_select('a5', ppm2=True)} FROM trace
WHERE NOT del_missing AND NOT del_tiny AND NOT del_oversized AND apt ORDER BY PricePerM2"""
REVIEW_PRICE_OUTLIERS_SQL = f"""WITH {TRACE_CTE}
SELECT rule, * EXCLUDE (rule, part, sortkey) FROM (
    SELECT 'sale' AS rule, 0 AS part, -Price AS sortkey, {_stage_select('a5', ppm2=True)} FROM trace
    WHERE NOT del_missing AND NOT del_tiny AND NOT del_oversized AND del_sale
    UNION ALL
    SELECT 'rent', 1, Price, {_stage_select('a5', ppm2=True)} FROM trace
    WHERE NOT del_missing AND NOT del_tiny AND NOT del_oversized AND NOT del_sale AND del_rent
) ORDER BY part, sortkey"""

AUDIT_COUNTS_SQL = f"""WITH {TRACE_CTE},
c AS (SELECT
    (SELECT count(*) FROM listings) AS s1,
    (SELECT count(*) FROM listings) - count(*) AS s2,
    count(*) AS s3,
    count(*) FILTER (WHERE a0 IS NULL OR a0 = 0) AS s4,
    count(*) FILTER (WHERE a1 IS NULL OR a1 = 0) AS s5,
    count(*) FILTER (WHERE del_missing) AS s6,
    count(*) FILTER (WHERE NOT del_missing AND hit_huge) AS s7,
    count(*) FILTER (WHERE NOT del_missing AND hit_small) AS s8,
    count(*) FILTER (WHERE NOT del_missing AND hit_large) AS s9,
    count(*) FILTER (WHERE NOT del_missing AND del_tiny) AS s10,
    count(*) FILTER (WHERE NOT del_missing AND NOT del_tiny AND del_oversized) AS s11,
    count(*) FILTER (WHERE NOT del_missing AND NOT del_tiny AND NOT del_oversized AND ppm2 IS NOT NULL) AS s12,
    count(*) FILTER (WHERE NOT del_missing AND NOT del_tiny AND NOT del_oversized AND del_sale) AS s13,
    count(*) FILTER (WHERE NOT del_missing AND NOT del_tiny AND NOT del_oversized AND NOT del_sale AND del_rent)
        AS s14
    FROM trace)
SELECT CAST(step_no AS INTEGER) AS step_no, step, CAST(rows_affected AS BIGINT) AS rows_affected FROM (
    SELECT 1 AS step_no, 'build_listings' AS step, s1 AS rows_affected FROM c UNION ALL
    SELECT 2, 'dedup_keep_latest', s2 FROM c UNION ALL
    SELECT 3, 'normalize_nbsp', s3 FROM c UNION ALL
    SELECT 4, 'fill_area_title', s4 FROM c UNION ALL
    SELECT 5, 'fill_area_description', s5 FROM c UNION ALL
    SELECT 6, 'drop_missing_area', s6 FROM c UNION ALL
    SELECT 7, 'repair_area_huge', s7 FROM c UNION ALL
    SELECT 8, 'repair_area_small', s8 FROM c UNION ALL
    SELECT 9, 'repair_area_large', s9 FROM c UNION ALL
    SELECT 10, 'drop_tiny_area', s10 FROM c UNION ALL
    SELECT 11, 'drop_oversized_apartments', s11 FROM c UNION ALL
    SELECT 12, 'price_per_m2', s12 FROM c UNION ALL
    SELECT 13, 'drop_sale_outliers', s13 FROM c UNION ALL
    SELECT 14, 'drop_rent_outliers', s14 FROM c)"""

DUPLICATE_RATE_BY_SOURCE_SQL = f"""{RANKED_SQL}
SELECT Source, count(*) AS listings, count(*) FILTER (WHERE cc > 1) AS removed,
    count(*) FILTER (WHERE cc > 1) / count(*) AS removed_share
FROM ranked GROUP BY Source"""

DAILY_NEW_LISTINGS_STREAM_SQL = f"WITH {BUILD_LISTINGS_CTE} SELECT Date, Region, count(*) AS listings FROM listings GROUP BY Date, Region"
CLEAN_LISTINGS_STREAM_SQL = CLEAN_LISTINGS_SQL
