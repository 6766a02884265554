"""Reference SQL (DuckDB dialect) for the jobs on properties, the market over time and rejected rows.

Each constant states plainly what one job returns, comparing all rows with all others where it must; the tests
compare the Spark jobs with it.
"""

from __future__ import annotations

from advertflow.config import DEFAULT_RULES
from advertflow.plans.listings_sql import (
    BUILD_LISTINGS_CTE,
    CLEAN_LISTINGS_SQL,
    DISTRICT,
    KEY,
    LATEST_FIRST,
    PRICE_OR_ZERO,
    REGION_OF,
    ROOM_RENTAL_TEST,
    TRACE_CTE,
)

CONTENT = """createdAt, data_title, data_description, data_arrangement, data_offerType, data_type, data_priceTotal,
    data_priceCurrency, data_livingArea, data_url, googleGeometry_location_coordinates_0,
    googleGeometry_location_coordinates_1, data_address, data_city, data_district"""

# The listings with the instant of their scrape and its calendar date, both in UTC.
SCRAPED_CTE = BUILD_LISTINGS_CTE.replace("SELECT id AS Id,", "SELECT CAST(updatedAt AS TIMESTAMP) AS Scraped, id AS Id,").replace("SELECT Id, Date,", "SELECT Scraped, Id, Date,")

_DISTANCE = """2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(b.Latitude - a.Latitude) / 2), 2)
    + cos(radians(a.Latitude)) * cos(radians(b.Latitude)) * pow(sin(radians(b.Longitude - a.Longitude) / 2), 2))))"""

PROPERTY_HISTORIES_SQL = f"""WITH RECURSIVE {SCRAPED_CTE},
words AS (SELECT *, list_filter(list_distinct(regexp_split_to_array(lower(Description), '[\\s\\x{{0B}}\\x{{A0}}]+')), lambda w: w <> '') AS w FROM listings),
alike AS (
    SELECT DISTINCT a.Id AS a, b.Id AS b FROM words a JOIN words b
    ON a.offerType = b.offerType AND a.propertyType = b.propertyType AND a.Region = b.Region
        AND a.livingArea IS NOT DISTINCT FROM b.livingArea
        AND 9 * len(list_intersect(a.w, b.w)) >= 4 * (len(a.w) + len(b.w)) AND len(a.w) > 0
),
reached AS (SELECT Id AS a, Id AS b FROM listings UNION SELECT r.a, l.b FROM reached r JOIN alike l ON r.b = l.a),
properties AS (SELECT a AS Id, min(b) AS property_id FROM reached GROUP BY a)
SELECT property_id, count(DISTINCT Id) AS adverts, count(DISTINCT nullif(Source, '')) AS portals,
    min(Date) AS first_date, max(Date) AS last_date,
    first(Price ORDER BY Scraped, Price) AS first_price, first(Price ORDER BY Scraped DESC, Price) AS last_price
FROM listings JOIN properties USING (Id) GROUP BY property_id"""

COMPARABLE_PRICES_SQL = f"""WITH c AS (SELECT *, row_number() OVER () AS r FROM ({CLEAN_LISTINGS_SQL})),
m AS (
    SELECT a.r, list(b.PricePerM2 ORDER BY b.PricePerM2) AS p FROM c a JOIN c b
    ON a.Id <> b.Id AND a.offerType = b.offerType AND a.propertyType = b.propertyType
        AND b.Date BETWEEN a.Date - 365 AND a.Date AND 5 * abs(b.livingArea - a.livingArea) <= a.livingArea
        AND NOT isnan(a.Longitude + a.Latitude + b.Longitude + b.Latitude) AND {_DISTANCE} <= 2
    GROUP BY a.r
)
SELECT Id, PricePerM2, coalesce(len(p), 0) AS comparables, p[(len(p) + 1) // 2] AS median_ppm2,
    PricePerM2 / nullif(p[(len(p) + 1) // 2], 0) AS price_ratio
FROM c LEFT JOIN m USING (r)"""

MARKET_STOCK_SQL = f"""WITH {SCRAPED_CTE},
adverts AS (SELECT Id, min(Date) AS posted, CAST(max(Scraped) AS DATE) AS seen FROM listings GROUP BY Id),
ends AS (
    SELECT Id, CAST(unnest(generate_series(date_trunc('month', posted), CAST(seen AS TIMESTAMP), INTERVAL 1 MONTH)) + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS month_end,
        posted, seen
    FROM adverts
),
states AS (
    SELECT e.month_end, l.Id, l.Region, l.offerType, l.propertyType, l.Price, row_number() OVER (
        PARTITION BY e.month_end, l.Id
        ORDER BY CAST(l.Scraped AS DATE) > e.month_end,
            CASE WHEN CAST(l.Scraped AS DATE) > e.month_end THEN epoch_us(l.Scraped) ELSE -epoch_us(l.Scraped) END,
            l.Price, l.Region, l.offerType, l.propertyType) AS place
    FROM ends e JOIN listings l USING (Id) WHERE e.month_end BETWEEN e.posted AND e.seen
)
SELECT month_end, Region, offerType, propertyType, count(*) AS adverts,
    list(Price ORDER BY Price)[(count(*) + 1) // 2] AS median_price
FROM states WHERE place = 1 GROUP BY month_end, Region, offerType, propertyType"""

SELLING_TIME_CURVE_SQL = f"""WITH {SCRAPED_CTE},
adverts AS (
    SELECT first(struct_pack(Region, offerType, propertyType) ORDER BY Scraped DESC, Region, offerType, propertyType) AS k,
        greatest(date_diff('day', min(Date), CAST(max(Scraped) AS DATE)), 0) AS day,
        CAST(max(Scraped) AS DATE) < (SELECT CAST(max(Scraped) AS DATE) FROM listings) - 30 AS over
    FROM listings GROUP BY Id
),
days AS (SELECT DISTINCT k, day FROM adverts WHERE over),
counts AS (
    SELECT d.k, d.day, count(*) AS at_risk, count(*) FILTER (WHERE a.over AND a.day = d.day) AS ended
    FROM days d JOIN adverts a ON a.k = d.k AND a.day >= d.day GROUP BY d.k, d.day
)
SELECT k.Region AS Region, k.offerType AS offerType, k.propertyType AS propertyType, CAST(day AS INTEGER) AS day, at_risk, ended,
    product(1 - ended / at_risk) OVER (PARTITION BY k ORDER BY day) AS remaining_share
FROM counts"""

_FLOORS = " OR ".join(f"(data_offerType = '{name}' AND {PRICE_OR_ZERO} >= {floor})" for name, floor in DEFAULT_RULES.price_floors)
REJECTED_LISTINGS_SQL = f"""WITH numbered AS (SELECT *, row_number() OVER () AS r FROM listing_items),
{TRACE_CTE.replace("FROM listing_items", "FROM numbered").replace("SELECT id AS Id,", "SELECT r, updatedAt, id AS Id,").replace("SELECT Id, Date,", "SELECT r, updatedAt, Id, Date,").replace(LATEST_FIRST, LATEST_FIRST + ", updatedAt")}
SELECT n.id, n.updatedAt, CASE
    WHEN NOT coalesce(createdAt >= '2019-01-01', false) THEN 'filter_since'
    WHEN NOT coalesce({_FLOORS}, false) THEN 'filter_price_floor'
    WHEN NOT coalesce(data_offerType <> 'auction' AND data_type NOT IN ('commercial', 'land', 'other'), false) THEN 'filter_categories'
    WHEN NOT coalesce({ROOM_RENTAL_TEST}, false) THEN 'filter_keywords'
    WHEN NOT coalesce({DISTRICT} <> '' AND data_city <> '' AND {REGION_OF.format(district=DISTRICT, address='data_address')} <> 'Not recognized', false) THEN 'filter_located'
    WHEN t.r IS NULL THEN 'dedup_keep_latest'
    WHEN del_missing THEN 'drop_missing_area' WHEN del_tiny THEN 'drop_tiny_area'
    WHEN del_oversized THEN 'drop_oversized_apartments' WHEN del_sale THEN 'drop_sale_outliers'
    WHEN del_rent THEN 'drop_rent_outliers' END AS reason
FROM numbered n LEFT JOIN trace t ON n.r = t.r WHERE reason IS NOT NULL"""

REGION_CONFLICTS_SQL = f"""WITH {BUILD_LISTINGS_CTE},
own AS (SELECT match_value AS District, arg_min(region, rule_order) AS district_region FROM region_rules WHERE match_kind = 'district' AND match_value <> '' GROUP BY match_value),
conflicts AS (
    SELECT District, district_region, Region, (
        SELECT r.match_value FROM region_rules r
        WHERE r.match_kind = 'address' AND r.match_value <> '' AND r.region = listings.Region AND contains(lower(Address), lower(r.match_value))
        ORDER BY r.rule_order, r.rule_id LIMIT 1) AS fragment
    FROM listings JOIN own USING (District) WHERE Region <> district_region
)
SELECT District, district_region, Region, fragment, count(*) AS listings FROM conflicts GROUP BY ALL"""

RECOVER_REGIONS_SQL = f"""WITH {BUILD_LISTINGS_CTE},
lost AS (SELECT *, row_number() OVER () AS r FROM tagged WHERE District <> '' AND City <> '' AND Region = 'Not recognized'),
near AS (
    SELECT a.r, b.Region, {_DISTANCE} AS km, rank() OVER (PARTITION BY a.r ORDER BY {_DISTANCE}) AS place
    FROM lost a JOIN listings b ON NOT isnan(a.Longitude + a.Latitude + b.Longitude + b.Latitude)
),
votes AS (
    SELECT r, Region, count(*) AS n, min(km) AS km, (SELECT min(rule_order) FROM region_rules WHERE region = near.Region) AS rule_order
    FROM near WHERE place <= 15 GROUP BY r, Region
),
best AS (SELECT r, first(Region ORDER BY n DESC, rule_order) AS Region, max(n) / sum(n) AS agreement, min(km) AS nearest_km FROM votes GROUP BY r)
SELECT Id AS id, District, best.Region AS Region, agreement, nearest_km FROM lost LEFT JOIN best USING (r)"""

LISTING_VERSIONS_SQL = f"""WITH scrapes AS (
    SELECT id, CAST(updatedAt AS TIMESTAMP) AS seen, {CONTENT}, row_number() OVER (
        PARTITION BY id, CAST(updatedAt AS TIMESTAMP) ORDER BY {", ".join(f"{c.strip()} NULLS LAST" for c in CONTENT.split(","))}) AS place
    FROM listing_items
),
contents AS (SELECT *, row({CONTENT}) AS content FROM scrapes WHERE place = 1),
compared AS (
    SELECT *, lag(content) OVER (PARTITION BY id ORDER BY seen) AS previous, row_number() OVER (PARTITION BY id ORDER BY seen) AS n FROM contents
)
SELECT id, seen AS valid_from, lead(seen) OVER (PARTITION BY id ORDER BY seen) AS valid_to, {CONTENT}
FROM compared WHERE n = 1 OR content IS DISTINCT FROM previous"""

MARKET_SPELLS_SQL = """WITH sightings AS (SELECT DISTINCT id, CAST(updatedAt AS TIMESTAMP) AS seen FROM listing_items),
gaps AS (SELECT *, coalesce(seen - lag(seen) OVER (PARTITION BY id ORDER BY seen) > INTERVAL 720 HOUR, true) AS starts FROM sightings),
periods AS (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY id ORDER BY seen) AS period FROM gaps)
SELECT id, min(seen) AS first_seen, max(seen) AS last_seen, count(*) AS scrapes FROM periods GROUP BY id, period"""

DESCRIPTION_PREMIUMS_SQL = f"""WITH c AS (SELECT *, row_number() OVER () AS r FROM ({CLEAN_LISTINGS_SQL}) WHERE propertyType = 'apartment'),
usual AS (SELECT Region, offerType, year(Date) AS year, list(PricePerM2 ORDER BY PricePerM2)[(count(*) + 1) // 2] AS m FROM c GROUP BY ALL),
words AS (
    SELECT DISTINCT r, c.offerType, unnest(regexp_extract_all(lower(Description), '\\p{{L}}+')) AS word, PricePerM2 / nullif(m, 0) AS ratio
    FROM c JOIN usual u ON c.Region = u.Region AND c.offerType = u.offerType AND year(c.Date) = u.year
)
SELECT offerType, word, count(*) AS listings, list(ratio ORDER BY ratio)[(count(*) + 1) // 2] AS median_ratio FROM words GROUP BY offerType, word"""
