"""Reference SQL (DuckDB dialect) for the analyses over the cleaned advert table."""

from __future__ import annotations

from advertflow.plans.listings_sql import BUILD_LISTINGS_CTE, CLEAN_LISTINGS_CTE
from advertflow.plans.raw_sql import PRICE_CHANGES_SQL
from advertflow.plans.side_tables_sql import SALARY_TABLE_SQL

REGION_MONTH_PRICE_SUMMARY_SQL = f"""WITH {CLEAN_LISTINGS_CTE},
g AS (SELECT *, date_trunc('month', Date) AS month,
    row_number() OVER (PARTITION BY Region, offerType, propertyType, date_trunc('month', Date)
                       ORDER BY PricePerM2) AS pos,
    count(*) OVER (PARTITION BY Region, offerType, propertyType, date_trunc('month', Date)) AS n
    FROM clean)
SELECT Region, offerType, propertyType, CAST(month AS DATE) AS month, count(*) AS listings,
    min(PricePerM2) AS min_ppm2, max(PricePerM2) AS max_ppm2, avg(PricePerM2) AS avg_ppm2,
    max(CASE WHEN pos = CAST(ceil(n / 2.0) AS BIGINT) THEN PricePerM2 END) AS median_ppm2
FROM g GROUP BY Region, offerType, propertyType, month"""

REAL_PRICE_PER_M2_SQL = f"""WITH {CLEAN_LISTINGS_CTE}
SELECT c.Id, c.Date, c.Region, c.offerType, c.propertyType, c.PricePerM2, i.InflationIndex,
    c.PricePerM2 / i.InflationIndex AS real_price_per_m2
FROM clean c LEFT JOIN inflation_rates i ON year(c.Date) = i.Year AND month(c.Date) = i.Month"""

RENT_TO_WAGE_SQL = f"""WITH {CLEAN_LISTINGS_CTE},
rents AS (SELECT Region, CAST(year(Date) AS INTEGER) AS year, count(*) AS rent_listings,
    avg(CAST(Price AS DOUBLE)) AS avg_rent
    FROM clean WHERE offerType = 'rent' AND propertyType = 'apartment' GROUP BY Region, year(Date)),
sal AS (SELECT DISTINCT * FROM ({SALARY_TABLE_SQL})),
wages AS (SELECT Region, Year,
    avg(CASE WHEN regexp_full_match(AvrSalary, '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(AvrSalary AS DOUBLE) END)
        AS avg_wage
    FROM sal GROUP BY Region, Year)
SELECT r.Region, r.year, r.rent_listings, r.avg_rent, w.avg_wage, r.avg_rent / w.avg_wage AS rent_to_wage
FROM rents r LEFT JOIN wages w ON r.Region = w.Region AND lpad(CAST(r.year AS VARCHAR), 4, '0') = w.Year"""

RENTAL_YIELD_SQL = f"""WITH {CLEAN_LISTINGS_CTE},
a AS (SELECT Region, CAST(date_trunc('month', Date) AS DATE) AS month, offerType, PricePerM2
      FROM clean WHERE propertyType = 'apartment' AND offerType IN ('rent', 'sale')),
r AS (SELECT *, row_number() OVER (PARTITION BY Region, month, offerType ORDER BY PricePerM2) AS pos,
             count(*) OVER (PARTITION BY Region, month, offerType) AS n FROM a),
m AS (SELECT Region, month,
        count(*) FILTER (WHERE offerType = 'rent') AS rent_listings,
        count(*) FILTER (WHERE offerType = 'sale') AS sale_listings,
        max(CASE WHEN offerType = 'rent' AND pos = CAST(ceil(n / 2.0) AS BIGINT) THEN PricePerM2 END)
            AS median_rent_ppm2,
        max(CASE WHEN offerType = 'sale' AND pos = CAST(ceil(n / 2.0) AS BIGINT) THEN PricePerM2 END)
            AS median_sale_ppm2
      FROM r GROUP BY Region, month)
SELECT *, CAST(12 AS DOUBLE) * median_rent_ppm2 / nullif(median_sale_ppm2, 0) AS gross_yield FROM m"""

TIME_ON_MARKET_SQL = f"""WITH {CLEAN_LISTINGS_CTE},
last_seen AS (SELECT id, arg_max(updatedAt, (TRY_CAST(updatedAt AS TIMESTAMPTZ), updatedAt)) AS last_text
              FROM listing_items GROUP BY id),
d AS (SELECT c.Region, c.offerType, c.propertyType, CAST(date_trunc('month', c.Date) AS DATE) AS month,
             datediff('day', c.Date, TRY_CAST(substr(l.last_text, 1, 10) AS DATE)) AS days
      FROM clean c JOIN last_seen l ON c.Id = l.id),
r AS (SELECT *, row_number() OVER (PARTITION BY Region, offerType, propertyType, month ORDER BY days) AS pos,
             count(*) OVER (PARTITION BY Region, offerType, propertyType, month) AS n FROM d)
SELECT Region, offerType, propertyType, month, count(*) AS listings,
    CAST(max(CASE WHEN pos = CAST(ceil(n / 2.0) AS BIGINT) THEN days END) AS INTEGER) AS median_days,
    CAST(max(days) AS INTEGER) AS max_days
FROM r GROUP BY Region, offerType, propertyType, month"""

REAL_RENT_TO_WAGE_SQL = f"""WITH nominal AS ({RENT_TO_WAGE_SQL}),
{CLEAN_LISTINGS_CTE},
rents AS (
    SELECT c.Region, CAST(year(c.Date) AS INTEGER) AS year, CAST(c.Price AS DOUBLE) / i.InflationIndex AS real_rent
    FROM clean c LEFT JOIN inflation_rates i ON year(c.Date) = i.Year AND month(c.Date) = i.Month
    WHERE c.offerType = 'rent' AND c.propertyType = 'apartment'),
per_year AS (SELECT Region, year, count(real_rent) AS real_rent_listings, avg(real_rent) AS avg_real_rent
             FROM rents GROUP BY Region, year),
yi AS (SELECT Year, avg(InflationIndex) AS year_index FROM inflation_rates GROUP BY Year)
SELECT p.Region, p.year, p.real_rent_listings, p.avg_real_rent, yi.year_index,
    n.avg_wage / yi.year_index AS avg_real_wage, p.avg_real_rent / (n.avg_wage / yi.year_index) AS real_rent_to_wage
FROM per_year p JOIN nominal n ON p.Region = n.Region AND p.year = n.year
LEFT JOIN yi ON p.year = yi.Year"""

PRICE_DROP_RATE_SQL = f"""WITH changes AS ({PRICE_CHANGES_SQL}),
{BUILD_LISTINGS_CTE},
region_of AS (SELECT Id, arg_max(Region, (Date IS NOT NULL, Date, Region)) AS Region FROM listings GROUP BY Id),
j AS (SELECT r.Region, CAST(date_trunc('month', TRY_CAST(substr(c.first_scraped, 1, 10) AS DATE)) AS DATE) AS month,
             c.last_price < c.first_price AS cut
      FROM changes c JOIN region_of r ON c.id = r.Id)
SELECT Region, month, count(*) AS rescraped, count(*) FILTER (WHERE cut) AS price_cuts,
    count(*) FILTER (WHERE cut) / count(*) AS cut_share
FROM j GROUP BY Region, month"""
