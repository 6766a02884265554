"""Reports and analyses on one small, made-up market, with every expected row worked out by hand."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import DataFrame

from advertflow import jobs, schemas
from advertflow.sources import tables

from adverts import advert, frame

PRAHA = "Hlavní město Praha"
FEBRUARY, MAY = dt.date(2021, 2, 1), dt.date(2021, 5, 1)


@pytest.fixture(scope="module")
def market(spark, sf001):
    """Twelve adverts in Praha and one elsewhere; the first is scraped three times, once with a lower price."""
    folder = tempfile.mkdtemp(prefix="advertflow-market-")
    adverts = [
        advert(1), advert(1), advert(1, updatedAt="2024-07-11T10:00:00.000Z", data_priceTotal="9001"),
        advert(2, data_livingArea="", data_title="Byt 60 m²", data_priceTotal="12000"),
        advert(3, data_livingArea=None),
        advert(4, data_livingArea="400", data_description="Plocha 80 m2", data_priceTotal="16000"),
        advert(5, data_livingArea="400"),
        advert(6, data_livingArea="5"),
        advert(7, data_offerType="sale", data_priceTotal="50000000", data_livingArea="100"),
        advert(8, data_offerType="sale", data_priceTotal="5000000"),
        advert(9, data_title="Byt 5+kk", data_livingArea="90", data_priceTotal="18000", createdAt="2021-02-10T10:00:00.000Z"),
        advert(10, data_priceTotal="200000", data_livingArea="100"),
        advert(11, data_title="Byt 1", data_priceTotal="10001", data_url="https://www.other.example/11"),
        advert(12, data_district="Nikde", data_city="Nikde"),
        advert(13, createdAt=None, data_priceTotal="dohodou", data_livingArea=" "),
    ]
    wages = [("Hlavní_město_Praha", "40000", "rok_2021"), ("Hlavní_město_Praha", "44000", "rok_2021"), ("Česká_republika", "1", "rok_2021")]
    index = [("2021-2-01", 2021, 2, 2.1, 1.0), ("2021-5-01", 2021, 5, 2.9, 1.25)]
    frame(spark, adverts).write.parquet(f"{folder}/listing_items.parquet")
    tables.region_rules(spark, sf001).write.parquet(f"{folder}/region_rules.parquet")
    spark.createDataFrame(wages, schemas.WAGE_STATS).write.parquet(f"{folder}/wage_stats.parquet")
    spark.createDataFrame(index, schemas.INFLATION_RATES).write.parquet(f"{folder}/inflation_rates.parquet")
    return folder


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """The rows as plain numbers and texts, in no order."""
    plain = lambda v: v if v is None or isinstance(v, (str, dt.date, bool)) else round(float(v), 6)
    return sorted((tuple(map(plain, r)) for r in df.select(*(columns or df.columns)).collect()), key=str)


EXPECTED = {
    "filter_layout": [("t0009", "Byt 5+kk")],
    "count_since_2019": [(15, 14, 13)],
    "review_missing_area": [("t0003", "Byt 3", None, "Bez výměry", "apartment", None, None)],
    "review_area_huge": [("t0004", "Byt 4", 400, 80, "Plocha 80 m2", "apartment")],
    "unreadable_values": [("createdAt", 1, 0, 0), ("data_livingArea", 1, 2, 0), ("data_priceTotal", 0, 0, 1)],
    "repeated_advert_ids": [("t0001", 3, 2, "2024-07-01T10:00:00.000Z", "2024-07-11T10:00:00.000Z")],
    "exact_duplicate_rows": [(15, 14, 1)],
    "unrecognized_districts": [("Nikde", 1)],
    "duplicate_rate_by_source": [("other", 1, 1, 1), ("portal", 12, 1, 0.083333)],
    "area_origin": [("t0001", 50, "stored"), ("t0001", 50, "stored"), ("t0002", 60, "title"), ("t0004", 80, "huge"), ("t0008", 50, "stored"), ("t0009", 90, "stored")],
    "region_month_price_summary": [
        (PRAHA, "rent", "apartment", FEBRUARY, 1, 200, 200, 200, 200),
        (PRAHA, "rent", "apartment", MAY, 4, 180, 200, 195, 200),
        (PRAHA, "sale", "apartment", MAY, 1, 100000, 100000, 100000, 100000),
    ],
    "rent_to_wage": [(PRAHA, 2021, 5, 13000.4, 42000, 0.309533)],
    "rental_yield": [(PRAHA, FEBRUARY, 1, 0, 200, None, None), (PRAHA, MAY, 4, 1, 200, 100000, 0.024)],
    "time_on_market": [(PRAHA, "rent", "apartment", FEBRUARY, 1, 1237, 1237), (PRAHA, "rent", "apartment", MAY, 4, 1153, 1163), (PRAHA, "sale", "apartment", MAY, 1, 1153, 1153)],
    # Four rents over 1.25 and one over 1; the wage over the mean index of the year.
    "real_rent_to_wage": [(PRAHA, 2021, 5, 11120.32, 1.125, 37333.333333, 0.297866)],
    "price_drop_rate": [(PRAHA, dt.date(2024, 7, 1), 1, 1, 1)],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_report(spark, market, name):
    assert rows(getattr(jobs, name)(spark, market)) == sorted(([tuple(r) for r in EXPECTED[name]]), key=lambda r: str(tuple(float(v) if isinstance(v, int) else v for v in r)))


LISTED = {
    "add_column": (["Id", "PricePerM2"], [(f"t{i:04}", None) for i in (1, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10)]),
    "filter_missing_area": (["Id"], [("t0002",), ("t0003",)]),
    "filter_on_date": (["Id", "PricePerM2"], [("t0009", 200)]),
    "real_price_per_m2": (["Id", "real_price_per_m2"], [("t0001", 144), ("t0001", 160), ("t0002", 160), ("t0004", 160), ("t0008", 80000), ("t0009", 200)]),
}


@pytest.mark.parametrize("name", LISTED)
def test_adverts(spark, market, name):
    columns, expected = LISTED[name]
    assert rows(getattr(jobs, name)(spark, market), *columns) == expected


def test_exempt_ids_are_left_out(spark, market):
    assert rows(jobs.filter_id_exceptions(spark, market, ("t0001", "t0005")), "Id") == [(f"t{i:04}",) for i in (2, 3, 4, 6, 7, 8, 9, 10)]


@pytest.mark.parametrize(
    ("name", "ids"),
    [("review_area_outliers", [6, 5]), ("review_price_outliers", [7, 10]), ("review_price_per_m2", [1, 1, 2, 4, 9, 10, 8, 7])],
)
def test_reviews_in_order(spark, market, name, ids):
    assert [r.Id for r in getattr(jobs, name)(spark, market).collect()] == [f"t{i:04}" for i in ids]
