"""Worked examples for the raw-row filters, labels and keys, on hand-built rows.

All rows below are made up for the tests.
"""

from __future__ import annotations

from decimal import Decimal

import pytest

from advertflow.config import WAGE_REGIONS
from advertflow.plans import listings as L
from advertflow.plans import raw as RAW
from advertflow.plans import side_tables as S
from advertflow.operators.dedup import listing_key
from advertflow.schemas import LISTING_ITEMS, WAGE_STATS
from advertflow.sources import tables

from adverts import advert, frame


@pytest.fixture(scope="module")
def rules(spark, sf001):
    return tables.region_rules(spark, sf001)


def ids(df):
    return sorted(r.id for r in df.collect())


def test_posting_cutoff_compares_text(spark):
    rows = [
        advert(1, createdAt="2018-12-31T23:59:59.000Z"),
        advert(2, createdAt="2019-01-01T00:00:00.000Z"),
        advert(3, createdAt="2019-01-01T00:00:00+00:00"),
        advert(4, createdAt=None),
    ]
    assert ids(RAW.posted_since(frame(spark, rows))) == ["t0002", "t0003"]


def test_room_rentals_are_dropped_in_any_case(spark):
    texts = ["Pokoje k pronájmu", "POKOJ", "obývací pokoj", "Byt 2+kk", "Pronájem,Pokoj", None]
    rows = [advert(i, data_description=t) for i, t in enumerate(texts)]
    assert ids(RAW.without_room_rentals(frame(spark, rows))) == ["t0003"]


def test_categories_compare_exactly(spark):
    cases = [("sale", "Land"), ("sale", "land"), ("auction", "house"), (None, "house"), ("rent", None), ("rent", "house")]
    rows = [advert(i, data_offerType=o, data_type=t) for i, (o, t) in enumerate(cases)]
    assert ids(RAW.wanted_categories(frame(spark, rows))) == ["t0000", "t0005"]


def test_price_floor_uses_the_defaulted_price(spark):
    cases = [("rent", "3999.5"), ("rent", "3999"), ("rent", "dohodou"), ("rent", "12 000"), ("Sale", "5000000"),
             ("sale", "2000000")]
    rows = [advert(i, data_offerType=o, data_priceTotal=p) for i, (o, p) in enumerate(cases)]
    assert ids(RAW.above_price_floor(frame(spark, rows))) == ["t0000", "t0005"]


def test_default_price_and_parsing(spark):
    rows = [advert(i, data_priceTotal=p) for i, p in enumerate(["9699.5", "10400.00", "", None, "Info v RK"])]
    got = {r.id: r.price_or_zero for r in RAW.price_or_zero(frame(spark, rows)).collect()}
    assert got == {"t0000": 9700, "t0001": 10400, "t0002": 0, "t0003": 0, "t0004": 0}


def test_district_fallback_examples(spark):
    cases = [(" Cheb ", "Aš"), (" ", "Kladno"), ("", None), (None, ""), ("Praha ", "Praha")]
    rows = [advert(i, data_district=d, data_city=c) for i, (d, c) in enumerate(cases)]
    got = {r.id: r.District for r in RAW.districts(frame(spark, rows)).collect()}
    assert got == {"t0000": "Cheb", "t0001": "Kladno", "t0002": None, "t0003": "", "t0004": "Praha "}


def test_composite_key_example(spark, rules):
    row = advert(
        1,
        createdAt="2024-03-01T10:00:00.000Z",
        data_type="apartment",
        data_offerType="sale",
        data_livingArea="84",
        data_priceTotal="7520000",
        data_city="Trutnov",
        data_district="Trutnov",
        data_title="Prodej bytu 2+1 84m²",
    )
    listings = L.build_listings(frame(spark, [row]), rules)
    key = listings.select(listing_key().alias("k")).first().k
    assert key == "apartment-sale-84-7520000-2024-Trutnov-Trutnov-Královéhradecký kraj-Prodej bytu 2+1 84m²"


def test_wage_labels_and_allowlist(spark):
    rows = [
        ("Hlavní_město_Praha", "45000", "rok_2019"),
        ("hlavní_město_Praha", "45000", "rok_2019"),
        ("Zlínský_kraj ", "35000", "rok_2020"),
        ("Kraj Vysočina", "36000", "rok_2021"),
        ("Česká_republika", "40000", "rok_2021"),
        ("Kraj_Vysočina", None, "rok_"),
    ]
    wages = spark.createDataFrame(rows, WAGE_STATS)
    kept = S.salary_table(wages).collect()
    assert sorted(tuple(r) for r in kept) == [
        ("Hlavní město Praha", "45000", "2019"),
        ("Kraj Vysočina", None, ""),
    ]
    assert {r.Region.replace(" ", "_") for r in kept} <= set(WAGE_REGIONS)
    labels = S.readable_wage_labels(wages).collect()
    assert len(labels) == len(rows)


def test_inflation_dates_need_no_padding(spark):
    rates = spark.createDataFrame(
        [("2019-1-01", 2019, 1, 2.2, 1.0), ("2020-12-01", 2020, 12, 3.2, 1.0381)],
        "Date string, Year int, Month int, Inflation double, InflationIndex double",
    )
    got = [r.Date.isoformat() for r in S.inflation_rows(rates).collect()]
    assert got == ["2019-01-01", "2020-12-01"]


def test_schema_is_declared(spark, sf001):
    raw = tables.listing_items(spark, sf001)
    assert [f.name for f in raw.schema.fields] == [f.name for f in LISTING_ITEMS.fields]
    assert [f.dataType for f in raw.schema.fields] == [f.dataType for f in LISTING_ITEMS.fields]


def test_price_per_m2_ignores_currency(spark, rules):
    row = advert(1, data_priceCurrency="EUR", data_priceTotal="11000", data_livingArea="80")
    clean = L.clean_listings(frame(spark, [row]), rules).first()
    assert (clean.Currency, clean.Price, clean.PricePerM2) == ("EUR", Decimal(11000), 138)


def test_price_changes_counts_scrape_times_not_copies(spark):
    from advertflow.plans import profiles

    later = {"updatedAt": "2024-07-02T10:00:00.000Z", "data_priceTotal": "9000"}
    raw = frame(spark, [advert(1), advert(1), advert(2), advert(2), advert(2, **later)])
    rows = profiles.price_changes(raw).collect()
    assert [(r.id, r.scrapes, int(r.price_change)) for r in rows] == [("t0002", 2, 9000 - 10002)]


def test_small_area_repair_never_writes_an_unreadable_area(spark):
    rules = spark.createDataFrame([(1, 1, "Praha", "district", "Praha")], "rule_id bigint, rule_order int, region string, match_kind string, match_value string")
    raw = frame(spark, [advert(1, data_livingArea="12", data_description=f"{'9' * 40} m2"), advert(2)])
    areas = [r.livingArea for r in L.clean_listings(raw, rules).collect()]
    assert len(areas) == 2 and None not in areas
