"""Hand-built adverts that pin the boundaries of every cleaning rule.

All adverts below are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from advertflow.config import DESCRIPTION_AREA_PATTERN, FIRST_AREA_PATTERN, TITLE_AREA_PATTERN
from advertflow.functions.columns import extract_number, replace_nbsp
from advertflow.operators import regions
from advertflow.plans import listings as L
from advertflow.sources import tables

from adverts import advert, frame

NBSP = "\u00a0"


@pytest.fixture(scope="module")
def rules(spark, sf001):
    return tables.region_rules(spark, sf001)


@pytest.mark.parametrize(
    "text,t,d,n",
    [
        ("Byt 2+1 54 m²", 54, 54, 54),
        ("Dům 1 200 m²", 1200, 200, 200),
        ("1 200 m²", 200, 200, 200),
        ("Byt 54,5 M2", 54.5, 54.5, 54.5),
        ("Balkon 4 m2, byt 48 m2", 48, 48, 4),
        ("Byt 8 m²", None, None, 8),
        ("Byt 8,25 m²", 25, 25, 8.25),
        ("Byt 3 75 m²", 375, 75, 75),
        ("Byt č.5 60 m²", 0.56, 60, 60),
        ("Byt A1 60 m²", None, 60, 60),
        ("Bez výměry", None, None, None),
        (None, None, None, None),
    ],
)
def test_area_extraction(spark, text, t, d, n):
    df = spark.createDataFrame([(text,)], "s string")
    row = df.select(
        extract_number("s", TITLE_AREA_PATTERN).alias("t"),
        extract_number("s", DESCRIPTION_AREA_PATTERN).alias("d"),
        extract_number("s", FIRST_AREA_PATTERN).alias("n"),
    ).first()
    for got, want in zip((row.t, row.d, row.n), (t, d, n)):
        assert got == (None if want is None else pytest.approx(want))


def test_no_break_space_needs_normalising_first(spark):
    df = spark.createDataFrame([(f"Byt 60{NBSP}m²",)], "s string")
    row = df.select(
        extract_number("s", TITLE_AREA_PATTERN).alias("raw"),
        extract_number(replace_nbsp("s"), TITLE_AREA_PATTERN).alias("normalised"),
    ).first()
    assert row.raw is None
    assert row.normalised == 60


AREA_CASES = [
    # (area, title, description, property type, expected area or None when deleted)
    (None, "Byt 54,5 m²", "Plocha 60 m²", "apartment", 55),
    ("0", "Byt", "Plocha 60 m²", "apartment", 60),
    ("0", "Byt", "Bez výměry", "apartment", None),
    ("360", "Byt 4+kk", "Sklep 12 m²", "apartment", 12),
    ("350", "Byt 4+kk", "Sklep 12 m²", "apartment", 350),
    ("450", "Dům", "Plocha 45 m²", "house", 450),
    ("5", "Byt", "Balkon 4 m2, byt 48 m2", "apartment", 48),
    ("4", "Byt", "Balkon 4 m2, byt 48 m2", "apartment", None),
    ("250", "Byt 2+kk", "Plocha 55 m²", "apartment", 55),
    ("250", "Byt 4+kk", "Plocha 70 m²", "apartment", 250),
    ("250", "Byt 4+kk", "Plocha 71 m²", "apartment", 71),
    ("250", "Byt 4+KK", "Plocha 55 m²", "apartment", 55),
    ("250", None, "Plocha 80 m²", "apartment", 250),
    ("9", "Byt", "Bez výměry", "apartment", 9),
    ("370", "Byt", "Bez výměry", "apartment", 370),
    ("8", "Byt", "Bez výměry", "apartment", None),
    ("371", "Byt", "Bez výměry", "apartment", None),
]


def test_area_fill_repair_and_bounds(spark, rules):
    rows = [
        advert(i, data_livingArea=a, data_title=t, data_description=d, data_type=p)
        for i, (a, t, d, p, _) in enumerate(AREA_CASES)
    ]
    clean = L.clean_listings(frame(spark, rows), rules)
    got = {r.Id: r.livingArea for r in clean.collect()}
    for i, (*_, expected) in enumerate(AREA_CASES):
        key = f"t{i:04d}"
        if expected is None:
            assert key not in got, AREA_CASES[i]
        else:
            assert got[key] == expected, AREA_CASES[i]


PRICE_CASES = [
    # (offer, price, area, kept)
    ("rent", "4000", "50", True),
    ("rent", "3999.5", "50", True),
    ("rent", "3999", "50", False),
    ("rent", None, "50", False),
    ("rent", "dohodou", "50", False),
    ("rent", "12 000", "50", False),
    ("sale", "2000000", "50", True),
    ("sale", "1999999", "50", False),
    ("rent", "150000", "119", True),
    ("rent", "250000", "120", True),
    ("rent", "150001", "119", False),
    ("rent", "250001", "300", False),
    ("sale", "40000000", "119", True),
    ("sale", "85000000", "120", True),
    ("sale", "40000001", "119", False),
    ("sale", "85000001", "300", False),
    ("Sale", "3000000", "50", False),
]


def test_price_floors_and_ceilings(spark, rules):
    rows = [
        advert(i, data_offerType=o, data_priceTotal=p, data_livingArea=a)
        for i, (o, p, a, _) in enumerate(PRICE_CASES)
    ]
    kept = {r.Id for r in L.clean_listings(frame(spark, rows), rules).collect()}
    for i, case in enumerate(PRICE_CASES):
        assert (f"t{i:04d}" in kept) == case[3], case


def test_price_per_m2_rounds_half_away_from_zero(spark, rules):
    rows = [
        advert(1, data_priceTotal="11000", data_livingArea="80"),
        advert(2, data_priceTotal="10010", data_livingArea="20"),
        advert(3, data_priceTotal="10030", data_livingArea="20"),
    ]
    got = {r.Id: r.PricePerM2 for r in L.clean_listings(frame(spark, rows), rules).collect()}
    assert got == {"t0001": 138, "t0002": 501, "t0003": 502}


REGION_CASES = [
    # (district, city, address, region or None when dropped)
    ("Cheb", "Aš", None, "Karlovarský kraj"),
    ("Cheb", "Aš", "Hlavní 5", "Hlavní město Praha"),
    ("Náchod", "Obec", "Teplice nad Metují", "Ústecký kraj"),
    (" ", "Kladno", "Nová 1", "Středočeský kraj"),
    ("Neznámo", "Obec", "Nová 1, BRNO", "Jihomoravský kraj"),
    (" Cheb ", "Aš", "Nová 1", "Karlovarský kraj"),
    ("cheb", "Aš", "Nová 1", None),
    ("Cheb", "", "Nová 1", None),
    ("Cheb", None, "Nová 1", None),
    ("Obec", "Obec", "Plzeňská 3, Kladno", "Středočeský kraj"),
]


def test_region_rules(spark, rules):
    rows = [
        advert(i, data_district=d, data_city=c, data_address=a) for i, (d, c, a, _) in enumerate(REGION_CASES)
    ]
    got = {r.Id: r.Region for r in L.build_listings(frame(spark, rows), rules).collect()}
    for i, (*_, region) in enumerate(REGION_CASES):
        assert got.get(f"t{i:04d}") == region, REGION_CASES[i]


def test_duplicates(spark, rules):
    same = dict(data_title="Byt 2+kk", data_priceTotal="15000", data_livingArea="50")
    rows = [
        advert(1, createdAt="2021-03-01T10:00:00.000Z", **same),
        advert(2, createdAt="2021-09-01T10:00:00.000Z", **same),
        advert(3, createdAt="2021-12-31T10:00:00.000Z", data_title="Byt X", data_priceTotal="9000"),
        advert(4, createdAt="2022-01-01T10:00:00.000Z", data_title="Byt X", data_priceTotal="9000"),
        advert(6, createdAt="2023-02-02T10:00:00.000Z", data_title="Byt Y", data_priceTotal="9100"),
        advert(5, createdAt="2023-02-02T10:00:00.000Z", data_title="Byt Y", data_priceTotal="9100"),
        advert(7, data_title=None, data_priceTotal="9200"),
        advert(8, data_title="", data_priceTotal="9200"),
        advert(9, data_title="Byt 2+kk 50 m²", data_priceTotal="9300"),
        advert(10, data_title=f"Byt 2+kk 50{NBSP}m²", data_priceTotal="9300"),
        advert(11, data_title="Byt Z", data_priceTotal="9400"),
        advert(11, data_title="Byt Z", data_priceTotal="9400"),
    ]
    ids = sorted(r.Id for r in L.stage(L.cleaning_trace(L.build_listings(frame(spark, rows), rules)), "dedup_keep_latest").collect())
    assert ids == ["t0002", "t0003", "t0004", "t0005", "t0007", "t0009", "t0010", "t0011"]


def test_keep_latest_ignores_partitioning(spark, rules, sf001):
    raw = tables.listing_items(spark, sf001)
    a = L.clean_listings(raw, rules).collect()
    b = L.clean_listings(raw.repartition(7, F.rand(3)), rules).collect()
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)


def test_exempt_ids_skip_their_repair(spark, rules, sf001):
    from advertflow.config import CleaningRules
    from advertflow.plans import reviews

    raw = tables.listing_items(spark, sf001)
    listings = L.build_listings(raw, rules)
    trace = L.cleaning_trace(listings)
    small = reviews.area_small(trace).first()
    large = reviews.area_large(trace).first()
    exempt = CleaningRules(small_repair_exempt_ids=(small.Id,), large_repair_exempt_ids=(large.Id,))
    exempt_trace = L.cleaning_trace(listings, exempt)
    assert reviews.area_small(exempt_trace).where(F.col("Id") == small.Id).count() == 0
    assert reviews.area_large(exempt_trace).where(F.col("Id") == large.Id).count() == 0
    after = {r.Id: r.livingArea for r in L.stage(exempt_trace, "repair_area_large").collect()}
    assert after[small.Id] == small.livingArea
    assert after[large.Id] == large.livingArea
    # Every other advert is cleaned as before.
    others = F.col("Id").isin(small.Id, large.Id)
    before = L.stage(trace, "drop_rent_outliers").where(~others).collect()
    again = L.stage(exempt_trace, "drop_rent_outliers").where(~others).collect()
    assert sorted(map(tuple, before), key=repr) == sorted(map(tuple, again), key=repr)
