"""Worked examples for properties, nearby prices, the market over time and rejected rows.

All rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from advertflow import jobs
from advertflow.operators import linking
from advertflow.operators.linking import linked_groups, similar_sets
from advertflow.operators.medians import lower_medians
from advertflow.operators.nearby import nearest_places
from advertflow.plans import analytics, listings, market, neighbourhood, properties, rejects, versions
from advertflow.sources import tables
from advertflow.streaming import listings_stream, market_spells

from adverts import advert, frame

DAY = dt.date.fromisoformat
LONG = "Prostorný byt s balkonem, sklepem a garáží v klidné ulici u parku."


@pytest.fixture(scope="module")
def rules(spark, sf001):
    return tables.region_rules(spark, sf001)


def scraped(spark, rules, rows):
    return listings.scraped_listings(frame(spark, rows), rules)


def clean(spark, rows):
    """Cleaned adverts, given as (Id, Date, price per m², area, longitude, latitude, …)."""
    full = [(i, DAY(d), "", text, "2+kk", offer, kind, Decimal(p * a), Decimal(a), lon, lat, region, p) for i, d, p, a, lon, lat, offer, kind, region, text in rows]
    schema = "Id string, Date date, Title string, Description string, Arrangement string, offerType string, propertyType string, Price decimal(38,0), livingArea decimal(38,0), Longitude double, Latitude double, Region string, PricePerM2 bigint"
    return spark.createDataFrame(full, schema)


def flat(i, day="2021-05-05", ppm2=100, area=50, lon=14.4, lat=50.1, offer="sale", kind="apartment", region="R", text="byt"):
    return i, day, ppm2, area, lon, lat, offer, kind, region, text


def test_similar_sets_match_all_pairs(spark):
    rng, sets = random.Random(4), []
    for block in "xy":
        for base in range(12):
            words = rng.sample(range(60), rng.randrange(1, 40))
            for _ in range(4):
                sets.append((block, {w for w in words if rng.random() > 0.08} | {rng.randrange(60)}))
    rows = [(f"{i:03}", block, [str(w) for w in words]) for i, (block, words) in enumerate(sets)] + [("none", "x", [])]
    found = {(r.a, r.b) for r in similar_sets(spark.createDataFrame(rows, "set_id string, block string, words array<string>")).collect()}
    alike = {
        (f"{i:03}", f"{j:03}")
        for j, (block, b) in enumerate(sets)
        for i, (other, a) in enumerate(sets[:j])
        if block == other and 10 * len(a & b) >= 8 * len(a | b)
    }
    assert found == alike and len(alike) > 20


def test_spanning_links_stay_few_where_very_many_texts_are_alike(spark, monkeypatch):
    monkeypatch.setattr(linking, "PART", 40)
    common = [f"w{i}" for i in range(40)]
    rows = [(f"{i:03}", block, [*common, f"{i}", f"{i % 7}x"]) for block in "xy" for i in range(150)] + [("far", "x", common[:20])]
    sets = spark.createDataFrame([(block + i, block, words) for i, block, words in rows], "set_id string, block string, words array<string>")
    every, few = ({(r.a, r.b) for r in similar_sets(sets, spanning).collect()} for spanning in (False, True))
    assert len(every) == 150 * 149 and few < every
    # Four or five parts of each block meet in pairs, each with fewer links than sets.
    assert len(few) < 2 * 5 * 150
    groups = linked_groups(spark.createDataFrame(sorted(few), "a string, b string")).groupBy("leader").count().collect()
    assert sorted(map(tuple, groups)) == [("x000", 150), ("y000", 150)]


def test_linked_groups_follow_long_chains(spark):
    chain = [f"{i:03}" for i in range(90)]
    random.Random(1).shuffle(chain)
    links = list(zip(chain, chain[1:])) + [("x", "y"), ("y", "x"), ("z", "z"), (None, "q")]
    found = {r.node: r.leader for r in linked_groups(spark.createDataFrame(links, "a string, b string")).collect()}
    assert found == {**{c: "000" for c in chain}, "x": "x", "y": "x", "z": "z"}


def test_a_property_is_followed_across_reposts_and_portals(spark, rules):
    rows = [
        advert(1, data_description=LONG, data_priceTotal="20000", updatedAt="2021-06-01T00:00:00Z"),
        advert(1, data_description=LONG, data_priceTotal="19000", updatedAt="2021-07-01T00:00:00Z"),
        advert(2, data_description=LONG.upper() + " Ihned", data_priceTotal="18000", updatedAt="2022-01-01T00:00:00+00:00", data_url="https://www.other.example/2"),
        advert(3, data_description=LONG, data_livingArea="51"),
        advert(4, data_description="  "),
        advert(5, data_description=" "),
    ]
    rows.append(rows[0])
    adverts = scraped(spark, rules, rows)
    found = properties.advert_properties(adverts)
    assert {r.Id: r.property_id for r in found.collect()} == {"t0001": "t0001", "t0002": "t0001", "t0003": "t0003", "t0004": "t0004", "t0005": "t0005"}
    first = properties.property_histories(adverts, found).where("property_id = 't0001'").first()
    assert tuple(first) == ("t0001", 2, 2, DAY("2021-05-05"), DAY("2021-05-05"), Decimal(20000), Decimal(18000))


@pytest.mark.parametrize("part", [20_000, 7])
def test_comparable_prices_shuffle_adverts_and_no_pairs(spark, monkeypatch, part):
    monkeypatch.setattr(neighbourhood, "_PART", part)
    rows = [flat(f"p{i:02}", ppm2=100 + i) for i in range(40)]
    found = neighbourhood.comparable_prices(clean(spark, rows))
    got = {r.Id: (r.comparables, r.median_ppm2) for r in found.collect()}
    # Of 39 others the 20th: one further for adverts up to that price.
    assert got == {f"p{i:02}": (39, 120 if i < 20 else 119) for i in range(40)}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    # The only join adds the number of parts of dense cells.
    assert plan.count("Join ") == 1 and "Window" not in plan


def test_comparable_prices_with_most_adverts_in_one_place(spark):
    rng = random.Random(6)
    rows = [flat(f"c{i}", f"202{i % 3}-05-{1 + i % 28:02}", rng.randrange(90, 130), rng.randrange(40, 70)) for i in range(150)]
    rows += [flat("north", lat=50.1 + 1.99 / 111.1949), flat("too far", lat=50.1 + 2.01 / 111.1949), flat("lost", lon=None), flat("lost", lat=float("nan")), rows[0]]
    found = neighbourhood.comparable_prices(clean(spark, rows)).collect()
    km = lambda a, b: abs(a[5] - b[5]) * 111.1949 if None not in (a[4], b[4]) else 99
    expected = []
    for a in rows:
        near = sorted(b[2] for b in rows if b[0] != a[0] and km(a, b) <= 2 and 0 <= (DAY(a[1]) - DAY(b[1])).days <= 365 and 5 * abs(a[3] - b[3]) <= a[3])
        expected.append((a[0], a[2], len(near), near[(len(near) - 1) // 2] if near else None))
    assert sorted(map(str, (tuple(r)[:4] for r in found))) == sorted(map(str, expected))


def test_nearest_places_include_ties_and_the_other_side_of_the_date_line(spark):
    places = spark.createDataFrame([(180.0, 0.01, "a", 2), (180.0, -0.01, "b", 1), (-179.9, 0.0, "c", 1), (0.0, 90.0, "d", 1)], "Longitude double, Latitude double, label string, n long")
    query = spark.createDataFrame([(180.0, 0.0)], "Longitude double, Latitude double")
    labels = lambda k: {r.label for r in nearest_places(query, places, k).collect()}
    assert labels(1) == labels(3) == {"a", "b"} and labels(4) == {"a", "b", "c"} and labels(9) == {"a", "b", "c", "d"}


def test_price_index_returns_a_made_up_rise(spark):
    rng, rows = random.Random(9), []
    for i in range(400):
        kind, area, month = rng.choice(["apartment", "house"]), rng.randrange(30, 200), 1 + i % 4
        rows.append(flat(f"i{i}", f"2021-0{month}-10", rng.randrange(50_000, 90_000), area, kind=kind, region=rng.choice("AB")))
    adverts = clean(spark, rows)
    raised = adverts.withColumn("Price", F.when((F.col("Region") == "A") & (F.month("Date") == 3), F.col("Price") * 2).otherwise(F.col("Price")).cast("decimal(38,0)"))
    index = lambda df: {(r.Region, r.month.month): r.price_index for r in market.region_price_index(df).collect()}
    before, after = index(adverts), index(raised)
    assert before["A", 1] == before["B", 1] == 1
    # The rise is the month's alone: it leaves all other effects as they were.
    assert after == pytest.approx({k: v * (2 if k == ("A", 3) else 1) for k, v in before.items()})


def test_month_effects_of_one_kind_are_shrunken_means():
    sums = pd.DataFrame({"g": ["a", "b"], "k": ["x", "x"], "n": [4, 2], "x": [0.0, 0.0], "y": [8.0, 6.0], "xx": [0.0, 0.0], "xy": [0.0, 0.0]})
    assert market.month_effects(sums, ["g"], ["k"]).tolist() == pytest.approx([2, 3])


def test_stock_follows_versions_across_a_gap(spark, rules):
    at = lambda day, price: advert(1, createdAt="2021-01-20T00:00:00Z", updatedAt=f"{day}T12:00:00Z", data_priceTotal=str(price))
    rows = [at("2021-03-05", 9000), at("2021-03-31", 8000), at("2021-06-30", 7000), at("2021-03-05", 9000)]
    found = market.market_stock(scraped(spark, rules, rows)).orderBy("month_end").collect()
    assert [(r.month_end.isoformat(), r.adverts, int(r.median_price)) for r in found] == [
        ("2021-01-31", 1, 9000), ("2021-02-28", 1, 9000), ("2021-03-31", 1, 8000), ("2021-04-30", 1, 8000), ("2021-05-31", 1, 8000), ("2021-06-30", 1, 7000)
    ]


def test_selling_times_count_adverts_still_online(spark, rules):
    last = {1: "2021-05-15", 2: "2021-05-15", 3: "2021-06-04", 4: "2021-07-30", 5: "2021-08-04"}
    rows = [advert(i, updatedAt=f"{day}T23:00:00Z") for i, day in last.items()] + [advert(6, createdAt="2021-07-20T00:00:00Z", updatedAt="2021-07-25T00:00:00Z")]
    found = market.selling_time_curve(scraped(spark, rules, rows)).orderBy("day").collect()
    # Three of six have ended: two after 10 days, when five were at risk, and one after 30, when three were.
    assert [(r.day, r.at_risk, r.ended) for r in found] == [(10, 5, 2), (30, 3, 1)]
    assert [r.remaining_share for r in found] == pytest.approx([3 / 5, 2 / 5])


def test_rejected_and_cleaned_rows_are_all_rows(spark, rules, sf001):
    rows = [advert(1)] * 3 + [advert(2, data_priceTotal="10001", data_title="Byt 1"), advert(3, createdAt=None), advert(4, data_priceTotal="1"), advert(5, data_type=None)]
    rows += [advert(6, data_description="Pokoj"), advert(7, data_city=""), advert(8, data_livingArea="0"), advert(9, data_livingArea="5")]
    found = sorted((r.id, r.reason) for r in rejects.rejected_listings(frame(spark, rows), rules).collect())
    assert found == [
        ("t0001", "dedup_keep_latest"), ("t0001", "dedup_keep_latest"), ("t0002", "dedup_keep_latest"), ("t0003", "filter_since"), ("t0004", "filter_price_floor"),
        ("t0005", "filter_categories"), ("t0006", "filter_keywords"), ("t0007", "filter_located"), ("t0008", "drop_missing_area"), ("t0009", "drop_tiny_area"),
    ]
    whole = tables.listing_items(spark, sf001)
    assert rejects.rejected_listings(whole, rules).count() + jobs.cleaned_adverts(spark, sf001).count() == whole.count()


def test_street_names_that_change_the_region(spark, rules):
    rows = [advert(i, data_district="Brno", data_city="Brno", data_address=a) for i, a in enumerate(["Hlavní 5, Brno", "HLAVNÍ 7", "Nová 1, Brno"])]
    found = rejects.region_conflicts(listings.build_listings(frame(spark, rows), rules), rules).collect()
    assert [tuple(r) for r in found] == [("Brno", "Jihomoravský kraj", "Hlavní město Praha", "hlavní", 2)]


def test_versions_take_late_and_repeated_scrapes(spark):
    at = lambda day, price: advert(1, updatedAt=f"2021-01-{day:02}T00:00:00Z", data_priceTotal=price)
    told = lambda df: [(r.valid_from.day, r.valid_to and r.valid_to.day, r.data_priceTotal) for r in df.orderBy("valid_from").collect()]
    history = versions.versions(versions.scrapes(frame(spark, [at(1, "100"), at(5, "100"), at(9, "100"), at(9, "100")])))
    assert told(history) == [(1, None, "100")]
    late = frame(spark, [at(5, "90"), at(7, "90"), advert(2, updatedAt="2021-01-03T00:00:00Z")])
    once = versions.merged(history, late)
    # Of the two rows of 5 January the one with the price that sorts first counts.
    assert told(once.where("id = 't0001'")) == [(1, 7, "100"), (7, 9, "90"), (9, None, "100")]
    assert sorted(map(str, versions.merged(once, late).collect())) == sorted(map(str, once.collect()))


def test_spells_are_the_same_in_batch_and_stream(spark, scratch_dir):
    source, checkpoint, log = (os.path.join(scratch_dir, name) for name in ("source", "checkpoint", "log"))
    at = lambda time: advert(1, updatedAt=time)
    first = [at("2021-01-01T00:00:00Z"), at("2021-01-31T00:00:00+00:00"), at("2021-03-02T00:00:01Z")]
    frame(spark, first).write.parquet(source)
    market_spells.start_market_spells(listings_stream.raw_stream(spark, source, file_glob="*.parquet"), checkpoint, log).awaitTermination()
    told = lambda df: sorted((r.first_seen.month, r.last_seen.month, r.scrapes) for r in df.collect())
    assert told(market_spells.current_market_spells(spark, log)) == [(1, 1, 2), (3, 3, 1)]
    late = [at("2021-02-10T00:00:00Z"), first[0]]
    frame(spark, late).write.mode("append").parquet(source)
    market_spells.start_market_spells(listings_stream.raw_stream(spark, source, file_glob="*.parquet"), checkpoint, log).awaitTermination()
    assert told(market_spells.current_market_spells(spark, log)) == told(market_spells.market_spells(market_spells.sightings(frame(spark, first + late)))) == [(1, 3, 4)]


def test_words_are_compared_with_the_usual_price(spark):
    rows = [flat("a", ppm2=100, text="Balkon, BALKON 54 m²"), flat("b", ppm2=200, text="balkon a výtah"), flat("c", ppm2=50, text=""), flat("d", ppm2=999, kind="house", text="balkon")]
    found = {r.word: (r.listings, r.median_ratio) for r in analytics.description_premiums(clean(spark, rows)).collect()}
    assert found == {"balkon": (2, 1.0), "m": (1, 1.0), "a": (1, 2.0), "výtah": (1, 2.0)}


def test_lower_medians_count_equal_values(spark):
    rows = [("a", 1), ("a", 1), ("a", 2), ("a", 9), (None, 5)]
    found = {r.k: (r.n, r["median"]) for r in lower_medians(spark.createDataFrame(rows, "k string, v int"), ["k"], "v").collect()}
    assert found == {"a": (4, 1), None: (1, 5)}


def test_streams_ignore_neighbouring_tables(spark, rules, scratch_dir):
    rules.write.parquet(f"{scratch_dir}/region_rules.parquet")
    for name, adverts in (("listing_items", 2), ("listing_items_old", 3)):
        frame(spark, [advert(i) for i in range(adverts)]).write.parquet(f"{scratch_dir}/{name}.parquet")
    assert jobs.daily_new_listings_stream(spark, scratch_dir).first().listings == 2
