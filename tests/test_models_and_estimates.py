"""Learned models are measured on held-out adverts; estimates against exact answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from advertflow import jobs
from advertflow.plans import analytics as A
from advertflow.plans import models as M


@pytest.fixture(scope="module")
def clean(spark, sf001):
    return jobs.cleaned_adverts(spark, sf001)


def test_price_model_beats_the_mean_on_held_out_adverts(clean):
    fitted = M.fit_price_per_m2(clean)
    assert fitted.holdout_rmse < 0.5 * fitted.baseline_rmse
    assert fitted.holdout_r2 > 0.7
    scored = M.score_price_per_m2(clean, fitted)
    assert scored.count() == clean.where(F.col("PricePerM2") > 0).count()
    assert scored.where(F.col("predicted_ppm2").isNull()).count() == 0


def test_area_model_beats_the_mean_and_covers_every_deleted_advert(spark, sf001, clean):
    fitted = M.fit_missing_area(clean)
    assert fitted.holdout_rmse < fitted.baseline_rmse
    predicted = jobs.missing_area_model(spark, sf001)
    deleted = jobs.audit_counts(spark, sf001).where(F.col("step") == "drop_missing_area").first().rows_affected
    assert predicted.count() == deleted
    assert predicted.where(F.col("livingArea").isNull() | (F.col("livingArea") <= 0)).count() == 0


def test_layouts_of_any_number_are_a_few_kinds(spark):
    texts = ["2+kk", " 3 + 1", "12+1", "6 rooms", "", None, "atypical"] + [f"layout {i}" for i in range(5000)]
    layouts = spark.createDataFrame([(t,) for t in texts], "Arrangement string").select(M._layout().alias("layout"))
    assert [r.layout for r in layouts.take(7)] == ["2+kk", "3+1", "10+1", "6+", "none", "none", "other"]
    assert layouts.distinct().count() == 6


def test_approx_distinct_keys_within_five_percent(spark, sf001):
    approx = {r.Region: r.approx_keys for r in jobs.approx_distinct_listing_keys(spark, sf001).collect()}
    exact = {
        r.Region: r["count"] for r in jobs.dedup_keep_latest(spark, sf001).groupBy("Region").count().collect()
    }
    assert approx.keys() == exact.keys()
    for region, n in exact.items():
        assert abs(approx[region] - n) <= 0.05 * n


def test_approx_quartiles_within_one_percent_of_rank(clean):
    got = A.approx_price_per_m2_quantiles(clean).collect()
    apartments = clean.where(F.col("propertyType") == "apartment")
    values = {}
    for r in apartments.select("Region", "offerType", "PricePerM2").collect():
        values.setdefault((r.Region, r.offerType), []).append(r.PricePerM2)
    assert len(got) == len(values)
    for row in got:
        xs = sorted(values[(row.Region, row.offerType)])
        n = len(xs)
        assert row.n == n
        assert row.q25 <= row.q50 <= row.q75
        for q, v in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= math.ceil(0.01 * n)
