"""Listing order of the reports, the shape of the cleaning plan, and stored tables."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from advertflow import jobs
from advertflow.plans import listings as L
from advertflow.sources import tables


def _physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized_plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_clean_listings_plan_has_one_shuffle_no_python_and_stays_small(spark, sf001):
    clean = L.clean_listings(tables.listing_items(spark, sf001), tables.region_rules(spark, sf001))
    plan = _physical_plan(clean)
    assert plan.count("Exchange") == 1
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    # Per-key top-1 runs before the shuffle, so a hot key is reduced map-side.
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert len(_optimized_plan(clean)) < 20_000


def test_posting_cutoff_is_pushed_into_the_scan(spark, sf001):
    listings = L.build_listings(tables.listing_items(spark, sf001), tables.region_rules(spark, sf001))
    plan = _physical_plan(listings)
    assert "GreaterThanOrEqual(createdAt,2019-01-01)" in plan
    # The region rules are evaluated once per row, not again inside a pushed-down filter.
    assert plan.count("THEN Hlavní město Praha") == 1


def _ordered(values, descending=False):
    present = [v for v in values if v is not None]
    nulls = [v for v in values if v is None]
    expected = sorted(present, reverse=descending)
    return values == (nulls + expected if descending else expected + nulls)


def test_list_duplicates_order(spark, sf001):
    rows = jobs.list_duplicates(spark, sf001).collect()
    keys = [r.calculated for r in rows]
    assert keys == sorted(keys)
    for k in set(keys):
        dates = [r.Date for r in rows if r.calculated == k]
        assert _ordered(dates, descending=True)


@pytest.mark.parametrize(
    "name,column",
    [
        ("review_missing_area", "extracted_area"),
        ("review_area_huge", "livingArea"),
        ("review_area_small", "livingArea"),
        ("review_area_large", "livingArea"),
        ("review_price_per_m2", "PricePerM2"),
    ],
)
def test_reports_are_sorted(spark, sf001, name, column):
    values = [r[column] for r in getattr(jobs, name)(spark, sf001).collect()]
    assert _ordered(values)


def test_two_part_reports_are_sorted(spark, sf001):
    outliers = jobs.review_area_outliers(spark, sf001).collect()
    rules = [r.rule for r in outliers]
    assert rules == sorted(rules, key=lambda x: x != "tiny")
    assert _ordered([r.livingArea for r in outliers if r.rule == "oversized"])
    prices = jobs.review_price_outliers(spark, sf001).collect()
    assert [r.rule for r in prices] == sorted((r.rule for r in prices), key=lambda x: x != "sale")
    assert _ordered([r.Price for r in prices if r.rule == "sale"], descending=True)
    assert _ordered([r.Price for r in prices if r.rule == "rent"])


def test_audit_counts_add_up(spark, sf001):
    counts = {r.step_no: r.rows_affected for r in jobs.audit_counts(spark, sf001).collect()}
    assert sorted(counts) == list(range(1, 15))
    expected = counts[1] - counts[2] - counts[6] - counts[10] - counts[11] - counts[13] - counts[14]
    assert jobs.clean_listings(spark, sf001).count() == expected


def test_clean_listings_laws(spark, sf001):
    clean = jobs.clean_listings(spark, sf001)
    bad = clean.where(
        F.col("livingArea").isNull()
        | (F.col("livingArea") < 9)
        | ((F.col("propertyType") == "apartment") & (F.col("livingArea") > 370))
        | ~F.col("offerType").isin("rent", "sale")
        | F.col("Title").contains("\u00a0")
        | F.col("Description").contains("\u00a0")
        | (F.col("Region") == "Not recognized")
    )
    assert bad.count() == 0


def test_inflation_table_rerun_keeps_one_copy(spark, sf001):
    first = jobs.inflation_table(spark, sf001).collect()
    second = jobs.inflation_table(spark, sf001).collect()
    assert len(first) == len(second) == 64
    dates = [r.Date for r in second]
    assert dates == sorted(dates)
    assert first == second


def test_stored_tables_are_replaced(spark, sf001):
    built = jobs.build_listings(spark, sf001).count()
    cleaned = jobs.clean_listings(spark, sf001).count()
    assert spark.table(jobs.MAIN_TABLE).count() == cleaned < built
    assert jobs.salary_table(spark, sf001).count() == spark.table(jobs.SALARY_TABLE).count()


def test_stored_table_survives_a_forgotten_catalog_entry(spark, sf001):
    """A new application finds the old table folders but no catalog entry; writing still works."""
    first = jobs.salary_table(spark, sf001).count()
    spark.sql(f"DROP TABLE IF EXISTS {jobs.SALARY_TABLE}")
    assert jobs.salary_table(spark, sf001).count() == first
    spark.sql(f"DROP TABLE IF EXISTS {jobs.INFLATION_TABLE}")
    assert len(jobs.inflation_table(spark, sf001).collect()) == 64


def test_cleaning_job_records_its_audit_while_writing(spark, odd):
    jobs.clean_listings(spark, odd)
    recorded = sorted(map(tuple, spark.table(jobs.MAIN_TABLE + "_audit").collect()))
    assert recorded == sorted(map(tuple, jobs.audit_counts(spark, odd).collect()))


NO_TEXT = [
    jobs.rent_to_wage, jobs.region_month_price_summary, jobs.real_price_per_m2, jobs.audit_counts, jobs.duplicate_rate_by_source,
    jobs.extract_area_title, jobs.extract_area_description, jobs.extract_area_first, jobs.filter_layout, jobs.area_origin, jobs.rental_yield,
]


@pytest.mark.parametrize("job", NO_TEXT, ids=lambda job: job.__name__)
def test_descriptions_stay_out_of_shuffles(spark, sf001, capsys, job):
    job(spark, sf001).explain("formatted")
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert shuffled and not [columns for columns in shuffled if "escription#" in columns]


def test_replacing_a_table_keeps_its_entry_and_takes_new_columns(spark):
    tables.replace_table(spark.range(3), "replaced")
    assert tables.replace_table(spark.range(5), "replaced").count() == 5
    assert spark.table("replaced").count() == 5
    assert tables.replace_table(spark.range(2).selectExpr("id", "'x' AS name"), "replaced").columns == ["id", "name"]
