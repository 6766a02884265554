"""Generic table operators, and equivalences between the literal and the optimised forms.

All rows below are made up for the tests.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from advertflow import jobs
from advertflow.functions.columns import (
    blank_to_fallback,
    joined_key,
    parse_whole_number,
    posting_date,
    rounded_ratio,
    url_source,
)
from advertflow.operators import dedup
from advertflow.operators import relational as R
from advertflow.plans import listings as L

from compare import normalized


def test_update_sees_old_values_and_keeps_types(spark):
    df = spark.createDataFrame([(1, 10), (2, 20)], "a int, b int")
    out = R.update(df, {"a": F.col("b"), "b": F.col("a")})
    assert sorted(map(tuple, out.collect())) == [(10, 1), (20, 2)]
    assert out.dtypes == df.dtypes


def test_update_where_and_delete_treat_null_as_not_true(spark):
    df = spark.createDataFrame([(1, None), (2, 5), (3, 50)], "k int, v int")
    updated = R.update(df, {"v": F.lit(0)}, where=F.col("v") > 10)
    assert sorted(map(tuple, updated.collect())) == [(1, None), (2, 5), (3, 0)]
    deleted = R.delete_where(df, F.col("v") > 10)
    assert sorted(r.k for r in deleted.collect()) == [1, 2]
    kept = R.keep_where(df, F.col("v") <= 10)
    assert [r.k for r in kept.collect()] == [2]


def test_update_from_changes_only_matched_rows(spark):
    df = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "id string, v int")
    source = spark.createDataFrame([("a", 100), ("c", 300)], "id string, w int")
    out = R.update_from(df, source, "id", {"v": "w"}, where=F.col("__src_v") > 200)
    assert sorted(map(tuple, out.collect())) == [("a", 1), ("b", 2), ("c", 300)]


def test_count_rows(spark):
    df = spark.createDataFrame([(1,), (None,), (5,)], "v int")
    assert R.count_rows(df).first()[0] == 3
    assert R.count_rows(df, F.col("v") > 2).first()[0] == 1


def test_delete_by_keys_and_sort_nulls(spark):
    df = spark.createDataFrame([("a", 2), ("b", None), ("c", 1)], "id string, v int")
    keys = spark.createDataFrame([("a",), ("a",)], "id string")
    assert sorted(r.id for r in R.delete_by_keys(df, keys, "id").collect()) == ["b", "c"]
    assert [r.id for r in R.sort(df, [("v", "asc")]).collect()] == ["c", "a", "b"]
    assert [r.id for r in R.sort(df, [("v", "desc")]).collect()] == ["b", "a", "c"]


def test_column_functions(spark):
    rows = [
        ("54.5", "2019-01-01T00:00:00.000Z", "https://www.domovnik.example/x", " Cheb ", "Aš"),
        ("-2.5", "2018-12-31T23:59:59Z", "http://WWW.Stavebko.example/y", " ", "Kladno"),
        ("1e3", "2019-02-30T10:00:00+00:00", "https://nemovitosti.example/", None, None),
        ("12 000", None, "odkaz-chybi", "", ""),
    ]
    df = spark.createDataFrame(rows, "n string, t string, u string, d string, c string")
    out = df.select(
        parse_whole_number("n").cast("string").alias("n"),
        posting_date("t").cast("string").alias("t"),
        url_source("u").alias("u"),
        blank_to_fallback("d", "c").alias("d"),
    ).collect()
    assert [tuple(r) for r in out] == [
        ("55", "2019-01-01", "domovnik", "Cheb"),
        ("-3", "2018-12-31", "Stavebko", "Kladno"),
        (None, None, "example", None),
        (None, None, "", ""),
    ]


def test_joined_key_keeps_empty_fields(spark):
    df = spark.createDataFrame([("a", None, 3)], "x string, y string, z int")
    assert df.select(joined_key(["x", "y", "z"]).alias("k")).first().k == "a--3"


def test_rounded_ratio_is_exact(spark):
    pairs = [(11000, 80), (5, 2), (-5, 2), (7, 0), (10**20 + 1, 2), (2999999, 2000000)]
    df = spark.createDataFrame(
        [(Decimal(p), Decimal(a)) for p, a in pairs], "p decimal(38,0), a decimal(38,0)"
    )
    got = [r.q for r in df.select(rounded_ratio("p", "a").alias("q")).collect()]
    assert got == [138, 3, -3, None, None, 1]


def test_keep_latest_equals_delete_by_keys_when_ids_are_unique(spark, sf001):
    keyed = jobs.keyed_adverts(spark, sf001)
    unique = keyed.dropDuplicates(["Id"])
    kept = dedup.keep_latest(unique, L.KEY, rest=dedup.LISTING_TIEBREAK).select("Id")
    ranked_out = dedup.duplicates(unique, L.KEY, rest=dedup.LISTING_TIEBREAK)
    deleted = R.delete_by_keys(unique, ranked_out, "Id").select("Id")
    assert sorted(kept.collect()) == sorted(deleted.collect())


def test_aggregate_and_window_dedup_agree(spark, sf001):
    keyed = jobs.keyed_adverts(spark, sf001)
    by_window = dedup.keep_latest(keyed, L.KEY, rest=dedup.LISTING_TIEBREAK)
    by_min = dedup.latest_by_aggregate(keyed, L.KEY, rest=dedup.LISTING_TIEBREAK)
    assert normalized(by_window.collect()) == normalized(by_min.select(*by_window.columns).collect())


def test_repairs_equal_their_update_from_form(spark, sf001):
    """With one row per id, the huge-area repair as an UPDATE ... FROM self-join gives the trace's result."""
    trace = jobs.traced_adverts(spark, sf001).where(~F.col(L.DEL_MISSING))
    once = trace.groupBy("Id").count().where(F.col("count") == 1).select("Id")
    trace = trace.join(once, "Id")
    before = trace.select("Id", F.col(L.AREA_DESC).alias("livingArea"), L.D_AREA, "propertyType")
    source = before.where(
        (F.col("livingArea") > 350) & (F.col("propertyType") == "apartment") & (F.col("livingArea") > F.col(L.D_AREA))
    ).select("Id", F.round(L.D_AREA).cast("decimal(38,0)").alias("fixed"))
    updated = R.update_from(before, source, "Id", {"livingArea": "fixed"})
    expected = trace.select("Id", F.col(L.AREA_HUGE).alias("livingArea"))
    assert normalized(updated.select("Id", "livingArea").collect()) == normalized(expected.collect())


def test_command_line_lists_every_job(capsys):
    from advertflow.__main__ import available, main

    main(["--list"])
    listed = capsys.readouterr().out.splitlines()
    assert len(listed) == len(available())
    assert all(line.split(maxsplit=1)[1:] for line in listed)
