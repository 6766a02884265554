"""Review reports, audit counts and area provenance of the advert cleaning job.

A cleaning rule is reviewed before it is applied: each report lists the rows
the rule would change or delete, at the point of the job where it runs.  All
of them read the same deduplicated trace (``listings.cleaning_trace``), where
the area after each step and every rule's outcome are already recorded per
row, so a report is a filter and a projection, and the audit counts are one
aggregation over the traced survivors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from advertflow.config import DEFAULT_RULES, CleaningRules
from advertflow.operators.dedup import LISTING_TIEBREAK, latest_by_aggregate, listing_key
from advertflow.plans import listings as L
from advertflow.schemas import LISTING_COLUMNS


def _apartment() -> Column:
    return F.col("propertyType") == "apartment"


def missing_area(trace: DataFrame) -> DataFrame:
    """Apartments still without an area after both fills, with the areas read from title and description."""
    rows = trace.where(_apartment() & (F.col(L.AREA_DESC).isNull() | (F.col(L.AREA_DESC) == 0)))
    rows = L.normalized_text(rows)
    return rows.select(
        "Id",
        "Title",
        F.col(L.AREA_DESC).alias("livingArea"),
        "Description",
        "propertyType",
        F.col(L.T_AREA).alias("extracted_area"),
        F.col(L.D_AREA).alias("extracted_area_d"),
    ).orderBy(F.col("extracted_area").asc_nulls_last(), "Id")


def area_huge(trace: DataFrame) -> DataFrame:
    """Apartments over the huge-area bound whose area the description would replace."""
    rows = L.normalized_text(trace.where(~F.col(L.DEL_MISSING) & F.col(L.HIT_HUGE)))
    return rows.select(
        "Id",
        "Title",
        F.col(L.AREA_DESC).alias("livingArea"),
        F.col(L.D_AREA).alias("extracted_area_d"),
        "Description",
        "propertyType",
    ).orderBy(F.col("livingArea").asc_nulls_last(), "Id")


def area_small(trace: DataFrame) -> DataFrame:
    """Apartments at or under the small-area bound whose area the description would replace."""
    rows = L.normalized_text(trace.where(~F.col(L.DEL_MISSING) & F.col(L.HIT_SMALL)))
    return rows.select(
        "Id",
        "Title",
        F.col(L.AREA_HUGE).alias("livingArea"),
        F.col(L.N_AREA).alias("extracted_area_first"),
        F.col(L.D_AREA).alias("extracted_area_d"),
        "Description",
        "propertyType",
    ).orderBy(F.col("livingArea").asc_nulls_last(), "Id")


def area_large(trace: DataFrame) -> DataFrame:
    """Apartments over the large-area bound whose area the description would replace."""
    rows = L.normalized_text(trace.where(~F.col(L.DEL_MISSING) & F.col(L.HIT_LARGE)))
    return rows.select(
        "Id",
        "Title",
        F.col(L.AREA_SMALL).alias("livingArea"),
        F.col(L.D_AREA).alias("extracted_area_d"),
        "Description",
        "propertyType",
    ).orderBy(F.col("livingArea").asc_nulls_last(), "Id")


def _listing_columns(area: str, ppm2: bool = False) -> list:
    cols = [F.col(area).alias("livingArea") if c == "livingArea" else F.col(c) for c in LISTING_COLUMNS]
    if ppm2:
        cols.append(F.col(L.PPM2).alias("PricePerM2"))
    return cols


def area_outliers(trace: DataFrame) -> DataFrame:
    """Rows the two area bounds delete: tiny areas, then oversized apartments (by area).

    One pass over the trace: each row gets the rule that deletes it, if any.
    """
    remaining = L.normalized_text(trace.where(~F.col(L.DEL_MISSING)))
    rule = F.when(F.col(L.DEL_TINY), "tiny").when(F.col(L.DEL_OVERSIZED), "oversized")
    rows = remaining.select(rule.alias("rule"), *_listing_columns(L.AREA_LARGE)).where(F.col("rule").isNotNull())
    return rows.orderBy(F.col("rule") != "tiny", F.col("livingArea").asc_nulls_last(), "Id")


def price_per_m2(trace: DataFrame) -> DataFrame:
    """Apartments with their price per m², cheapest first."""
    rows = L.stage(trace, "price_per_m2")
    return rows.where(_apartment()).orderBy(F.col("PricePerM2").asc_nulls_last(), "Id")


def price_outliers(trace: DataFrame) -> DataFrame:
    """Apartments the price bounds delete: sales dearest first, then rents cheapest first.

    One pass over the trace: each row gets the rule that deletes it, if any.
    """
    remaining = L.normalized_text(
        trace.where(~F.col(L.DEL_MISSING) & ~F.col(L.DEL_TINY) & ~F.col(L.DEL_OVERSIZED))
    )
    rule = F.when(F.col(L.DEL_SALE), "sale").when(F.col(L.DEL_RENT), "rent")
    cols = _listing_columns(L.AREA_LARGE, ppm2=True)
    rows = remaining.select(rule.alias("rule"), *cols).where(F.col("rule").isNotNull())
    sale = F.col("rule") == "sale"
    # Sales first by price descending (negated), then rents by price ascending.
    return rows.orderBy(~sale, F.when(sale, -F.col("Price")).otherwise(F.col("Price")).asc_nulls_last(), "Id")


def area_origin(trace: DataFrame) -> DataFrame:
    """For every cleaned advert: its final area and the last step that set it."""
    clean = trace.where(
        ~F.col(L.DEL_MISSING)
        & ~F.col(L.DEL_TINY)
        & ~F.col(L.DEL_OVERSIZED)
        & ~F.col(L.DEL_SALE)
        & ~F.col(L.DEL_RENT)
    )
    stored = F.col(L.AREA_STORED)
    title_fill = stored.isNull() | (stored == 0)
    desc_fill = title_fill & (F.col(L.AREA_TITLE).isNull() | (F.col(L.AREA_TITLE) == 0))
    origin = (
        F.when(F.col(L.HIT_LARGE), "large")
        .when(F.col(L.HIT_SMALL), "small")
        .when(F.col(L.HIT_HUGE), "huge")
        .when(desc_fill, "description")
        .when(title_fill, "title")
        .otherwise("stored")
    )
    return clean.select("Id", F.col(L.AREA_LARGE).alias("livingArea"), origin.alias("origin"))


AUDIT_STEPS = (
    "build_listings",
    "dedup_keep_latest",
    "normalize_nbsp",
    "fill_area_title",
    "fill_area_description",
    "drop_missing_area",
    "repair_area_huge",
    "repair_area_small",
    "repair_area_large",
    "drop_tiny_area",
    "drop_oversized_apartments",
    "price_per_m2",
    "drop_sale_outliers",
    "drop_rent_outliers",
)


def survivor_step_counts() -> list[Column]:
    """Aggregates over the deduplicated trace counting the rows each step after
    deduplication touched (steps 3 to 14), named by step."""
    before = F.col(L.AREA_STORED)
    kept_after_missing = ~F.col(L.DEL_MISSING)
    kept_after_oversized = kept_after_missing & ~F.col(L.DEL_TINY) & ~F.col(L.DEL_OVERSIZED)
    return [
        F.count(F.lit(1)).alias("normalize_nbsp"),
        F.count_if(before.isNull() | (before == 0)).alias("fill_area_title"),
        F.count_if(F.col(L.AREA_TITLE).isNull() | (F.col(L.AREA_TITLE) == 0)).alias("fill_area_description"),
        F.count_if(F.col(L.DEL_MISSING)).alias("drop_missing_area"),
        F.count_if(kept_after_missing & F.col(L.HIT_HUGE)).alias("repair_area_huge"),
        F.count_if(kept_after_missing & F.col(L.HIT_SMALL)).alias("repair_area_small"),
        F.count_if(kept_after_missing & F.col(L.HIT_LARGE)).alias("repair_area_large"),
        F.count_if(kept_after_missing & F.col(L.DEL_TINY)).alias("drop_tiny_area"),
        F.count_if(kept_after_missing & ~F.col(L.DEL_TINY) & F.col(L.DEL_OVERSIZED)).alias(
            "drop_oversized_apartments"
        ),
        F.count_if(kept_after_oversized & F.col(L.PPM2).isNotNull()).alias("price_per_m2"),
        F.count_if(kept_after_oversized & F.col(L.DEL_SALE)).alias("drop_sale_outliers"),
        F.count_if(kept_after_oversized & ~F.col(L.DEL_SALE) & F.col(L.DEL_RENT)).alias("drop_rent_outliers"),
    ]


def audit_table(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    """The 14 audit rows (step_no, step, rows_affected) from per-step counts."""
    rows = [(i, step, int(counts.get(step) or 0)) for i, step in enumerate(AUDIT_STEPS, start=1)]
    return spark.createDataFrame(rows, "step_no int, step string, rows_affected bigint")


def audit_counts(listings: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Rows each cleaning step touched, in step order (step_no 1 to 14).

    One scan and one shuffle: deduplication as an aggregation that also counts
    each key's rows (so the first table's size and the rows deduplication
    removes come out of the same pass), then one aggregation over the traced
    survivors counting every step's rule at once.
    """
    keyed = listings.withColumn(L.KEY, listing_key())
    traced = L.add_cleaning_trace(keyed, rules)
    trace = latest_by_aggregate(traced, L.KEY, rest=LISTING_TIEBREAK, count="__rows", without=LISTING_COLUMNS)
    counts = trace.agg(F.sum("__rows").alias("build_listings"), *survivor_step_counts()).withColumn(
        "dedup_keep_latest", F.col("build_listings") - F.col("normalize_nbsp")
    )
    stacked = ", ".join(f"{i}, '{s}', `{s}`" for i, s in enumerate(AUDIT_STEPS, start=1))
    return counts.selectExpr(f"stack({len(AUDIT_STEPS)}, {stacked}) AS (step_no, step, rows_affected)").select(
        F.col("step_no").cast("int"),
        "step",
        F.coalesce(F.col("rows_affected"), F.lit(0)).cast("bigint").alias("rows_affected"),
    )
