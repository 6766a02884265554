"""Ranking and deduplication of adverts within a composite key.

The newest advert of each key survives; ties on the date go to the smallest
id.  Rows equal in key, date and id are further ordered by their remaining
columns, so the survivor never depends on row order or partitioning and a
rerun picks the same row.

``keep_latest`` is a ``row_number() = 1`` filter: Spark runs it as a
per-partition top-1 before the shuffle and a final top-1 after it
(``WindowGroupLimit``), so every mapper sends at most one row per key and a
key holding a large share of the rows cannot overload one task.

``rank_latest`` numbers every row of a key.  A plain window over the key
would sort a hot key's rows in one task; instead the table is cut into sorted
ranges, and a key's rows go on counting from one range to the next.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from advertflow.functions.columns import joined_key
from advertflow.sources.intermediate import stored

# Parts of the key that identifies the same advert across reposts, in order.
LISTING_KEY_PARTS = ("propertyType", "offerType", "livingArea", "Price", "__year", "City", "District", "Region", "Title")

# Advert columns outside the key, date and id: the last tie-breaks.
LISTING_TIEBREAK = ("Description", "Arrangement", "Currency", "Source", "Longitude", "Latitude", "Address")


def tie_value(name: str) -> Column:
    """Column ``name`` as a tie-break; descriptions count by their MD5 digest, so the text itself need not be shuffled."""
    return F.md5(name) if name == "Description" else F.col(name)


def listing_key() -> Column:
    """Composite key: type, offer, area, price, year, city, district, region and title, '-'-joined."""
    parts = [F.year("Date") if p == "__year" else F.col(p) for p in LISTING_KEY_PARTS]
    return joined_key(parts)


def latest_first(date: str = "Date", tiebreak: str = "Id", rest: Sequence[str] = ()) -> list[Column]:
    """Order within a key: newest date first (NULL first), then smallest id, then ``rest``."""
    order = [F.col(date).desc_nulls_first(), F.col(tiebreak).asc_nulls_last()]
    order += [tie_value(c).asc_nulls_first() for c in rest]
    return order


def rank_latest(
    df: DataFrame,
    key: str,
    date: str = "Date",
    tiebreak: str = "Id",
    rest: Sequence[str] = (),
    out: str = "cc",
) -> DataFrame:
    """Numbers the rows of each key from 1, newest first, ties by smallest id, then by ``rest``.

    Equal rows take consecutive numbers.  They are counted first and numbered
    last, so copies cost one row; give long texts as digests, as all columns are compared.

    The distinct rows are sorted in ranges of about equal size, whatever their keys, ids or
    dates, and stored so that every later step sees the same ranges.  A key's
    number at the start of a range is the sum over the ranges before it, one small row each.
    """
    part, n, before = "__part", "__n", "__before"
    order = [F.col(key), *latest_first(date, tiebreak), *[F.col(c).asc_nulls_first() for c in rest]]
    order += [F.col(c).asc_nulls_first() for c in df.columns if c not in (key, date, tiebreak, *rest)]
    distinct = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(n))
    ranges = stored(distinct.repartitionByRange(*order).withColumn(part, F.spark_partition_id()), "ranked-ranges")
    earlier = Window.unboundedPreceding, -1
    in_range = Window.partitionBy(part, key).orderBy(*order[1:]).rowsBetween(*earlier)
    sizes = ranges.groupBy(F.col(key).alias("__key"), F.col(part).alias("__range")).agg(F.sum(n).alias("__size"))
    start = F.coalesce(F.sum("__size").over(Window.partitionBy("__key").orderBy("__range").rowsBetween(*earlier)), F.lit(0))
    starts = sizes.select("__key", "__range", start.alias("__start"))
    counted = ranges.withColumn(before, F.coalesce(F.sum(n).over(in_range), F.lit(0)))
    placed = counted.join(starts, F.col(key).eqNullSafe(F.col("__key")) & (F.col(part) == F.col("__range")))
    first = F.col("__start") + F.col(before) + 1
    numbers = F.explode(F.sequence(first, first + F.col(n) - 1))
    return placed.select(*df.columns, numbers.alias(out)).withColumn(out, F.col(out).cast("int"))


def duplicates(
    df: DataFrame, key: str, date: str = "Date", tiebreak: str = "Id", rest: Sequence[str] = (), out: str = "cc"
) -> DataFrame:
    """The rows ranked after the first of their key."""
    return rank_latest(df, key, date, tiebreak, rest, out).where(F.col(out) > 1)


def keep_latest(
    df: DataFrame, key: str, date: str = "Date", tiebreak: str = "Id", rest: Sequence[str] = ()
) -> DataFrame:
    """One row per key: the newest, ties broken by the smallest id, then by ``rest``.

    A ``row_number() = 1`` filter, which Spark runs as a top-1 per key before
    and after the shuffle.
    """
    w = Window.partitionBy(key).orderBy(*latest_first(date, tiebreak, rest))
    return df.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") == 1).drop("__rank")


def newest_first_fields(date: str, tiebreak: str, rest: Sequence[str]) -> list[Column]:
    """Struct fields whose ascending order is the ``latest_first`` order."""
    d = F.col(date)
    return [
        d.isNotNull().alias("__o1"),
        F.coalesce(-F.unix_date(d), F.lit(0)).alias("__o2"),
        F.col(tiebreak).isNull().alias("__o3"),
        F.col(tiebreak).alias("__o4"),
        *[tie_value(c).alias(f"__o_{c}") for c in rest],
    ]


def latest_by_aggregate(
    df: DataFrame,
    key: str,
    date: str = "Date",
    tiebreak: str = "Id",
    rest: Sequence[str] = (),
    count: str | None = None,
    without: Sequence[str] = (),
) -> DataFrame:
    """The same survivors as ``keep_latest``, as an order-independent ``min`` aggregation.

    Works on streaming frames (state: one survivor per key) and combines
    map-side like any aggregation.  With ``count``, also the number of rows
    each key had.  The columns ``without`` are left out of the result.
    """
    payload = [c for c in df.columns if c != key and c not in without]
    best = F.min(F.struct(*newest_first_fields(date, tiebreak, rest), *[F.col(c) for c in payload]))
    aggs = [best.alias("__best")] + ([F.count(F.lit(1)).alias(count)] if count else [])
    out = df.groupBy(key).agg(*aggs)
    return out.select(key, *[F.col("__best")[c].alias(c) for c in payload], *([count] if count else []))


def ranked_out_ids(
    df: DataFrame, key: str, date: str = "Date", tiebreak: str = "Id", rest: Sequence[str] = ()
) -> DataFrame:
    """Ids with at least one row ranked after the first of its key (duplicates of ``keep_latest``).

    No ranking is needed: an id has such a row in a key when the key holds more
    of its rows than the one survivor it may own.  One map-side combined
    aggregation per (key, id), whose minimum by key is joined back to it.
    Ids may repeat in the result.
    """
    first = F.min(F.struct(*newest_first_fields(date, tiebreak, rest)))
    per_id = df.groupBy(key, tiebreak).agg(F.count(F.lit(1)).alias("__n"), first.alias("__first"))
    survivors = per_id.groupBy(F.col(key).alias("__key")).agg(F.min("__first").alias("__survivor"))
    marked = per_id.join(survivors, F.col(key).eqNullSafe(F.col("__key")))
    owns_survivor = F.col("__survivor").eqNullSafe(F.col("__first"))
    extra = F.col("__n") - F.when(owns_survivor, 1).otherwise(0)
    return marked.where(extra > 0).select(tiebreak)
