"""The market over time: adverts on offer at each month end, how long they stay, and a price index.

``listings`` are the scraped rows of the first advert table (``scraped_listings``).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from advertflow.operators.medians import lower_medians
from advertflow.sources.intermediate import stored

KIND = ("Region", "offerType", "propertyType")
#: Adverts seen within this many days of the newest scrape count as still online.
ONLINE_DAYS = 30


def utc_date(instant: str) -> Column:
    """The calendar date of an instant in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(instant) / 86_400_000_000).cast("int"))


def market_stock(listings: DataFrame) -> DataFrame:
    """Adverts on the market on each last day of a month, per ``KIND``, with the lower median of their prices then.

    An advert is on the market from its smallest Date to the day of its latest scrape.  It
    counts as its latest scrape up to that month end says, or as its earliest one if there is none yet; of scrapes
    at the same instant, the first by price and ``KIND`` counts.

    Only an advert's last scrape of each month matters, so the rows are reduced to those before
    they are shuffled; an advert scraped very often is no burden to one task.
    """
    version = [F.col(c) for c in ("Price", *KIND)]
    rows = listings.withColumn("month", F.trunc(utc_date("Scraped"), "month"))
    monthly = rows.groupBy("Id", "month").agg(
        F.min(F.struct((-F.unix_micros("Scraped")).alias("at"), *version)).alias("last"),
        F.min(F.struct("Scraped", *version)).alias("first"),
        F.min("Date").alias("posted"),
        F.max(utc_date("Scraped")).alias("seen"),
    )
    advert = Window.partitionBy("Id")
    in_order = advert.orderBy("month")
    spans = monthly.withColumns(
        {
            "next": F.lead("month").over(in_order),
            "earliest": F.row_number().over(in_order) == 1,
            "posted": F.min("posted").over(advert),
            "seen": F.max("seen").over(advert),
        }
    )
    # The scrape holds until the month before the next one; the earliest also holds for the months before it.
    until = F.coalesce(F.add_months("next", -1), F.trunc("seen", "month"))
    months = lambda a, b: F.when(a <= b, F.sequence(a, b, F.expr("interval 1 month")))
    told = lambda spans, scrape, a, b: spans.select(F.explode(months(a, b)).alias("month"), "posted", "seen", *[F.col(scrape)[c].alias(c) for c in ("Price", *KIND)])
    before = told(spans.where("earliest"), "first", F.trunc("posted", "month"), F.add_months("month", -1))
    on_offer = told(spans, "last", F.col("month"), until).unionByName(before).withColumn("month_end", F.last_day("month"))
    on_offer = on_offer.where(F.col("month_end").between(F.col("posted"), F.col("seen")))
    found = lower_medians(on_offer, ["month_end", *KIND], "Price")
    return found.withColumnsRenamed({"n": "adverts", "median": "median_price"})


def selling_time_curve(listings: DataFrame) -> DataFrame:
    """Share of adverts still on the market after each number of days, per ``KIND`` (a Kaplan-Meier curve).

    An advert lasts from its smallest Date to the day of its latest scrape.  It is unfinished if
    that is at most ``ONLINE_DAYS`` before the newest scrape of all, and then counts as at
    risk up to its last day, but not as ended.
    """
    latest = F.min(F.struct((-F.unix_micros("Scraped")).alias("at"), *KIND))
    adverts = listings.groupBy("Id").agg(latest.alias("latest"), F.min("Date").alias("posted"), F.max(utc_date("Scraped")).alias("seen"))
    adverts = stored(adverts.select(*[F.col("latest")[c].alias(c) for c in KIND], "posted", "seen"), "advert-durations")
    newest = adverts.agg(F.max("seen")).first()[0]
    day = F.greatest(F.datediff("seen", "posted"), F.lit(0)).alias("day")
    over = F.col("seen") < F.date_sub(F.lit(newest), ONLINE_DAYS)
    days = adverts.groupBy(*KIND, day).agg(F.count("*").alias("adverts"), F.count_if(over).alias("ended"))
    group = Window.partitionBy(*KIND)
    at_risk = F.sum("adverts").over(group.orderBy(F.desc("day")))
    ends = days.withColumn("at_risk", at_risk).where("ended > 0")
    left = F.product(1 - F.col("ended") / F.col("at_risk")).over(group.orderBy("day"))
    return ends.select(*KIND, "day", "at_risk", "ended", left.alias("remaining_share"))


def _dummies(values: pd.Series) -> np.ndarray:
    codes = pd.factorize(values, use_na_sentinel=False)[0]
    return np.eye(codes.max() + 1)[codes]


def month_effects(sums: pd.DataFrame, groups: Sequence[str], kinds: Sequence[str]) -> pd.Series:
    """The effect of each row's group on ``y``, net of its ``kinds`` and of ``x``, by penalised least squares.

    Rows are sums over adverts alike in groups and kinds: their number ``n`` and the sums
    ``x``, ``y``, ``xx`` and ``xy``.  Group effects are free; the squares of all others are
    added to the squared errors.  What is left after taking each group's means out
    gives the other effects, and those give the groups'.
    """
    marks = np.concatenate([_dummies(sums[k]) for k in kinds], axis=1)
    n, x, y = (sums[c].to_numpy(float) for c in ("n", "x", "y"))
    counted = marks * n[:, None]
    square = np.block([[marks.T @ counted, (marks.T @ x)[:, None]], [(marks.T @ x)[None], sums["xx"].sum()]])
    product = np.append(marks.T @ y, sums["xy"].sum())
    group = sums.groupby(list(groups), dropna=False, sort=False).ngroup().to_numpy()
    total = np.zeros((group.max() + 1, marks.shape[1] + 3))
    np.add.at(total, group, np.column_stack([counted, x, y, n]))
    means = total / total[:, -1:]
    size = marks.shape[1] + 1
    square = square - total[:, :size].T @ means[:, :size]
    product = product - total[:, :size].T @ means[:, size]
    effects = np.linalg.solve(square + np.eye(size), product)
    return pd.Series((means[:, size] - means[:, :size] @ effects)[group], index=sums.index)


def region_price_index(clean: DataFrame) -> DataFrame:
    """Monthly price index per region and offer type, net of property type, layout and floor area.

    The logarithm of the price per m² is explained by an effect of the region's month, which is free, and by property
    type, layout (a digit with ``+kk`` or ``+1``, all others alike) and the logarithm of the area, whose
    effects are penalised.  ``price_index`` compares with the region's first month,
    ``relative_level`` with the mean of all adverts of that month.  Adverts without a date are left out.

    One pass over the adverts sums them up by region, month, type and layout; the equations are solved
    from these sums, whose number is bound by the calendar and not by the adverts.
    """
    layout = F.when(F.col("Arrangement").rlike(r"^[0-9]\+(kk|1)\z"), F.col("Arrangement")).otherwise("")
    x = F.log(F.col("livingArea").cast("double"))
    y = F.log(F.col("Price").cast("double") / F.col("livingArea").cast("double"))
    rows = clean.where(F.col("Date").isNotNull()).select("offerType", "Region", F.trunc("Date", "month").alias("month"), "propertyType", layout.alias("layout"), x.alias("x"), y.alias("y"))
    sums = rows.groupBy("offerType", "Region", "month", "propertyType", "layout").agg(
        F.count("*").alias("n"), F.sum("x").alias("x"), F.sum("y").alias("y"), F.sum(F.col("x") * F.col("x")).alias("xx"), F.sum(F.col("x") * F.col("y")).alias("xy")
    )

    def solve(part: pd.DataFrame) -> pd.DataFrame:
        part["level"] = month_effects(part, ["Region", "month"], ["propertyType", "layout"])
        return part.groupby(["offerType", "Region", "month"], as_index=False).agg(n=("n", "sum"), level=("level", "first"))

    levels = sums.groupBy("offerType").applyInPandas(solve, "offerType string, Region string, month date, n bigint, level double")
    first = F.first("level").over(Window.partitionBy("offerType", "Region").orderBy("month"))
    month = Window.partitionBy("offerType", "month")
    mean = F.sum(F.col("level") * F.col("n")).over(month) / F.sum("n").over(month)
    return levels.select(
        "Region",
        "offerType",
        "month",
        F.col("n").alias("listings"),
        F.exp(F.col("level") - first).alias("price_index"),
        F.exp(F.col("level") - mean).alias("relative_level"),
    )
