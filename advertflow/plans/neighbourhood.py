"""Adverts compared with those around them: comparable prices, and regions for adverts without one."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advertflow.config import DEFAULT_RULES, NOT_RECOGNIZED, CleaningRules
from advertflow.operators.medians import lower_medians_of_runs
from advertflow.operators.nearby import cell, cells_around, kilometres, nearest_places, placed
from advertflow.operators.regions import classify_region
from advertflow.plans.listings import build_listings, typed_listing_columns, usable_raw_adverts
from advertflow.sources.intermediate import stored

NEAR_KM = 2.0
DAYS = 365
_CELL_KM = 8.0
#: How many adverts one task compares with those around them, and how many pairs it looks at at once.
_PART = 20_000
_PAIRS = 2_000_000


def comparable_prices(clean: DataFrame) -> DataFrame:
    """Each cleaned advert's price per m² against that of similar recent adverts nearby.

    Comparable is another advert of the same offer and property type, dated
    the same day or up to ``DAYS`` before, with a floor area that differs by a fifth at
    most, within ``NEAR_KM``.  ``median_ppm2`` is their lower median; without
    comparables it and ``price_ratio`` are NULL.  Adverts without coordinates have none and are none.

    Every advert belongs to one cell of space, a year and a range of floor areas, and is sent to all those where it
    may be comparable.  So each advert meets all its comparables in one place, where they are counted: only
    adverts are shuffled, never pairs of them.  The adverts of a dense cell are dealt to several tasks.
    """
    same = ["Id", "PricePerM2", "offerType", "propertyType", "Date", "livingArea", "Longitude", "Latitude"]
    rows = stored(clean.groupBy(*same).agg(F.count("*").alias("copies")), "priced-adverts")
    area, day, place = F.col("area"), F.col("day"), (F.col("Longitude"), F.col("Latitude"))
    band = lambda a: F.floor(F.log(F.greatest(a, F.lit(1.0))) / F.log(F.lit(1.5)))
    year = lambda d: F.floor(d / (DAYS + 1))
    usable = placed() & F.expr("Id is not null and Date is not null and livingArea is not null and offerType is not null and propertyType is not null")
    compared = rows.where(usable).withColumns({"kind": F.xxhash64("offerType", "propertyType"), "area": F.col("livingArea").cast("double"), "day": F.unix_date("Date")})
    own = F.xxhash64("kind", cell(*place, _CELL_KM), year(day), band(area))
    around = compared.withColumns({"own": own, "cell": F.explode(cells_around(*place, NEAR_KM, _CELL_KM))})
    around = around.withColumn("year", F.explode(F.sequence(year(day), year(day + DAYS))))
    # Half a square metre more on both sides keeps whole areas clear of a band's edge.
    around = around.withColumn("band", F.explode(F.sequence(band(area / 1.2 - 0.5), band(area / 0.8 + 0.5))))
    around = around.withColumn("key", F.xxhash64("kind", "cell", "year", "band"))

    # At most one row for every _PART adverts.
    dense = compared.groupBy(own.alias("key")).agg(F.ceil(F.count("*") / _PART).alias("parts")).where("parts > 1")
    around = around.join(F.broadcast(dense), "key", "left").withColumn("parts", F.coalesce("parts", F.lit(1).cast("bigint")))
    around = around.withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)))
    asks = (F.col("key") == F.col("own")) & (F.col("part") == F.pmod(F.xxhash64("Id", "day", "PricePerM2"), "parts"))
    # Adverts are told apart by a 64-bit hash of their Id, which itself goes only where the advert is compared.
    seen = ["kind", F.xxhash64("Id").alias("who"), "day", "area", "Longitude", "Latitude", "PricePerM2", "copies"]
    around = around.select("key", "part", F.when(asks, F.col("Id")).alias("Id"), *seen).repartition("key", "part").sortWithinPartitions("key", "part", "PricePerM2")
    found = around.mapInArrow(_compared, "Id string, PricePerM2 bigint, copies bigint, comparables bigint, median_ppm2 bigint")
    alone = rows.where(~usable).select("Id", "PricePerM2", "copies", F.lit(0).cast("bigint").alias("comparables"), F.lit(None).cast("bigint").alias("median_ppm2"))
    return found.unionByName(alone).withColumn("copy", F.explode(F.sequence(F.lit(1).cast("bigint"), "copies"))).select(
        "Id",
        "PricePerM2",
        "comparables",
        "median_ppm2",
        (F.col("PricePerM2") / F.nullif(F.col("median_ppm2"), F.lit(0))).alias("price_ratio"),
    )


def _starts(table: pa.Table) -> np.ndarray:
    """Where a new cell begins in rows sorted by ``key`` and ``part``."""
    key, part = table["key"].to_numpy(), table["part"].to_numpy()
    return np.flatnonzero((key[1:] != key[:-1]) | (part[1:] != part[:-1])) + 1


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adverts with the number and median price of their comparables, from rows sorted by cell and price."""
    held: list[pa.Table] = []
    for batch in batches:
        # With the last row before it, a batch shows whether its first row begins a cell.
        table = pa.Table.from_batches([batch])
        cuts = _starts(pa.concat_tables([*(t.slice(len(t) - 1) for t in held[-1:]), table]))
        if len(cuts):
            cut = int(cuts[-1]) - bool(held)
            yield from _medians(pa.concat_tables([*held, table.slice(0, cut)]))
            held = []
            table = table.slice(cut)
        if len(table):
            held.append(table)
    if held:
        yield from _medians(pa.concat_tables(held))


def _medians(cells: pa.Table) -> Iterator[pa.RecordBatch]:
    """The same for whole cells: every row with an ``Id`` is compared with all rows of its cell."""
    bounds = np.concatenate([[0], _starts(cells), [len(cells)]])
    asking = np.flatnonzero(cells["Id"].is_valid().to_numpy())
    at = np.searchsorted(bounds, asking, "right") - 1
    first, others = bounds[at], np.diff(bounds)[at]
    kind, who, day, area, lon, lat, copies = (cells[c].to_numpy() for c in ("kind", "who", "day", "area", "Longitude", "Latitude", "copies"))
    pairs, start = np.cumsum(others), 0
    while start < len(asking):
        end = max(start + 1, int(np.searchsorted(pairs, pairs[start] - others[start] + _PAIRS, "right")))
        rows, many = asking[start:end], others[start:end]
        asks = np.repeat(np.arange(len(rows)), many)
        b = np.arange(len(asks)) + np.repeat(first[start:end] - np.cumsum(many) + many, many)
        for test in (
            lambda a, b: (day[b] <= day[a]) & (day[b] >= day[a] - DAYS),
            lambda a, b: (5 * np.abs(area[b] - area[a]) <= area[a]) & (who[b] != who[a]) & (kind[b] == kind[a]),
            lambda a, b: kilometres(lon[a], lat[a], lon[b], lat[b]) <= NEAR_KM,
        ):
            kept = test(rows[asks], b)
            asks, b = asks[kept], b[kept]
        n, middle = lower_medians_of_runs(asks, copies[b], len(rows))
        median = cells["PricePerM2"].take(pa.array(np.append(b, 0)[middle], mask=n == 0))
        found = cells.select(["Id", "PricePerM2", "copies"]).take(pa.array(rows))
        yield from found.append_column("comparables", pa.array(n)).append_column("median_ppm2", median).combine_chunks().to_batches()
        start = end


def recover_regions(raw: DataFrame, region_rules: DataFrame, rules: CleaningRules = DEFAULT_RULES, neighbours: int = 15) -> DataFrame:
    """Usable adverts that no region rule recognises, with the most frequent region among their nearest neighbours.

    Neighbours are the ``neighbours`` nearest rows of ``build_listings`` and any others exactly as near as the
    last; of equally frequent regions the one whose rule comes first wins.
    ``agreement`` is the share of neighbours in that region.  Adverts without coordinates get
    NULLs.  Every place is worked out once, however many adverts share it.
    """
    typed = raw.where(usable_raw_adverts(raw, rules)).select(*typed_listing_columns())
    lost = classify_region(typed, region_rules).where((F.col("District") != "") & (F.col("City") != "") & (F.col("Region") == NOT_RECOGNIZED))
    lost = lost.select("Id", "District", "Longitude", "Latitude")
    known = build_listings(raw, region_rules, rules).where(placed())
    places = known.groupBy("Longitude", "Latitude", F.col("Region").alias("label")).agg(F.count("*").alias("n"))
    near = nearest_places(lost.where(placed()).select("Longitude", "Latitude").distinct(), places, neighbours)
    order = region_rules.groupBy(F.col("region").alias("label")).agg(F.min("rule_order").alias("rule_order"))
    by_region = near.groupBy("Longitude", "Latitude", "label").agg(F.sum("n").alias("n"), F.min("distance").alias("nearest_km")).join(order, "label")
    best = F.min(F.struct((-F.col("n")).alias("votes"), F.col("rule_order"), F.col("label")))
    chosen = by_region.groupBy("Longitude", "Latitude").agg(best.alias("best"), F.sum("n").alias("n"), F.min("nearest_km").alias("nearest_km"))
    return lost.join(chosen, ["Longitude", "Latitude"], "left").select(
        F.col("Id").alias("id"), "District", F.col("best.label").alias("Region"), (-F.col("best.votes") / F.col("n")).alias("agreement"), "nearest_km"
    )
