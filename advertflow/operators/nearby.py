"""Great-circle distances, and the cells that make a search by distance a join on equal keys.

Places are cut into cubes of space instead of degrees of longitude and latitude, so cells are equally
large everywhere and there are no seams at poles or the date line.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_KM = 6371.0


def distance_km(lon_a: Column, lat_a: Column, lon_b: Column, lat_b: Column) -> Column:
    """Great-circle distance between two places in degrees; 0 for equal coordinates."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), F.lit(2))
    h = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lon_a, lon_b)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def kilometres(lon_a: np.ndarray, lat_a: np.ndarray, lon_b: np.ndarray, lat_b: np.ndarray) -> np.ndarray:
    """``distance_km`` of pairs of places that a task holds as arrays."""
    lon_a, lat_a, lon_b, lat_b = map(np.radians, (lon_a, lat_a, lon_b, lat_b))
    h = np.sin((lat_b - lat_a) / 2) ** 2 + np.cos(lat_a) * np.cos(lat_b) * np.sin((lon_b - lon_a) / 2) ** 2
    return 2 * EARTH_KM * np.arcsin(np.sqrt(np.minimum(h, 1.0)))


def placed(lon: str = "Longitude", lat: str = "Latitude") -> Column:
    """Whether a row has both coordinates."""
    known = lambda c: F.col(c).isNotNull() & ~F.isnan(c)
    return known(lon) & known(lat)


def in_space(lon: Column, lat: Column) -> list[Column]:
    """The place as three coordinates in km, from 0 to the Earth's diameter."""
    lon, lat = F.radians(lon), F.radians(lat)
    return [EARTH_KM * (1 + c) for c in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def cell(lon: Column, lat: Column, size: Column | float) -> Column:
    """The cube of ``size`` km that a place lies in."""
    return F.array(*[F.floor(c / size) for c in in_space(lon, lat)])


def cells_around(lon: Column, lat: Column, radius: Column | float, size: Column | float) -> Column:
    """All cubes of ``size`` km that may hold places within ``radius`` km, as an array."""
    reach = radius + 1e-6
    spans = [F.sequence(F.floor((c - reach) / size), F.floor((c + reach) / size)) for c in in_space(lon, lat)]
    x, y, z = spans
    return F.flatten(F.transform(x, lambda i: F.flatten(F.transform(y, lambda j: F.transform(z, lambda k: F.array(i, j, k))))))


#: Cell sizes of the search for nearest places: the whole Earth, then each a quarter of the one before.
SIZES = [12800 / 4**k for k in range(9)]


def nearest_places(queries: DataFrame, places: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest rows of ``places`` for each of ``queries``, and all that are exactly as near as the last of them.

    Both have ``Longitude`` and ``Latitude``, neither NULL nor NaN, and no row twice. ``places``
    have a number of rows ``n`` that each stands for and a ``label``.  The result has one row per
    query, ``distance`` and ``label``, with their ``n``.

    The smallest cell around a query that holds ``k`` rows bounds how far they lie,
    so only the cells within that bound are searched.  Only rows in cells that some query searches are shuffled.
    """
    lon, lat = F.col("Longitude"), F.col("Latitude")
    levels = lambda: F.explode(F.array(*[F.struct(F.lit(i).alias("level"), cell(lon, lat, s).alias("cell")) for i, s in enumerate(SIZES)]))
    fine = places.groupBy(cell(lon, lat, SIZES[-1]).alias("finest")).agg(F.sum("n").alias("n"))
    # A coarser cell of a place is a quarter of the cell number, level by level.
    coarser = [F.struct(F.lit(i).alias("level"), F.transform("finest", lambda c: F.floor(c / 4 ** (len(SIZES) - 1 - i))).alias("cell")) for i in range(len(SIZES))]
    full = fine.select(F.explode(F.array(*coarser)).alias("at"), "n").groupBy("at").agg(F.sum("n").alias("n")).where(F.col("n") >= k).select("at")
    known = queries.select("Longitude", "Latitude", levels().alias("at")).join(full, "at")
    chosen = known.groupBy("Longitude", "Latitude").agg(F.max("at.level").alias("level"))
    # With fewer than k rows in all, every query gets all of them.
    sized = queries.join(chosen, ["Longitude", "Latitude"], "left").withColumn("level", F.coalesce("level", F.lit(0)))
    size = F.element_at(F.array(*map(F.lit, SIZES)), F.col("level") + 1)
    around = F.explode(cells_around(lon, lat, size * 3**0.5, size)).alias("cell")
    searched = sized.select(lon.alias("lon"), lat.alias("lat"), "level", around).select("lon", "lat", F.struct("level", "cell").alias("at"))
    wanted = searched.select("at").distinct()
    candidates = places.select("Longitude", "Latitude", "label", "n", levels().alias("at")).join(wanted, "at", "left_semi")
    found = searched.join(candidates, "at").withColumn("distance", distance_km(F.col("lon"), F.col("lat"), lon, lat))
    found = found.groupBy("lon", "lat", "distance", "label").agg(F.sum("n").alias("n"))
    nearer = "coalesce(sum(n) OVER (PARTITION BY lon, lat ORDER BY distance RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - sum(n) OVER (PARTITION BY lon, lat, distance), 0)"
    near = found.withColumn("nearer", F.expr(nearer)).where(F.col("nearer") < k)
    return near.select(F.col("lon").alias("Longitude"), F.col("lat").alias("Latitude"), "distance", "label", "n")
