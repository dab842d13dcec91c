"""Exact nearest neighbours on a sphere, found by grid cells.

Points are placed on the unit sphere in three dimensions, so neither poles
nor the date line need care, and are put into cubic cells.  Everything within
one cell width of a point lies in its own or an adjoining cell.  A point whose
farthest chosen neighbour is that near has its true neighbours; for the others
the cells are doubled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countylens.session import checkpointed

EARTH_RADIUS_KM = 6371.0


def great_circle_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Distance over the surface between two points given in degrees."""
    half = F.sin(F.radians(lat_b - lat_a) / 2) ** 2 + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * F.sin(
        F.radians(lon_b - lon_a) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(half)))


def on_earth(latitude: str = "latitude", longitude: str = "longitude") -> Column:
    """True where both coordinates are present and in range (NaN is not)."""
    return F.coalesce(F.col(latitude).between(-90, 90) & F.col(longitude).between(-180, 180), F.lit(False))


def nearest_neighbours(points: DataFrame, key: str, k: int) -> DataFrame:
    """The ``k`` nearest other points of each of ``points``.

    ``points`` has a unique ``key`` and ``latitude`` and ``longitude`` in
    degrees.  Returns ``key``, ``neighbour``, ``km`` and ``rank``; equal
    distances are ranked by key.  With ``k`` or fewer other points, all are
    neighbours; a single point has no rows.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    # Of many points in one place, no more than the first k + 1 can be neighbours.
    place = Window.partitionBy("latitude", "longitude").orderBy("key")
    rows = checkpointed(points.select(F.col(key).alias("key"), "latitude", "longitude", (F.cos(lat) * F.cos(lon)).alias("x"),
                                      (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z")))
    near = checkpointed(rows.withColumn("nth", F.row_number().over(place)).filter(F.col("nth") <= k + 1).drop("nth"))
    # At first, a cell holds about one point if they are spread evenly.
    width = min(2.0, math.sqrt(4 * math.pi / max(near.count(), 1)))
    waiting, found = rows, None
    while True:
        picked = checkpointed(_nearest_in_cells(waiting, near, k, width))
        # A chord of one cell width, as a distance over the surface; rounding stays inside.
        reach = 2 * EARTH_RADIUS_KM * math.asin(min(1.0, width / 2)) * (1 - 1e-9) if width < 2 else math.inf
        done = picked if width >= 2 else picked.join(
            picked.filter((F.col("rank") == k) & (F.col("km") <= reach)).select("key"), "key", "left_semi")
        found = done if found is None else found.union(done)
        if width < 2:
            waiting = checkpointed(waiting.join(done.select("key").distinct(), "key", "left_anti"))
        if width >= 2 or waiting.isEmpty():
            return found.withColumnRenamed("key", key)
        width = min(2.0, 2 * width)


def _nearest_in_cells(points: DataFrame, near: DataFrame, k: int, width: float) -> DataFrame:
    def cell(c: str) -> Column:
        return F.floor(F.col(c) / width)

    def around(c: str) -> Column:
        return F.explode(F.sequence(cell(c) - 1, cell(c) + 1))

    asked = points.select("key", "latitude", "longitude", "y", "z", around("x").alias("i")).select(
        "*", around("y").alias("j")).select("key", "latitude", "longitude", "i", "j", around("z").alias("h"))
    held = near.select(F.col("key").alias("neighbour"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"),
                       cell("x").alias("i"), cell("y").alias("j"), cell("z").alias("h"))
    km = great_circle_km(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon"))
    pairs = asked.join(held, ["i", "j", "h"]).filter("key <> neighbour").select("key", "neighbour", km.alias("km"))
    order = Window.partitionBy("key").orderBy("km", "neighbour")
    return pairs.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
