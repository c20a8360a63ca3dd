"""The nearest other point on a sphere, for every point of a table.

Points are laid into cubes around the sphere, from one that holds everything down to cubes of about 50 metres,
so neither the poles nor the 180° meridian need a rule of their own. A point is searched for on the finest
level where another one shares its cube: its nearest neighbour is then closer than two cubes away, and a
join over those cubes finds it. Points alone for miles are few, so only few searches reach the wide levels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
# Cubes of level n have sides of 4 / 2**n times the radius. An index takes 19 bits and the level 5.
LEVELS, INDEX_BITS = 20, 19
REACH = 2


def great_circle_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Distance of two points in degrees along the surface of the earth."""
    def half_chord(a: Column, b: Column) -> Column:
        return F.pow(F.sin(F.radians(b - a) / 2), 2)

    h = half_chord(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half_chord(lon_a, lon_b)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _cube(level: Column, indexes: list[Column]) -> Column:
    cube = F.lit(0).cast("long")
    for i in indexes:
        cube = F.shiftleft(cube, INDEX_BITS) + i + REACH
    return F.shiftleft(cube, 5) + level


def _indexes(level: Column) -> list[Column]:
    """Which cube of a level a point is in, along each axis."""
    lat, lon = F.radians("lat"), F.radians("lon")
    axes = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return [F.floor((axis + 1) * F.pow(F.lit(2.0), level - 2)) for axis in axes]


def nearest_points(points: DataFrame, key: str = "key", latitude: str = "latitude", longitude: str = "longitude") -> DataFrame:
    """For every point the nearest other one: (key, nearest_key, distance_km).

    ``key`` has to be unique. Equal distances go to the first key in binary order. A point without any other has
    NULL in both columns; points without coordinates, or outside of 90 and 180 degrees, are left out.
    """
    lat, lon = F.col(latitude), F.col(longitude)
    inside = points.where((F.abs(lat) <= 90) & (F.abs(lon) <= 180)).select(
        F.col(key).alias("key"), lat.alias("lat"),
        # One name for each place on the 180° meridian and for the poles.
        F.when(F.abs(lat) == 90, 0.0).when(lon == -180, 180.0).otherwise(lon).alias("lon"),
    )
    same_spot = Window.partitionBy("lat", "lon").orderBy("key")
    first, following = F.first("key").over(same_spot.rowsBetween(Window.unboundedPreceding, 0)), F.lead("key").over(same_spot)
    placed = inside.withColumns({"first": first, "following": following}).withColumn(
        "other", F.when(F.col("key") == F.col("first"), F.col("following")).otherwise(F.col("first"))
    )
    shared = placed.where("other is not null").select("key", F.col("other").alias("nearest_key"), F.lit(0.0).alias("distance_km"))

    level = F.col("level")
    spots = placed.where("key = first").select("key", "lat", "lon", "other", F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1))).alias("level"))
    spots = spots.withColumn("cube", _cube(level, _indexes(level)))
    crowded = spots.groupBy("cube").agg(F.count("*").alias("n")).where("n > 1").select("cube")
    alone = spots.where("other is null")
    searched = alone.join(crowded, "cube").groupBy("key", "lat", "lon").agg(F.max("level").alias("level"))
    around = [F.sequence(i - REACH, i + REACH) for i in _indexes(level)]
    for n, axis in enumerate(around):
        searched = searched.withColumn(f"i{n}", axis)
    for n in range(len(around)):
        searched = searched.withColumn(f"i{n}", F.explode(f"i{n}"))
    searched = searched.select("key", "lat", "lon", _cube(level, [F.col(f"i{n}") for n in range(len(around))]).alias("cube"))
    near = spots.select("cube", F.col("key").alias("near_key"), F.col("lat").alias("near_lat"), F.col("lon").alias("near_lon"))
    distance = great_circle_km(F.col("lat"), F.col("lon"), F.col("near_lat"), F.col("near_lon"))
    found = searched.join(near, "cube").where("key <> near_key").groupBy("key").agg(
        F.min(F.struct(distance.alias("distance_km"), F.col("near_key").alias("nearest_key"))).alias("best")
    ).select("key", "best.nearest_key", "best.distance_km")
    lonely = placed.where("other is null").select("key").join(found, "key", "left")
    return shared.unionByName(lonely).withColumnRenamed("key", key)
