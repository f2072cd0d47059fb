"""Where buyers have sellers nearby: the closest sellers of every buyer zip prefix."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.geo import haversine_km

#: Halvings of the cube that holds the globe; the smallest cubes have sides of about 6 km.
LEVELS = 12
_AXES = ["x", "y", "z"]


def _in_cubes(points: DataFrame) -> DataFrame:
    """One row per point and level: the cube (``x``, ``y``, ``z``) that holds it.

    Points lie on a sphere of radius 1 inside a cube with sides of 4. Unlike cells of degrees,
    cubes have the same size everywhere and no seam at the date line.
    """
    lat, lng = F.radians("lat"), F.radians("lng")
    place = [F.cos(lat) * F.cos(lng), F.cos(lat) * F.sin(lng), F.sin(lat)]
    cube = lambda at: F.floor((at + 2) / 4 * F.pow(F.lit(2.0), F.col("level")))
    levels = points.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(LEVELS))))
    return levels.withColumns({axis: cube(at) for axis, at in zip(_AXES, place)})


def _first(rows: DataFrame, n: int, by: str, *order: Column | str) -> DataFrame:
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy(by).orderBy(*order))).where(F.col("rank") <= n)


def nearest_sellers(buyers: DataFrame, sellers: DataFrame, centroids: DataFrame, n: int = 5) -> DataFrame:
    """Rank the ``n`` sellers closest to each buyer zip prefix; ties go to the smallest seller id.

    A prefix starts from the smallest cube around it that holds ``n`` sellers. None of these is
    farther away than the cube's diagonal, so the closest ones lie within two cubes of it in each
    direction, and no other seller is looked at. Sellers of one prefix share a place: only the
    first ``n`` of them can be listed, however many there are.
    """
    known = centroids.where("lat is not null and lng is not null")
    places = lambda rows, prefix: rows.join(known, F.col(prefix).cast("bigint") == known["zip_code_prefix"])
    shops = _in_cubes(_first(places(sellers, "seller_zip_code_prefix"), n, "zip_code_prefix", "seller_id").select(
        "seller_id", "lat", "lng"
    ))
    homes = places(buyers.select("customer_zip_code_prefix").distinct(), "customer_zip_code_prefix").select(
        "zip_code_prefix", "lat", "lng"
    )
    cube = ["level", *_AXES]
    full = shops.groupBy(*cube).count().where((F.col("count") >= n) | (F.col("level") == 0)).drop("count")
    around = _in_cubes(homes).join(full, cube).groupBy("zip_code_prefix", "lat", "lng").agg(
        F.max_by(F.struct(*cube), "level").alias("cube")
    ).select("zip_code_prefix", F.col("lat").alias("home_lat"), F.col("lng").alias("home_lng"), "cube.*")
    # Few bytes, but much work for each prefix: keep all tasks busy, also where Spark would merge them.
    around = around.repartition(int(buyers.sparkSession.conf.get("spark.sql.shuffle.partitions")), "zip_code_prefix")
    for axis in _AXES:
        around = around.withColumn(axis, F.explode(F.sequence(F.col(axis) - 2, F.col(axis) + 2)))
    distance = haversine_km(F.col("home_lat"), F.col("home_lng"), F.col("lat"), F.col("lng"))
    found = around.join(shops, cube).select("zip_code_prefix", "seller_id", F.round(distance, 3).alias("distance_km"))
    return _first(found, n, "zip_code_prefix", "distance_km", "seller_id").select(
        F.col("zip_code_prefix").alias("customer_zip_code_prefix"), "rank", "seller_id", "distance_km"
    )


# --- Reference SQL (DuckDB): every buyer prefix with every seller. ---

NEAREST_SELLERS_SQL = """
WITH geo AS (
  SELECT geolocation_zip_code_prefix AS zip, avg(geolocation_lat) FILTER (WHERE NOT isnan(geolocation_lat)) AS lat,
    avg(geolocation_lng) FILTER (WHERE NOT isnan(geolocation_lng)) AS lng
  FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL GROUP BY 1
), b AS (
  SELECT zip, radians(lat) AS lat, radians(lng) AS lng FROM geo
  WHERE zip IN (SELECT customer_zip_code_prefix FROM buyers) AND lat IS NOT NULL AND lng IS NOT NULL
), s AS (
  SELECT seller_id, radians(lat) AS lat, radians(lng) AS lng FROM sellers JOIN geo ON zip = seller_zip_code_prefix
  WHERE lat IS NOT NULL AND lng IS NOT NULL
), d AS (
  SELECT zip, seller_id, round(2 * 6371.0 * asin(sqrt(least(1.0,
    sin((s.lat - b.lat) / 2) ** 2 + cos(b.lat) * cos(s.lat) * sin((s.lng - b.lng) / 2) ** 2))), 3) AS distance_km
  FROM b, s
), r AS (SELECT *, row_number() OVER (PARTITION BY zip ORDER BY distance_km, seller_id) AS nth FROM d)
SELECT CAST(zip AS BIGINT) AS customer_zip_code_prefix, CAST(nth AS INTEGER) AS rank, seller_id, distance_km FROM r WHERE nth <= 5
"""
