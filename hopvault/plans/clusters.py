"""Relating breweries: probable duplicate listings, geographic regions, nearest neighbours."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopvault.functions.text import phone_digits, website_host
from hopvault.operators.graph import connected_components
from hopvault.operators.nearest import nearest_points
from hopvault.plans import sql
from hopvault.plans.profiles import day_view
from hopvault.schema import KEY

MIN_PHONE_DIGITS = 7
DEFAULT_REGIONS = 8


def listing_links(view: DataFrame) -> DataFrame:
    """(id, key) edges: normal phones of at least seven digits and web hosts."""
    phone = phone_digits(F.col("phone"))
    phones = view.select(KEY, F.concat(F.lit("phone:"), phone).alias("key")).where(
        F.length(phone) >= MIN_PHONE_DIGITS
    )
    hosts = view.select(KEY, F.concat(F.lit("host:"), website_host(F.col("website_url"))).alias("key")).where(
        F.col("key").isNotNull()
    )
    return phones.unionByName(hosts)


def duplicate_listing_clusters(spark: SparkSession, source_dir: str, day=None) -> DataFrame:
    """Ids of a day linked, transitively, through shared phones or web hosts:
    one row per id in a cluster of two or more, with the cluster's smallest
    id and its size."""
    components = connected_components(listing_links(day_view(spark, source_dir, day)))
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (
        components.join(sizes, "component")
        .where(F.col("cluster_size") >= 2)
        .select(KEY, F.col("component").alias("cluster_id"), "cluster_size")
    )


def unit_vectors(view: DataFrame) -> DataFrame:
    """Valid coordinates as points on the unit sphere, so distances follow
    the globe rather than the longitude seam."""
    lat = F.radians(F.col("latitude"))
    lon = F.radians(F.col("longitude"))
    valid = (
        F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
        & (F.abs(F.col("latitude")) <= 90)
        & (F.abs(F.col("longitude")) <= 180)
    )
    return view.where(valid).select(
        KEY,
        "latitude",
        "longitude",
        (F.cos(lat) * F.cos(lon)).alias("x"),
        (F.cos(lat) * F.sin(lon)).alias("y"),
        F.sin(lat).alias("z"),
    )


def virtual_region_clusters(
    spark: SparkSession, source_dir: str, day=None, regions: int = DEFAULT_REGIONS, seed: int = 7
) -> DataFrame:
    """Breweries of a day grouped into ``regions`` geographic regions by
    k-means on the sphere; each row carries its region and the region's
    centre as latitude and longitude. Records without valid coordinates have
    no region and are left out."""
    points = unit_vectors(day_view(spark, source_dir, day))
    features = VectorAssembler(inputCols=["x", "y", "z"], outputCol="features").transform(points)
    model = KMeans(k=regions, seed=seed, featuresCol="features", predictionCol="region").fit(features)
    centres = [
        (i, math.degrees(math.atan2(c[2], math.hypot(c[0], c[1]))), math.degrees(math.atan2(c[1], c[0])))
        for i, c in enumerate(model.clusterCenters())
    ]
    centre_df = spark.createDataFrame(centres, "region int, center_latitude double, center_longitude double")
    assigned = model.transform(features).select(KEY, "latitude", "longitude", F.col("region").cast("int"))
    return assigned.join(F.broadcast(centre_df), "region").select(
        KEY, "region", "latitude", "longitude", "center_latitude", "center_longitude"
    )


def nearest_brewery(spark: SparkSession, source_dir: str, day=None) -> DataFrame:
    """For every brewery of a day with usable coordinates, the nearest other one
    anywhere and its distance in kilometres; the smallest id of equally near ones."""
    usable = "longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90"
    found = nearest_points(day_view(spark, source_dir, day).where(usable).select(KEY, "longitude", "latitude"))
    return found.select(KEY, "nearest_id", F.col("distance").alias("distance_km"))


# Reference SQL (DuckDB): every brewery against every other.
_ANGLE = (
    "2 * asin(sqrt(least(1, pow(sin(radians(b.latitude - a.latitude) / 2), 2) + cos(radians(a.latitude)) "
    "* cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2))))"
)
NEAREST_BREWERY_SQL = (
    "WITH " + sql.daily_views_cte("v") + f", p AS (SELECT id, longitude, latitude FROM v WHERE snapshot_date = "
    f"(SELECT max({sql.SNAPSHOT_DATE}) FROM landing_records) AND longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90), "
    f"d AS (SELECT a.id, b.id AS other, {_ANGLE} * 6371 AS km FROM p a LEFT JOIN p b ON a.id <> b.id) "
    "SELECT id, arg_min(other, (km, other)) AS nearest_id, min(km) AS distance_km FROM d GROUP BY id"
)
