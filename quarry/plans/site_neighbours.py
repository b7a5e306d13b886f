"""Sensor sites held against their nearest neighbours, to find sensors that drift or fail.

Particle levels of sites near each other move together.  A site whose readings lie far from
its neighbours' or don't follow them is worth a visit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.nearest import nearest_points
from quarry.operators.stats import pearson
from quarry.operators.timeseries import hour_floor, local_time
from quarry.plans.air_quality import (
    LOCAL_ZONE, PARTICLE_MEASUREMENTS, READINGS_HOURLY_ALL_SITES_SQL, SERIES_KEYS, readings, series_readings,
)

NEIGHBOURS = 3
#: Levels that differ by less are equal: sums of the same numbers vary with their order.
ROUNDING = 1e-9


def site_places(raw: DataFrame) -> DataFrame:
    """Mean coordinates of every site's documents that state both."""
    places = raw.select("metadata.site", "metadata.lat", "metadata.lon").where(
        "site is not null and lat is not null and lon is not null and not isnan(lat) and not isnan(lon)")
    return places.groupBy("site").agg(F.avg("lat").alias("lat"), F.avg("lon").alias("lon"))


def neighbour_check(hours: DataFrame, places: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """How each site's hourly values compare with the mean of its k nearest sites.

    ``hours`` has site, measurement, hour_local and hourly_value for hours with readings;
    ``places`` has site, lat and lon.  Only sites that measure the same are neighbours.  A
    site without a place, or without an hour that a neighbour shares, keeps its row.
    """
    from quarry.session import cut_lineage

    hours = cut_lineage(hours)
    series = hours.select(*SERIES_KEYS).distinct()
    placed = cut_lineage(series.join(places, "site"))
    # A site is among its own nearest; one more makes up for it.
    near = nearest_points(placed, placed.withColumn("item", F.col("site")), k + 1, ["measurement"])
    near = placed.join(near, ["measurement", "lat", "lon"]).where(F.col("item") != F.col("site"))
    # Sites at one place can push a site out of its own list, which then is one too long.
    near = near.groupBy(*SERIES_KEYS).agg(F.slice(F.sort_array(F.collect_list(F.struct("rank", "item"))), 1, k)["item"].alias("others"))
    levels = near.select("site", "measurement", F.explode("others").alias("other")).join(
        hours.withColumnRenamed("site", "other"), ["other", "measurement"]).groupBy(*SERIES_KEYS, "hour_local").agg(
        F.avg("hourly_value").alias("level"))
    varies = (F.max("hourly_value") - F.min("hourly_value") > ROUNDING) & (F.max("level") - F.min("level") > ROUNDING)
    compared = hours.join(levels, [*SERIES_KEYS, "hour_local"]).groupBy(*SERIES_KEYS).agg(
        F.count(F.lit(1)).alias("n_hours"), F.avg(F.col("hourly_value") - F.col("level")).alias("mean_difference"),
        F.when(varies, pearson("hourly_value", "level")).alias("correlation"))
    return series.join(near, SERIES_KEYS, "left").join(compared, SERIES_KEYS, "left").select(
        *SERIES_KEYS, F.coalesce(F.array_size("others"), F.lit(0)).alias("n_neighbours"),
        F.coalesce("n_hours", F.lit(0)).cast("long").alias("n_hours"), "mean_difference", "correlation")


def site_neighbour_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Particle levels of every site against those of its three nearest sites."""
    raw = readings(spark, data_dir)
    particles = series_readings(raw.where(F.col("metadata.measurement").isin(*PARTICLE_MEASUREMENTS)))
    hours = particles.groupBy(*SERIES_KEYS, hour_floor(local_time("ts", LOCAL_ZONE)).alias("hour_local")).agg(
        F.avg("value").alias("hourly_value"))
    return neighbour_check(hours, site_places(raw))


SITE_NEIGHBOUR_CHECK_SQL = f"""
WITH h AS (
  SELECT * FROM ({READINGS_HOURLY_ALL_SITES_SQL}) WHERE observed AND measurement IN ('P1', 'P2')
), p AS (
  SELECT metadata.site AS site, avg(metadata.lat) AS lat, avg(metadata.lon) AS lon FROM air_readings
  WHERE metadata.lat IS NOT NULL AND metadata.lon IS NOT NULL AND NOT isnan(metadata.lat) AND NOT isnan(metadata.lon)
  GROUP BY metadata.site
), s AS (SELECT DISTINCT site, measurement FROM h),
d AS (
  SELECT a.site, a.measurement, b.site AS other, round(2 * 6371000 * asin(sqrt(
      sin(radians(q.lat - o.lat) / 2) ** 2
      + cos(radians(o.lat)) * cos(radians(q.lat)) * sin(radians(q.lon - o.lon) / 2) ** 2))) AS metres
  FROM s a JOIN s b ON a.measurement = b.measurement AND a.site <> b.site
  JOIN p o ON o.site = a.site JOIN p q ON q.site = b.site
), n AS (
  SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY site, measurement ORDER BY metres, other) <= 3
), l AS (
  SELECT n.site, n.measurement, h.hour_local, avg(h.hourly_value) AS level
  FROM n JOIN h ON h.site = n.other AND h.measurement = n.measurement GROUP BY ALL
), c AS (
  SELECT h.site, h.measurement, count(*) AS n_hours, avg(hourly_value - level) AS mean_difference,
    CASE WHEN max(hourly_value) - min(hourly_value) > 1e-9 AND max(level) - min(level) > 1e-9
      THEN corr(hourly_value, level) END AS correlation
  FROM h JOIN l USING (site, measurement, hour_local) GROUP BY ALL
)
SELECT site, measurement,
  CAST((SELECT count(*) FROM n WHERE n.site = s.site AND n.measurement = s.measurement) AS INTEGER) AS n_neighbours,
  coalesce(n_hours, 0) AS n_hours, mean_difference, correlation
FROM s LEFT JOIN c USING (site, measurement)
"""
