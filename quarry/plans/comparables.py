"""Apartments valued from the nearest listed ones: the appraiser's check on the price model."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.nearest import has_location, nearest_points
from quarry.plans.mexico import MEXICO_LISTINGS_WRANGLE_SQL, mexico_listings_wrangle
from quarry.sources import read_table

COMPARABLES = 10


def _positive(column: str):
    return F.coalesce((F.col(column) > 0) & ~F.isnan(column), F.lit(False))


def located_offers(cleaned: DataFrame) -> DataFrame:
    """Distinct cleaned listings with a location and an area, with their price per square metre."""
    offers = cleaned.where(has_location() & _positive("surface_covered_in_m2")).select(
        "lat", "lon", F.struct("listing_id", (F.col("price_aprox_usd") / F.col("surface_covered_in_m2")).alias("usd_per_m2")).alias("item"))
    return offers.distinct()


def comparables(offers: DataFrame, asked: DataFrame, k: int = COMPARABLES) -> DataFrame:
    """The k nearest offers of every place in ``asked``: lat, lon, rank, comparable_id, metres, usd_per_m2."""
    return nearest_points(asked, offers, k).select(
        "lat", "lon", "rank", F.col("item.listing_id").alias("comparable_id"), "metres", "item.usd_per_m2")


def valuations(asked: DataFrame, found: DataFrame) -> DataFrame:
    """Every apartment of ``asked``, priced at the median price per square metre of its comparables.

    Apartments without a location or comparables keep their row, without a price.
    """
    summary = found.groupBy("lat", "lon").agg(
        F.count(F.lit(1)).alias("n_comparables"), F.max("metres").alias("farthest_m"), F.median("usd_per_m2").alias("usd_per_m2"))
    area = F.when(_positive("surface_covered_in_m2"), F.col("surface_covered_in_m2"))
    return asked.join(summary, ["lat", "lon"], "left").select(
        "listing_id", F.coalesce("n_comparables", F.lit(0)).cast("long").alias("n_comparables"), "farthest_m", "usd_per_m2",
        (F.col("usd_per_m2") * area).alias("price_usd"))


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    from quarry.session import cut_lineage

    asked = read_table(spark, data_dir, "mexico_test_features").select("listing_id", "surface_covered_in_m2", "lat", "lon")
    return cut_lineage(located_offers(mexico_listings_wrangle(spark, data_dir))), asked


def mexico_comparable_prices(spark: SparkSession, data_dir: str, k: int = COMPARABLES) -> DataFrame:
    """Price of every apartment of the scoring table by its ten nearest listed apartments."""
    offers, asked = _inputs(spark, data_dir)
    return valuations(asked, comparables(offers, asked, k))


def run_comparable_prices(spark: SparkSession, input_dir: str, output_dir: str, k: int = COMPARABLES) -> dict:
    """Write each apartment's comparables, with rank and distance, and its valuation."""
    offers, asked = _inputs(spark, input_dir)
    nearest, values = (os.path.join(output_dir, name) for name in ("comparables", "valuations"))
    found = asked.select("listing_id", "lat", "lon").join(comparables(offers, asked, k), ["lat", "lon"])
    found.write.mode("overwrite").parquet(nearest)
    found = spark.read.parquet(nearest).drop("listing_id").distinct()
    valuations(asked, found).write.mode("overwrite").parquet(values)
    return {"apartments": spark.read.parquet(values).count()}


MEXICO_COMPARABLE_PRICES_SQL = f"""
WITH o AS (
  SELECT DISTINCT listing_id, lat, lon, price_aprox_usd / surface_covered_in_m2 AS usd_per_m2
  FROM ({MEXICO_LISTINGS_WRANGLE_SQL})
  WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND surface_covered_in_m2 > 0 AND NOT isnan(surface_covered_in_m2)
), d AS (
  SELECT t.listing_id, o.listing_id AS other, o.usd_per_m2, CAST(round(2 * 6371000 * asin(sqrt(
      sin(radians(o.lat - t.lat) / 2) ** 2
      + cos(radians(t.lat)) * cos(radians(o.lat)) * sin(radians(o.lon - t.lon) / 2) ** 2))) AS BIGINT) AS metres
  FROM mexico_test_features t CROSS JOIN o WHERE t.lat BETWEEN -90 AND 90 AND t.lon BETWEEN -180 AND 180
), n AS (
  SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY metres, other, usd_per_m2) <= 10
), v AS (
  SELECT listing_id, count(*) AS n_comparables, max(metres) AS farthest_m, median(usd_per_m2) AS usd_per_m2 FROM n GROUP BY ALL
)
SELECT listing_id, coalesce(n_comparables, 0) AS n_comparables, farthest_m, usd_per_m2,
  CASE WHEN surface_covered_in_m2 > 0 AND NOT isnan(surface_covered_in_m2) THEN usd_per_m2 * surface_covered_in_m2 END AS price_usd
FROM mexico_test_features LEFT JOIN v USING (listing_id)
"""
