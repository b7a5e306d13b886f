"""Brazil listings: harmonise two exports into one layout and summarise prices.

Export 1 carries coordinates as ``"lat,lon"`` text, the state inside a pipe-separated
place path and the price as dollar text; export 2 carries numeric coordinates, the
state and a price in reais.  Both are cleaned into one layout and stacked by name.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import parse_money, path_part, split_pair
from quarry.operators.stats import box_stats, describe, histogram, pearson
from quarry.sources import read_table

# Reais per US dollar, the fixed conversion rate of the second export.
BRL_PER_USD = 3.19
STATE_PART = 2

HARMONIZED_COLUMNS = ["listing_id", "source", "property_type", "region", "state", "lat", "lon", "area_m2",
                      "price_usd"]


def harmonize(export_1: DataFrame, export_2: DataFrame) -> DataFrame:
    """Clean both exports and stack them by column name; exact repeats stay.

    Rows with a null in any raw column are dropped, and so are rows whose price or
    coordinates do not parse as numbers.
    """
    e1 = export_1.dropna()
    lat, lon = split_pair("lat_lon")
    e1 = e1.select(
        "listing_id", F.lit(1).alias("source"), "property_type", "region",
        path_part("place_with_parent_names", STATE_PART).alias("state"),
        lat.alias("lat"), lon.alias("lon"), "area_m2", parse_money("price_usd").alias("price_usd"),
    ).where(F.col("lat").isNotNull() & F.col("lon").isNotNull() & F.col("price_usd").isNotNull())
    e2 = export_2.withColumn("price_usd", F.col("price_brl") / F.lit(BRL_PER_USD)).drop("price_brl").dropna()
    e2 = e2.select("listing_id", F.lit(2).alias("source"), "property_type", "region", "state", "lat", "lon",
                   "area_m2", "price_usd")
    return e1.unionByName(e2).select(*HARMONIZED_COLUMNS)


def brazil_listings_harmonize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both Brazil exports in one layout with numeric coordinates, state and US-dollar price."""
    return harmonize(read_table(spark, data_dir, "brazil_listings_1"), read_table(spark, data_dir, "brazil_listings_2"))


def brazil_price_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings and mean US-dollar price per region."""
    h = brazil_listings_harmonize(spark, data_dir)
    return h.groupBy("region").agg(F.count(F.lit(1)).alias("n"), F.avg("price_usd").alias("mean_price_usd"))


def brazil_state_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region and state: listings, mean price, mean area and area-price correlation."""
    h = brazil_listings_harmonize(spark, data_dir)
    return h.groupBy("region", "state").agg(
        F.count(F.lit(1)).alias("n"), F.avg("price_usd").alias("mean_price_usd"),
        F.avg("area_m2").alias("mean_area_m2"), pearson("area_m2", "price_usd").alias("area_price_corr"))


def brazil_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, min, interpolated quartiles and max of area and price."""
    return describe(brazil_listings_harmonize(spark, data_dir), ["area_m2", "price_usd"])


def brazil_describe_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """As ``brazil_describe`` with sketch-based quartiles (rank error at most n / accuracy)."""
    return describe(brazil_listings_harmonize(spark, data_dir), ["area_m2", "price_usd"], approx_accuracy=accuracy)


def brazil_price_histogram(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Equal-width histogram of every harmonised price."""
    return histogram(brazil_listings_harmonize(spark, data_dir), "price_usd", bins)


def brazil_area_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of listing area."""
    return box_stats(brazil_listings_harmonize(spark, data_dir), "area_m2")


def brazil_geo_grid(spark: SparkSession, data_dir: str, cell_deg: float = 1.0) -> DataFrame:
    """Listings and mean price per latitude-longitude cell (south-west corner)."""
    h = brazil_listings_harmonize(spark, data_dir)
    d = F.lit(float(cell_deg))
    return h.groupBy(
        (F.floor(F.col("lat") / d) * d).cast("double").alias("cell_lat"),
        (F.floor(F.col("lon") / d) * d).cast("double").alias("cell_lon"),
    ).agg(F.count(F.lit(1)).alias("n"), F.avg("price_usd").alias("mean_price_usd"))


def brazil_state_scatter(spark: SparkSession, data_dir: str, region: str = "South",
                         state: str = "Rio Claro do Sul") -> DataFrame:
    """Every (area, price) point of one state's listings; no sampling."""
    h = brazil_listings_harmonize(spark, data_dir)
    return h.where((F.col("region") == region) & (F.col("state") == state)).select("listing_id", "area_m2", "price_usd")


def housing_summary(h: DataFrame, region: str = "South") -> DataFrame:
    """Per state of one region: listings and area-price correlation (10 places)."""
    sub = h.where((F.col("region") == region) & F.col("state").isNotNull())
    return sub.groupBy("state").agg(
        F.count(F.lit(1)).alias("homes"), F.round(pearson("area_m2", "price_usd"), 10).alias("area_price_corr"))


def brazil_housing_summary(spark: SparkSession, data_dir: str, region: str = "South") -> DataFrame:
    """Listings and area-price correlation per state of one region."""
    return housing_summary(brazil_listings_harmonize(spark, data_dir), region)


def run_brazil_housing_summary(spark: SparkSession, input_dir: str, output_dir: str, region: str = "South") -> dict:
    """End-to-end housing job: harmonised table, summary statistics, charts' numbers, summary."""
    def out(name: str) -> str:
        return os.path.join(output_dir, name)

    brazil_listings_harmonize(spark, input_dir).write.mode("overwrite").parquet(out("listings_harmonized"))
    h = spark.read.parquet(out("listings_harmonized"))
    describe(h, ["area_m2", "price_usd"]).write.mode("overwrite").parquet(out("describe"))
    h.groupBy("region").agg(F.count(F.lit(1)).alias("n"), F.avg("price_usd").alias("mean_price_usd")) \
        .write.mode("overwrite").parquet(out("price_by_region"))
    histogram(h, "price_usd").write.mode("overwrite").parquet(out("price_histogram"))
    box_stats(h, "area_m2").write.mode("overwrite").parquet(out("area_box_stats"))
    housing_summary(h, region).write.mode("overwrite").parquet(out("housing_summary"))
    return {"harmonized_rows": h.count()}


BRAZIL_HARMONIZED_SQL = """
WITH e1 AS (
  SELECT * FROM brazil_listings_1
  WHERE listing_id IS NOT NULL AND property_type IS NOT NULL AND place_with_parent_names IS NOT NULL
    AND region IS NOT NULL AND lat_lon IS NOT NULL AND area_m2 IS NOT NULL AND price_usd IS NOT NULL
), h1 AS (
  SELECT listing_id, 1 AS source, property_type, region,
         string_split(place_with_parent_names, '|')[3] AS state,
         TRY_CAST(string_split(lat_lon, ',')[1] AS DOUBLE) AS lat,
         TRY_CAST(string_split(lat_lon, ',')[2] AS DOUBLE) AS lon,
         area_m2, TRY_CAST(regexp_replace(price_usd, '[$,]', '', 'g') AS DOUBLE) AS price_usd
  FROM e1
), h2 AS (
  SELECT listing_id, 2 AS source, property_type, region, state, lat, lon, area_m2, price_brl / 3.19 AS price_usd
  FROM brazil_listings_2
  WHERE listing_id IS NOT NULL AND property_type IS NOT NULL AND state IS NOT NULL AND region IS NOT NULL
    AND lat IS NOT NULL AND lon IS NOT NULL AND area_m2 IS NOT NULL AND price_brl IS NOT NULL
)
SELECT * FROM h1 WHERE lat IS NOT NULL AND lon IS NOT NULL AND price_usd IS NOT NULL
UNION ALL SELECT * FROM h2
"""

BRAZIL_PRICE_BY_REGION_SQL = f"""
WITH h AS ({BRAZIL_HARMONIZED_SQL})
SELECT region, count(*) AS n, avg(price_usd) AS mean_price_usd FROM h GROUP BY region
"""

BRAZIL_STATE_PRICE_STATS_SQL = f"""
WITH h AS ({BRAZIL_HARMONIZED_SQL})
SELECT region, state, count(*) AS n, avg(price_usd) AS mean_price_usd, avg(area_m2) AS mean_area_m2,
  CASE WHEN count(*) < 2 OR stddev_samp(area_m2) = 0 OR stddev_samp(price_usd) = 0 THEN NULL
       ELSE corr(area_m2, price_usd) END AS area_price_corr
FROM h GROUP BY region, state
"""

BRAZIL_DESCRIBE_SQL = f"""
WITH h AS ({BRAZIL_HARMONIZED_SQL})
SELECT 'area_m2' AS column_name, count(area_m2) AS n_values, avg(area_m2) AS mean_value,
  stddev_samp(area_m2) AS std_value, min(area_m2) AS min_value, quantile_cont(area_m2, 0.25) AS q25,
  quantile_cont(area_m2, 0.5) AS q50, quantile_cont(area_m2, 0.75) AS q75, max(area_m2) AS max_value FROM h
UNION ALL
SELECT 'price_usd', count(price_usd), avg(price_usd), stddev_samp(price_usd), min(price_usd),
  quantile_cont(price_usd, 0.25), quantile_cont(price_usd, 0.5), quantile_cont(price_usd, 0.75), max(price_usd) FROM h
"""

BRAZIL_PRICE_HISTOGRAM_SQL = f"""
WITH h AS ({BRAZIL_HARMONIZED_SQL}),
s AS (SELECT min(price_usd) AS lo, max(price_usd) AS hi FROM h),
p AS (SELECT CASE WHEN hi > lo THEN lo ELSE lo - 0.5 END AS start,
             CASE WHEN hi > lo THEN (hi - lo) / 10 ELSE 0.1 END AS width, lo, hi FROM s),
b AS (SELECT CAST(CASE WHEN p.hi = p.lo THEN 5 WHEN h.price_usd = p.hi THEN 9
                   ELSE least(floor((h.price_usd - p.start) / p.width), 9) END AS INTEGER) AS bin
      FROM h, p),
g AS (SELECT CAST(range AS INTEGER) AS bin FROM range(10))
SELECT g.bin, p.start + g.bin * p.width AS lower, p.start + (g.bin + 1) * p.width AS upper,
       CAST(count(b.bin) AS BIGINT) AS n
FROM g CROSS JOIN p LEFT JOIN b ON b.bin = g.bin
GROUP BY g.bin, p.start, p.width
"""

BRAZIL_AREA_BOX_STATS_SQL = f"""
WITH h AS ({BRAZIL_HARMONIZED_SQL}),
q AS (SELECT quantile_cont(area_m2, 0.25) AS q1, quantile_cont(area_m2, 0.5) AS median,
             quantile_cont(area_m2, 0.75) AS q3 FROM h)
SELECT q1, median, q3, q3 - q1 AS iqr,
  min(area_m2) FILTER (WHERE area_m2 >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
  max(area_m2) FILTER (WHERE area_m2 <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
  count(*) FILTER (WHERE area_m2 < q1 - 1.5 * (q3 - q1) OR area_m2 > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM h, q GROUP BY q1, median, q3
"""

BRAZIL_GEO_GRID_SQL = f"""
WITH h AS ({BRAZIL_HARMONIZED_SQL})
SELECT CAST(floor(lat / 1.0) * 1.0 AS DOUBLE) AS cell_lat, CAST(floor(lon / 1.0) * 1.0 AS DOUBLE) AS cell_lon,
       count(*) AS n, avg(price_usd) AS mean_price_usd
FROM h GROUP BY ALL
"""

BRAZIL_STATE_SCATTER_SQL = f"""
WITH h AS ({BRAZIL_HARMONIZED_SQL})
SELECT listing_id, area_m2, price_usd FROM h WHERE region = 'South' AND state = 'Rio Claro do Sul'
"""

BRAZIL_HOUSING_SUMMARY_SQL = f"""
WITH h AS ({BRAZIL_HARMONIZED_SQL})
SELECT state, count(*) AS homes,
  round(CASE WHEN count(*) < 2 OR stddev_samp(area_m2) = 0 OR stddev_samp(price_usd) = 0 THEN NULL
             ELSE corr(area_m2, price_usd) END, 10) AS area_price_corr
FROM h WHERE region = 'South' AND state IS NOT NULL GROUP BY state
"""
