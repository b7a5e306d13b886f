"""Severely damaged buildings per municipality, with a classifier for those that nobody assessed."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import last_char_int
from quarry.operators.relational import join_large, spread_by_key
from quarry.plans.buildings import FEATURES, SEVERE_GRADE, SPLIT_SEED, TEXT_FEATURES
from quarry.sources import read_table

#: Districts whose trees are fitted at the same time.
FITS_AT_ONCE = 4


def surveyed_buildings(id_map: DataFrame, structure: DataFrame, damage: DataFrame) -> DataFrame:
    """Mapped buildings with a structure record, one row each per district and municipality.

    severe_damage is 1 if the highest grade of any assessment is above 3, and null without one.
    """
    id_map, structure, damage = spread_by_key([id_map, structure, damage], "building_id")
    places = id_map.select("district_id", "vdcmun_id", F.col("building_id").alias("b_id")).distinct()
    features = structure.select(F.col("building_id").alias("b_id"), *FEATURES).distinct()
    grades = damage.groupBy(F.col("building_id").alias("b_id")).agg(F.max(last_char_int("damage_grade")).alias("grade"))
    return join_large(join_large(places, features, "b_id"), grades, "b_id", "left").withColumn(
        "severe_damage", (F.col("grade") > SEVERE_GRADE).cast("int")).drop("grade")


def _predicted(buildings: DataFrame, depth: int) -> DataFrame:
    """The unassessed buildings of one district with a prediction learned from the assessed ones."""
    from quarry.models.tabular import fit_tree
    from quarry.operators.encoding import apply_codes, collect_codes, first_appearance_codes

    assessed = buildings.where("severe_damage is not null").select("b_id", *FEATURES, "severe_damage").distinct()
    codes = collect_codes(first_appearance_codes(assessed, TEXT_FEATURES, ["b_id", "severe_damage"]))
    tree = fit_tree(apply_codes(assessed, codes), FEATURES, "severe_damage", depth, seed=SPLIT_SEED)
    return tree.transform(apply_codes(buildings.where("severe_damage is null"), codes))


def municipality_totals(buildings: DataFrame, depth: int = 10) -> DataFrame:
    """Assessed, severe and predicted severe buildings of every municipality.

    Each district has a tree of its own, learned from all its assessed buildings.  The
    buildings are stored by district first, so that a fit reads its own district only.
    Where all assessed buildings are of one class, so are the predictions.  Predictions and
    shares are null where buildings are unassessed and the district has nothing to learn from.
    """
    from quarry.session import fresh_dir

    spark = buildings.sparkSession
    folder = fresh_dir(spark, "buildings-by-district")
    buildings.write.partitionBy("district_id").parquet(folder)
    stored = spark.read.schema(buildings.schema).parquet(folder)

    keys = ["district_id", "vdcmun_id"]
    totals = stored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_buildings"), F.count("severe_damage").alias("n_assessed"),
        F.count_if(F.col("severe_damage") == 1).alias("n_severe"))
    # One row per district.
    districts = totals.groupBy("district_id").agg(*[F.sum(c).alias(c) for c in ("n_buildings", "n_assessed", "n_severe")]).collect()

    def predictions(district) -> DataFrame | None:
        own = stored.where(F.col("district_id").eqNullSafe(F.lit(district["district_id"])))
        if district["n_assessed"] in (0, district["n_buildings"]):
            return None
        if district["n_severe"] in (0, district["n_assessed"]):
            scored = own.where("severe_damage is null").withColumn("prediction", F.lit(float(district["n_severe"] > 0)))
        else:
            scored = _predicted(own, depth)
        return scored.groupBy(*keys).agg(F.count_if(F.col("prediction") == 1).alias("n_predicted"))

    with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
        parts = [part for part in pool.map(inheritable_thread_target(spark)(predictions), districts) if part is not None]
    found = spark.createDataFrame([], "district_id long, vdcmun_id long, n_predicted long")
    for part in parts:
        found = found.unionByName(part)
    same = [totals[key].eqNullSafe(found[key]) for key in keys]
    predicted = F.when(F.col("n_assessed") == F.col("n_buildings"), F.lit(0)).otherwise(F.col("n_predicted")).cast("long")
    return totals.join(found, same, "left").select(
        *[totals[key] for key in keys], "n_buildings", "n_assessed", "n_severe", predicted.alias("n_predicted"),
        ((F.col("n_severe") + predicted) / F.col("n_buildings")).alias("severe_share"))


def damage_municipality_totals(spark: SparkSession, data_dir: str, depth: int = 10) -> DataFrame:
    """Severely damaged buildings of every municipality, assessed or predicted."""
    return municipality_totals(surveyed_buildings(
        *[read_table(spark, data_dir, name) for name in ("id_map", "building_structure", "building_damage")]), depth)
