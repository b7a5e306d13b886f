"""Declared schemas of the raw tables and a reader that applies them.

Reading with a declared schema means a file whose columns drift (a renamed or
retyped column) fails loudly or yields nulls instead of silently changing the
plan, and it lets Spark prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _D, _S = T.LongType(), T.DoubleType(), T.StringType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CANDIDATES = _schema(
    ("student_id", _L), ("city", _S), ("city_development_index", _D), ("gender", _S),
    ("relevant_experience", _S), ("enrolled_university", _S), ("education_level", _S),
    ("major_discipline", _S), ("experience", _S), ("company_size", _S), ("company_type", _S),
    ("last_new_job", _S), ("training_hours", _L), ("job_change", _D),
)

BRAZIL_LISTINGS_1 = _schema(
    ("listing_id", _L), ("property_type", _S), ("place_with_parent_names", _S), ("region", _S),
    ("lat_lon", _S), ("area_m2", _D), ("price_usd", _S),
)

BRAZIL_LISTINGS_2 = _schema(
    ("listing_id", _L), ("property_type", _S), ("state", _S), ("region", _S),
    ("lat", _D), ("lon", _D), ("area_m2", _D), ("price_brl", _D),
)

MEXICO_LISTINGS = _schema(
    ("listing_id", _L), ("source_file", _S), ("operation", _S), ("property_type", _S),
    ("place_with_parent_names", _S), ("lat_lon", _S), ("price", _D), ("currency", _S),
    ("price_aprox_local_currency", _D), ("price_aprox_usd", _D), ("surface_total_in_m2", _D),
    ("surface_covered_in_m2", _D), ("price_usd_per_m2", _D), ("price_per_m2", _D),
    ("floor_no", _L), ("rooms", _L), ("expenses", _D), ("properati_url", _S),
)

MEXICO_TEST_FEATURES = _schema(
    ("listing_id", _L), ("surface_covered_in_m2", _D), ("lat", _D), ("lon", _D), ("borough", _S),
)

READING_METADATA = _schema(
    ("site", _L), ("measurement", _S), ("sensor_id", _L), ("sensor_type", _S), ("lat", _D), ("lon", _D),
)

AIR_READINGS = _schema(
    ("oid", _S), ("ts", T.TimestampNTZType()), ("metadata", READING_METADATA),
    ("p1", _D), ("p2", _D), ("temperature", _D), ("humidity", _D),
)

ID_MAP = _schema(("building_id", _L), ("district_id", _L), ("vdcmun_id", _L))

BUILDING_STRUCTURE = _schema(
    ("building_id", _L), ("count_floors_pre_eq", _L), ("count_floors_post_eq", _L),
    ("age_building", _L), ("plinth_area_sq_ft", _L), ("height_ft_pre_eq", _L),
    ("land_surface_condition", _S), ("foundation_type", _S), ("roof_type", _S),
    ("ground_floor_type", _S), ("other_floor_type", _S), ("building_position", _S),
    ("plan_configuration", _S), ("superstructure", _S), ("height_ft_post_eq", _L),
    ("condition_post_eq", _S),
)

BUILDING_DAMAGE = _schema(
    ("building_id", _L), ("damage_grade", _S), ("area_assesed", _S),
    ("has_repair_started", _D), ("technical_solution_proposed", _S),
)

BUILDING_TEST_FEATURES = _schema(
    ("b_id", _L), ("other_floor_type", _S), ("plinth_area_sq_ft", _L), ("roof_type", _S),
    ("building_position", _S), ("superstructure", _S), ("height_ft_pre_eq", _L),
    ("plan_configuration", _S), ("age_building", _L), ("ground_floor_type", _S),
    ("land_surface_condition", _S), ("foundation_type", _S),
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "candidates": CANDIDATES,
    "brazil_listings_1": BRAZIL_LISTINGS_1,
    "brazil_listings_2": BRAZIL_LISTINGS_2,
    "mexico_listings": MEXICO_LISTINGS,
    "mexico_test_features": MEXICO_TEST_FEATURES,
    "air_readings": AIR_READINGS,
    "id_map": ID_MAP,
    "building_structure": BUILDING_STRUCTURE,
    "building_damage": BUILDING_DAMAGE,
    "building_test_features": BUILDING_TEST_FEATURES,
}


def table_path(base_dir: str, name: str) -> str:
    """Location of a table: ``<base_dir>/<name>.parquet`` (a file or a folder of parts)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table from ``base_dir`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(base_dir, name))
