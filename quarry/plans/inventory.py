"""Checks of whole tables: the shape of every raw table, and drift between training and scoring tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.drift import column_drift
from quarry.plans import buildings, mexico
from quarry.sources import TABLE_SCHEMAS, read_table


def dataset_shape_report(spark: SparkSession, data_dir: str, tables: list[str] | None = None) -> DataFrame:
    """Rows (repeats included) and top-level columns of each raw table.

    Columns are those that the table has, not those declared for it.  Each table
    contributes one count over its own scan (no column is read for a count); the
    per-table rows are stacked into one result.
    """
    names = tables or list(TABLE_SCHEMAS)
    parts = []
    for name in names:
        df = spark.read.parquet(f"{data_dir}/{name}.parquet")
        parts.append(df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns")))
    return reduce(DataFrame.unionByName, parts)


DATASET_SHAPE_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS n_rows, (SELECT count(*) FROM (DESCRIBE {name})) AS n_columns FROM {name}"
    for name in TABLE_SCHEMAS
)


def scoring_drift_report(spark: SparkSession, data_dir: str, district: int = 3) -> DataFrame:
    """How far each feature of the two scoring tables has drifted from what the models learned from."""
    pairs = {
        "price": (mexico.mexico_listings_wrangle(spark, data_dir), "mexico_test_features", mexico.NUMERIC_FEATURES, mexico.TEXT_FEATURES),
        "damage": (buildings.building_dataset_extract(spark, data_dir, district), "building_test_features",
                   buildings.NUMERIC_FEATURES, buildings.TEXT_FEATURES),
    }
    reports = [column_drift(train, read_table(spark, data_dir, scoring), numbers, texts).select(
        F.lit(model).alias("model"), "feature", F.col("n_old").alias("n_train"), F.col("n_new").alias("n_scoring"),
        F.col("old_null_share").alias("train_null_share"), F.col("new_null_share").alias("scoring_null_share"), "distance")
        for model, (train, scoring, numbers, texts) in pairs.items()]
    return reports[0].unionAll(reports[1])
