"""Mexico City apartments: per-file cleaning, price profiles and a ridge price model.

Each source file is cleaned with its own statistics: the covered-area trim uses the
file's own 10th and 90th percentiles, and a column more than half empty in a file is
blanked for that file.  All files are read in one scan and the per-file statistics are
computed by grouping on the file name, so the job does not loop over files.
"""

from __future__ import annotations

import os
from dataclasses import asdict

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import path_part, split_pair
from quarry.models.moments import as_matrix, models_without_own_group, sums_of_products
from quarry.operators.relational import top_k
from quarry.operators.stats import exact_quantiles, histogram
from quarry.sources import TABLE_SCHEMAS, read_matching_files, read_table

#: Words that stand for a missing value in the listing files.
MISSING_WORDS = ["", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None"]
PLACE_PATTERN = "Distrito Federal"
PROPERTY_TYPE = "apartment"
PRICE_LIMIT = 100000.0
TRIM_LOW, TRIM_HIGH = 0.1, 0.9
SPARSE_SHARE = 0.5
BOROUGH_PART = 1
RIDGE_ALPHA = 1.0

WRANGLED_COLUMNS = [
    "listing_id", "source_file", "price_aprox_usd", "surface_total_in_m2", "surface_covered_in_m2",
    "price_usd_per_m2", "floor_no", "rooms", "expenses", "lat", "lon", "borough",
]
#: Raw columns that the cleaned table is made from, and those that only the filters read.
KEPT_RAW_COLUMNS = [c for c in WRANGLED_COLUMNS if c not in ("lat", "lon", "borough")] + ["lat_lon", "place_with_parent_names"]
RAW_COLUMNS = [*KEPT_RAW_COLUMNS, "property_type"]
NUMERIC_FEATURES = ["surface_covered_in_m2", "lat", "lon"]
TEXT_FEATURES = ["borough"]
TARGET = "price_aprox_usd"


def listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "mexico_listings")


def import_listing_files(spark: SparkSession, pattern: str) -> DataFrame:
    """The listing files matching ``pattern`` as one table; test files are skipped.

    Columns are matched by name and typed from all files; columns that no file has or
    fills are null.
    """
    found = read_matching_files(spark, pattern, missing_tokens=MISSING_WORDS, multi_line=True)
    fields = TABLE_SCHEMAS["mexico_listings"].fields
    return found.select(*[
        (F.col(f.name) if f.name in found.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in fields])


def run_listing_import(spark: SparkSession, input_dir: str, output_dir: str, files: str = "*.csv") -> dict:
    """Write the listing files of a folder as one table that the other jobs read."""
    path = os.path.join(output_dir, "mexico_listings.parquet")
    import_listing_files(spark, os.path.join(input_dir, files)).write.mode("overwrite").parquet(path)
    return {"listings": spark.read.parquet(path).count()}


def filtered_rows(raw: DataFrame) -> DataFrame:
    """Training files only; apartments in the Federal District priced under the limit."""
    return raw.where(
        ~F.col("source_file").contains("test")
        & F.col("place_with_parent_names").contains(PLACE_PATTERN)
        & (F.col("property_type") == PROPERTY_TYPE)
        & (F.col("price_aprox_usd") < PRICE_LIMIT)
    )


def area_bounds(filtered: DataFrame, approx_accuracy: int | None = None) -> DataFrame:
    """Per file: rows passing the filters and the 10th/90th covered-area percentiles."""
    area = F.col("surface_covered_in_m2").cast("double")
    n_rows = filtered.groupBy("source_file").agg(F.count(F.lit(1)).alias("n_rows"))
    if approx_accuracy is None:
        # One file may hold most listings: the exact percentiles are found by
        # distributed refinement rather than by gathering a file's values in one task.
        q = exact_quantiles(filtered, "surface_covered_in_m2", [TRIM_LOW, TRIM_HIGH], ["source_file"])
        return n_rows.join(q, "source_file", "left").select(
            "source_file", "n_rows", F.col("q0").alias("q10"), F.col("q1").alias("q90"))
    q = F.percentile_approx(area, [TRIM_LOW, TRIM_HIGH], approx_accuracy).cast("array<double>")
    agg = filtered.groupBy("source_file").agg(F.count(F.lit(1)).alias("n_rows"), q.alias("_q"))
    return agg.select("source_file", "n_rows", F.col("_q")[0].alias("q10"), F.col("_q")[1].alias("q90"))


def trimmed_rows(raw: DataFrame) -> DataFrame:
    """Filtered rows within their file's covered-area percentiles (inclusive).

    The bounds table has one row per file; the join lets adaptive execution broadcast it.
    """
    filtered = filtered_rows(raw)
    bounds = area_bounds(filtered).select("source_file", "q10", "q90")
    joined = filtered.join(bounds, "source_file")
    return joined.where(F.col("surface_covered_in_m2").between(F.col("q10"), F.col("q90"))).drop("q10", "q90")


def sparse_columns(trimmed: DataFrame, columns: list[str]) -> DataFrame:
    """Per file and column: share of nulls among the file's kept rows and the sparse flag."""
    agg = trimmed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("_n"), *[F.count(F.col(c)).alias(f"_c{i}") for i, c in enumerate(columns)])
    long = agg.select("source_file", "_n", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_c{i}").alias("_present")) for i, c in enumerate(columns)])
    ).alias("s")).select("source_file", "_n", "s.*")
    share = ((F.col("_n") - F.col("_present")) / F.col("_n")).cast("double")
    return long.select("source_file", "column_name", share.alias("null_share"),
                       (share > SPARSE_SHARE).alias("is_sparse"))


def wrangle(raw: DataFrame) -> DataFrame:
    """The cleaned training table: derived coordinates and borough, sparse columns blanked.

    The trimmed rows (a small filtered share of the export) are materialised once,
    since both the per-file sparse shares and the output read them.
    """
    from quarry.session import cut_lineage

    trimmed = cut_lineage(trimmed_rows(raw.select(*RAW_COLUMNS)).select(*KEPT_RAW_COLUMNS))
    lat, lon = split_pair("lat_lon")
    derived = trimmed.withColumns({"lat": lat, "lon": lon,
                                   "borough": path_part("place_with_parent_names", BOROUGH_PART)})
    derived = derived.select(*WRANGLED_COLUMNS)
    value_cols = [c for c in WRANGLED_COLUMNS if c != "source_file"]
    flags = sparse_columns(derived, value_cols).groupBy("source_file").agg(
        F.collect_list(F.when(F.col("is_sparse"), F.col("column_name"))).alias("_sparse"))
    joined = derived.join(flags, "source_file", "left")
    blanked = joined.withColumns({
        c: F.when(F.array_contains(F.coalesce(F.col("_sparse"), F.array().cast("array<string>")), c),
                  F.lit(None).cast(derived.schema[c].dataType)).otherwise(F.col(c))
        for c in value_cols})
    return blanked.select(*WRANGLED_COLUMNS)


def mexico_listings_wrangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned apartment listings of every training file."""
    return wrangle(listings(spark, data_dir))


def mexico_area_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: filtered rows and the exact 10th/90th covered-area percentiles."""
    return area_bounds(filtered_rows(listings(spark, data_dir)))


def mexico_area_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per file percentiles from a bounded-size sketch (rank error at most m / accuracy)."""
    return area_bounds(filtered_rows(listings(spark, data_dir)), approx_accuracy=accuracy)


def mexico_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file and raw column: null share among kept rows and whether it exceeds one half."""
    raw = listings(spark, data_dir)
    return sparse_columns(trimmed_rows(raw), [c for c in raw.columns])


def mexico_baseline_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of always predicting the training mean price."""
    w = mexico_listings_wrangle(spark, data_dir)
    mean = w.agg(F.count(F.lit(1)).alias("n"), F.avg(TARGET).alias("m")).first()
    return w.agg(
        F.lit(mean["n"]).cast("bigint").alias("n_train"), F.lit(mean["m"]).cast("double").alias("mean_price"),
        F.round(F.avg(F.abs(F.col(TARGET) - F.lit(mean["m"]))), 2).alias("baseline_mae"))


def mexico_price_histogram(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Equal-width histogram of cleaned apartment prices."""
    return histogram(mexico_listings_wrangle(spark, data_dir), TARGET, bins)


def mexico_borough_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per borough: listings, mean price, mean covered area and mean price per square metre."""
    w = mexico_listings_wrangle(spark, data_dir)
    area = F.col("surface_covered_in_m2")
    return w.groupBy("borough").agg(
        F.count(F.lit(1)).alias("n"), F.avg(TARGET).alias("mean_price_usd"), F.avg(area).alias("mean_area_m2"),
        F.avg(F.when(area > 0, F.col(TARGET) / area)).alias("mean_price_per_m2"))


def fit_price_model(train: DataFrame, alpha: float = RIDGE_ALPHA) -> PipelineModel:
    """Ridge on covered area, coordinates and borough indicators (training-mean imputation)."""
    from quarry.models.tabular import fit_ridge

    return fit_ridge(train, TEXT_FEATURES, NUMERIC_FEATURES, TARGET, alpha)


def coefficient_table(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Named coefficients ranked by magnitude (ties by name); the intercept has no row."""
    from quarry.models.tabular import ohe_feature_names

    names = ohe_feature_names(model, NUMERIC_FEATURES, TEXT_FEATURES)
    coefs = model.stages[-1].coefficients.toArray()
    rows = [(n, float(c)) for n, c in zip(names, coefs)]
    ranked = sorted(rows, key=lambda t: (-abs(t[1]), t[0]))
    return spark.createDataFrame([(n, c, i + 1) for i, (n, c) in enumerate(ranked)],
                                 "feature string, coefficient double, magnitude_rank int")


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned training rows, materialised once: every fitting stage reads them again."""
    from quarry.session import cut_lineage

    return cut_lineage(mexico_listings_wrangle(spark, data_dir))


def mexico_ridge_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the apartment price model, largest magnitude first."""
    train = training_table(spark, data_dir)
    return coefficient_table(spark, fit_price_model(train))


def mexico_strongest_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten price effects of largest magnitude, raising or lowering."""
    return top_k(mexico_ridge_coefficients(spark, data_dir), "coefficient", 10, by_magnitude=True, tie_breakers=["feature"])


def mexico_training_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-sample predictions with their absolute errors."""
    train = training_table(spark, data_dir)
    scored = fit_price_model(train).transform(train)
    return scored.select("listing_id", "source_file", F.col(TARGET).alias("actual"),
                         F.col("prediction").alias("fitted"),
                         F.abs(F.col(TARGET) - F.col("prediction")).alias("abs_error"))


def mexico_apartment_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted price of every listing of the scoring table."""
    train = training_table(spark, data_dir)
    model = fit_price_model(train)
    test = read_table(spark, data_dir, "mexico_test_features").select("listing_id", *NUMERIC_FEATURES, *TEXT_FEATURES)
    return model.transform(test).select("listing_id", F.col("prediction").alias("predicted_price_usd"))


def mexico_price_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Covered area and price of every cleaned apartment: the points of a scatter chart."""
    return mexico_listings_wrangle(spark, data_dir).select("listing_id", "surface_covered_in_m2", TARGET)


def mexico_price_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinates and price of every cleaned apartment that has both: the points of a map."""
    return mexico_listings_wrangle(spark, data_dir).where("lat is not null and lon is not null").select(
        "listing_id", "lat", "lon", TARGET)


def mexico_price_file_holdout(spark: SparkSession, data_dir: str, alpha: float = RIDGE_ALPHA) -> DataFrame:
    """Error of the price model and of the mean price on each source file, learnt from all other files.

    Both errors are null if there is no other file.
    """
    return file_holdout(training_table(spark, data_dir), alpha)


def file_holdout(cleaned: DataFrame, alpha: float = RIDGE_ALPHA) -> DataFrame:
    """Errors on each file of models of all other files, from two passes over the rows.

    The first pass adds up one small matrix per file and borough, from which all models
    are fitted; the second prices every row with the model of its file.
    """
    spark = cleaned.sparkSession
    sums = {(r["source_file"], r["borough"]): as_matrix(r["products"]) for r in sums_of_products(
        cleaned, ["source_file", *TEXT_FEATURES], NUMERIC_FEATURES, TARGET).collect()}
    fitted = [(name, model and asdict(model)) for name, model in models_without_own_group(sums, alpha).items()]
    models = spark.createDataFrame(fitted, "source_file string, model struct<means: array<double>, weights: array<double>, "
                                   "levels: map<string, double>, intercept: double, mean_label: double>")
    # One row per file, as collected above.
    priced = cleaned.join(F.broadcast(models), "source_file")
    price = F.col("model.intercept") + F.coalesce(F.try_element_at("model.levels", F.col("borough")), F.lit(0.0))
    for i, name in enumerate(NUMERIC_FEATURES):
        value = F.coalesce(F.nanvl(name, F.lit(None).cast("double")), F.col("model.means")[i])
        price += value * F.col("model.weights")[i]
    errors = priced.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_test"), F.avg(F.abs(F.col(TARGET) - price)).alias("model_mae"),
        F.avg(F.abs(F.col(TARGET) - F.col("model.mean_label"))).alias("baseline_mae"))
    everything = F.sum("n_test").over(Window.partitionBy())
    return errors.select("source_file", (everything - F.col("n_test")).alias("n_train"), "n_test", "model_mae", "baseline_mae")


def mexico_unseen_boroughs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring rows whose borough the model never saw (or is missing): they get no borough effect.

    One row per such borough value (null included) with the number of scoring rows;
    an anti-join against the training boroughs, which are few.
    """
    train = mexico_listings_wrangle(spark, data_dir).where(F.col("borough").isNotNull()).select("borough").distinct()
    test = read_table(spark, data_dir, "mexico_test_features").select("borough")
    unseen = test.join(train, "borough", "left_anti")
    return unseen.groupBy("borough").agg(F.count(F.lit(1)).alias("n_rows"))


def run_mexico_price_model(spark: SparkSession, input_dir: str, output_dir: str, alpha: float = RIDGE_ALPHA) -> dict:
    """End-to-end price job: cleaned table, baseline, model, coefficients, predictions."""
    def out(name: str) -> str:
        return os.path.join(output_dir, name)

    wrangle(listings(spark, input_dir)).write.mode("overwrite").parquet(out("training_table"))
    train = spark.read.parquet(out("training_table"))
    mean = train.agg(F.avg(TARGET)).first()[0]
    baseline = train.agg(F.avg(F.abs(F.col(TARGET) - F.lit(mean)))).first()[0]
    model = fit_price_model(train, alpha)
    model.write().overwrite().save(out("price_model"))
    coefficient_table(spark, model).write.mode("overwrite").parquet(out("coefficients"))
    fit_mae = model.transform(train).agg(F.avg(F.abs(F.col(TARGET) - F.col("prediction")))).first()[0]
    test = read_table(spark, input_dir, "mexico_test_features")
    model.transform(test).select("listing_id", F.col("prediction").alias("predicted_price_usd")) \
        .write.mode("overwrite").parquet(out("predictions"))
    return {"baseline_mae": baseline, "training_mae": fit_mae}


MEXICO_FILTERED_SQL = f"""
SELECT * FROM mexico_listings
WHERE NOT contains(source_file, 'test') AND contains(place_with_parent_names, '{PLACE_PATTERN}')
  AND property_type = '{PROPERTY_TYPE}' AND price_aprox_usd < {PRICE_LIMIT}
"""

MEXICO_AREA_QUANTILES_SQL = f"""
SELECT source_file, count(*) AS n_rows, quantile_cont(surface_covered_in_m2, 0.1) AS q10,
       quantile_cont(surface_covered_in_m2, 0.9) AS q90
FROM ({MEXICO_FILTERED_SQL}) GROUP BY source_file
"""

MEXICO_TRIMMED_SQL = f"""
WITH f AS ({MEXICO_FILTERED_SQL}),
b AS (SELECT source_file, quantile_cont(surface_covered_in_m2, 0.1) AS q10,
             quantile_cont(surface_covered_in_m2, 0.9) AS q90 FROM f GROUP BY source_file)
SELECT f.* FROM f JOIN b USING (source_file) WHERE f.surface_covered_in_m2 BETWEEN b.q10 AND b.q90
"""

_RAW_COLUMNS = [
    "listing_id", "source_file", "operation", "property_type", "place_with_parent_names", "lat_lon", "price",
    "currency", "price_aprox_local_currency", "price_aprox_usd", "surface_total_in_m2", "surface_covered_in_m2",
    "price_usd_per_m2", "price_per_m2", "floor_no", "rooms", "expenses", "properati_url",
]

MEXICO_SPARSE_COLUMNS_SQL = f"WITH t AS ({MEXICO_TRIMMED_SQL}) " + " UNION ALL ".join(
    f"SELECT source_file, '{c}' AS column_name, "
    f"CAST(count(*) - count({c}) AS DOUBLE) / count(*) AS null_share, "
    f"CAST(count(*) - count({c}) AS DOUBLE) / count(*) > 0.5 AS is_sparse FROM t GROUP BY source_file"
    for c in _RAW_COLUMNS
)

_VALUE_COLUMNS = [c for c in WRANGLED_COLUMNS if c != "source_file"]

MEXICO_WRANGLED_SQL = f"""
WITH t AS ({MEXICO_TRIMMED_SQL}),
d AS (
  SELECT listing_id, source_file, price_aprox_usd, surface_total_in_m2, surface_covered_in_m2, price_usd_per_m2,
         floor_no, rooms, expenses,
         TRY_CAST(string_split(lat_lon, ',')[1] AS DOUBLE) AS lat,
         TRY_CAST(string_split(lat_lon, ',')[2] AS DOUBLE) AS lon,
         string_split(place_with_parent_names, '|')[2] AS borough
  FROM t
),
s AS (SELECT source_file, {", ".join(f"count({c}) * 2 < count(*) AS sp_{c}" for c in _VALUE_COLUMNS)}
      FROM d GROUP BY source_file)
SELECT d.source_file AS source_file, {", ".join(f"CASE WHEN s.sp_{c} THEN NULL ELSE d.{c} END AS {c}"
                                                for c in _VALUE_COLUMNS)}
FROM d JOIN s USING (source_file)
"""

MEXICO_LISTINGS_WRANGLE_SQL = f"""
SELECT {", ".join(WRANGLED_COLUMNS)} FROM ({MEXICO_WRANGLED_SQL})
"""

MEXICO_BASELINE_MAE_SQL = f"""
WITH w AS ({MEXICO_WRANGLED_SQL}), m AS (SELECT count(*) AS n, avg(price_aprox_usd) AS mp FROM w)
SELECT n AS n_train, mp AS mean_price, round(avg(abs(price_aprox_usd - mp)), 2) AS baseline_mae
FROM w, m GROUP BY n, mp
"""

MEXICO_BOROUGH_PRICE_STATS_SQL = f"""
WITH w AS ({MEXICO_WRANGLED_SQL})
SELECT borough, count(*) AS n, avg(price_aprox_usd) AS mean_price_usd, avg(surface_covered_in_m2) AS mean_area_m2,
       avg(CASE WHEN surface_covered_in_m2 > 0 THEN price_aprox_usd / surface_covered_in_m2 END) AS mean_price_per_m2
FROM w GROUP BY borough
"""

MEXICO_PRICE_HISTOGRAM_SQL = f"""
WITH h AS ({MEXICO_WRANGLED_SQL}),
s AS (SELECT min(price_aprox_usd) AS lo, max(price_aprox_usd) AS hi FROM h),
p AS (SELECT CASE WHEN hi > lo THEN lo ELSE lo - 0.5 END AS start,
             CASE WHEN hi > lo THEN (hi - lo) / 10 ELSE 0.1 END AS width, lo, hi FROM s),
b AS (SELECT CAST(CASE WHEN p.hi = p.lo THEN 5 WHEN h.price_aprox_usd = p.hi THEN 9
                   ELSE least(floor((h.price_aprox_usd - p.start) / p.width), 9) END AS INTEGER) AS bin
      FROM h, p WHERE h.price_aprox_usd IS NOT NULL),
g AS (SELECT CAST(range AS INTEGER) AS bin FROM range(10))
SELECT g.bin, p.start + g.bin * p.width AS lower, p.start + (g.bin + 1) * p.width AS upper,
       CAST(count(b.bin) AS BIGINT) AS n
FROM g CROSS JOIN p LEFT JOIN b ON b.bin = g.bin
GROUP BY g.bin, p.start, p.width
"""

MEXICO_UNSEEN_BOROUGHS_SQL = f"""
WITH w AS ({MEXICO_WRANGLED_SQL})
SELECT borough, count(*) AS n_rows FROM mexico_test_features t
WHERE borough IS NULL OR borough NOT IN (SELECT borough FROM w WHERE borough IS NOT NULL)
GROUP BY borough
"""

MEXICO_PRICE_BY_AREA_SQL = f"SELECT listing_id, surface_covered_in_m2, price_aprox_usd FROM ({MEXICO_LISTINGS_WRANGLE_SQL})"

MEXICO_PRICE_BY_LOCATION_SQL = f"""
SELECT listing_id, lat, lon, price_aprox_usd FROM ({MEXICO_LISTINGS_WRANGLE_SQL}) WHERE lat IS NOT NULL AND lon IS NOT NULL
"""
