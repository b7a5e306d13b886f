"""Building damage: district extract, damage label, profiles and classifiers.

The extract joins the building-to-district map, the structure table and the damage
assessments for one district, removes duplicate joined rows, labels severe damage
(grade above 3) and drops every column that describes the building after the event,
since those would leak the label into a model.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import last_char_int
from quarry.operators.relational import join_large, spread_by_key
from quarry.operators.stats import box_stats, value_shares
from quarry.sources import TABLE_SCHEMAS, read_matching_files, read_table

STRUCTURE_COLUMNS = [
    "count_floors_pre_eq", "count_floors_post_eq", "age_building", "plinth_area_sq_ft",
    "height_ft_pre_eq", "land_surface_condition", "foundation_type", "roof_type",
    "ground_floor_type", "other_floor_type", "building_position", "plan_configuration",
    "superstructure", "height_ft_post_eq", "condition_post_eq",
]

EXTRACT_COLUMNS = [
    "b_id", "age_building", "plinth_area_sq_ft", "height_ft_pre_eq", "land_surface_condition",
    "foundation_type", "roof_type", "ground_floor_type", "other_floor_type", "building_position",
    "plan_configuration", "superstructure", "severe_damage",
]

NUMERIC_FEATURES = ["age_building", "plinth_area_sq_ft", "height_ft_pre_eq"]
TEXT_FEATURES = [
    "land_surface_condition", "foundation_type", "roof_type", "ground_floor_type",
    "other_floor_type", "building_position", "plan_configuration", "superstructure",
]
FEATURES = [c for c in EXTRACT_COLUMNS if c not in ("b_id", "severe_damage")]

SEVERE_GRADE = 3
SPLIT_SEED = 42
VALIDATION_FRACTION = 0.2


def label_and_prune(joined: DataFrame, *more: str) -> DataFrame:
    """Label severe damage from the grade's last character and drop post-event columns.

    ``joined`` holds ``b_id``, the structure columns and ``damage_grade``; columns named
    in ``more`` stay too.
    """
    grade = last_char_int("damage_grade")
    severe = F.when(grade > SEVERE_GRADE, 1).when(grade <= SEVERE_GRADE, 0).cast("int")
    out = joined.withColumn("severe_damage", severe)
    return out.select(*more, *EXTRACT_COLUMNS)


def joined_buildings(spark: SparkSession, data_dir: str, district: int | None = 3,
                     keep_district: bool = False) -> DataFrame:
    """Distinct joined rows of district map, structure and damage (before labelling).

    Duplicates are removed over the whole joined row: ``b_id``, every structure column
    and the grade text.  The tables are dealt out by building once; each side is then
    de-duplicated and joined where it lies, which gives the same distinct rows as
    de-duplicating after the join.
    """
    idm, structure, damage = spread_by_key(
        [read_table(spark, data_dir, name) for name in ("id_map", "building_structure", "building_damage")], "building_id")
    if district is not None:
        idm = idm.where(F.col("district_id") == district)
    keys = ["building_id", "district_id"] if keep_district else ["building_id"]
    idm = idm.select(*keys).distinct()
    # building_id is unique in the structure table, so the structure side cannot
    # repeat a row; leaving out its de-duplication lets the scan read only the
    # columns a query needs.
    structure = structure.select("building_id", *STRUCTURE_COLUMNS)
    damage = damage.select("building_id", "damage_grade").distinct()
    joined = join_large(join_large(idm, structure, "building_id"), damage, "building_id")
    return joined.withColumnRenamed("building_id", "b_id")


def building_dataset_extract(spark: SparkSession, data_dir: str, district: int = 3) -> DataFrame:
    """Labelled building table of one district, without post-event columns."""
    return label_and_prune(joined_buildings(spark, data_dir, district))


_STRUCTURE_TEXT = {"land_surface_condition", "foundation_type", "roof_type", "ground_floor_type", "other_floor_type",
                   "building_position", "plan_configuration", "superstructure", "condition_post_eq"}


def district_extract_query(district: int = 3, text_length: int = 1000) -> str:
    """SQL run inside the database: the district's distinct joined rows, with quoted names.

    Text columns are cast to VARCHAR, since some databases store long text as large
    objects that DISTINCT cannot compare.
    """
    def col(alias: str, name: str) -> str:
        if name in _STRUCTURE_TEXT or name == "damage_grade":
            return f'CAST({alias}."{name}" AS VARCHAR({text_length})) AS "{name}"'
        return f'{alias}."{name}"'

    structure = ", ".join(col("b", c) for c in STRUCTURE_COLUMNS)
    return (
        f'SELECT DISTINCT i."building_id" AS "b_id", {structure}, {col("d", "damage_grade")} '
        f'FROM "id_map" i JOIN "building_structure" b ON i."building_id" = b."building_id" '
        f'JOIN "building_damage" d ON i."building_id" = d."building_id" '
        f'WHERE i."district_id" = {int(district)}'
    )


def extract_from_database(spark: SparkSession, url: str, district: int = 3, num_partitions: int = 8,
                          properties: dict[str, str] | None = None) -> DataFrame:
    """The labelled district extract, with filter, join and de-duplication run in the database.

    The database holds the tables ``id_map``, ``building_structure`` and
    ``building_damage``; their rows are read in parallel slices of ``b_id`` and then
    labelled and pruned like the file-based extract.
    """
    from quarry.sources.jdbc import read_query

    rows = read_query(spark, url, district_extract_query(district), "b_id", num_partitions, properties)
    return label_and_prune(rows)


def district_severe_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per district: extract rows, distinct buildings and the share with severe damage."""
    joined = joined_buildings(spark, data_dir, district=None, keep_district=True)
    grade = last_char_int("damage_grade")
    severe = F.when(grade > SEVERE_GRADE, 1).when(grade <= SEVERE_GRADE, 0)
    labelled = joined.select("district_id", "b_id", severe.alias("severe_damage"))
    return labelled.groupBy("district_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("b_id").alias("n_buildings"),
        F.avg("severe_damage").alias("severe_rate"),
    )


def district_building_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per district: rows in the building-district map and distinct buildings."""
    idm = read_table(spark, data_dir, "id_map").select("district_id", "building_id")
    return idm.groupBy("district_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("building_id").alias("n_buildings"))


def roof_type_severe_rate(spark: SparkSession, data_dir: str, district: int = 3) -> DataFrame:
    """Severe-damage rate per roof type in one district, with its order from lowest rate.

    The ordering window runs over the aggregated result, one row per roof type.
    """
    ext = building_dataset_extract(spark, data_dir, district)
    agg = ext.groupBy("roof_type").agg(
        F.count(F.lit(1)).alias("n"), F.avg("severe_damage").alias("severe_rate"))
    order = Window.orderBy(F.col("severe_rate").asc_nulls_last(), F.col("roof_type").asc_nulls_last())
    return agg.withColumn("rate_order", F.row_number().over(order).cast("int"))


def damage_class_balance(spark: SparkSession, data_dir: str, district: int = 3) -> DataFrame:
    """Rows and share of each severe-damage class in the district extract."""
    ext = building_dataset_extract(spark, data_dir, district)
    counts = ext.groupBy("severe_damage").agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy()))


def plinth_area_box_by_damage(spark: SparkSession, data_dir: str, district: int = 3) -> DataFrame:
    """Box-plot numbers of plinth area per severe-damage class."""
    ext = building_dataset_extract(spark, data_dir, district)
    return box_stats(ext, "plinth_area_sq_ft", ["severe_damage"])


def damage_reassessment_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buildings whose assessments disagree on the grade (leading spaces ignored)."""
    dmg = read_table(spark, data_dir, "building_damage").select(
        "building_id", last_char_int("damage_grade").alias("grade"))
    agg = dmg.groupBy("building_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("grade").alias("min_grade"), F.max("grade").alias("max_grade"))
    return agg.where(F.col("min_grade") < F.col("max_grade"))


# ---------------------------------------------------------------------------
# Split, baselines and classifiers
# ---------------------------------------------------------------------------

def damage_split(spark: SparkSession, data_dir: str, district: int = 3, seed: int = SPLIT_SEED,
                 fraction: float = VALIDATION_FRACTION) -> DataFrame:
    """The district extract with a ``split`` column: exactly ceil(fraction N) rows 'val'."""
    from quarry.operators.sampling import exact_split

    return exact_split(building_dataset_extract(spark, data_dir, district), fraction, seed)


def damage_train_val_split(spark: SparkSession, data_dir: str, district: int = 3) -> DataFrame:
    """Which extract rows train and which fifth is held out for validation."""
    return damage_split(spark, data_dir, district).select("b_id", "severe_damage", "split")


def majority_baseline(train: DataFrame, label: str = "severe_damage") -> DataFrame:
    """The commonest class (smaller value on a tie) and its share of the rows."""
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy()
    ranked = counts.withColumn("_share", F.col("n") / F.sum("n").over(w)).withColumn(
        "_rank", F.row_number().over(Window.orderBy(F.col("n").desc(), F.col(label).asc_nulls_last())))
    return ranked.where(F.col("_rank") == 1).select(
        F.col(label).cast("int").alias("majority_class"), F.col("_share").alias("baseline_accuracy"))


def damage_baseline_accuracy(spark: SparkSession, data_dir: str, district: int = 3) -> DataFrame:
    """Accuracy of always predicting the commonest training class."""
    split = damage_split(spark, data_dir, district)
    return majority_baseline(split.where(F.col("split") == "train"))


def _train_val(spark: SparkSession, data_dir: str, district: int) -> tuple[DataFrame, DataFrame]:
    from quarry.session import cut_lineage

    split = cut_lineage(damage_split(spark, data_dir, district).where(F.col("severe_damage").isNotNull()))
    return split.where(F.col("split") == "train"), split.where(F.col("split") == "val")


def damage_logistic_accuracy(spark: SparkSession, data_dir: str, district: int = 3) -> DataFrame:
    """Training and validation accuracy of one-hot logistic regression (C = 1)."""
    from quarry.models.tabular import fit_logistic, split_accuracy

    train, val = _train_val(spark, data_dir, district)
    model = fit_logistic(train, TEXT_FEATURES, NUMERIC_FEATURES, "severe_damage")
    tr, va = split_accuracy(model, train, val, "severe_damage")
    return spark.createDataFrame([(tr, va)], "train_accuracy double, val_accuracy double")


def damage_ordinal_codes(spark: SparkSession, data_dir: str, district: int = 3) -> DataFrame:
    """Integer code per level of every text feature, by first appearance among training rows.

    "First appearance" follows the building id (then the label), since the rows carry no
    other order.
    """
    from quarry.operators.encoding import first_appearance_codes

    split = damage_split(spark, data_dir, district)
    train = split.where(F.col("split") == "train")
    return first_appearance_codes(train, TEXT_FEATURES, ["b_id", "severe_damage"])


def _coded(spark: SparkSession, data_dir: str, district: int):
    from quarry.operators.encoding import apply_codes, collect_codes, first_appearance_codes

    train, val = _train_val(spark, data_dir, district)
    codes = collect_codes(first_appearance_codes(train, TEXT_FEATURES, ["b_id", "severe_damage"]))
    return apply_codes(train, codes), apply_codes(val, codes), codes


def damage_tree_validation_curve(spark: SparkSession, data_dir: str, district: int = 3,
                                 depths: range = range(1, 16)) -> DataFrame:
    """Training and validation accuracy of Gini trees of maximum depth 1 to 15.

    The deepest tree is fitted once; the tree limited to depth d is that tree cut at d
    (greedy splitting makes the same choices down to depth d), so every depth is scored
    in one pass instead of one fit per depth.
    """
    from quarry.models.tabular import depth_curve, fit_tree

    train, val, _ = _coded(spark, data_dir, district)
    deepest = fit_tree(train, FEATURES, "severe_damage", max(depths), seed=SPLIT_SEED)
    rows = [r for r in depth_curve(deepest, train, val, FEATURES, "severe_damage", max(depths)) if r[0] in depths]
    return spark.createDataFrame(rows, "depth int, train_accuracy double, val_accuracy double")


def damage_tree_depth_choice(spark: SparkSession, data_dir: str, district: int = 3) -> DataFrame:
    """The tree depth with the best validation accuracy (the shallower on a tie), with its accuracies.

    A data-driven alternative to a fixed final depth, read off the validation curve.
    """
    curve = damage_tree_validation_curve(spark, data_dir, district)
    best = Window.orderBy(F.col("val_accuracy").desc(), F.col("depth"))
    return curve.withColumn("_r", F.row_number().over(best)).where(F.col("_r") == 1).drop("_r")


def final_tree(spark: SparkSession, data_dir: str, district: int = 3, depth: int = 10):
    """The final depth-limited tree, its level codes and the coded validation rows."""
    from quarry.models.tabular import fit_tree

    train, val, codes = _coded(spark, data_dir, district)
    return fit_tree(train, FEATURES, "severe_damage", depth, seed=SPLIT_SEED), codes, train, val


def damage_tree_importance(spark: SparkSession, data_dir: str, district: int = 3, depth: int = 10) -> DataFrame:
    """Gini importance per feature of the final tree, ascending."""
    model, _, _, _ = final_tree(spark, data_dir, district, depth)
    imp = model.stages[-1].featureImportances.toArray()
    rows = sorted(((f, float(imp[i])) for i, f in enumerate(FEATURES)), key=lambda t: (t[1], t[0]))
    return spark.createDataFrame([(f, v, i + 1) for i, (f, v) in enumerate(rows)],
                                 "feature string, importance double, importance_order int")


def damage_classifier(spark: SparkSession, data_dir: str, district: int = 3, depth: int = 10) -> DataFrame:
    """Predicted severe-damage class of every building of the scoring table."""
    from quarry.operators.encoding import apply_codes

    model, codes, _, _ = final_tree(spark, data_dir, district, depth)
    test = read_table(spark, data_dir, "building_test_features").select("b_id", *FEATURES)
    scored = model.transform(apply_codes(test, codes))
    return scored.select("b_id", F.col("prediction").cast("int").alias("severe_damage_pred"))


def save_classifier(spark: SparkSession, tree: PipelineModel, codes: dict[str, dict[str | None, int]], folder: str) -> None:
    """Save a fitted damage tree with the level codes that its text features need."""
    rows = [(feature, level, code) for feature, levels in codes.items() for level, code in levels.items()]
    spark.createDataFrame(rows, "feature string, level_text string, code int").write.mode("overwrite").parquet(
        os.path.join(folder, "tree_codes"))
    tree.write().overwrite().save(os.path.join(folder, "tree_model"))


def load_classifier(spark: SparkSession, folder: str) -> tuple[PipelineModel, dict[str, dict[str | None, int]]]:
    """A saved damage tree and its level codes."""
    from quarry.operators.encoding import collect_codes

    codes = {feature: {} for feature in TEXT_FEATURES} | collect_codes(spark.read.parquet(os.path.join(folder, "tree_codes")))
    return PipelineModel.load(os.path.join(folder, "tree_model")), codes


def score_building_files(spark: SparkSession, pattern: str, model_dir: str) -> DataFrame:
    """Classify buildings delivered as comma-separated files with a saved damage tree.

    Columns are matched by their headers, in any order; ``b_id`` is the key of a row and no
    feature.  An empty field is a missing value, a quoted empty one an empty text.  A file
    that lacks a column is an error.
    """
    from quarry.operators.encoding import apply_codes

    tree, codes = load_classifier(spark, model_dir)
    columns = ["b_id", *FEATURES]
    buildings = read_matching_files(spark, pattern, exclude=None, schema=TABLE_SCHEMAS["building_test_features"],
                                    missing_tokens=[], multi_line=True, required=columns)
    # The tree reads codes under the features' names; the texts are kept beside them.
    texts = {f"{name}_text": F.col(name) for name in TEXT_FEATURES}
    scored = tree.transform(apply_codes(buildings.select(*columns).withColumns(texts), codes))
    kept = [F.col(f"{name}_text").alias(name) if name in TEXT_FEATURES else F.col(name) for name in columns]
    return scored.select(*kept, F.col("prediction").cast("int").alias("severe_damage_pred"))


def run_building_file_scoring(spark: SparkSession, input_dir: str, output_dir: str, model_dir: str, files: str = "*.csv") -> dict:
    """Write the classes of all buildings in a folder of files as a table.

    ``model_dir`` is the output folder of the damage job, which saves its tree there.
    """
    path = os.path.join(output_dir, "building_predictions")
    score_building_files(spark, os.path.join(input_dir, files), model_dir).write.mode("overwrite").parquet(path)
    return {"buildings": spark.read.parquet(path).count()}


def damage_district_transfer(spark: SparkSession, data_dir: str, district: int = 3, depth: int = 10) -> DataFrame:
    """Accuracy of one district's damage tree in every other district, beside the commoner class's share."""
    from quarry.operators.encoding import apply_codes

    model, codes, _, _ = final_tree(spark, data_dir, district, depth)
    joined = joined_buildings(spark, data_dir, None, keep_district=True).where(F.col("district_id") != district)
    others = label_and_prune(joined, "district_id").where(F.col("severe_damage").isNotNull())
    severe = F.avg("severe_damage")
    return model.transform(apply_codes(others, codes)).groupBy("district_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.greatest(severe, 1 - severe).alias("majority_share"),
        F.avg((F.col("prediction") == F.col("severe_damage")).cast("int")).alias("accuracy"))


def building_join_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per district, the mapped buildings that have no structure record, no damage record, or neither."""
    id_map, *records = spread_by_key(
        [read_table(spark, data_dir, name) for name in ("id_map", "building_structure", "building_damage")], "building_id")
    mapped = id_map.select("district_id", "building_id").distinct()
    for name, table in zip(("structure", "damage"), records):
        present = table.select("building_id").distinct().withColumn(name, F.lit(True))
        mapped = join_large(mapped, present, "building_id", "left")
    no_structure, no_damage = F.col("structure").isNull(), F.col("damage").isNull()
    return mapped.groupBy("district_id").agg(
        F.count(F.lit(1)).alias("n_buildings"), F.count_if(no_structure).alias("n_no_structure"),
        F.count_if(no_damage).alias("n_no_damage"), F.count_if(no_structure & no_damage).alias("n_neither"),
        F.count_if(~no_structure & ~no_damage).alias("n_complete"))


def damage_unseen_levels(spark: SparkSession, data_dir: str, district: int = 3) -> DataFrame:
    """Text-feature levels of the scoring table absent from the district extract.

    Such levels fall back to the tree's 'unknown' code and to all-zero indicators in the
    logistic model.  One row per feature and level (null included) with the number of
    scoring rows; both sides are unpivoted and compared with an anti-join.
    """
    def long(df: DataFrame) -> DataFrame:
        return df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("feature"), F.col(c).alias("level_text")) for c in TEXT_FEATURES])).alias("f")
        ).select("f.feature", "f.level_text")

    seen = long(building_dataset_extract(spark, data_dir, district)).distinct()
    test = long(read_table(spark, data_dir, "building_test_features"))
    cond = [test["feature"] == seen["feature"], test["level_text"].eqNullSafe(seen["level_text"])]
    unseen = test.join(seen, cond, "left_anti")
    return unseen.groupBy("feature", "level_text").agg(F.count(F.lit(1)).alias("n_rows"))


def run_damage_classifier(spark: SparkSession, input_dir: str, output_dir: str, district: int = 3,
                          final_depth: int = 10, seed: int = SPLIT_SEED) -> dict:
    """End-to-end damage job: extract, profiles, baselines, models and predictions.

    Writes the labelled extract, the class balance, the roof-type rates, the validation
    curve, the importances and the predictions below ``output_dir`` as Parquet tables,
    and returns the headline numbers.
    """
    from quarry.models.tabular import accuracy, depth_curve, fit_logistic, fit_tree, split_accuracy
    from quarry.operators.encoding import apply_codes, collect_codes, first_appearance_codes
    from quarry.operators.sampling import exact_split
    from quarry.session import cut_lineage

    def out(name: str) -> str:
        return os.path.join(output_dir, name)

    extract = building_dataset_extract(spark, input_dir, district)
    extract.write.mode("overwrite").parquet(out("building_extract"))
    extract = spark.read.parquet(out("building_extract"))
    damage_class_balance(spark, input_dir, district).write.mode("overwrite").parquet(out("class_balance"))
    roof_type_severe_rate(spark, input_dir, district).write.mode("overwrite").parquet(out("roof_type_severe_rate"))

    split = cut_lineage(exact_split(extract.where(F.col("severe_damage").isNotNull()), VALIDATION_FRACTION, seed))
    train, val = split.where(F.col("split") == "train"), split.where(F.col("split") == "val")
    baseline = majority_baseline(train).first()

    lr = fit_logistic(train, TEXT_FEATURES, NUMERIC_FEATURES, "severe_damage")
    lr_train, lr_val = split_accuracy(lr, train, val, "severe_damage")

    codes = collect_codes(first_appearance_codes(train, TEXT_FEATURES, ["b_id", "severe_damage"]))
    ctrain, cval = apply_codes(train, codes), apply_codes(val, codes)
    curve = depth_curve(fit_tree(ctrain, FEATURES, "severe_damage", 15, seed=seed), ctrain, cval, FEATURES,
                        "severe_damage", 15)
    spark.createDataFrame(curve, "depth int, train_accuracy double, val_accuracy double") \
        .write.mode("overwrite").parquet(out("tree_validation_curve"))

    tree = fit_tree(ctrain, FEATURES, "severe_damage", final_depth, seed=seed)
    save_classifier(spark, tree, codes, output_dir)
    imp = tree.stages[-1].featureImportances.toArray()
    ranked = sorted(((f, float(imp[i])) for i, f in enumerate(FEATURES)), key=lambda t: (t[1], t[0]))
    spark.createDataFrame([(f, v, i + 1) for i, (f, v) in enumerate(ranked)],
                          "feature string, importance double, importance_order int") \
        .write.mode("overwrite").parquet(out("tree_importance"))

    test = read_table(spark, input_dir, "building_test_features").select("b_id", *FEATURES)
    preds = tree.transform(apply_codes(test, codes)).select(
        "b_id", F.col("prediction").cast("int").alias("severe_damage_pred"))
    preds.write.mode("overwrite").parquet(out("predictions"))
    tree_val = accuracy(tree.transform(cval), "severe_damage").first()["accuracy"]
    return {
        "baseline_accuracy": baseline["baseline_accuracy"], "logistic_train_accuracy": lr_train,
        "logistic_val_accuracy": lr_val, "tree_val_accuracy": tree_val,
    }


BUILDING_DATASET_EXTRACT_SQL = """
WITH j AS (
  SELECT DISTINCT i.building_id AS b_id, b.*, d.damage_grade
  FROM id_map i
  JOIN building_structure b ON i.building_id = b.building_id
  JOIN building_damage d ON i.building_id = d.building_id
  WHERE i.district_id = 3
)
SELECT b_id, age_building, plinth_area_sq_ft, height_ft_pre_eq, land_surface_condition, foundation_type, roof_type,
  ground_floor_type, other_floor_type, building_position, plan_configuration, superstructure,
  CAST(CASE WHEN TRY_CAST(right(damage_grade, 1) AS INTEGER) > 3 THEN 1
            WHEN TRY_CAST(right(damage_grade, 1) AS INTEGER) <= 3 THEN 0 END AS INTEGER) AS severe_damage
FROM j
"""

ROOF_TYPE_SEVERE_RATE_SQL = f"""
WITH e AS ({BUILDING_DATASET_EXTRACT_SQL}),
a AS (SELECT roof_type, count(*) AS n, avg(severe_damage) AS severe_rate FROM e GROUP BY roof_type)
SELECT roof_type, n, severe_rate,
  CAST(row_number() OVER (ORDER BY severe_rate ASC NULLS LAST, roof_type ASC NULLS LAST) AS INTEGER) AS rate_order
FROM a
"""

DISTRICT_SEVERE_RATES_SQL = """
WITH j AS (
  SELECT DISTINCT i.district_id, i.building_id AS b_id, b.*, d.damage_grade
  FROM id_map i
  JOIN building_structure b ON i.building_id = b.building_id
  JOIN building_damage d ON i.building_id = d.building_id
)
SELECT district_id, count(*) AS n_rows, count(DISTINCT b_id) AS n_buildings,
  avg(CASE WHEN TRY_CAST(right(damage_grade, 1) AS INTEGER) > 3 THEN 1
           WHEN TRY_CAST(right(damage_grade, 1) AS INTEGER) <= 3 THEN 0 END) AS severe_rate
FROM j GROUP BY district_id
"""

DISTRICT_BUILDING_COUNTS_SQL = """
SELECT district_id, count(*) AS n_rows, count(DISTINCT building_id) AS n_buildings FROM id_map GROUP BY district_id
"""

DAMAGE_CLASS_BALANCE_SQL = f"""
WITH e AS ({BUILDING_DATASET_EXTRACT_SQL})
SELECT severe_damage, count(*) AS n, count(*) / sum(count(*)) OVER () AS share FROM e GROUP BY severe_damage
"""

PLINTH_AREA_BOX_BY_DAMAGE_SQL = f"""
WITH e AS ({BUILDING_DATASET_EXTRACT_SQL}),
q AS (SELECT severe_damage, quantile_cont(plinth_area_sq_ft, 0.25) AS q1, quantile_cont(plinth_area_sq_ft, 0.5) AS median,
             quantile_cont(plinth_area_sq_ft, 0.75) AS q3 FROM e GROUP BY severe_damage)
SELECT q.severe_damage, q1, median, q3, q3 - q1 AS iqr,
  min(plinth_area_sq_ft) FILTER (WHERE plinth_area_sq_ft >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
  max(plinth_area_sq_ft) FILTER (WHERE plinth_area_sq_ft <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
  count(*) FILTER (WHERE plinth_area_sq_ft < q1 - 1.5 * (q3 - q1) OR plinth_area_sq_ft > q3 + 1.5 * (q3 - q1))
    AS n_outliers
FROM e JOIN q ON e.severe_damage IS NOT DISTINCT FROM q.severe_damage
GROUP BY q.severe_damage, q1, median, q3
"""

DAMAGE_REASSESSMENT_CONFLICTS_SQL = """
SELECT building_id, count(*) AS n_rows, min(TRY_CAST(right(damage_grade, 1) AS INTEGER)) AS min_grade,
  max(TRY_CAST(right(damage_grade, 1) AS INTEGER)) AS max_grade
FROM building_damage GROUP BY building_id
HAVING min(TRY_CAST(right(damage_grade, 1) AS INTEGER)) < max(TRY_CAST(right(damage_grade, 1) AS INTEGER))
"""

def _levels_sql(source: str) -> str:
    return " UNION ALL ".join(f"SELECT '{c}' AS feature, {c} AS level_text FROM {source}" for c in TEXT_FEATURES)


DAMAGE_UNSEEN_LEVELS_SQL = f"""
WITH e AS ({BUILDING_DATASET_EXTRACT_SQL}),
se AS (SELECT DISTINCT feature, level_text FROM ({_levels_sql("e")})),
te AS ({_levels_sql("building_test_features")})
SELECT feature, level_text, count(*) AS n_rows FROM te
WHERE NOT EXISTS (SELECT 1 FROM se WHERE se.feature = te.feature AND se.level_text IS NOT DISTINCT FROM te.level_text)
GROUP BY feature, level_text
"""

BUILDING_JOIN_LOSSES_SQL = """
WITH m AS (SELECT DISTINCT district_id, building_id FROM id_map),
f AS (SELECT district_id, building_id IN (SELECT building_id FROM building_structure) AS s,
        building_id IN (SELECT building_id FROM building_damage) AS d FROM m)
SELECT district_id, count(*) AS n_buildings, count(*) FILTER (WHERE NOT s) AS n_no_structure,
  count(*) FILTER (WHERE NOT d) AS n_no_damage, count(*) FILTER (WHERE NOT s AND NOT d) AS n_neither,
  count(*) FILTER (WHERE s AND d) AS n_complete
FROM f GROUP BY district_id
"""
