"""Job candidates: profiling, cleaning, imputation, ordered levels and the shortlist.

The shortlist keeps candidates with ten or more years of experience at firms of
1000 or more staff and ranks them by five ordered attributes.  Ordered attributes
are compared through their level rank, never as text.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import half_precision, keep_digits, level_rank, map_values, ordered_label, strip_space
from quarry.models.tabular import fit_logistic
from quarry.operators.missing import commonest, fill_constant, fill_proportional, fill_where, null_rows
from quarry.operators.relational import column_stats, nominal_levels
from quarry.operators.stats import null_profile, value_counts_of, value_shares
from quarry.session import cut_lineage
from quarry.sources import read_table

# Ordered levels of the five ranked attributes, lowest first.
EDUCATION_LEVELS = ["Primary School", "High School", "Graduate", "Masters", "Phd"]
ENROLLMENT_LEVELS = ["no_enrollment", "Part time course", "Full time course"]
EXPERIENCE_LEVELS = [str(i) for i in range(1, 21)] + [">20"]
COMPANY_SIZE_LEVELS = ["<10", "10-49", "50-99", "100-499", "500-999", "1000-4999", "5000-9999", "10000+"]
LAST_NEW_JOB_LEVELS = ["1", "2", "3", "4", ">4"]

RANKED = [
    ("education_level", EDUCATION_LEVELS, "education_rank"),
    ("enrolled_university", ENROLLMENT_LEVELS, "enrollment_rank"),
    ("experience", EXPERIENCE_LEVELS, "experience_rank"),
    ("company_size", COMPANY_SIZE_LEVELS, "company_size_rank"),
    ("last_new_job", LAST_NEW_JOB_LEVELS, "last_new_job_rank"),
]

# Text of the relevant-experience answers and the boolean each one means.
RELEVANT_EXPERIENCE = {"Has relevant experience": True, "No relevant experience": False}

REQUIRED = ["gender", "enrolled_university", "education_level", "experience", "last_new_job"]
IMPUTE_SEED = 81
FOLDS = 5
CHANGE_NUMBERS = ["city_development_index", "training_hours"]
CHANGE_TEXTS = ["gender", "relevant_experience", "enrolled_university", "education_level", "major_discipline",
                "experience", "company_type", "last_new_job"]
#: Largest id that fits the short integer type of the cleaned table.
MAX_SHORT_ID = 2**31 - 1
MIN_EXPERIENCE = "10"
MIN_COMPANY_SIZE = "1000-4999"

CLEAN_COLUMNS = [
    "student_id", "city", "city_development_index", "gender", "relevant_experience",
    "enrolled_university", "education_level", "major_discipline", "experience", "company_size",
    "company_type", "last_new_job", "training_hours", "job_change",
]


def candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "candidates")


def candidate_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, non-null count, null share (4 places) and any-null flag per raw column."""
    return null_profile(candidates(spark, data_dir))


def candidate_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records lacking gender or last new job, every occurrence listed."""
    return null_rows(candidates(spark, data_dir), ["gender", "last_new_job"]).select(
        "student_id", "gender", "last_new_job")


def candidate_company_size_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each stated company size (exact text)."""
    return value_shares(candidates(spark, data_dir), "company_size")


def candidate_job_change_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job-change rate per education level, with the level's rank."""
    df = candidates(spark, data_dir).where(F.col("education_level").isNotNull())
    agg = df.groupBy("education_level").agg(
        F.count(F.lit(1)).alias("n"), F.avg("job_change").alias("job_change_rate"))
    return agg.select("education_level", level_rank("education_level", EDUCATION_LEVELS).alias("level_rank"),
                      "n", "job_change_rate")


def rank_columns(df: DataFrame) -> dict[str, F.Column]:
    """Rank expressions of the five ordered attributes (experience and last job trimmed)."""
    out = {}
    for col, levels, name in RANKED:
        value = strip_space(col) if col in ("experience", "last_new_job") else F.col(col)
        out[name] = level_rank(value, levels)
    return out


def candidate_ordinal_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rank of each record's five ordered attributes."""
    df = candidates(spark, data_dir)
    ranks = rank_columns(df)
    return df.select("student_id", *[ranks[n].alias(n) for _, _, n in RANKED])


def clean_candidates(raw: DataFrame, seed: int = IMPUTE_SEED) -> DataFrame:
    """Impute, normalise and type the candidate export (no row filter beyond rule 1).

    1. drop rows missing any of gender, enrolled_university, education_level,
       experience or last_new_job;
    2. a missing company_type becomes 'Missing';
    3. a missing company_size becomes '0' where experience is '0';
    4. other missing company sizes are drawn, seeded, from the shares of the stated
       sizes at this point (each row's draw is a hash of the seed and the row, so it
       does not depend on partitioning);
    5. a missing major_discipline takes the commonest value (smallest text on a tie);
    6. job_change becomes a boolean; 7. relevant_experience, stripped, maps to a
       boolean; 8. city keeps its digits; 9. 'never'/'Never' last jobs become '0' and
       experience and last_new_job are stripped; 10. city_development_index is rounded
       to half precision; 11. ordered attributes outside their levels become null.

    ``student_id`` is an int if all ids of the export fit one, else a bigint: no id is lost.
    """
    df = raw.dropna(subset=REQUIRED)
    df = fill_constant(df, "company_type", "Missing")
    df = fill_where(df, "company_size", F.col("experience") == "0", "0")
    # The size shares (after rule 3) and the discipline counts come from one pass;
    # rules 2 to 4 do not change major_discipline, so its mode is the same at rule 5.
    counts = cut_lineage(value_counts_of(df, ["company_size", "major_discipline"]))
    df = fill_proportional(df, "company_size", seed, key_columns=raw.columns, counts=counts.where("column_name = 'company_size'"))
    discipline = commonest(counts.where("column_name = 'major_discipline'"))
    if discipline is not None:
        df = fill_constant(df, "major_discipline", discipline)
    df = df.withColumn("job_change", (F.col("job_change") != 0))
    df = df.withColumn("relevant_experience", map_values(strip_space("relevant_experience"), RELEVANT_EXPERIENCE))
    df = df.withColumn("city", keep_digits("city"))
    df = df.withColumn("last_new_job", strip_space(
        F.when(F.col("last_new_job").isin("never", "Never"), F.lit("0")).otherwise(F.col("last_new_job"))))
    df = df.withColumn("experience", strip_space("experience"))
    df = df.withColumn("city_development_index", half_precision("city_development_index"))
    df = df.withColumns({col: ordered_label(col, levels) for col, levels, _ in RANKED})
    df = df.withColumn("training_hours", F.col("training_hours").cast("int"))
    if raw.where(~F.col("student_id").between(-MAX_SHORT_ID - 1, MAX_SHORT_ID)).isEmpty():
        df = df.withColumn("student_id", F.col("student_id").cast("int"))
    return df.select(*CLEAN_COLUMNS)


def candidate_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned candidate table, before any filter."""
    return clean_candidates(candidates(spark, data_dir))


def shortlist(clean: DataFrame) -> DataFrame:
    """Keep experienced candidates at large firms and rank them by the five levels.

    ``sort_rank`` is 1 plus the number of kept rows that sort strictly before the row
    (ranks descending, nulls last), so ties share a rank.  Rows are first counted per
    distinct rank tuple (at most the product of the level counts, 12,600), the tuples
    are ranked, and the small tuple table is joined back: no global sort of all rows.
    Only the kept rows are materialised for that.
    """
    ranks = {n: level_rank(c, lv) for c, lv, n in RANKED}
    exp_min = EXPERIENCE_LEVELS.index(MIN_EXPERIENCE) + 1
    size_min = COMPANY_SIZE_LEVELS.index(MIN_COMPANY_SIZE) + 1
    kept = cut_lineage(clean.withColumns(ranks).where(
        (F.col("experience_rank") >= exp_min) & (F.col("company_size_rank") >= size_min)))
    names = [n for _, _, n in RANKED]
    tuples = kept.groupBy(*names).agg(F.count(F.lit(1)).alias("_n"))
    order = [F.col(n).desc_nulls_last() for n in names]
    before = F.sum("_n").over(Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1))
    ranked = tuples.withColumn("sort_rank", (F.coalesce(before, F.lit(0)) + 1).cast("bigint")).drop("_n")
    cond = [kept[n].eqNullSafe(ranked[n]) for n in names]
    joined = kept.join(F.broadcast(ranked), cond).select(kept["*"], ranked["sort_rank"])
    return joined.select(*CLEAN_COLUMNS, "sort_rank")


def candidate_shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned candidates with 10+ years at firms of 1000+ staff, with their sort rank."""
    return shortlist(candidate_clean(spark, data_dir))


def job_change_probabilities(clean: DataFrame, folds: int = FOLDS) -> DataFrame:
    """How likely each cleaned candidate is to seek a job change, by a model that has not seen the candidate.

    A candidate's fold is the remainder of its id, so copies share one.  Each fold is scored
    by a logistic regression fitted on the others; where those hold one answer only, that is
    the probability, and where they are empty it is null.  A missing number counts as 0 and
    a missing text is a level of its own.  Candidates without an id or an answer train no
    model; without an id they get no probability either.
    """
    rows = cut_lineage(clean.select(
        "student_id", F.pmod("student_id", F.lit(folds)).cast("int").alias("fold"),
        F.col("job_change").cast("int").alias("job_change"),
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in CHANGE_NUMBERS],
        *[F.col(c).cast("string").alias(c) for c in CHANGE_TEXTS]))
    answers = rows.where("fold is not null and job_change is not null")
    known = answers.select("fold", "job_change").distinct().collect()
    scored = [rows.where("fold is null").withColumn("probability", F.lit(None).cast("double"))]
    for fold in range(folds):
        classes = {row.job_change for row in known if row.fold != fold}
        own = rows.where(F.col("fold") == fold)
        if len(classes) == 2:
            model = fit_logistic(answers.where(F.col("fold") != fold), CHANGE_TEXTS, CHANGE_NUMBERS, "job_change")
            own = model.transform(own.withColumnRenamed("job_change", "answer")).withColumnRenamed("answer", "job_change")
            scored.append(own.withColumn("probability", vector_to_array("probability")[1]))
        else:
            only = float(classes.pop()) if classes else None
            scored.append(own.withColumn("probability", F.lit(only).cast("double")))
    columns = [F.col("student_id").cast("long").alias("student_id"), "fold", "job_change", "probability"]
    return reduce(DataFrame.unionAll, [part.select(*columns) for part in scored])


def candidate_job_change_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each candidate's probability of seeking a job change, from a model fitted on other candidates."""
    return job_change_probabilities(candidate_clean(spark, data_dir))


def run_job_change_model(spark: SparkSession, input_dir: str, output_dir: str) -> dict:
    """Write the scored candidates as a table."""
    path = os.path.join(output_dir, "job_change_probabilities")
    candidate_job_change_model(spark, input_dir).write.mode("overwrite").parquet(path)
    return {"candidates": spark.read.parquet(path).count()}


def candidate_training_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, commonest and largest number of training hours."""
    return column_stats(candidates(spark, data_dir), "training_hours")


def candidate_city_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every city with its code: its place, from 0, in the alphabetical list."""
    return nominal_levels(candidates(spark, data_dir), "city")


def validate_candidates(raw: DataFrame) -> DataFrame:
    """Attach ``reject_reason`` (null for a valid record) to every raw record."""
    reason = (
        F.when(F.col("student_id").isNull(), F.lit("missing student_id"))
        .when(F.col("city").isNull(), F.lit("missing city"))
        .when(F.col("training_hours").isNull(), F.lit("missing training_hours"))
        .when(F.col("training_hours") < 1, F.lit("training_hours below 1"))
        .when(F.col("job_change").isNull() | ~F.col("job_change").isin(0.0, 1.0), F.lit("job_change not 0 or 1"))
    )
    return raw.withColumn("reject_reason", reason)


def candidates_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid candidate records read with the declared schema, exact repeats collapsed."""
    checked = validate_candidates(candidates(spark, data_dir))
    return checked.where(F.col("reject_reason").isNull()).drop("reject_reason").distinct()


def run_candidate_ingest(spark: SparkSession, input_dir: str, output_dir: str) -> dict:
    """Write the loaded table and the quarantine of invalid records (with reasons)."""
    checked = validate_candidates(candidates(spark, input_dir))
    checked.where(F.col("reject_reason").isNotNull()).write.mode("overwrite").parquet(
        os.path.join(output_dir, "quarantine"))
    loaded = checked.where(F.col("reject_reason").isNull()).drop("reject_reason").distinct()
    loaded.write.mode("overwrite").parquet(os.path.join(output_dir, "candidates"))
    return {"loaded": spark.read.parquet(os.path.join(output_dir, "candidates")).count()}


def run_candidate_shortlist(spark: SparkSession, input_dir: str, output_dir: str, seed: int = IMPUTE_SEED) -> dict:
    """End-to-end shortlist job.

    Writes the null profile before and after cleaning, the cleaned table and the
    shortlist below ``output_dir``; returns row counts.
    """
    raw = candidates(spark, input_dir)
    null_profile(raw).write.mode("overwrite").parquet(os.path.join(output_dir, "null_profile_raw"))
    clean = clean_candidates(raw, seed)
    clean.write.mode("overwrite").parquet(os.path.join(output_dir, "candidates_clean"))
    clean = spark.read.parquet(os.path.join(output_dir, "candidates_clean"))
    null_profile(clean).write.mode("overwrite").parquet(os.path.join(output_dir, "null_profile_clean"))
    shortlist(clean).write.mode("overwrite").parquet(os.path.join(output_dir, "shortlist"))
    return {"clean_rows": clean.count(),
            "shortlist_rows": spark.read.parquet(os.path.join(output_dir, "shortlist")).count()}


def _sql_list(values: list[str]) -> str:
    return "[" + ", ".join("'" + v.replace("'", "''") + "'" for v in values) + "]"


_TYPES = {"student_id": "bigint", "city_development_index": "double", "training_hours": "bigint",
          "job_change": "double"}

CANDIDATE_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{_TYPES.get(c, 'string')}' AS data_type, count({c}) AS non_null, "
    f"round(CAST(count(*) - count({c}) AS DOUBLE) / count(*), 4) AS null_share, "
    f"count(*) > count({c}) AS has_null FROM candidates"
    for c in CLEAN_COLUMNS
)

CANDIDATE_NULL_ROWS_SQL = """
SELECT student_id, gender, last_new_job FROM candidates
WHERE gender IS NULL OR last_new_job IS NULL
"""

CANDIDATE_COMPANY_SIZE_SHARES_SQL = """
SELECT company_size, count(*) AS n, count(*) / sum(count(*)) OVER () AS share
FROM candidates WHERE company_size IS NOT NULL GROUP BY company_size
"""

CANDIDATE_JOB_CHANGE_BY_LEVEL_SQL = f"""
SELECT education_level,
       CAST(nullif(list_position({_sql_list(EDUCATION_LEVELS)}, education_level), 0) AS INTEGER) AS level_rank,
       count(*) AS n, avg(job_change) AS job_change_rate
FROM candidates WHERE education_level IS NOT NULL GROUP BY education_level
"""

CANDIDATE_ORDINAL_RANKS_SQL = f"""
SELECT student_id,
  CAST(list_position({_sql_list(EDUCATION_LEVELS)}, education_level) AS INTEGER) AS education_rank,
  CAST(list_position({_sql_list(ENROLLMENT_LEVELS)}, enrolled_university) AS INTEGER) AS enrollment_rank,
  CAST(list_position({_sql_list(EXPERIENCE_LEVELS)}, regexp_replace(experience, '^\\s+|\\s+$', '', 'g'))
       AS INTEGER) AS experience_rank,
  CAST(list_position({_sql_list(COMPANY_SIZE_LEVELS)}, company_size) AS INTEGER) AS company_size_rank,
  CAST(list_position({_sql_list(LAST_NEW_JOB_LEVELS)}, regexp_replace(last_new_job, '^\\s+|\\s+$', '', 'g'))
       AS INTEGER) AS last_new_job_rank
FROM candidates
"""

CANDIDATES_INGEST_SQL = """
SELECT DISTINCT * FROM candidates
WHERE student_id IS NOT NULL AND city IS NOT NULL AND training_hours IS NOT NULL AND training_hours >= 1
  AND job_change IN (0, 1)
"""

CANDIDATE_TRAINING_HOURS_SQL = """
SELECT avg(training_hours) AS mean, max(training_hours) AS max,
  (SELECT training_hours FROM candidates WHERE training_hours IS NOT NULL
   GROUP BY training_hours ORDER BY count(*) DESC, training_hours LIMIT 1) AS mode
FROM candidates
"""

CANDIDATE_CITY_CODES_SQL = """
SELECT city, row_number() OVER (ORDER BY city) - 1 AS code
FROM (SELECT DISTINCT city FROM candidates WHERE city IS NOT NULL)
"""
