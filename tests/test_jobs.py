"""The end-to-end jobs write every table they promise."""

import os
import tempfile

import pytest

from quarry.plans import air_quality, brazil, buildings, candidates, mexico

JOBS = [
    (candidates.run_candidate_shortlist, ["null_profile_raw", "candidates_clean", "null_profile_clean", "shortlist"]),
    (candidates.run_candidate_ingest, ["quarantine", "candidates"]),
    (brazil.run_brazil_housing_summary, ["listings_harmonized", "describe", "price_by_region", "price_histogram",
                                         "area_box_stats", "housing_summary"]),
    (mexico.run_mexico_price_model, ["training_table", "price_model", "coefficients", "predictions"]),
    (air_quality.run_air_quality_forecast, ["hourly_series", "rolling_mean", "acf", "pacf", "order_sweep",
                                            "in_sample", "residual_histogram", "residual_acf", "walk_forward"]),
    (air_quality.run_readings_ingest, ["quarantine", "readings"]),
    (air_quality.run_site_series_walk_forward, ["walk_forward", "test_errors"]),
    (buildings.run_damage_classifier, ["building_extract", "class_balance", "roof_type_severe_rate",
                                       "tree_validation_curve", "tree_model", "tree_codes", "tree_importance", "predictions"]),
]


@pytest.mark.parametrize("job,tables", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_writes_its_tables(spark, data_root, job, tables):
    out = tempfile.mkdtemp(prefix="job-")
    result = job(spark, os.path.join(data_root, "sf0.01"), out)
    assert isinstance(result, dict) and result
    for t in tables:
        assert os.path.isdir(os.path.join(out, t)), t


def test_rerun_leaves_the_same_readings(spark, data_root):
    out = tempfile.mkdtemp(prefix="ingest-")
    src = os.path.join(data_root, "sf0.001")
    air_quality.run_readings_ingest(spark, src, out)
    first = sorted(spark.read.parquet(os.path.join(out, "readings")).collect())
    air_quality.run_readings_ingest(spark, src, out)
    assert sorted(spark.read.parquet(os.path.join(out, "readings")).collect()) == first
