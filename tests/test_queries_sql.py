"""Each query that has a DuckDB statement of its result equals DuckDB's answer on the same tables."""

import os

import pytest

from conftest import duck, rows_equal
from quarry.plans import air_quality as A
from quarry.plans import brazil as BR
from quarry.plans import buildings as B
from quarry.plans import candidates as C
from quarry.plans import comparables as CP
from quarry.plans import inventory as I
from quarry.plans import mexico as M
from quarry.plans import site_neighbours as SN

CASES = [
    (A.readings_site_counts, A.READINGS_SITE_COUNTS_SQL),
    (A.readings_site_measurements, A.READINGS_SITE_MEASUREMENTS_SQL),
    (A.site_daily_summary, A.SITE_DAILY_SUMMARY_SQL),
    (A.site_spike_share, A.SITE_SPIKE_SHARE_SQL),
    (A.readings_resent_report, A.READINGS_RESENT_REPORT_SQL),
    (A.readings_ingest, A.READINGS_INGEST_SQL),
    (A.pm25_hourly_series, A.PM25_HOURLY_SERIES_SQL),
    (A.pm25_train_test_split, A.PM25_TRAIN_TEST_SPLIT_SQL),
    (A.pm25_baseline_mae, A.PM25_BASELINE_MAE_SQL),
    (A.pm25_rolling_mean, A.PM25_ROLLING_MEAN_SQL),
    (A.pm25_acf, A.PM25_ACF_SQL),
    (A.readings_hourly_all_sites, A.READINGS_HOURLY_ALL_SITES_SQL),
    (A.site_particle_alignment, A.SITE_PARTICLE_ALIGNMENT_SQL),
    (A.site_sensor_gaps, A.SITE_SENSOR_GAPS_SQL),
    (BR.brazil_listings_harmonize, BR.BRAZIL_HARMONIZED_SQL),
    (BR.brazil_price_by_region, BR.BRAZIL_PRICE_BY_REGION_SQL),
    (BR.brazil_state_price_stats, BR.BRAZIL_STATE_PRICE_STATS_SQL),
    (BR.brazil_describe, BR.BRAZIL_DESCRIBE_SQL),
    (BR.brazil_price_histogram, BR.BRAZIL_PRICE_HISTOGRAM_SQL),
    (BR.brazil_area_box_stats, BR.BRAZIL_AREA_BOX_STATS_SQL),
    (BR.brazil_geo_grid, BR.BRAZIL_GEO_GRID_SQL),
    (BR.brazil_state_scatter, BR.BRAZIL_STATE_SCATTER_SQL),
    (BR.brazil_housing_summary, BR.BRAZIL_HOUSING_SUMMARY_SQL),
    (B.building_dataset_extract, B.BUILDING_DATASET_EXTRACT_SQL),
    (B.roof_type_severe_rate, B.ROOF_TYPE_SEVERE_RATE_SQL),
    (B.district_severe_rates, B.DISTRICT_SEVERE_RATES_SQL),
    (B.district_building_counts, B.DISTRICT_BUILDING_COUNTS_SQL),
    (B.damage_class_balance, B.DAMAGE_CLASS_BALANCE_SQL),
    (B.plinth_area_box_by_damage, B.PLINTH_AREA_BOX_BY_DAMAGE_SQL),
    (B.damage_reassessment_conflicts, B.DAMAGE_REASSESSMENT_CONFLICTS_SQL),
    (C.candidate_null_profile, C.CANDIDATE_NULL_PROFILE_SQL),
    (C.candidate_null_rows, C.CANDIDATE_NULL_ROWS_SQL),
    (C.candidate_company_size_shares, C.CANDIDATE_COMPANY_SIZE_SHARES_SQL),
    (C.candidate_job_change_by_level, C.CANDIDATE_JOB_CHANGE_BY_LEVEL_SQL),
    (C.candidate_ordinal_ranks, C.CANDIDATE_ORDINAL_RANKS_SQL),
    (C.candidates_ingest, C.CANDIDATES_INGEST_SQL),
    (C.candidate_training_hours, C.CANDIDATE_TRAINING_HOURS_SQL),
    (C.candidate_city_codes, C.CANDIDATE_CITY_CODES_SQL),
    (I.dataset_shape_report, I.DATASET_SHAPE_REPORT_SQL),
    (M.mexico_listings_wrangle, M.MEXICO_LISTINGS_WRANGLE_SQL),
    (M.mexico_area_quantiles, M.MEXICO_AREA_QUANTILES_SQL),
    (M.mexico_sparse_columns, M.MEXICO_SPARSE_COLUMNS_SQL),
    (M.mexico_baseline_mae, M.MEXICO_BASELINE_MAE_SQL),
    (M.mexico_price_histogram, M.MEXICO_PRICE_HISTOGRAM_SQL),
    (M.mexico_borough_price_stats, M.MEXICO_BOROUGH_PRICE_STATS_SQL),
    (M.mexico_unseen_boroughs, M.MEXICO_UNSEEN_BOROUGHS_SQL),
    (M.mexico_price_by_area, M.MEXICO_PRICE_BY_AREA_SQL),
    (M.mexico_price_by_location, M.MEXICO_PRICE_BY_LOCATION_SQL),
    (SN.site_neighbour_check, SN.SITE_NEIGHBOUR_CHECK_SQL),
    (CP.mexico_comparable_prices, CP.MEXICO_COMPARABLE_PRICES_SQL),
    (B.building_join_losses, B.BUILDING_JOIN_LOSSES_SQL),
    (B.damage_unseen_levels, B.DAMAGE_UNSEEN_LEVELS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_equals_sql(spark, data_root, folder, query, sql):
    data_dir = os.path.join(data_root, folder)
    got = query(spark, data_dir).collect()
    want = duck(data_dir).execute(sql).fetchall()
    assert rows_equal(got, want)
