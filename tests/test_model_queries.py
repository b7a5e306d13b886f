"""Autoregression queries: orders beyond the sweep, missing sites, and residuals checked with NumPy."""

import os
import tempfile

import numpy as np
import pytest

from quarry.plans import air_quality as A
from quarry.plans import mexico as M
from quarry.sources.tables import AIR_READINGS


@pytest.fixture(scope="module")
def training(spark, sf001):
    rows = A.pm25_train_test_split(spark, sf001).where("split = 'train'").orderBy("hour_local").collect()
    return np.array([r.pm25 for r in rows])


def design(y, p):
    return np.column_stack([np.ones(len(y) - p)] + [y[p - i: len(y) - i] for i in range(1, p + 1)])


def test_any_order_can_be_fitted(spark, sf001, training):
    got = {r.term: r.coefficient for r in A.pm25_ar_fit(spark, sf001, 40).collect()}
    want = np.linalg.lstsq(design(training, 40), training[40:], rcond=None)[0]
    assert np.allclose([got["const"], *[got[f"lag_{i}"] for i in range(1, 41)]], want, rtol=1e-6, atol=1e-8)


def test_residual_queries(spark, sf001, training):
    x = design(training, 3)
    residual = training[3:] - x @ np.linalg.lstsq(x, training[3:], rcond=None)[0]
    bins = A.pm25_residual_histogram(spark, sf001, 3).orderBy("bin").collect()
    counts, edges = np.histogram(residual, 10)
    assert [r.n for r in bins] == counts.tolist() and np.allclose([r.lower for r in bins], edges[:-1])
    d = residual - residual.mean()
    for r in A.pm25_residual_acf(spark, sf001, 3).collect():
        assert r.acf == pytest.approx((d[r.lag_hours:] @ d[:len(d) - r.lag_hours]) / (d @ d), abs=1e-9)
        assert r.lag_hours == 0 or r.band > 0


def test_forecast_lines_hold_both_series(spark, sf001):
    lines = {(r.series, r.hour_local): r.pm25 for r in A.pm25_forecast_lines(spark, sf001).collect()}
    walk = A.pm25_walk_forward(spark, sf001).collect()
    assert lines == {("y_test", r.hour_local): r.actual for r in walk} | {("y_pred_wfv", r.hour_local): r.forecast for r in walk}


def test_no_readings(spark):
    folder = tempfile.mkdtemp(prefix="empty-")
    spark.createDataFrame([], AIR_READINGS).write.parquet(os.path.join(folder, "air_readings.parquet"))
    for query in (A.pm25_ar_fit, A.pm25_ar_in_sample, A.pm25_ar_forecast_next, A.pm25_ar_order_sweep):
        assert query(spark, folder).collect() == []
    result = A.run_air_quality_forecast(spark, folder, os.path.join(folder, "out"))
    assert result == {"best_p": None, "test_mae": None}
    assert spark.read.parquet(os.path.join(folder, "out", "walk_forward")).count() == 0


@pytest.fixture(scope="module")
def site_series(spark, sf001):
    rows = A.particle_series(spark, sf001).toPandas().sort_values("hour_local")
    return {key: part for key, part in rows.groupby(["site", "measurement"])}


def test_order_sweep_of_every_site(spark, sf001, site_series):
    got = {(r.site, r.measurement, r.p): r for r in A.site_series_ar_sweep(spark, sf001).collect()}
    assert set(got) == {(*key, p) for key in site_series for p in range(1, 31)}
    for key, part in list(site_series.items())[:6]:
        y = part.loc[part["split"] == "train", "hourly_value"].to_numpy()
        for p in (1, 2, 17, 30):
            r = got[*key, p]
            assert r.n_obs == max(0, len(y) - p)
            if r.n_obs < p + 1:
                assert r.mae is None
                continue
            x = design(y, p)
            assert r.mae == pytest.approx(np.abs(y[p:] - x @ np.linalg.lstsq(x, y[p:], rcond=None)[0]).mean(), rel=1e-6, abs=1e-7)
        errors = {p: got[*key, p].mae for p in range(1, 31) if got[*key, p].mae is not None}
        best = [p for p in range(1, 31) if got[*key, p].is_best]
        assert best == ([min(errors, key=lambda p: (errors[p], p))] if errors else [])


def test_autocorrelation_of_every_site(spark, sf001, site_series):
    got = A.site_series_acf(spark, sf001).toPandas()
    assert set(zip(got["site"], got["measurement"])) == set(site_series)
    for key, part in list(site_series.items())[:6]:
        d = part["hourly_value"].to_numpy() - part["hourly_value"].mean()
        own = got[(got["site"] == key[0]) & (got["measurement"] == key[1])]
        for lag, acf in zip(own["lag_hours"], own["acf"]):
            if d @ d > 1e-9:
                assert acf == pytest.approx(d[lag:] @ d[:len(d) - lag] / (d @ d), abs=1e-9)


def test_approximate_area_percentiles(spark, sf001):
    filtered = M.filtered_rows(M.listings(spark, sf001)).select("source_file", "surface_covered_in_m2").toPandas()
    rows = M.mexico_area_quantiles_approx(spark, sf001, accuracy=100).collect()
    assert {r.source_file for r in rows} == set(filtered["source_file"])
    for r in rows:
        own = filtered.loc[filtered["source_file"] == r.source_file, "surface_covered_in_m2"]
        area = own.dropna()
        assert r.n_rows == len(own)
        for value, share in ((r.q10, 0.1), (r.q90, 0.9)):
            assert (area < value).mean() <= share + 0.02 and (area <= value).mean() >= share - 0.02
