"""Registered queries without a DuckDB statement, checked against brute force on the sf0.01 tables."""

import math
import os

import numpy as np
import pytest

from quarry.plans import air_quality as A
from quarry.plans import brazil as BR
from quarry.plans import buildings as B
from quarry.plans import candidates as C
from quarry.plans import mexico as M


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def pm25(spark, sf):
    return np.array([r.pm25 for r in A.pm25_hourly_series(spark, sf).orderBy("hour_local").collect()])


def _lstsq(y, p):
    x = np.column_stack([np.ones(len(y) - p)] + [y[p - i: len(y) - i] for i in range(1, p + 1)])
    coef = np.linalg.lstsq(x, y[p:], rcond=None)[0]
    return coef, x @ coef


def test_order_sweep_fit_and_forecast(spark, sf, pm25):
    m = int(math.floor(0.9 * len(pm25)))
    train = pm25[:m]
    maes = {p: float(np.mean(np.abs(train[p:] - _lstsq(train, p)[1]))) for p in range(1, 31)}
    best = min(maes, key=lambda p: (maes[p], p))
    sweep = {r.p: r for r in A.pm25_ar_order_sweep(spark, sf).collect()}
    assert all(math.isclose(sweep[p].mae, maes[p], rel_tol=1e-9) for p in maes)
    assert [p for p, r in sweep.items() if r.is_best] == [best]
    coef = _lstsq(train, best)[0]
    fit = {r.term: r.coefficient for r in A.pm25_ar_fit(spark, sf).collect()}
    assert math.isclose(fit["const"], coef[0], rel_tol=1e-8) and len(fit) == best + 1
    nxt = A.pm25_ar_forecast_next(spark, sf).first()
    want = coef[0] + sum(coef[i] * train[m - i] for i in range(1, best + 1))
    assert math.isclose(nxt.forecast, want, rel_tol=1e-9)
    resid = [r.residual for r in A.pm25_ar_in_sample(spark, sf).collect()]
    assert len(resid) == m - best and abs(sum(resid)) < 1e-6


def test_walk_forward_and_headline(spark, sf, pm25):
    n = len(pm25)
    m = int(math.floor(0.9 * n))
    wf = A.pm25_walk_forward(spark, sf).orderBy("hour_local").collect()
    assert len(wf) == n - m
    for k in (0, len(wf) // 2, len(wf) - 1):
        coef, _ = _lstsq(pm25[: m + k], 26)
        want = coef[0] + sum(coef[i] * pm25[m + k - i] for i in range(1, 27))
        assert math.isclose(wf[k].forecast, want, rel_tol=1e-8)
    head = A.air_quality_forecast(spark, sf).first()
    assert (head.n_hours, head.n_train, head.n_test) == (n, m, n - m)
    assert math.isclose(head.test_mae, float(np.mean([abs(r.actual - r.forecast) for r in wf])), rel_tol=1e-12)
    assert head.test_mae < head.baseline_mae


def test_pacf_against_yule_walker(spark, sf, pm25):
    n = len(pm25)
    d = pm25 - pm25.mean()
    r = np.array([np.sum(d[k:] * d[: n - k]) for k in range(40)]) / np.sum(d * d)
    got = {x.lag_hours: x.pacf for x in A.pm25_pacf(spark, sf).collect()}
    assert max(got) == min(int(math.floor(10 * math.log10(n))), n // 2 - 1)
    for k in (1, 2, 5, 10):
        mat = np.array([[r[abs(i - j)] for j in range(k)] for i in range(k)])
        assert math.isclose(got[k], np.linalg.solve(mat, r[1: k + 1])[-1], rel_tol=1e-8, abs_tol=1e-12)


def test_damage_split_models_and_predictions(spark, sf):
    split = B.damage_train_val_split(spark, sf).collect()
    n_val = sum(r.split == "val" for r in split)
    assert n_val == math.ceil(0.2 * len(split))
    assert sorted(split) == sorted(B.damage_train_val_split(spark, sf).collect())
    base = B.damage_baseline_accuracy(spark, sf).first()
    curve = B.damage_tree_validation_curve(spark, sf).orderBy("depth").collect()
    assert [r.depth for r in curve] == list(range(1, 16))
    assert all(a.train_accuracy <= b.train_accuracy + 1e-12 for a, b in zip(curve, curve[1:]))
    assert curve[9].val_accuracy >= base.baseline_accuracy
    choice = B.damage_tree_depth_choice(spark, sf).first()
    assert choice.val_accuracy == max(r.val_accuracy for r in curve)
    assert choice.depth == min(r.depth for r in curve if r.val_accuracy == choice.val_accuracy)
    imp = B.damage_tree_importance(spark, sf).collect()
    assert len(imp) == 11 and math.isclose(sum(r.importance for r in imp), 1.0)
    preds = B.damage_classifier(spark, sf).collect()
    assert len(preds) == 400 and {r.severe_damage_pred for r in preds} <= {0, 1}
    codes = B.damage_ordinal_codes(spark, sf).collect()
    per_feature = {}
    for r in codes:
        per_feature.setdefault(r.feature, []).append(r.code)
    assert all(sorted(v) == list(range(1, len(v) + 1)) for v in per_feature.values())
    lr = B.damage_logistic_accuracy(spark, sf).first()
    assert lr.val_accuracy > base.baseline_accuracy


def test_ridge_queries_match_closed_form(spark, sf):
    rows = M.mexico_listings_wrangle(spark, sf).collect()
    y = np.array([r.price_aprox_usd for r in rows])
    cols = [np.array([np.nan if getattr(r, c) is None else getattr(r, c) for r in rows], dtype=float)
            for c in ("surface_covered_in_m2", "lat", "lon")]
    cols = [np.where(np.isnan(c), np.nanmean(c), c) for c in cols]
    boroughs = sorted({r.borough for r in rows if r.borough is not None})
    x = np.column_stack(cols + [np.array([r.borough == b for r in rows], dtype=float) for b in boroughs])
    xc = x - x.mean(axis=0)
    coef = np.linalg.solve(xc.T @ xc + np.eye(x.shape[1]), xc.T @ (y - y.mean()))
    names = ["surface_covered_in_m2", "lat", "lon"] + [f"borough_{b}" for b in boroughs]
    got = {r.feature: r.coefficient for r in M.mexico_ridge_coefficients(spark, sf).collect()}
    for name, value in zip(names, coef):
        assert math.isclose(got[name], value, rel_tol=1e-5, abs_tol=1e-3)
    fit = M.mexico_training_fit(spark, sf).collect()
    base = M.mexico_baseline_mae(spark, sf).first()
    assert np.mean([r.abs_error for r in fit]) < base.baseline_mae
    assert M.mexico_apartment_price_model(spark, sf).count() == 200


def test_approx_quantiles_within_rank_error(spark, sf):
    exact = {r.column_name: r for r in BR.brazil_describe(spark, sf).collect()}
    approx = {r.column_name: r for r in BR.brazil_describe_approx(spark, sf).collect()}
    values = {c: sorted(getattr(r, c) for r in BR.brazil_listings_harmonize(spark, sf).collect())
              for c in ("area_m2", "price_usd")}
    for c, vals in values.items():
        n = len(vals)
        for q, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            v = getattr(approx[c], name)
            assert v in vals
            ranks = [i for i, x in enumerate(vals) if x == v]
            assert min(abs(i - q * n) for i in ranks) <= 0.01 * n + 1
        assert approx[c].n_values == exact[c].n_values


def test_candidate_clean_shares_and_shortlist(spark, sf):
    clean = C.candidate_clean(spark, sf).collect()
    assert all(r.gender is not None for r in clean)
    short = C.candidate_shortlist(spark, sf).collect()
    assert all(int(r.experience.replace(">", "")) >= 10 for r in short)
    ranks = sorted(r.sort_rank for r in short)
    assert ranks[0] == 1 and ranks[-1] <= len(short)


def test_multi_step_errors_against_iterated_refits(spark, sf, pm25):
    got = {r.horizon: r for r in A.pm25_multi_step_forecast_mae(spark, sf, horizons=3).collect()}
    n = len(pm25)
    m = int(math.floor(0.9 * n))
    errs = {1: [], 2: [], 3: []}
    for t in range(m, n):
        coef, _ = _lstsq(pm25[:t], 26)
        hist = list(pm25[:t])
        for h in (1, 2, 3):
            if t + h - 1 >= n:
                break
            pred = coef[0] + sum(coef[i] * hist[-i] for i in range(1, 27))
            errs[h].append(abs(pm25[t + h - 1] - pred))
            hist.append(pred)
    for h in (1, 2, 3):
        assert got[h].n_forecasts == len(errs[h])
        assert math.isclose(got[h].mae, float(np.mean(errs[h])), rel_tol=1e-8)
    assert math.isclose(got[1].mae, A.air_quality_forecast(spark, sf).first().test_mae, rel_tol=1e-9)
