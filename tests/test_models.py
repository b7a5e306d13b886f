"""MLlib pipelines against closed-form and brute-force NumPy answers."""

import numpy as np

from quarry.models.tabular import accuracy, fit_logistic, fit_ridge, fit_tree, ohe_feature_names


def test_ridge_matches_closed_form(spark):
    rng = np.random.default_rng(11)
    n = 400
    x1, x2 = rng.normal(50, 10, n), rng.normal(0, 1, n)
    cat = rng.choice(["a", "b", "c"], n)
    y = 1000 + 30 * x1 - 200 * x2 + np.where(cat == "b", 500.0, 0.0) + rng.normal(0, 50, n)
    x1_missing = x1.copy()
    x1_missing[::17] = np.nan
    rows = [(None if np.isnan(a) else float(a), float(b), str(c), float(t)) for a, b, c, t in zip(x1_missing, x2, cat, y)]
    df = spark.createDataFrame(rows, "x1 double, x2 double, cat string, y double")
    model = fit_ridge(df, ["cat"], ["x1", "x2"], "y", alpha=1.0)
    names = ohe_feature_names(model, ["x1", "x2"], ["cat"])
    filled = np.where(np.isnan(x1_missing), np.nanmean(x1_missing), x1_missing)
    levels = sorted(set(cat))
    xm = np.column_stack([filled, x2] + [(cat == lv).astype(float) for lv in levels])
    xc = xm - xm.mean(axis=0)
    coef = np.linalg.solve(xc.T @ xc + np.eye(xm.shape[1]), xc.T @ (y - y.mean()))
    got = dict(zip(names, model.stages[-1].coefficients.toArray()))
    want = dict(zip(["x1", "x2"] + [f"cat_{lv}" for lv in levels], coef))
    for k, v in want.items():
        assert abs(got[k] - v) < 1e-6 * max(1.0, abs(v))
    intercept = y.mean() - xm.mean(axis=0) @ coef
    assert abs(model.stages[-1].intercept - intercept) < 1e-6 * abs(intercept)
    unseen = spark.createDataFrame([(None, 0.0, "zzz", 0.0)], "x1 double, x2 double, cat string, y double")
    pred = model.transform(unseen).first().prediction
    assert abs(pred - (intercept + coef[0] * np.nanmean(x1_missing))) < 1e-6 * abs(pred)


def test_logistic_matches_newton(spark):
    rng = np.random.default_rng(5)
    n = 300
    x = rng.normal(0, 1, n)
    cat = rng.choice(["u", "v"], n)
    logits = -0.5 + 1.5 * x + np.where(cat == "v", 1.0, 0.0)
    label = (rng.uniform(size=n) < 1 / (1 + np.exp(-logits))).astype(int)
    df = spark.createDataFrame([(float(a), str(c), int(b)) for a, c, b in zip(x, cat, label)],
                               "x double, cat string, label int")
    model = fit_logistic(df, ["cat"], ["x"], "label", c_value=1.0)
    design = np.column_stack([x, (cat == "u").astype(float), (cat == "v").astype(float)])
    w, b = np.zeros(3), 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-(design @ w + b)))
        grad_w = design.T @ (p - label) + w
        grad_b = np.sum(p - label)
        full = np.column_stack([design, np.ones(n)])
        hess = full.T @ (full * (p * (1 - p))[:, None]) + np.diag([1, 1, 1, 0])
        step = np.linalg.solve(hess, np.concatenate([grad_w, [grad_b]]))
        w, b = w - step[:3], b - step[3]
    got = model.stages[-1].coefficients.toArray()
    names = ohe_feature_names(model, ["x"], ["cat"])
    want = dict(zip(["x", "cat_u", "cat_v"], w))
    for name, value in zip(names, got):
        assert abs(value - want[name]) < 1e-4
    assert abs(model.stages[-1].intercept - b) < 1e-4


def test_depth_one_tree_finds_best_split(spark):
    rng = np.random.default_rng(2)
    x = rng.integers(0, 50, 500).astype(float)
    noise = rng.uniform(size=500) < 0.1
    label = ((x > 31) ^ noise).astype(int)
    df = spark.createDataFrame([(float(a), int(b)) for a, b in zip(x, label)], "x double, label int")
    model = fit_tree(df, ["x"], "label", max_depth=1)
    got = accuracy(model.transform(df), "label").first()["accuracy"]
    best = max(max(np.mean((x > c) == label), np.mean((x <= c) == label)) for c in np.unique(x))
    assert abs(got - best) < 1e-12


def test_cut_tree_equals_direct_fits(spark):
    from quarry.models.tabular import depth_curve, split_accuracy

    rng = np.random.default_rng(8)
    n = 600
    a, b, c = rng.integers(0, 40, n), rng.integers(0, 5, n), rng.normal(0, 1, n)
    label = (((a > 20) & (b < 3)) | (c > 1.2) ^ (rng.uniform(size=n) < 0.15)).astype(int)
    df = spark.createDataFrame([(float(x), float(y), float(z), int(t)) for x, y, z, t in zip(a, b, c, label)],
                               "a double, b double, c double, label int")
    train, val = df.where("a % 4 != 0"), df.where("a % 4 = 0")
    deep = fit_tree(train, ["a", "b", "c"], "label", max_depth=6)
    curve = depth_curve(deep, train, val, ["a", "b", "c"], "label", 6)
    for depth, tr, va in curve:
        direct = split_accuracy(fit_tree(train, ["a", "b", "c"], "label", max_depth=depth), train, val, "label")
        assert abs(tr - direct[0]) < 1e-12 and abs(va - direct[1]) < 1e-12
    assert all(x[1] <= y[1] + 1e-12 for x, y in zip(curve, curve[1:]))
