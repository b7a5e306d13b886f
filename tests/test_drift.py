"""Drift between two tables against direct computation with NumPy."""

import os

import numpy as np
import pandas as pd
import pytest

from quarry.operators.drift import column_drift
from quarry.plans import buildings, inventory, mexico


def distance(a: pd.Series, b: pd.Series, number: bool) -> float | None:
    a, b = a.dropna(), b.dropna()
    if not len(a) or not len(b):
        return None
    values = sorted(set(a) | set(b))
    if number:
        return max(abs((a <= x).mean() - (b <= x).mean()) for x in values)
    return sum(abs((a == x).mean() - (b == x).mean()) for x in values) / 2


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_report_of_both_models(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    got = {(r.model, r.feature): r for r in inventory.scoring_drift_report(spark, data_dir).collect()}
    sides = {"price": (mexico.mexico_listings_wrangle(spark, data_dir), "mexico_test_features", mexico),
             "damage": (buildings.building_dataset_extract(spark, data_dir), "building_test_features", buildings)}
    assert set(got) == {(model, c) for model, (*_, plan) in sides.items() for c in plan.NUMERIC_FEATURES + plan.TEXT_FEATURES}
    for model, (train, name, plan) in sides.items():
        old, new = train.toPandas(), pd.read_parquet(os.path.join(data_dir, f"{name}.parquet"))
        for c in plan.NUMERIC_FEATURES + plan.TEXT_FEATURES:
            r = got[model, c]
            assert (r.n_train, r.n_scoring) == (len(old), len(new))
            assert (r.train_null_share, r.scoring_null_share) == pytest.approx((old[c].isna().mean(), new[c].isna().mean()))
            assert r.distance == pytest.approx(distance(old[c], new[c], c in plan.NUMERIC_FEATURES))


def test_empty_and_missing_sides(spark):
    schema = "x double, t string"
    rows = spark.createDataFrame([(1.0, "a"), (float("nan"), None), (-0.0, "A"), (None, "a ")], schema)
    empty, nulls = rows.limit(0), spark.createDataFrame([(None, None)], schema)

    def report(old, new):
        return {r.feature: tuple(r)[1:] for r in column_drift(old, new, ["x"], ["t"]).collect()}

    assert report(rows, rows) == {"x": (4, 4, 0.5, 0.5, 0.0), "t": (4, 4, 0.25, 0.25, 0.0)}
    assert report(rows, empty) == {"x": (4, 0, 0.5, None, None), "t": (4, 0, 0.25, None, None)}
    assert report(nulls, rows) == {"x": (1, 4, 1.0, 0.5, None), "t": (1, 4, 1.0, 0.25, None)}
    assert report(empty, empty) == {"x": (0, 0, None, None, None), "t": (0, 0, None, None, None)}
    far = spark.createDataFrame([(5.0, "b")], schema)
    assert report(rows, far)["x"][-1] == report(far, rows)["x"][-1] == 1.0 == report(rows, far)["t"][-1]
    assert np.isclose(report(rows, far)["t"][2], 0.25)
