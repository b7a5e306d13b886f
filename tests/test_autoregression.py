"""Autoregression fits, sweeps and walk-forward against NumPy least squares."""

import numpy as np
import pytest
from quarry.operators.timeseries import index_series


def _ar2(n, seed):
    rng = np.random.default_rng(seed)
    y = np.zeros(n)
    y[:2] = 12.5
    for t in range(2, n):
        y[t] = 5 + 0.6 * y[t - 1] - 0.2 * y[t - 2] + rng.normal()
    return y


def _frame(spark, series):
    rows = [(k, i, float(v)) for k, ys in series.items() for i, v in enumerate(ys)]
    df = spark.createDataFrame(rows, "s string, i int, v double")
    return index_series(df, ["s"], "i")


def _lstsq(y, p):
    x = np.column_stack([np.ones(len(y) - p)] + [y[p - i: len(y) - i] for i in range(1, p + 1)])
    return np.linalg.lstsq(x, y[p:], rcond=None)[0]


def test_order_sweep_keeps_one_hour_series(spark):
    from quarry.plans.air_quality import order_sweep

    rows = [("long", h, float(h % 7), "train", 60, h) for h in range(60)] + [("short", 0, 1.0, "test", 1, 0)]
    series = spark.createDataFrame(rows, "s string, hour int, hourly_value double, split string, n long, t long").selectExpr(
        "s", "timestamp_seconds(hour * 3600L) as hour_local", "hourly_value", "split", "n", "t")
    table, _ = order_sweep(series, ["s"])
    short = table.where("s = 'short'").collect()
    assert sorted(r.p for r in short) == list(range(1, 31))
    assert all(r.n_obs == 0 and r.mae is None and not r.is_best for r in short)
    assert table.where("s = 'long'").count() == 30
